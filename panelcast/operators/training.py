"""Per-segment training: backtests, candidate models, leaderboard, choice and refit.

Every candidate is fitted for all segments and folds at once, from a few
aggregations over the training rows; only per-group summaries (means, a
p x p Gram matrix) reach Python, where a tiny linear solve runs per group
inside ``mapInPandas``. Nothing is collected to the driver and no group's
rows are ever gathered in one place.

Backtests: with ``D`` a segment's last training date and ``v`` the validation
length, fold ``k`` validates on ``(D - (k+1) v, D - k v]`` and trains on the
rows before that window; fold ``-1`` trains on every row (the final refit).

Candidates:

* ``mean``   — the fold's mean training target;
* ``naive7`` — ``lag_7``, or the training mean where it is null;
* ``ols1``   — least squares of the target on ``lag_7`` with an intercept;
* ``ridge``  — ridge regression on the 30 numeric features with mean
  imputation, unpenalised intercept, unscaled features;
* ``poisson`` — Poisson regression with log link (IRLS, small ridge penalty);
* ``gbt``    — MLlib gradient-boosted trees, one fit per segment and fold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.linear import linear_prediction
from panelcast.operators.registry import run_label
from panelcast.session import job_folder, reliable_checkpoint
from panelcast.spec import DEFAULT_FEATURES, FLAG_COLUMNS

GROUP = "_g"
FOLD = "fold"
ROLE = "role"
TRAIN, VALIDATE = "train", "validate"
ALL_ROWS_FOLD = -1

# The 30 numeric features of ridge and Poisson regression, in model order.
NUMERIC_FEATURES = ["RetailPrc", *FLAG_COLUMNS, *DEFAULT_FEATURES.names]

LINEAR_CANDIDATES = ("mean", "naive7", "ols1", "ridge")


# --- rows and folds -------------------------------------------------------------------------

def training_rows(modelling_rows: DataFrame, cutoff: dt.date) -> DataFrame:
    """Rows with a segment and a target, dated before ``cutoff``; exact repeats count once."""
    return (
        modelling_rows.filter(F.col("cluster_id").isNotNull() & F.col("Qty").isNotNull()
                              & (F.col("Date") < F.lit(cutoff)))
        .dropDuplicates()
        .withColumn(GROUP, F.col("cluster_id"))
    )


def fold_table(rows: DataFrame, n_folds: int = 2, validation_days: int = 28) -> DataFrame:
    """One row per group and fold with the validation window ``(lo, hi]``; fold -1 has none."""
    last = rows.groupBy(GROUP).agg(F.max("Date").alias("_last"))
    folds = F.array(*[F.lit(k) for k in [ALL_ROWS_FOLD, *range(n_folds)]])
    table = last.select(GROUP, "_last", F.explode(folds).alias(FOLD))
    hi = F.date_sub("_last", F.col(FOLD) * validation_days)
    lo = F.date_sub("_last", (F.col(FOLD) + 1) * validation_days)
    return table.select(
        GROUP, FOLD,
        F.when(F.col(FOLD) >= 0, lo).alias("_lo"),
        F.when(F.col(FOLD) >= 0, hi).otherwise(F.col("_last")).alias("_hi"),
    )


def assign_folds(rows: DataFrame, n_folds: int = 2, validation_days: int = 28) -> DataFrame:
    """Each row once per fold it belongs to, with ``fold`` and ``role``.

    The fold table, one row per group and fold, is stored first: the planner
    then knows its size and can make the assignment a map-side range test.
    """
    folds = reliable_checkpoint(fold_table(rows, n_folds, validation_days))
    joined = rows.join(folds, GROUP, "inner")
    role = (
        F.when(F.col("_lo").isNull(), F.lit(TRAIN))
        .when(F.col("Date") <= F.col("_lo"), F.lit(TRAIN))
        .when(F.col("Date") <= F.col("_hi"), F.lit(VALIDATE))
    )
    return joined.withColumn(ROLE, role).filter(F.col(ROLE).isNotNull()).drop("_lo", "_hi")


def hash_split(rows: DataFrame, validate_share: int = 5) -> DataFrame:
    """Date-free validation: about one row in ``validate_share`` validates, by a hash of the whole row.

    Returns fold 0 (train/validate by hash) and fold -1 (all rows train).
    """
    h = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns if c != GROUP]), F.lit(validate_share))
    folds = rows.withColumn("_h", h).withColumn(FOLD, F.explode(F.array(F.lit(0), F.lit(ALL_ROWS_FOLD))))
    role = F.when((F.col(FOLD) == 0) & (F.col("_h") == 0), F.lit(VALIDATE)).otherwise(F.lit(TRAIN))
    return folds.withColumn(ROLE, role).drop("_h")


def backtest_splits(folded: DataFrame) -> DataFrame:
    return folded.filter(F.col(FOLD) >= 0).select("SKU", "Date", "cluster_id", FOLD, ROLE)


# --- summaries ------------------------------------------------------------------------------

def fold_stats(folded: DataFrame, features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Per group and fold, over training rows: counts, target mean, feature means, OLS sums on lag_7."""
    train = folded.filter(F.col(ROLE) == TRAIN)
    x, y = F.col("lag_7"), F.col("Qty")
    return train.groupBy(GROUP, FOLD).agg(
        F.count(F.lit(1)).alias("n_train"),
        F.avg(y).alias("mean_qty"),
        F.avg(x).alias("mean_lag7"),
        F.avg(F.when(x.isNotNull(), y)).alias("mean_qty_lag7"),
        F.count(x).alias("n_lag7"),
        F.covar_pop(x, y).alias("cov_lag7"),
        F.var_pop(F.when(y.isNotNull(), x)).alias("var_lag7"),
        *[F.avg(c).alias(f"m_{c}") for c in features],
    )


def centered(features: list[str]) -> list[Column]:
    """Feature minus its training mean; a null takes the mean, so it becomes 0."""
    return [F.coalesce(F.col(c) - F.col(f"m_{c}"), F.lit(0.0)) for c in features]


GRAM_SCHEMA = T.StructType([
    T.StructField(GROUP, T.IntegerType()),
    T.StructField(FOLD, T.IntegerType()),
    T.StructField("s", T.ArrayType(T.DoubleType())),
])


def _gram_layout(p: int) -> tuple[int, int, int, int]:
    """Offsets in the packed sums vector: [sw, swz, n | swx (p) | swxz (p) | swxx upper triangle]."""
    return 3, 3 + p, 3 + 2 * p, 3 + 2 * p + p * (p + 1) // 2


def weighted_gram(rows: DataFrame, xs: list[Column], z: Column, w: Column) -> DataFrame:
    """Per group and fold: the sums a weighted least-squares solve needs, packed in one array ``s``.

    Each task reduces its rows to one small vector per group with NumPy
    (``X' W X`` and friends), which acts as a map-side combine; the partial
    vectors are then added across tasks by a distributed sum over their
    positions. No group's rows are ever gathered, and the output is one row
    per group and fold whatever the number of rows.
    """
    p = len(xs)
    iu = np.triu_indices(p)
    frame = rows.select(F.col(GROUP).cast("int").alias(GROUP), F.col(FOLD).cast("int").alias(FOLD),
                        F.array(*[x.cast("double") for x in xs]).alias("_x"), z.cast("double").alias("_z"),
                        w.cast("double").alias("_w"))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            x = batch["_x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, p)
            z, w = (batch[c].to_numpy(zero_copy_only=False) for c in ("_z", "_w"))
            keys, at = np.unique(np.column_stack([batch[GROUP], batch[FOLD]]), axis=0, return_inverse=True)
            for k, key in enumerate(map(tuple, keys.tolist())):
                own = at == k
                xs, zs, ws = x[own], z[own], w[own]
                wx = xs * ws[:, None]
                vec = np.concatenate([[ws.sum(), (ws * zs).sum(), float(len(xs))], wx.sum(axis=0), zs @ wx, (xs.T @ wx)[iu]])
                acc[key] = acc[key] + vec if key in acc else vec
        yield pa.RecordBatch.from_arrays([
            pa.array([k[0] for k in acc], pa.int32()), pa.array([k[1] for k in acc], pa.int32()),
            pa.array(list(acc.values()), pa.list_(pa.float64()))], [GROUP, FOLD, "s"])

    partials = frame.mapInArrow(partial, GRAM_SCHEMA)
    cells = partials.select(GROUP, FOLD, F.posexplode("s").alias("pos", "v"))
    summed = cells.groupBy(GROUP, FOLD, "pos").agg(F.sum("v").alias("v"))
    packed = summed.groupBy(GROUP, FOLD).agg(F.sort_array(F.collect_list(F.struct("pos", "v"))).alias("_s"))
    return packed.select(GROUP, FOLD, F.transform("_s", lambda e: e["v"]).alias("s"))


COEF_SCHEMA = T.StructType([
    T.StructField(GROUP, T.IntegerType()),
    T.StructField(FOLD, T.IntegerType()),
    T.StructField("b0", T.DoubleType()),
    T.StructField("beta", T.ArrayType(T.DoubleType())),
])


def solve_gram(gram: DataFrame, p: int, l2: float) -> DataFrame:
    """Ridge solve per group: ``(Xc' W Xc + l2 I) b = Xc' W zc`` with an unpenalised intercept.

    Runs in ``mapInPandas`` over the gram rows (one per group and fold), so
    the solves are spread over executors.
    """
    a_x, a_xz, a_xx, end = _gram_layout(p)
    iu = np.triu_indices(p)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for g, k, packed in zip(batch[GROUP], batch[FOLD], batch["s"]):
                s = np.asarray(packed, dtype=float)
                sw, swz = s[0], s[1]
                if not sw > 0:
                    out.append((int(g), int(k), None, None))
                    continue
                sx, sxz = s[a_x:a_xz], s[a_xz:a_xx]
                sxx = np.zeros((p, p))
                sxx[iu] = s[a_xx:end]
                sxx = sxx + np.triu(sxx, 1).T
                mx, mz = sx / sw, swz / sw
                a = sxx - np.outer(sx, sx) / sw + l2 * np.eye(p)
                b = sxz - sx * swz / sw
                beta = np.linalg.lstsq(a, b, rcond=None)[0] if l2 == 0 else np.linalg.solve(a, b)
                out.append((int(g), int(k), float(mz - mx @ beta), [float(v) for v in beta]))
            yield pd.DataFrame(out, columns=[GROUP, FOLD, "b0", "beta"])

    return gram.select(GROUP, FOLD, "s").mapInPandas(solve, COEF_SCHEMA)


# --- candidates -----------------------------------------------------------------------------

def ridge_fit(folded: DataFrame, stats: DataFrame, l2: float = 1.0,
              features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Ridge coefficients per group and fold, as (b0, beta) over centred features.

    The returned intercept is for *centred* features; :func:`ridge_weights`
    turns it into the intercept of the raw features.
    """
    train = folded.filter(F.col(ROLE) == TRAIN).join(stats, [GROUP, FOLD])
    gram = weighted_gram(train, centered(features), F.col("Qty"), F.lit(1.0))
    return solve_gram(gram, len(features), l2)


def ridge_weights(coefs: DataFrame, stats: DataFrame, features: list[str] = NUMERIC_FEATURES,
                  labels: list[str] | None = None) -> DataFrame:
    """Raw-feature model per group and fold: ``intercept``, dense ``_w`` and ``_imp`` arrays.

    ``_imp`` holds the training means that replace null features. Columns named in ``labels`` are kept.
    """
    means = F.array(*[F.col(f"m_{c}") for c in features])
    joined = coefs.join(stats.select(GROUP, FOLD, means.alias("_imp")), [GROUP, FOLD])
    shift = F.aggregate(F.arrays_zip("beta", "_imp"), F.lit(0.0),
                        lambda acc, z: acc + z["beta"] * F.coalesce(z["_imp"], F.lit(0.0)))
    return joined.select(GROUP, FOLD, *(labels or []), (F.col("b0") - shift).alias("intercept"), F.col("beta").alias("_w"), "_imp")


def ridge_table(weights: DataFrame, features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Long form: one row per group, fold and feature, plus ``(intercept)``."""
    named = weights.withColumn("_names", F.array(*[F.lit(c) for c in features]))
    long = named.select(GROUP, FOLD, F.explode(F.arrays_zip("_names", "_w", "_imp")).alias("z"))
    body = long.select(GROUP, FOLD, F.col("z._names").alias("feature"), F.col("z._w").alias("weight"),
                       F.col("z._imp").alias("impute"))
    head = weights.select(GROUP, FOLD, F.lit("(intercept)").alias("feature"), F.col("intercept").alias("weight"),
                          F.lit(None).cast("double").alias("impute"))
    return head.unionByName(body)


def poisson_fit(folded: DataFrame, stats: DataFrame, iterations: int = 8, l2: float = 1.0,
                features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Poisson regression with log link by iteratively reweighted least squares.

    All groups and folds iterate together: each round is one weighted Gram
    aggregation plus tiny solves. The coefficient table is checkpointed to
    the shared checkpoint folder each round so the plan stays small. Rows
    with a negative target are left out.
    """
    train = folded.filter((F.col(ROLE) == TRAIN) & (F.col("Qty") >= 0)).join(stats, [GROUP, FOLD])
    xs = centered(features)
    p = len(features)
    train = train.select(GROUP, FOLD, F.col("Qty").alias("_y"), F.array(*xs).alias("_x")).persist()
    init = stats.select(GROUP, FOLD, F.log(F.greatest(F.col("mean_qty"), F.lit(1e-6))).alias("b0"),
                        F.array_repeat(F.lit(0.0), p).alias("beta"))
    coefs = init
    for _ in range(iterations):
        cur = train.join(coefs, [GROUP, FOLD])
        eta = F.col("b0") + F.aggregate(F.arrays_zip("beta", "_x"), F.lit(0.0),
                                        lambda acc, z: acc + z["beta"] * z["_x"])
        cur = cur.withColumn("_eta", F.least(F.greatest(eta, F.lit(-30.0)), F.lit(30.0)))
        mu = F.exp(F.col("_eta"))
        z = F.col("_eta") + (F.col("_y") - mu) / mu
        gram = weighted_gram(cur, [F.col("_x")[i] for i in range(p)], z, mu)
        coefs = reliable_checkpoint(solve_gram(gram, p, l2))
    train.unpersist()
    return coefs


def with_poisson_prediction(rows: DataFrame, name: str = "_pred", features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Add the predicted mean to rows joined to the fold stats and Poisson coefficients."""
    with_x = rows.withColumn("_x", F.array(*centered(features)))
    eta = F.col("b0") + F.aggregate(F.arrays_zip("beta", "_x"), F.lit(0.0),
                                    lambda acc, z: acc + z["beta"] * z["_x"])
    return with_x.withColumn(name, F.exp(F.least(F.greatest(eta, F.lit(-30.0)), F.lit(30.0))))


def candidate_predictions(stats: DataFrame, ridge: DataFrame,
                          features: list[str] = NUMERIC_FEATURES) -> dict[str, Column]:
    """Prediction of each linear candidate as a column over rows joined to ``stats`` and ``ridge``."""
    slope = F.when(F.col("var_lag7") > 0, F.col("cov_lag7") / F.col("var_lag7")).otherwise(F.lit(0.0))
    ols_b0 = F.col("mean_qty_lag7") - slope * F.col("mean_lag7")
    fitted_mean = F.col("mean_qty_lag7")
    return {
        "mean": F.col("mean_qty"),
        "naive7": F.coalesce(F.col("lag_7"), F.col("mean_qty")),
        "ols1": F.when(F.col("lag_7").isNotNull(), ols_b0 + slope * F.col("lag_7")).otherwise(fitted_mean),
        "ridge": linear_prediction(features),
    }


def errors(scored: DataFrame, predictions: dict[str, Column]) -> DataFrame:
    """RMSE, MAE and row count per group, fold and candidate, in one aggregation."""
    aggs = []
    for name, pred in predictions.items():
        err = pred - F.col("Qty")
        aggs += [F.sqrt(F.avg(err * err)).alias(f"{name}__rmse"), F.avg(F.abs(err)).alias(f"{name}__mae"),
                 F.count(err).alias(f"{name}__n")]
    wide = scored.groupBy(GROUP, FOLD).agg(*aggs)
    stacked = F.array(*[
        F.struct(F.lit(n).alias("candidate"), F.col(f"{n}__rmse").alias("rmse"), F.col(f"{n}__mae").alias("mae"),
                 F.col(f"{n}__n").alias("n_rows"))
        for n in predictions
    ])
    return wide.select(GROUP, FOLD, F.explode(stacked).alias("s")).select(GROUP, FOLD, "s.*")


class Fitted:
    """All linear candidates fitted on one set of folded rows; frames are lazy."""

    def __init__(self, folded: DataFrame, l2: float = 1.0):
        self.folded = folded
        # Per-fold summaries are tiny (one row per group and fold) and reused by
        # every candidate: checkpoint them to the shared folder once, which
        # also cuts their lineage and makes their size checks free.
        self.stats = reliable_checkpoint(fold_stats(folded))
        self.ridge = reliable_checkpoint(ridge_weights(ridge_fit(folded, self.stats, l2), self.stats))
        self._board: DataFrame | None = None

    def validation_rows(self) -> DataFrame:
        valid = self.folded.filter(F.col(ROLE) == VALIDATE)
        params = self.stats.join(self.ridge, [GROUP, FOLD])
        return valid.join(params, [GROUP, FOLD])

    def leaderboard(self) -> DataFrame:
        if self._board is None:
            preds = candidate_predictions(self.stats, self.ridge)
            self._board = reliable_checkpoint(errors(self.validation_rows(), preds))
        return self._board

    def ols1(self) -> DataFrame:
        slope = F.when(F.col("var_lag7") > 0, F.col("cov_lag7") / F.col("var_lag7")).otherwise(F.lit(0.0))
        return self.stats.select(GROUP, FOLD, (F.col("mean_qty_lag7") - slope * F.col("mean_lag7")).alias("intercept"),
                                 slope.alias("slope"), "mean_lag7", "mean_qty", "mean_qty_lag7")


def recommend(leaderboard: DataFrame) -> DataFrame:
    """Per group: the candidate with the lowest mean fold RMSE (rounded to 6 places), ties by name."""
    scores = (
        leaderboard.filter(F.col(FOLD) >= 0).groupBy(GROUP, "candidate")
        .agg(F.round(F.avg("rmse"), 6).alias("score"))
    )
    w = Window.partitionBy(GROUP).orderBy(F.col("score").asc_nulls_last(), F.col("candidate"))
    return scores.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def one_feature_fit(rows: DataFrame, feature: str = "lag_7", target: str = "Qty") -> DataFrame:
    """Per segment: population least squares of ``target`` on ``feature``; slope null when flat."""
    x, y = F.col(feature), F.col(target)
    stats = rows.filter(x.isNotNull() & y.isNotNull()).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.covar_pop(x, y).alias("_c"), F.var_pop(x).alias("_v"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
    slope = F.when(F.col("_v") > 0, F.col("_c") / F.col("_v"))
    return stats.select("cluster_id", F.col("n_rows").cast("bigint"), slope.alias("slope"),
                        (F.col("_my") - slope * F.col("_mx")).alias("intercept"))


# --- gradient-boosted trees -----------------------------------------------------------------

GBT_CATEGORIES = ("Item", "Store", "Cat")


def gbt_fold_rmse(spark: SparkSession, folded: DataFrame, stats: DataFrame, max_iter: int = 30,
                  max_depth: int = 4, parallelism: int = 4) -> DataFrame:
    """Validation RMSE of MLlib gradient-boosted trees, one distributed fit per group and fold.

    The categorical columns are indexed per fit (unseen values get their own
    index); null numeric features take the fold's training means. The
    prepared rows are written once to the shared checkpoint folder as a table
    partitioned by group and fold, so each fit reads only its own partition
    (partition pruning) and the input survives the loss of an executor. Fits
    are submitted from a small thread pool so several run at once.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    rows = folded.filter(F.col(FOLD) >= 0).join(stats, [GROUP, FOLD])
    prepared = rows.select(
        GROUP, FOLD, ROLE, "Qty", *[F.col(c).cast("string").alias(c) for c in GBT_CATEGORIES],
        *[F.coalesce(F.col(c).cast("double"), F.col(f"m_{c}")).alias(c) for c in NUMERIC_FEATURES],
    )
    table = job_folder(spark, "gbt_rows")
    prepared.write.partitionBy(GROUP, FOLD).parquet(table)
    filled = spark.read.parquet(table)
    keys = [(r[GROUP], r[FOLD]) for r in filled.select(GROUP, FOLD).distinct().collect()]

    def fit_one(key):
        g, k = key
        part = filled.filter((F.col(GROUP) == g) & (F.col(FOLD) == k))
        train, valid = part.filter(F.col(ROLE) == TRAIN), part.filter(F.col(ROLE) == VALIDATE)
        indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in GBT_CATEGORIES]
        assembler = VectorAssembler(inputCols=[f"{c}_ix" for c in GBT_CATEGORIES] + NUMERIC_FEATURES,
                                    outputCol="_features", handleInvalid="keep")
        # A tree needs a bin for every category, and one for those not seen in training.
        values = max(train.agg(*[F.count_distinct(c) for c in GBT_CATEGORIES]).first())
        gbt = GBTRegressor(featuresCol="_features", labelCol="Qty", maxIter=max_iter, maxDepth=max_depth,
                           seed=7, maxBins=max(64, values + 1))
        model = Pipeline(stages=[*indexers, assembler, gbt]).fit(train)
        scored = model.transform(valid)
        err = F.col("prediction") - F.col("Qty")
        rmse = scored.agg(F.sqrt(F.avg(err * err))).first()[0]
        return (g, k, rmse)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(fit_one, keys))
    schema = T.StructType([T.StructField(GROUP, T.IntegerType()), T.StructField(FOLD, T.IntegerType()),
                           T.StructField("rmse", T.DoubleType())])
    return spark.createDataFrame(results, schema)


# --- publishing -----------------------------------------------------------------------------

def with_fallback(recommended: DataFrame, fitted: Fitted) -> DataFrame:
    """Give groups without a recommendation the mean of all their rows, without a score.

    Their history is too short for a fold with both training and validation rows.
    """
    groups = fitted.stats.filter(F.col(FOLD) == ALL_ROWS_FOLD).select(GROUP)
    return groups.join(recommended, GROUP, "left").withColumn("candidate", F.coalesce("candidate", F.lit("mean")))


def refit_rows(fitted: Fitted, recommended: DataFrame, inputs=None) -> DataFrame:
    """The recommended candidate of each group, refit on all rows, as a linear model.

    Every linear candidate is an intercept plus weighted features with
    imputation values: ``mean`` has no feature, ``naive7`` is ``lag_7`` with
    weight 1 (the mean where it is null), ``ols1`` its line (the fitted mean
    where ``lag_7`` is null), ``ridge`` the 30 features. ``inputs`` adds the
    candidate ``ridge_all``, which also knows item, store, category and date
    (:class:`panelcast.operators.inputs.InputModels`).
    """
    full = fitted.stats.filter(F.col(FOLD) == ALL_ROWS_FOLD).join(
        fitted.ridge.filter(F.col(FOLD) == ALL_ROWS_FOLD).drop(FOLD), GROUP, "left")
    rec = recommended.join(full, GROUP, "inner")
    # Names, intercept, weights and imputes of candidates that are ridge models.
    ridges = {"ridge": (NUMERIC_FEATURES, "intercept", "_w", "_imp")}
    if inputs is not None:
        own = inputs.weights.filter(F.col(FOLD) == ALL_ROWS_FOLD)
        rec = rec.join(own.select(GROUP, *[F.col(c).alias(f"{c}_all") for c in ("intercept", "_w", "_imp")]), GROUP, "left")
        ridges["ridge_all"] = (inputs.inputs, "intercept_all", "_w_all", "_imp_all")

    def of_ridge(k: int) -> Column:
        return F.coalesce(*[F.when(F.col("candidate") == name, F.array(*map(F.lit, v[k])) if k == 0 else F.col(v[k]))
                            for name, v in ridges.items()])

    slope = F.when(F.col("var_lag7") > 0, F.col("cov_lag7") / F.col("var_lag7")).otherwise(F.lit(0.0))
    cand = F.col("candidate")
    empty_s, empty_d = F.array().cast("array<string>"), F.array().cast("array<double>")
    lag7 = F.array(F.lit("lag_7"))
    return rec.select(
        GROUP, "candidate", "score", "n_train",
        F.when(cand == "mean", F.col("mean_qty")).when(cand == "naive7", F.lit(0.0))
         .when(cand == "ols1", F.col("mean_qty_lag7") - slope * F.col("mean_lag7"))
         .otherwise(of_ridge(1)).alias("intercept"),
        F.when(cand == "mean", empty_s).when(cand.isin("naive7", "ols1"), lag7)
         .otherwise(of_ridge(0)).alias("features"),
        F.when(cand == "mean", empty_d).when(cand == "naive7", F.array(F.lit(1.0)))
         .when(cand == "ols1", F.array(slope)).otherwise(of_ridge(2)).alias("weights"),
        F.when(cand == "mean", empty_d).when(cand == "naive7", F.array(F.col("mean_qty")))
         .when(cand == "ols1", F.array(F.col("mean_lag7"))).otherwise(of_ridge(3)).alias("impute"),
    )


def registry_rows(models: DataFrame, models_dir: str, name: str = "demand_forecast") -> DataFrame:
    """Registry rows in the stored registry layout, with stable content-derived ids.

    The ids hash the segment, candidate, training row count, score and
    coefficients, the numbers rounded to 6 decimals, so rerunning on the same
    input gives the same ids, and other coefficients give others.
    """
    def rounded(column: str) -> Column:
        return F.transform(column, lambda v: F.format_string("%.6f", v + F.lit(0.0)))

    content = F.concat_ws("|", F.coalesce(F.col(GROUP).cast("string"), F.lit("all")), F.col("candidate"),
                          F.col("n_train").cast("string"), F.format_string("%.6f", F.col("score")),
                          F.format_string("%.6f", F.col("intercept")), "features", rounded("weights"), rounded("impute"))

    def digest(kind: str):
        return F.substring(F.sha2(F.concat_ws("|", F.lit(kind), content), 256), 1, 24)

    now = F.current_timestamp()
    segment_text = F.col(GROUP).cast("string")
    return models.select(
        digest("model").alias("id"), digest("project").alias("project_id"),
        digest("deployment").alias("deployment_id"),
        F.concat(F.lit(f"{models_dir.rstrip('/')}/deployment_id="), digest("deployment")).alias("url"),
        segment_text.alias("cluster_id"), F.col("candidate").alias("model_type"),
        run_label(F.lit(name), F.coalesce(segment_text, F.lit("all")), now).alias("project_name"),
        F.col("intercept").cast("double"), "features", "weights", "impute",
        F.struct(F.array(*[F.lit(v) for v in DEFAULT_FEATURES.lags]).alias("lags"),
                 F.array(*[F.lit(v) for v in DEFAULT_FEATURES.windows]).alias("windows"),
                 F.lit("partial").alias("mode")).alias("feature_spec"),
        F.col("score").cast("double").alias("validation_rmse"),
        now.alias("trained_at"),
    )
