"""Training jobs: backtests, candidates, leaderboard, choice, registry publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import forecast as fc
from panelcast.operators import training as tr
from panelcast.operators.inputs import INPUT_GROUPS, InputModels, with_category_means
from panelcast.operators.registry import segment_as_int
from panelcast.plans.common import FIRST_DATE, SHORT_HORIZON, modelling_rows, output_folder, panel, settings
from panelcast.session import reliable_checkpoint, table_folder
from panelcast.sources.formats import publish_version, read_version
from panelcast.sources.settings import settings_dict, setting_int
from panelcast.sources.tables import read_table
from panelcast.spec import CATEGORIES

GROUP, FOLD = tr.GROUP, tr.FOLD


def _folded(spark: SparkSession, data_dir: str, n_folds: int = 2, validation_days: int = 28) -> DataFrame:
    # Repeated rows are dropped once; folds, fits and errors all read the stored result.
    rows = reliable_checkpoint(tr.training_rows(modelling_rows(spark, data_dir), FIRST_DATE))
    return tr.assign_folds(rows, n_folds, validation_days)


def _fitted(spark: SparkSession, data_dir: str) -> tr.Fitted:
    return tr.Fitted(_folded(spark, data_dir))


def _as_segment(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed(GROUP, "cluster_id")


def backtest_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row's fold and role under two date-ordered backtests per segment."""
    return tr.backtest_splits(_folded(spark, data_dir))


def segment_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment-mean candidate per segment and fold, with validation errors."""
    fitted = _fitted(spark, data_dir)
    board = fitted.leaderboard().filter(F.col("candidate") == "mean").select(GROUP, FOLD, "rmse", "mae")
    out = fitted.stats.select(GROUP, FOLD, "mean_qty").join(board, [GROUP, FOLD], "left")
    return _as_segment(out)


def naive_lag7_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation errors of predicting lag_7 (the training mean where it is null)."""
    board = _fitted(spark, data_dir).leaderboard()
    return _as_segment(board.filter(F.col("candidate") == "naive7").select(GROUP, FOLD, "rmse", "mae"))


def one_feature_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of Qty on lag_7 per segment and fold, with validation errors."""
    fitted = _fitted(spark, data_dir)
    board = fitted.leaderboard().filter(F.col("candidate") == "ols1").select(GROUP, FOLD, "rmse", "mae")
    out = fitted.ols1().select(GROUP, FOLD, "intercept", "slope").join(board, [GROUP, FOLD], "left")
    return _as_segment(out)


def ridge_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge coefficients and imputation values per segment, fold and feature."""
    return _as_segment(tr.ridge_table(_fitted(spark, data_dir).ridge))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and rows validated for every linear candidate, segment and backtest fold."""
    board = _fitted(spark, data_dir).leaderboard()
    return _as_segment(board.select(GROUP, "candidate", FOLD, "rmse", "mae", F.col("n_rows").cast("bigint")))


def recommended_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment, the candidate with the lowest mean fold RMSE (ties by name)."""
    return _as_segment(tr.recommend(_fitted(spark, data_dir).leaderboard()))


def _published(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    fitted = _fitted(spark, data_dir)
    models = tr.refit_rows(fitted, tr.recommend(fitted.leaderboard()))
    return tr.registry_rows(models, f"{folder}/models")


def model_registry_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended models refit on all rows, as registry rows; writes the registry table."""
    folder = output_folder(spark, "registry_publish")
    reg = _write_registry(_published(spark, data_dir, folder), folder)
    return reg.select(F.col("cluster_id").cast("int"), "model_type", "intercept", "features", "weights",
                      "validation_rmse", "deployment_id", "id", "project_id", "url", "impute")


def _write_registry(reg: DataFrame, folder: str) -> DataFrame:
    """Write the registry as a versioned table and each model to the folder its url names."""
    spark = reg.sparkSession
    table = f"{folder}/registry"
    publish_version(reg, table)
    written = read_version(spark, table)
    written.write.partitionBy("deployment_id").parquet(f"{folder}/models")
    return written


def _best_models(folded: DataFrame, folder: str, categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """Refit the best candidate of every group, those with item, store, category and date among them.

    The category means that ``ridge_all`` models need for scoring are written beside the models.
    """
    fitted, inputs = tr.Fitted(folded), InputModels(folded, categories=categories)
    inputs.means.filter(F.col(FOLD) == tr.ALL_ROWS_FOLD).drop(FOLD).withColumnRenamed(GROUP, "cluster_id").write.parquet(
        f"{folder}/category_means")
    every = fitted.leaderboard().unionByName(
        inputs.errors().withColumn("candidate", F.lit("ridge_all")).drop("left_out"))
    return tr.refit_rows(fitted, tr.with_fallback(tr.recommend(every), fitted), inputs)


def _train(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Train and register one model per segment; the run settings give the number and length of backtests."""
    values = settings_dict(settings(spark, data_dir))
    folded = _folded(spark, data_dir, setting_int(values, "backtests", 2), setting_int(values, "validation_days", 28))
    return _write_registry(tr.registry_rows(_best_models(folded, folder), f"{folder}/models"), folder)


def train_segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job: settings, segments, backtests, candidate search, refit, registry and models.

    Validation length and number of backtests come from the run settings
    (``validation_days``, ``backtests``) when present.
    """
    reg = _train(spark, data_dir, output_folder(spark, "train_segment_models"))
    return reg.select("id", "project_id", "deployment_id", "url", F.col("cluster_id").cast("int"), "model_type",
                      "validation_rmse")


def train_global_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unsegmented model over all rows, validated on a hash-chosen fifth of them."""
    rows = modelling_rows(spark, data_dir).filter(F.col("Qty").isNotNull()).withColumn(GROUP, F.lit(0))
    folder = output_folder(spark, "train_global")
    models = _best_models(reliable_checkpoint(tr.hash_split(rows)), folder, (*CATEGORIES, "cluster_id"))
    reg = tr.registry_rows(models.withColumn(GROUP, F.lit(None).cast("int")), f"{folder}/models")
    return _write_registry(reg, folder).select("id", "project_id", "deployment_id", "url", F.col("cluster_id").cast("int"),
                          "model_type", "validation_rmse")


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest error per segment with all inputs and without each group of them: what a group adds."""
    folded = _folded(spark, data_dir).filter(F.col(FOLD) >= 0)
    errors = InputModels(folded, {"none": [], **INPUT_GROUPS}).errors()
    return _as_segment(errors.groupBy(GROUP, "left_out").agg(F.avg("rmse").alias("rmse")))


def planted_signal_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether training finds the planted demand rule: chosen candidate, OnAd weight and scores."""
    fitted = _fitted(spark, data_dir)
    board = fitted.leaderboard().filter(F.col(FOLD) >= 0)
    scores = board.groupBy(GROUP).pivot("candidate", ["mean", "ridge"]).agg(F.round(F.avg("rmse"), 6))
    onad = tr.NUMERIC_FEATURES.index("OnAd")
    weight = fitted.ridge.filter(F.col(FOLD) == tr.ALL_ROWS_FOLD).select(GROUP, F.col("_w")[onad].alias("onad_weight"))
    rec = tr.recommend(board).select(GROUP, "candidate")
    out = rec.join(weight, GROUP).join(scores, GROUP)
    return _as_segment(out.select(GROUP, "candidate", "onad_weight", F.col("ridge").alias("ridge_score"),
                                  F.col("mean").alias("mean_score")))


def poisson_glm_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of Poisson regression with log link per segment and fold."""
    fitted = _fitted(spark, data_dir)
    folds = fitted.folded.filter(F.col(FOLD) >= 0)
    coefs = tr.poisson_fit(folds, fitted.stats)
    valid = folds.filter(F.col(tr.ROLE) == tr.VALIDATE).join(fitted.stats, [GROUP, FOLD]).join(coefs, [GROUP, FOLD])
    scored = tr.with_poisson_prediction(valid)
    err = F.col("_pred") - F.col("Qty")
    return _as_segment(scored.groupBy(GROUP, FOLD).agg(F.sqrt(F.avg(err * err)).alias("rmse")))


def gbt_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of gradient-boosted trees per segment and fold."""
    fitted = _fitted(spark, data_dir)
    return _as_segment(tr.gbt_fold_rmse(spark, fitted.folded, fitted.stats))


def train_then_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train per-segment models, then forecast the panel 7 days ahead with the new registry."""
    folder = output_folder(spark, "train_then_forecast")
    reg = _train(spark, data_dir, folder)
    means = spark.read.parquet(f"{folder}/category_means")
    rows = with_category_means(panel(spark, data_dir), means, ["cluster_id"])
    out = fc.recursive_forecast(rows, reg, FIRST_DATE, SHORT_HORIZON)
    out.write.parquet(f"{folder}/forecast")
    return spark.read.parquet(f"{folder}/forecast").orderBy("SKU", "Date")


def registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge freshly trained models into the registry as a new version; the old one stays readable.

    Segments that were retrained take the new row, others keep theirs; rows
    whose segment text is not an integer are kept with a null segment.
    Merging the same new rows again gives the same table.
    """
    folder = output_folder(spark, "registry_upsert")
    table = table_folder(spark, "model_registry")
    publish_version(read_table(spark, data_dir, "model_deployments"), table)
    new = _write_registry(_published(spark, data_dir, folder), folder)
    publish_version(merge_registry(read_version(spark, table), new), table)
    out = read_version(spark, table)
    return out.select(segment_as_int("cluster_id").alias("cluster_id"), "deployment_id", "model_type", "intercept")


def merge_registry(current: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert by integer segment: new rows replace or add, the rest (and unparsable rows) stay."""
    seg = segment_as_int("cluster_id")
    new_segments = new.select(seg.alias("_seg")).filter(F.col("_seg").isNotNull())
    kept = current.withColumn("_seg", seg).join(new_segments, "_seg", "left_anti").drop("_seg")
    return kept.unionByName(new.select(*current.columns))
