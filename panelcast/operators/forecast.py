"""Recursive forecasting: roll the target forward day by day.

For each forecast date in order, every row of that date gets
``target := prediction(features)``, where the features see the predictions
already written for earlier dates. Horizon rows are *already in the panel*;
the forecast only fills their target. A horizon row that gets no prediction
keeps a null target, never its stored value.

Two strategies give the same numbers:

* :func:`recursive_forecast` (default) folds each series in one pass. The
  last ``lookback`` history targets and the horizon rows of a series are
  gathered into two short sorted arrays, and a higher-order ``aggregate``
  appends one prediction per horizon row. The plan does not grow with the
  horizon, runs fully in the JVM and shuffles the panel once by series.
* :func:`recursive_forecast_stepwise` loops over blocks of days with the
  window-based feature grid, writing the state table to the shared checkpoint
  folder after every block. It takes a feature hook (any ``DataFrame ->
  DataFrame``), and it resumes an interrupted run from its last finished block.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.linear import dense_impute, dense_weights, linear_prediction
from panelcast.operators.features import with_features
from panelcast.operators.registry import model_columns, usable_registry, used_features
from panelcast.sources import fs
from panelcast.spec import (
    DEFAULT_FEATURES, PARTIAL, ROW_INPUTS, FeatureSpec, PanelSpec, lag_name, mean_name,
)

SPEC = PanelSpec()

FORECAST_SCHEMA = T.StructType([
    T.StructField("SKU", T.StringType()),
    T.StructField("Date", T.DateType()),
    T.StructField("Qty_predicted", T.DoubleType()),
    T.StructField("Qty_actuals", T.DoubleType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("deployment_id", T.StringType()),
])


def model_table(registry: DataFrame, features: FeatureSpec = DEFAULT_FEATURES) -> tuple[DataFrame, list[str]]:
    """Usable registry densified over the columns some model uses, and those column names."""
    models = usable_registry(registry, features)
    used = used_features(models)
    names = [n for n in model_columns(features) if n in used]
    dense = models.select(
        "cluster_id", "id", "deployment_id", "intercept",
        dense_weights(names).alias("_w"), dense_impute(names).alias("_imp"),
    )
    return dense, names


def _window_mean(ys: Column, n: Column, lag: int, window: int, mode: str) -> Column:
    """Mean of ``lag_<lag>`` over ``window`` rows for the row at 0-based position ``n`` of ``ys``."""
    start = n - F.lit(lag + window - 1)
    end = n - F.lit(lag)
    lo = F.greatest(start, F.lit(0))
    win = F.slice(ys, lo + 1, F.greatest(end - lo + 1, F.lit(0)))
    if mode == PARTIAL:
        present = F.filter(win, lambda x: x.isNotNull())
        total = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)
        return F.when(F.size(present) > 0, total / F.size(present))
    total = F.aggregate(win, F.lit(0.0), lambda acc, x: acc + x)
    complete = (start >= 0) & F.forall(win, lambda x: x.isNotNull())
    return F.when(complete, total / F.lit(float(window)))


def feature_values(ys: Column, row: Column, names: list[str], features: FeatureSpec) -> dict[str, Column]:
    n = F.size(ys)
    values: dict[str, Column] = {}
    for lag in features.lags:
        if lag_name(lag) in names:
            values[lag_name(lag)] = F.get(ys, n - F.lit(lag))
    for window in features.windows:
        for lag in features.lags:
            if mean_name(lag, window) in names:
                values[mean_name(lag, window)] = _window_mean(ys, n, lag, window, features.mode)
    for col in ROW_INPUTS:
        if col in names:
            values[col] = row[col]
    return values


def _modelled_rows(panel: DataFrame, models: DataFrame, last_date: dt.date, spec: PanelSpec) -> DataFrame:
    rows = panel.filter(F.col(spec.segment).isNotNull() & (F.col(spec.date) <= F.lit(last_date)))
    return rows.join(models.select(F.col("cluster_id").alias(spec.segment)), spec.segment, "left_semi")


def trim_history(rows: DataFrame, first_date: dt.date, lookback: int | None, spec: PanelSpec) -> DataFrame:
    """Keep every horizon row and the last ``lookback`` history rows of each series."""
    if lookback is None:
        return rows
    is_h = F.col(spec.date) >= F.lit(first_date)
    w = Window.partitionBy(*spec.series).orderBy(F.col(spec.date).desc())
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n_h = F.count(F.when(is_h, 1)).over(whole)
    ranked = rows.withColumn("_keep", is_h | (F.row_number().over(w) - n_h <= F.lit(lookback)))
    return ranked.filter("_keep").drop("_keep")


def recursive_forecast(panel: DataFrame, registry: DataFrame, first_date: dt.date, horizon: int,
                       features: FeatureSpec = DEFAULT_FEATURES, spec: PanelSpec = SPEC) -> DataFrame:
    """Forecast ``horizon`` days from ``first_date`` for every series of a modelled segment.

    ``panel`` is the clean panel (one row per key and date). Returns one row
    per horizon row in :data:`FORECAST_SCHEMA`, unordered.
    """
    models, names = model_table(registry, features)
    last_date = first_date + dt.timedelta(days=horizon - 1)
    is_h = F.col(spec.date) >= F.lit(first_date)
    rows = trim_history(_modelled_rows(panel, models, last_date, spec), first_date, features.lookback, spec)

    statics = [c for c in ROW_INPUTS if c in names]
    hist = F.struct(F.col(spec.date).alias("d"), F.col(spec.target).cast("double").alias("y"))
    hz = F.struct(F.col(spec.date).alias("d"), F.col(spec.actuals).cast("double").alias("a"), *statics)
    series = (
        rows.groupBy(*spec.series)
        .agg(F.sort_array(F.collect_list(F.when(~is_h, hist))).alias("_hist"),
             F.sort_array(F.collect_list(F.when(is_h, hz))).alias("_hz"))
        .filter(F.size("_hz") > 0)
    )
    series = series.join(models.withColumnRenamed("cluster_id", spec.segment), spec.segment, "inner")

    def step(ys: Column, row: Column) -> Column:
        pred = linear_prediction(names, feature_values(ys, row, names, features))
        return F.concat(ys, F.array(pred.cast("double")))

    start = F.transform("_hist", lambda x: x["y"])
    rolled = F.aggregate("_hz", start, step)
    out = series.withColumn("_pred", F.slice(rolled, F.size("_hist") + 1, F.size("_hz")))
    out = out.select(*spec.series, "deployment_id", F.explode(F.arrays_zip("_hz", "_pred")).alias("_z"))
    return out.select(
        F.col(spec.key).alias("SKU"), F.col("_z._hz.d").alias("Date"), F.col("_z._pred").alias("Qty_predicted"),
        F.col("_z._hz.a").alias("Qty_actuals"), F.col(spec.segment).alias("cluster_id"), "deployment_id",
    )


# --- block loop -------------------------------------------------------------------------------

FeatureHook = Callable[[DataFrame], DataFrame]
# Scores rows that carry their features: returns them with a PREDICTION column added.
Scorer = Callable[[DataFrame], DataFrame]


def _state_path(state_dir: str, block: int, attempt: str) -> str:
    return f"{state_dir.rstrip('/')}/block={block:04d}-{attempt}"


def _last_finished_block(spark: SparkSession, state_dir: str) -> tuple[int, str | None]:
    """Highest block with a committed state, and that state's folder."""
    best: tuple[int, str | None] = (-1, None)
    for name in fs.list_dirs(spark, state_dir):
        if not name.startswith("block="):
            continue
        block = int(name[len("block="):].split("-")[0])
        path = f"{state_dir.rstrip('/')}/{name}"
        if block > best[0] and fs.committed(spark, path):
            best = (block, path)
    return best


def recursive_forecast_stepwise(spark: SparkSession, panel: DataFrame, registry: DataFrame,
                                first_date: dt.date, horizon: int, state_dir: str,
                                features: FeatureSpec = DEFAULT_FEATURES, spec: PanelSpec = SPEC,
                                hook: FeatureHook | None = None, hook_lookback: int | None = None,
                                block_days: int | None = None, stop_after_block: int | None = None,
                                scorer: Scorer | None = None) -> DataFrame:
    """Forecast block by block, persisting the state table after each finished block.

    ``state_dir`` (on a shared file system) holds one Parquet state per
    finished block. A rerun with the same inputs and ``state_dir`` starts after
    the last finished block, so an interrupted job resumes where it stopped;
    every block reads the previous state from storage, which also cuts the
    lineage so the plan stays small.

    ``hook`` runs on the whole state (with features) before every block. It
    may read any column, so by default the history is kept whole and blocks
    are single days; a hook that reads at most ``hook_lookback`` rows back lets
    the history be trimmed. Without a hook, blocks are ``min(lags)`` days,
    which gives the same result as day by day since no row of a block can see
    another row of the same block.

    ``scorer`` replaces the registry's linear models with any model: it gets
    the block's rows with their features and returns them with a
    ``PREDICTION`` column (for example a ``mapInPandas`` batch predictor or an
    MLlib model's ``transform``). The registry still decides which segments
    are forecast.

    ``stop_after_block`` ends the run early (after persisting that block) and
    returns ``None``; it exists to exercise resuming.
    """
    models, names = model_table(registry, features)
    last_date = first_date + dt.timedelta(days=horizon - 1)
    if hook is None:
        lookback, block = features.lookback, block_days or features.block
    else:
        lookback = None if hook_lookback is None else max(hook_lookback, features.lookback)
        block = block_days or 1
    if block > features.block:
        raise ValueError(f"blocks longer than {features.block} days would use unknown targets")

    is_h = (F.col(spec.date) >= F.lit(first_date)) & (F.col(spec.date) <= F.lit(last_date))
    finished, finished_path = _last_finished_block(spark, state_dir)
    attempt = uuid.uuid4().hex[:8]
    n_blocks = -(-horizon // block)
    if finished_path is not None:
        state = spark.read.parquet(finished_path)
    else:
        rows = trim_history(_modelled_rows(panel, models, last_date, spec), first_date, lookback, spec)
        # Stored targets on forecast dates are never read.
        state = rows.withColumn(spec.target, F.when(is_h, F.lit(None).cast("double")).otherwise(F.col(spec.target)))
    columns = state.columns
    model_side = models.withColumnRenamed("cluster_id", spec.segment).select(
        spec.segment, "intercept", "_w", "_imp")

    for b in range(finished + 1, n_blocks):
        lo = first_date + dt.timedelta(days=b * block)
        hi = min(last_date, lo + dt.timedelta(days=block - 1))
        in_block = (F.col(spec.date) >= F.lit(lo)) & (F.col(spec.date) <= F.lit(hi))
        featured = with_features(state, features, spec)
        if hook is not None:
            featured = hook(featured)
        if scorer is None:
            scored = featured.join(model_side, spec.segment, "inner")
            new_target = F.when(in_block, linear_prediction(names)).otherwise(F.col(spec.target))
            nxt = scored.select(*[new_target.cast("double").alias(c) if c == spec.target else F.col(c)
                                  for c in columns])
        else:
            # Rows outside the block pass through; the block's rows take the scorer's prediction.
            scored = scorer(featured.filter(in_block))
            predicted = scored.select(*[F.col("PREDICTION").cast("double").alias(c) if c == spec.target
                                        else F.col(c) for c in columns])
            nxt = state.filter(~in_block).select(*columns).unionByName(predicted)
        path = _state_path(state_dir, b, attempt)
        nxt.write.mode("errorifexists").parquet(path)
        state = spark.read.parquet(path)
        if stop_after_block is not None and b >= stop_after_block:
            return None

    hz_rows = state.filter(is_h)
    out = hz_rows.join(models.withColumnRenamed("cluster_id", spec.segment)
                     .select(spec.segment, "deployment_id"), spec.segment, "inner")
    return out.select(
        F.col(spec.key).alias("SKU"), F.col(spec.date).alias("Date"), F.col(spec.target).alias("Qty_predicted"),
        F.col(spec.actuals).alias("Qty_actuals"), F.col(spec.segment).alias("cluster_id"), "deployment_id",
    )
