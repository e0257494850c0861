"""Registry, scoring and forecasting jobs over the daily panel."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import forecast_calendar as calendar_frame
from panelcast.functions.calendar import lead_day
from panelcast.operators import features as feat
from panelcast.operators import forecast as fc
from panelcast.operators import panel as pn
from panelcast.operators import registry as rg
from panelcast.operators import scoring as sc
from panelcast.operators.apply import SegmentPass, union_by_name, union_by_position
from panelcast.operators.apply import per_segment_apply as apply_per_segment
from panelcast.operators.metrics import error_summary
from panelcast.operators.ranks import exact_quantiles
from panelcast.operators.sales import daily_sales
from panelcast.plans.common import (
    FIRST_DATE, LONG_HORIZON, SHORT_HORIZON, SLICE_DATE, forecast_panel, output_folder, panel, registry, settings, write_and_read,
)
from panelcast.session import table_folder
from panelcast.sources import fs
from panelcast.sources.csv_io import latest_predictions, parse_prediction_files
from panelcast.sources.formats import committed_versions, publish_version, read_version
from panelcast.sources.settings import setting_date, setting_int, settings_dict
from panelcast.sources.tables import read_table, with_nan_as_null
from panelcast.spec import DEFAULT_FEATURES, STRICT, PanelSpec

STRICT_FEATURES = DEFAULT_FEATURES.with_mode(STRICT)


# --- registry ---------------------------------------------------------------------------------

def registry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows that break a rule (segment text, duplicates, aligned lists, known features)."""
    return rg.registry_issues(registry(spark, data_dir))


def first_deployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry row with the smallest integer segment, as the one-segment jobs use."""
    return rg.first_deployment(registry(spark, data_dir))


def model_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct panel segment, its registered model's ids, kind, coefficients and feature mode."""
    return rg.model_lookup(read_table(spark, data_dir, "demand_panel"), registry(spark, data_dir))


def model_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean panel row with the ids of its segment's model; rows without a model drop out."""
    routed = rg.route_models(panel(spark, data_dir), registry(spark, data_dir))
    return routed.select("SKU", "Date", "cluster_id", "id", "deployment_id")


def run_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registry run label split into name, segment text, integer segment and run time."""
    return rg.run_labels(registry(spark, data_dir))


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast dates from the run settings' winning ``first_date`` and ``horizon``."""
    values = settings_dict(settings(spark, data_dir))
    return calendar_frame(spark, setting_date(values, "first_date", FIRST_DATE),
                          setting_int(values, "horizon", SHORT_HORIZON))


# --- scoring ----------------------------------------------------------------------------------

def score_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean panel row with its partial features and its segment model's PREDICTION."""
    return sc.score_panel(panel(spark, data_dir), registry(spark, data_dir))


def score_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch scores of the clean panel: Date, SKU, Item and Qty_PREDICTION only."""
    featured = feat.feature_grid(panel(spark, data_dir))
    return sc.score_passthrough(featured, registry(spark, data_dir), ["Date", "SKU", "Item"])


def score_callable(spark: SparkSession, data_dir: str, day: dt.date = SLICE_DATE) -> DataFrame:
    """One day's slice scored through a batch-predict function (here the registry's linear models)."""
    models = rg.usable_registry(registry(spark, data_dir)).select("cluster_id", *sc.MODEL_COLUMNS)
    rows = pn.day_slice(feat.feature_grid(panel(spark, data_dir)), day)
    return sc.score_with_callable(rows.join(models, "cluster_id"), sc.predict_linear, ["SKU", "Date"])


def _first_segment_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    reg = registry(spark, data_dir)
    segment = rg.first_segment(reg)
    rows = panel(spark, data_dir).filter(F.col("cluster_id") == F.lit(segment))
    return rows, reg


def score_first_segment_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the first registered segment, all columns kept, features and prediction appended."""
    rows, reg = _first_segment_rows(spark, data_dir)
    return sc.score_panel(rows, reg)


def score_first_segment_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch scores of the first registered segment with strict means; writes the scores table."""
    rows, reg = _first_segment_rows(spark, data_dir)
    scores = sc.score_passthrough(feat.feature_grid(rows, STRICT_FEATURES), reg, ["Date", "SKU", "Item"],
                                  STRICT_FEATURES)
    return write_and_read(scores, f"{output_folder(spark, 'scores')}/scores")


# --- forecasts --------------------------------------------------------------------------------

def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day recursive forecast with partial means: SKU, Date, segment and predicted Qty."""
    rows = forecast_panel(spark, data_dir, FIRST_DATE, _last(FIRST_DATE, SHORT_HORIZON))
    out = fc.recursive_forecast(rows, registry(spark, data_dir), FIRST_DATE, SHORT_HORIZON)
    return out.select("SKU", "Date", "cluster_id", "Qty_predicted")


def _last(first: dt.date, horizon: int) -> dt.date:
    return first + dt.timedelta(days=horizon - 1)


def forecast_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day forecast with partial means, unordered (the shared core of the 7-day jobs)."""
    rows = forecast_panel(spark, data_dir, FIRST_DATE, _last(FIRST_DATE, SHORT_HORIZON))
    return fc.recursive_forecast(rows, registry(spark, data_dir), FIRST_DATE, SHORT_HORIZON)


def forecast_28d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-eight-day forecast with strict means, unordered (the shared core of the 28-day jobs)."""
    rows = forecast_panel(spark, data_dir, FIRST_DATE, _last(FIRST_DATE, LONG_HORIZON))
    return fc.recursive_forecast(rows, registry(spark, data_dir), FIRST_DATE, LONG_HORIZON, STRICT_FEATURES)


def forecast_7d_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day forecast, written as the forecast table and returned sorted by SKU and Date."""
    table = write_and_read(forecast_7d(spark, data_dir), f"{output_folder(spark, 'forecast_7d')}/forecast")
    return table.orderBy("SKU", "Date")


def forecast_28d_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-eight-day forecast with strict means, written as the forecast table."""
    return write_and_read(forecast_28d(spark, data_dir), f"{output_folder(spark, 'forecast_28d')}/forecast")


def forecast_all_segments_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled entry point: horizon and cutoff from the run settings, all segments in one job.

    Each run writes a new version of the forecast table; readers take the
    latest committed version, so a rerun replaces the previous run.
    """
    values = settings_dict(settings(spark, data_dir))
    first = setting_date(values, "first_date", FIRST_DATE)
    horizon = setting_int(values, "horizon", SHORT_HORIZON)
    rows = forecast_panel(spark, data_dir, first, _last(first, horizon))
    out = fc.recursive_forecast(rows, registry(spark, data_dir), first, horizon)
    table = table_folder(spark, "forecast_all_segments")
    publish_version(out, table)
    return read_version(spark, table).orderBy("SKU", "Date")


def forecast_restart_resume(spark: SparkSession, data_dir: str, stop_after_day: int | None = None) -> DataFrame | None:
    """The 28-day strict forecast as a job that goes on where an earlier, interrupted one stopped.

    Every finished day is saved in a folder that depends on the input files
    only, so any later session finds it. A job started again after completion
    changes nothing. The forecast table is written once, at the end.
    ``stop_after_day`` (0 is the first) ends the job early and returns None.
    """
    stored = [read_table(spark, data_dir, name) for name in ("demand_panel", "model_deployments")]
    state = table_folder(spark, f"forecast_days/{fs.fingerprint(spark, [p for df in stored for p in df.inputFiles()])}")
    done = fc.recursive_forecast_stepwise(
        spark, forecast_panel(spark, data_dir, FIRST_DATE, _last(FIRST_DATE, LONG_HORIZON)), registry(spark, data_dir),
        FIRST_DATE, LONG_HORIZON, state, STRICT_FEATURES, block_days=1, stop_after_block=stop_after_day)
    if done is None:
        return None
    table = f"{state}-forecast"
    if not committed_versions(spark, table):
        publish_version(done, table)
    return read_version(spark, table)


def forecast_segment_overwrite(spark: SparkSession, data_dir: str, segments: tuple[int, ...] = (0,)) -> DataFrame:
    """Rerun the 7-day forecast for ``segments`` and replace only their rows in the forecast table.

    The table is partitioned by segment; the rerun writes with dynamic
    partition overwrite, so partitions of other segments are untouched and
    rerunning any number of times gives the same table.
    """
    table = f"{output_folder(spark, 'forecast_overwrite')}/forecast"
    forecast_7d(spark, data_dir).write.partitionBy("cluster_id").parquet(table)
    rows = forecast_panel(spark, data_dir, FIRST_DATE, _last(FIRST_DATE, SHORT_HORIZON))
    chosen = rows.filter(F.col("cluster_id").isin(list(segments)))
    reg = registry(spark, data_dir)
    rerun = fc.recursive_forecast(chosen, reg, FIRST_DATE, SHORT_HORIZON)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rerun.write.mode("overwrite").partitionBy("cluster_id").parquet(table)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return spark.read.parquet(table).select("SKU", "Date", "Qty_predicted", "Qty_actuals", "cluster_id",
                                           "deployment_id")


def non_negative_history(df: DataFrame) -> DataFrame:
    """Feature hook: demand features never see negative quantities (returns count as no sale).

    It recomputes the target-derived features from the clipped target, so it
    also applies to predictions fed back during the forecast.
    """
    # Only negative values are clipped; a missing target stays missing.
    clipped = df.withColumn("_qty_raw", F.col("Qty")).withColumn(
        "Qty", F.when(F.col("Qty") < 0, F.lit(0.0)).otherwise(F.col("Qty")))
    rebuilt = feat.with_features(clipped, DEFAULT_FEATURES)
    return rebuilt.withColumn("Qty", F.col("_qty_raw")).drop("_qty_raw")


def forecast_custom_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day forecast with a feature hook run before every forecast day (here: non-negative history)."""
    state = f"{output_folder(spark, 'forecast_hook')}/state"
    rows = forecast_panel(spark, data_dir, FIRST_DATE, _last(FIRST_DATE, SHORT_HORIZON))
    return fc.recursive_forecast_stepwise(spark, rows, registry(spark, data_dir), FIRST_DATE, SHORT_HORIZON, state,
                                          hook=non_negative_history, hook_lookback=DEFAULT_FEATURES.lookback)


def forecast_accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the 28-day forecast against actuals per segment: rows, MAE, RMSE, bias."""
    return error_summary(forecast_28d(spark, data_dir), ["cluster_id"])


def forecast_error_by_lead_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the 28-day forecast by days ahead, showing how recursion degrades accuracy."""
    fcst = forecast_28d(spark, data_dir).withColumn("lead", lead_day(F.col("Date"), FIRST_DATE))
    return error_summary(fcst, ["lead"], bias=False)


def service_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring service's predictions parsed from their CSV bodies, latest file per SKU and date."""
    rows, _ = parse_prediction_files(read_table(spark, data_dir, "prediction_files"))
    return latest_predictions(rows)


def forecast_vs_service_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 28-day forecast beside the service's latest prediction for each row, with their difference."""
    fcst = forecast_28d(spark, data_dir)
    svc = service_predictions(spark, data_dir).select("SKU", "Date", F.col("Qty_PREDICTION").alias("service_prediction"))
    joined = fcst.join(svc, ["SKU", "Date"], "left")
    return joined.select("SKU", "Date", "Qty_predicted", "service_prediction",
                         (F.col("Qty_predicted") - F.col("service_prediction")).alias("diff"))


def prediction_writeback(spark: SparkSession, data_dir: str, day: dt.date = FIRST_DATE) -> DataFrame:
    """Write one day's service predictions into the panel target; other dates keep theirs."""
    preds = service_predictions(spark, data_dir).filter(F.col("Date") == F.lit(day)).select(
        "SKU", "Date", F.col("Qty_PREDICTION").alias("_pred"))
    pnl = panel(spark, data_dir)
    joined = pnl.join(preds, ["SKU", "Date"], "left")
    qty = F.when(F.col("Date") == F.lit(day), F.col("_pred")).otherwise(F.col("Qty"))
    return joined.select(*[qty.alias(c) if c == "Qty" else F.col(c) for c in pnl.columns])


def recursive_backtest(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2018, 9, 3),
                       horizon: int = LONG_HORIZON) -> DataFrame:
    """Recursive 28-day backtest over the last history days, with the error of a naive lag-7 forecast beside it."""
    history = forecast_panel(spark, data_dir, first, FIRST_DATE - dt.timedelta(days=1))
    scored = backtest_rows(history, registry(spark, data_dir), first, horizon)
    err = F.col("Qty_predicted") - F.col("Qty")
    errors = scored.groupBy("cluster_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"))
    naive = feat.lag_features(history).filter(F.col("Date").between(first, _last(first, horizon))).groupBy("cluster_id").agg(
        F.avg(F.abs(F.col("lag_7") - F.col("Qty"))).alias("naive_mae"))
    return errors.join(naive, "cluster_id", "left")


def backtest_rows(history: DataFrame, models: DataFrame, first: dt.date, horizon: int,
                  spec: PanelSpec = fc.SPEC) -> DataFrame:
    """Rows of ``horizon`` known days with their stored Qty and what a recursive forecast would have said."""
    # The forecast never reads targets from ``first`` on, so the stored ones pass through it as actuals.
    out = fc.recursive_forecast(history.withColumn("actuals", F.col("Qty")), models, first, horizon, spec=spec)
    return out.withColumnRenamed("Qty_actuals", "Qty").filter("Qty is not null")


def forecast_intervals(spark: SparkSession, data_dir: str, first_backtest: dt.date = dt.date(2018, 9, 3)) -> DataFrame:
    """The 28-day forecast with an 80 % range from the errors of the same models, segment and lead day in a backtest."""
    models = registry(spark, data_dir)
    rows = forecast_panel(spark, data_dir, first_backtest, _last(FIRST_DATE, LONG_HORIZON))
    history = rows.filter(F.col("Date") < F.lit(FIRST_DATE))
    errors = backtest_rows(history, models, first_backtest, LONG_HORIZON).select(
        "cluster_id", lead_day(F.col("Date"), first_backtest).alias("lead"), (F.col("Qty") - F.col("Qty_predicted")).alias("error"))
    ranges = exact_quantiles(errors, ["cluster_id", "lead"], "error", {"p10": 0.1, "p90": 0.9})
    out = fc.recursive_forecast(rows, models, FIRST_DATE, LONG_HORIZON).withColumn("lead", lead_day(F.col("Date"), FIRST_DATE))
    return out.join(ranges, ["cluster_id", "lead"], "left").select(
        "SKU", "Date", "cluster_id", "lead", "Qty_predicted", (F.col("Qty_predicted") + F.col("p10")).alias("lower"),
        (F.col("Qty_predicted") + F.col("p90")).alias("upper"))


def forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly totals of the 28-day forecast: over everything, per store, and per item over all stores."""
    rows = forecast_panel(spark, data_dir, FIRST_DATE, _last(FIRST_DATE, LONG_HORIZON))
    out = fc.recursive_forecast(rows, registry(spark, data_dir), FIRST_DATE, LONG_HORIZON, STRICT_FEATURES)
    places = rows.filter(F.col("Date") >= F.lit(FIRST_DATE)).select("SKU", "Date", "Store", "Item")
    week = F.floor((lead_day(F.col("Date"), FIRST_DATE) - 1) / 7).cast("int") + 1
    # One row per series and week first: the levels then add up and count those.
    series = out.join(places, ["SKU", "Date"]).groupBy(week.alias("week"), "Store", "Item", "SKU").agg(
        F.sum("Qty_predicted").alias("Qty_predicted"))
    levels = series.groupingSets([["week"], ["week", "Store"], ["week", "Item"]], "week", "Store", "Item").agg(
        F.grouping_id().alias("left_out"), F.sum("Qty_predicted").alias("Qty_predicted"), F.count_distinct("SKU").alias("n_series"))
    # grouping_id has a bit for each of week, Store and Item that a level leaves out.
    level = F.element_at(F.create_map(F.lit(3), F.lit("total"), F.lit(1), F.lit("store"), F.lit(2), F.lit("item")),
                         F.col("left_out").cast("int"))
    return levels.select(level.alias("level"), "week", "Store", "Item", "Qty_predicted", "n_series")


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales history and the seven days forecast after it in one table, columns matched by position."""
    history = panel(spark, data_dir, until=FIRST_DATE - dt.timedelta(days=1)).select("SKU", "Date", "Qty", "cluster_id")
    coming = forecast_7d(spark, data_dir).select("SKU", "Date", "Qty_predicted", "cluster_id")
    return union_by_position([history, coming])


def next_cycle_panel(panel: DataFrame, daily: DataFrame, first: dt.date, last: dt.date, horizon: int) -> DataFrame:
    """Turn a finished forecast window into history, and add the rows of the next one.

    From ``first`` to ``last`` the target becomes the day's sales, 0 without
    any. Every series with a row and a segment on ``last`` gets one row for
    each of the ``horizon`` days after it; everything but key, date and segment
    is null there.
    """
    sold = daily.select("SKU", "Date", F.col("qty").alias("_sold"))
    known = panel.filter(F.col("Date") <= F.lit(last)).join(sold, ["SKU", "Date"], "left").withColumn(
        "Qty", F.when(F.col("Date") >= F.lit(first), F.coalesce("_sold", F.lit(0.0))).otherwise(F.col("Qty")))
    days = F.sequence(F.lit(last + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=horizon)))
    coming = panel.filter((F.col("Date") == F.lit(last)) & F.col("cluster_id").isNotNull()).select(
        "SKU", "cluster_id", F.explode(days).alias("Date"))
    return union_by_name([known.select(panel.columns), coming])


def forecast_next_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the sales of the last window into the history and forecast the seven days after it.

    The result becomes the new version of the table that the setting
    ``output_table`` names; readers of that name see the latest complete one.
    """
    last = _last(FIRST_DATE, LONG_HORIZON)
    daily = daily_sales(read_table(spark, data_dir, "pos_lines"))
    rows = next_cycle_panel(forecast_panel(spark, data_dir, FIRST_DATE, last), daily, FIRST_DATE, last, SHORT_HORIZON)
    out = fc.recursive_forecast(rows, registry(spark, data_dir), last + dt.timedelta(days=1), SHORT_HORIZON)
    name = settings_dict(settings(spark, data_dir)).get("output_table") or "forecast_next_cycle"
    table = table_folder(spark, name.strip())
    publish_version(out.select("SKU", "Date", "Qty_predicted", "cluster_id", "deployment_id"), table)
    return read_version(spark, table)


# --- per-segment work ---------------------------------------------------------------------------

def union_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One table of the stored rows of all segments, gathered by column name from a table per segment.

    The rows are first written with one folder per segment, in one pass however
    many there are; the parts are read back together, matched by name.
    """
    rows = read_table(spark, data_dir, "demand_panel").filter(F.col("cluster_id").isNotNull())
    folder = f"{output_folder(spark, 'segments')}/rows"
    rows.write.partitionBy("cluster_id").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder).select(rows.columns)


def demand_spread(cutoff: dt.date) -> list[SegmentPass]:
    """A segment's history before ``cutoff``: its size, its mean, and how often the model's usual error is exceeded."""
    def history(rows: pd.DataFrame) -> pd.Series:
        return rows.loc[rows["Date"] < cutoff, "Qty"].dropna()

    def size_and_sum(rows: pd.DataFrame, model: dict, before: None) -> tuple[int, float]:
        values = history(rows)
        return len(values), float(values.sum())

    def outside(rows: pd.DataFrame, model: dict, before: tuple[int, float | None]) -> int:
        values = history(rows)
        return int(((values - before[1]).abs() > model["validation_rmse"]).sum()) if len(values) else 0

    return [
        SegmentPass(size_and_sum, lambda a, b: (a[0] + b[0], a[1] + b[1]),
                    lambda total, model, before: (total[0], total[1] / total[0] if total[0] else None)),
        SegmentPass(outside, lambda a, b: a + b, lambda total, model, before: {
            "cluster_id": model["cluster_id"], "deployment_id": model["deployment_id"], "n_rows": before[0],
            "mean_qty": before[1], "n_outside": total}),
    ]


def per_segment_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean and spread of every modelled segment's history, by a function applied to the whole segment."""
    rows = panel(spark, data_dir).select("Date", "Qty", "cluster_id")
    return apply_per_segment(rows, registry(spark, data_dir), demand_spread(FIRST_DATE),
                             "cluster_id int, deployment_id string, n_rows long, mean_qty double, n_outside long")


# --- jobs keyed by store and item ---------------------------------------------------------------

ITEM_SPEC = PanelSpec(key="store_item")


def _item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of all stores, to be cleaned with ``(Store, Item, Date)`` as the key.

    Within a store an item is one series; rows whose SKU text differs but
    share store, item and date are repeats or conflicts of that key.
    """
    raw = read_table(spark, data_dir, "demand_panel").filter("Store is not null and Item is not null")
    rows = with_nan_as_null(raw, ["Qty", "actuals", "RetailPrc"])
    return rows.drop("SKU").withColumn(ITEM_SPEC.key, F.struct("Store", "Item"))


def forecast_7d_item_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day forecast with series keyed by store and item, partial means, sorted by store, item and date."""
    stored = _item_rows(spark, data_dir).filter(F.col("Date") <= F.lit(_last(FIRST_DATE, SHORT_HORIZON)))
    rows = pn.clean_panel(pn.recent_rows(stored, FIRST_DATE, DEFAULT_FEATURES.lookback, ITEM_SPEC), ITEM_SPEC)
    out = fc.recursive_forecast(rows, registry(spark, data_dir), FIRST_DATE, SHORT_HORIZON, spec=ITEM_SPEC)
    return out.select("SKU.Store", "SKU.Item", *[c for c in out.columns if c != "SKU"]).orderBy("Store", "Item", "Date")


def score_batch_item_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch scores of the first registered segment in all stores, keyed by store and item, strict means."""
    reg = registry(spark, data_dir)
    rows = pn.clean_panel(_item_rows(spark, data_dir), ITEM_SPEC).filter(F.col("cluster_id") == F.lit(rg.first_segment(reg)))
    featured = feat.feature_grid(rows, STRICT_FEATURES, ITEM_SPEC)
    return sc.score_passthrough(featured, reg, ["Date", "Store", "Item"], STRICT_FEATURES, spec=ITEM_SPEC)
