"""Panel jobs: scans, filters, validation, features and data-quality reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import features as feat
from panelcast.operators import panel as pn
from panelcast.operators import point_in_time, segments
from panelcast.operators.ranks import distribution_distance
from panelcast.operators.training import training_rows
from panelcast.plans.common import FIRST_DATE, LONG_HORIZON, SLICE_DATE, output_folder, panel
from panelcast.sources.tables import read_modelling_rows, read_panel, read_table, with_nan_as_null
from panelcast.spec import DEFAULT_FEATURES, FLAG_COLUMNS, STRICT

TRAINING_COLUMNS = [
    "RetailPrc", "Item", "Qty", "OnAd", "FrontPg", "Display", "onD5X", "onBXG", "onMega", "onMB", "onDC", "onFFD",
    "Store", "Cat", "Date", "cluster_id", *DEFAULT_FEATURES.names,
]


def panel_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw panel with its declared schema; NaN targets, actuals and prices read as null."""
    return read_panel(spark, data_dir)


def panel_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report of the raw panel; also writes the clean panel and the quarantine table.

    The returned frame is the quarantine table. Row counts (kept, collapsed,
    quarantined) are recorded as a one-row ``counts`` table beside it.
    """
    raw = read_panel(spark, data_dir)
    folder = output_folder(spark, "panel_validation")
    clean = pn.clean_panel(raw)
    clean.write.parquet(f"{folder}/clean_panel")
    bad = pn.quarantine(raw)
    bad.write.parquet(f"{folder}/quarantine")
    kept = spark.read.parquet(f"{folder}/clean_panel")
    quarantined = spark.read.parquet(f"{folder}/quarantine")
    n_stored = raw.count()
    n_kept = kept.count()
    n_quarantined = quarantined.agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]
    counts = spark.createDataFrame(
        [(n_stored, n_kept, n_stored - n_kept - n_quarantined, n_quarantined)],
        "n_stored bigint, n_kept bigint, n_collapsed bigint, n_quarantined bigint")
    counts.write.parquet(f"{folder}/counts")
    return quarantined


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling rows projected to the 36 training columns, in training order."""
    return read_table(spark, data_dir, "modelling_rows").select(*TRAINING_COLUMNS)


def segment_filter(spark: SparkSession, data_dir: str, segment: int = 0) -> DataFrame:
    """Stored panel rows of one segment (default 0); null segments match none."""
    return pn.segment_filter(read_table(spark, data_dir, "demand_panel"), segment)


def horizon_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored panel rows on the 28 forecast dates, stray later rows excluded."""
    return pn.horizon_filter(read_table(spark, data_dir, "demand_panel"), FIRST_DATE, LONG_HORIZON)


def history_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored panel rows from 59 days before to 28 days after the cutoff (opt-in trim)."""
    return pn.history_window(read_table(spark, data_dir, "demand_panel"), FIRST_DATE, 59, 28)


def forecast_day_slice(spark: SparkSession, data_dir: str, day: dt.date = SLICE_DATE) -> DataFrame:
    """Rows of one date with features built over all earlier rows of their series."""
    return pn.day_slice(feat.feature_grid(panel(spark, data_dir)), day)


def feature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 lag and partial rolling-mean features on every clean panel row with a segment."""
    return feat.feature_grid(panel(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-ordered lags of the target at 3, 7, 14 and 28 rows per series."""
    return feat.lag_features(panel(spark, data_dir))


def rolling_mean_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial rolling means of each lag (nulls skipped) per series."""
    return feat.rolling_means(panel(spark, data_dir))


def rolling_mean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict rolling means of each lag (null unless the window is complete) per series."""
    return feat.rolling_means(panel(spark, data_dir), DEFAULT_FEATURES.with_mode(STRICT))


def lag_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags of every delivered row in the order of delivery, not of the date; rows delivered twice count once.

    The order is the delivery number that each row carries, so it does not depend on how the rows are stored.
    """
    rows = with_nan_as_null(read_table(spark, data_dir, "delivered_rows")).dropDuplicates()
    out = feat.lag_by_order(rows, "row_no")
    return out.select("SKU", "Date", "cluster_id", "row_no", "Qty", *DEFAULT_FEATURES.lag_names)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training inputs built from only what had been delivered at the time, so corrections don't leak into backtests."""
    return point_in_time.point_in_time_features(with_nan_as_null(read_table(spark, data_dir, "delivered_rows")))


def segment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all series into six demand segments by their sales before the forecast starts."""
    return segments.segment_series(panel(spark, data_dir, until=FIRST_DATE - dt.timedelta(days=1)))


def panel_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU: history span, rows present and days missing, since lags count rows."""
    return pn.gap_report(panel(spark, data_dir), FIRST_DATE)


def segment_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs whose segment changes over time, with how often and when first."""
    return pn.segment_changes(panel(spark, data_dir))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the models' inputs of the last four weeks differ from those they learned from, per segment and feature."""
    inputs = ["RetailPrc", *FLAG_COLUMNS, *DEFAULT_FEATURES.names]
    learned = training_rows(read_modelling_rows(spark, data_dir), FIRST_DATE)
    history = panel(spark, data_dir, until=FIRST_DATE - dt.timedelta(days=1))
    recent = feat.feature_grid(history).filter(F.col("Date") >= F.lit(FIRST_DATE - dt.timedelta(days=LONG_HORIZON)))
    rounded = [F.round(F.col(c).cast("double"), 6).alias(c) for c in inputs]
    found = distribution_distance(learned.select("cluster_id", *rounded), recent.select("cluster_id", *rounded),
                                  ["cluster_id"], inputs)
    return found.withColumnsRenamed({"null_first": "null_train", "null_second": "null_recent"})


def distinct_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null segments of the modelling rows."""
    rows = read_table(spark, data_dir, "modelling_rows").select("cluster_id")
    return rows.filter(F.col("cluster_id").isNotNull()).distinct()


def approx_series_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct SKUs per segment (HyperLogLog++, 2% relative standard error)."""
    rows = read_table(spark, data_dir, "demand_panel").select("cluster_id", "SKU")
    return rows.filter(F.col("cluster_id").isNotNull()).groupBy("cluster_id").agg(
        F.approx_count_distinct("SKU", rsd=0.02).cast("bigint").alias("n_series"))


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of history demand per segment."""
    rows = panel(spark, data_dir).filter(
        (F.col("Date") < F.lit(FIRST_DATE)) & F.col("Qty").isNotNull() & F.col("cluster_id").isNotNull())
    q = F.percentile_approx("Qty", [0.5, 0.9, 0.99], 10000)
    return rows.groupBy("cluster_id").agg(q.alias("_q")).select(
        "cluster_id", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99"))
