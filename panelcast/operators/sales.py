"""Point-of-sale lines to daily sales, and merging them into the panel's actuals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.calendar import utc_day

DAILY_COLUMNS = ("SKU", "Date", "qty", "n_lines", "revenue")


def unique_lines(lines: DataFrame) -> DataFrame:
    """Replayed deliveries (same ``line_id``) count once.

    Copies are whole-row repeats, so one aggregation keyed by the sale day and
    line collapses them map-side before any shuffle.
    """
    day = utc_day("sold_at")
    return lines.groupBy("SKU", day.alias("Date"), "line_id").agg(
        F.first("qty").alias("qty"), F.first("unit_price").alias("unit_price"), F.first("Store").alias("Store"),
        F.first("arrived_at").alias("arrived_at"), F.first("sold_at").alias("sold_at"))


def daily_sales(lines: DataFrame) -> DataFrame:
    """One row per (SKU, UTC sale day): quantity (returns negative), line count, revenue.

    Revenue skips lines without a price; it is null when no line has one.
    """
    unique = unique_lines(lines)
    return unique.groupBy("SKU", "Date").agg(
        F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("qty") * F.col("unit_price")).alias("revenue"), F.max("Store").alias("Store"))


def upsert_actuals(panel: DataFrame, daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Merge daily totals dated ``first..last`` into the panel's ``actuals``.

    Matching (SKU, Date) rows take the new total; other panel rows keep their
    actuals; totals without a panel row are inserted with SKU, Date, actuals
    and Store only. Applying the same totals twice gives the same table.
    """
    updates = daily.filter((F.col("Date") >= F.lit(first)) & (F.col("Date") <= F.lit(last))).select(
        "SKU", "Date", F.col("qty").alias("_new"), F.col("Store").alias("_store"))
    merged = panel.join(updates, ["SKU", "Date"], "full_outer")
    out = []
    for c in panel.columns:
        if c == "actuals":
            out.append(F.coalesce(F.col("_new"), F.col("actuals")).alias("actuals"))
        elif c == "Store":
            out.append(F.coalesce(F.col("Store"), F.col("_store")).alias("Store"))
        else:
            out.append(F.col(c))
    return merged.select(*out)
