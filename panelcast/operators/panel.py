"""Panel cleaning, validation and the row filters the forecasting jobs apply.

The panel is long format: one row per series key and day. Duplicate keys make
lags nondeterministic, so every job works on the *clean* panel: exact repeats
collapse to one row and keys with conflicting rows are dropped (and reported by
:func:`quarantine`).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import reliable_checkpoint
from panelcast.spec import PanelSpec

SPEC = PanelSpec()
ROWS_PER_TASK = 200_000  # rows that one task sorts, about; 50 to 100 MB with their features


def _payload(df: DataFrame, spec: PanelSpec) -> list[str]:
    return [c for c in df.columns if c not in (spec.key, spec.date)]


def clean_panel(df: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    """One row per ``(key, date)``: exact repeats collapse, conflicting keys drop out.

    One sort by key and date puts the rows of a date side by side. A date whose
    neighbours all agree keeps its first row, any other is dropped. Nothing is
    hashed in memory in front of the shuffle, where nearly all rows differ. The
    windows hash-partition by key, which already satisfies the per-series
    ``(segment, key)`` windows and groupings downstream, so features and
    forecasts add no further shuffle. Rows with a null key or date are left out.

    The rows are counted first, so that a larger panel is dealt to more tasks
    instead of larger ones.
    """
    rows = df.filter(F.col(spec.key).isNotNull() & F.col(spec.date).isNotNull())
    tasks = -(-df.count() // ROWS_PER_TASK)
    if tasks > 1:
        rows = rows.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), spec.key)
    by_date = Window.partitionBy(spec.key).orderBy(spec.date)
    peers = by_date.rangeBetween(Window.currentRow, Window.currentRow)
    counted = rows.withColumns({
        "_n": F.count(F.lit(1)).over(peers), "_repeats": F.coalesce(F.lag(spec.date).over(by_date) == F.col(spec.date), F.lit(False))})
    payload = F.when(F.col("_n") > 1, F.struct(*_payload(df, spec)))  # most dates have one row and nothing to compare
    judged = counted.withColumns({"_least": F.min(payload).over(peers), "_most": F.max(payload).over(peers)})
    return judged.filter(~F.col("_repeats") & F.col("_least").eqNullSafe(F.col("_most"))).select(*df.columns)


def recent_rows(df: DataFrame, first_date: dt.date, lookback: int, spec: PanelSpec = SPEC) -> DataFrame:
    """The raw rows that a forecast from ``first_date`` on depends on; clean them next.

    Every series with a row on or after that date keeps at least its last
    ``lookback`` clean rows before it. Twice as many days hold them for most
    series. Keys for which that is not certain keep all their rows, so gaps,
    late starts and changes of segment cost time, but no history.
    """
    day, segment = F.col(spec.date), F.col(spec.segment)
    start = F.lit(first_date - dt.timedelta(days=2 * lookback))
    before, ago = day < F.lit(first_date), F.datediff(F.lit(first_date), day) - 1
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (ago % 64).cast("int"))
    words = [F.bit_or(F.when(before & segment.isNotNull() & (F.floor(ago / 64) == k), bit)) for k in range(-(-2 * lookback // 64))]
    days = reduce(Column.__add__, [F.bit_count(F.coalesce(word, F.lit(0).cast("long"))) for word in words])
    # Of d days with n rows in all, at least 2 d - n have a single row, which is clean.
    certain = (2 * days - F.count_if(before) >= lookback) & (F.min(segment) == F.max(segment))
    keys = df.filter(day >= start).groupBy(spec.key).agg(
        F.max(day).alias("_last"), F.coalesce(certain, F.lit(False)).alias("_certain"))
    short = reliable_checkpoint(keys.filter(~F.col("_certain") & (F.col("_last") >= F.lit(first_date))).select(spec.key))
    older = df.filter(day < start).join(short, spec.key, "left_semi").select(df.columns)
    return df.filter(day >= start).unionByName(older)


def quarantine(df: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    """Groups of raw rows that cannot be used: conflicting keys and null keys.

    ``n_rows`` counts stored rows and ``n_distinct`` distinct rows of the group
    (NaN equals NaN, as Spark's grouping normalises it).
    """
    row = F.struct(*[F.col(c) for c in _payload(df, spec)])
    null_key = F.col(spec.key).isNull() | F.col(spec.date).isNull()
    # Count distinct rows with a two-level aggregation so map-side combining still applies.
    per_row = df.groupBy(spec.key, spec.date, row.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    groups = per_row.groupBy(spec.key, spec.date).agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return (
        groups.withColumn("reason", F.when(null_key, F.lit("null_key")).when(F.col("n_distinct") > 1, F.lit("conflict")))
        .filter(F.col("reason").isNotNull())
        .select(spec.key, spec.date, "reason", F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"))
    )


def segment_filter(df: DataFrame, segment: int, spec: PanelSpec = SPEC) -> DataFrame:
    """Rows of one segment; null segments match no value."""
    return df.filter(F.col(spec.segment) == F.lit(segment))


def date_range_filter(df: DataFrame, first: dt.date, last: dt.date, spec: PanelSpec = SPEC) -> DataFrame:
    """Rows with ``first <= date <= last``; pushed into the Parquet scan as two bounds."""
    return df.filter((F.col(spec.date) >= F.lit(first)) & (F.col(spec.date) <= F.lit(last)))


def horizon_filter(df: DataFrame, first_date: dt.date, horizon: int, spec: PanelSpec = SPEC) -> DataFrame:
    """Rows on the ``horizon`` forecast dates starting at ``first_date``."""
    return date_range_filter(df, first_date, first_date + dt.timedelta(days=horizon - 1), spec)


def history_window(df: DataFrame, cutoff: dt.date, days_back: int = 59, days_forward: int = 28,
                   spec: PanelSpec = SPEC) -> DataFrame:
    """Opt-in trim to ``[cutoff - days_back, cutoff + days_forward]``.

    Lags count rows, so a panel with missing days may need more history than
    this window keeps; the forecasting jobs trim by rows instead unless asked.
    """
    return date_range_filter(df, cutoff - dt.timedelta(days=days_back), cutoff + dt.timedelta(days=days_forward), spec)


def day_slice(df: DataFrame, day: dt.date, spec: PanelSpec = SPEC) -> DataFrame:
    """Rows of one date; apply after features so they still see earlier rows."""
    return df.filter(F.col(spec.date) == F.lit(day))


def gap_report(panel: DataFrame, before: dt.date, spec: PanelSpec = SPEC) -> DataFrame:
    """Per key: first and last history date, rows present and days missing between them."""
    hist = panel.filter(F.col(spec.date) < F.lit(before))
    return (
        hist.groupBy(spec.key)
        .agg(F.min(spec.date).alias("first_date"), F.max(spec.date).alias("last_date"),
             F.count(F.lit(1)).alias("n_rows"))
        .withColumn("n_missing",
                    (F.datediff("last_date", "first_date") + 1 - F.col("n_rows")).cast("bigint"))
        .select(spec.key, "first_date", "last_date", F.col("n_rows").cast("bigint"), "n_missing")
    )


def segment_changes(panel: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    """Keys whose segment changes over time, with the date of the first change.

    A change is a row whose segment differs from the key's previous row with a
    segment. Windows run per key, which is bounded by the number of days.
    """
    w = Window.partitionBy(spec.key).orderBy(spec.date)
    rows = panel.filter(F.col(spec.segment).isNotNull()).select(spec.key, spec.date, spec.segment)
    flagged = rows.withColumn("_prev", F.lag(spec.segment).over(w)).withColumn(
        "_change", F.col("_prev").isNotNull() & (F.col("_prev") != F.col(spec.segment)))
    return (
        flagged.groupBy(spec.key)
        .agg(F.count_distinct(spec.segment).alias("n_segments"),
             F.count(F.when(F.col("_change"), 1)).alias("n_changes"),
             F.min(F.when(F.col("_change"), F.col(spec.date))).alias("first_change"))
        .filter(F.col("n_changes") > 0)
        .select(spec.key, F.col("n_segments").cast("bigint"), F.col("n_changes").cast("bigint"), "first_change")
    )
