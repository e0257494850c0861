"""Cleaning the panel: which rows stay, and what it costs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from panelcast.operators import panel
from panelcast.operators.features import feature_grid
from panelcast.operators.forecast import trim_history
from panelcast.operators.panel import clean_panel, recent_rows
from panelcast.sources.tables import read_panel
from tests.helpers import DAY0, panel_rows


def test_copies_collapse_and_conflicts_drop_out(spark):
    """Made-up rows of one series; a null and a value in either column are a conflict too."""
    day = [dt.date(2018, 1, k) for k in range(1, 6)]
    rows = [("A", day[0], 1.0, None)] * 3 + [("A", day[1], 1.0, None), ("A", day[1], None, 1.0)]
    rows += [("A", day[2], 1.0, 2.0), ("A", day[2], 1.0, 3.0), ("A", day[2], 1.0, 2.0)]
    rows += [("A", day[3], None, None)] * 2 + [("B", day[3], 5.0, 5.0), (None, day[4], 1.0, 1.0), ("A", None, 1.0, 1.0)]
    frame = spark.createDataFrame(rows, "SKU string, Date date, Qty double, actuals double").repartition(5)
    assert sorted(map(tuple, clean_panel(frame).collect())) == [
        ("A", day[0], 1.0, None), ("A", day[3], None, None), ("B", day[3], 5.0, 5.0)]


def test_features_shuffle_the_panel_once(spark, sf_tiny):
    plan = feature_grid(clean_panel(read_panel(spark, sf_tiny)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Aggregate" not in plan


def test_larger_panels_are_dealt_to_more_tasks(spark, monkeypatch):
    frame = panel_rows(spark, {(f"s{k}", k % 3): [1.0] * 10 for k in range(200)})
    expected = sorted(map(tuple, clean_panel(frame).select("SKU", "Date").collect()))
    monkeypatch.setattr(panel, "ROWS_PER_TASK", 100)
    clean = clean_panel(frame).select("SKU", "Date", F.spark_partition_id().alias("task"))
    rows = clean.collect()
    assert sorted((r.SKU, r.Date) for r in rows) == expected
    assert max(Counter(r.task for r in rows).values()) <= 300


def test_forecasts_clean_only_the_history_they_read(spark):
    """Old rows are not cleaned for a series without gaps, nor for one that ended before the forecast."""
    frame = panel_rows(spark, {("whole", 1): [1.0] * 400, ("ended", 1): [1.0] * 300})
    kept = recent_rows(frame, DAY0 + dt.timedelta(days=390), 55).groupBy("SKU").count().collect()
    assert dict(map(tuple, kept)) == {"whole": 120, "ended": 20}


def test_recent_rows_hold_the_last_clean_rows_of_every_series(spark):
    """Made-up series with gaps, copies, conflicts, missing segments and changes of segment."""
    rng = random.Random(5)
    rows = []
    for k in range(60):
        gaps, odd, change = rng.choice([0, 0.2, 0.5, 0.9]), rng.choice([0, 0.1, 0.4]), rng.choice([0, 0, 40, 95, 101])
        for i in range(110):
            if rng.random() < gaps:
                continue
            row = (f"s{k}", DAY0 + dt.timedelta(days=i), None if rng.random() < odd / 4 else int(i < change), float(i))
            rows += [row] * (2 if rng.random() < odd else 1)
            if rng.random() < odd:
                rows.append((*row[:2], rng.choice([row[2], 2]), -1.0))
    frame = spark.createDataFrame(rows, "SKU string, Date date, cluster_id int, Qty double")
    first, lookback = DAY0 + dt.timedelta(days=100), 20

    def read_by_a_forecast(raw):
        kept = trim_history(clean_panel(raw).filter("cluster_id is not null"), first, lookback, panel.SPEC).collect()
        live = {(r.SKU, r.cluster_id) for r in kept if r.Date >= first}
        return sorted(tuple(r) for r in kept if (r.SKU, r.cluster_id) in live)

    recent = recent_rows(frame, first, lookback)
    assert recent.count() < frame.count()
    assert read_by_a_forecast(recent) == read_by_a_forecast(frame)
