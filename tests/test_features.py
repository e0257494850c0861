"""Lag and rolling-mean features: golden values, row-order independence, plan shape."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelcast.operators.features import feature_grid
from panelcast.spec import DEFAULT_FEATURES, STRICT
from tests.helpers import panel_rows

GOLDEN_QTY = [1, 2, 3, 4, None, 6, 7, 8, 9, 10, 11, 12]
GOLDEN_LAG3 = [None, None, None, 1, 2, 3, 4, None, 6, 7, 8, 9]
GOLDEN_PARTIAL = [None, None, None, 1, 1.5, 2, 3, 3.5, 5, 6.5, 7, 8]
GOLDEN_STRICT = [None, None, None, None, None, 2, 3, None, None, None, 7, 8]


def column(df, name):
    return [r[name] for r in df.orderBy("Date").select(name).collect()]


def test_golden_partial_and_strict(spark):
    panel = panel_rows(spark, {("A", 0): [float(v) if v is not None else None for v in GOLDEN_QTY]})
    partial = feature_grid(panel)
    assert column(partial, "lag_3") == GOLDEN_LAG3
    assert column(partial, "rmean_3_3") == GOLDEN_PARTIAL
    strict = feature_grid(panel, DEFAULT_FEATURES.with_mode(STRICT))
    assert column(strict, "rmean_3_3") == GOLDEN_STRICT


def test_column_order_and_replacement(spark):
    panel = panel_rows(spark, {("A", 0): [1.0, 2.0]}).withColumn("lag_3", F.lit(99.0))
    out = feature_grid(panel)
    assert out.columns[-20:] == DEFAULT_FEATURES.names
    assert out.columns.count("lag_3") == 1
    assert column(out, "lag_3") == [None, None]


def test_row_order_does_not_matter(spark):
    panel = panel_rows(spark, {("A", 0): [float(i % 5) for i in range(40)], ("B", 1): [float(i) for i in range(35)]})
    a = sorted(map(tuple, feature_grid(panel).collect()))
    b = sorted(map(tuple, feature_grid(panel.orderBy(F.rand(3)).repartition(7)).collect()))
    assert a == b


def test_missing_day_counts_rows(spark):
    panel = panel_rows(spark, {("A", 0): [1.0, 2.0, 3.0, 4.0, 5.0]}).filter(F.dayofmonth("Date") != 3)
    assert column(feature_grid(panel), "lag_3") == [None, None, None, 1.0]


def test_segment_change_restarts_history(spark):
    first = panel_rows(spark, {("A", 0): [1.0, 2.0, 3.0, 4.0]})
    moved = first.withColumn("cluster_id", F.when(F.dayofmonth("Date") >= 3, 1).otherwise(0))
    out = feature_grid(moved).orderBy("Date").select("cluster_id", "lag_3").collect()
    assert [r["lag_3"] for r in out] == [None, None, None, None]


def test_grid_uses_one_exchange(spark):
    panel = panel_rows(spark, {("A", 0): [1.0] * 40})
    plan = feature_grid(panel)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 1
