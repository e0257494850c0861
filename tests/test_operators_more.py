"""Set operations, format conversion, series keyed by item, and plan shape of scoring."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from panelcast.operators.forecast import recursive_forecast
from panelcast.plans import forecast_jobs
from panelcast.sources.tables import read_table
from panelcast.spec import PanelSpec
from tests.helpers import DAY0, panel_rows, registry


def test_item_key_on_one_store_panel(spark):
    by_sku = panel_rows(spark, {("A_0", 0): [float(i % 6) for i in range(40)] + [None] * 7})
    by_item = by_sku.withColumn("Item", F.lit("A"))
    reg = registry(spark, [("0", 1.0, ["lag_7", "rmean_3_3"], [0.5, 0.25], [0.0, 0.0])])
    start = DAY0 + dt.timedelta(days=40)
    a = [r["Qty_predicted"] for r in recursive_forecast(by_sku, reg, start, 7).orderBy("Date").collect()]
    b = recursive_forecast(by_item, reg, start, 7, spec=PanelSpec(key="Item")).orderBy("Date")
    assert [r["Qty_predicted"] for r in b.collect()] == a
    assert {r["SKU"] for r in b.collect()} == {"A"}


def test_item_keyed_jobs_cover_every_store(spark, sf_tiny):
    names = read_table(spark, sf_tiny, "demand_panel").groupBy("Store", "Item").agg(
        F.min("SKU").alias("SKU"), F.countDistinct("SKU").alias("n")).filter("n = 1")  # one name for the series
    for by_sku, by_item, value in (
            (forecast_jobs.forecast_7d, forecast_jobs.forecast_7d_item_key, "Qty_predicted"),
            (forecast_jobs.score_first_segment_batch, forecast_jobs.score_batch_item_key, "Qty_PREDICTION")):
        expected = {(r.Store, r.Item, r.Date): r[value] for r in by_sku(spark, sf_tiny).drop("Item").join(names, "SKU").collect()}
        found = {(r.Store, r.Item, r.Date): r[value] for r in by_item(spark, sf_tiny).collect()}
        assert len({store for store, _, _ in expected}) > 1
        assert {k: found.get(k, "missing") for k in expected} == pytest.approx(expected)
