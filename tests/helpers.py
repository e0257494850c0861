"""Small frames built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.tables import PANEL_SCHEMA, REGISTRY_SCHEMA

DAY0 = dt.date(2020, 1, 1)


def panel_rows(spark: SparkSession, series: dict[tuple[str, int], list], start: dt.date = DAY0,
               on_ad=None) -> DataFrame:
    """Panel with one row per value; ``None`` values are null targets."""
    rows = []
    for (sku, seg), values in series.items():
        for i, q in enumerate(values):
            day = start + dt.timedelta(days=i)
            ad = on_ad(sku, i) if on_ad else 0
            rows.append((sku, "item", 1, "cat", day, q, q, seg, 1.0, ad, 0, 0, 0, 0, 0, 0, 0, 0))
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def registry(spark: SparkSession, models: list[tuple]) -> DataFrame:
    """Registry from (segment text, intercept, features, weights, impute) tuples."""
    rows = []
    for i, (seg, b0, feats, weights, impute) in enumerate(models):
        rows.append((f"id-{i}", f"p-{i}", f"dep-{seg}", f"models/{i}", seg, "linear",
                     f"test cluster: {seg} Time: 20-01-01 00:00:00", b0, feats, weights, impute,
                     ([3, 7, 14, 28], [3, 7, 14, 28], "partial"), 1.0, dt.datetime(2020, 1, 1)))
    return spark.createDataFrame(rows, REGISTRY_SCHEMA)
