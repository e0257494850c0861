"""Model choice, promotion weeks, point-in-time features and demand segments, each against a plain computation."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators.forecast import recursive_forecast
from panelcast.operators.point_in_time import point_in_time_features
from panelcast.plans import forecast_jobs, planning_jobs
from panelcast.plans.common import FIRST_DATE, panel, registry
from panelcast.spec import DEFAULT_FEATURES, lag_name, mean_name
from tests.helpers import DAY0

BEFORE = FIRST_DATE - dt.timedelta(days=1)


def test_unmodelled_segments_get_the_model_that_errs_least(spark, sf_small):
    rows = planning_jobs.forecast_unmodelled_segments(spark, sf_small).collect()
    models = registry(spark, sf_small).filter(F.col("cluster_id").rlike("^-?[0-9]+$"))
    assert rows and not {r.cluster_id for r in rows} & {int(m.cluster_id) for m in models.collect()}
    history = panel(spark, sf_small, until=BEFORE)
    for segment in {r.cluster_id for r in rows}:
        errors = []
        for m in models.collect():
            alone = models.filter(F.col("id") == m.id).withColumn("cluster_id", F.lit(str(segment)))
            scored = forecast_jobs.backtest_rows(history, alone, planning_jobs.FIRST_BACKTEST, 28).collect()
            errors.append((round(np.mean([abs(s.Qty_predicted - s.Qty) for s in scored]), 6), int(m.cluster_id), m.deployment_id))
        assert {(round(r.backtest_mae, 6), r.deployment_id) for r in rows if r.cluster_id == segment} == {min(errors)[::2]}


def test_an_ad_week_equals_a_forecast_of_the_changed_panel(spark, sf_tiny):
    found = {(r.cluster_id, r.SKU, r.ad_week): r for r in planning_jobs.promotion_week_scenarios(spark, sf_tiny).collect()}
    rows = panel(spark, sf_tiny, until=planning_jobs.LAST_DATE)
    for ad_week in (0, 2):
        week = F.floor(F.datediff("Date", F.lit(FIRST_DATE)) / 7) + 1
        changed = rows if not ad_week else rows.withColumn("OnAd", F.when(week == ad_week, 1).otherwise(F.col("OnAd")))
        out = recursive_forecast(changed, registry(spark, sf_tiny), FIRST_DATE, 28).groupBy("cluster_id", "SKU").agg(
            F.sum("Qty_predicted").alias("total")).collect()
        ads = {(r.cluster_id, r.SKU): r.n for r in changed.filter(F.col("Date") >= F.lit(FIRST_DATE)).groupBy(
            "cluster_id", "SKU").agg(F.sum("OnAd").alias("n")).collect()}
        assert len(out) == len([k for k in found if k[2] == ad_week]) > 0
        for r in out:
            own = found[r.cluster_id, r.SKU, ad_week]
            assert (own.Qty_predicted, own.n_ad_days) == (pytest.approx(r.total), ads[r.cluster_id, r.SKU])


def test_features_see_only_what_was_delivered(spark):
    draw = random.Random(4)
    rows = []
    for sku in "AB":  # days come in order, late, and again with other values
        days = sorted(range(90), key=lambda d: d + draw.choice([0, 0, 0, 6])) + draw.choices(range(90), k=9)
        days[40:40] = draw.choices(range(30), k=9)
        rows += [(sku, DAY0 + dt.timedelta(days=d), draw.choice([0, None]), draw.choice([None, 1.0, 2.0, 5.0]), len(rows) + k)
                 for k, d in enumerate(days)]
    stored = spark.createDataFrame(rows + rows[:20], "SKU string, Date date, cluster_id int, Qty double, row_no long").repartition(5)
    found = {(r.SKU, r.Date): r for r in point_in_time_features(stored).collect()}
    assert set(found) == {r[:2] for r in rows}
    for (sku, day), r in found.items():
        own = [x for x in rows if x[0] == sku]
        cut = min(x[4] for x in own if x[1] >= day)
        seen = {x[1]: x[3] for x in own if x[4] < cut}
        values = [seen[d] for d in sorted(seen)]
        assert (r.cluster_id, r.Qty) == [x[2:4] for x in own if x[1] == day][-1]
        lagged = {lag: [None] * lag + values for lag in DEFAULT_FEATURES.lags}  # the last place is the day itself
        for lag in DEFAULT_FEATURES.lags:
            assert r[lag_name(lag)] == lagged[lag][len(values)]
            for n in DEFAULT_FEATURES.windows:
                part = [v for v in lagged[lag][max(0, len(values) - n + 1):len(values) + 1] if v is not None]
                assert r[mean_name(lag, n)] == (pytest.approx(np.mean(part)) if part else None)


def test_deliveries_cross_batches_without_a_join(spark, capsys):
    """A SKU's deliveries may start in one batch and end in a later one; what each day knew is never shuffled."""
    rows = [(sku, DAY0 + dt.timedelta(days=d), 0, float(d), 100 * k + d) for k, sku in enumerate("ABCD") for d in range(3 + 9 * (k % 2))]
    stored = spark.createDataFrame(rows, "SKU string, Date date, cluster_id int, Qty double, row_no long")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        built = point_in_time_features(stored)
        found = {(r.SKU, r.Date): r.lag_3 for r in built.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert found == {(sku, day): qty - 3 if qty >= 3 else None for sku, day, _, qty, _ in rows}
    capsys.readouterr()
    built.explain()
    assert "Join" not in capsys.readouterr().out
