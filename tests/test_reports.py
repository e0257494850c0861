"""Intervals, roll-ups, the next forecast cycle, stable tables and the prediction monitor."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators.ranks import distribution_distance, exact_quantiles
from panelcast.plans import forecast_jobs
from panelcast.plans.common import FIRST_DATE, panel, registry
from panelcast.sources.tables import POS_SCHEMA, PREDICTION_FILES_SCHEMA, read_table
from panelcast.streaming.prediction_monitor import run_monitor
from tests.helpers import panel_rows


def test_quantiles_and_distances_equal_numpy(spark):
    draw = random.Random(8)
    sides = [[(g, draw.choice([None, *map(float, range(12))]) if g else None if side else 1.0) for g in (0, 1, 1, 1) for _ in range(60)]
             for side in (0, 1)]
    first, second = (spark.createDataFrame(s, "g int, v double").repartition(6) for s in sides)
    found = {r.g: (r.p10, r.p90) for r in exact_quantiles(first, ["g"], "v", {"p10": 0.1, "p90": 0.9}).collect()}
    values = [{g: np.array([v for h, v in s if h == g and v is not None], float) for g in (0, 1)} for s in sides]
    assert found == {g: pytest.approx(np.quantile(v, [0.1, 0.9])) for g, v in values[0].items()}
    a, b = values[0][1], values[1][1]
    ks = max(abs((a <= x).mean() - (b <= x).mean()) for x in [*a, *b])
    distances = {r.g: tuple(r)[2:] for r in distribution_distance(first, second, ["g"], ["v"]).collect()}
    assert distances == {0: (None, 0.0, 1.0), 1: pytest.approx((ks, 1 - len(a) / 180, 1 - len(b) / 180))}


def test_intervals_hold_the_backtest_errors(spark, sf_tiny):
    history = panel(spark, sf_tiny, until=FIRST_DATE - dt.timedelta(days=1))
    first = dt.date(2018, 9, 3)
    errors: dict[tuple, list] = {}
    for r in forecast_jobs.backtest_rows(history, registry(spark, sf_tiny), first, 28).collect():
        errors.setdefault((r.cluster_id, (r.Date - first).days + 1), []).append(r.Qty - r.Qty_predicted)
    rows = forecast_jobs.forecast_intervals(spark, sf_tiny).collect()
    assert rows
    for r in rows:
        assert r.lead == (r.Date - FIRST_DATE).days + 1
        known = errors.get((r.cluster_id, r.lead))
        low, high = np.quantile(known, [0.1, 0.9]) if known else (None, None)
        assert (r.lower, r.upper) == ((None, None) if known is None else pytest.approx(
            (r.Qty_predicted + low, r.Qty_predicted + high)))


def test_levels_of_the_rollup_add_up(spark, sf_tiny):
    rows = forecast_jobs.forecast_rollup(spark, sf_tiny).collect()
    fcst = forecast_jobs.forecast_28d(spark, sf_tiny).toPandas()
    weeks = fcst.groupby(fcst["Date"].map(lambda d: (d - FIRST_DATE).days // 7 + 1))
    for level in ("total", "store", "item"):
        own = [r for r in rows if r.level == level]
        assert all((r.Store is not None, r.Item is not None) == (level == "store", level == "item") for r in own)
        assert {w: sum(r.Qty_predicted for r in own if r.week == w) for w in (1, 2, 3, 4)} == pytest.approx(
            weeks["Qty_predicted"].sum().to_dict())
    assert {r.week: r.n_series for r in rows if r.level == "total"} == weeks["SKU"].nunique().to_dict()


def test_next_cycle_turns_sales_into_history(spark):
    first, last = dt.date(2020, 1, 8), dt.date(2020, 1, 10)
    rows = panel_rows(spark, {("A", 0): [1.0] * 7 + [None] * 4, ("B", 0): [2.0] * 9})
    daily = spark.createDataFrame([("A", first, 5.0), ("A", dt.date(2020, 1, 2), 9.0), ("C", first, 7.0)], "SKU string, Date date, qty double")
    found = {(r.SKU, r.Date.day): r for r in forecast_jobs.next_cycle_panel(rows, daily, first, last, 2).collect()}
    assert [found["A", d].Qty for d in range(1, 13)] == [1.0] * 7 + [5.0, 0.0, 0.0, None, None]
    assert max(d for sku, d in found if sku == "B") == 9 and ("C", 8) not in found
    assert found["A", 11].cluster_id == 0 and found["A", 11].Store is None


def test_stopped_forecast_goes_on(spark, sf_tiny, tmp_path):
    folder = str(tmp_path)  # new input files: days saved by earlier test runs do not fit them
    for name in ("demand_panel", "model_deployments"):
        read_table(spark, sf_tiny, name).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    assert forecast_jobs.forecast_restart_resume(spark, folder, stop_after_day=1) is None
    done = forecast_jobs.forecast_restart_resume(spark, folder)
    expected = forecast_jobs.forecast_28d(spark, folder)
    as_dict = lambda df: {(r.SKU, r.Date): r.Qty_predicted for r in df.collect()}
    assert as_dict(done) == pytest.approx(as_dict(expected))
    assert as_dict(forecast_jobs.forecast_restart_resume(spark, folder)) == as_dict(done)


def test_history_comes_before_the_forecast(spark, sf_tiny):
    out = forecast_jobs.history_with_forecast(spark, sf_tiny)
    history = panel(spark, sf_tiny, until=FIRST_DATE - dt.timedelta(days=1))
    assert out.columns == ["SKU", "Date", "Qty", "cluster_id"]
    assert out.count() == history.count() + forecast_jobs.forecast_7d(spark, sf_tiny).count()
    assert out.filter(F.col("Date") >= FIRST_DATE).agg(F.count("Qty")).first()[0] > 0


def test_monitor_does_not_depend_on_the_order_of_files(spark, tmp_path):
    """Made-up responses and sales lines, delivered in two orders, one file a batch, the second with a restart."""
    t = dt.datetime
    body = "SKU,Date,Qty_PREDICTION\n"
    responses = [(1, "old", t(2018, 10, 1), body + "A,2018-10-01,9\nB,2018-10-01,4\n"),
                 (2, "new", t(2018, 10, 1), body + "A,2018-10-01,1\nA,2018-10-01,5\nbroken\n"),
                 (3, None, t(2018, 10, 1), body + "C,2018-10-01,2\nB,2018-10-01,\n")]
    lines = [(1, 1, "A", 1, t(2018, 10, 1, 9), t(2018, 10, 1, 9), 2.0, None), (1, 1, "A", 1, t(2018, 10, 1, 9), t(2018, 10, 1, 9), 2.0, None),
             (2, 1, "A", 1, t(2018, 10, 1, 9), t(2018, 10, 9), 50.0, None), (3, 1, "D", 1, t(2018, 10, 1, 9), t(2018, 10, 1, 9), 1.0, None)]
    for k, order in enumerate(([0, 1, 2], [2, 1, 0])):
        places = [str(tmp_path / f"{name}-{k}") for name in ("responses", "lines", "out", "checkpoint")]
        for step in range(3):
            spark.createDataFrame([responses[order[step]]], PREDICTION_FILES_SCHEMA).coalesce(1).write.mode("append").parquet(places[0])
            spark.createDataFrame(lines[step::3], POS_SCHEMA).coalesce(1).write.mode("append").parquet(places[1])
            if step != 1 or k:  # the second order runs after every delivery
                found = run_monitor(spark, (places[0], "*.parquet"), (places[1], "*.parquet"), places[2], places[3], 1)
        assert {tuple(r) for r in found.collect()} == {("new", dt.date(2018, 10, 1), 1, 3.0, 3.0), (None, dt.date(2018, 10, 1), 1, 2.0, 2.0)}
        bad = spark.read.option("recursiveFileLookup", "true").parquet(f"{places[2]}/quarantine")
        assert [(r.file_id, r.line) for r in bad.collect()] == [(2, "broken")]
