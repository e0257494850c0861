"""Recursive forecasting: golden recursion, laws, and agreement of the two strategies."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.operators.forecast import recursive_forecast, recursive_forecast_stepwise
from panelcast.operators.registry import RegistryError
from panelcast.spec import DEFAULT_FEATURES, STRICT
from tests.helpers import DAY0, panel_rows, registry

MODELS = [("0", 1.0, ["lag_7", "rmean_3_3"], [0.5, 0.25], [0.0, 0.0]),
          ("1", 2.0, ["lag_3", "rmean_7_14", "OnAd"], [0.25, 0.5, 3.0], [1.0, 2.0, 0.0])]


def values(df):
    return {(r["SKU"], r["Date"]): r["Qty_predicted"] for r in df.collect()}


def history(n, seed):
    return [float((i * 7 + seed) % 11) if (i + seed) % 13 else None for i in range(n)]


@pytest.fixture(scope="module")
def panel(spark):
    series = {("A", 0): history(80, 1) + [None] * 28, ("B", 1): history(60, 2) + [None] * 28,
              ("C", 1): history(20, 3) + [None] * 28, ("D", 2): history(50, 4) + [None] * 28}
    return panel_rows(spark, series, on_ad=lambda sku, i: int(i % 4 == 0))


def first_date(n_hist):
    return DAY0 + dt.timedelta(days=n_hist)


def test_golden_recursion(spark):
    panel = panel_rows(spark, {("S", 0): [10.0, 20.0, 30.0] + [None] * 7})
    reg = registry(spark, [("0", 1.0, ["lag_3"], [1.0], [0.0])])
    out = recursive_forecast(panel, reg, first_date(3), 7).orderBy("Date")
    assert [r["Qty_predicted"] for r in out.collect()] == [11, 21, 31, 12, 22, 32, 13]


def test_segments_without_model_are_absent(spark, panel):
    reg = registry(spark, MODELS)
    out = recursive_forecast(panel.filter(F.col("Date") >= DAY0), reg, first_date(80), 7)
    # D belongs to segment 2, which has no model; C has no rows on these dates.
    assert {r["SKU"] for r in out.select("SKU").distinct().collect()} == {"A", "B"}


def test_horizon_targets_are_never_read(spark):
    base = {("A", 0): history(60, 5) + [None] * 7}
    junk = {("A", 0): history(60, 5) + [1e6] * 7}
    reg = registry(spark, MODELS)
    start = first_date(60)
    a = values(recursive_forecast(panel_rows(spark, base), reg, start, 7))
    b = values(recursive_forecast(panel_rows(spark, junk), reg, start, 7))
    assert a == b


def test_short_horizon_is_a_prefix(spark):
    panel = panel_rows(spark, {("A", 0): history(70, 6) + [None] * 28})
    reg = registry(spark, MODELS)
    start = first_date(70)
    short = values(recursive_forecast(panel, reg, start, 7))
    long = values(recursive_forecast(panel, reg, start, 28))
    assert all(abs(long[k] - v) < 1e-12 for k, v in short.items())


@pytest.mark.parametrize("mode", ["partial", STRICT])
def test_fold_equals_block_loop_and_resume(spark, tmp_path, mode):
    series = {("A", 0): history(70, 7) + [None] * 28, ("B", 1): history(40, 8) + [None] * 28,
              ("C", 1): history(15, 9) + [None] * 28}
    panel = panel_rows(spark, series, on_ad=lambda sku, i: int(i % 3 == 0))
    reg = registry(spark, MODELS)
    spec = DEFAULT_FEATURES.with_mode(mode)
    start = DAY0 + dt.timedelta(days=70)
    fold = values(recursive_forecast(panel, reg, start, 28, spec))
    loop = values(recursive_forecast_stepwise(spark, panel, reg, start, 28, str(tmp_path / "a"), spec))
    day_by_day = values(recursive_forecast_stepwise(spark, panel, reg, start, 28, str(tmp_path / "b"), spec,
                                                    block_days=1))
    state = str(tmp_path / "c")
    assert recursive_forecast_stepwise(spark, panel, reg, start, 28, state, spec, stop_after_block=3) is None
    resumed = values(recursive_forecast_stepwise(spark, panel, reg, start, 28, state, spec))
    again = values(recursive_forecast_stepwise(spark, panel, reg, start, 28, state, spec))
    assert fold.keys() == loop.keys() == day_by_day.keys() == resumed.keys() == again.keys()
    for other in (loop, day_by_day, resumed, again):
        assert max(abs((fold[k] or 0) - (other[k] or 0)) for k in fold) < 1e-9


def test_duplicate_registry_segment_fails(spark, panel):
    reg = registry(spark, MODELS + [("1", 0.0, ["lag_3"], [1.0], [0.0])])
    with pytest.raises(RegistryError):
        recursive_forecast(panel, reg, first_date(80), 7).collect()


def test_non_integer_segment_routes_nothing(spark, panel):
    reg = registry(spark, [("legacy", 0.0, ["lag_3"], [1.0], [0.0]), ("0", 1.0, ["lag_3"], [1.0], [0.0])])
    out = recursive_forecast(panel, reg, first_date(80), 7)
    assert {r["cluster_id"] for r in out.collect()} == {0}


def test_empty_registry_gives_empty_typed_forecast(spark, panel):
    from panelcast.operators.forecast import FORECAST_SCHEMA

    empty = registry(spark, [("0", 1.0, ["lag_3"], [1.0], [0.0])]).limit(0)
    out = recursive_forecast(panel, empty, first_date(80), 7)
    assert out.count() == 0
    assert [f.name for f in out.schema.fields] == FORECAST_SCHEMA.fieldNames()
