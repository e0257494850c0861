"""Property tests: the feature grid equals a plain loop for any series, row order or partitioning."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.operators.features import feature_grid
from panelcast.spec import DEFAULT_FEATURES, STRICT, lag_name, mean_name
from tests.helpers import panel_rows

values = st.one_of(st.none(), st.integers(-5, 30).map(float))
series = st.lists(values, min_size=1, max_size=70)


def loop_features(qty: list, mode: str) -> list[dict]:
    out = []
    for t in range(len(qty)):
        row = {}
        for lag in DEFAULT_FEATURES.lags:
            row[lag_name(lag)] = qty[t - lag] if t - lag >= 0 else None
        for n in DEFAULT_FEATURES.windows:
            for lag in DEFAULT_FEATURES.lags:
                idx = [t - lag - k for k in range(n)]
                window = [qty[i] for i in idx if i >= 0]
                present = [v for v in window if v is not None]
                if mode == STRICT:
                    ok = len(window) == n and len(present) == n
                    row[mean_name(lag, n)] = sum(present) / n if ok else None
                else:
                    row[mean_name(lag, n)] = sum(present) / len(present) if present else None
        out.append(row)
    return out


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=series, b=series, mode=st.sampled_from(["partial", STRICT]), parts=st.integers(1, 5), seed=st.integers(0, 99))
def test_feature_grid_equals_loop(spark, a, b, mode, parts, seed):
    panel = panel_rows(spark, {("A", 0): a, ("B", 3): b})
    shuffled = panel.orderBy(F.rand(seed)).repartition(parts)
    got = feature_grid(shuffled, DEFAULT_FEATURES.with_mode(mode)).orderBy("SKU", "Date").collect()
    want = loop_features(a, mode) + loop_features(b, mode)
    assert len(got) == len(want)
    for row, expected in zip(got, want):
        for name, value in expected.items():
            assert close(row[name], value), (name, row[name], value)
