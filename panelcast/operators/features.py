"""Lag and rolling-mean features of the target, per series.

All offsets count rows, not days: a missing day is not filled, so a lag then
reaches further back in time. With ``w`` the series window ordered by date:

* ``lag_L``        = target L rows back;
* ``rmean_L_N``    = mean of ``lag_L`` over this row and the N-1 rows before it,
  which is the mean of the target from L+N-1 to L rows back.

Every feature is a frame over the *same* window specification, so the whole
grid costs one exchange and one sort. Since ``rmean_L_N`` at row ``t`` is the
N-row mean ending at row ``t - L``, only one mean per window length is
aggregated (over rows ``t-N+1..t``) and the 16 features are its lags: the same
values in the same order, at a quarter of the aggregation work of sixteen
separate frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.spec import PARTIAL, DEFAULT_FEATURES, FeatureSpec, PanelSpec, lag_name, mean_name

SPEC = PanelSpec()


def series_window(spec: PanelSpec = SPEC, order_by: str | None = None):
    return Window.partitionBy(*spec.series).orderBy(order_by or spec.date)


def lag_expr(lag: int, spec: PanelSpec = SPEC, order_by: str | None = None) -> Column:
    return F.lag(F.col(spec.target), lag).over(series_window(spec, order_by))


def _base_mean_name(window: int) -> str:
    return f"_mean_{window}"


def _base_count_name(window: int) -> str:
    return f"_count_{window}"


def with_features(df: DataFrame, features: FeatureSpec = DEFAULT_FEATURES, spec: PanelSpec = SPEC,
                  lags: bool = True, means: bool = True) -> DataFrame:
    """Append the feature columns to every row (existing ones of those names are replaced).

    Two ``Window`` operators over one sort: the first aggregates one trailing
    mean (and, for strict means, a count) per window length, the second takes
    the lags of the target and of those means.
    """
    names = set(features.names)
    own = [c for c in df.columns if c not in names]
    w = series_window(spec)
    target = F.col(spec.target)
    staged = df.select(*own)
    base = []
    if means:
        for n in features.windows:
            frame = w.rowsBetween(-(n - 1), 0)
            base.append(F.avg(target).over(frame).alias(_base_mean_name(n)))
            if features.mode != PARTIAL:
                base.append(F.count(target).over(frame).alias(_base_count_name(n)))
        staged = staged.select(*own, *base)
    cols = []
    if lags:
        cols += [F.lag(target, lag).over(w).cast("double").alias(lag_name(lag)) for lag in features.lags]
    if means:
        for n in features.windows:
            for lag in features.lags:
                mean = F.lag(_base_mean_name(n), lag).over(w)
                if features.mode != PARTIAL:
                    mean = F.when(F.lag(_base_count_name(n), lag).over(w) == F.lit(n), mean)
                cols.append(mean.cast("double").alias(mean_name(lag, n)))
    return staged.select(*own, *cols)


def feature_grid(panel: DataFrame, features: FeatureSpec = DEFAULT_FEATURES, spec: PanelSpec = SPEC) -> DataFrame:
    """Add (or replace) the lag and rolling-mean columns on every row of a segment.

    Rows without a segment belong to no series and are left out. Existing
    columns with feature names are dropped and recomputed, appended after the
    panel's own columns in the canonical order (lags, then means window-major).
    """
    return with_features(panel.filter(F.col(spec.segment).isNotNull()), features, spec)


def lag_features(panel: DataFrame, features: FeatureSpec = DEFAULT_FEATURES, spec: PanelSpec = SPEC) -> DataFrame:
    return with_features(panel.filter(F.col(spec.segment).isNotNull()), features, spec, means=False)


def rolling_means(panel: DataFrame, features: FeatureSpec = DEFAULT_FEATURES, spec: PanelSpec = SPEC) -> DataFrame:
    return with_features(panel.filter(F.col(spec.segment).isNotNull()), features, spec, lags=False)


def lag_by_order(df: DataFrame, order_col: str, features: FeatureSpec = DEFAULT_FEATURES,
                 spec: PanelSpec = SPEC) -> DataFrame:
    """Lags that follow a given row order instead of the date.

    Some exports are laid out in a meaningful row order without a usable date;
    the caller names the column carrying that order (for example a file's
    line number, or ``monotonically_increasing_id()`` taken at read time).
    """
    rows = df.filter(F.col(spec.segment).isNotNull())
    return rows.select(*rows.columns, *[
        lag_expr(lag, spec, order_by=order_col).cast("double").alias(lag_name(lag)) for lag in features.lags
    ])
