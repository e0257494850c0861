"""Settings shared by all jobs: which columns form the panel and which features to build."""

from __future__ import annotations

from dataclasses import dataclass

# Promotion flags carried by every panel row, 0/1 integers.
FLAG_COLUMNS = ("OnAd", "FrontPg", "Display", "onD5X", "onBXG", "onMega", "onMB", "onDC", "onFFD")

# Columns that name what a series sells and where; models see the mean target of each value.
CATEGORIES = ("Item", "Store", "Cat")

# Panel columns in their stored order.
PANEL_COLUMNS = (
    "SKU", "Item", "Store", "Cat", "Date", "Qty", "actuals", "cluster_id", "RetailPrc",
) + FLAG_COLUMNS

DEFAULT_LAGS = (3, 7, 14, 28)
DEFAULT_WINDOWS = (3, 7, 14, 28)

PARTIAL = "partial"
STRICT = "strict"


@dataclass(frozen=True)
class PanelSpec:
    """Names of the panel's role columns.

    A series is the rows sharing ``(segment, key)``; a series that moves to
    another segment therefore restarts its history.
    """

    key: str = "SKU"
    date: str = "Date"
    target: str = "Qty"
    segment: str = "cluster_id"
    actuals: str = "actuals"

    @property
    def series(self) -> tuple[str, str]:
        return (self.segment, self.key)


@dataclass(frozen=True)
class FeatureSpec:
    """Lags and rolling windows of the target, and how means treat nulls.

    ``partial`` means average the non-null values in the window; ``strict``
    means are null unless every value in the window is present.
    """

    lags: tuple[int, ...] = DEFAULT_LAGS
    windows: tuple[int, ...] = DEFAULT_WINDOWS
    mode: str = PARTIAL

    def __post_init__(self) -> None:
        if self.mode not in (PARTIAL, STRICT):
            raise ValueError(f"mode must be {PARTIAL!r} or {STRICT!r}, got {self.mode!r}")
        if not self.lags or min(self.lags) < 1:
            raise ValueError("lags must be positive")
        if not self.windows or min(self.windows) < 1:
            raise ValueError("windows must be positive")

    @property
    def lag_names(self) -> list[str]:
        return [lag_name(lag) for lag in self.lags]

    @property
    def mean_names(self) -> list[str]:
        # Window-major: all lags for the first window, then the next window.
        return [mean_name(lag, n) for n in self.windows for lag in self.lags]

    @property
    def names(self) -> list[str]:
        return self.lag_names + self.mean_names

    @property
    def lookback(self) -> int:
        """Rows of history that determine every feature of the next row."""
        return max(self.lags) + max(self.windows) - 1

    @property
    def block(self) -> int:
        """Days that can be predicted together without using each other."""
        return min(self.lags)

    def with_mode(self, mode: str) -> "FeatureSpec":
        return FeatureSpec(self.lags, self.windows, mode)


def lag_name(lag: int) -> str:
    return f"lag_{lag}"


def mean_name(lag: int, window: int) -> str:
    return f"rmean_{lag}_{window}"


def category_mean(column: str) -> str:
    return f"{column}_mean"


DATE_DAYS = "Date_days"

DEFAULT_FEATURES = FeatureSpec()

# Numeric panel columns a linear model may use besides the target features. The target is not one:
# forecast days have none.
STATIC_NUMERIC_COLUMNS = ("RetailPrc",) + FLAG_COLUMNS + ("Store", "actuals", "cluster_id")

# Inputs that exist once a model's category means are joined to the panel.
ENCODED_COLUMNS = (DATE_DAYS,) + tuple(category_mean(c) for c in CATEGORIES)

# All inputs that a panel row carries itself, besides those built from the target's history.
ROW_INPUTS = STATIC_NUMERIC_COLUMNS + ENCODED_COLUMNS
