"""Run parameters stored as a key/value table.

Keys are compared exactly (``horizon`` and ``Horizon`` are two keys); per key
the row with the highest ``seq`` wins, its value kept even when null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def winning_settings(settings: DataFrame) -> DataFrame:
    """One row per exact key with its winning value (highest ``seq``)."""
    return settings.groupBy("key").agg(F.max_by(F.struct("value"), F.col("seq")).alias("_v")).select(
        "key", F.col("_v.value").alias("value"))


def settings_map(settings: DataFrame) -> DataFrame:
    """One row with a ``settings`` map of every key to its winning value.

    The map is built from the per-key winners, so its size is the number of
    distinct keys, not the number of rows.
    """
    win = winning_settings(settings)
    return win.agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("settings"))


def settings_dict(settings: DataFrame) -> dict[str, str | None]:
    """The winning settings as a Python dict, for job parameters."""
    row = settings_map(settings).first()
    return dict(row["settings"] or {}) if row else {}


def setting_date(values: dict, key: str, default: dt.date) -> dt.date:
    text = values.get(key)
    return dt.date.fromisoformat(text.strip()) if text else default


def setting_int(values: dict, key: str, default: int) -> int:
    text = values.get(key)
    return int(text.strip()) if text and text.strip().lstrip("-").isdigit() else default
