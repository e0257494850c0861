"""Inputs, defaults and output folders shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.panel import clean_panel, recent_rows
from panelcast.session import job_folder
from panelcast.sources.tables import read_modelling_rows, read_panel, read_registry, read_table
from panelcast.spec import DEFAULT_FEATURES

# Default cutoff: the first forecast date; history is every row before it.
FIRST_DATE = dt.date(2018, 10, 1)
SHORT_HORIZON = 7
LONG_HORIZON = 28
# A day inside the horizon used by the one-day scoring jobs.
SLICE_DATE = dt.date(2018, 10, 3)


def panel(spark: SparkSession, data_dir: str, until: dt.date | None = None) -> DataFrame:
    """The clean panel: one row per (SKU, Date), NaN as null.

    ``until`` drops later dates *before* cleaning, as a filter pushed into the
    Parquet scan. That is safe because whether a key is clean depends only on
    the rows of that same key and date.
    """
    raw = read_panel(spark, data_dir)
    if until is not None:
        raw = raw.filter(F.col("Date") <= F.lit(until))
    return clean_panel(raw)


def forecast_panel(spark: SparkSession, data_dir: str, first: dt.date, until: dt.date) -> DataFrame:
    """The clean panel up to ``until``, without history that no forecast or feature from ``first`` on reads."""
    raw = read_panel(spark, data_dir).filter(F.col("Date") <= F.lit(until))
    return clean_panel(recent_rows(raw, first, DEFAULT_FEATURES.lookback))


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model registry as read, one row per registered model."""
    return read_registry(spark, data_dir)


def modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precomputed training rows, NaN read as null."""
    return read_modelling_rows(spark, data_dir)


def settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run settings table (key, value, seq, set_at)."""
    return read_table(spark, data_dir, "run_settings")


def output_folder(spark: SparkSession, name: str) -> str:
    """A new folder for this run's output tables, under the shared checkpoint folder."""
    return job_folder(spark, name)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a job's output table as Parquet and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
