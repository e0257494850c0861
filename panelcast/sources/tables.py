"""Declared schemas of the input tables and readers that apply them at scan time.

Every reader passes an explicit schema to the Parquet scan, so a type drift in
the files fails the read instead of silently changing results, and Catalyst
still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.spec import FLAG_COLUMNS, DEFAULT_FEATURES

_FLAGS = [T.StructField(name, T.IntegerType()) for name in FLAG_COLUMNS]

PANEL_SCHEMA = T.StructType([
    T.StructField("SKU", T.StringType()),
    T.StructField("Item", T.StringType()),
    T.StructField("Store", T.IntegerType()),
    T.StructField("Cat", T.StringType()),
    T.StructField("Date", T.DateType()),
    T.StructField("Qty", T.DoubleType()),
    T.StructField("actuals", T.DoubleType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("RetailPrc", T.DoubleType()),
    *_FLAGS,
])

MODELLING_SCHEMA = T.StructType([
    T.StructField("SKU", T.StringType()),
    T.StructField("RetailPrc", T.DoubleType()),
    T.StructField("Item", T.StringType()),
    T.StructField("Qty", T.DoubleType()),
    *_FLAGS,
    T.StructField("Store", T.IntegerType()),
    T.StructField("Cat", T.StringType()),
    T.StructField("Date", T.DateType()),
    T.StructField("cluster_id", T.IntegerType()),
    *[T.StructField(name, T.DoubleType()) for name in DEFAULT_FEATURES.names],
])

FEATURE_SPEC_TYPE = T.StructType([
    T.StructField("lags", T.ArrayType(T.IntegerType())),
    T.StructField("windows", T.ArrayType(T.IntegerType())),
    T.StructField("mode", T.StringType()),
])

REGISTRY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("deployment_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("cluster_id", T.StringType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("project_name", T.StringType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("impute", T.ArrayType(T.DoubleType())),
    T.StructField("feature_spec", FEATURE_SPEC_TYPE),
    T.StructField("validation_rmse", T.DoubleType()),
    T.StructField("trained_at", T.TimestampType()),
])

SETTINGS_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("set_at", T.TimestampType()),
])

PREDICTION_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("deployment_ref", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

POS_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("receipt_id", T.LongType()),
    T.StructField("SKU", T.StringType()),
    T.StructField("Store", T.IntegerType()),
    T.StructField("sold_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("unit_price", T.DoubleType()),
])

DELIVERED_SCHEMA = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("SKU", T.StringType()),
    T.StructField("Date", T.DateType()),
    T.StructField("Qty", T.DoubleType()),
    T.StructField("cluster_id", T.IntegerType()),
])

SCHEMAS = {
    "delivered_rows": DELIVERED_SCHEMA,
    "demand_panel": PANEL_SCHEMA,
    "modelling_rows": MODELLING_SCHEMA,
    "model_deployments": REGISTRY_SCHEMA,
    "run_settings": SETTINGS_SCHEMA,
    "prediction_files": PREDICTION_FILES_SCHEMA,
    "pos_lines": POS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``data_dir``, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def nan_to_null(column: str | Column) -> Column:
    """NaN becomes null, so averages and counts skip it like a missing value."""
    col = F.col(column) if isinstance(column, str) else column
    return F.nanvl(col, F.lit(None).cast("double"))


def with_nan_as_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by null in the given (default: all double) columns, keeping column order."""
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    targets = doubles if columns is None else doubles.intersection(columns)
    return df.select([nan_to_null(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw daily panel at its declared types, NaN read as null, every stored row kept."""
    return with_nan_as_null(read_table(spark, data_dir, "demand_panel"), ["Qty", "actuals", "RetailPrc"])


def read_modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precomputed training rows, NaN read as null."""
    return with_nan_as_null(read_table(spark, data_dir, "modelling_rows"))


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_deployments")
