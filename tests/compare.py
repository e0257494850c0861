"""Helpers to compare Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("demand_panel", "modelling_rows", "model_deployments", "run_settings", "prediction_files", "pos_lines",
          "delivered_rows",
          "lineitem", "part", "events")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, places: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, places) + 0.0
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v, places)) for k, v in value.items()))
    return value


def rows_of(records, places: int = 6) -> list[tuple]:
    return sorted((tuple(norm(v, places) for v in r) for r in records), key=repr)


def spark_rows(df, places: int = 6) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()], places)


def sql_rows(con, sql: str, places: int = 6) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rows_of(rel.fetchall(), places)
