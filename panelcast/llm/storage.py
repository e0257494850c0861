"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelcast.session import job_folder


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and return it read back.

    The rows are computed once, the lineage ends there, and losing an executor loses none of them.
    """
    path = job_folder(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
