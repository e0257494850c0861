"""Spark session defaults and the shared folder used for checkpoints and job tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "panelcast",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Session for local runs and tests: UTC, AQE on, no web UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running context or from ``spark.checkpoint.dir``. Jobs that
    cut lineage or write intermediate tables put them under this folder, so
    the data survives the loss of any executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` only when none is set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir() and not (spark.conf.get("spark.checkpoint.dir", None)
                                          or sc.getConf().get("spark.checkpoint.dir", None)):
        sc.setCheckpointDir(fallback)
    return checkpoint_dir(spark)


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/panelcast/{name}/run-{uuid.uuid4().hex[:12]}"


def table_folder(spark: SparkSession, name: str) -> str:
    """Folder of the table ``name``, the same in every session that uses the same ``spark.checkpoint.dir``.

    Spark gives each session a folder of its own below the configured one; tables lie beside those.
    """
    own = checkpoint_dir(spark)
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None) or own.rpartition("/")[0]
    return f"{shared.rstrip('/')}/panelcast-tables/{name}"


def reliable_checkpoint(df):
    """Write a reused frame as a table in the shared checkpoint folder and read it back.

    It is computed once, its lineage ends there, it survives the loss of any
    executor, and the planner knows its size when it chooses a join.
    """
    path = job_folder(df.sparkSession, "checkpoints")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
