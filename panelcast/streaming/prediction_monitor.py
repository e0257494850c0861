"""Accuracy of a scoring service while its responses and the sales lines stream in.

Both streams feed one state per series and day: the prediction that counts so
far, and the sales lines seen. The prediction of the highest file id wins and,
within a file, that of the last line; lines are kept by their id, so replays
count once. Neither depends on the order of arrival, and no watermark drops
rows that are read late. Every micro-batch appends the states it changed to a
log, once per batch id, so a restart from the checkpoint changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import utc_day
from panelcast.sources.csv_io import parse_numbered_lines
from panelcast.sources.tables import POS_SCHEMA, PREDICTION_FILES_SCHEMA
from panelcast.streaming.pos_stream import latest_entries, read_log, timely, write_batch_once

PREDICTION = "struct<file_id:bigint,line_no:int,prediction:double,deployment_ref:string>"
LINE = "struct<line_id:bigint,qty:double>"


def _files(spark: SparkSession, schema, folder: str, pattern: str, per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", per_trigger)
            .option("pathGlobFilter", pattern).parquet(folder))


def compare(events: DataFrame) -> DataFrame:
    """Per (SKU, Date) of ``events``: the winning prediction and the quantity sold, each line once."""
    state = events.groupBy("SKU", "Date").agg(F.max("prediction").alias("best"), F.collect_set("line").alias("lines"))
    sold = F.aggregate("lines", F.lit(0.0), lambda total, line: total + line["qty"])
    return state.select("SKU", "Date", "best.deployment_ref", F.col("best.prediction").alias("prediction"), sold.alias("sold"))


def start_monitor(spark: SparkSession, responses: tuple[str, str], lines: tuple[str, str], out_dir: str, checkpoint: str,
                  files_per_trigger: int = 100):
    """Start the monitor over two folders of Parquet files, each given with a file-name pattern.

    ``out_dir`` receives the changed states in ``states`` and the response
    lines that do not parse, with their file id, in ``quarantine``. It handles
    what has landed and stops; returns both running queries.
    """
    rows, _ = parse_numbered_lines(_files(spark, PREDICTION_FILES_SCHEMA, *responses, files_per_trigger))
    predictions = rows.select("SKU", "Date", F.struct(
        "file_id", "line_no", F.col("Qty_PREDICTION").alias("prediction"), "deployment_ref").cast(PREDICTION).alias("prediction"),
        F.lit(None).cast(LINE).alias("line"))
    sales = _files(spark, POS_SCHEMA, *lines, files_per_trigger).filter(timely()).select(
        "SKU", utc_day("sold_at").alias("Date"), F.lit(None).cast(PREDICTION).alias("prediction"),
        F.struct("line_id", "qty").alias("line"))

    def write(name: str):
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            write_batch_once(batch.withColumn("batch_id", F.lit(batch_id)), f"{out_dir}/{name}", batch_id)
        return write_batch

    _, bad = parse_numbered_lines(_files(spark, PREDICTION_FILES_SCHEMA, *responses, files_per_trigger))
    started = []
    for name, frame, mode in (("states", compare(predictions.unionByName(sales)), "update"), ("quarantine", bad, "append")):
        started.append(frame.writeStream.outputMode(mode).foreachBatch(write(name))
                       .option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start())
    return started


def accuracy(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per deployment and day: predictions that count, their mean absolute error and their bias."""
    states = latest_entries(read_log(spark, f"{out_dir}/states"), ["SKU", "Date"], ["deployment_ref", "prediction", "sold"])
    err = F.col("prediction") - F.col("sold")
    return states.filter("prediction is not null").groupBy("deployment_ref", "Date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias"))


def run_monitor(spark: SparkSession, responses: tuple[str, str], lines: tuple[str, str], out_dir: str, checkpoint: str,
                files_per_trigger: int = 100) -> DataFrame:
    """Run the monitor to the end of what has landed and return the accuracy so far."""
    for query in start_monitor(spark, responses, lines, out_dir, checkpoint, files_per_trigger):
        query.awaitTermination()
    return accuracy(spark, out_dir)
