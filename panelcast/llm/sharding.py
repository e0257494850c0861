"""Contiguous shards of equal byte size, cut by global prefix sums.

Rows are put into one global order. Every partition reports its total, the
totals' running sums place each partition in the corpus, and a running sum
inside the partition places each row. A row belongs to the shard whose equal
share of all bytes holds the row's middle byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECORD_BYTES = 16  # per row besides its text: length and id fields of a record


def text_bytes(text: str | Column, record_bytes: int = RECORD_BYTES) -> Column:
    """Stored size of a row: UTF-8 bytes of its text (none for null) plus the record's fields."""
    text = F.col(text) if isinstance(text, str) else text
    return (F.coalesce(F.octet_length(text), F.lit(0)) + record_bytes).cast("long")


def balanced_shards(rows: DataFrame, size: str, order: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... in the shard) to every row.

    ``size`` names a column of non-negative bytes; null counts as 0. ``order``
    fixes the global order, nulls first; rows equal in all of it may swap
    places. A shard's bytes differ from an equal share by one row's size at
    most, so shards can be empty where single rows exceed a share. When all
    sizes are 0, all rows are in shard 0. An empty table gives an empty result.
    Input columns named ``shard`` or ``slot`` are replaced.

    Pass only the columns that placing needs: rows are sorted globally, while
    only one total per partition and per shard meets in one place.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    rows = rows.drop("shard", "slot")
    keep = rows.columns
    # The order is cut once and stored: totals and places must see the same partitions.
    ordered = (
        rows.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"))
        .withColumn("bytes", F.coalesce(F.col(f"row.`{size}`"), F.lit(0)).cast("long"))
        .repartitionByRange(*[F.col(f"row.`{c}`") for c in order])
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    running = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy("part").agg(F.sum("bytes").alias("part_bytes"), F.count("*").alias("part_rows"))
    starts = totals.select(
        "part",
        F.coalesce(F.sum("part_bytes").over(running), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("part_rows").over(running), F.lit(0)).alias("rows_before"),
        F.sum("part_bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy(*[F.col(f"row.`{c}`") for c in order])
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition and one per shard: their number, not the data, bounds both broadcasts.
    placed = (
        ordered.withColumn("own_bytes_before", F.coalesce(F.sum("bytes").over(before), F.lit(0)))
        .withColumn("own_rows_before", F.row_number().over(inside) - 1)
        .join(F.broadcast(starts), "part")
        .withColumn("place", F.col("rows_before") + F.col("own_rows_before"))
        .withColumn("middle", F.col("bytes_before") + F.col("own_bytes_before") + F.expr("bytes div 2"))
        .withColumn("shard", F.coalesce(F.least(
            F.floor(F.col("middle") / F.col("all_bytes") * shards), F.lit(shards - 1)), F.lit(0)).cast("int"))
        .select("row", "place", "shard")
        .checkpoint()
    )
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return placed.join(F.broadcast(firsts), "shard").select(
        *[F.col(f"row.`{c}`").alias(c) for c in keep], "shard",
        (F.col("place") - F.col("first_place")).cast("long").alias("slot"))


def write_shards(docs: DataFrame, placed: DataFrame, key: str, path: str) -> None:
    """Write ``docs`` as Parquet with one folder per shard, rows in slot order.

    ``placed`` gives ``shard`` and ``slot`` for each value of ``key``, which is unique.
    """
    (docs.drop("shard", "slot").join(placed.select(key, "shard", "slot"), key)
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
