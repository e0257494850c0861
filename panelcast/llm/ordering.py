"""Places and running sums inside groups of any size.

A group may hold most rows of a table, so it is never gathered in one task: a
global sort spreads it over partitions, every partition counts its own part,
and only those counts meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.storage import stored

STRETCH = 10_000  # consecutive rows of a group that one running sum covers


def _same(left: DataFrame, right: DataFrame, columns: dict[str, str]) -> Column:
    """Join condition on pairs of columns, null equal to null."""
    return reduce(Column.__and__, [left[a].eqNullSafe(right[b]) for a, b in columns.items()])


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``place``: 0, 1, ... within each group, by ``order``; nulls come first, rows equal in all of it may swap."""
    keys = [*group, *order]
    # monotonically_increasing_id holds the partition in its upper 31 bits and the row in the lower 33.
    laid = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("id", F.monotonically_increasing_id()).withColumn("part", F.shiftright("id", 33)))
    names = {c: f"group_{k}" for k, c in enumerate(group)}
    runs = laid.groupBy(F.col("part").alias("run_part"), *[F.col(c).alias(n) for c, n in names.items()]).agg(
        F.min("id").alias("first_id"), F.count("*").alias("n"))
    earlier = Window.partitionBy(*names.values()).orderBy("run_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = stored(runs.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n"))
    return laid.join(runs, _same(laid, runs, {"part": "run_part", **names})).select(
        *rows.columns, (F.col("id") - F.col("first_id") + F.col("before")).alias("place"))


def running_sums(rows: DataFrame, group: str, place: str, sums: list[str]) -> DataFrame:
    """Replace the columns ``sums`` by their sums over the group's rows up to and including the own one.

    ``place`` numbers the rows of a group by distinct integers from 0 or 1 on; ``group`` holds no null.
    """
    cut = rows.withColumn("stretch", F.floor(F.col(place) / STRETCH))
    inside = Window.partitionBy(group, "stretch").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    # Only groups longer than one stretch have rows here.
    before = (cut.groupBy(group, "stretch").agg(*[F.sum(c).alias(c) for c in sums])
              .select(group, "stretch", *[F.sum(c).over(earlier).alias(f"before_{c}") for c in sums]).filter("stretch > 0"))
    summed = cut.withColumns({c: F.sum(c).over(inside) for c in sums}).join(before, [group, "stretch"], "left")
    return summed.select(*[(F.col(c) + F.coalesce(f"before_{c}", F.lit(0))).alias(c) if c in sums else F.col(c)
                           for c in rows.columns])
