"""Running totals, exact quantiles and distribution distances in groups too large for one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import reliable_checkpoint


def running_totals(rows: DataFrame, group: list[str], order: str, totals: list[str]) -> DataFrame:
    """Replace the columns ``totals`` by their sums over the group's rows up to and including the own one.

    ``order`` must be unique within a group, and neither it nor the group null.
    The rows are dealt out by range, so a large group lies in several
    partitions; each sums up its own part, and only one total per partition
    and group is passed on.
    """
    laid = reliable_checkpoint(rows.repartitionByRange(*group, order).withColumn("_part", F.spark_partition_id()))
    inside = Window.partitionBy("_part", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = laid.groupBy("_part", *group).agg(*[F.sum(c).alias(c) for c in totals]).select(
        "_part", *group, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in totals])
    summed = laid.withColumns({c: F.sum(c).over(inside) for c in totals}).join(parts, ["_part", *group])
    return summed.select(*[(F.col(c) + F.col(f"_before_{c}")).alias(c) if c in totals else F.col(c) for c in rows.columns])


def exact_quantiles(rows: DataFrame, group: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Per group, each named quantile of the non-null values, interpolated linearly between neighbours.

    With n values in ascending order, quantile p lies at position 1 + p (n - 1).
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_upto"))
    sizes = reliable_checkpoint(counts.groupBy(*group).agg(F.sum("_upto").alias("_n")))
    ranked = running_totals(counts, group, value, ["_upto"]).join(sizes, group)

    def at(position: Column) -> Column:
        return F.min(F.when(F.col("_upto") > position, F.col(value)))

    place = {name: F.lit(p) * (F.col("_n") - 1) for name, p in quantiles.items()}
    found = ranked.groupBy(*group).agg(F.first("_n").alias("_n"), *[
        at(side(p)).alias(f"_{side.__name__}_{name}") for name, p in place.items() for side in (F.floor, F.ceil)])
    return found.select(*group, *[
        (F.col(f"_floor_{name}") + (p - F.floor(p)) * (F.col(f"_ceil_{name}") - F.col(f"_floor_{name}"))).alias(name)
        for name, p in place.items()])


def distribution_distance(first: DataFrame, second: DataFrame, group: list[str], columns: list[str]) -> DataFrame:
    """How far two tables' columns differ in distribution, per group that both have and column.

    ``ks`` is the largest difference, over all x, between the two shares of
    non-null values that are at most x; null if a side has no values.
    ``null_first`` and ``null_second`` are the shares of null.
    """
    def long(df: DataFrame, side: int) -> DataFrame:
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]))
        return (df.select(*group, cells.alias("_c")).groupBy(*group, "_c.feature", "_c.value")
                .agg(F.count(F.lit(1)).alias(f"n_{side}")).withColumn(f"n_{1 - side}", F.lit(0).cast("long")))

    keys = [*group, "feature"]
    counts = reliable_checkpoint(long(first, 0).unionByName(long(second, 1)).groupBy(*keys, "value").agg(
        F.sum("n_0").alias("n_0"), F.sum("n_1").alias("n_1")))
    present = F.col("value").isNotNull()
    sizes = reliable_checkpoint(counts.groupBy(*keys).agg(
        *[F.sum(f"n_{k}").alias(f"rows_{k}") for k in (0, 1)],
        *[F.coalesce(F.sum(F.when(present, F.col(f"n_{k}"))), F.lit(0)).alias(f"values_{k}") for k in (0, 1)])
        .filter("rows_0 > 0 and rows_1 > 0"))
    shares = [F.col(f"n_{k}") / F.nullif(F.col(f"values_{k}"), F.lit(0)) for k in (0, 1)]
    furthest = running_totals(counts.filter(present), keys, "value", ["n_0", "n_1"]).join(sizes, keys).groupBy(*keys).agg(
        F.max(F.abs(reduce(Column.__sub__, shares))).alias("ks"))
    return sizes.join(furthest, keys, "left").select(
        *keys, "ks", *[(1 - F.col(f"values_{k}") / F.col(f"rows_{k}")).alias(f"null_{name}")
                       for k, name in enumerate(("first", "second"))])
