"""Connected components of an edge table, for graphs larger than one machine."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.storage import stored


def roots(pairs) -> dict[int, int]:
    """Smallest node reachable from every node of ``pairs``, by union-find."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def _contract(batches):
    """Replace each batch's edges by one edge per node, to the batch's root of it."""
    for batch in batches:
        found = roots(zip(batch["a"].to_pylist(), batch["b"].to_pylist()))
        stars = [(a, b) for a, b in found.items() if a != b]
        yield pa.RecordBatch.from_arrays([pa.array([s[k] for s in stars], pa.int64()) for k in (0, 1)], ["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node of an edge.

    ``edges`` has long columns ``a`` and ``b`` without nulls; direction,
    repeats and loops do not matter. Edges are contracted within each batch and
    then point from the larger node to the smaller. In every round they move on
    to the smallest node that their end points to, and a node's further ends
    are linked to its smallest one. When nothing changes, all nodes of a
    component point to its smallest; the number of rounds grows with the
    logarithm of the longest chain.
    """
    edges = stored(edges.select("a", "b").mapInArrow(_contract, "a long, b long").distinct())
    ends = Window.partitionBy("a").orderBy("b", F.desc("changed"))
    so_far = ends.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    while True:
        least = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("next"))
        moved = edges.select("a", "b").join(least, "b", "left").select(
            "a", F.coalesce("next", "b").alias("b"), F.col("next").isNotNull().alias("changed"))
        seen = moved.withColumns({"before": F.lag("b").over(ends), "least": F.first("b").over(so_far)})
        further = F.col("before").isNotNull()
        edges = stored(seen.filter("before is null or before != b").select(
            F.when(further, F.col("b")).otherwise(F.col("a")).alias("a"), F.col("least").alias("b"),
            (further | F.col("changed")).alias("changed")))
        if edges.filter("changed").isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
