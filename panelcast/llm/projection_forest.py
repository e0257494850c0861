"""Near-duplicate vectors by random projections.

In every one of several tables a vector goes to the bucket of the random
direction that it points along most, or against most. Similar vectors often
share a bucket, others seldom do. The number of buckets follows the number of
vectors, so buckets keep their size; the number of tables follows from how often
pairs that are just similar enough share a bucket, tried out on a sample.
Vectors that share a bucket are compared in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from panelcast.llm.components import connected_components
from panelcast.llm.storage import stored

SAMPLE = 2_000  # vectors that the number of tables is fitted on; all vectors are indexed and compared
RECALL = 0.97
BUCKET_ROWS = 500  # mean size of a bucket
BLOCK_ROWS = 4_000  # a larger bucket is compared block by block
MOST_TABLES = 32
MOST_ENDS = 512  # more buckets come from several choices of a direction


def unit_rows(vectors) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps squares of very large or small values finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class Tables:
    """Random directions of every table, fitted so that pairs of cosine ``min_cosine`` meet with probability ``recall``."""

    def __init__(self, sample: np.ndarray, rows: int, min_cosine: float, recall: float, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.centre = sample.mean(0)
        noise = draw.normal(size=sample.shape)
        noise -= (noise * sample).sum(1, keepdims=True) * sample
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-300)
        partners = min_cosine * sample + np.sqrt(max(1 - min_cosine**2, 0)) * noise
        buckets = rows / BUCKET_ROWS
        while buckets > 1:
            choices = int(np.ceil(np.log(buckets) / np.log(MOST_ENDS)))
            width = int(np.ceil(buckets ** (1 / choices) / 2))
            self.directions = draw.normal(size=(MOST_TABLES, choices, sample.shape[1], width))
            self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
            met = np.logical_or.accumulate(self.buckets(sample) == self.buckets(partners), axis=1).mean(0)
            if met[-1] >= recall:
                self.directions = self.directions[:int(np.argmax(met >= recall)) + 1]
                return
            buckets /= 4
        self.directions = np.zeros((1, 0, sample.shape[1], 1))  # one bucket for all

    def buckets(self, x: np.ndarray) -> np.ndarray:
        """Number of every row's bucket in each table."""
        x = x - self.centre
        found = np.zeros((len(x), len(self.directions)), np.int64)
        for table, choices in enumerate(self.directions):
            for directions in choices:
                along = x @ directions
                best = np.abs(along).argmax(1)
                end = 2 * best + (along[np.arange(len(x)), best] > 0)
                found[:, table] = found[:, table] * 2 * directions.shape[1] + end
        return found


def merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of ``a[k]`` and ``b[k]`` for every k; ``group`` holds each row's group, named by its first row."""
    while True:
        one, other = group[a], group[b]
        apart = one != other
        if not apart.any():
            return group
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        group = group.copy()
        np.minimum.at(group, np.maximum(one, other), np.minimum(one, other))
        while (group[group] != group).any():
            group = group[group]


def _compare(min_cosine: float):
    """Links within one block pair of a bucket: a star edge and the number of linked vectors per class."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        table, low, high = (int(rows[c].iloc[0]) for c in ("table", "low", "high"))
        x = unit_rows(rows["embedding"])
        ids, copies, block = (rows[c].to_numpy() for c in ("vec_id", "copies", "block"))
        earlier = np.stack(rows["buckets"].to_numpy())[:, :table]
        links, group, linked = np.zeros(len(rows), np.int64), np.arange(len(rows)), np.zeros(len(rows), bool)
        for start in range(0, len(rows), 500):
            a, b = np.nonzero(x[start:start + 500] @ x.T >= min_cosine)
            a += start
            keep = (a < b) if low == high else (block[a] == low) & (block[b] == high)
            a, b = a[keep], b[keep]
            linked[a] = linked[b] = True
            group = merge(group, a, b)
            for k in range(0, len(a), 100_000):  # a pair that meets in several tables counts in the first
                i, j = a[k:k + 100_000], b[k:k + 100_000]
                new = ~(earlier[i] == earlier[j]).any(1)
                i, j = i[new], j[new]
                links += np.bincount(i, copies[j], len(links)).astype(np.int64)
                links += np.bincount(j, copies[i], len(links)).astype(np.int64)
        return pd.DataFrame({"a": ids[linked], "b": ids[group[linked]], "links": links[linked]})
    return compare


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.9, recall: float = RECALL) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    Two vectors link when they are found and their cosine is at least
    ``min_cosine``; of the pairs just that similar, a share of about ``recall``
    is found, of closer ones more. Null, empty and zero vectors and those with null or
    non-finite components link with nothing, nor do vectors of different
    lengths. Equal vectors are compared once and always link. Repeated rows of
    one vec_id count as vectors of their own. ``component_id`` is the smallest
    vec_id reachable by links; ``kept`` marks the vector that bears it.
    """
    value = F.col("embedding").cast("array<double>")
    usable = F.coalesce(F.forall(value, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
                        & F.exists(value, lambda v: v != 0), F.lit(False))
    keys = ["key_1", "key_2"]
    rows = vectors.select("vec_id", F.when(usable, value).alias("embedding"))
    rows = rows.withColumns({k: F.xxhash64(F.lit(k), "embedding") for k in keys})
    classes = (stored(rows.filter("embedding is not null").groupBy(*keys)
               .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))))
    widths = [r.width for r in classes.select(F.size("embedding").alias("width")).distinct().collect()]
    found = None
    for width in widths:
        links = _links(classes.filter(F.size("embedding") == width), min_cosine, recall)
        found = links if found is None else found.unionByName(links)
    members = rows.select("vec_id", *keys, F.col("embedding").isNotNull().alias("usable"))
    if found is None:
        return members.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.lit(True).alias("kept"))
    found = stored(found)
    counts = found.groupBy(F.col("a").alias("class_id")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.filter("a != b")).withColumnRenamed("node", "class_id")
    named = (classes.select(*keys, F.col("vec_id").alias("class_id"), "copies")
             .join(counts, "class_id", "left").join(parts, "class_id", "left"))
    joined = members.join(named, keys, "left")
    component = F.when(F.col("usable"), F.coalesce("component", "class_id")).otherwise(F.col("vec_id"))
    return joined.select(
        "vec_id", F.when(F.col("usable"), F.col("copies") - 1 + F.coalesce("links", F.lit(0))).otherwise(0)
        .cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def _links(classes: DataFrame, min_cosine: float, recall: float) -> DataFrame:
    """Star edges (a, b) and linked vectors per class, over all buckets."""
    sample = classes.orderBy("key_1", "key_2").limit(SAMPLE).select("embedding").toPandas()
    tables = Tables(unit_rows(sample["embedding"]), classes.count(), min_cosine, recall)

    @pandas_udf("array<long>")
    def buckets(embeddings: pd.Series) -> pd.Series:
        return pd.Series(list(tables.buckets(unit_rows(embeddings))))

    placed = stored(classes.withColumn("buckets", buckets("embedding")))
    # Only buckets of several blocks are listed: at most the number of vectors over the size of a block, per table.
    large = (placed.select(F.posexplode("buckets").alias("table", "bucket")).groupBy("table", "bucket").count()
             .filter(F.col("count") > BLOCK_ROWS).select("table", "bucket", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")))
    placed = (placed.select("*", F.posexplode("buckets").alias("table", "bucket")).join(F.broadcast(large), ["table", "bucket"], "left")
              .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod("key_1", "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    return placed.select("table", "bucket", "low", "high", "block", "vec_id", "copies", "embedding", "buckets").groupBy(
        "table", "bucket", "low", "high").applyInPandas(_compare(min_cosine), "a long, b long, links long")
