"""Exact Jaccard self-join of documents on word shingles, by grouped prefixes.

Two sets with a Jaccard similarity of at least s share an element among the
first ``n - ceil(s * n) + 1`` of each set's n elements, in any order common to
all sets. Common shingles come last, so prefixes hold rare ones. Documents
with equal sets form one class, classes with equal prefixes and sizes one
group; only groups are looked up by prefix, and only members of groups that
pass the size and position filters are compared, and of these only pairs whose
sketches leave room for enough common shingles.

A cluster of very many similar documents would still give a pair for every two
of them. Its components are all that is asked for, so neighbours in the lists
and the first of each list are compared first, and afterwards only pairs that
these links left apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from panelcast.llm.components import connected_components
from panelcast.llm.storage import stored
from panelcast.llm.words import mix, shingles, slices, split_words

# Most common shingles that the order of elements knows of. It sets the length
# of look-up lists only; any order gives the same links.
COMMON_SHINGLES = 200_000
# A sketch counts a set's shingles in this many buckets, one byte each.
BUCKETS = 128
PARTNERS = 1_000  # documents that one task compares with the same one
# Bits of the map that tells which texts a comparison needs: 8 MB, whatever the corpus.
MAP_BITS = 1 << 26
MAP_ROW = 1 << 15  # bits in each of its rows, as bitmap_construct_agg makes them


def text_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingles per slice of texts: first row, row in slice, hash; ordered by both."""
    for row, part in slices(texts):
        text, hashes = shingles(split_words(part), size)
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
        yield row, len(part), text[new], hashes[new]


def common_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, sorted, and counts of the shingles that most often recur among neighbouring documents."""
    def count(batches):
        for batch in batches:
            for _, _, _, hashes in text_sets(batch["text"], size):
                values, counts = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[counts > 1].view(np.int64)), pa.array(counts[counts > 1])], ["shingle", "n"])

    top = (docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toPandas())
    hashes = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], top["n"].to_numpy(np.int64)[order]


def sketches(text: np.ndarray, hashes: np.ndarray, rows: int) -> pa.Array:
    """Shingles per bucket of each row's set; a set that overflows a bucket has 255 in all of them."""
    cells = text * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64)
    counts = np.bincount(cells, minlength=rows * BUCKETS).reshape(rows, BUCKETS)
    counts[counts.max(axis=1) >= 255] = 255
    return pa.array([row.tobytes() for row in counts.astype(np.uint8)], pa.binary())


def promising(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that their sketches allow to be similar enough; it drops no pair that is.

    Two sets share at most the smaller count of every bucket. This spares most pairs the comparison of their texts.
    """
    @arrow_udf("boolean")
    def may_link(a: pa.Array, b: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, BUCKETS) for c in (a, b))
        both = np.minimum(x, y).sum(axis=1, dtype=np.int64)
        either = x.sum(axis=1, dtype=np.int64) + y.sum(axis=1, dtype=np.int64) - both
        return pa.array((100 * both >= percent * either) | (x[:, 0] == 255) | (y[:, 0] == 255))

    for side in "ab":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    return pairs.filter(may_link("sketch_a", "sketch_b")).select("a", "b")


def describe_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, n (set size), two digests of the set, its prefix in the common order, and its sketch."""
    common, counts = common_shingles(docs, size)

    def describe(batches):
        for batch in batches:
            for row, rows, text, hashes in text_sets(batch["text"], size):
                n = np.bincount(text, minlength=rows)
                first = np.concatenate([[0], np.cumsum(n)])
                sums = [np.concatenate([[0], np.cumsum(mix(hashes + np.uint64(k)), dtype=np.uint64)]).astype(np.uint64)
                        for k in (1, 2)]
                digests = [(s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums]
                rank = np.zeros(len(hashes), np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
                    rank = np.where(common[at] == hashes, counts[at], 0)
                order = np.lexsort((hashes, rank, text))
                kept = np.where(n > 0, n - (-(-n * percent // 100)) + 1, 0)
                prefix = hashes[order][np.arange(len(hashes)) - first[text] < kept[text]]
                offsets = np.concatenate([[0], np.cumsum(kept)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, rows), pa.array(n), *map(pa.array, digests),
                     pa.ListArray.from_arrays(offsets, pa.array(prefix.view(np.int64))), sketches(text, hashes, rows)],
                    ["doc_id", "n", "digest_1", "digest_2", "prefix", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n long, digest_1 long, digest_2 long, prefix array<long>, sketch binary")


def likely_among(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted``, which has one column; it drops no other.

    Every wanted key sets one bit of a map of fixed size, so the wide rows that a join would drop are not shuffled for it.
    """
    def bit(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column)), F.lit(MAP_BITS))

    row, at = F.floor(bit(wanted.columns[0]) / MAP_ROW), bit(wanted.columns[0]) % MAP_ROW
    bits = wanted.groupBy(row.alias("_row")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    at = bit(key) % MAP_ROW
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return (rows.join(F.broadcast(bits), F.floor(bit(key) / MAP_ROW) == F.col("_row"))
            .filter(F.getbit(byte, (at % 8).cast("int")) == 1).select(rows.columns))


def compare(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """How many shingles each of ``pairs`` (a, b) has in common (``both``) and in all (``either``).

    ``texts`` has doc_id and text. A task streams each a's text and then its
    partners', so it holds two sets at a time beside the current batch. The
    partners of an a with very many are dealt out to several tasks.
    """
    def count(batches):
        key, own = None, None
        for batch in batches:
            keys, docs, found = batch["a"].to_pylist(), batch["b"].to_pylist(), []
            for row, rows, text, hashes in text_sets(batch["text"], size):
                first = np.searchsorted(text, np.arange(rows + 1))
                for k in range(rows):
                    held = hashes[first[k]:first[k + 1]]
                    if keys[row + k] != key:
                        key, own = keys[row + k], held
                    elif docs[row + k] != key:
                        both = len(np.intersect1d(own, held, assume_unique=True))
                        found.append((key, docs[row + k], both, len(own) + len(held) - both))
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in range(4)],
                                             ["a", "b", "both", "either"])

    pairs = stored(pairs.select("a", "b").distinct())
    tasks = pairs.groupBy("a").agg(F.ceil(F.count("*") / PARTNERS).alias("tasks"))
    needed = stored(pairs.join(tasks, "a").select("a", "b", F.pmod(F.xxhash64("b"), "tasks").alias("task")).unionByName(
        tasks.select("a", F.col("a").alias("b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("task"))))
    texts = likely_among(texts.withColumnRenamed("doc_id", "b"), "b", needed.select("b"))
    return (needed.join(texts, "b").select("a", "task", "b", "text").repartition("a", "task")
            .sortWithinPartitions("a", "task", F.col("a") != F.col("b"), "b").select("a", "b", "text")
            .mapInArrow(count, "a long, b long, both long, either long"))


def verify(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets have at least ``percent`` % of their union in common."""
    return compare(pairs, texts, size).filter(100 * F.col("both") >= percent * F.col("either")).select("a", "b")


def far_parts(pairs: DataFrame, parts: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (part_x, part_y) that hold no link, told from the parts' first members.

    One minus the similarity is a distance: members of two parts are at least
    as far apart as the first members are, less each part's radius around its
    first. So two large clusters are told apart without comparing all members.
    """
    distance = 1 - F.col("both") / F.col("either")
    sizes = stored(parts.groupBy("part").agg(F.count("*").alias("size")))
    for side in "xy":
        pairs = pairs.join(sizes.select(F.col("part").alias(f"part_{side}"), F.col("size").alias(f"size_{side}")), f"part_{side}")
    # Small parts are as quickly compared member by member.
    pairs = stored(pairs.filter("size_x * size_y > 2 * (size_x + size_y)").select("part_x", "part_y"))
    large = pairs.select(F.explode(F.array("part_x", "part_y")).alias("part")).distinct()
    spokes = parts.join(large, "part").filter("doc_id != part").select(F.col("part").alias("a"), F.col("doc_id").alias("b"))
    radii = stored(compare(spokes, texts, size).groupBy("a").agg(F.max(distance).alias("radius")))
    far = compare(pairs.select(F.col("part_x").alias("a"), F.col("part_y").alias("b")), texts, size).select(
        F.col("a").alias("part_x"), F.col("b").alias("part_y"), distance.alias("apart"))
    for side in "xy":
        far = far.join(radii.select(F.col("a").alias(f"part_{side}"), F.col("radius").alias(f"radius_{side}")), f"part_{side}", "left")
    gap = F.col("apart") - F.coalesce("radius_x", F.lit(0.0)) - F.coalesce("radius_y", F.lit(0.0))
    return far.filter(gap > 1 - percent / 100 + 1e-9).select("part_x", "part_y")


def _may_reach(a: str, b: str, percent: int) -> Column:
    """Size and position filter for entries ``a`` and ``b`` of one list.

    It keeps a linked pair at the first element its sets share, in the common
    order. Nothing in front of that one is shared, so all they can have in
    common are it and what follows it in the shorter rest.
    """
    n_a, n_b, at_a, at_b = (F.col(f"{x}.{c}") for c in ("n", "at") for x in (a, b))
    shared = F.least(n_a - at_a, n_b - at_b)
    return ((100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b))
            & ((100 + percent) * shared >= percent * (n_a + n_b)))


def jaccard_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    Documents link when their sets of ``size``-word shingles have at least
    ``percent`` % of their union in common; ``component_id`` is the smallest
    doc_id reachable by links. Words are runs without white space, A-Z
    lower-cased. A text of fewer words is one shingle. Null and empty texts
    have no shingles and link with nothing. doc_id identifies a document;
    repeated equal rows are returned as often as they come.
    """
    docs = docs.select("doc_id", "text")
    sets = stored(describe_sets(docs, size, percent))
    key = ["digest_1", "digest_2", "n"]
    classes = (stored(sets.filter("n > 0 and doc_id is not null").groupBy(*key)
               .agg(F.min(F.struct("doc_id", "prefix", "sketch")).alias("least")).select(*key, "least.*")))
    members = classes.select("doc_id", "n", F.xxhash64("prefix").alias("prefix_hash"))
    groups = classes.groupBy(F.xxhash64("prefix").alias("prefix_hash"), "n").agg(
        F.min("doc_id").alias("group"), F.first("prefix").alias("prefix"))
    listed = groups.select("group", "n", F.posexplode("prefix").alias("at", "shingle"))
    lists = Window.partitionBy("shingle").orderBy("n", "group")
    entry, sizes = F.struct("group", "n", "at"), Window.partitionBy("shingle", "n").orderBy("group")
    shared = (stored(listed.withColumns({"before": F.lag(entry).over(lists), "first": F.first(entry).over(sizes),
                                  "after": F.lead("group").over(lists)})
              .filter("before is not null or after is not null").drop("after")))

    members = stored(members.join(groups.drop("prefix"), ["prefix_hash", "n"]).select("doc_id", "group", "n"))
    own = Window.partitionBy("group").orderBy("doc_id")
    # Of a group and of a list, each member is compared with the one before it and with the first of its size.
    in_groups = (members.select(F.array(F.lag("doc_id").over(own), F.first("doc_id").over(own)).alias("near"), "doc_id")
                 .select(F.explode("near").alias("a"), F.col("doc_id").alias("b")).filter("a != b"))
    near = shared.select("group", entry.alias("own"), F.posexplode(F.array("before", "first")).alias("kind", "near"))
    in_lists = (near.filter("near.group != group").filter(_may_reach("near", "own", percent))
                .groupBy("group", "kind", F.col("near.group").alias("near")).count()
                .groupBy(F.col("group").alias("b"), "kind")  # the one that most shingles agree on
                .agg(F.max(F.struct("count", "near")).getField("near").alias("a")).select("a", "b"))
    links = stored(verify(promising(in_groups.unionByName(in_lists), classes, percent), docs, size, percent))

    # Compare what these links left apart: parts of groups in different components.
    parts = stored(members.join(connected_components(links), F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "group", "n", F.coalesce("component", "doc_id").alias("part")))
    entries = shared.select("shingle", "group", "n", "at").join(parts.select("group", "part").distinct(), "group")
    mixed = entries.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high")
    entries = entries.join(mixed.select("shingle"), "shingle")
    apart = (entries.alias("x").join(entries.alias("y"), "shingle")
             .filter((F.col("x.part") < F.col("y.part")) & (F.col("x.group") != F.col("y.group"))
                     & _may_reach("x", "y", percent))
             .select(*[F.col(f"{s}.{c}").alias(f"{c}_{s}") for s in "xy" for c in ("group", "part")]).distinct())
    # One group's members share their prefix, also where no other group lists any of it. Different
    # sets of n shingles have at most n - 1 of n + 1 in common.
    inside = parts.filter(100 * (F.col("n") - 1) >= percent * (F.col("n") + 1)).select("group", "part").distinct()
    apart = apart.unionByName(inside.alias("x").join(inside.alias("y"), "group").filter("x.part < y.part").select(
        F.col("group").alias("group_x"), F.col("x.part").alias("part_x"),
        F.col("group").alias("group_y"), F.col("y.part").alias("part_y")))
    apart = stored(apart)
    apart = apart.join(far_parts(apart.select("part_x", "part_y").distinct(), parts, docs, size, percent),
                       ["part_x", "part_y"], "left_anti")
    for side, name in (("x", "a"), ("y", "b")):
        apart = apart.join(parts.select(F.col("group").alias(f"group_{side}"), F.col("part").alias(f"part_{side}"),
                                        F.col("doc_id").alias(name)), [f"group_{side}", f"part_{side}"])
    links = links.unionByName(verify(promising(apart.select("a", "b"), classes, percent), docs, size, percent))
    found = connected_components(links).withColumnRenamed("node", "kept_id")
    rows = sets.drop("prefix", "sketch").join(classes.select(*key, F.col("doc_id").alias("kept_id")), key, "left")
    return rows.join(found, "kept_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "kept_id", "doc_id").alias("component_id"))
