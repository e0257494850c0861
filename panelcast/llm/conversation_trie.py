"""Prefix trie of conversations that fork off others, without building their texts.

A fork starts with the first turns of its base and goes on with its own later
turns. Every turn is stored once, by a reference: part of the SHA-256 digest of
its role and text. A prefix has a fingerprint, the sum of hashes of its (depth,
turn) pairs. Sums compose: a fork's fingerprints are the base's sum up to the
fork, plus running sums of its own turns. Conversations with equal
fingerprints share a node; each node then verifies that its members agree in
their last turn and in their parent.

Sums over subtrees need no walk down the trie. The smallest member of a node is
also the smallest in one child at most, so nodes form chains, each owned by one
conversation. A subtree is the chains of all its members, without what its own
chain holds above it: two aggregations, however deep the trie is.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.ordering import numbered, running_sums
from panelcast.llm.source_mixing import word_count
from panelcast.llm.storage import stored

TURN = ["turn_1", "turn_2"]  # reference of a turn
SUMS = ["sum_1", "sum_2", "sum_3", "sum_4"]  # fingerprint of a prefix: sums of 32-bit hashes
NODE, PARENT = ["node_1", "node_2"], ["parent_1", "parent_2"]
ID_RANGE = 10_000  # conversation ids that are joined to text at once


def stored_turns(turns: DataFrame) -> DataFrame:
    """conv_id, place (0, 1, ... by turn, null first, then content), reference and number of words of every turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.select("conv_id", "turn", *[
        F.conv(F.substring(digest, 1 + 15 * k, 15), 16, 10).cast("long").alias(c) for k, c in enumerate(TURN)],
        word_count(text).alias("words"))
    return stored(numbered(rows, ["conv_id"], ["turn", *TURN]).drop("turn"))


def _hashes() -> list[Column]:
    """Four 32-bit hashes of a turn at its depth; the root has none."""
    pairs = [F.xxhash64(F.lit(k), "depth", *TURN) for k in range(2)]
    halves = [half for h in pairs for half in (F.shiftright(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    return [F.when(F.col("depth") > 0, half).otherwise(F.lit(0).cast("long")) for half in halves]


def rebuilt_turns(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """One row per conversation and depth, 0 for the root: its turn's reference and its node's and parent's keys."""
    lengths = turns.groupBy("conv_id").agg(F.count("*").alias("n"))
    own = forks.join(lengths, "conv_id", "left")
    bases = lengths.select(F.col("conv_id").alias("base_id"), F.col("n").alias("n_base"))
    plan = stored(own.join(bases, "base_id", "left").select(
        "conv_id", "base_id", "forked_after", F.least("forked_after", F.coalesce("n_base", F.lit(0))).alias("head"),
        F.greatest(F.coalesce("n", F.lit(0)) - F.col("forked_after"), F.lit(0)).alias("tail")))
    last = F.col("head") + F.col("tail")
    root = plan.select("conv_id", F.lit(0).cast("long").alias("depth"), *[F.lit(None).cast("long").alias(c) for c in TURN],
                       F.lit(0).cast("long").alias("words"), (last == 0).alias("last"))
    head = plan.filter("head > 0").join(turns.withColumnRenamed("conv_id", "base_id"), "base_id").filter("place < head")
    tail = plan.filter("tail > 0").join(turns, "conv_id").filter("place >= forked_after")
    rows = root
    for part, depth in ((head, F.col("place") + 1), (tail, F.col("place") + 1 - F.col("forked_after") + F.col("head"))):
        rows = rows.unionByName(part.withColumn("depth", depth).select(
            "conv_id", "depth", *TURN, "words", (depth == last).alias("last")))
    own_hashes = dict(zip(("hash_1", "hash_2", "hash_3", "hash_4"), _hashes()))
    summed = running_sums(rows.withColumns(own_hashes | dict(zip(SUMS, _hashes()))), "conv_id", "depth", SUMS)
    before = [F.col(s) - F.col(h) for s, h in zip(SUMS, own_hashes)]
    return stored(summed.select(
        "conv_id", "depth", *TURN, "words", "last",
        *[F.xxhash64(F.lit(k), "depth", *SUMS).alias(c) for k, c in enumerate(NODE)],
        *[F.when(F.col("depth") > 0, F.xxhash64(F.lit(k), F.col("depth") - 1, *before)).alias(c)
          for k, c in enumerate(PARENT)]))


def trie_nodes(rows: DataFrame) -> DataFrame:
    """Group prefixes by key, and fail if members of a node differ in their last turn or their parent."""
    checked = [*TURN, *PARENT]
    groups = rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.max("words").alias("words"), *[F.min(c).alias(c) for c in checked], *[F.max(c).alias(f"max_{c}") for c in checked])
    differs = " or ".join(f"{c} != max_{c}" for c in checked)
    conv_id = F.when(F.expr(differs), F.raise_error(F.lit("two different prefixes share a fingerprint")).cast("long"))
    return stored(groups.withColumn("conv_id", conv_id.otherwise(F.col("conv_id"))).select(
        *NODE, *PARENT, "conv_id", "depth", "n_convs", "words"))


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of every node, streamed for nodes of any size."""
    ranges = ends.groupBy(*NODE, F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches):
        node, sha = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*[batch[c].to_pylist() for c in [*NODE, "ids"]]):
                if key == node:
                    sha.update(b",")
                else:
                    if node is not None:
                        done.append((*node, sha.hexdigest()))
                    node, sha = key, hashlib.sha256()
                sha.update(ids.encode())
            yield _table(done)
        if node is not None:
            yield _table([(*node, sha.hexdigest())])

    def _table(done):
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in done], t) for k, t in enumerate(
            (pa.int64(), pa.int64(), pa.string()))], [*NODE, "ends_sha256"])

    return ranges.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids").mapInArrow(
        digest, "node_1 long, node_2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """All nodes of the trie over the rebuilt conversations; see the module for the method.

    ``turns`` has conv_id, turn, role and text. Turns come by ``turn``, null
    first, ties by content; null roles and texts are empty; a repeated row is a
    turn of its own. ``forks`` has one row per conversation: conv_id, base_id
    and forked_after. The conversation is the first ``forked_after`` turns of
    base_id (all if fewer, none if absent), then its own turns after its first
    ``forked_after``. Rows without conv_id are left out. Without forks there
    are no nodes.

    Per node: conv_id, its smallest member; depth; parent_conv_id, null for
    the root; n_convs, its members; n_children; n_leaves, the childless nodes
    of its subtree; saved_tokens, the words that its subtree need not store
    again; ends_sha256, the digest of the members that end here.
    """
    rows = rebuilt_turns(stored_turns(turns.filter("conv_id is not null")), forks.filter("conv_id is not null"))
    nodes = trie_nodes(rows)
    children = nodes.filter("depth > 0").groupBy(*[F.col(p).alias(n) for p, n in zip(PARENT, NODE)]).agg(
        F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                   .withColumn("saved", (F.col("n_convs") - 1) * F.col("words")))
    chains = nodes.groupBy("conv_id").agg(F.count(F.when(F.col("n_children") == 0, 1)).alias("n_leaves"),
                                          F.sum("saved").alias("all_saved"))
    below = rows.select("conv_id", *NODE).join(chains, "conv_id").groupBy(*NODE).agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("all_saved").alias("all_saved"))
    above = running_sums(nodes.select("conv_id", "depth", *NODE, "saved", F.col("saved").alias("above")),
                         "conv_id", "depth", ["above"]).select(*NODE, (F.col("above") - F.col("saved")).alias("above"))
    parents = nodes.select(*[F.col(n).alias(p) for n, p in zip(NODE, PARENT)], F.col("conv_id").alias("parent_conv_id"))
    found = (nodes.drop("saved").join(below, NODE).join(above, NODE).join(id_digests(rows.filter("last")), NODE, "left")
             .join(parents, PARENT, "left"))
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                        (F.col("all_saved") - F.col("above")).alias("saved_tokens"),
                        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
