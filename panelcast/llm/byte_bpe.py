"""Byte-level BPE over whole texts, long texts encoded in parallel pieces.

Texts longer than a chunk are cut into chunks that overlap. Each chunk is
pre-tokenised by itself. In an overlap both chunks soon place the same
boundaries between pre-tokens; at the first boundary they share the text can
be cut without changing any token. The pieces between such cuts are encoded
independently and their ids joined in order. Decoding joins the ids' bytes.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Contractions, words, numbers and other signs with their leading space, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024


def read_ranks(path: str) -> bytes:
    """The content of a rank file: base64 of a token's bytes and its id per line."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def encode_column(text: Column | str, ranks: bytes) -> Column:
    """Token ids of each text, encoded in one piece; null and empty texts have none."""
    held = []

    @arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        import tiktoken

        if not held:
            held.append(tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(ranks),
                                          special_tokens={}))
        ids = [np.asarray(held[0].encode_ordinary(text.as_py() or ""), np.int32) for text in column]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *ids]))

    return encode(text)


def decode_column(ids: Column | str, ranks: bytes) -> Column:
    """The bytes that each array of ids stands for; null arrays give no bytes."""
    held = []

    @arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        if not held:
            held.append({rank: token for token, rank in parse_ranks(ranks).items()})
        token = held[0].__getitem__
        return pa.array([b"".join(map(token, row.values.to_pylist() if row.is_valid else ())) for row in column],
                        pa.binary())

    return decode(ids)


def safe_boundaries(text: str, pattern, ends_here: bool) -> list[int]:
    """Offsets where one pre-token ends and the next starts, apart from those after white space.

    White space looks at what follows it, so a cut behind it could change it.
    The last pre-token may go on beyond ``text`` unless the document ends here.
    """
    ends = [m.end() for m in pattern.finditer(text)]
    if not ends_here:
        ends = ends[:-1]
    return [0] + [e for e in ends if not text[e - 1].isspace()]


def _shared_edges(chunk: Column, last: Column, chunk_chars: int, overlap: int) -> Column:
    """Boundaries in a chunk's overlaps: ``head`` with the chunk before, ``tail`` with the one after."""
    held = []

    @arrow_udf("head array<int>, tail array<int>")
    def edges(chunks: pa.Array, lasts: pa.Array) -> pa.Array:
        import regex

        if not held:
            held.append(regex.compile(SPLIT_PATTERN))
        rows = []
        for text, ends_here in zip(chunks.to_pylist(), lasts.to_pylist()):
            at = safe_boundaries(text, held[0], ends_here)
            rows.append({"head": [a for a in at if 0 < a <= overlap],
                         "tail": [a - chunk_chars for a in at if a > chunk_chars]})
        return pa.array(rows, pa.struct([("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))]))

    return edges(chunk, last)


def cut_long_texts(docs: DataFrame, text: str, chunk_chars: int, overlap: int) -> DataFrame:
    """Pieces of every text: ``row_id``, ``piece`` (their order) and ``part``; ``row`` stands in the first.

    Every piece starts and ends at a pre-token boundary of its whole text. If
    two chunks share no boundary, as in a run of letters longer than the
    overlap, the rest of that text is one piece.
    """
    chunks = (
        docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
                    .alias("row"), F.col(f"`{text}`").alias("text"))
        .select("row_id", "row", "text", F.explode(F.sequence(
            F.lit(0), F.expr(f"(length(text) - 1) div {chunk_chars}"))).alias("chunk"))
        .select("row_id", "chunk", F.when(F.col("chunk") == 0, F.col("row")).alias("row"),
                (F.length("text") <= (F.col("chunk") + 1) * chunk_chars).alias("last"),
                F.substring("text", F.col("chunk") * chunk_chars + 1, F.lit(chunk_chars + overlap)).alias("text"))
        .withColumn("edges", _shared_edges(F.col("text"), F.col("last"), chunk_chars, overlap))
    )
    order = Window.partitionBy("row_id").orderBy("chunk")
    cut = F.when(F.col("chunk") == 0, 0).otherwise(
        F.array_min(F.array_intersect("edges.head", F.lag("edges.tail").over(order))))
    placed = (
        chunks.withColumn("cut", cut)
        .withColumn("synced", F.bool_and(F.col("cut").isNotNull()).over(order))
        .withColumn("begin", F.when(F.col("synced"), F.col("cut")).otherwise(0))
        .withColumn("end", chunk_chars + F.when(F.lead("synced").over(order), F.lead("cut").over(order)).otherwise(0))
        .withColumn("piece", F.sum(F.col("synced").cast("int")).over(order))
    )
    parts = placed.groupBy("row_id", "piece").agg(
        F.first("row", ignorenulls=True).alias("row"),
        F.array_sort(F.collect_list(F.struct("chunk", F.substring(
            "text", F.col("begin") + 1, F.col("end") - F.col("begin")).alias("text")))).alias("texts"))
    return parts.select("row_id", "piece", "row", F.concat_ws("", "texts.text").alias("part"))


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", into: str = "token_ids",
                 chunk_chars: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Add the array ``into`` with each text's token ids; all rows and columns stay.

    The ids equal those of encoding the whole text at once. Null and empty
    texts get an empty array. A column already named ``into`` is replaced.
    Only texts longer than ``chunk_chars`` are shuffled.
    """
    docs = docs.drop(into)
    size = F.coalesce(F.length(f"`{text}`"), F.lit(0))
    short = docs.filter(size <= chunk_chars).withColumn(into, encode_column(F.col(f"`{text}`"), ranks))
    pieces = cut_long_texts(docs.filter(size > chunk_chars), text, chunk_chars, overlap)
    encoded = pieces.repartition("row_id", "piece").withColumn("ids", encode_column("part", ranks))
    joined = encoded.groupBy("row_id").agg(
        F.first("row", ignorenulls=True).alias("row"),
        F.array_sort(F.collect_list(F.struct("piece", "part", "ids"))).alias("pieces"))
    long = joined.select(*[
        F.concat_ws("", "pieces.part").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns
    ], F.flatten("pieces.ids").alias(into))
    return short.unionByName(long)
