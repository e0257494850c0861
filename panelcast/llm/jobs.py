"""The corpus operators applied to whole tables: each job takes ``(spark, data_dir)``.

``data_dir`` holds one Parquet table per input. Jobs that write archives or
intermediate tables put them under the folder in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (
    byte_bpe,
    context_mixing,
    conversation_trie,
    decontamination,
    jaccard_join,
    lexical_search,
    pii,
    projection_forest,
    sharding,
    source_mixing,
    toxicity,
    url_filter,
    warc,
)
from panelcast.llm.storage import stored
from panelcast.session import checkpoint_dir, job_folder

SHARDS = 40

# Host, path and verdict; the longest fitting rule wins.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    checkpoint_dir(spark)  # operators cut lineage with checkpoints
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL, with the rule that decided."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def warc_capture_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return the index read back from them, by URL and time."""
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")  # the pages carry no time of their own
    index = warc.archive_pages(_table(spark, data_dir, "pages"), job_folder(spark, "warc"), F.lit(now))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return index.select(*first, *[c for c in index.columns if c not in first])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents into shards of equal bytes; equal texts lie next to each other."""
    docs = _table(spark, data_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", sharding.text_bytes("text").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.xxhash64(text).alias("text_hash"))
    placed = sharding.balanced_shards(rows, "size", ["text_hash", "doc_id"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in documents, substituted words tolerated."""
    return decontamination.find_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; one fifth of the labels is held out for measuring."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels").filter(~_held_out(5, 0)))
    scored = docs.select("doc_id", _held_out(5, 0).alias("held_out"),
                         toxicity.toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def tokenizer_ranks() -> bytes:
    """The rank file of the multilingual byte-level vocabulary in the folder TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    ranks = tokenizer_ranks()
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_texts(docs, ranks)
    decoded = encoded.withColumn("decoded", byte_bpe.decode_column("token_ids", ranks))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document by format and by context, with code-point offsets."""
    scanned = stored(pii.scan(_table(spark, data_dir, "documents").select("doc_id", "text")))
    found = pii.add_contextual(scanned, pii.tokens_behind(scanned, pii.trusted_patterns(scanned)))
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in pii.KINDS],
                        F.sha2(pii.joined(pii.base_labelled()), 256).alias("base_sha256"), pii.joined(F.col("spans")).alias("spans"))


def document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 85 % of their four-word shingles."""
    return jaccard_join.jaccard_components(_table(spark, data_dir, "documents"), size=4, percent=85)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine of at least 0.9."""
    return projection_forest.near_duplicates(_table(spark, data_dir, "embeddings"))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document by mixed bit predictors; one seventh of the documents is held out."""
    scored = context_mixing.score_texts(_table(spark, data_dir, "documents"), ~_held_out(7, 2))
    return scored.withColumn("held_out", ~F.col("learns")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources of documents to target weights, at one and a half times the words there are."""
    mixed = source_mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that rank highest for every benchmark item."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def conversation_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix trie of all conversations, each forked off the first of its twenty after zero to three turns."""
    turns = _table(spark, data_dir, "conversations")
    conv_id = F.col("conv_id")
    forks = turns.select("conv_id").distinct().select(
        "conv_id", (conv_id - conv_id % 20).alias("base_id"), (F.crc32(conv_id.cast("string")) % 4).alias("forked_after"))
    return conversation_trie.prefix_trie(turns, forks)
