"""Prepare a document corpus for training: filter, deduplicate, decontaminate, mask, tokenise.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and
returns a DataFrame that is stored before the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import byte_bpe, decontamination, jaccard_join, pii, toxicity
from panelcast.llm.jobs import tokenizer_ranks
from panelcast.session import checkpoint_dir, job_folder

TOXIC = 0.5  # score from which a document is rejected


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not; the labels teach the scores."""
    checkpoint_dir(spark)
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.filter(toxicity.toxicity_score("text", model) < TOXIC)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of every group of documents that share 80 % of their five-word shingles.

    Rows without a doc_id stay; they cannot be told apart.
    """
    checkpoint_dir(spark)
    groups = jaccard_join.jaccard_components(docs)
    extra = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    tests = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return docs.filter(F.size(decontamination.overlap_column("text", tests)) == 0)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by their kind; ``n_chars`` follows the new text."""
    checkpoint_dir(spark)
    masked = pii.mask_texts(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids, and check that they decode to the text."""
    ranks = tokenizer_ranks()
    encoded = byte_bpe.encode_texts(docs, ranks)
    back = byte_bpe.decode_column("token_ids", ranks) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.withColumns({"n_tokens": F.size("token_ids"), "round_trip": back})


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", mask_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; every stage's output is stored as Parquet."""
    folder = job_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
