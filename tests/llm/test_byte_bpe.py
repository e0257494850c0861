"""Whole-text BPE against the tokenizer library, and exact round trips."""

import os

import pytest
import tiktoken
from pyspark.sql import functions as F

from panelcast.llm.byte_bpe import SPLIT_PATTERN, decode_column, encode_texts, parse_ranks, read_ranks

# Texts made up for the test: odd spacing, long runs, many scripts.
TEXTS = [
    None, "", " ", "a", "it's  two\n\n words   ", "x" * 700, " " * 300 + "end", "word\n\n" * 80,
    "Grüße, 東京 2024!! don't 'stop' " * 40, "tail " * 60 + "é" * 400, "\t\t\n mixed   spaces here " * 30,
]


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))


@pytest.mark.parametrize("chunk, overlap", [(32_768, 1_024), (100, 30), (64, 64)])
def test_pieces_give_the_ids_of_whole_texts(spark, ranks, chunk, overlap):
    docs = spark.createDataFrame([(k % 5, t, "x") for k, t in enumerate(TEXTS * 2)], "doc_id long, text string, piece string")
    encoded = encode_texts(docs, ranks, chunk_chars=chunk, overlap=overlap)
    rows = encoded.select("text", "piece", "token_ids", decode_column("token_ids", ranks).alias("back")).collect()
    library = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(ranks), special_tokens={})
    assert sorted(r.text or "" for r in rows) == sorted(t or "" for t in TEXTS * 2)
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")
        assert row.piece == "x"


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string, token_ids string")
    assert encode_texts(docs, ranks).filter(F.size("token_ids") >= 0).count() == 0
