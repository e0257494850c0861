"""Benchmark passages in training texts, found by spaced seeds.

A spaced seed is a fixed mask over consecutive words that ignores some of
them. Windows of the test texts are hashed under every mask and joined with
the same hashes of the training texts, so a hit survives substituted words at
ignored places. Around each hit both texts are laid side by side and the
longest stretch that agrees in most words is kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from panelcast.llm.words import PUNCTUATION, mix, slices, split_words

# 1: the word must agree, 0: any word. Wherever the substituted words lie, a
# stretch of MIN_WORDS matches at MIN_SHARE leaves at least one of the masks intact.
MASKS = ("11011011", "10110111", "11101101", "11111001", "11100000111")
MIN_WORDS = 12
MIN_SHARE = 0.8
# Test words held by a task at once; more are matched in further blocks.
BLOCK_WORDS = 500_000

OVERLAP = "array<struct<item_id: long, first_word: int, words: int, matched: int>>"


def _seed_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the words that ``mask`` keeps, for every window."""
    windows = max(len(hashes) - len(mask) + 1, 0)
    total = np.full(windows, len(mask), np.uint64)
    for k, kept in enumerate(mask):
        if kept == "1":
            total += hashes[k:k + windows] * (mix(np.uint64([k + 7]))[0] | np.uint64(1))
    return mix(total)


def best_stretch(agree: np.ndarray, min_share: float) -> tuple[int, int, int]:
    """(first, length, matches) of the stretch with most matches at a share of ``min_share``.

    A match scores ``1 - min_share`` and a miss ``-min_share``; a stretch holds
    the share when its sum is not negative. For every end the earliest such
    start has most matches. The shortest of equal stretches is returned, so it
    starts and ends with a match.
    """
    places = np.flatnonzero(agree)
    if not len(places):
        return 0, 0, 0
    matches = np.concatenate([[0], np.cumsum(agree)])
    sums = matches - min_share * np.arange(len(matches))
    start = np.searchsorted(-np.minimum.accumulate(sums), -sums - 1e-9)  # sums are rounded
    found = matches - matches[start]
    end = np.flatnonzero(found == found.max())
    first = places[matches[start[end]]]
    length = places[matches[end] - 1] + 1 - first
    best = np.argmin(length)
    return int(first[best]), int(length[best]), int(found.max())


class TestIndex:
    """Word hashes and seed hashes of one block of test texts."""

    __test__ = False

    def __init__(self, ids: list[int], texts: list[str], masks: tuple[str, ...]):
        self.ids, self.masks = ids, masks
        parts = [split_words(part, PUNCTUATION) for _, part in slices(pa.array(texts, pa.string()))]
        self.hashes = np.concatenate([p.hashes for p in parts] or [np.zeros(0, np.uint64)])
        self.first = np.concatenate([[0], np.cumsum(np.concatenate([p.counts for p in parts] or [[]]))]).astype(int)
        self.seeds = []
        item = np.repeat(np.arange(len(ids)), np.diff(self.first))
        for mask in masks:
            seeds = _seed_hashes(self.hashes, mask)
            at = np.arange(len(seeds))
            at = at[item[at] == item[at + len(mask) - 1]]  # windows within one text
            at = at[np.argsort(seeds[at], kind="stable")]
            known = np.zeros(1 << 22, bool)  # sifts out most windows before the exact look-up
            known[seeds[at] & np.uint64(len(known) - 1)] = True
            self.seeds.append((seeds[at], at, known))

    def overlaps(self, hashes: np.ndarray, first: np.ndarray, min_words: int, min_share: float) -> dict[int, list]:
        """Overlaps by text, for texts whose words start at ``first`` in ``hashes``."""
        diagonals = set()
        for mask, (sorted_seeds, places, known) in zip(self.masks, self.seeds):
            seeds = _seed_hashes(hashes, mask)
            at = np.flatnonzero(known[seeds & np.uint64(len(known) - 1)])
            left = np.searchsorted(sorted_seeds, seeds[at], "left")
            right = np.searchsorted(sorted_seeds, seeds[at], "right")
            hit = right > left
            at, left, count = at[hit], left[hit], (right - left)[hit]
            place = places[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - left, count)]
            at = np.repeat(at, count)
            text = np.searchsorted(first, at, "right") - 1
            whole = at + len(mask) <= first[text + 1]
            item = np.searchsorted(self.first, place, "right") - 1
            diagonals.update(zip(text[whole].tolist(), item[whole].tolist(), (at - place)[whole].tolist()))
        found: dict[int, dict[int, tuple]] = {}
        for text, item, shift in diagonals:
            start = max(self.first[item], first[text] - shift)
            stop = min(self.first[item + 1], first[text + 1] - shift)
            agree = self.hashes[start:stop] == hashes[start + shift:stop + shift]
            begin, length, matched = best_stretch(agree, min_share)
            if matched >= min(min_words, self.first[item + 1] - self.first[item]):
                entry = (matched, -length, int(start + shift + begin - first[text]))
                best = found.setdefault(text, {})
                best[item] = max(best.get(item, entry), entry)
        return {text: [{"item_id": self.ids[item], "first_word": at, "words": -length, "matched": matched}
                       for item, (matched, length, at) in sorted(items.items())] for text, items in found.items()}


def overlap_column(text: Column | str, tests: DataFrame, min_words: int = MIN_WORDS, min_share: float = MIN_SHARE,
                   masks: tuple[str, ...] = MASKS) -> Column:
    """Benchmark overlaps of a text: one entry per test item, an empty array where there is none.

    ``tests`` has ``item_id`` and ``text``. Words are runs of letters and
    digits in lower case, so punctuation and white space do not matter. An
    item overlaps when a stretch of both texts agrees in ``min_share`` of its
    words and in at least ``min_words`` words, or in all words of a shorter
    item. Items shorter than a mask, and null or empty texts, never overlap.
    Every item is matched against every text: tests beyond ``BLOCK_WORDS``
    words are split into blocks, each held in memory by itself.
    """
    tests = tests.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // (4 * BLOCK_WORDS)
    found = []
    for block in range(blocks):
        rows = tests.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        ids, texts = [r.item_id for r in rows], [r.text for r in rows]
        found.append(_overlap_udf(ids, texts, min_words, min_share, masks)(text))
    return found[0] if blocks == 1 else F.concat(*found)


def _overlap_udf(ids, texts, min_words, min_share, masks):
    held = []

    @arrow_udf(OVERLAP)
    def overlaps(column: pa.Array) -> pa.Array:
        if not held:
            held.append(TestIndex(ids, texts, masks))
        out: list[list] = [[] for _ in range(len(column))]
        for row, part in slices(column):
            words = split_words(part, PUNCTUATION)
            for text, items in held[0].overlaps(words.hashes, words.first, min_words, min_share).items():
                out[row + text] = items
        return pa.array(out, pa.list_(pa.struct([
            ("item_id", pa.int64()), ("first_word", pa.int32()), ("words", pa.int32()), ("matched", pa.int32())])))

    return overlaps


def find_overlaps(docs: DataFrame, tests: DataFrame, **options) -> DataFrame:
    """One row per document and benchmark item that overlap: doc_id and the overlap's fields."""
    return docs.select("doc_id", F.explode(overlap_column("text", tests, **options)).alias("overlap")).select(
        "doc_id", "overlap.*")
