"""Ranked lexical search: the best documents for every query, by MaxScore with bounds for pairs of terms.

One pass over the texts keeps, per document, its length and how often it holds
each query term. From these come the terms' document frequencies and weights,
and for every term its highest contribution to any document's score. Each
query's terms are then paired by weight. The intersection of a pair's lists,
computed once beforehand, gives the highest contribution of both terms to one
document, which is often well below the sum of their single maxima.

A task reads its documents in batches and keeps the best so far of each query.
Once there are enough, pairs whose bounds together stay below the worst of them
cannot lift a document alone: their lists are not read through, only looked up
for documents that the other terms found, and only while these can still get
in. The tasks' best are merged at the end.

Queries are taken in blocks, so what a task holds of them has a bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.storage import stored
from panelcast.llm.words import PUNCTUATION, slices, split_words

BLOCK_TERMS = 200_000  # terms of all queries in a block, about 5 MB in every task


class Queries(NamedTuple):
    """A block of queries; ``terms`` are places in ``hashes``, heaviest first once weights are known."""

    hashes: np.ndarray  # sorted hashes of all distinct terms
    ids: list[int | None]
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """Queries (item_id, text) with at least one term, in blocks of about BLOCK_TERMS terms."""
    def block(found):
        hashes = np.unique(np.concatenate([values for _, values, _ in found]))
        return Queries(hashes, [i for i, _, _ in found], [np.searchsorted(hashes, v) for _, v, _ in found],
                       [n for _, _, n in found])

    found, size = [], 0
    for row in queries.select("item_id", "text").distinct().toLocalIterator():
        values, counts = np.unique(split_words(pa.array([row.text or ""], pa.large_string()), PUNCTUATION).hashes,
                                   return_counts=True)
        if len(values):
            found.append((row.item_id, values, counts))
            size += len(values)
        if size >= BLOCK_TERMS:
            yield block(found)
            found, size = [], 0
    if found:
        yield block(found)


def count_terms(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """doc_id, n (terms with repeats), and the places in ``hashes`` and counts of the query terms in every document."""
    def count(batches):
        for batch in batches:
            for row, part in slices(batch["text"]):
                words = split_words(part, PUNCTUATION)
                at = np.minimum(np.searchsorted(hashes, words.hashes), len(hashes) - 1)
                known = hashes[at] == words.hashes
                pairs, counts = np.unique(words.text_of_word[known] * len(hashes) + at[known], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(part) + 1) * len(hashes)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(part)), pa.array(words.counts),
                     pa.ListArray.from_arrays(ends, pa.array((pairs % len(hashes)).astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))], ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


def weigh(index: DataFrame, terms: int) -> tuple[np.ndarray, int, int]:
    """Weight of every term by its document frequency, number of documents with a term, and of all their terms."""
    n, total = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(terms, np.int64)
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = count
    return np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in frequency], np.int64), n, total


class Lists:
    """A batch of the index by term: which documents hold it and what it adds to their score."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n: int, total: int):
        terms = batch["terms"].flatten().to_numpy()
        counts = batch["counts"].flatten().to_numpy().astype(np.int64)
        docs = np.repeat(np.arange(len(batch)), np.diff(batch["terms"].offsets.to_numpy()))
        length = 75 + 25 * batch["n"].to_numpy() * n // total
        impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * length[docs]))
        order = np.argsort(terms, kind="stable")
        self.docs, self.impacts = docs[order], impacts[order]
        self.ends = np.searchsorted(terms[order], np.arange(len(weights) + 1))

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.ends[term], self.ends[term + 1])
        return self.docs[part], self.impacts[part]

    def look_up(self, term: int, docs: np.ndarray) -> np.ndarray:
        """What ``term`` adds to each of ``docs``, by binary search."""
        held, impacts = self.of(term)
        if not len(held):
            return np.zeros(len(docs), np.int64)
        at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
        return np.where(held[at] == docs, impacts[at], 0)


def pair_terms(queries: Queries, weights: np.ndarray) -> tuple[Queries, np.ndarray]:
    """Sort every query's terms by weight, heaviest first, and list the distinct pairs of neighbours, row by row."""
    orders = [np.lexsort((terms, -weights[terms] * repeats)) for terms, repeats in zip(queries.terms, queries.repeats)]
    queries = queries._replace(terms=[t[o] for t, o in zip(queries.terms, orders)],
                               repeats=[n[o] for n, o in zip(queries.repeats, orders)])
    pairs = [np.column_stack([t[:-1:2], t[1::2], n[:-1:2], n[1::2]]) for t, n in zip(queries.terms, queries.repeats)]
    return queries, np.unique(np.concatenate(pairs), axis=0)


def highest_impacts(index: DataFrame, pairs: np.ndarray, lists) -> tuple[np.ndarray, np.ndarray]:
    """The highest impact of every term, and of every pair in the documents that hold both."""
    def highest(batches):
        singles = joint = None
        for batch in batches:
            if not len(batch):
                continue
            part = lists(batch)
            terms = len(part.ends) - 1
            if singles is None:
                singles, joint = np.zeros(terms, np.int64), np.zeros(len(pairs), np.int64)
            held = np.flatnonzero(np.diff(part.ends))
            if len(held):
                singles[held] = np.maximum(singles[held], np.maximum.reduceat(part.impacts, part.ends[held]))
            size = np.diff(part.ends)
            for k in np.flatnonzero((size[pairs[:, 0]] > 0) & (size[pairs[:, 1]] > 0)):
                a, b, n_a, n_b = pairs[k]
                if size[a] > size[b]:
                    a, b, n_a, n_b = b, a, n_b, n_a
                docs, impacts = part.of(a)
                other = part.look_up(b, docs)
                joint[k] = max(joint[k], (impacts * n_a + other * n_b)[other > 0].max(initial=0))
        if singles is not None:
            values = np.concatenate([singles, joint])
            at = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(values[at])], ["at", "impact"])

    found = index.mapInArrow(highest, "at long, impact long").groupBy("at").agg(F.max("impact").alias("impact")).toPandas()
    return found["at"].to_numpy(np.int64), found["impact"].to_numpy(np.int64)


class Best:
    """The best documents so far of one query, by score and then smallest id."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """Score that a further document must reach at least."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:self.size]
        self.scores, self.ids = scores[order], ids[order]


def score_batch(lists: Lists, terms: np.ndarray, repeats: np.ndarray, rest: np.ndarray, least: int, rows: int):
    """Documents of a batch that reach ``least``, with their scores.

    ``rest[k]`` bounds what the pairs from the k-th on can add. Lists are read
    while that reaches ``least``; the remaining ones are only looked up.
    """
    read = 2 * int(np.searchsorted(-rest, -least, side="right"))
    scores = np.zeros(rows, np.int64)
    for term, n in zip(terms[:read], repeats[:read]):
        docs, impacts = lists.of(term)
        scores[docs] += impacts * n
    docs = np.flatnonzero(scores)
    scores = scores[docs]
    for k in range(read, len(terms)):
        if k % 2 == 0:
            may = scores + rest[k // 2] >= least
            docs, scores = docs[may], scores[may]
        if not len(docs):
            break
        scores = scores + lists.look_up(terms[k], docs) * repeats[k]
    reached = scores >= least
    return docs[reached], scores[reached]


def search_block(docs: DataFrame, queries: Queries, size: int) -> DataFrame:
    """item, doc_id and score of the ``size`` best documents of every query of one block."""
    index = stored(count_terms(docs, queries.hashes).filter("n > 0"))
    weights, n, total = weigh(index, len(queries.hashes))
    queries, pairs = pair_terms(queries, weights)

    def lists(batch):
        return Lists(batch, weights, n, total)

    at, impacts = highest_impacts(index, pairs, lists)
    highest = np.zeros(len(weights) + len(pairs), np.int64)
    highest[at] = impacts
    joint = {tuple(map(int, p)): int(i) for p, i in zip(pairs, highest[len(weights):])}
    rests = []
    for terms, repeats in zip(queries.terms, queries.repeats):
        single = highest[terms] * repeats
        bounds = [max(int(single[k:k + 2].max()), joint.get((*map(int, terms[k:k + 2]), *map(int, repeats[k:k + 2])), 0))
                  for k in range(0, len(terms), 2)]
        rests.append(np.cumsum(bounds[::-1])[::-1])

    def best_of_task(batches):
        best = [Best(size) for _ in queries.ids]
        for batch in batches:
            if not len(batch):
                continue
            part, ids = lists(batch), batch["doc_id"].to_numpy(zero_copy_only=False)
            for own, terms, repeats, rest in zip(best, queries.terms, queries.repeats, rests):
                found, scores = score_batch(part, terms, repeats, rest, own.least, len(batch))
                if len(found):
                    own.add(scores, ids[found])
        yield pa.RecordBatch.from_arrays([
            pa.array([k for k, own in enumerate(best) for _ in own.ids], pa.int32()),
            pa.array(np.concatenate([own.ids for own in best])), pa.array(np.concatenate([own.scores for own in best]))],
            ["query", "doc_id", "score"])

    names = docs.sparkSession.createDataFrame(list(enumerate(queries.ids)), "query int, item_id long")
    return index.mapInArrow(best_of_task, "query int, doc_id long, score long").join(names, "query")


def search(docs: DataFrame, queries: DataFrame, size: int = 20) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``size`` best rows of ``docs`` for every query.

    ``docs`` has doc_id and text, ``queries`` item_id and text. Terms are runs
    of characters other than ASCII signs and white space, A-Z lower-cased.
    Only documents with a score above 0 are returned; equal scores rank by
    doc_id. Null texts hold no terms. Equal query rows count once; different
    texts under one item_id are ranked apart. Rows without doc_id are left out.
    """
    docs = docs.filter("doc_id is not null")
    found = [search_block(docs, block, size) for block in query_blocks(queries)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    by_score = Window.partitionBy("item_id", "query").orderBy(F.desc("score"), "doc_id")
    ranked = [part.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= size) for part in found]
    return reduce(DataFrame.unionByName, ranked).select("item_id", "rank", "doc_id", "score")
