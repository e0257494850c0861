"""Source mixing, ranked search and the conversation trie against brute force, on rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from panelcast.llm import conversation_trie, lexical_search, ordering
from panelcast.llm.conversation_trie import prefix_trie
from panelcast.llm.lexical_search import search
from panelcast.llm.ordering import numbered, running_sums
from panelcast.llm.source_mixing import emit_copies, mix_sources

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_places_and_sums_in_groups_spread_over_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "STRETCH", 7)
    rows = [("big" if k % 4 else None, k % 50, k) for k in range(400)] + [("one", None, 1000)]
    df = spark.createDataFrame(rows, "g string, a int, b int").repartition(9)
    found = numbered(df, ["g"], ["a", "b"]).collect()
    for g in ("big", None, "one"):
        expected = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1], r[2]))
        assert [tuple(r)[:3] for r in sorted((r for r in found if r.g == g), key=lambda r: r.place)] == expected
    summed = running_sums(spark.range(100).select(F.lit("x").alias("g"), "id", F.col("id").alias("s")), "g", "id", ["s"])
    assert {r.id: r.s for r in summed.collect()} == {k: k * (k + 1) // 2 for k in range(100)}


def fair_targets(sizes: dict, weights, budget, most):
    """Targets by sharing what is over the limit again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, full, open_ = budget * sum(sizes.values()), {}, set(order)
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > most * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]
            open_.remove(s)
    return full


def test_mixture_meets_its_targets(spark):
    draw = random.Random(3)
    rows = [(k, "w " * draw.randrange(40), draw.choice(["a", "a", "a", "b", "c", "dé", None]), 7) for k in range(600)]
    rows += [(900, None, "empty", 7), (901, "", "empty", 7), (902, "x " * 900, "a", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int").repartition(5)
    mixed = mix_sources(docs)
    found = mixed.collect()
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    expected = fair_targets(sizes, (3, 1, 2), 1.5, 2)
    assert len(found) == len(rows) and sorted(found) == sorted(mix_sources(docs.repartition(2)).collect())
    taken = Counter()
    for r in found:
        assert r.target == pytest.approx(expected[r.source]) and r.source_size == sizes[r.source]
        assert r.size == len((rows[r.doc_id][1] if r.doc_id < 600 else rows[r.doc_id - 300][1] or "").split())
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 2
        taken[r.source] += r.taken
    assert all(abs(taken[s] - t) <= max(20, 0.02 * t) for s, t in expected.items())
    emitted = emit_copies(docs, mixed)
    assert emitted.columns == docs.columns and emitted.count() == sum(r.copies for r in found)
    assert mix_sources(docs.limit(0)).collect() == []


def brute_search(docs, queries, size):
    index = {d: Counter(TERMS.findall((t or "").translate(LOWER))) for d, t in docs}
    index = {d: c for d, c in index.items() if c}
    n, total = len(index), sum(sum(c.values()) for c in index.values())
    frequency = Counter(t for c in index.values() for t in c)
    out = set()
    for item, text in set(queries):
        scores = []
        for d, counts in index.items():
            m = 75 + 25 * sum(counts.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                        for t in TERMS.findall((text or "").translate(LOWER)) if t in counts)
            if score > 0:
                scores.append((-score, d))
        out |= {(item, k + 1, d, -s) for k, (s, d) in enumerate(sorted(scores)[:size])}
    return out


def test_search_equals_scoring_every_document(spark, monkeypatch):
    draw = random.Random(11)
    words = [f"w{k}" for k in range(80)] + ["Été", "naïve", "x"]
    common = [1 / (k + 1) for k in range(len(words))]
    docs = [(k, " ".join(draw.choices(words, common, k=draw.randrange(1, 60)))) for k in range(700)]
    docs += [(800 + k, docs[5][1]) for k in range(30)] + [(900, None), (901, ""), (902, "?! -"), (903, "w1 " * 5000)]
    queries = [(k, ", ".join(draw.choices(words, k=draw.randrange(1, 25)))) for k in range(25)]
    queries += [(30, None), (31, "absent"), (32, "X x w0"), (32, "X x w0"), (33, docs[5][1].upper())]
    frame = spark.createDataFrame([(*d, "z") for d in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)  # later batches skip by what earlier ones hold
    try:
        for terms in (200_000, 50):
            monkeypatch.setattr(lexical_search, "BLOCK_TERMS", terms)
            found = [tuple(r) for r in search(frame, asked, 7).collect()]
            assert len(found) == len(set(found)) and set(found) == brute_search(docs, queries, 7)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert search(frame.limit(0), asked).collect() == [] == search(frame, asked.limit(0)).collect()


def brute_trie(turns, forks):
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(rows, key=lambda t: t[:2])] for c, rows in own.items()}
    members, children = defaultdict(list), defaultdict(list)
    lengths = {}
    for conv, base, after in sorted(forks):
        rebuilt = tuple(own.get(base, [])[:after] + own.get(conv, [])[after:])
        lengths[conv] = len(rebuilt)
        for d in range(len(rebuilt) + 1):
            members[rebuilt[:d]].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        below = children[prefix]
        leaves[prefix] = sum(leaves[p] for p in below) or 1
        saved[prefix] = sum(saved[p] for p in below) + (
            (len(members[prefix]) - 1) * len(prefix[-1][1].split()) if prefix else 0)
    return {(m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(children[p]), leaves[p], saved[p],
             hashlib.sha256(",".join(str(c) for c in m if lengths[c] == len(p)).encode()).hexdigest())
            for p, m in members.items()}


def test_trie_equals_rebuilt_conversations(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "ID_RANGE", 10)
    monkeypatch.setattr(ordering, "STRETCH", 4)
    draw = random.Random(2)
    # Made-up turns: few different ones, so that many conversations share a beginning.
    turns = [(c, t if draw.random() > 0.1 or t else None, draw.choice(["user", None]), draw.choice(["a b", "a", "", None, "c d e"]))
             for c in range(120) if c % 17 for t in range(draw.randrange(1, 6))]
    turns += [(500 + c, t, "user", f"same {t}") for c in range(40) for t in range(3)] + [(700, t, "user", "long") for t in range(60)]
    turns += [(701, None, None, None)]
    forks = [(c, c - c % 20, (c * 7) % 4) for c in sorted({t[0] for t in turns} | {900})]
    unique = {t[:2]: t for t in turns}  # the order of turns with one number is open
    turns = list(unique.values())
    frame = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, depth int")
    plan = spark.createDataFrame(forks, "conv_id long, base_id long, forked_after long")
    found = [tuple(r) for r in prefix_trie(frame.repartition(6), plan).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_trie(turns, forks)
    assert prefix_trie(frame.limit(0), plan.limit(0)).collect() == []


def test_colliding_fingerprints_fail(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "_hashes", lambda: [F.lit(0).cast("long")] * 4)
    turns = spark.createDataFrame([(1, 0, "user", "a"), (2, 0, "user", "b")], "conv_id long, turn long, role string, text string")
    plan = spark.createDataFrame([(1, 1, 0), (2, 2, 0)], "conv_id long, base_id long, forked_after long")
    with pytest.raises(Exception, match="share a fingerprint"):
        prefix_trie(turns, plan).collect()
