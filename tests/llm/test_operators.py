"""Corpus operators on small made-up rows, with nulls, empty texts, copies and clashing column names."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelcast.llm import decontamination, sharding, toxicity, url_filter, warc
from panelcast.llm.components import connected_components, roots
from panelcast.llm.jaccard_join import jaccard_components, likely_among
from panelcast.llm.projection_forest import RECALL, Tables, near_duplicates
from panelcast.llm.words import shingles, split_words

WORDS = [f"w{k}" for k in range(60)]


def test_jaccard_components_equal_all_pairs(spark):
    texts = [" ".join(WORDS), " ".join([*WORDS[:59], "new"]), " ".join(WORDS).upper(), " ".join(WORDS[:40]), "a b", "A  b",
             None, "", " ".join(WORDS[20:]), " ".join([*WORDS[1:59], "new", "last"])] * 2
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n int")
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    expected = roots((a, b) for a, b in combinations(range(len(sets)), 2)
                     if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    rows = jaccard_components(docs, size=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        k: (len(s), expected.get(k, k)) for k, s in enumerate(sets)}
    assert len(rows) == len(texts)


def test_equal_prefixes_link_past_a_stranger_between_them(spark):
    hashes = shingles(split_words(pa.array([" ".join(WORDS)], pa.large_string())), 1)[1]
    words = [WORDS[k] for k in hashes.argsort()]  # the order of prefixes where no word recurs
    texts = [words[:20], words[:5] + words[30:45], words[:19] + words[25:26]]
    apart = spark.sparkContext.parallelize([(k, " ".join(t)) for k, t in enumerate(texts)], 3)  # a partition each
    docs = spark.createDataFrame(apart, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard_components(docs, size=1).collect()} == {0: 0, 1: 1, 2: 0}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(100)] + [(500, 501), (7, 7)], "a long, b long").repartition(7)
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {k: 0 for k in range(101)} | {500: 500, 501: 500}


def test_components_of_random_graphs(spark):
    draw = random.Random(5)
    for nodes, links in ((60, 40), (300, 280), (300, 900)):
        pairs = [(draw.randrange(nodes), draw.randrange(nodes)) for _ in range(links)]
        edges = spark.createDataFrame(pairs, "a long, b long").repartition(40)
        found = connected_components(edges).collect()
        assert {r.node: r.component for r in found if r.node != r.component} == {
            a: b for a, b in roots(pairs).items() if a != b}
        assert len(found) == len({r.node for r in found})


def test_vectors_link_by_cosine(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.1]), (2, [0.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]),
            (6, [1.0, 0.0]), (7, [1.0, 0.0, 0.0]), (8, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicates(vectors).collect()}
    assert found == {0: (2, 0, True), 1: (2, 0, False), 6: (2, 0, False)} | {k: (0, k, True) for k in (2, 3, 4, 5, 7, 8)}


def random_directions(rows: int, width: int = 64) -> np.ndarray:
    x = np.random.default_rng(3).normal(size=(rows, width))
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def test_vectors_in_many_buckets_link_as_by_brute_force(spark):
    """Made-up vectors: half are alone, half are pairs and larger groups around a cosine of 0.9."""
    x = random_directions(6_000)
    x[3_000:] = x[3_000:4_000].repeat(3, 0) + 0.3 * x[:3_000]
    near = (x @ x.T) / np.outer(*[np.linalg.norm(x, axis=1)] * 2) >= 0.9
    expected = near.sum(1) - 1
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    links = near_duplicates(frame).toPandas().sort_values("vec_id")["n_links"].to_numpy()
    assert (links <= expected).all() and links.sum() >= 0.95 * expected.sum() > 0


def test_vectors_meet_few_others_however_many_there_are():
    x = random_directions(2_000)
    for rows in (100_000, 10_000_000):
        buckets = Tables(x, rows, 0.9, RECALL).buckets(x)
        shared = sum((b[:, None] == b).sum() - len(b) for b in buckets.T) / (len(x) * (len(x) - 1))
        assert shared * rows < 20_000  # 32 tables of 500 vectors a bucket, not quite evenly filled


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block")], "host string, path string, verdict string")
    urls = ["http://www.A.org/xy?q", "http://a.org/y", "http://ba.org/x", "http://a.com/x", "a.org/x", None, "x://org", "x://"]
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {
        urls[0]: ("www.a.org", "/xy", "a.org/x", "block"), urls[1]: ("a.org", "/y", "org/", "allow"),
        urls[2]: ("ba.org", "/x", "org/", "allow"), urls[3]: ("a.com", "/x", None, "allow"),
        urls[4]: ("", "", None, "allow"), None: ("", "", None, "allow"), "x://org": ("org", "", None, "allow"),
        "x://": ("", "", None, "allow")}


def test_archives_read_back(spark, tmp_path):
    html = ["<p>é\r\n\r\nWARC/1.1</p>", None, "", "same", "same", "same"]
    pages = spark.createDataFrame([(k, f"http://b{k % 2}.org/{k}", h) for k, h in enumerate(html)],
                                  "page_id long, url string, html string")
    index = warc.archive_pages(pages, str(tmp_path / "warc"), F.lit("2024-01-01T00:00:00Z")).toPandas().set_index("page_id")
    assert index["payload_bytes"].to_dict() == {k: len((h or "").encode()) for k, h in enumerate(html)}
    assert index["refers_to"].dropna().to_dict() == {1: 2, 3: 5, 4: 5}
    assert index["url_key"].is_monotonic_increasing


def test_loser_tree_merges_runs():
    runs = [[1, 4, 4], [], [2, 4, 9], [0], [4]]
    at = [iter(run) for run in runs]
    assert [next(at[k]) for k in warc.merge_sorted(runs)] == sorted(sum(runs, []))


def test_shards_are_even_and_gapless(spark):
    rows = spark.createDataFrame([(k, 100 + k % 7, 5) for k in range(500)], "id long, size long, slot int")
    placed = sharding.balanced_shards(rows, "size", ["id"], 10).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == 500 and sizes.max() - sizes.min() <= 2 * 107
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard")["slot"])
    assert placed.sort_values("id")["shard"].is_monotonic_increasing


def test_overlaps_tolerate_substituted_words(spark):
    tests = spark.createDataFrame([(1, " ".join(WORDS[:20])), (2, "too short"), (3, None)], "item_id long, text string")
    changed = ["other" if k in (7, 14) else w for k, w in enumerate(WORDS[:20])]
    docs = spark.createDataFrame([(0, "before, " + ", ".join(changed).upper() + " after"), (1, " ".join(WORDS[12:40])),
                                  (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in decontamination.find_overlaps(docs, tests).collect()] == [(0, 1, 1, 20, 18)]


@pytest.mark.parametrize(("words", "changes"), [(15, 3), (20, 3), (20, 4)])
def test_overlaps_wherever_words_are_substituted(words, changes):
    index = decontamination.TestIndex([1], [" ".join(WORDS[:words])], decontamination.MASKS)
    texts = [" ".join("other" if k in places else w for k, w in enumerate(WORDS[:words]))
             for places in combinations(range(words), changes)]
    found = split_words(pa.array(texts, pa.large_string()))
    overlaps = index.overlaps(found.hashes, found.first, 12, 0.8)
    assert [overlaps[k][0]["matched"] for k in range(len(texts))] == [words - changes] * len(texts)


def test_grammar_weighs_clauses(spark):
    texts = ["You are an idiot.", "He said you are an idiot.", "You are not an idiot.", "Nice day.", None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    scores = [r[0] for r in docs.select(toxicity.toxicity_score("text", toxicity.ToxicityModel())).collect()]
    assert scores[0] > scores[1] > scores[3] == scores[4] == scores[5] and scores[0] > scores[2]


def test_large_clusters_are_told_apart_by_their_first_members(spark, monkeypatch):
    """Made-up near copies of two texts that share their first words: no member of one is compared with the other's."""
    from panelcast.llm import jaccard_join

    asked = []
    promising = jaccard_join.promising
    monkeypatch.setattr(jaccard_join, "promising", lambda pairs, *rest: asked.append(pairs.count()) or promising(pairs, *rest))
    texts = []
    for name in "xy":
        words = [f"s{k}" for k in range(30)] + [f"{name}{k}" for k in range(70)]
        texts += [" ".join([*words[:40 + k], f"new{name}{k}", *words[41 + k:]]) for k in range(40)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(80)
    found = {r.doc_id: r.component_id for r in jaccard_components(docs, size=1, percent=85).collect()}
    assert found == {k: k // 40 * 40 for k in range(80)}
    assert sum(asked) < 40 * 40


def test_id_map_keeps_every_wanted_row_and_few_others(spark):
    rows = spark.range(-500, 20_000).withColumnRenamed("id", "b").withColumn("text", F.lit("x"))
    wanted = spark.range(-7, 20_000, 97).union(spark.createDataFrame([(None,)], "id long"))
    kept = {r.b for r in likely_among(rows, "b", wanted).collect()}
    assert kept >= set(range(-7, 20_000, 97)) and len(kept) < 300
    assert likely_among(rows, "b", wanted.limit(0)).isEmpty()
