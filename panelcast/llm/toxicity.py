"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexicon turns words into symbols: insult, threat, target, negation, report.
Scope transducers remember which of the last three a clause holds; composed,
they map a clause to one pattern, such as "insult aimed at a target" or
"insult in reported speech". Words outside the lexicon leave every state as it
is. A text's score weighs its patterns, with weights learned from labels, so
"he never called you an idiot" counts less than "you idiot".

Insults beyond the starting list are learned as well: words that stand in many
different places of toxic texts and hardly anywhere else. Places, not
texts, are counted, so one toxic text that was copied often teaches nothing.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from panelcast.llm.storage import stored
from panelcast.llm.words import PUNCTUATION, slices, split_words

# Starting lexicon, in lower case; insults are extended by what labels teach.
INSULTS = ("clown", "coward", "disgusting", "dumb", "fool", "idiot", "jerk", "loser", "moron", "pathetic", "scum",
           "stupid", "trash", "vermin", "worthless")
THREATS = ("attack", "beat", "burn", "crush", "destroy", "hunt", "hurt", "kill", "punch", "shoot", "stab")
TARGETS = ("he", "her", "him", "she", "their", "them", "they", "you", "your", "yourself")
NEGATIONS = ("aren", "don", "isn", "never", "no", "nobody", "not", "wasn", "without")
REPORTS = ("alleged", "called", "calls", "claimed", "quoted", "reported", "said", "says", "told", "wrote")
CLAUSE_ENDS = b".;:!?\n"
SCOPES = ("target", "negation", "report")

# Patterns a clause can match, each a feature of its text.
PATTERNS = ("insult_aimed", "insult_plain", "insult_negated", "insult_reported", "threat_aimed", "threat_reported")
# Weights before any label is seen, the constant last.
PRIOR = (2.0, 1.5, 0.5, 0.5, 2.0, 0.5, -3.0)

TRAINING_ROWS = 20_000  # labelled texts that a model is fitted on at most
MIN_PLACES = 5
MIN_LOG_ODDS = 3.0


def compose(symbols: tuple[str, ...]) -> dict[tuple[int, str], int]:
    """Arcs of the composed scope transducers: (state, symbol) to the next state.

    Each scope has two states, unseen and seen; bit k of a composed state is
    the state of ``symbols[k]``.
    """
    return {(state, symbol): state | 1 << k
            for state, (k, symbol) in product(range(1 << len(symbols)), enumerate(symbols))}


def clause_pattern(kind: str, state: int) -> str | None:
    """Output of a clause that ends in ``state`` for an insult or threat in it."""
    target, negation, report = (bool(state & 1 << k) for k in range(3))
    if kind == "threat":
        return None if not target or negation else "threat_reported" if report else "threat_aimed"
    return "insult_reported" if report else "insult_negated" if negation else \
        "insult_aimed" if target else "insult_plain"


class ToxicityModel(NamedTuple):
    insults: tuple[str, ...] = INSULTS
    weights: tuple[float, ...] = PRIOR  # of log(1 + clauses) for each pattern, and the constant


def pattern_counts(text: Column | str, insults: tuple[str, ...]) -> Column:
    """How often each pattern occurs in a text, as ``array<double>`` in the order of PATTERNS."""
    lexicon = {word: kind for kind, words in (
        ("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS), ("threat", THREATS), ("insult", insults))
        for word in words}
    arcs = compose(SCOPES)

    @arrow_udf("array<double>")
    def count(column: pa.Array) -> pa.Array:
        entries = split_words(pa.array(list(lexicon), pa.large_string()), PUNCTUATION)
        order = np.argsort(entries.hashes)
        hashes, kinds = entries.hashes[order], [list(lexicon.values())[k] for k in order]
        outputs = np.array([kind in ("insult", "threat") for kind in kinds])
        ends_clause = np.zeros(256, np.int32)
        ends_clause[list(CLAUSE_ENDS)] = 1
        counts = np.zeros((len(column), len(PATTERNS)))
        for row, part in slices(column):
            words = split_words(part, PUNCTUATION)
            at = np.minimum(np.searchsorted(hashes, words.hashes), len(hashes) - 1)
            known = np.flatnonzero(hashes[at] == words.hashes)
            symbol, text = at[known], words.text_of_word[known]
            keep = np.isin(text, text[outputs[symbol]])  # other texts match no pattern
            known, symbol, text = known[keep], symbol[keep], text[keep]
            if not len(known):
                continue
            clause = np.cumsum(ends_clause[words.data])[words.start[known]]
            new = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(clause, prepend=-1))
            for begin, end in zip(new, [*new[1:], len(known)]):
                state, found = 0, []
                for kind in (kinds[s] for s in symbol[begin:end]):
                    state = arcs.get((state, kind), state)
                    if kind in ("insult", "threat"):
                        found.append(kind)
                for kind in found:
                    if pattern := clause_pattern(kind, state):
                        counts[row + text[begin], PATTERNS.index(pattern)] += 1
        return pa.ListArray.from_arrays(np.arange(len(column) + 1, dtype=np.int32) * len(PATTERNS), counts.ravel())

    return count(text)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic; null and empty texts get the base rate."""
    counts = pattern_counts(text, model.insults)
    weighted = F.zip_with(counts, F.array(*map(F.lit, model.weights[:-1])), lambda n, w: F.log1p(n) * w)
    total = F.aggregate(weighted, F.lit(float(model.weights[-1])), lambda a, b: a + b)
    return 1 / (1 + F.exp(-total))


def learn_insults(labelled: DataFrame) -> tuple[str, ...]:
    """Words of toxic texts (``text``, ``toxic`` 0/1) that stand in many places there and few elsewhere.

    A place is the word in front, so copies of a text add none.
    """
    breaks = "[" + "".join(f"\\x{b:02x}" for b in PUNCTUATION) + "]+"
    words = F.split(F.lower("text"), breaks)
    places = (stored(
        labelled.select("toxic", words.alias("words")).filter(F.size("words") > 1)
        .select("toxic", F.explode(F.arrays_zip(
            F.expr("slice(words, 2, size(words) - 1)").alias("word"),
            F.expr("slice(words, 1, size(words) - 1)").alias("front"))).alias("at"))
        .groupBy("at.word", "at.front").agg(F.max("toxic").alias("toxic"), F.max(1 - F.col("toxic")).alias("clean"))
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    )
    totals = places.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    if not totals.toxic or not totals.clean:
        return INSULTS
    odds = F.log((F.col("toxic") + 0.5) / totals.toxic) - F.log((F.col("clean") + 0.5) / totals.clean)
    found = (places.filter((F.col("toxic") >= MIN_PLACES) & (odds >= MIN_LOG_ODDS) & F.col("word").rlike(r"^\p{L}{3,}$"))
             .select("word").collect())
    return tuple(sorted({*INSULTS, *(r.word for r in found)}))


def fit_weights(counts: np.ndarray, toxic: np.ndarray, strength: float = 0.1) -> tuple[float, ...]:
    """Logistic regression of labels on log pattern counts, drawn towards PRIOR, by Newton's method."""
    x = np.column_stack([np.log1p(counts), np.ones(len(counts))])
    prior = np.array(PRIOR)
    weights = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(prior)),
                               x.T @ (toxic - p) - strength * (weights - prior))
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, weights))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn a model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0/1).

    At most ``rows`` labelled documents are used, chosen by a hash of their id.
    Without usable labels the starting lexicon and weights are returned.
    """
    chosen = (labels.filter("doc_id is not null and toxic is not null").select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(rows))
    labelled = (stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                .select(F.coalesce("text", F.lit("")).alias("text"), "toxic").distinct()))
    insults = learn_insults(labelled)
    sample = labelled.select("toxic", pattern_counts("text", insults).alias("counts")).toPandas()
    if sample.empty:
        return ToxicityModel()
    return ToxicityModel(insults, fit_weights(np.stack(sample["counts"]), sample["toxic"].to_numpy(float)))
