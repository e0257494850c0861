"""Personal data in texts: fixed formats first, then identifiers found by their context.

Email and IP addresses, card and phone numbers are found by their format.
They are the seeds. The words in front of them are lexical patterns, and the
patterns and identifiers form a graph: a pattern is trusted as far as the
identifiers it introduces are known, an identifier as far as the patterns that
introduce it are trusted. A few rounds spread trust over the graph. Tokens
behind patterns of high trust are personal data too, whatever their format.

Everything runs as DataFrame functions inside the JVM. The regular expressions
never backtrack over long runs, so very long texts take linear time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.storage import stored

# A match starts at the beginning of a run of its characters or where the last match ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Tokens that may be identifiers: runs with a digit in them.
TOKEN = r"(?<![A-Za-z0-9@._+-])[A-Za-z@._+-]*+[0-9][A-Za-z0-9@._+-]*+"
PATTERNS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
KINDS = tuple(PATTERNS)
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

CONTEXT_CHARS = 60
MIN_TOKEN = 6  # characters of an identifier that only its context gives away
ROUNDS = 3
TRUST = 0.8
MIN_SEEDS = 5

FOUND = "array<struct<start: int, end: int, value: string, context: string>>"


def _matches(text: Column, pattern: str) -> Column:
    """All matches with code-point offsets and the two words in front, in lower case."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern)
    both = F.arrays_zip(F.slice(gaps, 1, F.size(hits)).alias("gap"), hits.alias("hit"))

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["gap"])
        end = start + F.length(match["hit"])
        context = F.lower(F.regexp_extract(F.right(match["gap"], F.lit(CONTEXT_CHARS)), r"(\S+\s+\S+)\s*$", 1))
        found = F.struct(start.alias("start"), end.alias("end"), match["hit"].alias("value"), context.alias("context"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(FOUND).alias("found"))
    return F.when(F.size(hits) > 0, F.aggregate(both, start, step, lambda s: s["found"])).otherwise(
        F.array().cast(FOUND))


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check: every second digit from the right is doubled."""
    digits = F.reverse(F.regexp_replace(value, "[ -]", ""))
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + F.when(
        i % 2 == 1, digits.substr(i, F.lit(1)).cast("int")).otherwise(
        F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), digits.substr(i, F.lit(1)).cast("int"))))
    return total % 10 == 0


def base_spans(text: Column | str) -> dict[str, Column]:
    """For each kind the array of its matches; null texts have none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    found = {kind: _matches(text, pattern) for kind, pattern in PATTERNS.items()}
    found["ip"] = F.filter(found["ip"], lambda m: m["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
    found["card"] = F.filter(found["card"], lambda m: _luhn(m["value"]))
    found["phone"] = F.filter(
        found["phone"], lambda m: F.length(F.regexp_replace(m["value"], "[^0-9]", "")).between(8, 15))
    return found


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the arrays ``email``, ``ip``, ``card``, ``phone`` and ``token`` and a ``text_key``, and drop the text."""
    value = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns(base_spans(text) | {"text_key": F.md5(value), "token": F.filter(
        _matches(value, TOKEN), lambda t: F.length(t["value"]) >= MIN_TOKEN)}).drop(text)


def trusted_patterns(scanned: DataFrame) -> DataFrame:
    """kind and context of every pattern that introduces identifiers of the kind with high trust.

    Trust counts different identifiers, so copied texts add nothing. The graph
    has one row per pattern and identifier; each round is two aggregations.
    """
    seeds = reduce(DataFrame.unionByName, [
        scanned.select(F.lit(kind).alias("kind"), F.explode(kind).alias("m")) for kind in KINDS])
    tokens = scanned.select(F.lit("").alias("kind"), F.explode("token").alias("m"))
    edges = (stored(
        seeds.unionByName(tokens).select("kind", "m.value", "m.context").filter("context != ''")
        .groupBy("context", "value").agg(F.max("kind").alias("kind")))
    )
    if edges.isEmpty():
        return edges.select("kind", "context")
    kinds = F.explode(F.array(*map(F.lit, KINDS))).alias("of")
    introduces = edges.filter("kind != ''").select("context").distinct()  # other patterns never gain trust
    graph = edges.join(introduces, "context").select("*", kinds)
    known = (F.col("kind") == F.col("of")).cast("double")
    trust = graph.withColumn("known", known)
    for _ in range(ROUNDS):
        patterns = trust.groupBy("of", "context").agg(
            (F.sum("known") / (F.count("*") + 1)).alias("trust"), F.sum(known).alias("seeds"))
        scored = graph.join(patterns, ["of", "context"])
        values = scored.groupBy("of", "value").agg(
            F.max(known).alias("seed"), (1 - F.exp(F.sum(F.log1p(-F.least("trust", F.lit(0.999)))))).alias("reached"))
        trust = stored(graph.join(values.select("of", "value", F.greatest("seed", F.when(
            F.col("reached") >= TRUST, F.col("reached")).otherwise(0.0)).alias("known")), ["of", "value"]))
    return stored(patterns.filter((F.col("trust") >= TRUST) & (F.col("seeds") >= MIN_SEEDS))
                  .select(F.col("of").alias("kind"), "context"))


def tokens_behind(scanned: DataFrame, patterns: DataFrame) -> DataFrame:
    """text_key and ``behind``, the tokens behind ``patterns`` (kind, context), of every text that has any."""
    tokens = scanned.select("text_key", F.inline("token")).join(patterns, "context")
    return stored(tokens.groupBy("text_key").agg(F.collect_set(F.struct("kind", "start", "end")).alias("behind")))


def labelled(matches: Column | str, kind: str) -> Column:
    """Matches as ``struct<kind, start, end>``."""
    return F.transform(matches, lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def base_labelled() -> Column:
    """The base matches of a scanned row, by kind, then start."""
    return F.concat(*[labelled(kind, kind) for kind in KINDS])


def add_contextual(scanned: DataFrame, found: DataFrame) -> DataFrame:
    """Add ``spans``: base matches and the tokens in ``found`` (text_key, behind), as ``struct<kind, start, end>``.

    A token that overlaps a base match is left out. Spans are ordered by kind, then start.
    """
    base = base_labelled()

    def behind(kind: str) -> Column:
        return F.filter("behind", lambda t: (t["kind"] == kind) & ~F.exists(
            base, lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))

    both = F.concat(*[F.array_sort(F.concat(labelled(kind, kind), behind(kind))) for kind in KINDS])
    return scanned.join(found, "text_key", "left").withColumn(
        "spans", F.when(F.col("behind").isNull(), base).otherwise(both)).drop("text_key", "behind")


def mask(text: Column | str, spans: Column | str) -> Column:
    """Replace every span by its kind in capitals, such as ``[EMAIL]``; overlapping spans merge."""
    text = F.col(text) if isinstance(text, str) else text
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(state: Column, span: Column) -> Column:
        inside = span["start"] < state["at"]
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(inside, state["out"]).otherwise(
            F.concat(state["out"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))).alias("out"))

    done = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def mask_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data masked in column ``text``; rows and other columns stay as they are.

    Texts without personal data, null and empty ones are unchanged.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{text}`").alias("text"))
    scanned = stored(scan(rows.select("text")))
    found = add_contextual(scan(rows), tokens_behind(scanned, trusted_patterns(scanned)))
    return found.select(*[mask(F.col(f"row.`{c}`"), "spans").alias(c) if c == text else F.col(f"row.`{c}`").alias(c)
                          for c in docs.columns])


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
