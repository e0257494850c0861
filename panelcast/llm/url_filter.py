"""URL filtering against host and path rules with cascaded Bloom filters.

A URL's keys are its host's endings joined to its path's beginnings, in the
shapes (labels, path length) that occur among the rules. A rule fits a URL
exactly when the rule's key is among the URL's keys, so filtering is a set
membership test per key.

The test is a cascade. Level 0 is a Bloom filter of the listed keys. Some keys
of the corpus that are not listed pass it; level 1 encodes those. Some listed
keys pass level 1 as well; level 2 encodes those, and so on until no key is
mistaken. The level at which a key first fails tells whether it is listed,
without error for every key of the corpus. The levels are small arrays of
64-bit words that travel as scalar subqueries, so no row of the corpus is
joined or shuffled when it is judged.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Bits of one Bloom filter; lists that need more must be split by the caller.
MAX_BITS = 1 << 28


def url_host(url: str | Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(_rest(url), F.lit("")), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: str | Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(_rest(url), F.lit("")), r"^[^/?#]*([^?#]*)", 1)


def _rest(url: str | Column) -> Column:
    """What follows the first ``://``; null where there is none."""
    url = F.col(url) if isinstance(url, str) else url
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def _position(key: Column, level: int, probe: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(probe)), F.lit(bits))


def _sizes(keys: int, rate: float) -> tuple[int, int]:
    """Bits and probes of a Bloom filter for ``keys`` keys and a false-positive rate."""
    bits = max(64, math.ceil(-keys * math.log(rate) / math.log(2) ** 2 / 64) * 64)
    return bits, max(1, round(bits / keys * math.log(2)))


class BloomCascade:
    """Exact membership in ``listed`` for every key of ``universe``.

    Both frames have one string column ``key``; listed keys count as part of
    the universe. Nulls are never members. Building takes one aggregation of
    all keys and one smaller pass per level.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame, first_rate: float = 0.01, rate: float = 0.05):
        keys = (
            universe.select("key", F.lit(0).alias("listed"))
            .unionByName(listed.select("key", F.lit(1).alias("listed")))
            .filter(F.col("key").isNotNull())
            .groupBy("key").agg(F.max("listed").alias("listed")).checkpoint()
        )
        self._levels: list[tuple[DataFrame, int, int]] = []
        while True:
            level = len(self._levels)
            inside = 1 - level % 2  # even levels encode listed keys, odd levels the others
            encoded = keys.filter(F.col("listed") == inside)
            count = encoded.count()
            if not count:
                break
            bits, probes = _sizes(count, rate if level else first_rate)
            if bits > MAX_BITS:
                raise ValueError(f"{count} keys need a filter of {bits} bits; split the list")
            self._levels.append((self._filter(encoded, level, bits, probes), bits, probes))
            # Keys this level encodes stay for the next but one, others only if they pass it.
            keys = keys.filter((F.col("listed") == inside) | self._passes(F.col("key"), level))

    @staticmethod
    def _filter(encoded: DataFrame, level: int, bits: int, probes: int) -> DataFrame:
        """One row with the filter's 64-bit words in order."""
        positions = encoded.select(F.explode(F.array(
            *[_position(F.col("key"), level, p, bits) for p in range(probes)])).alias("at"))
        words = positions.groupBy(F.expr("at div 64").alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("set"))
        filled = words.agg(F.map_from_entries(F.collect_list(F.struct("word", "set"))).alias("words"))
        return filled.select(F.transform(
            F.sequence(F.lit(0), F.lit(bits // 64 - 1)),
            lambda i: F.coalesce(F.element_at("words", i.cast("long")), F.lit(0))).alias("words")).checkpoint()

    def _passes(self, key: Column, level: int) -> Column:
        words, bits, probes = self._levels[level]
        hit = F.lit(True)
        for probe in range(probes):
            at = _position(key, level, probe, bits)
            word = F.get(words.scalar(), F.floor(at / 64).cast("int"))
            hit = hit & (F.getbit(word, (at % 64).cast("int")) == 1)
        return hit

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        member = F.lit(len(self._levels) % 2 == 1)  # passed every level
        for level in reversed(range(len(self._levels))):
            member = F.when(self._passes(key, level), member).otherwise(F.lit(level % 2 == 1))
        return F.coalesce(key.isNotNull() & member, F.lit(False))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has string columns ``host`` (lower case), ``path`` (starting with
    ``/``) and ``verdict`` (allow or block). A rule fits its host and all
    subdomains where the URL's path starts with the rule's path; the longest
    fitting rule wins, and block wins a tie of equal rules. ``rule`` is its
    host and path, null where none fits; such URLs get ``default``. Null URLs
    and URLs without ``://`` have an empty host and path and fit no rule.
    Input columns with the four names are replaced. Without rules every URL
    gets the default.
    """
    pages = pages.drop(*[c for c in ("host", "path", "rule", "verdict") if c != url])
    parsed = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    rules = rules.select(
        F.concat("host", "path").alias("key"), "verdict",
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).filter("key is not null")
    # Shapes are few: no more than label counts times path lengths of the rules.
    shapes = [(r.labels, r.length) for r in rules.select("labels", "length").distinct()
              .orderBy(F.desc(F.col("labels") + F.col("length")), "labels").collect()]
    if not shapes:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keys = [F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length))
            for labels, length in shapes]
    universe = parsed.select(F.explode(F.array_distinct(F.array(*keys))).alias("key"))
    fits = BloomCascade(rules.select("key"), universe)
    blocks = BloomCascade(rules.filter("verdict = 'block'").select("key"), rules.select("key"))
    fitting = [F.when(fits.contains(key), F.struct(F.length(key), F.instr(key, "/"), key.alias("key"))) for key in keys]
    longest = F.greatest(*fitting, fitting[0]).getField("key")
    return parsed.withColumn("rule", longest).withColumn(
        "verdict", F.when(F.col("rule").isNull(), F.lit(default))
        .when(blocks.contains(F.col("rule")), F.lit("block")).otherwise(F.lit("allow")))
