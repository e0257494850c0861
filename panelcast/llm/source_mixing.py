"""Mix the documents of several sources to target weights by systematic sampling.

A source's target, in words, is its weight's share of the budget, but no more
than each of its documents a few times over; what is cut off goes to the other
sources by weight. A document is expected ``target / source size`` times. The
expected copies are summed up through the source, a random offset is added
once, and a document is taken once for every whole number that its own part of
the sum crosses. So it is taken the expected number of times, rounded up or
down. Documents of a source come by size: the words taken then differ from the
target by one document's size at most. Of a few random offsets, the one is used
whose words come nearest to the target.

Everything here is DataFrame functions. One row per source meets in one task;
documents of a source never do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.ordering import numbered
from panelcast.llm.storage import stored

OFFSETS = 16  # random offsets drawn per source


def word_count(text: Column | str) -> Column:
    """Runs of characters other than white space; none in null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, budget: float, most: int) -> DataFrame:
    """Add ``target`` to ``totals``, one row per source with its ``source_size`` and ``weight``.

    The targets sum to ``budget`` times all sizes unless every source is at
    its limit, ``most`` times its size. Sources below their limit share by
    weight: they lie on one level of words per unit of weight. With the
    sources by the level at which each reaches its limit, the level is the
    highest of those that leave out one source more each time.
    """
    limit = F.col("source_size") * float(most)
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source"))
    full = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) * budget - full) / sharing
    return totals.withColumn("level", level).withColumn(
        "target", F.least(limit, F.max("level").over(whole) * F.col("weight"))).drop("level")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), budget: float = 1.5, most: int = 2,
                seed: int = 0) -> DataFrame:
    """How often to take every row of ``docs`` (doc_id, text, source): one row each, in no order.

    Columns: doc_id, source, ``size`` in words, ``source_size``, ``target`` of
    the source in words, ``copies`` (0 to ``most``) and ``taken``, the words
    taken. Sources by code point, null last as a source of its own, get the
    positive ``weights`` in turn. Null and empty texts have no words; a source
    without words has target 0. Repeated rows count each. The same rows and
    ``seed`` give the same result. An empty table gives an empty result.
    """
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights) + 1))
    rates = stored(source_targets(totals, budget, most).select(
        F.col("source").alias("of_source"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
        F.array(*[F.pmod(F.xxhash64(F.lit(seed), F.lit(k), "source"), F.lit(1024)) / 1024 for k in range(OFFSETS)])
        .alias("offsets")))
    placed = numbered(sized, ["source"], ["size", "doc_id"])
    placed = placed.join(rates, placed["source"].eqNullSafe(rates["of_source"]))

    def copies(offset: Column) -> Column:
        # All documents of a source expect as many copies, so the sum before one is its place times the rate.
        before, after = (F.floor(offset + place * F.col("rate")) for place in (F.col("place"), F.col("place") + 1))
        return F.least(after - before, F.lit(most))

    tried = placed.groupBy(F.col("source").alias("of_source")).agg(
        F.max("target").alias("target"), F.max("offsets").alias("offsets"),
        *[F.sum(copies(F.col("offsets")[k]) * F.col("size")).alias(f"taken_{k}") for k in range(OFFSETS)])
    nearest = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")).alias("off"), F.col("offsets")[k].alias("offset"))
        for k in range(OFFSETS)]))
    chosen = stored(tried.select("of_source", nearest["offset"].alias("offset")))
    mixed = placed.drop("of_source").join(chosen, F.col("source").eqNullSafe(F.col("of_source"))).withColumn(
        "copies", copies(F.col("offset")).cast("int"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies",
                        (F.col("copies") * F.col("size")).alias("taken"))


def emit_copies(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``mixed`` takes them; doc_id must be unique and not null."""
    taken = mixed.filter("copies > 0").select("doc_id", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return docs.join(taken.select("doc_id"), "doc_id").select(docs.columns)
