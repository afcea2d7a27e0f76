"""Mixing sources to target weights by repeating and sampling documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.storage import stored

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 17
#: Draws tried per source.
DRAWS = 64
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_rates(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target, rate`` from ``sizes(source, size)``.

    The sources in code point order (null last) take the weights in turn and
    share the total size by weight.  A source stops at ``max_repeats`` times its
    own size, and the others share the excess by weight.  So every target is the
    smaller of that limit and weight * level, where one level serves all; the
    sources below it are found by running sums in order of limit / weight.  The
    input is summed per source first: the windows see one row per source.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sums.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double"))
    limit = F.col("source_size") * max_repeats
    up = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, whole = up.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = weighed.withColumn("limit", limit).withColumn("level", level)
    # The level at which the first source that stays below its limit is reached holds for all after it.
    reached = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(whole)["level"]
    target = F.least(F.col("limit").cast("double"), F.coalesce(reached * F.col("weight"), F.col("limit").cast("double")))
    return levels.withColumn("target", target).select("source", "source_size", "target", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"))


def _unit(seed: int) -> Column:
    """A number below 1 for every doc_id, decided by its hash."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")), F.lit(1 << 53)) / F.lit(float(1 << 53))


def copies(rate: str = "rate", draw: str = "draw", seed: int = SEED) -> Column:
    """floor(rate) copies and one more with the fraction as its probability, decided by a
    hash of the doc_id and the number of the draw."""
    drawn = F.pmod(_unit(seed) + F.col(draw) / F.lit(float(DRAWS)), F.lit(1.0)) < F.col(rate) - F.floor(rate)
    return (F.floor(rate) + drawn.cast("long")).cast("long")


def source_draws(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The result of ``source_rates`` for ``sizes(doc_id, source, size)`` with ``draw``.

    A single draw can leave a source of few or very unequal documents far from its
    target.  So ``DRAWS`` of them are tried for every source, in one pass that only adds
    up sizes, and the one that comes closest counts.
    """
    # Written first, so that the planner knows its size when it joins.
    rates = stored(source_rates(sizes, weights, max_repeats), "source-rates")
    of = rates.select(F.col("source").alias("of_source"), "target", "rate")
    tried = sizes.join(of, sizes.source.eqNullSafe(of.of_source)).withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(DRAWS - 1))))
    taken = tried.groupBy("of_source", "target", "draw").agg(F.sum(F.col("size") * copies(seed=seed)).alias("taken"))
    best = taken.groupBy("of_source").agg(F.min(F.struct(F.abs(F.col("taken") - F.col("target")).alias("off"), "draw")).alias("best"))
    return stored(rates.join(best, rates.source.eqNullSafe(best.of_source)).select(*rates.columns, F.col("best.draw").alias("draw")), "source-draws")


def _sizes(docs: DataFrame) -> DataFrame:
    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count().alias("size")), "document-sizes")


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """How often the mix takes each row of ``docs(doc_id, source, text)``.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target``, ``copies`` and ``taken`` (size * copies).  The same
    documents give the same mix each time.  A null source is a source of its own,
    null texts have size 0, repeated rows are taken equally often, and rows with a
    null doc_id all share one decision.  A source without words takes no copies.
    """
    sizes = _sizes(docs)
    rates = source_draws(sizes, weights, max_repeats, seed).withColumnRenamed("source", "of_source")
    planned = sizes.join(rates, sizes.source.eqNullSafe(rates.of_source)).withColumn("copies", copies(seed=seed))
    return planned.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The mix itself: every document as often as ``mix_plan`` takes it, with all
    its columns and ``copy_no`` from 1 (an input column of that name gives way)."""
    rates = source_draws(_sizes(docs), weights, max_repeats, seed).select(F.col("source").alias("_of_source"), F.col("rate").alias("_rate"), F.col("draw").alias("_draw"))
    docs = docs.drop("copy_no")
    planned = docs.join(rates, docs.source.cast("string").eqNullSafe(rates["_of_source"])).withColumn("_copies", copies("_rate", "_draw", seed)).where("_copies > 0")
    return planned.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("copy_no"))
