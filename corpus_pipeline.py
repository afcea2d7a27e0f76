"""Builds a training corpus from raw documents in five stages.

Each stage takes the documents that its predecessor kept, written as Parquet, and
every decision is made over all of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.contamination import benchmark_hits, contaminated
from coursepulse.llm.exact_copies import exact_copies
from coursepulse.llm.languages import UNKNOWN, has_letters, identify, train
from coursepulse.llm.mixing import mixed_documents
from coursepulse.llm.near_copies import near_copies
from coursepulse.llm.storage import stored
from coursepulse.sources.tables import read_table


def _numbered(docs: DataFrame, *named: str) -> DataFrame:
    """``docs`` with all columns but ``named`` renamed by position, so that none
    clashes with a column that a stage adds."""
    return docs.toDF(*(name if name in named else f"_{k}" for k, name in enumerate(docs.columns)))


def _identified(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, ...)`` with ``row_id``, which no two rows share: the doc_id, or a
    new number below all of them where that is null or repeated."""
    ids = docs.select(F.col("doc_id").cast("long").alias("of"))
    shared = stored(ids.groupBy("of").count().where("of is null or count > 1").select("of"), "shared-ids")
    lowest = docs.agg(F.min(F.col("doc_id").cast("long"))).first()[0] or 0
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("of"))
    # Written once, as the numbers given to these rows depend on the order of reading.
    renumbered = stored(docs.join(shared, same, "left_semi").withColumn("row_id", F.lit(min(lowest, 0) - 1) - F.monotonically_increasing_id()), "renumbered")
    return docs.join(shared, same, "left_anti").withColumn("row_id", F.col("doc_id").cast("long")).union(renumbered)


def _one_of_each(docs: DataFrame, copies: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``copies`` keeps, which decides by unique ids.  The ids
    of the others are written first, so that the planner knows their size."""
    rows = _identified(_numbered(docs, "doc_id", "text"))
    decided = copies(rows.select(F.col("row_id").alias("doc_id"), "text"))
    dropped = stored(decided.where("not kept").select(F.col("doc_id").alias("row_id")), "dropped-ids")
    return rows.join(dropped, "row_id", "left_anti").select(*_numbered(docs, "doc_id", "text").columns).toDF(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in which no language can be told: null texts and texts
    without letters.  If no document has a language to learn from, the others all
    stay."""
    plain = _numbered(docs, "text")
    model = train(docs)
    if not model[0]:
        return plain.where(has_letters()).toDF(*docs.columns)
    found = identify(plain, model, tuple(plain.columns))
    return found.where(F.col("lang_pred") != UNKNOWN).select(*plain.columns).toDF(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each group of equal texts, repeated rows included."""
    return _one_of_each(docs, exact_copies)


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each group of near-copies, repeated rows included."""
    return _one_of_each(docs, near_copies)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    plain = _numbered(docs, "text")
    return benchmark_hits(plain, read_table(spark, data_dir, "benchmark")).where(~contaminated()).select(*plain.columns).toDF(*docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and samples documents until the sources have their target shares."""
    return mixed_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known_language", known_language),
    ("distinct_texts", distinct_texts),
    ("distinct_contents", distinct_contents),
    ("without_benchmark", without_benchmark),
    ("weighted_mix", weighted_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
