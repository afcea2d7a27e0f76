"""How quality filters interact: what each removes in every order of application.

Spark reduces the documents to a contingency table, one count for each part of the
corpus and each combination of failed filters.  Per part these counts form a tensor
with one axis of length two (pass, fail) per filter.  What any filter removes at any
place of any order is a contraction of that tensor: along every axis the counts of
documents that pass, that fail, or of all are selected and added.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.blocks import EXACT_CODES, SPACED_WORDS, byte_set, text_slices, words_of
from coursepulse.llm.storage import stored

#: A: short, B: repetitive, C: shouting, D: odd characters, E: copy of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 200

_CAPITALS = byte_set((0x41, 0x5A))
_ODD = byte_set(*((ord(c), ord(c)) for c in "#$%&*|"))

_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)
_SCHEMA = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def _fail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judges whole texts by their bytes, without making an object per word."""
    for batch in batches:
        failed = np.zeros(batch.num_rows, dtype=np.int32)
        for texts in text_slices(batch.column("text")):
            words = words_of(texts, SPACED_WORDS, EXACT_CODES)
            row = np.repeat(np.arange(len(words.counts)), words.counts)
            order = np.lexsort((words.hashes, row))
            new = np.ones(len(order), dtype=bool)
            new[1:] = (words.hashes[order[1:]] != words.hashes[order[:-1]]) | (row[order[1:]] != row[order[:-1]])
            distinct = np.bincount(row[order[new]], minlength=len(words.counts))
            count = lambda flags, ends=texts.offsets: np.diff(np.r_[0, np.cumsum(flags)][ends])
            points = count((texts.data & 0xC0) != 0x80)  # bytes that start a character
            conditions = (words.counts < MIN_WORDS, 100 * distinct < 50 * words.counts, 100 * count(_CAPITALS[texts.data]) > 2 * points, count(_ODD[texts.data]) > 0)
            for condition in conditions:
                failed[texts.first : texts.last] = failed[texts.first : texts.last] * 2 + condition
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("part", "doc_id", "digest")), pa.array(failed)], names=["part", "doc_id", "digest", "failed"])


def failures(docs: DataFrame) -> DataFrame:
    """``part, doc_id, digest, failed`` of every row of ``docs(doc_id, text, source)``:
    ``failed`` holds a binary digit for each filter that looks at the text alone."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    return rows.mapInArrow(_fail, "part string, doc_id long, digest binary, failed int")


def contingency(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, n, good, toxic``: documents per part and combination of failed
    filters, and how many of them are labelled good and toxic.

    Of equal texts all but the one with the smallest doc_id are copies.  They need no
    join: what is not the first of its text is a copy, so the first ones are counted
    and taken off the whole.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    facts = stored(failures(docs).join(marks, "doc_id", "left").select("part", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), "digest", "failed", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")), "filter-failures")
    firsts = facts.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "failed", "good", "toxic")).alias("first")).select("first.*")

    def counted(rows: DataFrame, copy: int, sign: int) -> DataFrame:
        counts = rows.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
        return counts.select("part", (F.col("failed") * 2 + copy).alias("failed"), *((F.col(name) * sign).alias(name) for name in ("n", "good", "toxic")))

    first = stored(counted(firsts, 0, 1), "first-texts")
    return counted(facts, 1, 1).union(first).union(first.select("part", F.col("failed") + 1, -F.col("n"), -F.col("good"), -F.col("toxic"))).groupBy("part", "failed").agg(*(F.sum(name).alias(name) for name in ("n", "good", "toxic")))


def _selections() -> tuple[list[str], np.ndarray, dict[str, np.ndarray]]:
    """All orders, the filter of each of their steps, and for each count that a step
    reports what it selects along every axis."""
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = [(order[:k], order[k]) for order in orders for k in range(len(FILTERS))]

    def select(before: tuple[int, int], this: tuple[int, int], later: tuple[int, int]) -> np.ndarray:
        return np.array([[before if f in earlier else this if f == own else later for f in FILTERS] for earlier, own in steps], dtype=np.int64)

    chosen = {"kept": select(_PASS, _PASS, _ALL), "removed": select(_PASS, _FAIL, _ALL), "failing": select(_ALL, _FAIL, _ALL), "unique": select(_PASS, _FAIL, _PASS)}
    return orders, np.array([FILTERS.index(own) for _, own in steps]), chosen


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    orders, own, chosen = _selections()
    names, step = pa.array(np.repeat(orders, len(FILTERS))), pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders)))
    for batch in batches:
        for part, cells in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist(), strict=True):
            table = np.zeros((3, 2 ** len(FILTERS)), dtype=np.int64)
            for cell in cells:
                table[:, cell["failed"]] = cell["n"], cell["good"], cell["toxic"]
            tensor = table.reshape(3, *[2] * len(FILTERS))
            total = {name: np.einsum("mabcde,sa,sb,sc,sd,se->ms", tensor, *np.moveaxis(axes, 1, 0), optimize=True) for name, axes in chosen.items()}
            removed, good_lost, toxic_lost = total["removed"]
            shapley = np.zeros(len(FILTERS), dtype=np.int64)
            np.add.at(shapley, own, removed)
            counts = [total["kept"][0], removed, total["failing"][0] - removed, total["unique"][0], good_lost, toxic_lost, shapley[own]]
            yield pa.RecordBatch.from_arrays([pa.array([part] * len(own), pa.string()), names, step, *map(pa.array, counts)], names=[field.split()[0] for field in _SCHEMA.split(", ")])


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of all 120 orders, for every part of
    ``docs(doc_id, text, source)``; a part is a source.

    Returns ``part, filter_order, step`` and counts of the part's documents: ``kept``
    after the step, ``removed`` by it, ``redundant`` (failing the filter, but gone
    before), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (removed although or because ``labels(doc_id, quality, toxic)`` calls
    them so) and ``shapley`` (what the filter removes, added over all orders).

    Null texts are empty, and a null source is the part ``''``.  A document counts as a
    copy if any document of the whole corpus with a smaller doc_id has the same text.
    Of rows repeated under one doc_id all but one are copies, and a null doc_id is
    larger than all others.  Documents without labels are neither good nor toxic, and
    of several labels the highest counts.  No documents give no rows.
    """
    cells = contingency(docs, labels).groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
    return cells.mapInArrow(_contract, _SCHEMA)
