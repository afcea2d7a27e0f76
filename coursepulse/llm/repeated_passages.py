"""Passages that repeat within or across documents.

A word is repeated if some run of ``MIN_WORDS`` consecutive words around it occurs
earlier.  All runs are compared, one from every word on, so a passage is found in
full wherever it stands, whatever its lines, sentences or punctuation.  Runs are
compared by digests of their words, with A-Z taken as a-z and white space ignored.
The earliest occurrence by doc_id and position stays.

Most runs occur once.  So marks of runs, which are fewer, are counted first, and only runs
that may be repeated are grouped with their documents.  Each group names its earliest document; all
other runs of a repeated digest are repeats, so a document needs to know no more than
which of its runs stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.blocks import SPACED_WORDS, Slice, Words, constants, mixed, run_hashes, starts_of, text_slices, words_of
from coursepulse.llm.key_table import counted, frequent_table, maybe_frequent
from coursepulse.llm.storage import stored

MIN_WORDS = 8

#: A run is marked by one of the runs within it that are shorter by this many words.
INNER = 2
#: Bits of a mark that are counted; runs that share them are told apart afterwards.
_COUNTED = np.uint64((1 << 40) - 1)
_PLACES = "digest long, check int, doc_id long"
_SPANS = "doc_id long, start int, end int, digest long, check int, text_sha256 string"


def _run_starts(words: Words, size: int) -> np.ndarray:
    """The words with which runs of ``size`` words begin."""
    ends = np.repeat(np.cumsum(words.counts), words.counts)
    return np.flatnonzero(np.arange(len(ends)) + size <= ends)


def _full_runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The digests of all runs of ``size`` words and the word each begins with."""
    if not (words.counts >= size).any():
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    digest, row = run_hashes(words, size)
    return digest[words.counts[row] >= size], _run_starts(words, size)


def _marks(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For every run of ``size`` words its mark and where that stands.

    A run's mark is the smallest digest of the shorter runs within it.  Equal runs have
    equal marks, and neighbouring runs mostly share theirs, so there are half as many marks
    to count as runs.
    """
    digest, first = _full_runs(words, size - INNER)
    runs = _run_starts(words, size)
    at = np.searchsorted(first, runs)[:, None] + np.arange(INNER + 1)
    best = at[np.arange(len(at)), digest[at].argmin(axis=1)] if len(at) else np.zeros(0, dtype=np.int64)
    return digest[best] & _COUNTED, best


def _checks(words: Words, size: int, chosen: np.ndarray) -> np.ndarray:
    """A second digest of the ``chosen`` runs."""
    check, row = run_hashes(words._replace(hashes=mixed(words.hashes + np.uint64(1))), size)
    return (check[words.counts[row] >= size][chosen] >> np.uint64(32)).astype(np.uint32).view(np.int32)


class _Points(NamedTuple):
    """Byte offsets of a slice as code points of their row."""

    before: np.ndarray
    base: np.ndarray

    @classmethod
    def of(cls, texts: Slice) -> _Points:
        # Bytes that continue a character don't count.
        before = np.r_[0, np.cumsum((texts.data & 0xC0) != 0x80)]
        return cls(before, before[texts.offsets[:-1]])

    def at(self, offsets: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.before[offsets] - self.base[row]


def _count_marks(size: int):
    def marks(texts: Slice) -> np.ndarray:
        mark, place = _marks(words_of(texts, SPACED_WORDS), size)
        return mark[starts_of(place)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mark, n in counted(marks(texts) for batch in batches for texts in text_slices(batch.column("text"))):
            yield pa.RecordBatch.from_arrays([pa.array(mark.view(np.int64)), pa.array(n)], names=["key", "n"])

    return count


def _places(table: Broadcast[np.ndarray], size: int):
    """The documents of all runs that may be repeated."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = words_of(texts, SPACED_WORDS)
                chosen = maybe_frequent(table.value, _marks(words, size)[0])
                if not chosen.any():
                    continue
                digest, first = _full_runs(words, size)
                row = np.repeat(np.arange(len(words.counts)), words.counts)[first[chosen]]
                ids = batch.column("doc_id").slice(texts.first, texts.last - texts.first).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(digest[chosen].view(np.int64)), pa.array(_checks(words, size, chosen)), ids], names=["digest", "check", "doc_id"])

    return places


def _spans(table: Broadcast[np.ndarray], size: int):
    """The repeats of each document: all its runs that may be repeated, but for those that
    stay (``firsts``) and those that overlap their own first occurrence."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = words_of(texts, SPACED_WORDS)
                chosen = maybe_frequent(table.value, _marks(words, size)[0])
                if not chosen.any():
                    continue
                digest, first = _full_runs(words, size)
                row, points = np.repeat(np.arange(len(words.counts)), words.counts)[first], _Points.of(texts)
                # A staying digest means the first of the document's runs that have it.
                of_row = constants(len(words.counts), 61)
                own, earliest = np.unique(digest ^ of_row[row], return_index=True)
                firsts = batch.column("firsts").slice(texts.first, texts.last - texts.first)
                wanted = firsts.flatten().to_numpy().view(np.uint64) ^ np.repeat(of_row, np.diff(firsts.offsets.to_numpy()))
                place = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                at = earliest[place[own[place] == wanted]]
                repeated = chosen.copy()
                for step in range(size):
                    near = at[at + step < len(row)]
                    same = (row[near + step] == row[near]) & (digest[near + step] == digest[near])
                    repeated[near[same] + step] = False
                runs = np.flatnonzero(repeated)
                if not len(runs):
                    continue
                # Runs that overlap or touch make one span.
                begins = np.r_[True, (first[runs[1:]] > first[runs[:-1]] + size) | (row[runs[1:]] != row[runs[:-1]])]
                head, last = runs[begins], runs[np.r_[begins[1:], True]]
                word = first[last] + size - 1
                inside = np.r_[0, np.cumsum(SPACED_WORDS[texts.data])]
                length = (inside[np.r_[words.starts, len(texts.data)][1:]] - inside[words.starts])[word]
                start, end = points.at(words.starts[first[head]], row[head]), points.at(words.starts[word] + length, row[head])
                heads = np.zeros(len(digest), dtype=bool)
                heads[head] = True
                left = np.empty(len(head), dtype=object)
                bounds = np.r_[starts_of(row[head]), len(head)]
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    text = batch.column("text")[texts.first + int(row[head[a]])].as_py()
                    parts = [text[x:y] for x, y in zip([0, *end[a:b]], [*start[a:b], len(text)], strict=True)]
                    left[a:b] = hashlib.sha256("".join(parts).encode()).hexdigest()
                ids = batch.column("doc_id").slice(texts.first, texts.last - texts.first).take(pa.array(row[head]))
                columns = [start.astype(np.int32), end.astype(np.int32), digest[heads].view(np.int64), _checks(words, size, heads)]
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns), pa.array(left, pa.string())], names=["doc_id", "start", "end", "digest", "check", "text_sha256"])

    return spans


def repeated_units(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every passage of ``docs(doc_id, text)`` of ``min_words`` words or more that
    occurs earlier.

    Returns ``doc_id, start, end`` (code points of the original text, end exclusive),
    ``first_doc_id``, the document in which the first ``min_words`` words of the passage
    stay, and ``text_sha256``, a digest of what is left of the document without all its
    repeats.  Spans don't overlap.  A run that overlaps its own first occurrence is no
    repeat.  Null and empty texts have no passages.  Rows with a null doc_id are left
    alone, and repeated rows count as one document.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Tasks have added up their own keys already; dealing these out first spares Spark a
    # second attempt at that, which would spill.
    counts = texts.mapInArrow(_count_marks(min_words), "key long, n long").repartition("key").groupBy("key").agg(F.sum("n").alias("n"))
    table = docs.sparkSession.sparkContext.broadcast(frequent_table(counts, 2))
    places = texts.mapInArrow(_places(table, min_words), _PLACES)
    firsts = stored(places.groupBy("digest", "check").agg(F.min("doc_id").alias("first_doc_id")), "first-documents")
    staying = firsts.groupBy(F.col("first_doc_id").alias("doc_id")).agg(F.collect_list("digest").alias("firsts"))
    known = texts.join(staying, "doc_id", "left").select("doc_id", "text", F.coalesce("firsts", F.array().cast("array<bigint>")).alias("firsts"))
    spans = stored(known.mapInArrow(_spans(table, min_words), _SPANS).distinct(), "repeated-spans")
    return spans.join(firsts, ["digest", "check"]).select("doc_id", "start", "end", "first_doc_id", "text_sha256")


def without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with the spans ``(doc_id, start, end)`` cut from their texts, and the
    cut spans in ``removed``, in offsets of the original text.  Spans must not
    overlap.  An input column named ``removed`` gives way."""
    cuts = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end")))).alias("removed"))
    joined = docs.drop("removed").join(cuts, "doc_id", "left")
    ends = F.concat(F.array(F.lit(0)), F.transform("removed", lambda x: x["end"]))
    starts = F.concat(F.transform("removed", lambda x: x["start"]), F.array(F.length("text")))
    kept = F.array_join(F.zip_with(ends, starts, lambda a, b: F.substring(F.col("text"), a + 1, b - a)), "")
    columns = [F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept).alias("text") if name == "text" else F.col(name) for name in docs.columns if name != "removed"]
    return joined.select(*columns, "removed")
