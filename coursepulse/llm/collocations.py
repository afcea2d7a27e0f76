"""Phrases whose words stand together far more often than chance would have it.

Counting works on suffixes: from every word on, the next five words of its piece of
text.  Most suffixes begin with words that are too rare to matter, so words and
adjacent pairs are counted first, and every suffix ends before its first rare pair.
What is left is dealt over the cluster by its leading words.  Each task orders its
share by multikey three-way quicksort of pointers: a partition of equal leading words
is a phrase, the size of the partition its count, and partitions that are too small are
abandoned.  A phrase that straddles two tasks is counted by both and added up.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.blocks import Slice, byte_set, constants, mixed, text_slices, words_of
from coursepulse.llm.key_table import counted, frequent_table, maybe_frequent
from coursepulse.llm.storage import stored

LONGEST = 5
MIN_COUNT = 100
TOP = 2000

#: Phrases don't reach over these bytes.
_BREAKS = byte_set((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
_WORDS = ~(_BREAKS | byte_set((0x09, 0x09), (0x20, 0x20)))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_NEXT = constants(1, 41)[0] | np.uint64(1)


class Pieces(NamedTuple):
    """The words of a slice: where they start, how many bytes they have, a key for each
    (of its language and letters), whether the next word follows in the same piece, and
    the row they stand in."""

    starts: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    followed: np.ndarray
    row: np.ndarray


def _language_keys(column: pa.Array) -> np.ndarray:
    found = column.dictionary_encode()
    keys = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in found.dictionary.to_pylist()], dtype=np.uint64)
    return keys[found.indices.to_numpy()]


def _pieces(texts: Slice, languages: np.ndarray) -> Pieces:
    words = words_of(texts, _WORDS)
    row = np.repeat(np.arange(len(words.counts)), words.counts)
    bounds = np.r_[words.starts, len(texts.data)]
    sizes = np.diff(np.r_[0, np.cumsum(_WORDS[texts.data])][bounds])
    breaks = np.diff(np.r_[0, np.cumsum(_BREAKS[texts.data])][bounds])
    followed = (breaks == 0) & (row == np.r_[row[1:], -1])
    return Pieces(words.starts, sizes, mixed(words.hashes + languages[texts.first : texts.last][row]), followed, row)


def _pair_keys(pieces: Pieces) -> np.ndarray:
    """A key for every word and the one after it; meaningless where none follows."""
    return mixed(pieces.keys * _NEXT + np.roll(pieces.keys, -1))


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often words and pairs occur, by key, and under a null key all words of a
    language."""
    sizes: Counter[str] = Counter()

    def keys() -> Iterator[np.ndarray]:
        for batch in batches:
            languages = _language_keys(batch.column("lang"))
            n_words = np.zeros(batch.num_rows, dtype=np.int64)
            for texts in text_slices(batch.column("text")):
                pieces = _pieces(texts, languages)
                n_words[texts.first : texts.last] = np.bincount(pieces.row, minlength=texts.last - texts.first)
                yield np.r_[pieces.keys, _pair_keys(pieces)[pieces.followed]]
            for part in pa.table({"lang": batch.column("lang"), "n": n_words}).group_by("lang").aggregate([("n", "sum")]).to_pylist():
                sizes[part["lang"]] += part["n_sum"]

    for key, n in counted(keys()):
        yield pa.RecordBatch.from_arrays([pa.nulls(len(key), pa.string()), pa.array(key.view(np.int64)), pa.array(n)], names=["lang", "key", "n"])
    if sizes:
        yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.string()), pa.nulls(len(sizes), pa.int64()), pa.array(sizes.values(), pa.int64())], names=["lang", "key", "n"])


def _texts_of(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, per_text: np.ndarray) -> pa.Array:
    """Texts put together from words of ``data``, with a space after every word; each
    text takes the next ``per_text`` of the given words."""
    ends = np.cumsum(sizes + 1)
    at = np.arange(ends[-1] if len(ends) else 0)
    word = np.repeat(np.arange(len(sizes)), sizes + 1)
    place = at - (ends - sizes - 1)[word]
    inside = place < sizes[word]
    out = np.full(len(at), 0x20, dtype=np.uint8)
    out[inside] = _LOWER[data[(starts[word] + place)[inside]]]
    offsets = np.r_[0, ends][np.r_[0, np.cumsum(per_text)]]
    return pa.LargeStringArray.from_buffers(len(per_text), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())


def _suffixes(table: Broadcast[np.ndarray]):
    """Distinct suffixes of each slice of text, up to the first rare word or pair."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = _language_keys(batch.column("lang"))
            for texts in text_slices(batch.column("text")):
                pieces = _pieces(texts, languages)
                at = np.flatnonzero(maybe_frequent(table.value, pieces.keys))
                goes_on = np.r_[pieces.followed & maybe_frequent(table.value, _pair_keys(pieces)), np.zeros(LONGEST, dtype=bool)]
                size, suffix, more = np.ones(len(at), dtype=np.int64), pieces.keys[at], np.ones(len(at), dtype=bool)
                for k in range(1, LONGEST):
                    more = more & goes_on[at + k - 1]
                    size += more
                    suffix[more] = mixed(suffix[more] * _NEXT + pieces.keys[at[more] + k])
                _, first, n = np.unique(suffix, return_index=True, return_counts=True)
                at, size = at[first], size[first]
                words = np.repeat(at, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                lang = batch.column("lang").slice(texts.first, texts.last - texts.first).take(pa.array(pieces.row[at]))
                yield pa.RecordBatch.from_arrays([lang, _texts_of(texts.data, pieces.starts[words], pieces.sizes[words], size), pa.array(n)], names=["lang", "suffix", "n"])

    return suffixes


def _equal_partitions(words: np.ndarray, n: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey three-way quicksort of pointers to the rows of ``words``.

    Yields ``(row, depth, count)`` for every partition of equal leading words whose
    counts add up to ``least``: a row of it, the number of words and the count.  Rows
    end with zeros.  Smaller partitions are abandoned.
    """
    todo = [(np.arange(len(words)), 0)]
    while todo:
        rows, depth = todo.pop()
        column = words[rows, depth]
        pivot = column[len(column) // 2]
        equal = column == pivot
        for part in (rows[column < pivot], rows[column > pivot]):
            if len(part) and n[part].sum() >= least:
                todo.append((part, depth))
        same = rows[equal]
        total = int(n[same].sum())
        if pivot and total >= least:
            yield int(same[0]), depth + 1, total
            if depth + 1 < words.shape[1]:
                todo.append((same, depth + 1))


def _count_phrases(least: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches, pa.schema([("lang", pa.string()), ("suffix", pa.string()), ("n", pa.int64())])).combine_chunks()
        if not held.num_rows:
            return
        lang, suffix, n = (held[name].combine_chunks() for name in ("lang", "suffix", "n"))
        words = np.zeros((held.num_rows, LONGEST + 1), dtype=np.uint64)
        words[:, 0] = _language_keys(lang)
        for texts in text_slices(suffix):
            found = words_of(texts, _WORDS)
            row = np.repeat(np.arange(len(found.counts)), found.counts)
            words[texts.first + row, 1 + np.arange(len(row)) - (np.cumsum(found.counts) - found.counts)[row]] = found.hashes
        phrases = {}
        for row, depth, total in _equal_partitions(words, n.to_numpy(), least):
            if depth > 1:
                phrases[lang[row].as_py(), " ".join(suffix[row].as_py().split(" ")[: depth - 1])] = total
        # The first and last phrases may go on in the tasks before and after this one.
        for end in (pc.min, pc.max):
            own = pc.equal(lang, end(lang))
            edge = end(suffix.filter(own)).as_py().split(" ")[:-1]
            for depth in range(1, len(edge) + 1):
                phrase = " ".join(edge[:depth])
                same = pc.and_(own, pc.starts_with(suffix, phrase + " "))
                phrases[end(lang).as_py(), phrase] = pc.sum(n.filter(same)).as_py()
        names, texts = zip(*phrases, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(texts, pa.string()), pa.array(list(phrases.values()), pa.int64())], names=["lang", "phrase", "n"])

    return count


def frequent_phrases(docs: DataFrame, least: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, size, a`` for every phrase of up to five words that occurs ``least``
    times in a language, and ``lang, n_words`` for every language."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = stored(texts.mapInArrow(_count_keys, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("lang").isNotNull()), "word-and-pair-counts")
    table = docs.sparkSession.sparkContext.broadcast(frequent_table(counts, least))
    suffixes = stored(texts.mapInArrow(_suffixes(table), "lang string, suffix string, n long").groupBy("lang", "suffix").agg(F.sum("n").alias("n")), "suffixes")
    parts = suffixes.repartitionByRange("lang", "suffix").mapInArrow(_count_phrases(least), "lang string, phrase string, n long")
    phrases = parts.groupBy("lang", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    return stored(phrases.select("lang", "phrase", F.size(F.split("phrase", " ")).alias("size"), "a"), "phrases"), counts.where("lang is not null").select("lang", F.col("n").alias("n_words"))


def _part(words: str, first: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def collocations(docs: DataFrame, least: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to five words of each language of ``docs(text, lang)``.

    Returns ``lang, rank, phrase`` and what ranks them: ``a`` occurrences of the phrase,
    ``l`` and ``r`` of its two parts, ``n`` words of the language, and ``score``, which is
    1000 * a * n / (l * r), rounded down, where the phrase is cut so that it is lowest.
    A phrase within a longer one that occurs as often is left out.

    A-Z count as a-z.  A null language is ``und``.  Null and empty texts have no words.
    Repeated rows count each time.  Ties go to the higher count, then to the phrase that
    comes first by its bytes.
    """
    phrases, sizes = frequent_phrases(docs, least)
    candidates = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))
    parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("part_a"))
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part("words", F.lit(1), F.col("k")).alias("head"), _part("words", F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    cuts = cuts.join(parts.toDF("lang", "head", "l"), ["lang", "head"]).join(parts.toDF("lang", "tail", "r"), ["lang", "tail"]).join(sizes.toDF("lang", "n"), "lang")
    wide = {name: F.col(name).cast("decimal(18,0)") for name in ("a", "n", "l", "r")}
    score = F.call_function("div", wide["a"] * wide["n"] * F.lit(1000).cast("decimal(4,0)"), wide["l"] * wide["r"])
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(F.sequence(F.lit(1), F.col("size") - size + 1), lambda first: F.array_join(F.slice("words", first, size), " "))))
    inside = candidates.where("size > 2").select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("longer_a")).groupBy("lang", "phrase").agg(F.max("longer_a").alias("longer_a"))
    scored = lowest.join(inside, ["lang", "phrase"], "left").where("longer_a is null or longer_a < a").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    # Each share of a language gives its best first, so that no task orders a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
