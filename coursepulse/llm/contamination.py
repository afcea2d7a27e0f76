"""Benchmark passages in training documents, found with FM-indexes.

Each slice of documents is a shard with an index of its own.  Benchmark items
are cut into phrases, and every phrase is looked up in the shard by backward
search: one step per word, each two rank queries on a wavelet matrix.  Sampled
suffix positions then locate the matches, whose spans are merged per document.

A shard's alphabet is the benchmark's vocabulary.  Runs of documents' words
outside it, or too short for any phrase, cannot match and stay out of the
index.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.blocks import PLAIN_WORDS, Slice, constants, mixed, text_slices, words_of
from coursepulse.llm.storage import stored

PHRASE_WORDS = 13
#: Items are broadcast in blocks of about this many bytes of text, one pass over the documents each.
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 4 << 20
_SAMPLE = 16


class Phrases(NamedTuple):
    """Distinct phrases as rows of word numbers (from 1; 0 pads on the left),
    with the items that hold them: those of phrase i are
    ``items[first[i]:first[i + 1]]``."""

    vocabulary: np.ndarray
    words: np.ndarray
    first: np.ndarray
    items: np.ndarray
    names: list[str]


def phrases_of(items: list[tuple[str, str]], size: int) -> Phrases:
    """Phrases of ``size`` consecutive words of (name, text) items; an item of
    fewer words, but not none, is one phrase."""
    names = sorted({name for name, _ in items})
    number = {name: k for k, name in enumerate(names)}
    found = [words_of(texts, PLAIN_WORDS) for texts in text_slices(pa.array([text for _, text in items], pa.large_string()))]
    counts = np.concatenate([np.zeros(0, dtype=np.int64), *(words.counts for words in found)])
    vocabulary, sequence = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *(words.hashes for words in found)]), return_inverse=True)
    # Padding before each item, then every phrase is a row that ends at one of its last words.
    item = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(item)) + (item + 1) * (size - 1)
    padded = np.zeros(len(item) + (len(counts) + 1) * (size - 1), dtype=np.int32)
    padded[place] = sequence + 1
    ends = np.cumsum(counts)[item]
    last = np.arange(len(item)) - (ends - counts[item]) >= np.minimum(size, counts[item]) - 1
    start = place[last] - size + 1
    codes, hashes = mixed(padded.astype(np.uint64)), np.zeros(len(start), dtype=np.uint64)
    for k, factor in enumerate(constants(size, 23) | np.uint64(1)):
        hashes += codes[start + k] * factor
    _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
    distinct = padded[start[one][:, None] + np.arange(size)]
    owners = np.array([number[name] for name, _ in items], dtype=np.int64)[item[last]]
    pairs = np.unique(which * len(names) + owners)
    return Phrases(vocabulary, distinct, np.searchsorted(pairs, np.arange(len(distinct) + 1) * len(names)), pairs % max(1, len(names)), names)


class ShardIndex:
    """FM-index of a sequence of word numbers, in which 0 ends a run."""

    def __init__(self, text: np.ndarray, vocabulary_size: int):
        n = len(text)
        suffixes = self._sorted_suffixes(text)
        last = text[suffixes - 1]
        self.first = np.searchsorted(text[suffixes], np.arange(vocabulary_size + 2))
        self.last = last
        # A position is sampled at every _SAMPLE-th word and at the start of each run, so no walk leaves its run.
        sampled = (suffixes % _SAMPLE == 0) | (last == 0)
        self.sampled, self.positions, self.sample_rank = sampled, suffixes[sampled], np.r_[0, np.cumsum(sampled)]
        self.levels = []
        column = last
        for bit in reversed(range(max(1, int(vocabulary_size).bit_length()))):
            ones = (column >> bit) & 1
            counted = np.zeros(n + 1, dtype=np.int32)
            np.cumsum(ones, out=counted[1:])
            self.levels.append((bit, counted, n - int(counted[-1])))
            column = np.concatenate([column[ones == 0], column[ones == 1]])

    @staticmethod
    def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
        """Suffix array by prefix doubling.  Each 0 ranks by its position, so
        comparisons end with the run and doubling stops after its length."""
        n = len(text)
        ends = text == 0
        rank = np.where(ends, np.cumsum(ends) - 1, text + np.int64(ends.sum()))
        width = 1
        while True:
            key = rank * np.int64(n + int(rank.max()) + 2)
            key[: n - width] += rank[width:] + 1
            order = np.argsort(key, kind="stable")
            in_order = key[order]
            rank = np.empty(n, dtype=np.int64)
            rank[order] = np.cumsum(np.r_[0, in_order[1:] != in_order[:-1]])
            if rank[order[-1]] == n - 1:
                return order
            width *= 2

    def _before(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``word`` is among the last column's first ``row`` rows."""
        low = np.zeros(len(word), dtype=np.int64)
        for bit, counted, zeros in self.levels:
            one = (word >> bit) & 1 == 1
            low = np.where(one, zeros + counted[low], low - counted[low])
            row = np.where(one, zeros + counted[row], row - counted[row])
        return row - low

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: the phrase's row and the position of its first word."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), len(self.last), dtype=np.int64)
        for column in reversed(range(phrases.shape[1])):
            word = phrases[which, column]
            step = word > 0
            before = self.first[word]
            low, high = np.where(step, before + self._before(word, low), low), np.where(step, before + self._before(word, high), high)
            which, low, high = which[low < high], low[low < high], high[low < high]
        found = np.repeat(which, high - low)
        row = np.repeat(low - np.r_[0, np.cumsum(high - low)[:-1]], high - low) + np.arange(len(found))
        walked, position = np.zeros(len(row), dtype=np.int64), np.full(len(row), -1, dtype=np.int64)
        open_ = np.arange(len(row))
        while len(open_):
            at = row[open_]
            done = self.sampled[at]
            position[open_[done]] = self.positions[self.sample_rank[at[done]]] + walked[open_[done]]
            open_, at = open_[~done], at[~done]
            word = self.last[at]
            row[open_] = self.first[word] + self._before(word, at)
            walked[open_] += 1
        return found, position


def _search(texts: Slice, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word counts per row; matches as row, first word and end in the row; and
    the phrase of each match."""
    words = words_of(texts, PLAIN_WORDS)
    none = np.zeros(0, dtype=np.int64)
    if not len(words.hashes) or not len(phrases.words):
        return words.counts, none, none, none, none
    at = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
    number = np.where(phrases.vocabulary[at] == words.hashes, at + 1, 0)
    row = np.repeat(np.arange(len(words.counts)), words.counts)
    lengths = (phrases.words > 0).sum(axis=1)
    run = np.cumsum(np.r_[True, (row[1:] != row[:-1]) | (number[1:] == 0) | (number[:-1] == 0)]) - 1
    keep = (number > 0) & (np.bincount(run)[run] >= lengths.min())
    kept = np.flatnonzero(keep)
    if not len(kept):
        return words.counts, none, none, none, none
    new_run = np.r_[True, run[kept][1:] != run[kept][:-1]]
    place = np.arange(len(kept)) + np.cumsum(new_run)
    text = np.zeros(len(kept) + int(new_run.sum()) + 1, dtype=np.int64)
    text[place] = number[kept]
    word_at = np.zeros(len(text), dtype=np.int64)
    word_at[place] = kept
    which, position = ShardIndex(text, len(phrases.vocabulary)).find(phrases.words)
    first = word_at[position]
    start = first - (np.cumsum(words.counts) - words.counts)[row[first]]
    return words.counts, row[first], start, start + lengths[which], which


def _merged(spans: np.ndarray) -> list[tuple[int, int]]:
    """Sorted, non-overlapping spans that cover the same words."""
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    reach = np.maximum.accumulate(spans[:, 1])
    heads = np.r_[True, spans[1:, 0] > reach[:-1]]
    return list(zip(spans[heads, 0].tolist(), np.r_[reach[:-1][heads[1:]], reach[-1]].tolist(), strict=True))


def _pass(block: Broadcast, names: list[str]):
    """Adds a block's matches to those of the passes before and returns the columns
    ``names``."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = block.value
        for batch in batches:
            hits, items = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            n_words = np.zeros(len(hits), dtype=np.int64)
            for texts in text_slices(batch.column("text"), SHARD_BYTES):
                counts, rows, start, end, which = _search(texts, phrases)
                n_words[texts.first : texts.last] = counts
                order = np.argsort(rows, kind="stable")
                for mine in np.split(order, np.flatnonzero(np.diff(rows[order])) + 1) if len(order) else ():
                    row = texts.first + int(rows[mine[0]])
                    old = np.array([(x["start"], x["end"]) for x in hits[row]], dtype=np.int64).reshape(-1, 2)
                    hits[row] = [{"start": a, "end": b} for a, b in _merged(np.r_[old, np.stack([start[mine], end[mine]], axis=1)])]
                    owners = {phrases.names[k] for p in np.unique(which[mine]) for k in phrases.items[phrases.first[p] : phrases.first[p + 1]]}
                    items[row] = sorted({*items[row], *owners})
            state = {"n_words": pa.array(n_words), "hits": pa.array(hits, batch.schema.field("hits").type), "items": pa.array(items, batch.schema.field("items").type)}
            yield pa.RecordBatch.from_arrays([state.get(name, batch.column(name)) for name in names], names=names)

    return look


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS, block_bytes: int = BLOCK_BYTES, keep_text: bool = True) -> DataFrame:
    """``docs`` with what they share with ``benchmark(item_id, text)``.

    Adds ``n_words``, ``hits`` (merged spans of matching words, as word numbers from
    0, end exclusive) and ``items`` (item_ids with a match, sorted as strings).
    Input columns with these names give way; ``text`` must be there, and is left out
    of the result unless ``keep_text``.  Words are
    runs of letters and digits with A-Z taken as a-z.

    Null and empty texts have no words and no hits.  Items without words match
    nothing, items with a null id match under the name ``null``, and repeated items
    count once.  Every row is answered, repeated ones too.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "hits", "items")
    kinds = {"n_words": "bigint", "hits": "array<struct<start:int,end:int>>", "items": "array<string>"}
    found = docs.select("*", *((F.lit(0) if name == "n_words" else F.array()).cast(kind).alias(name) for name, kind in kinds.items()))
    wanted = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("name"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    blocks = 1 + (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).collect()
        phrases = spark.sparkContext.broadcast(phrases_of([(x.name, x.text) for x in rows], phrase_words))
        found = stored(found, "benchmark-hits") if block else found
        schema = found.schema if keep_text or block < blocks - 1 else found.drop("text").schema
        found = found.mapInArrow(_pass(phrases, schema.names), schema)
    return found


def contaminated():
    """True where at least a twentieth of the words lies in matches."""
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return (hit > 0) & (20 * hit >= F.col("n_words"))
