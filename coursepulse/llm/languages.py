"""Language identification by prediction by partial matching.

Each language gets a byte context tree: how often every symbol followed every
context of up to ``ORDER`` symbols in its training texts.  A text's code length
under a language adds up, symbol by symbol, the cost of predicting it from the
longest context that the tree knows.  Where the symbol never followed that
context, an escape is coded and the next shorter context is asked, at last a
uniform choice among all bytes.  Counts are frozen after training, and a text's
language is the one that codes it in the fewest bits.

Symbols are bytes with A-Z taken as a-z.  Runs of white space, digits and ASCII
punctuation are one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.blocks import text_slices
from coursepulse.llm.storage import stored

ORDER = 4
#: All trees together have at most so many nodes (12 bytes each): every language an equal part, its most frequent ones.
MAX_NODES = 1 << 21
UNKNOWN = "und"

_SPACE = 0x20
_HELD_GRAMS = 1 << 20


def _symbols() -> np.ndarray:
    table = np.arange(256, dtype=np.int64)
    table[:0x80] = _SPACE
    table[0x61:0x7B] = table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


_SYMBOL = _symbols()


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every symbol with the ORDER symbols before it as one number, the symbol in its
    lowest byte, and its row.  Each text starts after spaces."""
    symbol = _SYMBOL[data]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keep = symbol != _SPACE
    keep[1:] |= (symbol[:-1] != _SPACE) & (row[1:] == row[:-1])
    symbol, row = symbol[keep], row[keep]
    gram = symbol.copy()
    for back in range(1, ORDER + 1):
        before = np.full(len(symbol), _SPACE)
        before[back:] = np.where(row[back:] == row[:-back], symbol[:-back], _SPACE)
        gram |= before << (8 * back)
    return gram, row


def _summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, which = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(which, counts, minlength=len(distinct)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language has each gram, added up in the task as far as about
    _HELD_GRAMS of them allow."""
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    size = 0

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            grams, counts = _summed(*map(np.concatenate, zip(*parts, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"])

    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for texts in text_slices(batch.column("text")):
            grams, row = _grams(texts.data, texts.offsets)
            mine = langs[texts.first : texts.last]
            for lang in set(mine):
                parts = held.setdefault(lang, [])
                parts.append(_summed(some := grams[(mine == lang)[row]], np.ones(len(some))))
                size += len(parts[-1][0])
            if size > _HELD_GRAMS:
                held = {lang: [_summed(*map(np.concatenate, zip(*parts, strict=True)))] for lang, parts in held.items()}
                size = sum(len(parts[0][0]) for parts in held.values())
            if size > _HELD_GRAMS // 2:
                yield from rows()
                held, size = {}, 0
    yield from rows()


class Tree(NamedTuple):
    """A language's contexts and their symbols.  ``nodes`` are sorted numbers of order,
    context and symbol, ``bits`` what each symbol costs there; ``contexts`` and
    ``escapes`` say the same of leaving a context."""

    nodes: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    @classmethod
    def grown(cls, nodes: np.ndarray, counts: np.ndarray) -> Tree:
        """A context that ``distinct`` symbols followed ``total`` times gives a symbol
        seen n times n / (total + distinct), and the escape distinct / (total + distinct)."""
        order = np.argsort(nodes)
        nodes, counts = nodes[order], counts[order]
        contexts, which, distinct = np.unique(nodes >> 8, return_inverse=True, return_counts=True)
        total = np.bincount(which, counts, minlength=len(contexts)) + distinct
        return cls(nodes, np.log2(total[which] / counts).astype(np.float32), contexts, np.log2(total / distinct).astype(np.float32))

    def cost(self, grams: np.ndarray) -> np.ndarray:
        """Bits to code the symbol of each gram after its context."""
        bits, left = np.zeros(len(grams)), np.arange(len(grams))
        for order in range(ORDER, -1, -1):
            node = _node(grams[left], order)
            known, price = _found(self.nodes, self.bits, node)
            bits[left[known]] += price[known]
            left, node = left[~known], node[~known]
            bits[left] += _found(self.contexts, self.escapes, node >> 8)[1]
        bits[left] += 8
        return bits


def _node(grams: np.ndarray, order: int) -> np.ndarray:
    """The number of a tree node: the last ``order`` symbols and the next one, below
    the order itself."""
    return (grams & ((1 << 8 * (order + 1)) - 1)) | (order << 8 * (ORDER + 1))


def _found(keys: np.ndarray, values: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``asked`` are among the sorted ``keys``, and their values (else 0)."""
    if not len(keys):
        return np.zeros(len(asked), dtype=bool), np.zeros(len(asked))
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    known = keys[at] == asked
    return known, np.where(known, values[at], 0)


def train(texts: DataFrame, max_nodes: int = MAX_NODES) -> tuple[list[str], list[Tree]]:
    """Languages and their context trees from ``texts(text, lang)``.

    Rows with a null language teach nothing.  All others are counted in full.  A
    language with more than its part of ``max_nodes`` keeps those seen at least 2, 4,
    8... times, so that the driver and every task hold a bounded model.
    """
    grams = texts.select("text", "lang").where("lang is not null").mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    orders = F.explode(F.array(*((F.col("gram").bitwiseAND((1 << 8 * (k + 1)) - 1)).bitwiseOR(F.lit(k << 8 * (ORDER + 1))) for k in range(ORDER + 1))))
    nodes = stored(grams.select("lang", "n", orders.alias("node")).groupBy("lang", "node").agg(F.sum("n").alias("n")).withColumn("size", F.floor(F.log2("n")).cast("int")), "context-trees")
    sizes = nodes.groupBy("lang", "size").count().orderBy("lang", F.desc("size")).collect()
    langs = sorted({row["lang"] for row in sizes})
    least, room = dict.fromkeys(langs, 63), dict.fromkeys(langs, max_nodes // max(1, len(langs)))
    for row in sizes:
        room[row["lang"]] -= row["count"]
        if room[row["lang"]] >= 0:
            least[row["lang"]] = row["size"]
    limits = texts.sparkSession.createDataFrame(list(least.items()), "lang string, least int")
    kept = nodes.join(F.broadcast(limits), "lang").where("size >= least").select("lang", "node", "n").toArrow()
    names = np.array(kept.column("lang").to_pylist(), dtype=object)
    node, n = kept.column("node").to_numpy(), kept.column("n").to_numpy()
    trees = [Tree.grown(node[names == lang], n[names == lang]) for lang in langs]
    return langs, trees


def _predict(model: Broadcast, keep: tuple[str, ...]):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, trees = model.value
        for batch in batches:
            best, score = np.full(batch.num_rows, UNKNOWN, dtype=object), np.zeros(batch.num_rows)
            lettered = batch.column("_lettered").to_numpy(zero_copy_only=False).astype(bool)
            for texts in text_slices(batch.column("text")):
                grams, rows = _grams(texts.data, texts.offsets)
                if not len(grams) or not langs:
                    continue
                distinct, which = np.unique(grams, return_inverse=True)
                bits = np.stack([np.bincount(rows, tree.cost(distinct)[which], minlength=texts.last - texts.first) for tree in trees])
                share = np.exp2(bits.min(axis=0) - bits)
                known = lettered[texts.first : texts.last]
                best[texts.first : texts.last][known] = np.array(langs, dtype=object)[bits.argmin(axis=0)][known]
                score[texts.first : texts.last][known] = (1 / share.sum(axis=0))[known]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), pa.array(best, pa.string()), pa.array(score)], names=[*keep, "lang_pred", "score"])

    return predict


def has_letters(text: str = "text") -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: tuple[list[str], list[Tree]], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred`` and ``score``, the
    share of the best language's probability among all (0 to 1).

    Null texts and texts without letters are ``und`` with score 0, and so is every
    text if nothing was learned.  The language that sorts first wins ties.
    """
    rows = docs.select(*dict.fromkeys([*keep, "text"]), has_letters().alias("_lettered"))
    schema = rows.select(*keep, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(_predict(docs.sparkSession.sparkContext.broadcast(model), keep), schema)
