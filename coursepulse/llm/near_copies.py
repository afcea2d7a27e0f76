"""Near-copies of texts, found with an LSH forest of MinHash signatures.

Every text becomes its set of word shingles and a signature of
``TREES * DEPTH`` MinHash values.  The forest holds each distinct set once per
tree, sorted by that tree's own order of signature values.  Sets that share
the first ``DEPTH`` values of an order form a region.  Two passes over the
regions find the links:

1. Each set is compared with its neighbour in every order, the set with which
   it shares the longest prefix.  The denser a region, the longer that prefix:
   depth adapts by itself.  This links nearly all of a group at linear cost.
2. In regions that still hold several components, every set outside the
   region's largest component is compared with all sets of other components, in
   blocks.  This finds what the first pass left: a set whose few links all lie
   inside dense groups, such as copies that are similar only to their original.
   The first trees join most of these, so the others have few left to compare.

A link counts only when the full shingle sets confirm it, in either pass.  At a similarity of
0.8, two sets meet in a region of at least one tree with probability
1 - (1 - 0.8^4)^32, all but one in 20 million.  The second pass costs most
where many texts share much but less than the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.blocks import SPACED_WORDS, constants, mixed, run_hashes, starts_of, text_slices, words_of
from coursepulse.llm.components import components
from coursepulse.llm.storage import stored

TREES = 32
DEPTH = 4
SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
#: A shingle is kept as the top 52 bits of its hash; the low 12 hold its row while a slice is sorted.
_ROW_BITS = np.uint64(12)
#: The second pass takes all trees, in these ranges: components joined in one are not compared again in the next.
_TREE_RANGES = ((0, 6), (6, TREES))
_BLOCK = 256

_SIGNATURES = "doc_id long, n_shingles long, set_id long, signature binary"
_SETS = "set_id long, shingles binary"
_FOREST = "tree int, region long, deeper long, set_id long"
_NEIGHBOURS = "tree int, region long, set_id long, next_id long"


def _shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice: first row, number of distinct shingles per row, all distinct
    shingles by row, and the 64-bit identity of each row's set (0: empty)."""
    for texts in text_slices(column):
        shingles, rows = run_hashes(words_of(texts, SPACED_WORDS), size)
        keys = np.sort((rows.astype(np.uint64) << (np.uint64(64) - _ROW_BITS)) | (shingles >> _ROW_BITS))
        keys = keys[starts_of(keys)]
        counts = np.bincount((keys >> (np.uint64(64) - _ROW_BITS)).astype(np.int64), minlength=texts.last - texts.first)
        keys &= (np.uint64(1) << (np.uint64(64) - _ROW_BITS)) - np.uint64(1)
        ids = np.zeros(len(counts), dtype=np.uint64)
        if len(keys):
            ids[counts > 0] = mixed(np.add.reduceat(mixed(keys), (np.cumsum(counts) - counts)[counts > 0]) + counts[counts > 0].astype(np.uint64))
        yield texts.first, counts, keys, ids


def _binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rows ``values[offsets[i]:offsets[i + 1]]`` as an Arrow binary column."""
    ends = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(np.ascontiguousarray(values).tobytes())])


def _sign(size: int):
    flips = constants(TREES * DEPTH, 31)
    factors = constants(TREES * DEPTH, 37) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts, keys, ids in _shingle_sets(batch.column(1), size):
                full = counts > 0
                signature = np.zeros((len(counts), TREES * DEPTH), dtype=">u2")
                if len(keys):
                    heads = (np.cumsum(counts) - counts)[full]
                    for k in range(TREES * DEPTH):
                        signature[full, k] = mixed(np.minimum.reduceat((keys ^ flips[k]) * factors[k], heads)) & np.uint64(0xFFFF)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), pa.array(counts.astype(np.int64)), pa.array(ids.view(np.int64), mask=~full), _binaries(signature, np.arange(len(counts) + 1) * TREES * DEPTH)],
                    names=["doc_id", "n_shingles", "set_id", "signature"],
                )

    return sign


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(0).to_numpy()
            for first, counts, keys, ids in _shingle_sets(batch.column(1), size):
                shingles = _binaries(keys, np.r_[0, np.cumsum(counts)])
                made = pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), shingles], names=["set_id", "shingles"])
                yield made.filter(pa.array(ids.view(np.int64) == wanted[first : first + len(counts)]))

    return sets


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long signatures as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=">u2").reshape(len(column), TREES * DEPTH)


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per tree: the first DEPTH signature values of the tree's order
    are the region, the next ones sort it."""
    for batch in batches:
        ids, signature = batch.column(0), _matrix(batch.column(1))
        for tree in range(TREES):
            order = (np.arange(2 * DEPTH) + tree * DEPTH) % (TREES * DEPTH)
            label = np.ascontiguousarray(signature[:, order]).view(">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), tree, dtype=np.int32)), pa.array(label[:, 0]), pa.array(label[:, 1]), ids], names=["tree", "region", "deeper", "set_id"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads rows in sorted order and drops sets alone in their region.  Regions
    at either edge of a task are kept, as their other sets may lie beyond."""
    last: tuple[np.ndarray, ...] | None = None
    before: tuple[int, int] | None = None
    for batch in batches:
        now = tuple(batch.column(k).to_numpy() for k in (0, 1, 3))
        tree, region, ids = now if last is None else tuple(np.r_[old, new] for old, new in zip(last, now, strict=True))
        if len(ids) < 2:
            last = (tree, region, ids)
            continue
        same = (tree[1:] == tree[:-1]) & (region[1:] == region[:-1])
        keep = same.copy()
        keep[1:] |= same[:-1]
        keep[0] |= before is None or before == (tree[0], region[0])
        yield _pairs_of_rows(tree[:-1], region[:-1], ids[:-1], ids[1:], same, keep)
        before = (tree[-2], region[-2])
        last = (tree[-1:], region[-1:], ids[-1:])
    if last is not None and len(last[2]):
        yield _pairs_of_rows(*last, last[2], np.zeros(1, dtype=bool), np.ones(1, dtype=bool))


def _pairs_of_rows(tree, region, ids, after, same, keep) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(tree[keep]), pa.array(region[keep]), pa.array(ids[keep]), pa.array(after[keep], mask=~same[keep])], names=["tree", "region", "set_id", "next_id"])


def _cross_links(percent: int):
    """Links between two blocks of sets of one region, each with the component of
    its set: one link per set and foreign component that the full sets confirm."""

    def cross_links(asks: pa.Table, members: pa.Table) -> pa.Table:
        of_a = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in asks.column("shingles")]
        ids, parts, sizes = asks.column("set_id").to_numpy(), asks.column("part").to_numpy(), np.array([len(x) for x in of_a])
        shingles = np.concatenate([*of_a, np.zeros(0, dtype=np.uint64)])
        order = np.argsort(shingles)
        shingles, owners = shingles[order], np.repeat(np.arange(len(of_a)), sizes)[order]
        found: list[tuple[int, int]] = []
        for set_id, part, one in zip(members.column("set_id").to_pylist(), members.column("part").to_pylist(), members.column("shingles"), strict=True):
            mine = np.frombuffer(one.as_buffer(), dtype=np.uint64)
            low, high = np.searchsorted(shingles, mine), np.searchsorted(shingles, mine, side="right")
            n = high - low
            at = np.repeat(low - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
            shared = np.bincount(owners[at], minlength=len(ids))
            near = np.flatnonzero((100 * shared >= percent * (sizes + len(mine) - shared)) & (parts != part))
            found += ((set_id, int(ids[near[k]])) for k in np.unique(parts[near], return_index=True)[1])
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

    return cross_links


def _similar(percent: int):
    """Pairs whose full sets reach the threshold."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column(2), batch.column(3), strict=True):
                both = np.frombuffer(one.as_buffer(), dtype=np.uint64), np.frombuffer(two.as_buffer(), dtype=np.uint64)
                small, large = sorted(both, key=len)
                if 100 * len(small) < percent * len(large):
                    keep.append(False)
                    continue
                at = np.searchsorted(large, small)
                shared = int((large[np.minimum(at, len(large) - 1)] == small).sum())
                keep.append(100 * shared >= percent * (len(small) + len(large) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return similar


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()
    with_sets = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a")), "a").join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b")), "b")
    return with_sets.select("a", "b", "of_a", "of_b").mapInArrow(_similar(percent), "a long, b long")


def _late_links(regions: DataFrame, parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets of one region that are in different components."""
    members = regions.join(parts, regions.set_id == parts.node, "left").select("tree", "region", "set_id", F.coalesce("component", "set_id").alias("part"))
    sizes = members.groupBy("tree", "region", "part").agg(F.count("*").alias("n"))
    split = sizes.groupBy("tree", "region").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.sum("n").alias("n"), (F.sum("n") - F.max("n")).alias("others")).where("others > 0")
    blocks = lambda n: F.ceil(F.col(n) / _BLOCK).cast("int")
    open_ = stored(members.join(split, ["tree", "region"]).withColumn("hash", F.xxhash64("set_id")), "open-regions").join(sets, "set_id")
    each = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    own = lambda n: F.pmod("hash", blocks(n).cast("long")).cast("int")
    key = ["tree", "region", "ask_block", "member_block"]
    asks = open_.where("part <> main").select("tree", "region", own("others").alias("ask_block"), each("n").alias("member_block"), "set_id", "part", "shingles")
    others = open_.select("tree", "region", each("others").alias("ask_block"), own("n").alias("member_block"), "set_id", "part", "shingles")
    others = others.toDF(*others.columns)  # new columns, apart from those of asks
    return asks.groupBy(*key).cogroup(others.groupBy(*key)).applyInArrow(_cross_links(percent), "a long, b long")


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Groups of near-copies among ``docs(doc_id, text)``; other columns are ignored.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct shingles),
    ``component_id`` (smallest doc_id reachable over links) and ``kept``.  Words
    are split at ASCII white space with A-Z taken as a-z; a text of fewer words
    than a shingle is one shingle.

    * Null, empty and blank texts have no shingles and stand alone.
    * Rows with a null doc_id are grouped like others but never give a group its
      id; such a row is kept only when no row of its group has one.
    * Repeated rows and equal texts are in one group, and each row with the
      smallest doc_id is kept.
    * Sets are told apart by 64-bit hashes: expect the first chance merge of two
      different texts at about six billion distinct ones.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(docs.mapInArrow(_sign(shingle_words), _SIGNATURES), "signatures")
    nodes = stored(signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.any_value("signature").alias("signature")), "distinct-sets")

    forest = nodes.select("set_id", "signature").mapInArrow(_plant, _FOREST)
    ordered = forest.repartitionByRange("tree", "region", "deeper", "set_id").sortWithinPartitions("tree", "region", "deeper", "set_id")
    regions = stored(ordered.mapInArrow(_neighbours, _NEIGHBOURS), "regions")

    wanted = nodes.select("set_id", "doc_id").join(regions.select("set_id").distinct(), "set_id")
    sets = stored(docs.join(wanted, "doc_id").select("set_id", "text").mapInArrow(_sets(shingle_words), _SETS).dropDuplicates(["set_id"]), "shingle-sets")

    links = stored(_confirmed(regions.where("next_id is not null").select(F.col("set_id").alias("a"), F.col("next_id").alias("b")), sets, percent), "links")
    parts = stored(components(links), "parts")

    for first, end in _TREE_RANGES:
        late = _late_links(regions.where(F.col("tree").between(first, end - 1)), parts, sets, percent)
        parts = stored(components(parts.select(F.col("node").alias("a"), F.col("component").alias("b")).union(late)), "parts")

    named = parts.join(nodes.select(F.col("set_id").alias("node"), "doc_id"), "node")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    groups = parts.join(smallest, "component").select(F.col("node").alias("set_id"), "smallest")
    labels = nodes.select("set_id", F.col("doc_id").alias("own")).join(groups, "set_id", "left").select("set_id", F.coalesce("smallest", "own").alias("component_id"))
    return signed.join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", F.when(F.col("set_id").isNull(), F.col("doc_id"))).alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
