"""Importance resampling of documents towards a target quality.

Two generative models over hashed features, one of target texts and one of all
texts, give every document an importance weight: the ratio of its probabilities
under the two.  Adding Gumbel noise to the log weights and keeping the k largest
samples k documents without replacement in proportion to their weights.

Features are single words, pairs of neighbouring words and single runs of
punctuation.  The target model is
smoothed towards the model of all texts, and a feature whose probabilities differ
by less than a factor of two (of 16 for pairs, which are rarer and more numerous)
says nothing: over long texts, such chance differences would outweigh the telling
features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.blocks import PLAIN_WORDS, Slice, byte_set, mixed, run_hashes, text_slices, words_of
from coursepulse.llm.storage import stored

BUCKET_BITS = 18
#: At most so many target documents teach the target model, those with the smallest hashes.
MAX_TARGET_DOCS = 100_000
SEED = 29
_PRIOR = 10.0
_TELLING = np.log(2)
_TELLING_PAIR = np.log(16)
#: Word pairs have buckets of their own, behind those of single words and punctuation.
_PAIRS = 1 << BUCKET_BITS
_BUCKETS = 2 * _PAIRS
_PUNCTUATION = byte_set((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))


def _features(texts: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every feature."""
    buckets, rows = [], []
    for seed, kind in enumerate((PLAIN_WORDS, _PUNCTUATION)):
        words = words_of(texts, kind)
        buckets.append((mixed(words.hashes + np.uint64(seed)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
        rows.append(np.repeat(np.arange(len(words.counts)), words.counts))
        if kind is PLAIN_WORDS:
            pairs, row = run_hashes(words, 2)
            buckets.append((pairs >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) + _PAIRS)
            rows.append(row)
    return np.concatenate(buckets), np.concatenate(rows)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    every, target = (np.zeros(_BUCKETS, dtype=np.int64) for _ in range(2))
    for batch in batches:
        chosen = batch.column("chosen").to_numpy(zero_copy_only=False).astype(bool)
        for texts in text_slices(batch.column("text")):
            buckets, rows = _features(texts)
            every += np.bincount(buckets, minlength=len(every))
            target += np.bincount(buckets[chosen[texts.first : texts.last][rows]], minlength=len(every))
    seen = np.flatnonzero(every)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(every[seen]), pa.array(target[seen])], names=["bucket", "n", "n_target"])


def _weigh(model: Broadcast):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                buckets, rows = _features(texts)
                weights = np.bincount(rows, model.value[buckets], minlength=texts.last - texts.first)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(texts.first, len(weights)), pa.array(weights)], names=["doc_id", "log_weight"])

    return weigh


def log_weights(docs: DataFrame, target: DataFrame, max_target_docs: int = MAX_TARGET_DOCS) -> DataFrame:
    """``doc_id, log_weight`` for every row of ``docs(doc_id, text)``.

    ``target(doc_id)`` names documents of the wanted kind.  At most
    ``max_target_docs`` of them are used; all documents are counted for the other
    model.  The driver gets one sum per bucket.
    """
    sample = target.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_target_docs)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Small by its limit, whatever the size of the tables.
    flagged = texts.join(F.broadcast(sample.withColumn("chosen", F.lit(True))), "doc_id", "left").select("text", F.coalesce("chosen", F.lit(False)).alias("chosen"))
    sums = flagged.mapInArrow(_count, "bucket int, n long, n_target long").groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")).toArrow()
    ratio = np.zeros(_BUCKETS)
    every, wanted = sums.column("n").to_numpy(), sums.column("n_target").to_numpy()
    if wanted.sum():
        expected = every * (wanted.sum() / every.sum())
        ratio[sums.column("bucket").to_numpy()] = np.log((wanted + _PRIOR) / (expected + _PRIOR))
    ratio[np.abs(ratio) < np.where(np.arange(_BUCKETS) < _PAIRS, _TELLING, _TELLING_PAIR)] = 0
    return texts.mapInArrow(_weigh(docs.sparkSession.sparkContext.broadcast(ratio.astype(np.float32))), "doc_id long, log_weight double")


def gumbel(seed: int = SEED) -> Column:
    """Standard Gumbel noise, fixed by doc_id and seed."""
    unit = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    return -F.log(-F.log(unit))


def largest(rows: DataFrame, by: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``by`` (a long column) and all that tie with
    the last of them, without a global sort: counts of ever finer value ranges find
    the k-th value, 8192 ranges at a time."""
    if k <= 0:
        return rows.where("false")
    value = F.col(by) + F.lit(1 << 62)
    part, left, above = 0, k, 63
    for shift in (52, 39, 26, 13, 0):
        inside = rows.where(F.shiftrightunsigned(value, above) == part)
        counts = dict(inside.groupBy(F.shiftrightunsigned(value, shift)).count().collect())
        if left > sum(counts.values()):
            return rows
        for part in sorted(counts, reverse=True):
            if left <= counts[part]:
                break
            left -= counts[part]
        above = shift
    return rows.where(value >= part)


def quality_sample(docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = SEED, max_target_docs: int = MAX_TARGET_DOCS) -> DataFrame:
    """Samples documents like those that ``labels(doc_id, quality, toxic)`` calls good
    (quality 1, not toxic).

    ``share`` of all rows are kept; by default the share of good ones among the fully
    labelled.  Returns the sampled rows' ``doc_id``, ``log_weight`` and ``noisy_weight``.

    Null and empty texts weigh the same as a text without telling words.  Rows that
    tie with the last one sampled all stay, so repeated rows stay or go together.
    Without any good label all weights are equal.
    """
    labelled = labels.where("quality is not null and toxic is not null")
    good = labelled.where("quality = 1 and toxic = 0")
    if share is None:
        n_good, n_all = good.count(), labelled.count()
        share = n_good / n_all if n_all else 1.0
    weighed = log_weights(docs, good, max_target_docs).withColumn("noisy_weight", F.col("log_weight") + gumbel(seed))
    weighed = stored(weighed.withColumn("rank_value", F.round(F.col("noisy_weight") * (1 << 20)).cast("long")), "quality-weights")
    return largest(weighed, "rank_value", round(share * weighed.count())).drop("rank_value")
