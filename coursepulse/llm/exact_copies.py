"""Exact copies of texts, found with a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, one row per
distinct text.  Each batch of new documents is reduced to one winner per
digest, compared with the index by a sort-merge anti-join that leaves the index
where it lies, and only new digests are appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.storage import stored
from coursepulse.session import new_run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BUCKETS = 64


def text_digest(text: str = "text"):
    """SHA-256 of the UTF-8 text with A-Z lower-cased; null counts as empty."""
    return F.sha2(F.encode(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), "UTF-8"), 256)


def open_index(spark: SparkSession, path: str | None = None, buckets: int = BUCKETS) -> str:
    """Name of a table over the digest index at ``path``, which is created there
    if missing; without a path, a new index under the shared work folder.

    The bucket count is fixed when the index is created and must be given again
    when a later session opens it.
    """
    name = f"digest_index_{uuid.uuid4().hex[:12]}"
    path = path or new_run_dir(spark, "digest-index")
    spark.sql(
        f"CREATE TABLE {name} (digest STRING, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
    )
    return name


def new_digests(batch: DataFrame, index: str) -> DataFrame:
    """Rows of ``batch(digest, keep_id)`` whose digest the index lacks."""
    return batch.join(batch.sparkSession.table(index).hint("merge"), "digest", "left_anti")


def exact_copies(docs: DataFrame, index: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Decides for every row of ``docs(doc_id, text)`` whether it stays, and adds
    new texts to ``index`` (see ``open_index``; by default a new one of ``buckets``
    buckets, which is how many tasks compare digests at once).

    Returns ``doc_id``, ``keep_id`` (the row that stays), ``group_size`` (rows of
    this batch with that text), ``kept`` and ``text_sha256``.  Of equal texts in a
    batch the largest doc_id stays; a text that the index held before the batch
    keeps its earlier row, and the batch's rows all go.  Running a batch again
    appends nothing.

    Null texts equal empty ones.  A row with a null doc_id stays only if no row
    with that text has an id.  Repeated rows share their doc_id and are all kept.
    """
    spark = docs.sparkSession
    index = index or open_index(spark, buckets=buckets)
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest")), "digests")
    groups = stored(rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "digest-groups")
    new_digests(groups.select("digest", "keep_id"), index).write.insertInto(index)
    held = spark.table(index).select("digest", F.col("keep_id").alias("held_id"))
    decided = groups.select("digest", "group_size").join(held, "digest")
    return rows.join(decided, "digest").select("doc_id", F.col("held_id").alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(F.col("held_id")).alias("kept"), F.col("digest").alias("text_sha256"))
