"""Upserts and deletes on a keyed table, applied from a change log.

The change log is reduced to one row per key, which is then joined to the stored
table.  The stored row counts as an upsert that lists every column and comes before all
changes; then, per key,

* the row exists if its last upsert comes after its last delete, and
* each column holds the value of the last upsert that *lists* it, provided
  that upsert comes after the last delete (otherwise null).

All of these are ``max`` aggregates over positions ``(phase, change_ts,
change_id)``, so Spark combines them map-side: a key changed millions of
times costs no more shuffle than one changed once, and redelivered copies of
a change (identical rows) need no de-duplication.  The maxima can be kept and
merged with those of later changes, whatever order the changes arrive in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _position(phase: int, ts: F.Column, change_id: F.Column) -> F.Column:
    return F.struct(
        F.lit(phase).alias("phase"),
        ts.cast("timestamp_ntz").alias("ts"),
        change_id.cast("bigint").alias("change_id"),
    )


def last_changes(table: DataFrame, changes: DataFrame, key: str = "id", columns: Sequence[str] = ("name", "passwd"), with_deletes: bool = True) -> DataFrame:
    """Per key, the positions of its last upsert and delete and the last value set
    in each column.

    ``changes`` has ``change_id, change_ts, op ('upsert'|'delete'), key,
    columns..., set_cols ARRAY<STRING>``.
    """
    columns = list(columns)
    base = table.select(
        key,
        F.lit("upsert").alias("op"),
        _position(0, F.lit(None), F.lit(None)).alias("pos"),
        *[F.lit(True).alias(f"_set_{c}") for c in columns],
        *[F.col(c).cast("string").alias(c) for c in columns],
    )
    log = changes if with_deletes else changes.where(F.col("op") == "upsert")
    log = log.where(F.col("op").isin("upsert", "delete")).select(
        key,
        "op",
        _position(1, F.col("change_ts"), F.col("change_id")).alias("pos"),
        *[F.coalesce(F.array_contains("set_cols", c), F.lit(False)).alias(f"_set_{c}") for c in columns],
        *[F.col(c).cast("string").alias(c) for c in columns],
    )
    events = base.unionByName(log)
    upsert = F.col("op") == "upsert"
    return events.groupBy(key).agg(
        F.max(F.when(upsert, F.col("pos"))).alias("_last_upsert"),
        F.max(F.when(~upsert, F.col("pos"))).alias("_last_delete"),
        *[F.max(F.when(upsert & F.col(f"_set_{c}"), F.struct(F.col("pos").alias("pos"), F.col(c).alias("v")))).alias(f"_last_{c}") for c in columns],
    )


def merged(earlier: DataFrame, later: DataFrame, key: str = "id") -> DataFrame:
    """Two results of ``last_changes`` as one.  Changes in both count once."""
    return earlier.unionByName(later).groupBy(key).agg(*[F.max(c).alias(c) for c in earlier.columns if c != key])


def current_rows(last: DataFrame, key: str = "id", columns: Sequence[str] = ("name", "passwd")) -> DataFrame:
    """The keyed table that the result of ``last_changes`` describes."""
    no_delete = F.col("_last_delete").isNull()
    alive = F.col("_last_upsert").isNotNull() & (no_delete | (F.col("_last_upsert") > F.col("_last_delete")))

    def current(c: str) -> F.Column:
        w = F.col(f"_last_{c}")
        return F.when(w.isNotNull() & (no_delete | (w.pos > F.col("_last_delete"))), w.v).alias(c)

    return last.where(alive).select(key, *[current(c) for c in columns])


def replay_changes(
    table: DataFrame,
    changes: DataFrame,
    key: str = "id",
    columns: Sequence[str] = ("name", "passwd"),
    with_deletes: bool = True,
) -> DataFrame:
    """The keyed table after its change log.

    An upsert overwrites exactly its ``set_cols`` (an explicit null included); a
    delete removes the row and a later upsert may insert it again.  With
    ``with_deletes=False`` deletes are ignored.  Keys compare as exact strings.
    """
    columns = list(columns)
    last = last_changes(table.where("false"), changes, key, columns, with_deletes)
    # The stored row comes before all changes: it stands unless a delete came, and so do
    # its values that no later upsert lists.
    joined = table.select(key, *[F.col(c).cast("string").alias(f"_stored_{c}") for c in columns]).join(last, key, "left")
    undeleted = F.col("_last_delete").isNull()
    alive = undeleted | F.coalesce(F.col("_last_upsert") > F.col("_last_delete"), F.lit(False))

    def value(c: str) -> F.Column:
        w = F.col(f"_last_{c}")
        return F.when(w.isNotNull() & (undeleted | (w.pos > F.col("_last_delete"))), w.v).when(undeleted, F.col(f"_stored_{c}")).alias(c)

    kept = joined.where(alive).select(key, *map(value, columns))
    known = table.select(key).join(last.select(key), key, "left_semi")
    return kept.unionByName(current_rows(last.join(known, key, "left_anti"), key, columns))


def upsert_rows(table: DataFrame, changes: DataFrame, key: str = "id", columns: Sequence[str] = ("name", "passwd")) -> DataFrame:
    """The table after the upserts of the change log (deletes ignored)."""
    return replay_changes(table, changes, key, columns, with_deletes=False)


def delete_rows(table: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """The table without the keys named by delete changes (times ignored)."""
    # distinct() first: a key deleted many times joins as one row.
    doomed = changes.where(F.col("op") == "delete").select(key).distinct()
    return table.join(doomed, key, "left_anti")
