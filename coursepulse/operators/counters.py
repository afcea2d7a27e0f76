"""Daily click counters: row-key import/export, lookups, scans and the
replay-safe counter store.

A counter store keeps every batch's counts as its own partition
``day=<d>/batch_id=<b>``.  Writing a batch replaces exactly that batch's
partitions (dynamic partition overwrite), so a replayed batch replaces its
own delta instead of adding it twice, late clicks land on their own event
day without any streaming state, and a reader of one day touches only that
day's folders.  Totals are the sum of the deltas.

Several writers may share a store.  Each numbers its own batches, so a stream
that starts over with a new checkpoint adds to what an earlier one left.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from coursepulse.functions.rowkeys import (
    course_row_key,
    parse_course_row_key,
    parse_referrer_row_key,
    referrer_row_key,
)

COURSE_KEYS = ["day", "course_id"]
REFERRER_KEYS = ["day", "host", "course_id"]
# Types of the columns that counters can be kept by.
KEY_TYPES = {
    "day": T.DateType(),
    "host": T.StringType(),
    "course_id": T.IntegerType(),
    "hour": T.TimestampNTZType(),
    "kafka_ts": T.TimestampNTZType(),
    "closes": T.DateType(),
}
# Batch id under which the stored starting counters are loaded into a store.
SEED_BATCH = -1
_PERIOD = "writer STRING, upto BIGINT, snapshot STRING, deltas STRING"


def split_course_row_key(counters: DataFrame) -> DataFrame:
    """Typed (day, course_id) of each stored course counter key."""
    return counters.select("row_key", parse_course_row_key("row_key").alias("_k"), "click_count").select(
        "row_key", "_k.day", "_k.course_id", "click_count"
    )


def split_referrer_row_key(counters: DataFrame) -> DataFrame:
    """Typed (day, host, course_id) of each stored referrer counter key."""
    return counters.select("row_key", parse_referrer_row_key("row_key").alias("_k"), "click_count").select(
        "row_key", "_k.day", "_k.host", "_k.course_id", "click_count"
    )


def with_row_key(daily: DataFrame) -> DataFrame:
    """Daily course counts under their store keys ``yyyyMMdd_courseId``."""
    return daily.select(course_row_key("day", "course_id").alias("row_key"), "click_count")


def with_row_key_referrer(daily: DataFrame) -> DataFrame:
    """Daily referrer counts under their store keys ``yyyyMMdd_host_courseId``."""
    return daily.select(referrer_row_key("day", "host", "course_id").alias("row_key"), "click_count")


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("click_count").cast("bigint").alias("click_count"))


def stored_course_counts(counters: DataFrame) -> DataFrame:
    """Stored course counters with parsable keys, equal keys added."""
    parsed = split_course_row_key(counters).where(F.col("day").isNotNull())
    return sum_by(parsed, COURSE_KEYS)


def stored_referrer_counts(counters: DataFrame) -> DataFrame:
    """Stored referrer counters with parsable keys, equal keys added."""
    parsed = split_referrer_row_key(counters).where(F.col("day").isNotNull())
    return sum_by(parsed, REFERRER_KEYS)


def recounted(stored: DataFrame, daily: DataFrame, days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``stored`` counts with those of ``days`` replaced by the ``daily`` ones.

    A day's stored counts all go, also where the new count has no row for them."""
    kept = stored.join(days.select("day").distinct(), "day", "left_anti")
    return kept.select(*keys, "click_count").unionByName(daily.select(*keys, "click_count"))


def lookup_counts(keys: DataFrame, counts: DataFrame, key_cols: Sequence[str], out: str = "click_count") -> DataFrame:
    """Each requested key with its count, 0 when no counter exists."""
    found = counts.select(*key_cols, F.col("click_count").alias("_found"))
    return keys.select(*key_cols).join(found, list(key_cols), "left").select(
        *key_cols, F.coalesce("_found", F.lit(0)).cast("bigint").alias(out)
    )


def course_day_keys(courses: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Every day of ``[first_day, last_day]`` paired with every course.

    Generated per course row with ``explode(sequence(...))``: each catalogue
    row yields its own days, no join is involved.
    """
    days = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"), F.expr("INTERVAL 1 DAY"))
    return courses.select(F.explode(days).alias("day"), "course_id")


def prefix_scan(counters: DataFrame, prefix: str, key: str = "row_key") -> DataFrame:
    """Rows whose key starts with ``prefix``, byte for byte.

    ``startswith`` is pushed into the Parquet scan as a string-prefix filter.
    """
    return counters.where(F.col(key).startswith(prefix))


def range_scan(counters: DataFrame, start: str | None = None, stop: str | None = None, key: str = "row_key") -> DataFrame:
    """Rows with ``start <= key < stop`` in UTF-8 byte order; a bound may be omitted."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(key) >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col(key) < F.lit(stop))
    return counters.where(cond)


class CounterStore:
    """Additive daily counters as per-batch delta partitions.

    ``writer`` names who numbers the batches: the id of a stream, or one name for
    a caller that counts its own.  The ledger ``_periods`` says for each writer
    which snapshot holds its older batches and which folder the later ones.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], writer: str = "main"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.writer = writer

    def written_by(self, writer: str) -> CounterStore:
        """The same store for another writer."""
        return CounterStore(self.spark, self.path, self.keys, writer)

    def _schema(self) -> T.StructType:
        fields = [T.StructField(k, KEY_TYPES[k]) for k in self.keys if k != "day"]
        return T.StructType(
            [*fields, T.StructField("click_count", T.LongType()), T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType())]
        )

    def _periods(self) -> dict[str, Row]:
        """Each writer's current period: ``upto`` (last batch in the snapshot, null
        before the first one), ``snapshot`` and ``deltas``."""
        try:
            ledger = self.spark.read.schema(_PERIOD).parquet(f"{self.path}/_periods")
        except AnalysisException:
            return {}
        last = ledger.groupBy("writer").agg(F.max(F.struct("upto", "snapshot", "deltas")).alias("last"))
        return {row["writer"]: row["last"] for row in last.collect()}

    def _start_period(self, upto: int | None, snapshot: str | None) -> Row:
        deltas = f"{self.path}/deltas/{self.writer}/{'start' if upto is None else f'after-{upto}'}"
        row = self.spark.createDataFrame([(self.writer, upto, snapshot, deltas)], _PERIOD)
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/_periods")
        return Row(upto=upto, snapshot=snapshot, deltas=deltas)

    def write_batch(self, counts: DataFrame, batch_id: int) -> None:
        """Store one batch's counts, replacing whatever that batch wrote before.

        ``counts`` must already be aggregated per key.
        """
        self.write_batches(counts.select(*self.keys, "click_count").withColumn("batch_id", F.lit(batch_id)))

    def write_batches(self, counts: DataFrame) -> None:
        """Store several batches at once; ``counts`` carries ``batch_id``.

        Each (day, batch) present replaces whatever it held before.  Batches that
        a snapshot already holds are replays and change nothing.  Rows are dealt
        out by day: small days share a task, a large one is split over several.
        """
        period = self._periods().get(self.writer) or self._start_period(None, None)
        counts = counts.select(*self.keys, "click_count", F.col("batch_id").cast("bigint"))
        if period["upto"] is not None:
            counts = counts.where(F.col("batch_id") > period["upto"])
        (
            counts.hint("rebalance", "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_id")
            .parquet(period["deltas"])
        )

    def seed(self, stored: DataFrame) -> None:
        """Load the starting counters, once however often this is called."""
        self.written_by("seed").write_batch(stored, SEED_BATCH)

    def seed_and_write_batch(self, stored: DataFrame, counts: DataFrame, batch_id: int) -> None:
        """Load the starting counters and one batch in a single write."""
        cols = [*self.keys, "click_count"]
        self.write_batches(
            stored.select(*cols)
            .withColumn("batch_id", F.lit(SEED_BATCH))
            .unionByName(counts.select(*cols).withColumn("batch_id", F.lit(batch_id)))
        )

    def _deltas(self, period: Row) -> DataFrame:
        try:
            return self.spark.read.schema(self._schema()).parquet(period["deltas"])
        except AnalysisException:  # nothing written since the snapshot
            return self.spark.createDataFrame([], self._schema())

    def compact(self, upto: int) -> str | None:
        """Roll this writer's batches into one snapshot partitioned by day.

        Does nothing if a snapshot already holds batch ``upto``; otherwise the new
        one holds every batch written so far.  It gets a folder of its own and is
        complete before the ledger names it, so a compaction that dies half way, or
        runs again, never touches a snapshot in use.  Later batches go to a new
        folder: readers list only what was written since.  The store's retention
        policy may remove folders that the ledger's last rows don't name.
        """
        period = self._periods().get(self.writer)
        if period is None or (period["upto"] is not None and period["upto"] >= upto):
            return period and period["snapshot"]
        last = self._deltas(period).agg(F.max("batch_id")).first()[0]
        path = f"{self.path}/snapshots/{uuid.uuid4().hex}"
        totals = sum_by(self._parts(period), self.keys).select(*self.keys, "click_count")
        totals.hint("rebalance", "day").write.partitionBy("day").parquet(path)
        self._start_period(upto if last is None else max(upto, last), path)
        return path

    def _parts(self, period: Row, day: str | None = None) -> DataFrame:
        parts = self._deltas(period).select(*self.keys, "click_count")
        if period["snapshot"] is not None:
            parts = parts.unionByName(read_totals(self.spark, period["snapshot"], self.keys))
        return parts if day is None else parts.where(F.col("day") == F.lit(day).cast("date"))

    def totals(self, day: str | None = None) -> DataFrame:
        """Current totals per key over all writers: their latest snapshots plus
        later deltas.

        With ``day`` only that day's folders are read.
        """
        parts = self.spark.createDataFrame([], self._schema()).select(*self.keys, "click_count")
        for period in self._periods().values():
            parts = parts.unionByName(self._parts(period, day))
        return sum_by(parts, self.keys).select(*self.keys, "click_count")

    def write_totals(self, path: str) -> str:
        """Write the totals to ``path`` as a table partitioned by day."""
        self.totals().hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(path)
        return path


def read_totals(spark: SparkSession, path: str, keys: Sequence[str], day: str | None = None) -> DataFrame:
    """A totals table written by ``CounterStore.write_totals``.

    With ``day`` the read is pruned to that day's partition.
    """
    schema = T.StructType(
        [T.StructField(k, KEY_TYPES[k]) for k in keys if k != "day"] + [T.StructField("click_count", T.LongType()), T.StructField("day", T.DateType())]
    )
    df = spark.read.schema(schema).parquet(path)
    if day is not None:
        df = df.where(F.col("day") == F.lit(day).cast("date"))
    return df.select(*keys, "click_count")
