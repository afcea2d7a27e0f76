"""Jobs over the stored daily counters.

``course_counts`` and ``referrer_counts`` are the batch form of the counter job: the
stored counters plus the access log's daily counts.  One-off reports are made from them
directly.  ``course_store`` and ``referrer_store`` put the same counts into a counter
store, to which a stream can go on adding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators import counters, counts, logs
from coursepulse.operators.counters import COURSE_KEYS, REFERRER_KEYS, CounterStore, read_totals
from coursepulse.session import new_run_dir
from coursepulse.sinks.versioned import VersionedTable
from coursepulse.sources.tables import read_spread, read_table

# The month the counter lookup covers.
LOOKUP_FIRST_DAY = "2024-05-01"
LOOKUP_LAST_DAY = "2024-05-31"
# Example scan parameters.
SCAN_PREFIX = "20240515_120"
SCAN_START = "20240510"
SCAN_STOP = "20240520"


def course_store(spark: SparkSession, data_dir: str, batch_id: int = 0) -> CounterStore:
    """A course counter store holding the stored counters and the log's
    daily course clicks as batch ``batch_id``."""
    store = CounterStore(spark, f"{new_run_dir(spark, 'course-counters')}/store", COURSE_KEYS)
    stored = counters.stored_course_counts(read_table(spark, data_dir, "course_counters"))
    daily = counts.daily_course_clicks(logs.course_clicks(read_spread(spark, data_dir, "access_log"), columns=["event_time", "course_id"]))
    store.seed_and_write_batch(stored, daily, batch_id)
    return store


def referrer_store(spark: SparkSession, data_dir: str, batch_id: int = 0) -> CounterStore:
    """A referrer counter store holding the stored counters and the log's
    daily referrer clicks as batch ``batch_id``."""
    store = CounterStore(spark, f"{new_run_dir(spark, 'referrer-counters')}/store", REFERRER_KEYS)
    stored = counters.stored_referrer_counts(read_table(spark, data_dir, "referrer_counters"))
    daily = counts.daily_referrer_clicks(logs.referred_clicks(read_spread(spark, data_dir, "access_log")))
    store.seed_and_write_batch(stored, daily, batch_id)
    return store


def _added(stored: DataFrame, daily: DataFrame, keys: list[str], day: str | None) -> DataFrame:
    parts = stored.select(*keys, "click_count").unionByName(daily.select(*keys, "click_count"))
    if day is not None:
        parts = parts.where(F.col("day") == F.lit(day).cast("date"))
    return counters.sum_by(parts, keys).select(*keys, "click_count")


def course_counts(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Stored course counters plus the access log's clicks, without writing anything.

    With ``day`` other days' clicks are dropped before they are counted."""
    daily = counts.daily_course_clicks(logs.course_clicks(read_spread(spark, data_dir, "access_log"), columns=["event_time", "course_id"]))
    return _added(counters.stored_course_counts(read_table(spark, data_dir, "course_counters")), daily, COURSE_KEYS, day)


def referrer_counts(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Stored referrer counters plus the access log's referred clicks (see
    ``course_counts``)."""
    daily = counts.daily_referrer_clicks(logs.referred_clicks(read_spread(spark, data_dir, "access_log")))
    return _added(counters.stored_referrer_counts(read_table(spark, data_dir, "referrer_counters")), daily, REFERRER_KEYS, day)


def _written_totals(spark: SparkSession, totals: DataFrame, job: str, keys: list[str]) -> DataFrame:
    path = f"{new_run_dir(spark, job)}/totals"
    totals.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return read_totals(spark, path, keys)


def counter_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course counter totals after adding the access log, written as a table
    partitioned by day."""
    return _written_totals(spark, course_counts(spark, data_dir), "course-counters", COURSE_KEYS)


def counter_accumulate_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrer counter totals after adding the access log, written as a table
    partitioned by day."""
    return _written_totals(spark, referrer_counts(spark, data_dir), "referrer-counters", REFERRER_KEYS)


def rebuild_counters(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Recount every day found in the access log and replace that day's counters in both
    counter tables; other days keep theirs.

    ``root`` holds the corrected tables.  If an earlier run left some there, they are
    corrected in turn; otherwise the stored counters are.  Both tables become valid at
    once, so a run that dies between them leaves the old ones, and a rerun corrects both.
    """
    versions = VersionedTable(spark, root or new_run_dir(spark, "rebuilt-counters"))
    latest = versions.latest()
    if latest is None:
        version = 0
        course = counters.stored_course_counts(read_table(spark, data_dir, "course_counters"))
        referrer = counters.stored_referrer_counts(read_table(spark, data_dir, "referrer_counters"))
    else:
        version = latest[0] + 1
        course, referrer = (spark.read.parquet(f"{latest[1]}/{name}") for name in ("course", "referrer"))
    daily = counts.daily_course_clicks(logs.course_clicks(read_spread(spark, data_dir, "access_log"), columns=["event_time", "course_id"]))
    daily_path = f"{new_run_dir(spark, 'recounted-days')}/daily"
    daily.write.parquet(daily_path)  # read three times below
    daily = spark.read.parquet(daily_path)
    by_host = counts.daily_referrer_clicks(logs.referred_clicks(read_spread(spark, data_dir, "access_log")))
    tables = {"course": counters.recounted(course, daily, daily, COURSE_KEYS), "referrer": counters.recounted(referrer, by_host, daily, REFERRER_KEYS)}
    return spark.read.parquet(f"{versions.commit_together(tables, version)}/course")


def split_course_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed day and course id of every stored course counter key."""
    return counters.split_course_row_key(read_table(spark, data_dir, "course_counters"))


def split_referrer_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed day, host and course id of every stored referrer counter key."""
    return counters.split_referrer_row_key(read_table(spark, data_dir, "referrer_counters"))


def counter_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored count of every catalogue course on every day of May 2024, 0 if absent."""
    keys = counters.course_day_keys(read_table(spark, data_dir, "courses"), LOOKUP_FIRST_DAY, LOOKUP_LAST_DAY)
    stored = counters.stored_course_counts(read_table(spark, data_dir, "course_counters"))
    return counters.lookup_counts(keys, stored, COURSE_KEYS)


def counter_lookup_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored referrer count of every (day, host, course) the log refers, 0 if absent."""
    keys = counts.daily_referrer_clicks(logs.referred_clicks(read_spread(spark, data_dir, "access_log")))
    stored = counters.stored_referrer_counts(read_table(spark, data_dir, "referrer_counters"))
    return counters.lookup_counts(keys, stored, REFERRER_KEYS, out="stored_count")


def prefix_scan(spark: SparkSession, data_dir: str, prefix: str = SCAN_PREFIX) -> DataFrame:
    """Stored course counters whose key starts with ``prefix``."""
    return counters.prefix_scan(read_table(spark, data_dir, "course_counters"), prefix).select("row_key", "click_count")


def range_scan(spark: SparkSession, data_dir: str, start: str | None = SCAN_START, stop: str | None = SCAN_STOP) -> DataFrame:
    """Stored course counters with ``start <= row_key < stop``."""
    return counters.range_scan(read_table(spark, data_dir, "course_counters"), start, stop).select("row_key", "click_count")
