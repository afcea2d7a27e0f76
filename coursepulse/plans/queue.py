"""Jobs that check the consumer of the message queue: what it committed and received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators import counters, logs, queue
from coursepulse.operators.counters import COURSE_KEYS, REFERRER_KEYS
from coursepulse.schemas import MESSAGE_KEY
from coursepulse.session import both, new_run_dir
from coursepulse.sources.tables import read_spread, read_table


def commit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many messages and course clicks each committed batch covered first, and how
    long they had waited."""
    return queue.commit_audit(read_spread(spark, data_dir, "access_log"), read_table(spark, data_dir, "queue_commits"))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many messages of each queue partition were delivered again, and how late."""
    return queue.redelivered_messages(read_table(spark, data_dir, "deliveries"))


def _counted_and_waiting(stored: DataFrame, clicks: DataFrame, keys: list[str]) -> DataFrame:
    """Stored counters plus committed clicks, and beside them the clicks still waiting."""
    one = F.lit(1).cast("bigint")
    zero = F.lit(0).cast("bigint")
    parts = stored.select(*keys, "click_count", zero.alias("waiting_clicks")).unionByName(
        clicks.select(*keys, F.when(F.col("committed"), one).otherwise(zero).alias("click_count"), F.when(F.col("committed"), zero).otherwise(one).alias("waiting_clicks"))
    )
    return parts.groupBy(*keys).agg(F.sum("click_count").alias("click_count"), F.sum("waiting_clicks").alias("waiting_clicks"))


def counters_at_commit(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Both counter tables as the consumer's committed positions imply them, with the
    clicks that were not committed yet in a column of their own.

    The tables are written to ``course`` and ``referrer`` under ``root``; the course
    counters are returned.
    """
    root = root or new_run_dir(spark, "counters-at-commit")
    parsed = logs.parse_access_log(read_spread(spark, data_dir, "access_log")).where(logs.is_course_click())
    commits = read_table(spark, data_dir, "queue_commits")
    day = F.col("event_time").cast("date").alias("day")
    clicks = logs.distinct_messages(parsed.select(*MESSAGE_KEY, "event_time", "course_id"))
    referred = logs.distinct_messages(logs.with_host(parsed))
    course = _counted_and_waiting(counters.stored_course_counts(read_table(spark, data_dir, "course_counters")), queue.with_committed(clicks, commits).select(day, "course_id", "committed"), COURSE_KEYS)
    referrer = _counted_and_waiting(counters.stored_referrer_counts(read_table(spark, data_dir, "referrer_counters")), queue.with_committed(referred, commits).select(day, "host", "course_id", "committed"), REFERRER_KEYS)
    both(lambda: course.write.mode("overwrite").parquet(f"{root}/course"), lambda: referrer.write.mode("overwrite").parquet(f"{root}/referrer"))
    return spark.read.parquet(f"{root}/course")
