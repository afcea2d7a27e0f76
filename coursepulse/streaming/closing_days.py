"""Streaming job: daily course counters whose days close, with what came too late.

A day closes when the queue first holds a click from well after its end: at or beyond
the following midnight plus an allowed delay.  That moment belongs to the data and not
to a batch, and a batch read later can move it forward.  The job therefore stores
clicks by arrival time, together with the last day that each of them closes, and what
was in time is decided when the counters are read.  So the result doesn't depend on how
the stream was cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursepulse.operators.counters import CounterStore
from coursepulse.operators.logs import is_course_click, parse_access_log
from coursepulse.streaming.common import with_trigger
from coursepulse.streaming.seen import first_deliveries

ARRIVAL_KEYS = ["day", "closes", "course_id", "kafka_ts"]


def arrivals(clicks: DataFrame, delay_hours: int = 1) -> DataFrame:
    """Clicks per event day, course and arrival, with ``closes``, the last day over when
    they happened."""
    closes = F.date_sub((F.col("event_time") - F.make_dt_interval(hours=F.lit(delay_hours))).cast("date"), 1)
    keys = [F.col("event_time").cast("date").alias("day"), closes.alias("closes"), "course_id", "kafka_ts"]
    return clicks.groupBy(*keys).agg(F.count(F.lit(1)).alias("click_count"))


def arrival_batch(spark: SparkSession, root: str, delay_hours: int = 1, compact_every: int | None = None) -> Callable[[DataFrame, int], None]:
    store = CounterStore(spark, root, ARRIVAL_KEYS)

    def process(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(arrivals(parse_access_log(batch).where(is_course_click()), delay_hours), batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            store.compact(batch_id)

    return process


def start_closing_days(
    messages: DataFrame, root: str, checkpoint: str, trigger_seconds: float | None = 5, delay_hours: int = 1, compact_every: int | None = None
) -> StreamingQuery:
    writer = first_deliveries(messages).writeStream.foreachBatch(arrival_batch(messages.sparkSession, root, delay_hours, compact_every))
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger_seconds).start()


def in_time_and_late(stored: DataFrame) -> DataFrame:
    """Per day and course the clicks that arrived before the day closed or just then, and
    those that came later."""
    days = stored.select("day", F.lit(None).cast("timestamp_ntz").alias("closed"))
    marks = stored.select(F.col("closes").alias("day"), F.col("kafka_ts").alias("closed"))
    # One row per calendar day is left when they are put in order.
    first = days.unionByName(marks).groupBy("day").agg(F.min("closed").alias("closed"))
    closed = first.withColumn("closed", F.min("closed").over(Window.orderBy(F.desc("day"))))
    late = F.coalesce(F.col("kafka_ts") > F.col("closed"), F.lit(False))
    none = F.lit(0).cast("bigint")
    return stored.join(closed, "day").groupBy("day", "course_id").agg(
        F.sum(F.when(late, none).otherwise(F.col("click_count"))).alias("click_count"), F.sum(F.when(late, F.col("click_count")).otherwise(none)).alias("late_clicks")
    )


def read_closing_days(spark: SparkSession, root: str) -> DataFrame:
    return in_time_and_late(CounterStore(spark, root, ARRIVAL_KEYS).totals())
