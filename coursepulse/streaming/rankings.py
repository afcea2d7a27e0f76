"""Streaming job: the most clicked courses of every hour, for a live dashboard.

Each micro-batch adds its clicks to an hourly counter store and then ranks again only
the hours that it changed, so late clicks correct their own hour however late they
come.  A ranking is stored under its batch; readers take each hour from the last batch
that ranked it.  A replayed batch replaces both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursepulse.operators.counters import CounterStore
from coursepulse.operators.logs import is_course_click, parse_access_log
from coursepulse.streaming.common import with_trigger, write_batch_folder
from coursepulse.streaming.seen import first_deliveries

HOUR_KEYS = ["day", "hour", "course_id"]
_RANKING = "hour TIMESTAMP_NTZ, place INT, course_id INT, name STRING, click_count BIGINT, batch_id BIGINT"


def hourly_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per course and full hour of event time."""
    hour = F.to_timestamp_ntz(F.date_format("event_time", "yyyy-MM-dd HH:00:00"))
    return clicks.groupBy(F.col("event_time").cast("date").alias("day"), hour.alias("hour"), "course_id").agg(F.count(F.lit(1)).alias("click_count"))


def ranked(hourly: DataFrame, courses: DataFrame, places: int = 10) -> DataFrame:
    """The courses on the first ``places`` of each hour.  Equal counts share a place, and
    all courses tied for the last one are listed."""
    place = F.rank().over(Window.partitionBy("hour").orderBy(F.desc("click_count")))
    best = hourly.withColumn("place", place).where(F.col("place") <= places)
    return best.join(courses.select("course_id", "name"), "course_id", "left").select("hour", "place", "course_id", "name", "click_count")


def rank_batch(root: str, courses: DataFrame, places: int = 10, compact_every: int | None = None) -> Callable[[DataFrame, int], None]:
    store = CounterStore(courses.sparkSession, f"{root}/hours", HOUR_KEYS)

    def process(batch: DataFrame, batch_id: int) -> None:
        counts = hourly_clicks(parse_access_log(batch).where(is_course_click())).persist()
        try:
            days = [row["day"] for row in counts.select("day").distinct().collect()]
            store.write_batch(counts, batch_id)
            # The days prune the store's folders, the hours what is ranked.
            changed = store.totals().where(F.col("day").isin(days)).join(counts.select("hour").distinct(), "hour", "left_semi")
            write_batch_folder(ranked(changed, courses, places), f"{root}/rankings", batch_id)
        finally:
            counts.unpersist()
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            store.compact(batch_id)

    return process


def start_hot_courses(
    messages: DataFrame, root: str, checkpoint: str, courses: DataFrame, trigger_seconds: float | None = 5, places: int = 10, compact_every: int | None = None
) -> StreamingQuery:
    writer = first_deliveries(messages).writeStream.foreachBatch(rank_batch(root, courses, places, compact_every)).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger_seconds).start()


def read_rankings(spark: SparkSession, root: str) -> DataFrame:
    """The current ranking of every hour."""
    stored = spark.read.schema(_RANKING).parquet(f"{root}/rankings")
    last = stored.groupBy("hour").agg(F.max("batch_id").alias("batch_id"))
    return stored.join(last, ["hour", "batch_id"]).drop("batch_id")
