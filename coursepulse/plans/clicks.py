"""Jobs over the access log: cleaning, click projections and daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursepulse.operators import counters, counts, logs
from coursepulse.sources.tables import read_spread


# Click columns the daily counts use.
DAILY_COLUMNS = ["event_time", "course_id"]


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_spread(spark, data_dir, "access_log")


def clean_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message as a typed click, or tagged with why it was rejected."""
    return logs.clean_access_log(access_log(spark, data_dir))


def course_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted clicks on course pages, one per message."""
    return logs.course_clicks(access_log(spark, data_dir))


def referred_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course clicks with their referring host; clicks without one are dropped."""
    return logs.referred_clicks(access_log(spark, data_dir))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per reason."""
    return logs.reject_summary(access_log(spark, data_dir))


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed time, compact time and day of every message's time field."""
    return logs.with_event_time(access_log(spark, data_dir))


def with_course_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL and course id of every message's request field."""
    return logs.with_course_id(access_log(spark, data_dir))


def with_referrer_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referring host of every well-formed message."""
    return logs.with_referrer_host(access_log(spark, data_dir))


def daily_course_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course clicks per event day and course."""
    return counts.daily_course_clicks(logs.course_clicks(access_log(spark, data_dir), columns=DAILY_COLUMNS))


def daily_referrer_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referred course clicks per event day, exact host and course."""
    return counts.daily_referrer_clicks(logs.referred_clicks(access_log(spark, data_dir)))


def with_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily course counts exported under store keys ``yyyyMMdd_courseId``."""
    return counters.with_row_key(daily_course_clicks(spark, data_dir))


def with_row_key_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily referrer counts exported under store keys ``yyyyMMdd_host_courseId``."""
    return counters.with_row_key_referrer(daily_referrer_clicks(spark, data_dir))


def late_clicks_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: clicks, clicks that arrived on a later day, largest delay."""
    return logs.late_clicks_by_day(access_log(spark, data_dir))
