"""Counting: daily clicks and word occurrences.

All counts are hash aggregations; Spark runs a partial aggregation before the
shuffle, so a hot course or a very frequent word costs one row per map task,
not one row per occurrence, on the wire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.tokens import tokens


def daily_course_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (event day, course); ``clicks`` holds one row per click."""
    return (
        clicks.select(F.col("event_time").cast("date").alias("day"), "course_id")
        .groupBy("day", "course_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def daily_referrer_clicks(referred: DataFrame) -> DataFrame:
    """Referred clicks per (event day, exact host, course)."""
    return (
        referred.select(F.col("event_time").cast("date").alias("day"), "host", "course_id")
        .groupBy("day", "host", "course_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def explode_words(lines: DataFrame, key: str = "line_no", value: str = "value") -> DataFrame:
    """One row per token: (key, 1-based pos, word)."""
    return lines.select(key, F.posexplode(tokens(value)).alias("pos", "word")).select(
        key, (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


def word_tokens(lines: DataFrame, value: str = "value", *keep: str) -> DataFrame:
    """One row per token (``word``) with the ``keep`` columns of its line."""
    return lines.select(*keep, F.explode(tokens(value)).alias("word"))


def word_count(words: DataFrame) -> DataFrame:
    """Occurrences per exact word."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def batch_start(ts: str, seconds: int = 5) -> F.Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    return F.window(ts, f"{seconds} seconds").start.cast("timestamp_ntz")


def interval_word_count(lines: DataFrame, ts: str, value: str = "value", seconds: int = 5) -> DataFrame:
    """Word occurrences per epoch-aligned arrival interval of ``seconds``."""
    words = lines.select(batch_start(ts, seconds).alias("batch_start"), F.explode(tokens(value)).alias("word"))
    return words.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("word_count"))
