"""From raw access-log messages to typed click records.

``parse_access_log`` is a single narrow projection (no shuffle) that every
job runs first.  Redelivered copies of a message share its coordinates
(topic, partition, offset) and are exact copies, so the one-message-once
rule is applied by ``distinct_messages`` *after* filters and projections:
the shuffle then carries only the columns a job needs, and the map-side
partial aggregation collapses a heavily repeated message before it is sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.logline import (
    course_id_from_url,
    event_time_from_text,
    field,
    log_fields,
    compact_time,
    referrer_host,
    request_url,
    status_from_text,
)
from coursepulse.schemas import MESSAGE_KEY

CLICK_COLUMNS = ["ip", "event_time", "course_id", "status_code", "referrer"]


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message coordinate of a stored log.

    Redelivered copies of a message are exact copies, so every column of
    ``df`` (all derived from the message) is equal across them.  The copies are
    removed with ``distinct``, which Spark runs as a hash aggregation with a
    map-side combine (``dropDuplicates`` on the coordinates would keep
    ``first()`` of string columns and fall back to a sort-based aggregation).
    Streams use ``streaming.seen.first_deliveries`` instead.
    """
    return df.distinct()


def parse_access_log(messages: DataFrame) -> DataFrame:
    """Typed click columns and ``reject_reason`` for every message row.

    Checks run in the order fields, time, request, course_id, status; the
    first failure names the reason and the click columns of a rejected row
    are null.  Copies are not removed here.  Keeps ``kafka_ts``.
    """
    split = messages.select(*MESSAGE_KEY, "kafka_ts", "value", log_fields("value").alias("_fields"))
    parsed = split.select(
        *MESSAGE_KEY,
        "kafka_ts",
        (F.col("value").isNotNull() & (F.size("_fields") >= 5)).alias("_fields_ok"),
        field(F.col("_fields"), 1).alias("_ip"),
        event_time_from_text(field(F.col("_fields"), 2)).alias("_event_time"),
        request_url(field(F.col("_fields"), 3)).alias("_url"),
        status_from_text(field(F.col("_fields"), 4)).alias("_status"),
        field(F.col("_fields"), 5).alias("_referrer"),
    ).withColumn("_course", course_id_from_url("_url"))
    reason = (
        F.when(~F.col("_fields_ok"), F.lit("fields"))
        .when(F.col("_event_time").isNull(), F.lit("time"))
        .when(F.col("_url").isNull(), F.lit("request"))
        .when(F.col("_course").isNull(), F.lit("course_id"))
        .when(F.col("_status").isNull(), F.lit("status"))
    )
    tagged = parsed.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    row = F.struct(
        F.when(ok, F.col("_ip")).alias("ip"),
        F.when(ok, F.col("_event_time")).alias("event_time"),
        F.when(ok, F.col("_course")).alias("course_id"),
        F.when(ok, F.col("_status")).alias("status_code"),
        F.when(ok, F.col("_referrer")).alias("referrer"),
        F.col("reject_reason"),
    )
    # The parsed columns come out of a generator (one row in, one row out).
    # The optimizer does not push filters on generated columns below it, so a
    # later filter such as ``is_course_click`` reads the parsed values instead
    # of re-deriving the whole parse inside the filter condition.
    return tagged.select(*MESSAGE_KEY, "kafka_ts", F.inline(F.array(row)))


def clean_access_log(messages: DataFrame) -> DataFrame:
    """Every distinct message as a typed click or with its reject reason."""
    return distinct_messages(parse_access_log(messages).select(*MESSAGE_KEY, *CLICK_COLUMNS, "reject_reason"))


def is_course_click() -> F.Column:
    """Accepted and on a course page (id 0 means 'not a course')."""
    return F.col("reject_reason").isNull() & (F.col("course_id") != 0)


def course_clicks(messages: DataFrame, keep_arrival: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Distinct messages that are accepted clicks on a course.

    Status, method and ip are not filtered: error pages and crawlers count.
    ``columns`` (default: all click columns) are the click columns kept next
    to the coordinates; they are chosen before the de-duplication, so its
    shuffle carries only what the caller uses.  With ``keep_arrival`` the
    queue arrival time ``kafka_ts`` is kept too.
    """
    cols = [*(columns or CLICK_COLUMNS), *(["kafka_ts"] if keep_arrival else [])]
    clicks = parse_access_log(messages).where(is_course_click())
    return distinct_messages(clicks.select(*MESSAGE_KEY, *cols))


def with_host(clicks: DataFrame) -> DataFrame:
    """Course clicks projected to (host, course, time) with a non-empty host."""
    return clicks.select(
        *MESSAGE_KEY,
        referrer_host("referrer").alias("host"),
        "course_id",
        "event_time",
    ).where(F.col("host") != "")


def referred_clicks(messages: DataFrame) -> DataFrame:
    """Course clicks that came from a referring host, one per message."""
    parsed = parse_access_log(messages).where(is_course_click())
    return distinct_messages(with_host(parsed))


def reject_summary(messages: DataFrame) -> DataFrame:
    """Number of distinct rejected messages per reason."""
    rejected = parse_access_log(messages).where(F.col("reject_reason").isNotNull())
    return (
        distinct_messages(rejected.select(*MESSAGE_KEY, "reject_reason"))
        .groupBy("reject_reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def with_event_time(messages: DataFrame) -> DataFrame:
    """Time field of each distinct message with at least two fields.

    ``event_time`` is null for a malformed or impossible time; ``compact``
    is ``yyyyMMddHHmmss`` and ``day`` the calendar date, both wall clock.
    """
    f = log_fields("value")
    rows = messages.select(*MESSAGE_KEY, f.alias("_fields")).where(F.size("_fields") >= 2)
    timed = rows.select(*MESSAGE_KEY, field(F.col("_fields"), 2).alias("time_text")).withColumn(
        "event_time", event_time_from_text("time_text")
    )
    return distinct_messages(
        timed.select(
            *MESSAGE_KEY,
            "time_text",
            "event_time",
            compact_time("event_time").alias("compact"),
            F.col("event_time").cast("date").alias("day"),
        )
    )


def with_course_id(messages: DataFrame) -> DataFrame:
    """URL and course id of each distinct message with at least three fields."""
    rows = messages.select(*MESSAGE_KEY, log_fields("value").alias("_fields")).where(F.size("_fields") >= 3)
    urls = rows.select(*MESSAGE_KEY, request_url(field(F.col("_fields"), 3)).alias("url"))
    return distinct_messages(urls.select(*MESSAGE_KEY, "url", course_id_from_url("url").alias("course_id")))


def with_referrer_host(messages: DataFrame) -> DataFrame:
    """Referrer and referring host of each distinct well-formed message."""
    rows = messages.select(*MESSAGE_KEY, log_fields("value").alias("_fields")).where(F.size("_fields") >= 5)
    refs = rows.select(*MESSAGE_KEY, field(F.col("_fields"), 5).alias("referrer"))
    return distinct_messages(refs.select(*MESSAGE_KEY, "referrer", referrer_host("referrer").alias("host")))


def late_clicks_by_day(messages: DataFrame) -> DataFrame:
    """Per event day: course clicks, those that arrived on a later day, and
    the largest arrival delay in whole seconds (negative when the line's time
    is ahead of its arrival)."""
    clicks = course_clicks(messages, keep_arrival=True, columns=["event_time"])
    delay_us = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("kafka_ts"))
    delay_s = ((delay_us - F.pmod(delay_us, F.lit(1_000_000))) / 1_000_000).cast("bigint")
    day = F.col("event_time").cast("date")
    return (
        clicks.select(day.alias("day"), (F.col("kafka_ts").cast("date") > day).alias("_late"), delay_s.alias("_delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.count_if("_late").alias("late_clicks"),
            F.max("_delay").alias("max_delay_s"),
        )
    )
