"""What visitors do: visits, distinct visitors and the search terms that bring them.

A visitor is an ip address.  One crawler can send a tenth of the log, so no step
orders or collects the records of one ip: they are first reduced, map-side, to a
row per ip and half hour, or per ip, day and course.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.logline import referrer_host
from coursepulse.operators.logs import course_clicks, distinct_messages, parse_access_log
from coursepulse.schemas import MESSAGE_KEY

PAUSE_MINUTES = 30
#: Names under which search engines pass on what was searched for.
QUERY_NAMES = ("q", "wd", "p")


def accepted_records(messages: DataFrame, *columns: str) -> DataFrame:
    """The given click columns of every accepted message, pages other than courses
    included, with the message's coordinates."""
    accepted = parse_access_log(messages).where(F.col("reject_reason").isNull())
    return distinct_messages(accepted.select(*MESSAGE_KEY, *columns))


def visits(messages: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """The visits of every ip: runs of records with no pause longer than
    ``pause_minutes`` between them.

    Two records in one slot of that length can't be further apart, so they belong to
    one visit whatever lies around them.  Records are therefore reduced to slots, and
    only slots are put in order.  The host is that of the visit's first record, by
    time and then by message coordinates.
    """
    records = accepted_records(messages, "ip", "event_time", "course_id", "referrer")
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("event_time"))
    is_click = F.col("course_id") != 0
    slots = (
        records.withColumn("slot", F.floor(second / (pause_minutes * 60)))
        .groupBy("ip", "slot")
        .agg(
            F.min(F.struct("event_time", *MESSAGE_KEY, referrer_host("referrer").alias("host"))).alias("first"),
            F.max("event_time").alias("end_time"),
            F.count(F.lit(1)).alias("pages"),
            F.count_if(is_click).alias("course_clicks"),
            F.collect_set(F.when(is_click, F.col("course_id"))).alias("courses"),
        )
    )
    in_order = Window.partitionBy("ip").orderBy("slot")
    pause = F.timestamp_diff("SECOND", F.lag("end_time").over(in_order), F.col("first.event_time"))
    begins = slots.withColumn("begins", F.coalesce(pause > pause_minutes * 60, F.lit(True)).cast("int"))
    numbered = begins.withColumn("visit", F.sum("begins").over(in_order))
    return (
        numbered.groupBy("ip", "visit")
        .agg(
            F.min("first").alias("first"),
            F.max("end_time").alias("end_time"),
            F.sum("pages").alias("pages"),
            F.sum("course_clicks").alias("course_clicks"),
            F.size(F.array_distinct(F.flatten(F.collect_list("courses")))).cast("bigint").alias("courses"),
        )
        .select("ip", F.col("first.event_time").alias("start_time"), "end_time", "pages", "course_clicks", "courses", F.col("first.host").alias("host"))
    )


def visitor_report(messages: DataFrame) -> DataFrame:
    """Clicks and distinct visitors per day and course, per day, and in all.

    The coarser rows have a null ``course_id``, the last one a null ``day`` too.  Clicks
    are added up per visitor first; all three levels are then counted in one pass over
    those rows, which are dealt out by level and visitor, so a busy day is shared by all
    tasks.
    """
    clicks = course_clicks(messages, columns=["ip", "event_time", "course_id"])
    per_visitor = clicks.groupBy(F.col("event_time").cast("date").alias("day"), "course_id", "ip").agg(F.count(F.lit(1)).alias("clicks"))
    levels = per_visitor.groupingSets([["day", "course_id"], ["day"], []], "day", "course_id")
    return levels.agg(F.sum("clicks").alias("clicks"), F.count_distinct("ip").alias("visitors"))


def search_term(referrer: str = "referrer", names: Sequence[str] = QUERY_NAMES) -> F.Column:
    """What a visitor had searched for, by the query of the referring address; null if it
    names no term.

    ``+`` is a space and ``%XX`` a byte of UTF-8.  A term with a broken escape stays as
    written.  Blanks and control characters at both ends are removed.
    """
    query = F.regexp_extract(referrer, r"(?s)^[^?]*\?([^#]*)", 1)
    named = F.filter(F.split(query, "&"), lambda piece: F.contains(piece, F.lit("=")) & F.substring_index(piece, "=", 1).isin(list(names)))
    raw = F.regexp_extract(F.get(named, 0), r"(?s)^[^=]*=(.*)$", 1)
    decoded = F.when(raw.rlike("%(?![0-9A-Fa-f]{2})"), raw).otherwise(F.url_decode(raw))
    return F.regexp_replace(decoded, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def search_terms(messages: DataFrame, courses: DataFrame, names: Sequence[str] = QUERY_NAMES) -> DataFrame:
    """Clicks per search term and course, with the course's title."""
    clicks = parse_access_log(messages).where(F.col("reject_reason").isNull() & (F.col("course_id") != 0))
    terms = distinct_messages(clicks.select(*MESSAGE_KEY, "course_id", search_term("referrer", names).alias("term")).where("term <> ''"))
    counted = terms.groupBy("term", "course_id").agg(F.count(F.lit(1)).alias("click_count"))
    return counted.join(courses.select("course_id", "name"), "course_id", "left").select("term", "course_id", "name", "click_count")


def related_courses(messages: DataFrame, courses: DataFrame, top: int = 10) -> DataFrame:
    """For every course the ``top`` courses that share most of its visitors.

    Similarity is the share of common visitors among those of either course.  Visitors
    are first reduced to one row per distinct set of courses, with the number of visitors
    who clicked just that set, so a set is paired up once however many visitors have it.
    """
    visited = course_clicks(messages, columns=["ip", "course_id"]).select("ip", "course_id").distinct()
    sets = visited.groupBy("ip").agg(F.array_sort(F.collect_set("course_id")).alias("seen")).groupBy("seen").agg(F.count(F.lit(1)).alias("visitors"))
    sizes = visited.groupBy("course_id").agg(F.count(F.lit(1)).alias("size"))
    one = sets.select("seen", "visitors", F.explode("seen").alias("course_id"))
    pairs = one.select("visitors", "course_id", F.explode("seen").alias("related_id")).where("course_id <> related_id")
    common = pairs.groupBy("course_id", "related_id").agg(F.sum("visitors").alias("common"))
    either = F.col("size") + F.col("related_size") - F.col("common")
    rated = (
        common.join(sizes, "course_id")
        .join(sizes.toDF("related_id", "related_size"), "related_id")
        .withColumn("similarity", F.col("common") / either)
    )
    place = F.row_number().over(Window.partitionBy("course_id").orderBy(F.desc("similarity"), "related_id"))
    best = rated.withColumn("place", place).where(F.col("place") <= top)
    titles = courses.select(F.col("course_id").alias("related_id"), "name")
    return best.join(titles, "related_id", "left").select("course_id", "related_id", "place", "name", "common", "similarity")


def visitor_retention(messages: DataFrame) -> DataFrame:
    """How many of the visitors first seen on a day have records how many days later."""
    days = accepted_records(messages, "ip", "event_time").select("ip", F.col("event_time").cast("date").alias("day")).distinct()
    per_visitor = days.groupBy("ip").agg(F.min("day").alias("first_day"), F.collect_set("day").alias("days"))
    seen = per_visitor.select("first_day", F.explode("days").alias("day"))
    return seen.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("visitors"))
