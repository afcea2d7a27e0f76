"""Row keys of the stored daily counters.

Counters exported from the wide-column store are keyed ``yyyyMMdd_<course>``
and ``yyyyMMdd_<host>_<course>``.  Inside Spark the keys stay typed columns;
these expressions convert at the import and export boundaries only.  The
course id is always the piece after the *last* underscore, so hosts that
contain ``_`` survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyyMMdd, underscore, optionally signed integer course id.
COURSE_KEY_PATTERN = r"^([0-9]{8})_([+-]?[0-9]+)\z"
# yyyyMMdd, underscore, host (may be empty or hold '_'), underscore, course id.
# (?s) lets the host hold line breaks too: hosts keep a stray '\r' verbatim.
REFERRER_KEY_PATTERN = r"(?s)^([0-9]{8})_(.*)_([+-]?[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_key(day: Column | str) -> Column:
    """``yyyyMMdd`` text of a DATE, independent of the session time zone."""
    return F.replace(_col(day).cast("string"), F.lit("-"), F.lit(""))


def course_row_key(day: Column | str, course_id: Column | str) -> Column:
    """``yyyyMMdd_<course_id>`` with the id in plain decimal."""
    return F.concat_ws("_", day_key(day), _col(course_id).cast("string"))


def referrer_row_key(day: Column | str, host: Column | str, course_id: Column | str) -> Column:
    """``yyyyMMdd_<host>_<course_id>``; the host is kept verbatim."""
    return F.concat(day_key(day), F.lit("_"), _col(host), F.lit("_"), _col(course_id).cast("string"))


def _key_day(digits: Column) -> Column:
    # try_to_date rejects impossible dates such as 20240230.
    return F.try_to_date(digits, "yyyyMMdd")


def parse_course_row_key(row_key: Column | str) -> Column:
    """STRUCT<day DATE, course_id INT> of a course counter key.

    Both fields are null unless the whole key parses: the pattern matches,
    the eight digits are a real date and the id fits INT.
    """
    k = _col(row_key)
    matched = k.rlike(COURSE_KEY_PATTERN)
    day = F.when(matched, _key_day(F.regexp_extract(k, COURSE_KEY_PATTERN, 1)))
    course = F.when(matched, F.regexp_extract(k, COURSE_KEY_PATTERN, 2).try_cast("int"))
    ok = day.isNotNull() & course.isNotNull()
    return F.struct(F.when(ok, day).alias("day"), F.when(ok, course).alias("course_id"))


def parse_referrer_row_key(row_key: Column | str) -> Column:
    """STRUCT<day DATE, host STRING, course_id INT> of a referrer counter key."""
    k = _col(row_key)
    matched = k.rlike(REFERRER_KEY_PATTERN)
    day = F.when(matched, _key_day(F.regexp_extract(k, REFERRER_KEY_PATTERN, 1)))
    host = F.when(matched, F.regexp_extract(k, REFERRER_KEY_PATTERN, 2))
    course = F.when(matched, F.regexp_extract(k, REFERRER_KEY_PATTERN, 3).try_cast("int"))
    ok = day.isNotNull() & course.isNotNull()
    return F.struct(
        F.when(ok, day).alias("day"),
        F.when(ok, host).alias("host"),
        F.when(ok, course).alias("course_id"),
    )
