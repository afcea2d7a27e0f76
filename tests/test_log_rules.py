"""Edge cases of the line-cleaning rules, on lines built here."""

from __future__ import annotations

import datetime as dt

import pytest

from coursepulse.functions.rowkeys import course_row_key, parse_course_row_key, parse_referrer_row_key, referrer_row_key
from coursepulse.operators import counts, logs
from coursepulse.schemas import ACCESS_LOG

TAB = "\t"
GOOD_TIME = "2024-01-15 10:00:00"


def line(time=GOOD_TIME, request="GET /class/112.html HTTP/1.1", status="200", referrer="-", ip="10.0.0.1", extra=()):
    return TAB.join([ip, time, request, status, referrer, *extra])


# (value, expected course_id or reject reason, expected host or None)
CASES = [
    (line(referrer="http://a.example/s?q=two words"), 112, "a.example"),
    (line("2024-01-15 23:59:59", "POST /class/112.html?x=1.2 HTTP/1.1", "404"), 112, ""),
    (line("2024-01-16 00:00:00", referrer="https://a.example/"), 112, ""),
    (line("2024-01-01 08:00:00", "GET /classic/007.html HTTP/1.1", referrer="http://B_c.example:8080/q"), 7, "B_c.example:8080"),
    (line(request="GET /class/0.html HTTP/1.1"), 0, ""),
    (line(request="GET /help/faq HTTP/1.1", referrer="http://a.example/s"), 0, "a.example"),
    (line(referrer="") , "fields", None),
    (TAB.join(["10.0.0.1", GOOD_TIME, "GET /class/112.html HTTP/1.1", "200"]) + TAB + TAB, "fields", None),
    (line("2024-02-30 10:00:00"), "time", None),
    (line("2024-01-01 24:00:00"), "time", None),
    (line("2024-1-15 10:00:00"), "time", None),
    (line("2024-01-15T10:00:00"), "time", None),
    (line("2024-01-15 10:00:00.5"), "time", None),
    (line("2024-01-15 10:00:00Z"), "time", None),
    (line(request="GET"), "request", None),
    (line(request="GET   "), "request", None),
    (line(request="GET /class/112 HTTP/1.1"), "course_id", None),
    (line(request="GET /class/99999999999.html HTTP/1.1"), "course_id", None),
    (line(request="GET /class/abc.html HTTP/1.1"), "course_id", None),
    (line(request="GET /help/faq HTTP/1.1", status="OK"), "status", None),
    (line(status=" 200"), "status", None),
    (line(status="200\r"), "status", None),
    (line(status="2147483648"), "status", None),
    (line(status="+200"), 112, ""),
    (line(request="GET /class/-3.html HTTP/1.1"), -3, ""),
    (line(request="GET /class/+5.html HTTP/1.1"), 5, ""),
    (line(request="GET /Class/5.html HTTP/1.1"), 0, ""),
    (line(request="GET  /class/5.html HTTP/1.1"), 0, ""),
    (line(referrer="http://a.example/q\r"), 112, "a.example"),
    (line(referrer="http://a.example\r/q"), 112, "a.example\r"),
    (line(referrer="https://search.yahoo.com/search?p=Storm实战"), 112, "search.yahoo.com"),
    (line(referrer="http://a.example"), 112, ""),
    (line(extra=("Mozilla/5.0",)), 112, ""),
    ("", "fields", None),
    (None, "fields", None),
    (TAB * 6, "fields", None),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [("t", 0, i, dt.datetime(2024, 1, 20), v) for i, (v, _, _) in enumerate(CASES)]
    # A redelivered copy of message 0 that must count once.
    rows.append(rows[0])
    messages = spark.createDataFrame(rows, ACCESS_LOG)
    return messages, {r["kafka_offset"]: r for r in logs.clean_access_log(messages).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reject_reason_or_course(cleaned, i):
    _, by_offset = cleaned
    value, expected, _ = CASES[i]
    row = by_offset[i]
    if isinstance(expected, str):
        assert row["reject_reason"] == expected
        assert (row["ip"], row["event_time"], row["course_id"], row["status_code"], row["referrer"]) == (None,) * 5
    else:
        assert row["reject_reason"] is None
        assert row["course_id"] == expected
        assert row["ip"] == "10.0.0.1"


def test_one_row_per_message(cleaned):
    messages, by_offset = cleaned
    assert len(by_offset) == len(CASES)
    assert logs.clean_access_log(messages).count() == len(CASES)


def test_referred_hosts(spark, cleaned):
    messages, _ = cleaned
    hosts = {r["kafka_offset"]: r["host"] for r in logs.referred_clicks(messages).collect()}
    expected = {i: h for i, (_, c, h) in enumerate(CASES) if isinstance(c, int) and c != 0 and h}
    assert hosts == expected


def test_daily_counts_count_late_days_and_copies(spark, cleaned):
    messages, _ = cleaned
    daily = {(r["day"], r["course_id"]): r["click_count"] for r in counts.daily_course_clicks(logs.course_clicks(messages)).collect()}
    assert daily[(dt.date(2024, 1, 1), 7)] == 1
    assert daily[(dt.date(2024, 1, 16), 112)] == 1
    course_lines = [c for _, c, _ in CASES if isinstance(c, int) and c != 0]
    assert sum(daily.values()) == len(course_lines)


def test_event_time_is_wall_clock_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = [("t", 0, 0, dt.datetime(2024, 3, 10), line("2024-03-10 02:30:00"))]
        out = logs.with_event_time(spark.createDataFrame(rows, ACCESS_LOG)).collect()[0]
        assert out["event_time"] == dt.datetime(2024, 3, 10, 2, 30)
        assert out["compact"] == "20240310023000"
        assert out["day"] == dt.date(2024, 3, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_row_keys_round_trip(spark):
    rows = [
        (dt.date(2024, 5, 1), "my_search.example:8080", -7),
        (dt.date(2024, 12, 31), "", 0),
        (dt.date(2024, 2, 29), "a_b_c", 1460),
        (dt.date(2024, 5, 2), "a.example\r", 5),
        (dt.date(2024, 5, 3), "x\ny_z", 6),
    ]
    df = spark.createDataFrame(rows, "day DATE, host STRING, course_id INT")
    back = df.select(
        course_row_key("day", "course_id").alias("ck"), referrer_row_key("day", "host", "course_id").alias("rk")
    ).select(parse_course_row_key("ck").alias("c"), parse_referrer_row_key("rk").alias("r"))
    got = [(r["c"]["day"], r["c"]["course_id"], r["r"]["day"], r["r"]["host"], r["r"]["course_id"]) for r in back.collect()]
    assert got == [(d, c, d, h, c) for d, h, c in rows]


@pytest.mark.parametrize("key", ["20240230_5", "2024051_5", "20240515_", "20240515_5 ", "20240515_99999999999", "x20240515_5"])
def test_bad_course_keys_do_not_parse(spark, key):
    df = spark.createDataFrame([(key,)], "row_key STRING")
    parsed = df.select(parse_course_row_key("row_key").alias("k")).collect()[0]["k"]
    assert (parsed["day"], parsed["course_id"]) == (None, None)
