"""Visits, visitors, search terms and queue audits on access-log lines made up for the
tests, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from coursepulse.operators import queue, visitors
from coursepulse.plans import counters
from coursepulse.plans import queue as queue_jobs
from coursepulse.schemas import ACCESS_LOG
from tests.test_plans import formatted

START = dt.datetime(2024, 5, 1)
SLOW_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas")


def line(ip, time, course=0, referrer="-"):
    page = f"/class/{course}.html" if course else "/"
    return f"{ip}\t{time:%Y-%m-%d %H:%M:%S}\tGET {page} HTTP/1.1\t200\t{referrer}"


def messages(spark, lines, partition=0, arrived=None):
    rows = [("web", partition, i, arrived[i] if arrived else START, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, ACCESS_LOG)


def test_a_crawlers_visits_are_the_same_over_several_tasks(spark):
    own = random.Random(1)
    # Pauses around the limit, to the second; one ip sends most of the log.
    lines, seen = [], []
    for ip, count in (("crawler", 3000), ("a", 60), ("-", 60), ("::1", 60)):
        time = START
        for _ in range(count):
            time += dt.timedelta(seconds=own.choice([0, 1, 60, 1799, 1800, 1801, 4000]))
            course, host = own.choice([0, 1, 2, 7]), own.choice(["", "x.example", "y.example"])
            seen.append((ip, time, len(lines), course, host))
            lines.append(line(ip, time, course, f"http://{host}/q" if host else "-"))
    want = []
    for ip, records in groupby(sorted(seen), key=lambda r: r[0]):
        visit = []
        for record in [*records, None]:
            if visit and (record is None or record[1] - visit[-1][1] > dt.timedelta(minutes=30)):
                clicks = [r[3] for r in visit if r[3]]
                want.append((ip, visit[0][1], visit[-1][1], len(visit), len(clicks), len(set(clicks)), visit[0][4]))
                visit = []
            if record:
                visit.append(record)
    log = messages(spark, lines)
    found = visitors.visits(log.union(log.limit(50)).repartition(7))
    assert sorted(map(tuple, found.collect())) == sorted(want)
    # Records are dealt out by ip and half hour; only the slots of an ip are put in order.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("collect_set")


def test_distinct_visitors_are_counted_in_one_pass(spark):
    lines = [line(f"ip{i % 50}", START + dt.timedelta(days=i % 2), 1 + i % 3) for i in range(900)]
    found = visitors.visitor_report(messages(spark, lines))
    rows = {(r.day, r.course_id): (r.clicks, r.visitors) for r in found.collect()}
    assert rows[None, None] == (900, 50) and rows[START.date(), None] == (450, 25) and rows[START.date(), 1] == (150, 25)
    text = formatted(found)
    assert text.count("Generate") and "Window" not in text and not any(join in text for join in ("Join", *SLOW_JOINS))


@pytest.mark.parametrize(
    ("referrer", "term"),
    [
        ("http://s.example/find?x=1&q=spark+sql", "spark sql"),
        ("http://s.example/?wd=%E7%A8%8B%E5%BA%8F#p=no", "程序"),
        ("http://s.example/?q=100%+sure", "100%+sure"),
        ("http://s.example/?q=%+f", "%+f"),
        ("http://s.example/?q=a%4", "a%4"),
        ("http://s.example/?Q=no&q", None),
        ("http://s.example/?q=&p=later", None),
        ("http://s.example/?q=%20+%09", None),
        ("http://s.example/?p=a=b?c", "a=b?c"),
        ("http://s.example/#?q=after", "after"),
        ("-", None),
    ],
)
def test_search_terms_are_decoded(spark, referrer, term):
    courses = spark.createDataFrame([(1, " One ")], "course_id INT, name STRING")
    found = visitors.search_terms(messages(spark, [line("a", START, 1, referrer), line("b", START, 0, referrer)]), courses)
    assert [tuple(r) for r in found.collect()] == ([(term, 1, " One ", 1)] if term else [])
    assert not any(node in formatted(found) for node in PYTHON)


def test_a_commit_that_returns_covers_nothing(spark):
    arrived = [START + dt.timedelta(milliseconds=i) for i in range(10)]
    log = messages(spark, [line("a", START, i % 2) for i in range(10)], arrived=arrived)
    at = lambda seconds: START + dt.timedelta(seconds=seconds)
    commits = [("web", 0, 1, 3, at(5)), ("web", 0, 2, 1, at(6)), ("web", 0, 3, 3, at(7)), ("web", 0, 4, 7, at(-1)), ("web", 0, 4, 7, at(-1)), ("web", 1, 5, 900, at(9))]
    table = spark.createDataFrame(commits, "topic STRING, kafka_partition BIGINT, batch_id BIGINT, committed_offset BIGINT, commit_ts TIMESTAMP_NTZ")
    found = queue.commit_audit(log.union(log), table)
    assert {tuple(r) for r in found.collect()} == {(1, 4, 2, 5), (2, 0, 0, None), (3, 0, 0, None), (4, 4, 2, -2), (5, 0, 0, None), (None, 2, 1, None)}
    assert not any(join in formatted(found) for join in SLOW_JOINS)


def test_commits_of_very_different_lengths(spark):
    own = random.Random(2)
    upto = sorted([*range(40), *own.sample(range(41, 3000), 5)])
    commits = spark.createDataFrame([("web", 0, k, offset, START) for k, offset in enumerate(upto)], "topic STRING, kafka_partition BIGINT, batch_id BIGINT, committed_offset BIGINT, commit_ts TIMESTAMP_NTZ")
    found = {r.batch_id: r.messages for r in queue.commit_audit(messages(spark, [line("a", START)] * 3000), commits).collect()}
    assert found == {**{k: offset - ([-1, *upto][k]) for k, offset in enumerate(upto)}, None: 2999 - upto[-1]}


def test_commits_far_apart_are_not_compared_with_every_message(spark):
    gap = 10**12
    offsets = [*range(500), *range(gap, gap + 500)]
    log = messages(spark, [line("a", START)] * 1000).withColumn("kafka_offset", F.when(F.col("kafka_offset") < 500, F.col("kafka_offset")).otherwise(F.col("kafka_offset") - 500 + gap))
    commits = spark.createDataFrame([("web", 0, k, offset, START) for k, offset in enumerate(offsets[9::10])], "topic STRING, kafka_partition BIGINT, batch_id BIGINT, committed_offset BIGINT, commit_ts TIMESTAMP_NTZ")
    found = queue.commit_audit(log, commits)
    assert {r.batch_id: r.messages for r in found.collect()} == dict.fromkeys(range(100), 10)
    assert "Join" not in formatted(found)


def test_a_commit_covers_messages_of_earlier_blocks(spark):
    log = messages(spark, [line("a", START)] * 6).withColumn("kafka_offset", F.col("kafka_offset") * 10_000)
    commits = spark.createDataFrame([("web", 0, 1, 5, START), ("web", 0, 2, 45_000, START)], "topic STRING, kafka_partition BIGINT, batch_id BIGINT, committed_offset BIGINT, commit_ts TIMESTAMP_NTZ")
    assert {(r.batch_id, r.messages) for r in queue.commit_audit(log, commits).collect()} == {(1, 1), (2, 4), (None, 1)}


def test_a_message_delivered_three_times(spark):
    at = lambda seconds: START + dt.timedelta(seconds=seconds)
    rows = [(1, "web", 0, 5, at(0)), (2, "web", 0, 5, at(1.5)), (3, "web", 0, 5, at(4)), (3, "web", 0, 5, at(4)), (4, "web", 0, 6, at(9)), (5, "Web", 0, 5, at(9))]
    table = spark.createDataFrame(rows, "delivery_id BIGINT, topic STRING, kafka_partition BIGINT, kafka_offset BIGINT, received_ts TIMESTAMP_NTZ")
    assert {tuple(r) for r in queue.redelivered_messages(table).collect()} == {("web", 0, 1, 2, 2.75, 4.0), ("Web", 0, 0, 0, None, None)}
    often = spark.range(20_000).select(F.col("id").alias("delivery_id"), F.lit("t").alias("topic"), F.lit(0).alias("kafka_partition"), F.lit(1).alias("kafka_offset"), F.lit(at(0)).cast("timestamp_ntz").alias("received_ts"))
    assert tuple(queue.redelivered_messages(often).first()) == ("t", 0, 1, 19_999, 0.0, 0.0)


def test_committed_and_waiting_clicks_add_up(spark, data_root, scratch):
    data = f"{data_root}/odd"
    course = queue_jobs.counters_at_commit(spark, data, f"{scratch}/at-commit")
    assert course.where("waiting_clicks > 0").count() and course.where("click_count > 0").count()
    for found, keys, totals in ((course, ["day", "course_id"], counters.counter_accumulate), (spark.read.parquet(f"{scratch}/at-commit/referrer"), ["day", "host", "course_id"], counters.counter_accumulate_referrer)):
        added = found.select(*keys, (F.col("click_count") + F.col("waiting_clicks")).alias("click_count"))
        assert sorted(map(tuple, added.collect())) == sorted(map(tuple, totals(spark, data).collect()))


def test_rebuilt_counters_heal_after_a_crash(spark, data_root, scratch, monkeypatch):
    data, root = f"{data_root}/odd", f"{scratch}/rebuilt"
    first = sorted(map(tuple, counters.rebuild_counters(spark, data, root).collect()))
    referrer = sorted(map(tuple, spark.read.parquet(f"{root}/version=0/referrer").collect()))

    def crash(stored, daily, days, keys, real=counters.counters.recounted):
        made = real(stored, daily, days, keys)
        # The second table can't be written.
        return made if len(keys) == 2 else made.withColumn("host", F.raise_error(F.lit("lost")))

    with monkeypatch.context() as broken:
        broken.setattr(counters.counters, "recounted", crash)
        with pytest.raises(Exception, match="lost"):
            counters.rebuild_counters(spark, data, root)
    assert counters.VersionedTable(spark, root).latest() == (0, f"{root}/version=0")
    assert sorted(map(tuple, counters.rebuild_counters(spark, data, root).collect())) == first
    assert sorted(map(tuple, spark.read.parquet(f"{root}/version=1/referrer").collect())) == referrer
