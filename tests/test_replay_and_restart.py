"""Streaming and batch counters agree, whatever the batches, restarts and
replays; SQL sinks apply each batch once."""

from __future__ import annotations

import os
import uuid

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from coursepulse.operators import counters, counts, logs
from coursepulse.operators.counters import COURSE_KEYS, CounterStore
from coursepulse.plans import counters as counter_jobs
from coursepulse.sources.kafka import kafka_messages
from coursepulse.sources.tables import read_table
from coursepulse.streaming import click_counters


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


def _write_arrival_files(odd_dir, folder, parts=3, copies_into_last=20, order="ascending"):
    """The odd access log cut into ``parts`` files by arrival time (oldest
    first, or newest first with ``order="descending"``); the last file also
    repeats messages of the first (a late redelivery)."""
    table = pq.read_table(f"{odd_dir}/access_log.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[("kafka_ts", order)]))
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    os.makedirs(folder, exist_ok=True)
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    import pyarrow as pa

    chunks[-1] = pa.concat_tables([chunks[-1], chunks[0].slice(0, copies_into_last)])
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, f"{folder}/part-{i}.parquet")
    return [f"{folder}/part-{i}.parquet" for i in range(parts)]


def _expected_course_totals(spark, odd_dir):
    return _rows(counter_jobs.course_store(spark, odd_dir).totals())


def _expected_referrer_totals(spark, odd_dir):
    return _rows(counter_jobs.referrer_store(spark, odd_dir).totals())


def _seeds(spark, odd_dir):
    return (
        counters.stored_course_counts(read_table(spark, odd_dir, "course_counters")),
        counters.stored_referrer_counts(read_table(spark, odd_dir, "referrer_counters")),
    )


def test_replayed_batch_after_failure_between_writes(spark, odd_dir, scratch):
    messages = logs.distinct_messages(read_table(spark, odd_dir, "access_log"))
    course, referrer = click_counters.counter_stores(spark, f"{scratch}/stores")
    course_seed, referrer_seed = _seeds(spark, odd_dir)
    course.seed(course_seed)
    referrer.seed(referrer_seed)
    # First attempt dies after the course write: only that store got batch 4.
    clicks = logs.parse_access_log(messages).where(logs.is_course_click())
    course.write_batch(counts.daily_course_clicks(clicks), 4)
    # The replay of batch 4 runs both writes again.
    click_counters.count_batch(course, referrer)(messages, 4)
    click_counters.count_batch(course, referrer)(messages, 4)
    assert _rows(course.totals()) == _expected_course_totals(spark, odd_dir)
    assert _rows(referrer.totals()) == _expected_referrer_totals(spark, odd_dir)


def test_batch_splits_give_the_same_totals(spark, odd_dir, scratch):
    clicks = logs.course_clicks(read_table(spark, odd_dir, "access_log"), keep_arrival=True)
    store = CounterStore(spark, f"{scratch}/store", COURSE_KEYS)
    store.seed(counters.stored_course_counts(read_table(spark, odd_dir, "course_counters")))
    cuts = ["2024-05-10", "2024-05-20"]
    arrival = F.col("kafka_ts")
    pieces = [arrival < cuts[0], (arrival >= cuts[0]) & (arrival < cuts[1]), arrival >= cuts[1]]
    for batch_id, cond in enumerate(pieces):
        store.write_batch(counts.daily_course_clicks(clicks.where(cond)), batch_id)
    store.write_batch(counts.daily_course_clicks(clicks.where(pieces[1])), 1)  # a replay
    assert _rows(store.totals()) == _expected_course_totals(spark, odd_dir)


def test_kafka_records_decode(spark):
    records = spark.createDataFrame(
        [(b"k", "10.0.0.1\t2024-05-01 00:00:00".encode(), "access.web", 3, 7, 0), (None, None, "access.web", 3, 8, 1_000_000)],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, ts_us BIGINT",
    ).withColumn("timestamp", F.timestamp_micros("ts_us"))
    rows = kafka_messages(records).collect()
    assert [tuple(r) for r in rows][0][:3] == ("access.web", 3, 7)
    assert rows[0]["value"] == "10.0.0.1\t2024-05-01 00:00:00"
    assert rows[1]["value"] is None
    assert str(rows[1]["kafka_ts"]) == "1970-01-01 00:00:01"


def test_compaction_keeps_totals(spark, odd_dir, scratch):
    clicks = logs.course_clicks(read_table(spark, odd_dir, "access_log"), keep_arrival=True)
    store = CounterStore(spark, f"{scratch}/store", COURSE_KEYS)
    store.seed(counters.stored_course_counts(read_table(spark, odd_dir, "course_counters")))
    cuts = ["2024-05-10", "2024-05-20"]
    arrival = F.col("kafka_ts")
    pieces = [arrival < cuts[0], (arrival >= cuts[0]) & (arrival < cuts[1]), arrival >= cuts[1]]
    store.write_batch(counts.daily_course_clicks(clicks.where(pieces[0])), 0)
    store.compact(0)
    store.write_batch(counts.daily_course_clicks(clicks.where(pieces[1])), 1)
    store.compact(1)
    store.compact(1)  # a rerun of the same compaction
    store.write_batch(counts.daily_course_clicks(clicks.where(pieces[2])), 2)
    expected = _expected_course_totals(spark, odd_dir)
    assert _rows(store.totals()) == expected
    day = "2024-05-15"
    assert _rows(store.totals(day=day)) == [r for r in expected if str(r[0]) == day]


def _counts(spark, *rows):
    return spark.createDataFrame(rows, "day STRING, course_id INT, click_count BIGINT").withColumn("day", F.col("day").cast("date"))


def test_replayed_compaction_and_new_writer_keep_totals(spark, scratch):
    store = CounterStore(spark, f"{scratch}/store", COURSE_KEYS, writer="first-stream")
    day = "2024-05-01"
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        store.write_batch(_counts(spark, (day, 1, 20)), 0)
        store.compact(0)
        store.write_batch(_counts(spark, (day, 1, 20)), 0)  # the batch is replayed after its snapshot
        store.compact(0)
        # A stream with a new checkpoint numbers its batches from 0 again.
        other = store.written_by("second-stream")
        other.write_batch(_counts(spark, (day, 1, 17), (day, 2, 1)), 0)
        assert [tuple(r)[1:] for r in store.totals().orderBy("course_id").collect()] == [(1, 37), (2, 1)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_a_large_day_is_written_by_several_tasks(spark, scratch):
    store = CounterStore(spark, f"{scratch}/store", COURSE_KEYS)
    counts_ = spark.range(400_000).select(F.lit("2024-05-01").cast("date").alias("day"), F.col("id").cast("int").alias("course_id"), F.lit(1).cast("bigint").alias("click_count"))
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        store.write_batch(counts_, 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes") if size is None else spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    folder = f"{store.path}/deltas/main/start/day=2024-05-01/batch_id=0"
    assert sum(name.endswith(".parquet") for name in os.listdir(folder)) > 1
