"""The physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from coursepulse.plans import clicks, counters


def formatted(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_parse_runs_once_before_the_filter(spark, sf):
    text = formatted(clicks.daily_course_clicks(spark, sf))
    assert "Generate" in text
    filters = [line for line in text.splitlines() if line.startswith("Condition") and "regexp_extract" in line]
    assert filters == []


def test_one_day_report_reads_one_partition(spark, sf):
    store = counters.course_store(spark, sf)
    text = formatted(store.totals(day="2024-05-15"))
    assert "PartitionFilters: [isnotnull(day" in text and "(day#" in text and "= 2024-05-15)" in text


def test_spread_only_splits_coarse_inputs(spark, sf, scratch):
    from coursepulse.sources.tables import spread

    spark.range(1000).coalesce(1).write.parquet(f"{scratch}/one")
    single = spark.read.parquet(f"{scratch}/one")
    assert single.rdd.getNumPartitions() == 1
    assert spread(single, 8).rdd.getNumPartitions() == 8
    spark.range(1000).repartition(16).write.parquet(f"{scratch}/many")
    many = spark.read.parquet(f"{scratch}/many")
    assert spread(many, 8) is many


def test_prefix_scan_is_pushed_to_parquet(spark, sf):
    text = formatted(counters.prefix_scan(spark, sf))
    assert "StringStartsWith(row_key,20240515_120)" in text


def test_range_scan_is_pushed_to_parquet(spark, sf):
    text = formatted(counters.range_scan(spark, sf))
    assert "GreaterThanOrEqual(row_key,20240510)" in text and "LessThan(row_key,20240520)" in text


def test_counting_dedup_shuffles_only_what_it_counts(spark, sf):
    text = formatted(clicks.daily_course_clicks(spark, sf))
    keys = [line for line in text.splitlines() if line.startswith("Keys [")]
    assert keys and all("referrer" not in k and "ip#" not in k for k in keys)


def test_message_dedup_combines_map_side(spark, sf):
    text = formatted(clicks.course_clicks(spark, sf))
    assert "HashAggregate" in text and "SortAggregate" not in text
    assert "ReadSchema: struct<topic:string,kafka_partition:int,kafka_offset:bigint,value:string>" in text


def test_job_runner_finds_jobs():
    from coursepulse.__main__ import find_job

    assert find_job("daily_course_clicks") is clicks.daily_course_clicks
    with pytest.raises(SystemExit):
        find_job("no_such_job")
