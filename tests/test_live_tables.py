"""Tables that streams and reports keep up to date: results don't depend on batches or
restarts, and readers see one version."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F
from coursepulse.schemas import ACCESS_LOG
from coursepulse.sinks.widetable import WideTable, column_maps
from coursepulse.sources.tables import read_table
from coursepulse.streaming import rankings
from tests.test_visitors_and_queue import START, line


def test_late_clicks_correct_their_hour_and_leave_others_alone(spark, scratch):
    courses = spark.createDataFrame([(k, f"t{k}") for k in range(1, 12)], "course_id INT, name STRING")
    process = rankings.rank_batch(scratch, courses)
    offset = iter(range(10_000))
    batch = lambda clicks: spark.createDataFrame([("web", 0, next(offset), START, line("a", START + dt.timedelta(hours=hour), course)) for hour, course in clicks], ACCESS_LOG)
    process(batch([(0, k) for k in range(1, 13)] + [(0, 1), (3, 5)]), 0)
    first = rankings.read_rankings(spark, scratch)
    # Eleven courses tie for second place, and all are listed; course 12 has no title.
    assert sorted((r.place, r.course_id, r.name) for r in first.where(F.hour("hour") == 0).collect()) == [(1, 1, "t1"), *((2, k, f"t{k}" if k < 12 else None) for k in range(2, 13))]
    late = batch([(0, 12), (0, 12)])
    for _ in range(2):  # the second time as a replay
        process(late, 1)
    now = rankings.read_rankings(spark, scratch)
    assert [(r.place, r.course_id, r.click_count) for r in now.where((F.hour("hour") == 0) & (F.col("place") < 3)).orderBy("place").collect()] == [(1, 12, 3), (2, 1, 2)]
    assert {r.hour.hour for r in spark.read.parquet(f"{scratch}/rankings/batch_id=1").collect()} == {0} and now.where(F.hour("hour") == 3).count() == 1


def test_a_wide_table_refuses_families_it_does_not_declare(spark, scratch):
    cells = [("r", "info", "", "x"), ("r", "info", "name", ""), ("r", "Info", "a", "1"), ("r", "o'k\\", "a", "长" * 5000), ("s", "info", "gone", None)]
    puts = column_maps(spark.createDataFrame(cells, "row_key STRING, family STRING, qualifier STRING, value STRING"))
    namespace = f"wide_{abs(hash(scratch)) % 10**8}"
    for name, families in (("one", ["info", "o'k\\"]), ("two", ["Info"])):
        table = WideTable(spark, namespace, name, f"{scratch}/{name}")
        assert table.create(families, f"{scratch}/namespace") and not table.create(["other"])
        assert table.families() == families and table.read().count() == 0
        for attempt in (puts, puts.repartition(3)):
            refused = table.put(attempt)
            assert {r.family for r in refused.collect()} == {"info", "Info", "o'k\\"} - set(families)
            assert sorted(map(tuple, table.read().collect())) == sorted(cell for cell in cells if cell[1] in families and cell[3] is not None)
    table.put(spark.createDataFrame([("r", "Info", {"a": "2", "b": "3"})], "row_key STRING, family STRING, columns MAP<STRING, STRING>"))
    assert sorted(map(tuple, table.read().collect())) == [("r", "Info", "a", "2"), ("r", "Info", "b", "3")]
