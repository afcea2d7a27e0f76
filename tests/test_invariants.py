"""Invariants that tie the jobs together, on the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from coursepulse.operators import counts, logs
from coursepulse.operators import counters as counter_ops
from coursepulse.plans import clicks, tables
from coursepulse.sources.tables import read_table


def test_every_message_is_rejected_or_a_page_or_a_course_click(spark, data_root):
    data = f"{data_root}/sf0.01"
    messages = read_table(spark, data, "access_log")
    cleaned = logs.clean_access_log(messages)
    total = messages.select("topic", "kafka_partition", "kafka_offset").distinct().count()
    rejected = cleaned.where(F.col("reject_reason").isNotNull()).count()
    pages = cleaned.where(F.col("reject_reason").isNull() & (F.col("course_id") == 0)).count()
    assert total == rejected + pages + logs.course_clicks(messages).count()
    assert rejected == sum(r["messages"] for r in logs.reject_summary(messages).collect())


def test_referred_clicks_never_exceed_course_clicks(spark, data_root):
    data = f"{data_root}/odd"
    daily = clicks.daily_course_clicks(spark, data).withColumnRenamed("click_count", "all_clicks")
    referred = clicks.daily_referrer_clicks(spark, data).groupBy("day", "course_id").agg(F.sum("click_count").alias("referred"))
    joined = referred.join(daily, ["day", "course_id"], "left")
    assert joined.where(F.col("all_clicks").isNull() | (F.col("referred") > F.col("all_clicks"))).count() == 0


def test_exported_keys_parse_back(spark, data_root):
    data = f"{data_root}/odd"
    daily = clicks.daily_referrer_clicks(spark, data)
    keys = counter_ops.with_row_key_referrer(daily)
    back = counter_ops.split_referrer_row_key(keys).select("day", "host", "course_id", "click_count")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, daily.collect()))


def test_account_change_log_is_applied_once(spark, data_root, scratch):
    data = f"{data_root}/odd"
    first = tables.apply_account_changes(spark, data, root=f"{scratch}/accounts")
    rows = sorted(map(tuple, first.collect()))
    again = tables.apply_account_changes(spark, data, root=f"{scratch}/accounts")
    assert sorted(map(tuple, again.collect())) == rows
    versions = [r["path"] for r in spark.read.parquet(f"{scratch}/accounts/_ledger").orderBy("version").collect()]
    assert len(versions) == 2
    assert all(sorted(map(tuple, spark.read.parquet(path).collect())) == rows for path in versions)
    assert versions[-1] in spark.sql("DESCRIBE EXTENDED accounts.user_accounts").where("col_name = 'Location'").first()["data_type"]
    assert sorted(map(tuple, spark.table("accounts.user_accounts").collect())) == rows
