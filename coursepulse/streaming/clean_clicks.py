"""Stateless cleaning job: access-log stream -> a folder of course clicks.

Each micro-batch's course clicks are printed (first ten rows) and written as
partition ``batch_id=<id>``; a replayed batch overwrites its own partition,
so restarts neither lose nor repeat rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coursepulse.operators.logs import CLICK_COLUMNS, is_course_click, parse_access_log
from coursepulse.schemas import CLICKS, MESSAGE_KEY
from coursepulse.streaming.common import preview, with_trigger, write_batch_folder
from coursepulse.streaming.seen import first_deliveries


def clicks_of(batch: DataFrame) -> DataFrame:
    """Course clicks of one batch of distinct messages."""
    return parse_access_log(batch).where(is_course_click()).select(*MESSAGE_KEY, *CLICK_COLUMNS)


def clean_batch(out: str, show_rows: int | None = 10) -> Callable[[DataFrame, int], None]:
    def process(batch: DataFrame, batch_id: int) -> None:
        clicks = clicks_of(batch).persist()
        try:
            if show_rows:
                preview(clicks, batch_id, show_rows)
            write_batch_folder(clicks, out, batch_id)
        finally:
            clicks.unpersist()

    return process


def start_clean_clicks(messages: DataFrame, out: str, checkpoint: str, trigger_seconds: float | None = 5, show_rows: int | None = 10) -> StreamingQuery:
    writer = first_deliveries(messages).writeStream.foreachBatch(clean_batch(out, show_rows)).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger_seconds).start()


def preview_batch(out: str, rows: int = 10) -> Callable[[DataFrame, int], None]:
    """Print and keep the first ``rows`` course clicks of each micro-batch."""

    def process(batch: DataFrame, batch_id: int) -> None:
        clicks = clicks_of(batch).persist()
        try:
            # Read the whole batch once, so that every stateful task upstream
            # finishes and commits, then take the first rows from the cache.
            clicks.count()
            first = clicks.limit(rows)
            preview(first, batch_id, rows)
            write_batch_folder(first, out, batch_id)
        finally:
            clicks.unpersist()

    return process


def start_preview(messages: DataFrame, out: str, checkpoint: str, trigger_seconds: float | None = 5, rows: int = 10) -> StreamingQuery:
    writer = first_deliveries(messages).writeStream.foreachBatch(preview_batch(out, rows)).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger_seconds).start()


def main(argv: list[str] | None = None) -> None:
    """Run the cleaning job against queue topics from the command line."""
    import argparse

    from coursepulse.session import build_session
    from coursepulse.sources.kafka import read_topics

    parser = argparse.ArgumentParser(description="Clean access-log topics into a folder of course clicks.")
    parser.add_argument("--bootstrap-servers", required=True)
    parser.add_argument("--topics", required=True, help="comma-separated topic list")
    parser.add_argument("--option", action="append", default=[], help="consumer setting key=value, repeatable")
    parser.add_argument("--out", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--trigger-seconds", type=float, default=5)
    args = parser.parse_args(argv)
    spark = build_session(app_name="clean-clicks")
    options = dict(o.split("=", 1) for o in args.option)
    messages = read_topics(spark, args.bootstrap_servers, args.topics, options)
    start_clean_clicks(messages, args.out, args.checkpoint, args.trigger_seconds).awaitTermination()


if __name__ == "__main__":
    main()


def read_clicks(spark: SparkSession, out: str) -> DataFrame:
    """The clicks a cleaning or preview stream stored under ``out``."""
    return spark.read.schema(T.StructType([*CLICKS.fields, T.StructField("batch_id", T.LongType())])).parquet(out)
