"""The main streaming job: access-log topics -> both daily click counters.

Each micro-batch is cleaned and filtered once, kept in memory for its two
uses, counted per (day, course) and per (day, host, course), and added to
the two counter stores under the batch id.  Late clicks are added to their
own event day however late they are, so the job needs no event-time
watermark; the only streaming state is one bit per message offset, which
tells redelivered copies however late they come.  A restart replays the unfinished batch, whose
writes replace those of the failed attempt, including when the failure fell
between the two counter writes.

Run it with ``python -m coursepulse.streaming.click_counters --help``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coursepulse.operators.counters import COURSE_KEYS, REFERRER_KEYS, CounterStore
from coursepulse.operators.counts import daily_course_clicks, daily_referrer_clicks
from coursepulse.operators.logs import is_course_click, parse_access_log, with_host
from coursepulse.schemas import MESSAGE_KEY
from coursepulse.session import both
from coursepulse.streaming.common import stream_id, with_trigger
from coursepulse.streaming.seen import first_deliveries


def counter_stores(spark: SparkSession, root: str) -> tuple[CounterStore, CounterStore]:
    """The course and referrer counter stores kept under ``root``."""
    return CounterStore(spark, f"{root}/course", COURSE_KEYS), CounterStore(spark, f"{root}/referrer", REFERRER_KEYS)


def count_batch(
    course: CounterStore, referrer: CounterStore, compact_every: int | None = None, checkpoint: str | None = None
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function adding one batch to both stores.

    With ``compact_every`` the stores roll their deltas into a snapshot after
    every that many batches, so readers never list more than that many
    batches of small files.  Batches are numbered per ``checkpoint``: with one,
    they are stored under its stream's id.
    """
    stores = [course, referrer]

    def process(batch: DataFrame, batch_id: int) -> None:
        if checkpoint and stores[0] is course:
            writer = stream_id(course.spark, checkpoint)
            stores[:] = [store.written_by(writer) for store in stores]
        by_course, by_referrer = stores
        clicks = parse_access_log(batch).where(is_course_click()).select(*MESSAGE_KEY, "event_time", "course_id", "referrer")
        clicks.persist()
        try:
            # Counting reads the whole batch (every stateful task upstream runs
            # and commits) and fills the cache; a batch without course clicks,
            # such as the state-cleaning batches Spark runs, writes nothing.
            if clicks.count():
                # The two stores are independent: their jobs run side by side.
                both(
                    lambda: by_course.write_batch(daily_course_clicks(clicks), batch_id),
                    lambda: by_referrer.write_batch(daily_referrer_clicks(with_host(clicks)), batch_id),
                )
        finally:
            clicks.unpersist()
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            by_course.compact(batch_id)
            by_referrer.compact(batch_id)

    return process


def start_click_counters(
    messages: DataFrame,
    store_root: str,
    checkpoint: str,
    trigger_seconds: float | None = 5,
    course_seed: DataFrame | None = None,
    referrer_seed: DataFrame | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start the job on a message stream.

    ``course_seed`` / ``referrer_seed`` (typed, aggregated stored counters)
    are loaded once as the starting state; loading them again is harmless.
    """
    spark = messages.sparkSession
    course, referrer = counter_stores(spark, store_root)
    both(
        lambda: course_seed is not None and course.seed(course_seed),
        lambda: referrer_seed is not None and referrer.seed(referrer_seed),
    )
    writer = (
        first_deliveries(messages)
        .writeStream.queryName(f"click_counters_{abs(hash(store_root)) % 10**8}")
        .foreachBatch(count_batch(course, referrer, compact_every, checkpoint))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger_seconds).start()


def main(argv: Sequence[str] | None = None) -> None:
    from coursepulse.operators.counters import stored_course_counts, stored_referrer_counts
    from coursepulse.session import build_session
    from coursepulse.sources.kafka import read_topics

    parser = argparse.ArgumentParser(description="Keep daily course and referrer click counters from access-log topics.")
    parser.add_argument("--bootstrap-servers", required=True)
    parser.add_argument("--topics", required=True, help="comma-separated topic list")
    parser.add_argument("--store", required=True, help="folder of the counter stores (shared file system)")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of this query")
    parser.add_argument("--option", action="append", default=[], help="consumer setting key=value, repeatable")
    parser.add_argument("--course-counters", help="Parquet of stored course counters (row_key, click_count)")
    parser.add_argument("--referrer-counters", help="Parquet of stored referrer counters (row_key, click_count)")
    parser.add_argument("--trigger-seconds", type=float, default=5)
    parser.add_argument("--compact-every", type=int, default=720, help="batches between store compactions (720 = one hour of 5 s batches)")
    args = parser.parse_args(argv)
    spark = build_session(app_name="click-counters")
    options = dict(o.split("=", 1) for o in args.option)
    messages = read_topics(spark, args.bootstrap_servers, args.topics, options)
    course_seed = stored_course_counts(spark.read.parquet(args.course_counters)) if args.course_counters else None
    referrer_seed = stored_referrer_counts(spark.read.parquet(args.referrer_counters)) if args.referrer_counters else None
    query = start_click_counters(
        messages, args.store, args.checkpoint, args.trigger_seconds, course_seed, referrer_seed, args.compact_every
    )
    query.awaitTermination()


if __name__ == "__main__":
    main()
