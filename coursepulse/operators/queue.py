"""What a consumer of the message queue did: committed positions and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.operators.logs import distinct_messages, is_course_click, parse_access_log
from coursepulse.schemas import MESSAGE_KEY

QUEUE_PARTITION = ["topic", "kafka_partition"]
# Commits are matched to messages within blocks of 2^14 offsets.
BLOCK_BITS = 14


def covered_offsets(commits: DataFrame) -> DataFrame:
    """For each commit that went further than all before it, the offsets it covered
    first: those above ``after``, up to and including ``upto``.

    A commit that returns to an older position covers nothing.
    """
    rows = commits.select("topic", F.col("kafka_partition").cast("int").alias("kafka_partition"), "batch_id", "committed_offset", "commit_ts").distinct()
    earlier = Window.partitionBy(*QUEUE_PARTITION).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.withColumn("after", F.coalesce(F.max("committed_offset").over(earlier), F.lit(-1).cast("bigint")))
    return ranges.where("committed_offset > after").select(*QUEUE_PARTITION, "batch_id", "commit_ts", "after", F.col("committed_offset").alias("upto"))


def commit_audit(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per committed batch the messages it covered first, the course clicks among them
    and how many seconds the longest waiting one had waited; a null batch for messages
    that no commit covers.

    Messages and committed positions are sorted together within blocks of offsets, and
    every message takes the next position at or above its own.  A block has at most as
    many of either as it has offsets, however far apart the commits are.  What lies above
    the last position of its block is added up first and then takes the next position
    of the blocks that follow.
    """
    parsed = parse_access_log(messages).select(*MESSAGE_KEY, "kafka_ts", is_course_click().alias("is_click"))
    positions = covered_offsets(commits).dropna(subset=QUEUE_PARTITION)
    positions = positions.select(*QUEUE_PARTITION, F.col("upto").alias("kafka_offset"), F.struct("upto", "batch_id", "commit_ts").alias("commit"))
    both = distinct_messages(parsed).unionByName(positions, allowMissingColumns=True).withColumn("block", F.shiftright("kafka_offset", BLOCK_BITS))
    next_commit = F.last("commit", ignorenulls=True)
    downwards = Window.partitionBy(*QUEUE_PARTITION, "block").orderBy(F.desc("kafka_offset"), F.col("commit").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    # Only messages have is_click.
    per_commit = (
        both.withColumn("commit", next_commit.over(downwards))
        .groupBy(*QUEUE_PARTITION, "block", "commit")
        .agg(F.count("is_click").alias("messages"), F.count_if("is_click").alias("course_clicks"), F.min("kafka_ts").alias("first_ts"))
    )
    over_blocks = Window.partitionBy(*QUEUE_PARTITION).orderBy(F.desc_nulls_first("block"), F.desc_nulls_first("commit.upto")).rowsBetween(Window.unboundedPreceding, 0)
    waited = F.floor(F.timestamp_diff("MICROSECOND", F.col("first_ts"), F.col("commit.commit_ts")) / 1_000_000)
    covered = per_commit.withColumn("commit", next_commit.over(over_blocks)).select("commit.batch_id", "messages", "course_clicks", waited.alias("max_wait_s"))
    none = F.lit(0).cast("bigint")
    every_batch = commits.select("batch_id", none.alias("messages"), none.alias("course_clicks"), F.lit(None).cast("bigint").alias("max_wait_s"))
    return (
        covered.unionByName(every_batch)
        .groupBy("batch_id")
        .agg(F.sum("messages").alias("messages"), F.sum("course_clicks").alias("course_clicks"), F.max("max_wait_s").alias("max_wait_s"))
    )


def with_committed(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """``messages`` with ``committed``: whether the consumer's furthest position in their
    queue partition has reached them."""
    furthest = commits.groupBy("topic", F.col("kafka_partition").cast("int").alias("kafka_partition")).agg(F.max("committed_offset").alias("_furthest"))
    reached = F.coalesce(F.col("kafka_offset") <= F.col("_furthest"), F.lit(False))
    return messages.join(furthest, QUEUE_PARTITION, "left").withColumn("committed", reached).drop("_furthest")


def redelivered_messages(deliveries: DataFrame) -> DataFrame:
    """Per queue partition the messages delivered more than once, their further
    deliveries, and the mean and largest delay of those after the first one.

    Each message needs only the number, sum and extremes of its times, so one that was
    delivered a million times is combined map-side like any other.
    """
    rows = deliveries.select("delivery_id", "topic", F.col("kafka_partition").cast("bigint").alias("kafka_partition"), "kafka_offset", "received_ts").distinct()
    # Times as exact microseconds, wide enough for the sum of any number of them.
    time = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("received_ts")).cast("decimal(19,0)")
    per_message = (
        rows.withColumn("time", time)
        .groupBy("topic", "kafka_partition", "kafka_offset")
        .agg((F.count(F.lit(1)) - 1).alias("again"), F.sum("time").alias("sum"), F.min("time").alias("first"), F.max("time").alias("last"))
        .withColumn("delays", F.col("sum") - F.col("first") * (F.col("again") + 1).cast("decimal(18,0)"))
    )
    repeated = F.col("again") > 0
    return per_message.groupBy("topic", "kafka_partition").agg(
        F.count_if(repeated).alias("messages"),
        F.sum("again").alias("redeliveries"),
        F.when(F.sum("again") > 0, F.sum("delays").cast("double") / 1e6 / F.sum("again")).alias("avg_delay_s"),
        (F.max(F.when(repeated, F.col("last") - F.col("first"))).cast("double") / 1e6).alias("max_delay_s"),
    )
