"""Access-log messages from a message queue, as a stream with a fixed schema.

``read_topics`` subscribes to Kafka topics (it needs the
``spark-sql-kafka`` package on the classpath).  ``read_message_files`` is the
replayable stand-in: message tables stored as Parquet with the same columns,
read as a file stream.  Both give ``topic, kafka_partition, kafka_offset,
kafka_ts, value``; message keys are not kept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.schemas import ACCESS_LOG


def _epoch() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def topic_list(topics: str | Iterable[str]) -> list[str]:
    """Topics of a comma-separated list (blanks around names ignored)."""
    items = topics.split(",") if isinstance(topics, str) else list(topics)
    return [t.strip() for t in items if t.strip()]


def kafka_messages(records: DataFrame) -> DataFrame:
    """Kafka source records as access-log messages.

    The value is decoded as UTF-8 text (a null message stays null) and the
    broker timestamp becomes a zoneless UTC arrival time.
    """
    return records.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.timestamp_add("MICROSECOND", F.unix_micros(F.col("timestamp")), _epoch()).alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str | Iterable[str],
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream of the messages of ``topics`` (comma-separated or a list).

    ``options`` pass consumer settings through (``kafka.group.id``,
    ``startingOffsets``, ``minPartitions``, ``maxOffsetsPerTrigger`` ...).
    Positions are tracked by the query's checkpoint, so a restarted query
    resumes after the last committed batch.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topic_list(topics)))
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return kafka_messages(reader.load())


def read_message_files(
    spark: SparkSession,
    path: str,
    topics: str | Iterable[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of stored messages under ``path`` (a folder or a file).

    With ``topics`` only those topics are kept, as a subscription would.
    """
    reader = spark.readStream.schema(ACCESS_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(path)
    if topics is not None:
        stream = stream.where(F.col("topic").isin(topic_list(topics)))
    return stream
