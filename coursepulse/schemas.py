"""Fixed schemas of the inputs.  Streams are always read with these."""

from __future__ import annotations

from pyspark.sql import types as T

ACCESS_LOG = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

TEXT_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("arrival_ts", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

CELLS = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("passwd", T.StringType()),
    ]
)

COURSE_COUNTS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("course_id", T.IntegerType()),
        T.StructField("click_count", T.LongType()),
    ]
)

REFERRER_COUNTS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("host", T.StringType()),
        T.StructField("course_id", T.IntegerType()),
        T.StructField("click_count", T.LongType()),
    ]
)

# Message coordinates: equal coordinates mean a redelivered copy.
MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]

# A cleaned course click, as the cleaning stream stores it.
CLICKS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("course_id", T.IntegerType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("referrer", T.StringType()),
    ]
)
