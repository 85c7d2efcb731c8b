"""Column names and schemas shared by every module."""

from pyspark.sql import types as T

# The broker's record layout, as Spark's Kafka source returns it.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# One record is one (topic, partition, offset); copies of it are identical.
RECORD_KEY = ["topic", "partition", "offset"]

# The typed message carried in a record's value.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("timestamp", T.LongType(), True),
        T.StructField("data", T.StringType(), True),
        T.StructField("processingTimestamp", T.LongType(), True),
        T.StructField("enrichmentData", T.StringType(), True),
    ]
)
MESSAGE_FIELDS = [f.name for f in MESSAGE_SCHEMA.fields]

# Decoded messages keep where they came from and when they arrived.
POSITION_FIELDS = ["partition", "offset", "arrival_ms"]
DECODED_FIELDS = MESSAGE_FIELDS + POSITION_FIELDS
# What reports on volume and time need of a message.
TIMING_FIELDS = ["id", "timestamp", *POSITION_FIELDS]

# Winner order inside a key or pane: greatest payload timestamp, then the
# earliest arrival, then the smaller partition, then the smaller offset.
ORDER_FIELDS = ["timestamp", "arrival_ms", "partition", "offset"]

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("enrichmentData", T.StringType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
    ]
)

REPLY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("latency_ms", T.IntegerType(), True),
    ]
)

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("committed_offset", T.LongType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
        T.StructField("metadata", T.StringType(), True),
    ]
)
