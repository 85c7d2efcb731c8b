"""Kafka source and sink option maps.

The Kafka connector jar must be on the classpath for these to run; the option
maps themselves are plain dictionaries and are unit-tested without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def source_options(bootstrap_servers: str, topic: str, group_id: str | None = None,
                   starting_offsets: str = "earliest",
                   min_partitions: int | None = None,
                   max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options for ``spark.read``/``readStream`` ``.format("kafka")``.

    A fresh start reads from the earliest offset; a restarted stream resumes
    from the offsets in its checkpoint, never from group commits.  Offsets that
    are gone from the broker fail the query instead of being skipped.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
        "includeHeaders": "false",
    }
    if group_id:
        opts["groupIdPrefix"] = group_id
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def sink_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options for ``write``/``writeStream`` ``.format("kafka")``: all replicas ack."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "kafka.acks": "all",
    }


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               stream: bool = False, **kwargs) -> DataFrame:
    """Read a topic as records (batch backfill or stream)."""
    reader = spark.readStream if stream else spark.read
    df = reader.format("kafka").options(**source_options(bootstrap_servers, topic, **kwargs)).load()
    return df.select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
