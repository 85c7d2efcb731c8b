"""Reading broker records: from a Kafka topic or from landed files.

Both paths return the same seven columns (``schema.RECORD_SCHEMA``), so every
operator downstream works on either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.schema import (COMMIT_SCHEMA, LOOKUP_SCHEMA, RECORD_COLUMNS, RECORD_KEY, RECORD_SCHEMA,
                             REPLY_SCHEMA)

# Records that a task holds at once, on average, when it drops copies or sorts.
TASK_RECORDS = 250_000


def arrival_ms(ts: str | Column = "timestamp") -> Column:
    """Broker append time as epoch milliseconds."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(col)


def read_landed_records(spark: SparkSession, path: str) -> DataFrame:
    """Read landed topic records with the record schema enforced on read."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def stream_landed_records(spark: SparkSession, path: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of landed records as a stream, oldest files first."""
    reader = spark.readStream.schema(RECORD_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    Large inputs already have many more splits than cores and pass through
    untouched; a small file with few row groups is spread round-robin so the
    JSON parsing that follows uses every core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def tasks_for(records: DataFrame) -> int:
    """Tasks among which landed records are dealt: one per core, and more where each would get too many.

    Counting the rows of landed files reads no column.
    """
    return max(records.sparkSession.sparkContext.defaultParallelism, -(-records.count() // TASK_RECORDS))


def dealt(records: DataFrame, tasks: int) -> DataFrame:
    """Records dealt by their key, so that copies meet in one task and can be dropped there.

    A small landed file holds millions of records, so neither the splits of the
    input nor the size of a shuffle bounds what a task must hold.
    """
    return records.repartition(tasks, *RECORD_KEY)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies of a record are identical in every column, so a ``distinct`` over
    the record's columns keeps exactly one; it runs as a hash aggregate.
    """
    return records.select(*RECORD_COLUMNS).distinct()


def read_messages(records: DataFrame) -> DataFrame:
    """Raw records each once, in the broker layout, plus ``arrival_ms``."""
    return distinct_records(records).select(*RECORD_COLUMNS,
                                            arrival_ms().alias("arrival_ms"))


def read_lookup_entries(spark: SparkSession, path: str) -> DataFrame:
    """The lookup table, schema enforced on read."""
    return spark.read.schema(LOOKUP_SCHEMA).parquet(path)


def read_lookup_replies(spark: SparkSession, path: str) -> DataFrame:
    """Recorded replies of the lookup service, schema enforced on read."""
    return spark.read.schema(REPLY_SCHEMA).parquet(path)


def read_offset_commits(spark: SparkSession, path: str) -> DataFrame:
    """Consumer-group offset commits, schema enforced on read."""
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)
