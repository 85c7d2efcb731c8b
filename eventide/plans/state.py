"""Jobs that keep tables: latest-state merges, the day-partitioned archive, output writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timeutil import utc_day

from eventide.operators import decode as dec
from eventide.operators import latest as lt
from eventide.plans.enrichment import debounce_enrich_job
from eventide.plans.job import encoded
from eventide.plans.tables import Tables
from eventide.schema import DECODED_FIELDS
from eventide.session import cut_lineage, scratch_path
from eventide.sources.keyed_table import BUCKETS, KeyedTable
from eventide.sources.records import spread
from eventide.sources.sinks import write_records


DAY_MS = 86400000


STATE_SCHEMA = ("id string, timestamp bigint, data string, processingTimestamp bigint, "
                "enrichmentData string, partition int, offset bigint, arrival_ms bigint")
HISTORY_SCHEMA = ("id string, version bigint, timestamp bigint, data string, enrichmentData string, "
                  "valid_from_ms bigint, valid_to_ms bigint")


class LatestStateTable:
    """A table holding the latest message per id, merged batch by batch.

    A message replaces the row of its id only if it wins over it, so batches may
    come in any order and more than once.  Only buckets with a new winner are
    written.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS) -> None:
        self.table = KeyedTable(spark, path, STATE_SCHEMA, buckets=buckets)

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, batch: DataFrame) -> None:
        """Merge one batch of decoded messages."""
        latest = cut_lineage(lt.latest_per_key(batch.select(*DECODED_FIELDS)))
        held = self.table.near(latest).select("id", lt.winner_order().alias("_held"))
        self.table.upsert(latest.join(held, "id", "left").where(
            F.col("_held").isNull() | (lt.winner_order() > F.col("_held"))).select(*DECODED_FIELDS))


def upsert_latest_state(spark: SparkSession, folder: str, state_path: str | None = None) -> DataFrame:
    """Merge the topic into a latest-state table, in daily arrival batches.

    Each batch reads only its day: the arrival range reaches the Parquet scan
    as a filter on the record timestamp.  With a ``state_path``, a later call
    goes on with the table it finds there.
    """
    records = Tables(spark, folder).raw_records()
    lo, hi = records.agg(F.min(F.unix_millis("timestamp")), F.max(F.unix_millis("timestamp"))).first()
    table = LatestStateTable(spark, state_path or scratch_path(spark, "latest-state"))
    for start in range(lo - lo % DAY_MS, hi + 1, DAY_MS) if lo is not None else ():
        day = (F.col("timestamp") >= F.timestamp_millis(F.lit(start))) & \
              (F.col("timestamp") < F.timestamp_millis(F.lit(start + DAY_MS)))
        table.merge(dec.valid_messages(spread(records.where(day)), dedupe=False))
    return table.read()


def extend_history(table: KeyedTable, rows: DataFrame) -> None:
    """Add the job's output rows to a history of each id's states.

    A row newer than all rows before it, by payload timestamp, becomes the id's
    next version and ends the one before.  Output rows must come in order of their
    windows from call to call; rows that were added before change nothing.

    Windows are ordered day by day, and what an id's earlier and later days mean
    for a row comes from one summary row a day.
    """
    held = table.near(rows).where("valid_to_ms is null")
    rows = rows.join(held.select("id", F.col("version").alias("held"), F.col("timestamp").alias("held_timestamp")),
                     "id", "left").withColumn("day", F.floor(F.col("window_start_ms") / DAY_MS))
    in_day = Window.partitionBy("id", "day").orderBy("window_start_ms")
    days = Window.partitionBy("id").orderBy("day")
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    newest = rows.groupBy("id", "day").agg(F.max("timestamp").alias("newest")).select(
        "id", "day", F.max("newest").over(before(days)).alias("days_before"))
    prior = F.greatest("days_before", F.max("timestamp").over(before(in_day)), "held_timestamp")
    versions = cut_lineage(rows.join(newest, ["id", "day"]).withColumn("prior", prior)
                           .where("prior is null or timestamp > prior").drop("prior", "days_before"))
    each_day = versions.groupBy("id", "day").agg(F.count("*").alias("n"), F.min("processingTimestamp").alias("first"))
    each_day = each_day.select("id", "day", F.coalesce(F.sum("n").over(before(days)), F.lit(0)).alias("n_before"),
                               F.lead("first").over(days).alias("next_day"))
    number = F.coalesce("held", F.lit(0)) + F.col("n_before") + F.row_number().over(in_day)
    new = versions.join(each_day, ["id", "day"]).select(
        "id", number.alias("version"), "timestamp", "data", "enrichmentData",
        F.col("processingTimestamp").alias("valid_from_ms"),
        F.coalesce(F.lead("processingTimestamp").over(in_day), "next_day").alias("valid_to_ms"))
    ended = held.drop("valid_to_ms").join(versions.groupBy("id").agg(
        F.min("processingTimestamp").alias("valid_to_ms")), "id")
    table.upsert(new.unionByName(ended))


def output_state_history(spark: SparkSession, folder: str, history_path: str | None = None) -> DataFrame:
    """Which state of each id was current from when until when, by the job's output.

    With a ``history_path``, a later call goes on with the table it finds there.
    """
    table = KeyedTable(spark, history_path or scratch_path(spark, "state-history"), HISTORY_SCHEMA, ("id", "version"))
    extend_history(table, debounce_enrich_job(spark, folder))
    return table.read()


def archive_by_day(spark: SparkSession, folder: str, archive_path: str | None = None,
                   quarantine_path: str | None = None) -> DataFrame:
    """Write valid messages under one folder per UTC arrival date; reruns replace those days."""
    base = scratch_path(spark, "archive")
    archive_path = archive_path or f"{base}/archive"
    quarantine_path = quarantine_path or f"{base}/quarantine"
    valid, bad = dec.decoded_once(Tables(spark, folder).keyed_records(), f"{base}/decoded")
    bad.write.mode("overwrite").parquet(quarantine_path)
    # rows of a day meet in tasks of a bounded size, so that not every task writes a file for every day
    (valid.withColumn("day", utc_day("arrival_ms")).hint("rebalance", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(archive_path))
    return spark.read.parquet(archive_path).select(*DECODED_FIELDS, "day")


def write_messages(spark: SparkSession, folder: str, topic: str = "acct.activity.clean",
                   bootstrap_servers: str | None = None, out_path: str | None = None) -> DataFrame:
    """Append valid messages as JSON records with no key; returns what the folder holds."""
    out_path = out_path or scratch_path(spark, "write-messages")
    valid = dec.valid_messages(Tables(spark, folder).keyed_records())
    write_records(encoded(valid, topic), topic, bootstrap_servers=bootstrap_servers,
                  folder=None if bootstrap_servers else out_path)
    if bootstrap_servers:
        return encoded(valid, topic)
    return spark.read.parquet(out_path)
