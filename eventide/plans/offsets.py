"""Topic layout and consumer-group reports: partitions, gaps, copies, commits and lag."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timeutil import instant, utc_day
from eventide.operators.broadcast import broadcast_if_small
from eventide.operators.sequence import count_at_or_above, previous_in_order
from eventide.plans.tables import Tables
from eventide.schema import RECORD_KEY
from eventide.sources.records import distinct_records

PART = ["topic", "partition"]
COMMIT_KEY = ["group_id", "topic", "partition"]
OFFSET_CHUNK = 1 << 20


def topic_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: distinct records, rows with copies, offset and arrival ranges, null values and keys."""
    recs = Tables(spark, folder).records()
    per_record = recs.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("_copies"), F.min("timestamp").alias("_ts"),
        F.max(F.col("value").isNull().cast("int")).alias("_nv"),
        F.max(F.col("key").isNull().cast("int")).alias("_nk"))
    return per_record.groupBy(*PART).agg(
        F.count(F.lit(1)).alias("records"), F.sum("_copies").alias("rows"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("_ts").alias("first_arrival"), F.max("_ts").alias("last_arrival"),
        F.sum("_nv").cast("bigint").alias("null_values"),
        F.sum("_nk").cast("bigint").alias("null_keys"))


def exact_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that appear more than once in the landed dump, with their number of copies."""
    recs = Tables(spark, folder).records()
    return (recs.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def offset_gaps(spark: SparkSession, folder: str, chunk_size: int = OFFSET_CHUNK) -> DataFrame:
    """Missing offset runs inside each partition, found chunk by chunk."""
    offs = Tables(spark, folder).records().select(*RECORD_KEY).distinct()
    prev = previous_in_order(offs, PART, ["offset"],
                             F.floor(F.col("offset") / F.lit(chunk_size)), ["offset"])
    gaps = prev.where(F.col("offset") - F.col("prev_offset") > 1)
    return gaps.select(*PART, (F.col("prev_offset") + 1).alias("gap_start"),
                       (F.col("offset") - 1).alias("gap_end"),
                       (F.col("offset") - F.col("prev_offset") - 1).alias("missing"))


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each group's latest commit per partition: greatest committed_at, then offset."""
    order = F.struct("committed_at", "committed_offset")
    return commits.groupBy(*COMMIT_KEY).agg(F.max(order).alias("_c")).select(
        *COMMIT_KEY, F.col("_c.committed_offset").alias("committed_offset"),
        F.col("_c.committed_at").alias("committed_at"))


def consumer_lag(spark: SparkSession, folder: str, chunk_size: int = OFFSET_CHUNK) -> DataFrame:
    """Per group and partition: latest commit, end offset, records still to read and time behind."""
    t = Tables(spark, folder)
    recs = t.records()
    offs = recs.select(*RECORD_KEY).distinct()
    ends = recs.groupBy(*PART).agg((F.max("offset") + 1).alias("end_offset"),
                                   F.max("timestamp").alias("_last"))
    latest = latest_commits(t.commits())
    lagged = count_at_or_above(offs, latest, PART, "offset", "committed_offset", chunk_size)
    out = lagged.join(ends, PART, "left")
    lag_ms = (F.unix_millis("_last") - F.unix_millis("committed_at"))
    return out.select(*COMMIT_KEY, "committed_offset", "committed_at", "end_offset",
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("lag_records"),
                      F.when(F.col("_last").isNotNull(), lag_ms).alias("lag_ms"))


def default_instants() -> list[dt.datetime]:
    """Every UTC midnight from 2026-03-02 to 2026-03-09."""
    start = dt.datetime(2026, 3, 2)
    return [start + dt.timedelta(days=i) for i in range(8)]


def committed_position_at(spark: SparkSession, folder: str,
                          instants: Sequence[dt.datetime] | None = None) -> DataFrame:
    """As-of lookup of each group's committed offset per partition at given instants.

    Each commit is put in the bucket of the first instant at or after it; the
    latest commit per (key, bucket) is a map-side-combined aggregate, and a
    running maximum over at most one row per instant and key carries it to
    the later instants.
    """
    ts = sorted(instants or default_instants())
    arr = F.array(*[instant(t) for t in ts])
    commits = Tables(spark, folder).commits()
    b = F.size(F.filter(arr, lambda x: x < F.col("committed_at")))
    per_bucket = (commits.withColumn("_b", b).where(F.col("_b") < len(ts))
                  .groupBy(*COMMIT_KEY, "_b")
                  .agg(F.max(F.struct("committed_at", "committed_offset")).alias("_c")))
    w = Window.partitionBy(*COMMIT_KEY).orderBy("_b")
    run = (per_bucket
           .withColumn("_best", F.max("_c").over(w.rowsBetween(Window.unboundedPreceding,
                                                               Window.currentRow)))
           .withColumn("_next", F.coalesce(F.lead("_b").over(w), F.lit(len(ts)))))
    out = run.withColumn("_i", F.explode(F.sequence("_b", F.col("_next") - 1)))
    return out.select(F.element_at(arr, F.col("_i") + 1).alias("at"), *COMMIT_KEY,
                      F.col("_best.committed_offset").alias("committed_offset"),
                      F.col("_best.committed_at").alias("committed_at"))


def offset_rewinds(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that moved a group's position backwards, found chunk by chunk of days."""
    commits = Tables(spark, folder).commits()
    prev = previous_in_order(commits, COMMIT_KEY, ["committed_at", "committed_offset"],
                             utc_day(F.unix_millis("committed_at")), ["committed_offset"])
    return (prev.where(F.col("committed_offset") < F.col("prev_committed_offset"))
            .select(*COMMIT_KEY, "committed_at", "committed_offset",
                    F.col("prev_committed_offset").alias("previous_offset"),
                    (F.col("prev_committed_offset") - F.col("committed_offset")).alias("rewound"),
                    "metadata"))


def mark_unread(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Add ``unread``: whether the group still has to read a record, by each partition's latest commit.

    The positions table has one row per partition, so it is broadcast after
    its size is measured; records are marked map-side.
    """
    latest = latest_commits(commits.where(F.col("group_id") == group))
    pos = broadcast_if_small(latest.select(*PART, F.col("committed_offset").alias("_pos")))
    unread = F.col("_pos").isNull() | (F.col("offset") >= F.col("_pos"))
    return records.join(pos, PART, "left").withColumn("unread", unread).drop("_pos")


def resume_from_commits(spark: SparkSession, folder: str, group: str = "debouncer") -> DataFrame:
    """Records the group still has to read, from each partition's latest commit."""
    t = Tables(spark, folder)
    return distinct_records(mark_unread(t.records(), t.commits(), group).where("unread"))


def backfill_arrival_range(spark: SparkSession, folder: str,
                           start: dt.datetime = dt.datetime(2026, 3, 4),
                           end: dt.datetime = dt.datetime(2026, 3, 5)) -> DataFrame:
    """Records that arrived in [start, end), each once; the range is pushed into the scan."""
    recs = Tables(spark, folder).raw_records()
    lo, hi = instant(start), instant(end)
    return distinct_records(recs.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi)))


def _fingerprinted(recs: DataFrame) -> DataFrame:
    return recs.where(F.col("value").isNotNull()).withColumn("_fp", F.sha2(F.col("value"), 256))


def redelivered_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values delivered at two or more records, compared byte for byte.

    Every value crosses the network twice: to the other copies of its record, and
    to its other deliveries, which are combined before that.
    """
    recs = Tables(spark, folder).keyed_records().where(F.col("value").isNotNull())
    once = recs.select(*RECORD_KEY, "timestamp", "value").distinct()
    first = F.min(F.struct("timestamp", "partition", "offset"))
    g = once.groupBy("value").agg(
        F.count(F.lit(1)).alias("deliveries"), first.alias("_first"),
        F.max("timestamp").alias("_last"))
    return g.where(F.col("deliveries") > 1).select(
        "value", "deliveries", F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        (F.unix_millis("_last") - F.unix_millis("_first.timestamp")).alias("spread_ms"))


def dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the first arrival of each distinct value, and every null-value record.

    A value's first arrival is a minimum over narrow columns, combined before
    the shuffle, so a value that fills much of the topic costs one row per
    input partition.  Values are told apart by their SHA-256.
    """
    recs = Tables(spark, folder).records()
    firsts = (_fingerprinted(recs).groupBy("_fp")
              .agg(F.min(F.struct("timestamp", "partition", "offset", "topic")).alias("_first"))
              .select("_first.topic", "_first.partition", "_first.offset"))
    kept = recs.where(F.col("value").isNotNull()).join(firsts, RECORD_KEY, "left_semi")
    return distinct_records(kept).unionByName(distinct_records(recs.where(F.col("value").isNull())))


# ---------------------------------------------------------------- SQL statements
# DuckDB statements stating what the reports above return, over the tables
# registered as views by name.  Tests compare each report with its statement.

READ_MESSAGES_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       timestampType, epoch_us("timestamp") // 1000 AS arrival_ms
FROM topic_records
"""

EXACT_DUPLICATE_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM topic_records GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

TOPIC_PARTITION_SUMMARY_SQL = """
WITH d AS (
  SELECT topic, "partition", "offset", count(*) AS c, min("timestamp") AS ts,
         bool_or(value IS NULL) AS nv, bool_or(key IS NULL) AS nk
  FROM topic_records GROUP BY topic, "partition", "offset")
SELECT topic, "partition", count(*) AS records, sum(c)::BIGINT AS "rows",
       min("offset") AS min_offset, max("offset") AS max_offset,
       timezone('UTC', min(ts)) AS first_arrival, timezone('UTC', max(ts)) AS last_arrival,
       count(*) FILTER (WHERE nv) AS null_values, count(*) FILTER (WHERE nk) AS null_keys
FROM d GROUP BY topic, "partition"
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
p AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end,
       "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1
"""

_LATEST_COMMITS_SQL = """
SELECT group_id, topic, "partition", committed_offset, committed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM offset_commits) WHERE rn = 1
"""

CONSUMER_LAG_SQL = f"""
WITH l AS ({_LATEST_COMMITS_SQL}),
o AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset, max("timestamp") AS last_ts
      FROM o GROUP BY topic, "partition")
SELECT l.group_id, l.topic, l."partition", l.committed_offset,
       timezone('UTC', l.committed_at) AS committed_at, e.end_offset,
       (SELECT count(*) FROM o WHERE o.topic = l.topic AND o."partition" = l."partition"
                                 AND o."offset" >= l.committed_offset) AS lag_records,
       epoch_us(e.last_ts) // 1000 - epoch_us(l.committed_at) // 1000 AS lag_ms
FROM l LEFT JOIN e ON e.topic = l.topic AND e."partition" = l."partition"
"""

COMMITTED_POSITION_AT_SQL = """
WITH t AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00',
                                         TIMESTAMPTZ '2026-03-09 00:00:00+00',
                                         INTERVAL 1 DAY)) AS t_at),
j AS (SELECT t.t_at, c.*, row_number() OVER (PARTITION BY t.t_at, c.group_id, c.topic, c."partition"
                                             ORDER BY c.committed_at DESC, c.committed_offset DESC) AS rn
      FROM t JOIN offset_commits c ON c.committed_at <= t.t_at)
SELECT timezone('UTC', t_at) AS "at", group_id, topic, "partition", committed_offset,
       timezone('UTC', committed_at) AS committed_at
FROM j WHERE rn = 1
"""

OFFSET_REWINDS_SQL = """
WITH p AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                                 ORDER BY committed_at, committed_offset) AS prev
           FROM offset_commits)
SELECT group_id, topic, "partition", timezone('UTC', committed_at) AS committed_at, committed_offset,
       prev AS previous_offset, prev - committed_offset AS rewound, metadata
FROM p WHERE committed_offset < prev
"""

RESUME_FROM_COMMITS_SQL = f"""
WITH c AS (SELECT * FROM ({_LATEST_COMMITS_SQL}) WHERE group_id = 'debouncer'),
r AS (SELECT DISTINCT * FROM topic_records)
SELECT r.key, r.value, r.topic, r."partition", r."offset", timezone('UTC', r."timestamp") AS "timestamp",
       r.timestampType
FROM r LEFT JOIN c ON r.topic = c.topic AND r."partition" = c."partition"
WHERE c.committed_offset IS NULL OR r."offset" >= c.committed_offset
"""

BACKFILL_ARRIVAL_RANGE_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       timestampType
FROM topic_records
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-04 00:00:00+00'
  AND "timestamp" < TIMESTAMPTZ '2026-03-05 00:00:00+00'
"""

REDELIVERED_VALUES_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", value, "timestamp"
           FROM topic_records WHERE value IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn,
             count(*) OVER (PARTITION BY value) AS n,
             max("timestamp") OVER (PARTITION BY value) AS mx,
             min("timestamp") OVER (PARTITION BY value) AS mn
      FROM r)
SELECT value, n AS deliveries, "partition" AS first_partition, "offset" AS first_offset,
       epoch_us(mx) // 1000 - epoch_us(mn) // 1000 AS spread_ms
FROM f WHERE rn = 1 AND n > 1
"""

DEDUPE_REDELIVERIES_SQL = """
WITH r AS (SELECT DISTINCT * FROM topic_records),
f AS (SELECT *, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn
      FROM r)
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM f WHERE value IS NULL OR rn = 1
"""
