"""Enrichment jobs and reports: lookup table, remote service, retries and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timeutil import utc_day

from eventide.functions.stats import nearest_rank_percentiles
from eventide.functions.text import normalized_id
from eventide.operators import decode as dec
from eventide.operators import latest as lt
from eventide.operators.enrich import (ReplayClock, ReplayFetch, RetryPolicy, attach_replies,
                                       enrich_from_table, enrich_remote)
from eventide.plans import job
from eventide.plans.tables import Tables
from eventide.schema import MESSAGE_FIELDS
from eventide.session import scratch_path


def enrich_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid message enriched from the lookup table by exact id, with ``hit``."""
    t = Tables(spark, folder)
    m = dec.valid_messages(t.keyed_records())
    return enrich_from_table(m, t.lookup()).select("partition", "offset", *MESSAGE_FIELDS, "hit")


def _replayed(rows: DataFrame, t: Tables, deadline_ms: int | None, on_timeout: str = "passthrough",
              max_retries: int = 3, capacity: int = 100, tasks: int = 5, workers: int = 1) -> DataFrame:
    """Remote lookups against the recorded replies of the lookup service."""
    return enrich_remote(attach_replies(rows, t.replies()), fetch_factory=ReplayFetch,
                         clock_factory=ReplayClock, policy=RetryPolicy(max_retries=max_retries),
                         deadline_ms=deadline_ms, capacity=capacity, tasks=tasks,
                         on_timeout=on_timeout, context_col="_replies", replay_workers=workers,
                         rows=t.raw_records().count())


def enrich_retry_fallback(spark: SparkSession, folder: str, tasks: int = 5) -> DataFrame:
    """Each valid message looked up remotely with up to three retries; unchanged when all fail.

    ``tasks`` lookup tasks run side by side: as many as the service can take.
    """
    t = Tables(spark, folder)
    out = _replayed(dec.valid_messages(t.keyed_records()), t, deadline_ms=None, tasks=tasks)
    return out.select("partition", "offset", *MESSAGE_FIELDS, "attempts", "succeeded")


def enrich_concurrent(spark: SparkSession, folder: str) -> DataFrame:
    """Remote lookups with bounded concurrency and a 10 s per-row deadline; late rows pass through."""
    t = Tables(spark, folder)
    out = _replayed(dec.valid_messages(t.keyed_records()), t, deadline_ms=10000, workers=100)
    return out.select("partition", "offset", *MESSAGE_FIELDS, "attempts", "elapsed_ms", "outcome")


def enrich_deadline_fail(spark: SparkSession, folder: str) -> DataFrame:
    """Debounced rows looked up remotely; a missed deadline fails the job."""
    t = Tables(spark, folder)
    rows = lt.debounce(dec.valid_messages(t.records(), dedupe=False, keep_topic=True), 2000,
                       count_messages=False)
    out = _replayed(rows, t, deadline_ms=10000, on_timeout="fail")
    return out.select("partition", "offset", *MESSAGE_FIELDS, "attempts", "elapsed_ms", "outcome")


def debounce_enrich_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job in batch against the lookup table, with the replay clock.

    Settings not fixed here (window size, sink topic, ...) come from the
    environment, by their dotted names, as for the command-line job.
    """
    t = Tables(spark, folder)
    base = scratch_path(spark, "debounce-enrich-job")
    s = job.load_settings(overrides={
        "source.path": t.path("topic_records"), "sink.path": f"{base}/out",
        "quarantine.path": f"{base}/quarantine", "enrichment.mode": "table",
        "enrichment.lookup.path": t.path("lookup_entries"), "clock": "replay"})
    return job.run_batch(spark, s, f"{base}/rows").select(*job.JOB_COLUMNS)


def enrich_remote_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job with the remote service (recorded replies), deadline passed through."""
    t = Tables(spark, folder)
    base = scratch_path(spark, "enrich-remote-job")
    s = job.load_settings(overrides={
        "source.path": t.path("topic_records"), "sink.path": f"{base}/out",
        "quarantine.path": f"{base}/quarantine", "enrichment.mode": "replay",
        "enrichment.replies.path": t.path("lookup_replies"),
        "enrichment.on.timeout": "passthrough", "clock": "replay"})
    return job.run_batch(spark, s, f"{base}/rows").select(
        *job.JOB_COLUMNS, "attempts", "elapsed_ms", "outcome")


def shared_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job with the remote service, where rows of an id share a lookup that is still under way."""
    t = Tables(spark, folder)
    base = scratch_path(spark, "shared-lookup-job")
    s = job.load_settings(overrides={
        "source.path": t.path("topic_records"), "sink.path": f"{base}/out",
        "quarantine.path": f"{base}/quarantine", "enrichment.mode": "replay", "enrichment.share": True,
        "enrichment.replies.path": t.path("lookup_replies"),
        "enrichment.on.timeout": "passthrough", "clock": "replay"})
    return job.run_batch(spark, s, f"{base}/rows").select(
        *job.JOB_COLUMNS, "attempts", "outcome", "lookup_started_ms", "shared", "wait_ms")


def job_rows(spark: SparkSession, folder: str, **settings) -> DataFrame:
    """The job's output rows for a report: debounced, stamped and looked up, but written nowhere."""
    t = Tables(spark, folder)
    s = job.load_settings(overrides={
        "source_path": t.path("topic_records"), "enrichment_lookup_path": t.path("lookup_entries"),
        "enrichment_replies_path": t.path("lookup_replies"), "enrichment_on_timeout": "passthrough",
        "clock": "replay", **settings})
    valid = dec.valid_messages(job.read_source(spark, s), dedupe=False)
    # no more rows than records; counting those reads no column
    return job.enricher(spark, s, rows=t.raw_records().count())(job.debounce_and_stamp(valid, s))


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of the window start: debounced rows, how many the lookup enriched and missed."""
    rows = job_rows(spark, folder, enrichment_mode="table")
    day = utc_day("window_start_ms")
    return (rows.groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("enrichmentData").alias("enriched"))
            .withColumn("missed", F.col("rows") - F.col("enriched"))
            .withColumn("miss_rate", F.col("missed") / F.col("rows")))


def enrichment_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Ids without a usable lookup entry, their volume, and whether a variant id exists.

    A variant differs from the id only in case or surrounding white space; the
    entry of exactly the same id is not one.
    """
    t = Tables(spark, folder)
    counts = dec.valid_messages(t.keyed_records(), fields=["id"]).groupBy("id").agg(F.count(F.lit(1)).alias("messages"))
    lookup = t.lookup()
    usable = lookup.where(F.col("enrichmentData").isNotNull()).select(F.col("id").alias("_u"))
    misses = counts.join(usable, counts["id"] == usable["_u"], "left_anti")
    # an entry with another id exists when the least or the greatest one differs
    variants = lookup.groupBy(normalized_id(F.col("id")).alias("_norm")).agg(
        F.min("id").alias("_least"), F.max("id").alias("_greatest"))
    other = (F.col("_least") != F.col("id")) | (F.col("_greatest") != F.col("id"))
    return (misses.join(variants, normalized_id(F.col("id")) == F.col("_norm"), "left")
            .select("id", "messages", F.coalesce(other, F.lit(False)).alias("variant_hit")))


def retry_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How the remote job's lookups ended: rows and share per (outcome, attempts)."""
    rows = job_rows(spark, folder, enrichment_mode="replay")
    g = rows.groupBy("outcome", "attempts").agg(F.count(F.lit(1)).alias("rows"))
    return g.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def reply_scripts(replies: DataFrame) -> DataFrame:
    """Per id: the first successful attempt (null if none) and each attempt's latency.

    Identical log lines count once; an attempt without a line is a connection
    error taking no time.
    """
    r = replies.dropDuplicates(["id", "attempt", "status", "body", "latency_ms"])
    ok = (F.col("status") >= 200) & (F.col("status") <= 299)
    return r.groupBy("id").agg(
        F.min(F.when(ok, F.col("attempt"))).alias("first_ok"),
        F.map_from_entries(F.collect_list(F.struct("attempt", "latency_ms"))).alias("latency"),
    )


def retry_budget_sweep(spark: SparkSession, folder: str, max_retries: int = 5,
                       deadline_ms: int = 10000, first_backoff_ms: int = 1000) -> DataFrame:
    """What each retry budget would have given on the debounced rows.

    This replays the service's recorded answers as arithmetic instead of
    issuing requests: rows are first counted per id, so the work is one row
    per (id, budget) whatever the topic volume.
    """
    t = Tables(spark, folder)
    rows = lt.debounce(dec.valid_messages(t.records(), dedupe=False, keep_topic=True), 2000,
                       count_messages=False)
    per_id = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    scripts = reply_scripts(t.replies())
    j = per_id.join(scripts, "id", "left")
    j = j.withColumn("retries", F.explode(F.sequence(F.lit(0), F.lit(max_retries))))
    cap = F.col("retries") + 1
    ok = F.col("first_ok").isNotNull() & (F.col("first_ok") <= cap)
    attempts = F.when(ok, F.col("first_ok")).otherwise(cap)
    j = j.withColumn("attempts", attempts).withColumn("succeeded", ok)
    lat = F.aggregate(
        F.sequence(F.lit(1), F.col("attempts")), F.lit(0).cast("bigint"),
        lambda acc, k: acc + F.coalesce(F.element_at(F.coalesce(
            F.col("latency"), F.create_map().cast("map<int,int>")), k), F.lit(0)).cast("bigint"))
    sleeps = F.lit(first_backoff_ms) * (F.pow(F.lit(2), F.col("attempts") - 1) - 1)
    j = j.withColumn("sleep_ms", sleeps.cast("bigint")).withColumn("elapsed", lat + F.col("sleep_ms"))
    outcome = (F.when(F.col("elapsed") > deadline_ms, "timeout")
               .when(F.col("succeeded"), "enriched").otherwise("fallback"))
    j = j.withColumn("outcome", outcome)
    return j.groupBy(F.col("retries").cast("int").alias("retries")).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("outcome") == "enriched", F.col("n")).otherwise(0)).alias("enriched"),
        F.sum(F.when(F.col("outcome") == "fallback", F.col("n")).otherwise(0)).alias("fallback"),
        F.sum(F.when(F.col("outcome") == "timeout", F.col("n")).otherwise(0)).alias("timeout"),
        F.sum(F.col("n") * F.col("sleep_ms")).alias("total_sleep_ms"),
    )


def lookup_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact latency percentiles of the lookup service per status class."""
    r = Tables(spark, folder).replies().dropDuplicates()
    cls = (F.when(F.col("status").isNull(), "none")
           .otherwise(F.concat((F.col("status") / 100).cast("int").cast("string"), F.lit("xx"))))
    p = nearest_rank_percentiles(r.withColumn("status_class", cls), ["status_class"], "latency_ms",
                                 {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    return p.select("status_class", F.col("count").alias("replies"), "p50", "p95", "p99",
                    F.col("max").alias("max"))


def lookup_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup entries whose ids collide once edge white space is trimmed and case folded."""
    lk = Tables(spark, folder).lookup().withColumn("norm", normalized_id(F.col("id")))
    lk = lk.withColumn("group_size", F.count(F.lit(1)).over(Window.partitionBy("norm")))
    return lk.where(F.col("group_size") > 1).select("id", "norm", "enrichmentData", "updated_at",
                                                     "group_size")


# ---------------------------------------------------------------- SQL statements
# DuckDB statements for the lookup reports, over the tables registered as views.

LOOKUP_LATENCY_PERCENTILES_SQL = """
WITH r AS (SELECT DISTINCT * FROM lookup_replies),
c AS (SELECT CASE WHEN status IS NULL THEN 'none' ELSE (status // 100)::VARCHAR || 'xx' END
             AS status_class, latency_ms FROM r),
k AS (SELECT status_class, latency_ms,
             row_number() OVER (PARTITION BY status_class ORDER BY latency_ms) AS rn,
             count(*) OVER (PARTITION BY status_class) AS n FROM c)
SELECT status_class, max(n) AS replies,
       min(latency_ms) FILTER (WHERE rn * 100 >= 50 * n) AS p50,
       min(latency_ms) FILTER (WHERE rn * 100 >= 95 * n) AS p95,
       min(latency_ms) FILTER (WHERE rn * 100 >= 99 * n) AS p99,
       max(latency_ms) AS "max"
FROM k GROUP BY status_class
"""

LOOKUP_ID_VARIANTS_SQL = """
WITH l AS (SELECT *, lower(regexp_replace(id, '^\\s+|\\s+$', '', 'g')) AS norm FROM lookup_entries),
g AS (SELECT *, count(*) OVER (PARTITION BY norm) AS group_size FROM l)
SELECT id, norm, enrichmentData, timezone('UTC', updated_at) AS updated_at, group_size
FROM g WHERE group_size > 1
"""
