"""Reports over the decoded topic: delays, keys, panes, windows, sizes and sampling.

Each function takes a session and the folder holding the tables and returns a
DataFrame.  Scalars that a report needs (such as the number of valid
messages) are computed by a one-row aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timeutil import floor_instant, utc_day

from eventide.functions.codec import is_json_columns
from eventide.functions.stats import nearest_rank_percentiles
from eventide.functions.text import normalized_id
from eventide.operators import decode as dec
from eventide.operators import latest as lt
from eventide.operators import windows as win
from eventide.plans.enrichment import job_rows
from eventide.plans.tables import Tables
from eventide.schema import DECODED_FIELDS, RECORD_KEY, TIMING_FIELDS
from eventide.session import cut_lineage


def _valid(spark: SparkSession, folder: str, fields: list[str] = TIMING_FIELDS) -> DataFrame:
    return dec.valid_messages(Tables(spark, folder).keyed_records(), fields=fields)


def _with_delay(m: DataFrame) -> DataFrame:
    return m.withColumn("delay_ms", F.col("arrival_ms") - F.col("timestamp"))


def _scalar(df: DataFrame) -> int:
    """The single value of a one-row, one-column aggregate."""
    v = df.first()[0]
    return int(v or 0)


def _day(ms_col: str) -> F.Column:
    return utc_day(ms_col)


# ---------------------------------------------------------------- delays


def arrival_delay_stats(spark: SparkSession, folder: str, late_ms: int = 600000) -> DataFrame:
    """Per UTC hour of arrival: message count, exact delay percentiles, min, max and late messages."""
    m = _with_delay(_valid(spark, folder))
    m = m.withColumn("hour", floor_instant("arrival_ms", 3600000))
    p = nearest_rank_percentiles(m, ["hour"], "delay_ms", {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    late = m.groupBy("hour").agg(
        F.sum(F.when(F.col("delay_ms") > late_ms, 1).otherwise(0)).cast("bigint").alias("late"))
    return p.join(late, "hour").select(
        "hour", F.col("count").alias("messages"), "p50", "p95", "p99", "min", "max", "late")


def late_messages(spark: SparkSession, folder: str, threshold_ms: int = 600000) -> DataFrame:
    """Valid messages that arrived more than ``threshold_ms`` after their creation time."""
    m = _with_delay(_valid(spark, folder))
    return (m.where(F.col("delay_ms") > threshold_ms)
            .select("partition", "offset", "id", "timestamp", "arrival_ms", "delay_ms"))


def future_timestamps(spark: SparkSession, folder: str, skew_ms: int = 60000) -> DataFrame:
    """Valid messages created more than ``skew_ms`` after they arrived (client clock skew)."""
    m = _valid(spark, folder)
    return (m.where(F.col("timestamp") > F.col("arrival_ms") + F.lit(skew_ms))
            .select("partition", "offset", "id", "timestamp", "arrival_ms",
                    (F.col("timestamp") - F.col("arrival_ms")).alias("ahead_ms")))


def seconds_not_millis(spark: SparkSession, folder: str, tolerance_ms: int = 86400000) -> DataFrame:
    """Timestamps that are plausible as epoch seconds but not as milliseconds."""
    m = _valid(spark, folder)
    t, a = F.col("timestamp").cast("decimal(38,0)"), F.col("arrival_ms").cast("decimal(38,0)")
    as_seconds = F.abs(t * 1000 - a) <= tolerance_ms
    as_millis = F.abs(t - a) > tolerance_ms
    return (m.where(as_seconds & as_millis)
            .select("partition", "offset", "id", "timestamp", "arrival_ms",
                    (F.col("timestamp") * 1000).alias("corrected_ms")))


def end_to_end_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: how long after creation the job's rows were stamped (replay clock)."""
    rows = job_rows(spark, folder, enrichment_mode="none")
    rows = rows.select(_day("window_start_ms").alias("day"),
                       (F.col("processingTimestamp") - F.col("timestamp")).alias("latency_ms"))
    p = nearest_rank_percentiles(rows, ["day"], "latency_ms", {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    return p.select("day", F.col("count").alias("rows"), "p50", "p95", "p99", "max")


# ---------------------------------------------------------------- keys


def id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Message ids that differ as sent but collide once trimmed and case folded."""
    per_id = _valid(spark, folder).groupBy("id").agg(F.count(F.lit(1)).alias("messages"))
    per_id = per_id.withColumn("norm", normalized_id(F.col("id")))
    per_id = per_id.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("norm")))
    return per_id.where(F.col("variants") > 1).select("id", "norm", "messages", "variants")


def hot_keys_topk(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` ids with the most valid messages and their share of all of them."""
    counts = _valid(spark, folder).groupBy("id").agg(F.count(F.lit(1)).alias("messages"))
    counts = cut_lineage(counts)
    total = _scalar(counts.agg(F.sum("messages")))
    top = counts.orderBy(F.desc("messages"), F.asc("id")).limit(k)
    w = Window.orderBy(F.desc("messages"), F.asc("id"))
    return top.select(F.row_number().over(w).alias("rank"), "id", "messages",
                      (F.col("messages") / F.lit(float(total) if total else None)).alias("share"))


def approx_heavy_hitters(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    """Ids carrying at least ``support`` of the valid messages.

    Per-id counts are combined map-side, so the shuffle carries at most one
    row per id and input partition; the counts are exact.
    """
    counts = _valid(spark, folder).groupBy("id").agg(F.count(F.lit(1)).alias("approx_messages"))
    counts = cut_lineage(counts)
    n = _scalar(counts.agg(F.sum("approx_messages")))
    return counts.where(F.col("approx_messages") >= F.lit(support * n))


def approx_distinct_ids_per_day(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ids per UTC arrival day (HyperLogLog)."""
    m = _valid(spark, folder)
    return m.groupBy(_day("arrival_ms").alias("day")).agg(
        F.approx_count_distinct("id", rsd).alias("approx_ids"))


def approx_delay_quantiles(spark: SparkSession, folder: str,
                           qs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
                           accuracy: int = 10000) -> DataFrame:
    """Approximate arrival-delay quantiles over all valid messages."""
    m = _with_delay(_valid(spark, folder))
    arr = m.agg(F.percentile_approx("delay_ms", list(qs), accuracy).alias("v"))
    return arr.select(F.posexplode("v").alias("i", "approx_delay_ms")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("approx_delay_ms").cast("bigint"))


SAMPLE_BUCKETS = 1 << 20


def sample_by_key(spark: SparkSession, folder: str, fraction: float = 0.1,
                  seed: int = 42) -> DataFrame:
    """All messages of a seeded, hash-chosen share of the ids.

    Each distinct id gets a bucket from a seeded hash.  Distinct ids are
    counted per bucket (at most ``SAMPLE_BUCKETS`` rows, whatever the data
    volume), and the kept buckets are those up to the first where the
    running count reaches ``fraction`` of the ids, so the kept share is
    exact to within one bucket.  The choice depends only on the ids and the
    seed: stable across runs and partitionings, and a hot id is kept or
    dropped whole.
    """
    m = _valid(spark, folder, DECODED_FIELDS)
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(SAMPLE_BUCKETS))
    per_bucket = cut_lineage(m.select(bucket.alias("_b"), "id").distinct()
                             .groupBy("_b").agg(F.count(F.lit(1)).alias("_n")))
    ids = _scalar(per_bucket.agg(F.sum("_n")))
    want = fraction * ids
    upto = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = per_bucket.withColumn("_cum", F.sum("_n").over(upto)) \
        .where(F.col("_cum") >= F.lit(want)).agg(F.min("_b")).first()[0]
    limit = SAMPLE_BUCKETS - 1 if cut is None else int(cut)
    if want <= 0:
        limit = -1
    return m.where(bucket <= F.lit(limit))


# ---------------------------------------------------------------- panes


def _panes(spark: SparkSession, folder: str, window_ms: int = 2000) -> DataFrame:
    t = Tables(spark, folder)
    m = dec.valid_messages(t.records(), dedupe=False, keep_topic=True)
    return lt.pane_summaries(m, window_ms, t.tasks)


def burst_keys(spark: SparkSession, folder: str, min_messages: int = 4) -> DataFrame:
    """Panes (id, 2 s window) holding at least ``min_messages`` valid records."""
    p = _panes(spark, folder)
    return (p.where(F.col("messages") >= min_messages)
            .select("id", "window_start_ms", "messages", "distinct_timestamps"))


def winner_not_last_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Panes whose kept message is not the last to arrive."""
    p = _panes(spark, folder)
    differs = ((F.col("winner_partition") != F.col("last_partition"))
               | (F.col("winner_offset") != F.col("last_offset")))
    return p.where(differs).select(
        "id", "window_start_ms", "winner_partition", "winner_offset", "last_partition",
        "last_offset", "winner_timestamp", "last_timestamp")


def tied_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Panes where several records share the greatest timestamp, with the tie's winner."""
    p = _panes(spark, folder)
    return p.where(F.col("tied") >= 2).select(
        "id", "window_start_ms", F.col("winner_timestamp").alias("timestamp"), "tied",
        "winner_partition", "winner_offset")


def debounce_reduction(spark: SparkSession, folder: str, window_ms: int = 2000) -> DataFrame:
    """Per UTC day: messages into the debounce, rows out, kept ratio and distinct ids."""
    panes = _panes(spark, folder, window_ms)
    per_day = panes.groupBy(_day("window_start_ms").alias("day")).agg(
        F.sum("messages").alias("messages_in"), F.count(F.lit(1)).alias("rows_out"),
        F.count_distinct("id").alias("ids"))
    return per_day.select("day", "messages_in", "rows_out",
                          (F.col("rows_out") / F.col("messages_in")).alias("kept_ratio"), "ids")


SWEEP_SIZES = [500, 1000, 2000, 5000, 10000, 60000, 3600000]


def debounce_window_sweep(spark: SparkSession, folder: str,
                          sizes: list[int] | None = None) -> DataFrame:
    """Rows the debounce keeps for several window sizes, from one pass over arrival ticks."""
    pairs = cut_lineage(win.tick_pairs(win.arrival_ticks(_valid(spark, folder))))
    n = _scalar(pairs.agg(F.sum("messages")))
    panes = win.panes_per_window_size(pairs, sizes or SWEEP_SIZES)
    return spark.createDataFrame([(w, rows, n, rows / n) for w, rows in panes.items() if n],
                                 "window_ms bigint, rows_out bigint, messages_in bigint, kept_ratio double")


def tune_window_size(spark: SparkSession, folder: str, target: float = 0.8,
                     step_ms: int = 500, max_ms: int = 3600000, first_block: int = 32,
                     max_block: int = 256) -> DataFrame:
    """Smallest candidate window whose debounce keeps at most ``target`` of the messages.

    Candidates are evaluated in ascending blocks, each block as plain sums in
    one pass over the pairs of neighbouring arrivals; the search stops at the first
    block holding a qualifying size, since the kept share need not fall
    steadily.
    """
    pairs = cut_lineage(win.tick_pairs(win.arrival_ticks(_valid(spark, folder), step_ms), step_ms))
    n = _scalar(pairs.agg(F.sum("messages")))
    cands = list(range(step_ms, max_ms + 1, step_ms))
    found, kept, i, block = None, None, 0, first_block
    while i < len(cands) and n:
        sizes = cands[i:i + block]
        res = win.panes_per_window_size(pairs, sizes, step_ms)
        for w in sizes:
            if res[w] / n <= target:
                found, kept = w, res[w] / n
                break
        if found:
            break
        i += block
        block = min(block * 2, max_block)
    return spark.createDataFrame([(found, kept, float(target))],
                                 "window_ms bigint, kept_ratio double, target double")


# ---------------------------------------------------------------- windows


def window_counts_per_key(spark: SparkSession, folder: str, window_ms: int = 60000) -> DataFrame:
    """Valid messages per id and one-minute tumbling arrival window."""
    return win.count_per_window(_valid(spark, folder, [*TIMING_FIELDS, "data"]), window_ms)


def sliding_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages per id in 10-minute arrival windows sliding every minute."""
    return win.sliding_counts(_valid(spark, folder), 600000, 60000)


def sessionize_keys(spark: SparkSession, folder: str, gap_ms: int = 1800000) -> DataFrame:
    """Per id, activity sessions separated by more than ``gap_ms`` without arrivals."""
    return win.sessions(_valid(spark, folder), gap_ms)


def quiet_period_debounce(spark: SparkSession, folder: str, quiet_ms: int = 2000) -> DataFrame:
    """Trailing debounce: the last message of each run of arrivals without a pause above ``quiet_ms``."""
    return win.quiet_period_runs(_valid(spark, folder, DECODED_FIELDS), quiet_ms)


# ---------------------------------------------------------------- records


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Key sets of the topic's JSON objects: how many records, first and last arrival, valid ones.

    The schemaless view and the validity of each record come from one pass
    over the records; copies are dropped by a hash ``distinct`` on the few
    columns kept.
    """
    recs = Tables(spark, folder).keyed_records()
    j = is_json_columns(F.col("value"))
    c = dec.classify_records(recs, dedupe=False, extra={
        "_type": j["json_type"], "_keys": j["top_keys"], "_ts": F.col("timestamp")})
    objs = (c.where(F.col("_type") == "object")
            .select(*RECORD_KEY, "_ts", "_keys", F.col("reason").isNull().alias("_ok")).distinct())
    return objs.groupBy(F.array_join("_keys", ",").alias("keyset")).agg(
        F.count(F.lit(1)).alias("records"), F.min("_ts").alias("first_arrival"),
        F.max("_ts").alias("last_arrival"),
        F.sum(F.col("_ok").cast("int")).cast("bigint").alias("valid"))


def payload_size_stats(spark: SparkSession, folder: str, long_bytes: int = 1024) -> DataFrame:
    """Per UTC arrival day: value sizes, long values and the longest valid ``data``."""
    recs = Tables(spark, folder).keyed_records().where(F.col("value").isNotNull())
    c = dec.classify_records(recs, dedupe=False, extra={"_bytes": F.octet_length("value")})
    per_record = c.select(*RECORD_KEY, utc_day("arrival_ms").alias("day"),
                          "_bytes", F.when(F.col("reason").isNull(), F.length("data")).alias("_chars")
                          ).distinct()
    return per_record.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"), F.avg("_bytes").alias("avg_value_bytes"),
        F.max("_bytes").cast("bigint").alias("max_value_bytes"),
        F.sum(F.when(F.col("_bytes") > long_bytes, 1).otherwise(0)).cast("bigint").alias("long_values"),
        F.max("_chars").cast("bigint").alias("max_data_chars"))


def per_minute_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Records per arrival minute, split into valid and invalid, with their bytes."""
    recs = Tables(spark, folder).keyed_records()
    c = dec.classify_records(recs, dedupe=False,
                             extra={"_bytes": F.coalesce(F.octet_length("value"), F.lit(0))})
    per_record = c.select(*RECORD_KEY, "arrival_ms", "_bytes",
                          F.col("reason").isNull().alias("_ok")).distinct()
    minute = floor_instant("arrival_ms", 60000)
    return per_record.groupBy(minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("_ok").cast("int")).cast("bigint").alias("valid"),
        F.sum((~F.col("_ok")).cast("int")).cast("bigint").alias("invalid"),
        F.sum("_bytes").cast("bigint").alias("bytes"))


# ---------------------------------------------------------------- capacity and anomalies


def arrival_rate_forecast(spark: SparkSession, folder: str, history_days: int = 7) -> DataFrame:
    """Next day's expected records per minute, from the same minute of the past days.

    For each minute of the UTC day after the last arrival: the mean over the
    past ``history_days`` days (a missing minute counts as zero), the peak,
    the number of days seen, and a capacity figure (mean + 2 standard
    deviations, at least the peak).
    """
    recs = Tables(spark, folder).keyed_records().select(*RECORD_KEY, "timestamp").distinct()
    minute = F.floor(F.unix_millis("timestamp") / F.lit(60000))
    per_min = cut_lineage(recs.groupBy(minute.alias("_m")).agg(F.count(F.lit(1)).alias("n")))
    last_day = int(per_min.agg(F.max("_m")).first()[0] or 0) // 1440
    first_day = last_day - history_days + 1
    hist = (per_min.where(F.col("_m") >= F.lit(first_day * 1440))
            .withColumn("minute_of_day", F.pmod(F.col("_m"), F.lit(1440)).cast("int")))
    stats = hist.groupBy("minute_of_day").agg(
        (F.sum("n") / F.lit(history_days)).alias("forecast_records"),
        F.max("n").alias("peak_records"),
        F.count(F.lit(1)).alias("days_seen"),
        F.sum(F.col("n") * F.col("n")).alias("_sq"))
    # a minute without any records in the history is expected to have none
    stats = (spark.range(1440).select(F.col("id").cast("int").alias("minute_of_day"))
             .join(stats, "minute_of_day", "left").na.fill(0))
    mean = F.col("forecast_records")
    var = F.greatest(F.col("_sq") / F.lit(history_days) - mean * mean, F.lit(0.0))
    minute_ts = F.timestamp_millis(F.lit((last_day + 1) * 86400000) + F.col("minute_of_day") * 60000)
    return stats.select(
        minute_ts.alias("minute"), "minute_of_day", "forecast_records", "peak_records",
        "days_seen", F.greatest(mean + 2 * F.sqrt(var), F.col("peak_records").cast("double"))
        .alias("capacity_records"))


def key_activity_anomalies(spark: SparkSession, folder: str, min_history_days: int = 3,
                           z_threshold: float = 3.0) -> DataFrame:
    """Score each id's day against its own earlier days, on volume and on delay.

    Per id and arrival day: messages and median delay.  The baseline is the
    mean and standard deviation of the id's previous days (at least
    ``min_history_days`` of them); z-scores above the threshold flag the day.
    """
    m = _with_delay(_valid(spark, folder)).withColumn("day", _day("arrival_ms"))
    daily = nearest_rank_percentiles(m, ["id", "day"], "delay_ms", {"delay_p50": 0.5})
    daily = daily.select("id", "day", F.col("count").alias("messages"), "delay_p50")
    prev = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily = (daily
             .withColumn("history_days", F.count(F.lit(1)).over(prev))
             .withColumn("baseline_messages", F.avg("messages").over(prev))
             .withColumn("baseline_messages_std", F.stddev_pop("messages").over(prev))
             .withColumn("baseline_delay_p50", F.avg("delay_p50").over(prev))
             .withColumn("baseline_delay_std", F.stddev_pop("delay_p50").over(prev)))

    def z(x, mu, sd):
        return (F.col(x) - F.col(mu)) / F.greatest(F.col(sd), F.lit(1.0))

    daily = (daily.withColumn("rate_z", z("messages", "baseline_messages", "baseline_messages_std"))
             .withColumn("delay_z", z("delay_p50", "baseline_delay_p50", "baseline_delay_std")))
    scored = daily.where(F.col("history_days") >= min_history_days).withColumn(
        "score", F.greatest(F.abs("rate_z"), F.abs("delay_z")))
    return scored.withColumn("flagged", F.col("score") > z_threshold).select(
        "id", "day", "messages", "delay_p50", "history_days", "baseline_messages",
        "baseline_delay_p50", "rate_z", "delay_z", "score", "flagged")


# ---------------------------------------------------------------- operations


def quarantine_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid records per arrival day and reason, with their share of the day's records."""
    c = dec.classify_records(Tables(spark, folder).keyed_records())
    day = utc_day("arrival_ms")
    per_day = c.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("_all"))
    bad = (c.where(F.col("reason").isNotNull())
           .groupBy(day.alias("day"), "reason").agg(F.count(F.lit(1)).alias("records")))
    return (bad.join(per_day, "day")
            .select("day", "reason", "records", (F.col("records") / F.col("_all")).alias("share_of_day")))


WATERMARK_LATENESS_MS = [0, 1000, 10000, 60000, 600000, 3600000]


def watermark_drop_report(spark: SparkSession, folder: str,
                          lateness_ms: list[int] | None = None,
                          chunk_ms: int = 1000) -> DataFrame:
    """How many valid messages a watermark on creation time would drop.

    Messages are taken in arrival order (arrival, partition, offset).  With a
    watermark of "greatest creation time seen so far minus the lateness", a
    message is dropped when its creation time is below it; this is the
    per-record limit of small micro-batches.  One row per lateness.
    """
    from eventide.operators.sequence import running_max_before
    lat = lateness_ms or WATERMARK_LATENESS_MS
    m = _valid(spark, folder).select("timestamp", "arrival_ms", "partition", "offset")
    seen = running_max_before(m, ["arrival_ms", "partition", "offset"],
                              F.floor(F.col("arrival_ms") / F.lit(chunk_ms)), "timestamp")
    behind = F.col("max_before") - F.col("timestamp")
    aggs = [F.count(F.lit(1)).alias("messages")]
    aggs += [F.sum(F.when(behind > F.lit(x), 1).otherwise(0)).cast("bigint").alias(f"d{i}")
             for i, x in enumerate(lat)]
    row = seen.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(x).cast("bigint").alias("lateness_ms"), F.col(f"d{i}").alias("dropped"))
        for i, x in enumerate(lat)]))
    return row.select("messages", stacked.alias("s")).select(
        "s.lateness_ms", "messages", "s.dropped",
        (F.col("s.dropped") / F.col("messages")).alias("dropped_share"))
