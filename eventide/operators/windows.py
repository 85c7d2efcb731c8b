"""Window shapes beyond the tumbling debounce: sliding, session and quiet-period runs.

Gap-based windows (sessions, quiet-period runs) are computed without sending
all of a key's rows to one task.  Arrivals are first bucketed into chunks no
wider than the gap: inside a chunk no two neighbours can be more than a gap
apart, so a chunk never splits and can be summarised by a map-side-combined
aggregate.  Only the chunk summaries, at most one per key and chunk, are then
ordered per key to join neighbouring chunks.  A hot key therefore costs one
row per active chunk (bounded by the time covered), not one per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.latest import window_start
from eventide.operators.sequence import previous_in_order


def count_per_window(messages: DataFrame, window_ms: int) -> DataFrame:
    """Per (id, tumbling arrival window): messages, distinct non-null data, null data."""
    start = window_start(F.col("arrival_ms"), window_ms)
    return messages.groupBy("id", start.alias("window_start_ms")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("data").alias("distinct_data"),
        F.sum(F.when(F.col("data").isNull(), 1).otherwise(0)).cast("bigint").alias("null_data"),
    )


def sliding_counts(messages: DataFrame, size_ms: int = 600000, slide_ms: int = 60000) -> DataFrame:
    """Messages per id in windows [s, s + size) for every multiple s of the slide.

    Messages are first counted per (id, slide step), then each step's count is
    spread to the size/slide windows covering it, so the expansion works on
    counts rather than on messages.
    """
    if size_ms % slide_ms:
        raise ValueError("size_ms must be a multiple of slide_ms")
    k = size_ms // slide_ms
    step = window_start(F.col("arrival_ms"), slide_ms)
    per_step = messages.groupBy("id", step.alias("_step")).agg(F.count(F.lit(1)).alias("_n"))
    spread = per_step.withColumn(
        "window_start_ms",
        F.explode(F.sequence(F.col("_step") - F.lit((k - 1) * slide_ms), F.col("_step"),
                             F.lit(slide_ms))))
    return (spread.groupBy("id", "window_start_ms").agg(F.sum("_n").alias("messages"))
            .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
            .select("id", "window_start_ms", "window_end_ms", "messages"))


def _chunk_runs(chunks: DataFrame, gap_ms: int) -> DataFrame:
    """Number each key's chunks into runs: a run breaks where the next chunk
    starts more than ``gap_ms`` after the previous one ends."""
    w = Window.partitionBy("id").orderBy("_first")
    prev_last = F.lag("_last").over(w)
    new_run = F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap_ms), 1).otherwise(0)
    return (chunks.withColumn("_new", new_run)
            .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding,
                                                                  Window.currentRow))))


def sessions(messages: DataFrame, gap_ms: int = 1800000) -> DataFrame:
    """Activity sessions per id: a new session starts after more than ``gap_ms`` without arrivals."""
    chunk = F.floor(F.col("arrival_ms") / F.lit(gap_ms))
    chunks = messages.groupBy("id", chunk.alias("_chunk")).agg(
        F.min("arrival_ms").alias("_first"), F.max("arrival_ms").alias("_last"),
        F.count(F.lit(1)).alias("_n"), F.max("timestamp").alias("_ts"))
    runs = _chunk_runs(chunks, gap_ms)
    return runs.groupBy("id", "_run").agg(
        F.min("_first").alias("session_start_ms"), F.max("_last").alias("session_end_ms"),
        F.sum("_n").alias("messages"), F.max("_ts").alias("latest_timestamp"),
    ).drop("_run")


def quiet_period_runs(messages: DataFrame, quiet_ms: int = 2000) -> DataFrame:
    """Trailing debounce: per id, one row per run of arrivals with no pause above ``quiet_ms``.

    The row is the run's last message by (arrival_ms, partition, offset), with
    the run start, its message count and ``emit_ms`` = last arrival + quiet_ms.
    Only positions are ordered; the messages themselves are joined at the end.
    """
    chunk = F.floor(F.col("arrival_ms") / F.lit(quiet_ms))
    last = F.struct("arrival_ms", "partition", "offset")
    chunks = messages.groupBy("id", chunk.alias("_chunk")).agg(
        F.min("arrival_ms").alias("_first"), F.max("arrival_ms").alias("_last"),
        F.count(F.lit(1)).alias("_n"), F.max(last).alias("_lastmsg"))
    runs = _chunk_runs(chunks, quiet_ms)
    ends = runs.groupBy("id", "_run").agg(
        F.min("_first").alias("run_start_ms"), F.sum("_n").alias("messages"),
        F.max("_lastmsg").alias("_m")).select("id", "_m.*", "run_start_ms", "messages")
    texts = messages.select("id", "timestamp", "data", "partition", "offset", "arrival_ms")
    return texts.join(ends, ["id", "arrival_ms", "partition", "offset"]).select(
        "id", "timestamp", "data", "partition", "offset", "arrival_ms", "run_start_ms", "messages",
        (F.col("arrival_ms") + F.lit(quiet_ms)).alias("emit_ms"))


def arrival_ticks(messages: DataFrame, tick_ms: int = 500) -> DataFrame:
    """Distinct (id, arrival tick) points with their message counts.

    Every window that is a multiple of ``tick_ms`` puts all messages of one
    tick in the same window, so these points answer pane counts for all such
    windows exactly, with far fewer rows than messages.
    """
    return messages.groupBy("id", F.floor(F.col("arrival_ms") / F.lit(tick_ms)).alias("tick")).agg(
        F.count(F.lit(1)).alias("messages"))


def tick_pairs(ticks: DataFrame, tick_ms: int = 500) -> DataFrame:
    """Each ``arrival_ticks`` point with the id's previous one (null for its first)."""
    day = F.floor(F.col("tick") / F.lit(86400000 // tick_ms))
    return previous_in_order(ticks, ["id"], ["tick"], day, ["tick"]).select("tick", "prev_tick", "messages")


def panes_per_window_size(pairs: DataFrame, window_sizes: list[int], tick_ms: int = 500) -> dict[int, int]:
    """Number of non-empty (id, window) panes for each window size, in one pass.

    A point opens a pane when the id has no earlier point in the same window,
    so a size's panes are a plain sum over ``tick_pairs``.  Each size must be
    a multiple of ``tick_ms``.
    """
    if any(w % tick_ms for w in window_sizes):
        raise ValueError("window sizes must be multiples of the tick")

    def opened(w: int) -> Column:
        pane = lambda c: F.floor(F.col(c) / F.lit(w // tick_ms))
        return F.count_if(F.col("prev_tick").isNull() | (pane("tick") != pane("prev_tick")))

    row = pairs.agg(*[opened(w).alias(str(w)) for w in window_sizes]).first()
    return dict(zip(window_sizes, row, strict=True))
