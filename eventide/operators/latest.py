"""Keyed tumbling windows, arg-max per key and the debounce.

The winner of a key or pane is the message with the greatest payload
timestamp; ties go to the earliest arrival, then the smaller partition, then
the smaller offset.  The arrival time picks the window, the payload timestamp
picks the winner, so the last message to arrive need not win.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.schema import DECODED_FIELDS

DEFAULT_WINDOW_MS = 2000


def window_start(arrival: Column, window_ms: int | Column) -> Column:
    """Epoch-aligned start of the half-open window holding ``arrival``."""
    w = window_ms if isinstance(window_ms, Column) else F.lit(window_ms)
    return arrival - F.pmod(arrival, w)


def winner_order() -> Column:
    """Sort key whose maximum is the winning message.

    Arrival, partition and offset are never negative, so negating them turns
    "earliest first" into "greatest first" inside one struct comparison.
    """
    return F.struct(
        F.col("timestamp"),
        -F.col("arrival_ms"),
        -F.col("partition").cast("bigint"),
        -F.col("offset"),
    )


def last_arrival_order() -> Column:
    """Sort key whose maximum is the last message to arrive."""
    return F.struct(F.col("arrival_ms"), F.col("partition"), F.col("offset"))


def keyed_tumbling_window(messages: DataFrame, window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Assign each message to its id's epoch-aligned arrival window."""
    start = window_start(F.col("arrival_ms"), window_ms)
    return messages.select(
        "id", "partition", "offset", "arrival_ms",
        start.alias("window_start_ms"),
        (start + F.lit(window_ms)).alias("window_end_ms"),
    )


def latest_per_key(messages: DataFrame, keys: Sequence[str] = ("id",),
                   fields: Sequence[str] = DECODED_FIELDS) -> DataFrame:
    """The winning message per key.

    ``max_by`` is combined map-side before the shuffle, so a hot key costs one
    row per input partition, and identical record copies need no removal:
    the arg-max of a set with copies is the same row.
    """
    payload = F.struct(*[F.col(f) for f in fields if f not in keys])
    won = messages.groupBy(*keys).agg(F.max_by(payload, winner_order()).alias("_w"))
    return won.select(*keys, "_w.*").select(*fields)


def debounce(messages: DataFrame, window_ms: int = DEFAULT_WINDOW_MS,
             count_messages: bool = True, time_col: str = "arrival_ms",
             extra: tuple[str, ...] = ()) -> DataFrame:
    """One message per id and arrival window: the one with the greatest timestamp.

    ``messages`` may hold identical copies of a record (with a ``topic``
    column).  Copies cannot change an arg-max, so without counts the arg-max
    is combined map-side before the one shuffle on (id, window): a burst of
    one id shrinks to one row per input partition.  When panes are counted,
    rows are shuffled once on (id, window) and a hash ``distinct`` drops
    copies inside that partitioning (a copy always falls in the same pane),
    so the dedupe and the arg-max share the one exchange.
    Output: the winner's fields, ``window_start_ms`` and ``messages``
    (records in the pane).
    ``time_col`` picks the window (arrival by default); ``extra`` columns are
    carried with the winner.
    """
    start = window_start(F.col(time_col), window_ms)
    panes = messages.withColumn("window_start_ms", start)
    keys = ["id", "window_start_ms"]
    if count_messages and "topic" in messages.columns:
        panes = panes.repartition(*keys).distinct()
    payload = F.struct(*[F.col(f) for f in DECODED_FIELDS if f != "id"], *extra)
    aggs = [F.max_by(payload, winner_order()).alias("_w")]
    if count_messages:
        aggs.append(F.count(F.lit(1)).alias("messages"))
    won = panes.groupBy(*keys).agg(*aggs)
    cols = ["id", "_w.timestamp", "_w.data", "_w.processingTimestamp", "_w.enrichmentData",
            "window_start_ms", "_w.partition", "_w.offset", "_w.arrival_ms"]
    cols += [f"_w.{c}" for c in extra]
    if count_messages:
        cols.append("messages")
    return won.select(*cols)


def pane_summaries(messages: DataFrame, window_ms: int = DEFAULT_WINDOW_MS,
                   tasks: int | None = None) -> DataFrame:
    """Per (id, window): winner, last arrival, message count and tie facts.

    Used by the pane reports (bursts, ties, late winners).  Both aggregation
    levels group by keys that start with (id, window), so they reuse the one
    exchange on (id, window); nothing collects a pane's rows into a list.
    ``tasks`` share the panes; by default the session's settings decide.
    """
    start = window_start(F.col("arrival_ms"), window_ms)
    keys = ["id", "window_start_ms"]
    panes = messages.select("id", "timestamp", "arrival_ms", "partition", "offset",
                            *(["topic"] if "topic" in messages.columns else []),
                            start.alias("window_start_ms")).repartition(*[tasks] * bool(tasks), *keys)
    if "topic" in messages.columns:
        panes = panes.distinct()
    first_of_ts = F.min(F.struct("arrival_ms", "partition", "offset"))
    last = F.max(F.struct("arrival_ms", "partition", "offset", "timestamp"))
    per_ts = panes.groupBy(*keys, "timestamp").agg(
        F.count(F.lit(1)).alias("n"), first_of_ts.alias("first"), last.alias("last"))
    top = F.struct("timestamp", "n", "first")
    return per_ts.groupBy(*keys).agg(
        F.sum("n").alias("messages"),
        F.count(F.lit(1)).alias("distinct_timestamps"),
        F.max(top).alias("top"),
        F.max("last").alias("last"),
    ).select(
        *keys, "messages", "distinct_timestamps",
        F.col("top.timestamp").alias("winner_timestamp"),
        F.col("top.n").alias("tied"),
        F.col("top.first.partition").alias("winner_partition"),
        F.col("top.first.offset").alias("winner_offset"),
        F.col("last.partition").alias("last_partition"),
        F.col("last.offset").alias("last_offset"),
        F.col("last.timestamp").alias("last_timestamp"),
    )


def stamp_processing_time(messages: DataFrame, clock: Column | int | None = None) -> DataFrame:
    """Overwrite ``processingTimestamp`` with the clock and clear ``enrichmentData``.

    ``clock`` is epoch milliseconds: a number, a column (such as the window
    end for a replayable result) or, by default, the current time.
    """
    if clock is None:
        clock_col = F.unix_millis(F.current_timestamp())
    elif isinstance(clock, Column):
        clock_col = clock
    else:
        clock_col = F.lit(int(clock))
    return messages.withColumns({
        "processingTimestamp": clock_col.cast("bigint"),
        "enrichmentData": F.lit(None).cast("string"),
    })
