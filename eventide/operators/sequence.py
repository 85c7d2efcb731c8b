"""Ordered-sequence primitives that stay parallel when one key holds most rows.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task.  Here rows are also split by a chunk column that grows with the
order (an offset range, a day): the window runs per (key, chunk), and only
one summary row per (key, chunk) is ordered per key to link neighbouring
chunks.  The per-key work is then bounded by the number of chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.broadcast import broadcast_if_small


def previous_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      chunk: Column, values: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<value>`` columns: the values of the row just before, per key.

    ``chunk`` must not decrease along ``order`` within a key.  Rows are
    ordered by ``order``; ties in ``order`` must not occur.
    """
    k = list(keys)
    d = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*k, "_chunk").orderBy(*order)
    d = d.withColumn("_rn", F.row_number().over(w))
    for v in values:
        d = d.withColumn(prefix + v, F.lag(v).over(w))
    carried = list(order) + [v for v in values if v not in order]
    if len(carried) == 1:
        # One column: a plain max, which aggregates by hash.
        last = d.groupBy(*k, "_chunk").agg(F.struct(F.max(carried[0]).alias(carried[0])).alias("_last"))
    else:
        last = d.groupBy(*k, "_chunk").agg(F.max(F.struct(*carried)).alias("_last"))
    wc = Window.partitionBy(*k).orderBy("_chunk")
    last = last.withColumn("_prev_last", F.lag("_last").over(wc)).drop("_last")
    d = d.join(last, k + ["_chunk"], "left")
    for v in values:
        d = d.withColumn(prefix + v, F.when(F.col("_rn") == 1, F.col(f"_prev_last.{v}"))
                         .otherwise(F.col(prefix + v)))
    return d.drop("_chunk", "_rn", "_prev_last")


def count_at_or_above(points: DataFrame, markers: DataFrame, keys: Sequence[str], pos: str,
                      at: str, chunk_size: int = 1 << 20) -> DataFrame:
    """For each marker row, how many ``points`` of its key have ``pos >= marker.at``.

    ``points`` must be distinct on (keys, pos).  Points are counted per
    chunk; a marker's count is the points of later chunks (a running sum over
    chunk counts and markers, one row each) plus the points of its own chunk
    at or above it (an equi-join on the chunk, so a marker meets at most one
    chunk of points).  Adds ``count`` to ``markers``.
    """
    k = list(keys)
    pc = points.withColumn("_chunk", F.floor(F.col(pos) / F.lit(chunk_size)))
    per_chunk = pc.groupBy(*k, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    # equal markers have equal counts, so a marker is known by its content
    m = markers.withColumn("_mid", F.xxhash64(*markers.columns)) \
        .withColumn("_chunk", F.floor(F.col(at) / F.lit(chunk_size)))
    u = (per_chunk.select(*k, "_chunk", F.lit(1).alias("_kind"), "_n",
                          F.lit(None).cast("bigint").alias("_mid"))
         .unionByName(m.select(*k, "_chunk", F.lit(0).alias("_kind"),
                               F.lit(0).cast("bigint").alias("_n"), "_mid")))
    w = Window.partitionBy(*k).orderBy("_chunk", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    u = (u.withColumn("_before", F.sum("_n").over(w))
         .withColumn("_total", F.sum("_n").over(Window.partitionBy(*k))))
    later = u.where(F.col("_kind") == 0).select("_mid", (F.col("_total") - F.col("_before"))
                                                  .alias("_after_chunks_start")).distinct()
    own = (broadcast_if_small(m.select(*k, "_chunk", "_mid", at).distinct())
           .join(pc.select(*k, "_chunk", pos), k + ["_chunk"])
           .where(F.col(pos) < F.col(at))
           .groupBy("_mid").agg(F.count(F.lit(1)).alias("_below")))
    out = (m.join(later, "_mid", "left").join(own, "_mid", "left")
           .withColumn("count", F.coalesce(F.col("_after_chunks_start"), F.lit(0))
                       - F.coalesce(F.col("_below"), F.lit(0))))
    return out.drop("_mid", "_chunk", "_after_chunks_start", "_below")


def running_max_before(df: DataFrame, order: Sequence[str], chunk: Column, value: str,
                       out: str = "max_before") -> DataFrame:
    """Add the maximum of ``value`` over all rows strictly before each row in ``order``.

    The order is global (no key), so rows are split by a chunk column that
    grows with the order: each chunk's rows see the running maximum inside
    the chunk, plus the maximum of all earlier chunks, computed from one
    summary row per chunk.
    """
    d = df.withColumn("_chunk", chunk)
    per_chunk = d.groupBy("_chunk").agg(F.max(value).alias("_cmax"))
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.withColumn("_prior", F.max("_cmax").over(earlier)).drop("_cmax")
    inside = Window.partitionBy("_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_inside", F.max(value).over(inside))
    d = d.join(broadcast_if_small(per_chunk), "_chunk", "left")
    return d.withColumn(out, F.greatest("_prior", "_inside")).drop("_chunk", "_prior", "_inside")
