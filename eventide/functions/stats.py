"""Exact order statistics that scale: percentiles from value histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SCALE = 10000
# Width of the value ranges that are ordered on their own.
CHUNK = 1 << 16


def nearest_rank_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                             quantiles: dict[str, float]) -> DataFrame:
    """Per group: count, the given percentiles, min and max of ``value_col``.

    A percentile q is the smallest value such that at least a fraction q of
    the group's values are at or below it.  Values are first counted per
    (group, value), a map-side-combined aggregate, so the running sum walks
    one row per distinct value rather than one per input row.  It runs within
    ranges of ``CHUNK`` values; what lies before a range comes from one summary row
    a range, so a large group is not ordered in one task.  Comparisons are done in
    integers to avoid rounding at the boundary.
    """
    g = list(group_cols)
    hist = df.groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_chunk", F.floor(F.col(value_col) / CHUNK))
    before = Window.partitionBy(*g).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = hist.groupBy(*g, "_chunk").agg(F.sum("_n").alias("_in")).select(
        *[F.col(c).alias(f"_of_{c}") for c in [*g, "_chunk"]],
        F.coalesce(F.sum("_in").over(before), F.lit(0)).alias("_before"),
        F.sum("_in").over(Window.partitionBy(*g)).alias("_total"))
    upto = Window.partitionBy(*g, "_chunk").orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hist = (hist.withColumn("_cum", F.sum("_n").over(upto))
            .join(chunks, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*g, "_chunk"]])
            .withColumn("_cum", F.col("_cum") + F.col("_before")))
    aggs = [F.sum("_n").alias("count")]
    for name, q in quantiles.items():
        qi = int(round(q * _SCALE))
        reached = F.col("_cum") * F.lit(_SCALE) >= F.lit(qi) * F.col("_total")
        aggs.append(F.min(F.when(reached, F.col(value_col))).alias(name))
    aggs += [F.min(value_col).alias("min"), F.max(value_col).alias("max")]
    return hist.groupBy(*g).agg(*aggs)
