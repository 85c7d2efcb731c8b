"""Synthetic activity records for load tests, generated on the executors.

Row ``n`` becomes the message ``{"id": "user_<k>", "timestamp": <ms>, "data":
"Event data <j>"}`` with ``k`` in 1..ids and ``j`` in 1..payloads drawn from a
seeded MD5 of the row number, so any engine can reproduce the draw.  Arrival
advances ``interval_ms`` per row from ``start_ms``.  The output has the broker
record layout, spread over ``partitions`` partitions in row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def seeded_draw(n: Column, seed: int, label: str, modulus: int) -> Column:
    """A uniform integer in 1..modulus from the first 32 bits of md5('<seed>:<label>:<n>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{label}:"), n.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(modulus) + F.lit(1)


def generate_events(spark: SparkSession, rows: int, seed: int = 42, ids: int = 100000,
                    payloads: int = 1000, start_ms: int = 1772409600000, interval_ms: int = 1000,
                    partitions: int = 1, topic: str = "acct.activity.raw") -> DataFrame:
    """``rows`` synthetic records in the broker layout, generated in parallel from ``spark.range``."""
    n = F.col("id")
    ts = F.lit(start_ms) + n * F.lit(interval_ms)
    value = F.to_json(F.struct(
        F.concat(F.lit("user_"), seeded_draw(n, seed, "id", ids).cast("string")).alias("id"),
        ts.alias("timestamp"),
        F.concat(F.lit("Event data "), seeded_draw(n, seed, "data", payloads).cast("string")).alias("data"),
    ))
    part = (n % F.lit(partitions)).cast("int")
    return spark.range(rows).select(
        F.lit(None).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        part.alias("partition"),
        (n / F.lit(partitions)).cast("bigint").alias("offset"),
        F.timestamp_millis(ts).alias("timestamp"),
        F.lit(1).alias("timestampType"),
    )
