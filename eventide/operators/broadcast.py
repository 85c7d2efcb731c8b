"""Broadcast joins only for sides whose measured size is under a limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Measured lookup sides at or below this many bytes are broadcast.
DEFAULT_BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024


def measured_bytes(df: DataFrame) -> int:
    """Exact payload size of a DataFrame: bytes of every value plus 16 per field."""
    cols = df.columns
    size = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + F.lit(16))
               for c in cols)
    row = df.agg(F.sum(size).alias("b")).first()
    return int(row["b"] or 0)


def broadcast_if_small(df: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the measured size is within the limit."""
    return F.broadcast(df) if measured_bytes(df) <= limit_bytes else df
