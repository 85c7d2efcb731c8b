"""Decoding records into typed messages, with strict and quarantine modes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.codec import decode_value
from eventide.schema import DECODED_FIELDS, RECORD_KEY
from eventide.sources.records import arrival_ms


def classify_records(records: DataFrame, dedupe: bool = True,
                     extra: dict[str, Column] | None = None) -> DataFrame:
    """Decode every record once and say why it is invalid, if it is.

    The value is parsed map-side, before the shuffle that drops identical
    copies.  Columns: topic, partition, offset, arrival_ms, key, raw, reason
    and the five message fields.

    ``extra`` adds columns computed from the record (such as value sizes) to
    the same pass.

    Copies of a record are identical in every column, so dropping them is a
    ``distinct`` over the columns kept: a hash aggregate on those columns
    (``dropDuplicates`` on the key would keep ``first()`` of every other
    column, which needs a sort-based aggregate).  Callers that keep fewer
    columns call ``distinct`` after their own projection via ``_once``.
    """
    base = records.select("topic", "partition", "offset", "key", "value",
                          arrival_ms().alias("arrival_ms"),
                          *[c.alias(n) for n, c in (extra or {}).items()])
    out = decode_value(base).drop("value")
    return out.distinct() if dedupe else out


def _once(df: DataFrame, dedupe: bool) -> DataFrame:
    return df.distinct() if dedupe else df


def valid_messages(records: DataFrame, dedupe: bool = True, keep_topic: bool = False,
                   fields: Sequence[str] = DECODED_FIELDS) -> DataFrame:
    """Valid records as typed messages: the five fields, partition, offset, arrival_ms.

    ``fields`` names the columns that the caller needs, so that dropping
    copies does not shuffle the others; partition and offset always stay.

    With ``dedupe=False`` identical record copies stay in; callers whose
    result ignores copies (arg-max, distinct counts) or that drop them inside
    their own shuffle use it with ``keep_topic=True`` to save an exchange.
    """
    c = classify_records(records, dedupe=False).where(F.col("reason").isNull())
    needed = [f for f in DECODED_FIELDS if f in fields or f in RECORD_KEY]
    out = _once(c.select(*needed, "topic"), dedupe)
    return out if keep_topic else out.drop("topic")


def decode_with(records: DataFrame, *columns: str) -> DataFrame:
    """Valid messages, copies included, beside further columns of their records."""
    c = classify_records(records, dedupe=False, extra={name: F.col(name) for name in columns})
    return c.where(F.col("reason").isNull()).select(*DECODED_FIELDS, *columns)


def invalid_records(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Invalid records with the first reason they fail validation."""
    c = classify_records(records, dedupe=False).where(F.col("reason").isNotNull())
    cols = ["partition", "offset", "arrival_ms", "raw", "reason"]
    return _once(c.select(*cols, "topic"), dedupe).select(*cols)


def decode_strict(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decode every record; the first invalid record fails the job.

    The guard sits in a filter, which Catalyst cannot prune away, so any
    action over the result (even ``count()``) raises on a bad record.
    """
    guard = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(F.concat(
            F.lit("invalid record at partition "), F.col("partition").cast("string"),
            F.lit(" offset "), F.col("offset").cast("string"),
            F.lit(": "), F.col("reason"))),
    ).otherwise(F.lit(True))
    c = classify_records(records, dedupe=False).where(guard.cast("boolean"))
    return _once(c.select(*DECODED_FIELDS, "topic"), dedupe).select(*DECODED_FIELDS)


INVALID_FIELDS = ["partition", "offset", "arrival_ms", "raw", "reason"]


def split_by_validity(rows: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write classified rows once, split by validity; the valid ones, and the invalid ones with their reason.

    Both are read from their own part of the table, so nothing is decoded twice
    or held by the executors.
    """
    (rows.withColumn("valid", F.col("reason").isNull()).write.mode("overwrite").partitionBy("valid").parquet(path))
    # read from the top, so that a part without rows is an empty table
    written = rows.sparkSession.read.schema(
        T.StructType([*rows.schema, T.StructField("valid", T.BooleanType())])).parquet(path)
    return written.where("valid").drop("raw", "reason", "valid"), written.where("not valid").drop("valid")


def decoded_once(records: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """All records decoded into ``path``, each once: valid messages, and invalid records with their reason."""
    c = classify_records(records, dedupe=False).select(
        *DECODED_FIELDS, "topic", "reason", F.when(F.col("reason").isNotNull(), F.col("raw")).alias("raw"))
    valid, invalid = split_by_validity(c.distinct(), path)
    return valid.select(*DECODED_FIELDS), invalid.select(*INVALID_FIELDS)
