"""Enrichment reports on small tables built here."""

from __future__ import annotations

import datetime as dt
import json

from eventide.plans import enrichment
from eventide.schema import LOOKUP_SCHEMA, RECORD_SCHEMA

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_an_entry_of_the_same_id_is_no_variant(spark, tmp_path):
    ids = ["only its own empty entry", "Cased", "spaced", "unknown", "found"]
    values = [json.dumps({"id": i, "timestamp": 1, "data": None}).encode() for i in ids]
    spark.createDataFrame([(None, v, "t", 0, n, T0, 1) for n, v in enumerate(values)], RECORD_SCHEMA).write.parquet(
        str(tmp_path / "topic_records.parquet"))
    entries = [("only its own empty entry", None), ("cased", "x"), ("spaced", None), (" spaced", None), ("found", "x")]
    spark.createDataFrame([(i, v, T0) for i, v in entries], LOOKUP_SCHEMA).write.parquet(
        str(tmp_path / "lookup_entries.parquet"))
    got = {r.id: r.variant_hit for r in enrichment.enrichment_misses(spark, str(tmp_path)).collect()}
    assert got == {"only its own empty entry": False, "Cased": True, "spaced": True, "unknown": False}
