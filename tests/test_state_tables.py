"""Tables that are changed in place: what is written, kept and removed."""

from __future__ import annotations

import os

import pytest

from conftest import spark_rows
from eventide.plans import enrichment, state
from eventide.plans.tables import Tables
from eventide.session import scratch_path
from eventide.sources.keyed_table import KeyedTable


def buckets_written(path):
    """Bucket folders that still exist, by the change that wrote them."""
    return {v: sorted(d for d in os.listdir(f"{path}/rows/{v}") if d.startswith("bucket="))
            for v in os.listdir(f"{path}/rows")}


def test_a_change_writes_only_its_buckets(spark, tmp_path):
    path = str(tmp_path / "table")
    table = KeyedTable(spark, path, "id string, n int", buckets=8)
    assert table.read().count() == 0
    rows = lambda n, ids: spark.createDataFrame([(f"k{i}", n) for i in ids], "id string, n int")
    table.upsert(rows(1, range(100)))
    table.upsert(rows(2, [5]))
    written = buckets_written(path)
    assert len(written["1"]) == 8 and len(written["2"]) == 1
    table.upsert(rows(3, [5]))
    # the files that change 2 replaced are gone, and those of change 2 stay for its readers
    assert [len(buckets_written(path)[v]) for v in "123"] == [7, 1, 1]
    table.upsert(rows(3, []))
    assert table.version() == 3
    later = KeyedTable(spark, path, "id string, n int", buckets=99)
    later.upsert(rows(4, [7, 200]))
    assert {r.id: r.n for r in later.read().collect()} == {**{f"k{i}": 1 for i in range(100)}, "k5": 3, "k7": 4, "k200": 4}


def test_a_change_without_its_manifest_does_not_count(spark, tmp_path):
    path = str(tmp_path / "table")
    table = KeyedTable(spark, path, "id string, n int", buckets=2)
    table.upsert(spark.createDataFrame([("a", 1)], "id string, n int"))
    spark.range(1).write.parquet(f"{path}/rows/2/bucket=0")
    os.makedirs(f"{path}/manifest/2")
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]
    table.upsert(spark.createDataFrame([("b", 2)], "id string, n int"))
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 1), ("b", 2)]


@pytest.fixture
def halves(spark, small):
    """The topic in two folders: the first days and the last ones, with the lookup table."""
    base = scratch_path(spark, "halves")
    t = Tables(spark, small)
    for name, part in (("first", "timestamp < '2026-03-05'"), ("last", "timestamp >= '2026-03-05'")):
        t.raw_records().where(part).write.parquet(f"{base}/{name}/topic_records.parquet")
        t.lookup().write.parquet(f"{base}/{name}/lookup_entries.parquet")
    return f"{base}/first", f"{base}/last"


def test_history_of_states(spark, small, halves):
    want, last = [], {}
    for r in sorted(enrichment.debounce_enrich_job(spark, small).collect(), key=lambda r: (r.id, r.window_start_ms)):
        held = last.get(r.id)
        if held is None or r.timestamp > held["timestamp"]:
            if held is not None:
                held["valid_to_ms"] = r.processingTimestamp
            last[r.id] = {"id": r.id, "version": held["version"] + 1 if held else 1, "timestamp": r.timestamp,
                          "data": r.data, "enrichmentData": r.enrichmentData, "valid_from_ms": r.processingTimestamp,
                          "valid_to_ms": None}
            want.append(last[r.id])
    got = state.output_state_history(spark, small)
    assert spark_rows(got) == spark_rows(spark.createDataFrame(want, state.HISTORY_SCHEMA))
    assert any(r["version"] > 5 for r in want)
    path = scratch_path(spark, "history")
    for folder in (halves[0], halves[0], halves[1], halves[1]):
        parts = state.output_state_history(spark, folder, path)
    assert spark_rows(parts) == spark_rows(got)
