"""Follow-up jobs against plain-Python statements of what they return."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pytest
from conftest import spark_rows
from eventide.functions.stats import nearest_rank_percentiles
from eventide.operators import enrich
from eventide.plans import enrichment, offsets, reports, state
from eventide.plans.tables import Tables
from eventide.session import scratch_path
from eventide.sources import records
from pyspark.sql import functions as F


def test_archive_rerun_replaces_only_its_days(spark, small):
    base = scratch_path(spark, "archive-rerun")
    whole = state.archive_by_day(spark, small, f"{base}/archive", f"{base}/quarantine")
    before = {r.day: r["count"] for r in whole.groupBy("day").count().collect()}
    day = sorted(before)[2]
    one_day = Tables(spark, small).raw_records().where(F.to_date("timestamp") == F.lit(day)).where("partition % 2 = 0")
    one_day.write.parquet(f"{base}/part/topic_records.parquet")
    again = state.archive_by_day(spark, f"{base}/part", f"{base}/archive", f"{base}/quarantine")
    after = {r.day: r["count"] for r in again.groupBy("day").count().collect()}
    assert 0 < after.pop(day) < before.pop(day) and after == before


def test_retry_outcomes_add_up(spark, small):
    rows = enrichment.enrich_remote_job(spark, small).collect()
    want = defaultdict(int)
    for r in rows:
        want[r.outcome, r.attempts] += 1
    got = enrichment.retry_outcome_summary(spark, small).collect()
    assert {(r.outcome, r.attempts): r.rows for r in got} == want
    assert all(abs(r.share - r.rows / len(rows)) < 1e-9 for r in got)


def test_records_are_dealt_to_tasks_of_bounded_size(spark, small, monkeypatch):
    """More records make more tasks, not larger ones, and copies of a record meet in one."""
    monkeypatch.setattr(records, "TASK_RECORDS", 50)
    t = Tables(spark, small)
    dealt = t.keyed_records().select("*", F.spark_partition_id().alias("task"))
    sizes = [r["count"] for r in dealt.groupBy("task").count().collect()]
    assert t.tasks >= sum(sizes) / 50 and max(sizes) < 150
    assert dealt.groupBy("topic", "partition", "offset").agg(F.count_distinct("task").alias("n")).where("n > 1").isEmpty()


def test_percentiles_order_ranges_of_values_on_their_own(spark):
    """A group's values are ordered range by range, and the ranges add up to the exact percentiles."""
    rows = spark.range(2000).selectExpr("if(id % 2 = 0, 'a', null) kind", "(id div 2) * 1000 - 300000 took")
    p = nearest_rank_percentiles(rows, ["kind"], "took", {"p50": 0.5, "p95": 0.95})
    assert {(r["kind"], r["count"], r.p50, r.p95, r.min, r.max) for r in p.collect()} == {
        (kind, 1000, 199000, 649000, -300000, 699000) for kind in ("a", None)}
    plan = p._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"windowspecdefinition\(kind#\d+, _chunk#\d+L?, took#", plan)


@pytest.mark.parametrize("query", [enrichment.enrich_remote_job,
    enrichment.retry_outcome_summary, enrichment.shared_lookup_job])
def test_lookups_in_rounds_change_no_result(spark, small, monkeypatch, query):
    """However few rows a lookup task may take at once, the job and its reports come out the same."""
    at_once = spark_rows(query(spark, small))
    waiting = []
    monkeypatch.setattr(enrich, "scratch_path", lambda *a: waiting.append(scratch_path(*a)) or waiting[-1])
    monkeypatch.setattr(enrich, "ROUND_ROWS", 200)
    assert spark_rows(query(spark, small)) == at_once
    assert len(waiting) == 1


@pytest.mark.parametrize("query", [reports.burst_keys,
    reports.quarantine_reason_summary, reports.debounce_reduction, reports.debounce_window_sweep,
    reports.tune_window_size, offsets.redelivered_values])
def test_more_tasks_change_no_result(spark, small, monkeypatch, query):
    """Reports that drop copies come out the same however many tasks share the records."""
    few = spark_rows(query(spark, small))
    monkeypatch.setattr(records, "TASK_RECORDS", 100)
    assert Tables(spark, small).tasks > 20 and spark_rows(query(spark, small)) == few
