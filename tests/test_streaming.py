"""Streams over the landed topic end where the batch jobs end, however the input is split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import spark_rows
from eventide.plans import enrichment, job
from eventide.plans.tables import Tables
from eventide.session import scratch_path
from eventide.streaming.window_job import StreamJob, batch_log, kafka_reads


@pytest.fixture(scope="module")
def batch_job(spark, small):
    return spark_rows(enrichment.debounce_enrich_job(spark, small))


def table_job(spark, small, source, work, **settings):
    """The streaming job with the lookup table, from ``source`` into ``work``."""
    return StreamJob(spark, job.load_settings(overrides={
        "source_path": source, "enrichment_lookup_path": Tables(spark, small).path("lookup_entries"), **settings}), work)


def test_partition_read_late_loses_nothing(spark, small, batch_job):
    work = scratch_path(spark, "slow-partition")
    records = Tables(spark, small).raw_records()
    week = 8 * 86400
    for name, part in [("fast", F.col("partition") % 2 == 0), ("slow", F.col("partition") % 2 == 1)]:
        records.where(part).write.parquet(f"{work}/source/{name}")
        run = table_job(spark, small, f"{work}/source/*", f"{work}/job", source_lateness_seconds=week)
        run.run_available()
    run.flush()
    assert spark_rows(run.rows().select(*job.JOB_COLUMNS)) == batch_job


def test_offsets_read_by_each_micro_batch(spark, tmp_path):
    (tmp_path / "offsets").mkdir()
    for n, (mark, ends) in enumerate([(0, '{"t":{"0":5,"1":2}}'), (70, '{"t":{"0":5,"1":9}}')]):
        (tmp_path / "offsets" / str(n)).write_text(f'v1\n{{"batchWatermarkMs":{mark}}}\n{ends}')
    got = kafka_reads(batch_log(spark, str(tmp_path))).collect()
    assert sorted(map(tuple, got)) == [("t", 0, 0, 5, 0), ("t", 1, 0, 2, 0), ("t", 1, 2, 9, 70)]
