"""Reports whose output is not fixed row by row: checked by their properties."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.plans import reports


def test_forecast_covers_each_minute_once(spark, medium):
    rows = reports.arrival_rate_forecast(spark, medium).collect()
    minutes = [r.minute_of_day for r in rows]
    assert sorted(minutes) == list(range(1440))
    assert all(r.capacity_records >= r.peak_records for r in rows)
    assert all(0 <= r.days_seen <= 7 and (r.forecast_records > 0) == (r.days_seen > 0) for r in rows)
    days = {r.minute.date() for r in rows}
    assert len(days) == 1


def test_anomalies_score_against_own_history(spark, medium):
    rows = reports.key_activity_anomalies(spark, medium).collect()
    assert rows
    assert all(r.history_days >= 3 for r in rows)
    assert all(r.flagged == (r.score > 3.0) for r in rows)
    assert len({(r.id, r.day) for r in rows}) == len(rows)


def test_watermark_drops_fall_as_lateness_grows(spark, medium):
    rows = sorted(reports.watermark_drop_report(spark, medium).collect(), key=lambda r: r.lateness_ms)
    drops = [r.dropped for r in rows]
    assert drops == sorted(drops, reverse=True)
    assert all(0 <= r.dropped_share <= 1 for r in rows)
    assert reports.watermark_drop_report(spark, medium).where(F.col("messages") <= 0).count() == 0
