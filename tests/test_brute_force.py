"""Decoding jobs and reports agree with the plain-Python statement of the rules."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pytest

from conftest import normalize, rows_of, spark_rows
from eventide.plans import enrichment, reports, state
from brute_force import Topic, debounce, latest, nearest_rank, remote

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{request.param} tables not present")
    return folder, Topic(folder)


def _rows(dicts, columns):
    return rows_of(dicts, columns)


FIELDS = ["id", "timestamp", "data", "processingTimestamp", "enrichmentData",
          "partition", "offset", "arrival_ms"]


def test_debounce_enrich_job(spark, case):
    folder, ref = case
    got = enrichment.debounce_enrich_job(spark, folder)
    want = []
    for (id_, ws), (w, _) in debounce(ref.valid).items():
        entry = ref.lookup.get(id_)
        want.append({"id": id_, "timestamp": w["timestamp"], "data": w["data"],
                     "processingTimestamp": ws + 2000,
                     "enrichmentData": entry["enrichmentData"] if entry else None,
                     "window_start_ms": ws})
    assert spark_rows(got) == _rows(want, got.columns)


def test_enrich_lookup(spark, case):
    folder, ref = case
    got = enrichment.enrich_lookup(spark, folder)
    want = []
    for m in ref.valid:
        e = ref.lookup.get(m["id"])
        hit = e is not None and e["enrichmentData"] is not None
        want.append({**m, "enrichmentData": e["enrichmentData"] if hit else m["enrichmentData"],
                     "hit": hit})
    assert spark_rows(got) == _rows(want, got.columns)


def test_shared_lookup_job(spark, case):
    folder, _ = case
    alone = sorted(enrichment.enrich_remote_job(spark, folder).collect(), key=lambda r: (r.id, r.window_start_ms))
    want, last = [], None
    for r in alone:
        at, held = r.processingTimestamp, min(r.elapsed_ms, 10000)
        shared = last is not None and last[0] == r.id and at < last[1] + held
        started = last[1] if shared else at
        last = (r.id, started)
        want.append({**r.asDict(), "lookup_started_ms": started, "shared": shared, "wait_ms": started + held - at})
    got = enrichment.shared_lookup_job(spark, folder)
    assert spark_rows(got) == _rows(want, got.columns)
    assert any(r["shared"] for r in want)


def test_enrich_remote_job_and_budget_sweep(spark, case):
    folder, ref = case
    got = enrichment.enrich_remote_job(spark, folder)
    want = []
    for (id_, ws), (w, _) in debounce(ref.valid).items():
        attempts, ok, body, elapsed = remote(ref.replies.get(id_, {}))
        outcome = "timeout" if elapsed > 10000 else ("enriched" if ok else "fallback")
        want.append({"id": id_, "timestamp": w["timestamp"], "data": w["data"],
                     "processingTimestamp": ws + 2000,
                     "enrichmentData": body if outcome == "enriched" else None,
                     "window_start_ms": ws, "attempts": attempts, "elapsed_ms": elapsed,
                     "outcome": outcome})
    assert spark_rows(got) == _rows(want, got.columns)
    sweep = {r.retries: r for r in enrichment.retry_budget_sweep(spark, folder).collect()}
    for r in range(6):
        counts = Counter()
        sleep = 0
        for (id_, _), _w in debounce(ref.valid).items():
            attempts, ok, body, elapsed = remote(ref.replies.get(id_, {}), max_retries=r)
            counts["timeout" if elapsed > 10000 else ("enriched" if ok else "fallback")] += 1
            sleep += 1000 * (2 ** (attempts - 1) - 1)
        row = sweep[r]
        assert (row.enriched, row.fallback, row.timeout, row.total_sleep_ms) == (
            counts["enriched"], counts["fallback"], counts["timeout"], sleep)


def test_hot_keys_topk(spark, case):
    folder, ref = case
    got = reports.hot_keys_topk(spark, folder).collect()
    c = Counter(m["id"] for m in ref.valid)
    top = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [(r.rank, r.id, r.messages) for r in got] == [(i + 1, k, n) for i, (k, n) in enumerate(top)]


def test_sessions_and_quiet_runs(spark, case):
    folder, ref = case
    by_id = defaultdict(list)
    for m in ref.valid:
        by_id[m["id"]].append(m)
    sessions, runs = [], []
    for id_, ms in by_id.items():
        ms.sort(key=lambda m: (m["arrival_ms"], m["partition"], m["offset"]))
        cur = [ms[0]]
        for a, b in zip(ms, ms[1:]):
            if b["arrival_ms"] - a["arrival_ms"] > 1800000:
                sessions.append(cur)
                cur = []
            cur.append(b)
        sessions.append(cur)
        cur = [ms[0]]
        for a, b in zip(ms, ms[1:]):
            if b["arrival_ms"] - a["arrival_ms"] > 2000:
                runs.append(cur)
                cur = []
            cur.append(b)
        runs.append(cur)
    got = reports.sessionize_keys(spark, folder)
    want = [{"id": s[0]["id"], "session_start_ms": s[0]["arrival_ms"],
             "session_end_ms": s[-1]["arrival_ms"], "messages": len(s),
             "latest_timestamp": max(m["timestamp"] for m in s)} for s in sessions]
    assert spark_rows(got) == _rows(want, got.columns)
    got = reports.quiet_period_debounce(spark, folder)
    want = [{**r[-1], "run_start_ms": r[0]["arrival_ms"], "messages": len(r),
             "emit_ms": r[-1]["arrival_ms"] + 2000} for r in runs]
    assert spark_rows(got) == _rows(want, got.columns)


def test_sliding_window_counts(spark, case):
    folder, ref = case
    c = Counter()
    for m in ref.valid:
        s = m["arrival_ms"] - m["arrival_ms"] % 60000
        for k in range(10):
            c[(m["id"], s - k * 60000)] += 1
    got = reports.sliding_window_counts(spark, folder)
    want = [{"id": i, "window_start_ms": s, "window_end_ms": s + 600000, "messages": n}
            for (i, s), n in c.items()]
    assert spark_rows(got) == _rows(want, got.columns)


def test_pane_reports(spark, case):
    folder, ref = case
    panes = debounce(ref.valid)
    tied, late, bursts = [], [], []
    for (id_, ws), (w, ms) in panes.items():
        top = [m for m in ms if m["timestamp"] == w["timestamp"]]
        if len(top) >= 2:
            tied.append({"id": id_, "window_start_ms": ws, "timestamp": w["timestamp"],
                         "tied": len(top), "winner_partition": w["partition"],
                         "winner_offset": w["offset"]})
        last = max(ms, key=lambda m: (m["arrival_ms"], m["partition"], m["offset"]))
        if last is not w:
            late.append({"id": id_, "window_start_ms": ws, "winner_partition": w["partition"],
                         "winner_offset": w["offset"], "last_partition": last["partition"],
                         "last_offset": last["offset"], "winner_timestamp": w["timestamp"],
                         "last_timestamp": last["timestamp"]})
        if len(ms) >= 4:
            bursts.append({"id": id_, "window_start_ms": ws, "messages": len(ms),
                           "distinct_timestamps": len({m["timestamp"] for m in ms})})
    for fn, want in [(reports.tied_winners, tied), (reports.winner_not_last_arrival, late),
                     (reports.burst_keys, bursts)]:
        got = fn(spark, folder)
        assert spark_rows(got) == _rows(want, got.columns), fn.__name__


def test_delay_reports(spark, case):
    folder, ref = case
    by_hour = defaultdict(list)
    for m in ref.valid:
        by_hour[m["arrival_ms"] // 3600000].append(m["arrival_ms"] - m["timestamp"])
    got = {int(r.hour.replace(tzinfo=__import__("datetime").timezone.utc).timestamp()) // 3600: r
           for r in reports.arrival_delay_stats(spark, folder).collect()}
    assert set(got) == set(by_hour)
    for h, ds in by_hour.items():
        r = got[h]
        assert (r.messages, r.p50, r.p95, r.p99, r.min, r.max, r.late) == (
            len(ds), nearest_rank(ds, 0.5), nearest_rank(ds, 0.95), nearest_rank(ds, 0.99),
            min(ds), max(ds), sum(1 for d in ds if d > 600000))
    late = reports.late_messages(spark, folder)
    want = [{**m, "delay_ms": m["arrival_ms"] - m["timestamp"]} for m in ref.valid
            if m["arrival_ms"] - m["timestamp"] > 600000]
    assert spark_rows(late) == _rows(want, late.columns)
    fut = reports.future_timestamps(spark, folder)
    want = [{**m, "ahead_ms": m["timestamp"] - m["arrival_ms"]} for m in ref.valid
            if m["timestamp"] > m["arrival_ms"] + 60000]
    assert spark_rows(fut) == _rows(want, fut.columns)
    sec = reports.seconds_not_millis(spark, folder)
    want = [{**m, "corrected_ms": m["timestamp"] * 1000} for m in ref.valid
            if abs(m["timestamp"] * 1000 - m["arrival_ms"]) <= 86400000
            and abs(m["timestamp"] - m["arrival_ms"]) > 86400000]
    assert spark_rows(sec) == _rows(want, sec.columns)


def test_tune_window_size_is_smallest_qualifying(spark, case):
    folder, ref = case
    n = len(ref.valid)
    row = reports.tune_window_size(spark, folder).first()

    def kept(w):
        return len({(m["id"], m["arrival_ms"] // w) for m in ref.valid}) / n

    if row.window_ms is None:
        assert all(kept(w) > 0.8 for w in range(500, 3600001, 500))
    else:
        assert kept(row.window_ms) == pytest.approx(row.kept_ratio)
        assert row.kept_ratio <= 0.8
        assert all(kept(w) > 0.8 for w in range(500, row.window_ms, 500))


def test_approximations_within_bounds(spark, case):
    folder, ref = case
    n = len(ref.valid)
    exact = Counter(m["id"] for m in ref.valid)
    hh = {r.id: r.approx_messages for r in reports.approx_heavy_hitters(spark, folder).collect()}
    for i, c in exact.items():
        if c >= 0.01 * n:
            assert i in hh
    for i, c in hh.items():
        assert exact[i] >= 0.005 * n and abs(c - exact[i]) <= 0.005 * n
    delays = sorted(m["arrival_ms"] - m["timestamp"] for m in ref.valid)
    for r in reports.approx_delay_quantiles(spark, folder).collect():
        rank = sum(1 for d in delays if d <= r.approx_delay_ms) / n
        assert abs(rank - r.q) <= 0.01
    per_day = defaultdict(set)
    for m in ref.valid:
        per_day[m["arrival_ms"] // 86400000].add(m["id"])
    for r in reports.approx_distinct_ids_per_day(spark, folder).collect():
        d = (r.day - __import__("datetime").date(1970, 1, 1)).days
        assert abs(r.approx_ids - len(per_day[d])) <= 0.05 * len(per_day[d])


def test_sample_by_key_keeps_whole_ids(spark, case):
    folder, ref = case
    got = reports.sample_by_key(spark, folder).collect()
    kept = {r.id for r in got}
    per_id = Counter(m["id"] for m in ref.valid)
    assert Counter(r.id for r in got) == Counter({i: per_id[i] for i in kept})
    again = {r.id for r in reports.sample_by_key(spark, folder).collect()}
    assert again == kept


def test_latest_state_tables_equal_latest_per_key(spark, case):
    folder, ref = case
    want = _rows(list(latest(ref.valid).values()), FIELDS)
    got = state.upsert_latest_state(spark, folder)
    assert spark_rows(got.select(*FIELDS)) == want


def test_small_fixture_rows_normalize():
    assert normalize(1.0) == 1.0


def test_quarantine_reason_summary(spark, case):
    folder, ref = case
    all_day = Counter(r["arrival_ms"] // 86400000 for r in ref.valid + ref.invalid)
    bad = Counter((r["arrival_ms"] // 86400000, r["reason"]) for r in ref.invalid)
    got = {((r.day - __import__("datetime").date(1970, 1, 1)).days, r.reason): (r.records, r.share_of_day)
           for r in reports.quarantine_reason_summary(spark, folder).collect()}
    assert set(got) == set(bad)
    for k, n in bad.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(n / all_day[k[0]])


def test_watermark_drop_report(spark, case):
    folder, ref = case
    ordered = sorted(ref.valid, key=lambda m: (m["arrival_ms"], m["partition"], m["offset"]))
    behind, top = [], None
    for m in ordered:
        behind.append(None if top is None else top - m["timestamp"])
        top = m["timestamp"] if top is None else max(top, m["timestamp"])
    for r in reports.watermark_drop_report(spark, folder).collect():
        assert r.messages == len(ordered)
        assert r.dropped == sum(1 for b in behind if b is not None and b > r.lateness_ms)


def _day(ms):
    return ms // 86400000


def test_daily_job_reports(spark, case):
    folder, ref = case
    panes = debounce(ref.valid)
    cov, lat = defaultdict(lambda: [0, 0]), defaultdict(list)
    for (id_, ws), (w, _) in panes.items():
        e = ref.lookup.get(id_)
        cov[_day(ws)][0] += 1
        cov[_day(ws)][1] += e is not None and e["enrichmentData"] is not None
        lat[_day(ws)].append(ws + 2000 - w["timestamp"])
    epoch = __import__("datetime").date(1970, 1, 1)
    got = {(r.day - epoch).days: (r.rows, r.enriched, r.missed)
           for r in enrichment.enrichment_coverage(spark, folder).collect()}
    assert got == {d: (a, b, a - b) for d, (a, b) in cov.items()}
    got = {(r.day - epoch).days: (r.rows, r.p50, r.p95, r.p99, r.max)
           for r in reports.end_to_end_latency(spark, folder).collect()}
    assert got == {d: (len(v), nearest_rank(v, .5), nearest_rank(v, .95), nearest_rank(v, .99), max(v))
                   for d, v in lat.items()}
    red = defaultdict(lambda: [0, 0, set()])
    for (id_, ws), (w, ms) in panes.items():
        red[_day(ws)][0] += len(ms)
        red[_day(ws)][1] += 1
        red[_day(ws)][2].add(id_)
    got = {(r.day - epoch).days: (r.messages_in, r.rows_out, r.ids)
           for r in reports.debounce_reduction(spark, folder).collect()}
    assert got == {d: (a, b, len(c)) for d, (a, b, c) in red.items()}


def test_record_size_reports(spark, case):
    folder, ref = case
    valid = {(m["partition"], m["offset"]): m for m in ref.valid}
    days = defaultdict(list)
    minutes = defaultdict(lambda: [0, 0, 0])
    for r in ref.records:
        arrival = int(r["timestamp"].timestamp() * 1000)
        m = valid.get((r["partition"], r["offset"]))
        if r["value"] is not None:
            days[_day(arrival)].append((len(r["value"]), None if m is None or m["data"] is None
                                        else len(m["data"])))
        k = minutes[arrival // 60000]
        k[0] += 1
        k[1] += m is not None
        k[2] += len(r["value"]) if r["value"] is not None else 0
    epoch = __import__("datetime").date(1970, 1, 1)
    got = {(r.day - epoch).days: (r.records, round(r.avg_value_bytes, 6), r.max_value_bytes,
                                  r.long_values, r.max_data_chars)
           for r in reports.payload_size_stats(spark, folder).collect()}
    want = {}
    for d, v in days.items():
        chars = [c for _, c in v if c is not None]
        want[d] = (len(v), round(sum(b for b, _ in v) / len(v), 6), max(b for b, _ in v),
                   sum(1 for b, _ in v if b > 1024), max(chars) if chars else None)
    assert got == want
    got = {int(r.minute.replace(tzinfo=__import__("datetime").timezone.utc).timestamp()) // 60:
           (r.records, r.valid, r.invalid, r.bytes)
           for r in reports.per_minute_throughput(spark, folder).collect()}
    assert got == {k: (a, b, a - b, c) for k, (a, b, c) in minutes.items()}


def test_remote_lookup_rows(spark, case):
    folder, ref = case
    fb, conc = [], []
    for m in ref.valid:
        attempts, ok, body, elapsed = remote(ref.replies.get(m["id"], {}))
        fb.append({**m, "enrichmentData": body if ok else m["enrichmentData"],
                   "attempts": attempts, "succeeded": ok})
        outcome = "timeout" if elapsed > 10000 else ("enriched" if ok else "fallback")
        conc.append({**m, "enrichmentData": body if outcome == "enriched" else m["enrichmentData"],
                     "attempts": attempts, "elapsed_ms": elapsed, "outcome": outcome})
    got = enrichment.enrich_retry_fallback(spark, folder)
    assert spark_rows(got) == _rows(fb, got.columns)
    got = enrichment.enrich_concurrent(spark, folder)
    assert spark_rows(got) == _rows(conc, got.columns)


def test_day_and_hour_buckets_ignore_session_time_zone(spark, case):
    folder, _ = case
    fns = [reports.arrival_delay_stats, reports.payload_size_stats, reports.per_minute_throughput,
           reports.debounce_reduction, reports.quarantine_reason_summary,
           reports.arrival_rate_forecast, enrichment.enrichment_coverage]
    before = [spark_rows(f(spark, folder)) for f in fns]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = [spark_rows(f(spark, folder)) for f in fns]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
