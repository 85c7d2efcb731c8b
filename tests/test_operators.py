"""Operators on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
import sys
import threading
import time

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from eventide.functions.codec import is_json_columns, tolerate_repeated_keys
from eventide.operators import decode as dec
from eventide.operators import enrich
from eventide.operators import latest as lt
from eventide.operators.enrich import (REPLY_FIELDS, ReplayClock, Reply, Request, RetryPolicy, WallClock,
                                       contexts, enrich_from_table, enrich_remote, id_from_url,
                                       lookup_with_retries, request_url)
from eventide.operators.flow import Flow
from eventide.plans.job import load_settings
from eventide.schema import RECORD_SCHEMA

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

# The fake services below run on executors; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def records(spark, values, keys=None):
    rows = []
    for i, v in enumerate(values):
        b = v if isinstance(v, (bytes, type(None))) else v.encode("utf-8")
        k = None if keys is None else keys[i]
        rows.append((k, b, "t", 0, i, T0 + dt.timedelta(milliseconds=i), 1))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


# Message values made up for the test, one per rule of the validity check.
DECODE_CASES = [
    ('{"id":"a","timestamp":1,"data":"x"}', None),
    ('{"id":"a","timestamp":1,"data":"x","z":1}', None),
    ('{"id":"a","timestamp":1,"data":null}', None),
    ('{"id":7,"timestamp":1,"data":"x"}', None),
    ('  {"id":"a",\n "timestamp":1,\n "data":"x"}\n', None),
    ('{"id":"a","timestamp":1,"data":"x","z":{"k":1,"k":2}}', None),
    ('{"id":"a","timestamp":1,"data":"x","z":[{"k":{"k":1,"k":2}}]}', None),
    ('{"id":123456789012345678901234567890,"timestamp":1,"data":"x"}', None),
    ('{"id":-%s,"timestamp":1,"data":"x"}' % ("9" * 60), None),
    ('{"id":1e30,"timestamp":1,"data":"x"}', "bad_id"),
    ('{"id":12345678901234567890.0,"timestamp":1,"data":"x"}', "bad_id"),
    ('{"id":"a","timestamp":1,"data":{"k":1,"k":2}}', "bad_data"),
    ('{"id":"a","id":"a","timestamp":1,"data":"x"} x', "bad_json"),
    ('{"id":"a","timestamp":1}', "missing_data"),
    ('{"id":"a","data":"x"}', "missing_timestamp"),
    ('{"ID":"a","timestamp":1,"data":"x"}', "missing_id"),
    ('{"id":null,"timestamp":1,"data":"x"}', "bad_id"),
    ('{"id":1.5,"timestamp":1,"data":"x"}', "bad_id"),
    ('{"id":"a","timestamp":"1","data":"x"}', "bad_timestamp"),
    ('{"id":"a","timestamp":1.0,"data":"x"}', "bad_timestamp"),
    ('{"id":"a","timestamp":1e3,"data":"x"}', "bad_timestamp"),
    ('{"id":"a","timestamp":9223372036854775808,"data":"x"}', "bad_timestamp"),
    ("{'id':'a','timestamp':1,'data':'x'}", "bad_json"),
    ('{"id":"a"', "bad_json"),
    ("", "bad_json"),
    ('{"id":"a","timestamp":1,"data":"x"},0],[{"b":1}', "bad_json"),
    ("[1,2]", "bad_json"),
    ('{"id":"a","timestamp":1,"data":"x"} trailing', "bad_json"),
    ('{"id":"a","timestamp":1,"data":"x"}{"id":"b"}', "bad_json"),
    ('{"id":"a","timestamp":1,"data":"x",}', "bad_json"),
    ('{"id":"a","timestamp":NaN,"data":"x"}', "bad_json"),
    ('{"id":"a","id":"b","timestamp":1,"data":"x"}', "repeated_key"),
    ('{"id":"a","timestamp":1,"data":{"k":1}}', "bad_data"),
    ('{"id":"a","timestamp":1,"data":"x","processingTimestamp":"q"}', "bad_optional"),
    ('{"id":"a","timestamp":1,"data":"x","enrichmentData":5}', "bad_optional"),
    (None, "null_value"),
]


def test_decode_reasons(spark):
    df = records(spark, [v for v, _ in DECODE_CASES])
    got = {r.offset: r.reason for r in dec.classify_records(df).collect()}
    assert [got[i] for i in range(len(DECODE_CASES))] == [r for _, r in DECODE_CASES]


def test_long_integer_ids_keep_their_digits(spark):
    ids = ["7", "-5", "9223372036854775808", "9" * 60]
    got = dec.valid_messages(records(spark, ['{"id":%s,"timestamp":1,"data":null}' % i for i in ids])).collect()
    assert [r.id for r in sorted(got, key=lambda r: r.offset)] == ids


def test_schemaless_view_of_odd_values(spark):
    tolerate_repeated_keys(spark)
    # Values made up for the test.
    cases = [('[{"k":1,"k":2}]', (True, "array", None)), ('{"b":1,"a":1,"b":2}', (True, "object", ["a", "b"])),
             ('{"a":1},0],[{"b":1}', (False, None, None)), ('{"a":1} x', (False, None, None)), (" 5 ", (True, "number", None))]
    cols = is_json_columns(F.col("value"))
    got = records(spark, [v for v, _ in cases]).select("offset", *[c.alias(n) for n, c in cols.items()]).orderBy("offset")
    assert [(r.is_json, r.json_type, r.top_keys) for r in got.collect()] == [want for _, want in cases]


def test_decode_keeps_text_verbatim_and_replaces_bad_bytes(spark):
    # Made-up values for the test: padded ids, Unicode and invalid UTF-8 bytes.
    values = ['{"id":" User_1 ","timestamp":5,"data":" café "}',
              b'{"id":"b","timestamp":5,"data":"bad \xff\xfe bytes"}']
    got = sorted(dec.valid_messages(records(spark, values)).collect(), key=lambda r: r.offset)
    assert got[0].id == " User_1 " and got[0].data == " café "
    assert got[1].data == "bad �� bytes"


def test_strict_decode_fails_even_on_count(spark):
    df = records(spark, ['{"id":"a","timestamp":1,"data":"x"}', "{bad"])
    with pytest.raises(Exception, match="invalid record"):
        dec.decode_strict(df).count()
    ok = records(spark, ['{"id":"a","timestamp":1,"data":"x"}'])
    assert dec.decode_strict(ok).count() == 1


def test_identical_copies_count_once(spark):
    df = records(spark, ['{"id":"a","timestamp":1,"data":"x"}'])
    assert dec.valid_messages(df.unionByName(df)).count() == 1


def msgs(spark, rows):
    return spark.createDataFrame(
        [(i, ts, d, None, None, 0, seq, arr) for seq, arr, i, ts, d in rows],
        "id string, timestamp bigint, data string, processingTimestamp bigint, "
        "enrichmentData string, partition int, offset bigint, arrival_ms bigint")


# Made-up panes for the test: seq, arrival_ms, id, timestamp, data.
PANES = [
    (1, 0, "a", 100, "a-old"),
    (2, 500, "a", 300, "a-max"),
    (3, 1999, "a", 200, "a-last"),
    (4, 1999, "b", 100, "b-first"),
    (5, 1999, "b", 100, "b-tie"),
    (6, 2000, "a", 50, "a-stale"),
    (7, 2100, "b", 100, "b-first"),
    (8, 2200, "A", 10, "upper"),
    (9, 6000, "c", 1, "tail"),
]


def test_debounce_two_clocks(spark):
    m = msgs(spark, PANES)
    kept = sorted(r.offset for r in lt.debounce(m, 2000).collect())
    assert kept == [2, 4, 6, 7, 8, 9]
    latest = sorted(r.offset for r in lt.latest_per_key(m).collect())
    assert latest == [2, 4, 8, 9]
    assert lt.debounce(m.limit(0), 2000).count() == 0


def test_tumbling_window_is_half_open(spark):
    m = msgs(spark, [(1, 1999, "a", 1, "x"), (2, 2000, "a", 1, "y")])
    got = {r.offset: (r.window_start_ms, r.window_end_ms)
           for r in lt.keyed_tumbling_window(m, 2000).collect()}
    assert got == {1: (0, 2000), 2: (2000, 4000)}


def test_stamp_overwrites_and_clears(spark):
    m = spark.createDataFrame([("1", 1000, "test data", None, None), ("2", 1000, "x", 5, "old")],
                              "id string, timestamp bigint, data string, "
                              "processingTimestamp bigint, enrichmentData string")
    once = lt.stamp_processing_time(m, 2000)
    got = sorted(once.collect())
    assert got[0] == ("1", 1000, "test data", 2000, None)
    assert got[1] == ("2", 1000, "x", 2000, None)
    assert sorted(lt.stamp_processing_time(once, 2000).collect()) == got


def test_table_lookup_keeps_rows_and_own_value_on_miss(spark):
    # Made-up messages and lookup entries for the test.
    m = spark.createDataFrame([("a", "own"), ("b", None), ("c", "mine"), ("a ", None)],
                              "id string, enrichmentData string")
    lk = spark.createDataFrame([("a", '"hit"'), ("c", None), ("A", "no")],
                               "id string, enrichmentData string")
    got = {r.id: (r.enrichmentData, r.hit) for r in enrich_from_table(m, lk).collect()}
    assert got == {"a": ('"hit"', True), "b": (None, False), "c": ("mine", False), "a ": (None, False)}


class Script:
    """A made-up service for the test: replies in order, recording sleeps on a fake clock."""

    def __init__(self, replies):
        self.replies = list(replies)
        self.calls = 0

    def __call__(self, request, left=None):
        r = self.replies[min(self.calls, len(self.replies) - 1)]
        self.calls += 1
        return r


class FakeClock(ReplayClock):
    def __init__(self):
        super().__init__()
        self.sleeps = []

    def sleep_ms(self, ms):
        self.sleeps.append(ms)
        super().sleep_ms(ms)


@pytest.mark.parametrize("replies,attempts,sleeps,body,ok", [
    ([Reply(200, '"abcde fghi"')], 1, [], '"abcde fghi"', True),
    ([Reply(200, "")], 1, [], "", True),
    ([Reply(500, None), Reply(200, "ok")], 2, [1000], "ok", True),
    ([Reply(None, None)] * 3 + [Reply(200, "ok")], 4, [1000, 2000, 4000], "ok", True),
    ([Reply(404, None)], 4, [1000, 2000, 4000], None, False),
])
def test_retry_policy(replies, attempts, sleeps, body, ok):
    clock = FakeClock()
    script = Script(replies)
    r = lookup_with_retries(lambda k: Request("u", "x", k), script, RetryPolicy(3, 1000), 10000, clock)
    assert (r.attempts, clock.sleeps, r.body, r.succeeded) == (attempts, sleeps, body, ok)
    assert script.calls == attempts


def test_id_is_url_encoded():
    url = request_url("http://svc/enrich", "a b&c")
    assert url == "http://svc/enrich?user_id=a+b%26c"
    assert id_from_url(url) == "a b&c"


class SlowFetch:
    """A fake service that takes 50 ms per call and tracks concurrent calls."""

    def __init__(self):
        self.lock = threading.Lock()
        self.now = 0
        self.peak = 0

    def __call__(self, request, left=None):
        with self.lock:
            self.now += 1
            self.peak = max(self.peak, self.now)
        time.sleep(0.05)
        with self.lock:
            self.now -= 1
        return Reply(200, f'"{request.id}"', 50)


def test_remote_stage_bounds_in_flight_and_keeps_rows(spark):
    m = spark.createDataFrame([(f"id {i}", None) for i in range(40)],
                              "id string, enrichmentData string")
    out = enrich_remote(m, url="http://svc/enrich", fetch_factory=SlowFetch,
                        clock_factory=WallClock, capacity=4, tasks=2, keep_peak=True).collect()
    assert len(out) == 40
    assert all(r.enrichmentData == f'"{r.id}"' and r.outcome == "enriched" for r in out)
    peaks = {r.peak_in_flight for r in out}
    assert max(peaks) > 1 and max(peaks) <= 4


class OneSlow:
    """A fake service that answers at once, but the first id only once 300 others have been asked."""

    def __init__(self):
        self.asked, self.enough = 0, threading.Event()

    def __call__(self, request, left=None):
        self.asked += 1
        if self.asked > 300:
            self.enough.set()
        late = request.id == "0" and not self.enough.wait(20)
        return Reply(200, "others waited" if late else str(self.asked), 1)


def test_a_slow_lookup_holds_up_no_other_row(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        m = spark.range(400).selectExpr("cast(id as string) id", "cast(null as string) enrichmentData").coalesce(1)
        out = enrich_remote(m, fetch_factory=OneSlow, deadline_ms=None, capacity=3, tasks=None, keep_peak=True).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len({r.id for r in out}) == len(out) == 400
    slow = next(r for r in out if r.id == "0")
    assert int(slow.enrichmentData) > 300 and max(r.peak_in_flight for r in out) <= 3


class Steady:
    """A fake service that answers with the id, always in 15 ms."""

    def __call__(self, request, left=None):
        return Reply(200, request.id, 15)


def test_many_rows_are_looked_up_in_rounds(spark, monkeypatch):
    """A lookup task takes a bounded share of the rows, however many there are; each row is looked up once."""
    monkeypatch.setattr(enrich, "ROUND_ROWS", 100)
    m = spark.range(1000).selectExpr("cast(id % 50 as string) id", "cast(null as string) enrichmentData",
                                     "id div 50 * 10 processingTimestamp", "id n")
    for share in (False, True):
        out = enrich_remote(m, fetch_factory=Steady, clock_factory=ReplayClock, tasks=2, share=share, rows=1000)
        at_once = enrich_remote(m, fetch_factory=Steady, clock_factory=ReplayClock, tasks=2, share=share)
        assert sorted(out.collect()) == sorted(at_once.collect())
        tasks = out.groupBy(F.input_file_name()).count().collect()
        assert len(tasks) > 2 and (share or max(t["count"] for t in tasks) <= 200)


def test_many_replay_workers_take_rows_in_blocks():
    """Workers that never wait meet at the input once a block, and every row comes out once."""
    class Counted:
        def __init__(self, lock):
            self.lock, self.entered = lock, 0

        def __enter__(self):
            self.lock.acquire()
            self.entered += 1

        def __exit__(self, *exc):
            self.lock.release()

    batches = [pa.record_batch({"n": list(range(i, i + 700))}) for i in range(0, 7000, 700)]
    flow = Flow(batches, lambda b: b.column("n").to_pylist(), lambda n: n + 1, 100, block=100)
    flow._input = Counted(flow._input)
    out = [(row.item, result) for group in flow.results() for row, result, _ in group]
    assert sorted(out) == [(n, n + 1) for n in range(7000)]
    assert flow._input.entered <= 70 + 100


def test_recorded_replies_of_a_batch_keep_to_their_rows():
    reply = pa.struct([("attempt", pa.int32()), ("status", pa.int32()), ("body", pa.string()), ("latency_ms", pa.int32())])
    rows = [[(1, 500, None, 3), (2, 200, "x", 4)], None, [], [(1, None, None, 5)]]
    column = pa.array([r and [dict(zip(REPLY_FIELDS, x, strict=True)) for x in r] for r in rows], pa.list_(reply))
    assert contexts(column) == rows and contexts(column[1:]) == rows[1:]
    assert contexts(pa.array(["a", None])) == ["a", None]


def test_a_failing_lookup_function_fails_the_job(spark):
    class Broken:
        def __call__(self, request, left=None):
            raise RuntimeError("no route")

    m = spark.createDataFrame([("a", None)] * 50, "id string, enrichmentData string")
    with pytest.raises(Exception, match="no route"):
        enrich_remote(m, fetch_factory=Broken, capacity=5).collect()


class CountedFetch:
    """A fake service that numbers its requests; each takes half a second."""

    def __init__(self):
        self.asked, self.lock = 0, threading.Lock()

    def __call__(self, request, left=None):
        with self.lock:
            self.asked += 1
            number = self.asked
        time.sleep(0.5)
        return Reply(200, str(number), 500)


def test_rows_share_a_lookup_under_way_only_when_asked_to(spark):
    m = spark.createDataFrame([("ab"[i % 2], None) for i in range(60)], "id string, enrichmentData string").coalesce(1)
    alone = enrich_remote(m, fetch_factory=CountedFetch, tasks=1)
    assert "shared" not in alone.columns and len({r.enrichmentData for r in alone.collect()}) == 60
    out = enrich_remote(m, fetch_factory=CountedFetch, tasks=1, share=True).collect()
    assert len(out) == 60 and {r.enrichmentData for r in out} == {"1", "2"}
    assert sum(not r.shared for r in out) == 2 and all(r.wait_ms <= 600 for r in out)


def test_replayed_lookups_are_shared_while_under_way(spark):
    class Slow:
        def __call__(self, request, left=None):
            return Reply(200, "x", {"a": 3000, "b": 12000, "c": 0}[request.id])

    rows = [(i, None, t) for i, times in {"a": [0, 2000, 3000, 5999, 6000], "b": [0, 9999, 10000], "c": [0, 1]}.items()
            for t in times]
    m = spark.createDataFrame(rows, "id string, enrichmentData string, processingTimestamp long")
    out = enrich_remote(m, fetch_factory=Slow, clock_factory=ReplayClock, tasks=2, share=True).collect()
    got = {(r.id, r.processingTimestamp): (r.lookup_started_ms, r.shared, r.wait_ms) for r in out}
    assert got == {("a", 0): (0, False, 3000), ("a", 2000): (0, True, 1000), ("a", 3000): (3000, False, 3000),
                   ("a", 5999): (3000, True, 1), ("a", 6000): (6000, False, 3000), ("b", 0): (0, False, 10000),
                   ("b", 9999): (0, True, 1), ("b", 10000): (10000, False, 10000), ("c", 0): (0, False, 0),
                   ("c", 1): (1, False, 0)}


def test_remote_stage_deadline_policies(spark):
    class Late:
        def __call__(self, request, left=None):
            return Reply(200, "late", 12000)

    m = spark.createDataFrame([("x", "own")], "id string, enrichmentData string")
    r = enrich_remote(m, fetch_factory=Late, clock_factory=ReplayClock, tasks=1).first()
    assert (r.enrichmentData, r.outcome, r.elapsed_ms) == ("own", "timeout", 12000)
    with pytest.raises(Exception, match="timeout"):
        enrich_remote(m, fetch_factory=Late, clock_factory=ReplayClock, tasks=1,
                      on_timeout="fail").collect()


def test_settings_environment_overrides_file(tmp_path):
    p = tmp_path / "job.properties"
    p.write_text("debouncing.window.size.seconds=5\nenrichment.max.retries=2\n# note\n")
    s = load_settings(str(p), env={"enrichment.max.retries": "4"})
    assert s.window_ms == 5000 and s.enrichment_max_retries == 4
    s = load_settings(str(p), env={}, overrides={"enrichment.capacity": 7})
    assert s.enrichment_max_retries == 2 and s.enrichment_capacity == 7


def test_sessions_do_not_depend_on_chunking(spark):
    from eventide.operators.windows import quiet_period_runs, sessions
    rows = [(i, a, "k", a, "d") for i, a in enumerate([0, 1000, 1999, 4100, 4200, 9000, 9000])]
    m = msgs(spark, rows)
    got = sorted((r.run_start_ms, r.messages, r.offset) for r in quiet_period_runs(m, 2000).collect())
    assert got == [(0, 3, 2), (4100, 2, 4), (9000, 2, 6)]
    got = sorted((r.session_start_ms, r.session_end_ms, r.messages)
                 for r in sessions(m, 3000).collect())
    assert got == [(0, 4200, 5), (9000, 9000, 2)]


def test_column_pruning_reaches_scan(spark, tmp_path):
    df = records(spark, ['{"id":"a","timestamp":1,"data":"x"}'])
    df.write.parquet(str(tmp_path / "t"))
    from eventide.sources.records import read_landed_records
    recs = read_landed_records(spark, str(tmp_path / "t"))
    plan = dec.valid_messages(recs).select("id")._jdf.queryExecution().executedPlan().toString()
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "key:" not in read and "timestampType" not in read


def test_filters_reach_scan(spark, tmp_path):
    df = records(spark, ['{"id":"a","timestamp":1,"data":"x"}'])
    df.write.parquet(str(tmp_path / "t"))
    from eventide.functions.timeutil import instant
    from eventide.sources.records import read_landed_records
    recs = read_landed_records(spark, str(tmp_path / "t"))
    q = recs.where(F.col("timestamp") >= instant(dt.datetime(2026, 3, 4)))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_side_is_broadcast_after_measuring(spark, small):
    from eventide.plans import enrichment
    plan = _plan(enrichment.enrich_lookup(spark, small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_uncounted_debounce_combines_before_the_shuffle(spark, small):
    from eventide.plans.tables import Tables
    m = dec.valid_messages(Tables(spark, small).records(), dedupe=False, keep_topic=True)
    plan = _plan(lt.debounce(m, 2000, count_messages=False))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max_by" in plan[plan.index("Exchange hashpartitioning"):]


def test_command_line_job_honours_environment_over_file(small, tmp_path):
    import os
    import subprocess

    import pyarrow.parquet as pq
    props = tmp_path / "job.properties"
    props.write_text(
        f"source.path={small}/topic_records.parquet\n"
        f"sink.path={tmp_path}/out\nquarantine.path={tmp_path}/quarantine\n"
        f"enrichment.mode=table\nenrichment.lookup.path={small}/lookup_entries.parquet\n"
        "debouncing.window.size.seconds=2\n")
    env = {**os.environ, "debouncing.window.size.seconds": "60",
           "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    subprocess.run(["python", "-m", "eventide.plans.job", "--settings", str(props),
                    "--result", str(tmp_path / "rows"), "--master", "local[2]"],
                   check=True, env=env, capture_output=True, timeout=600)
    starts = pq.read_table(str(tmp_path / "rows")).column("window_start_ms").to_pylist()
    assert starts and all(s % 60000 == 0 for s in starts)
    assert pq.read_table(str(tmp_path / "out")).num_rows == len(starts)
    assert pq.read_table(str(tmp_path / "quarantine")).num_rows > 0


def test_copies_are_dropped_without_shuffling_payloads(spark, small):
    from eventide.plans import reports
    for report in (reports.arrival_delay_stats, reports.id_variants, reports.sessionize_keys):
        plan = report(spark, small)._jdf.queryExecution().optimizedPlan().toString()
        aggregates = [line for line in plan.splitlines() if "Aggregate [" in line]
        assert aggregates and not any("data#" in line for line in aggregates)


def test_a_late_retry_is_a_timeout_with_a_real_clock():
    from eventide.operators.enrich import Reply, RetryPolicy, lookup_with_retries

    class Clock:
        real, now = True, 0

        def elapsed_ms(self):
            return self.now

        def sleep_ms(self, ms):
            self.now += ms

        def spent(self, reply):
            self.now += 1500

    got = lookup_with_retries(lambda n: n, lambda r, left: Reply(503, None, 1500), RetryPolicy(), 5000, Clock())
    assert got.timed_out and not got.succeeded
