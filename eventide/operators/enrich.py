"""Enrichment: from a lookup table, or from a remote lookup service.

Table lookups are a left equi-join on the exact id.  The lookup side is
broadcast only after its size has been measured against a limit; above the
limit the join shuffles both sides and adaptive execution splits a hot key.

Remote lookups run on executors in ``mapInArrow``: each task keeps at most
``capacity`` requests in flight, whichever batches their rows came in, retries
failed attempts with doubling backoff, and applies a deadline to all attempts of
a row.  Rows go on as their lookups finish.  The fetch function and the clock are
injectable, so the same stage runs against a real HTTP service or replays
recorded replies.
"""

from __future__ import annotations

import sys
import threading
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.broadcast import DEFAULT_BROADCAST_LIMIT_BYTES, broadcast_if_small
from eventide.operators.flow import Flow, by_batch
from eventide.session import scratch_path

# The lookup stage runs this module's code on executors; shipping it by value
# means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def enrich_from_table(messages: DataFrame, lookup: DataFrame, key: str = "id",
                      value: str = "enrichmentData",
                      broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
                      broadcast: bool | None = None) -> DataFrame:
    """Take ``enrichmentData`` from the lookup entry whose id equals the message id.

    The lookup must be unique on its key, so the row count is kept.  A miss,
    or an entry whose value is null, leaves the message's own value.  Adds
    ``hit`` (the lookup value was used).  ``broadcast`` is a decision already
    made for this lookup (a stream measures its static table once); by
    default the lookup side is measured here.
    """
    side = lookup.select(F.col(key).alias("_lk_key"), F.col(value).alias("_lk_value"))
    if broadcast is None:
        side = broadcast_if_small(side, broadcast_limit_bytes)
    elif broadcast:
        side = F.broadcast(side)
    joined = messages.join(side, messages[key] == side["_lk_key"], "left")
    hit = F.col("_lk_value").isNotNull()
    return (joined
            .withColumn("enrichmentData",
                        F.when(hit, F.col("_lk_value")).otherwise(F.col("enrichmentData")))
            .withColumn("hit", hit)
            .drop("_lk_key", "_lk_value"))


# ---------------------------------------------------------------------------
# Remote lookups


@dataclass(slots=True)
class Reply:
    """One attempt's answer. ``status`` is None when no response came."""

    status: int | None
    body: str | None
    latency_ms: int = 0


@dataclass(slots=True)
class Request:
    url: str
    id: str
    attempt: int
    context: Any = None


@dataclass(frozen=True)
class RetryPolicy:
    """Retries after the first attempt, sleeping ``first_backoff_ms`` doubled each time."""

    max_retries: int = 3
    first_backoff_ms: int = 1000

    def sleep_before(self, attempt: int) -> int:
        """Milliseconds to sleep before attempt ``attempt`` (1-based)."""
        return 0 if attempt <= 1 else self.first_backoff_ms * (2 ** (attempt - 2))


class WallClock:
    """Real time; sleeping blocks the calling thread."""

    real = True

    def __init__(self) -> None:
        self._t0 = time.monotonic()

    def elapsed_ms(self) -> int:
        return int((time.monotonic() - self._t0) * 1000)

    def sleep_ms(self, ms: int) -> None:
        time.sleep(ms / 1000.0)

    def spent(self, reply: Reply) -> None:
        pass


class ReplayClock:
    """Virtual time: replies' recorded latencies and sleeps add up, nothing blocks."""

    real = False

    def __init__(self) -> None:
        self._ms = 0

    def elapsed_ms(self) -> int:
        return self._ms

    def sleep_ms(self, ms: int) -> None:
        self._ms += ms

    def spent(self, reply: Reply) -> None:
        self._ms += int(reply.latency_ms or 0)


def request_url(base_url: str, id_: str) -> str:
    """``GET {base_url}?user_id={id}`` with the id URL-encoded."""
    return f"{base_url}?user_id={urllib.parse.quote_plus(id_)}"


def id_from_url(url: str) -> str:
    """The ``user_id`` query value of a request URL, decoded."""
    query = url.split("?", 1)[1] if "?" in url else ""
    for part in query.split("&"):
        if part.startswith("user_id="):
            return urllib.parse.unquote_plus(part[len("user_id="):])
    raise ValueError(f"no user_id in {url}")


class HttpFetch:
    """Fetch over HTTP; each request's timeout is capped by the time left."""

    def __init__(self, timeout_ms: int = 10000) -> None:
        self.timeout_ms = timeout_ms

    def __call__(self, request: Request, time_left_ms: int | None = None) -> Reply:
        timeout = (min(self.timeout_ms, time_left_ms) if time_left_ms is not None
                   else self.timeout_ms) / 1000.0
        t0 = time.monotonic()
        try:
            with urllib.request.urlopen(request.url, timeout=max(timeout, 0.001)) as resp:
                body = resp.read().decode("utf-8", errors="replace")
                return Reply(resp.status, body, int((time.monotonic() - t0) * 1000))
        except urllib.error.HTTPError as e:
            return Reply(e.code, None, int((time.monotonic() - t0) * 1000))
        except Exception:
            return Reply(None, None, int((time.monotonic() - t0) * 1000))


class ReplayFetch:
    """Answers from recorded replies carried with each row.

    The row's context is a list of (attempt, status, body, latency_ms) for its
    id; the id is read back from the request URL, so the request is built and
    sent exactly as for a real service.  No recorded attempt is a connection
    error.
    """

    def __call__(self, request: Request, time_left_ms: int | None = None) -> Reply:
        requested = id_from_url(request.url)
        for item in request.context or ():
            if isinstance(item, dict):
                attempt, status, body, latency = (item["attempt"], item["status"],
                                                  item["body"], item["latency_ms"])
            else:
                attempt, status, body, latency = item
            if attempt == request.attempt and requested == request.id:
                return Reply(status, body, int(latency or 0))
        return Reply(None, None, 0)


REPLY_FIELDS = ["attempt", "status", "body", "latency_ms"]


def contexts(column: pa.Array) -> list:
    """A column's values; recorded replies become tuples, which takes a fraction of the time of dicts."""
    kind = column.type
    if not (pa.types.is_list(kind) and pa.types.is_struct(kind.value_type)
            and [f.name for f in kind.value_type] == REPLY_FIELDS):
        return column.to_pylist()
    items = zip(*[field.to_pylist() for field in column.flatten().flatten()], strict=True)
    return [None if n is None else list(islice(items, n)) for n in column.value_lengths().to_pylist()]


class LookupTimeout(RuntimeError):
    """A row's lookup missed its deadline and the policy is to fail the job."""


@dataclass(slots=True)
class LookupResult:
    body: str | None
    attempts: int
    succeeded: bool
    elapsed_ms: int
    timed_out: bool
    started_ms: int = 0


def lookup_with_retries(request_for: Callable[[int], Request], fetch: Callable[..., Reply],
                        policy: RetryPolicy, deadline_ms: int | None, clock) -> LookupResult:
    """Run one row's attempts until a 2xx reply or the retries run out.

    Every non-2xx status and every connection error is retried.  With a real
    clock no attempt starts after the deadline; with a replay clock all
    attempts are played out so the reported attempts do not depend on speed.
    """
    attempts = 0
    for attempt in range(1, policy.max_retries + 2):
        pause = policy.sleep_before(attempt)
        if clock.real and deadline_ms is not None and clock.elapsed_ms() + pause > deadline_ms:
            # the next attempt would start after the deadline: the row is late, as in a replay
            return LookupResult(None, attempts, False, clock.elapsed_ms(), True)
        if pause:
            clock.sleep_ms(pause)
        left = None if deadline_ms is None else max(deadline_ms - clock.elapsed_ms(), 0)
        reply = fetch(request_for(attempt), left)
        clock.spent(reply)
        attempts = attempt
        if reply.status is not None and 200 <= reply.status <= 299:
            elapsed = clock.elapsed_ms()
            return LookupResult(reply.body if reply.body is not None else "", attempt, True,
                                elapsed, deadline_ms is not None and elapsed > deadline_ms)
    elapsed = clock.elapsed_ms()
    return LookupResult(None, attempts, False, elapsed,
                        deadline_ms is not None and elapsed > deadline_ms)


class _InFlight:
    """Counts requests in flight in one task and remembers the peak."""

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self.now = 0
        self.peak = 0

    def __enter__(self):
        with self._lock:
            self.now += 1
            self.peak = max(self.peak, self.now)

    def __exit__(self, *exc):
        with self._lock:
            self.now -= 1


REMOTE_COLUMNS = [
    T.StructField("attempts", T.IntegerType(), True),
    T.StructField("succeeded", T.BooleanType(), True),
    T.StructField("elapsed_ms", T.LongType(), True),
    T.StructField("outcome", T.StringType(), True),
]
# Replayed lookups do not wait, so a worker takes this many rows at once.
REPLAY_BLOCK = 100
# Rows that one lookup task takes in a round, and the files that hold them.
ROUND_ROWS, ROUND_FILES = 1 << 19, 4
PEAK_COLUMN = T.StructField("peak_in_flight", T.IntegerType(), True)
SHARE_COLUMNS = [
    T.StructField("lookup_started_ms", T.LongType(), True),
    T.StructField("shared", T.BooleanType(), True),
    T.StructField("wait_ms", T.LongType(), True),
]


def enrich_remote(messages: DataFrame, url: str = "http://localhost:8000/enrich",
                  fetch_factory: Callable[[], Callable[..., Reply]] | None = None,
                  clock_factory: Callable[[], Any] | None = None,
                  policy: RetryPolicy = RetryPolicy(),
                  deadline_ms: int | None = 10000, capacity: int = 100, tasks: int | None = 5,
                  on_timeout: str = "passthrough", context_col: str | None = None,
                  keep_peak: bool = False, replay_workers: int = 1, share: bool = False,
                  time_col: str = "processingTimestamp", rows: int = 0) -> DataFrame:
    """Look up every row's id at a remote service; one request per attempt, no cache.

    A 2xx reply's body becomes ``enrichmentData`` verbatim.  When all attempts
    fail the row passes through unchanged (``outcome='fallback'``).  A row whose
    attempts and sleeps took longer than ``deadline_ms`` passes through
    unchanged with ``outcome='timeout'``, or fails the job when
    ``on_timeout='fail'``.  Adds attempts, succeeded, elapsed_ms and outcome.

    ``tasks`` lookup tasks each keep at most ``capacity`` requests in flight,
    so the service sees at most ``tasks * capacity`` concurrent requests.  A slow
    lookup holds up no other row, of its own batch or a later one.  When
    replaying recorded replies nothing waits, so ``replay_workers`` (fewer)
    threads give the same rows without contending for the interpreter; a single
    one takes the rows of a batch in their order.

    With ``share``, a row whose id has a lookup under way takes that lookup's
    answer; an answer that is there is never used again.  The rows of an id then
    go to one task.  This adds lookup_started_ms, shared and wait_ms.  A replay
    takes ``time_col`` as the moment a row asks; ids must then have few rows each
    moment, as after a debounce.

    ``rows`` tells about how many rows there are.  More than ``tasks`` tasks should
    take at once are looked up in rounds, one after another, and the result is read
    from a table in the scratch folder; what a task reads then stays bounded.

    Lookups are side effects that rerun on task retry: write the result
    before using it twice.
    """
    if on_timeout not in ("passthrough", "fail"):
        raise ValueError("on_timeout must be 'passthrough' or 'fail'")
    fetch_factory = fetch_factory or HttpFetch
    clock_factory = clock_factory or WallClock
    real = getattr(clock_factory, "real", True)
    added = REMOTE_COLUMNS + [PEAK_COLUMN] * keep_peak + SHARE_COLUMNS * share
    out_schema = T.StructType([f for f in messages.schema.fields if f.name != context_col] + added)
    names = [f.name for f in out_schema.fields]
    # a replayed index of lookups under way needs the rows in order
    workers = capacity if real else 1 if share else min(capacity, replay_workers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetch = fetch_factory()
        gauge = _InFlight()
        last: tuple[str, LookupResult] | None = None

        def read(batch: pa.RecordBatch):
            ids = batch.column("id").to_pylist()
            context = contexts(batch.column(context_col)) if context_col else [None] * len(ids)
            asked = batch.column(time_col).to_pylist() if share and not real else [None] * len(ids)
            return zip(ids, context, asked, strict=True)

        def counted(request: Request, left):
            with gauge:
                return fetch(request, left)

        def held_ms(result: LookupResult) -> int:
            """How long a lookup is under way: the deadline ends it."""
            return result.elapsed_ms if deadline_ms is None else min(result.elapsed_ms, deadline_ms)

        def look_up(item) -> LookupResult:
            nonlocal last
            id_, context, asked = item
            if asked is not None and last and last[0] == id_ and asked < last[1].started_ms + held_ms(last[1]):
                return last[1]

            started = int(time.time() * 1000) if asked is None else asked
            result = lookup_with_retries(lambda attempt: Request(request_url(url, id_), id_, attempt, context),
                                         counted, policy, deadline_ms, clock_factory())
            result.started_ms = started
            last = (id_, result)
            return result

        def outcome(result: LookupResult) -> str:
            if result.timed_out and on_timeout == "fail":
                raise LookupTimeout(f"lookup timeout: a row missed its {deadline_ms} ms deadline "
                                    f"after {result.attempts} attempts ({result.elapsed_ms} ms)")
            return "timeout" if result.timed_out else "enriched" if result.succeeded else "fallback"

        def answered() -> Iterator[tuple[pa.RecordBatch, list[LookupResult], list, list[bool]]]:
            """Rows with their results, when they asked, and whether they waited for another row's lookup."""
            if workers == 1 and not real:
                for batch in batches:
                    asked = batch.column(time_col).to_pylist() if share else []
                    yield batch, [look_up(item) for item in read(batch)], asked, [False] * len(asked)
                return
            flow = Flow(batches, read, look_up, workers, key=(lambda item: item[0]) if share and real else None,
                        block=1 if real else REPLAY_BLOCK)
            for group in flow.results():
                for batch, entries in by_batch(group):
                    yield (batch, [result for _, result, _ in entries],
                           [row.taken_ms if row.item[2] is None else row.item[2] for row, _, _ in entries],
                           [waited for _, _, waited in entries])

        for batch, results, asked, waited in answered():
            outcomes = [outcome(r) for r in results]
            own = batch.column("enrichmentData").to_pylist()
            cols = dict(zip(batch.schema.names, batch.columns, strict=True))
            cols["enrichmentData"] = pa.array(
                [r.body if o == "enriched" else kept for r, o, kept in zip(results, outcomes, own, strict=True)], pa.string())
            cols["attempts"] = pa.array([r.attempts for r in results], pa.int32())
            cols["succeeded"] = pa.array([r.succeeded for r in results], pa.bool_())
            cols["elapsed_ms"] = pa.array([r.elapsed_ms for r in results], pa.int64())
            cols["outcome"] = pa.array(outcomes, pa.string())
            cols["peak_in_flight"] = pa.array([gauge.peak] * len(results), pa.int32())
            if share:
                cols["lookup_started_ms"] = pa.array([r.started_ms for r in results], pa.int64())
                cols["shared"] = pa.array([w or (not real and r.started_ms != at)
                                           for r, at, w in zip(results, asked, waited, strict=True)], pa.bool_())
                cols["wait_ms"] = pa.array([max(r.started_ms + held_ms(r) - at, 0)
                                            for r, at in zip(results, asked, strict=True)], pa.int64())
            yield pa.RecordBatch.from_arrays([cols[n] for n in names], names=names)

    def looked_up(source: DataFrame, dealt: bool = False) -> DataFrame:
        if share:
            source = source.repartition(tasks, "id") if tasks else source.repartition("id")
            source = source if real else source.sortWithinPartitions("id", time_col)
        elif tasks:
            source = source.coalesce(tasks) if dealt else source.repartition(tasks)
        return source.mapInArrow(run, out_schema)

    rounds = -(-rows // (tasks * ROUND_ROWS)) if tasks else 1
    if rounds < 2:
        return looked_up(messages)
    spark, path, files = messages.sparkSession, scratch_path(messages.sparkSession, "lookups"), tasks * ROUND_FILES
    if share:  # one file holds all rows of an id
        messages.repartition(rounds * files, "id").write.parquet(f"{path}/rows")
    else:
        messages.write.option("maxRecordsPerFile", ROUND_ROWS // ROUND_FILES).parquet(f"{path}/rows")
    waiting = spark.read.schema(messages.schema).parquet(f"{path}/rows")
    written = sorted(file.rsplit("/", 1)[1] for file in waiting.inputFiles())
    for n in range(0, len(written), files):
        turn = waiting.where(F.col("_metadata.file_name").isin(written[n:n + files]))
        looked_up(turn, dealt=True).write.mode("append").parquet(f"{path}/found")
    return spark.read.schema(out_schema).parquet(f"{path}/found")


def grouped_replies(replies: DataFrame, column: str = "_replies") -> DataFrame:
    """The recorded replies of each id (a handful of attempts), identical log lines once."""
    return (replies.dropDuplicates(["id", *REPLY_FIELDS]).groupBy(F.col("id").alias("_r_id"))
            .agg(F.array_sort(F.collect_list(F.struct(*REPLY_FIELDS))).alias(column)))


def attach_replies(messages: DataFrame, replies: DataFrame, column: str = "_replies",
                   broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Carry each row's recorded replies for ``ReplayFetch``.

    Replies are joined to the rows by exact id; the side is broadcast only when
    measured small enough.  A stream prepares them once, with ``grouped_replies``.
    """
    if "_r_id" not in replies.columns:
        replies = broadcast_if_small(grouped_replies(replies, column), broadcast_limit_bytes)
    return messages.join(replies, messages["id"] == replies["_r_id"], "left").drop("_r_id")
