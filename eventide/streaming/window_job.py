"""The debounce-and-enrich job as a stream, from its settings, on Spark's own window state.

Records are decoded once and grouped by id and tumbling window; Spark keeps the
winner of each open window in the query's state and emits it once the watermark
has passed the window's end.  Every micro-batch of closed windows is stamped,
looked up and appended to the output topic or folder.  Invalid records travel
through the same state as groups of their own, which drops their copies, and end
in the quarantine folder with their reason.

With the replay clock windows follow the arrival time.  The watermark trails the
latest arrival by ``source.lateness.seconds``.  A record that is read later still,
as from a slow broker partition, finds its window closed.  The stream goes on
without it, and ``correct`` sets such records aside, works out their windows again
and emits what changes.  With any other clock windows follow the time a record is
handled, and a tick a second closes them while the source is idle.

Open windows lie in a RocksDB state store, so they need not fit in memory, and each
micro-batch saves only what it changed.

Folder output is exactly-once: each micro-batch owns the folder
``run=<query id>/batch=<number>`` and a repeated batch replaces it.  A topic may
receive the rows of a repeated batch twice.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators import decode as dec
from eventide.operators import latest as lt
from eventide.operators.broadcast import broadcast_if_small
from eventide.plans import job
from eventide.plans.corrections import WINDOW, windows_to_correct
from eventide.schema import DECODED_FIELDS
from eventide.session import path_exists, settings, shuffle_partitions
from eventide.sources import kafka
from eventide.sources.records import arrival_ms, read_landed_records, stream_landed_records
from eventide.sources.sinks import write_records

DEFAULT_TIMEOUT_S = 900
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # counting the rows would look each one up again whenever it is written or removed
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# For runs that end and are resumed: the next one opens the saved state and repeats no changes.
WHOLE_STATE = STATE_STORE | {"spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false"}


def wait_for(query: StreamingQuery, timeout_s: float | None = DEFAULT_TIMEOUT_S, may_drop: bool = False,
             recover: Callable[[], object] | None = None) -> None:
    """Wait for the end of a query; rows behind its watermark are an error unless they may drop.

    ``recover`` is called after every micro-batch that dropped some.
    """
    began, ended, seen = time.monotonic(), False, -1
    while not ended:
        ended = query.awaitTermination(5)
        late = {p.batchId: sum(s.numRowsDroppedByWatermark for s in p.stateOperators) for p in query.recentProgress}
        dropped = sum(rows for batch, rows in late.items() if batch > seen)
        seen = max([seen, *late])
        if dropped and recover is not None:
            recover()
        elif dropped and not may_drop:
            query.stop()
            raise RuntimeError(f"{dropped} rows arrived behind the watermark; start anew with more lateness")
        if not ended and timeout_s is not None and time.monotonic() - began > timeout_s:
            query.stop()
            raise TimeoutError("stream did not finish within the timeout")
    if query.exception() is not None:
        raise query.exception()


def closed_windows(records: DataFrame, window_ms: int, lateness: str = "0 seconds",
                   ticks: DataFrame | None = None, live: bool = False) -> DataFrame:
    """The winner of each id and window, and each invalid record once, when their window has closed.

    ``live`` takes the time a record is handled instead of its arrival.  Rows of
    ``ticks`` only move the watermark on; they come out with a null id and reason.
    Columns: id, window_start_ms and ``_w`` with the winner's other fields.
    """
    c = dec.classify_records(records, dedupe=False)
    invalid = F.col("reason").isNotNull()
    at = F.current_timestamp() if live else F.timestamp_millis("arrival_ms")
    rows = c.select(*DECODED_FIELDS, F.when(invalid, F.col("raw")).alias("raw"), "reason",
                    F.when(invalid, F.struct("topic", "partition", "offset")).alias("_invalid"), at.alias("_at"))
    if ticks is not None:
        rows = rows.unionByName(ticks.select(F.current_timestamp().alias("_at")), allowMissingColumns=True)
    payload = F.struct(*[f for f in DECODED_FIELDS if f != "id"], "raw", "reason")
    won = (rows.withWatermark("_at", lateness)
           .groupBy("id", "_invalid", F.window("_at", f"{window_ms} milliseconds"))
           .agg(F.max_by(payload, lt.winner_order()).alias("_w")))
    return won.select("id", F.unix_millis("window.start").alias("window_start_ms"), "_w")


def batch_log(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(batch, watermark_ms, position): what each micro-batch has read up to, as its checkpoint says."""
    lines = F.split("value", "\n")
    return (spark.read.text(f"{checkpoint}/offsets", wholetext=True)
            .select(F.col("_metadata.file_name").cast("bigint").alias("batch"),
                    F.get_json_object(lines[1], "$.batchWatermarkMs").cast("bigint").alias("watermark_ms"),
                    lines[2].alias("position")))


def kafka_reads(log: DataFrame) -> DataFrame:
    """(topic, partition, from_offset, until_offset, watermark_ms) of every micro-batch."""
    ends = (log.select("batch", "watermark_ms", F.explode(F.from_json("position", "map<string,map<string,bigint>>"))
                       .alias("topic", "ends"))
            .select("batch", "watermark_ms", "topic", F.explode("ends").alias("partition", "until_offset")))
    before = F.lag("until_offset", 1, 0).over(Window.partitionBy("topic", "partition").orderBy("batch"))
    return ends.select("topic", F.col("partition").cast("int").alias("partition"), before.alias("from_offset"),
                       "until_offset", "watermark_ms").where("from_offset < until_offset")


def same_path(path: Column | str) -> Column:
    """A file's path without the differing number of slashes behind ``file:``."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def file_reads(spark: SparkSession, checkpoint: str, log: DataFrame) -> DataFrame:
    """(path, watermark_ms) of every file that a micro-batch has read."""
    entry = F.from_json("value", "path string, batchId bigint")
    files = spark.read.text(f"{checkpoint}/sources/0").where("value like '{%'").select(entry.alias("e")).select("e.*")
    steps = log.groupBy(F.get_json_object("position", "$.logOffset").cast("bigint").alias("batchId")).agg(
        F.min("watermark_ms").alias("watermark_ms"))
    return files.distinct().join(steps, "batchId").select(same_path("path").alias("path"), "watermark_ms")


class StreamJob:
    """One run of the job; its progress and open windows live in ``work``.

    A new object with the same ``work`` goes on where the last one stopped.
    ``fetch_factory`` replaces the HTTP client of the remote lookup, and ``enrich``
    is a lookup stage made before, so that runs can share what it has read.
    """

    def __init__(self, spark: SparkSession, settings: job.JobSettings, work: str,
                 fetch_factory: Callable | None = None,
                 enrich: Callable[[DataFrame], DataFrame] | None = None) -> None:
        self.spark = spark
        self.s = settings
        self.work = work.rstrip("/")
        self.live = settings.clock != "replay"
        self.enrich = enrich or job.enricher(spark, settings, fetch_factory)

    # -- folders
    def _run(self) -> str:
        """Folder name of this query; its id stays the same over restarts."""
        meta = self.spark.read.text(f"{self.work}/checkpoint/metadata").first()[0]
        return f"run={json.loads(meta)['id']}"

    def _quarantine(self) -> str:
        return self.s.quarantine_path or f"{self.work}/quarantine"

    # -- input and output
    def source(self) -> DataFrame:
        s = self.s
        if s.source_path:
            return stream_landed_records(self.spark, s.source_path)
        return kafka.read_topic(self.spark, s.kafka_bootstrap_servers, s.source_kafka_topic, stream=True,
                                group_id=s.source_kafka_consumer_group_id,
                                starting_offsets=s.source_kafka_consumer_auto_offset_reset,
                                min_partitions=s.source_kafka_parallelism)

    def emit(self, windows: DataFrame, batch: str) -> None:
        """Stamp, look up and deliver closed windows; set invalid records aside."""
        slot = f"{self._run()}/batch={batch}"
        windows = windows.select("id", "window_start_ms", "_w.*").persist()
        try:
            (windows.where(F.col("reason").isNotNull())
             .select("partition", "offset", "arrival_ms", "raw", "reason")
             .write.mode("overwrite").parquet(f"{self._quarantine()}/{slot}"))
            valid = windows.where(F.col("reason").isNull() & F.col("id").isNotNull())
            # written before delivery, so that no lookup is repeated
            self.enrich(job.stamped(valid, self.s)).write.mode("overwrite").parquet(f"{self.work}/rows/{slot}")
        finally:
            windows.unpersist()
        self.deliver(slot)

    def deliver(self, slot: str) -> None:
        """Append the rows of a slot to the output topic or folder."""
        out = job.encoded(self.spark.read.parquet(f"{self.work}/rows/{slot}"), self.s.sink_kafka_topic)
        if self.s.sink_kafka_parallelism:
            out = out.repartition(self.s.sink_kafka_parallelism)
        if self.s.kafka_bootstrap_servers and not self.s.sink_path:
            write_records(out, self.s.sink_kafka_topic, bootstrap_servers=self.s.kafka_bootstrap_servers)
        else:
            out.write.mode("overwrite").parquet(f"{self.s.sink_path or self.work + '/topic'}/{slot}")

    # -- running
    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query: over what the source holds now, or for good with a trigger interval."""
        if path_exists(self.spark, f"{self.work}/flushed"):
            raise ValueError(f"the stream in {self.work} has ended; start a new one in another folder")
        ticks = None
        if self.live and every:
            ticks = self.spark.readStream.format("rate").option("rowsPerSecond", 1).load()
        lateness = "0 seconds" if self.live else f"{self.s.source_lateness_seconds} seconds"
        windows = closed_windows(self.source(), self.s.window_ms, lateness, ticks, self.live)
        writer = (windows.writeStream.foreachBatch(lambda rows, n: self.emit(rows, f"{n:012d}"))
                  .option("checkpointLocation", f"{self.work}/checkpoint"))
        with shuffle_partitions(self.spark, self.s.debouncing_parallelism), settings(
                self.spark, STATE_STORE if every else WHOLE_STATE):
            return writer.trigger(**({"processingTime": every} if every else {"availableNow": True})).start()

    def run_available(self, timeout_s: float = DEFAULT_TIMEOUT_S) -> None:
        """Process everything the source holds now, then stop; open windows stay open."""
        wait_for(self.start(), timeout_s, recover=self.correct)

    # -- late records
    def _read_so_far(self, log: DataFrame) -> DataFrame:
        """Every record that a micro-batch has read, with the watermark it met."""
        s = self.s
        if s.source_path:
            reads = file_reads(self.spark, f"{self.work}/checkpoint", log)
            records = read_landed_records(self.spark, s.source_path).select(
                "*", same_path("_metadata.file_path").alias("path"))
            return records.join(F.broadcast(reads), "path").drop("path")
        topic = kafka.read_topic(self.spark, s.kafka_bootstrap_servers, s.source_kafka_topic,
                                 group_id=s.source_kafka_consumer_group_id, min_partitions=s.source_kafka_parallelism)
        return topic.join(F.broadcast(kafka_reads(log)), ["topic", "partition"]).where(
            "offset >= from_offset and offset < until_offset").drop("from_offset", "until_offset")

    def correct(self) -> DataFrame:
        """Emit what records change that were read after their window had closed; returns those rows.

        The late records are kept in the folder ``late``, invalid ones go to the
        quarantine, and only windows with late ones are worked out again.  A
        second call changes nothing.  The checkpoint remembers its last 100
        micro-batches, so call it at least that often.
        """
        log = batch_log(self.spark, f"{self.work}/checkpoint")
        last, marks = log.agg(F.max("batch")).first()[0], f"{self.work}/corrected"
        done = self.spark.read.parquet(marks).agg(F.max("batch")).first()[0] if path_exists(self.spark, marks) else -1
        if last == done:
            return self.rows().limit(0)
        # micro-batches before the last correction have no late records left
        log = log.withColumn("watermark_ms", F.when(F.col("batch") > done, F.col("watermark_ms")).otherwise(0))
        slot = f"{self._run()}/batch=corrected-{last:012d}"
        read = self._read_so_far(log)
        closed = lt.window_start(arrival_ms(), self.s.window_ms) + self.s.window_ms <= F.col("watermark_ms")
        late = dec.classify_records(read.where(closed), dedupe=False).select(*DECODED_FIELDS, "raw", "reason").distinct()
        late.write.mode("overwrite").parquet(f"{self.work}/late/{slot}")
        late = self.spark.read.parquet(f"{self.work}/late/{slot}")
        invalid = late.where("reason is not null").select("partition", "offset", "arrival_ms", "raw", "reason")
        known = self.quarantined().select("partition", "offset")
        (invalid.join(known, ["partition", "offset"], "left_anti")
         .write.mode("overwrite").parquet(f"{self._quarantine()}/{slot}"))
        late = late.where("reason is null")
        span = late.agg(F.min("arrival_ms"), F.max("arrival_ms")).first()
        near = F.lit(self.s.window_ms)
        if span[0] is not None:
            read = read.where((F.col("timestamp") >= F.timestamp_millis(F.lit(span[0]) - near))
                              & (F.col("timestamp") <= F.timestamp_millis(F.lit(span[1]) + near)))
        rows = windows_to_correct(dec.valid_messages(read, dedupe=False), late, self.s.window_ms)
        # some records met a closed window only just, and are in the output already
        new = rows.join(self.rows(), [*WINDOW, "partition", "offset"], "left_anti")
        self.enrich(job.stamped(new, self.s)).write.mode("overwrite").parquet(f"{self.work}/rows/{slot}")
        self.deliver(slot)
        self.spark.createDataFrame([(last,)], "batch bigint").write.mode("append").parquet(marks)
        return self.spark.read.parquet(f"{self.work}/rows/{slot}")

    def flush(self) -> None:
        """End of input: emit the windows still open in the query's state.  The stream cannot go on after it."""
        self.spark.range(1).write.mode("ignore").parquet(f"{self.work}/flushed")
        state = self.spark.read.format("statestore").load(f"{self.work}/checkpoint")
        winner = state.select("value.*").columns[0]
        self.emit(state.select("key.id", F.unix_millis("key.window.start").alias("window_start_ms"),
                               F.col(f"value.{winner}").alias("_w")), "end")

    # -- results
    def rows(self) -> DataFrame:
        """Every output row so far; a corrected one takes the place of those before it."""
        rows = self.spark.read.parquet(f"{self.work}/rows")
        if not path_exists(self.spark, f"{self.work}/late"):  # nothing was ever corrected
            return rows.drop("run", "batch")
        fixed = F.col("batch").startswith("corrected-")
        last = broadcast_if_small(rows.where(fixed).groupBy(*WINDOW).agg(F.max("batch").alias("last")))
        return (rows.join(last, WINDOW, "left").where(F.col("last").isNull() | (F.col("batch") == F.col("last")))
                .drop("run", "batch", "last"))

    def quarantined(self) -> DataFrame:
        """Every invalid record set aside so far."""
        return self.spark.read.parquet(f"{self._quarantine()}/{self._run()}").drop("batch")


def main(argv: list[str] | None = None) -> None:
    """Command-line entry: ``python -m eventide.streaming.window_job --settings job.properties --work DIR``."""
    import argparse

    from eventide.session import build_session

    ap = argparse.ArgumentParser(description="Debounce, stamp and enrich a topic as it arrives.")
    ap.add_argument("--settings", help="properties file; environment variables of the same dotted name override it")
    ap.add_argument("--work", required=True, help="shared folder for progress, open windows and rows")
    ap.add_argument("--every", default="1 second", help="trigger interval")
    ap.add_argument("--master", default=None)
    args = ap.parse_args(argv)
    spark = build_session(args.master, "eventide-stream")
    stream = StreamJob(spark, job.load_settings(args.settings), args.work)
    wait_for(stream.start(args.every), None, recover=stream.correct)


if __name__ == "__main__":
    main()
