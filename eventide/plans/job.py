"""The debounce-and-enrich job: settings, and the batch run.

decode topic records -> set invalid ones aside -> keep the latest message per
id and arrival window -> stamp the processing time -> enrich from a lookup
table or a remote service (after debouncing, once per output row) -> encode
as compact JSON -> append to the output topic or folder.

Settings come from a properties file; an environment variable with the same
dotted name overrides the file, and explicit overrides win over both.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.codec import encode_json
from eventide.operators import decode as dec
from eventide.operators import latest as lt
from eventide.operators.broadcast import DEFAULT_BROADCAST_LIMIT_BYTES, broadcast_if_small, measured_bytes
from eventide.operators.enrich import (ReplayClock, ReplayFetch, RetryPolicy, attach_replies,
                                       enrich_from_table, enrich_remote, grouped_replies)
from eventide.schema import DECODED_FIELDS, MESSAGE_FIELDS
from eventide.session import cut_lineage, scratch_path, shuffle_partitions
from eventide.sources import kafka
from eventide.sources.records import (read_landed_records, read_lookup_entries,
                                      read_lookup_replies, spread)
from eventide.sources.sinks import write_records

JOB_COLUMNS = MESSAGE_FIELDS + ["window_start_ms"]


@dataclass
class JobSettings:
    """Job parameters, by the dotted names used in settings files."""

    kafka_bootstrap_servers: str = ""
    source_kafka_topic: str = "acct.activity.raw"
    source_kafka_consumer_group_id: str = "debouncer"
    source_kafka_consumer_auto_offset_reset: str = "earliest"
    source_kafka_parallelism: int = 1
    source_path: str = ""
    source_lateness_seconds: float = 3600.0
    sink_kafka_topic: str = "acct.activity.clean"
    sink_kafka_parallelism: int = 0
    sink_path: str = ""
    quarantine_path: str = ""
    debouncing_parallelism: int = 0
    debouncing_window_size_seconds: float = 2.0
    transformation_parallelism: int = 1
    enrichment_parallelism: int = 5
    enrichment_api_url: str = "http://localhost:8000/enrich"
    enrichment_timeout_ms: int = 10000
    enrichment_max_retries: int = 3
    enrichment_capacity: int = 100
    enrichment_share: bool = False
    enrichment_on_timeout: str = "fail"
    enrichment_mode: str = "table"
    enrichment_lookup_path: str = ""
    enrichment_replies_path: str = ""
    clock: str = "replay"

    @property
    def window_ms(self) -> int:
        return int(round(self.debouncing_window_size_seconds * 1000))


def _dotted(name: str) -> str:
    return name.replace("_", ".")


def read_properties(path: str) -> dict[str, str]:
    """``key=value`` lines; ``#`` and ``!`` start comments."""
    out: dict[str, str] = {}
    with open(path, encoding="utf-8") as fh:
        for line in fh:
            line = line.strip()
            if not line or line[0] in "#!" or "=" not in line:
                continue
            k, v = line.split("=", 1)
            out[k.strip()] = v.strip()
    return out


def load_settings(path: str | None = None, env: Mapping[str, str] | None = None,
                  overrides: Mapping[str, object] | None = None) -> JobSettings:
    """Settings from a file, then environment variables of the same dotted name, then overrides."""
    env = os.environ if env is None else env
    values: dict[str, str] = read_properties(path) if path else {}
    settings = JobSettings()
    for f in fields(JobSettings):
        key = _dotted(f.name)
        raw = env.get(key, values.get(key))
        if raw is None:
            continue
        typ = type(getattr(settings, f.name))
        setattr(settings, f.name, raw.strip().lower() == "true" if typ is bool else typ(raw))
    for k, v in (overrides or {}).items():
        setattr(settings, k.replace(".", "_"), v)
    return settings


def read_source(spark: SparkSession, s: JobSettings) -> DataFrame:
    """The job's input records: landed files when a source path is set, else the Kafka topic."""
    if s.source_path:
        return spread(read_landed_records(spark, s.source_path))
    return kafka.read_topic(spark, s.kafka_bootstrap_servers, s.source_kafka_topic,
                            group_id=s.source_kafka_consumer_group_id,
                            starting_offsets=s.source_kafka_consumer_auto_offset_reset,
                            min_partitions=s.source_kafka_parallelism)


def clock_column(s: JobSettings):
    """The replay clock stamps each row with its window end; the wall clock with now."""
    if s.clock == "replay":
        return F.col("window_start_ms") + F.lit(s.window_ms)
    return None


def stamped(rows: DataFrame, s: JobSettings) -> DataFrame:
    """Debounced rows with their processing time; incoming enrichment is cleared."""
    return lt.stamp_processing_time(rows, clock_column(s)).select(
        *MESSAGE_FIELDS, "window_start_ms", "partition", "offset")


def debounce_and_stamp(valid: DataFrame, s: JobSettings) -> DataFrame:
    """Latest message per (id, window), stamped."""
    return stamped(lt.debounce(valid, s.window_ms, count_messages=False), s)


def enricher(spark: SparkSession, s: JobSettings,
             fetch_factory: Callable | None = None, rows: int = 0) -> Callable[[DataFrame], DataFrame]:
    """The lookup stage that the settings name: ``table``, ``remote``, ``replay`` or ``none``.

    It takes debounced rows and looks each up once.  A lookup table is measured
    once, however many batches a stream sends through the stage.  ``rows``, about
    how many rows come at once, decides whether remote lookups go in rounds.
    """
    if s.enrichment_mode == "none":
        return lambda rows: rows
    if s.enrichment_mode == "table":
        lookup = read_lookup_entries(spark, s.enrichment_lookup_path)
        small = measured_bytes(lookup.select("id", "enrichmentData")) <= DEFAULT_BROADCAST_LIMIT_BYTES
        return lambda rows: enrich_from_table(rows, lookup, broadcast=small).drop("hit")
    remote = partial(enrich_remote, url=s.enrichment_api_url,
                     policy=RetryPolicy(max_retries=s.enrichment_max_retries),
                     deadline_ms=s.enrichment_timeout_ms, capacity=s.enrichment_capacity,
                     tasks=s.enrichment_parallelism, on_timeout=s.enrichment_on_timeout, share=s.enrichment_share,
                     rows=rows)
    if s.enrichment_mode == "replay":
        # grouped and measured once, however many batches a stream sends through the stage
        replies = broadcast_if_small(cut_lineage(grouped_replies(read_lookup_replies(spark, s.enrichment_replies_path))))
        return lambda rows: remote(attach_replies(rows, replies), fetch_factory=ReplayFetch,
                                   clock_factory=ReplayClock, context_col="_replies")
    return partial(remote, fetch_factory=fetch_factory)


def encoded(rows: DataFrame, topic: str) -> DataFrame:
    """Output records: compact JSON value, no key."""
    return rows.select(
        F.lit(None).cast("binary").alias("key"),
        encode_json(*[F.col(c) for c in MESSAGE_FIELDS]).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def windows_and_invalid(records: DataFrame, window_ms: int) -> DataFrame:
    """The winner of each id and window, and each invalid record once with its text and reason.

    Invalid records pass through the same aggregation as groups of their own, so
    one pass over the topic gives both and drops copies before the shuffle.
    """
    c = dec.classify_records(records, dedupe=False)
    invalid = F.col("reason").isNotNull()
    rows = c.select(*DECODED_FIELDS, F.when(invalid, F.col("raw")).alias("raw"), "reason",
                    F.when(invalid, F.struct("topic", "partition", "offset")).alias("invalid"),
                    lt.window_start(F.col("arrival_ms"), window_ms).alias("window_start_ms"))
    payload = F.struct(*[f for f in DECODED_FIELDS if f != "id"], "raw", "reason")
    won = rows.groupBy("id", "invalid", "window_start_ms").agg(F.max_by(payload, lt.winner_order()).alias("won"))
    return won.select("id", "window_start_ms", "won.*")


def run_batch(spark: SparkSession, s: JobSettings, result_path: str) -> DataFrame:
    """Run the job once over everything the source holds.

    The debounced windows and the invalid records are written once, split by
    validity.  The lookup reads the former; the latter go to the quarantine
    folder with their reason.  The enriched rows are written to ``result_path``
    (so that no lookup is repeated); the JSON output and the returned DataFrame
    both read that table.
    """
    with shuffle_partitions(spark, s.debouncing_parallelism):
        windows, invalid = dec.split_by_validity(
            windows_and_invalid(read_source(spark, s), s.window_ms), scratch_path(spark, "windows"))
        if s.quarantine_path:
            invalid.select(*dec.INVALID_FIELDS).write.mode("append").parquet(s.quarantine_path)
        enricher(spark, s, rows=windows.count())(stamped(windows, s)).write.mode("overwrite").parquet(result_path)
    result = spark.read.parquet(result_path)
    out = encoded(result, s.sink_kafka_topic)
    if s.sink_kafka_parallelism:
        out = out.repartition(s.sink_kafka_parallelism)
    if s.kafka_bootstrap_servers and not s.sink_path:
        write_records(out, s.sink_kafka_topic, bootstrap_servers=s.kafka_bootstrap_servers)
    elif s.sink_path:
        write_records(out, s.sink_kafka_topic, folder=s.sink_path)
    return result


def main(argv: list[str] | None = None) -> None:
    """Command-line entry: ``python -m eventide.plans.job --settings job.properties --result DIR``."""
    import argparse

    from eventide.session import build_session

    ap = argparse.ArgumentParser(description="Debounce, stamp and enrich a topic once.")
    ap.add_argument("--settings", help="properties file; environment variables of the same "
                                       "dotted name override it")
    ap.add_argument("--result", required=True, help="folder for the enriched rows")
    ap.add_argument("--master", default=None)
    args = ap.parse_args(argv)
    spark = build_session(args.master, "eventide-job")
    run_batch(spark, load_settings(args.settings), args.result)


if __name__ == "__main__":
    main()
