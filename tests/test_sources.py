"""Source and sink options, and the folder sink's record layout."""

from __future__ import annotations
from eventide.sources import kafka


def test_source_starts_at_earliest_and_names_topic():
    # Made-up broker addresses for the test.
    o = kafka.source_options("b1:9092,b2:9092", "acct.activity.raw", group_id="debouncer",
                             min_partitions=8, max_offsets_per_trigger=100000)
    assert o["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert o["subscribe"] == "acct.activity.raw"
    assert o["startingOffsets"] == "earliest"
    assert o["groupIdPrefix"] == "debouncer"
    assert o["minPartitions"] == "8" and o["maxOffsetsPerTrigger"] == "100000"
    assert "kafka.auto.offset.reset" not in o


def test_sink_waits_for_all_replicas():
    o = kafka.sink_options("b1:9092", "acct.activity.clean")
    assert o == {"kafka.bootstrap.servers": "b1:9092", "topic": "acct.activity.clean",
                 "kafka.acks": "all"}


def test_generated_events_decode_and_use_the_seeded_draw(spark):
    from eventide.operators.decode import valid_messages
    from eventide.sources.generate import generate_events
    recs = generate_events(spark, 3, partitions=2)
    msgs = sorted(valid_messages(recs).collect(), key=lambda r: r.timestamp)
    assert [m.id for m in msgs] == ["user_52752", "user_50686", "user_97612"]
    assert all(m.data.startswith("Event data ") for m in msgs)
    assert [(r.partition, r.offset) for r in recs.collect()] == [(0, 0), (1, 0), (0, 1)]


def test_sizing_scales_partitions_with_input():
    from eventide.session import sizing_conf
    small = sizing_conf(10 * 1024 ** 2, cores=8)
    big = sizing_conf(100 * 1024 ** 4, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
