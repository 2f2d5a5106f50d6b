"""Source options, positions and resuming."""

import json
from collections import Counter

import pytest

from tests import brute
from streamtally.plans import offsets as plans
from streamtally.sources.envelopes import kafka_options


def test_kafka_subscribe_options():
    o = kafka_options("b:9092", topics=["payments-card", "payments-wallet"], client_options={"sasl.kerberos.service.name": "kafka", "max.poll.records": 10})
    assert o["subscribe"] == "payments-card,payments-wallet"
    assert o["startingOffsets"] == "earliest"
    assert o["kafka.sasl.kerberos.service.name"] == "kafka"
    assert o["kafka.max.poll.records"] == "10"
    assert o["failOnDataLoss"] == "false"


def test_kafka_assign_and_timestamp_options():
    o = kafka_options("b:9092", assign={"service-logs": {0: 10, 2: 7}}, fail_on_data_loss=True)
    assert json.loads(o["assign"]) == {"service-logs": [0, 2]}
    assert json.loads(o["startingOffsets"]) == {"service-logs": {"0": 10, "2": 7}}
    assert o["failOnDataLoss"] == "true"
    o = kafka_options("b:9092", topics=["t"], starting_timestamp_ms=1741219200000, max_offsets_per_trigger=1000)
    assert o["startingTimestamp"] == "1741219200000"
    assert o["startingOffsetsByTimestampStrategy"] == "latest"
    assert o["maxOffsetsPerTrigger"] == "1000"


def test_stored_positions(spark, data_dir):
    got = {(r.topic, r.partition): r.offset for r in plans.stored_positions(spark, data_dir).collect()}
    assert got == brute.stored_positions(data_dir)


def test_resume(spark, data_dir):
    pos = brute.stored_positions(data_dir, brute.LOG_TOPIC)
    src = brute.rows(data_dir, "log_messages")
    strict = Counter((r["topic"], r["partition"], r["offset"]) for r in src if (r["topic"], r["partition"]) in pos and r["offset"] >= pos[(r["topic"], r["partition"])])
    every = Counter((r["topic"], r["partition"], r["offset"]) for r in src if r["offset"] >= pos.get((r["topic"], r["partition"]), -1))
    got = Counter((r.topic, r.partition, r.offset) for r in plans.resume_log_topic_strict(spark, data_dir).collect())
    assert got == strict
    got = Counter((r.topic, r.partition, r.offset) for r in plans.resume_log_topic_all_partitions(spark, data_dir).collect())
    assert got == every


def test_strict_resume_rejects_positions_out_of_range(spark):
    from streamtally.sources.positions import resume_from

    env = spark.createDataFrame(
        [(None, b"x", "t", 0, 5, None, 0), (None, b"y", "t", 0, 6, None, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    ok = spark.createDataFrame([("t", 0, 7)], "topic string, partition int, offset bigint")
    assert resume_from(env, ok).count() == 0
    for bad in (4, 8):
        pos = spark.createDataFrame([("t", 0, bad)], "topic string, partition int, offset bigint")
        with pytest.raises(ValueError):
            resume_from(env, pos).count()


def test_offset_ranges_and_lag(spark, data_dir):
    rng = {}
    for t in ("log_messages", "payment_messages"):
        for r in brute.rows(data_dir, t):
            k = (r["topic"], r["partition"])
            lo, hi = rng.get(k, (r["offset"], r["offset"]))
            rng[k] = (min(lo, r["offset"]), max(hi, r["offset"]))
    got = {(r.topic, r.partition): (r.from_offset, r.until_offset - 1) for r in plans.offset_ranges(spark, data_dir).collect()}
    assert got == rng
    pos = brute.stored_positions(data_dir, brute.LOG_TOPIC)
    offs = {}
    for r in brute.rows(data_dir, "log_messages"):
        offs.setdefault((r["topic"], r["partition"]), set()).add(r["offset"])
    want = {}
    for k, s in offs.items():
        p = pos.get(k)
        want[k] = (max(s) + 1, p, sum(1 for o in s if p is None or o >= p))
    got = {(r.topic, r.partition): (r.end_offset, r.stored_offset, r.messages_behind) for r in plans.consumer_lag(spark, data_dir).collect()}
    assert got == want
