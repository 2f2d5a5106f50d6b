"""Redelivery queries against plain Python."""

import hashlib
from collections import Counter, defaultdict

from tests import brute
from streamtally.plans import payments as plans


def test_duplicate_deliveries(spark, data_dir):
    groups = defaultdict(list)
    for t in ("payment_messages", "log_messages"):
        for r in brute.rows(data_dir, t):
            groups[(r["topic"], r["partition"], r["offset"])].append(
                (r["key"], r["value"], r["timestamp"], r["timestampType"])
            )
    want = {k: (len(v), len(set(v)) == 1) for k, v in groups.items() if len(v) >= 2}
    got = {tuple(r[:3]): (r.copies, r.same_content) for r in plans.duplicate_deliveries(spark, data_dir).collect()}
    assert got == want


def test_duplicate_deliveries_sees_differing_copies(spark):
    from streamtally.operators.deliveries import duplicate_deliveries

    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    rows = [
        (None, b"a", "t", 0, 1, None, 0),
        (None, b"a", "t", 0, 1, None, 0),
        (b"a", None, "t", 0, 2, None, 0),
        (None, b"a", "t", 0, 2, None, 0),
        (None, b"a", "t", 0, 3, None, 0),
    ]
    got = {r.offset: (r.copies, r.same_content) for r in duplicate_deliveries(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: (2, True), 2: (2, False)}


def test_repeated_payloads(spark, data_dir):
    offs = defaultdict(set)
    for r in brute.rows(data_dir, "payment_messages"):
        if r["value"]:
            offs[(r["topic"], r["partition"], r["value"])].add(r["offset"])
    want = {k: (len(s), min(s), max(s)) for k, s in offs.items() if len(s) >= 2}
    got = {(r.topic, r.partition, bytes(r.value)): (r.copies, r.first_offset, r.last_offset) for r in plans.repeated_payment_payloads(spark, data_dir).collect()}
    assert got == want


def test_frequent_and_rare_payloads_are_counted_alike(spark):
    """Payloads here are made up for the test."""
    from streamtally.operators.deliveries import repeated_payloads

    rows = [("t", 0, b"once %d" % i, i) for i in range(4000)]
    rows += [("t", i % 2, b"ping", 5000 + i) for i in range(1500)]
    rows += [("t", 0, b"twice %d" % (i // 2), 7000 + i) for i in range(2000)]
    rows += [(None, None, b"a", 1), (None, None, b"a", 2), ("t", None, b"a", 3), ("t", 0, b"A", 4), ("t", 0, b"a", 5), ("t", 0, b"a ", 6)]
    rows += [("t", 0, v, i) for v in (None, b"", b"\xff\x00") for i in (8, 9)]
    rows += rows[::3] + rows[:10]  # landed again
    offsets = defaultdict(set)
    for topic, partition, value, offset in rows:
        if value:
            offsets[topic, partition, value].add(offset)
    want = {(*k, len(s), min(s), max(s)) for k, s in offsets.items() if len(s) >= 2}
    table = spark.createDataFrame(rows, "topic string, partition int, value binary, offset long")
    got = [(r.topic, r.partition, bytes(r.value), *r[3:]) for r in repeated_payloads(table).collect()]
    assert len(got) == len(want) and set(got) == want
    assert repeated_payloads(table.limit(0)).collect() == []


def test_dedupe_by_text(spark, data_dir):
    want, open_keys = Counter(), set()
    seen = set()
    for r in brute.rows(data_dir, "payment_messages"):
        if not r["value"] or r["value"] in seen:
            continue
        seen.add(r["value"])
        k = hashlib.sha256(r["value"]).hexdigest()
        e = brute.payment_elements(r["value"])
        if e == "open":
            open_keys.add(k)
            continue
        for el in e:
            want[(k, *el)] += 1
    got = Counter(tuple(r) for r in plans.dedupe_payments_by_text(spark, data_dir).collect() if r.payload_key not in open_keys)
    assert got == want
