"""Log parsing and per-minute counts checked against plain-Python parsing."""

import datetime as dt
from collections import Counter

import pytest

from tests import brute
from streamtally.plans import logs as plans

# Lines made up for the test: the layouts the parser must accept or reject.
EDGE_LINES = [
    ("2024-03-01 10:00:05 ERROR disk full", (dt.datetime(2024, 3, 1, 10, 0, 5), "ERROR")),
    ("2024-03-01 10:00:59 INFO ok", (dt.datetime(2024, 3, 1, 10, 0, 59), "INFO")),
    ("2024-03-01 10:01:00 ERROR", (dt.datetime(2024, 3, 1, 10, 1), "ERROR")),
    ("2024-03-01 10:01:10 Error mixed", (dt.datetime(2024, 3, 1, 10, 1, 10), "E")),
    ("2024-03-01 10:01:20 ERRORS many", (dt.datetime(2024, 3, 1, 10, 1, 20), "ERRORS")),
    ("2024-03-01 10:01:30 ERROR: x", (dt.datetime(2024, 3, 1, 10, 1, 30), "ERROR")),
    ("2023-02-30 10:00:00 WARN clamp", (dt.datetime(2023, 2, 28, 10), "WARN")),
    ("2025-02-29 10:00:00 WARN clamp", (dt.datetime(2025, 2, 28, 10), "WARN")),
    ("2024-03-01 24:00:00 WARN roll", (dt.datetime(2024, 3, 2), "WARN")),
    ("2024-03-10 02:30:45 INFO gap", (dt.datetime(2024, 3, 10, 2, 30, 45), "INFO")),
    ("2024-03-01 10:01:40 error lower", None),
    ("2024-03-01 10:01:50.123 ERROR ms", None),
    ("2024-03-01T10:02:00 ERROR iso", None),
    (" 2024-03-01 10:02:00 ERROR lead", None),
    ("2024-13-01 10:00:00 ERROR month", None),
    ("2024-03-32 10:00:00 ERROR day", None),
    ("2024-03-01 10:03:60 INFO leap", None),
    ("2024-03-01 24:00:01 INFO past", None),
    ("0000-01-01 00:00:00 INFO y0", None),
    ("2024-03-01 10:03:00 ERROR a\nb", None),
    ("2024-03-01 10:03:00 ERROR a\n", None),
    ("2024-03-01 10:03:00 ERROR a\r\n", None),
    ("2024-03-01 10:03:00 ERROR a\u2028b", None),
    ("2024-03-01 10:03:00 ", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_edge_lines(spark, zone):
    from streamtally.operators.logs import valid_lines

    rows = [(b"" if s == "" else (s.encode() if s is not None else None), "t", 0, i, None, None, 0) for i, (s, _) in enumerate(EDGE_LINES)]
    env = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint, key binary, timestamp timestamp, timestampType int")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {r.offset: (r.time, r.level) for r in valid_lines(env).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    want = {i: w for i, (_, w) in enumerate(EDGE_LINES) if w is not None}
    assert got == want
    for i, (s, w) in enumerate(EDGE_LINES):
        assert brute.parse_log(None if s is None else s.encode()) == w, s


def _lines(data_dir):
    out = []
    for r in brute.rows(data_dir, "log_messages"):
        p = brute.parse_log(r["value"])
        out.append((r, p))
    return out


def test_log_table_and_rejected_cover_input(spark, data_dir):
    lines = _lines(data_dir)
    want = Counter((r["topic"], r["partition"], r["offset"], *p) for r, p in lines if p)
    got = Counter(tuple(r) for r in plans.log_table(spark, data_dir).collect())
    assert got == want
    want_bad = Counter((r["topic"], r["partition"], r["offset"], r["value"]) for r, p in lines if not p)
    got_bad = Counter(
        (r.topic, r.partition, r.offset, None if r.value is None else bytes(r.value))
        for r in plans.rejected_log_lines(spark, data_dir).collect()
    )
    assert got_bad == want_bad


def test_minute_counts(spark, data_dir):
    lines = [(r, p) for r, p in _lines(data_dir) if p]
    all_lvl = Counter(brute.minute(p[0]) for _, p in lines)
    err = Counter(brute.minute(p[0]) for _, p in lines if p[1] == "ERROR")
    by_lvl = Counter((brute.minute(p[0]), p[1]) for _, p in lines)
    assert {r.log_time: r.log_count for r in plans.lines_per_minute(spark, data_dir).collect()} == all_lvl
    assert {r.log_time: r.log_count for r in plans.errors_per_minute(spark, data_dir).collect()} == err
    assert {(r.log_time, r.level): r.log_count for r in plans.counts_per_minute_by_level(spark, data_dir).collect()} == by_lvl
    rate = {r.log_time: (r.line_count, r.error_count, r.error_share) for r in plans.error_rate_per_minute(spark, data_dir).collect()}
    assert rate == {m: (n, err.get(m, 0), err.get(m, 0) / n) for m, n in all_lvl.items()}
    assert plans.error_lines(spark, data_dir).count() == sum(err.values())


def test_late_lines(spark, data_dir):
    want = Counter()
    for r, p in _lines(data_dir):
        if not p:
            continue
        lag = brute.utc(r["timestamp"]) - p[0]
        if lag > dt.timedelta(minutes=10):
            want[(r["topic"], r["partition"], r["offset"], p[0], lag // dt.timedelta(seconds=1))] += 1
    got = Counter(
        (r.topic, r.partition, r.offset, r.time, r.lateness_seconds) for r in plans.late_log_lines(spark, data_dir).collect()
    )
    assert got == want


def test_trailing_counts(spark, sf001):
    epoch = dt.datetime(1970, 1, 1)
    want, want_err = Counter(), Counter()
    for r, p in _lines(sf001):
        if not p:
            continue
        s = (brute.utc(r["timestamp"]) - epoch) // dt.timedelta(seconds=1)
        first = s // 5 * 5
        for k in range(12):
            start = epoch + dt.timedelta(seconds=first - 5 * k)
            want[(start, brute.minute(p[0]))] += 1
            if p[1] == "ERROR":
                want_err[(start, brute.minute(p[0]))] += 1
    got = {(r.window_start, r.log_time): r.log_count for r in plans.trailing_log_counts(spark, sf001).collect()}
    assert got == dict(want)
    got = {(r.window_start, r.log_time): r.log_count for r in plans.trailing_error_counts(spark, sf001).collect()}
    assert got == dict(want_err)
