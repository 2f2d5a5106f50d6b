"""Settlement, alerts, recovery, repair and reports against plain Python. Payments given here are made up for the test."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from streamtally.operators import settlement
from streamtally.operators.offsets import skipped_offsets
from streamtally.plans import logs as log_plans
from streamtally.plans import payments as payment_plans
from streamtally.plans import streams
from streamtally.plans.tables import error_log, log_messages, offset_commits
from streamtally.sources.envelopes import ENVELOPE_SCHEMA
from streamtally.streaming import jobs
from streamtally.streaming.results import BatchResults
from streamtally.workarea import new_run_dir
from tests import brute

DAY = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def payment(offset, amount, day=0, merchant="m", key=None, partition=0):
    value = json.dumps({"merchant_id": merchant, "amount": amount}).encode()
    return (key, bytearray(value), "payments-card", partition, offset, DAY + dt.timedelta(days=day), 0)


# -- settlement -------------------------------------------------------------------------------------
def test_merchant_settlement_job(spark, data_dir):
    days, seen = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0)]), set()
    for r in brute.rows(data_dir, "payment_messages"):
        sending = (r["topic"], r["partition"], r["key"], r["value"], r["timestamp"])
        elements = [] if sending in seen else brute.payment_elements(r["value"], exact=True)
        seen.add(sending)
        for _, merchant, amount in [] if elements == "open" else elements:
            if merchant is not None and amount is not None:
                d = days[merchant, brute.utc(r["timestamp"]).date()]
                i = 2 if amount < 0 else 0
                d[i] += 1
                d[i + 1] += abs(amount)
    want, balance = {}, defaultdict(Decimal)
    for (merchant, day), d in sorted(days.items()):
        balance[merchant] += d[1] - d[3]
        want[merchant, day] = (*d, balance[merchant])
    assert {tuple(r[:2]): tuple(r[2:]) for r in streams.merchant_settlement_job(spark, data_dir).collect()} == want


def test_any_order_of_delivery_gives_the_same_statements(spark):
    first = [payment(0, 100), payment(1, -30, 1), payment(2, 5, 3)]
    second = [payment(3, 100), payment(4, 7, 1), payment(5, 100, 3)]  # 3 is 0 sent again, 4 is late
    tables = []
    for files in ([first, second], [second, first], [first + second], [first, second, first]):
        landing = new_run_dir(spark, "landing")
        for rows in files:
            spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        folder = jobs.JobFolder(new_run_dir(spark, "settlement"))
        stream = spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        jobs.merchant_settlement(stream, folder).awaitTermination()
        tables.append(sorted((r.day.day, r.payment_count, r.refund_count, r.balance) for r in jobs.settlement_statements(folder.results(spark)).collect()))
    assert tables == [[(3, 1, 0, 100), (4, 1, 1, 77), (6, 2, 0, 182)]] * 4


# -- messages without resends -----------------------------------------------------------------------
def first_sendings(rows):
    """Offsets passed on, message by message in the order of their offsets."""
    clock, seen, out = {}, set(), set()
    for r in sorted({(r["topic"], r["partition"], r["offset"]): r for r in rows}.values(), key=lambda r: r["offset"]):
        part = r["topic"], r["partition"]
        clock[part] = max(r["timestamp"], clock.get(part, r["timestamp"]))
        sending = (*part, r["key"], r["value"], r["timestamp"])
        if r["timestamp"] < clock[part] - dt.timedelta(hours=24) or sending not in seen:
            out.add((*part, r["offset"]))
        seen.add(sending)
    return out


def test_payments_without_resends_job(spark, data_dir):
    rows = brute.rows(data_dir, "payment_messages")
    got = streams.payments_without_resends_job(spark, data_dir).collect()
    assert sorted((r.topic, r.partition, r.offset) for r in got) == sorted(first_sendings(rows))
    whole = {(r["topic"], r["partition"], r["offset"]): (r["key"], r["value"], r["timestampType"]) for r in rows}
    assert all(whole[r.topic, r.partition, r.offset] == (r.key, r.value, r.timestampType) for r in got)


def test_batches_and_restarts_pass_the_same_messages_on(spark):
    late = dt.timedelta(days=1, microseconds=1)
    times = [DAY, DAY, DAY + dt.timedelta(days=1), DAY, DAY + late, DAY, DAY, DAY + late, DAY + late]
    rows = [(None, bytearray(b"x"), "payments-card", 0, i, t, 0) for i, t in enumerate(times)]
    for cuts in ([9], [1, 2, 3, 4, 5, 6, 7, 8, 9], [4, 9]):
        landing, folder, start = new_run_dir(spark, "landing"), jobs.JobFolder(new_run_dir(spark, "resends")), 0
        for end in cuts:  # a new query for every file
            spark.createDataFrame(rows[max(start - 1, 0) : end], ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
            jobs.payments_without_resends(spark.readStream.schema(ENVELOPE_SCHEMA).parquet(landing), folder).awaitTermination()
            start = end
        assert sorted(r.offset for r in jobs.passed_on(folder.results(spark)).collect()) == [0, 2, 4, 5, 6]


# -- alerts -------------------------------------------------------------------------------------------
def test_merchant_spike_alerts(spark, sf001):
    totals = [r for r in payment_plans.merchant_sliding_totals(spark, sf001).collect() if r.merchant_id is not None and r.total_amount is not None]
    by_merchant = defaultdict(list)
    for r in totals:
        by_merchant[r.merchant_id].append(r)
    want = {}
    for r in totals:
        past = [p.total_amount for p in by_merchant[r.merchant_id] if r.window_start - dt.timedelta(hours=24) <= p.window_start and p.window_end <= r.window_start]
        if len(past) >= 12 and sum(past) > 0 and r.total_amount > 3 * Fraction(sum(past), len(past)):
            want[r.merchant_id, r.window_start] = (r.total_amount, pytest.approx(sum(past) / len(past)))
    got = {(r.merchant_id, r.window_start): (r.total_amount, r.baseline) for r in payment_plans.merchant_spike_alerts(spark, sf001).collect()}
    assert got == want and len(want) > 100


def test_exactly_three_times_is_no_spike_and_gaps_are_no_zeros(spark):
    def alerts(last, gap=1, history=12):
        rows = [("m", DAY + dt.timedelta(minutes=10 * gap * i), 10) for i in range(history)]
        rows.append(("m", DAY + dt.timedelta(minutes=10 * gap * history), last))
        rows = [(m, s, s + dt.timedelta(minutes=10), a) for m, s, a in rows]
        totals = spark.createDataFrame(rows, "merchant_id string, window_start timestamp, window_end timestamp, total_amount long")
        return [(r.total_amount, r.baseline) for r in settlement.spike_alerts(totals).collect()]

    assert alerts(30) == [] and alerts(31) == [(31, 10.0)] and alerts(31, gap=5) == [(31, 10.0)]
    assert alerts(31, history=11) == [] and alerts(31, gap=13) == []  # at 130 minutes apart, a day holds 11


# -- recovery ------------------------------------------------------------------------------------------
RECOVERY = [
    # key, payload, recovered (element, merchant, amount)
    (b"k", '{"merchant_id":"a","amount":5}', []),
    (b"k", '{"MERCHANT_ID":"a","Amount":5}', [(0, "a", 5.0)]),
    (b"k", '{"merchant_id":"a","amount":"40"}', [(0, "a", 40.0)]),
    (b"k", '{"merchant_id":"a","amount":" 40"}', []),
    (b"k", '{"merchant_id":"a","amount":""}', []),
    (b"k", '{"merchant_id":"a","amount":"1e999"}', []),
    (b"k", '{"amount":7}', [(0, "k", 7.0)]),
    (b"", '{"amount":7}', []),
    (None, '{"amount":7}', []),
    (b"k\xff", '{"merchant_id":{"x":1},"amount":"-1.5E1"}', [(0, "k�", -15.0)]),
    (b"k", '{"merchant_id":"a","MERCHANT_ID":"b","amount":"5"}', []),
    (b"k", '{"merchant_id":"a","amount":{"v":5}}', []),
    (b"k", '[{"merchant_id":"a","amount":1}, 5, {"merchant_id":"b","amount":"2"}, {"amount":3}]', [(2, "b", 2.0), (3, "k", 3.0)]),
    (b"k", '{"merchant_id":"a","amount":"4"', []),
    (b"k", "", []),
    (b"k", None, []),
]


def test_recovered_payments_replace_their_unusable_rows(spark, sf001):
    folder = jobs.JobFolder(new_run_dir(spark, "load"))
    jobs.payment_load(streams._payments_stream(spark, sf001), folder).awaitTermination()
    results = folder.results(spark)
    key = lambda rows: {tuple(r[:4]): tuple(r[4:]) for r in rows.collect()}
    before, quarantined = key(jobs.loaded_payments(results)), jobs.quarantined_messages(results).count()
    jobs.recover_payments(results)
    after, recovered = key(jobs.loaded_payments(results)), key(jobs.archived(results, "recovered", jobs.PAYMENTS_TABLE))
    assert after.keys() == before.keys() and len(recovered) > 50
    assert after == before | recovered and all(None in before[k] and None not in v for k, v in recovered.items())
    left = jobs.quarantined_messages(results).count()
    assert left == len({k[:3] for k, v in after.items() if None in v}) < quarantined
    jobs.recover_payments(results)
    assert key(jobs.loaded_payments(results)) == after


# -- repair --------------------------------------------------------------------------------------------
def test_error_log_repair_job(spark, data_dir):
    start = dt.datetime(2025, 3, 3)
    stored = {r["log_time"]: r["log_count"] for r in brute.rows(data_dir, "error_log")}
    positions = brute.stored_positions(data_dir, brute.LOG_TOPIC)
    recount = Counter()
    for r in brute.unique_by_id(brute.rows(data_dir, "log_messages")):
        line = brute.parse_log(r["value"])
        if line and r["offset"] < positions.get((r["topic"], r["partition"]), 0) and brute.minute(line[0]) >= start:
            recount[brute.minute(line[0])] += 1
    want = {m: (stored.get(m), stored[m] if m < start else recount.get(m)) for m in stored.keys() | recount.keys()}
    assert {r.log_time: (r.stored_count, r.log_count) for r in streams.error_log_repair_job(spark, data_dir).collect()} == want


def test_a_second_repair_changes_nothing(spark, sf001):
    results = BatchResults(spark, new_run_dir(spark, "repair"))
    jobs.seed_minute_counts(results, error_log(spark, sf001), offset_commits(spark, sf001))
    positions = sorted(results.positions().collect())
    for _ in range(2):
        found = jobs.repair_minute_counts(results, log_messages(spark, sf001), streams.REPAIR_START).collect()
        want = {r.log_time: r.log_count for r in found if r.log_count is not None}
        assert {r.log_time: r.log_count for r in jobs.minute_counts(results).collect()} == want
    assert all(r.stored_count == r.log_count for r in found)
    assert sorted(results.positions().collect()) == positions


# -- reports --------------------------------------------------------------------------------------------
def test_archive_merchant_report(spark, sf001):
    archive = streams.payments_archive_job(spark, sf001).collect()
    want = defaultdict(lambda: [0, 0, None])
    for r in archive:
        w = want[r.merchant_id]
        w[0] += 1
        if r.amount is None or not NUMBER.fullmatch(r.amount):
            w[1] += 1
        else:
            w[2] = (w[2] or 0) + float(r.amount)
    got = {r.merchant_id: [r.message_count, r.unreadable_count, r.total_amount] for r in streams.archive_merchant_report(spark, sf001).collect()}
    assert got == {m: [a, b, None if t is None else pytest.approx(t)] for m, (a, b, t) in want.items()}


def test_other_sessions_see_what_is_archived_later(spark):
    landing, folder = new_run_dir(spark, "landing"), jobs.JobFolder(new_run_dir(spark, "archive"))
    table = folder.root.rsplit("/", 1)[1].replace("-", "_")
    other, counts = spark.newSession(), []
    for offset in range(3):
        spark.createDataFrame([payment(offset, 1)], ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        jobs.payments_archive(spark.readStream.schema(ENVELOPE_SCHEMA).parquet(landing), folder, table=table).awaitTermination()
        counts.append(other.sql(f"SELECT count(DISTINCT offset), count(*) FROM {table} WHERE merchant_id = 'm'").first()[:])
    assert counts == [(1, 1), (2, 2), (3, 3)]


def test_payment_health_per_minute(spark, data_dir):
    want = defaultdict(lambda: [0, 0, 0, 0])
    rejected = Counter(tuple(r[:3]) for r in payment_plans.rejected_payment_messages(spark, data_dir).collect())
    for r in brute.rows(data_dir, "payment_messages"):
        want[brute.minute(brute.utc(r["timestamp"]))][(r["topic"], r["partition"], r["offset"]) in rejected] += 1
    for r in brute.rows(data_dir, "log_messages"):
        line = brute.parse_log(r["value"])
        if line:
            want[brute.minute(line[0])][2] += 1
            want[brute.minute(line[0])][3] += line[1] == "ERROR"
    assert {r.minute: list(r[1:]) for r in log_plans.payment_health_per_minute(spark, data_dir).collect()} == {m: [int(x) for x in c] for m, c in want.items()}


@pytest.mark.parametrize("stretch", [1, 3, 1000])
def test_gaps_are_found_within_and_between_stretches(spark, stretch):
    held = [2, 3, 3, 6, 7, 20, 21, 30]
    rows = [(None, None, "t", p, o, DAY + dt.timedelta(minutes=o), 0) for o in held for p in (0, 1)]
    got = skipped_offsets(spark.createDataFrame(rows, ENVELOPE_SCHEMA), stretch).where("partition = 1").collect()
    assert sorted((r.from_offset, r.until_offset, r.missing_count) for r in got) == [(4, 6, 2), (8, 20, 12), (22, 30, 8)]
    assert all(brute.utc(r.time_before.astimezone(dt.timezone.utc)).minute == (r.from_offset - 1) % 60 for r in got)
