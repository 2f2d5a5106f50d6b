"""Payment decoding and totals checked row by row against plain-Python decoding."""

from collections import Counter, defaultdict
import math

from tests import brute
from streamtally.plans import payments as plans

ID = ("topic", "partition", "offset")


def _ids(r):
    return (r["topic"], r["partition"], r["offset"])


def test_message_text_round_trip(spark, data_dir):
    got = Counter(tuple(r) for r in plans.message_text(spark, data_dir).collect())
    want = Counter()
    for t in ("log_messages", "payment_messages"):
        for r in brute.rows(data_dir, t):
            want[(*_ids(r), brute.text(r["value"]))] += 1
    assert got == want


def test_payments_text(spark, data_dir):
    got = plans.payments_text(spark, data_dir).collect()
    src = brute.rows(data_dir, "payment_messages")
    assert len(got) == len(src)
    want = Counter()
    for r in src:
        m, a = brute.payment_text_fields(r["value"])
        want[_ids(r)] += 1
        want[(*_ids(r), "m", None if m is None else (m if isinstance(m, str) else str(m)))] += 1
    have = Counter()
    for r in got:
        have[tuple(r[:3])] += 1
        have[(*r[:3], "m", r.merchant_id)] += 1
    # merchant ids may be numbers; the text must read back as that number
    assert {k: v for k, v in have.items() if len(k) == 3} == {k: v for k, v in want.items() if len(k) == 3}
    by_id = defaultdict(list)
    for r in src:
        by_id[_ids(r)].append(brute.payment_text_fields(r["value"]))
    for r in got:
        m, a = by_id[tuple(r[:3])][0]
        if isinstance(m, str) or m is None:
            assert r.merchant_id == m
        elif brute.is_number(m):
            assert float(r.merchant_id) == float(m)
        if a is None:
            assert r.amount is None
        elif isinstance(a, str):
            assert r.amount == a
        elif brute.is_number(a):
            assert float(r.amount) == float(a)


def test_payments_typed(spark, data_dir):
    got = Counter(
        (r.topic, r.partition, r.offset, r.merchant_id, r.amount, r.payload_ts)
        for r in plans.payments_typed(spark, data_dir).collect()
    )
    want = Counter((*_ids(r), *brute.payment_typed(r["value"])) for r in brute.rows(data_dir, "payment_messages"))
    assert got == want


def _elements(data_dir, exact=False):
    want, open_ids = Counter(), set()
    for r in brute.rows(data_dir, "payment_messages"):
        e = brute.payment_elements(r["value"], exact)
        if e == "open":
            open_ids.add(_ids(r))
            continue
        for el in e:
            want[(*_ids(r), *el)] += 1
    return want, open_ids


def test_payments_table(spark, data_dir):
    want, open_ids = _elements(data_dir)
    got = Counter(
        tuple(r) for r in plans.payments_table(spark, data_dir).collect() if tuple(r[:3]) not in open_ids
    )
    assert got == want


def test_payments_decimal(spark, data_dir):
    want, open_ids = _elements(data_dir, exact=True)
    got = Counter(
        tuple(r) for r in plans.payments_decimal(spark, data_dir).collect() if tuple(r[:3]) not in open_ids
    )
    assert got == want


def test_rejected_and_kept_cover_input(spark, data_dir):
    rejected = Counter(tuple(r[:3]) for r in plans.rejected_payment_messages(spark, data_dir).collect())
    want = Counter()
    for r in brute.rows(data_dir, "payment_messages"):
        e = brute.payment_elements(r["value"])
        usable = e != "open" and any(m is not None and a is not None for _, m, a in e)
        if not usable:
            want[_ids(r)] += 1
    assert rejected == want


def test_merchant_totals(spark, data_dir):
    want, have_amount = defaultdict(float), defaultdict(bool)
    for r in brute.rows(data_dir, "payment_messages"):
        e = brute.payment_elements(r["value"])
        if e == "open":
            continue
        for _, m, a in e:
            want[m] += a or 0.0
            have_amount[m] |= a is not None
    got = {r.merchant_id: r.total_amount for r in plans.merchant_totals(spark, data_dir).collect()}
    assert set(got) - {None} == set(want) - {None}
    for m, total in got.items():
        if m is None:
            continue
        if not have_amount[m]:
            assert total is None
        else:
            assert math.isclose(total, want[m], rel_tol=1e-9, abs_tol=1e-6)


def test_merchant_totals_int(spark, data_dir):
    want = defaultdict(lambda: None)
    for r in brute.rows(data_dir, "payment_messages"):
        m, a, _ = brute.payment_typed(r["value"])
        if a is not None:
            want[m] = (want[m] or 0) + a
        else:
            want[m] = want[m]
    got = {r.merchant_id: r.total_amount for r in plans.merchant_totals_int(spark, data_dir).collect()}
    assert got == dict(want)


def test_late_payments(spark, data_dir):
    import datetime as dt

    epoch = dt.datetime(1970, 1, 1)
    want = Counter()
    for r in brute.rows(data_dir, "payment_messages"):
        m, _, ts = brute.payment_typed(r["value"])
        if ts is None:
            continue
        pt = epoch + (dt.timedelta(milliseconds=ts) if ts >= 10**11 else dt.timedelta(seconds=ts))
        lag = brute.utc(r["timestamp"]) - pt
        if lag > dt.timedelta(minutes=10):
            want[(*_ids(r), m, lag // dt.timedelta(seconds=1))] += 1
    got = Counter((*r[:4], r.lateness_seconds) for r in plans.late_payments(spark, data_dir).collect())
    assert got == want


def test_sliding_totals_decimal(spark, data_dir):
    import datetime as dt
    from decimal import Decimal

    epoch = dt.datetime(1970, 1, 1)
    want = defaultdict(lambda: None)
    open_ids = set()
    for r in brute.rows(data_dir, "payment_messages"):
        e = brute.payment_elements(r["value"], exact=True)
        if e == "open":
            open_ids.add(_ids(r))
            continue
        s = (brute.utc(r["timestamp"]) - epoch) // dt.timedelta(seconds=1)
        first = (s - 120) // 300 * 300 + 120
        for _, m, a in e:
            for start in (first, first - 300):
                k = (m, epoch + dt.timedelta(seconds=start))
                want[k] = (want[k] or Decimal(0)) + a if a is not None else want[k]
    got = {(r.merchant_id, r.window_start): r.total_amount for r in plans.merchant_sliding_totals_decimal(spark, data_dir).collect()}
    if not open_ids:
        assert got == dict(want)
    else:
        assert {k: v for k, v in got.items() if k in want} == dict(want)
