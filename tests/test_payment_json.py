"""Payment payloads that a lenient parser would accept or change. All payloads are made up for the test."""

from decimal import Decimal

import pytest

from streamtally.operators import payments

CASES = [
    # payload, payments_text, payments_table, payments_decimal amounts, reason of rejection
    ('{"merchant_id":"a","amount":5}', ("a", "5"), [("a", 5.0)], [Decimal("5.00")], None),
    ('{"merchant_id":"a","amount":5} x', (None, None), [(None, None)], [None], "invalid_json"),
    ('{"merchant_id":"a","amount":5}{"merchant_id":"b"}', (None, None), [(None, None)], [None], "invalid_json"),
    ('{"merchant_id":"a","amount":5},{"merchant_id":"b"}', (None, None), [(None, None)], [None], "invalid_json"),
    ('[{"merchant_id":"a","amount":5}],[]', (None, None), [(None, None)], [None], "invalid_json"),
    ("{'merchant_id':'a','amount':5}", (None, None), [(None, None)], [None], "invalid_json"),
    ('{"merchant_id":"a","amount":NaN}', (None, None), [(None, None)], [None], "invalid_json"),
    (
        '{"merchant_id":"a","amount":1.2345678901234567e15}',
        ("a", "1234567890123456.7"),
        [("a", 1234567890123456.7)],
        [Decimal("1234567890123456.70")],
        None,
    ),
    (
        '{"merchant_id":"a","amount":12345678901234567.89}',
        ("a", "12345678901234567.89"),
        [("a", 12345678901234567.89)],
        [Decimal("12345678901234567.89")],
        None,
    ),
    (
        ' [{"merchant_id":7,"amount":1.5e3}, 5, {"merchant_id":"b","amount":"40"}]',
        (None, None),
        [("7", 1500.0), (None, None), ("b", None)],
        [Decimal("1500.00"), None, None],
        None,
    ),
    ('{"merchant_id":"a","amount":1e-30}', ("a", "1.0E-30"), [("a", 1e-30)], [Decimal("0.00")], None),
    ('{"merchant_id":"m","amount":1}],[]] garbage', (None, None), [(None, None)], [None], "invalid_json"),
    ('[{"merchant_id":"m","amount":1}],[{"payload_end":"x"}]] garbage', (None, None), [(None, None)], [None], "invalid_json"),
    (
        '{"merchant_id":1234567890123456789012345678901234567890123,"amount":1}',
        ("1234567890123456789012345678901234567890123", "1"),
        [("1234567890123456789012345678901234567890123", 1.0)],
        [Decimal("1.00")],
        None,
    ),
    ('{"merchant_id":"m","amount":1e400}', ("m", None), [("m", None)], [None], "amount_not_number"),
    ('{"merchant_id":"m","amount":-1.5e2}', ("m", "-150"), [("m", -150.0)], [Decimal("-150.00")], None),
    ("40", (None, None), [(None, None)], [None], "no_object"),
    ("null", (None, None), [(None, None)], [None], "no_object"),
    ("[]", (None, None), [], [], "no_object"),
    ('{"MERCHANT_ID":"a","amount":5}', (None, "5"), [(None, 5.0)], [Decimal("5.00")], "missing_merchant"),
    ('[{"merchant_id":"a"},{"amount":5}]', (None, None), [("a", None), (None, 5.0)], [None, Decimal("5.00")], "amount_not_number"),
    ('{"merchant_id":"","amount":"40"}', ("", "40"), [("", None)], [None], "amount_not_number"),
    (" \t\n", (None, None), [], [], "blank"),
    (None, (None, None), [], [], "blank"),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [("t", 0, i, None if c[0] is None else c[0].encode(), None) for i, c in enumerate(CASES)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, value binary, timestamp timestamp").cache()


def test_text_fields(messages):
    got = {r.offset: (r.merchant_id, r.amount) for r in payments.payments_text(messages).collect()}
    assert got == {i: c[1] for i, c in enumerate(CASES)}


def test_elements(messages):
    got = [(r.offset, r.element, r.merchant_id, r.amount) for r in payments.payments_table(messages).collect()]
    assert sorted(got, key=lambda r: r[:2]) == [(i, k, *e) for i, c in enumerate(CASES) for k, e in enumerate(c[2])]


def test_exact_amounts(messages):
    got = [(r.offset, r.element, r.amount) for r in payments.payments_decimal(messages).collect()]
    assert sorted(got, key=lambda r: r[:2]) == [(i, k, a) for i, c in enumerate(CASES) for k, a in enumerate(c[3])]


def test_typed_fields(messages):
    got = {r.offset: (r.merchant_id, r.amount) for r in payments.payments_typed(messages).collect()}
    assert got[0] == ("a", 5)
    assert all(got[i] == (None, None) for i, c in enumerate(CASES) if c[1] == (None, None))


def test_rejections_and_reasons(messages):
    want = {i: c[4] for i, c in enumerate(CASES) if c[4]}
    assert {r.offset: r.reason for r in payments.rejected_payment_reasons(messages).collect()} == want
    assert {r.offset for r in payments.rejected_payment_messages(messages).collect()} == set(want)


def test_each_payload_is_parsed_once(messages):
    plan = payments.payments_typed(messages)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
