"""Payload times beyond what a timestamp can hold."""

import datetime as dt

from streamtally.operators.payments import late_payments
from streamtally.sources.envelopes import ENVELOPE_SCHEMA


def test_times_out_of_range_count_as_missing(spark):
    times = [9223372036854775807, -9223372036854775808, 1740996000]  # the last is 10:00 UTC
    at = dt.datetime(2025, 3, 3, 11, 0)
    rows = [
        (None, bytearray(f'{{"merchant_id": "m", "amount": 1, "timestamp": {t}}}'.encode()), "payments-card", 0, i, at, 0)
        for i, t in enumerate(times)
    ]
    late = late_payments(spark.createDataFrame(rows, ENVELOPE_SCHEMA)).collect()
    assert [(r.offset, r.lateness_seconds) for r in late] == [(2, 3600)]
