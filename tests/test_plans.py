"""Physical plans: no Python evaluation, one shuffle per aggregation, pruned scans."""

import re

import pytest

from streamtally.plans import logs, offsets, payments


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


@pytest.mark.parametrize(
    "query,shuffles",
    [
        (payments.merchant_sliding_totals, 1),
        (payments.merchant_trailing_totals, 1),
        (payments.merchant_totals, 1),
        (payments.payments_table, 0),
        (logs.log_table, 0),
        (logs.lines_per_minute, 1),
        (logs.error_rate_per_minute, 1),
        (logs.trailing_log_counts, 1),
        (payments.duplicate_deliveries, 1),
        (payments.dedupe_payments_by_text, 1),
        (offsets.offset_ranges, 1),
    ],
)
def test_plan_shape(spark, sf001, query, shuffles):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(query(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "Python" not in plan
    assert "ArrowEval" not in plan
    assert _shuffles(plan) == shuffles


def test_spike_alerts_move_sums_of_slides_and_no_windows(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(payments.merchant_spike_alerts(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    above, _, below = plan.partition("Exchange")
    assert _shuffles(plan) == 2 and "Generate explode" in above
    assert "Expand" not in plan and "Generate" not in below
    assert len(re.findall(r"\bSort \[", plan)) == 1


def test_payloads_sent_once_are_moved_once(spark, sf001):
    plan = _plan(payments.repeated_payment_payloads(spark, sf001))
    # Between the two shuffles, a filter leaves out payloads without another offset.
    between = plan.split("Exchange hashpartitioning(topic")[1]
    assert re.search(r"Filter .*least.*\n.*Window ", between)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(payments.merchant_sliding_totals(spark, sf001))
    schema = re.search(r"ReadSchema: (struct<[^\]]*?>)", plan).group(1)
    assert "key" not in schema and "offset" not in schema
    plan = _plan(offsets.offset_ranges(spark, sf001))
    for schema in re.findall(r"ReadSchema: (struct<[^\]]*?>)", plan):
        assert "value" not in schema


def test_topic_filter_reaches_the_scan(spark, sf001):
    plan = _plan(payments.replay_payment_topics_batch(spark, sf001, ["payments-card"]))
    assert "PushedFilters: [In(topic" in plan or "PushedFilters: [IsNotNull(topic), EqualTo(topic" in plan or "In(topic," in plan
