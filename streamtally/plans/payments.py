"""Payment queries over a data folder: decoding, totals, windows and redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import deliveries, field_types, payments, settlement, windows
from streamtally.plans import tables
from streamtally.sources.envelopes import PAYMENT_TOPICS

# Sliding windows on record time: 10 minutes every 5, starting 2 minutes past.
SLIDING = dict(size="10 minutes", slide="5 minutes", offset="2 minutes")
SLIDING_SECONDS = dict(size=600, slide=300)
# Trailing windows: the last 60 seconds, every 4 seconds.
TRAILING = dict(size=60, slide=4)  # seconds


def message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload text of every log and payment message."""
    return payments.message_text(tables.log_messages(spark, data_dir)).unionByName(
        payments.message_text(tables.payment_messages(spark, data_dir))
    )


def timed_message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.timed_message_text(tables.payment_messages(spark, data_dir))


def payments_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payments_text(tables.payment_messages(spark, data_dir))


def payments_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payments_typed(tables.payment_messages(spark, data_dir))


def payments_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payments_table(tables.payment_messages(spark, data_dir))


def payments_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payments_decimal(tables.payment_messages(spark, data_dir))


def rejected_payment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.rejected_payment_messages(tables.payment_messages(spark, data_dir))


def rejected_payment_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.rejected_payment_reasons(tables.payment_messages(spark, data_dir))


def merchant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total per merchant with amounts read as doubles."""
    return payments.merchant_totals(payments.payments_table(tables.payment_messages(spark, data_dir)))


def merchant_totals_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total per merchant with amounts read as 32-bit integers, summed exactly as 64-bit."""
    return payments.merchant_totals(payments.payments_typed(tables.payment_messages(spark, data_dir)))


def merchant_sliding_totals(spark: SparkSession, data_dir: str, by_merchant: bool = False) -> DataFrame:
    """Integer totals per merchant in 10-minute windows every 5 minutes, 2 minutes past, on record time.

    ``by_merchant`` keeps all windows of a merchant in one partition, for queries that compare them.
    """
    typed = payments.payments_typed(tables.payment_messages(spark, data_dir))
    if by_merchant:
        slides = windows.windowed_sums(typed, "record_time", **SLIDING | {"size": SLIDING["slide"]})
        return windows.sums_of_slides(slides, **SLIDING_SECONDS)
    return windows.windowed_sums(typed, "record_time", **SLIDING)


def merchant_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants whose 10-minute total is more than 3 times their mean over the last 24 hours."""
    return settlement.spike_alerts(merchant_sliding_totals(spark, data_dir, by_merchant=True))


def payment_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of payment messages with their JSON types, so that a producer's change is seen."""
    return field_types.payment_field_types(tables.payment_messages(spark, data_dir))


def merchant_trailing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double totals per merchant in 60-second windows every 4 seconds on message time."""
    rows = payments.payments_table(tables.payment_messages(spark, data_dir), "timestamp")
    return windows.sums_of_slots(windows.slotted(rows, "timestamp", TRAILING["slide"]), **TRAILING)


def repeated_payment_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.repeated_payloads(tables.payment_messages(spark, data_dir))


def dedupe_payments_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.dedupe_by_text(tables.payment_messages(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids landed more than once, over both message tables."""
    return deliveries.duplicate_deliveries(
        tables.payment_messages(spark, data_dir).unionByName(
            tables.log_messages(spark, data_dir)
        )
    )


def replay_payment_topics_batch(
    spark: SparkSession, data_dir: str, topics=PAYMENT_TOPICS
) -> DataFrame:
    """Every envelope of the named payment topics, as a batch."""
    return tables.payment_messages(spark, data_dir, topics)


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.
DUPLICATE_DELIVERIES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT (key, value, "timestamp", "timestampType")) = 1 AS same_content
FROM (SELECT * FROM payment_messages UNION ALL SELECT * FROM log_messages)
GROUP BY topic, "partition", "offset"
HAVING count(*) >= 2
"""

REPEATED_PAYMENT_PAYLOADS_SQL = """
SELECT topic, "partition", value, count(DISTINCT "offset") AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM payment_messages
WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY topic, "partition", value
HAVING count(DISTINCT "offset") >= 2
"""

REPLAY_PAYMENT_TOPICS_SQL = """
SELECT * FROM payment_messages WHERE topic IN ('payments-card', 'payments-wallet')
"""

TAIL_PAYMENT_TOPIC_SQL = """
WITH starts AS (
  SELECT topic, "partition", min("offset") AS start_offset
  FROM payment_messages
  WHERE "timestamp" >= TIMESTAMPTZ '2025-03-06 00:00:00+00'
  GROUP BY topic, "partition"
)
SELECT m.* FROM payment_messages m
JOIN starts s ON m.topic = s.topic AND m."partition" = s."partition"
WHERE m."offset" >= s.start_offset
"""


def merchant_sliding_totals_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding totals per merchant as in merchant_sliding_totals, with exact decimal amounts.

    Amounts are read as in payments_decimal (any JSON number, arrays expanded), so decimal
    amounts such as 12.50 count instead of being missing, and sums stay exact.
    """
    rows = payments.payments_decimal(tables.payment_messages(spark, data_dir), "timestamp")
    return windows.windowed_sums(rows, "timestamp", **SLIDING)


def late_payments(spark: SparkSession, data_dir: str, bound_seconds: int = 600) -> DataFrame:
    return payments.late_payments(tables.payment_messages(spark, data_dir), bound_seconds)
