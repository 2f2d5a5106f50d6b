"""Payment messages decoded into tables, and merchant totals.

Three readings of the same payload, matching the three ways the service's consumers read
it: all fields as text, a 32-bit integer amount beside the record time, and a double
amount with top-level arrays expanded into one row per payment. A decimal reading adds
exact money sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.payment_json import (
    TYPED_FIELDS,
    amount_decimal,
    amount_double,
    amount_text,
    exact_amounts,
    json_type,
    merchant_text,
    parse_elements,
    parse_object,
    payment,
)
from streamtally.functions.text import is_blank, utf8_text

MESSAGE_ID = ["topic", "partition", "offset"]


def message_text(envelopes: DataFrame) -> DataFrame:
    """(topic, partition, offset, text): each payload as UTF-8 text, one row per message."""
    return envelopes.select(*MESSAGE_ID, utf8_text("value").alias("text"))


def timed_message_text(envelopes: DataFrame) -> DataFrame:
    """message_text plus the envelope's record time, the input of record-time windows."""
    return envelopes.select(
        *MESSAGE_ID, utf8_text("value").alias("text"), F.col("timestamp").alias("record_time")
    )


def payments_text(envelopes: DataFrame) -> DataFrame:
    """merchant_id and amount of a top-level JSON object, both as text; one row per message.

    Strings keep their content, numbers become text that reads back as the same number.
    Missing fields, JSON null, arrays, scalars, invalid and empty payloads give nulls.
    """
    texted = envelopes.select(*MESSAGE_ID, utf8_text("value").alias("_text"))
    parsed = texted.withColumn("_p", parse_object(F.col("_text")))
    merchant = F.col("_p.merchant_id")
    other = F.when(json_type(merchant) != "DOUBLE", F.try_variant_get(merchant, "$", "string"))
    return parsed.select(
        *MESSAGE_ID,
        F.coalesce(merchant_text(merchant, F.col("_text")), other).alias("merchant_id"),
        amount_text(F.col("_p.amount"), F.col("_text")).alias("amount"),
    )


def payments_typed(envelopes: DataFrame) -> DataFrame:
    """merchant_id, 32-bit amount and 64-bit payload time beside the record time.

    ``amount`` is set only for an integer token within 32-bit range (12.5, 1.5e3, "40" and
    3000000000 give null); a wrongly typed field nulls only itself.
    """
    texted = envelopes.select(*MESSAGE_ID, utf8_text("value").alias("_text"), F.col("timestamp").alias("record_time"))
    parsed = texted.withColumn("_p", parse_object(F.col("_text"), TYPED_FIELDS))
    return parsed.select(
        *MESSAGE_ID,
        merchant_text(F.col("_p.merchant_id"), F.col("_text")).alias("merchant_id"),
        F.col("_p.amount").alias("amount"),
        F.col("_p.timestamp").alias("payload_ts"),
        "record_time",
    )


def _null_element() -> Column:
    nothing = F.lit(None).cast("variant")
    return F.array(payment(nothing, nothing))


def _elements(text: Column) -> Column:
    """Payments of a payload: null for blank text (no row), one empty payment when unreadable."""
    return F.when(~is_blank(text), F.coalesce(parse_elements(text), _null_element()))


def payment_elements(envelopes: DataFrame, *keep: str, ids: tuple[str, ...] = tuple(MESSAGE_ID), exact: bool = False) -> DataFrame:
    """One row per payment element: message id, ``keep`` columns, element number, raw fields.

    The fields stay variants (``merchant_v``, ``amount_v``) so each reading can apply its
    own typing, beside the payload's ``text``; with ``exact`` also ``exact_amount``. Blank payloads give
    no row; unreadable ones one row of nulls.
    """
    texted = envelopes.select(*ids, *keep, utf8_text("value").alias("text"))
    payload = F.col("text")
    columns = [F.col("_e.merchant_id").alias("merchant_v"), F.col("_e.amount").alias("amount_v")]
    elements = _elements(payload)
    if exact:
        amounts = F.coalesce(exact_amounts(payload), F.array().cast("array<decimal(20,2)>"))
        elements = F.arrays_zip(elements.alias("e"), amounts.alias("exact"))
        columns = [F.col("_e.e.merchant_id").alias("merchant_v"), F.col("_e.e.amount").alias("amount_v"), F.col("_e.exact").alias("exact_amount")]
    return texted.select(*ids, *keep, "text", F.posexplode(elements).alias("element", "_e")).select(*ids, *keep, "text", "element", *columns)


def payments_table(envelopes: DataFrame, *keep: str, ids: tuple[str, ...] = tuple(MESSAGE_ID)) -> DataFrame:
    """(topic, partition, offset, element, merchant_id, amount double), arrays expanded."""
    return payment_elements(envelopes, *keep, ids=ids).select(
        *ids,
        *keep,
        "element",
        merchant_text(F.col("merchant_v"), F.col("text")).alias("merchant_id"),
        amount_double(F.col("amount_v")).alias("amount"),
    )


def payments_decimal(envelopes: DataFrame, *keep: str, ids: tuple[str, ...] = tuple(MESSAGE_ID)) -> DataFrame:
    """As payments_table with amount as exact decimal(20,2) for exact money sums."""
    return payment_elements(envelopes, *keep, ids=ids, exact=True).select(
        *ids,
        *keep,
        "element",
        merchant_text(F.col("merchant_v"), F.col("text")).alias("merchant_id"),
        amount_decimal(F.col("amount_v"), F.col("exact_amount")).alias("amount"),
    )


def rejected_payment_messages(envelopes: DataFrame) -> DataFrame:
    """Messages with no payment having both merchant_id and amount, with their original bytes.

    Together with the messages payments_table keeps usable rows for, they cover every
    input row exactly once.
    """
    return _rejected(envelopes, "value").select(*MESSAGE_ID, "value")


def rejected_payment_reasons(envelopes: DataFrame) -> DataFrame:
    """(topic, partition, offset, reason) of each rejected message, so that senders can mend it.

    The reason is the first that applies: ``blank``, ``invalid_json`` (not exactly one complete
    JSON value), ``no_object``, ``missing_merchant`` (no object has a string or number as its
    merchant_id), ``amount_not_number``.
    """
    payments = F.col("_payments")
    reason = (
        F.when(is_blank(F.col("_text")), "blank")
        .when(payments.isNull(), "invalid_json")
        .when(~F.exists(payments, lambda e: e.isNotNull()), "no_object")
        .when(~F.exists(payments, lambda e: merchant_text(e["merchant_id"], F.col("_text")).isNotNull()), "missing_merchant")
        .otherwise("amount_not_number")
    )
    return _rejected(envelopes).select(*MESSAGE_ID, reason.alias("reason"))


def _judged(envelopes: DataFrame, *keep: str) -> DataFrame:
    """Messages with their text, parsed payments, and whether none of these is usable."""
    usable = F.exists(
        "_payments",
        lambda e: merchant_text(e["merchant_id"], F.col("_text")).isNotNull() & amount_double(e["amount"]).isNotNull(),
    )
    texted = envelopes.select(*MESSAGE_ID, *keep, utf8_text("value").alias("_text"))
    parsed = texted.withColumn("_payments", parse_elements(F.col("_text")))
    return parsed.withColumn("rejected", ~F.coalesce(usable, F.lit(False)))


def _rejected(envelopes: DataFrame, *keep: str) -> DataFrame:
    return _judged(envelopes, *keep).where("rejected")


def judged_messages(envelopes: DataFrame) -> DataFrame:
    """(timestamp, rejected) of every message, rejected being true for :func:`rejected_payment_messages`."""
    return _judged(envelopes, "timestamp").select("timestamp", "rejected")


def merchant_totals(payments: DataFrame, amount: str = "amount") -> DataFrame:
    """(merchant_id, total_amount): sum of non-null amounts, null if none; null id is a group.

    Map-side partial aggregation collapses a hot merchant inside each task before the
    shuffle, so skew costs one row per task.
    """
    return payments.groupBy("merchant_id").agg(F.sum(amount).alias("total_amount"))


# Payload times above this are taken as epoch milliseconds rather than seconds
# (1e11 seconds lies in the year 5138).
MILLIS_FROM = 100_000_000_000


# Seconds that a timestamp can hold, in either direction.
MOST_SECONDS = 9_000_000_000_000


def payload_time(payload_ts: Column) -> Column:
    """The payload's own epoch time as a timestamp, reading large values as milliseconds.

    A value outside the range of timestamps gives null.
    """
    millis = F.when(payload_ts < MOST_SECONDS * 1000, payload_ts)
    seconds = F.when(payload_ts > -MOST_SECONDS, payload_ts)
    return F.when(payload_ts >= MILLIS_FROM, F.timestamp_millis(millis)).otherwise(F.timestamp_seconds(seconds))


def late_payments(envelopes: DataFrame, bound_seconds: int = 600) -> DataFrame:
    """Payments whose own time lags the record time by more than ``bound_seconds``.

    (topic, partition, offset, merchant_id, payload_time, record_time, lateness_seconds);
    payloads without an integral time are left out. Such payments land in old windows of
    record-time and payload-time totals alike, so this is where to look when totals move.
    """
    typed = payments_typed(envelopes).where(F.col("payload_ts").isNotNull())
    lag_us = F.unix_micros(F.col("record_time")) - F.unix_micros(payload_time(F.col("payload_ts")))
    return (
        typed.withColumn("_lag_us", lag_us)
        .where(F.col("_lag_us") > F.lit(bound_seconds * 1_000_000))
        .select(
            *MESSAGE_ID,
            "merchant_id",
            payload_time(F.col("payload_ts")).alias("payload_time"),
            "record_time",
            F.floor(F.col("_lag_us") / 1_000_000).cast("long").alias("lateness_seconds"),
        )
    )
