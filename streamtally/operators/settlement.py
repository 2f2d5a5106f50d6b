"""Daily settlement statements of merchants, and alerts on totals far above a merchant's own level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.operators.payments import payments_decimal

AMOUNTS = ["payment_count", "paid", "refund_count", "refunded"]


def utc_day(time: str = "timestamp") -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(time)) / 86400).cast("int"))


def sending_id() -> Column:
    """A digest that is equal for messages equal in topic, partition, key, value and timestamp, nulls included."""
    parts = [F.coalesce(F.hex(c), F.lit("-")) for c in ("key", "value")]
    where = [F.unix_micros("timestamp").cast("string"), F.col("partition").cast("string"), F.col("topic")]
    return F.sha2(F.concat_ws("|", *parts, *(F.coalesce(c, F.lit("-")) for c in where)).cast("binary"), 256)


def sendings(messages: DataFrame) -> DataFrame:
    """``messages`` without resends, each with its ``day`` and ``sending``."""
    return messages.withColumns({"day": utc_day(), "sending": sending_id()}).dropDuplicates(["day", "sending"])


def daily_amounts(messages: DataFrame) -> DataFrame:
    """(merchant_id, day, payment_count, paid, refund_count, refunded) of payments with merchant and amount."""
    usable = payments_decimal(messages, "day").where("merchant_id is not null and amount is not null")
    refund = F.col("amount") < 0

    def total(rows: Column, sign: int) -> Column:
        return F.sum(F.when(rows, F.col("amount") * sign).otherwise(0)).cast("decimal(38,2)")

    return usable.groupBy("merchant_id", "day").agg(
        F.count_if(~refund).alias("payment_count"), total(~refund, 1).alias("paid"),
        F.count_if(refund).alias("refund_count"), total(refund, -1).alias("refunded"),
    )


def statements(amounts: DataFrame) -> DataFrame:
    """One row per merchant and day, with the balance after that day.

    ``amounts`` may hold a day in several parts, as batches have added them. Balances are sums over the
    days, so a late payment corrects its own day and every later balance. A merchant has one row a day
    here, so that even the busiest is a short series.
    """
    days = amounts.groupBy("merchant_id", "day").agg(*(F.sum(c).cast(amounts.schema[c].dataType).alias(c) for c in AMOUNTS))
    so_far = Window.partitionBy("merchant_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.sum(F.col("paid") - F.col("refunded")).over(so_far)
    return days.withColumn("balance", balance.cast("decimal(38,2)"))


def spike_alerts(
    totals: DataFrame, history_hours: int = 24, least_history: int = 12, factor: int = 3, window_seconds: int = 600
) -> DataFrame:
    """Windows whose total is more than ``factor`` times the mean of the merchant's recent windows.

    ``totals`` has (merchant_id, window_start, window_end, total_amount), windows of ``window_seconds``. The history of a window are the
    merchant's windows that start at most ``history_hours`` before it and end by its start. Windows without
    a total are not part of it and do not count as 0. The comparison is made in whole numbers.
    """
    known = totals.where("merchant_id is not null and total_amount is not null")
    by_start = Window.partitionBy("merchant_id").orderBy(F.unix_seconds("window_start"))
    history = by_start.rangeBetween(-history_hours * 3600, -window_seconds)
    total = F.col("total_amount").cast("decimal(38,0)")
    return (
        known.withColumns({"__n": F.count("total_amount").over(history), "__sum": F.sum(total).over(history)})
        .where((F.col("__n") >= least_history) & (F.col("__sum") > 0) & (total * F.col("__n") > F.col("__sum") * factor))
        .select("merchant_id", "window_start", "window_end", "total_amount", (F.col("__sum").cast("double") / F.col("__n")).alias("baseline"))
    )
