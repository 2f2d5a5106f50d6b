"""Error lines of one kind gathered into incidents, across all hosts.

Lines are first summed up per pattern, host and slot of time. A slot is as long as the pause that ends
an incident, so lines of one slot always belong together and only slots need to be put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.log_line import parse_line
from streamtally.functions.text import utf8_text
from streamtally.operators.logs import ERROR, epoch_micros_utc

PAUSE_MINUTES = 15


def error_slots(envelopes: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """(pattern, host, slot, first_time, last_time, line_count) of error lines.

    Only a message's first line is read, so a stack trace belongs to the error above it. After the level
    may come a colon and ``[host]``; the rest is the message, and its pattern has # for each number.
    """
    text = utf8_text("value")
    first_line = F.regexp_extract(text, r"\A[^\n\r\u0085\u2028\u2029]*", 0)
    # The line is named once, in an array of one, so that no plan extracts it again for each of its fields.
    lines = (
        envelopes.where(F.substring(text, len("2025-01-01 00:00:00 "), len(f" {ERROR}")) == f" {ERROR}")
        .select(F.explode(F.array(first_line)).alias("text"))
        .withColumn("line", parse_line(F.col("text")))
        .where(F.col("line.level") == ERROR)
    )
    after_level = F.substring("text", len("2025-01-01 00:00:00 ERROR") + 1, 2**31 - 1)
    rest, close = F.col("rest"), F.instr("rest", "]")
    has_host = rest.startswith("[") & (close > 0)
    message = F.when(has_host, F.trim(F.substring(rest, close + 1, F.length(rest)))).otherwise(rest)
    return (
        lines.withColumn("rest", F.trim(F.regexp_replace(after_level, r"\A:", "")))
        .select(
            F.regexp_replace(message, "[0-9]+", "#").alias("pattern"),
            F.when(has_host, F.substring(rest, F.lit(2), close - 2)).alias("host"),
            F.col("line.time").alias("time"),
        )
        .groupBy("pattern", "host", _slot("time", pause_minutes).alias("slot"))
        .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.count("time").alias("line_count"))
    )


def _slot(time: str, pause_minutes: int) -> Column:
    micros = epoch_micros_utc(time)
    return micros - F.pmod(micros, F.lit(pause_minutes * 60_000_000))


def incidents(slots: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """(pattern, first_time, last_time, line_count, host_count), one row per incident.

    ``slots`` may hold a slot in several parts, as batches have added them: a late line extends its
    incident or joins two into one. A pause of more than ``pause_minutes`` ends an incident.
    """
    by_time = Window.partitionBy("pattern").orderBy("slot")
    pause = epoch_micros_utc("first_time") - F.lag(epoch_micros_utc("last_time")).over(by_time)
    starts = (
        slots.groupBy("pattern", "slot")
        .agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
        .withColumn("start", F.when(F.coalesce(pause > pause_minutes * 60_000_000, F.lit(True)), F.col("first_time")))
        .select("pattern", "slot", F.last("start", ignorenulls=True).over(by_time).alias("start"))
    )
    by_host = slots.join(starts, ["pattern", "slot"]).groupBy("pattern", "start", "host")
    hosts = by_host.agg(F.max("last_time").alias("last_time"), F.sum("line_count").alias("line_count"))
    return hosts.groupBy("pattern", F.col("start").alias("first_time")).agg(
        F.max("last_time").alias("last_time"), F.sum("line_count").alias("line_count"), F.count("host").alias("host_count")
    )
