"""Log messages parsed into (time, level) rows, and counts per minute.

Minutes are the line's own time with seconds cut off, never converted through a zone, so
a late line counts in the minute it names however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.log_line import parse_line
from streamtally.functions.text import utf8_text

MESSAGE_ID = ["topic", "partition", "offset"]
ERROR = "ERROR"


def _zero_or_one(c: F.Column) -> F.Column:
    """A table function giving one row for a non-null value and none for null.

    Being a generator, it also keeps the parse above any repartition before it: a filter
    on its output is not pushed down into the scan.
    """
    return F.explode(F.array_compact(F.array(c)))


def valid_lines(envelopes: DataFrame, *keep: str) -> DataFrame:
    """(topic, partition, offset, keep..., time, minute, level) of valid lines only."""
    line = parse_line(F.col("_text"))
    return envelopes.select(*MESSAGE_ID, *keep, utf8_text("value").alias("_text")).select(*MESSAGE_ID, *keep, _zero_or_one(line).alias("line")).select(
        *MESSAGE_ID, *keep, "line.time", "line.minute", "line.level"
    )


def log_table(envelopes: DataFrame) -> DataFrame:
    """(topic, partition, offset, time, level); invalid, empty and null lines are dropped."""
    return valid_lines(envelopes).select(*MESSAGE_ID, "time", "level")


def rejected_log_lines(envelopes: DataFrame) -> DataFrame:
    """(topic, partition, offset, value) of every message log_table drops, original bytes."""
    bad = F.when(parse_line(utf8_text("value")).isNull(), F.struct(F.col("value")))
    return envelopes.select(*MESSAGE_ID, _zero_or_one(bad).alias("_bad")).select(*MESSAGE_ID, "_bad.value")


def error_lines(envelopes: DataFrame, level: str = ERROR) -> DataFrame:
    """log_table rows whose level equals ``level`` exactly (ERRORS, E and WARNING differ)."""
    return log_table(envelopes).where(F.col("level") == level)


def counts_per_minute(envelopes: DataFrame, level: str | None = None) -> DataFrame:
    """(log_time, log_count): valid lines per minute, of every level or of one level."""
    lines = valid_lines(envelopes)
    if level is not None:
        lines = lines.where(F.col("level") == level)
    return lines.groupBy(F.col("minute").alias("log_time")).agg(F.count(F.lit(1)).alias("log_count"))


def counts_per_minute_by_level(envelopes: DataFrame) -> DataFrame:
    """(log_time, level, log_count) of valid lines."""
    return (
        valid_lines(envelopes)
        .groupBy(F.col("minute").alias("log_time"), "level")
        .agg(F.count(F.lit(1)).alias("log_count"))
    )


def error_rate_per_minute(envelopes: DataFrame, level: str = ERROR) -> DataFrame:
    """(log_time, line_count, error_count, error_share) in one aggregation."""
    return (
        valid_lines(envelopes)
        .groupBy(F.col("minute").alias("log_time"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(F.col("level") == level).alias("error_count"),
        )
        .withColumn("error_share", F.col("error_count") / F.col("line_count"))
    )


def epoch_micros_utc(ntz_time: str) -> F.Column:
    """Microseconds since the epoch of a zoneless time read as UTC, with no session zone."""
    t = F.col(ntz_time)
    day_seconds = F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    return (F.unix_date(t.cast("date")).cast("long") * 86400 + day_seconds) * 1_000_000


def late_log_lines(envelopes: DataFrame, bound_seconds: int = 600) -> DataFrame:
    """Valid lines whose record time exceeds the line time by more than ``bound_seconds``.

    ``lateness_seconds`` is the difference in whole seconds, rounded down. Lines ahead of
    their record time are not late.
    """
    lines = valid_lines(envelopes, "timestamp")
    lag_us = F.unix_micros(F.col("timestamp")) - epoch_micros_utc("time")
    return (
        lines.withColumn("_lag_us", lag_us)
        .where(F.col("_lag_us") > F.lit(bound_seconds * 1_000_000))
        .select(
            *MESSAGE_ID,
            "time",
            F.col("timestamp").alias("record_time"),
            F.floor(F.col("_lag_us") / 1_000_000).cast("long").alias("lateness_seconds"),
        )
    )


def trailing_counts(
    envelopes: DataFrame,
    size: str = "60 seconds",
    slide: str = "5 seconds",
    level: str | None = None,
    arrival: str = "timestamp",
) -> DataFrame:
    """(window_start, window_end, log_time, log_count) over messages arriving in each window.

    Windows are on arrival (the envelope time); the log minute is the line's own time, so
    late lines land in old minutes. These counts never feed the stored per-minute table.
    """
    lines = valid_lines(envelopes, arrival)
    if level is not None:
        lines = lines.where(F.col("level") == level)
    w = F.window(arrival, size, slide)
    return (
        lines.groupBy(w.alias("w"), F.col("minute").alias("log_time"))
        .agg(F.count(F.lit(1)).alias("log_count"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "log_time",
            "log_count",
        )
    )
