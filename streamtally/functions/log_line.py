"""Log lines ``yyyy-MM-dd HH:mm:ss LEVEL message`` parsed into (time, level).

A line is valid when the whole text is 19 characters of date and time, one space, a run
of capitals A-Z, then anything without a line break (so a stack trace or a trailing
newline drops the line). The date reads the way a lenient calendar formatter reads it:
day 29-31 beyond a month's end is lowered to its last day, and ``24:00:00`` is the next
midnight. Times have no zone and are never converted through the session zone.

One anchored regular expression checks the layout; fields come from fixed positions, and
the time is built with date arithmetic that cannot fail, so a bad line never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-line layout: date, time, level, then any text free of line terminators.
LINE_LAYOUT = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [A-Z]+"
    r"[^\n\r\u0085\u2028\u2029]*\z"
)
LEVEL_AT_21 = r"\A.{20}([A-Z]+)"


def _field(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def parse_line(text: Column) -> Column:
    """struct<time timestamp_ntz, minute timestamp_ntz, level string>, null if invalid."""
    year, month, day = _field(text, 1, 4), _field(text, 6, 2), _field(text, 9, 2)
    hour, minute, second = _field(text, 12, 2), _field(text, 15, 2), _field(text, 18, 2)
    valid = (
        text.rlike(LINE_LAYOUT)
        & (year >= 1)
        & month.between(1, 12)
        & day.between(1, 31)
        & minute.between(0, 59)
        & second.between(0, 59)
        & ((hour <= 23) | ((hour == 24) & (minute == 0) & (second == 0)))
    )
    # Inputs clamped into range so that make_date never raises on a bad line.
    month_start = F.make_date(
        F.greatest(F.coalesce(year, F.lit(1)), F.lit(1)),
        F.least(F.greatest(F.coalesce(month, F.lit(1)), F.lit(1)), F.lit(12)),
        F.lit(1),
    )
    date = F.least(F.date_add(month_start, F.coalesce(day, F.lit(1)) - 1), F.last_day(month_start))
    midnight = date.cast("timestamp_ntz")
    at_minute = midnight + F.make_dt_interval(F.lit(0), hour, minute, F.lit(0))
    at_second = at_minute + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), second)
    level = F.regexp_extract(text, LEVEL_AT_21, 1)
    return F.when(
        valid,
        F.struct(at_second.alias("time"), at_minute.alias("minute"), level.alias("level")),
    )


def minute_of(time: Column) -> Column:
    """Start of the minute of a zoneless time, with no zone conversion."""
    return time - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.second(time))
