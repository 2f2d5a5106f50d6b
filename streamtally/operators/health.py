"""Payment messages and log lines of a service on one timeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.operators.logs import ERROR, error_rate_per_minute
from streamtally.operators.payments import judged_messages


def utc_minute(time: str) -> Column:
    """The UTC minute of a timestamp, written without zone, whatever the session's time zone."""
    minutes = F.floor(F.unix_seconds(F.col(time)) / 60)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(days=F.floor(minutes / 1440).cast("int"), mins=F.pmod(minutes, F.lit(1440)).cast("int"))


def payment_health(payment_messages: DataFrame, log_messages: DataFrame, level: str = ERROR) -> DataFrame:
    """(minute, accepted_count, rejected_count, line_count, error_count), 0 where there is nothing to count.

    A payment message belongs to the minute of its record time, a log line to the one it names itself.
    Both sides are counted per minute before they meet.
    """
    counts = ["accepted_count", "rejected_count", "line_count", "error_count"]
    judged = judged_messages(payment_messages).groupBy(utc_minute("timestamp").alias("minute"))
    paid = judged.agg(F.count_if(~F.col("rejected")).alias(counts[0]), F.count_if("rejected").alias(counts[1]))
    lines = error_rate_per_minute(log_messages, level).withColumnRenamed("log_time", "minute").drop("error_share")
    both = paid.unionByName(lines, allowMissingColumns=True)
    return both.groupBy("minute").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts))
