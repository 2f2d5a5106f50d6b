"""Alerts on merchants that pay in steadily and then fall silent for much longer than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.operators.payments import payments_table


def payment_moments(envelopes: DataFrame) -> DataFrame:
    """(merchant_id, moment): the times, in microseconds since the epoch, at which each merchant paid."""
    usable = payments_table(envelopes, "timestamp").where("merchant_id is not null and amount is not null")
    return usable.select("merchant_id", F.unix_micros("timestamp").alias("moment")).distinct()


def silences(moments: DataFrame, now: int, history_hours: int = 24, least_history: int = 12, factor: int = 2) -> DataFrame:
    """(merchant_id, silent_since, alert_time, resumed_at), one row per silence up to ``now`` (microseconds).

    A merchant is silent once ``factor`` times the longest pause of its last ``history_hours`` has passed
    since its last payment; fewer than ``least_history`` moments in that time raise no alert.
    ``resumed_at`` is null while it lasts.

    Time is cut into stretches as long as the history. A stretch is judged together with the one before, so
    that the busiest merchant's moments are spread over many tasks. The history of a moment is the part of its
    own stretch before it and the rest of the stretch before; each part's longest pause is a running maximum,
    forwards in one and backwards in the other, so that a moment costs the same however many are in its history.
    """
    length = history_hours * 3_600_000_000
    start = F.col("moment") - F.pmod("moment", F.lit(length))
    known = moments.select("merchant_id", "moment", start.alias("start")).distinct()

    own = F.col("start") == F.col("stretch")
    pause = F.col("next") - F.col("moment")
    stretch = Window.partitionBy("merchant_id", "stretch")
    by_time = stretch.orderBy("moment")
    # A moment of the stretch before is in every history up to ``length`` after it.
    by_expiry = stretch.orderBy(F.when(own, F.col("moment")).otherwise(F.col("moment") + length).desc())
    judged = (
        known.withColumn("stretch", F.explode(F.array("start", F.col("start") + length)))
        .withColumn("next", F.lead("moment").over(by_time))
        .withColumn("oldest", F.lag("moment", max(least_history - 1, 0)).over(by_time))
        .withColumn("own_pause", F.max(F.when(own, pause)).over(by_time.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("pause", F.greatest("own_pause", F.max(F.when(~own, pause)).over(by_expiry.rangeBetween(Window.unboundedPreceding, 0))))
        .withColumn("alert", F.col("moment") + F.col("pause") * factor)
        .where(own & (F.col("oldest") >= F.col("moment") - length))
        .where("next is null or alert < next")
    )
    # The last moment of a stretch is followed by the first one of the merchant's next stretch.
    firsts = known.groupBy("merchant_id", "start").agg(F.min("moment").alias("first"))
    later = firsts.select("merchant_id", "start", F.lead("first").over(Window.partitionBy("merchant_id").orderBy("start")).alias("later"))
    resumed = F.coalesce("next", "later")
    return (
        judged.join(later, ["merchant_id", "start"])
        .where(F.col("alert") < F.coalesce(resumed, F.lit(now)))
        .select(
            "merchant_id",
            F.timestamp_micros("moment").alias("silent_since"),
            F.timestamp_micros("alert").alias("alert_time"),
            F.timestamp_micros(resumed).alias("resumed_at"),
        )
    )
