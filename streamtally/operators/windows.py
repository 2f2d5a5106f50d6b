"""Time-window totals: sliding windows on record time and trailing windows on arrival.

Windows are ``[start, start + size)`` with starts at ``offset + k * slide`` from the epoch
(UTC); each row lies in ``size / slide`` windows. Rows with a null time belong to none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def windowed_sums(
    rows: DataFrame,
    time: str,
    size: str,
    slide: str,
    offset: str | None = None,
    keys: tuple[str, ...] = ("merchant_id",),
    value: str = "amount",
    total: str = "total_amount",
) -> DataFrame:
    """(keys..., window_start, window_end, total): sum of non-null ``value`` per key and window."""
    w = F.window(time, size, slide, offset) if offset else F.window(time, size, slide)
    return rows.groupBy(*keys, w.alias("w")).agg(F.sum(value).alias(total)).select(
        *keys,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        total,
    )


def sums_of_slides(
    slides: DataFrame, size: int, slide: int, keys: tuple[str, ...] = ("merchant_id",), total: str = "total_amount"
) -> DataFrame:
    """The :func:`windowed_sums` of ``size`` seconds every ``slide`` seconds, all windows of a key in one partition.

    ``slides`` are the windowed sums of each single slide, which starts on a whole second; ``size`` is a multiple
    of ``slide``. Only they move between tasks, at most one row per key and slide. The result is sorted by key
    and start, so that what compares the windows of a key neither moves nor sorts them again.
    """
    start = F.unix_seconds("window_start")
    starts = F.sequence(start - (size - slide), start, F.lit(slide).cast("long"))
    by_start = Window.partitionBy(*keys).orderBy(start)
    return (
        slides.select(*keys, "window_start", total)
        .repartition(*keys)
        .select(*keys, F.explode(starts).alias("start"), total)
        .select(*keys, F.timestamp_seconds("start").alias("window_start"), total)
        .sortWithinPartitions(*keys, start)
        .withColumns({total: F.sum(total).over(by_start.rangeBetween(0, 0)), "before": F.lag("window_start").over(by_start)})
        .where("before is null or before < window_start")  # one row for each start
        .select(*keys, "window_start", F.timestamp_seconds(start + size).alias("window_end"), total)
    )


def slotted(rows: DataFrame, time: str, slide: int, value: str = "amount") -> DataFrame:
    """(merchant_id, slot, total_amount): ``value`` beside the start, in seconds since the epoch, of its slot of ``slide`` seconds."""
    seconds = F.unix_seconds(time)
    slot = seconds - F.pmod(seconds, F.lit(slide))
    return rows.where(F.col(time).isNotNull()).select("merchant_id", slot.alias("slot"), F.col(value).cast("double").alias("total_amount"))


def slot_sums(slots: DataFrame) -> DataFrame:
    """(merchant_id, slot, total_amount), one row per merchant and slot."""
    return slots.groupBy("merchant_id", "slot").agg(F.sum("total_amount").alias("total_amount"))


def sums_of_slots(slots: DataFrame, size: int, slide: int) -> DataFrame:
    """(merchant_id, window_start, window_end, total_amount) of windows of ``size`` seconds every ``slide`` seconds.

    The same rows as :func:`windowed_sums`, but a payment moves between tasks once and not once for each of its
    windows. ``slots`` may hold a slot in several parts; ``size`` is a multiple of ``slide``.

    Windows are dealt out by merchant and stretch of time, so that the busiest merchant is spread over many
    tasks. A slot near the start of a stretch is also in windows that start in the stretch before.
    """
    reach, length = size - slide, 60 * size
    slot, stretch = F.col("slot"), F.col("stretch")
    stretches = F.array_distinct(F.array(*(start - F.pmod(start, F.lit(length)) for start in (slot - reach, slot))))
    by_slot = Window.partitionBy("merchant_id", "stretch").orderBy("slot")
    filled = (
        slots.select("merchant_id", "slot", "total_amount", F.explode(stretches).alias("stretch"))
        .repartition("merchant_id", "stretch")
        .groupBy("merchant_id", "stretch", "slot")
        .agg(F.sum("total_amount").alias("total"))
        .withColumn("next", F.lead("slot").over(by_slot))
        .withColumn("recent", F.collect_list(F.struct("slot", "total")).over(by_slot.rangeBetween(-reach, 0)))
    )
    # Each slot gives the windows that have it as their last filled one.
    first = F.greatest(slot - reach, stretch)
    last = F.least(slot, stretch + length - slide, F.col("next") - size)
    starts = F.when(first <= last, F.sequence(first, last, F.lit(slide).cast("long")))
    inside = F.filter("recent", lambda s: s["slot"] >= F.col("start"))
    total = F.aggregate(inside, F.lit(None).cast("double"), lambda t, s: F.coalesce(t + s["total"], t, s["total"]))
    return filled.select("merchant_id", "recent", F.explode(starts).alias("start")).select(
        "merchant_id",
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + size).alias("window_end"),
        total.alias("total_amount"),
    )


def windowed_counts(
    rows: DataFrame,
    time: str,
    size: str,
    slide: str,
    keys: tuple[str, ...] = (),
    count: str = "log_count",
) -> DataFrame:
    """(window_start, window_end, keys..., count) of rows per window and key."""
    w = F.window(time, size, slide)
    return rows.groupBy(w.alias("w"), *keys).agg(F.count(F.lit(1)).alias(count)).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *keys,
        count,
    )
