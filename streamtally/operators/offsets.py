"""Offset bookkeeping over message envelopes: ranges read, and consumer lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.sources.positions import offset_bounds


def offset_ranges(envelopes: DataFrame) -> DataFrame:
    """(topic, partition, from_offset, until_offset): half-open range covered per partition."""
    return offset_bounds(envelopes.select("topic", "partition", "offset"))


def consumer_lag(envelopes: DataFrame, positions: DataFrame) -> DataFrame:
    """(topic, partition, end_offset, stored_offset, messages_behind) per partition of a topic.

    ``messages_behind`` counts distinct offsets at or above the stored position, or all of
    them without one. Offsets are made distinct by a shuffle on the full message id, so a
    hot partition is spread over many tasks before the per-partition count.
    """
    pos = (
        positions.select("topic", "partition", F.col("offset").alias("stored_offset"))
    )
    ids = envelopes.select("topic", "partition", "offset").distinct()
    return (
        ids.join(pos, ["topic", "partition"], "left")
        .groupBy("topic", "partition")
        .agg(
            (F.max("offset") + 1).alias("end_offset"),
            F.max("stored_offset").alias("stored_offset"),
            F.count_if(
                F.col("stored_offset").isNull() | (F.col("offset") >= F.col("stored_offset"))
            ).alias("messages_behind"),
        )
    )


def skipped_offsets(envelopes: DataFrame, stretch: int = 1 << 16) -> DataFrame:
    """The runs of offset numbers that are missing inside each topic partition.

    (topic, partition, from_offset, until_offset, missing_count, time_before, time_after), the times being
    those of the messages around the run. Neighbours are compared within stretches of ``stretch`` offsets,
    and then only the first and last message of each stretch with those of the next, so that no task
    has to sort a whole partition.
    """
    partition = ["topic", "partition"]
    at = F.struct("offset", "timestamp")
    rows = envelopes.select(*partition, at.alias("at"), F.floor(F.col("offset") / stretch).alias("stretch"))
    within = Window.partitionBy(*partition, "stretch").orderBy("at.offset")
    inside = rows.select(*partition, "at", F.lead("at").over(within).alias("next"))
    ends = rows.groupBy(*partition, "stretch").agg(F.min("at").alias("first"), F.max("at").alias("at"))
    between = ends.select(*partition, "at", F.lead("first").over(Window.partitionBy(*partition).orderBy("stretch")).alias("next"))
    missing = F.col("next.offset") - F.col("at.offset") - 1
    return inside.unionByName(between).where(missing > 0).select(
        *partition,
        (F.col("at.offset") + 1).alias("from_offset"),
        F.col("next.offset").alias("until_offset"),
        missing.alias("missing_count"),
        F.col("at.timestamp").alias("time_before"),
        F.col("next.timestamp").alias("time_after"),
    )
