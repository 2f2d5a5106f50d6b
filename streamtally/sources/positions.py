"""Consumer positions: folding stored offsets, start positions, and resuming a topic.

A position is the next offset to read in a topic partition. Position tables hold one row
per topic partition, so they are small whatever the message volume, and Spark broadcasts them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored_positions(commits: DataFrame, topic: str | None = None) -> DataFrame:
    """Current position per (topic, partition) from a history of committed positions.

    The position is the offset of the row with the latest ``committed_at``, the greatest
    offset on a tie. ``batch_id`` is ignored: it restarts with each new checkpoint.
    Rows written twice change nothing.
    """
    if topic is not None:
        commits = commits.where(F.col("topic") == topic)
    latest = F.max(F.struct(F.col("committed_at"), F.col("offset")))
    return commits.groupBy("topic", "partition").agg(latest["offset"].alias("offset"))


def start_positions_at(envelopes: DataFrame, start: dt.datetime | str) -> DataFrame:
    """Per (topic, partition), the earliest offset whose record time is at or after ``start``.

    This is what a consumer started at ``start`` would read first (Kafka's offsets for a
    time). A partition with no such message starts at its end, so it yields only what lands later.
    """
    s = F.lit(start).cast("timestamp") if isinstance(start, str) else F.lit(start)
    first = F.min(F.when(F.col("timestamp") >= s, F.col("offset")))
    return envelopes.groupBy("topic", "partition").agg(
        F.coalesce(first, F.max("offset") + 1).alias("start_offset")
    )


def tail_from(envelopes: DataFrame, starts: DataFrame) -> DataFrame:
    """Rows at or above their partition's start position; all rows of a partition without one.

    Such a partition did not exist when the positions were taken. Skipped offset numbers are no
    error. Works on a streaming ``envelopes`` too (a stream-static join with the small start table).
    """
    s = starts.select("topic", "partition", "start_offset")
    return (
        envelopes.join(s, ["topic", "partition"], "left")
        .where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
        .select(*envelopes.columns)
    )


def resume_positions(bounds: DataFrame, positions: DataFrame) -> DataFrame:
    """Where a job resumes each partition of one topic, and whether that position can still be read.

    (partition, first_offset, end_offset, start_offset, available): the start is the stored position,
    or the first offset without one. It is not available if messages before it were lost unread
    or if it lies past the end. ``bounds`` has what the topic holds, as in :func:`offset_bounds`,
    ``positions`` the columns (topic, partition, offset) of the topic.
    """
    held = bounds.select("partition", F.col("from_offset").alias("first_offset"), F.col("until_offset").alias("end_offset"))
    start = F.coalesce("offset", "first_offset")
    return held.join(positions.select("partition", "offset"), "partition", "full").select(
        "partition",
        "first_offset",
        "end_offset",
        start.alias("start_offset"),
        F.coalesce(start.between(F.col("first_offset"), F.col("end_offset")), F.lit(True)).alias("available"),
    )


def offset_bounds(envelopes: DataFrame) -> DataFrame:
    """Per (topic, partition): first offset and one past the last (half-open range)."""
    return envelopes.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")
    )


def check_positions_in_range(envelopes: DataFrame, positions: DataFrame) -> None:
    """Raise if a stored position lies outside its partition's readable range.

    Valid positions run from the first offset up to one past the last; anything else is
    data loss or a position from another cluster, and reading on would be wrong.
    """
    bounds = offset_bounds(envelopes.select("topic", "partition", "offset"))
    bad = (
        positions.join(bounds, ["topic", "partition"], "left")
        .where(
            F.col("from_offset").isNull()
            | (F.col("offset") < F.col("from_offset"))
            | (F.col("offset") > F.col("until_offset"))
        )
        .limit(5)
        .collect()
    )
    if bad:
        shown = ", ".join(f"{r.topic}/{r.partition}@{r.offset}" for r in bad)
        raise ValueError(f"stored position out of range: {shown}")


def resume_from(
    envelopes: DataFrame, positions: DataFrame, strict: bool = True, check: bool = True
) -> DataFrame:
    """Read a topic from stored positions, each inclusive.

    ``strict``: only partitions with a position are read, and an out-of-range position is
    an error. Otherwise partitions without a position are read from their first offset.
    ``positions`` has columns (topic, partition, offset) for the topic being read.
    """
    pos = positions.select("topic", "partition", F.col("offset").alias("_resume_at"))
    if strict and check and not envelopes.isStreaming:
        check_positions_in_range(envelopes, positions.select("topic", "partition", "offset"))
    how = "inner" if strict else "left"
    joined = envelopes.join(pos, ["topic", "partition"], how)
    keep = F.col("offset") >= F.col("_resume_at")
    if not strict:
        keep = F.col("_resume_at").isNull() | keep
    return joined.where(keep).select(*envelopes.columns)
