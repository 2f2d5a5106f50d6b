"""Redeliveries: messages landed twice, payloads sent again, and text-keyed dedupe."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.operators.payments import payments_table
from streamtally.operators.settlement import sending_id

MESSAGE_ID = ["topic", "partition", "offset"]


def _content_hashes(columns: list[str]) -> tuple[F.Column, F.Column]:
    """Two independent 64-bit hashes of a row's content, nulls marked explicitly."""
    marks = [F.col(c).isNull() for c in columns]
    cols = [F.col(c) for c in columns]
    return F.xxhash64(*marks, *cols), F.xxhash64(F.lit("second"), *reversed(cols), *marks)


def duplicate_deliveries(envelopes: DataFrame) -> DataFrame:
    """(topic, partition, offset, copies, same_content) for ids landed more than once.

    Only the message id and two content hashes cross the shuffle, not the payloads: copies
    agree when both 64-bit hashes agree (a wrong ``true`` needs a 128-bit collision).
    """
    content = [c for c in envelopes.columns if c not in MESSAGE_ID]
    h1, h2 = _content_hashes(content)
    return (
        envelopes.select(*MESSAGE_ID, h1.alias("h1"), h2.alias("h2"))
        .groupBy(*MESSAGE_ID)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            ((F.min("h1") == F.max("h1")) & (F.min("h2") == F.max("h2"))).alias("same_content"),
        )
        .where(F.col("copies") >= 2)
    )


def _dealt_out(rows: DataFrame, keys: list[str], by: str, share: float = 0.001) -> DataFrame:
    """``rows`` with all rows of a key in one partition, but a key with over ``share`` of all rows is spread by ``by``.

    ``piece`` is null for keys in one partition. Some rare keys may be spread too.
    """
    hashed = rows.withColumn("digest", F.xxhash64(*keys))
    found = hashed.select("digest").freqItems(["digest"], share)
    frequent = found.select(F.explode("digest_freqItems").alias("digest"), F.lit(True).alias("frequent"))
    piece = F.when(F.col("frequent"), F.hash(by)).alias("piece")
    # However many rows there are, at most 1 / share keys are frequent.
    return hashed.join(F.broadcast(frequent), "digest", "left").select(*rows.columns, piece).repartition(*keys, "piece")


def repeated_payloads(envelopes: DataFrame) -> DataFrame:
    """(topic, partition, value, copies, first_offset, last_offset) of payloads at 2+ offsets.

    Bytes compare exactly. A message landed twice under one offset counts once. Each payload is moved to
    where its other offsets are, and those without any drop out there. Only the most frequent payloads are
    spread over tasks by offset and counted in parts.
    """
    payload = ["topic", "partition", "value"]
    msgs = envelopes.where(F.col("value").isNotNull() & (F.length("value") > 0)).select(*payload, "offset")
    # Payloads begin alike, so they are sorted by their hash first.
    by_offset = Window.partitionBy(F.xxhash64(*payload), *payload, "piece").orderBy("offset")
    near = {"least": F.min("offset").over(by_offset), "next": F.lead("offset").over(by_offset)}
    return (
        _dealt_out(msgs, payload, by="offset")
        .withColumns(near)
        .where("next is null or next > offset")  # one row for each offset
        .where("least < offset or next is not null or piece is not null")
        .groupBy(*payload)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .where(F.col("copies") >= 2)
    )


def dedupe_by_text(envelopes: DataFrame) -> DataFrame:
    """(payload_key, element, merchant_id, amount): each distinct payload decoded once.

    ``payload_key`` is the hex SHA-256 of the bytes, so equal bytes anywhere merge, as a
    text-keyed idempotent load would. Payloads are made distinct before decoding, so each
    is parsed once however often it was sent.
    """
    distinct_values = (
        envelopes.where(F.col("value").isNotNull() & (F.length("value") > 0)).select("value").distinct()
    )
    keyed = distinct_values.select(F.sha2("value", 256).alias("payload_key"), "value")
    return payments_table(keyed, ids=("payload_key",))


def with_clock(messages: DataFrame, before: DataFrame, stretch: int = 1 << 16) -> DataFrame:
    """``messages`` with ``clock``: the greatest timestamp in their partition up to their own offset.

    Clocks are microseconds since 1970. ``before`` (topic, partition, clock) tells those of earlier messages.
    Running maxima are taken within stretches of ``stretch`` offsets and carried from one stretch to the
    next, so that no task has to sort a whole partition.
    """
    part = ["topic", "partition"]
    own = F.unix_micros("timestamp")
    rows = messages.withColumn("stretch", F.floor(F.col("offset") / stretch))
    ends = rows.groupBy(*part, "stretch").agg(F.max(own).alias("clock"))
    earlier = Window.partitionBy(*part).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.unionByName(before.withColumn("stretch", F.lit(-1).cast("long")))
    carried = ends.select(*part, "stretch", F.max("clock").over(earlier).alias("carried"))
    so_far = Window.partitionBy(*part, "stretch").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    clock = F.greatest("carried", F.max(own).over(so_far))
    return rows.join(carried, [*part, "stretch"]).select(*messages.columns, clock.alias("clock"))


def without_resends(messages: DataFrame, memory_hours: int = 24) -> DataFrame:
    """The first sending of every message, and each one that comes too late to tell.

    ``messages`` have their :func:`with_clock`. One whose timestamp is more than ``memory_hours`` before its
    clock is passed on whatever came before. ``sending`` identifies the others and is null for these.
    """
    columns = [c for c in messages.columns if c != "clock"]
    late = F.unix_micros("timestamp") < F.col("clock") - memory_hours * 3_600_000_000
    recent = messages.where(~late).withColumn("sending", sending_id())
    first = recent.groupBy("sending").agg(F.min_by(F.struct(*columns), "offset").alias("first"))
    return first.select("first.*", "sending").unionByName(messages.where(late).select(*columns, F.lit(None).cast("string").alias("sending")))
