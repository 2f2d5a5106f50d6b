"""The merchants behind merchant ids: one merchant may send payments under several spellings.

Two ids are one merchant's if they differ only in ASCII case and surrounding spaces, or if one is the
usual message key of the other. Such links chain without limit.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.payment_json import is_array
from streamtally.functions.text import utf8_text
from streamtally.operators.components import connected_components
from streamtally.operators.payments import payments_decimal
from streamtally.workarea import stored


def _name(c: str) -> Column:
    """What all spellings of a name have in common; null for an empty or all-space one."""
    return F.translate(F.nullif(F.trim(c), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def merchant_ids(envelopes: DataFrame) -> DataFrame:
    """(merchant_id, payment_count, total_amount, usual_key) of every id, compared exactly.

    The usual key is the message key that most of the id's payments came under, on a tie the first by code
    points. One key of an array's message says nothing of each payment in it, so arrays are left out.
    Rows are counted per id and key first, so the busiest id costs one row a task and key.
    """
    keyed = envelopes.withColumn("message_key", F.when(~is_array(utf8_text("value")), utf8_text("key")))
    rows = payments_decimal(keyed, "message_key").where("merchant_id is not null")
    by_key = rows.groupBy("merchant_id", "message_key").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    rank = F.when(_name("message_key").isNotNull(), F.struct(-F.col("n"), "message_key"))
    return by_key.groupBy("merchant_id").agg(
        F.sum("n").alias("payment_count"),
        F.sum("total").cast("decimal(38,2)").alias("total_amount"),
        F.min_by("message_key", rank).alias("usual_key"),
    )


def merchant_identities(envelopes: DataFrame) -> DataFrame:
    """(merchant_id, canonical_id, payment_count, total_amount), one row per id.

    The canonical id is the merchant's id with the most payments, on a tie the first by code points. An
    empty or all-space id is a merchant of its own.
    """
    ids = stored(merchant_ids(envelopes).withColumn("name", _name("merchant_id")), "merchant-ids")
    merchants = connected_components(ids.select(F.col("name").alias("a"), _name("usual_key").alias("b")))
    placed = ids.join(merchants.withColumnRenamed("node", "name"), "name", "left").withColumn("merchant", F.coalesce("component", "name"))
    first = F.min_by("merchant_id", F.struct(-F.col("payment_count"), "merchant_id"))
    canonical = placed.where("merchant is not null").groupBy("merchant").agg(first.alias("canonical_id"))
    return placed.join(canonical, "merchant", "left").select(
        "merchant_id", F.coalesce("canonical_id", "merchant_id").alias("canonical_id"), "payment_count", "total_amount"
    )


def regrouped(results: DataFrame, identities: DataFrame, value: str = "total_amount") -> DataFrame:
    """``results`` per merchant id and other keys, with ``value`` summed under each merchant's canonical id.

    Ids that ``identities`` lacks stay as they are.
    """
    keys = [c for c in results.columns if c != value]
    known = results.join(identities.select("merchant_id", "canonical_id"), "merchant_id", "left")
    return known.withColumn("merchant_id", F.coalesce("canonical_id", "merchant_id")).groupBy(*keys).agg(F.sum(value).alias(value))
