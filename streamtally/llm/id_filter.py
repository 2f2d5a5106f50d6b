"""Tells apart rows that may be among many ids from those that surely are not, without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter, 2 MB in all. More ids only make it let more rows through.
BITS = 1 << 24


def possibly_among(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may occur in ``ids`` and those where it cannot.

    Every id sets one bit of a bitmap of fixed size, which is broadcast. A join of the first part
    alone gives the same result as one of all rows. Rows with a null key are in the second part.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(BITS))
    bitmap = (
        ids.where(F.col(key).isNotNull())
        .groupBy(F.bitmap_bucket_number(bit).alias("__bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("__bits"))
    )
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("__bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    is_set = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False)) & F.col(key).isNotNull()
    seen = rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(bit) == F.col("__bucket"), "left").withColumn("__set", is_set)
    return seen.where("__set").select(rows.columns), seen.where("not __set").select(rows.columns)
