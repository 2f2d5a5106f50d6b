"""Payload bytes as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(value: Column | str = "value") -> Column:
    """Decode bytes as UTF-8, each maximal ill-formed sequence becoming one U+FFFD.

    Valid characters are kept as they are; null stays null and empty stays empty. This is
    what Kafka's string deserializer does, and unlike ``decode`` it never fails a job.
    """
    c = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(c.cast("string"))


def is_blank(text: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return text.isNull() | text.rlike(r"^\s*$")
