"""Which fields payment messages carry, in which JSON types and since when."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.text import utf8_text
from streamtally.operators.payments import MESSAGE_ID


class _Fields(list):
    """(name, value) pairs of a JSON object, repeated names included."""


_TYPES = {str: "string", int: "integer", float: "decimal", bool: "boolean", type(None): "null", _Fields: "object", list: "array"}


def _not_json(token: str) -> None:
    raise ValueError(token)


# Numbers matter by their notation only, so that no length or size of a number is too much.
_DECODER = json.JSONDecoder(
    object_pairs_hook=_Fields, parse_int=lambda digits: 0, parse_float=lambda digits: 0.0, parse_constant=_not_json
)


def fields_of(payload: str | None) -> list[dict[str, str]]:
    """The distinct fields and types of a payload's object, or of the objects in its array.

    Nothing for any other payload, and for one nested deeper than the parser can follow.
    """
    try:
        value = _DECODER.decode(payload or "")
    except (ValueError, RecursionError):
        return []
    objects = [value] if isinstance(value, _Fields) else value if isinstance(value, list) else []
    found = {(name, _TYPES[type(v)]) for o in objects if isinstance(o, _Fields) for name, v in o}
    # Half of a surrogate pair, which an escape can name, is no character.
    return [{"field": name.encode("utf-16", "surrogatepass").decode("utf-16", "replace"), "json_type": t} for name, t in found]


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("field", T.StringType()), T.StructField("json_type", T.StringType())])))
def _fields(payloads: pd.Series) -> pd.Series:
    return payloads.map(fields_of)


def payment_field_types(envelopes: DataFrame) -> DataFrame:
    """(topic, field, json_type, message_count, first_seen, last_seen); a repeated message counts once.

    Spark's JSON functions keep neither repeated names nor the notation of numbers, so payloads are read in
    Python, in Arrow batches. Only ids, times and field names are shuffled.
    """
    read = envelopes.select(*MESSAGE_ID, "timestamp", _fields(utf8_text("value")).alias("fields"))
    each = read.where(F.size("fields") > 0).dropDuplicates(MESSAGE_ID).select("topic", "timestamp", F.inline("fields"))
    return each.groupBy("topic", "field", "json_type").agg(
        F.count(F.lit(1)).alias("message_count"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
