"""Payment JSON payloads: ``{"merchant_id": string, "amount": number, "timestamp": epoch}``.

Each reading parses the payload once with ``from_json`` and a fixed schema; unknown fields
(some carry long free text) are skipped by the parser, never materialised. Where the JSON
type of a field decides the result (a string "40" is not an amount, an object is not a
merchant id), the field is read as a ``variant``, which keeps that type.

A payload must be exactly one JSON value. Spark's parser stops after the first one, so the
payload is parsed inside a larger array that ends with a marked element. Text around the value
breaks the array or keeps its end from being read. A payload that might hold such an element itself
is marked with its own digest, which it cannot hold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Both fields with their JSON types.
PAYMENT_FIELDS = "merchant_id: variant, amount: variant"
# 32-bit integer amount and 64-bit payload time: only integer tokens in range qualify.
TYPED_FIELDS = "merchant_id: variant, amount: int, timestamp: bigint"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: Field of the element that ends the array around a payload.
END = "payload_end"


def is_array(text: Column) -> Column:
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("[")


def _values(text: Column, fields: str | None = None) -> Column:
    """Elements of a top-level array, or any other value as an array of one; null if not one JSON value.

    An element is a struct of ``fields`` and ``END``, or a variant without ``fields``. Also null when an
    element cannot be read so at all, such as a number as a struct.
    """
    may_hold_end = text.contains(END) | text.contains("\\u")
    mark = F.when(may_hold_end, F.sha2(text.cast("binary"), 256)).otherwise(F.lit("1"))
    array = F.when(is_array(text), text).otherwise(F.concat(F.lit("["), text, F.lit("]")))
    within = F.concat(F.lit("["), array, F.lit(f',[{{"{END}":"'), mark, F.lit('"}]]'))
    element = f"struct<{fields}, {END}: string>" if fields else "variant"
    parsed = F.from_json(within, f"array<array<{element}>>", STRICT)

    def is_whole(p: Column) -> Column:
        last = F.get(F.get(p, F.lit(1)), F.lit(0))
        end = last[END] if fields else F.try_variant_get(last, f"$.{END}", "string")
        return (F.size(p) == 2) & (end == mark) & (is_array(text) | (F.size(F.get(p, F.lit(0))) == 1))

    # The parser's result is named once, in an array of one, so that no plan parses a payload again.
    return F.get(F.get(F.filter(F.array(parsed), is_whole), F.lit(0)), F.lit(0))


def parse_object(text: Column, fields: str = PAYMENT_FIELDS) -> Column:
    """``fields`` of a top-level object; null for arrays, scalars and invalid JSON.

    A field of the wrong type nulls only itself.
    """
    return F.when(~is_array(text), F.get(_values(text, fields), F.lit(0)))


def payment(merchant_id: Column, amount: Column) -> Column:
    """One payment as :func:`parse_elements` gives it."""
    return F.struct(merchant_id.alias("merchant_id"), amount.alias("amount"), F.lit(None).cast("string").alias(END))


def parse_elements(text: Column) -> Column:
    """The payments of a payload as an array, with null for what is no object; null if invalid.

    A top-level object reads as an array of one.
    """

    def of_variant(v: Column) -> Column:
        fields = (F.try_variant_get(v, f"$.{name}", "variant") for name in ("merchant_id", "amount"))
        return F.when(json_type(v).startswith("OBJECT"), payment(*fields))

    return F.coalesce(_values(text, PAYMENT_FIELDS), F.transform(_values(text), of_variant))


def parse_objects(text: Column) -> Column:
    """The objects of a payload as maps from field name to variant, with null for what is no object.

    A field that an object has twice is in its map twice. Null if the payload is invalid.
    """
    return F.transform(
        _values(text), lambda v: F.when(json_type(v).startswith("OBJECT"), F.from_json(F.to_json(v), "map<string, variant>"))
    )


def exact_amounts(text: Column, precision: int = 20, scale: int = 2) -> Column:
    """Amounts of all payments of a payload as decimals taken from its digits, if one has an exponent or is long.

    A variant holds such numbers as doubles, so they are read anew from the text, all at once.
    """
    return F.when(text.rlike(r":\s*-?(?:[0-9.]+[eE]|[0-9.]{39})"), F.transform(_values(text, f"amount: decimal({precision},{scale})"), lambda e: e["amount"]))


def json_type(v: Column) -> Column:
    """JSON type name of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, ..."""
    return F.schema_of_variant(v)


def is_json_number(v: Column) -> Column:
    """True for a number that a double can hold, even if not exactly."""
    t = json_type(v)
    finite = F.abs(F.try_variant_get(v, "$", "double")) < float("inf")
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.startswith("DECIMAL(") | (t.isin("DOUBLE", "FLOAT") & finite)


def merchant_text(v: Column, text: Column) -> Column:
    """A string merchant id unchanged, a numeric one as its digits, anything else null.

    A whole number too long for a variant is a double there; its digits are taken from the payload ``text``.
    """
    t = json_type(v)
    value = F.try_variant_get(v, "$", "double")
    digits = F.regexp_extract_all(text, F.lit(r'"merchant_id"\s*:\s*(-?[0-9]{30,})\s*[,}]'), F.lit(1))
    same = F.get(F.filter(digits, lambda d: d.cast("double") == value), F.lit(0))
    return (
        F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
        .when(t == "DOUBLE", F.coalesce(same, F.when(F.abs(value) < float("inf"), F.try_variant_get(v, "$", "string"))))
        .when(is_json_number(v), F.try_variant_get(v, "$", "string"))
    )


def amount_double(v: Column) -> Column:
    """A JSON number in any notation as a double; strings, objects, null and what no double can hold give null."""
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "double"))


def amount_decimal(v: Column, exact: Column, precision: int = 20, scale: int = 2) -> Column:
    """A JSON number as an exact decimal; null when it does not fit.

    ``exact`` is its entry in the payload's :func:`exact_amounts`. No value passes through a double.
    """
    held = F.try_variant_get(v, "$", f"decimal({precision},{scale})")
    return F.when(is_json_number(v), F.coalesce(F.when(json_type(v) == "DOUBLE", exact), held))


def amount_text(v: Column, text: Column) -> Column:
    """The amount of a top-level object as text; a number reads back as the same number."""
    exact = F.get(exact_amounts(text, 38, 18), F.lit(0))
    same = (exact.cast("double") == F.try_variant_get(v, "$", "double")) & (exact != 0)
    digits = F.when(same, F.regexp_replace(exact.cast("string"), r"\.?0+$", ""))
    any_text = F.when((json_type(v) != "DOUBLE") | is_json_number(v), F.try_variant_get(v, "$", "string"))
    return F.coalesce(F.when(json_type(v) == "DOUBLE", digits), any_text)
