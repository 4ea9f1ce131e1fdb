"""JSON helpers over Spark's VARIANT type.

``try_parse_json`` gives a full validity check and keeps the JSON type of
each value, which the decoders need: a quantity may arrive as a JSON integer
or as text of digits, and some checks accept only one of the two.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names of JSON integers.
INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Text of an optional sign and decimal digits.
INT_TEXT = r"\A[+-]?[0-9]+\z"
# A JSON text whose first non-blank character opens an object.
OBJECT_TEXT = r"^[ \t\r\n]*\{"


def parse(text: Column) -> Column:
    """VARIANT of a JSON text, or null when the text is not valid JSON."""
    return F.try_parse_json(text)


def is_object_text(text: Column) -> Column:
    """True when a text that parses as JSON is an object."""
    return text.rlike(OBJECT_TEXT)


def get(v: Column, path: str, type_: str | None = None) -> Column:
    """Field of a VARIANT; null when absent or not convertible."""
    return F.try_variant_get(v, path, type_ or "variant")


def vtype(v: Column) -> Column:
    """Type name of a scalar VARIANT, e.g. ``BIGINT`` or ``STRING``."""
    return F.schema_of_variant(v)


def int_value(v: Column, text_ok: bool = True) -> Column:
    """Integer in INT range from a JSON scalar, else null.

    Accepts a JSON integer, and when ``text_ok`` also text of an optional sign
    and digits. Decimals, exponents, booleans and out-of-range values give null.
    """
    t = vtype(v)
    as_int = F.try_variant_get(v, "$", "int")
    s = F.try_variant_get(v, "$", "string")
    from_text = F.when(s.rlike(INT_TEXT), s.try_cast("int"))
    out = F.when(t.isin(*INTEGRAL_TYPES), as_int)
    if text_ok:
        out = out.when(t == "STRING", from_text)
    return out


def is_int_value(v: Column, text_ok: bool = True) -> Column:
    return int_value(v, text_ok).isNotNull()


def compact(col: Column) -> Column:
    """Compact JSON of a struct, array or map, writing null fields as null."""
    return F.to_json(col, {"ignoreNullFields": "false"})
