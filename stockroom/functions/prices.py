"""Exact decimal pricing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def discounted_exact(list_price: Column, discount_pct: Column) -> Column:
    """list_price * (100 - pct) / 100 with four decimals, exact.

    A DECIMAL(10,2) price times an integer of at most three digits divided by
    100 needs four decimals, so the result is exact (10.10 at 15% is 8.5850).
    """
    num = list_price.cast("decimal(14,2)") * (F.lit(100) - discount_pct).cast("decimal(5,0)")
    return (num / F.lit(100).cast("decimal(5,0)")).cast("decimal(12,4)")


def round_cents(exact: Column) -> Column:
    """Half-up rounding to cents (8.5850 gives 8.59)."""
    return F.round(exact, 2).cast("decimal(10,2)")


def four_decimal_text(exact: Column) -> Column:
    """Plain text with four decimals and no exponent."""
    return exact.cast("decimal(12,4)").cast("string")


#: A JSON number, standing alone.
_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def json_cents(value: Column, digits: int = 10) -> Column:
    """A VARIANT that is a number, or text of one, rounded half up to cents.

    Null for anything else, and for amounts of more than ``digits`` digits.
    """
    text = F.try_variant_get(value, "$", "string")
    return F.when(text.rlike(_NUMBER), text.try_cast(f"decimal({digits},2)"))
