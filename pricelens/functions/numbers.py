"""Price and stock parsing, currency conversion and decimal averages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens import schemas

# A cleaned price text: digits with at most one dot.
PRICE_TEXT = r"^[0-9]+(\.[0-9]*)?$|^\.[0-9]+$"

# Share of the converted tradeit price that is kept after the market's fee.
TRADEIT_FEE_FACTOR = "0.65"


# US cents; narrow enough for a product with a rate to keep all its decimals.
CENTS = "decimal(12,0)"


def price_from_text(c: Column) -> Column:
    """Decimal price of a cleaned price text, null unless it is digits with at most one dot."""
    return F.when(c.rlike(PRICE_TEXT), c.try_cast(schemas.PRICE))


def cents_to_roubles(cents: Column, rate: Column) -> Column:
    """``round(cents / 100 × rate, 2)`` half-up, then times the fee factor, exactly in decimal."""
    raw = cents.cast(CENTS) * rate / F.lit(100)
    return (F.round(raw, 2) * F.lit(TRADEIT_FEE_FACTOR).cast("decimal(3,2)")).cast(schemas.PRICE)


def mean_decimal(c: Column, scale: int = 3) -> Column:
    """Mean of a decimal column rounded half-up to ``scale`` places, exact for any count."""
    return mean_of(F.sum(c), F.count(c), scale)


def mean_of(total: Column, count: Column, scale: int = 3) -> Column:
    """``total / count`` rounded half-up once; a wide total would leave the division too few decimals."""
    return F.round(total.cast("decimal(24,4)") / count, scale).cast(schemas.AVG_PRICE)


def is_json_number(value: Column) -> Column:
    """True when a JSON value, given as a variant, is a number; false for text and null."""
    return F.coalesce(F.schema_of_variant(value).rlike("INT|DECIMAL|DOUBLE|FLOAT") &
                      ~F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)"), F.lit(False))
