"""Parsing, rounding and exact arithmetic for prices and volumes."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_SCALE = 4
TICKS_PER_UNIT = 10**PRICE_SCALE

_DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string to a finite double or null. Allows a sign, exponent and padding."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def round_price(price: Column) -> Column:
    """Round a price half away from zero to four decimal places. Return null if not finite."""
    return F.when(is_finite(price), F.round(price.cast("double"), PRICE_SCALE))


def whole_volume(volume: Column) -> Column:
    """Truncate a volume toward zero. Return null if it is non-numeric or overflows a bigint."""
    number = volume.try_cast("double")
    return F.when(number < 2.0**63, number.try_cast("bigint"))


def price_ticks(price: Column) -> Column:
    """Convert a four-decimal price to a whole number of 0.0001 ticks, stored as a double.

    Tick differences are exact and equal tick ratios produce equal doubles, so threshold checks
    and ties match decimal arithmetic for prices up to 10^11.
    """
    return F.rint(price * TICKS_PER_UNIT)


def direction(spread: Column) -> Column:
    """Return ``down`` for a negative spread, ``up`` for a non-negative one and null for null."""
    return F.when(spread < 0, "down").when(spread >= 0, "up")
