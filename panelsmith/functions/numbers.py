"""Numeric parsing, rounding and clamping. Nulls propagate unless stated otherwise."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, transform, when

# An ASCII decimal string with optional sign, decimal point, exponent and surrounding spaces.
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
# The largest double that fits in a signed 64-bit integer.
MAX_COUNT = float(2**63 - 1024)


def parse_numbers(texts: Column) -> Column:
    """Parse an array of strings into finite doubles, with null for invalid elements.

    A plain cast is too permissive: it also accepts ``NaN``, ``Infinity``, ``3d`` and hexadecimal. Operating
    on an array keeps the generated code small enough to compile, regardless of the number of columns.
    """
    numbers = transform(
        texts, lambda text: when(text.rlike(DECIMAL_PATTERN), text).try_cast("double")
    )
    return transform(numbers, lambda number: when(F.abs(number) < math.inf, number))


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale by a power of ten, round half to even, and scale back, all in double precision.

    This matches NumPy. ``bround`` rounds the decimal representation instead and differs on 1.015.
    """
    scale = float(10**decimals)
    return rint(value * scale) / scale


def round_to_long(value: Column) -> Column:
    """Round half to even to a 64-bit integer. Null becomes 0, and out-of-range values saturate."""
    return coalesce(clamp(rint(value), -MAX_COUNT, MAX_COUNT).cast("long"), lit(0))


def clamp(value: Column, low: float, high: float | None = None) -> Column:
    """Clamp a value to a lower bound and an optional upper bound. Unlike ``greatest``, this preserves nulls."""
    clamped = when(value < low, low)
    if high is not None:
        clamped = clamped.when(value > high, high)
    return clamped.otherwise(value)


def sum_or_zero(value: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
