"""Exact arithmetic for values written to decimal warehouse columns.

Spark reduces the scale of a decimal product or quotient whose precision would exceed 38, so
rounding it to cents would cause double rounding. These helpers use unscaled integers instead.
All of them represent overflow as null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    lit,
    signum,
    try_add,
    try_divide,
    try_multiply,
    try_sum,
    when,
)

INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def power_of_ten(exponent: int) -> Column:
    """Return 10 ** ``exponent`` as an exact decimal literal."""
    return lit(Decimal(10) ** exponent)


def to_unscaled(value: Column, scale: int) -> Column:
    """Convert a number or numeric string to an unscaled integer: ``value * 10 ** scale``."""
    decimal_value = value.try_cast(f"decimal(38,{scale})")
    fraction = decimal_value % 1
    unscaled_int_part = try_multiply(
        (decimal_value - fraction).cast(INTEGER_DECIMAL_TYPE), power_of_ten(scale)
    )
    return try_add(
        unscaled_int_part, (fraction * power_of_ten(scale)).cast(INTEGER_DECIMAL_TYPE)
    )


def from_unscaled(unscaled: Column, precision: int, scale: int) -> Column:
    """Return ``unscaled * 10 ** -scale`` as a ``decimal(precision, scale)``."""
    range_checked = unscaled.try_cast(f"decimal({precision},0)")
    return (range_checked * power_of_ten(-scale)).cast(f"decimal({precision},{scale})")


def checked_sum(value: Column) -> Column:
    """Sum a group, returning null if the sum overflows or any input is null (overflowed)."""
    return when(bool_and(value.isNotNull()), try_sum(value))


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide an integer by a positive integer, rounding half away from zero to an integer."""
    remainder = numerator % denominator
    carry = when(F.abs(remainder) * 2 >= denominator, signum(remainder)).otherwise(0)
    return try_divide(numerator - remainder, denominator).cast(
        INTEGER_DECIMAL_TYPE
    ) + carry.cast("int")


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int, scale: int
) -> Column:
    """Divide an integer by a positive integer, returning a decimal rounded half up."""
    unscaled = try_multiply(numerator.cast(INTEGER_DECIMAL_TYPE), power_of_ten(scale))
    return from_unscaled(rounded_quotient(unscaled, denominator), precision, scale)
