"""Predicates and arithmetic for numeric columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Air temperatures outside these limits (degrees Celsius) are sentinel values or sensor faults.
MIN_PLAUSIBLE_TEMPERATURE = -90
MAX_PLAUSIBLE_TEMPERATURE = 60


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null."""
    return F.abs(value) < math.inf


def is_plausible(temperature: Column) -> Column:
    """Check whether a value is within the plausible range for air temperature."""
    return temperature.between(MIN_PLAUSIBLE_TEMPERATURE, MAX_PLAUSIBLE_TEMPERATURE)


def is_in_tenths(temperature: Column) -> Column:
    """Check whether a 32-bit float is one of the 20,001 multiples of 0.1 from -1000 to 1000."""
    rounded = F.rint(temperature.cast("double") * 10) / 10
    return (rounded.cast("float") == temperature) & (F.abs(temperature) <= 1000)


def normalize_negative_zero(value: Column) -> Column:
    """Replace -0.0 with 0.0, preserving all other values and the data type."""
    return F.when(value == 0, F.abs(value)).otherwise(value)


def float_to_printed_double(value: Column) -> Column:
    """Cast a 32-bit float to double via its string form, giving 0.35 rather than 0.3499999940..."""
    return value.cast("string").cast("double")


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding toward negative infinity."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division by a positive divisor, rounding toward positive infinity."""
    return floor_div(dividend + (divisor - 1), divisor)
