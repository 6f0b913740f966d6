"""Strict parsers for string columns. Malformed input returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.functions.numbers import is_finite

STATION_ID_PATTERN = r"[0-9]{1,9}"
PLAIN_DECIMAL_PATTERN = r"-?[0-9]{1,9}(?:\.[0-9]+)?"
DECIMAL_NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
YEAR_MONTH_PATTERN = r"[0-9]{4}-(?:0[1-9]|1[0-2])"
TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_station_number(text: Column) -> Column:
    """Parse a station ID of one to nine ASCII digits as a bigint."""
    return F.when(matches(text, STATION_ID_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, with an optional sign and exponent, as a double."""
    number = text.try_cast("double")
    return F.when(matches(text, DECIMAL_NUMBER_PATTERN) & is_finite(number), number)


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return F.when(matches(text, TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def decode_utf8(data: Column) -> Column:
    """Decode bytes to a string, returning null if they aren't valid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))
