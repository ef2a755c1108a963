"""Strict parsing of strings into typed values. Malformed input becomes null.

Spark's built-in casts are too lenient for dirty input: they accept "2022" as a timestamp, trim
whitespace around numbers and round "1.5" to the integer amount 2.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)
from pyspark.sql.types import DataType

from weirflow.schemas import LONG, TEXT, TIME, WEI

_INTEGER_PATTERN = r"^[+-]?\d+\z"
_SCIENTIFIC_PATTERN = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d{1,3})?\z"
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(Z| UTC|[+-]\d\d(:?\d\d)?)"


def parse_long(text: Column) -> Column:
    """Parse a base-10 integer that fits in 64 bits."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(LONG))


def parse_amount(text: Column) -> Column:
    """Parse an integer of up to 38 digits in plain or scientific notation, such as 1.5E18."""
    is_integer = text.rlike(_INTEGER_PATTERN) | (
        text.rlike(_SCIENTIFIC_PATTERN) & _has_no_fraction(text)
    )
    return when(is_integer, text.try_cast(WEI))


def _has_no_fraction(text: Column) -> Column:
    """Check whether the fractional part is zero after applying the exponent."""
    mantissa = regexp_extract(text, r"[\d.]+", 0)
    exponent = regexp_extract(text, r"[eE](.+)", 1).try_cast("int")
    point_position = length(substring_index(mantissa, ".", 1)) + coalesce(
        exponent, lit(0)
    )
    significant_digits = regexp_replace(mantissa, r"[0.]+\z|\.", "")
    return length(significant_digits) <= greatest(point_position, lit(0))


def parse_time(text: Column) -> Column:
    """Parse a timestamp with up to microsecond precision.

    The time zone may be `Z`, ` UTC` or an offset, and defaults to UTC when omitted.
    """
    with_timezone = when(
        text.rlike(rf"{_TIMESTAMP_PATTERN}{_TIMEZONE_PATTERN}\z"), text
    ).when(text.rlike(rf"{_TIMESTAMP_PATTERN}\z"), concat(text, lit("Z")))
    return with_timezone.try_cast(TIME)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as one of the four data types used in the dataset schemas."""
    if data_type == TEXT:
        return text
    return {LONG: parse_long, WEI: parse_amount, TIME: parse_time}[data_type](text)
