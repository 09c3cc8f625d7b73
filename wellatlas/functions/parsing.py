"""Parse numbers, yes/no flags and timestamps from raw strings.

Each parser returns null for invalid input. ``try_cast`` alone is too permissive, because it also
accepts Java literals such as ``1d``, ``0x1p3`` and ``NaN``. Regexes define the valid formats, but
they cost several times more than the cast, so string comparisons act as a fast path for common
cases.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampType,
)

from wellatlas.functions.numeric import finite_or_null

_CHAR_AFTER_NINE = chr(ord("9") + 1)

_MANTISSA = r"(?:\d++\.?\d*+|\.\d++)"
_UNSIGNED = r"\d++(?:\.\d++)?"
_OPTIONAL_WHITESPACE = r"\p{IsWhite_Space}*+"

INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
NUMBER_PATTERN = (
    rf"\A\s*+[+-]?(?:{_MANTISSA}(?:[eE][+-]?\d++)?|(?i:inf(?:inity)?))\s*+\z"
)

# Longer exponents fit no integer type, and would make the cast to decimal arbitrarily slow.
_BOUNDED_EXPONENT_DECIMAL = rf"\A\s*+[+-]?{_MANTISSA}(?:[eE][+-]?0*\d{{1,3}})?\s*+\z"
_LEADING_NUMBER = rf"\A{_OPTIONAL_WHITESPACE}(\d++\.?\d*+)"
_INTERVAL = rf"\A{_UNSIGNED} \[({_UNSIGNED})-({_UNSIGNED})\]\z"
_YES = rf"(?i)\A{_OPTIONAL_WHITESPACE}yes{_OPTIONAL_WHITESPACE}\z"
_NO = rf"(?i)\A{_OPTIONAL_WHITESPACE}no{_OPTIONAL_WHITESPACE}\z"
_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def coerce_number(text: Column) -> Column:
    """Parse the full string as a double, allowing ``inf`` and surrounding ASCII whitespace."""
    is_number = ~text.endswith("]") & (
        _is_safe_to_cast(text) | text.rlike(NUMBER_PATTERN)
    )
    return F.when(is_number, text.try_cast("double"))


def finite_number(text: Column) -> Column:
    """Parse like :func:`coerce_number`, but also return null for infinities."""
    return finite_or_null(coerce_number(text))


def coerce_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an integral value (``4``, ``4.0``, ``4e1``) as ``data_type``, or null on overflow."""
    as_decimal = F.when(
        text.rlike(_BOUNDED_EXPONENT_DECIMAL), text.try_cast("decimal(38, 19)")
    )
    as_integer = as_decimal.try_cast(data_type)
    # The decimal keeps long IDs exact; the double detects fractions below the decimal's scale.
    is_integral = (as_integer == as_decimal) & (as_integer == text.try_cast("double"))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type)).when(
        is_integral, as_integer
    )


def coerce_year(value: Column) -> Column:
    """Parse a numeric or string year. Fractions and ranges such as ``2016-2018`` become null."""
    return coerce_integer(value.cast("string"))


def coerce_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, regardless of the session time zone."""
    return F.when(
        text.rlike(_TIMESTAMP), F.concat(text, F.lit("Z")).try_cast("timestamp_ltz")
    )


def coerce(text: Column, data_type: DataType) -> Column:
    """Convert a string column to ``data_type`` using this module's strict parsers."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return coerce_integer(text, data_type.simpleString())
    if isinstance(data_type, DoubleType):
        return coerce_number(text)
    if isinstance(data_type, TimestampType):
        return coerce_timestamp(text)
    return text.try_cast(data_type)


def leading_number(text: Column) -> Column:
    """The unsigned number that the text starts with: ``17.2 [16.5-17.9]`` gives 17.2."""
    first_token = F.substring_index(text, " ", 1)
    is_plain_decimal = (
        _is_safe_to_cast(first_token)
        & ~first_token.contains("e")
        & ~first_token.contains("E")
    )
    regex_fallback = _extract_number(text, _LEADING_NUMBER, 1)
    return F.coalesce(
        F.when(is_plain_decimal, first_token.try_cast("double")), regex_fallback
    )


def has_leading_number(text: Column) -> Column:
    """Check for a leading number. Much cheaper than calling :func:`leading_number`."""
    return _starts_with_digit(text) | text.rlike(_LEADING_NUMBER)


def interval_bounds(text: Column) -> tuple[Column, Column]:
    """The low and the high end of an estimate written exactly as ``17.2 [16.5-17.9]``."""
    bracketed = F.when(text.endswith("]"), text)
    return _extract_number(bracketed, _INTERVAL, 1), _extract_number(
        bracketed, _INTERVAL, 2
    )


def yes_no_flag(text: Column) -> Column:
    """Map yes to 1 and no to 0, ignoring case and surrounding Unicode whitespace."""
    flag = F.when(text.rlike(_YES), 1).when(text.rlike(_NO), 0)
    return F.when(~_starts_with_digit(text), flag)


def _starts_with_digit(text: Column) -> Column:
    return (text >= "0") & (text < _CHAR_AFTER_NINE)


def _is_safe_to_cast(text: Column) -> Column:
    """Check that the string starts like a decimal and ends in a digit.

    This rules out the Java-specific literals that ``try_cast`` would accept.
    """
    starts_like_decimal = text.between("1", _CHAR_AFTER_NINE) | text.startswith("0.")
    return starts_like_decimal & text.substr(-1, 1).between("0", "9")


def _extract_number(text: Column, pattern: str, group: int) -> Column:
    # A failed match returns an empty string; casting it would throw and catch an exception per row.
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit("")).try_cast(
        "double"
    )
