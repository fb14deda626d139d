"""Parse strings into typed values. Malformed input returns null and never fails a job.

Spark's built-in casts are too lenient for a data feed: they accept ``2024`` as a date and
``1f`` as a number. Each parser therefore validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"\A *(?!0000)\d{4}-\d\d?-\d\d?(?:[ T]|\z)"
_INTEGER = r"\A *[+-]?\d+ *\z"
# Capture groups: sign, integer part, fractional part, exponent.
_DECIMAL = r"\A *+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d+))? *\z"
_WHITESPACE = r"(?U)\s+"
_BIGINT_DIGITS = 19


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are kept."""
    return F.when(text != "", text)


def remove_whitespace(text: Column) -> Column:
    """Remove all Unicode whitespace, including non-breaking spaces, anywhere in the string."""
    return F.regexp_replace(text, _WHITESPACE, "")


def parse_date(text: Column) -> Column:
    """Parse year-month-day, ignoring surrounding spaces and any time after a space or ``T``."""
    return F.when(text.rlike(_DATE), text.try_cast("date"))


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed integer that fits in ``data_type``."""
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_double(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as ``string``, ``date``, ``int`` or ``double``."""
    parsers = {
        "string": empty_as_null,
        "date": parse_date,
        "int": parse_integer,
        "double": parse_double,
    }
    return parsers[data_type](text)


def parse_whole_number(text: Column) -> Column:
    """Parse any decimal notation that represents a 64-bit integer, such as ``12.0`` or ``1e3``.

    The decimal point is shifted with string operations, because an intermediate cast to double or
    decimal would round a long fraction to an integer.
    """
    sign, integer_part, fractional_part, exponent = (
        F.regexp_extract(text, _DECIMAL, n) for n in (1, 2, 3, 4)
    )
    digits = F.regexp_replace(F.concat(integer_part, fractional_part), "(?<!0)0++$", "")
    power = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    padding = power + F.length(integer_part) - F.length(digits)
    integer_text = F.concat(sign, digits, F.repeat(F.lit("0"), padding.try_cast("int")))
    return (
        F.when(text.rlike(_INTEGER), text.try_cast("bigint"))
        .when(~text.rlike(_DECIMAL), None)
        .when(digits == "", 0)
        .when(padding.between(0, _BIGINT_DIGITS), integer_text.try_cast("bigint"))
    )
