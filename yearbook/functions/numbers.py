"""Numeric parsing for provider strings. Invalid input returns null rather than zero or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from yearbook.functions.text import is_full_match, trimmed

# Decimal or scientific notation. A plain cast would also accept 'NaN', 'Infinity', '1d' and '0x1p3'.
_PADDED_NUMBER_PATTERN = (
    r"(?U)\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+"
)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def number(text: Column) -> Column:
    """Parse a string as a finite double, returning null for invalid input."""
    return F.when(
        is_full_match(text, _PADDED_NUMBER_PATTERN),
        finite_or_null(trimmed(text).try_cast("double")),
    )


def integer(text: Column, data_type: str = "int") -> Column:
    """Parse a string such as '2020' or '2020.0' as an integer, returning null for invalid input or overflow."""
    double_value = number(text)
    # Cast integer strings directly, because a double can't represent every BIGINT exactly.
    direct_cast = F.when(is_full_match(text, "[+-]?[0-9]+"), text.try_cast(data_type))
    return direct_cast.when(double_value % 1 == 0, double_value.try_cast(data_type))
