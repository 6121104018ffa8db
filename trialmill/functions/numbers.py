"""Parsing of numbers from string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

_DECIMAL_PATTERN = r"\A\s*[+-]?\d+(?:\.\d*)?\s*\z"
_IDENTIFIER_PATTERN = r"\A\d{1,18}\z"


def lenient_int(text: Column) -> Column:
    """Parse a 32-bit integer, truncating any fraction. Return null on invalid input or overflow.

    ``' 42 '`` and ``'-12.7'`` are accepted; ``'1,200'``, ``'1e3'`` and ``'.5'`` are not.
    """
    return when(
        text.rlike(_DECIMAL_PATTERN), substring_index(text, ".", 1).try_cast("int")
    )


def identifier(text: Column) -> Column:
    """Parse a registration ID of 1 to 18 digits. Return null for anything else."""
    return when(text.rlike(_IDENTIFIER_PATTERN), text.try_cast("bigint"))


def null_if_negative(number: Column) -> Column:
    """Replace negative values with null."""
    return when(number >= 0, number)
