"""Parsing of day- and month-precision dates, and durations in whole months."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    day,
    floor,
    length,
    lit,
    make_date,
    month,
    to_date,
    trunc,
    when,
    year,
)

# Format checks only: 2021-13 matches the month pattern. \z, unlike $, rejects a trailing newline.
FULL_DATE_PATTERN = r"\A\d\d\d\d-\d\d-\d\d\z"
MONTH_DATE_PATTERN = r"\A\d\d\d\d-\d\d\z"

# Matches either format. Excludes year 0, which is invalid although Spark's cast accepts it.
_ACCEPTED_DATE_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d(?:-\d\d)?\z"


def partial_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM`` (day defaults to 1). Return null for invalid input."""
    return when(text.rlike(_ACCEPTED_DATE_PATTERN), text.try_cast("date"))


def parse_full_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date. Return null for anything else."""
    return when(~is_month_only(text), partial_date(text))


def is_month_only(text: Column | str) -> Column:
    """Check whether a date string has month precision, based only on its length."""
    return length(text) == len("yyyy-MM")


def month_start(date: Column | str) -> Column:
    """Truncate a date or timezone-naive timestamp to the first day of its month."""
    return trunc(to_date(date), "month")


def month_number(date: Column | str) -> Column:
    """Convert a date to a consecutive month index for month arithmetic."""
    return year(date) * 12 + month(date) - 1


def month_from_number(index: Column) -> Column:
    """Convert a ``month_number`` index to the first day of that month."""
    return make_date(floor(index / 12).cast("int"), index % 12 + 1, lit(1))


def whole_months(start: Column | str, end: Column | str) -> Column:
    """Count the full months from start to end; negative if end precedes start.

    A month is complete once the same day of the month is reached, so January 31 to February 29
    is 0. The result is independent of the session time zone.
    """
    # Treat months as 32 days: an earlier end day borrows a month and the cast drops the remainder.
    padded_days = (month_number(end) - month_number(start)) * 32 + day(end) - day(start)
    return (padded_days / 32).cast("bigint")
