"""Shared definitions for trial cleaning, deduplication, conditions and duration."""

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from trialmill.functions.dates import partial_date, whole_months
from trialmill.functions.lists import distinct_items
from trialmill.functions.numbers import lenient_int

COMPLETED = "COMPLETED"
STOPPED_EARLY_STATUSES = ("TERMINATED", "WITHDRAWN")
ONGOING_STATUSES = (
    "NOT_YET_RECRUITING",
    "RECRUITING",
    "ENROLLING_BY_INVITATION",
    "ACTIVE_NOT_RECRUITING",
    "SUSPENDED",
)
DEFAULT_KEYWORD = "diabetes"
EXPORT_DATE = datetime.date(2025, 1, 16)

DATE_COLUMNS = ("start_date", "completion_date")
COLUMN_CONVERTERS: dict[str, Callable[[Column], Column]] = {
    "enrollment": lenient_int,
    "start_date": partial_date,
    "completion_date": partial_date,
}


def cast_trial_columns(raw: DataFrame) -> DataFrame:
    """Cast the enrollment and date columns where present, leaving other columns unchanged.

    Unparseable values become null; no rows are dropped.
    """
    converters = {
        name: convert
        for name, convert in COLUMN_CONVERTERS.items()
        if name in raw.columns
    }
    return raw.withColumns(
        {name: convert(col(name)) for name, convert in converters.items()}
    )


def deduplicate_trials(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per ``trial_id`` with the given columns, assuming duplicates are identical.

    Duplicates are combined map-side, and downstream steps keyed by trial need no further shuffle.
    """
    return df.select("trial_id", *columns).dropDuplicates(["trial_id"])


def explode_trial_conditions(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per trial and normalised ``condition``, with the given trial columns."""
    trials = deduplicate_trials(df, "conditions", *columns)
    condition = explode(distinct_items("conditions"))
    return trials.withColumn("condition", condition).drop("conditions")


def condition_counts(df: DataFrame) -> DataFrame:
    """Return the ``trial_count`` for each normalised ``condition``."""
    return (
        explode_trial_conditions(df)
        .groupBy("condition")
        .agg(count("*").alias("trial_count"))
    )


def duration() -> Column:
    """Return a cleaned row's absolute duration in whole months, or null if either date is null."""
    return F.abs(whole_months(*DATE_COLUMNS)).alias("duration")


def has_valid_date_range() -> Column:
    """Check that a cleaned row has both dates and does not end before it starts."""
    return col("completion_date") >= col("start_date")


def has_status(status: str = COMPLETED) -> Column:
    return col("study_status") == status
