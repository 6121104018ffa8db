"""Queries for the four analysis questions on cleaned rows. Rows are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, year

from trialmill.functions.text import contains_keyword
from trialmill.operators.frequency import (
    explode_list,
    count_frequencies,
    sort_by_frequency,
    get_top_values,
)
from trialmill.operators.quantiles import build_histogram
from trialmill.plans.trials import COMPLETED, DEFAULT_KEYWORD, duration, has_status


def study_type_frequency(trials: DataFrame) -> DataFrame:
    """Count the rows per study type, including null and invalid values, most frequent first."""
    return sort_by_frequency(count_frequencies(trials, "study_type"), "study_type")


def top_conditions(trials: DataFrame, k: int = 10) -> DataFrame:
    """Return the k most frequent conditions, without normalising their spelling."""
    return get_top_values(
        explode_list(trials, "conditions", "condition"), "condition", k
    )


def mean_duration(trials: DataFrame) -> DataFrame:
    """Compute the mean duration in months of rows with both dates, rounded half up and exact."""
    return trials.select(duration()).agg(
        F.round(avg("duration")).alias("average_duration"),
        avg("duration").alias("exact_mean"),
        count("duration").alias("row_count"),
    )


def duration_distribution(trials: DataFrame) -> DataFrame:
    """Count the rows per duration in months, longest first."""
    counts = build_histogram(trials.select(duration()), [], "duration")
    return counts.withColumnRenamed("weight", "frequency").orderBy(desc("duration"))


def filter_by_keyword_and_status(
    trials: DataFrame, keyword: str, status: str
) -> DataFrame:
    """Keep rows with this exact status whose conditions contain the keyword, ignoring case."""
    return trials.filter(has_status(status) & contains_keyword("conditions", keyword))


def compute_yearly_trend(
    trials: DataFrame, keyword: str = DEFAULT_KEYWORD, status: str = COMPLETED
) -> DataFrame:
    """Count the rows matching the keyword and status per completion year, latest first.

    Years with no matching rows are omitted.
    """
    years = filter_by_keyword_and_status(trials, keyword, status).select(
        year("completion_date").alias("year")
    )
    counts = build_histogram(years, [], "year")
    return counts.withColumnRenamed("weight", "study_count").orderBy(desc("year"))
