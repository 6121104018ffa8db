"""Yearly trends for topics matched by keyword. Cleaned rows are counted without deduplication."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    concat,
    count_if,
    lag,
    lit,
    trim,
    try_divide,
    upper,
    year,
)

from trialmill.functions.text import contains_keyword, words
from trialmill.operators.matching import find_keyword_matches
from trialmill.operators.series import fill_gaps
from trialmill.plans.analysis.questions import compute_yearly_trend
from trialmill.plans.trials import COMPLETED, STOPPED_EARLY_STATUSES, has_status
from trialmill.storage.scratch import materialize

_MOVING_AVERAGE_YEARS = 3


def compute_watch_list_trends(trials: DataFrame, keywords: DataFrame) -> DataFrame:
    """Count completed studies per watched topic and year, with their share of the yearly total."""
    condition_list_counts = materialize(
        trials.filter(has_status())
        .groupBy(year("completion_date").alias("year"), "conditions")
        .agg(F.count("*").alias("rows"))
    )
    yearly_totals = condition_list_counts.groupBy("year").agg(
        F.sum("rows").alias("total")
    )
    return (
        find_keyword_matches(
            condition_list_counts, "conditions", keywords.select("topic", "keyword")
        )
        .select(*condition_list_counts.columns, "topic")
        .distinct()
        .groupBy("topic", "year")
        .agg(F.sum("rows").alias("study_count"))
        .join(yearly_totals, "year")
        .withColumn("share", col("study_count") / col("total"))
        .select("topic", "year", "study_count", "share")
    )


def compute_trend_growth(trials: DataFrame, keyword: str) -> DataFrame:
    """Return gap-filled yearly counts of completed studies for a keyword, with growth metrics."""
    count = col("study_count")
    year_window = Window.orderBy("year")
    prev_count = lag(count).over(year_window)
    trailing_window = year_window.rowsBetween(
        1 - _MOVING_AVERAGE_YEARS, Window.currentRow
    )
    unbounded_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return fill_gaps(compute_yearly_trend(trials, keyword), "year").select(
        "year",
        count,
        (count - prev_count).alias("change"),
        try_divide(count - prev_count, prev_count).alias("growth"),
        avg(count).over(trailing_window).alias("moving_average"),
        (count == F.max(count).over(unbounded_window)).alias("is_peak"),
    )


def compute_matching_sensitivity(trials: DataFrame, keyword: str) -> DataFrame:
    """Compare a keyword's yearly ``study_count`` with counts under stricter and looser matching.

    ``usual_case`` requires a lowercase or capitalised match, ``whole_word`` requires word
    boundaries, and ``any_status_spelling`` ignores case and leading/trailing spaces in the status.
    """

    def pad_words(text: Column) -> Column:
        return concat(lit(" "), array_join(words(text), " "), lit(" "))

    conditions = col("conditions")
    matches_case = conditions.contains(keyword.lower()) | conditions.contains(
        keyword.capitalize()
    )
    matches_whole_word = pad_words(conditions).contains(pad_words(lit(keyword)))
    return (
        trials.filter(
            contains_keyword(conditions, keyword)
            & (upper(trim("study_status")) == COMPLETED)
        )
        .dropna(subset="completion_date")
        .groupBy(year("completion_date").alias("year"))
        .agg(
            count_if(has_status()).alias("study_count"),
            count_if(has_status() & matches_case).alias("usual_case"),
            count_if(has_status() & matches_whole_word).alias("whole_word"),
            F.count("*").alias("any_status_spelling"),
        )
    )


def summarize_start_cohorts(trials: DataFrame, keyword: str) -> DataFrame:
    """Count studies matching a keyword by start year and status, with their share of all starts."""
    on_topic = col("on_topic")
    started = col("started")
    completed = col("completed")
    stopped = col("stopped")
    return (
        trials.withColumn("on_topic", contains_keyword("conditions", keyword))
        .groupBy(year("start_date").alias("start_year"))
        .agg(
            F.count("*").alias("all_starts"),
            count_if(on_topic & col("start_date").isNotNull()).alias("started"),
            count_if(on_topic & has_status()).alias("completed"),
            count_if(
                on_topic & col("study_status").isin(*STOPPED_EARLY_STATUSES)
            ).alias("stopped"),
        )
        .filter(started > 0)
        .withColumn("unfinished", started - completed - stopped)
        .withColumn("share_of_starts", started / col("all_starts"))
        .drop("all_starts")
    )
