"""Entry points for trends over time."""

from pyspark.sql import DataFrame, SparkSession

from trialmill.plans.trends import activity, topics
from trialmill.plans.trials import DEFAULT_KEYWORD, cast_trial_columns
from trialmill.sources.tables import read_table, read_trials


def keyword_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed studies per year for every topic on the keyword watch list."""
    keywords = read_table(spark, data_dir, "watch_keywords")
    return topics.compute_watch_list_trends(
        cast_trial_columns(read_trials(spark, data_dir)), keywords
    )


def diabetes_trend_growth(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Return the diabetes trend as a gap-filled series with change, moving average and peak."""
    return topics.compute_trend_growth(
        cast_trial_columns(read_trials(spark, data_dir)), keyword
    )


def diabetes_matching_sensitivity(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Measure the diabetes trend's sensitivity to case, word boundaries and status spelling."""
    return topics.compute_matching_sensitivity(
        cast_trial_columns(read_trials(spark, data_dir)), keyword
    )


def diabetes_start_cohorts(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Group diabetes studies by start year to distinguish fewer starts from pending completions."""
    return topics.summarize_start_cohorts(
        cast_trial_columns(read_trials(spark, data_dir)), keyword
    )


def active_trials_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count started, ended and active trials per calendar month."""
    return activity.compute_monthly_activity(
        cast_trial_columns(read_trials(spark, data_dir))
    )


def competing_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trial and condition, count other trials of that condition with overlapping dates."""
    return activity.count_concurrent_trials(
        cast_trial_columns(read_trials(spark, data_dir))
    )
