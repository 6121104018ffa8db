"""Entry points for trial duration analysis."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from trialmill.plans.durations import distribution, uncertainty
from trialmill.plans.trials import EXPORT_DATE, cast_trial_columns
from trialmill.sources.tables import read_trials


def median_trial_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact quantiles of trial duration, overall and per study type."""
    return distribution.compute_quantiles_by_type(
        cast_trial_columns(read_trials(spark, data_dir))
    )


def condition_duration_enrollment(
    spark: SparkSession, data_dir: str, min_trials: int = 5
) -> DataFrame:
    """Summarize trial duration and enrollment per condition."""
    return distribution.summarize_by_condition(
        cast_trial_columns(read_trials(spark, data_dir)), min_trials
    )


def duration_outliers(
    spark: SparkSession, data_dir: str, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Find unusually long trials within each study type using the IQR rule."""
    return distribution.find_duration_outliers(
        cast_trial_columns(read_trials(spark, data_dir)), iqr_multiplier
    )


def approx_duration_enrollment_quantiles(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate p50, p90 and p99 of trial duration and enrollment per start year."""
    return distribution.estimate_quantiles_by_year(
        cast_trial_columns(read_trials(spark, data_dir))
    )


def mean_duration_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how reversed dates, imputed days, unfinished trials and outliers affect the mean."""
    return uncertainty.compute_mean_sensitivity(read_trials(spark, data_dir))


def mean_duration_interval(
    spark: SparkSession, data_dir: str, min_trials: int = 100, confidence: float = 0.95
) -> DataFrame:
    """Compute a bootstrap confidence interval for mean trial duration per study type."""
    return uncertainty.compute_mean_confidence_intervals(
        cast_trial_columns(read_trials(spark, data_dir)), min_trials, confidence
    )


def completion_survival_curve(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = EXPORT_DATE
) -> DataFrame:
    """Estimate monthly survival curves for time to completion, censoring unfinished trials."""
    return uncertainty.estimate_survival_by_type(
        cast_trial_columns(read_trials(spark, data_dir)), cutoff
    )
