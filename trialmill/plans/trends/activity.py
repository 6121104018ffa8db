"""Counts of concurrent trials. Only cleaned trials with a valid date range are included."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode

from trialmill.functions.dates import month_from_number, month_number
from trialmill.operators.intervals import with_overlap_counts
from trialmill.operators.series import fill_gaps
from trialmill.plans.trials import (
    DATE_COLUMNS,
    deduplicate_trials,
    has_valid_date_range,
    explode_trial_conditions,
)
from trialmill.storage.scratch import materialize


def compute_monthly_activity(trials: DataFrame) -> DataFrame:
    """Count started, ended and active trials for every month in the observed range.

    The active count is cumulative starts minus ends in earlier months, which avoids exploding
    each trial into one row per month.
    """
    boundaries = posexplode(array(*map(month_number, DATE_COLUMNS))).alias(
        "is_end", "month"
    )
    active_at_month_end = F.sum(col("started") - col("ended")).over(
        Window.orderBy("month")
    )
    counts = (
        deduplicate_trials(trials, *DATE_COLUMNS)
        .filter(has_valid_date_range())
        .select(boundaries)
        .groupBy("month")
        .agg(F.sum(1 - col("is_end")).alias("started"), F.sum("is_end").alias("ended"))
    )
    return (
        fill_gaps(counts, "month")
        .withColumn("active", active_at_month_end + col("ended"))
        .withColumn("month", month_from_number(col("month")))
    )


def count_concurrent_trials(trials: DataFrame) -> DataFrame:
    """For each trial and condition, count other trials of that condition with overlapping dates."""
    intervals = materialize(
        explode_trial_conditions(trials, *DATE_COLUMNS).filter(has_valid_date_range())
    )
    return with_overlap_counts(intervals, "condition", *DATE_COLUMNS).drop(
        *DATE_COLUMNS
    )
