"""Sensitivity analysis, confidence intervals and survival curves for trial duration."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, least, lit, struct, when

from trialmill.functions.dates import is_month_only, whole_months
from trialmill.operators.joins import join_null_safe
from trialmill.operators.quantiles import build_histogram
from trialmill.operators.sampling import bootstrap_mean_interval
from trialmill.operators.series import kaplan_meier
from trialmill.plans.trials import (
    cast_trial_columns,
    duration,
    deduplicate_trials,
    has_status,
    has_valid_date_range,
)

_TAIL_PERCENTILE = 99


def compute_mean_sensitivity(raw_trials: DataFrame) -> DataFrame:
    """Compute mean duration over all dated rows and under each exclusion criterion.

    All five means are computed in a single scan, using a duration histogram grouped by three flags.
    """
    has_full_dates = ~is_month_only("start_date") & ~is_month_only("completion_date")
    flagged = cast_trial_columns(
        raw_trials.withColumn("full_dates", has_full_dates)
    ).select(
        has_valid_date_range().alias("forward_only"),
        "full_dates",
        has_status().alias("completed"),
        duration(),
    )
    flag_columns = flagged.drop("duration").columns
    duration_window = Window.orderBy("duration")
    full_window = duration_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_below = F.sum("weight").over(
        duration_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    total_count = F.sum("weight").over(full_window)
    is_below_tail = coalesce(count_below, lit(0)) * 100 < total_count * _TAIL_PERCENTILE
    histogram = build_histogram(flagged, flag_columns, "duration")
    histogram = histogram.withColumns({"all": lit(True), "without_tail": is_below_tail})

    def build_variant_stats(variant: str) -> Column:
        weight = when(col(variant), col("weight"))
        return struct(
            lit(variant).alias("variant"),
            coalesce(F.sum(weight), lit(0)).alias("row_count"),
            (F.sum(weight * col("duration")) / F.sum(weight)).alias("mean_duration"),
        )

    variant_stats = array(
        *map(build_variant_stats, ["all", *flag_columns, "without_tail"])
    )
    return histogram.agg(variant_stats.alias("variants")).select(inline("variants"))


def compute_mean_confidence_intervals(
    trials: DataFrame, min_trials: int, confidence: float
) -> DataFrame:
    """Compute mean duration and its bootstrap confidence interval per study type.

    Expects cleaned rows. Types with fewer than ``min_trials`` dated trials are excluded.
    """
    durations = deduplicate_trials(trials, "study_type", duration())
    histogram = (
        build_histogram(durations, ["study_type"], "duration")
        .withColumn(
            "trial_count", F.sum("weight").over(Window.partitionBy("study_type"))
        )
        .filter(col("trial_count") >= min_trials)
    )
    mean = F.sum(col("duration") * col("weight")) / col("trial_count")
    means = histogram.groupBy("study_type", "trial_count").agg(
        mean.alias("mean_duration")
    )
    intervals = bootstrap_mean_interval(histogram, "study_type", "duration", confidence)
    return join_null_safe(means, intervals, ["study_type"])


def estimate_survival_by_type(trials: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Estimate a Kaplan-Meier curve of months to completion for each study type.

    Trials that stopped early or were still running at the cutoff are right-censored. Excluding
    them would bias durations downward.
    """
    end_date = col("completion_date")
    observed = deduplicate_trials(
        trials, "study_type", "start_date", end_date, has_status().alias("done")
    )
    observed = observed.filter(
        (col("start_date") <= cutoff) & (end_date.isNull() | has_valid_date_range())
    )
    survival_data = observed.select(
        "study_type",
        whole_months("start_date", least(end_date, lit(cutoff))).alias("months"),
        (col("done") & (end_date <= cutoff)).alias("completed"),
    )
    return kaplan_meier(survival_data, "study_type", "months", "completed")
