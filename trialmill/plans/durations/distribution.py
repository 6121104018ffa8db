"""Trial duration quantiles and outliers, computed from cleaned rows.

Dates have four-digit years, so there are fewer than 120,000 distinct durations at any data size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    grouping,
    percentile_approx,
    when,
    year,
)

from trialmill.functions.numbers import null_if_negative
from trialmill.operators.joins import lookup_join
from trialmill.operators.quantiles import compute_exact_quantiles, build_histogram
from trialmill.plans.trials import (
    duration,
    deduplicate_trials,
    explode_trial_conditions,
)
from trialmill.storage.scratch import materialize

_MEASURES = ["duration", "enrollment"]
_APPROX_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1000


def compute_quantiles_by_type(trials: DataFrame) -> DataFrame:
    """Compute the mean and exact quantiles of row-level durations, per study type and overall."""
    scope = when(grouping("study_type") == 0, "type").otherwise("all").alias("scope")
    histogram = (
        build_histogram(
            trials.select("study_type", duration()), ["study_type"], "duration"
        )
        .groupingSets(
            [["study_type", "duration"], ["duration"]], "study_type", "duration"
        )
        .agg(scope, F.sum("weight").alias("weight"))
    )
    quantiles = {"p25": 0.25, "median": 0.5, "p75": 0.75, "p99": 0.99}
    stats = compute_exact_quantiles(
        histogram, ["scope", "study_type"], "duration", quantiles
    )
    return stats.withColumnRenamed("value_count", "row_count")


def summarize_by_condition(trials: DataFrame, min_trials: int) -> DataFrame:
    """Compute mean duration, median duration and median enrollment per condition.

    Conditions with fewer than ``min_trials`` trials are excluded.
    """
    enrollment = null_if_negative(col("enrollment")).alias("enrollment")
    histogram = materialize(
        explode_trial_conditions(trials, duration(), enrollment)
        .unpivot("condition", _MEASURES, "measure", "value")
        .groupBy("condition", "measure", "value")
        .agg(count("*").alias("weight"))
    )
    is_duration = col("measure") == "duration"
    eligible_conditions = (
        histogram.filter(is_duration)
        .groupBy("condition")
        .agg(F.sum("weight").alias("trial_count"))
        .filter(col("trial_count") >= min_trials)
    )
    non_null_bins = histogram.dropna(subset="value")
    stats = (
        compute_exact_quantiles(
            non_null_bins, ["condition", "measure"], "value", {"median": 0.5}
        )
        .groupBy("condition")
        .agg(
            F.max(when(is_duration, col("mean"))).alias("mean_duration"),
            F.max(when(is_duration, col("median"))).alias("median_duration"),
            F.max(when(~is_duration, col("median"))).alias("median_enrollment"),
        )
    )
    return eligible_conditions.join(stats, "condition", "left")


def find_duration_outliers(trials: DataFrame, iqr_multiplier: float) -> DataFrame:
    """Return trials whose duration exceeds ``Q3 + iqr_multiplier * IQR`` for their study type."""
    durations = materialize(deduplicate_trials(trials, "study_type", duration()))
    histogram = build_histogram(durations, ["study_type"], "duration")
    quartiles = compute_exact_quantiles(
        histogram, ["study_type"], "duration", {"q1": 0.25, "q3": 0.75}
    )
    upper_fence = (col("q3") + iqr_multiplier * (col("q3") - col("q1"))).alias("fence")
    joined = lookup_join(
        durations, quartiles.select("study_type", upper_fence), ["study_type"]
    )
    return joined.filter(col("duration") > col("fence"))


def estimate_quantiles_by_year(trials: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of row-level duration and enrollment per start year."""
    percentiles = list(_APPROX_PERCENTILES.values())
    return (
        trials.select(year("start_date").alias("start_year"), duration(), "enrollment")
        .unpivot("start_year", _MEASURES, "measure", "value")
        .dropna()
        .groupBy("start_year", "measure")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", percentiles, _SKETCH_ACCURACY).alias("found"),
        )
        .withColumns(
            {name: get("found", i) for i, name in enumerate(_APPROX_PERCENTILES)}
        )
        .drop("found")
    )
