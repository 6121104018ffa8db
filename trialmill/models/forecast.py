"""Forecast the number of completed studies per condition."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    col,
    count_if,
    get,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
)

from trialmill.plans.trials import has_status, explode_trial_conditions
from trialmill.storage.scratch import materialize

# Assumed relative drift per year in a condition's true share of all studies.
_YEARLY_DRIFT = 0.04

# The global trend is a damped linear fit to recent years; its slope halves each forecast year.
_TREND_YEARS = 5
_TREND_DAMPING = 0.5


def forecast_completions(
    trials: DataFrame, history: range, horizon: int, min_trials: int
) -> DataFrame:
    """Fit on the ``history`` years only, and return later years' forecasts and ``actual`` counts.

    Most conditions have too few completions per year to fit an individual trend, so a single global
    trend is fitted and allocated to conditions by their recent share.
    """
    year, last_year = col("year"), history[-1]
    years = range(history[0], last_year + horizon + 1)
    series_df = materialize(
        explode_trial_conditions(
            trials.filter(has_status()), F.year("completion_date").alias("year")
        )
        .groupBy("condition")
        .agg(array(*(count_if(year == y) for y in years)).alias("counts"))
        .filter(sum(get("counts", i) for i in range(len(history))) >= min_trials)
    )
    historical_counts = [get("counts", i) for i in range(len(history))]
    totals = np.array(
        series_df.agg(*map(F.sum, historical_counts)).fillna(0).first(), float
    )
    share = _smoothed_share(F.slice("counts", 1, len(history)), lit(totals.tolist()))
    forecasts = (
        struct(
            lit(last_year + 1 + offset).alias("year"),
            get("counts", len(history) + offset).alias("actual"),
            (col("share") * total).alias("forecast"),
        )
        for offset, total in enumerate(_extrapolate_trend(totals, horizon))
    )
    return series_df.withColumn("share", share).select(
        "condition", inline(array(*forecasts))
    )


def _smoothed_share(counts: Column, totals: Column) -> Column:
    """Compute a series' exponentially smoothed share of the totals (steady-state Kalman filter).

    Small counts are noisy and need slow decay. Large counts can weight recent years more heavily.
    """

    def sum_with_decay(values: Column, decay_factor: Column) -> Column:
        return aggregate(
            values, lit(0.0), lambda acc, value: acc * decay_factor + value
        )

    mean_count = sum_with_decay(counts, lit(1)) / array_size(counts)
    signal_to_noise = mean_count * _YEARLY_DRIFT**2
    decay_factor = (
        1 - (sqrt(signal_to_noise * (signal_to_noise + 4)) - signal_to_noise) / 2
    )
    return try_divide(
        sum_with_decay(counts, decay_factor), sum_with_decay(totals, decay_factor)
    )


def _extrapolate_trend(totals: np.ndarray, horizon: int) -> list[float]:
    recent_totals = totals[-_TREND_YEARS:]
    design_matrix = np.vander(np.arange(1 - len(recent_totals), 1), 2)
    slope, level = np.linalg.lstsq(design_matrix, recent_totals)[0]
    damped_steps = np.cumsum(_TREND_DAMPING ** np.arange(1, horizon + 1))
    return np.maximum(level + slope * damped_steps, 0).tolist()
