"""Progression of treatments through clinical trial phases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_set,
    count,
    datediff,
    explode,
    when,
)

from trialmill.functions.lists import distinct_items
from trialmill.plans.trials import explode_trial_conditions

PHASES = (1, 2, 3)


def compute_phase_progression(trials: DataFrame) -> DataFrame:
    """Count programmes reaching each phase and average the days between phases, per condition.

    A programme is the set of cleaned trials sharing a condition and a non-placebo intervention.
    It reaches a phase on its earliest start date in that phase after reaching the previous one.
    Only distinct start dates are collected, so array size is bounded by the date range regardless
    of the number of trials.
    """
    start_cols = {
        f"start_{phase}": when(_is_in_phase(phase), col("start_date"))
        for phase in PHASES
    }
    phased_trials = trials.withColumns(start_cols).dropna(
        how="all", subset=list(start_cols)
    )
    programmes = (
        explode_trial_conditions(phased_trials, "interventions", *start_cols)
        .withColumn("intervention", explode(distinct_items("interventions")))
        .filter(~col("intervention").contains("placebo"))
        .groupBy("condition", "intervention")
        .agg(
            F.min("start_1").alias("day_1"),
            *(
                collect_set(f"start_{phase}").alias(f"starts_{phase}")
                for phase in PHASES[1:]
            ),
        )
    )
    mean_days_aggs = []
    for phase in PHASES[1:]:
        date_col = f"day_{phase}"
        prev_date_col = f"day_{phase - 1}"
        programmes = programmes.withColumn(
            date_col, _first_date_after(f"starts_{phase}", col(prev_date_col))
        )
        mean_days_aggs.append(
            avg(datediff(date_col, prev_date_col)).alias(f"mean_days_to_{phase}")
        )
    count_aggs = (count(f"day_{phase}").alias(f"reached_{phase}") for phase in PHASES)
    return (
        programmes.dropna(subset="day_1")
        .groupBy("condition")
        .agg(*count_aggs, *mean_days_aggs)
    )


def _is_in_phase(phase: int) -> Column:
    return col("study_design").rlike(rf"(?:\A|\|) *Phase: {phase} *(?:\||\z)")


def _first_date_after(dates_col: str, cutoff_date: Column) -> Column:
    return array_min(F.filter(dates_col, lambda date: date > cutoff_date))
