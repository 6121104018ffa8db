"""Entry points for study type, design, intervention and sponsor analysis."""

from pyspark.sql import DataFrame, SparkSession

from trialmill.plans.portfolio import breakdowns, interventions, phases
from trialmill.plans.trials import cast_trial_columns
from trialmill.sources.tables import read_trials


def study_type_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate study type and status, with subtotals and percentages of all rows."""
    return breakdowns.compute_type_status_shares(read_trials(spark, data_dir))


def study_design_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse study designs into attributes and count each setting per study type."""
    return breakdowns.count_design_settings(read_trials(spark, data_dir))


def sponsor_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trial counts, completions, enrollment and conditions per sponsor."""
    return breakdowns.summarize_sponsors(
        cast_trial_columns(read_trials(spark, data_dir))
    )


def top_interventions_by_kind(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """List the top k interventions of each kind, such as drugs or devices."""
    return interventions.get_top_interventions_by_kind(read_trials(spark, data_dir), k)


def top_interventions_per_condition(
    spark: SparkSession, data_dir: str, k: int = 3, min_trials: int = 5
) -> DataFrame:
    """List the top k interventions for each condition with at least ``min_trials`` trials."""
    return interventions.get_top_interventions_by_condition(
        read_trials(spark, data_dir), k, min_trials
    )


def phase_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-condition treatment counts and transition times from phase 1 to phases 2 and 3."""
    return phases.compute_phase_progression(
        cast_trial_columns(read_trials(spark, data_dir))
    )
