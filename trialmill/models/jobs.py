"""Entry points for model jobs. Jobs that persist a fitted model write it to ``output_dir``.

Supervised models use an 80/20 train/test split and return holdout predictions with the true labels,
so every run can be evaluated. Models using feature hashing have ``2 ** hash_bits`` weights, and log
a warning if they reach ``max_iterations`` before converging.
"""

from pyspark.sql import DataFrame, SparkSession

from trialmill.models import (
    forecast,
    outcomes,
    regression,
    synonyms,
    text_labels,
    themes,
)
from trialmill.models.training import HASH_BITS, MAX_ITERATIONS, TrainingLimits
from trialmill.plans.trials import ONGOING_STATUSES, cast_trial_columns
from trialmill.sources.tables import read_table, read_trials
from trialmill.storage.versioned import get_output_folder


def duration_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress trial duration on start year, enrollment, study type and funder."""
    return regression.fit_duration_regression(
        cast_trial_columns(read_trials(spark, data_dir))
    )


def predict_trial_duration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hash_bits: int = HASH_BITS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict a trial's duration in months from features available when it starts."""
    trials_df = cast_trial_columns(read_trials(spark, data_dir))
    folder = get_output_folder(spark, output_dir)
    return outcomes.train_duration_model(
        trials_df, folder, TrainingLimits(hash_bits, max_iterations)
    )


def predict_early_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hash_bits: int = HASH_BITS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Score the risk that a trial is terminated or withdrawn instead of completed."""
    trials_df = cast_trial_columns(read_trials(spark, data_dir))
    folder = get_output_folder(spark, output_dir)
    return outcomes.train_early_stop_model(
        trials_df, folder, TrainingLimits(hash_bits, max_iterations)
    )


def score_new_trials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict duration and risk for ongoing trials with the saved models, training any missing."""
    trials_df = cast_trial_columns(read_trials(spark, data_dir))
    folder = get_output_folder(spark, output_dir)
    outcomes.train_missing_models(trials_df, folder)
    ongoing_df = trials_df.filter(trials_df["study_status"].isin(*ONGOING_STATUSES))
    return outcomes.with_predictions(ongoing_df, folder, "study_status")


def impute_study_type(
    spark: SparkSession,
    data_dir: str,
    hash_bits: int = HASH_BITS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Impute missing or invalid study types from the trials' text."""
    trials_df = read_trials(spark, data_dir)
    allowed_values_df = read_table(spark, data_dir, "allowed_values")
    return text_labels.impute_types(
        trials_df, allowed_values_df, TrainingLimits(hash_bits, max_iterations)
    )


def find_missed_diabetes_trials(
    spark: SparkSession,
    data_dir: str,
    keyword: str = "diabetes",
    hash_bits: int = HASH_BITS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Score trials for relevance to diabetes, to find those that the keyword search misses."""
    trials_df = read_trials(spark, data_dir)
    return text_labels.score_topic(
        trials_df, keyword, TrainingLimits(hash_bits, max_iterations)
    )


def forecast_condition_completions(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2000,
    last_year: int = 2021,
    horizon: int = 3,
    min_trials: int = 10,
) -> DataFrame:
    """Forecast yearly completed studies per condition, alongside the actual counts."""
    trials_df = cast_trial_columns(read_trials(spark, data_dir))
    history = range(first_year, last_year + 1)
    return forecast.forecast_completions(trials_df, history, horizon, min_trials)


def discover_condition_synonyms(
    spark: SparkSession, data_dir: str, min_score: float = 0.25, min_trials: int = 2
) -> DataFrame:
    """Propose vocabulary terms for unmatched conditions based on their trials' features.

    Most unmatched conditions occur once. ``min_trials=1`` includes them, with more false positives.
    """
    terms_df = read_table(spark, data_dir, "condition_terms")
    return synonyms.propose_synonyms(
        read_trials(spark, data_dir), terms_df, min_score, min_trials
    )


def trial_theme_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    theme_count: int = 16,
    hash_bits: int = themes.LIMITS.hash_bits,
    max_iterations: int = themes.LIMITS.max_iterations,
) -> DataFrame:
    """Cluster trials into research themes, save the assignments, and summarise each theme."""
    trials_df = read_trials(spark, data_dir)
    folder = get_output_folder(spark, output_dir)
    return themes.discover_themes(
        trials_df, theme_count, folder, TrainingLimits(hash_bits, max_iterations)
    )
