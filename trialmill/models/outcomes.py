"""Predict trial outcomes from features available at the start. Inputs must be cleaned rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expm1, greatest, lit, log1p

from trialmill.functions.numbers import null_if_negative
from trialmill.models.features import magnitude_token, registration_tokens
from trialmill.models.training import (
    HashedDataset,
    TrainingLimits,
    is_held_out,
    load_model,
    probability,
    publish_model,
)
from trialmill.plans.trials import (
    STOPPED_EARLY_STATUSES,
    cast_trial_columns,
    duration,
    deduplicate_trials,
    has_status,
    has_valid_date_range,
)
from trialmill.sources.tables import TEXT_COLUMNS, read_trials
from trialmill.storage.versioned import VersionedFolder

DURATION_MODEL = "duration_model"
EARLY_STOP_MODEL = "early_stop_model"

# Outcomes are noisy, so regularize until a token needs a few dozen trials to get a large weight.
_SHRINKAGE = 30


def train_duration_model(
    trials: DataFrame,
    folder: VersionedFolder,
    limits: TrainingLimits = TrainingLimits(),
) -> DataFrame:
    """Train a duration model on completed trials, publish it, and return holdout predictions.

    The target is log-transformed, so predictions are typical durations, robust to the long tail.
    """
    completed_df = deduplicate_trials(
        trials.filter(has_status()), *TEXT_COLUMNS
    ).filter(has_valid_date_range())
    tokenized_df = completed_df.select("trial_id", duration(), _duration_tokens())
    dataset = HashedDataset(tokenized_df, _SHRINKAGE, limits)
    model = dataset.fit_regressor(log1p("duration"), where=~is_held_out())
    publish_model(model, folder, DURATION_MODEL)
    holdout_df = dataset.predict(model).filter(is_held_out())
    return holdout_df.select("trial_id", "duration", _predicted_duration())


def train_early_stop_model(
    trials: DataFrame,
    folder: VersionedFolder,
    limits: TrainingLimits = TrainingLimits(),
) -> DataFrame:
    """Train an early-stop classifier on ended trials, publish it, and score the holdout set."""
    is_stopped = col("study_status").isin(*STOPPED_EARLY_STATUSES)
    ended_df = deduplicate_trials(
        trials.filter(has_status() | is_stopped), *TEXT_COLUMNS
    )
    tokenized_df = ended_df.select(
        "trial_id", is_stopped.alias("stopped"), _early_stop_tokens()
    )
    dataset = HashedDataset(tokenized_df, _SHRINKAGE, limits)
    model = dataset.fit_classifier(col("stopped"), where=~is_held_out())
    publish_model(model, folder, EARLY_STOP_MODEL)
    holdout_df = dataset.predict(model).filter(is_held_out())
    return holdout_df.select("trial_id", "stopped", probability().alias("risk"))


def train_missing_models(trials: DataFrame, folder: VersionedFolder) -> None:
    """Train and publish the duration and early-stop models, skipping any already in the folder."""
    trainers = {
        DURATION_MODEL: train_duration_model,
        EARLY_STOP_MODEL: train_early_stop_model,
    }
    for name, train in trainers.items():
        if name not in folder.snapshot():
            train(trials, folder)


def score_trials(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Score trials with the duration and early-stop models in ``model_dir``, without training."""
    return with_predictions(
        cast_trial_columns(read_trials(spark, data_dir)),
        VersionedFolder(spark, model_dir),
    )


def with_predictions(
    trials: DataFrame, folder: VersionedFolder, *passthrough_columns: str
) -> DataFrame:
    """Return ``predicted_duration``, ``risk`` or both per trial, using the published models."""
    inputs_and_outputs = {
        DURATION_MODEL: (_duration_tokens(), _predicted_duration()),
        EARLY_STOP_MODEL: (_early_stop_tokens(), probability().alias("risk")),
    }
    published_models = [
        name for name in inputs_and_outputs if name in folder.snapshot()
    ]
    if not published_models:
        raise FileNotFoundError(f"No model has been published in {folder.path}")
    scored_df = deduplicate_trials(trials, *TEXT_COLUMNS)
    for name in published_models:
        tokens, output = inputs_and_outputs[name]
        predictions_df = load_model(folder, name).transform(
            scored_df.select("*", tokens)
        )
        scored_df = predictions_df.select(*scored_df.columns, output)
    return scored_df.drop(
        *(name for name in TEXT_COLUMNS if name not in passthrough_columns)
    )


def _duration_tokens() -> Column:
    enrollment_token = magnitude_token(
        "enrollment", null_if_negative(col("enrollment"))
    )
    return concat(registration_tokens(), enrollment_token).alias("tokens")


def _early_stop_tokens() -> Column:
    # Exclude enrollment to avoid target leakage: withdrawn trials report none.
    return registration_tokens().alias("tokens")


def _predicted_duration() -> Column:
    return greatest(expm1("prediction"), lit(0.0)).alias("predicted_duration")
