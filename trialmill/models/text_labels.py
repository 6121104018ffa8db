"""Infer labels from a trial's free text when the label column is missing or unreliable."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from trialmill.functions.text import contains_keyword
from trialmill.models.features import text_tokens
from trialmill.models.training import (
    HashedDataset,
    TrainingLimits,
    is_held_out,
    probability,
)
from trialmill.plans.quality.alignment import get_allowed_values
from trialmill.plans.trials import deduplicate_trials

INTERVENTIONAL = "INTERVENTIONAL"
OBSERVATIONAL = "OBSERVATIONAL"

_TEXT_FEATURE_COLUMNS = ("study_title", "brief_summary", "interventions")
_REGULARIZATION_STRENGTH = 2


def impute_types(
    trials: DataFrame,
    allowed_values: DataFrame,
    limits: TrainingLimits = TrainingLimits(),
) -> DataFrame:
    """Predict the study type of trials without a valid one, and of the holdout for evaluation."""
    valid_types_df = get_allowed_values(allowed_values, "study_type").withColumn(
        "is_valid", lit(True)
    )
    known_type = when(
        col("study_type").isin(INTERVENTIONAL, OBSERVATIONAL), col("study_type")
    )
    is_known = col("known_type").isNotNull()
    tokenized_df = (
        deduplicate_trials(
            trials,
            "study_type",
            known_type.alias("known_type"),
            "conditions",
            *_TEXT_FEATURE_COLUMNS
        )
        .join(valid_types_df, "study_type", "left")
        .filter(is_known | col("is_valid").isNull())
        .select(
            "trial_id",
            "known_type",
            text_tokens("conditions", *_TEXT_FEATURE_COLUMNS).alias("tokens"),
        )
    )
    is_training_row = is_known & ~is_held_out()
    dataset = HashedDataset(tokenized_df, _REGULARIZATION_STRENGTH, limits)
    model = dataset.fit_classifier(
        col("known_type") == OBSERVATIONAL, where=is_training_row
    )
    predicted_type = when(probability() > 0.5, OBSERVATIONAL).otherwise(INTERVENTIONAL)
    scored_df = dataset.predict(model).filter(~is_training_row)
    return scored_df.select(
        "trial_id", "known_type", predicted_type.alias("predicted_type")
    )


def score_topic(
    trials: DataFrame, keyword: str, limits: TrainingLimits = TrainingLimits()
) -> DataFrame:
    """Score topic relevance from other text, using keyword matches in ``conditions`` as labels.

    A high ``score`` without ``has_keyword`` marks a trial that a keyword search probably misses.
    """
    has_keyword = coalesce(contains_keyword("conditions", keyword), lit(False)).alias(
        "has_keyword"
    )
    labelled_df = deduplicate_trials(trials, has_keyword, *_TEXT_FEATURE_COLUMNS)
    tokenized_df = labelled_df.withColumn(
        "tokens", text_tokens(*_TEXT_FEATURE_COLUMNS)
    ).drop(*_TEXT_FEATURE_COLUMNS)
    dataset = HashedDataset(tokenized_df, _REGULARIZATION_STRENGTH, limits)
    model = dataset.fit_classifier(col("has_keyword"), where=~is_held_out())
    return dataset.predict(model).select(
        "trial_id", "has_keyword", probability().alias("score")
    )
