"""Propose synonyms for vocabulary terms from feature co-occurrence.

Trials that list a known term determine which features (the ``clues`` column) predict it: title
words, interventions and other listed conditions. An unmatched condition is proposed as a synonym if
its trials consistently have a term's features without listing the term itself. A synonym replaces
a term, whereas a related condition co-occurs with it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    arrays_zip,
    col,
    collect_set,
    count,
    explode,
    flatten,
    levenshtein,
    lit,
    lower,
    transform,
    when,
    xxhash64,
)

from trialmill.functions.lists import distinct_items
from trialmill.functions.text import words
from trialmill.operators.frequency import get_top_k_per_group
from trialmill.operators.joins import lookup_join
from trialmill.operators.matching import match_longest_name
from trialmill.plans.conditions.vocabulary import explode_term_names
from trialmill.plans.trials import deduplicate_trials
from trialmill.storage.scratch import materialize

# A feature predicts a term if at least this fraction of trials with the feature list the term.
_MIN_RELIABILITY = 0.4

_MAX_TYPO_EDITS = 2


def propose_synonyms(
    trials: DataFrame, terms: DataFrame, min_score: float, min_trials: int
) -> DataFrame:
    """Return the best term for each condition containing no known name, given enough support.

    ``score`` ranges from 0 to 1 and increases with the fraction and number of the condition's
    trials that support the term. ``is_misspelling`` flags a small edit distance to the term.
    """
    features_df = materialize(_extract_trial_features(trials, terms))
    unmatched_df = features_df.withColumn("condition", explode("unknown"))
    exploded_df = features_df.filter(array_size("unknown") > 0).withColumn(
        "clue", explode("clues")
    )
    candidates_df = (
        lookup_join(
            exploded_df.drop("clues"), _get_reliable_features(features_df), ["clue"]
        )
        .filter(~array_contains("term_ids", col("term_id")))
        .withColumn("condition", explode("unknown"))
        .filter(col("clue") != _hash_feature("listed", col("condition")))
        .groupBy("condition", "term_id", "trial_id")
        .agg(F.max(col("reliability") / array_size("unknown")).alias("strength"))
        .groupBy("condition", "term_id")
        .agg(F.sum("strength").alias("strength"), count("*").alias("supporting_trials"))
    )
    totals_df = unmatched_df.groupBy("condition").agg(count("*").alias("trial_count"))
    edit_distance = levenshtein("condition", lower("term"), _MAX_TYPO_EDITS)
    return (
        get_top_k_per_group(candidates_df, "condition", "term_id", "strength", 1)
        .join(totals_df, "condition")
        .withColumn("score", col("strength") / (col("trial_count") + 1))
        .filter((col("score") >= min_score) & (col("supporting_trials") >= min_trials))
        .join(terms, "term_id")
        .select(
            "condition", "term_id", "term", "trial_count", "supporting_trials", "score"
        )
        .withColumn("is_misspelling", edit_distance >= 0)
    )


def _extract_trial_features(trials: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each trial's matched ``term_ids``, ``unknown`` conditions and features (``clues``)."""
    deduplicated_df = deduplicate_trials(
        trials, "study_title", "conditions", "interventions"
    )
    conditions_df = deduplicated_df.select(
        "trial_id", explode(distinct_items("conditions")).alias("condition")
    )
    matches_df = match_longest_name(
        conditions_df, "condition", explode_term_names(terms), "term_id"
    )
    trial_terms_df = (
        lookup_join(conditions_df, matches_df, ["condition"])
        .groupBy("trial_id")
        .agg(
            collect_set("term_id").alias("term_ids"),
            collect_set(when(col("term_id").isNull(), col("condition"))).alias(
                "unknown"
            ),
        )
    )
    title_words = col("title_words")
    feature_sources = {
        "word": title_words,
        "pair": arrays_zip(
            title_words, F.slice(title_words, 2, array_size(title_words))
        ),
        "intervention": distinct_items("interventions"),
        "listed": distinct_items("conditions"),
    }
    feature_arrays = array(
        *(_build_features(source, values) for source, values in feature_sources.items())
    )
    return (
        deduplicated_df.join(trial_terms_df, "trial_id")
        .withColumn("title_words", words("study_title"))
        .withColumn("clues", array_distinct(flatten(array_compact(feature_arrays))))
        .select("trial_id", "term_ids", "unknown", "clues")
    )


def _hash_feature(source: str, value: Column) -> Column:
    """Hash a feature to an integer. Features are only counted and matched, so need no text."""
    return xxhash64(lit(source), value)


def _build_features(source: str, values: Column) -> Column:
    return transform(values, lambda value: _hash_feature(source, value))


def _get_reliable_features(trial_features: DataFrame) -> DataFrame:
    """Return reliable (``clue``, ``term_id``) pairs. A pseudocount of 1 penalises rare features."""
    labelled_df = trial_features.filter(array_size("term_ids") > 0)
    labelled_df = labelled_df.select(
        "trial_id", "term_ids", explode("clues").alias("clue")
    )
    totals_df = labelled_df.groupBy("clue").agg(count("*").alias("shown"))
    cooccurrence_df = (
        labelled_df.withColumn("term_id", explode("term_ids"))
        .groupBy("clue", "term_id")
        .count()
    )
    reliability = (col("count") / (col("shown") + 1)).alias("reliability")
    scored_df = lookup_join(cooccurrence_df, totals_df, ["clue"]).select(
        "clue", "term_id", reliability
    )
    return scored_df.filter(col("reliability") >= _MIN_RELIABILITY)
