"""Map free-text conditions to the controlled vocabulary and its hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_prepend,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lower,
)

from trialmill.functions.lists import split_list
from trialmill.operators.graphs import transitive_closure
from trialmill.operators.joins import lookup_join
from trialmill.operators.matching import match_longest_name, match_nearest_name
from trialmill.plans.trials import (
    condition_counts,
    deduplicate_trials,
    explode_trial_conditions,
)


def explode_term_names(terms: DataFrame) -> DataFrame:
    """Return a ``(term_id, name)`` row for each term and synonym, without normalization."""
    names = array_prepend(coalesce("synonyms", array()), col("term"))
    return terms.select("term_id", explode(names).alias("name")).dropna(subset="name")


def build_condition_lookup(terms: DataFrame) -> DataFrame:
    """Build an exact-match lookup table from normalized ``condition`` to ``term_id``."""
    return (
        explode_term_names(terms)
        .select("term_id", lower("name").alias("condition"))
        .distinct()
    )


def roll_up_to_terms(trials: DataFrame, terms: DataFrame) -> DataFrame:
    """Count occurrences and trials per term, matching each condition to its longest contained name.

    For example, 'Stage II Lung Cancer' maps to Lung Cancer rather than Cancer. Unmatched conditions
    are aggregated into one row with a null term.
    """
    exploded_item = explode(split_list("conditions")).alias("item")
    term_lookup = match_longest_name(
        trials.select(exploded_item), "item", explode_term_names(terms), "term_id"
    )
    items = deduplicate_trials(trials, "conditions").select("trial_id", exploded_item)
    return (
        lookup_join(items, term_lookup, ["item"])
        .groupBy("term_id")
        .agg(
            count("*").alias("frequency"),
            count_distinct("trial_id").alias("trial_count"),
        )
        .join(terms, "term_id", "left")
        .select("term_id", "term", "frequency", "trial_count")
    )


def find_fuzzy_matches(
    trials: DataFrame, terms: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Match out-of-vocabulary conditions to the nearest term within ``max_edits`` edits.

    Short conditions are skipped because a few edits can turn one abbreviation into any other.
    """
    unmatched = (
        condition_counts(trials)
        .filter(length("condition") >= min_length)
        .join(build_condition_lookup(terms), "condition", "anti")
    )
    term_names = terms.select(lower("term").alias("name"), "term_id", "term")
    matches = match_nearest_name(unmatched, "condition", term_names, max_edits)
    return matches.select("condition", "term_id", "term", "distance", "trial_count")


def compute_hierarchy_counts(
    trials: DataFrame, terms: DataFrame, term_links: DataFrame
) -> DataFrame:
    """Count each term's descendants, direct trials and total trials including descendants.

    A trial is counted once per term, even if multiple paths lead to that term. Edges that
    reference an unknown term are ignored.
    """
    term_ids = terms.select("term_id")
    edges = term_links.select(col("term_id").alias("a"), col("broader_id").alias("b"))
    edges = edges.join(term_ids.toDF("a"), "a", "semi").join(
        term_ids.toDF("b"), "b", "semi"
    )
    closure = transitive_closure(edges).toDF("term_id", "covering_id")

    ancestor_lookup = (
        closure.unionByName(term_ids.withColumn("covering_id", col("term_id")))
        .join(build_condition_lookup(terms), "term_id")
        .select(
            "condition",
            "covering_id",
            (col("term_id") == col("covering_id")).alias("own"),
        )
    )
    trial_counts = (
        lookup_join(explode_trial_conditions(trials), ancestor_lookup, ["condition"])
        .groupBy("trial_id", "covering_id")
        .agg(bool_or("own").alias("own"))
        .groupBy(col("covering_id").alias("term_id"))
        .agg(count_if("own").alias("direct_trials"), count("*").alias("total_trials"))
    )
    descendant_counts = (
        closure.groupBy("covering_id").count().toDF("term_id", "narrower_terms")
    )
    return (
        terms.select("term_id", "term")
        .join(descendant_counts, "term_id", "left")
        .join(trial_counts, "term_id", "left")
        .fillna(0, ["narrower_terms", "direct_trials", "total_trials"])
    )
