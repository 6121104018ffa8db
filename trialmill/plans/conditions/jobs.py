"""Entry points for condition frequency analysis."""

from pyspark.sql import DataFrame, SparkSession

from trialmill.operators.frequency import explode_list, find_heavy_hitters
from trialmill.plans.conditions import counting, variants, vocabulary
from trialmill.plans.trials import cast_trial_columns
from trialmill.sources.tables import read_table, read_trials


def normalized_condition_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trials per trimmed, case-normalized condition and report its most common spelling."""
    return counting.count_conditions_with_spellings(read_trials(spark, data_dir))


def top_conditions_per_year(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Rank the top k conditions per start year and include their previous year's rank."""
    return counting.rank_conditions_by_year(
        cast_trial_columns(read_trials(spark, data_dir)), k
    )


def approx_distinct_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual and cumulative distinct condition counts by start year."""
    return counting.estimate_distinct_conditions(
        cast_trial_columns(read_trials(spark, data_dir))
    )


def approx_frequent_conditions(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter conditions in a single pass without tracking every rare value."""
    conditions = explode_list(read_trials(spark, data_dir), "conditions", "condition")
    return find_heavy_hitters(conditions, "condition", min_share)


def condition_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conditions by vocabulary term, rolling up stages, qualifiers and synonyms."""
    terms = read_table(spark, data_dir, "condition_terms")
    return vocabulary.roll_up_to_terms(read_trials(spark, data_dir), terms)


def condition_spelling_matches(
    spark: SparkSession, data_dir: str, max_edits: int = 2, min_length: int = 6
) -> DataFrame:
    """Fuzzy-match misspelled conditions to the nearest vocabulary term."""
    terms = read_table(spark, data_dir, "condition_terms")
    return vocabulary.find_fuzzy_matches(
        read_trials(spark, data_dir), terms, max_edits, min_length
    )


def condition_hierarchy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trials per term, including descendants (e.g. lung cancer counts toward cancer)."""
    return vocabulary.compute_hierarchy_counts(
        read_trials(spark, data_dir),
        read_table(spark, data_dir, "condition_terms"),
        read_table(spark, data_dir, "term_links"),
    )


def condition_variant_clusters(
    spark: SparkSession, data_dir: str, min_typo_length: int = 10
) -> DataFrame:
    """Cluster each condition's spelling and word-order variants under its most frequent form."""
    return variants.cluster_condition_variants(
        read_trials(spark, data_dir), min_typo_length
    )
