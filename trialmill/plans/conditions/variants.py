"""Cluster condition name variants without a controlled vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, length, monotonically_increasing_id

from trialmill.operators.frequency import most_frequent_value
from trialmill.operators.graphs import connected_components
from trialmill.operators.joins import lookup_join
from trialmill.operators.matching import build_single_edit_edges, build_word_set_edges
from trialmill.operators.partitioning import repartition_for_parallelism
from trialmill.plans.trials import condition_counts
from trialmill.storage.scratch import materialize


def cluster_condition_variants(trials: DataFrame, min_typo_length: int) -> DataFrame:
    """Cluster conditions transitively linked by word reorderings or single-character edits.

    The most frequent variant is the canonical form. Edits only link conditions with at least
    ``min_typo_length`` characters and never involve a digit, so type 1 and type 2 stay separate.
    Singleton clusters are excluded.
    """
    counts = condition_counts(trials)
    conditions = materialize(counts.withColumn("id", monotonically_increasing_id()))
    typo_candidates = repartition_for_parallelism(
        conditions.filter(length("condition") >= min_typo_length), "id"
    )
    edges = build_word_set_edges(conditions, "id", "condition").unionByName(
        build_single_edit_edges(typo_candidates, "id", "condition")
    )
    components = connected_components(conditions, "id", edges)
    clusters = components.groupBy("component").agg(
        most_frequent_value("condition", "trial_count").alias("canonical"),
        count("*").alias("cluster_size"),
    )
    variants = lookup_join(
        components, clusters.filter(col("cluster_size") > 1), ["component"]
    )
    return variants.select("condition", "canonical", "cluster_size", "trial_count")
