"""Analyze condition co-occurrence within trials."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_size, col, get

from trialmill.functions.lists import SEPARATOR, distinct_items
from trialmill.operators.centrality import cooccurrence_pagerank
from trialmill.operators.graphs import detect_communities
from trialmill.operators.itemsets import find_frequent_itemsets, build_weighted_baskets
from trialmill.operators.joins import lookup_join
from trialmill.operators.partitioning import union_all
from trialmill.plans.trials import deduplicate_trials


def compute_pair_lift(trials: DataFrame, min_trials: int) -> DataFrame:
    """Compute lift (observed / expected) for condition pairs in at least ``min_trials`` trials."""
    baskets = _build_condition_baskets(trials)
    singletons, pairs = find_frequent_itemsets(baskets, min_trials, 2)
    pairs = _pairs_to_edges(pairs).toDF("condition_a", "condition_b", "pair_trials")
    for side in "ab":
        item_counts = singletons.select(get("items", 0), "support")
        join_key = f"condition_{side}"
        pairs = lookup_join(
            pairs, item_counts.toDF(join_key, f"trials_{side}"), [join_key]
        )
    support_product = col("trials_a").cast("double") * col("trials_b")
    return pairs.withColumn(
        "lift",
        col("pair_trials") * float(_count_basket_trials(baskets)) / support_product,
    )


def find_frequent_condition_sets(
    trials: DataFrame, min_trials: int, support_divisor: int, max_size: int
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_size`` conditions.

    Each needs at least ``min_trials`` trials and a support of at least ``1 / support_divisor``.
    """
    baskets = _build_condition_baskets(trials)
    total_trials = _count_basket_trials(baskets)
    itemsets_by_size = find_frequent_itemsets(
        baskets, max(min_trials, math.ceil(total_trials / support_divisor)), max_size
    )
    return union_all(itemsets_by_size[1:]).select(
        array_join("items", SEPARATOR).alias("condition_set"),
        array_size("items").alias("set_size"),
        col("support").alias("trial_count"),
        (col("support") / total_trials).alias("support"),
    )


def compute_condition_pagerank(
    trials: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank over conditions, weighting edges by the number of shared trials."""
    scores = cooccurrence_pagerank(
        _build_condition_baskets(trials), iterations, damping
    )
    return scores.withColumnRenamed("item", "condition")


def detect_condition_communities(trials: DataFrame, min_trials: int) -> DataFrame:
    """Detect communities among conditions that co-occur in at least ``min_trials`` trials.

    Each community is labeled with its lexicographically smallest member.
    """
    _, pairs = find_frequent_itemsets(_build_condition_baskets(trials), min_trials, 2)
    members = detect_communities(_pairs_to_edges(pairs))
    labels = members.groupBy("community").agg(F.min("node").alias("name"))
    labeled = lookup_join(members, labels, ["community"])
    return labeled.select("node", "name", "strength").toDF(
        "condition", "community", "link_weight"
    )


def _build_condition_baskets(trials: DataFrame) -> DataFrame:
    return build_weighted_baskets(
        deduplicate_trials(trials, "conditions"), distinct_items("conditions")
    )


def _count_basket_trials(baskets: DataFrame) -> int:
    return baskets.agg(F.sum("weight")).first()[0] or 0


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select(get("items", 0), get("items", 1), "support").toDF(
        "a", "b", "weight"
    )
