"""Entry points for network analysis."""

from pyspark.sql import DataFrame, SparkSession

from trialmill.plans.networks import cooccurrence, relations
from trialmill.sources.tables import read_trials


def condition_pairs(
    spark: SparkSession, data_dir: str, min_trials: int = 3
) -> DataFrame:
    """Find co-occurring condition pairs and compute their lift."""
    return cooccurrence.compute_pair_lift(read_trials(spark, data_dir), min_trials)


def frequent_condition_sets(
    spark: SparkSession,
    data_dir: str,
    min_trials: int = 3,
    support_divisor: int = 10_000,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of conditions across trials."""
    return cooccurrence.find_frequent_condition_sets(
        read_trials(spark, data_dir), min_trials, support_divisor, max_size
    )


def condition_centrality(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score conditions by PageRank centrality in the co-occurrence graph."""
    return cooccurrence.compute_condition_pagerank(
        read_trials(spark, data_dir), iterations, damping
    )


def condition_communities(
    spark: SparkSession, data_dir: str, min_trials: int = 3
) -> DataFrame:
    """Identify research areas by detecting communities in the condition co-occurrence graph."""
    return cooccurrence.detect_condition_communities(
        read_trials(spark, data_dir), min_trials
    )


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of sponsors and collaborators linked by shared trials."""
    return relations.find_collaboration_networks(read_trials(spark, data_dir))


def similar_trials(
    spark: SparkSession, data_dir: str, k: int = 5, min_similarity: float = 0.5
) -> DataFrame:
    """Find each trial's k nearest neighbors based on conditions and interventions."""
    return relations.find_similar_trials(
        read_trials(spark, data_dir), k, min_similarity
    )
