"""Collaboration networks and trial similarity search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_union,
    coalesce,
    concat,
    count,
    explode,
    get,
    lit,
    transform,
)

from trialmill.functions.lists import distinct_items
from trialmill.functions.text import normalize_text
from trialmill.operators.graphs import connected_components
from trialmill.operators.joins import lookup_join
from trialmill.operators.similarity import find_nearest_by_jaccard
from trialmill.plans.trials import deduplicate_trials
from trialmill.storage.scratch import materialize


def find_collaboration_networks(trials: DataFrame) -> DataFrame:
    """Return each organisation's trial count and connected component in the collaboration graph.

    Linking a trial's organisations in a star yields the same components as linking all pairs.
    """
    sponsor = array_remove(array(normalize_text(_coalesce_to_empty("sponsor"))), "")
    org_names = array_union(
        sponsor, distinct_items(_coalesce_to_empty("collaborators"))
    )
    edges = materialize(
        deduplicate_trials(trials, "sponsor", "collaborators")
        .select(org_names.alias("named"))
        .select(explode("named").alias("a"), get("named", 0).alias("b"))
        .groupBy("a", "b")
        .count()
    )
    organisations = edges.groupBy("a").sum("count").toDF("organisation", "trial_count")
    components = connected_components(organisations, "organisation", edges)
    networks = components.groupBy("component").agg(
        F.min("organisation").alias("network"), count("*").alias("network_size")
    )
    memberships = lookup_join(components, networks, ["component"])
    return memberships.select("organisation", "network", "network_size", "trial_count")


def find_similar_trials(trials: DataFrame, k: int, min_similarity: float) -> DataFrame:
    """Find each trial's top k neighbors by Jaccard similarity of conditions and interventions."""

    def prefix_items(col_name: str) -> Column:
        # The prefix prevents collisions between conditions and interventions with the same name.
        prefix = lit(col_name[0])
        return transform(
            distinct_items(_coalesce_to_empty(col_name)),
            lambda item: concat(prefix, item),
        )

    unique_trials = deduplicate_trials(trials, "conditions", "interventions")
    features = concat(prefix_items("conditions"), prefix_items("interventions"))
    neighbors = find_nearest_by_jaccard(
        unique_trials, "trial_id", features, k, min_similarity
    )
    return neighbors.withColumnRenamed("neighbour", "similar_trial_id")


def _coalesce_to_empty(col_name: str) -> Column:
    return coalesce(col_name, lit(""))
