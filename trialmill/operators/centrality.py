"""PageRank over the co-occurrence graph of items that share a basket."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    sort_array,
    when,
)

from trialmill.operators.itemsets import explode_item_pairs
from trialmill.operators.joins import prepare_lookup_join
from trialmill.storage.scratch import materialize, materialize_with_size

_ITERATIONS_PER_PLAN = 4
_SCORE_ROW_BYTES = 16


def cooccurrence_pagerank(
    baskets: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each connected ``item`` with its degree (``neighbours``) and PageRank ``score``.

    ``baskets`` is the output of ``build_weighted_baskets``. An edge's weight is the total weight of
    the baskets containing both items. Scoring never enumerates edges: within a basket, an item
    receives the sum of all members' contributions minus its own. Each iteration is therefore linear
    in basket size rather than quadratic.
    """
    basket_size = array_size("items")
    members_df = baskets.filter(basket_size > 1).select(
        "basket", "weight", basket_size.alias("size"), explode("items").alias("item")
    )
    nodes_df, nodes_size = materialize_with_size(
        members_df.groupBy("item")
        .agg(
            F.sum(col("weight") * (col("size") - 1)).alias("strength"),
            (count("*") > 1).alias("recurs"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    members_df = materialize(
        prepare_lookup_join(members_df, ["item"], nodes_size)(nodes_df).drop("item")
    )
    scores_df = _run_pagerank_iterations(members_df, nodes_df, iterations, damping)
    return (
        nodes_df.join(_count_neighbours(members_df), "node")
        .join(scores_df, "node")
        .select("item", "neighbours", "score")
    )


def _run_pagerank_iterations(
    members: DataFrame, nodes: DataFrame, iterations: int, damping: float
) -> DataFrame:
    node_count = max(nodes.count(), 1)
    partitioned_df = members.select("basket", "weight", "node", "strength").repartition(
        "basket"
    )
    join_contributions = prepare_lookup_join(
        partitioned_df, ["node"], node_count * _SCORE_ROW_BYTES
    )
    incoming_contribution = F.sum("offer").over(Window.partitionBy("basket")) - col(
        "offer"
    )

    scores_df = nodes.withColumn("score", lit(1 / node_count))
    for iteration in range(1, iterations + 1):
        contributions_df = scores_df.select(
            "node", (col("score") / col("strength")).alias("offer")
        )
        scores_df = (
            join_contributions(contributions_df)
            .withColumn("received", col("weight") * incoming_contribution)
            .groupBy("node", "strength")
            .agg(
                ((1 - damping) / node_count + damping * F.sum("received")).alias(
                    "score"
                )
            )
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores_df = materialize(scores_df)
    return scores_df.select("node", "score")


def _count_neighbours(members: DataFrame) -> DataFrame:
    """Count each node's distinct neighbours.

    A pair can repeat only if both items are in multiple baskets, so only those pairs are enumerated
    and deduplicated.
    """
    singleton_count = count_if(~col("recurs")).over(Window.partitionBy("basket"))
    singleton_counts_df = members.select(
        "node",
        when(col("recurs"), singleton_count).otherwise(col("size") - 1).alias("met"),
    )
    recurring_by_basket = members.filter("recurs").groupBy("basket")
    pairs_df = explode_item_pairs(
        recurring_by_basket.agg(sort_array(collect_list("node")).alias("items"))
    )
    recurring_counts_df = (
        pairs_df.select("first", "second")
        .distinct()
        .select(explode(array("first", "second")).alias("node"), lit(1).alias("met"))
    )
    return (
        singleton_counts_df.unionByName(recurring_counts_df)
        .groupBy("node")
        .agg(F.sum("met").alias("neighbours"))
    )
