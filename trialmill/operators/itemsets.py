"""Frequent itemset mining and item co-occurrence over baskets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
)

from trialmill.operators.joins import prepare_lookup_join
from trialmill.operators.partitioning import repartition_for_parallelism
from trialmill.storage.scratch import materialize, materialize_with_size

# Pair generation for a long list is split across tasks in chunks of this many first items.
_FIRST_ITEMS_PER_CHUNK = 128


def build_weighted_baskets(df: DataFrame, items: Column) -> DataFrame:
    """Return each distinct non-empty list as a ``basket`` ID, sorted ``items`` and a ``weight``.

    Identical lists are deduplicated into one basket, so a common list is exploded only once.
    """
    baskets = df.groupBy(sort_array(items).alias("items")).agg(
        count("*").alias("weight")
    )
    baskets_with_ids = baskets.withColumn("basket", monotonically_increasing_id())
    return materialize(baskets_with_ids.filter(array_size("items") > 0))


def explode_item_pairs(df: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per pair, where ``first`` precedes ``second`` in the list."""
    other_cols = [name for name in df.columns if name != "items"]
    size = array_size("items")
    chunk_size = lit(_FIRST_ITEMS_PER_CHUNK)
    chunks = df.filter(size > 1).withColumn(
        "_from", explode(sequence(lit(1), size, chunk_size))
    )
    remaining_items = F.slice("items", col("_from") + col("_offset") + 1, size)
    return (
        repartition_for_parallelism(chunks, *other_cols, "_from")
        .select(
            "*",
            posexplode(F.slice("items", "_from", chunk_size)).alias("_offset", "first"),
        )
        .select(*other_cols, "first", explode(remaining_items).alias("second"))
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_support: int, max_size: int
) -> list[DataFrame]:
    """Return sorted ``items`` with ``support >= min_support``, one DataFrame per size from 1.

    Candidates are generated within each basket by joining two frequent itemsets that differ only
    in their last item (Apriori; Agrawal and Srikant, 1994). Infrequent items are pruned before
    pairs are generated, and long baskets are not truncated. MLlib's FP-growth has no limit on
    itemset size, so long baskets cause a combinatorial explosion there.
    """
    empty_prefix = array().cast(baskets.schema["items"].dataType)
    candidates = baskets.select(
        "basket", "weight", empty_prefix.alias("prefix"), explode("items").alias("last")
    )
    itemset = concat("prefix", array("last")).alias("items")
    levels = []
    while True:
        counts = candidates.groupBy("prefix", "last").agg(
            F.sum("weight").alias("support")
        )
        frequent, size = materialize_with_size(
            counts.filter(col("support") >= min_support)
        )
        levels.append(frequent.select(itemset, "support"))
        if len(levels) == max_size:
            return levels
        prefix_groups = (
            prepare_lookup_join(candidates, ["prefix", "last"], size, "semi")(frequent)
            .groupBy("basket", "weight", "prefix")
            .agg(sort_array(collect_list("last")).alias("items"))
            .filter(array_size("items") > 1)
        )
        is_reused = len(levels) + 1 < max_size
        candidates = explode_item_pairs(
            materialize(prefix_groups) if is_reused else prefix_groups
        ).select(
            "basket",
            "weight",
            concat("prefix", array("first")).alias("prefix"),
            col("second").alias("last"),
        )
