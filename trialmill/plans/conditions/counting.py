"""Exact and approximate counts of conditions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    posexplode,
    when,
    year,
)

from trialmill.functions.lists import distinct_items, split_list
from trialmill.functions.text import normalize_text
from trialmill.operators.frequency import most_frequent_value, get_top_k_per_group
from trialmill.operators.joins import prepare_lookup_join
from trialmill.plans.trials import (
    condition_counts,
    deduplicate_trials,
    explode_trial_conditions,
)
from trialmill.storage.scratch import materialize, materialize_with_size

# 2^14 registers give a standard error of 0.8% from sketches of 16 KB.
_SKETCH_BITS = 14


def count_conditions_with_spellings(trials: DataFrame) -> DataFrame:
    """Return each normalised condition's trial count, spelling count and most common spelling."""
    spelling = explode(array_distinct(split_list("conditions"))).alias("spelling")
    spelling_stats = (
        deduplicate_trials(trials, "conditions")
        .select(spelling)
        .groupBy("spelling")
        .count()
        .groupBy(normalize_text("spelling").alias("condition"))
        .agg(
            count("*").alias("spellings"),
            most_frequent_value("spelling", "count").alias("usual_spelling"),
        )
    )
    return condition_counts(trials).join(spelling_stats, "condition")


def rank_conditions_by_year(trials: DataFrame, k: int) -> DataFrame:
    """Return the top k conditions by trial count per start year, with their previous-year rank.

    The previous rank may be outside the top k. It is computed as one plus the number of conditions
    ranked higher, which avoids fully sorting any year.
    """
    counts = materialize(
        explode_trial_conditions(trials, year("start_date").alias("year"))
        .dropna(subset="year")
        .groupBy("year", "condition")
        .agg(count("*").alias("trial_count"))
    )
    top_conditions = materialize(
        get_top_k_per_group(counts, "year", "condition", "trial_count", k)
    )
    previous_year_keys = top_conditions.select(
        (col("year") - 1).alias("year"), "condition"
    )
    previous_counts = counts.join(previous_year_keys, ["year", "condition"], "semi")
    lookup_df, lookup_size = materialize_with_size(
        previous_counts.toDF("year", "leader", "its_count")
    )
    ranks_at_or_above = (col("trial_count") > col("its_count")) | (
        (col("trial_count") == col("its_count")) & (col("condition") <= col("leader"))
    )
    previous_ranks = (
        prepare_lookup_join(counts, ["year"], lookup_size)(lookup_df)
        .filter(ranks_at_or_above)
        .groupBy((col("year") + 1).alias("year"), col("leader").alias("condition"))
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    ranked_df = top_conditions.join(previous_ranks, ["year", "condition"], "left")
    return ranked_df.select("year", "condition", "rank", "trial_count", "previous_rank")


def estimate_distinct_conditions(trials: DataFrame) -> DataFrame:
    """Estimate the number of distinct conditions per start year and cumulatively.

    Only HyperLogLog sketches are shuffled, and their union over years gives the cumulative count.
    """
    exploded_conditions = posexplode(distinct_items("conditions")).alias(
        "index", "condition"
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("start_year"))
    return (
        trials.select(year("start_date").alias("start_year"), "conditions")
        .select("start_year", exploded_conditions)
        .groupBy("start_year")
        .agg(
            count(when(col("index") == 0, col("start_year"))).alias("row_count"),
            hll_sketch_agg("condition", _SKETCH_BITS).alias("sketch"),
        )
        .filter(col("row_count") > 0)
        .select(
            "start_year",
            "row_count",
            hll_sketch_estimate("sketch").alias("year_conditions"),
            hll_sketch_estimate(cumulative_sketch).alias("conditions_so_far"),
        )
    )
