"""Rank interventions by trial count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    first,
    lit,
    lower,
    upper,
)

from trialmill.functions.lists import distinct_items, split_list
from trialmill.functions.text import split_label_value
from trialmill.operators.frequency import get_top_k_per_group
from trialmill.plans.trials import deduplicate_trials, explode_trial_conditions


def get_top_interventions_by_kind(trials: DataFrame, k: int) -> DataFrame:
    """Return the top k interventions per kind by trial count.

    Items are parsed as ``KIND: name``. Those without a kind form their own group.
    """
    kind, name = split_label_value(col("item"))
    counts = (
        deduplicate_trials(trials, "interventions")
        .select("trial_id", explode(split_list("interventions")).alias("item"))
        .groupBy(upper(kind).alias("kind"), lower(name).alias("name"))
        .agg(count_distinct("trial_id").alias("trial_count"))
        .filter(col("name") != "")
    )
    ranked = get_top_k_per_group(counts, "kind", "name", "trial_count", k)
    return ranked.select("kind", "name", "rank", "trial_count")


def get_top_interventions_by_condition(
    trials: DataFrame, k: int, min_trials: int
) -> DataFrame:
    """Return the top k interventions per condition, with their share of the condition's trials.

    Conditions with fewer than ``min_trials`` trials are excluded. An empty-string sentinel is
    prepended to every trial's interventions. It ranks first and its count equals the condition's
    total, which avoids a second scan and a join on the condition.
    """
    items_with_sentinel = array_prepend(
        distinct_items(coalesce("interventions", lit(""))), ""
    )
    counts = (
        explode_trial_conditions(trials, "interventions")
        .withColumn("intervention", explode(items_with_sentinel))
        .groupBy("condition", "intervention")
        .agg(count("*").alias("trial_count"))
    )
    condition_total = first("trial_count").over(
        Window.partitionBy("condition").orderBy("rank")
    )
    return (
        get_top_k_per_group(counts, "condition", "intervention", "trial_count", k + 1)
        .withColumn("total", condition_total)
        .filter((col("rank") > 1) & (col("total") >= min_trials))
        .withColumns(
            {"rank": col("rank") - 1, "share": col("trial_count") / col("total")}
        )
        .select("condition", "intervention", "rank", "trial_count", "share")
    )
