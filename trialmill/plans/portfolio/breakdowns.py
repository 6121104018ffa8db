"""Aggregate trials by study type, status, design and sponsor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    grouping_id,
    lit,
    posexplode_outer,
    trim,
    when,
)

from trialmill.functions.lists import distinct_items, split_list
from trialmill.functions.numbers import null_if_negative
from trialmill.functions.text import split_label_value, normalize_text, null_if_empty
from trialmill.operators.frequency import most_frequent_value
from trialmill.operators.joins import lookup_join
from trialmill.plans.trials import deduplicate_trials, has_status
from trialmill.storage.scratch import materialize

# Aggregation levels of the type/status cube, indexed by Spark's grouping_id().
_GROUPING_LEVELS = ["type_status", "type", "status", "all"]


def compute_type_status_shares(trials: DataFrame) -> DataFrame:
    """Compute row counts and percentages of the total at each level of the type/status cube."""
    counts = trials.groupBy("study_type", "study_status").count()
    total_rows = counts.agg(F.sum("count")).scalar()
    level = get(lit(_GROUPING_LEVELS), grouping_id().cast("int")).alias("level")
    return (
        counts.cube("study_type", "study_status")
        .agg(level, F.sum("count").alias("frequency"))
        .select("level", "study_type", "study_status", "frequency")
        .withColumn("pct", 100 * col("frequency") / total_rows)
    )


def count_design_settings(trials: DataFrame) -> DataFrame:
    """Count trials per study type, design attribute and setting.

    ``share`` is relative to the trials of that study type that specify the attribute.
    """
    attribute, setting = split_label_value(col("piece"))
    # study_design has low cardinality, so pre-aggregate trial counts and parse each design once.
    design_attributes = materialize(
        deduplicate_trials(trials, "study_type", "study_design")
        .groupBy("study_type", "study_design")
        .count()
        .withColumn("piece", explode(split_list("study_design")))
        .groupBy("study_type", "study_design", "count", attribute.alias("attribute"))
        .agg(collect_set(setting).alias("settings"))
        .filter(col("attribute") != "")
        .drop("study_design")
    )
    keys = ["study_type", "attribute"]
    totals = design_attributes.groupBy(*keys).agg(F.sum("count").alias("total"))
    counts = (
        design_attributes.withColumn("setting", explode("settings"))
        .groupBy(*keys, null_if_empty("setting").alias("setting"))
        .agg(F.sum("count").alias("trial_count"))
    )
    share = col("trial_count") / col("total")
    return lookup_join(counts, totals, keys).withColumn("share", share).drop("total")


def summarize_sponsors(trials: DataFrame) -> DataFrame:
    """Aggregate trials, completions, enrollment and conditions per sponsor from cleaned rows."""
    sponsored_trials = deduplicate_trials(
        trials.filter(trim("sponsor") != ""),
        normalize_text("sponsor").alias("sponsor"),
        has_status().alias("is_completed"),
        null_if_negative(col("enrollment")).alias("enrolled"),
        "conditions",
    )
    exploded_conditions = posexplode_outer(distinct_items("conditions")).alias(
        "index", "condition"
    )
    # Count trial-level metrics only on each trial's first exploded row, so a single aggregation
    # covers both trial-level and condition-level metrics.
    is_first = coalesce("index", lit(0)) == 0
    return (
        sponsored_trials.select("*", exploded_conditions)
        .groupBy("sponsor", "condition")
        .agg(
            count("*").alias("with_condition"),
            count_if(is_first).alias("trials"),
            count_if(is_first & col("is_completed")).alias("completed"),
            F.sum(when(is_first, col("enrolled"))).alias("enrolled"),
        )
        .groupBy("sponsor")
        .agg(
            F.sum("trials").alias("trial_count"),
            F.sum("completed").alias("completed"),
            coalesce(F.sum("enrolled"), lit(0)).alias("total_enrollment"),
            count("condition").alias("condition_count"),
            most_frequent_value("condition", "with_condition").alias("top_condition"),
        )
    )
