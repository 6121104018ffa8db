"""Deterministic sampling and resampling, independent of row order and partitioning."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    percentile,
    row_number,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructType

from trialmill.operators.joins import lookup_join

# The top 16 bits of a row's sort key identify its block, about 1/65,536 of its stratum.
_SORT_KEY_BITS_WITHIN_BLOCK = 48

_RESAMPLES_PER_TASK = 1000


def stratified_sample(
    df: DataFrame, stratum_col: str, id_col: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / one_in) rows from each stratum of n rows. ``id_col`` must be unique.

    Adds ``stratum_size`` and the ``weight`` that scales the sample back to that size. The rows with
    the smallest hashes are selected. Rows are first counted per hash block, so only the blocks that
    contribute to the sample are sorted, each independently.
    """
    hashed_df = df.withColumn("_ticket", xxhash64(lit(seed), id_col))
    hashed_df = hashed_df.withColumn(
        "_block", shiftright("_ticket", _SORT_KEY_BITS_WITHIN_BLOCK)
    )
    stratum_window = Window.partitionBy(stratum_col)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_block")) - col(
        "count"
    )
    sample_size = ceil(col("stratum_size") / one_in)
    selected_blocks = (
        hashed_df.groupBy(stratum_col, "_block")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("_places_left", sample_size - preceding_count)
        .where(col("_places_left") > 0)
        .drop("count")
    )
    rank_in_block = row_number().over(
        Window.partitionBy(stratum_col, "_block").orderBy("_ticket", id_col)
    )
    return (
        lookup_join(hashed_df, selected_blocks, [stratum_col, "_block"])
        .withColumn("_place", rank_in_block)
        .where(col("_place") <= col("_places_left"))
        .select(
            *df.columns,
            "stratum_size",
            (col("stratum_size") / sample_size).alias("weight"),
        )
    )


def bootstrap_mean_interval(
    histogram: DataFrame,
    key_col: str,
    value_col: str,
    confidence: float = 0.95,
    resamples: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Compute the percentile bootstrap interval (``ci_low``, ``ci_high``) of each key's mean.

    The histogram has one row per key and value with its ``weight``, and the values must have low
    cardinality. Sampling n rows with replacement is then a single multinomial draw over the values,
    whose cost does not depend on n.
    """

    def compute_resampled_means(group: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        group_key, task_id = group
        counts = counts.sort_values(value_col)
        values = counts[value_col].to_numpy(float)
        weights = counts["weight"].to_numpy()
        sample_size = weights.sum()
        probabilities = weights / sample_size
        rng = np.random.default_rng([seed, task_id])
        draws = (
            rng.multinomial(sample_size, probabilities)
            for _ in range(_RESAMPLES_PER_TASK)
        )
        return pd.DataFrame(
            {
                key_col: group_key,
                "mean": [draw @ values / sample_size for draw in draws],
            }
        )

    schema = StructType([histogram.schema[key_col]]).add("mean", DoubleType())
    task_ids = sequence(lit(1), lit(math.ceil(resamples / _RESAMPLES_PER_TASK)))
    tail_probability = (1 - confidence) / 2
    return (
        histogram.select(key_col, value_col, "weight", explode(task_ids).alias("task"))
        .groupBy(key_col, "task")
        .applyInPandas(compute_resampled_means, schema)
        .groupBy(key_col)
        .agg(
            percentile("mean", tail_probability).alias("ci_low"),
            percentile("mean", 1 - tail_probability).alias("ci_high"),
        )
    )
