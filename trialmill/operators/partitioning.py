"""Helpers for controlling DataFrame partitioning."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from trialmill import settings


def repartition_for_parallelism(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions before a step with a high per-row cost.

    Adaptive query execution sizes tasks by input bytes, so it would otherwise coalesce them.
    """
    return df.repartition(settings.SHUFFLE_PARTITIONS.of(df.sparkSession), *keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, without a shuffle."""
    return reduce(DataFrame.unionByName, dfs)


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a single-row, single-partition DataFrame for selecting literals."""
    return spark.range(0, 1, numPartitions=1)
