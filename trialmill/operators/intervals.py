"""Interval overlap counts without a pairwise self-join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode

from trialmill.operators.joins import prepare_lookup_join
from trialmill.storage.scratch import materialize_with_size


def with_overlap_counts(
    intervals: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Count the other intervals with the same key that overlap each interval. Dates are inclusive.

    ``overlapping`` counts those that share at least one day with it, and ``running_at_start``
    those that contain its start date. Both are a cumulative count of starts minus the intervals
    that ended before this one started. This needs only daily counts per key, whose size is
    bounded by the date range.
    """
    daily_counts, size = materialize_with_size(
        _count_daily_starts_and_ends(intervals, key, start_col, end_col)
    )
    counts_at_start = daily_counts.toDF(
        key, start_col, "_begun_by_start", "_over_before_start"
    )
    counts_at_end = daily_counts.drop("over_before").toDF(key, end_col, "_begun_by_end")
    joined = prepare_lookup_join(intervals, [key, start_col], size)(counts_at_start)
    joined = prepare_lookup_join(joined, [key, end_col], size)(counts_at_end)
    excluded_count = col("_over_before_start") + 1
    return joined.select(
        *intervals.columns,
        (col("_begun_by_end") - excluded_count).alias("overlapping"),
        (col("_begun_by_start") - excluded_count).alias("running_at_start"),
    )


def _count_daily_starts_and_ends(
    intervals: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    running_window = Window.partitionBy(key).orderBy("day")
    return (
        intervals.select(
            key, posexplode(array(start_col, end_col)).alias("is_end", "day")
        )
        .groupBy(key, "day")
        .agg(F.sum(1 - col("is_end")).alias("begins"), F.sum("is_end").alias("ends"))
        .select(
            key,
            "day",
            F.sum("begins").over(running_window).alias("begun"),
            (F.sum("ends").over(running_window) - col("ends")).alias("over_before"),
        )
    )
