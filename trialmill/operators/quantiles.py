"""Exact quantiles of 32-bit integers, computed from a histogram to avoid a full sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, shiftright, when

from trialmill.operators.running import with_running_total

# Splits the 32-bit range so that no window partition exceeds 65,536 values or 65,536 blocks.
_BLOCK_BITS = 16


def build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per key and non-null value, with its row count as ``weight``."""
    # Drop nulls by their zero count. Spark would push a null filter down to the scan and
    # evaluate the value expression twice per row.
    counts = df.groupBy(*keys, value_col).agg(count(value_col).alias("weight"))
    return counts.filter(col("weight") > 0)


def compute_exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``value_count``, ``mean`` and named quantiles per key from ``build_histogram`` rows.

    Quantile p is linearly interpolated at position p * (n - 1) of the sorted values. Spark's
    ``percentile`` gives the same results but holds all of a key's distinct values in one buffer.
    """
    weight = col("weight")
    cum_weight = col("so_far")
    total = col("total")

    def value_at(pos: Column) -> Column:
        return F.max(
            when((cum_weight - weight <= pos) & (pos < cum_weight), col(value_col))
        )

    def interpolate_quantile(p: float) -> Column:
        lower = value_at(floor(p * (total - 1))).cast("double")
        upper = value_at(ceil(p * (total - 1))).cast("double")
        pos = p * (F.max(total) - 1)
        return lower + (upper - lower) * (pos - floor(pos))

    with_blocks = histogram.withColumn("block", shiftright(value_col, _BLOCK_BITS))
    return (
        with_running_total(
            with_blocks,
            "so_far",
            weight,
            keys,
            "block",
            [value_col],
            grand_total="total",
        )
        .groupBy(*keys)
        .agg(
            F.sum(weight).alias("value_count"),
            (F.sum(col(value_col).cast("double") * weight) / F.sum(weight)).alias(
                "mean"
            ),
            *(interpolate_quantile(p).alias(name) for name, p in quantiles.items()),
        )
    )
