"""Value frequencies and rankings. Ties always go to the smallest value by code point."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from trialmill.functions.lists import SEPARATOR, split_list
from trialmill.functions.names import column


def count_frequencies(df: DataFrame, col_name: str) -> DataFrame:
    """Return the ``frequency`` of each distinct value in a column, including null."""
    return df.groupBy(column(col_name)).agg(count("*").alias("frequency"))


def sort_by_frequency(counts: DataFrame, col_name: str) -> DataFrame:
    return counts.orderBy(desc("frequency"), column(col_name).asc_nulls_last())


def get_top_values(df: DataFrame, col_name: str, k: int) -> DataFrame:
    """Return the k most frequent values. Each task keeps a local top k, avoiding a full sort."""
    return sort_by_frequency(count_frequencies(df, col_name), col_name).limit(k)


def explode_list(
    df: DataFrame,
    col_name: str,
    alias: str,
    separator: str = SEPARATOR,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode a delimited list into one row per verbatim item. Null lists produce no rows."""
    items = explode(split_list(column(col_name), separator))
    return df.select(*map(column, keep), items.alias(alias))


def get_top_k_per_group(
    counts: DataFrame, group_col: str, value_col: str, count_col: str, k: int
) -> DataFrame:
    """Return the top k values by count in each group, numbered by ``rank``.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    window = Window.partitionBy(group_col).orderBy(desc(count_col), asc(value_col))
    return counts.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)


def most_frequent_value(value_col: str, count_col: str) -> Column:
    """Return an aggregate expression for the non-null value with the highest count."""
    sort_key = struct((-col(count_col)).alias("order"), col(value_col).alias("value"))
    return F.min(when(col(value_col).isNotNull(), sort_key))["value"]


def find_heavy_hitters(df: DataFrame, col_name: str, min_share: float) -> DataFrame:
    """Find values that make up at least ``min_share`` of a column, in one pass and fixed memory.

    There are no false negatives. The error in ``estimated_frequency`` is at most a tenth of
    ``min_share * total_items``, so values just below the threshold may also be returned.
    """
    # The frequent-items sketch has an error below 3.5 / max_items_tracked of the total count.
    max_items_tracked = int(35 / min_share)
    k = int(2 / min_share)
    sketch = call_function(
        "approx_top_k", column(col_name), lit(k), lit(max_items_tracked)
    )
    return (
        df.agg(sketch.alias("top"), count(column(col_name)).alias("total_items"))
        .select(inline("top").alias(col_name, "estimated_frequency"), "total_items")
        .filter(col("estimated_frequency") >= col("total_items") * min_share * 0.9)
        .filter(column(col_name).isNotNull())
    )
