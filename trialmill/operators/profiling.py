"""Data profiling. Each scan covers all columns and patterns at once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    first,
    inline,
    lit,
    struct,
    substring,
    trim,
    try_divide,
    when,
    xxhash64,
)

from trialmill.functions.dates import parse_full_date
from trialmill.functions.names import column
from trialmill.operators.frequency import most_frequent_value
from trialmill.operators.partitioning import create_single_row_df

_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
_NUMBER_PATTERN = r"\A[+-]?[0-9]{1,18}(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"

# Number of leading characters shuffled to count a value. Its hash and length represent the rest.
_PREFIX_LENGTH = 48


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(count("*").alias("row_count"))


def count_nulls(df: DataFrame) -> DataFrame:
    """Return a single row with each column's null count, under the same column name."""
    return df.agg(*(count_if(column(name).isNull()).alias(name) for name in df.columns))


def cells(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot the given columns into rows of ``column_name`` and ``value``."""
    return df.unpivot(
        list(keep), [column(name) for name in columns], "column_name", "value"
    )


def conformance(
    df: DataFrame, columns: Sequence[str], patterns: Mapping[str, str]
) -> DataFrame:
    """Return each column's match count per named regex and the percentage matching any of them.

    The patterns must be mutually exclusive. ``total`` includes nulls. ``pct`` is an integer
    percentage rounded half to even, or null for an empty table.
    """

    def count_matches(name: str) -> Column:
        counts = (
            count_if(column(name).rlike(patterns[label])).alias(label)
            for label in patterns
        )
        return struct(lit(name).alias("column_name"), *counts)

    conforming = sum((column(label) for label in patterns), lit(0))
    return (
        df.agg(
            array(*map(count_matches, columns)).alias("counts"),
            count("*").alias("total"),
        )
        .select(inline("counts"), "total")
        .select(
            "column_name",
            *map(column, patterns),
            conforming.alias("conforming"),
            "total",
            bround(try_divide(100 * conforming, col("total"))).cast("int").alias("pct"),
        )
    )


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null, blank and distinct counts, min/max length and the mode of each text column.

    Values are grouped by prefix, length and hash. If a column's most frequent value may have been
    truncated, a second scan over the values with that prefix recovers it in full.
    """
    # Safe to collect: the stats have one row per column, regardless of table size.
    arrow_stats = _compute_text_stats(df, columns).toArrow()
    stats = df.sparkSession.createDataFrame(arrow_stats)
    top_values = zip(
        arrow_stats["column_name"].to_pylist(), arrow_stats["top_value"].to_pylist()
    )
    prefixes = {
        name: top for name, top in top_values if top and len(top) == _PREFIX_LENGTH
    }
    if not prefixes:
        return stats
    value = col("value")
    prefix_map = create_map(
        *(lit(part) for entry in prefixes.items() for part in entry)
    )
    full_top_values = (
        cells(df, list(prefixes))
        .filter(value.startswith(prefix_map[col("column_name")]))
        .groupBy("column_name", F.length(value), xxhash64(value))
        .agg(count("*").alias("count"), first(value).alias("value"))
        .groupBy("column_name")
        .agg(most_frequent_value("value", "count").alias("whole"))
    )
    joined = stats.join(full_top_values, "column_name", "left")
    return joined.withColumn("top_value", coalesce("whole", "top_value")).drop("whole")


def _compute_text_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute text column statistics, with ``top_value`` truncated to ``_PREFIX_LENGTH``."""
    value = col("value")
    length = col("length")
    occurrences = col("count")
    group_keys = [
        substring(value, 1, _PREFIX_LENGTH).alias("prefix"),
        F.length(value).alias("length"),
        xxhash64(value).alias("hash"),
        (trim(value) == "").alias("blank"),
    ]
    value_counts = cells(df, columns).groupBy("column_name", *group_keys).count()
    return (
        _add_placeholder_rows(value_counts, columns)
        .groupBy("column_name")
        .agg(
            F.sum(when(length.isNull(), occurrences)).alias("null_rows"),
            F.sum(when(col("blank"), occurrences)).alias("blank_rows"),
            count(length).alias("distinct_values"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            most_frequent_value("prefix", "count").alias("top_value"),
            F.max(when(length.isNotNull(), occurrences)).alias("top_count"),
        )
        .fillna(0, ["null_rows", "blank_rows", "top_count"])
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits all values of each text column, with counts per type.

    The counts distinguish true string columns from those with a few malformed values.
    """
    value = col("value")
    non_null_count = col("non_null")
    counts = (
        _add_placeholder_rows(cells(df, columns), columns)
        .groupBy("column_name")
        .agg(
            count(value).alias("non_null"),
            count_if(value.rlike(_INTEGER_PATTERN)).alias("integer_values"),
            count_if(value.rlike(_NUMBER_PATTERN)).alias("number_values"),
            count(parse_full_date(value)).alias("date_values"),
        )
    )
    inferred_type = (
        when(non_null_count == 0, "string")
        .when(col("integer_values") == non_null_count, "bigint")
        .when(col("number_values") == non_null_count, "double")
        .when(col("date_values") == non_null_count, "date")
        .otherwise("string")
    )
    return counts.select(
        "column_name", inferred_type.alias("inferred_type"), *counts.columns[1:]
    )


def _add_placeholder_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an all-null row per column so that every column is reported even for an empty table."""
    column_name = explode(lit(list(columns))).alias("column_name")
    placeholders = create_single_row_df(df.sparkSession).select(column_name)
    return df.unionByName(placeholders, allowMissingColumns=True)
