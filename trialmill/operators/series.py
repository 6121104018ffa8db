"""Time series operators for integer periods such as years or month numbers.

The inputs are already aggregated to one row per key and period, so window size is bounded by the
number of periods rather than by data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lead,
    posexplode,
    product,
    sequence,
    when,
)


def forward_fill(
    df: DataFrame,
    period_col: str,
    keys: Sequence[str] = (),
    until: Column | None = None,
) -> DataFrame:
    """Forward-fill each key's missing periods, extending its last row through ``until`` if given.

    Adds a ``carried`` flag that is true for filled rows and false for original rows.
    """
    current_period = col(period_col)
    gap_end = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col)) - 1
    spans_df = df.withColumn(
        "_last", coalesce(gap_end, current_period if until is None else until)
    )
    other_cols = [name for name in df.columns if name != period_col]
    filled_df = spans_df.select(
        posexplode(sequence(current_period, "_last")).alias("_step", period_col),
        *other_cols
    )
    return filled_df.withColumn("carried", col("_step") > 0).drop("_step")


def fill_gaps(counts: DataFrame, period_col: str) -> DataFrame:
    """Add the missing periods between the first and the last, with 0 in every other column."""
    zero_filled_cols = {
        name: when(col("carried"), 0).otherwise(col(name))
        for name in counts.columns
        if name != period_col
    }
    return (
        forward_fill(counts, period_col).withColumns(zero_filled_cols).drop("carried")
    )


def kaplan_meier(
    subjects: DataFrame, key_col: str, time_col: str, event_col: str
) -> DataFrame:
    """Compute the Kaplan-Meier ``survival`` estimate for each key at every event time.

    A subject without an event is right-censored: it counts as ``at_risk`` through its own time.
    """
    key_window = Window.partitionBy(key_col)
    conditional_survival = 1 - col("events") / col("at_risk")
    return (
        subjects.groupBy(key_col, time_col)
        .agg(count("*").alias("leaving"), count_if(event_col).alias("events"))
        .withColumn(
            "at_risk", F.sum("leaving").over(key_window.orderBy(desc(time_col)))
        )
        .filter(col("events") > 0)
        .withColumn(
            "survival", product(conditional_survival).over(key_window.orderBy(time_col))
        )
        .select(key_col, time_col, "at_risk", "events", "survival")
    )
