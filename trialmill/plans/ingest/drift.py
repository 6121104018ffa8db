"""Measure distribution drift between old and new trial data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    shiftright,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from trialmill.functions.lists import distinct_items
from trialmill.functions.text import null_if_empty
from trialmill.operators.running import with_running_total
from trialmill.plans.trials import DATE_COLUMNS, cast_trial_columns
from trialmill.storage.scratch import materialize

CATEGORICAL_COLUMNS = ("study_status", "study_type", "funder_type")
LIST_COLUMNS = ("conditions", "interventions")
COMPARED_COLUMNS = (*CATEGORICAL_COLUMNS, *LIST_COLUMNS, "enrollment", *DATE_COLUMNS)

_SIDES = ("old", "new")
_BLOCK_BITS = 16


def compute_drift(old_trials: DataFrame, new_trials: DataFrame) -> DataFrame:
    """Compute each column's old and new missing-value rates and its distribution ``distance``.

    Expects one raw row per trial. Uses the Kolmogorov-Smirnov statistic for enrollment and dates,
    and total variation distance for categorical and list columns. The distance ranges from 0 to 1
    and is null if either side has no values.
    """
    trials = materialize(
        _values(old_trials, "old").unionByName(_values(new_trials, "new"))
    )
    # The totals have one row per compared column, so they can always be broadcast.
    totals = materialize(_compute_column_totals(trials))
    count_exprs = (count_if(col("side") == side).alias(side) for side in _SIDES)
    value_counts = materialize(
        trials.select("side", inline(concat(*COMPARED_COLUMNS)))
        .groupBy("column_name", "text", "number")
        .agg(*count_exprs)
    )
    block_id = shiftright("number", _BLOCK_BITS)
    numeric_counts = value_counts.dropna(subset="number").withColumn("block", block_id)
    keys = ["column_name"]
    for side in _SIDES:
        numeric_counts = with_running_total(
            numeric_counts, side, col(side), keys, "block", ["number"]
        )
    old_share, new_share = (try_divide(side, f"{side}_values") for side in _SIDES)
    abs_diff = F.abs(old_share - new_share)
    distance = when(count("number") > 0, F.max(abs_diff)).otherwise(F.sum(abs_diff) / 2)
    distances = (
        value_counts.dropna(subset="text")
        .unionByName(numeric_counts.drop("block"))
        .join(broadcast(totals), "column_name")
        .groupBy("column_name")
        .agg(distance.alias("distance"))
    )
    return totals.drop("old_values", "new_values").join(
        distances, "column_name", "left"
    )


def _values(trials: DataFrame, side: str) -> DataFrame:
    """Convert each compared column to an array of structs with a ``text`` or ``number`` value."""
    text_arrays = {name: array(null_if_empty(name)) for name in CATEGORICAL_COLUMNS}
    text_arrays |= {
        name: distinct_items(coalesce(name, lit(""))) for name in LIST_COLUMNS
    }
    numeric_arrays = {name: array(unix_date(name)) for name in DATE_COLUMNS}
    numeric_arrays["enrollment"] = array("enrollment")

    def to_struct_array(name: str) -> Column:
        def to_struct(value: Column) -> Column:
            text, number = (
                (value, lit(None)) if name in text_arrays else (lit(None), value)
            )
            schema = "struct<column_name: string, text: string, number: int>"
            return struct(lit(name), text, number).cast(schema)

        return transform(
            array_compact((text_arrays | numeric_arrays)[name]), to_struct
        ).alias(name)

    return cast_trial_columns(trials).select(
        lit(side).alias("side"), *map(to_struct_array, COMPARED_COLUMNS)
    )


def _compute_column_totals(trials: DataFrame) -> DataFrame:
    def build_side_aggs(name: str, side: str) -> list[Column]:
        size = when(col("side") == side, F.size(name))
        missing_rate = avg((size == 0).cast("int")).alias(f"{side}_missing")
        return [missing_rate, F.sum(size).alias(f"{side}_values")]

    column_stats = (
        struct(
            lit(name).alias("column_name"),
            *build_side_aggs(name, "old"),
            *build_side_aggs(name, "new"),
        )
        for name in COMPARED_COLUMNS
    )
    return trials.agg(array(*column_stats).alias("columns")).select(inline("columns"))
