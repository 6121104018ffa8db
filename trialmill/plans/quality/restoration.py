"""Restore all columns of rows with shifted fields.

Fields shift right when a value is split on embedded commas, and left when fields are missing. The
position of the study type gives the offset, but not the column where the shift starts. Each
possible start is therefore scored by how many fields end up in an expected column, and the
highest-scoring alignment is selected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from trialmill.functions.lists import SEPARATOR
from trialmill.functions.text import normalize_text
from trialmill.operators.joins import lookup_join
from trialmill.operators.profiling import cells
from trialmill.plans.quality.alignment import realign_shifted_fields
from trialmill.plans.trials import deduplicate_trials
from trialmill.sources.tables import TEXT_COLUMNS
from trialmill.storage.scratch import materialize

# Columns whose values recur, so correctly aligned rows can supply reference values.
_RECURRING_VALUE_COLUMNS = ("conditions", "sponsor", "collaborators")

# Columns whose values can be identified by a regex.
_COLUMN_PATTERNS = {
    "study_title": r"\S +\S",
    "brief_summary": r"(?s)\A(?=.{80})[^|]*?[.?!](?:\s|\z)",
    "interventions": r"\A *[A-Z_]+:",
    "enrollment": r"\A\s*[+-]?[0-9][0-9.,]*\s*\z",
}

# An extra field that is not a text continuation (no leading space) outweighs one matching hint.
_MISMATCH_PENALTY = 2

_MAX_SHIFT_START_INDEX = TEXT_COLUMNS.index("study_type")


def restore_shifted_records(raw: DataFrame, allowed_values: DataFrame) -> DataFrame:
    """Return one row per trial with realigned fields, plus ``shift`` and ``unrepaired`` columns.

    A row is flagged ``unrepaired`` if different alignments tie for the best score, or if its extra
    fields do not look like continuations of a split value. It then gets the top-scoring alignment
    that moves the fewest fields, which is still correct from the study type onwards. Unrecoverable
    fields are null.
    """
    shifts = materialize(
        realign_shifted_fields(raw, allowed_values).select("trial_id", "shift")
    )
    trials = materialize(deduplicate_trials(raw, *TEXT_COLUMNS))
    aligned = trials.join(shifts, "trial_id", "anti")
    shifted = trials.join(shifts, "trial_id")
    fields = array(*TEXT_COLUMNS).alias("fields")
    shifted = materialize(shifted.select("trial_id", "shift", fields))

    start_indices = sequence(lit(0), _MAX_SHIFT_START_INDEX + least("shift", lit(0)))
    candidates = (
        shifted.join(
            _build_alignment_hints(shifted, aligned, allowed_values), "trial_id"
        )
        .withColumn("start", explode(start_indices))
        .withColumn(
            "surplus", F.slice("fields", col("start") + 1, greatest("shift", lit(0)))
        )
        .withColumn(
            "strays", size(F.filter("surplus", lambda field: ~field.startswith(" ")))
        )
        .withColumn("fit", _count_matching_hints() - _MISMATCH_PENALTY * col("strays"))
        .withColumn("reading", _build_realigned_fields())
    )
    restored = (
        candidates.withColumn("best", F.max("fit").over(Window.partitionBy("trial_id")))
        .filter(col("fit") == col("best"))
        .groupBy("trial_id", "shift")
        .agg(
            max_by("reading", "start").alias("reading"),
            ((F.min("reading") != F.max("reading")) | (F.min("strays") > 0)).alias(
                "unrepaired"
            ),
        )
        .withColumns(
            {name: col("reading")[index] for index, name in enumerate(TEXT_COLUMNS)}
        )
    )
    unchanged = aligned.withColumns({"shift": lit(0), "unrepaired": lit(False)})
    return unchanged.unionByName(restored.drop("reading"))


def _build_alignment_hints(
    shifted: DataFrame, aligned: DataFrame, allowed_values: DataFrame
) -> DataFrame:
    """Collect the position and candidate columns of each recognised field, per shifted trial."""
    value = col("value")
    first_item = normalize_text(substring_index(value, SEPARATOR, 1)).alias("item")
    codes = allowed_values.select("column_name", col("allowed_value").alias("value"))
    known_items = (
        cells(aligned, _RECURRING_VALUE_COLUMNS)
        .unionByName(codes)
        .select("column_name", first_item)
    )
    fields = shifted.select("trial_id", posexplode("fields").alias("place", "value"))
    items = fields.select("trial_id", "place", first_item)
    lookup_keys = items.select("item").filter(col("item") != "").distinct()
    column_lookup = known_items.distinct().join(lookup_keys, "item")
    pattern_matches = array(
        *(
            when(value.rlike(pattern), name)
            for name, pattern in _COLUMN_PATTERNS.items()
        )
    )
    pattern_hints = fields.select(
        "trial_id", "place", explode(pattern_matches).alias("column_name")
    )
    column_index = (
        array_position(lit(list(TEXT_COLUMNS)), col("column_name")) - 1
    ).alias("column")
    return (
        lookup_join(items, column_lookup, ["item"])
        .drop("item")
        .unionByName(pattern_hints.dropna())
        .groupBy("trial_id")
        .agg(collect_list(struct("place", column_index)).alias("hints"))
    )


def _get_source_position(column_index: Column) -> Column:
    """Return a column's source index for a shift from ``start``; null if its field is missing."""
    shifted_index = column_index + col("shift")
    return when(column_index < col("start"), column_index).when(
        shifted_index >= col("start"), shifted_index
    )


def _count_matching_hints() -> Column:
    return size(
        F.filter(
            "hints", lambda hint: _get_source_position(hint["column"]) == hint["place"]
        )
    )


def _build_realigned_fields() -> Column:
    """Realign the row's fields, appending ``surplus`` to the field it was split from."""

    def realign_field(_: Column, column_index: Column) -> Column:
        field = get("fields", _get_source_position(column_index))
        was_split = (column_index == col("start") - 1) & (
            size(array_compact("surplus")) > 0
        )
        return when(was_split, concat_ws(",", field, "surplus")).otherwise(field)

    return transform("fields", realign_field)
