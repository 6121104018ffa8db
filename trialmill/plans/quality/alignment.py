"""Detect and realign rows with shifted fields using the allowed-values table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    trim,
    upper,
)

from trialmill.operators.changes import get_latest_per_key
from trialmill.operators.profiling import cells
from trialmill.sources.tables import TRIAL_COLUMNS

CODED_COLUMNS = ("study_status", "study_type", "funder_type")

# Column offsets to try, most likely first. Positive values are shifts to the right.
CANDIDATE_SHIFTS = (1, -1, 2, -2, 3, -3)
RECOVERED_COLUMNS = TRIAL_COLUMNS[TRIAL_COLUMNS.index("enrollment") :]


def get_allowed_values(allowed_values: DataFrame, column_name: str) -> DataFrame:
    """Return a column's distinct allowed values, aliased to that column's name."""
    column_values = allowed_values.filter(col("column_name") == column_name)
    return column_values.select(col("allowed_value").alias(column_name)).distinct()


def find_invalid_codes(raw: DataFrame, allowed_values: DataFrame) -> DataFrame:
    """Return each invalid categorical value with its likely cause, frequency and first trial ID.

    The cause is ``spelling`` if only case or leading/trailing spaces differ, ``shifted`` if the
    value is valid for another column, and ``junk`` otherwise.
    """
    codes = allowed_values.select(
        "column_name", col("allowed_value").alias("value")
    ).distinct()
    spelling_lookup = codes.toDF("column_name", "tidied").withColumn(
        "respelt", lit("spelling")
    )
    shifted_lookup = codes.select("value", lit("shifted").alias("elsewhere")).distinct()
    return (
        cells(raw, CODED_COLUMNS, keep=["trial_id"])
        .dropna(subset="value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("frequency"), F.min("trial_id").alias("first_trial_id"))
        .join(codes, ["column_name", "value"], "anti")
        .withColumn("tidied", upper(trim("value")))
        .join(spelling_lookup, ["column_name", "tidied"], "left")
        .join(shifted_lookup, "value", "left")
        .select(
            "column_name",
            col("value").alias("bad_value"),
            coalesce("respelt", "elsewhere", lit("junk")).alias("cause"),
            "frequency",
            "first_trial_id",
        )
    )


def realign_shifted_fields(raw: DataFrame, allowed_values: DataFrame) -> DataFrame:
    """Realign the fields of trials whose study type appears in a nearby column.

    Fields shifted past the end of the record are unrecoverable and returned as null.
    """
    study_types = get_allowed_values(allowed_values, "study_type")
    candidates = [
        struct(
            lit(-rank).alias("preference"),
            lit(shift).alias("shift"),
            *(
                _get_field_at_offset(name, shift).alias(name)
                for name in RECOVERED_COLUMNS
            ),
        )
        for rank, shift in enumerate(CANDIDATE_SHIFTS)
    ]
    valid_candidates = (
        raw.join(study_types, "study_type", "anti")
        .select("trial_id", inline(array(*candidates)))
        .join(study_types, "study_type", "semi")
    )
    best_candidates = get_latest_per_key(valid_candidates, ["trial_id"], ["preference"])
    return best_candidates.select("trial_id", "shift", *RECOVERED_COLUMNS)


def _get_field_at_offset(column_name: str, offset: int) -> Column:
    index = TRIAL_COLUMNS.index(column_name) + offset
    return (
        col(TRIAL_COLUMNS[index])
        if index < len(TRIAL_COLUMNS)
        else lit(None).cast("string")
    )
