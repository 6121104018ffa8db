"""Audits for failed type conversions, rule violations and duplicate registrations."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    octet_length,
    trim,
    when,
)

from trialmill.functions.text import fingerprint, shape, normalize_and_collapse_spaces
from trialmill.operators.joins import lookup_join
from trialmill.operators.profiling import cells
from trialmill.plans.trials import (
    COLUMN_CONVERTERS,
    cast_trial_columns,
    deduplicate_trials,
    has_status,
    has_valid_date_range,
)
from trialmill.storage.scratch import materialize


def conversion_losses(raw: DataFrame) -> DataFrame:
    """Summarise raw values that become null when cast, grouped by column and format pattern."""
    failed_casts = raw.select(
        *(
            when(convert(col(name)).isNull(), col(name)).alias(name)
            for name, convert in COLUMN_CONVERTERS.items()
        )
    )
    return (
        cells(failed_casts, failed_casts.columns)
        .dropna(subset="value")
        .groupBy("column_name", shape("value").alias("shape"))
        .agg(
            count("*").alias("lost_rows"),
            count_distinct("value").alias("distinct_values"),
            F.min("value").alias("example"),
        )
    )


def find_rule_violations(raw: DataFrame, export_date: datetime.date) -> DataFrame:
    """Return one row per trial and violated rule. Comparisons with null are not violations."""
    completion_date = col("completion_date")
    rules = {
        "reversed_dates": ~has_valid_date_range(),
        "completed_without_date": has_status() & completion_date.isNull(),
        "completed_in_future": has_status() & (completion_date > export_date),
        "negative_enrollment": col("enrollment") < 0,
        "no_conditions": col("conditions").isNull() | ~col("conditions").rlike("[^ |]"),
    }
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    rule_results = cast_trial_columns(raw).select(
        "trial_id", explode(violations).alias("rule")
    )
    return rule_results.dropna(subset="rule").distinct()


def duplicate_registrations(raw: DataFrame) -> DataFrame:
    """Find trials that share a title, sponsor and start date, ignoring case and spacing."""
    title = col("study_title")
    sponsor = col("sponsor")
    normalized_trials = (
        cast_trial_columns(raw)
        .filter(
            (trim(title) != "") & (trim(sponsor) != "") & col("start_date").isNotNull()
        )
        .withColumns(
            {
                "study_title": normalize_and_collapse_spaces(title),
                "sponsor": normalize_and_collapse_spaces(sponsor),
            }
        )
    )
    # Length-prefix the title so the key is unambiguous even if the title contains the delimiter.
    study_key = fingerprint(
        concat_ws(":", "start_date", octet_length(title), title, sponsor)
    )
    studies = materialize(
        deduplicate_trials(normalized_trials, study_key.alias("study"))
    )
    duplicate_groups = (
        studies.groupBy("study")
        .agg(F.min("trial_id").alias("first_trial_id"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    return lookup_join(studies, duplicate_groups, ["study"]).drop("study")
