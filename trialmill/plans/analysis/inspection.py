"""Data quality checks for inspecting raw rows and the effects of cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    count_if,
    posexplode,
    year,
)

from trialmill.functions.dates import (
    FULL_DATE_PATTERN,
    MONTH_DATE_PATTERN,
    is_month_only,
    whole_months,
)
from trialmill.functions.lists import SEPARATOR, split_list
from trialmill.functions.text import contains_keyword
from trialmill.operators.profiling import conformance
from trialmill.plans.analysis.questions import filter_by_keyword_and_status
from trialmill.plans.trials import (
    DATE_COLUMNS,
    cast_trial_columns,
    duration,
    deduplicate_trials,
)

DATE_PATTERNS = {"full_dates": FULL_DATE_PATTERN, "month_dates": MONTH_DATE_PATTERN}
LIST_COLUMNS = ("conditions", "interventions")

_RAW_COLUMN_ALIASES = {
    "enrollment": "raw_enrollment",
    "start_date": "raw_start",
    "completion_date": "raw_completion",
}


def date_format_conformance(raw_df: DataFrame) -> DataFrame:
    """Count the values per date column that match an accepted format, even if not valid dates."""
    return conformance(raw_df, DATE_COLUMNS, DATE_PATTERNS)


def get_first_trials(df: DataFrame, limit: int) -> DataFrame:
    """Return the deduplicated trials with the lowest IDs. Only IDs are shuffled to find them."""
    ids = df.select("trial_id").distinct().orderBy("trial_id").limit(limit)
    max_id = ids.agg(F.max("trial_id")).scalar()
    first_trials = df.filter(col("trial_id") <= max_id).dropDuplicates(["trial_id"])
    return first_trials.orderBy("trial_id").limit(limit)


def compare_raw_and_clean(raw_df: DataFrame) -> DataFrame:
    """Return both list columns, and each cast value alongside its raw string."""
    comparison_df = cast_trial_columns(
        raw_df.withColumns(
            {alias: col(name) for name, alias in _RAW_COLUMN_ALIASES.items()}
        )
    )
    paired_cols = [
        column
        for name, alias in _RAW_COLUMN_ALIASES.items()
        for column in (alias, name)
    ]
    return comparison_df.select("trial_id", *LIST_COLUMNS, *paired_cols)


def explode_list_items(raw_df: DataFrame) -> DataFrame:
    """Explode to one row per trial, list and position, from which each list can be rebuilt."""
    return (
        deduplicate_trials(raw_df, *LIST_COLUMNS)
        .unpivot("trial_id", list(LIST_COLUMNS), "list_name", "text")
        .withColumn("list_size", array_size(split_list("text")))
        .select("*", posexplode(split_list("text")).alias("index", "item"))
        .withColumn("position", col("index") + 1)
        .select("trial_id", "list_name", "position", "item", "list_size")
    )


def compute_trial_durations(raw_df: DataFrame) -> DataFrame:
    """Compute absolute and signed durations for trials with both dates, flagging imputed days."""
    is_day_imputed = is_month_only("start_date") | is_month_only("completion_date")
    trials = cast_trial_columns(raw_df.withColumn("day_assumed", is_day_imputed))
    dated_trials = deduplicate_trials(trials, *DATE_COLUMNS, "day_assumed").dropna(
        subset=DATE_COLUMNS
    )
    return dated_trials.select(
        "trial_id",
        *DATE_COLUMNS,
        duration(),
        whole_months(*DATE_COLUMNS).alias("signed_months"),
        "day_assumed",
    )


def find_trials_with_keyword(trials: DataFrame, keyword: str, status: str) -> DataFrame:
    """Return the cleaned trials counted in a yearly trend, each with its matching conditions."""
    matching_trials = filter_by_keyword_and_status(trials, keyword, status).dropna(
        subset="completion_date"
    )
    matching_conditions = F.filter(
        split_list("conditions"), lambda item: contains_keyword(item, keyword)
    )
    return deduplicate_trials(matching_trials, "conditions", *DATE_COLUMNS).select(
        "trial_id",
        "conditions",
        array_join(matching_conditions, SEPARATOR).alias("matched"),
        *DATE_COLUMNS,
        year("completion_date").alias("year"),
    )


def count_non_null_values(trials: DataFrame, group_col: str) -> DataFrame:
    """Count the non-null values per group in each cleaned column that the analysis needs."""
    has_both_dates = col("start_date").isNotNull() & col("completion_date").isNotNull()
    return trials.groupBy(group_col).agg(
        count("*").alias("row_count"),
        count("conditions").alias("with_conditions"),
        count("interventions").alias("with_interventions"),
        count("enrollment").alias("with_enrollment"),
        count("start_date").alias("with_start"),
        count("completion_date").alias("with_completion"),
        count_if(has_both_dates).alias("with_both_dates"),
    )
