"""End-to-end analysis, from CSV files to a table of metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trialmill.operators.partitioning import union_all
from trialmill.operators.profiling import cells, count_nulls, row_count
from trialmill.plans.analysis.inspection import date_format_conformance
from trialmill.plans.analysis.questions import (
    duration_distribution,
    mean_duration,
    study_type_frequency,
    top_conditions,
    compute_yearly_trend,
)
from trialmill.plans.trials import cast_trial_columns
from trialmill.sources.exports import read_export_text
from trialmill.sources.views import publish_view
from trialmill.storage.scratch import materialize


def analyse_export(
    spark: SparkSession, path: str, view: str = "clean_trials"
) -> DataFrame:
    """Build the report for a CSV file or directory and publish its cleaned rows as a SQL view.

    Columns are resolved by name from each file's header, and extra columns are profiled too. Raises
    ``FileNotFoundError`` if there is nothing at the path, and ``HeaderError`` for a missing column.
    """
    return build_analysis_report(read_export_text(spark, path), view)


def build_analysis_report(raw_df: DataFrame, view: str = "clean_trials") -> DataFrame:
    """Build the report from raw rows and publish the cleaned rows as a SQL view.

    The input is expensive to read, so it is materialized once as Parquet. Each metric, and each
    later query on the view, then reads only the columns it needs.
    """
    raw_df = materialize(raw_df)
    return report(raw_df, publish_view(cast_trial_columns(raw_df), view))


def report(raw_df: DataFrame, trials: DataFrame) -> DataFrame:
    """Return every metric as a row of ``section``, ``label`` and ``value``.

    Date formats are checked on the raw rows. The other metrics describe the same rows after
    cleaning, so the null counts include failed casts.
    """
    null_counts = cells(count_nulls(trials), trials.columns)
    sections = [
        _build_report_section("rows", row_count(raw_df), lit("all"), "row_count"),
        _build_report_section(
            "conformance", date_format_conformance(raw_df), col("column_name"), "pct"
        ),
        _build_report_section("nulls", null_counts, col("column_name"), "value"),
        _build_report_section(
            "types", study_type_frequency(trials), col("study_type"), "frequency"
        ),
        _build_report_section(
            "conditions", top_conditions(trials), col("condition"), "frequency"
        ),
        _build_report_section(
            "mean_duration", mean_duration(trials), lit("months"), "average_duration"
        ),
        _build_report_section(
            "durations", duration_distribution(trials), col("duration"), "frequency"
        ),
        _build_report_section(
            "diabetes",
            compute_yearly_trend(trials, "diabetes"),
            col("year"),
            "study_count",
        ),
    ]
    return union_all(sections)


def _build_report_section(
    name: str, metrics_df: DataFrame, label: Column, value_col: str
) -> DataFrame:
    return metrics_df.select(
        lit(name).alias("section"),
        label.cast("string").alias("label"),
        col(value_col).cast("bigint").alias("value"),
    )
