"""Entry points of the core analysis."""

from pyspark.sql import DataFrame, SparkSession

from trialmill.operators.profiling import count_nulls
from trialmill.plans.analysis import inspection, questions, views
from trialmill.plans.analysis.report import build_analysis_report
from trialmill.plans.trials import COMPLETED, DEFAULT_KEYWORD, cast_trial_columns
from trialmill.sources.exports import read_downloads, unpack_archive
from trialmill.sources.tables import read_trials


def registry_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis on the archived CSV downloads and return one row per metric."""
    return build_analysis_report(read_downloads(spark, unpack_archive(spark, data_dir)))


def clean_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast enrollment and both date columns, keeping every row and every other column."""
    return cast_trial_columns(read_trials(spark, data_dir))


def date_format_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the start and completion dates that match an accepted format."""
    return inspection.date_format_conformance(read_trials(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's nulls after cleaning, including failed casts."""
    return count_nulls(clean_trials(spark, data_dir))


def study_type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every study type with its row count, most frequent first."""
    return questions.study_type_frequency(read_trials(spark, data_dir))


def top_conditions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the most frequent conditions, without normalising their spelling."""
    return questions.top_conditions(read_trials(spark, data_dir), k)


def mean_trial_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean trial duration in whole months over the rows with both dates."""
    return questions.mean_duration(clean_trials(spark, data_dir))


def duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per trial duration, longest first, to show the long tail."""
    return questions.duration_distribution(clean_trials(spark, data_dir))


def completed_diabetes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed diabetes studies per completion year, latest year first."""
    return yearly_condition_trend(spark, data_dir, "diabetes", COMPLETED)


def yearly_condition_trend(
    spark: SparkSession,
    data_dir: str,
    keyword: str = DEFAULT_KEYWORD,
    status: str = COMPLETED,
) -> DataFrame:
    """Count the studies with the given status and condition keyword per completion year."""
    return questions.compute_yearly_trend(
        clean_trials(spark, data_dir), keyword, status
    )


def publish_analysis_views(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> DataFrame:
    """Publish the cleaned table and its derived SQL views, and return each view's row count."""
    return views.count_view_rows(
        spark, views.publish_views(read_trials(spark, data_dir), prefix)
    )


def preview_trials(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Show the first trials with raw and cast values side by side for manual inspection."""
    return inspection.compare_raw_and_clean(
        inspection.get_first_trials(read_trials(spark, data_dir), count)
    )


def trial_list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the condition and intervention lists into one row per item for use in joins."""
    return inspection.explode_list_items(read_trials(spark, data_dir))


def trial_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute and signed duration in whole months of each trial with both dates."""
    return inspection.compute_trial_durations(read_trials(spark, data_dir))


def find_trials_by_keyword(
    spark: SparkSession,
    data_dir: str,
    keyword: str = DEFAULT_KEYWORD,
    status: str = COMPLETED,
) -> DataFrame:
    """List the trials with the given status and condition keyword, and the matching conditions."""
    return inspection.find_trials_with_keyword(
        clean_trials(spark, data_dir), keyword, status
    )


def filled_counts_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each analysed column's non-null values per status, to show what null filters drop."""
    return inspection.count_non_null_values(
        clean_trials(spark, data_dir), "study_status"
    )
