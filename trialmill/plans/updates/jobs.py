"""Entry points for update feed jobs. Jobs that persist tables write them to ``output_dir``.

Rerunning a job with the same ``output_dir`` resumes from the stored state.
"""

from pyspark.sql import DataFrame, SparkSession

from trialmill.functions.lists import split_list
from trialmill.plans.updates import consolidation, history
from trialmill.plans.updates.maintenance import MergedTrials, IncrementalCounts
from trialmill.sources.tables import read_table, read_trials, read_updates
from trialmill.storage.versioned import get_output_folder


def merge_trial_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the stored trials table."""
    table = MergedTrials(get_output_folder(spark, output_dir))
    table.start_from(read_trials(spark, data_dir))
    table.apply(read_updates(spark, data_dir))
    return table.read()


def refresh_condition_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh stored condition counts without recounting unchanged trials."""
    folder = get_output_folder(spark, output_dir)
    counts = IncrementalCounts(folder, "condition_counts", split_list("conditions"))
    counts.start_from(read_trials(spark, data_dir))
    counts.apply(read_updates(spark, data_dir))
    initial_counts = counts.read_initial().toDF("condition", "old_frequency")
    current_counts = counts.read().toDF("condition", "new_frequency")
    return initial_counts.join(current_counts, "condition", "full").fillna(0)


def status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store each trial's history of status periods."""
    periods = history.build_status_periods(read_updates(spark, data_dir))
    return get_output_folder(spark, output_dir).publish("status_history", periods)


def status_counts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time trial counts by status as of each month end."""
    updates = read_updates(spark, data_dir)
    return history.count_month_end_statuses(read_trials(spark, data_dir), updates)


def completion_date_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure completion date slippage since the export, by original due year."""
    return history.compute_completion_slippage(
        read_trials(spark, data_dir), read_updates(spark, data_dir)
    )


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the days between trial completion and the first completion report, by sponsor."""
    return history.compute_reporting_delays(
        read_trials(spark, data_dir), read_updates(spark, data_dir)
    )


def consolidate_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a clean registry built from the export, downloads and feed; report metric changes."""
    trials = read_trials(spark, data_dir)
    updates = read_updates(spark, data_dir)
    files = read_table(spark, data_dir, "export_files")
    return consolidation.consolidate(
        trials, files, updates, get_output_folder(spark, output_dir)
    )
