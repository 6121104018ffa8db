"""Entry points for the streaming jobs.

Each job processes all available data in its input table in micro-batches, then returns its
current result. Its tables and checkpoint are stored in ``output_dir``. Rerun it with the same
directory, on a schedule or after a failure, to resume from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from trialmill.plans.trials import DEFAULT_KEYWORD
from trialmill.sources.tables import read_table, read_trials, stream_table
from trialmill.storage.versioned import get_output_folder
from trialmill.streaming import downloads, figures, moves, tables


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest and clean each CSV download once as it arrives, and return a summary per file name.

    Files are read from ``landing_dir`` if provided, otherwise from the archive table.
    """
    folder = get_output_folder(spark, output_dir)
    if landing_dir:
        records = downloads.ingest_folder(spark, landing_dir, folder)
    else:
        records = downloads.ingest_archive(
            stream_table(spark, data_dir, "export_files"), folder
        )
    has_both_dates = col("start_date").isNotNull() & col("completion_date").isNotNull()
    return records.groupBy("file_name").agg(
        count("*").alias("records"),
        count_if(has_both_dates).alias("with_both_dates"),
        F.max("completion_date").alias("last_completion"),
    )


def stream_current_trials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each updated trial's latest cleaned record by upserting from the feed."""
    updates = stream_table(spark, data_dir, "trial_updates")
    return tables.upsert_latest_versions(updates, get_output_folder(spark, output_dir))


def stream_watchlist_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert when a trial on a watchlist topic is reported as completed."""
    updates = stream_table(spark, data_dir, "trial_updates")
    keywords = read_table(spark, data_dir, "watch_keywords")
    return tables.emit_completion_alerts(
        updates, keywords, get_output_folder(spark, output_dir)
    )


def stream_type_duration_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the trial count and mean duration per study type, ignoring duplicate rows."""
    raw_trials = stream_table(spark, data_dir, "trials")
    return figures.type_duration_stats(raw_trials, get_output_folder(spark, output_dir))


def stream_weekly_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor feed volume, completions, deletes and late arrivals over a 7-day sliding window."""
    updates = stream_table(spark, data_dir, "trial_updates")
    return figures.track_weekly_activity(updates, get_output_folder(spark, output_dir))


def stream_top_conditions_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Track the conditions with the most updated trials in each month of the feed."""
    updates = stream_table(spark, data_dir, "trial_updates")
    return figures.track_monthly_top_conditions(
        updates, get_output_folder(spark, output_dir), k
    )


def stream_diabetes_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keyword: str = DEFAULT_KEYWORD,
) -> DataFrame:
    """Maintain yearly counts of completed diabetes studies as trials are updated or deleted."""
    trials = read_trials(spark, data_dir)
    updates = stream_table(spark, data_dir, "trial_updates")
    return figures.keyword_trend(
        trials, updates, get_output_folder(spark, output_dir), keyword
    )


def stream_status_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count trial status transitions, correcting the counts for late-arriving updates."""
    updates = stream_table(spark, data_dir, "trial_updates")
    return moves.track_status_transitions(updates, get_output_folder(spark, output_dir))
