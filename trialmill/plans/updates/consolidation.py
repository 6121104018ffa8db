"""Merge the export, later downloads and the update feed into a current registry snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from trialmill.plans.analysis.report import report
from trialmill.plans.ingest.downloads import get_latest_records
from trialmill.plans.trials import cast_trial_columns, deduplicate_trials
from trialmill.plans.updates.feed import is_delete, get_latest_updates
from trialmill.sources.tables import TEXT_COLUMNS, UPDATED_COLUMNS
from trialmill.storage.scratch import materialize
from trialmill.storage.versioned import VersionedFolder


def consolidate(
    trials: DataFrame, files: DataFrame, updates: DataFrame, folder: VersionedFolder
) -> DataFrame:
    """Publish the cleaned ``registry`` and return each report metric before and after the merge.

    A metric missing from one report, such as a condition outside its top ten, is null on that side.
    """
    exported = materialize(deduplicate_trials(trials, *TEXT_COLUMNS))
    current = materialize(
        current_trials(exported, get_latest_records(files), get_latest_updates(updates))
    )
    old_report = report(exported, cast_trial_columns(exported)).withColumnRenamed(
        "value", "old_value"
    )
    new_report = report(
        current, folder.publish("registry", cast_trial_columns(current))
    )
    combined = old_report.unionByName(
        new_report.withColumnRenamed("value", "new_value"), allowMissingColumns=True
    )
    value_aggs = (F.max(name).alias(name) for name in ("old_value", "new_value"))
    return combined.groupBy("section", "label").agg(*value_aggs)


def current_trials(
    exported: DataFrame, downloaded: DataFrame, updated: DataFrame
) -> DataFrame:
    """Select each column from the latest source that has it. Inputs must have one row per trial.

    The export is the oldest source, and an update takes precedence over a download with the same
    timestamp. Trials whose latest version is a delete are excluded.
    """
    has_update = isnotnull("posted_at")
    has_download = isnotnull("fetched_at")
    update_is_latest = has_update & (
        ~has_download | (col("posted_at") >= col("fetched_at"))
    )

    def get_latest_value(name: str) -> Column:
        value = when(has_download, col(f"download.{name}")).otherwise(
            col(f"export.{name}")
        )
        if name in UPDATED_COLUMNS:
            value = when(update_is_latest, col(f"update.{name}")).otherwise(value)
        return value.alias(name)

    return (
        exported.alias("export")
        .join(downloaded.alias("download"), "trial_id", "full")
        .join(updated.alias("update"), "trial_id", "full")
        .filter(~(update_is_latest & is_delete()))
        .select("trial_id", *map(get_latest_value, TEXT_COLUMNS))
    )
