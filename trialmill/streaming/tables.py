"""Streaming queries that maintain row-level tables of latest trial versions and alerts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trialmill.operators.changes import UpsertTable
from trialmill.operators.matching import find_keyword_matches
from trialmill.plans.trials import DATE_COLUMNS, cast_trial_columns, has_status
from trialmill.plans.updates.feed import UPDATE_ORDER, is_delete
from trialmill.storage.versioned import VersionedFolder
from trialmill.streaming.runtime import (
    append_exactly_once,
    deduplicate_stream,
    for_each_batch,
)

_CURRENT_TRIALS_TABLE = UpsertTable("current_trials", ("trial_id",), UPDATE_ORDER)
_CURRENT_COLUMNS = (
    "trial_id",
    "update_id",
    "posted_at",
    "study_status",
    "study_type",
    "conditions",
    "enrollment",
    *DATE_COLUMNS,
)


def upsert_latest_versions(updates: DataFrame, folder: VersionedFolder) -> DataFrame:
    """Upsert each trial's latest cleaned version into a table and return the non-deleted trials.

    Deletes are retained as tombstones so that a late-arriving older update cannot undo them.
    """
    versions = cast_trial_columns(updates).select(
        *_CURRENT_COLUMNS, is_delete().alias("removed")
    )

    def upsert(batch: DataFrame) -> None:
        with folder.next_version() as draft:
            _CURRENT_TRIALS_TABLE.upsert(draft, batch)

    folder.create_missing({_CURRENT_TRIALS_TABLE.name: versions.schema})
    for_each_batch(versions, folder, _CURRENT_TRIALS_TABLE.name, upsert)
    return current_trials(folder)


def current_trials(folder: VersionedFolder) -> DataFrame:
    """Read the latest snapshot published by ``upsert_latest_versions``, excluding tombstones."""
    return (
        _CURRENT_TRIALS_TABLE.read(folder.snapshot())
        .filter(~col("removed"))
        .drop("removed")
    )


def emit_completion_alerts(
    updates: DataFrame, keywords: DataFrame, folder: VersionedFolder
) -> DataFrame:
    """Append an alert the first time a trial on a watchlist topic is reported as completed.

    Later updates and deletes do not retract the alert. Returns all alerts emitted so far.
    """
    completions = updates.filter(~is_delete() & has_status()).select(
        "trial_id", "conditions"
    )
    matches = find_keyword_matches(completions, "conditions", keywords).select(
        "trial_id", "topic"
    )
    return append_exactly_once(
        deduplicate_stream(matches, matches.columns), folder, "alerts"
    )
