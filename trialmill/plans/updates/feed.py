"""Ordering and delete semantics of the update feed.

Each update is a full-record upsert or a delete. The latest update is determined by posting time,
then update ID, regardless of arrival order. A trial's exported row precedes all its updates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from trialmill.operators.changes import get_latest_per_key
from trialmill.plans.trials import deduplicate_trials

UPDATE_ORDER = ("posted_at", "update_id")


def is_delete() -> Column:
    return col("change_type") == "DELETE"


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each trial, including deletes."""
    return get_latest_per_key(updates, ["trial_id"], UPDATE_ORDER)


def to_initial_versions(trials: DataFrame, *columns: Column | str) -> DataFrame:
    """Return exported trials with null ``posted_at`` and ``update_id`` so updates override them."""
    return deduplicate_trials(trials, *columns).withColumns(
        {
            "posted_at": lit(None).cast("timestamp_ntz"),
            "update_id": lit(None).cast("bigint"),
        }
    )
