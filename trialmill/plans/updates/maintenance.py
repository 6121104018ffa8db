"""Incrementally maintained tables. Applying update batches is idempotent and order-independent.

Both tables track the latest update for each trial and keep tombstones for deletes. This prevents
a late-arriving older update from overwriting a trial or restoring a deleted one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from trialmill.operators.changes import UpsertTable, merge_counts
from trialmill.plans.updates.feed import UPDATE_ORDER, to_initial_versions, is_delete
from trialmill.sources.tables import UPDATED_COLUMNS
from trialmill.storage.scratch import materialize, temporary_stages
from trialmill.storage.versioned import VersionedFolder


class MergedTrials:
    """The raw trials table with all updates so far merged in."""

    _table = UpsertTable("trials", ("trial_id",), UPDATE_ORDER)

    def __init__(self, folder: VersionedFolder):
        self._folder = folder

    def start_from(self, trials: DataFrame) -> None:
        """Initialize the table from the export if it does not already exist."""
        if self._table.name not in self._folder.snapshot():
            self._store(
                to_initial_versions(
                    trials, *UPDATED_COLUMNS, lit(False).alias("removed")
                )
            )

    def apply(self, updates: DataFrame) -> None:
        """Upsert a batch of updates. Readers see the previous version until the commit succeeds."""
        is_removed = is_delete().alias("removed")
        self._store(
            updates.select("trial_id", *UPDATED_COLUMNS, is_removed, *UPDATE_ORDER)
        )

    def read(self) -> DataFrame:
        current_trials = self._table.read(self._folder.snapshot()).filter(
            ~col("removed")
        )
        last_update_id = col("update_id").alias("last_update_id")
        return current_trials.select("trial_id", *UPDATED_COLUMNS, last_update_id)

    def _store(self, versions: DataFrame) -> None:
        with self._folder.next_version() as draft:
            self._table.upsert(draft, versions)


class IncrementalCounts:
    """Incrementally maintained ``frequency`` of each ``item`` across the current trials.

    ``items`` is an array expression of the items to count for a raw trial or update. The array is
    stored per trial so that an update can retract exactly that trial's previous contribution.
    """

    def __init__(self, folder: VersionedFolder, name: str, items: Column):
        self._folder = folder
        self._name = name
        self._counted = UpsertTable(f"{name}_by_trial", ("trial_id",), UPDATE_ORDER)
        self._items = items

    def start_from(self, trials: DataFrame) -> None:
        """Initialize the counts from the export if they do not already exist."""
        if self._name in self._folder.snapshot():
            return
        with self._folder.next_version() as draft:
            self._counted.upsert(
                draft, to_initial_versions(trials, self._items.alias("items"))
            )
            draft.replace(
                self._name,
                merge_counts(
                    [_build_count_deltas(self._counted.read(draft), 1)], ["item"]
                ),
            )
            draft.copy(self._name, f"initial_{self._name}")

    @temporary_stages()
    def apply(self, updates: DataFrame) -> None:
        """Update the counts for the trials in this batch and commit the result."""
        items = when(~is_delete(), self._items).alias("items")
        batch = materialize(
            self._counted.latest(updates.select("trial_id", items, *UPDATE_ORDER))
        )
        with self._folder.next_version() as draft:
            old_versions = materialize(
                self._counted.latest(self._counted.read_matching(draft, batch))
            )
            new_versions = self._counted.latest(old_versions.unionByName(batch))
            count_dfs = [
                draft.read(self._name),
                _build_count_deltas(old_versions, -1),
                _build_count_deltas(new_versions, 1),
            ]
            draft.replace(self._name, merge_counts(count_dfs, ["item"]))
            self._counted.upsert(draft, batch)

    def read(self) -> DataFrame:
        return self._folder.read(self._name)

    def read_initial(self) -> DataFrame:
        """Read the counts from the export, before any updates were applied."""
        return self._folder.read(f"initial_{self._name}")


def _build_count_deltas(trials: DataFrame, sign: int) -> DataFrame:
    return trials.select(explode("items").alias("item"), lit(sign).alias("frequency"))
