"""Count occurrences and distinct trials for each status transition, in posting order.

A late update can fall between any two others, so the full status history is retained. It is stored
in a table because a frequently updated trial would outgrow a single state value. Each batch
reprocesses a trial's history only from the last update before its earliest new one: it retracts
the transitions in that range and recounts them with the new updates included.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct
from pyspark.sql.types import StructType

from trialmill.operators.changes import UpsertTable, merge_counts, get_latest_per_key
from trialmill.operators.joins import lookup_join
from trialmill.operators.running import collapse_runs
from trialmill.plans.updates.feed import UPDATE_ORDER, is_delete
from trialmill.storage.scratch import materialize
from trialmill.storage.versioned import Draft, VersionedFolder
from trialmill.streaming.runtime import for_each_batch

_TRANSITION_COLUMNS = ("from_status", "to_status")
_STATUS_HISTORY_TABLE = UpsertTable(
    "reported_statuses", ("trial_id", *UPDATE_ORDER), UPDATE_ORDER
)
_TRIAL_TRANSITIONS_TABLE = UpsertTable(
    "moves_by_trial", ("trial_id", *_TRANSITION_COLUMNS), ("revision",)
)
_TRANSITION_COUNTS_SCHEMA = "from_status string, to_status string, changes bigint"


def track_status_transitions(updates: DataFrame, folder: VersionedFolder) -> DataFrame:
    """Maintain the ``moves`` table from an update stream and return its latest published version."""
    statuses = updates.filter(~is_delete() & col("study_status").isNotNull())
    statuses = statuses.select(*_STATUS_HISTORY_TABLE.keys, "study_status")

    def update_transition_counts(batch: DataFrame) -> None:
        new_updates = materialize(batch.distinct())
        with folder.next_version() as draft:
            _apply_transition_deltas(
                draft,
                materialize(
                    _compute_transition_deltas(
                        _read_affected_history(draft, new_updates), new_updates
                    )
                ),
            )
            _STATUS_HISTORY_TABLE.upsert(draft, new_updates)

    folder.create_missing(
        {
            _STATUS_HISTORY_TABLE.name: statuses.schema,
            _TRIAL_TRANSITIONS_TABLE.name: StructType.fromDDL(
                f"trial_id bigint, {_TRANSITION_COUNTS_SCHEMA}, revision bigint"
            ),
            "moves": StructType.fromDDL(
                f"{_TRANSITION_COUNTS_SCHEMA}, trial_count bigint"
            ),
        }
    )
    for_each_batch(statuses, folder, "moves", update_transition_counts)
    return folder.read("moves")


def _read_affected_history(draft: Draft, new_updates: DataFrame) -> DataFrame:
    """Read each affected trial's history, starting at the last update before its earliest new one."""
    earliest = new_updates.groupBy("trial_id").agg(F.min("posted_at").alias("since"))
    history = lookup_join(
        _STATUS_HISTORY_TABLE.read_matching(draft, new_updates), earliest, ["trial_id"]
    )
    is_earlier = col("posted_at") < col("since")
    preceding = get_latest_per_key(
        history.filter(is_earlier), ["trial_id"], UPDATE_ORDER
    )
    return history.filter(~is_earlier).unionByName(preceding).drop("since")


def _compute_transition_deltas(
    affected_history: DataFrame, new_updates: DataFrame
) -> DataFrame:
    """Compute the count delta (``net``) that the new updates cause per trial and transition."""
    # Key the old history (sign -1) and the new history (sign +1) separately so one sort covers both.
    signed_history = affected_history.withColumn("sign", explode(lit([-1, 1])))
    signed_history = signed_history.unionByName(
        new_updates.withColumn("sign", lit(1))
    ).distinct()
    keyed = signed_history.withColumn("reading", struct("trial_id", "sign"))
    runs = collapse_runs(keyed, "reading", *UPDATE_ORDER, "study_status")
    transitions = runs.dropna(subset="next_state")
    grouped = transitions.groupBy("reading.trial_id", "study_status", "next_state")
    return (
        grouped.agg(F.sum("reading.sign"))
        .toDF(*_TRIAL_TRANSITIONS_TABLE.keys, "net")
        .filter(col("net") != 0)
    )


def _apply_transition_deltas(draft: Draft, deltas: DataFrame) -> None:
    """Apply the deltas to the per-trial transition counts and the overall totals."""
    stored_counts = _TRIAL_TRANSITIONS_TABLE.latest(
        _TRIAL_TRANSITIONS_TABLE.read_matching(draft, deltas)
    )
    counts_with_deltas = materialize(
        deltas.join(stored_counts, list(_TRIAL_TRANSITIONS_TABLE.keys), "left").fillna(
            0
        )
    )
    old_count = col("changes")
    new_count = col("changes") + col("net")
    trial_count_delta = (new_count > 0).cast("bigint") - (old_count > 0).cast("bigint")
    total_deltas = counts_with_deltas.select(
        *_TRANSITION_COLUMNS,
        col("net").alias("changes"),
        trial_count_delta.alias("trial_count"),
    )
    draft.replace(
        "moves", merge_counts([draft.read("moves"), total_deltas], _TRANSITION_COLUMNS)
    )
    updated_counts = counts_with_deltas.withColumns(
        {"changes": new_count, "revision": col("revision") + 1}
    )
    _TRIAL_TRANSITIONS_TABLE.upsert(draft, updated_counts.drop("net"))
