"""Ordered aggregations for groups too large for a plain window, which uses one task per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from trialmill.storage.scratch import materialize


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    keys: Sequence[str],
    block_col: str,
    order_by: Sequence[str],
    grand_total: str | None = None,
) -> DataFrame:
    """Add an inclusive running total of ``amount`` per key, ordered by block, then ``order_by``.

    ``grand_total`` optionally names an extra column for the total over all rows of the key.

    Blocks are summed in parallel. Each is prefixed with an offset row holding the total of all
    preceding blocks, so only the block totals are shuffled to a single task.
    """
    df = df.withColumns({output_col: amount.cast("bigint"), "_opening": lit(False)})
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy(block_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = (
        df.groupBy(*keys, block_col)
        .agg(F.sum(output_col).alias("_in_block"))
        .select(
            *keys,
            block_col,
            F.sum("_in_block").over(preceding_window).alias(output_col),
            F.sum("_in_block").over(key_window).alias("_in_key"),
            lit(True).alias("_opening"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, block_col)
        .orderBy(desc("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {output_col: F.sum(output_col).over(running_window)}
    if grand_total:
        totals[grand_total] = F.max("_in_key").over(running_window)
    return (
        df.unionByName(block_offsets, allowMissingColumns=True)
        .withColumns(totals)
        .filter(~col("_opening"))
        .drop("_opening", "_in_key")
    )


def collapse_runs(
    events: DataFrame, key: str, time_col: str, tiebreak_col: str, state_col: str
) -> DataFrame:
    """Collapse each key's consecutive events with the same state (null-safe) into one row per run.

    Returns the key, a 1-based ``run_no``, the state, ``began``, the number of ``events``, and the
    next run's start and state as ``ended`` and ``next_state``. Events must be deduplicated.

    Events are range-partitioned evenly, so a key may span partitions. Runs are computed within
    each partition, then merged across partition boundaries.
    """
    partial_runs = materialize(
        _compute_partial_runs(events, key, time_col, tiebreak_col, state_col)
    )
    # Safe to broadcast: at most two boundary rows per partition, regardless of the event count.
    boundaries = broadcast(_compute_range_boundaries(partial_runs, key))
    run_no = col("piece_no") + coalesce("runs_before", lit(0))
    next_head = coalesce("next_head", "next_range_head")
    return (
        partial_runs.join(boundaries, [key, "range_no"], "left")
        .groupBy(key, run_no.alias("run_no"), col("head.state").alias(state_col))
        .agg(
            F.min("head.time").alias("began"),
            F.sum("events").alias("events"),
            max_by(next_head, "range_no").alias("following"),
        )
        .withColumns(
            {"ended": col("following.time"), "next_state": col("following.state")}
        )
        .drop("following")
    )


def _compute_partial_runs(
    events: DataFrame, key: str, time_col: str, tiebreak_col: str, state_col: str
) -> DataFrame:
    """Return per-partition runs with their first event (``head``), length and ``next_head``."""
    range_window = Window.partitionBy("range_no", key)
    event_window = range_window.orderBy(time_col, tiebreak_col)
    is_same_state = col(state_col).eqNullSafe(lag(state_col).over(event_window))
    is_run_start = (row_number().over(event_window) == 1) | ~is_same_state
    return (
        events.repartitionByRange(key, time_col, tiebreak_col)
        .withColumn("range_no", spark_partition_id())
        .withColumn("opens", is_run_start.cast("int"))
        .withColumn("piece_no", F.sum("opens").over(event_window))
        .groupBy("range_no", key, "piece_no", col(state_col).alias("state"))
        .agg(F.min(time_col).alias("time"), count("*").alias("events"))
        .select(
            "range_no", key, "piece_no", "events", struct("time", "state").alias("head")
        )
        .withColumn("next_head", lead("head").over(range_window.orderBy("piece_no")))
    )


def _compute_range_boundaries(partial_runs: DataFrame, key: str) -> DataFrame:
    """Return the run number offset and next range's head for each range's first and last key."""
    boundary_keys = (
        partial_runs.groupBy("range_no")
        .agg(array(F.min(key), F.max(key)).alias("keys"))
        .select("range_no", explode("keys").alias(key))
    )
    key_window = Window.partitionBy(key).orderBy("range_no")
    prev_head = lag("last_head").over(key_window)
    continues_run = prev_head.isNotNull() & prev_head["state"].eqNullSafe(
        col("first_head.state")
    )
    new_run_count = col("pieces") - col("continues")
    return (
        partial_runs.join(broadcast(boundary_keys), ["range_no", key], "semi")
        .groupBy(key, "range_no")
        .agg(
            count("*").alias("pieces"),
            min_by("head", "piece_no").alias("first_head"),
            max_by("head", "piece_no").alias("last_head"),
        )
        .withColumn("continues", continues_run.cast("int"))
        .select(
            key,
            "range_no",
            (F.sum(new_run_count).over(key_window) - col("pieces")).alias(
                "runs_before"
            ),
            lead("first_head").over(key_window).alias("next_range_head"),
        )
    )
