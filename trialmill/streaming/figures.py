"""Streaming aggregations published after each micro-batch. Each returns its latest result."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    sequence,
    to_date,
    when,
)

from trialmill.functions.dates import month_start, partial_date
from trialmill.functions.lists import distinct_items
from trialmill.functions.text import contains_keyword
from trialmill.operators.frequency import get_top_k_per_group
from trialmill.plans.trials import cast_trial_columns, duration, has_status
from trialmill.plans.updates.feed import is_delete
from trialmill.plans.updates.maintenance import IncrementalCounts
from trialmill.storage.versioned import VersionedFolder
from trialmill.streaming.runtime import deduplicate_stream, for_each_batch

_LATE_ARRIVAL_THRESHOLD = datetime.timedelta(hours=24)
_DAYS_PER_WEEK = 7


def type_duration_stats(raw_trials: DataFrame, folder: VersionedFolder) -> DataFrame:
    """Compute trial count, dated trial count and mean duration per study type, deduplicating trials."""
    trials = deduplicate_stream(
        cast_trial_columns(raw_trials).select("trial_id", "study_type", duration()),
        ["trial_id"],
    )
    stats = trials.groupBy("study_type").agg(
        count("*").alias("trial_count"),
        count("duration").alias("dated_trials"),
        avg("duration").alias("mean_duration"),
    )
    return _publish_complete_output(stats, folder, "type_duration_stats")


def track_weekly_activity(updates: DataFrame, folder: VersionedFolder) -> DataFrame:
    """Count updates, deletes, completions and late arrivals in 7-day windows that slide daily.

    The stream aggregates per day. Only the daily totals are exploded into their seven windows.
    """
    flags = {
        "deletions": is_delete(),
        "completed": ~is_delete() & has_status(),
        "late": col("received_at") > col("posted_at") + lit(_LATE_ARRIVAL_THRESHOLD),
    }
    flagged = updates.withColumns({"day": to_date("posted_at"), **flags})
    daily_counts = (
        deduplicate_stream(flagged.select("update_id", "day", *flags), ["update_id"])
        .groupBy("day")
        .agg(
            count("*").alias("updates"), *(count_if(name).alias(name) for name in flags)
        )
    )
    window_starts = sequence(date_sub("day", _DAYS_PER_WEEK - 1), "day")
    return (
        _publish_complete_output(daily_counts, folder, "daily_activity")
        .withColumn("window_start", explode(window_starts))
        .groupBy("window_start")
        .agg(*(F.sum(name).alias(name) for name in ("updates", *flags)))
    )


def track_monthly_top_conditions(
    updates: DataFrame, folder: VersionedFolder, k: int
) -> DataFrame:
    """Track the top k conditions by number of updated trials for each posting month.

    Counts only increase, so the new top k can be computed from the previous top k and the counts
    that changed in the batch. The rest of the state is never read back.
    """
    trial_conditions = updates.filter(~is_delete()).select(
        month_start("posted_at").alias("month"),
        explode(distinct_items("conditions")).alias("condition"),
        "trial_id",
    )
    counts = (
        deduplicate_stream(trial_conditions, trial_conditions.columns)
        .groupBy("month", "condition")
        .agg(count("*").alias("trial_count"))
    )

    def update_top_k(changed_counts: DataFrame) -> None:
        candidates = (
            changed_counts.unionByName(folder.read("leaders").drop("rank"))
            .groupBy("month", "condition")
            .agg(F.max("trial_count").alias("trial_count"))
        )
        folder.publish(
            "leaders",
            get_top_k_per_group(candidates, "month", "condition", "trial_count", k),
        )

    folder.create_missing({"leaders": counts.withColumn("rank", lit(0)).schema})
    for_each_batch(counts, folder, "leaders", update_top_k, "update")
    return folder.read("leaders").select("month", "condition", "rank", "trial_count")


def keyword_trend(
    trials: DataFrame, updates: DataFrame, folder: VersionedFolder, keyword: str
) -> DataFrame:
    """Count completed studies matching a keyword per year, applying updates on top of the export."""
    year = F.year(partial_date(col("completion_date")))
    is_counted = (
        has_status() & contains_keyword("conditions", keyword) & year.isNotNull()
    )
    counts = IncrementalCounts(folder, "keyword_trend", when(is_counted, array(year)))
    counts.start_from(trials)
    for_each_batch(updates, folder, "keyword_trend", counts.apply)
    return counts.read().toDF("year", "study_count")


def _publish_complete_output(
    aggregates: DataFrame, folder: VersionedFolder, name: str
) -> DataFrame:
    folder.create_missing({name: aggregates.schema})
    for_each_batch(
        aggregates, folder, name, lambda batch: folder.publish(name, batch), "complete"
    )
    return folder.read(name)
