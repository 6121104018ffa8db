"""Historical analysis of trial changes in the update feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    lead,
    lit,
    struct,
    to_date,
    when,
    year,
)

from trialmill.functions.dates import month_from_number, month_number
from trialmill.functions.text import normalize_text
from trialmill.operators.changes import get_latest_per_key
from trialmill.operators.quantiles import compute_exact_quantiles, build_histogram
from trialmill.operators.running import collapse_runs
from trialmill.operators.series import forward_fill
from trialmill.plans.trials import cast_trial_columns, deduplicate_trials, has_status
from trialmill.plans.updates.feed import UPDATE_ORDER, is_delete, get_latest_updates

DELETED_STATE = "DELETED"


def build_status_periods(updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 status periods, including deletes. Current periods have no ``valid_to``."""
    state = (
        when(is_delete(), DELETED_STATE).otherwise(col("study_status")).alias("state")
    )
    events = updates.select("trial_id", *UPDATE_ORDER, state).distinct()
    return collapse_runs(events, "trial_id", *UPDATE_ORDER, "state").select(
        "trial_id",
        col("run_no").cast("int").alias("period_no"),
        "state",
        col("began").alias("valid_from"),
        col("ended").alias("valid_to"),
        col("events").alias("updates"),
    )


def count_month_end_statuses(trials: DataFrame, updates: DataFrame) -> DataFrame:
    """Count trials by status at the end of each month covered by the feed.

    Only a trial's latest update in each month is used. It emits +1 for the new status and -1 for
    the previous one. A running sum of these deltas avoids building a registry snapshot per month.
    """
    dated_updates = updates.withColumns(
        {"month": month_number("posted_at"), "present": ~is_delete()}
    )
    first_month, last_month = (
        lit(month).cast("int")
        for month in dated_updates.agg(F.min("month"), F.max("month")).first()
    )
    latest_per_month = get_latest_per_key(
        dated_updates, ["trial_id", "month"], UPDATE_ORDER
    )
    records = latest_per_month.select(
        "trial_id", "month", "study_status", "present"
    ).unionByName(
        deduplicate_trials(trials, "study_status").withColumn("present", lit(True)),
        allowMissingColumns=True,
    )
    trial_window = Window.partitionBy("trial_id").orderBy(asc_nulls_first("month"))

    def build_delta(month: Column, sign: int) -> Column:
        return struct(month.alias("month"), lit(sign).alias("step"))

    deltas = array(
        build_delta(coalesce("month", first_month), 1),
        build_delta(col("replaced_in"), -1),
    )
    running_total = F.sum("net").over(
        Window.partitionBy("study_status").orderBy("month")
    )
    status_counts = (
        records.withColumn("replaced_in", lead("month").over(trial_window))
        .filter("present")
        .select("study_status", inline(deltas))
        .dropna(subset="month")
        .groupBy("month", "study_status")
        .agg(F.sum("step").alias("net"))
        .withColumn("trial_count", running_total)
    )
    return (
        forward_fill(status_counts, "month", ["study_status"], until=last_month)
        .filter(col("trial_count") > 0)
        .select(
            month_from_number(col("month")).alias("month"),
            "study_status",
            "trial_count",
        )
    )


def compute_completion_slippage(trials: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize how the latest updates shifted completion dates, by original due year."""
    due_date = col("due")
    revised_date = col("revised")
    baseline = deduplicate_trials(
        cast_trial_columns(trials), col("completion_date").alias("due")
    )
    latest_updates = get_latest_updates(cast_trial_columns(updates)).filter(
        ~is_delete()
    )
    revisions = latest_updates.select(
        "trial_id", col("completion_date").alias("revised")
    )
    return (
        baseline.join(revisions, "trial_id")
        .filter(due_date.isNotNull() & revised_date.isNotNull())
        .groupBy(year(due_date).alias("due_year"))
        .agg(
            count("*").alias("trial_count"),
            count_if(revised_date > due_date).alias("postponed"),
            count_if(revised_date < due_date).alias("advanced"),
            count_if(year(revised_date) != year(due_date)).alias("moved_year"),
            avg(datediff(revised_date, due_date)).alias("mean_slip_days"),
        )
    )


def compute_reporting_delays(trials: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize, by sponsor, the days from trial completion to the first completion report.

    The sponsor and completion date come from that report. Trials already completed in the export
    are excluded. A report posted before the completion date yields a negative delay.
    """
    first_report = F.min(struct(*UPDATE_ORDER, "sponsor", "completion_date")).alias(
        "report"
    )
    reports = (
        updates.filter(has_status() & ~is_delete())
        .groupBy("trial_id")
        .agg(first_report)
    )
    new_reports = reports.join(
        deduplicate_trials(trials.filter(has_status())), "trial_id", "anti"
    )
    delay = datediff(to_date("posted_at"), "completion_date").alias("delay")
    delays = cast_trial_columns(new_reports.select("report.*")).select(
        normalize_text("sponsor").alias("sponsor"), delay
    )
    histogram = build_histogram(
        delays.filter(col("sponsor") != ""), ["sponsor"], "delay"
    )
    return compute_exact_quantiles(
        histogram, ["sponsor"], "delay", {"median": 0.5, "max": 1.0}
    ).select(
        "sponsor",
        col("value_count").alias("trial_count"),
        col("mean").alias("mean_delay_days"),
        col("median").alias("median_delay_days"),
        col("max").cast("bigint").alias("max_delay_days"),
    )
