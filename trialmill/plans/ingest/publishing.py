"""Publish the cleaned table so downstream queries do not need to re-read and clean the export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, year

from trialmill.plans.trials import cast_trial_columns
from trialmill.storage.versioned import VersionedFolder

TABLE_NAME = "clean_trials"


class RowCountMismatch(RuntimeError):
    """Raised when the written row count does not match the input row count."""


def publish_by_year(raw_trials: DataFrame, target: VersionedFolder) -> DataFrame:
    """Clean and write all rows partitioned by completion year, including a null-year partition.

    The table is published only after its row count is validated. Returns the written table.
    """
    cleaned = cast_trial_columns(raw_trials).withColumn(
        "completion_year", year("completion_date")
    )
    with target.next_version() as draft:
        # Rebalance to coalesce small partitions into few files and split large ones across tasks.
        draft.replace(
            TABLE_NAME,
            cleaned.hint("rebalance", "completion_year"),
            ["completion_year"],
        )
        written = draft.read(TABLE_NAME)
        expected = raw_trials.count()
        actual = written.count()
        if actual != expected:
            raise RowCountMismatch(
                f"Stored {actual} of {expected} rows; nothing was published"
            )
    return written


def compute_yearly_control_totals(published: DataFrame) -> DataFrame:
    """Compute control totals per completion year for the published table."""
    return published.groupBy("completion_year").agg(
        count("*").alias("row_count"),
        count_distinct("trial_id").alias("trial_count"),
        F.sum("enrollment").alias("enrollment_sum"),
        F.min("start_date").alias("first_start"),
    )
