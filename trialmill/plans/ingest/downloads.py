"""Validate downloaded CSV files, provided as rows with ``file_id`` and ``csv_text`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    regexp_extract,
    when,
)

from trialmill.operators.changes import get_latest_per_key
from trialmill.plans.trials import deduplicate_trials
from trialmill.sources.csv_files import count_fields, split_records
from trialmill.sources.exports import with_trial_fields
from trialmill.sources.tables import TEXT_COLUMNS, TRIAL_COLUMNS
from trialmill.storage.versioned import VersionedFolder

ACCEPTED = "accepted"
REJECTION_REASONS = ("too_few", "too_many", "bad_id")

_PROVENANCE_COLUMNS = ("file_id", "file_name", "position")
_LEADING_ID_PATTERN = r'\A("?)([0-9]{1,18})\1,'


def validate_records(files: DataFrame) -> DataFrame:
    """Split files into raw records with an ``outcome``: accepted or the first failed check."""
    outcome = (
        when(col("fields") < len(TRIAL_COLUMNS), "too_few")
        .when(col("fields") > len(TRIAL_COLUMNS), "too_many")
        .when(~col("record").rlike(_LEADING_ID_PATTERN), "bad_id")
        .otherwise(ACCEPTED)
    )
    records = split_records(files).withColumn("fields", count_fields("record"))
    return records.withColumn("outcome", outcome).drop("fields")


def load_with_quarantine(files: DataFrame, target: VersionedFolder) -> DataFrame:
    """Publish the ``records`` table partitioned by ``outcome`` and return per-file counts.

    Each file is split, validated and written once. Counts are computed from the written table;
    files with no records have zero counts.
    """
    with target.next_version() as draft:
        draft.replace(
            "records", parse_and_validate_records(files), partition_by=["outcome"]
        )
    outcomes = draft.read("records").select("file_id", "outcome")
    all_file_outcomes = outcomes.unionByName(
        files.select("file_id"), allowMissingColumns=True
    )
    return all_file_outcomes.groupBy("file_id").agg(
        count("outcome").alias("records"),
        *(
            count_if(col("outcome") == outcome).alias(outcome)
            for outcome in (ACCEPTED, *REJECTION_REASONS)
        ),
    )


def parse_and_validate_records(files: DataFrame) -> DataFrame:
    """Return each record's provenance, outcome and parsed fields, plus raw text if rejected."""
    parsed = with_trial_fields(
        validate_records(files.select("file_id", "file_name", "csv_text"))
    )
    return parsed.withColumn("record", when(col("outcome") != ACCEPTED, col("record")))


def read_accepted_records(folder: VersionedFolder) -> DataFrame:
    """Read accepted records from the latest load, with their source file and position."""
    accepted = folder.read("records").filter(col("outcome") == ACCEPTED)
    return accepted.select(*_PROVENANCE_COLUMNS, *TRIAL_COLUMNS)


def read_quarantined_records(folder: VersionedFolder) -> DataFrame:
    """Read rejected records with their source file, position, ``reason`` and raw text."""
    rejected = folder.read("records").filter(col("outcome") != ACCEPTED)
    return rejected.select(
        *_PROVENANCE_COLUMNS, col("outcome").alias("reason"), "record"
    )


def get_latest_records(files: DataFrame) -> DataFrame:
    """Return the latest accepted record for each trial, with its ``fetched_at`` timestamp.

    Records are ordered by ``fetched_at``, with ties broken by file ID and position.
    """
    accepted = validate_records(files).filter(col("outcome") == ACCEPTED)
    # Extract only the ID before deduplicating, so superseded records are never parsed.
    leading_id = regexp_extract("record", _LEADING_ID_PATTERN, 2).try_cast("bigint")
    keyed_records = accepted.withColumn("id", leading_id)
    latest = get_latest_per_key(
        keyed_records, ["id"], ["fetched_at", "file_id", "position"]
    )
    parsed = with_trial_fields(latest.select("id", "fetched_at", "record"))
    return parsed.select(col("id").alias("trial_id"), *TEXT_COLUMNS, "fetched_at")


def detect_trial_changes(trials: DataFrame, files: DataFrame) -> DataFrame:
    """Return trials whose latest accepted record is new or differs from the existing raw row.

    CSV cannot distinguish nulls from empty strings, so they are treated as equal.
    """
    downloaded = (
        get_latest_records(files)
        .withColumnRenamed("trial_id", "id")
        .alias("downloaded")
    )
    loaded = deduplicate_trials(trials, *TEXT_COLUMNS).alias("loaded")

    def has_changed(name: str) -> Column:
        new, old = (
            coalesce(f"{side}.{name}", lit("")) for side in ("downloaded", "loaded")
        )
        return new != old

    is_existing = col("loaded.trial_id").isNotNull()
    changed_columns = concat_ws(
        ",", *(when(has_changed(name), name) for name in TEXT_COLUMNS)
    )
    diff = downloaded.join(loaded, col("id") == col("loaded.trial_id"), "left").select(
        col("id").alias("trial_id"),
        when(is_existing, "changed").otherwise("new").alias("change"),
        when(is_existing, changed_columns).alias("changed_columns"),
    )
    return diff.filter(~col("changed_columns").eqNullSafe(""))
