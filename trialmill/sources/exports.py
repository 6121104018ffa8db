"""Registry exports: CSV files in a folder, or the same files archived as rows of a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trialmill.functions.numbers import identifier
from trialmill.sources import csv_files
from trialmill.sources.tables import (
    EXPORT_HEADER,
    TRIAL_COLUMNS,
    read_table,
    build_string_schema,
)
from trialmill.storage.scratch import new_scratch_path

# Read every field as a string, because any of them may contain malformed values.
EXPORT_SCHEMA = build_string_schema(TRIAL_COLUMNS)

ANALYSED_COLUMNS = (
    "study_status",
    "conditions",
    "interventions",
    "enrollment",
    "study_type",
    "start_date",
    "completion_date",
)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, folder or glob into a raw trials table, resolving columns by header name.

    Column order may vary by file, and extra columns are kept. Raises ``FileNotFoundError`` if there
    are no files at the path, and ``HeaderError`` if a file lacks a column required for analysis.
    """
    return with_numeric_id(read_export_text(spark, path))


def read_export_text(spark: SparkSession, path: str) -> DataFrame:
    """Read like ``read_export``, but keep ``trial_id`` as a raw string."""
    return csv_files.read_by_header(spark, path, ANALYSED_COLUMNS)


def read_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Read files known to use the standard registry layout, by column position in a single scan."""
    return with_numeric_id(read_downloads_text(spark, path))


def read_downloads_text(spark: SparkSession, path: str) -> DataFrame:
    """Read like ``read_downloads``, but keep ``trial_id`` as a raw string."""
    df = csv_files.read_csv(spark, path, build_string_schema(EXPORT_HEADER))
    return csv_files.with_snake_case_names(df)


def with_trial_fields(records: DataFrame) -> DataFrame:
    """Add the raw trial columns parsed from ``record``. Malformed IDs become null."""
    parsed = records.withColumn(
        "fields", csv_files.parse_record("record", EXPORT_SCHEMA)
    )
    return with_numeric_id(parsed.select(*records.columns, "fields.*"))


def unpack_archive(spark: SparkSession, data_dir: str) -> str:
    """Write the archived downloads as CSV files to a new temporary folder and return its path."""
    output_dir = new_scratch_path(spark, "downloads")
    archive = read_table(spark, data_dir, "export_files")
    csv_files.write_files(archive, "file_id", EXPORT_HEADER, output_dir)
    return output_dir


def with_numeric_id(df: DataFrame) -> DataFrame:
    """Parse ``trial_id`` as a number if the column exists. Malformed IDs become null."""
    if "trial_id" not in df.columns:
        return df
    return df.withColumn("trial_id", identifier(col("trial_id")))
