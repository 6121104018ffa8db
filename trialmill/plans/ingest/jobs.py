"""Entry points for ingestion. Jobs that persist tables write them to ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from trialmill.operators.profiling import infer_types
from trialmill.plans.ingest import downloads, drift, publishing
from trialmill.plans.trials import deduplicate_trials
from trialmill.sources.csv_files import parse_record, split_records
from trialmill.sources.exports import EXPORT_SCHEMA, read_downloads, unpack_archive
from trialmill.sources.tables import TRIAL_COLUMNS, read_table, read_trials
from trialmill.storage.versioned import get_output_folder


def load_registry_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV downloads into one raw table without dropping or splitting records."""
    return read_downloads(spark, unpack_archive(spark, data_dir))


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all its values, and count the values matching each type."""
    records = split_records(read_table(spark, data_dir, "export_files"))
    parsed = records.select(parse_record("record", EXPORT_SCHEMA).alias("fields"))
    return infer_types(parsed.select("fields.*"), TRIAL_COLUMNS)


def quarantine_malformed_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid CSV records, quarantine malformed ones with a reason, and count both per file."""
    files = read_table(spark, data_dir, "export_files")
    return downloads.load_with_quarantine(files, get_output_folder(spark, output_dir))


def download_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trials added or updated by the latest downloads, along with the changed columns."""
    files = read_table(spark, data_dir, "export_files")
    return downloads.detect_trial_changes(read_trials(spark, data_dir), files)


def download_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column distribution drift between the export and the latest downloads."""
    baseline = deduplicate_trials(read_trials(spark, data_dir), *drift.COMPARED_COLUMNS)
    files = read_table(spark, data_dir, "export_files")
    return drift.compute_drift(baseline, downloads.get_latest_records(files))


def publish_clean_trials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned table partitioned by completion year and return its control totals."""
    target = get_output_folder(spark, output_dir)
    published = publishing.publish_by_year(read_trials(spark, data_dir), target)
    return publishing.compute_yearly_control_totals(published)
