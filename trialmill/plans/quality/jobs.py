"""Entry points for the data quality audits."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from trialmill.operators.profiling import profile_text_columns
from trialmill.operators.sampling import stratified_sample
from trialmill.plans.quality import alignment, audits, curation
from trialmill.plans.trials import EXPORT_DATE, deduplicate_trials
from trialmill.sources.tables import TEXT_COLUMNS, read_table, read_trials
from trialmill.storage.scratch import materialize
from trialmill.storage.versioned import get_output_folder


def misaligned_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid categorical values and distinguish shifted fields from misspellings."""
    allowed_values = read_table(spark, data_dir, "allowed_values")
    return alignment.find_invalid_codes(read_trials(spark, data_dir), allowed_values)


def repair_shifted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover enrollment, study type and dates from rows with shifted fields."""
    allowed_values = read_table(spark, data_dir, "allowed_values")
    return alignment.realign_shifted_fields(
        read_trials(spark, data_dir), allowed_values
    )


def conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the enrollment and date formats that cleaning silently converts to null."""
    return audits.conversion_losses(read_trials(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw text column: null, blank, distinct and most frequent values, and lengths."""
    return profile_text_columns(read_trials(spark, data_dir), TEXT_COLUMNS)


def trial_rule_violations(
    spark: SparkSession, data_dir: str, export_day: datetime.date = EXPORT_DATE
) -> DataFrame:
    """List trials that violate consistency rules and would distort the metrics."""
    return audits.find_rule_violations(read_trials(spark, data_dir), export_day)


def duplicate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find studies registered under more than one ID, which inflate every count."""
    return audits.duplicate_registrations(read_trials(spark, data_dir))


def curated_trials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one cleaned row per study, with shifted fields realigned and codes normalised."""
    allowed_values = read_table(spark, data_dir, "allowed_values")
    studies = curation.curate_trials(read_trials(spark, data_dir), allowed_values)
    return get_output_folder(spark, output_dir).publish("curated_trials", studies)


def stratified_trial_sample(
    spark: SparkSession, data_dir: str, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample for manual review, stratified by study type (valid or not)."""
    trials = materialize(deduplicate_trials(read_trials(spark, data_dir), "study_type"))
    return stratified_sample(trials, "study_type", "trial_id", one_in, seed)
