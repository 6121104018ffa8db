"""Build a curated table that corrects the issues found by the data quality audits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim, upper

from trialmill.plans.quality.alignment import CODED_COLUMNS, get_allowed_values
from trialmill.plans.quality.audits import duplicate_registrations
from trialmill.plans.quality.restoration import restore_shifted_records
from trialmill.plans.trials import cast_trial_columns
from trialmill.sources.tables import TRIAL_COLUMNS
from trialmill.storage.scratch import materialize


def curate_trials(raw: DataFrame, allowed_values: DataFrame) -> DataFrame:
    """Return one cleaned row per study, with shifted fields realigned and only allowed codes.

    Each study keeps its lowest ID, and ``registrations`` counts all its IDs. Realignment runs
    first so that shifted rows are still detected as duplicate registrations. A row is flagged
    ``unrepaired`` if the column where its shift starts is uncertain.
    """
    trials = materialize(restore_shifted_records(raw, allowed_values))
    canonical_id = coalesce("first_trial_id", "trial_id")
    studies = (
        trials.join(duplicate_registrations(trials), "trial_id", "left")
        .filter(col("trial_id") == canonical_id)
        .withColumn("registrations", coalesce("group_size", lit(1)))
    )
    for name in CODED_COLUMNS:
        codes = get_allowed_values(allowed_values, name).toDF("code")
        joined = studies.join(codes, upper(trim(name)) == col("code"), "left")
        studies = joined.withColumn(name, col("code")).drop("code")
    return cast_trial_columns(studies).select(
        *TRIAL_COLUMNS, "shift", "unrepaired", "registrations"
    )
