"""The registry's tables. Each is a Parquet file or folder ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from trialmill import settings
from trialmill.functions.names import snake_case
from trialmill.storage.filesystem import SharedPath

# The header line of a registry export, in file order.
EXPORT_HEADER = (
    "Trial Id",
    "Study Title",
    "Study Status",
    "Brief Summary",
    "Conditions",
    "Interventions",
    "Sponsor",
    "Collaborators",
    "Enrollment",
    "Funder Type",
    "Study Type",
    "Study Design",
    "Start Date",
    "Completion Date",
)
TRIAL_COLUMNS = tuple(snake_case(name) for name in EXPORT_HEADER)
TEXT_COLUMNS = TRIAL_COLUMNS[1:]

# Trial columns overwritten by an update.
UPDATED_COLUMNS = (
    "study_status",
    "conditions",
    "interventions",
    "sponsor",
    "enrollment",
    "study_type",
    "start_date",
    "completion_date",
)


def build_string_schema(names: tuple[str, ...]) -> str:
    """Build a DDL schema with a string column for each name."""
    return ", ".join(f"`{name}` string" for name in names)


SCHEMAS = {
    "trials": f"trial_id bigint, {build_string_schema(TEXT_COLUMNS)}",
    "export_files": "file_id bigint, file_name string, fetched_at timestamp_ntz, csv_text string",
    "trial_updates": (
        "update_id bigint, trial_id bigint, change_type string, "
        f"posted_at timestamp_ntz, received_at timestamp_ntz, {build_string_schema(UPDATED_COLUMNS)}"
    ),
    "condition_terms": "term_id bigint, term string, synonyms array<string>",
    "term_links": "term_id bigint, broader_id bigint",
    "allowed_values": "column_name string, allowed_value string",
    "watch_keywords": "keyword_id bigint, topic string, keyword string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a registry table with its declared schema."""
    _require_table(spark, data_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export, with unparsed string fields and duplicate and misaligned rows."""
    return read_table(spark, data_dir, "trials")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the updates posted since the export, including duplicate and late-arriving records."""
    return read_table(spark, data_dir, "trial_updates")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a registry table as a stream of its existing files, then new files as they arrive."""
    _require_table(spark, data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    reader = reader.option("maxBytesPerTrigger", settings.BATCH_BYTES.of(spark))
    # A file stream requires a folder or a glob; the brace glob also supports single-file tables.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def _require_table(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if the table is missing, since a stream would treat a mistyped path as empty."""
    if not SharedPath(spark, f"{data_dir}/{name}.parquet").exists():
        raise FileNotFoundError(f"No table {name}.parquet in {data_dir}")
