"""Entry points for individual steps: reading, filtering, casting, aggregating and sorting.

Use these to debug a metric by inspecting its intermediate values across the whole table. Conversion
steps return the result alongside its input. Duplicate rows are retained.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    concat,
    create_map,
    desc,
    element_at,
    isnull,
    length,
    lit,
    when,
)

from trialmill.functions.dates import (
    FULL_DATE_PATTERN,
    MONTH_DATE_PATTERN,
    parse_full_date,
    is_month_only,
    whole_months,
)
from trialmill.functions.lists import split_list
from trialmill.functions.numbers import lenient_int
from trialmill.functions.text import contains_keyword
from trialmill.operators import frequency, profiling
from trialmill.operators.quantiles import build_histogram
from trialmill.plans.analysis import inspection
from trialmill.plans.analysis.jobs import clean_trials
from trialmill.plans.trials import (
    COMPLETED,
    DATE_COLUMNS,
    DEFAULT_KEYWORD,
    duration,
    has_status,
)
from trialmill.sources.csv_files import read_csv, with_snake_case_names
from trialmill.sources.exports import read_downloads_text, unpack_archive
from trialmill.sources.tables import read_trials
from trialmill.sources.views import define_view, publish_view


def scan_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the multi-line CSV downloads as strings, including rows with malformed IDs."""
    return read_downloads_text(spark, unpack_archive(spark, data_dir))


def inferred_download_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Spark-inferred type and null count of each CSV column."""
    df = with_snake_case_names(
        read_csv(spark, unpack_archive(spark, data_dir), infer_types=True)
    )
    type_map = create_map(*(lit(part) for entry in df.dtypes for part in entry))
    return profiling.cells(profiling.count_nulls(df), df.columns).select(
        "column_name",
        type_map[col("column_name")].alias("inferred_type"),
        col("value").alias("null_rows"),
    )


def status_counts_from_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned table as the step_trials view and count rows per status in SQL."""
    publish_view(clean_trials(spark, data_dir), "step_trials")
    return spark.sql(
        "SELECT study_status, count(*) AS frequency FROM step_trials GROUP BY ALL"
    )


def yearly_enrollment_from_views(
    spark: SparkSession, data_dir: str, status: str = COMPLETED
) -> DataFrame:
    """Aggregate studies and enrollment by completion year for a status, using chained SQL views."""
    publish_view(clean_trials(spark, data_dir), "step_trials")
    define_view(
        spark,
        "step_ended",
        """SELECT year(completion_date) AS year, enrollment FROM step_trials
           WHERE study_status = :status AND completion_date IS NOT NULL""",
        status=status,
    )
    return define_view(
        spark,
        "step_yearly",
        """SELECT year, count(*) AS study_count, sum(enrollment) AS enrollment
           FROM step_ended GROUP BY year""",
    )


def analysed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the trial ID and the raw list and date columns."""
    return read_trials(spark, data_dir).select(
        "trial_id", *inspection.LIST_COLUMNS, *DATE_COLUMNS
    )


def with_integer_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast enrollment to an integer, preserving column order."""
    return read_trials(spark, data_dir).withColumn(
        "enrollment", lenient_int(col("enrollment"))
    )


def with_duration_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add duration and completion year columns to the cleaned table."""
    year = F.year("completion_date").alias("year")
    return clean_trials(spark, data_dir).select("*", duration(), year)


def well_shaped_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to rows whose start date matches one of the two accepted formats."""
    has_valid_format = col("start_date").rlike(
        f"{FULL_DATE_PATTERN}|{MONTH_DATE_PATTERN}"
    )
    return (
        read_trials(spark, data_dir)
        .filter(has_valid_format)
        .select("trial_id", "start_date")
    )


def dated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to rows where both dates are non-null after cleaning."""
    return normalized_dates(spark, data_dir).dropna(subset=DATE_COLUMNS)


def rows_with_status(
    spark: SparkSession, data_dir: str, status: str = COMPLETED
) -> DataFrame:
    """Filter to rows that match the status exactly, excluding spelling variants."""
    return (
        read_trials(spark, data_dir)
        .filter(has_status(status))
        .select("trial_id", "study_status")
    )


def rows_with_keyword(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Filter to rows whose conditions contain the keyword, ignoring case."""
    matches = read_trials(spark, data_dir).filter(
        contains_keyword("conditions", keyword)
    )
    return matches.select("trial_id", "conditions")


def completed_rows_with_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to completed trials with a non-null completion date."""
    completed = clean_trials(spark, data_dir).filter(
        has_status() & col("completion_date").isNotNull()
    )
    return completed.select("trial_id", "study_status", "completion_date")


def enrollment_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse enrollment as an integer, returning null for invalid values."""
    parsed_enrollment = lenient_int(col("enrollment")).alias("enrolled")
    return read_trials(spark, data_dir).select(
        "trial_id", "enrollment", parsed_enrollment
    )


def date_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of both date strings: 10 for a full date, 7 for a month-only date."""
    lengths = (length(name).alias(f"{name}_length") for name in DATE_COLUMNS)
    return read_trials(spark, data_dir).select("trial_id", *lengths)


def assumed_start_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the first day of the month for month-only start dates."""
    month_only_trials = read_trials(spark, data_dir).filter(is_month_only("start_date"))
    first_day = concat("start_date", lit("-01")).alias("first_day")
    return month_only_trials.select("trial_id", "start_date", first_day)


def start_date_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the precision of each start date as month or day, defaulting to day."""
    precision = (
        when(is_month_only("start_date"), "month").otherwise("day").alias("read_as")
    )
    return read_trials(spark, data_dir).select("trial_id", "start_date", precision)


def exact_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse only the start dates that are valid full dates."""
    exact_date = parse_full_date(col("start_date")).alias("exact_date")
    return read_trials(spark, data_dir).select("trial_id", "start_date", exact_date)


def normalized_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both date columns, defaulting month-only dates to the first of the month."""
    return clean_trials(spark, data_dir).select("trial_id", *DATE_COLUMNS)


def missing_value_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 0/1 null indicators for enrollment and both dates after cleaning."""
    columns = ("enrollment", *DATE_COLUMNS)
    flags = (isnull(name).cast("int").alias(f"no_{name}") for name in columns)
    return clean_trials(spark, data_dir).select("trial_id", *flags)


def condition_list_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each condition list and return its size, first item and last item."""
    condition_lists = read_trials(spark, data_dir).withColumn(
        "items", split_list("conditions")
    )
    return condition_lists.select(
        "trial_id",
        array_size("items").alias("list_size"),
        element_at("items", 1).alias("first_item"),
        element_at("items", -1).alias("last_item"),
    )


def signed_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute whole months from start to completion, negative if the dates are reversed."""
    months = whole_months(*DATE_COLUMNS).alias("signed_months")
    return dated_rows(spark, data_dir).select("*", months)


def absolute_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute absolute durations, which is how rows with reversed dates contribute to the mean."""
    durations = signed_durations(spark, data_dir)
    return durations.select(
        "trial_id", "signed_months", F.abs("signed_months").alias("duration")
    )


def durations_in_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each duration to whole years, rounding half up."""
    durations = dated_rows(spark, data_dir).select("trial_id", duration())
    return durations.withColumn("years", F.round(col("duration") / 12))


def completion_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the calendar year from each completion date."""
    year = F.year("completion_date").alias("year")
    return clean_trials(spark, data_dir).select("trial_id", "completion_date", year)


def condition_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each condition list into one row per item."""
    trials = read_trials(spark, data_dir)
    return frequency.explode_list(trials, "conditions", "condition", keep=["trial_id"])


def trial_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the export."""
    return profiling.row_count(read_trials(spark, data_dir))


def date_shape_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values matching each accepted format, per date column."""
    counts = inspection.date_format_conformance(read_trials(spark, data_dir))
    return counts.unpivot(
        "column_name", list(inspection.DATE_PATTERNS), "pattern_name", "matches"
    )


def conforming_date_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and integer percentage of values in any accepted format, per date column."""
    counts = inspection.date_format_conformance(read_trials(spark, data_dir))
    return counts.drop(*inspection.DATE_PATTERNS)


def funder_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per funder type, treating null as a separate group."""
    return frequency.count_frequencies(read_trials(spark, data_dir), "funder_type")


def condition_lists_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a non-null condition list, per status."""
    per_status = read_trials(spark, data_dir).groupBy("study_status")
    return per_status.agg(F.count("conditions").alias("with_conditions"))


def overall_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean duration and enrollment across the whole table, ignoring nulls."""
    measures = clean_trials(spark, data_dir).select(duration(), "enrollment")
    return measures.agg(*(avg(name).alias(f"mean_{name}") for name in measures.columns))


def statuses_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort statuses by descending frequency."""
    counts = frequency.count_frequencies(read_trials(spark, data_dir), "study_status")
    return frequency.sort_by_frequency(counts, "study_status")


def start_years_latest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per start year, sorted by year descending."""
    years = clean_trials(spark, data_dir).select(
        F.year("start_date").alias("start_year")
    )
    counts = build_histogram(years, [], "start_year").withColumnRenamed(
        "weight", "frequency"
    )
    return counts.orderBy(desc("start_year"))


def top_interventions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the most frequent interventions, without normalising their text."""
    items = frequency.explode_list(
        read_trials(spark, data_dir), "interventions", "intervention"
    )
    return frequency.get_top_values(items, "intervention", k)


def first_clean_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Preview the first few trials of the cleaned table, with all columns."""
    return inspection.get_first_trials(clean_trials(spark, data_dir), count)
