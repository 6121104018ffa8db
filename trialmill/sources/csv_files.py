"""Parse CSV files or columns whose quoted fields contain commas, doubled quotes and line breaks.

All files use Spark's multi-line reader, regardless of size. It streams each file in bounded memory
without a shuffle, but cannot split files, so parallelism is limited to the number of files.
"""

import csv
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_csv,
    get,
    inline,
    isnull,
    length,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    shiftleft,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from trialmill.functions.names import normalize_header, snake_case
from trialmill.operators.joins import lookup_join
from trialmill.operators.partitioning import create_single_row_df
from trialmill.storage.scratch import materialize

# Quotes are escaped by doubling. Backslash and NUL, the parser's default escapes, are literals.
DIALECT = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Maximum number of distinct header lines per load.
MAX_LAYOUTS = 256

_FILE_READ_OPTIONS = {"header": True, "multiLine": True, "recursiveFileLookup": True}

# A record ends at the first LF or CRLF outside a quoted field. Quoting can only begin at the start
# of a field. Possessive quantifiers prevent a stack overflow on long fields.
_QUOTED_FIELD_PATTERN = r'(?<![^,\n\uFEFF])"(?:[^"]++|"")*+"'
_RECORD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^"\r\n]++|\r(?!\n)|")++'


class HeaderError(ValueError):
    """Raised when CSV headers do not match the expected schema."""


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    infer_types: bool = False,
    **dialect: str,
) -> DataFrame:
    """Read a CSV file, folder or glob with headers by column position, keeping every record.

    Without an explicit schema, column names come from the header and all columns are strings,
    unless ``infer_types`` is set, which costs an extra scan. ``dialect`` options such as
    ``sep=";"`` are passed through to Spark. Raises ``FileNotFoundError`` if there are no files.
    """
    _require_files(spark, path)
    reader = spark.read.options(**_FILE_READ_OPTIONS, inferSchema=infer_types)
    if dialect:
        return reader.options(**{"escape": '"', **dialect}).csv(
            str(path), schema=schema
        )
    reader = reader.options(**DIALECT)
    resolved_schema = (
        StructType.fromDDL(schema) if schema else reader.csv(str(path)).schema
    )
    if not resolved_schema:
        raise HeaderError(f"The files in {path} are empty, so they name no columns")
    typed_columns = (
        col("fields")[index].try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(resolved_schema)
    )
    return scan_fields(spark.read, path, len(resolved_schema)).select(*typed_columns)


def read_by_header(
    spark: SparkSession, path: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read CSV files as string columns, resolving columns by name from each file's header.

    The result has the union of all files' columns, with nulls where a file lacks a column. Raises
    ``HeaderError`` if a file is missing a ``required`` column or has duplicate column names.
    """
    _require_files(spark, path)
    headers = materialize(_read_headers(spark, path))
    distinct_headers = (
        headers.groupBy("layout", "header").agg(F.min("file")).take(MAX_LAYOUTS + 1)
    )
    if len(distinct_headers) > MAX_LAYOUTS:
        raise HeaderError(
            f"The files in {path} begin with over {MAX_LAYOUTS} different lines"
        )
    layouts = {
        layout: _parse_column_names(header, file, required)
        for layout, header, file in sorted(distinct_headers, key=lambda row: row[-1])
    }
    column_names = [name for names in layouts.values() for name in names if name]

    def resolve_column(name: str) -> Column:
        index_exprs = [
            when(col("layout") == layout, names.index(name))
            for layout, names in layouts.items()
            if name in names
        ]
        return get("fields", coalesce(*index_exprs, lit(-1))).alias(name)

    records = scan_fields(spark.read, path, max(map(len, layouts.values()), default=1))
    records_with_layout = lookup_join(records, headers.drop("header"), ["file"])
    return records_with_layout.select(
        *map(resolve_column, dict.fromkeys([*column_names, *required]))
    )


def scan_fields(
    reader: DataFrameReader | DataStreamReader, path: str, num_fields: int
) -> DataFrame:
    """Read each record's ``file`` and first ``num_fields`` ``fields``, null if empty or missing.

    When auto-detecting line endings, Spark assumes one style per file and rewrites it inside
    quotes. To avoid this, split records on LF and strip the CR of a CRLF from the last field.
    """
    names = [f"field_{index}" for index in range(num_fields)]
    schema = ", ".join(f"{name} string" for name in names)
    # The spare column makes Spark treat any record with at most num_fields fields as corrupt and
    # expose its raw text, which is needed to distinguish a quoted CR from a line-ending CR.
    records = (
        reader.schema(f"{schema}, spare string, text string")
        .options(
            **_FILE_READ_OPTIONS,
            **DIALECT,
            lineSep="\n",
            columnNameOfCorruptRecord="text",
        )
        .csv(str(path))
    )
    raw_text = ltrim("text", lit("\n"))
    trimmed_fields = (
        nullif(rtrim(name, lit("\r")), lit("")).alias(name) for name in names
    )
    record = (
        when(isnull("text"), struct(*names))
        .when(col("text").contains('\r"'), parse_record(raw_text, schema))
        .otherwise(struct(*trimmed_fields))
    )
    is_blank_line = col(names[0]).eqNullSafe("\r") & raw_text.eqNullSafe("")
    return (
        records.filter(~is_blank_line)
        .select(col("_metadata.file_path").alias("file"), record.alias("record"))
        .select("file", array("record.*").alias("fields"))
    )


def with_snake_case_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(snake_case(name) for name in df.columns))


def split_records(files: DataFrame, text_col: str = "csv_text") -> DataFrame:
    """Explode whole-file rows into one row per CSV record, skipping the header.

    ``text_col`` is replaced by a 1-based ``position`` and the unparsed ``record``.
    """
    records = regexp_extract_all(text_col, lit(_RECORD_PATTERN), 0)
    other_columns = [name for name in files.columns if name != text_col]
    exploded = files.select(
        *other_columns, posexplode(records).alias("position", "record")
    )
    return exploded.filter(col("position") > 0)


def parse_record(record: Column | str, schema: str) -> Column:
    """Parse a CSV record by position. Empty or missing fields are null; extra ones are dropped."""
    return from_csv(record, schema, DIALECT)


def count_fields(record: Column | str) -> Column:
    """Count the fields in a CSV record, including empty ones."""
    delimiters = regexp_replace(record, rf'{_QUOTED_FIELD_PATTERN}|[^,"]++|"', "")
    return length(delimiters) + 1


def write_files(
    files: DataFrame, id_col: str, header: Sequence[str], output_dir: str
) -> None:
    """Write whole-file ``csv_text`` rows as CSV files in a new folder, in a single pass.

    Each task concatenates its records, unchanged, under one header to avoid millions of small
    files. Input with malformed quoting gets its own file so it cannot corrupt subsequent records.
    """

    def build_chunk(partition_key: Column, sort_order: int, content: Column) -> Column:
        return struct(
            partition_key.alias("alone"),
            lit(sort_order).alias("place"),
            content.alias("text"),
        )

    text = col("csv_text")
    is_well_formed = col("is_sound")
    body = when(
        is_well_formed, regexp_replace(text, rf"\A(?:\r?\n)*+{_RECORD_PATTERN}", "")
    ).otherwise(text)
    chunks = array(
        when(col("opens_task"), build_chunk(lit(None), 0, lit(",".join(header)))),
        build_chunk(when(~is_well_formed, col(id_col)), 1, body),
    )
    partition_start_id = shiftleft(spark_partition_id().cast("bigint"), 33)
    flag_columns = {
        "is_sound": text.rlike(rf'\A(?:{_QUOTED_FIELD_PATTERN}|[^"]++)*+\z'),
        "opens_task": monotonically_increasing_id() == partition_start_id,
    }
    # Add an empty placeholder row so that empty input still produces a header-only file.
    placeholder = create_single_row_df(files.sparkSession).select(
        lit("").alias("csv_text")
    )
    contents = files.select(id_col, text).unionByName(
        placeholder, allowMissingColumns=True
    )
    lines = (
        contents.withColumns(flag_columns).select(inline(chunks)).dropna(subset="text")
    )
    sorted_lines = lines.sortWithinPartitions("alone", "place").drop("place")
    sorted_lines.write.partitionBy("alone").text(output_dir)


def _require_files(spark: SparkSession, path: str) -> None:
    try:
        listing = spark.read.load(str(path), "binaryFile", recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"No CSV file or folder at {path}") from None
        raise
    if not listing.inputFiles():
        raise FileNotFoundError(f"No CSV files in {path}")


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``file`` with its ``header`` line and the header's hash as ``layout``."""
    lines = spark.read.text(str(path), lineSep="\n", recursiveFileLookup=True)
    return (
        lines.filter((col("_metadata.file_block_start") == 0) & (col("value") != ""))
        .select(
            "_metadata.file_path",
            "value",
            monotonically_increasing_id().alias("line_no"),
        )
        .groupBy(col("file_path").alias("file"))
        .agg(min_by("value", "line_no").alias("header"))
        .withColumn("layout", xxhash64("header"))
    )


def _parse_column_names(header: str, file: str, required: Sequence[str]) -> list[str]:
    names = [
        normalize_header(field) for field in next(csv.reader([header.lstrip("\ufeff")]))
    ]
    if missing := [name for name in required if name not in names]:
        raise HeaderError(f"The header of {file} lacks {', '.join(missing)}")
    if duplicates := sorted({name for name in names if name and names.count(name) > 1}):
        raise HeaderError(f"The header of {file} repeats {', '.join(duplicates)}")
    return names
