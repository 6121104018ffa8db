"""Streaming ingestion that appends cleaned records from incoming CSV files to ``records``.

Files are deduplicated by name and content fingerprint alone, against a ``loaded_files`` table that
is committed atomically with their records.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    replace,
    substring_index,
    to_json,
    url_decode,
    xxhash64,
)

from trialmill import settings
from trialmill.functions.text import fingerprint
from trialmill.operators.joins import lookup_join
from trialmill.plans.trials import cast_trial_columns
from trialmill.sources.csv_files import scan_fields, split_records
from trialmill.sources.exports import with_numeric_id, with_trial_fields
from trialmill.sources.tables import TRIAL_COLUMNS
from trialmill.storage.scratch import materialize
from trialmill.storage.versioned import VersionedFolder
from trialmill.streaming.runtime import for_each_batch

_Transform = Callable[[DataFrame], DataFrame]

_FILE_DEDUP_KEYS = ["file_name", "content"]


def ingest_archive(files: DataFrame, folder: VersionedFolder) -> DataFrame:
    """Ingest a stream of whole-file ``csv_text`` rows and return the full ``records`` table."""

    def fingerprint_files(batch: DataFrame) -> DataFrame:
        return batch.select(
            "file", "file_name", fingerprint("csv_text").alias("content")
        )

    def parse_records(batch: DataFrame) -> DataFrame:
        return with_trial_fields(split_records(batch))

    return _ingest_exactly_once(
        files.withColumnRenamed("file_id", "file"),
        folder,
        fingerprint_files,
        parse_records,
    )


def ingest_folder(
    spark: SparkSession, landing_dir: str, folder: VersionedFolder
) -> DataFrame:
    """Recursively ingest files under ``landing_dir`` and return the full ``records`` table.

    Files are never fully loaded into memory, so they can be any size. A file's content fingerprint
    is computed from its records and is independent of their order.
    """

    def fingerprint_files(batch: DataFrame) -> DataFrame:
        checksum = F.sum(xxhash64(to_json("fields")).cast("decimal(20, 0)")).cast(
            "string"
        )
        return batch.groupBy("file", "file_name").agg(
            fingerprint(checksum).alias("content")
        )

    def parse_records(batch: DataFrame) -> DataFrame:
        fields = {
            name: col("fields")[index] for index, name in enumerate(TRIAL_COLUMNS)
        }
        return with_numeric_id(batch.withColumns(fields))

    reader = spark.readStream.option(
        "maxBytesPerTrigger", settings.BATCH_BYTES.of(spark)
    )
    # Spark percent-encodes the path but leaves "+" literal, so escape it before URL-decoding.
    file_name = url_decode(
        replace(substring_index("file", "/", -1), lit("+"), lit("%2B"))
    )
    records = scan_fields(reader, landing_dir, len(TRIAL_COLUMNS)).withColumn(
        "file_name", file_name
    )
    return _ingest_exactly_once(records, folder, fingerprint_files, parse_records)


def _ingest_exactly_once(
    stream: DataFrame,
    folder: VersionedFolder,
    fingerprint_files: _Transform,
    parse_records: _Transform,
) -> DataFrame:
    def clean_records(df: DataFrame) -> DataFrame:
        return cast_trial_columns(parse_records(df)).select("file_name", *TRIAL_COLUMNS)

    def process_batch(batch: DataFrame) -> None:
        with folder.next_version() as draft:
            distinct_files = (
                fingerprint_files(batch)
                .groupBy(_FILE_DEDUP_KEYS)
                .agg(F.min("file").alias("file"))
            )
            new_files = materialize(
                distinct_files.join(
                    draft.read("loaded_files"), _FILE_DEDUP_KEYS, "anti"
                )
            )
            new_rows = lookup_join(batch, new_files.select("file"), ["file"], "semi")
            draft.append("records", clean_records(new_rows))
            draft.append("loaded_files", new_files.select(_FILE_DEDUP_KEYS))

    file_keys = fingerprint_files(stream).select(_FILE_DEDUP_KEYS)
    folder.create_missing(
        {"records": clean_records(stream).schema, "loaded_files": file_keys.schema}
    )
    for_each_batch(stream, folder, "records", process_batch)
    return folder.read("records")
