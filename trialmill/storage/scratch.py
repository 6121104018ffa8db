"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length
from pyspark.sql.types import BinaryType, NumericType

from trialmill.functions.names import column
from trialmill.storage.filesystem import SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Per-row and per-field overhead in a join's hash table, excluding the values themselves.
_ROW_BYTES, _FIELD_BYTES = 48, 8

_application_folders: dict[tuple[str, str], str] = {}
_stage_folders: WeakKeyDictionary[DataFrame, SharedPath] = WeakKeyDictionary()
_scoped_folders: ContextVar[list[SharedPath]] = ContextVar("scoped_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. It may be unset only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise ValueError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch folder under the checkpoint directory.

    The scratch folder is created on first use and deleted when the application exits.
    """
    root = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = str(
            SharedPath(spark, root).new_temporary_folder("trialmill")
        )
    return f"{_application_folders[cache_key]}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back.

    This truncates lineage like ``checkpoint()``. It also gives the planner the actual size, whereas
    a checkpoint keeps an estimate that compounds with each join in a loop.
    """
    spark = df.sparkSession
    folder = SharedPath(spark, new_scratch_path(spark, "stage"))
    _scoped_folders.get([]).append(folder)
    df.write.parquet(str(folder))
    materialized_df = spark.read.schema(df.schema).parquet(str(folder))
    _stage_folders[materialized_df] = folder
    return materialized_df


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and its estimated in-memory size in bytes (0 if empty).

    The size is collected as an observed metric during the write. File size is a poor estimate,
    since Parquet can compress a row to less than a byte.
    """
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.sum(_estimate_row_bytes(df)).alias("bytes"))
    )
    return materialized_df, observation.get["bytes"] or 0


def release(materialized_df: DataFrame) -> None:
    """Delete the files backing a ``materialize`` result. It must not be read afterwards."""
    _stage_folders.pop(materialized_df).remove()


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, delete everything that the current thread materialized inside the block."""
    folders: list[SharedPath] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def _estimate_row_bytes(df: DataFrame) -> Column:
    size = lit(_ROW_BYTES + _FIELD_BYTES * len(df.columns)).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, NumericType):
            value = column(field.name)
            content = (
                value
                if isinstance(field.dataType, BinaryType)
                else value.cast("string")
            )
            size += coalesce(octet_length(content), lit(0))
    return size
