"""Shared streaming helpers for deduplication, checkpointed execution and sinks."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from trialmill.storage.scratch import temporary_stages
from trialmill.storage.versioned import VersionedFolder

# State grows with every distinct key, so keep it on disk in RocksDB and checkpoint incrementally.
# Row count tracking is disabled because it costs an extra lookup per write.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key without a watermark. Assumes rows with equal keys are identical.

    Spark's streaming deduplication shuffles every duplicate to its key's partition, so each Arrow
    batch is deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            distinct = table.group_by(table.column_names, use_threads=False).aggregate(
                []
            )
            yield from distinct.cast(table.schema).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def for_each_batch(
    stream: DataFrame,
    folder: VersionedFolder,
    name: str,
    handler: Callable[[DataFrame], object],
    output_mode: str = "append",
) -> None:
    """Call ``handler`` on each available micro-batch, resuming from the checkpoint for ``name``.

    The last batch may be replayed after a restart, so ``handler`` must be idempotent. Data
    materialized during a batch is released when the batch ends.
    """

    def handle_batch(batch: DataFrame, _: int) -> None:
        with temporary_stages():
            handler(batch)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    _run_available_now(stream.sparkSession, writer, folder, name)


def append_exactly_once(
    stream: DataFrame, folder: VersionedFolder, name: str
) -> DataFrame:
    """Append rows received since the last run to a Parquet table and return the full table.

    The file sink's metadata log guarantees exactly-once output.
    """
    path = f"{folder.path}/{name}"
    writer = stream.writeStream.format("parquet").option("path", path)
    _run_available_now(stream.sparkSession, writer, folder, name)
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, folder: VersionedFolder, name: str
) -> None:
    writer = writer.option("checkpointLocation", f"{folder.path}/_checkpoints/{name}")
    with _session_defaults(spark, _STATE_STORE_DEFAULTS):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query keeps the config it started with."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
