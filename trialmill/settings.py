"""Size thresholds at which a job switches to a more distributed plan.

Each is a regular Spark config, overridable with e.g. ``--conf spark.trialmill.rowsPerTask=500000``.
None of them affects results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

MIB = 1024 * 1024


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum in-memory size, in bytes, of a broadcast lookup table.
BROADCAST_BYTES = Setting("spark.trialmill.broadcastBytes", 32 * MIB)

# Maximum rows per join key in a single task; keys above this threshold are salted.
ROWS_PER_TASK = Setting("spark.trialmill.rowsPerTask", 2_000_000)

# Maximum input bytes per micro-batch while a stream processes a backlog.
BATCH_BYTES = Setting("spark.trialmill.batchBytes", 64 * 1024 * MIB)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
