"""Many-to-one lookup joins that handle skewed join keys."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from trialmill import settings
from trialmill.storage.scratch import materialize, materialize_with_size

_log = logging.getLogger(__name__)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a computed lookup table with one or a few rows per key. The join is null-safe.

    The lookup is materialized and broadcast if small enough. Otherwise, skewed keys are salted
    with a hash of the whole row, so ``df`` needs a column that distinguishes rows sharing a key.
    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    materialized, size = materialize_with_size(lookup)
    return prepare_lookup_join(df, keys, size, how)(materialized)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is within the threshold."""
    materialized, size = materialize_with_size(lookup)
    can_broadcast = size <= settings.BROADCAST_BYTES.of(lookup.sparkSession)
    return broadcast(materialized) if can_broadcast else materialized


def prepare_lookup_join(
    df: DataFrame, keys: Sequence[str], lookup_bytes: int, how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable function that joins ``df`` to any lookup of size ``lookup_bytes``."""
    if lookup_bytes <= settings.BROADCAST_BYTES.of(df.sparkSession):
        return lambda lookup: join_null_safe(df, broadcast(lookup), keys, how)

    _log.info(
        "Salting the join on %s: %d bytes are too many to broadcast", keys, lookup_bytes
    )
    skewed_keys = _find_skewed_keys(df, keys)
    num_salts = coalesce("_spread", lit(1))

    def with_salt_count(side: DataFrame) -> DataFrame:
        return side.withColumn("_key", xxhash64(*keys)).join(
            skewed_keys, "_key", "left"
        )

    # Derive the salt from the row's contents so a retried task sends it to the same partition.
    row_salt = pmod(xxhash64(*df.columns), num_salts)
    salted = with_salt_count(df).select(*df.columns, row_salt.alias("_salt"))

    def join_salted(lookup: DataFrame) -> DataFrame:
        all_salts = explode(sequence(lit(0), num_salts - 1))
        replicated = with_salt_count(lookup).select(
            *lookup.columns, all_salts.alias("_salt")
        )
        return join_null_safe(salted, replicated, [*keys, "_salt"], how).drop("_salt")

    return join_salted


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and required salt count of each key with too many rows for one task."""
    num_salts = ceil(count("*") / settings.ROWS_PER_TASK.of(df.sparkSession))
    salt_counts = df.groupBy(xxhash64(*keys).alias("_key")).agg(
        num_salts.alias("_spread")
    )
    return materialize(salt_counts.filter(col("_spread") > 1))
