"""Change data capture (CDC) tables that tolerate late, duplicate and out-of-order changes."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, row_number

from trialmill.operators.joins import lookup_join
from trialmill.operators.partitioning import union_all
from trialmill.storage.versioned import Draft, Snapshot

_BASE, _APPENDED = slice(1), slice(1, None)

# Batch keys are pushed down to the scan as at most _MAX_RANGES range predicates. Above
# _MAX_LISTED_KEYS keys, the predicates would skip too few pages to be worthwhile.
_MAX_RANGES, _MAX_LISTED_KEYS = 128, 4096


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, treating nulls as oldest.

    Spark keeps one row per key in each task before the shuffle, so a hot key costs no more
    than any other.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order_by))
    ranked = df.withColumn("_age", row_number().over(window))
    return ranked.filter(col("_age") == 1).drop("_age")


def merge_counts(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum signed counts per key across DataFrames, dropping keys whose totals are all zero."""
    count_cols = [name for name in dfs[0].columns if name not in keys]
    totals = (
        union_all(dfs)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    return totals.filter(sum(F.abs(name) for name in count_cols) > 0)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table exposing the latest row per key. The first key must be an integer.

    Batches are appended, so write cost does not grow with the table. Once there are more than
    ``max_appends`` batches, they are compacted into one, or into the base if they have reached a
    quarter of its size. Files are sorted by key, so lookups read only the pages around their keys.
    Conflicts are resolved by ``order`` rather than arrival time, so upserts are idempotent and can
    be applied in any order.
    """

    name: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    max_appends: int = 16

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current rows, deduplicating only the keys found in appended batches."""
        base, appended = (snapshot.read(self.name, part) for part in (_BASE, _APPENDED))
        if len(snapshot.folders(self.name)) <= 1:
            return base
        key = self.keys[0]
        changed_keys = appended.select(key).distinct()
        updated = self.latest(
            base.join(changed_keys, key, "semi").unionByName(appended)
        )
        return base.join(changed_keys, key, "anti").unionByName(updated)

    def read_matching(self, snapshot: Snapshot, batch: DataFrame) -> DataFrame:
        """Return all stored rows whose first key is in the batch, including superseded rows."""
        key = self.keys[0]
        batch_keys = batch.select(key).distinct()
        key_values = sorted(row[key] for row in batch_keys.take(_MAX_LISTED_KEYS + 1))
        df = snapshot.read(self.name)
        if len(key_values) <= _MAX_LISTED_KEYS:
            df = df.filter(
                _build_range_predicate(col(key), _compute_covering_ranges(key_values))
            )
        return lookup_join(df, batch_keys, [key], "semi")

    def upsert(self, draft: Draft, batch: DataFrame) -> None:
        retained_folders = slice(None)
        if self.name in draft and len(draft.folders(self.name)) > self.max_appends:
            base_size, *append_sizes = draft.sizes(self.name)
            retained_folders = _BASE if 4 * sum(append_sizes) < base_size else slice(0)
            batch = draft.read(
                self.name, slice(retained_folders.stop, None)
            ).unionByName(batch)
        draft.append(
            self.name,
            self.latest(batch).sortWithinPartitions(*self.keys),
            retained_folders,
        )

    def latest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, self.order)


def _compute_covering_ranges(keys: list[int]) -> list[tuple[int, int]]:
    """Cover the sorted keys with at most ``_MAX_RANGES`` ranges, splitting at the widest gaps."""
    indices_by_gap = sorted(range(1, len(keys)), key=lambda i: keys[i - 1] - keys[i])
    boundaries = sorted({0, *indices_by_gap[: _MAX_RANGES - 1], len(keys)})
    return [(keys[start], keys[end - 1]) for start, end in pairwise(boundaries)]


def _build_range_predicate(key: Column, ranges: list[tuple[int, int]]) -> Column:
    """OR the range checks as a balanced tree; a long chain could overflow the planner's stack."""
    if len(ranges) <= 1:
        return key.between(*ranges[0]) if ranges else lit(False)
    mid = len(ranges) // 2
    return _build_range_predicate(key, ranges[:mid]) | _build_range_predicate(
        key, ranges[mid:]
    )
