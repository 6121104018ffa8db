"""Partition-local steps of the similarity search, run on rows that Spark has grouped by key.

A *shortlist* is a ``set`` with its ``neighbours`` and their ``similarities``, ordered by descending
similarity. Ties are broken by ascending neighbour ID.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from trialmill.operators.partitioning import repartition_for_parallelism

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SHORTLIST_SCHEMA = "set long, neighbours array<long>, similarities array<double>"
_BLOCK_ROWS = 4096


def search_buckets(entries: DataFrame, k: int, threshold: float) -> DataFrame:
    """Build each entry's shortlist from its ``bucket`` and the sub-buckets of its remaining tokens.

    The sets in a bucket share ``overlap`` tokens, and ``rest`` holds the tokens that follow them.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_key(batches, "bucket"):
            block = block.sort_by([("size", "ascending"), ("set", "ascending")])
            query_idx, candidate_idx, similarities = _find_block_matches(
                block, k, threshold
            )
            match_idx, neighbours = _flatten(block["members"].take(candidate_idx))
            yield _build_shortlist_batch(
                block["set"].to_numpy(),
                query_idx[match_idx],
                neighbours,
                similarities[match_idx],
                k,
            )

    return (
        repartition_for_parallelism(entries, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(search_partition, _SHORTLIST_SCHEMA)
    )


def merge_shortlists(shortlists: DataFrame, max_length: int) -> DataFrame:
    """Merge each set's shortlists into one, taking ``set_key`` from the shortlist that has it."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_key(batches, "set"):
            set_ids, set_idx = np.unique(block["set"].to_numpy(), return_inverse=True)
            row_idx, neighbours = _flatten(block["neighbours"])
            _, similarities = _flatten(block["similarities"])
            merged = _build_shortlist_batch(
                set_ids, set_idx[row_idx], neighbours, similarities, max_length
            )
            set_keys = block["set_key"].combine_chunks()
            keyed_set_idx = set_idx[set_keys.is_valid().to_numpy(zero_copy_only=False)]
            yield merged.take(keyed_set_idx).append_column(
                "set_key", set_keys.drop_null()
            )

    partitioned_df = repartition_for_parallelism(
        shortlists, "set"
    ).sortWithinPartitions("set")
    return partitioned_df.mapInArrow(
        merge_partition, f"{_SHORTLIST_SCHEMA}, set_key binary"
    )


def _find_block_matches(
    block: pa.Table, k: int, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the query row indices, candidate row indices and similarities of the top-k matches.

    The block must be sorted by ascending set size.
    """
    set_ids, sizes, overlaps, buckets = (
        block[name].to_numpy() for name in ("set", "size", "overlap", "bucket")
    )
    token_row_idx, tokens = _flatten(block["rest"])
    tokens = np.unique(tokens, return_inverse=True)[1]
    row_idx = np.arange(len(block))
    token_starts, token_ends = (
        np.searchsorted(token_row_idx, row_idx, side) for side in ("left", "right")
    )
    top_matches = row_idx[:0], row_idx[:0], np.empty(0)
    while len(row_idx):
        order = np.argsort(buckets, kind="stable")
        row_idx, token_starts = row_idx[order], token_starts[order]
        bucket_starts, bucket_sizes = _get_run_starts_and_lengths(buckets[order])
        matches = [top_matches]
        for offset in range(min(k + 1, bucket_sizes.max())):
            has_candidate = bucket_sizes > max(offset, 1)
            query_idx = row_idx[has_candidate]
            candidate_idx = row_idx[bucket_starts[has_candidate] + offset]
            similarities = overlaps[query_idx] / (
                sizes[query_idx] + sizes[candidate_idx] - overlaps[query_idx]
            )
            is_match = (similarities >= threshold) & (
                set_ids[query_idx] != set_ids[candidate_idx]
            )
            matches.append(
                (query_idx[is_match], candidate_idx[is_match], similarities[is_match])
            )
        query_idx, candidate_idx, similarities = map(np.concatenate, zip(*matches))
        top_idx = _get_top_k_indices(query_idx, set_ids[candidate_idx], similarities, k)
        top_matches = query_idx[top_idx], candidate_idx[top_idx], similarities[top_idx]

        # Skip singleton buckets, since their sub-buckets would also be singletons.
        parent_idx = np.repeat(
            np.arange(len(row_idx)),
            np.where(bucket_sizes > 1, token_ends[row_idx] - token_starts, 0),
        )
        next_token_idx = (
            token_starts[parent_idx]
            + np.arange(len(parent_idx))
            - _get_run_starts_and_lengths(parent_idx)[0]
        )
        row_idx = row_idx[parent_idx]
        can_reach_threshold = (
            overlaps[row_idx] + token_ends[row_idx] - next_token_idx
        ) / sizes[row_idx] >= threshold
        buckets = (bucket_starts[parent_idx] * len(tokens) + tokens[next_token_idx])[
            can_reach_threshold
        ]
        row_idx, token_starts, overlaps = (
            row_idx[can_reach_threshold],
            next_token_idx[can_reach_threshold] + 1,
            overlaps + 1,
        )
    return top_matches


def _build_shortlist_batch(
    set_ids: np.ndarray,
    query_idx: np.ndarray,
    neighbours: np.ndarray,
    similarities: np.ndarray,
    max_length: int,
) -> pa.RecordBatch:
    top_idx = _get_top_k_indices(query_idx, neighbours, similarities, max_length)
    unique_query_idx, starts = np.unique(query_idx[top_idx], return_index=True)
    offsets = np.append(starts, len(top_idx)).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values[top_idx])
        for values in (neighbours, similarities)
    ]
    return pa.record_batch(
        [set_ids[unique_query_idx], *list_arrays], ["set", "neighbours", "similarities"]
    )


def _get_top_k_indices(
    query_idx: np.ndarray, candidate_ids: np.ndarray, similarities: np.ndarray, k: int
) -> np.ndarray:
    """Return each query's top-k match indices in rank order, using each candidate's best score."""
    order = np.lexsort((-similarities, candidate_ids, query_idx))
    order = order[
        _mark_run_starts(query_idx[order]) | _mark_run_starts(candidate_ids[order])
    ]
    order = order[np.lexsort((-similarities[order], query_idx[order]))]
    return order[
        np.arange(len(order)) - _get_run_starts_and_lengths(query_idx[order])[0] < k
    ]


def _mark_run_starts(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def _get_run_starts_and_lengths(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each element's run of equal values."""
    starts = np.flatnonzero(_mark_run_starts(values))
    lengths = np.diff(starts, append=len(values))
    return np.repeat(starts, lengths), np.repeat(lengths, lengths)


def _flatten(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parent row indices and element values."""
    lengths = pc.list_value_length(lists).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), pc.list_flatten(lists).to_numpy()


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[pa.Table]:
    """Regroup key-sorted batches into small blocks without splitting a key across blocks."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            chunk = batch.slice(start, _BLOCK_ROWS)
            keys = chunk[key_col].to_numpy()
            split_idx = int(np.searchsorted(keys, keys[-1]))
            if split_idx or (pending and pending[0][key_col][0] != chunk[key_col][0]):
                yield pa.Table.from_batches([*pending, chunk.slice(0, split_idx)])
                pending = []
            pending.append(chunk.slice(split_idx))
    if pending:
        yield pa.Table.from_batches(pending)
