"""Link 64-bit fingerprints within a Hamming radius using covering locality-sensitive hashing.

Each bit is assigned a vector of ``radius + 1`` bits, and each non-zero vector ``v`` defines a mask:
the bits whose vector has an odd dot product with ``v``. The vectors of at most ``radius`` differing
bits cannot span the space, so some mask excludes them all, and the two fingerprints collide in that
mask's hash table (Pagh, Locality-sensitive Hashing without False Negatives, 2016).

Oversized buckets are split recursively by covering the bits their mask excludes. The number of such
bits roughly halves each time, so buckets become small within a few levels without false negatives.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit

from trialmill.operators.joins import prepare_lookup_join
from trialmill.operators.partitioning import union_all
from trialmill.storage.scratch import materialize, materialize_with_size

FINGERPRINT_BITS = 64

# The number of hash tables doubles with each increment of the radius; this radius needs 511.
MAX_RADIUS = 8


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = 2048
) -> DataFrame:
    """Return edges ``a``, ``b`` spanning each near-duplicate component of distinct fingerprints.

    Tasks process buckets of at most ``max_bucket_size`` members and emit at most one edge per
    member rather than all matching pairs. ``max_bucket_size`` does not affect the components.
    """
    if not 0 <= radius <= MAX_RADIUS or max_bucket_size < 2**radius:
        raise ValueError(
            f"Need 0 <= radius <= {MAX_RADIUS} and bucket_size >= 2 ** radius"
        )
    mask = explode(lit(covering_masks(radius)).cast("array<long>"))
    entries = _assign_buckets(fingerprints, mask)
    bucket_cols = ["mask", "bucket"]
    finalized = []
    while True:
        counts = entries.groupBy(*bucket_cols).count()
        oversized, size = materialize_with_size(
            counts.filter(col("count") > max_bucket_size)
        )
        if not size:
            break
        finalized.append(
            prepare_lookup_join(entries, bucket_cols, size, "anti")(oversized)
        )
        members = materialize(
            prepare_lookup_join(entries, bucket_cols, size, "semi")(oversized)
        )
        entries = _refine_buckets(members, radius)
    ordered = union_all([*finalized, entries]).drop("bucket")
    partition_keys = [col("mask"), col("fingerprint").bitwiseAND(col("mask"))]
    ordered = ordered.repartition(*partition_keys).sortWithinPartitions(*partition_keys)
    return ordered.mapInArrow(
        lambda batches: _link_buckets(batches, radius), "a long, b long"
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return masks extending ``base_mask`` so that any ``radius`` other bits all miss some mask."""
    free_bits = np.array(
        [bit for bit in range(FINGERPRINT_BITS) if not base_mask >> bit & 1], np.int64
    )
    parities = _overlap_parities(radius)[:, _bit_vectors(radius)[: len(free_bits)]]
    return np.unique(
        np.bitwise_or.reduce(parities << free_bits, axis=1) | base_mask
    ).tolist()


@cache
def _overlap_parities(radius: int) -> np.ndarray:
    """Return the dot product mod 2 of every non-zero vector (rows) with every vector (columns)."""
    vectors = np.arange(2 ** (radius + 1))
    return (np.bitwise_count(vectors[1:, None] & vectors) & 1).astype(np.int64)


@cache
def _bit_vectors(radius: int) -> list[int]:
    """Choose a basis so no mask is empty, then greedily add vectors favouring the sparsest masks."""
    parities = _overlap_parities(radius)
    vectors = [1 << bit for bit in range(radius + 1)]
    while len(vectors) < FINGERPRINT_BITS:
        collision_probs = 0.5 ** parities[:, vectors].sum(axis=1)
        vectors.append(int(np.argmax(collision_probs @ parities)))
    return vectors


def _assign_buckets(members: DataFrame, mask: Column) -> DataFrame:
    entries = members.select(mask.alias("mask"), "fingerprint")
    return entries.withColumn("bucket", col("fingerprint").bitwiseAND(col("mask")))


def _refine_buckets(members: DataFrame, radius: int) -> DataFrame:
    """Rebucket each member under every covering mask for the bits its current mask excludes."""
    # The number of masks is bounded by the radius and refinement level, regardless of row count.
    masks = [row.mask for row in members.select("mask").distinct().collect()]
    refinements = pa.table(
        {"mask": masks, "finer": [covering_masks(radius, mask) for mask in masks]}
    )
    joined = members.join(
        broadcast(members.sparkSession.createDataFrame(refinements)), "mask"
    )
    return _assign_buckets(joined, explode("finer")).distinct()


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from rows sorted by bucket, carrying each batch's last bucket into the next."""
    masks = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        masks = np.concatenate([masks, batch["mask"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        is_boundary = (np.diff(masks) != 0) | (np.diff(fingerprints & masks) != 0)
        bucket_ids = np.concatenate([[0], np.cumsum(is_boundary)])
        last_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        yield _spanning_edges(
            fingerprints[:last_start], bucket_ids[:last_start], radius
        )
        masks = masks[last_start:]
        fingerprints = fingerprints[last_start:]
    yield _spanning_edges(fingerprints, np.zeros(len(fingerprints), np.int64), radius)


def _spanning_edges(
    fingerprints: np.ndarray, bucket_ids: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Link each fingerprint to the first in its connected component, using union-find per bucket."""
    bucket_ends = np.searchsorted(bucket_ids, bucket_ids, side="right")
    indices = np.arange(len(fingerprints))
    roots, left, gap = indices.copy(), indices, 1
    while len(left := left[left + gap < bucket_ends[left]]):
        distances = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[left + gap]).view(np.uint64)
        )
        matches = left[distances <= radius]
        while len(matches := matches[roots[matches] != roots[matches + gap]]):
            roots_a = roots[matches]
            roots_b = roots[matches + gap]
            np.minimum.at(
                roots, np.maximum(roots_a, roots_b), np.minimum(roots_a, roots_b)
            )
            while not np.array_equal(ancestors := roots[roots], roots):
                roots = ancestors
        gap += 1
    has_parent = roots != indices
    return pa.record_batch(
        [fingerprints[roots[has_parent]], fingerprints[has_parent]], ["a", "b"]
    )
