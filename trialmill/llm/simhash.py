"""Near-duplicate detection with SimHash.

Texts are scanned once to compute fingerprints. Fingerprints are deduplicated before the search, so
a large group of exact duplicates costs the same as one document.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count
from xxhash import xxh64_intdigest

from trialmill.llm import flat
from trialmill.llm.corpus import content_hash, filter_by_decisions
from trialmill.llm.covering import FINGERPRINT_BITS, find_near_duplicate_edges
from trialmill.operators.graphs import connected_components
from trialmill.operators.joins import lookup_join
from trialmill.storage.scratch import materialize, materialize_with_size

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 16


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half the shingle hashes.

    Word shingles are hashed with XXH64. A-Z are lowercased and repeated shingles count each time. A
    text shorter than a shingle is treated as one shingle; null or blank text has fingerprint zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprints(block, shingle_words)
            for block in flat.iter_blocks(texts)
        ]
        return pa.array(np.concatenate(fingerprints))

    return simhash(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``content_hash``, ``fingerprint``, ``component_id`` and ``group`` per row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest non-null id in the connected component. ``group`` is one of the
    component's fingerprints, and identifies it even when ids are null or duplicated. Every input
    row, including duplicates, produces one output row. Other columns are ignored.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id",
            content_hash(docs).alias("content_hash"),
            fingerprint(docs["text"], shingle_words).alias("fingerprint"),
        )
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        )
    )
    nodes = connected_components(
        distinct, "fingerprint", find_near_duplicate_edges(distinct, max_distance)
    )
    # Most documents are singleton components, so excluding them keeps the lookup tables small.
    groups = nodes.groupBy("component").agg(
        F.min("first").alias("smallest"), F.sum("n").alias("n")
    )
    duplicate_nodes = lookup_join(
        nodes, groups.filter(col("n") > 1).drop("n"), ["component"]
    )
    labels = duplicate_nodes.select("fingerprint", "smallest", "component")
    return lookup_join(fingerprints, labels, ["fingerprint"], "left").select(
        *fingerprints.columns,
        coalesce("smallest", "doc_id").alias("component_id"),
        coalesce("component", "fingerprint").alias("group"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the ``near_duplicate_groups``.

    Ties within a group are broken by content hash. Unrelated texts with the same id or null ids
    belong to different groups and are all kept.
    """
    groups = materialize(near_duplicate_groups(docs, shingle_words, max_distance))
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    canonical = groups.filter(is_canonical)
    duplicates = groups.filter(~is_canonical)
    tie_winners, size = materialize_with_size(
        canonical.groupBy("group", "doc_id")
        .agg(F.min("content_hash").alias("content_hash"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    if not size:
        return filter_by_decisions(docs, duplicates, "anti")
    # A join cannot distinguish identical rows, so only those are shuffled for deduplication.
    tied_rows = lookup_join(canonical, tie_winners.select("group"), ["group"], "semi")
    unique = filter_by_decisions(docs, duplicates.union(tied_rows), "anti")
    return unique.union(
        filter_by_decisions(docs, tie_winners).dropDuplicates(["doc_id", "text"])
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    data, bounds, offsets = flat.word_bounds(texts)
    n_words = np.diff(offsets)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    doc_indices = flat.parent_indices(flat.lengths_to_offsets(n_shingles))
    shingle_starts = flat.ranges(offsets[:-1], n_shingles)
    content = data.tobytes()
    bit_counts = np.zeros((len(texts), FINGERPRINT_BITS))
    for i in range(0, len(shingle_starts), _SHINGLE_BATCH_SIZE):
        starts, batch_docs = (
            array[i : i + _SHINGLE_BATCH_SIZE]
            for array in (shingle_starts, doc_indices)
        )
        ends = bounds[np.minimum(starts + shingle_words, offsets[batch_docs + 1])] - 1
        shingles = [
            content[a:b] for a, b in zip(bounds[starts].tolist(), ends.tolist())
        ]
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
        )
        bit_counts[batch_docs[0] : batch_docs[-1] + 1] += _count_set_bits(
            hashes, batch_docs - batch_docs[0]
        )
    majority = 2 * bit_counts > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _count_set_bits(hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Count how many of each document's hashes have each bit set, using byte histograms."""
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    n_bins = 256 * (doc_indices[-1] + 1)
    bin_offsets = 256 * doc_indices
    return np.hstack(
        [
            np.bincount(bin_offsets + byte, minlength=n_bins).reshape(-1, 256)
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    )
