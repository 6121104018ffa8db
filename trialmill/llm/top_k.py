"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

A score is the sum of partial scores over a few slices of the dimensions, and each slice of each
candidate block is one score list (Cao and Wang, Efficient Top-K Query Calculation in
Distributed Networks, 2004).

1. Each list returns its top k entries. The k-th highest total among those is a safe cutoff.
2. The cutoff is sent to all lists, which return every entry scoring at least cutoff / slices.
   A candidate that no list returns cannot reach the cutoff.
3. Exact scores are computed for candidates whose upper bound still reaches the cutoff.

Partial scores can be negative, so phase 1 computes exact totals instead of treating missing scores
as zero. Query blocks are cogrouped with candidate blocks; no vector is collected to the driver.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from trialmill.llm import flat
from trialmill.operators.partitioning import repartition_for_parallelism
from trialmill.storage.scratch import materialize

_TILE_KEYS = ("query_block", "block")
_SCORE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)
_EXCLUDED_SCORE = np.iinfo(np.int64).min
_MAX_SQUARED_NORM = 2.0**61
_SCORE_BATCH_SIZE = 1 << 20


class _Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray


def quantize(
    df: DataFrame, id_column: str, vector_column: str, scale: int = 256
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component x quantized to floor(scale * x).

    Rows are dropped if the id or vector is null, a component is null or not finite, or the norm is
    so large that a score could overflow 64 bits. Duplicate ids keep the vector that sorts first.
    """
    scaled = transform(df[vector_column], lambda x: x.cast("double") * scale)
    has_valid_norm = (
        aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < _MAX_SQUARED_NORM
    )
    quantized = df.filter(has_valid_norm & df[id_column].isNotNull()).select(
        df[id_column].cast("long").alias("vec_id"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )
    return quantized.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    slices: int = 2,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantize``. A query never matches its own id,
    ties go to the smaller id, and all candidates are returned if there are fewer than ``k``. Shorter
    vectors are zero-padded. ``slices`` and ``block_rows`` affect only performance.
    """
    if min(k, slices, block_rows) < 1:
        raise ValueError("k, slices and block_rows must be positive")
    # Among identical vectors, only the k + 1 smallest ids can appear in a result.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates = candidates.select("vec_id", "vector", duplicate_rank.alias("copy"))
    candidates = materialize(candidates.filter(col("copy") <= k + 1).drop("copy"))
    queries = queries.select(
        col("vec_id").alias("query_id"), col("vector").alias("query")
    )
    n_query_blocks, n_blocks = (
        df.count() // block_rows + 1 for df in (queries, candidates)
    )
    block = _hash_to_block("vec_id", n_blocks).alias("block")
    queries = queries.withColumn(
        "query_block", _hash_to_block("query_id", n_query_blocks)
    )
    tiles = candidates.select(
        "*", block, _explode_block_ids(n_query_blocks).alias("query_block")
    )

    def score_tiles(requests: DataFrame, score_fn: Callable) -> DataFrame:
        sides = [
            repartition_for_parallelism(side, *_TILE_KEYS).groupBy(*_TILE_KEYS)
            for side in (requests, tiles)
        ]
        return (
            sides[0]
            .cogroup(sides[1])
            .applyInArrow(
                lambda asked, candidate_table: _score_tile(
                    asked, candidate_table, score_fn
                ),
                "query_id long, vec_id long, score long",
            )
        )

    local_top_k = score_tiles(
        queries.withColumn("block", _explode_block_ids(n_blocks)),
        partial(_score_local_top_k, k, slices),
    )
    kth_entry = max_by(
        struct(col("score").alias("cutoff"), col("vec_id").alias("last")), "rank"
    )
    cutoffs = (
        _select_top_k(local_top_k, k).groupBy("query_id").agg(kth_entry.alias("bar"))
    )
    cutoffs = materialize(cutoffs.select("query_id", "bar.*"))

    queries_with_cutoff = queries.join(cutoffs, "query_id").withColumn(
        "block", _explode_block_ids(n_blocks)
    )
    partial_scores = score_tiles(
        queries_with_cutoff, partial(_scores_above_threshold, slices)
    )
    partial_sums = partial_scores.groupBy("query_id", "vec_id").agg(
        F.sum("score").alias("score"), (slices - count("*")).alias("missing")
    )
    # A partial score that was not returned is at most cutoff / slices.
    upper_bound = col("score") + col("missing") * expr(f"cutoff div {slices}")
    shortlist = partial_sums.join(cutoffs, "query_id").filter(
        upper_bound >= col("cutoff")
    )

    ids_to_rescore = shortlist.groupBy("query_id", block).agg(
        collect_list("vec_id").alias("wanted")
    )
    return _select_top_k(
        score_tiles(queries.join(ids_to_rescore, "query_id"), _exact_scores), k
    )


def _hash_to_block(id_column: str, n_blocks: int) -> Column:
    return pmod(xxhash64(id_column), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = scores.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _score_tile(
    requests: pa.Table, candidate_table: pa.Table, score_fn: Callable
) -> pa.Table:
    """Score one query block against one candidate block, in small batches of queries."""
    if not len(requests) or not len(candidate_table):
        return _SCORE_SCHEMA.empty_table()
    candidate_table = candidate_table.sort_by("vec_id")
    lengths = (
        pc.list_value_length(vectors)
        for vectors in (requests["query"], candidate_table["vector"])
    )
    width = max(pc.max(length).as_py() for length in lengths)
    candidates = _Vectors(
        candidate_table["vec_id"].to_numpy(),
        _pad_vectors(candidate_table["vector"], width),
    )
    score_batches = []
    for query_batch in requests.to_batches(
        _SCORE_BATCH_SIZE // len(candidate_table) + 1
    ):
        queries = _Vectors(
            query_batch["query_id"].to_numpy(),
            _pad_vectors(query_batch["query"], width),
        )
        for rows, columns, scores in score_fn(query_batch, queries, candidates):
            arrays = [queries.ids[rows], candidates.ids[columns], scores]
            score_batches.append(pa.record_batch(arrays, schema=_SCORE_SCHEMA))
    return pa.Table.from_batches(score_batches, _SCORE_SCHEMA).combine_chunks()


def _pad_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _iter_partial_scores(
    queries: _Vectors, candidates: _Vectors, slices: int
) -> Iterator[np.ndarray]:
    """Yield the partial scores of all query-candidate pairs for each slice of the dimensions."""
    self_matches = np.nonzero(queries.ids[:, None] == candidates.ids)
    for offset in range(slices):
        left = queries.values[:, offset::slices]
        right = candidates.values[:, offset::slices]
        max_product = int(np.abs(left).max(initial=0)) * int(
            np.abs(right).max(initial=0)
        )
        # Floating point is much faster, and exact while every sum stays below 2 ** 53.
        dtype = float if max_product * left.shape[1] < 2**53 else np.int64
        scores = (left.astype(dtype) @ right.astype(dtype).T).astype(np.int64)
        scores[self_matches] = _EXCLUDED_SCORE
        yield scores


def _iter_total_scores(
    queries: _Vectors, candidates: _Vectors, rows: np.ndarray, columns: np.ndarray
) -> Iterator[tuple]:
    for batch in flat.batch_slices(
        np.full(len(rows), queries.values.shape[1]), _SCORE_BATCH_SIZE
    ):
        left = queries.values[rows[batch]]
        right = candidates.values[columns[batch]]
        yield rows[batch], columns[batch], np.einsum("ij,ij->i", left, right)


def _score_local_top_k(
    k: int, slices: int, _: pa.RecordBatch, queries: _Vectors, candidates: _Vectors
) -> Iterator[tuple]:
    """Phase 1: compute total scores for the top ``k`` entries of each score list."""
    rows = np.arange(len(queries.ids))
    selected = np.zeros((len(rows), len(candidates.ids)), bool)
    for scores in _iter_partial_scores(queries, candidates, slices):
        for _ in range(min(k, len(candidates.ids))):
            best = scores.argmax(axis=1)
            selected[rows, best] |= scores[rows, best] != _EXCLUDED_SCORE
            scores[rows, best] = _EXCLUDED_SCORE
    return _iter_total_scores(queries, candidates, *np.nonzero(selected))


def _scores_above_threshold(
    slices: int, asked: pa.RecordBatch, queries: _Vectors, candidates: _Vectors
) -> Iterator[tuple]:
    """Phase 2: yield partial scores that reach the candidate's required total / ``slices``."""
    loses_ties = candidates.ids > asked["last"].to_numpy()[:, None]
    required_total = asked["cutoff"].to_numpy()[:, None] + loses_ties
    threshold = -(-required_total // slices)
    for scores in _iter_partial_scores(queries, candidates, slices):
        rows, columns = np.nonzero(scores >= threshold)
        yield rows, columns, scores[rows, columns]


def _exact_scores(
    asked: pa.RecordBatch, queries: _Vectors, candidates: _Vectors
) -> Iterator[tuple]:
    """Phase 3: compute total scores for each query's remaining candidates."""
    lengths = pc.list_value_length(asked["wanted"]).to_numpy()
    columns = np.searchsorted(candidates.ids, asked["wanted"].flatten().to_numpy())
    return _iter_total_scores(
        queries,
        candidates,
        flat.parent_indices(flat.lengths_to_offsets(lengths)),
        columns,
    )
