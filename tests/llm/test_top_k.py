"""Test the top-k threshold algorithm against brute-force scoring of all pairs."""

import math
import random

import duckdb
import pytest

from tests.comparison import assert_same_rows, collect_tuples
from tests.frames import create_df
from trialmill.crosscheck import build_reference_query
from trialmill.llm import jobs
from trialmill.llm.top_k import quantize, search

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return results


@pytest.mark.parametrize(
    "slices, block_rows, largest", [(2, 8192, 200), (3, 25, 2), (8, 60, 2**28)]
)
def test_search_handles_ties_duplicates_and_negative_scores(
    spark, slices, block_rows, largest
):
    rng = random.Random(slices)
    vectors = [[rng.randint(-largest, largest) for _ in range(6)] for _ in range(200)]
    vectors += [vectors[0]] * 100 + [[0] * 6, [], [3], [1] * 9] * 4
    rows = list(enumerate(rng.sample(vectors, len(vectors)), -50))
    queries = rows[::4] + [(999, []), (998, [-1] * 6)]
    queries_df = create_df(spark, queries, VECTORS_SCHEMA)
    candidates_df = create_df(spark, rows, VECTORS_SCHEMA)
    result_df = search(queries_df, candidates_df, 5, slices, block_rows)
    assert_same_rows(result_df.collect(), brute_force_top_k(queries, rows, 5))


@pytest.mark.parametrize(
    "rows", [[], [(1, [4])], [(1, [1, 2]), (2, [-3, -1]), (3, [-1, -9])]]
)
def test_search_handles_fewer_than_k_candidates(spark, rows):
    conflicting_schema = f"{VECTORS_SCHEMA}, score string, block int"
    vectors_df = create_df(
        spark, [(*row, "extra", 0) for row in rows], conflicting_schema
    )
    assert_same_rows(
        search(vectors_df, vectors_df, 5).collect(), brute_force_top_k(rows, rows, 5)
    )


def test_quantize_drops_invalid_vectors_and_deduplicates_ids(table):
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf], [1e30]]
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, []),
        (3, [2.0]),
        (3, [1.0]),
        (None, [1.0]),
    ]
    input_df = table(
        rows + list(enumerate(invalid_vectors, 10)), "id int, embedding array<float>"
    )
    actual = collect_tuples(quantize(input_df, "id", "embedding"))
    assert sorted(actual) == [(1, [128, -1]), (2, []), (3, [256])]


def test_nearest_vectors_matches_reference_sql_on_sample_data(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(build_reference_query(jobs.nearest_vectors)).fetchall()
    assert_same_rows(jobs.nearest_vectors(spark, sample_dir).collect(), expected)
