"""Histogram-based top-k selection returns the same results as a full sort of all scores."""

import math
import random

import pyarrow.parquet as pq
import pytest

from tests.llm.rows import row_multiset
from tillhouse.llm.queries import nearest_vectors
from tillhouse.llm.top_k import BLOCK_COMPONENTS, quantize, compute_tile_grid, top_k
from tillhouse.sources.literals import literal_table


def create_vectors_df(spark, rows):
    return literal_table(
        spark, list(rows), "vec_id long, vector array<long>"
    ).selectExpr("*", "'' AS tile", "'' AS norm")


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
        ]
        top_matches = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, start=1)
        )


def test_handles_ties_duplicates_and_edge_case_rows(spark):
    rng = random.Random(8)
    vectors = {
        vec_id: [rng.randint(-3, 3) for _ in range(4)] if vec_id % 3 else [2, 2, 2, 2]
        for vec_id in range(150)
    }
    vectors |= {200: [0, 0, 0, 0], 201: [], 205: [5], 210: [1, 1, 1, 1, 9]}
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 5 == 0}
    edge_cases = [
        (None, [9, 9, 9, 9]),
        (300, None),
        (305, [9, None]),
        (0, [2, 2, 2, 2]),
        (0, [1, 9, 9, 9]),
    ]
    result_df = top_k(
        create_vectors_df(spark, [*queries.items(), *edge_cases]),
        create_vectors_df(spark, [*vectors.items(), *edge_cases]),
        7,
        4,
        block_rows=16,
    )
    assert row_multiset(result_df) == row_multiset(
        brute_force_top_k(queries, vectors, 7)
    )


def test_handles_fewer_than_k_candidates_and_scores_beyond_float_precision(spark):
    vectors = {1: [2**29, 1], 2: [2**29, 2], 3: [2**29, 3], 4: [-(2**29), 0]}
    assert row_multiset(
        top_k(
            create_vectors_df(spark, vectors.items()),
            create_vectors_df(spark, vectors.items()),
            5,
        )
    ) == row_multiset(brute_force_top_k(vectors, vectors, 5))
    with pytest.raises(ValueError, match="overflow"):
        top_k(
            create_vectors_df(spark, [(1, [2**40])]),
            create_vectors_df(spark, [(2, [2**40])]),
            1,
        )


def test_block_size_grows_with_row_count_and_shrinks_with_vector_dimension(spark):
    assert compute_tile_grid(spark, 2**20, 2**30, depth=64) == (2**5, 2**15)
    assert (
        2**30 // compute_tile_grid(spark, 1, 2**30, depth=8192)[1] * 8192
        == BLOCK_COMPONENTS
    )
    assert compute_tile_grid(spark, 100, 2**14, depth=64) == (1, 4)


def test_empty_input_returns_no_rows(spark):
    assert (
        top_k(
            create_vectors_df(spark, [(1, [1])]), create_vectors_df(spark, []), 3
        ).collect()
        == []
    )
    assert (
        top_k(
            create_vectors_df(spark, []), create_vectors_df(spark, [(1, [1])]), 3
        ).collect()
        == []
    )


def test_only_finite_embeddings_are_quantized(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, None),
        (3, [1.0, None]),
        (4, [math.nan]),
        (5, [-math.inf]),
        (6, []),
    ]
    embeddings_df = literal_table(spark, rows, "vec_id long, embedding array<float>")
    assert row_multiset(quantize(embeddings_df)) == row_multiset(
        [(1, [128, -1]), (6, [])]
    )


def test_nearest_neighbours_match_brute_force_on_sample_data(spark, small):
    rows = pq.read_table(small / "embeddings.parquet").to_pylist()
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]] for row in rows
    }
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0}
    assert row_multiset(nearest_vectors(spark, small)) == row_multiset(
        brute_force_top_k(queries, vectors, 5)
    )
