"""Tests for tiled nearest neighbour search against a brute-force reference."""

import numpy as np

from rowmend.llm.neighbours import find_nearest_neighbours
from tests.llm.corpus import documents
from tests.support import assert_same_rows, to_tuples

SCHEMA = "vec_id long, embedding array<float>"


def reference_knn(queries, candidates, k):
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_full_recall_across_tiles_with_varied_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(900, 24)) * rng.lognormal(size=(900, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0] * 5
    # These vectors differ by less than one 8-bit quantization step.
    vectors[1::9] = vectors[0] * 5 + rng.normal(size=(100, 24)) * 1e-4
    rows = list(enumerate(vectors.tolist()))
    queries = documents(spark, rows[::20], SCHEMA)
    candidates = documents(spark, rows, SCHEMA)
    actual = find_nearest_neighbours(
        queries, candidates, k=20, query_rows=16, candidate_rows=200
    )
    assert_same_rows(actual, reference_knn(rows[::20], rows, 20))


def test_skips_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (3, [1.0, 2.0, 3.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = documents(spark, rows, SCHEMA)
    assert_same_rows(
        find_nearest_neighbours(vectors, vectors), [(1, 1, 2, -2.0), (2, 1, 1, -2.0)]
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty_df = documents(spark, [], SCHEMA)
    single_row_df = documents(spark, [(1, [1.0])], SCHEMA)
    assert (
        to_tuples(find_nearest_neighbours(empty_df, single_row_df))
        == to_tuples(find_nearest_neighbours(single_row_df, empty_df))
        == []
    )
