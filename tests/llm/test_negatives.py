"""Tests for R-tree search and hard negative mining against a brute-force ranking."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowmend.llm import negatives
from rowmend.llm.negatives import mine_hard_negatives
from rowmend.llm.rtree import NO_SCORE, SearchQueries, RTree, sort_tile_recursive
from tests.llm.corpus import documents
from tests.support import assert_same_rows, to_tuples

SCHEMA = "vec_id long, embedding array<double>, label int"


def test_sort_tile_recursive_partitions_grid_into_full_square_tiles():
    grid = np.random.default_rng(0).permutation(
        [(x, y) for x in range(16) for y in range(16)]
    )
    tiles = sort_tile_recursive(grid, 16, np.arange(2))
    assert sorted(np.concatenate(tiles)) == list(range(256))
    assert {tuple(np.ptp(grid[tile], axis=0)) for tile in tiles} == {(3, 3)}


@pytest.mark.parametrize("same_label", [True, False])
@pytest.mark.parametrize(
    ("dimensions", "n_labels", "max_share_scored"),
    [(2, 3, 0.15), (3, 500, 0.5), (40, 3, 1)],
)
def test_rtree_search_matches_brute_force_and_prunes_nodes(
    same_label, dimensions, n_labels, max_share_scored
):
    rng = np.random.default_rng(dimensions)
    vectors = rng.integers(-20, 21, (5000, dimensions)).astype(float)
    labels = rng.integers(0, n_labels, 5000)
    ids = rng.permutation(5000)
    min_scores = rng.integers(-200, 300, 100)
    queries = SearchQueries(
        vectors[:100],
        ids[:100],
        labels[:100],
        min_scores,
        min_scores + rng.integers(0, 200, 100),
    )
    tree = RTree(vectors, ids, labels, same_label, leaf_rows=16, fanout=4)
    for scores, result_ids, (vector, query_id, label, low, high) in zip(
        *tree.search(queries, 7, batch=8), zip(*queries)
    ):
        dot_products = vectors @ vector
        is_eligible = (
            (dot_products >= low)
            & (dot_products <= high)
            & ((labels == label) == same_label)
            & (ids != query_id)
        )
        expected = sorted(zip(-dot_products[is_eligible], ids[is_eligible]))[:7]
        assert [
            (-score, vec_id)
            for score, vec_id in zip(scores, result_ids)
            if score != NO_SCORE
        ] == expected
    assert tree.n_scored <= max_share_scored * 100 * 5000


def reference_negatives(rows, anchor_stride):
    valid_by_id = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and abs(256 * x) < 2**63 for x in vector
        ):
            entry = (label, [math.floor(256 * x) for x in vector])
            valid_by_id[vec_id] = min(valid_by_id.get(vec_id, entry), entry)
    for anchor_id in (vec_id for vec_id in valid_by_id if vec_id % anchor_stride == 0):
        label, anchor_vector = valid_by_id[anchor_id]
        candidates = [
            (other_id, *entry)
            for other_id, entry in valid_by_id.items()
            if other_id != anchor_id and len(entry[1]) == len(anchor_vector)
        ]
        scored = sorted(
            (-math.sumprod(anchor_vector, vector), other_id, other_label == label)
            for other_id, other_label, vector in candidates
        )
        scored = [entry for entry in scored if abs(entry[0]) < 2**63]
        for positive_score, positive_id in [
            (-negated_score, other_id)
            for negated_score, other_id, same_label in scored
            if same_label
        ][:5]:
            hard_negatives = [
                (-negated_score, other_id)
                for negated_score, other_id, same_label in scored
                if not same_label
                and 30 * positive_score <= -100 * negated_score <= 90 * positive_score
            ]
            yield from (
                (anchor_id, positive_id, rank, negative_id, positive_score, score)
                for rank, (score, negative_id) in enumerate(hard_negatives[:10], 1)
            )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_rows": 200, "block_rows": 40}, {"shard_rows": 10, "block_rows": 20}],
)
def test_ties_and_skewed_data_match_reference_across_tile_sizes(
    spark, no_broadcasts, sizes
):
    rng = random.Random(0)
    vectors = [
        [rng.randint(-3, 3) / 256 for _ in range(4)] if i % 3 else [1 / 128] * 4
        for i in range(900)
    ]
    rows = [
        (i - 450, vector, rng.choice([0, 0, 0, 1, 2, i]))
        for i, vector in enumerate(vectors)
    ]
    expected = list(reference_negatives(rows, 20))
    assert len(expected) > 1000
    assert_same_rows(
        mine_hard_negatives(
            documents(spark, rows, SCHEMA), F.col("vec_id") % 20 == 0, **sizes
        ),
        expected,
    )


def test_search_wave_output_stays_bounded_as_shard_count_grows(spark, monkeypatch):
    rng = random.Random(1)
    search_wave = negatives._search_wave
    wave_stats = []
    vectors = [
        [rng.randint(0, 99) / 256 for _ in range(3)] if i % 3 else [0.2] * 3
        for i in range(12_800)
    ]
    rows = [(i, vector, rng.randrange(2)) for i, vector in enumerate(vectors)]

    def search_wave_spy(searches, candidates, k, same_label, shards, tiling):
        matches = search_wave(searches, candidates, k, same_label, shards, tiling)
        wave_stats.append(
            (
                len(shards),
                matches.count()
                / (k * searches.agg(F.sum(F.size("windows"))).first()[0]),
            )
        )
        return matches

    monkeypatch.setattr(negatives, "_search_wave", search_wave_spy)
    actual = mine_hard_negatives(
        documents(spark, rows, SCHEMA), F.col("vec_id") % 640 == 0, shard_rows=50
    )
    assert_same_rows(actual, reference_negatives(rows, 640))
    assert [n_shards for n_shards, _ in wave_stats] == [8, 56, 192] * 2
    assert max(lists_per_search for _, lists_per_search in wave_stats) < 10


def test_handles_edge_cases_score_bounds_and_scores_beyond_double_precision(spark):
    rows = [
        *[(i, [score / 256], 1) for i, score in enumerate([1, 100, -5, 0])],
        *[
            (10 + i, [score / 256], 2)
            for i, score in enumerate([29, 30, 90, 91, 0, -3, -0.5])
        ],
        (20, None, 1),
        (21, [None], 2),
        (22, [math.nan], 2),
        (23, [-math.inf], 2),
        (24, [1e300], 2),
        (25, [0.2], None),
        (None, [0.2], 2),
        (11, [30 / 256], 2),
        (12, [0.9], 3),
        *[(30 + i, [], i % 2) for i in range(3)],
        *[(40 + i, [3e6 + i / 256, 1e6 * i + 1 / 256], i // 2) for i in range(5)],
        (45, [1e12, 1e12], 0),
        (46, [1 / 256, 0.0], 0),
        (47, [5e11, -1e12], 1),
        *[(50 + i, [0.5 - i / 10] * 3000, i // 2) for i in range(4)],
    ]
    actual = to_tuples(mine_hard_negatives(documents(spark, rows, SCHEMA), F.lit(True)))
    assert_same_rows(actual, reference_negatives(rows, 1))
    assert sorted(row[2:] for row in actual if row[:2] == (0, 1)) == [
        (1, 12, 100, 90),
        (2, 11, 100, 30),
    ]
    assert max(row[-1] for row in actual) > 2**53


def test_empty_input_or_no_anchors_returns_no_rows(spark):
    assert (
        to_tuples(mine_hard_negatives(documents(spark, [], SCHEMA), F.lit(True))) == []
    )
    assert (
        to_tuples(
            mine_hard_negatives(
                documents(spark, [(1, [1.0], 1)], SCHEMA), F.lit(None).cast("boolean")
            )
        )
        == []
    )
