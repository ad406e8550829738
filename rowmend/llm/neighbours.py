"""Exact top-k inner product search using a block matrix join.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks forms a tile. Each tile
multiplies int8-quantised vectors to estimate every inner product with an error bound. Only pairs that
cannot be pruned by those bounds are rescored in double precision, and the per-tile results are combined
with a heap merge. The bounds are conservative, so the result matches a brute-force search.
"""

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.llm.arrays import (
    build_list_array,
    counts_to_offsets,
    ranges,
    find_run_starts,
)
from rowmend.session import get_shuffle_partitions

_TILE_KEY = ["dimensions", "query_block", "block"]
_PRODUCTS_PER_BATCH = 1 << 20
# Up to this many dimensions, int8 dot products are exact in float32, where BLAS is fastest.
_MAX_EXACT_DIMENSIONS = 2**24 // 127**2
# Allows for floating-point rounding in the error bounds themselves, relative to unit-norm vectors.
_ROUNDING_TOLERANCE = 1e-9


class _QuantisedVectors(NamedTuple):
    """Vectors approximated as ``codes * scales``, with their original norms and quantisation error norms."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    query_rows: int = 4096,
    candidate_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` candidates per query by inner product, as query_id, rank, vec_id and score.

    Both inputs need vec_id and embedding columns. A query never matches its own id, and ties are broken
    by the smaller id. Rows are skipped if the id is null, or if the vector is null, empty, all zeros or has
    a null or non-finite element. Only vectors of the same dimension are compared, and duplicate ids are
    deduplicated by keeping the best score. Other columns are ignored, and the result is empty if either
    input is empty. Each tile holds about ``query_rows`` queries and ``candidate_rows`` candidates.
    """
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    n_query_blocks = -(-queries.count() // query_rows) or 1
    n_candidate_blocks = -(-candidates.count() // candidate_rows) or 1
    # Fix the partition count: adaptive query execution would size partitions by bytes, not by compute cost.
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    left = queries.withColumns(
        {
            "query_block": _block_id(n_query_blocks),
            "block": _explode_block_ids(n_candidate_blocks),
        }
    )
    right = candidates.withColumns(
        {
            "query_block": _explode_block_ids(n_query_blocks),
            "block": _block_id(n_candidate_blocks),
        }
    )
    left, right = (
        df.repartition(n_partitions, *_TILE_KEY).groupBy(*_TILE_KEY)
        for df in (left, right)
    )

    def search(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        return _search_tile(query_tile, candidate_tile, k)

    tile_results = left.cogroup(right).applyInArrow(
        search, "query_id long, vec_ids array<long>, scores array<double>"
    )
    by_query = tile_results.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        partial(_merge_top_k, k), "query_id long, rank int, vec_id long, score double"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return valid_df.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimensions"),
    )


def _block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _tile_to_matrix(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = tile["embedding"].combine_chunks().flatten().to_numpy()
    return tile["vec_id"].to_numpy(), values.reshape(len(tile), -1).astype(float)


def _quantise(vectors: np.ndarray) -> _QuantisedVectors:
    scales = np.abs(vectors).max(1) / 127
    codes = np.rint(vectors / scales[:, None]).astype(np.int8)
    errors = np.linalg.norm(vectors - codes * scales[:, None], axis=1)
    return _QuantisedVectors(codes, scales, np.linalg.norm(vectors, axis=1), errors)


def _search_tile(query_tile: pa.Table, candidate_tile: pa.Table, k: int) -> pa.Table:
    results = [
        (
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros(0),
        )
    ]
    if len(query_tile) and len(candidate_tile):
        (query_ids, queries), (candidate_ids, candidates) = _tile_to_matrix(
            query_tile
        ), _tile_to_matrix(candidate_tile.sort_by("vec_id"))
        quantised = _quantise(candidates)
        exact_dtype = (
            np.float32 if candidates.shape[1] <= _MAX_EXACT_DIMENSIONS else np.float64
        )
        quantised = quantised._replace(codes=quantised.codes.astype(exact_dtype))
        candidate_columns = np.ascontiguousarray(candidates.T)
        batch_size = max(1, _PRODUCTS_PER_BATCH // len(candidate_ids))
        for start in range(0, len(queries), batch_size):
            batch_ids = query_ids[start : start + batch_size]
            batch_queries = queries[start : start + batch_size]
            query_idx, candidate_idx = _prune_candidates(
                _quantise(batch_queries), batch_ids, quantised, candidate_ids, k
            )
            scores = np.zeros(len(query_idx))
            # Sum in dimension order so that identical vectors tie exactly, regardless of tile or position.
            for query_column, candidate_column in zip(
                batch_queries.T, candidate_columns
            ):
                scores += query_column[query_idx] * candidate_column[candidate_idx]
            results.append(
                (
                    batch_ids,
                    *_select_top_k(
                        query_idx,
                        candidate_ids[candidate_idx],
                        scores,
                        len(batch_queries),
                        k,
                    ),
                )
            )
    query_ids, counts, vec_ids, scores = map(np.concatenate, zip(*results))
    vec_ids = build_list_array(vec_ids, counts_to_offsets(counts))
    scores = build_list_array(scores, counts_to_offsets(counts))
    return pa.table({"query_id": query_ids, "vec_ids": vec_ids, "scores": scores})


def _prune_candidates(
    queries: _QuantisedVectors,
    query_ids: np.ndarray,
    candidates: _QuantisedVectors,
    candidate_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) indices whose upper bound is at least the query's k-th largest lower bound."""
    products = queries.codes.astype(candidates.codes.dtype) @ candidates.codes.T
    estimates = products * candidates.scales * queries.scales[:, None]
    # By Cauchy-Schwarz, |q.x - q'.x'| <= |q| |x - x'| + |q - q'| |x'|.
    error_bounds = np.outer(
        queries.norms, candidates.errors + _ROUNDING_TOLERANCE * candidates.norms
    )
    error_bounds += np.outer(queries.errors, candidates.norms + candidates.errors)
    is_not_self = query_ids[:, None] != candidate_ids
    is_first_of_id = np.diff(candidate_ids, prepend=candidate_ids[0] ^ 1) != 0
    lower_bounds = np.where(
        is_not_self & is_first_of_id, estimates - error_bounds, -np.inf
    )
    thresholds = (
        np.partition(lower_bounds, -k, axis=1)[:, -k, None]
        if len(candidate_ids) >= k
        else -np.inf
    )
    return np.nonzero(is_not_self & (estimates + error_bounds >= thresholds))


def _select_top_k(
    query_idx: np.ndarray,
    candidate_ids: np.ndarray,
    scores: np.ndarray,
    n_queries: int,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's result count and top-k ids and scores. Pairs must be sorted by query and candidate id."""
    run_starts = find_run_starts(query_idx, candidate_ids)
    query_idx = query_idx[run_starts]
    candidate_ids = candidate_ids[run_starts]
    scores = np.maximum.reduceat(scores, run_starts)
    counts = np.bincount(query_idx, minlength=n_queries)
    top_k_idx = np.lexsort((-scores, query_idx))[
        ranges(counts_to_offsets(counts)[:-1], np.minimum(counts, k))
    ]
    return np.minimum(counts, k), candidate_ids[top_k_idx], scores[top_k_idx]


def _merge_top_k(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_ranked_rows() -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(*[column.to_pylist() for column in batch.columns])
        )
        for query_id, tile_results in groupby(rows, itemgetter(0)):
            top_k: dict[int, float] = {}
            for _, vec_ids, scores in tile_results:
                previous_top_k = [(-score, vec_id) for vec_id, score in top_k.items()]
                top_k = {}
                for negated_score, vec_id in heapq.merge(
                    previous_top_k,
                    [(-score, vec_id) for vec_id, score in zip(vec_ids, scores)],
                ):
                    top_k.setdefault(vec_id, -negated_score)
                    if len(top_k) == k:
                        break
            yield from (
                (query_id, rank, *entry) for rank, entry in enumerate(top_k.items(), 1)
            )

    column_types = {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
    ranked_rows = iter_ranked_rows()
    while rows := list(islice(ranked_rows, 10_000)):
        yield pa.record_batch(
            list(map(pa.array, zip(*rows), column_types.values())),
            names=list(column_types),
        )
