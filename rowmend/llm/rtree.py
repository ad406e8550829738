"""An R-tree over integer vectors, bulk-loaded with Sort-Tile-Recursive (Leutenegger, López and Edgington, 1997).

Within a bounding box, each coordinate's contribution to an inner product lies in an interval, so summing the
interval endpoints bounds the score. Search is best-first over a priority queue, and prunes every box that is
outside the query's score range or strictly below its k-th best score. Results are exact, including ties.
"""

import heapq
import math
from itertools import count
from typing import NamedTuple

import numpy as np

from rowmend.llm.arrays import ranges, find_run_starts

NO_SCORE = np.iinfo(np.int64).min


class SearchQueries(NamedTuple):
    """A batch of queries, each with a vector, an id to exclude, a label and an inclusive score range."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


class _Node(NamedTuple):
    """A leaf holds row indices in ``rows``. An internal node holds its children and their bounding boxes."""

    rows: np.ndarray | None
    children: list["_Node"] | None = None
    lows: np.ndarray | None = None
    highs: np.ndarray | None = None


def sort_tile_recursive(
    points: np.ndarray, capacity: int, axes: np.ndarray
) -> list[np.ndarray]:
    """Group point indices into tiles of ``capacity``: split into slabs on the first axis, then recurse on the rest."""

    def build_tiles(indices: np.ndarray, axes: np.ndarray) -> list[np.ndarray]:
        n_tiles = -(-len(indices) // capacity)
        if n_tiles <= 1:
            return [indices]
        ordered = indices[np.argsort(points[indices, axes[0]], kind="stable")]
        slab_size = capacity * -(-n_tiles // math.ceil(n_tiles ** (1 / len(axes))))
        return [
            tile
            for i in range(0, len(ordered), slab_size)
            for tile in build_tiles(ordered[i : i + slab_size], axes[1:])
        ]

    return build_tiles(np.arange(len(points)), axes)


def rank_axes_by_spread(points: np.ndarray) -> np.ndarray:
    """Order axes by descending standard deviation. In high dimensions, tiling ends before every axis is used."""
    return np.argsort(-points.astype(float).std(0), kind="stable")


class RTree:
    """An index of vectors with ids and integer labels. The label is an extra box dimension, also used for pruning.

    With ``same_label``, a query matches only rows with its own label, and each label is tiled separately;
    otherwise it matches only rows with other labels. The vector dtype must represent every inner product exactly.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        same_label: bool,
        leaf_rows: int = 128,
        fanout: int = 8,
    ) -> None:
        self._vectors = vectors
        self._ids = ids
        self._labels = labels
        self._same_label = same_label
        self.n_scored = 0
        lows = highs = np.column_stack([vectors, labels])
        tiles = self._tiles(lows, leaf_rows)
        nodes = [_Node(tile) for tile in tiles]
        while len(nodes) > 1:
            lows, highs = np.array([lows[tile].min(0) for tile in tiles]), np.array(
                [highs[tile].max(0) for tile in tiles]
            )
            tiles = self._tiles(lows + highs, fanout)
            nodes = [
                _Node(None, [nodes[i] for i in tile], lows[tile], highs[tile])
                for tile in tiles
            ]
        self._root = nodes[0]

    def _tiles(self, points: np.ndarray, capacity: int) -> list[np.ndarray]:
        """Tile points whose last coordinate is a label. Labels with too few points to fill a tile share one."""
        slabs = [np.arange(len(points))]
        if self._same_label:
            ordered = np.argsort(points[:, -1], kind="stable")
            label_starts = find_run_starts(points[ordered, -1])
            slabs = np.split(
                ordered, label_starts[find_run_starts(label_starts // capacity)][1:]
            )
        axes = np.append(rank_axes_by_spread(points[:, :-1]), -1)
        return [
            slab[tile]
            for slab in slabs
            for tile in sort_tile_recursive(points[slab], capacity, axes)
        ]

    def search(
        self, queries: SearchQueries, k: int, batch: int = 512
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores and ids of the top ``k`` rows for each query, breaking ties by smaller id.

        Short results are padded with ``NO_SCORE``. Up to ``batch`` nearby queries share one priority queue,
        so that boxes and leaves are scored by matrix products; each query is still pruned independently.
        """
        scores = np.full((len(queries.ids), k), NO_SCORE)
        ids = np.zeros((len(queries.ids), k), np.int64)
        for query_batch in self._tiles(
            np.column_stack([queries.vectors, queries.labels]), batch
        ):
            counter = count()
            queue = [
                (
                    0,
                    next(counter),
                    self._root,
                    query_batch,
                    queries.highest[query_batch],
                )
            ]
            while queue:
                _, _, node, active, upper = heapq.heappop(queue)
                active = active[upper >= scores[active, -1]]
                if len(active) == 0:
                    continue
                if node.children is None:
                    self._scan(node.rows, queries, active, scores, ids)
                    continue
                for child, upper, can_match in zip(
                    node.children, *self._bounds(node, queries, active)
                ):
                    if can_match.any():
                        heapq.heappush(
                            queue,
                            (
                                -upper[can_match].max(),
                                next(counter),
                                child,
                                active[can_match],
                                upper[can_match],
                            ),
                        )
        return scores, ids

    def _bounds(
        self, node: _Node, queries: SearchQueries, active: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per child and query, the score's upper bound and whether the box can contain a match."""
        positive = np.maximum(queries.vectors[active], 0).T
        negative = np.minimum(queries.vectors[active], 0).T
        lows = node.lows[:, :-1]
        highs = node.highs[:, :-1]
        lower = lows @ positive + highs @ negative
        upper = highs @ positive + lows @ negative
        label = queries.labels[active]
        min_label = node.lows[:, -1:]
        max_label = node.highs[:, -1:]
        has_label = (
            (min_label <= label) & (label <= max_label)
            if self._same_label
            else (min_label != label) | (max_label != label)
        )
        return upper, has_label & (upper >= queries.lowest[active]) & (
            lower <= queries.highest[active]
        )

    def _scan(
        self,
        rows: np.ndarray,
        queries: SearchQueries,
        active: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Merge a leaf's rows into the top-k results of the active queries, in place."""
        products = queries.vectors[active] @ self._vectors[rows].T
        self.n_scored += products.size
        thresholds = np.maximum(queries.lowest[active], scores[active, -1])
        active_idx, row_idx = np.nonzero(
            (products >= thresholds[:, None])
            & (products <= queries.highest[active, None])
        )
        query_idx = active[active_idx]
        hit_scores = products[active_idx, row_idx].astype(np.int64)
        hit_ids = self._ids[rows[row_idx]]
        label_ok = (
            self._labels[rows[row_idx]] == queries.labels[query_idx]
        ) == self._same_label
        qualifies = (
            label_ok
            & (hit_ids != queries.ids[query_idx])
            & ((hit_scores > scores[query_idx, -1]) | (hit_ids < ids[query_idx, -1]))
        )
        changed = np.unique(query_idx[qualifies])
        k = scores.shape[1]
        query_idx = np.append(np.repeat(changed, k), query_idx[qualifies])
        hit_scores = np.append(scores[changed], hit_scores[qualifies])
        hit_ids = np.append(ids[changed], hit_ids[qualifies])
        order = np.lexsort((hit_ids, ~hit_scores, query_idx))
        top_k = order[
            ranges(find_run_starts(query_idx[order]), np.full(len(changed), k))
        ].reshape(-1, k)
        scores[changed], ids[changed] = hit_scores[top_k], hit_ids[top_k]
