"""Weighted word shingle sets and their DartMinHash signatures (Christiani, 2020).

A dart is a pseudorandom (element, weight, rank) point derived from a hash, so all sets share the same darts.
It hits a set if its weight is below that element's weight in the set. Each signature coordinate stores the
minimum rank of the hits assigned to it, so two sets match in a coordinate with probability equal to their
weighted Jaccard similarity. A signature of length k needs only about k log k darts, regardless of set size.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rowmend.llm.arrays import (
    GOLDEN_GAMMA,
    expand_group_indices,
    splitmix64,
    counts_to_offsets,
    ranges,
    find_run_starts,
    iter_slices,
    split_words,
)

_ELEMENT_BITS = np.uint64(50)
_AREAS_PER_BATCH = 1 << 16
# Poisson(1) CDF, inverted to map 16 bits of a unit area's hash to its dart count.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])


class WeightedSets(NamedTuple):
    """A batch of weighted sets, stored as flat element and weight arrays with per-set offsets."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Build the set of lowercased word shingles for each text in a batch, weighted by frequency.

    A text with fewer than ``shingle_size`` words, including an empty one, yields one shingle of all its words.
    """
    words = split_words(texts, lower=True)
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_size + 1, 1)
    starts = counts_to_offsets(np.maximum(n_words, shingle_size))
    padded = np.zeros(starts[-1], np.uint64)
    padded[ranges(starts[:-1], n_words)] = words.hashes()
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift + len(hashes)]
    # Pack the text index into the high bits so that a single sort groups equal shingles within each text.
    keys = splitmix64(hashes[ranges(starts[:-1], n_shingles)]) >> (
        np.uint64(64) - _ELEMENT_BITS
    )
    keys |= np.repeat(
        np.arange(len(texts), dtype=np.uint64) << _ELEMENT_BITS, n_shingles
    )
    keys.sort()
    run_starts = find_run_starts(keys)
    elements = keys[run_starts] & ((np.uint64(1) << _ELEMENT_BITS) - np.uint64(1))
    return WeightedSets(
        elements,
        np.diff(run_starts, append=len(keys)),
        np.searchsorted(run_starts, counts_to_offsets(n_shingles)),
    )


def to_unweighted_sets(sets: WeightedSets) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer-weighted sets into (hashes, offsets), one hash per unit of weight, preserving similarity."""
    element_idx, unit_idx = expand_group_indices(sets.weights)
    return (
        splitmix64(
            sets.elements[element_idx] + unit_idx.astype(np.uint64) * GOLDEN_GAMMA
        ),
        counts_to_offsets(sets.weights)[sets.offsets],
    )


def compute_minhash_signatures(sets: WeightedSets, n_coordinates: int) -> np.ndarray:
    """Return the minimum dart rank per set and coordinate. The rank also identifies the dart. Sets must be non-empty."""
    sizes = np.diff(sets.offsets)
    total_weights = np.add.reduceat(sets.weights, sets.offsets[:-1])
    dart_counts_by_hash = np.searchsorted(
        _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
    ).astype(np.uint8)
    min_ranks = np.full((len(sizes), n_coordinates), np.inf)
    pending = np.arange(len(sizes))
    n_darts = n_coordinates * (math.log(n_coordinates) + 2)
    while len(pending):
        for batch in iter_slices(sizes[pending] + int(n_darts), _AREAS_PER_BATCH):
            batch_ids = pending[batch]
            element_idx = ranges(sets.offsets[batch_ids], sizes[batch_ids])
            set_ids = np.repeat(batch_ids, sizes[batch_ids])
            _update_min_ranks(
                sets.elements[element_idx],
                sets.weights[element_idx],
                n_darts / total_weights[set_ids],
                set_ids,
                dart_counts_by_hash,
                min_ranks,
            )
        pending = pending[np.isinf(min_ranks[pending]).any(1)]
        n_darts = 2 * n_darts
    return min_ranks


def _update_min_ranks(
    elements: np.ndarray,
    weights: np.ndarray,
    rank_limits: np.ndarray,
    set_ids: np.ndarray,
    dart_counts_by_hash: np.ndarray,
    min_ranks: np.ndarray,
) -> None:
    """Update ``min_ranks`` in place with the darts that hit each element below its rank limit.

    The weight axis is split into regions of width 1, 2, 4 and so on, and each region is split by rank
    into unit areas. An area's hash determines the number and positions of its darts.
    """
    region, width = 0, 1.0
    while len(elements):
        element_idx, areas = expand_group_indices(
            np.ceil(rank_limits * width).astype(np.intp)
        )
        seeds = splitmix64(
            splitmix64(elements + np.uint64(region << 56))[element_idx]
            + areas.astype(np.uint64) * GOLDEN_GAMMA
        )
        area_idx, dart_idx = expand_group_indices(
            dart_counts_by_hash[seeds >> np.uint64(48)].astype(np.intp)
        )
        darts = splitmix64(seeds[area_idx] + dart_idx.astype(np.uint64))
        element_idx = element_idx[area_idx]
        ranks = (areas[area_idx] + (darts >> np.uint64(12)) * 2.0**-52) / width
        below_limit = np.flatnonzero(ranks < rank_limits[element_idx])
        darts = splitmix64(darts[below_limit])
        element_idx = element_idx[below_limit]
        ranks = ranks[below_limit]
        hits = np.flatnonzero(
            width - 1 + width * 2.0**-32 * (darts >> np.uint64(32))
            < weights[element_idx]
        )
        coordinates = (darts[hits].astype(np.uint32) % min_ranks.shape[1]).astype(
            np.intp
        )
        np.minimum.at(
            min_ranks.reshape(-1),
            set_ids[element_idx[hits]] * min_ranks.shape[1] + coordinates,
            ranks[hits],
        )
        region, width = region + 1, 2 * width
        active = np.flatnonzero(weights > width - 1)
        elements = elements[active]
        weights = weights[active]
        rank_limits = rank_limits[active]
        set_ids = set_ids[active]


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute an LSH key per signature and band by hashing the band's index and coordinates."""
    bands = signatures.view(np.uint64).reshape(len(signatures), n_bands, -1)
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(bands), 1))
    for row in range(bands.shape[2]):
        keys = splitmix64(keys * GOLDEN_GAMMA + bands[:, :, row])
    return keys.view(np.int64)
