"""Bit-sliced Hamming distance search over 64-bit fingerprints.

Each block of 64 fingerprints is transposed into bit planes: word b holds bit b of every fingerprint, one per lane.
A single XOR compares one query bit against all 64 lanes, and a bit-sliced counter accumulates the 64 distances.
A block is pruned once every lane exceeds the radius, which happens well before the last plane for unrelated data.
"""

from collections.abc import Iterator

import numpy as np

from rowmend.llm.arrays import ranges, iter_slices

LANES = 64

_ALL_ONES = np.uint64(2**64 - 1)
_EARLY_EXIT_INTERVAL = 8
_BLOCKS_PER_BATCH = 1 << 14


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes indexed by (bit, block), with one lane per fingerprint."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.ascontiguousarray(np.packbits(bits, axis=0, bitorder="little").T).view(
        "<u8"
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs i < j < ``ends[i]`` whose Hamming distance is at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    queries = np.flatnonzero(ends > np.arange(1, len(ends) + 1))
    first_blocks = (queries + 1) // LANES
    n_blocks = (ends[queries] - 1) // LANES + 1 - first_blocks
    for batch in iter_slices(n_blocks, _BLOCKS_PER_BATCH):
        query_idx = np.repeat(queries[batch], n_blocks[batch])
        block_idx = ranges(first_blocks[batch], n_blocks[batch])
        skip_low = query_idx + 1 - block_idx * LANES
        skip_high = (block_idx + 1) * LANES - ends[query_idx]
        lane_masks = (_ALL_ONES << skip_low.clip(0).astype(np.uint64)) & (
            _ALL_ONES >> skip_high.clip(0).astype(np.uint64)
        )
        matches, lane_masks = _filter_within_radius(
            planes, fingerprints[query_idx], block_idx, lane_masks, radius
        )
        match_idx, lane_idx = np.nonzero(unpack_bits(lane_masks))
        yield query_idx[matches[match_idx]], block_idx[
            matches[match_idx]
        ] * LANES + lane_idx


def _filter_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and updated lane masks of the (query, block) pairs with a match within ``radius``.

    Only lanes set in ``lane_masks`` can match. The counters are biased so that a lane overflows exactly
    when its distance exceeds the radius.
    """
    n_counter_bits = max(radius.bit_length(), 1)
    bias = 2**n_counter_bits - 1 - radius
    counter_bits = [
        np.full(len(blocks), _ALL_ONES if bias >> i & 1 else 0, np.uint64)
        for i in range(n_counter_bits)
    ]
    candidates = np.arange(len(blocks))

    def xor_plane(bit: int) -> np.ndarray:
        return (
            planes[bit][blocks] ^ (queries >> np.uint64(bit) & np.uint64(1)) * _ALL_ONES
        )

    for first_bit in range(0, len(planes), _EARLY_EXIT_INTERVAL):
        for bit in range(first_bit, first_bit + _EARLY_EXIT_INTERVAL, 2):
            counter_bits[0], carry = _carry_save_add(
                counter_bits[0], xor_plane(bit), xor_plane(bit + 1)
            )
            for i in range(1, n_counter_bits):
                counter_bits[i], carry = (
                    counter_bits[i] ^ carry,
                    counter_bits[i] & carry,
                )
            lane_masks = lane_masks & ~carry
        active = np.flatnonzero(lane_masks)
        candidates, queries, blocks, lane_masks = (
            candidates[active],
            queries[active],
            blocks[active],
            lane_masks[active],
        )
        counter_bits = [bits[active] for bits in counter_bits]
    return candidates, lane_masks


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in each lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, a & b | partial_sum & c
