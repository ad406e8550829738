"""Run-length grammar built by recompression (Jeż, 2015), with longest common extension queries (I, 2017).

Construction alternates between two steps. Block compression replaces each maximal run of a symbol with a new
symbol. Pair compression partitions the alphabet into left and right symbols and replaces each adjacent left-right
pair. Equal substrings therefore parse identically, except for one symbol or block at either end of each level.
Comparing them takes one step per level going up and one going down, regardless of their length.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rowmend.llm.arrays import GOLDEN_GAMMA, splitmix64, find_run_starts


class GrammarLevel(NamedTuple):
    """The symbols of one level and the offsets at which the children of each next-level symbol start."""

    symbols: np.ndarray
    borders: np.ndarray


class RunLengthGrammar:
    """Grammar for a sequence of non-negative symbols. The first and last symbols must each occur only once."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels: list[GrammarLevel] = []
        self._top = symbols.astype(np.uint32)
        self._n_names = int(symbols.max()) + 1
        seeds = np.zeros(1, np.uint64)
        while len(self._top) > 1:
            self._compress_blocks()
            seeds += GOLDEN_GAMMA
            self._compress_pairs(*splitmix64(seeds).view(np.uint32))

    def _compress_blocks(self) -> None:
        offsets = np.append(find_run_starts(self._top), len(self._top))
        blocks = np.flatnonzero(np.diff(offsets) > 1)
        self._add_level(offsets, blocks, offsets[blocks + 1] - offsets[blocks])

    def _compress_pairs(self, multiplier: np.uint32, addend: np.uint32) -> None:
        """Merge left-right pairs, with sides assigned by a per-level hash. Shrinks the sequence by about a quarter."""
        is_left = (self._top * multiplier + addend).view(np.int32) < 0
        is_pair = is_left[:-1] & ~is_left[1:]
        offsets = np.flatnonzero(np.concatenate([[True], ~is_pair, [True]]))
        pair_starts = np.flatnonzero(is_pair)
        self._add_level(
            offsets,
            pair_starts - np.arange(len(pair_starts)),
            self._top[pair_starts + 1],
        )

    def _add_level(
        self, offsets: np.ndarray, merged_idx: np.ndarray, rule_operands: np.ndarray
    ) -> None:
        """Add a level with one new symbol per distinct rule: (symbol, run length) or (left symbol, right symbol)."""
        if len(merged_idx) == 0:
            return
        parents = self._top[offsets[:-1]]
        rules = pa.array(
            parents[merged_idx].astype(np.int64) << 32 | rule_operands
        ).dictionary_encode()
        parents[merged_idx] = rules.indices.to_numpy().astype(np.uint32) + np.uint32(
            self._n_names
        )
        self.levels.append(GrammarLevel(self._top, offsets.astype(np.int32)))
        self._top, self._n_names = parents, self._n_names + len(rules.dictionary)

    def extensions(
        self, positions_a: np.ndarray, positions_b: np.ndarray, step: int = 1
    ) -> np.ndarray:
        """Return the longest common extension of each pair of distinct positions. Use ``step=-1`` to match backward."""
        queries = np.arange(len(positions_a))
        positions = np.array([positions_a, positions_b], np.int32)
        mismatches = []
        for level in self.levels:
            if len(queries) == 0:
                break
            is_active, next_positions, parents = _match_upward(level, positions, step)
            mismatches.append(
                (level, queries[~is_active], next_positions[:, ~is_active])
            )
            queries = queries[is_active]
            positions = parents[:, is_active]
        for level, stopped_queries, stop_positions in reversed(mismatches):
            queries = np.append(queries, stopped_queries)
            positions = np.hstack(
                [_descend_to_mismatch(level, positions, step), stop_positions]
            )
        lengths = np.empty(len(positions_a), np.int64)
        lengths[queries] = (positions[0] - positions_a[queries]) * step
        return lengths


def _match_upward(
    level: GrammarLevel, positions: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Match the remaining children of each position pair's parents, unless both are the first child in scan order.

    Returns a mask of the matches that continue at the next level, the positions reached at this level,
    and the positions at the next level.
    """
    parents = np.searchsorted(level.borders, positions, "right").astype(np.int32) - 1
    n_before = positions - level.borders[parents]
    n_after = level.borders[parents + 1] - 1 - positions
    n_consumed, n_remaining = (n_before, n_after) if step > 0 else (n_after, n_before)
    is_match = np.equal(*level.symbols[positions])
    is_inside_parent = is_match & n_consumed.any(0)
    steps = is_inside_parent * np.int32(step)
    return (
        is_match & (~is_inside_parent | np.equal(*n_remaining)),
        positions + steps * (n_remaining.min(0) + 1),
        parents + steps,
    )


def _descend_to_mismatch(
    level: GrammarLevel, parents: np.ndarray, step: int
) -> np.ndarray:
    """Return the positions of the first mismatch at this level for each pair of differing parent symbols."""
    starts = level.borders[parents]
    ends = level.borders[parents + 1]
    positions = starts if step > 0 else ends - 1
    # Two runs of the same symbol match for the length of the shorter run. Distinct pairs share at most one symbol.
    n_shared = np.minimum((ends - starts).min(0), (ends - starts).max(0) - 1)
    return positions + np.equal(*level.symbols[positions]) * np.int32(step) * n_shared
