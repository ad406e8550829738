"""Suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and permuted LCP arrays."""

import numpy as np

from rowmend.llm.arrays import counts_to_offsets, ranges, find_run_starts

_EMPTY_SLOT = -1
_BLOCK_BITS = 15
_MAX_BLOCK_SIZE = 1 << _BLOCK_BITS
# With fewer consecutive filled slots than this, a Python loop over the next few is faster than NumPy.
_MIN_BLOCK_SIZE = 32
_SEQUENTIAL_STEPS = 96


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes of an array of small non-negative integers."""
    return _sort_suffixes(np.append(text.astype(np.int32) + 1, np.int32(0)))[1:]


def build_permuted_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each position in a byte array, the LCP length of its suffix and the previous one in sorted order.

    If both suffixes are preceded by the same byte, the value is reducible: the previous position's value minus one.
    Only irreducible values need a comparison (Kärkkäinen, Manzini and Puglisi, 2009), eight bytes at a time.
    """
    n = len(text)
    prev_suffix = np.empty(n, np.int32)
    prev_suffix[suffix_array] = np.append(np.int32(n), suffix_array[:-1])[:n]
    padded = np.append(text, np.zeros(8, np.uint8))
    is_reducible = (
        (prev_suffix > 0)
        & (prev_suffix < n)
        & (padded[prev_suffix - 1] == np.roll(text, 1))
    )
    is_reducible[:1] = False
    words = np.ndarray(n + 1, "<u8", padded, strides=(1,))

    starts = np.flatnonzero(~is_reducible)
    ends = np.zeros(n, np.int32)
    pos = starts
    prev_pos = prev_suffix[starts].astype(np.intp)
    while len(starts):
        diff_bits = words[pos] ^ words[prev_pos]
        remaining = n - np.maximum(pos, prev_pos)
        n_matched = np.minimum(
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3, remaining
        )
        ends[starts] = pos + n_matched
        active = np.flatnonzero(n_matched == 8)
        starts = starts[active]
        pos = pos[active] + 8
        prev_pos = prev_pos[active] + 8
    # The end of the common prefix is non-decreasing from one position to the next.
    return np.maximum.accumulate(ends) - np.arange(n, dtype=np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a text terminated by a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffix_types(text)
    lms_positions = (np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1).astype(
        np.int32
    )
    buckets = _Buckets(text, is_s_type, lms_positions)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    partially_sorted = buckets.induce(
        np.sort(text.take(lms_positions).astype(np.int64) << 32 | lms_positions).astype(
            np.int32
        )
    )
    lms_index = np.full(len(text), -1, np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions), dtype=np.int32)
    order = lms_index.take(partially_sorted)
    order = order.compress(order >= 0)
    ranks = _rank_lms_substrings(text, lms_positions, order)
    if ranks.max() + 1 < len(ranks):
        order = _sort_suffixes(ranks)
    return buckets.induce(lms_positions.take(order))


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Return whether each suffix is S-type (smaller than the next). The type is constant within a run of one symbol."""
    starts = find_run_starts(text)
    symbols = text[starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True), np.diff(starts, append=len(text))
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the reduced text: the dense rank of each LMS substring."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=len(text) - 1)[order] + 1
    is_new = np.diff(lengths, prepend=0) != 0
    for block_start in range(0, len(starts), _MAX_BLOCK_SIZE):
        same_length = (
            np.flatnonzero(~is_new[block_start : block_start + _MAX_BLOCK_SIZE])
            + block_start
        )
        pos = ranges(starts[same_length], lengths[same_length])
        prev_pos = pos + np.repeat(
            starts[same_length - 1] - starts[same_length], lengths[same_length]
        )
        is_new[same_length] = np.logical_or.reduceat(
            text[pos] != text[prev_pos], counts_to_offsets(lengths[same_length])[:-1]
        )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


class _Buckets:
    """Suffix array slots, bucketed by first symbol. In each bucket, L-type suffixes precede S-type suffixes."""

    def __init__(
        self, text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
    ) -> None:
        n_buckets = int(text.max()) + 1
        counts = np.bincount(2 * text + is_s_type, minlength=2 * n_buckets)
        self._bounds = counts_to_offsets(counts)[::2]
        self._holds_larger = np.repeat(np.tile([True, False], n_buckets), counts)
        n_seeds = np.bincount(text.take(lms_positions), minlength=n_buckets)
        self._seed_slots = ranges(self._bounds[1:] - n_seeds, n_seeds)
        # The second scan runs right to left, so its buckets are numbered in reverse.
        self._larger_keys = _get_predecessor_buckets(text, ~is_s_type, n_buckets)
        self._smaller_keys = _get_predecessor_buckets(
            n_buckets - 1 - text, is_s_type, n_buckets
        )

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Place the LMS seeds at their bucket tails, then induce the L-type suffixes, then the S-type suffixes."""
        # Slots unused in the first scan hold suffix 0, which induces nothing.
        slots = self._holds_larger * np.int32(_EMPTY_SLOT)
        slots[self._seed_slots] = seeds
        _scan(slots, self._larger_keys, self._bounds[:-1].copy())

        reversed_slots = np.where(self._holds_larger, slots, np.int32(_EMPTY_SLOT))[
            ::-1
        ].copy()
        reversed_slots[-1] = len(slots) - 1
        _scan(reversed_slots, self._smaller_keys, len(slots) - self._bounds[:0:-1])
        return reversed_slots[::-1]


def _get_predecessor_buckets(
    buckets: np.ndarray, is_target_type: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return, for each suffix, the bucket of the suffix one position earlier if it has the target type, else -1.

    Values are left-shifted so that the low bits can hold an offset within a block.
    """
    keys = np.full(
        len(buckets), -1, np.int32 if n_buckets << _BLOCK_BITS < 2**31 else np.int64
    )
    keys[1:] += (buckets[:-1] + 1) * is_target_type[:-1]
    keys <<= _BLOCK_BITS
    return keys


def _scan(slots: np.ndarray, bucket_keys: np.ndarray, heads: np.ndarray) -> None:
    """Run one induction pass in place, inserting each suffix's predecessor at the head of the predecessor's bucket.

    All slots before the first empty one are final, so they are processed as one vectorized block, preserving order.
    """
    pos, lookahead = 0, _MAX_BLOCK_SIZE
    offsets = np.arange(min(len(slots), _MAX_BLOCK_SIZE))
    key_offsets = offsets.astype(bucket_keys.dtype)
    zero = bucket_keys.dtype.type(0)
    slots_view = memoryview(slots)
    keys_view = memoryview(bucket_keys)
    heads_view = memoryview(heads)
    while pos < len(slots):
        block = slots[pos : pos + lookahead]
        min_idx = int(block.argmin())
        size = min_idx if slots_view[pos + min_idx] == _EMPTY_SLOT else len(block)
        lookahead = min(4 * max(size, _MIN_BLOCK_SIZE), _MAX_BLOCK_SIZE)
        if size < _MIN_BLOCK_SIZE:
            for suffix in slots_view[pos : pos + _SEQUENTIAL_STEPS]:
                if (bucket := keys_view[suffix] >> _BLOCK_BITS) >= 0:
                    slots_view[heads_view[bucket]] = suffix - 1
                    heads_view[bucket] += 1
            pos += _SEQUENTIAL_STEPS
            continue
        keys = bucket_keys.take(block[:size])
        keys += key_offsets[:size]
        keys.sort()
        keys = keys[keys.searchsorted(zero) :].astype(np.intp, copy=False)
        target_buckets = keys >> _BLOCK_BITS
        ranks = offsets[: len(keys)]
        # No bucket overflows into the next, so the running maximum always comes from a bucket's first suffix.
        target_slots = np.maximum.accumulate(heads.take(target_buckets) - ranks) + ranks
        slots[target_slots] = block.take(keys & (_MAX_BLOCK_SIZE - 1)) - 1
        np.add.at(heads, target_buckets, 1)
        pos += size
