"""NumPy and Arrow helpers for code that runs on executors."""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MAX_SLICE_ROWS = 1 << 14


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and position within its group, given consecutive group sizes."""
    return np.repeat(np.arange(len(counts)), counts), ranges(0, counts)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index where any column differs from the previous row."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray, is_null: pa.Array | None = None
) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values), mask=is_null
    )


def iter_slices(
    sizes: np.ndarray, max_size: int, max_items: int = MAX_SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        end = min(max(max_end, start + 1), start + max_items)
        yield slice(start, end)
        start = end


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list. Nulls have length 0."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def sliced_udf(
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    max_size: int,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF whose working memory scales with ``max_size`` rather than Spark's batch size.

    ``transform_factory`` is called once per task and returns the function to apply to each slice of values.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for batch in batches:
            for row_slice in iter_slices(value_lengths(batch), max_size):
                yield transform(batch[row_slice])
        del transform
        _release_memory()

    # Marked non-deterministic only to stop the optimizer from duplicating the UDF call in a downstream filter.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()


def _release_memory() -> None:
    """Return freed memory to the OS, so a reused worker does not stay at its peak memory usage."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts: the vocabulary, each word's index in it, and per-text offsets."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in order. Each hash depends only on the word itself."""
        vocabulary = self.distinct.cast(pa.large_binary()).to_pylist()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.codes]


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    texts = texts.fill_null("")
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in texts.cast(pa.large_binary()).to_pylist()
            ],
            texts.type,
        )
    return texts


def split_at_white_space(texts: pa.Array) -> pa.Array:
    """Split each text on Unicode whitespace. The result may contain empty tokens."""
    # Trim first: after trailing whitespace, Arrow decodes the next byte in memory and misses the split if that fails.
    return pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(texts))


def split_words(
    texts: pa.Array, lower: bool = False, ascii_only: bool = False
) -> TokenizedTexts:
    """Tokenize texts on Unicode whitespace, or on ASCII whitespace with ``ascii_only``. Nulls produce no words."""
    texts = sanitize_utf8(texts)
    split_fn = pc.ascii_split_whitespace if ascii_only else split_at_white_space
    tokens = split_fn(pc.utf8_lower(texts) if lower else texts)
    is_word = value_lengths(tokens.flatten()) > 0
    encoded = tokens.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        counts_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty groups sum to zero."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty_groups = np.flatnonzero(np.diff(offsets))
    sums[non_empty_groups] = np.add.reduceat(values, offsets[non_empty_groups])
    return sums
