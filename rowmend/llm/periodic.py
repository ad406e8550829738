"""Detect and collapse periodic runs of words, such as repetition loops in degenerate model output.

A run of period q and length l has l - q consecutive words that equal the word q positions later. It is therefore
enough to probe at that stride for each q, a harmonic sum of about n log n probes for n words. Each matching probe
is extended exactly in both directions using the text's run-length grammar. No shuffle is required.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.llm.arrays import (
    TokenizedTexts,
    expand_group_indices,
    build_list_array,
    counts_to_offsets,
    ranges,
    find_run_starts,
    sliced_udf,
    iter_slices,
    split_words,
)
from rowmend.llm.grammar import RunLengthGrammar
from rowmend.llm.staging import with_struct_fields

_RUNS_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_MAX_SLICE_BYTES = 2 << 20
_PROBES_PER_BATCH = 1 << 19
_WHITESPACE = " \t\n\v\f\r"
_SPACE_AND_WORD_PATTERN = re.compile(f"[{_WHITESPACE}]*[^{_WHITESPACE}]+")


@dataclass(frozen=True)
class _RunThreshold:
    """Minimum length and repeat count for a periodic sequence to qualify as a run."""

    min_length: int
    min_repeats: int

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("min_repeats must be at least 2")

    def shortest(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_length, self.min_repeats * periods)


def find_periodic_runs(
    docs: DataFrame, min_length: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Add ``n_words``, ``runs`` (start, length, period) and ``collapsed`` columns computed from the full ``text``.

    Words are split on ASCII whitespace, case-sensitive and indexed from 0. A run is a maximal periodic sequence
    of at least ``min_length`` words whose smallest period repeats at least ``min_repeats`` times. Runs may
    overlap or nest; all are returned, sorted by start and then period. ``collapsed`` drops every word that
    falls after the first period of any run and joins the rest with single spaces.

    Null or blank text has no words or runs and collapses to an empty string. Text is never truncated, so memory
    use grows with its length. Rows are processed independently: duplicate rows are preserved and ids may be
    null. Existing columns with the output names are overwritten, and empty input gives an empty result.
    """
    rule = _RunThreshold(min_length, min_repeats)
    find_runs_udf = sliced_udf(
        lambda: partial(_find_runs, rule), _RUNS_SCHEMA, _MAX_SLICE_BYTES
    )
    return with_struct_fields(
        docs, find_runs_udf(F.col("text")), ["n_words", "runs", "collapsed"]
    )


def collapse_periodic_runs(
    docs: DataFrame, min_length: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Collapse periodic runs in ``text``, preserving its formatting, and add the dropped word count as ``n_dropped``.

    Each dropped word is removed with its leading whitespace. All other whitespace is preserved, so lines and
    paragraphs are retained, and text with no runs (including null or blank text) is returned unchanged.
    See ``find_periodic_runs`` for which words are dropped and for the handling of long texts, duplicate rows,
    null ids, column name collisions and empty input.
    """
    rule = _RunThreshold(min_length, min_repeats)
    collapse_udf = sliced_udf(
        lambda: partial(_collapse_runs, rule),
        "text string, n_dropped long",
        _MAX_SLICE_BYTES,
    )
    return with_struct_fields(docs, collapse_udf(F.col("text")), ["text", "n_dropped"])


def _find_runs(rule: _RunThreshold, texts: pa.Array) -> pa.Array:
    words = split_words(texts, ascii_only=True)
    runs, keep_mask = _compute_runs_and_keep_mask(words, rule)
    kept_words = build_list_array(
        words.distinct.take(words.codes[keep_mask]),
        counts_to_offsets(keep_mask)[words.offsets],
    )
    collapsed = pc.binary_join(kept_words, pa.scalar(" ", words.distinct.type))
    return pa.StructArray.from_arrays(
        [np.diff(words.offsets), runs, collapsed], ["n_words", "runs", "collapsed"]
    )


def _collapse_runs(rule: _RunThreshold, texts: pa.Array) -> pa.Array:
    words = split_words(texts, ascii_only=True)
    _, keep_mask = _compute_runs_and_keep_mask(words, rule)
    n_dropped = np.diff(counts_to_offsets(~keep_mask)[words.offsets])
    collapsed_texts = []
    for i in np.flatnonzero(n_dropped):
        text = texts[i].as_py()
        text_keep_mask = keep_mask[words.offsets[i] : words.offsets[i + 1]]
        end = len(text.rstrip(_WHITESPACE))
        collapsed_texts.append(
            "".join(
                compress(_SPACE_AND_WORD_PATTERN.findall(text, 0, end), text_keep_mask)
            )
            + text[end:]
        )
    updated_texts = pc.replace_with_mask(
        texts, n_dropped > 0, pa.array(collapsed_texts, texts.type)
    )
    return pa.StructArray.from_arrays([updated_texts, n_dropped], ["text", "n_dropped"])


def _compute_runs_and_keep_mask(
    words: TokenizedTexts, rule: _RunThreshold
) -> tuple[pa.Array, np.ndarray]:
    """Return each text's runs and a per-word mask that is false for words after the first period of any run."""
    n_words = np.diff(words.offsets)
    # Surround each text with unique separators so that matches cannot cross text boundaries.
    text_starts = words.offsets[:-1] + np.arange(1, len(n_words) + 1)
    symbols = np.insert(
        words.codes, words.offsets, len(words.distinct) + np.arange(len(words.offsets))
    )
    start, length, period = _find_maximal_runs(symbols, text_starts, n_words, rule)
    text_idx = np.searchsorted(text_starts, start, "right") - 1
    start -= text_starts[text_idx]

    coverage_deltas = np.zeros(len(words.codes) + 1, np.int32)
    np.add.at(coverage_deltas, words.offsets[text_idx] + start + period, 1)
    np.add.at(coverage_deltas, words.offsets[text_idx] + start + length, -1)
    runs = pa.StructArray.from_arrays(
        [start, length, period], ["start", "length", "period"]
    )
    return (
        build_list_array(runs, np.searchsorted(text_idx, np.arange(len(n_words) + 1))),
        np.cumsum(coverage_deltas[:-1]) == 0,
    )


def _find_maximal_runs(
    symbols: np.ndarray,
    text_starts: np.ndarray,
    n_words: np.ndarray,
    rule: _RunThreshold,
) -> np.ndarray:
    """Return the runs in ``symbols`` as an array with three rows: start, length and period."""
    grammar = RunLengthGrammar(symbols)
    runs = np.zeros((3, 0), np.int64)
    for position, period in _generate_probes(text_starts, n_words, rule):
        matches = np.flatnonzero(symbols[position] == symbols[position + period])
        position = position[matches]
        period = period[matches]
        start = position - grammar.extensions(
            position - 1, position + period - 1, step=-1
        )
        length = (
            position + period + grammar.extensions(position, position + period) - start
        )
        batch_runs = np.array([start, length, period])[
            :, length >= rule.shortest(period)
        ]
        runs = _keep_smallest_periods(np.hstack([runs, batch_runs]))
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _generate_probes(
    text_starts: np.ndarray, n_words: np.ndarray, rule: _RunThreshold
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (positions, periods) such that every run has a probe whose word recurs one period later."""
    text_idx, period = expand_group_indices(
        np.where(n_words >= rule.min_length, n_words // rule.min_repeats, 0)
    )
    period += 1
    stride = rule.shortest(period) - period
    n_probes = (n_words[text_idx] - period) // stride
    for chunk in iter_slices(n_probes, _PROBES_PER_BATCH, max_items=_PROBES_PER_BATCH):
        repeat_per_probe = partial(np.repeat, repeats=n_probes[chunk])
        yield repeat_per_probe(text_starts[text_idx[chunk]] - 1) + ranges(
            1, n_probes[chunk]
        ) * repeat_per_probe(stride[chunk]), repeat_per_probe(period[chunk])


def _keep_smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs, keeping the smallest period. By the Fine-Wilf theorem, the others are multiples of it."""
    sorted_runs = runs[:, np.lexsort(runs[::-1])]
    return sorted_runs[:, find_run_starts(sorted_runs[0], sorted_runs[1])]
