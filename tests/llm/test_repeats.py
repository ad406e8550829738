"""Tests for suffix arrays, and for substring deduplication against a sliding-window reference implementation."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowmend.llm.repeats import remove_duplicate_substrings
from rowmend.llm.suffix_array import build_permuted_lcp_array, build_suffix_array
from tests.llm.corpus import documents, sorted_distinct_docs, generate_text
from tests.support import assert_same_rows, to_tuples


@settings(deadline=None)
@given(
    st.one_of(
        st.binary(max_size=200),
        st.lists(st.sampled_from([0, 1, 255]), max_size=300).map(bytes),
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(expected, [len(text), *expected])
    ]
    assert (
        build_permuted_lcp_array(data, suffix_array)[suffix_array].tolist()
        == expected_lcp
    )


def test_suffix_array_with_block_scans_and_deep_recursion():
    text = (
        generate_text(1, 6000) + "ab" * 500 + "c" * 500 + generate_text(1, 300)
    ).encode()
    expected = sorted(range(len(text)), key=lambda start: text[start : start + 3000])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


@pytest.mark.parametrize("n_symbols", [2, 65_534, 65_535, 200_000])
def test_alphabet_sizes_around_32_bit_key_limit(n_symbols):
    text = np.random.default_rng(n_symbols).integers(0, n_symbols, 60_000)
    text[[7, 30_000]] = n_symbols - 1
    symbols = text.tolist()
    assert build_suffix_array(text).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start : start + 64]
    )


def reference_repeats(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted_distinct_docs(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            bytes(
                b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
            ),
        )
    return [results[row] for row in rows]


def test_handles_edge_case_rows_and_long_texts(spark):
    passage = generate_text("passage", 60, "fr")
    long_text = generate_text("long", 40_000)
    rows = [
        (5, f"{generate_text(5, 30)} {passage} {generate_text(6, 30)}"),
        (-1, passage + generate_text(7, 20)),
        (7, None),
        (8, ""),
        (9, "é" * 300),
        (10, passage[:40]),
        (11, passage[40:]),
        (12, long_text),
        (13, long_text[1000:150_000] + "!" + long_text[:500]),
        (14, generate_text(14, 50)),
        (14, generate_text(14, 50)),
        (15, "x" * 99),
        (16, "x" * 100),
        (17, "x" * 101),
        (None, passage),
    ]
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows)),
        reference_repeats(rows, 100),
    )


@pytest.mark.parametrize("length", [4, 20])
def test_splitting_oversized_shards_preserves_result(spark, no_broadcasts, length):
    rng = random.Random(length)
    common_text = generate_text("common", 12)
    rows = [
        (
            i,
            generate_text(i % 70, rng.randint(0, 9))
            + common_text
            + generate_text(-i, 3),
        )
        for i in range(150)
    ]
    deduplicated_df = remove_duplicate_substrings(
        documents(spark, rows), length, shard_bytes=3000
    )
    assert_same_rows(deduplicated_df, reference_repeats(rows, length))


def test_shared_substring_is_kept_once_across_texts_with_same_id(spark):
    actual = to_tuples(
        remove_duplicate_substrings(
            documents(spark, [(1, "a passage"), (1, "b passage")]), 8
        ).select("kept")
    )
    assert sorted(actual) in ([(b"a",), (b"b passage",)], [(b"a passage",), (b"b",)])


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(remove_duplicate_substrings(documents(spark, []))) == []
