"""Tests for grammar-based longest common extensions and periodic runs against brute-force references."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowmend.llm.grammar import RunLengthGrammar
from rowmend.llm.periodic import collapse_periodic_runs, find_periodic_runs
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, get_physical_plan, to_tuples

REPEATED_PATTERNS = st.tuples(
    st.lists(st.integers(2, 4), min_size=1, max_size=5), st.integers(1, 9)
)


def match_length(symbols, left, right, step):
    length = 0
    while symbols[left + length * step] == symbols[right + length * step]:
        length += 1
    return length


@settings(deadline=None)
@given(st.lists(REPEATED_PATTERNS, max_size=4), st.sampled_from([1, -1]))
def test_extensions_match_linear_scan_for_all_position_pairs(patterns, step):
    symbols = [
        0,
        *[symbol for pattern, n_repeats in patterns for symbol in pattern * n_repeats],
        1,
    ]
    left, right = np.triu_indices(len(symbols), 1)
    actual = RunLengthGrammar(np.array(symbols)).extensions(left, right, step)
    assert actual.tolist() == [
        match_length(symbols, a, b, step) for a, b in zip(left, right)
    ]


@pytest.mark.parametrize("n_different", [1, 2, 50_000])
def test_grammar_height_is_logarithmic(n_different):
    symbols = np.concatenate(
        [[0], np.random.default_rng(0).integers(2, 2 + n_different, 100_000), [1]]
    )
    assert len(RunLengthGrammar(symbols).levels) < 6 * np.log2(len(symbols))


def reference_periodic_runs(text, min_length=24, min_repeats=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = []
    codes = np.unique(words, return_inverse=True)[1]
    for period in range(1, len(words) // min_repeats + 1):
        matches = (codes[period:] == codes[:-period]).tobytes()
        for match in re.finditer(
            b"\1\1{%d,}" % (max(min_length, min_repeats * period) - period - 1), matches
        ):
            segment = codes[match.start() : match.end() + period]
            if not any(
                (segment[shift:] == segment[:-shift]).all()
                for shift in range(1, period)
            ):
                runs.append((match.start(), len(segment), period))
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    collapsed = " ".join(word for pos, word in enumerate(words) if pos not in dropped)
    return (
        len(words),
        [dict(zip(("start", "length", "period"), run)) for run in sorted(runs)],
        collapsed,
    )


def generate_nested_repeats(rng, depth):
    """Generate a random word list with nested repetitions."""
    if depth == 0:
        return rng.choices("abc", k=rng.randint(0, 3))
    pattern = generate_nested_repeats(rng, depth - 1) + generate_nested_repeats(rng, 0)
    return (
        generate_nested_repeats(rng, 0)
        + (pattern * 7)[: rng.randint(0, 7 * len(pattern))]
    )


@pytest.mark.parametrize(("min_length", "min_repeats"), [(24, 3), (2, 2), (7, 4)])
def test_nested_and_overlapping_runs_match_reference(spark, min_length, min_repeats):
    rng = random.Random(min_length)
    fibonacci = ["a", "a b"]
    for _ in range(11):
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    rows = list(
        enumerate(
            [
                *fibonacci,
                *[" ".join(generate_nested_repeats(rng, 3)) for _ in range(300)],
            ]
        )
    )
    actual = find_periodic_runs(documents(spark, rows), min_length, min_repeats)
    expected = [
        (doc_id, *reference_periodic_runs(text, min_length, min_repeats))
        for doc_id, text in rows
    ]
    assert sum(len(runs) > 1 for _, _, runs, _ in expected) > 20
    assert_same_rows(actual.select("doc_id", "n_words", "runs", "collapsed"), expected)


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "ha " * 23),
        (5, "ha\x0b\r\n" * 24),
        (6, "ha Ha\xa0ha\x1c " * 12),
        (7, "😀 é " * 12 + "stop " + "é 😀 " * 12),
        (None, "ha " * 30),
        (None, "ha " * 30),
    ]
    docs = documents(spark, rows)
    actual = find_periodic_runs(
        docs.withColumnsRenamed({"tag": "RUNS", "key": "collapsed"})
    )
    expected = [
        (doc_id, "extra", *reference_periodic_runs(text)) for doc_id, text in rows
    ]
    assert_same_rows(
        actual.select("doc_id", "start", "n_words", "runs", "collapsed"), expected
    )
    assert get_physical_plan(actual).count("Exchange") == get_physical_plan(docs).count(
        "Exchange"
    )


def test_finds_runs_through_end_of_long_texts(spark):
    prefix = generate_text("start", 200_000)
    pattern = " ".join(f"w{i}" for i in range(50_000))
    rows = [(1, f"{prefix} {pattern} {pattern} {pattern} w0"), (2, "ha " * 1_000_000)]
    expected = [
        (
            1,
            [{"start": 200_000, "length": 150_001, "period": 50_000}],
            f"{prefix} {pattern}",
        ),
        (2, [{"start": 0, "length": 1_000_000, "period": 1}], "ha"),
    ]
    assert_same_rows(
        find_periodic_runs(documents(spark, rows)).select(
            "doc_id", "runs", "collapsed"
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(find_periodic_runs(documents(spark, []))) == []


def test_collapse_preserves_whitespace_before_retained_words(spark):
    rng = random.Random(3)
    separators = [" ", "\n", "\r\n\r\n", "\t\v\f"]
    texts = [
        "".join(
            rng.choice(separators) + word for word in generate_nested_repeats(rng, 3)
        )
        + " \n"
        for _ in range(60)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        runs = [tuple(run.values()) for run in reference_periodic_runs(text)[1]]
        dropped = {
            pos
            for start, length, period in runs
            for pos in range(start + period, start + length)
        }
        retained_tokens = [
            token
            for pos, token in enumerate(re.findall(r"\s+\S+", text))
            if pos not in dropped
        ]
        expected.append((doc_id, "".join(retained_tokens) + " \n", len(dropped)))
    assert 10 < sum(n_dropped > 0 for *_, n_dropped in expected) < len(texts)
    actual = collapse_periodic_runs(
        documents(spark, list(enumerate(texts)), "doc_id long, text string")
    )
    assert_same_rows(actual.select("doc_id", "text", "n_dropped"), expected)


def test_collapse_only_modifies_texts_with_periodic_runs(spark):
    schema = "doc_id long, text string"
    padding = " " * 300_000
    clean_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "no\u00a0loop,\n\n  here "),
        (4, "é " * 23),
        (4, "é " * 23),
    ]
    periodic_rows = [
        (5, "Title\n\n" + "so 📘\n" * 200_000 + "\nEnd." + padding),
        (6, "é " * 24),
    ]
    actual = collapse_periodic_runs(
        documents(spark, clean_rows + periodic_rows, schema).withColumn(
            "n_dropped", F.lit("old")
        )
    )
    collapsed_rows = [(5, "Title\n\nso 📘\n\nEnd." + padding, 399_998), (6, "é ", 23)]
    assert_same_rows(
        actual.select("doc_id", "text", "n_dropped"),
        [(*row, 0) for row in clean_rows] + collapsed_rows,
    )
    assert to_tuples(collapse_periodic_runs(documents(spark, [], schema))) == []
