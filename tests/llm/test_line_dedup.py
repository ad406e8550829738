"""Tests for line deduplication against a brute-force pairwise edit distance reference."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowmend.llm.line_dedup import is_within_edit_distance, remove_near_duplicate_lines
from tests.llm.corpus import documents, sorted_distinct_docs, generate_text
from tests.support import assert_same_rows, to_tuples


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@given(st.text("ab", max_size=6), st.text("ab", max_size=6), st.integers(0, 3))
def test_is_within_edit_distance_matches_reference(left, right, max_distance):
    assert is_within_edit_distance(left, right, max_distance) == (
        edit_distance(left, right) <= max_distance
    )


def reference_line_dedup(rows, max_edits=1, unit="character", units_per_edit=20):
    def is_near_duplicate(a, b):
        max_distance = min(max_edits, min(len(a), len(b)) // units_per_edit)
        return (
            abs(len(a) - len(b)) <= max_distance and edit_distance(a, b) <= max_distance
        )

    seen, results = [], {}
    for doc_id, text in sorted_distinct_docs(rows):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_index, line in enumerate(lines):
            units = line.split() if unit == "word" else line
            if line.strip():
                removed += [line_index] * any(
                    is_near_duplicate(units, other) for other in seen
                )
                seen.append(units)
        deduplicated = "\n".join(
            line for line_index, line in enumerate(lines) if line_index not in removed
        )
        results[doc_id, text] = (
            doc_id,
            len(lines),
            removed,
            None if text is None else deduplicated,
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize(
    ("max_edits", "unit"),
    [(0, "word"), (1, "word"), (1, "character"), (2, "character")],
)
def test_random_lines_from_small_alphabet_match_reference(
    spark, no_broadcasts, max_edits, unit
):
    rng = random.Random(max_edits)
    separator = " " if unit == "word" else ""
    lines = [
        separator.join(rng.choices("abcé", k=rng.randint(0, 9))) for _ in range(300)
    ]
    rows = [(i, "\n".join(lines[i : i + 5])) for i in range(0, 300, 5)]
    actual = remove_near_duplicate_lines(
        documents(spark, rows), max_edits, unit, units_per_edit=3
    )
    assert_same_rows(actual, reference_line_dedup(rows, max_edits, unit, 3))


def test_handles_edge_cases_frequent_boilerplate_and_long_lines(spark):
    long_line = generate_text("long", 30_000)
    posts = [(100 + i, f"Posted by user{i} on a Monday") for i in range(500)]
    rows = [
        (1, "one two three four five\n\n \nshort line\none  two three four five"),
        (2, "one two 3 four five\n\nshort lime\nshort line\ntwo one three four five"),
        (3, None),
        (4, ""),
        (5, long_line),
        (6, f"{long_line} more\nend"),
        (7, "alone"),
        (7, "alone"),
        (None, "alone"),
    ]
    expected = [
        (1, 5, [4], "one two three four five\n\n \nshort line"),
        (2, 5, [0, 3], "\nshort lime\ntwo one three four five"),
        (3, 0, [], None),
        (4, 1, [], ""),
        (5, 1, [], long_line),
        (6, 2, [0], "end"),
        (7, 1, [], "alone"),
        (7, 1, [], "alone"),
        (None, 1, [0], ""),
        (100, 1, [], posts[0][1]),
        *[(doc_id, 1, [0], "") for doc_id, _ in posts[1:]],
    ]
    assert_same_rows(
        remove_near_duplicate_lines(
            documents(spark, rows + posts), unit="word", units_per_edit=5
        ),
        expected,
    )


def test_default_settings_match_reference_across_line_lengths(spark, no_broadcasts):
    rng, lines = random.Random(0), []
    for length in (1, 5, 18, 19, 20, 21, 31, 32, 33, 63, 64, 65, 130):
        original = "".join(rng.choices("ab é天😀", k=length))
        for _ in range(25):
            line = original
            for _ in range(rng.randint(0, 2)):
                i = rng.choice([0, 31, 32, len(line), rng.randint(0, len(line))])
                line = (
                    line[:i]
                    + rng.choice(["", "a", "天"])
                    + line[i + rng.randint(0, 1) :]
                )
            lines.append(line)
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[i : i + 5])) for i in range(0, len(lines), 5)]
    assert_same_rows(
        remove_near_duplicate_lines(documents(spark, rows)), reference_line_dedup(rows)
    )


def test_removes_single_edit_duplicates_across_scripts_and_in_long_lines(spark):
    # The URLs and sentences are synthetic test data.
    long_line = generate_text("long", 100_000)
    japanese_line = "今日は天気がとても良いですね。明日も晴れるでしょう"
    originals = [
        "https://example.org/a/1",
        "Thank you for visiting our web site",
        japanese_line,
        long_line,
        "Total due: $100",
    ]
    near_duplicates = [
        "https://example.org/a/12",
        "Thank you for visiting our website",
        japanese_line.replace("良", "悪"),
        long_line[1:],
    ]
    non_duplicates = ["https://example.org/b/3", "Total due: $900", f"<{long_line}>"]
    actual = remove_near_duplicate_lines(
        documents(
            spark,
            [
                (1, "\n".join(originals)),
                (2, "\n".join(near_duplicates + non_duplicates)),
            ],
        )
    )
    assert_same_rows(
        actual,
        [
            (1, 5, [], "\n".join(originals)),
            (2, 7, [0, 1, 2, 3], "\n".join(non_duplicates)),
        ],
    )


def test_handles_long_separator_lines_with_identical_deletion_variants(spark):
    rows = [
        (1, "-" * 200_000),
        (2, "-" * 200_001),
        (3, "-" * 99_999 + "+" + "-" * 100_000),
        (4, "-" * 200_003),
    ]
    actual = remove_near_duplicate_lines(documents(spark, rows))
    assert_same_rows(
        actual.select("doc_id", "removed"), [(1, []), (2, [0]), (3, [0]), (4, [])]
    )


def test_keeps_shared_line_once_across_different_texts_with_same_id(spark):
    actual = to_tuples(
        remove_near_duplicate_lines(
            documents(spark, [(1, "shared\na"), (1, "shared\nb")])
        ).select("text")
    )
    assert sorted(actual) in ([("a",), ("shared\nb",)], [("b",), ("shared\na",)])


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(remove_near_duplicate_lines(documents(spark, []))) == []
