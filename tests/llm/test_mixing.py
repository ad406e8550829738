"""Tests for source mixing against manually calculated targets."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from rowmend.llm.mixing import (
    mix,
    compute_mix_counts,
    assign_round_robin_weights,
    word_count,
)
from tests.llm.corpus import documents
from tests.support import assert_same_rows, evaluate_column_function, make_df, to_tuples

SCHEMA = "doc_id long, text string, source string"
# Word counts per source: "B" 100, "a" 6,000, "b" 1,900, null 2,000 and "void" 0.
ROWS = [
    *[(i, "w " * 10, "B") for i in range(10)],
    *[(1000 + i, "w " * (1 + i % 3), "a") for i in range(3000)],
    *[(5000 + i, "w " * 10, "b") for i in range(190)],
    *[(6000 + i, "w " * 10, None) for i in range(200)],
    (7000, None, "void"),
    (7001, "", "void"),
]


def test_word_count_splits_on_ascii_whitespace(spark):
    texts = [None, "", " a\tb\x0bc\r\n", "a\xa0b", "w " * 200_000]
    assert evaluate_column_function(spark, word_count, texts) == [0, 0, 3, 1, 200_000]


def test_assigns_weights_to_sources_in_code_point_order(spark):
    weights = assign_round_robin_weights(documents(spark, ROWS, SCHEMA), [5, 2, 1])
    assert_same_rows(
        weights, [("B", 5.0), ("a", 2.0), ("b", 1.0), ("void", 5.0), (None, 2.0)]
    )


def test_redistributes_excess_budget_from_capped_source(spark, no_broadcasts):
    docs = documents(spark, ROWS, SCHEMA)
    counts = to_tuples(
        compute_mix_counts(docs, assign_round_robin_weights(docs, [5, 2, 1]))
    )
    assert sorted(row[0] for row in counts) == [row[0] for row in ROWS]
    sampled_words = Counter()
    for _, size, source_size, target, words, copies in counts:
        assert words == size * copies and 0 <= copies <= 3
        sampled_words[source_size, round(target, 6)] += words
    # "B" is capped at 300 words. The remaining 9,700 are split 2 : 1 : 2.
    assert set(sampled_words) == {
        (100, 300),
        (6000, 3880),
        (1900, 1940),
        (2000, 3880),
        (0, 0),
    }
    assert all(
        words == pytest.approx(target, abs=5)
        for (_, target), words in sampled_words.items()
    )

    mixed = mix(docs, assign_round_robin_weights(docs, [5, 2, 1]))
    assert mixed.columns == docs.columns
    assert Counter(
        doc_id for (doc_id,) in to_tuples(mixed.select("doc_id"))
    ) == +Counter({r[0]: r[5] for r in counts})


def test_samples_documents_in_hash_order(spark):
    docs = documents(spark, ROWS, SCHEMA)
    hashes = dict(
        to_tuples(docs.select("doc_id", F.xxhash64(F.lit(0), "doc_id", "text")))
    )
    counts = [
        row
        for row in to_tuples(
            compute_mix_counts(docs, assign_round_robin_weights(docs, [5, 2, 1]), 0.937)
        )
        if row[1]
    ]
    for source_size, target in {row[2:4] for row in counts}:
        source_rows = sorted(
            (row for row in counts if row[2] == source_size),
            key=lambda row: hashes[row[0]] % 2**64,
        )
        full_epochs, remainder = divmod(target, source_size)
        cumulative_sizes = [0, *accumulate(size for _, size, *_ in source_rows)]
        n_extra = min(
            reversed(range(len(cumulative_sizes))),
            key=lambda n: abs(cumulative_sizes[n] - remainder),
        )
        assert [copies for *_, copies in source_rows] == [
            full_epochs + (i < n_extra) for i in range(len(source_rows))
        ]


def test_upsamples_long_text_without_truncation(spark):
    docs = documents(spark, [(1, "word " * 1_000_000, "s")], SCHEMA)
    assert (
        to_tuples(
            mix(docs, assign_round_robin_weights(docs, [1]), 2.0).select(
                F.length("text")
            )
        )
        == [(5_000_000,)] * 2
    )


def test_larger_budget_samples_superset_of_smaller_budget(spark):
    docs = documents(spark, ROWS, SCHEMA)
    weights = make_df(spark, [("a", 1.0)], "source string, weight double")
    small, large = (
        set(to_tuples(mix(docs, weights, fraction).select("doc_id", "source")))
        for fraction in (0.1, 0.3)
    )
    assert small < large and {source for _, source in large} == {"a"}


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = documents(
        spark, [(1, "a b", "s"), (1, "a b", "s"), (None, "c", "s")], SCHEMA
    )
    expected = [(1, 2, 5, 5.0, 2, 1), (1, 2, 5, 5.0, 2, 1), (None, 1, 5, 5.0, 1, 1)]
    assert_same_rows(
        compute_mix_counts(docs, assign_round_robin_weights(docs, [5])), expected
    )
    empty_df = documents(spark, [], SCHEMA)
    assert (
        to_tuples(
            compute_mix_counts(empty_df, assign_round_robin_weights(empty_df, [5]))
        )
        == []
    )
