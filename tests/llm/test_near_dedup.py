"""Tests for DartMinHash against weighted Jaccard similarity, and duplicate clusters against an all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from rowmend.llm import near_dedup
from rowmend.llm.darts import WeightedSets, compute_minhash_signatures
from rowmend.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from rowmend.llm.staging import stage
from tests.llm.corpus import documents, sorted_distinct_docs, generate_text
from tests.support import assert_same_rows, to_tuples


@pytest.mark.parametrize("n_elements", [2, 40, 20_000])
def test_signature_match_rate_approximates_weighted_jaccard(n_elements):
    weights = np.random.default_rng(n_elements).uniform(0.2, 9, (2, n_elements))
    elements = np.tile(np.arange(n_elements, dtype=np.uint64), 2)
    left, right = compute_minhash_signatures(
        WeightedSets(elements, weights.reshape(-1), np.arange(3) * n_elements), 4096
    )
    assert np.isfinite(left).all()
    assert (left == right).mean() == pytest.approx(
        weights.min(0).sum() / weights.max(0).sum(), abs=0.03
    )


def reference_near_dedup(rows, threshold=0.8):
    docs = sorted_distinct_docs(rows)
    tokenized_docs = [(text or "").lower().split() for _, text in docs]
    shingles = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in tokenized_docs
    ]
    roots = list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        if (
            roots[a] != roots[b]
            and (shingles[a] & shingles[b]).total()
            >= threshold * (shingles[a] | shingles[b]).total() - 1e-9
        ):
            roots = [
                min(roots[a], roots[b]) if root in (roots[a], roots[b]) else root
                for root in roots
            ]
    root_docs = [docs[roots[docs.index(row)]] for row in rows]
    return [
        (row[0], root_doc[0], root_docs.count(root_doc), row == root_doc)
        for row, root_doc in zip(rows, root_docs)
    ]


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"w{seed}"
    return " ".join(words)


def test_clusters_match_reference_with_chains_skew_and_shared_passages(
    spark, no_broadcasts
):
    base = generate_text("base", 150)
    passage = generate_text("passage", 100)
    chain = [generate_text("chain", 150)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], step, 3))
    texts = [
        *chain,
        *[apply_random_edits(base, seed, 1 + seed % 5) for seed in range(80)],
        *[f"{passage} {generate_text(seed, 5 + seed)}" for seed in range(50)],
        *[generate_text(seed, 60) for seed in range(30)],
        *[base] * 40,
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)), reference_near_dedup(rows)
    )


def make_template_variants(n_copies, n_shared):
    """Generate single-word variants of two 1,000-word templates that share a prefix."""
    templates = [
        f"{generate_text('shared', n_shared)} {generate_text(seed, 1000 - n_shared)}"
        for seed in "ab"
    ]
    return [
        (i, apply_random_edits(templates[i % 2], i, 1)) for i in range(2 * n_copies)
    ]


@pytest.mark.parametrize(("n_shared", "n_classes"), [(892, 1), (885, 2)])
def test_clusters_match_reference_near_similarity_threshold(spark, n_shared, n_classes):
    rows = make_template_variants(40, n_shared)
    expected = reference_near_dedup(rows)
    assert len({class_id for _, class_id, _, _ in expected}) == n_classes
    assert_same_rows(find_near_duplicates(documents(spark, rows)), expected)


@pytest.mark.parametrize("n_copies", [400, 800])
def test_verified_pair_count_scales_linearly_with_cluster_size(
    spark, monkeypatch, n_copies
):
    row_counts = Counter()

    def stage_spy(df, label):
        staged = stage(df, label)
        row_counts[label] += staged.count() if label in ("pairs", "links") else 0
        return staged

    monkeypatch.setattr(near_dedup, "stage", stage_spy)
    clusters = find_near_duplicates(
        documents(spark, make_template_variants(n_copies, 892))
    )
    assert to_tuples(clusters.select("class_id", "class_size").distinct()) == [
        (0, 2 * n_copies)
    ]
    assert (
        2 * n_copies - 1 <= row_counts["links"] <= row_counts["pairs"] < 20 * n_copies
    )


def test_handles_edge_cases_and_similarity_equal_to_threshold(spark):
    long_text = generate_text("long", 60_000)
    words = [f"w{i}" for i in range(14)]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two  WORDS"),
        (6, "two words more"),
        (7, long_text),
        (8, apply_random_edits(long_text, 1, 300)),
        (9, " ".join(words)),
        (10, " ".join(words[:12])),
        (11, "again"),
        (11, "again"),
        (None, "again"),
    ]
    docs = documents(spark, rows)
    assert_same_rows(find_near_duplicates(docs), reference_near_dedup(rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "id"),
        [(doc_id, "extra") for doc_id in (1, 4, 6, 7, 9, 11)],
    )


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(find_near_duplicates(documents(spark, []))) == []
