"""Tests for bit-sliced Hamming distances and SimHash components against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from rowmend.llm.bit_planes import find_hamming_pairs
from rowmend.llm.simhash import (
    drop_simhash_duplicates,
    build_fingerprint_edges,
    find_simhash_components,
)
from tests.llm.corpus import documents, sorted_distinct_docs, generate_text
from tests.support import assert_same_rows, make_df, to_tuples


def flip_random_bits(rng, value, n_bits, positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def connected_components(nodes, edges):
    """Map each node to the first node in its connected component."""
    components = {node: [i] for i, node in enumerate(nodes)}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] + components[b]
            components |= {nodes[i]: merged for i in merged}
    return {node: nodes[min(component)] for node, component in components.items()}


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 20])
def test_bit_sliced_hamming_pairs_match_brute_force(radius):
    rng = random.Random(radius)
    bucket_sizes = [1, 2, 61, 64, 65, 1, 200]
    centre = rng.getrandbits(64)
    values = [
        flip_random_bits(rng, centre, rng.randint(0, radius + 1))
        for _ in range(sum(bucket_sizes))
    ]
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    actual = [
        pair
        for batch in find_hamming_pairs(
            np.array(values, np.uint64), bucket_ends, radius
        )
        for pair in zip(*batch)
    ]
    candidate_pairs = [
        (a, b) for a, b in combinations(range(len(values)), 2) if b < bucket_ends[a]
    ]
    assert sorted(actual) == [
        (a, b)
        for a, b in candidate_pairs
        if (values[a] ^ values[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize("max_bucket", [30, 2048])
def test_skewed_buckets_preserve_connectivity_with_few_edges(
    spark, no_broadcasts, max_bucket
):
    rng, chain = random.Random(0), [2**64 - 1]
    for _ in range(200):
        chain.append(flip_random_bits(rng, chain[-1], rng.choice([3, 3, 3, 4])))
    skewed_values = [
        flip_random_bits(rng, 0, rng.randint(0, 8), range(0, 64, 3)) for _ in range(600)
    ]
    values = list(
        {*chain, *skewed_values, *[(1 << 40) - 1 ^ low_bits for low_bits in range(256)]}
    )
    fingerprints_df = make_df(
        spark, [(to_signed_int64(value),) for value in values], "fingerprint long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in to_tuples(
            build_fingerprint_edges(fingerprints_df, 3, max_bucket).distinct()
        )
    ]
    all_edges = [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 3]
    assert connected_components(values, edges) == connected_components(
        values, all_edges
    )
    assert len(edges) < 3 * len(values) < len(all_edges) / 4


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash_dedup(rows):
    fingerprints = {doc: fingerprint(doc[1]) for doc in sorted_distinct_docs(rows)}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    root_by_doc = connected_components(list(fingerprints), edges)
    roots = [root_by_doc[row] for row in rows]
    return [
        (
            row[0],
            to_signed_int64(fingerprints[row]),
            root[0],
            roots.count(root),
            row == root,
        )
        for row, root in zip(rows, roots)
    ]


def test_components_match_brute_force_with_near_duplicates_and_hot_keys(
    spark, no_broadcasts
):
    base_text = generate_text("base", 300)
    texts = [
        *[f"{base_text} {generate_text(i, i % 12)}" for i in range(120)],
        *[generate_text(i, 40) for i in range(60)],
        *[base_text] * 90,
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    expected = reference_simhash_dedup(rows)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 20
    assert_same_rows(find_simhash_components(documents(spark, rows)), expected)


def test_handles_edge_case_rows_and_tied_bit_votes(spark):
    long_text = generate_text("long", 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \x0b\n"),
        (4, "Two Words"),
        (5, "two\t\tWORDS"),
        (6, "É\xa0é 😀"),
        (7, "é\xa0é 😀"),
        (8, "four words tie bits"),
        (9, long_text),
        (10, long_text + " more"),
        (11, "ha " * 1000),
        (11, "ha " * 1000),
        (None, "ha ha ha"),
    ]
    docs_df = documents(spark, rows).withColumnsRenamed(
        {"hash": "fingerprint", "key": "words"}
    )
    assert_same_rows(find_simhash_components(docs_df), reference_simhash_dedup(rows))
    deduplicated_df = drop_simhash_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "fingerprint"),
        [(doc_id, "extra") for doc_id in (1, 4, 6, 7, 8, 9, 11)],
    )


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(find_simhash_components(documents(spark, []))) == []
