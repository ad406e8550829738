"""Tests for exact deduplication against a reference that groups by ASCII-lowercased text."""

import hashlib
import random
import re

import pytest

from rowmend.llm import exact_dedup
from rowmend.llm.exact_dedup import (
    content_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from rowmend.llm.staging import stage
from tests.llm.corpus import documents, generate_text
from tests.support import (
    assert_same_rows,
    evaluate_column_function,
    get_physical_plan,
    to_tuples,
)

LONG_TEXT = ". ".join(generate_text(seed, 12) for seed in range(3000))
ROWS = [
    (1, "Café\nAU lait"),
    (2, "café\nau LAIT"),
    (3, "CAFÉ\nau lait"),
    (4, "au lait\ncafé"),
    (5, None),
    (6, ""),
    (7, "\n"),
    (8, LONG_TEXT),
    (9, LONG_TEXT.upper()),
    (10, LONG_TEXT + "."),
    (11, "İ K @[ 😀"),
    (12, "twice"),
    (12, "twice"),
    (None, "TWICE"),
    (None, "no id"),
    *[(100 + i, f"line {i % 40}\nfooter") for i in range(90)],
]


def reference_exact_dedup(rows):
    normalized = [
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "") for _, text in rows
    ]
    for (doc_id, _), text in zip(rows, normalized):
        group = [
            other_id
            for (other_id, _), other_text in zip(rows, normalized)
            if other_text == text
        ]
        keep_id = max(
            (other_id for other_id in group if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group), doc_id == keep_id, hashlib.sha256(
            text.encode()
        ).hexdigest()


@pytest.mark.parametrize("fingerprint_bits", [64, 2])
def test_groups_are_exact_despite_fingerprint_collisions(
    spark, no_broadcasts, monkeypatch, fingerprint_bits
):
    plans = []
    monkeypatch.setattr(
        exact_dedup,
        "stage",
        lambda df, label: plans.append(get_physical_plan(df)) or stage(df, label),
    )
    groups = find_exact_duplicates(documents(spark, ROWS), fingerprint_bits)
    assert_same_rows(groups, reference_exact_dedup(ROWS))
    assert len(plans) > 2 and not re.search(
        "Python|Arrow|Pandas", "".join([*plans, get_physical_plan(groups)])
    )


def test_keeps_one_unmodified_row_per_group(spark):
    docs = documents(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    keep_ids = {
        doc_id for doc_id, _, _, is_kept, _ in reference_exact_dedup(ROWS) if is_kept
    }
    expected = {
        (*row, "extra") for row in ROWS if row[0] in keep_ids and row[1] != "TWICE"
    }
    assert_same_rows(deduplicated.select("doc_id", "text", "kept"), expected)


def scrambled(alphabet):
    """Generate reproducible random text by sampling characters from the alphabet."""
    return "".join(random.Random(0).choices(alphabet, k=100_000))


def test_chunks_are_stable_under_insertion_across_scripts(spark):
    script_ranges = {
        "han": range(0x4E00, 0x5A00),
        "kana": range(0x3041, 0x3097),
        "cyrillic": range(0x430, 0x450),
    }
    alphabets = [
        *[[*map(chr, code_points), "。"] for code_points in script_ranges.values()],
        "acgt",
        "0123456789",
    ]
    originals = [
        LONG_TEXT,
        generate_text("no full stop", 20_000),
        *map(scrambled, alphabets),
    ]
    texts = [
        edited
        for text in originals
        for edited in (text, "x" + text, text[:999] + generate_text(1, 50) + text[999:])
    ]
    actual = evaluate_column_function(spark, content_chunks, texts)
    assert [b"".join(chunks).decode() for chunks in actual] == texts
    for before, *edits in zip(actual[::3], actual[1::3], actual[2::3]):
        assert len(before) > 100 and all(
            len(set(before) & set(after)) > 0.95 * len(before) for after in edits
        )


def test_chunk_size_is_bounded_without_content_boundaries(spark):
    [chunks] = evaluate_column_function(spark, content_chunks, ["😀" * 9000 + "\nb"])
    assert (
        b"".join(chunks).decode() == "😀" * 9000 + "\nb"
        and max(map(len, chunks)) <= 8192 + 32
    )


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(find_exact_duplicates(documents(spark, []))) == []
