"""Tests for the forward algorithm against exhaustive segmentation, and language identification on held-out text."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from rowmend.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from rowmend.llm.lattice import PieceTrie, expected_piece_counts, word_log_likelihoods
from rowmend.llm.vocabulary import WORD_BOUNDARY, NORMAL, UNIGRAM, Vocabulary
from tests.llm.corpus import SYLLABLES, documents, generate_text
from tests.support import assert_same_rows, to_tuples

SCHEMA = "doc_id long, text string, lang string"
PIECES = [b" ", b"a", b"b", b" a", b"ab", b"aba", b"bb"]


def enumerate_segmentations(text):
    if not text:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if text.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(text[len(piece) :])
    ]


def test_likelihoods_and_expected_counts_sum_over_all_segmentations():
    words = ["ababa", "b", "abbbab"]
    weights = np.array([1.0, 2.0, 3.0])
    trie = PieceTrie(PIECES)
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    lattice_args = (trie, trie.transitions(), pa.array(words))
    counts = np.zeros(len(PIECES))
    for word, weight, actual in zip(
        words, weights, word_log_likelihoods(*lattice_args, probabilities)
    ):
        paths = enumerate_segmentations(f" {word}".encode())
        path_probs = np.array([probabilities[path].prod(0) for path in paths])
        assert actual == pytest.approx(np.log(path_probs.sum(0)))
        for path, path_prob in zip(paths, path_probs[:, 0]):
            np.add.at(counts, path, weight * path_prob / path_probs[:, 0].sum())
    assert expected_piece_counts(
        *lattice_args, probabilities[:, 0], weights
    ) == pytest.approx(counts)


def reference_forward_algorithm(data, log_probabilities):
    """Run a naive forward algorithm over bytes, given each piece's log probability under each model."""
    log_alpha = [0.0]
    for end in range(1, len(data) + 1):
        starts = [
            start
            for start in range(max(end - 64, 0), end)
            if data[start:end] in log_probabilities
        ]
        log_alpha.append(
            np.logaddexp.reduce(
                [
                    log_alpha[start] + log_probabilities[data[start:end]]
                    for start in starts
                ]
            )
        )
    return log_alpha[-1]


@pytest.mark.parametrize("cells", [14, 1000, 1 << 18])
def test_long_word_likelihoods_match_reference_across_window_sizes(cells):
    words = [
        "".join(random.Random(n).choices("ab", k=n))
        for n in (10_000, 3, 31, 32, 33, 499, 500)
    ]
    trie = PieceTrie(PIECES)
    probabilities = np.random.default_rng(1).uniform(1e-9, 1e-3, (len(PIECES), 2))
    expected = [
        reference_forward_algorithm(
            f" {word}".encode(), dict(zip(PIECES, np.log(probabilities)))
        )
        for word in words
    ]
    actual = word_log_likelihoods(
        trie, trie.transitions(), pa.array(words), probabilities, cells
    )
    assert actual == pytest.approx(np.array(expected), rel=1e-12)
    counts = expected_piece_counts(
        trie,
        trie.transitions(),
        pa.array(words),
        probabilities[:, 0],
        np.ones(len(words)),
    )
    assert counts @ [piece.count(b"a") for piece in PIECES] == pytest.approx(
        "".join(words).count("a")
    )


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rows = [
        (i, generate_text(i, 40, lang), lang) for i in range(30) for lang in SYLLABLES
    ]
    edge_cases = [
        (None, None, "en"),
        (1, "123", "xx"),
        (2, generate_text(2, 40, "de"), None),
        rows[0],
    ]
    return fit_language_model(
        documents(spark, rows + edge_cases, SCHEMA), vocabulary, texts_per_language=20
    )


def test_identifies_language_of_held_out_texts(spark, model):
    assert model.languages == ["de", "en", "fr"]
    rows = [
        (i, generate_text(("new", i), 8, lang).upper(), lang)
        for i in range(40)
        for lang in ("en", "fr")
    ]
    actual = to_tuples(
        identify_language(documents(spark, rows, SCHEMA), model).select(
            "lang", "lang_pred", "score"
        )
    )
    assert all(
        lang == predicted and 0.5 < score <= 1 for lang, predicted, score in actual
    )


def test_predictions_match_reference_forward_algorithm_on_full_texts(
    spark, vocabulary, model
):
    pieces = {
        vocabulary.pieces[i].replace(WORD_BOUNDARY, " ").lower().encode()
        for i in vocabulary.ids_of_type(NORMAL)
    }
    log_probabilities = dict(
        zip(
            sorted(pieces | {bytes([byte]) for byte in range(256)}),
            np.log(model.probabilities),
        )
    )
    texts = [
        "Er ver",
        "que Ung\tthe",
        generate_text(1, 1500, "fr").replace(" ", ""),
        "é" * 40,
        generate_text(2, 30) + " 天気" * 9,
    ]
    expected = []
    for text in texts:
        log_likelihoods = reference_forward_algorithm(
            "".join(f" {word}" for word in text.lower().split()).encode(),
            log_probabilities,
        )
        uniform = dict.fromkeys(log_probabilities, -math.log(len(log_probabilities)))
        background = sum(
            reference_forward_algorithm(f" {word}".encode(), uniform)
            for word in text.lower().split()
        )
        logits = np.append(log_likelihoods, background) / math.sqrt(len(text.split()))
        score = math.exp(logits[log_likelihoods.argmax()] - np.logaddexp.reduce(logits))
        expected.append((text, model.languages[log_likelihoods.argmax()], score))
    actual = identify_language(documents(spark, enumerate(texts)), model)
    assert_same_rows(actual.select("text", "lang_pred", "score"), expected)


def test_filters_out_gibberish_and_unseen_scripts(spark, model):
    # The gibberish and sentences are synthetic test data.
    unknown = [
        "xkqjv zzpfm bkwdx qqvjp",
        "今日は天気がとても良いですね",
        "Сегодня очень хорошая погода",
    ]
    clean = [generate_text("new", 12, lang) for lang in SYLLABLES]
    docs = documents(spark, enumerate(unknown + clean))
    assert_same_rows(filter_by_language_score(docs, model).select("text"), zip(clean))
    assert {
        lang
        for (lang,) in to_tuples(identify_language(docs, model).select("lang_pred"))
    } <= set(SYLLABLES)


def test_fits_hundreds_of_languages_and_breaks_ties_by_language_order(spark):
    small_vocabulary = Vocabulary(
        [WORD_BOUNDARY + "a", "bb"], [0.0, 0.0], [NORMAL, NORMAL], UNIGRAM, b""
    )
    rows = [
        (i, "abb " * 20 if i < 598 else "ccc " * 20, f"l{i:03}") for i in range(600)
    ]
    model = fit_language_model(
        documents(spark, rows, SCHEMA), small_vocabulary, iterations=1
    )
    actual = identify_language(
        documents(spark, [(1, "abb " * 99), (2, "ccc " * 99)]), model
    )
    assert_same_rows(
        actual.select("lang_pred", "score"), [("l000", 1 / 598), ("l598", 0.5)]
    )


def test_handles_edge_case_texts(spark, model):
    # The full text must be scored: this one starts in English but is mostly German.
    long_text = generate_text(1, 2000) + " " + generate_text(1, 100_000, "de")
    texts = [None, "", "12 + 3 = 15", long_text, "sch" * 50_000, "ü", "ü"]
    docs = documents(spark, [(None, text, None) for text in texts], SCHEMA)
    actual = identify_language(docs, model)
    assert_same_rows(
        actual.select("text", "lang_pred"), zip(texts, ["und"] * 3 + ["de"] * 4)
    )
    for lang, score in to_tuples(actual.select("lang_pred", "score")):
        assert math.isfinite(score) and (score == 0) == (lang == "und")
    filtered = filter_by_language_score(docs, model)
    assert filtered.columns == docs.columns
    assert_same_rows(
        filtered.select("text", "score"), [(text, "extra") for text in texts[3:]]
    )


def test_handles_empty_input_and_empty_training_set(spark, vocabulary, model):
    empty_df = documents(spark, [], SCHEMA)
    assert to_tuples(identify_language(empty_df, model)) == []
    actual = identify_language(
        documents(spark, [(1, "text", None)], SCHEMA),
        fit_language_model(empty_df, vocabulary),
    )
    assert to_tuples(actual.select("lang_pred", "score")) == [("und", 0.0)]
