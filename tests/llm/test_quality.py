"""Tests for the compression-based quality classifier on held-out texts."""

import random
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from rowmend.llm import quality
from rowmend.llm.quality import fit_quality_model, score_quality
from tests.llm.corpus import documents, generate_text
from tests.support import to_tuples

SCHEMA = "doc_id long, text string, quality int"


def labelled(seeds):
    # Simulate low-quality texts with uppercase words and exclamation marks.
    good_rows = [(seed, generate_text(seed, 150), 1) for seed in seeds]
    return good_rows + [
        (-1 - seed, generate_text(-seed, 150).upper().replace(" ", "!! "), 0)
        for seed in seeds[::3]
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "no id", 1),
        (200, None, 1),
        (201, "no label", None),
        (202, "odd", 7),
        (203, generate_text(0, 100_000), 1),
    ]
    docs_df = documents(
        spark, labelled(range(120)) + edge_case_rows + labelled(range(3)), SCHEMA
    )
    return fit_quality_model(
        docs_df, docs_df, training_bytes=50_000, dictionary_bytes=4096
    )


def test_predicts_labels_of_held_out_texts(spark, model):
    scored_df = score_quality(
        documents(spark, labelled(range(500, 560)), SCHEMA), model
    )
    for label, predicted, score in to_tuples(
        scored_df.select("quality", "predicted", "score")
    ):
        assert predicted == label and abs(score - label) < 0.3


def compression_margin(text, model):
    def get_compressed_size(dictionary):
        data = text.encode()
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(model.level, zstd_dict)
        return sum(
            len(compressor.compress(data[offset : offset + 1024]))
            for offset in range(0, len(data), 1024)
        )

    return (get_compressed_size(model.bad) - get_compressed_size(model.good)) / len(
        text.encode()
    )


def test_margins_and_calibration_match_brute_force(spark):
    # Synthetic texts with noisy labels: more German words make a bad label more likely. Text 0 has both labels.
    rng = random.Random(0)
    texts = [
        f"{generate_text(i, 200 - i)} {generate_text(i, i, 'de')}" for i in range(160)
    ]
    rows = [(i, text, int(i < rng.randint(1, 220))) for i, text in enumerate(texts)] + [
        (-1, texts[0], 0)
    ]
    docs_df = documents(spark, rows, SCHEMA)
    model = fit_quality_model(docs_df, docs_df)
    actual = sorted(
        to_tuples(
            score_quality(docs_df, model).select(
                F.xxhash64("text"), "quality", "text", "margin", "score"
            )
        )
    )
    assert [margin for *_, margin, _ in actual] == [
        compression_margin(text, model) for _, _, text, _, _ in actual
    ]

    good_weights = Counter()
    total_weights = Counter()
    scores = {}
    for label in (0, 1):
        label_rows = [row for row in actual if row[1] == label]
        for *_, margin, score in label_rows[1::2]:
            scores[margin] = score
            total_weights[margin] += len(label_rows) / len(label_rows[1::2])
            good_weights[margin] += label * len(label_rows) / len(label_rows[1::2])
    cum_good, cum_total = (
        np.cumsum([0] + [weights[margin] for margin in sorted(scores)])
        for weights in (good_weights, total_weights)
    )
    for i, margin in enumerate(sorted(scores)):
        min_good_rates = [
            (
                (cum_good[i + 1 :] - cum_good[start])
                / (cum_total[i + 1 :] - cum_total[start])
            ).min()
            for start in range(i + 1)
        ]
        assert scores[margin] == pytest.approx(max(min_good_rates))
    assert len(set(scores.values())) > 3


@pytest.mark.parametrize("n_bad", [1, 6, 400])
def test_dictionaries_are_trained_on_whole_texts_with_same_settings(
    spark, monkeypatch, n_bad
):
    calls, train_dictionary = [], quality._dictionary
    monkeypatch.setattr(
        quality,
        "_dictionary",
        lambda *args: calls.append(args) or train_dictionary(*args),
    )
    texts = [generate_text(i, 20_000 if i % 50 == 49 else 150) for i in range(800)]
    docs_df = documents(
        spark, [(i, text, int(i >= n_bad)) for i, text in enumerate(texts)], SCHEMA
    )
    model = fit_quality_model(docs_df, docs_df, training_bytes=150_000)
    (good_samples, good_dict_size, _), (bad_samples, bad_dict_size, _) = calls
    assert good_dict_size == bad_dict_size and model.good[:4] == model.bad[:4]
    assert set(good_samples + bad_samples) <= {text.encode() for text in texts}
    assert (
        149_000 < sum(map(len, good_samples)) <= 150_000
        and len(good_samples) > 140
        and len(bad_samples) >= min(n_bad / 2, 140)
    )


def test_scores_edge_case_texts(spark, model):
    rows = [
        (1, None, None),
        (2, "", None),
        (3, generate_text(3, 200_000), None),
        (None, "😀", None),
        (None, "😀", None),
    ]
    scored_df = score_quality(documents(spark, rows, SCHEMA), model)
    scored_rows = to_tuples(scored_df.select("doc_id", "score", "predicted", "margin"))
    assert len(scored_rows) == 5
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted, _ in scored_rows
    )
    assert {row[1:] for row in scored_rows if row[0] in (1, 2)} == {(0.0, 0, 0.0)}


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.5), ([(1, "a", 1), (2, "b", 1), (3, "c", 1)], 0.8)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, rows, score):
    model = fit_quality_model(*[documents(spark, rows, SCHEMA)] * 2)
    assert to_tuples(
        score_quality(documents(spark, [(1, "text")]), model).select("score")
    ) == [(pytest.approx(score),)]
    assert to_tuples(score_quality(documents(spark, []), model)) == []
