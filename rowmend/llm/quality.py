"""Compression-based text quality classifier.

One zstandard dictionary is trained on good texts and another on bad texts. A text compresses better
with the dictionary of its own class, and isotonic regression calibrates the difference to a probability.
Texts are compressed in short passages, because in a long text back-references would outweigh the dictionary.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmend.llm.arrays import value_lengths, sliced_udf
from rowmend.llm.staging import sample_by_hash, stage, with_struct_fields

_PASSAGE_BYTES = 1024
_SLICE_BYTES = 4 << 20
# Added to every training set so that the dictionary trainer has enough samples even for a very small class.
_NEUTRAL_PASSAGES = [bytes(range(256))] * 8


@dataclass(frozen=True)
class QualityModel:
    """The two compression dictionaries and the calibration curve that maps ``margins`` to ``scores``."""

    good: bytes
    bad: bytes
    level: int
    margins: Sequence[float] = (0.0,)
    scores: Sequence[float] = (0.5,)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 1000,
    training_bytes: int = 4 << 20,
    dictionary_bytes: int = 64 << 10,
    level: int = 3,
) -> QualityModel:
    """Fit a model on ``labels`` (doc_id, quality), where 1 is good and 0 is bad. Other labels and null ids are ignored.

    At most ``texts_per_label`` distinct texts are sampled per label. Half are collected to the driver in full
    to train the dictionaries, dropping the longest if a label's total exceeds ``training_bytes``. The held-out
    half calibrates the score to the class proportions of all labelled rows. Both dictionaries have the same
    size limit: ``dictionary_bytes``, or the size of the smaller training set if that is lower.

    Null and empty texts are skipped, duplicate labels are deduplicated, and a text with both labels counts
    for both. If either class has no texts, as with empty input, the score is the smoothed proportion of good rows.
    """
    hashed_docs = docs.filter(F.col("text") != "").select(
        "doc_id", "text", F.xxhash64("text").alias("hash")
    )
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("int"))
        .distinct()
    )
    labelled_hashes = stage(
        hashed_docs.drop("text").join(valid_labels, "doc_id").drop("doc_id"),
        "labelled-hashes",
    )
    n_rows = dict(labelled_hashes.groupBy("quality").count().collect())
    hash_window = Window.partitionBy("quality").orderBy("hash")
    sampled_hashes = sample_by_hash(
        labelled_hashes, "quality", texts_per_label
    ).withColumn("half", F.row_number().over(hash_window) % 2)
    # The broadcast holds at most 2 * texts_per_label hashes. Only the sampled texts are shuffled.
    sampled_texts = (
        hashed_docs.drop("doc_id")
        .join(F.broadcast(sampled_hashes), "hash")
        .dropDuplicates(["quality", "hash"])
    )
    sample_df = stage(sampled_texts, "quality-sample")

    length_window = Window.partitionBy("quality").orderBy(
        F.octet_length("text"), "hash"
    )
    train_df = sample_df.filter(F.col("half") == 1).withColumn(
        "total", F.sum(F.octet_length("text")).over(length_window)
    )
    capped_train_df = train_df.filter(F.col("total") <= training_bytes).select(
        "hash", "quality", F.col("text").cast("binary")
    )
    train_rows = sorted(capped_train_df.collect())
    texts_by_label = [
        [bytes(text) for _, label, text in train_rows if label == target_label]
        for target_label in (1, 0)
    ]
    dictionary_size = max(
        min(dictionary_bytes, *[sum(map(len, texts)) for texts in texts_by_label]),
        _PASSAGE_BYTES,
    )
    model = QualityModel(
        *[_dictionary(texts, dictionary_size, level) for texts in texts_by_label], level
    )

    calibration_rows = sorted(
        sample_df.filter(F.col("half") == 0)
        .select(_score_column(model)["margin"], "quality")
        .collect()
    )
    margins, scores = _fit_isotonic_calibration(
        calibration_rows, [n_rows.get(0, 0), n_rows.get(1, 0)]
    )
    return replace(model, margins=margins, scores=scores)


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.3
) -> DataFrame:
    """Add ``score`` (the probability that the full ``text`` is good), ``predicted`` and ``margin`` columns.

    ``predicted`` is 1 if the score is at least ``min_score`` and 0 otherwise. ``margin`` is the compressed size
    with the bad dictionary minus the size with the good one, per byte of text. Equal margins get equal scores.
    Null or empty text has a margin and score of 0, and text is never truncated. No shuffle is required, and
    duplicate rows are preserved. Existing columns with the output names are overwritten, and empty input
    gives an empty result.
    """
    scored_df = with_struct_fields(docs, _score_column(model), ["score", "margin"])
    return scored_df.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def _split_passages(text: bytes) -> list[bytes]:
    return [
        text[start : start + _PASSAGE_BYTES]
        for start in range(0, len(text), _PASSAGE_BYTES)
    ]


def _dictionary(texts: list[bytes], n_bytes: int, level: int) -> bytes:
    passages = [
        passage for text in texts for passage in _split_passages(text)
    ] + _NEUTRAL_PASSAGES
    return zstandard.train_dictionary(
        n_bytes, passages, k=200, d=6, level=level, dict_id=1
    ).as_bytes()


def _score_column(model: QualityModel) -> Column:
    return sliced_udf(
        partial(_make_scorer, model), "score double, margin double", _SLICE_BYTES
    )(F.col("text"))


def _make_scorer(model: QualityModel) -> Callable[[pa.Array], pa.Array]:
    compress_good, compress_bad = (
        zstandard.ZstdCompressor(
            model.level, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        ).compress
        for dictionary in (model.good, model.bad)
    )

    def compute_margin(text: bytes) -> float:
        return sum(
            len(compress_bad(passage)) - len(compress_good(passage))
            for passage in _split_passages(text)
        ) / max(len(text), 1)

    def score_texts(texts: pa.Array) -> pa.Array:
        margins = np.array(
            [
                compute_margin(text)
                for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
            ]
        )
        scores = np.interp(margins, model.margins, model.scores).clip(0, 1) * (
            value_lengths(texts) > 0
        )
        return pa.StructArray.from_arrays([scores, margins], ["score", "margin"])

    return score_texts


def _fit_isotonic_calibration(
    samples: Sequence[tuple[float, int]], n_rows: Sequence[int]
) -> tuple[list[float], list[float]]:
    """Fit an isotonic regression to sorted (margin, label) samples, reweighted to the class counts in ``n_rows``.

    Uses the pool adjacent violators algorithm: blocks are merged until the proportion of good rows strictly increases.
    """
    sample_counts = Counter(label for _, label in samples)
    if len(sample_counts) < 2:
        return [0.0], [(n_rows[1] + 1) / (sum(n_rows) + 2)]
    blocks: list[tuple[float, float, float, float]] = []
    for margin, label in samples:
        low, weight = margin, n_rows[label] / sample_counts[label]
        good_weight = label * weight
        while blocks and (
            blocks[-1][1] == low
            or blocks[-1][2] / blocks[-1][3] >= good_weight / weight
        ):
            low, _, previous_good_weight, previous_weight = blocks.pop()
            good_weight, weight = (
                good_weight + previous_good_weight,
                weight + previous_weight,
            )
        blocks.append((low, margin, good_weight, weight))
    margins = [edge for low, high, _, _ in blocks for edge in (low, high)]
    return margins, [
        good_weight / weight for _, _, good_weight, weight in blocks for _ in range(2)
    ]
