"""Language identification using unigram models over a fixed vocabulary of subword pieces.

Each language assigns a probability to every piece. A text's likelihood is summed over all possible
segmentations, which avoids relying on a single tokenization that suits some languages better than others.
A uniform background model accounts for gibberish and scripts not seen in training.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.llm.arrays import (
    group_sums,
    value_lengths,
    sliced_udf,
    iter_slices,
    split_words,
)
from rowmend.llm.lattice import (
    MIN_PROBABILITY,
    PieceTrie,
    expected_piece_counts,
    word_log_likelihoods,
)
from rowmend.llm.staging import sample_by_hash, stage, with_struct_fields
from rowmend.llm.vocabulary import WORD_BOUNDARY, NORMAL, Vocabulary

UNDETERMINED_LANGUAGE = "und"

# Fraction of each language's probability mass spread uniformly over all pieces, regardless of training set size.
_SMOOTHING = 0.01
# Limit on (text bytes * number of models) that a task scores at once.
_MAX_SLICE_CELLS = 20 << 20
_MAX_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages and their piece probabilities, with one row per piece and one column per language."""

    languages: list[str]
    trie: PieceTrie
    probabilities: np.ndarray


def fit_language_model(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    texts_per_language: int = 1000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities to the ``text`` and ``lang`` columns using expectation-maximization.

    Samples up to ``texts_per_language`` distinct, untruncated texts per language. Rows with a null
    language or no letters are ignored, and empty input returns a model with no languages.
    Every distinct ``lang`` value is trained and adds eight bytes per piece to the model.
    """
    labeled_df = docs_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    hashed_df = labeled_df.select("lang", F.xxhash64("text").alias("hash"), "text")
    sample_df = sample_by_hash(hashed_df, "lang", texts_per_language).drop("hash")
    partial_counts_df = sample_df.mapInArrow(
        _count_words, "lang string, word string, n long"
    )
    word_counts_df = stage(
        partial_counts_df.groupBy("lang", "word").agg(F.sum("n").alias("n")),
        "language-words",
    )
    languages = sorted(
        row.lang for row in word_counts_df.select("lang").distinct().collect()
    )

    trie = PieceTrie(_lower_case_pieces(vocabulary))
    model = LanguageModel(
        languages, trie, np.full((trie.n_pieces, len(languages)), 1 / trie.n_pieces)
    )
    for _ in range(iterations if languages else 0):
        expected_counts_df = word_counts_df.mapInArrow(
            partial(_compute_expected_counts, model),
            "language int, piece int, n double",
        )
        totals = (
            expected_counts_df.groupBy("language", "piece")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros_like(model.probabilities)
        # Round so that the model does not depend on task completion order.
        counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = (
            totals["n"].to_numpy().round(4)
        )
        smoothed = (1 - _SMOOTHING) * counts / counts.sum(
            0
        ) + _SMOOTHING / trie.n_pieces
        model = LanguageModel(languages, trie, np.maximum(smoothed, MIN_PROBABILITY))
    return model


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of ``text``, and its ``score`` between 0 and 1.

    The score is the posterior probability, normalized over all languages and the background model, so it is
    near 0 when no language fits. The log-likelihood of n words is divided by sqrt(n) because words are not
    independent. Scoring is case-insensitive, and ties are broken by language name in code point order.

    Null texts and texts without letters get ``und`` and a score of 0, as do all texts if the model has no
    languages. Texts and words are never truncated. No shuffle is needed, and duplicate rows are preserved.
    Existing ``lang_pred`` and ``score`` columns are overwritten, and empty input returns no rows.
    """
    slice_bytes = min(_MAX_SLICE_CELLS // (len(model.languages) + 1), _MAX_SLICE_BYTES)
    schema = "lang_pred string, score double"
    predict_udf = sliced_udf(
        lambda: partial(
            _predict_language, _add_background_language(model), model.trie.transitions()
        ),
        schema,
        slice_bytes,
    )
    return with_struct_fields(
        docs_df, predict_udf(F.col("text")), ["lang_pred", "score"]
    )


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the original rows whose text has an identified language with a score of at least ``min_score``."""
    scored_df = identify_language(
        docs_df.select(F.struct("*").alias("row"), "text"), model
    )
    return scored_df.filter(
        (F.col("lang_pred") != UNDETERMINED_LANGUAGE) & (F.col("score") >= min_score)
    ).select("row.*")


def _lower_case_pieces(vocabulary: Vocabulary) -> list[bytes]:
    pieces = {
        vocabulary.pieces[piece_id].replace(WORD_BOUNDARY, " ").lower().encode()
        for piece_id in vocabulary.ids_of_type(NORMAL)
    }
    # Add all single bytes as fallback pieces so that any text can be segmented.
    return sorted(pieces | {bytes([byte]) for byte in range(256)})


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for text_slice in iter_slices(value_lengths(texts), _MAX_SLICE_BYTES):
                words = split_words(texts[text_slice], lower=True)
                counts = np.bincount(words.codes, minlength=len(words.distinct))
                columns = {
                    "lang": pa.repeat(language, len(counts)),
                    "word": words.distinct,
                    "n": counts,
                }
                yield pa.record_batch(columns).filter(counts > 0)


def _compute_expected_counts(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    transitions = model.trie.transitions()
    counts = np.zeros_like(model.probabilities)
    for batch in batches:
        for language in batch["lang"].unique():
            rows = batch.filter(pc.equal(batch["lang"], language))
            lang_idx = model.languages.index(language.as_py())
            probabilities = model.probabilities[:, lang_idx].copy()
            weights = rows["n"].to_numpy()
            counts[:, lang_idx] += expected_piece_counts(
                model.trie, transitions, rows["word"], probabilities, weights
            )
    piece, language = np.nonzero(counts)
    columns = {
        "language": language.astype(np.int32),
        "piece": piece.astype(np.int32),
        "n": counts[piece, language],
    }
    yield pa.record_batch(columns)


def _add_background_language(model: LanguageModel) -> LanguageModel:
    uniform = np.full((model.trie.n_pieces, 1), 1 / model.trie.n_pieces)
    return LanguageModel(
        [*model.languages, UNDETERMINED_LANGUAGE],
        model.trie,
        np.hstack([model.probabilities, uniform]),
    )


def _predict_language(
    model: LanguageModel, transitions: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Return each text's most likely language and its posterior. The model's last column must be the background."""
    best_idx = np.full(len(texts), -1)
    scores = np.zeros(len(texts))
    if len(model.languages) > 1:
        words = split_words(texts, lower=True)
        word_log_probs = word_log_likelihoods(
            model.trie, transitions, words.distinct, model.probabilities
        )
        text_log_probs = np.array(
            [
                group_sums(log_probs.copy()[words.codes], words.offsets)
                for log_probs in word_log_probs.T
            ]
        )
        odds = np.exp(
            (text_log_probs - text_log_probs.max(0))
            / np.sqrt(np.maximum(np.diff(words.offsets), 1))
        )
        word_has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
            zero_copy_only=False
        )
        text_has_letter = group_sums(word_has_letter[words.codes], words.offsets)
        best_idx = np.where(text_has_letter, text_log_probs[:-1].argmax(0), -1)
        scores = text_has_letter * odds[:-1].max(0) / odds.sum(0)
    labels = pa.array(np.array(model.languages, object)[best_idx], pa.string())
    return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])
