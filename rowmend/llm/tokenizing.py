"""Encoding and decoding with a SentencePiece unigram or BPE model.

Each task splits its texts at word boundary markers and segments each distinct word once, using a Viterbi
search that reuses the scores of common prefixes. No shuffle is required.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.llm.arrays import (
    build_string_array,
    flatten_strings,
    build_list_array,
    counts_to_offsets,
    value_lengths,
    sliced_udf,
    sanitize_utf8,
)
from rowmend.llm.staging import with_struct_fields
from rowmend.llm.viterbi import MemoizedDict, Segmenter
from rowmend.llm.vocabulary import (
    BPE,
    BYTE,
    CONTROL,
    WORD_BOUNDARY,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    Vocabulary,
)

# The text that SentencePiece emits when decoding the unknown piece.
_UNKNOWN_TEXT = " ⁇ "
_MAX_SLICE_BYTES = 2 << 20
_TOKENS_PER_BATCH = 1 << 20
_MAX_CACHE_BYTES = 16 << 20


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Append ``token_ids``, ``n_tokens`` and ``round_trip``, which is true if the ids decode back to ``text``.

    The ids match the SentencePiece library's, without BOS or EOS tokens. Empty text has no ids; null
    text has null ids, 0 tokens and a true ``round_trip``. As in SentencePiece, a literal "▁"
    decodes as a space, so text containing one does not round-trip. Texts are never truncated, and
    duplicate rows are preserved. Ties between segmentations are broken deterministically. Existing
    columns with the three output names are replaced, and empty input returns no rows.
    """
    _validate_vocabulary(vocabulary)
    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    encoded = sliced_udf(
        lambda: _Encoder(vocabulary).encode_and_check, schema, _MAX_SLICE_BYTES
    )(F.col("text"))
    return with_struct_fields(docs, encoded, ["token_ids", "n_tokens", "round_trip"])


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Append ``text`` decoded from ``token_ids``, or null if ``token_ids`` is null.

    Control tokens produce no text. Null and out-of-range ids are treated as the unknown
    piece, and byte tokens that form invalid UTF-8 decode to U+FFFD.
    """
    decode_udf = sliced_udf(
        lambda: _Decoder(vocabulary).decode, "string", _TOKENS_PER_BATCH
    )
    return encoded.withColumn("text", decode_udf(F.col("token_ids")))


def _validate_vocabulary(vocabulary: Vocabulary) -> None:
    if (
        vocabulary.model_type not in (UNIGRAM, BPE)
        or len(vocabulary.ids_of_type(BYTE)) != 256
    ):
        raise ValueError("the model must be a unigram or BPE model with byte fallback")
    if vocabulary.ids_of_type(USER_DEFINED):
        raise ValueError("models with user-defined symbols are not supported")
    if any(
        WORD_BOUNDARY in vocabulary.pieces[piece_id].lstrip(WORD_BOUNDARY)
        for piece_id in vocabulary.ids_of_type(NORMAL)
    ):
        raise ValueError("the model has pieces that span words")


def _build_normalizer(vocabulary: Vocabulary) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=vocabulary.serialized)


class _Decoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        piece_bytes = list(map(self._spelling, vocabulary.pieces, vocabulary.types))
        adds_dummy_prefix = (
            _build_normalizer(vocabulary).normalize("a").startswith(WORD_BOUNDARY)
        )
        # A second copy of the lookup table decodes a text's first piece, without the leading space that encoding adds.
        first_piece_bytes = [
            (
                decoded[1:]
                if adds_dummy_prefix and piece.startswith(WORD_BOUNDARY)
                else decoded
            )
            for piece, decoded in zip(vocabulary.pieces, piece_bytes)
        ]
        self._spellings = pa.array(piece_bytes + first_piece_bytes, pa.large_binary())
        self._is_spoken = np.array(vocabulary.types) != CONTROL
        self._unknown = vocabulary.ids_of_type(UNKNOWN)[0]

    @staticmethod
    def _spelling(piece: str, piece_type: int) -> bytes:
        if piece_type == BYTE:
            return bytes.fromhex(piece[3:5])
        return (
            {CONTROL: "", UNKNOWN: _UNKNOWN_TEXT}
            .get(piece_type, piece.replace(WORD_BOUNDARY, " "))
            .encode()
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self._is_spoken)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        emits_text = self._is_spoken[ids]
        ids = ids[emits_text]
        offsets = counts_to_offsets(emits_text)[
            counts_to_offsets(value_lengths(token_ids))
        ]
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        data, byte_offsets = flatten_strings(self._spellings.take(ids))
        texts = sanitize_utf8(
            build_string_array(data, byte_offsets[offsets]).view(pa.large_string())
        ).cast(pa.string())
        return pc.if_else(token_ids.is_null(), None, texts)


class _Encoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self._normalize = _build_normalizer(vocabulary).normalize
        self._segmenter = Segmenter(vocabulary)
        self._decoder = _Decoder(vocabulary)
        byte_ids = {
            int(vocabulary.pieces[piece_id][3:5], 16): piece_id
            for piece_id in vocabulary.ids_of_type(BYTE)
        }
        self._reversed_ids = MemoizedDict(
            lambda oov_piece: [byte_ids[byte] for byte in reversed(oov_piece.encode())]
        )
        self._reversed_ids.update(
            {
                vocabulary.pieces[piece_id]: (piece_id,)
                for piece_id in vocabulary.ids_of_type(NORMAL)
            }
        )
        self._forget()

    def encode_and_check(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._encode(sanitize_utf8(texts))
        token_ids = build_list_array(ids, offsets, texts.is_null())
        round_trip = pc.equal(self._decoder.decode(token_ids), texts).fill_null(True)
        columns = {
            "token_ids": token_ids,
            "n_tokens": pa.array(np.diff(offsets)),
            "round_trip": round_trip,
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_strings(
            pa.array(map(self._normalize, texts.to_pylist()), pa.large_string())
        )
        word_offsets = self._word_offsets(data, text_offsets)
        words = (
            build_string_array(data, word_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )
        self._learn(words.dictionary)
        tokens = self._ids_by_word.take(
            pc.index_in(words.dictionary, self._words).take(words.indices)
        )
        first_word_idx = np.searchsorted(word_offsets, text_offsets)
        return (
            tokens.flatten().to_numpy(),
            counts_to_offsets(value_lengths(tokens))[first_word_idx],
        )

    def _forget(self) -> None:
        self._words, self._ids_by_word = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _learn(self, words: pa.Array) -> None:
        """Segment and cache the words that are not yet in this task's cache."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        new_words = words.filter(pc.invert(pc.is_in(words, self._words))).sort()
        pieces, word_ends = self._segmenter.segment(new_words.to_pylist())
        ids_by_piece = list(map(self._reversed_ids.__getitem__, pieces))
        ids = np.fromiter(chain.from_iterable(ids_by_piece), np.int32)
        offsets = counts_to_offsets(np.fromiter(map(len, ids_by_piece), np.int32))[
            [0, *word_ends]
        ]
        # Reversing the ids restores their order within each word, but also reverses the order of the words.
        self._words = pa.concat_arrays([self._words, new_words[::-1]])
        self._ids_by_word = pa.concat_arrays(
            [self._ids_by_word, build_list_array(ids[::-1], len(ids) - offsets[::-1])]
        )

    @staticmethod
    def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return word offsets: the start of each text and each run of boundary markers. No piece spans these."""
        first, second, third = WORD_BOUNDARY.encode()
        marker_offsets = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[marker_offsets[np.diff(marker_offsets, prepend=-4) != 3]] = True
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)
