"""Tests for SentencePiece encoding against the library and brute force, and for round-trip decoding."""

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from rowmend.llm.tokenizing import decode, encode
from rowmend.llm.viterbi import Segmenter
from rowmend.llm.vocabulary import NORMAL, UNIGRAM, Vocabulary, load_vocabulary
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, make_df, to_tuples

TEXTS = [
    "Hello world",
    "Hello world",
    "  two  spaces \n\tand more" + " " * 40,
    "<s> </s> <unk> <0x41>",
    "naïve 日本語 😀 \x00",
    "",
    " ",
    "x" * 20_000,
    generate_text("long", 50_000, "de"),
    *[generate_text(i, 50, "fr") for i in range(20)],
]
SCORES = {"a": -3.0, "b": -2.5, "ab": -4.0, "ba": -4.25, "aba": -6.125, "bb": -6.0}


def test_token_ids_match_sentencepiece_and_round_trip(spark, vocabulary):
    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.serialized)
    encoded_df = encode(
        documents(spark, [(None, text) for text in [*TEXTS, None, "a▁b"]]), vocabulary
    )
    expected = [
        (text, ids, len(ids), "▁" not in text)
        for text in [*TEXTS, "a▁b"]
        for ids in [processor.encode(text)]
    ]
    assert_same_rows(
        encoded_df.select("text", "token_ids", "n_tokens", "round_trip"),
        [*expected, (None, None, 0, True)],
    )
    decoded_df = decode(encoded_df.select("token_ids"), vocabulary).select("text")
    assert_same_rows(decoded_df, [(text,) for text in [*TEXTS, None, "a b"]])


def test_decode_handles_special_and_invalid_token_ids(spark, vocabulary):
    hello_id = vocabulary.pieces.index("▁Hello")
    lead_byte_id = vocabulary.pieces.index("<0xC3>")
    rows = [
        ([1, hello_id, 2], "Hello"),
        ([hello_id, None, 10**6], "Hello ⁇  ⁇ "),
        ([lead_byte_id], "�"),
        ([], ""),
    ]
    decoded_df = decode(
        make_df(spark, [(ids,) for ids, _ in rows], "token_ids array<int>"), vocabulary
    )
    assert_same_rows(decoded_df, rows)


def best_segmentation_score(word):
    prefixes = [piece for piece in SCORES if word.startswith(piece)]
    return max(
        (
            SCORES[piece] + best_segmentation_score(word[len(piece) :])
            for piece in prefixes
        ),
        default=0,
    )


@settings(deadline=None)
@given(st.sets(st.text("ab", min_size=1, max_size=9)))
def test_unigram_model_finds_optimal_segmentation(words):
    unigram_vocabulary = Vocabulary(
        list(SCORES), list(SCORES.values()), [NORMAL] * len(SCORES), UNIGRAM, b""
    )
    pieces, ends = Segmenter(unigram_vocabulary).segment(sorted(words))
    for word, start, end in zip(sorted(words), [0, *ends], ends):
        assert "".join(reversed(pieces[start:end])) == word
        assert sum(
            SCORES[piece] for piece in pieces[start:end]
        ) == best_segmentation_score(word)


def test_segmentation_tie_breaking_is_independent_of_batch():
    tied_vocabulary = Vocabulary(
        ["a", "b", "ab", "ba"], [-1.0, -1.0, -2.0, -2.0], [NORMAL] * 4, UNIGRAM, b""
    )
    single_word_pieces, _ = Segmenter(tied_vocabulary).segment(["abab"])
    pieces, ends = Segmenter(tied_vocabulary).segment(["ab", "aba", "abab", "ababa"])
    assert (
        pieces[ends[1] : ends[2]] == single_word_pieces
        and "".join(reversed(single_word_pieces)) == "abab"
    )


def test_loads_model_from_uri_and_rejects_model_without_byte_fallback(
    spark, vocabulary, tmp_path
):
    (tmp_path / "copy.model").write_bytes(vocabulary.serialized)
    assert load_vocabulary(spark, (tmp_path / "copy.model").as_uri()) == vocabulary
    with pytest.raises(ValueError, match="byte fallback"):
        encode(documents(spark, []), Vocabulary(["a"], [0.0], [NORMAL], UNIGRAM, b""))


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert to_tuples(encode(documents(spark, []), vocabulary)) == []
