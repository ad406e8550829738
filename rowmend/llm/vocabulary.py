"""Load the vocabulary from a SentencePiece model file."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from rowmend.sources.storage import join_uri

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# The marker that represents a space inside pieces.
WORD_BOUNDARY = "▁"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces, scores and piece types indexed by id, plus its model type and serialized bytes."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    model_type: int
    serialized: bytes

    def ids_of_type(self, piece_type: int) -> list[int]:
        return [
            piece_id
            for piece_id, actual_type in enumerate(self.types)
            if actual_type == piece_type
        ]


def load_vocabulary(spark: SparkSession, uri: str | None = None) -> Vocabulary:
    """Load the model file at ``uri``, or the default model in the ``TOKENIZER_DIR`` directory."""
    if uri is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "give the SentencePiece model's URI, or set TOKENIZER_DIR to its folder"
            )
        uri = join_uri(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    if "://" in uri:
        return parse_vocabulary(
            bytes(spark.read.format("binaryFile").load(uri).first()["content"])
        )
    with open(uri, "rb") as file:
        return parse_vocabulary(file.read())


def parse_vocabulary(serialized: bytes) -> Vocabulary:
    """Parse a serialized model: a protobuf message with pieces in field 1 and the trainer spec in field 2."""
    fields = list(_iter_proto_fields(serialized))
    pieces = [
        dict(_iter_proto_fields(value))
        for field_number, value in fields
        if field_number == 1
    ]
    trainer_spec = dict(_iter_proto_fields(dict(fields).get(2, b"")))
    return Vocabulary(
        pieces=[piece[1].decode() for piece in pieces],
        scores=[struct.unpack("<f", piece.get(2, bytes(4)))[0] for piece in pieces],
        types=[piece.get(3, NORMAL) for piece in pieces],
        model_type=trainer_spec.get(3, UNIGRAM),
        serialized=serialized,
    )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            length, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value = message[pos : pos + length]
            pos = pos + length
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
        if message[pos - 1] < 0x80:
            return value, pos
