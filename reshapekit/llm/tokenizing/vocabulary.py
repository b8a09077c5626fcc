"""Read the vocabulary from a SentencePiece model file."""

import math
import os
import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

DEFAULT_MODEL = "piece_bpe_32k.model"

# Piece types, the unigram model type and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM = 1
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _DUMMY_PREFIX = 3, 3


class Piece(NamedTuple):
    """A vocabulary entry. ``score`` is its log probability."""

    text: str
    score: float = 0.0
    kind: int = NORMAL


class Vocabulary(NamedTuple):
    """Pieces ordered by id, and whether a space is prepended to text before encoding."""

    pieces: list[Piece]
    dummy_prefix: bool = True


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read the vocabulary from a local model file, by default the one in ``TOKENIZER_DIR``.

    A unigram model's scores are already log probabilities. Other models only rank their pieces
    by descending frequency, so log probabilities are estimated from the ranks using Zipf's law.
    """
    model = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    pieces = []
    settings = {_TRAINER: {}, _NORMALIZER: {}}
    for field_number, message in _fields(model):
        if field_number == _PIECES:
            piece = dict(_fields(message))
            (score,) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
            pieces.append(Piece(piece[_TEXT].decode(), score, piece.get(_KIND, NORMAL)))
        elif field_number in settings:
            settings[field_number] = dict(_fields(message))
    if settings[_TRAINER].get(_MODEL_TYPE, _UNIGRAM) != _UNIGRAM:
        pieces = _score_by_rank(pieces)
    return Vocabulary(pieces, bool(settings[_NORMALIZER].get(_DUMMY_PREFIX, True)))


def _score_by_rank(pieces: list[Piece]) -> list[Piece]:
    ranked_ids = [
        piece_id for piece_id, piece in enumerate(pieces) if piece.kind == NORMAL
    ]
    harmonic = math.fsum(1 / rank for rank in range(1, len(ranked_ids) + 1))
    scores = {
        piece_id: -math.log(rank * harmonic)
        for rank, piece_id in enumerate(ranked_ids, 1)
    }
    return [
        Piece(piece.text, scores.get(i, 0.0), piece.kind)
        for i, piece in enumerate(pieces)
    ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            length = {1: 8, 5: 4}.get(tag & 7)
            if length is None:
                length, position = _read_varint(message, position)
            value = message[position : position + length]
            position = position + length
        yield tag >> 3, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
