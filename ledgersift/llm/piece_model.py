"""Reads the vocabulary and settings of a SentencePiece model file."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Field numbers and model types from the published schema, sentencepiece_model.proto.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_TRIM_SPACES = 4
_UNIGRAM, _BPE = 1, 2


class PieceKind(IntEnum):
    """The type of a vocabulary piece."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its text uses plain spaces instead of ``SPACE_MARK``."""

    text: str
    score: float = 0.0
    kind: PieceKind = PieceKind.NORMAL


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, ordered by piece id.

    Attributes:
        is_bpe: whether scores are merge priorities; otherwise they are unigram log-probabilities.
        adds_prefix: whether a space is prepended to each text.
        normalizer: the serialized model, if it normalizes characters or whitespace before encoding.
    """

    pieces: tuple[Piece, ...]
    is_bpe: bool = False
    adds_prefix: bool = True
    normalizer: bytes | None = None

    @classmethod
    def load(cls, path: str | Path | None = None) -> PieceModel:
        """Load a unigram or BPE model from a local file, by default ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``."""
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        ).read_bytes()
        fields = list(_fields(content))
        pieces = tuple(
            _parse_piece(dict(_fields(value)))
            for field_number, value in fields
            if field_number == _PIECES
        )
        trainer = _settings(fields, _TRAINER)
        normalizer = _settings(fields, _NORMALIZER)
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "Only unigram and BPE models with leading spaces are read."
            )
        kinds = {piece.kind for piece in pieces}
        if PieceKind.UNUSED in kinds or (
            model_type == _UNIGRAM and PieceKind.USER_DEFINED in kinds
        ):
            raise ValueError(
                "Unused pieces are not supported, and user-defined ones only in BPE models."
            )
        normalizes = normalizer.get(_CHARACTER_MAP) or normalizer.get(
            _TRIM_SPACES, True
        )
        return cls(
            pieces,
            model_type == _BPE,
            bool(normalizer.get(_ADD_PREFIX, True)),
            content if normalizes else None,
        )

    def ids_of(self, kind: PieceKind) -> dict[str, int]:
        """Return a text-to-id mapping for pieces of the given kind."""
        return {
            piece.text: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == kind
        }


def _settings(
    fields: list[tuple[int, int | bytes]], field_number: int
) -> dict[int, int | bytes]:
    """Parse the fields of a nested message. If it occurs more than once, later fields override earlier ones."""
    return dict(
        _fields(b"".join(value for number, value in fields if number == field_number))
    )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode().replace(SPACE_MARK, " "),
        score,
        PieceKind(fields.get(_KIND, PieceKind.NORMAL)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
            yield field_number, value
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            yield field_number, message[offset : offset + size]
            offset += size


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value, shift = 0, 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
