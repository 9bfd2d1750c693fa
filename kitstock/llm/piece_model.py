"""Parse the pieces, scores and encoding options from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Enum values for the piece types and the BPE model type, as defined by the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_BPE_MODEL_TYPE = 2

# Protobuf field numbers for the model, piece, trainer spec and normalizer spec messages, in that order.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


class UnsupportedModelError(ValueError):
    """The model requires a feature the encoder does not support, so encoding would produce incorrect token ids."""


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model. ``pieces``, ``scores`` and ``kinds`` are indexed by token id."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    begin_id: int
    end_id: int
    unknown_surface: str
    adds_space: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a BPE model with byte fallback and no normalization; raise :class:`UnsupportedModelError` otherwise."""
        fields = list(_fields(content))
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normalizer = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        model = cls(
            pieces=[entry[_TEXT].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(_KIND, NORMAL) for entry in entries],
            begin_id=trainer.get(_BEGIN_ID, 1),
            end_id=trainer.get(_END_ID, 2),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            adds_space=bool(normalizer.get(_DUMMY_PREFIX, True)),
        )
        checks = {
            "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "has no begin or end id": max(model.begin_id, model.end_id) >= len(entries),
            "has user-defined or unused pieces": {USER_DEFINED, UNUSED}
            & set(model.kinds),
            "normalizes text": normalizer.get(_CHARACTER_MAP)
            or normalizer.get(_SQUEEZE_SPACES, True),
            "does not mark spaces before words": trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, 1),
        }
        if errors := [reason for reason, failed in checks.items() if failed]:
            raise UnsupportedModelError(f"The model {' and '.join(errors)}")
        return model


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, position)
            )
            value = message[position : position + size]
            position = position + size
        yield tag >> 3, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
