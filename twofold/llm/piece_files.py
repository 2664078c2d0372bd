"""Parse the vocabulary and whitespace settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

WHITESPACE_MARKER = "▁"

# Protobuf field numbers for the ModelProto, SentencePiece, TrainerSpec and NormalizerSpec messages, respectively.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MARKER_AS_SUFFIX = 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    text: str
    score: float = 0.0
    kind: int = PieceType.NORMAL.value


@dataclass(frozen=True)
class PieceFile:
    """A parsed SentencePiece model. A piece's id is its index in ``pieces``.

    ``normalizer`` holds the serialized model if it defines normalization rules, and is ``None`` otherwise.
    """

    pieces: list[Piece]
    dummy_prefix: bool = True
    normalizer: bytes | None = None

    @classmethod
    def parse(cls, content: bytes) -> "PieceFile":
        model_fields = list(_iter_fields(content))
        trainer_spec, normalizer_spec = (
            dict(
                _iter_fields(
                    b"".join(
                        value
                        for field_number, value in model_fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        if trainer_spec.get(_MARKER_AS_SUFFIX):
            raise ValueError(
                "models that put the white-space marker after a word are not supported"
            )
        pieces = [
            Piece(
                piece[_TEXT].decode(),
                *struct.unpack("<f", piece.get(_SCORE, bytes(4))),
                piece.get(_KIND, 1)
            )
            for piece in (
                dict(_iter_fields(value))
                for field_number, value in model_fields
                if field_number == _PIECE
            )
        ]
        needs_normalization = normalizer_spec.get(
            _SQUEEZE_SPACES, True
        ) or normalizer_spec.get(_CHARACTER_MAP)
        return cls(
            pieces,
            bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            content if needs_normalization else None,
        )


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _decode_varint(message, pos)
        wire_type = tag & 7
        value, pos = (
            _decode_varint(message, pos)
            if wire_type in (0, 2)
            else (8 if wire_type == 1 else 4, pos)
        )
        if wire_type != 0:
            value, pos = message[pos : pos + value], pos + value
        yield tag >> 3, value


def _decode_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] > 127:
        value = value | (message[pos] & 127) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
