"""Parse the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

from reelwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Field numbers and enum values from the public sentencepiece_model.proto.
PIECES = 1
TRAINER = 2
NORMALIZER = 3
DENORMALIZER = 5
TEXT, SCORE, KIND = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
MERGE_TYPE = 2


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """The pieces ordered by id, the dummy-prefix flag and the decoded text of the unknown token."""

    pieces: list[Piece]
    adds_leading_space: bool
    unknown_surface: str


def parse_model(content: bytes) -> PieceModel:
    """Parse a BPE model with byte fallback and no normalization; raise ``ValueError`` otherwise."""
    fields = list(_iter_proto_fields(content))
    trainer, normalizer, denormalizer = (
        dict(
            _iter_proto_fields(
                b"".join(value for number, value in fields if number == spec_number)
            )
        )
        for spec_number in (TRAINER, NORMALIZER, DENORMALIZER)
    )
    pieces = [
        _parse_piece(dict(_iter_proto_fields(value)))
        for number, value in fields
        if number == PIECES
    ]
    requirements = {
        "be of the merge type": trainer.get(MODEL_TYPE) == MERGE_TYPE,
        "fall back to bytes": trainer.get(BYTE_FALLBACK),
        "mark spaces": normalizer.get(ESCAPE_SPACES, 1),
        "attach spaces to the following word": not trainer.get(SPACE_AS_SUFFIX),
        "keep repeated spaces": not normalizer.get(SQUEEZE_SPACES, 1),
        "map no characters": not (
            normalizer.get(CHARACTER_MAP) or denormalizer.get(CHARACTER_MAP)
        ),
        "have no user-defined or unused pieces": all(
            piece.kind in (NORMAL, UNKNOWN, CONTROL, BYTE) for piece in pieces
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The SentencePiece model must {' and '.join(unmet)}")
    unknown_surface = trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()).decode()
    return PieceModel(pieces, bool(normalizer.get(DUMMY_PREFIX, 1)), unknown_surface)


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(SCORE, bytes(4)))
    return Piece(fields[TEXT].decode(), score, fields.get(KIND, NORMAL))


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialized protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        elif wire_type in (1, 2, 5):
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        else:
            raise ValueError("This is not a SentencePiece model")
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[pos : pos + 10]):
        value |= (byte & 0x7F) << (7 * i)
        if byte < 0x80:
            return value, pos + i + 1
    raise ValueError("This is not a SentencePiece model")
