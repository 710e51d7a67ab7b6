"""Parser for SentencePiece BPE tokenizer model files (Kudo and Richardson 2018)."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from pathlib import Path

# The character that represents a space within a piece.
SPACE_MARK = "▁"

# Protobuf field numbers, one line per message: model, piece, trainer spec and normaliser spec.
_PIECE = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_BEGIN_PIECE = 46
_END_PIECE = 47
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_BPE_MODEL_TYPE = 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A model's ``pieces``, ``scores`` and ``kinds``, indexed by id. Higher-scoring merges are applied first.

    ``character_map`` holds compiled rules such as NFKC. ``squeezes_spaces`` trims spaces and collapses repeated ones.
    Unless ``falls_back_to_bytes`` is set, a run of out-of-vocabulary characters becomes a single unknown piece.
    """

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    begin_id: int
    end_id: int
    adds_leading_space: bool = True
    unknown_surface: str = " ⁇ "
    character_map: bytes = b""
    squeezes_spaces: bool = False
    falls_back_to_bytes: bool = True


def read_piece_model(path: str) -> PieceModel:
    """Read a BPE model. Raise ``ValueError`` with the reasons if its token ids cannot be reproduced exactly."""
    sections = {
        field_number: []
        for field_number in (_PIECE, _TRAINER, _NORMALISER, _DENORMALISER)
    }
    for field_number, value in _iter_protobuf_fields(Path(path).read_bytes()):
        sections.get(field_number, []).append(value)
    entries = [dict(_iter_protobuf_fields(entry)) for entry in sections.pop(_PIECE)]
    trainer, normaliser, denormaliser = (
        dict(_iter_protobuf_fields(b"".join(parts))) for parts in sections.values()
    )
    pieces = [entry[_TEXT].decode() for entry in entries]
    piece_types = [entry.get(_KIND, PieceType.NORMAL.value) for entry in entries]
    normal_pieces = {
        piece
        for piece, piece_type in zip(pieces, piece_types)
        if piece_type == PieceType.NORMAL
    }
    unsupported_conditions = {
        "is no BPE model": trainer.get(_ALGORITHM) != _BPE_MODEL_TYPE,
        "rewrites decoded texts": denormaliser.get(_CHARACTER_MAP),
        "does not mark spaces at the front": trainer.get(_SPACE_AS_SUFFIX)
        or not normaliser.get(_MARK_SPACES, True),
        "has user-defined or unused pieces": PieceType.USER_DEFINED in piece_types
        or PieceType.UNUSED in piece_types,
        "has pieces that span words": any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in normal_pieces
        ),
        "has pieces of characters that it lacks": not normal_pieces.issuperset(
            "".join(normal_pieces)
        ),
    }
    if reasons := [
        reason for reason, applies in unsupported_conditions.items() if applies
    ]:
        raise ValueError(f"{path} is not supported: it {', and '.join(reasons)}.")
    return PieceModel(
        pieces,
        [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries],
        piece_types,
        pieces.index(trainer.get(_BEGIN_PIECE, b"<s>").decode()),
        pieces.index(trainer.get(_END_PIECE, b"</s>").decode()),
        bool(normaliser.get(_LEADING_SPACE, True)),
        trainer.get(_UNKNOWN_SURFACE, PieceModel.unknown_surface.encode()).decode(),
        normaliser.get(_CHARACTER_MAP, b""),
        bool(normaliser.get(_SQUEEZE_SPACES, True)),
        bool(trainer.get(_BYTE_FALLBACK)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each protobuf field. Varints are decoded to ints; other values stay as bytes."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 128 else byte - 128 + 128 * _read_varint(stream)
