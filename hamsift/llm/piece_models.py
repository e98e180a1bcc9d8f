"""Parser for SentencePiece ``.model`` files, which are serialized protocol buffers."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from io import BytesIO
from typing import NamedTuple

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, in order.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
# Enum values for the model type and piece types.
_BPE_MODEL_TYPE = 2
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
# Protobuf wire types: varint, length-delimited, and the fixed-width types with their byte sizes.
_NUMBER, _SIZED, _FIXED_SIZES = 0, 2, {1: 8, 5: 4}


class SentencePieceModel(NamedTuple):
    """Scores of the normal vocabulary pieces, and whether a space is prepended to each text."""

    scores: dict[str, float]
    leading_space: bool


def _read(stream: BytesIO, size: int | None) -> bytes:
    if len(content := stream.read(size)) != size:
        raise ValueError("the file is no whole SentencePiece model")
    return content


def _read_varint(stream: BytesIO) -> int:
    value, shift = 0, 0
    while (byte := _read(stream, 1)[0]) & 0x80:
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
    return value | byte << shift


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == _NUMBER:
            yield field, _read_varint(stream)
        else:
            yield field, _read(
                stream,
                (
                    _read_varint(stream)
                    if wire_type == _SIZED
                    else _FIXED_SIZES.get(wire_type)
                ),
            )


def parse_sentencepiece_model(content: bytes) -> SentencePieceModel:
    """Parse a serialized model, raising ``ValueError`` if it is unsupported.

    The model must use BPE with byte fallback, no text normalization and no cross-word pieces.
    """
    fields = list(_fields(content))
    pieces = [dict(_fields(value)) for field, value in fields if field == _PIECE]
    trainer_spec, normalizer_spec = (
        dict(_fields(dict(fields).get(field, b""))) for field in (_TRAINER, _NORMALIZER)
    )
    scores = {
        piece[_TEXT].decode(): struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0]
        for piece in pieces
        if piece.get(_KIND, _NORMAL) == _NORMAL
    }
    cross_word_pattern = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}")
    if (
        trainer_spec.get(_MODEL_TYPE) != _BPE_MODEL_TYPE
        or not trainer_spec.get(_BYTE_FALLBACK)
        or trainer_spec.get(_SPACE_AS_SUFFIX)
        or normalizer_spec.get(_CHARACTER_MAP)
        or normalizer_spec.get(_SQUEEZE_SPACES, True)
        or not normalizer_spec.get(_MARK_SPACES, True)
        or any(piece.get(_KIND) in (_USER_DEFINED, _UNUSED) for piece in pieces)
        or any(map(cross_word_pattern.search, scores))
        or not scores.keys() >= set("".join(scores))
    ):
        raise ValueError(
            "only SentencePiece BPE with byte fallback on plain words is supported"
        )
    return SentencePieceModel(scores, bool(normalizer_spec.get(_LEADING_SPACE, True)))
