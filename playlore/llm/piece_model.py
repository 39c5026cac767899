"""Serializing a byte-level BPE vocabulary as a SentencePiece model, without training.

Each byte maps to one character, and each token to the piece made of those characters. SentencePiece
merges the adjacent pair that yields the highest-scoring piece, choosing the leftmost on ties. Using
negated ranks as scores makes this equivalent to rank-based BPE.
"""

import struct
from collections.abc import Mapping
from itertools import pairwise

import pyarrow as pa

from playlore.llm.batches import flatten_string_bytes

# Map bytes to the Unicode Braille patterns, none of which SentencePiece treats specially.
_FIRST_CHARACTER = 0x2800
_CHARACTER_TO_BYTE = {_FIRST_CHARACTER + byte: byte for byte in range(256)}

# Field numbers and enum values from SentencePiece's model protobuf.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL = 1, 2, 3
_TRAINER_MODEL_TYPE, _BPE = 3, 2
_NORMALIZER_NAME = 1
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5


def to_pieces(tokens: pa.Array) -> list[str]:
    data, offsets = flatten_string_bytes(tokens)
    characters = (data.astype("<u2") + _FIRST_CHARACTER).tobytes().decode("utf-16-le")
    return [characters[start:end] for start, end in pairwise(offsets.tolist())]


def to_token(piece: str) -> bytes:
    return piece.translate(_CHARACTER_TO_BYTE).encode("latin-1")


def serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialize a model that uses the ranks as token ids, with identity normalization.

    Unused ranks become control pieces. The unknown piece is never emitted and is placed last.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for each byte")
    pieces = dict(zip(ranks.values(), to_pieces(pa.array(list(ranks)))))
    if len(pieces) < len(ranks) or min(pieces) < 0 or max(pieces) >= 1 << 24:
        raise ValueError("ranks must be distinct, and exact as single-precision scores")
    encoded_pieces = [
        (
            _encode_piece(pieces[rank], -rank, _NORMAL)
            if rank in pieces
            else _encode_piece(f"<{rank}>", 0, _CONTROL)
        )
        for rank in range(max(pieces) + 1)
    ]
    disabled_flags = (
        _encode_field(flag, 0) for flag in (_DUMMY_PREFIX, _TRIM_SPACES, _ESCAPE_SPACES)
    )
    return b"".join(
        [
            *encoded_pieces,
            _encode_piece("<unk>", 0, _UNKNOWN),
            _encode_field(_MODEL_TRAINER, _encode_field(_TRAINER_MODEL_TYPE, _BPE)),
            _encode_field(
                _MODEL_NORMALIZER,
                _encode_field(_NORMALIZER_NAME, b"identity") + b"".join(disabled_flags),
            ),
        ]
    )


def _encode_piece(text: str, score: int, piece_type: int) -> bytes:
    fields = {
        _PIECE_TEXT: text.encode(),
        _PIECE_SCORE: float(score),
        _PIECE_TYPE: piece_type,
    }
    return _encode_field(
        _MODEL_PIECE, b"".join(map(_encode_field, fields, fields.values()))
    )


def _encode_field(number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return _encode_varint(number << 3 | 2) + _encode_varint(len(value)) + value
    if isinstance(value, float):
        return _encode_varint(number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
