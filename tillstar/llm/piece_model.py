"""Load the vocabulary and merge table of a SentencePiece BPE model from its ``.model`` file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

SPACE_MARK = "▁"
NO_MERGE = -1
NO_RANK = np.iinfo(np.int32).max

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_BEGIN_PIECE = 46
_END_PIECE = 47
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2

# Sentinel bytes that never occur in valid UTF-8. The first marks a control token in decoded bytes,
# where it must still interrupt a multi-byte character; the second replaces a literal 0xFF byte.
CONTROL_SURFACE = b"\xff"
_INVALID_SURFACE = b"\xfe"


@dataclass(frozen=True, eq=False)
class PieceModel:
    """BPE lookup tables. A symbol is a piece id, or ``size`` plus the code point of an
    out-of-vocabulary character. Pieces are stored with plain spaces instead of ``SPACE_MARK``.
    """

    size: int
    begin_id: int
    end_id: int
    dummy_prefix: bool
    splits_at_spaces: bool
    characters: dict[int, int]
    byte_ids: np.ndarray
    is_control: np.ndarray
    # Merge table from symbol pair to piece id. A trailing sentinel handles unknown pairs.
    pairs: pd.Index
    pair_pieces: np.ndarray
    # Lower ranks merge first, and equal scores share a rank. A trailing sentinel handles NO_MERGE.
    ranks: np.ndarray
    # Character pairs that are adjacent in at least one piece.
    neighbours: pd.Index
    # Decoded bytes for every token id, followed by the variants used at the start of a text.
    surfaces: pa.Array

    @cached_property
    def symbol_of_code_point(self) -> np.ndarray:
        symbols = np.arange(0x110000, dtype=np.int32) + self.size
        symbols[list(self.characters)] = list(self.characters.values())
        return symbols

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each symbol pair, or ``NO_MERGE``."""
        return self.pair_pieces[
            self.pairs.get_indexer(pair_key(left.astype(np.int64), right))
        ]

    def can_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each character pair is adjacent in at least one piece."""
        return self.neighbours.get_indexer(pair_key(left.astype(np.int64), right)) >= 0


def pair_key(left, right):
    """Pack two symbols into one integer key, element-wise for arrays."""
    return left << 32 | right


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a lossless BPE model, meaning one with byte fallback and no normalisation.

    Raises ``ValueError`` for any other model, since its token ids cannot be reproduced exactly.
    """
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECE
    ]
    trainer, normalizer, denormalizer = (
        dict(
            field
            for field_number, value in fields
            if field_number == section
            for field in _iter_protobuf_fields(value)
        )
        for section in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    texts = [piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces]
    piece_types = [piece.get(_KIND, _NORMAL) for piece in pieces]
    _validate_model_spec(trainer, normalizer, denormalizer, set(piece_types))

    vocabulary = {
        text: piece_id
        for piece_id, text in enumerate(texts)
        if piece_types[piece_id] == _NORMAL
    }
    symbols = {
        char: len(texts) + ord(char) for text in vocabulary for char in text
    } | vocabulary
    merges = {
        pair_key(symbols[text[:split_pos]], symbols[text[split_pos:]]): piece_id
        for text, piece_id in vocabulary.items()
        for split_pos in range(1, len(text))
        if text[:split_pos] in symbols and text[split_pos:] in symbols
    }
    adjacent_pairs = {
        pair_key(symbols[a], symbols[b])
        for text in vocabulary
        for a, b in pairwise(text)
    }
    scores = np.array(
        [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
    )
    dummy_prefix = bool(normalizer.get(_DUMMY_PREFIX, True))
    unknown_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
    surfaces = [
        _get_surface_bytes(text.removeprefix(prefix), piece_type, unknown_surface)
        for prefix in ("", " " * dummy_prefix)
        for text, piece_type in zip(texts, piece_types, strict=True)
    ]
    return PieceModel(
        size=len(texts),
        begin_id=texts.index(trainer.get(_BEGIN_PIECE, b"<s>").decode()),
        end_id=texts.index(trainer.get(_END_PIECE, b"</s>").decode()),
        dummy_prefix=dummy_prefix,
        splits_at_spaces=not any(" " in text.lstrip(" ") for text in vocabulary),
        characters={
            ord(text): piece_id
            for text, piece_id in vocabulary.items()
            if len(text) == 1
        },
        byte_ids=np.array(
            [texts.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        ),
        is_control=np.array(piece_types) == _CONTROL,
        pairs=pd.Index(list(merges), np.int64),
        pair_pieces=np.array([*merges.values(), NO_MERGE], np.int32),
        ranks=np.append(np.unique(-scores, return_inverse=True)[1], NO_RANK),
        neighbours=pd.Index(sorted(adjacent_pairs), np.int64),
        surfaces=pa.array(surfaces, pa.large_binary()),
    )


def _validate_model_spec(
    trainer: dict, normalizer: dict, denormalizer: dict, piece_types: set
) -> None:
    requirements = {
        "the BPE model type": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
        "byte fallback": trainer.get(_BYTE_FALLBACK),
        "spaces marked at the start of words": (
            normalizer.get(_ESCAPE_SPACES, True) and not trainer.get(_SPACE_AS_SUFFIX)
        ),
        "no normalisation": not (
            normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP)
            or normalizer.get(_SQUEEZE_SPACES, True)
        ),
        "no user-defined or unused pieces": piece_types
        <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
    }
    if missing := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the SentencePiece model must have {', '.join(missing)}")


def _get_surface_bytes(text: str, piece_type: int, unknown_surface: bytes) -> bytes:
    if piece_type == _BYTE:
        return bytes.fromhex(text[3:5]).replace(CONTROL_SURFACE, _INVALID_SURFACE)
    return {_CONTROL: CONTROL_SURFACE, _UNKNOWN: unknown_surface}.get(
        piece_type, text.encode()
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs, with varints as integers and other values as bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte, offset = message[offset], offset + 1
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            return value, offset
