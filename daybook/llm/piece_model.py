"""Load the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece replaces spaces with this symbol, so it marks the start of a word.
WORD_BOUNDARY_MARKER = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _TYPE = 1, 2, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece unigram or byte-pair encoding (BPE) model.

    Attributes:
        serialized: the raw model file, which includes the text normalisation rules.
        is_bpe: whether scores are merge priorities rather than log probabilities.
        pieces: the id and score of each piece that can match input text.
        byte_ids: the ids of the 256 byte pieces, if the model uses byte fallback.
        surfaces: the decoded UTF-8 bytes of each piece, indexed by id.
        prefix: the dummy prefix added by normalisation and stripped when decoding.
    """

    serialized: bytes
    is_bpe: bool
    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    unknown_id: int
    surfaces: list[bytes]
    prefix: str

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a local model file, defaulting to `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""
        model_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL
        )
        return cls.parse(model_path.read_bytes())

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a model, raising ValueError if it does not support word-by-word encoding."""
        processor = SentencePieceProcessor(model_proto=serialized)
        fields = list(_iter_protobuf_fields(serialized))
        model_type = dict(_iter_protobuf_fields(dict(fields).get(_TRAINER, b""))).get(
            _TYPE, _UNIGRAM
        )
        entries = [
            dict(_iter_protobuf_fields(value))
            for key, value in fields
            if key == _PIECES
        ]
        piece_types = [entry.get(_TYPE, _NORMAL) for entry in entries]
        if model_type not in (_UNIGRAM, _BPE) or _USER_DEFINED in piece_types:
            raise ValueError(
                "expected a unigram or BPE model without user-defined pieces"
            )

        pieces, byte_ids, surfaces = {}, {}, []
        for piece_id, piece_type in enumerate(piece_types):
            piece = processor.id_to_piece(piece_id)
            if piece_type == _NORMAL:
                if WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER):
                    raise ValueError(f"the piece {piece!r} reaches across words")
                pieces[piece] = (piece_id, processor.get_score(piece_id))
                surfaces.append(piece.replace(WORD_BOUNDARY_MARKER, " ").encode())
            elif piece_type == _BYTE:
                surfaces.append(bytes([int(piece.strip("<>"), 16)]))
                byte_ids[surfaces[-1]] = piece_id
            else:
                surfaces.append(processor.decode([piece_id]).encode())
        return cls(
            serialized,
            model_type == _BPE,
            pieces,
            [byte_ids[byte] for byte in sorted(byte_ids)],
            processor.unk_id(),
            surfaces,
            " " if processor.normalize("a").startswith(WORD_BOUNDARY_MARKER) else "",
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield `(field_number, value)` pairs. Needed as the library does not expose the model type."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value |= (message[offset] & 0x7F) << shift
            offset, shift = offset + 1, shift + 7
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
