"""Test tokenization against the SentencePiece library and with encode/decode round trips."""

from __future__ import annotations

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from daybook.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel
from daybook.llm.pieces import (
    Encoder,
    decode_documents,
    encode_and_verify,
    encode_documents,
)
from daybook.llm.queries import piece_encoding
from tests.llm.support import create_df, get_executed_plan, with_conflicting_columns
from tests.support.compare import as_tuples

EDGE_CASE_TEXTS = [
    "",
    " ",
    " " * 41 + "x  y ",
    "a\n\tb\r\n\x00",
    "😀𝔘梦",
    "<s></s><0x41>",
    "ab" * 30_000,
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(model)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.serialized)


def build_serialized_model(scores: dict[str, float], model_type: int) -> bytes:
    """Build a SentencePiece model protobuf with the given piece scores and no byte fallback."""

    def encode_field(field_number: int, value: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(value)]) + value

    pieces = [encode_field(1, b"<unk>") + b"\x18\x02"]
    pieces += [
        encode_field(1, p.encode()) + b"\x15" + struct.pack("<f", s)
        for p, s in scores.items()
    ]
    specs = encode_field(2, bytes([0x18, model_type])) + encode_field(
        3, encode_field(1, b"identity")
    )
    return b"".join(encode_field(1, piece) for piece in pieces) + specs


def test_sample_token_ids_match_sentencepiece(spark, sample_dir, sample_texts, library):
    encoded = piece_encoding(spark, sample_dir)
    rows = encoded.toArrow().to_pylist()
    assert {row["doc_id"]: row["token_ids"] for row in rows} == {
        doc_id: library.encode(text) for doc_id, text in sample_texts.items()
    }
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )
    assert "Exchange" not in get_executed_plan(encoded)


@settings(deadline=None, max_examples=40)
@given(texts=st.lists(st.text() | st.text(" ae=-t\n"), min_size=1))
def test_token_ids_match_sentencepiece_for_arbitrary_text(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        library.encode(t) for t in texts
    ]


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize("seed", range(5))
def test_token_ids_match_sentencepiece_for_random_vocabularies(model_type, seed):
    rng = random.Random(seed)
    stems = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)]
    pieces = {rng.choice(["", WORD_BOUNDARY_MARKER]) + stem for stem in stems}
    scores = {
        piece: -rng.randrange(1, 4096) / 64
        for piece in sorted(pieces | {*"abc", WORD_BOUNDARY_MARKER})
    }
    serialized = build_serialized_model(scores, model_type)
    texts = [
        "".join(rng.choices("aaabbbccc z", k=rng.randint(0, 40))) for _ in range(300)
    ]
    actual = Encoder(PieceModel.parse(serialized)).encode(pa.array(texts)).to_pylist()
    assert actual == SentencePieceProcessor(model_proto=serialized).encode(texts)


def test_rejects_piece_spanning_word_boundary():
    with pytest.raises(ValueError, match="across words"):
        PieceModel.parse(
            build_serialized_model({"a": -1, f"a{WORD_BOUNDARY_MARKER}a": -1}, 1)
        )


def test_edge_case_texts_round_trip(documents, model):
    docs = with_conflicting_columns(
        documents([*EDGE_CASE_TEXTS, None, (None, "a"), (0, "")]),
        "token_ids",
        "decoded",
    )
    decoded = decode_documents(encode_documents(docs, model), model, output="decoded")
    assert as_tuples(decoded, "doc_id", "decoded") == as_tuples(docs, "doc_id", "text")


def test_round_trip_check_flags_literal_word_boundary_marker(documents, model):
    verified = encode_and_verify(
        documents([None, "", "a b", f"a{WORD_BOUNDARY_MARKER}b"]), model
    )
    assert as_tuples(verified.filter("round_trip"), "doc_id") == [(0,), (1,), (2,)]
    assert encode_and_verify(documents([]), model).collect() == []


def test_decodes_edge_case_token_ids_without_error(spark, model):
    lead_byte_id = model.byte_ids[0xC3]
    ids = create_df(
        spark,
        [([1, 2],), ([None, 10**6],), ([lead_byte_id],), ([],)],
        "token_ids array<int>",
    )
    assert [row.text for row in decode_documents(ids, model).collect()] == [
        "",
        "⁇  ⁇ ",
        "�",
        "",
    ]
