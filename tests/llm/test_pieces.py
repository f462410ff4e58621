"""Test streaming Viterbi encoding and round-trip decoding against the SentencePiece library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shelfcast.llm import jobs
from shelfcast.llm.pieces import decode_pieces, encode_pieces, read_piece_model
from shelfcast.llm.viterbi import ViterbiEncoder
from shelfcast.session import create_small_dataframe
from tests.llm.corpus import (
    assert_preserves_other_columns,
    make_documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows

# Synthetic user-defined pieces: one extends another, one occurs mid-word and one contains a space.
USER_DEFINED = ["<sep>", "<sep>=", "eeti", "▁[mask]"]
FRAGMENTS = st.sampled_from(
    [
        " ",
        "    ",
        "a",
        "ee",
        "the",
        "tion",
        "=",
        "--",
        "\n",
        "<s>",
        "▁",
        "𓀀",
        *USER_DEFINED,
    ]
)


@pytest.fixture(scope="module")
def bpe():
    return read_piece_model()


def as_unigram(proto):
    """Convert to a unigram model with synthetic log-probabilities that sum exactly in float32."""
    proto.trainer_spec.model_type, rng = TrainerSpec.UNIGRAM, random.Random(0)
    for piece in proto.pieces:
        piece.score = -rng.randrange(2**12, 2**14) / 2**10


def without_byte_fallback(proto):
    proto.trainer_spec.byte_fallback = False
    for piece in proto.pieces:
        if piece.type == piece.BYTE:
            piece.type = piece.CONTROL


def with_user_pieces(proto):
    for text in USER_DEFINED:
        proto.pieces.add(piece=text, type=ModelProto.SentencePiece.USER_DEFINED)


def build_model_variant(bpe, model_dir, *modifiers):
    """Return a modified copy of the default model and its reference `SentencePieceProcessor`."""
    proto = ModelProto.FromString(bpe.source)
    path = model_dir / "pieces.model"
    for modifier in modifiers:
        modifier(proto)
    path.write_bytes(proto.SerializeToString())
    return read_piece_model(path), SentencePieceProcessor(model_file=str(path))


@pytest.fixture(
    scope="module",
    params=[[], [as_unigram], [with_user_pieces], [as_unigram, without_byte_fallback]],
    ids=["bpe", "unigram", "bpe with user pieces", "unigram without bytes"],
)
def model_and_library(request, bpe, tmp_path_factory):
    return build_model_variant(bpe, tmp_path_factory.mktemp("model"), *request.param)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=3), max_size=40).map("".join), min_size=1
    )
)
def test_encode_and_decode_match_sentencepiece(model_and_library, texts):
    model, reference = model_and_library
    ids = model.encode(pa.array(texts).cast(pa.binary()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [
        reference.decode(sequence) for sequence in ids.to_pylist()
    ]


def test_consecutive_unknown_characters_encode_as_one_piece(bpe, tmp_path):
    model, reference = build_model_variant(bpe, tmp_path, without_byte_fallback)
    texts = ["𓀀𓀁𓀂", "", "𓀀", "a𓀀𓀁b 𓀂 𓀀𓀀"]
    ids = model.encode(pa.array(texts).cast(pa.binary())).to_pylist()
    assert ids == [reference.encode(text) for text in texts]
    assert [sequence.count(model.unknown_id) for sequence in ids] == [1, 0, 1, 3]


def test_unigram_model_prefers_user_defined_pieces(bpe, tmp_path):
    model, reference = build_model_variant(bpe, tmp_path, as_unigram, with_user_pieces)
    texts = [
        "a<sep>b<sep>=c",
        "[mask] the meeting [mask]",
        "<se<sep>p>",
        "no[mask]",
        "xeetix",
    ]
    ids = model.encode(pa.array(texts).cast(pa.binary()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert set(map(reference.piece_to_id, USER_DEFINED)) <= set(
        ids.flatten().to_pylist()
    )
    assert model.decode(ids).to_pylist() == texts


def test_streaming_encoder_emits_pieces_with_bounded_lookahead(model_and_library):
    model, _ = model_and_library
    text = generate_text(1, 3000).replace(" ", "")
    consumed = []
    emitted_length = 0
    stream = (consumed.append(character) or character for character in text)
    for pieces in ViterbiEncoder(model.ids, model.scores, model.is_bpe).segment(stream):
        assert len(consumed) - emitted_length < 64
        emitted_length += sum(length for _, length in pieces)
    assert emitted_length == len(text)


def test_report_matches_sentencepiece(spark, medium_dir, bpe):
    reference = SentencePieceProcessor(model_proto=bpe.source)
    rows = read_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, ids := reference.encode(text), len(ids), True) for doc_id, text in rows
    ]
    assert_same_rows(jobs.sentencepiece_encoding(spark, medium_dir).collect(), expected)


def test_edge_case_rows_round_trip(spark, bpe):
    encoded_df = encode_pieces(make_documents(spark, make_edge_case_rows()), bpe)
    decoded_df = decode_pieces(encoded_df, bpe)
    assert_preserves_other_columns(decoded_df, "ids")
    expected = [(doc_id, text or "", True) for doc_id, text in make_edge_case_rows()]
    assert_same_rows(
        decoded_df.select("doc_id", "text", "lossless").collect(), expected
    )
    assert (
        decode_pieces(encode_pieces(make_documents(spark, []), bpe), bpe).collect()
        == []
    )


def test_decodes_null_control_and_invalid_ids(spark, bpe):
    word_id = bpe.ids[" the"]
    lead_byte_id = bpe.byte_ids[0xC3]
    rows = zip(
        [None, [], [1, word_id, word_id, 2], [lead_byte_id], [None], [-5], [10**12]]
    )
    decoded_df = decode_pieces(
        create_small_dataframe(spark, rows, "ids array<long>"), bpe
    )
    expected = [None, "", "the the", "\N{REPLACEMENT CHARACTER}", *[" ⁇ "] * 3]
    assert [row.text for row in decoded_df.collect()] == expected
