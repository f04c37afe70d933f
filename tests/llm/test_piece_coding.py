import random
import struct
from itertools import cycle, islice, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from orderloom.llm import piece_coding, queries
from orderloom.llm.tokens import vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    assign_doc_ids,
    generate_text,
)


@pytest.fixture(scope="module")
def model_path() -> str:
    return vocabulary_path(queries.PIECE_VOCABULARY)


def make_synthetic_model(model_type: int, last_piece_kind: int = 1) -> bytes:
    """Serialize a SentencePiece model with arbitrary pieces and scores. Some pieces span words."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_kind: int = 1) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 21, score, 24, piece_kind),
        )

    rng = random.Random(model_type)
    ngrams = [
        "".join(letters) for n in (2, 3, 4) for letters in product("abc▁", repeat=n)
    ]
    texts = [*"abc▁", *ngrams[:12], *rng.sample(ngrams[16:], 90)]
    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, -rng.uniform(1, 9)) for text in texts),
    ]
    return b"".join(
        [
            *pieces,
            encode_piece("d", -3, last_piece_kind),
            encode_field(2, bytes([24, model_type])),
        ]
    )


@pytest.mark.parametrize("kind", ["published", "unigram", "merges"])
def test_encode_and_decode_match_sentencepiece(model_path, kind, monkeypatch):
    monkeypatch.setattr(piece_coding, "_MAX_REMEMBERED", 500)
    synthetic_models = {
        "unigram": make_synthetic_model(1),
        "merges": make_synthetic_model(2),
    }
    model_proto = synthetic_models.get(kind) or Path(model_path).read_bytes()
    model = piece_coding.PieceModel(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)

    @settings(database=None, deadline=None, max_examples=300)
    @given(st.lists(st.text("aabbc  \n▁te日🦩", max_size=80), min_size=1, max_size=4))
    def check_against_reference(texts):
        encoded = model.encode(pa.array(texts))
        expected = reference.encode(texts, num_threads=1)
        if kind == "unigram":
            # Ignore order: permutations of the same pieces tie on score, and rounding breaks the tie.
            assert list(map(sorted, encoded.to_pylist())) == list(map(sorted, expected))
        else:
            assert encoded.to_pylist() == expected
        if not any(text.lstrip(" ").startswith("▁") for text in texts):
            assert model.decode(encoded) == list(map(reference.decode, expected))

    check_against_reference()


@pytest.mark.parametrize(
    "text", ["a", "the", "▁", generate_text(1, 99).replace(" ", "")]
)
def test_stream_emits_ids_incrementally_for_unbounded_word(model_path, text):
    model = piece_coding.PieceModel(Path(model_path).read_bytes())
    emitted_ids = [
        token_id for ids in islice(model.stream(cycle(text)), 100) for token_id in ids
    ]
    reconstructed = "".join(
        SentencePieceProcessor(model_file=model_path).id_to_piece(emitted_ids)
    )
    assert reconstructed == "".join(islice(cycle(text), len(reconstructed)))
    assert len(reconstructed) >= 97 * model.window


def test_rejects_unsupported_models():
    for model_proto in (
        make_synthetic_model(3),
        make_synthetic_model(2, last_piece_kind=4),
    ):
        with pytest.raises(ValueError, match="supported"):
            piece_coding.PieceModel(model_proto)


def test_sample_matches_sentencepiece_ids_and_round_trips(
    spark, sample, sample_texts, model_path
):
    reference = SentencePieceProcessor(model_file=model_path)
    rows = queries.sentence_pieces(spark, sample).collect()
    assert {row.doc_id: row.ids for row in rows} == {
        doc_id: reference.encode(text) for doc_id, text in sample_texts.items()
    }
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)


def test_edge_case_and_very_long_texts_round_trip(spark, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            " " * 999,
            generate_text(1, 40_000).replace(" ", ""),
        ]
    )
    encoded_df = piece_coding.with_piece_ids(make_documents(spark, texts), model_path)
    rows = piece_coding.with_decoded_text(encoded_df, model_path).collect()
    assert {row.doc_id: row.text for row in rows} == {
        doc_id: text or "" for doc_id, text in texts.items()
    }
    assert all(row.round_trip and row.ids == reference.encode(row.text) for row in rows)
    assert (
        piece_coding.with_piece_ids(make_documents(spark, {}), model_path).collect()
        == []
    )


def test_flags_text_that_does_not_round_trip(spark, model_path):
    encoded_df = piece_coding.with_piece_ids(
        make_documents(spark, {1: "a▁b"}), model_path
    )
    assert not encoded_df.first().round_trip


def test_decode_handles_nulls_control_ids_and_invalid_utf8(spark, model_path):
    ids_df = spark.createDataFrame(
        [(None,), ([1, None, 264, 2],), ([258],)], "ids array<int>"
    )
    decoded_df = piece_coding.with_decoded_text(ids_df, model_path)
    assert [row.text for row in decoded_df.collect()] == ["", "a", "\ufffd"]
