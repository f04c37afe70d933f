import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm import queries, token_records, tokens
from orderloom.sources.files import MissingInputError
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    assign_doc_ids,
    generate_text,
)
from tests.support import assert_rows_equal


def bitwise_crc32c(content: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in content:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


@pytest.mark.parametrize(
    "vocabulary", [queries.BYTE_PAIR_VOCABULARY, "word_bpe_49k.json"]
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "LEXICON_BYTES", 3_000)
    path = tokens.vocabulary_path(vocabulary)
    encoder = tokens.Encoder(Path(path).read_bytes())
    reference = Tokenizer.from_file(path)

    @settings(database=None, deadline=None, max_examples=300)
    @given(
        st.lists(
            st.text("   \n\t\x1c\x85\u00a0\u2003\u3000'sae1.é—日", max_size=30),
            max_size=5,
        )
    )
    def check_against_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            [*reference.encode(t, add_special_tokens=False).ids, 7] for t in texts
        ]

    check_against_reference()


def test_checksum_matches_reference_crc32c():
    assert token_records.crc32c(b"123456789") == 0xE3069283
    for size in (0, 1, 3, 4, 1023, 1024, 1025, 1027, 3000):
        content = np.random.default_rng(size).bytes(size)
        assert token_records.crc32c(content) == bitwise_crc32c(content)


@pytest.mark.parametrize("ids", [[0, 65535], [65536, 1]])
def test_detects_corruption_in_any_record_byte(ids):
    record = token_records.framed(-5, np.array(ids))
    assert token_records.unframed(record, -5).tolist() == ids
    corrupt_records = [
        record[:n] + bytes([record[n] ^ 1]) + record[n + 1 :]
        for n in range(len(record))
    ]
    for content, doc_id in [
        *((corrupt, -5) for corrupt in corrupt_records),
        (record[:-1], -5),
        (record, 6),
    ]:
        with pytest.raises(token_records.CorruptRecordError):
            token_records.unframed(content, doc_id)


def test_sample_round_trips(spark, sample, sample_texts, byte_pairs):
    encoded = sorted(brute_force.tokenize_texts(sample_texts, byte_pairs, 0).items())
    start_offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(encoded, start_offsets)
    ]
    assert_rows_equal(queries.stored_token_ids(spark, sample), expected)


def test_files_are_sorted_by_id_and_shuffled_reads_return_all_records(
    spark, tmp_path, byte_pairs
):
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 50_000)]
    )
    token_records.write_records(
        make_documents(spark, texts | {None: "x"}), tmp_path, byte_pairs, 0
    )

    content = b"".join(p.read_bytes() for p in sorted(tmp_path.glob("*.records")))
    stored_ids = []
    while content:
        length, _, doc_id = struct.unpack_from("<QIq", content)
        content = content[length + 16 :]
        stored_ids.append(doc_id)
    assert stored_ids == sorted(texts)

    rows, same_seed_rows, other_seed_rows = (
        token_records.read_records(spark, tmp_path, seed)
        .select("doc_id", "ids")
        .collect()
        for seed in (1, 1, 2)
    )
    assert rows == same_seed_rows != other_seed_rows
    assert (
        dict(rows)
        == dict(other_seed_rows)
        == brute_force.tokenize_texts(texts, byte_pairs, 0)
    )


def test_write_preserves_duplicate_rows(spark, tmp_path, byte_pairs):
    docs_df = spark.createDataFrame(
        [(1, "b b"), (1, "a"), (1, "a")], "doc_id int, text string"
    )
    index_df = token_records.write_records(docs_df, tmp_path, byte_pairs, 0)
    assert_rows_equal(index_df.select("start", "n_tokens"), [(0, 2), (2, 2), (4, 3)])


def test_read_distinguishes_empty_table_from_incomplete_output(
    spark, tmp_path, byte_pairs
):
    with pytest.raises(MissingInputError):
        token_records.read_records(spark, tmp_path)
    token_records.write_records(make_documents(spark, {}), tmp_path, byte_pairs, 0)
    assert token_records.read_records(spark, tmp_path).isEmpty()
