"""Tests for WARC I/O. All pages are synthetic, and some archives are intentionally corrupt."""

import base64
import gzip
import hashlib

import pytest

from orderloom.llm import queries, warc
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"5;note=1\r\nhello\r\nA\r\n\r\n0\r\n\r\nyou\r\n0\r\nTrailer: x\r\n\r\n"
)


def build_expected_inventory(pages, min_revisit_bytes=0):
    first_id_by_payload, rows = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        is_revisit = original_id != page_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = ("revisit", original_id) if is_revisit else ("response", None)
        rows.append((page_id, len(payload), digest, *record_fields))
    return rows


def make_warc_record(
    record_id: str,
    block: bytes,
    segment_number: int | None = None,
    total_length: int | None = None,
) -> bytes:
    fields = ["warc-type: response", f"WARC-Record-ID: {record_id}"]
    fields += ["Content-Type:\r\n application/http"]
    if (segment_number or 1) > 1:
        fields = ["WARC-Type: continuation", f"WARC-Segment-Origin-ID: {record_id}"]
    fields += [f"WARC-Segment-Number: {segment_number}"] * bool(segment_number)
    fields += [f"WARC-Segment-Total-Length: {total_length}"] * bool(total_length)
    header = "\r\n".join(["WARC/1.0", *fields, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


def test_sample_round_trips(spark, sample):
    pages = (
        queries.read_table(spark, sample, "pages")
        .select("page_id", "url", "html")
        .collect()
    )
    assert_rows_equal(
        queries.archived_pages(spark, sample), build_expected_inventory(pages)
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_edge_case_pages_round_trip_with_small_segments_and_chunks(
    spark, tmp_path, min_revisit_bytes
):
    embedded_record = make_warc_record("inner", CHUNKED_RESPONSE).decode()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        embedded_record,
        generate_text(1, 30_000),
        *["common"] * 30,
    ]
    urls = [None, "", "https://shop.test/a b\r\nWARC-Type: é"]
    pages = [(40 - n, urls[n % 3], html) for n, html in enumerate(texts)]
    output_dir = tmp_path / "with blank"
    pages_df = with_conflicting_columns(
        spark.createDataFrame([*pages, *pages, (None, "no id", "x")], PAGES_SCHEMA)
    )
    files_df = warc.write_archives(
        pages_df, output_dir, min_revisit_bytes, segment_bytes=90, chunk_bytes=17
    )

    records_df = warc.read_archives(spark, output_dir)
    assert_rows_equal(
        warc.page_inventory(records_df),
        build_expected_inventory(pages, min_revisit_bytes),
    )
    for row in records_df.filter("record_type = 'response'").collect():
        assert row.payload.decode() == (texts[40 - row.page_id] or "")
        assert row.declared_digest == f"sha1:{row.payload_digest}"
        assert row.url in ("about:blank", "https://shop.test/a%20b%0D%0AWARC-Type:%20é")
    archive_bytes = b"".join(
        gzip.decompress((output_dir / row.file).read_bytes())
        for row in files_df.collect()
    )
    assert archive_bytes.count(b"WARC-Type: continuation") > 1000


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    a = CHUNKED_RESPONSE[:20]
    b = CHUNKED_RESPONSE[20:55]
    c = CHUNKED_RESPONSE[55:]
    size = len(CHUNKED_RESPONSE)
    plain_records = [
        make_warc_record("whole", c, 3, size),
        make_warc_record("whole", a, 1),
        make_warc_record("gap", a, 1),
    ]
    plain_records += [
        make_warc_record("long", a, 1),
        make_warc_record("open", a, 1),
        make_warc_record("torn", CHUNKED_RESPONSE[:60]),
    ]
    gzip_records = [
        make_warc_record("whole", b, 2),
        make_warc_record("whole", b, 2),
        make_warc_record("gap", c, 3, size),
    ]
    gzip_records += [
        make_warc_record("long", b + c, 2, size + 1),
        make_warc_record("headless", b + c, 2, size),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "other.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    segment_error = "missing or conflicting segments"
    assert_rows_equal(
        warc.read_archives(spark, tmp_path).select("record_id", "payload", "problem"),
        [
            ("whole", b"hello\r\n0\r\n\r\nyou", None),
            *[
                (record_id, None, segment_error)
                for record_id in ("gap", "open", "headless")
            ],
            ("long", None, "wrong total length"),
            ("torn", None, "broken chunks"),
        ],
    )


def test_deduplicates_identical_segments_and_reports_conflicts(spark, tmp_path):
    head = CHUNKED_RESPONSE[:20]
    tail = CHUNKED_RESPONSE[20:]
    size = len(CHUNKED_RESPONSE)
    for i in range(4):
        duplicates = [
            make_warc_record("copied", head, 1),
            make_warc_record("copied", tail, 2, size),
        ] * 500
        conflicting = [
            make_warc_record("differing", head, 1),
            make_warc_record("differing", tail[i:], 2, size),
        ]
        (tmp_path / f"{i}.warc").write_bytes(b"".join(duplicates + conflicting))
    assert_rows_equal(
        warc.read_archives(spark, tmp_path).select("record_id", "payload", "problem"),
        [
            ("copied", b"hello\r\n0\r\n\r\nyou", None),
            ("differing", None, "missing or conflicting segments"),
        ],
    )


def test_truncated_file_raises_error(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(make_warc_record("cut", CHUNKED_RESPONSE)[:-20])
    with pytest.raises(Exception, match="cut.warc: record cut is cut off"):
        warc.read_archives(spark, tmp_path).collect()
    with pytest.raises(FileExistsError):
        warc.write_archives(spark.createDataFrame([], PAGES_SCHEMA), tmp_path)


def test_empty_table_produces_no_records(spark, tmp_path):
    assert warc.write_archives(
        spark.createDataFrame([], PAGES_SCHEMA), tmp_path
    ).isEmpty()
    assert warc.page_inventory(warc.read_archives(spark, tmp_path)).isEmpty()
