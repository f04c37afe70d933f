"""Write web pages to WARC 1.1 archives and read archives back as complete records.

An oversized record is stored as a first segment plus ``continuation`` records, which other
writers may spread over several files. The reader groups segments by origin ID, sorts them by
segment number, validates the total length, and then decodes the HTTP chunked transfer encoding.
"""

import base64
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    count,
    first,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.arrays import split_batches
from orderloom.llm.executors import (
    create_output_dir,
    ship_library,
    resolve_filesystem,
    whole_file,
)
from orderloom.llm.joins import allow_skew_join
from orderloom.sources.files import join_path
from orderloom.sources.scratch import materialize, stores_only_its_result

# WARC and HTTP format constants.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(rb"(?im)^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f<>\s]")

_METADATA_FIELDS = {
    "record_id": pa.string(),
    "record_type": pa.string(),
    "page_id": pa.int64(),
    "url": pa.string(),
    "date": pa.string(),
    "content_type": pa.string(),
    "refers_to_record": pa.string(),
    "declared_digest": pa.string(),
}
_RECORD_SCHEMA = pa.schema(
    _METADATA_FIELDS
    | {"payload": pa.binary(), "payload_digest": pa.string(), "problem": pa.string()}
)
_SEGMENT_SCHEMA = pa.schema(
    _METADATA_FIELDS
    | {
        "origin": pa.string(),
        "number": pa.int64(),
        "total": pa.int64(),
        "block": pa.binary(),
    }
)
_BATCH_BYTES = 2**22


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(sha1(payload).digest()).decode()


@dataclass(frozen=True)
class _WarcWriter:
    """Serializes pages to WARC records, one gzip member per record to allow random access."""

    archive: uuid.UUID
    date: str
    segment_bytes: int
    chunk_bytes: int

    def record_id(self, page_id: int, segment_number: int = 1) -> str:
        return f"<urn:uuid:{uuid.uuid5(self.archive, f'{page_id}/{segment_number}')}>"

    def records(self, page: dict) -> Iterator[bytes]:
        page_id = page["page_id"]
        payload = page["payload"]
        url = _INVALID_URI_CHARS.sub(
            lambda match: quote(match[0]), page["url"] or "about:blank"
        )
        common_headers = {"WARC-Date": self.date, "WARC-Target-URI": url}
        headers = common_headers | {
            "WARC-Record-ID": self.record_id(page_id),
            "WARC-Page-ID": page_id,
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
            "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
        }
        if page["original"] is not None:
            headers["WARC-Profile"] = REVISIT_PROFILE
            headers["WARC-Refers-To"] = self.record_id(page["original"])
            yield self._member("revisit", headers, _HTTP_HEADER + b"\r\n")
            return
        block = self._response(payload)
        offsets = range(0, len(block), self.segment_bytes)
        origin_header = {"WARC-Segment-Origin-ID": headers["WARC-Record-ID"]}
        for segment_number, offset in enumerate(offsets, 1):
            if segment_number > 1:
                headers = (
                    common_headers
                    | origin_header
                    | {"WARC-Record-ID": self.record_id(page_id, segment_number)}
                )
            if len(offsets) > 1:
                headers["WARC-Segment-Number"] = segment_number
            if segment_number == len(offsets) > 1:
                headers["WARC-Segment-Total-Length"] = len(block)
            record_type = "response" if segment_number == 1 else "continuation"
            yield self._member(
                record_type, headers, block[offset : offset + self.segment_bytes]
            )

    def _response(self, payload: bytes) -> bytes:
        chunk_size = self.chunk_bytes
        if len(payload) <= chunk_size:
            return b"%bContent-Length: %d\r\n\r\n%b" % (
                _HTTP_HEADER,
                len(payload),
                payload,
            )
        chunks = [
            payload[offset : offset + chunk_size]
            for offset in range(0, len(payload), chunk_size)
        ]
        body = b"".join(
            b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
        )
        return b"%bTransfer-Encoding: chunked\r\n\r\n%b" % (_HTTP_HEADER, body)

    def _member(self, record_type: str, headers: dict, block: bytes) -> bytes:
        header_lines = "".join(
            f"{name}: {value}\r\n" for name, value in headers.items()
        )
        warc_header = f"WARC/1.1\r\nWARC-Type: {record_type}\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n"
        return zlib.compress(
            warc_header.encode() + block + b"\r\n\r\n", level=1, wbits=31
        )


@stores_only_its_result
def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 2**14,
    chunk_bytes: int = 2**12,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` rows in a new folder and return the file manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ``page_id`` becomes a response record and the others become revisit records referring to it.
    Payloads over ``chunk_bytes`` are chunked, and messages over ``segment_bytes`` are segmented.

    A null ``html`` is treated as empty. A null or empty ``url`` becomes ``about:blank``, and URL
    characters that would break the header are percent-encoded. Duplicate rows are written again
    under the same record ID. Rows with a null ``page_id`` are dropped and extra columns are
    ignored. Empty input produces an empty folder.
    """
    spark = pages.sparkSession
    ship_library(spark)
    folder = create_output_dir(spark, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _WarcWriter(uuid.uuid4(), warc_date, segment_bytes, chunk_bytes)

    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    pages = pages.select(col("page_id").cast("long"), "url", payload).dropna(
        subset="page_id"
    )
    # Deduplicate on IDs and hashes only, so grouping a widely shared payload shuffles no content.
    hashes_df = materialize(
        pages.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", unhex(sha2("payload", 256)).alias("hash")
        )
    )
    hash_counts_df = hashes_df.groupBy("hash").agg(
        F.min("page_id").alias("original"), count("*").alias("n")
    )
    revisits_df = materialize(
        hashes_df.join(allow_skew_join(hash_counts_df.where(col("n") > 1)), "hash")
        .where(col("page_id") != col("original"))
        .select("page_id", "original")
        .distinct()
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch, n_pages = next(batches, None), 0
        if first_batch is None:
            return
        filename = f"part-{TaskContext.get().partitionId():07d}.warc.gz"
        with whole_file(join_path(folder, filename)) as stream:
            for batch in split_batches(
                chain([first_batch], batches), "payload", _BATCH_BYTES
            ):
                stream.write(
                    b"".join(
                        chain.from_iterable(map(writer.records, batch.to_pylist()))
                    )
                )
                n_pages += len(batch)
        yield pa.record_batch({"file": [filename], "n_pages": [n_pages]})

    annotated_df = pages.join(revisits_df, "page_id", "left")
    return annotated_df.mapInArrow(write_partition, "file string, n_pages long")


def dechunk(body: bytes) -> bytes | None:
    """Decode a chunked HTTP body, ignoring extensions and trailers. Return None if malformed."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        chunk_end = size_match.end() + int(size_match[1], 16)
        if chunk_end == size_match.end():
            return b"".join(chunks)
        if chunk_end > len(body) or not (
            terminator := _LINE_END.match(body, chunk_end)
        ):
            break
        chunks.append(body[size_match.end() : chunk_end])
        offset = terminator.end()
    return None


def _decode_record(record: dict) -> dict:
    """Add the decoded payload and its digest, or a ``problem`` on failure. Revisits pass through."""
    payload = record["block"]
    if record["record_type"] == "revisit":
        return record
    if (record["content_type"] or "").lower().startswith("application/http"):
        if not (separator := _HEADER_END.search(payload)):
            return record | {"problem": "unfinished HTTP header"}
        http_header = payload[: separator.start()]
        payload = payload[separator.end() :]
        if _IS_CHUNKED.search(http_header) and (payload := dechunk(payload)) is None:
            return record | {"problem": "broken chunks"}
    return record | {"payload": payload, "payload_digest": payload_digest(payload)}


def _iter_raw_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Stream a WARC file, yielding each record's headers (keyed by lowercase name) and block."""
    filesystem, fs_path = resolve_filesystem(path)
    with io.BufferedReader(filesystem.open_input_stream(fs_path), 2**20) as stream:
        for version_line in filter(bytes.strip, stream):
            if not version_line.startswith(b"WARC/"):
                raise ValueError(
                    f"{path}: expected a WARC record, found {version_line[:40]!r}"
                )
            headers, name = {}, ""
            while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
                if line[0] in " \t" and name:
                    headers[name] = f"{headers[name]} {line.strip()}".strip()
                else:
                    name, _, value = line.partition(":")
                    headers[name := name.lower()] = value.strip()
            length = headers.get("content-length", "")
            if not length.isdigit() or len(block := stream.read(int(length))) < int(
                length
            ):
                raise ValueError(
                    f"{path}: record {headers.get('warc-record-id')} is cut off"
                )
            yield headers, block


def _parse_record_fields(headers: dict[str, str], block: bytes) -> dict:
    def parse_int_header(name: str) -> int | None:
        return (
            int(headers[name])
            if re.fullmatch(r"-?[0-9]+", headers.get(name, ""))
            else None
        )

    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": parse_int_header("warc-page-id"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "content_type": headers.get("content-type"),
        "refers_to_record": headers.get("warc-refers-to"),
        "declared_digest": headers.get("warc-payload-digest"),
        "origin": headers.get("warc-segment-origin-id", headers.get("warc-record-id")),
        "number": parse_int_header("warc-segment-number"),
        "total": parse_int_header("warc-segment-total-length"),
        "block": block,
    }


def _to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for record in records:
        buffer.append(record)
        n_bytes += len(record["block"]) + 2**10
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _scan(files_df: DataFrame, segmented: bool) -> DataFrame:
    """Read the raw segments if ``segmented``; otherwise read and decode the unsegmented records."""
    schema = _SEGMENT_SCHEMA if segmented else _RECORD_SCHEMA

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _parse_record_fields(headers, block)
            for batch in batches
            for path in batch["path"].to_pylist()
            for headers, block in _iter_raw_records(path)
            if ("warc-segment-number" in headers) == segmented
        )
        return _to_record_batches(
            records if segmented else map(_decode_record, records), schema
        )

    return files_df.mapInArrow(scan_partition, from_arrow_schema(schema))


def _reassemble_segments(segments_df: DataFrame) -> DataFrame:
    """Reassemble one record per origin ID. Segments are deduplicated, starting before the shuffle."""
    sorted_segments = sort_array(collect_set(struct("number", "block")))
    first_segment_metadata = when(col("number") == 1, struct(*_METADATA_FIELDS))
    grouped_df = segments_df.groupBy("origin").agg(
        first(first_segment_metadata, ignorenulls=True).alias("first"),
        F.max("total").alias("total"),
        sorted_segments.alias("parts"),
    )
    is_contiguous = col("parts.number") == sequence(lit(1).cast("long"), size("parts"))
    n_bytes = aggregate(
        "parts.block", lit(0).cast("long"), lambda acc, x: acc + F.length(x)
    )
    error_reason = when(
        ~is_contiguous | col("total").isNull(), "missing or conflicting segments"
    ).when(n_bytes != col("total"), "wrong total length")
    validated_df = grouped_df.select(
        "first.*",
        "origin",
        col("parts.block").alias("blocks"),
        error_reason.alias("problem"),
    )

    def reassemble_record(row: dict) -> dict:
        record = row | {"record_id": row["origin"], "block": b"".join(row["blocks"])}
        return record if row["problem"] else _decode_record(record)

    def reassemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (reassemble_record(row) for batch in batches for row in batch.to_pylist()),
            _RECORD_SCHEMA,
        )

    return validated_df.mapInArrow(
        reassemble_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into one row per reassembled record.

    Each row has the main header fields, the ``payload`` and its computed base32 SHA-1 digest.
    Payload and digest are null for a revisit, which references its original in
    ``refers_to_record``, and for a record with a ``problem``: missing segments, a wrong total
    length or a malformed HTTP message. A truncated or non-WARC file raises an error.

    Files are streamed. They are read twice so that only segments have to be shuffled.
    """
    ship_library(spark)
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files_df = reader.load(str(folder)).select("path")
    return _scan(files_df, segmented=False).union(
        _reassemble_segments(_scan(files_df, segmented=True))
    )


def page_inventory(records_df: DataFrame) -> DataFrame:
    """Return the payload size and digest of each page.

    A revisit inherits both from the page it ``refers_to``. Duplicate records are listed once.
    """
    payload_cols = ["payload_bytes", "payload_digest"]
    page_records_df = materialize(
        records_df.where(col("page_id").isNotNull())
        .withColumn("payload_bytes", F.length("payload").cast("long"))
        .select(
            "page_id", *payload_cols, "record_type", "record_id", "refers_to_record"
        )
        .distinct()
    )
    is_revisit = col("record_type") == "revisit"
    responses_df = page_records_df.where(~is_revisit)
    originals_df = responses_df.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *payload_cols,
    )
    revisits_df = (
        page_records_df.where(is_revisit)
        .drop(*payload_cols)
        .join(originals_df, "refers_to_record", "left")
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )
