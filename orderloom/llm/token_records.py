"""Read and write token ids as length-delimited records, with an offset index for shuffled reads.

Records use TFRecord framing, with all integers little-endian::

    uint64 length | uint32 masked CRC-32C of length | payload | uint32 masked CRC-32C of payload

The payload is ``int64 doc_id | uint8 width | ids``, with 2 bytes per id if all fit, otherwise 4.
``<folder>/part-*.records`` hold the documents in ascending ``doc_id`` order. ``<folder>/index`` is
a Parquet table with one row per record. It is committed last and serves as the completion marker.
"""

import struct
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from orderloom.llm import arrays
from orderloom.llm.executors import (
    create_output_dir,
    ship_library,
    resolve_filesystem,
    whole_file,
)
from orderloom.llm.tokens import CHUNK_BYTES, broadcast_vocabulary
from orderloom.sources.files import join_path, qualify_path
from orderloom.sources.outputs import Outputs
from orderloom.sources.scratch import materialize, scratch_scope

INDEX_SCHEMA = (
    "doc_id long, file string, offset long, size long, start long, n_tokens long"
)
# The reflected CRC-32C polynomial and the checksum masking constant.
_CRC32C_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8
_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<qB")
_CRC_STRIDE = 1024
_READ_BYTES = 2**22


class CorruptRecordError(ValueError):
    """Raised when a record does not match its length, checksums or index entry."""


@cache
def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return flattened CRC lookup tables, one per byte position in a stride, and their offsets."""
    base_table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        base_table = (base_table >> 1) ^ (base_table & 1) * np.uint32(
            _CRC32C_POLYNOMIAL
        )
    tables = [base_table]
    for _ in range(_CRC_STRIDE - 1):
        tables.append((tables[-1] >> 8) ^ base_table[tables[-1] & 0xFF])
    return np.concatenate(tables[::-1]), 256 * np.arange(_CRC_STRIDE)


def crc32c(data: bytes) -> int:
    """Compute the CRC-32C checksum, using its linearity to look up a whole stride at once."""
    (tables, table_offsets), crc = _crc_tables(), 0xFFFFFFFF
    for start in range(0, len(data), _CRC_STRIDE):
        chunk = data[start : start + _CRC_STRIDE]
        head = _CHECKSUM.pack(crc ^ int.from_bytes(chunk[:4], "little"))
        values = np.frombuffer(head + chunk[4:], np.uint8, len(chunk))
        contributions = tables.take(table_offsets[-len(chunk) :] + values)
        crc = int(np.bitwise_xor.reduce(contributions)) ^ (crc >> 8 * len(chunk))
    return crc ^ 0xFFFFFFFF


def _masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32C, rotated and offset so it stays robust for data with embedded CRCs."""
    crc = crc32c(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


@lru_cache(maxsize=2**16)
def _encode_record_header(length: int) -> bytes:
    return _LENGTH.pack(length) + _masked_checksum(_LENGTH.pack(length))


def framed(doc_id: int, ids: np.ndarray) -> bytes:
    width = 2 if ids.max(initial=0) < 2**16 else 4
    payload = _HEADER.pack(doc_id, width) + ids.astype(f"<u{width}").tobytes()
    return _encode_record_header(len(payload)) + payload + _masked_checksum(payload)


def unframed(record: bytes, doc_id: int) -> np.ndarray:
    """Decode a record's token ids after validating both checksums and the document id."""
    header_size = _LENGTH.size + _CHECKSUM.size
    payload = record[header_size : -_CHECKSUM.size]
    checksum = record[-_CHECKSUM.size :]
    if record[:header_size] != _encode_record_header(
        len(payload)
    ) or checksum != _masked_checksum(payload):
        raise CorruptRecordError(f"the record of document {doc_id} fails its checksum")
    stored_id, width = _HEADER.unpack_from(payload)
    if stored_id != doc_id:
        raise CorruptRecordError(
            f"the index points from document {doc_id} to {stored_id}"
        )
    return np.frombuffer(payload, f"<u{width}", offset=_HEADER.size)


def write_records(
    docs: DataFrame, folder: str, tokenizer_path: str, eos_id: int
) -> DataFrame:
    """Tokenize documents, write their records to a new folder and return the index.

    Each ``text`` is encoded without truncation and terminated with ``eos_id``. The index holds each
    record's ``file``, byte ``offset`` and ``size``, ``n_tokens``, and ``start`` (the total token
    count of all preceding records). Null text is treated as empty. Rows with a null ``doc_id`` are
    dropped, and rows with the same ``doc_id`` are written consecutively, ordered by text. Other
    columns are ignored. Empty input produces an empty index and no record files.
    """
    spark = docs.sparkSession
    folder, get_encoder = create_output_dir(spark, folder), broadcast_vocabulary(
        spark, tokenizer_path
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():07d}.records"
        n_bytes = 0
        n_tokens = 0
        with whole_file(join_path(folder, file_name)) as stream:
            for batch in arrays.split_batches(
                chain([first_batch], batches), "text", CHUNK_BYTES
            ):
                ids, token_offsets = get_encoder().encode(batch["text"], eos_id)
                records = map(
                    framed,
                    batch["doc_id"].to_pylist(),
                    np.split(ids, token_offsets[1:-1]),
                )
                byte_offsets = arrays.lengths_to_offsets(
                    [stream.write(record) for record in records]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "file": pa.repeat(file_name, len(batch)),
                        "offset": n_bytes + byte_offsets[:-1],
                        "size": np.diff(byte_offsets),
                        "start": n_tokens + token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                    }
                )
                n_bytes, n_tokens = (
                    n_bytes + byte_offsets[-1],
                    n_tokens + token_offsets[-1],
                )

    texts = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    with scratch_scope(spark):
        per_file_index = materialize(
            sorted_texts.mapInArrow(write_partition, INDEX_SCHEMA)
        )
        # There is only one row per file, so an unpartitioned window is safe.
        file_totals = per_file_index.groupBy("file").agg(
            F.sum("n_tokens").alias("total")
        )
        preceding_tokens = F.sum("total").over(Window.orderBy("file")) - col("total")
        index = per_file_index.join(
            file_totals.select("file", preceding_tokens.alias("before")), "file"
        )
        index = index.withColumn("start", col("start") + col("before"))
        return Outputs(spark, folder).write(
            "index", index.select(per_file_index.columns)
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the record index in ``folder``, failing if the write did not complete."""
    outputs = Outputs(spark, str(folder))
    outputs.require(["index"])
    return outputs.read("index", INDEX_SCHEMA)


def with_token_ids(index: DataFrame, folder: str) -> DataFrame:
    """Add an ``ids`` column to any subset of index rows, preserving row order.

    Contiguous records in a file are coalesced into one read. Corrupt records raise an error.
    """
    ship_library(index.sparkSession)
    folder = qualify_path(index.sparkSession, folder)

    @arrow_udf("array<int>")
    def read_token_ids(
        doc_ids: pa.Array, files: pa.Array, offsets: pa.Array, sizes: pa.Array
    ) -> pa.Array:
        filesystem, base_path = resolve_filesystem(folder)
        starts = offsets.to_numpy()
        ends = offsets.to_numpy() + sizes.to_numpy()
        is_read_start = arrays.mark_run_starts(
            files.dictionary_encode().indices.to_numpy()
        )
        is_read_start |= arrays.mark_run_starts(starts // _READ_BYTES) | (
            starts != np.roll(ends, 1)
        )
        read_bounds, token_arrays = arrays.group_offsets(is_read_start).tolist(), []
        for start_row, end_row in zip(read_bounds, read_bounds[1:]):
            with filesystem.open_input_file(
                join_path(base_path, files[start_row].as_py())
            ) as file:
                data = file.read_at(
                    ends[end_row - 1] - starts[start_row], starts[start_row]
                )
            record_offsets = [
                0,
                *(ends[start_row:end_row] - starts[start_row]).tolist(),
            ]
            records = (
                data[start:end]
                for start, end in zip(record_offsets, record_offsets[1:])
            )
            token_arrays += map(
                unframed, records, doc_ids[start_row:end_row].to_pylist()
            )
        token_offsets = arrays.lengths_to_offsets([len(ids) for ids in token_arrays])
        return arrays.build_list_array(
            np.concatenate(token_arrays, dtype=np.int32, casting="unsafe"),
            token_offsets,
        )

    return index.withColumn("ids", read_token_ids("doc_id", "file", "offset", "size"))


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all index rows with their token ``ids``, shuffled deterministically if given a seed.

    Only the index is shuffled; each record is then read directly from its offset.
    """
    index = read_index(spark, folder)
    sort_key = (
        col("start") if shuffle_seed is None else xxhash64("start", lit(shuffle_seed))
    )
    n_files = index.select("file").distinct().count()
    sorted_index = index.repartitionByRange(
        max(1, n_files), sort_key
    ).sortWithinPartitions(sort_key)
    return with_token_ids(sorted_index, folder)
