"""Pack documents into training sequences with best-fit decreasing and an optimality check.

Pieces are hash-partitioned into partitions of bounded size, which are packed independently. Dual
feasible functions give a lower bound on the sequence count of each partition; a partition that
meets its bound is provably optimal and is finalized. The others finalize their full sequences and
reshuffle the rest for repacking. A repacking is accepted only if it does not add sequences.
"""

import math
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from orderloom.llm import arrays
from orderloom.llm.columns import unused_column_name
from orderloom.llm.executors import ship_library, get_shuffle_partitions
from orderloom.llm.tokens import CHUNK_BYTES, broadcast_vocabulary
from orderloom.sources.scratch import materialize, stores_only_its_result

_PLACEMENT_SCHEMA = (
    "row long, doc_id long, piece int, length long, sequence_id long, offset long"
)
_MAX_ROUNDING = 20


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize ``text``, append ``eos_id``, and split documents that exceed ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian
    32-bit integers) and, if ``with_ids`` is set, ``ids``. Only a document's first piece may be
    shorter than ``capacity``. A null or empty text yields one piece containing ``eos_id``. Rows
    with a null ``doc_id`` are dropped.
    """
    get_encoder = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", CHUNK_BYTES):
            ids, offsets = get_encoder().encode(batch["text"], eos_id)
            n_pieces = -(-np.diff(offsets) // capacity)
            row = np.repeat(np.arange(len(batch)), n_pieces)
            piece = arrays.concat_ranges(np.zeros_like(n_pieces), n_pieces)
            bounds = np.append(
                0, offsets[row + 1] - (n_pieces[row] - 1 - piece) * capacity
            )
            columns = {
                "doc_id": batch["doc_id"].take(row),
                "piece": piece.astype(np.int32),
                "start": bounds[:-1] - offsets[row],
                "length": np.diff(bounds),
                "ids_crc32": [zlib.crc32(part) for part in np.split(ids, bounds[1:-1])],
            }
            if with_ids:
                columns["ids"] = arrays.build_list_array(ids, bounds)
            yield from (
                pa.record_batch(columns)[rows]
                for rows in arrays.chunk_slices(bounds, 2**20)
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    texts = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    return texts.mapInArrow(tokenize_batches, schema + ", ids array<int>" * with_ids)


def pack_best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin it fits in; return the bins and offsets."""
    bins, offsets, n_bins = [], [], 0
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Bit r is set while some bin has exactly r units of free space.
    free_space_mask = 0
    for length in lengths.tolist():
        candidate_mask = free_space_mask >> length
        if candidate_mask:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def bin_count_lower_bound(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> int:
    """Return a lower bound on the bins needed for ``counts`` items of these distinct ``lengths``.

    A dual feasible function transforms the lengths so that any feasible bin stays feasible; the
    transformed total then bounds the bin count. This uses two from Fekete and Schepers: one ignores
    items below a cutoff and counts their complements as a full bin, the other rounds down to
    multiples of 1/k of a bin.
    """
    best_bound = 0
    k = np.arange(1, _MAX_ROUNDING + 1)[:, None]
    for cutoff in [0, *lengths[2 * lengths <= capacity]]:
        sizes = np.where(
            lengths > capacity - cutoff, capacity, lengths * (lengths >= cutoff)
        )
        quotients, remainders = np.divmod(sizes * (k + 1), capacity)
        rounded_totals = (
            np.where(remainders == 0, sizes * k, quotients * capacity) @ counts
        )
        bounds = -(
            -np.append(rounded_totals, sizes @ counts) // (np.append(k, 1) * capacity)
        )
        best_bound = max(best_bound, int(bounds.max()))
    return best_bound


def _pack_partition(
    rows: pa.Table, capacity: int, first_id: int, id_step: int
) -> pa.Table:
    """Pack one partition and flag the pieces that are candidates for repacking as ``open``."""
    rows = rows.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    lengths = rows["length"].to_numpy()
    if not 0 < lengths[-1] <= lengths[0] <= capacity:
        raise ValueError(f"the length of a piece must lie between 1 and {capacity}")
    bins, offsets = pack_best_fit(lengths, capacity)
    if "sequence_id" in rows.column_names:
        previous_bins = np.unique(rows["sequence_id"].to_numpy(), return_inverse=True)[
            1
        ]
        if previous_bins.max() < bins.max():
            bins = previous_bins
            offsets = rows["offset"].to_numpy()
    exceeds_bound = bins.max() + 1 > bin_count_lower_bound(
        *np.unique(lengths, return_counts=True), capacity
    )
    placements = {
        "sequence_id": first_id + bins * id_step,
        "offset": offsets,
        "open": exceeds_bound & (np.bincount(bins, lengths) < capacity)[bins],
    }
    return pa.table(
        {name: rows[name] for name in ("row", "doc_id", "piece", "length")} | placements
    )


def _pack_once(
    pieces: DataFrame,
    partition_key: Column,
    n_partitions: int,
    capacity: int,
    attempt: int,
) -> DataFrame:
    def pack_group(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return _pack_partition(
            rows, capacity, (attempt << 48) + key[0].as_py(), n_partitions
        )

    n_tasks = min(4 * n_partitions, get_shuffle_partitions(pieces.sparkSession))
    partitioned = pieces.withColumn("partition", pmod(partition_key, lit(n_partitions)))
    grouped = partitioned.repartition(n_tasks, "partition").groupBy("partition")
    return materialize(
        grouped.applyInArrow(pack_group, f"{_PLACEMENT_SCHEMA}, open boolean")
    )


@stores_only_its_result
def _compute_placements(
    pieces: DataFrame, capacity: int, partition_pieces: int, max_exchanges: int
) -> DataFrame:
    pending = pieces
    partition_key = xxhash64("doc_id", "piece")
    finalized = []
    n_pending = pieces.count()
    n_input_sequences = math.inf
    for attempt in range(max_exchanges + 1):
        n_partitions = max(1, math.ceil(n_pending / partition_pieces))
        placements = _pack_once(pending, partition_key, n_partitions, capacity, attempt)
        is_open = col("open")
        is_first = col("offset") == 0
        finalized.append(placements.filter(~is_open))
        pending = placements.filter(is_open)
        partition_key = xxhash64("sequence_id")
        counts = map(count_if, (is_open, is_first, is_open & is_first))
        n_pending, n_output_sequences, n_open_sequences = placements.agg(
            *counts
        ).first()
        # With a single partition, reshuffling cannot bring new pieces together.
        if (
            not n_pending
            or n_output_sequences == n_input_sequences
            or n_partitions == 1
        ):
            break
        n_input_sequences = n_open_sequences
    return reduce(DataFrame.union, finalized, pending).select(
        "row", "sequence_id", "offset"
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 50_000,
    max_exchanges: int = 4,
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` for rows of ``doc_id``, ``piece``, ``length``.

    Each sequence holds at most ``capacity`` tokens, contiguous from offset 0. Ties in length are
    broken by ``doc_id`` and ``piece``, so the result does not depend on input order or
    partitioning. Duplicate rows are placed separately, and rows with a null in any of the three
    columns are dropped.

    A task packs about ``partition_pieces`` pieces at a time. Repacking stops when all partitions
    are provably optimal, when a round saves no sequences, or after ``max_exchanges`` rounds.
    """
    ship_library(pieces.sparkSession)
    dtypes = {"doc_id": "long", "piece": "int", "length": "long"}
    valid_pieces = pieces.drop("sequence_id", "offset").dropna(subset=[*dtypes])
    row_id_col = unused_column_name(pieces)
    indexed = materialize(
        valid_pieces.withColumn(row_id_col, monotonically_increasing_id())
    )
    cast_columns = [col(name).cast(dtype) for name, dtype in dtypes.items()]
    lengths = indexed.select(col(row_id_col).alias("row"), *cast_columns)
    placements = _compute_placements(lengths, capacity, partition_pieces, max_exchanges)
    return indexed.join(
        placements.withColumnRenamed("row", row_id_col), row_id_col
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence with ``doc_ids``, ``lengths``, ``ids``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return packed.groupBy("sequence_id").agg(
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
        flatten(sorted_pieces["ids"]).alias("ids"),
    )


def get_packing_bounds(packed: DataFrame, capacity: int) -> tuple[int, int]:
    """Return the number of sequences in a packing and a lower bound on the optimal number."""
    sequence_count = count_if(col("offset") == 0)
    counts_by_length = (
        packed.groupBy("length").agg(count("*"), sequence_count).collect()
    )
    lengths, counts, n_sequences = np.array(counts_by_length, np.int64).reshape(-1, 3).T
    return int(n_sequences.sum()), bin_count_lower_bound(lengths, counts, capacity)
