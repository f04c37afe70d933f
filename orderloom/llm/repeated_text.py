"""Exact substring deduplication with suffix arrays.

A *window* is the ``length`` bytes starting at some offset in a document. It is a duplicate if the
same bytes occur earlier: in a document with a smaller id, or at a lower offset in the same one.

1. Texts are split into overlapping blocks and partitioned into shards of bounded size, with likely
   duplicates co-located in the same shard.
2. Each shard's suffix array and LCP array group its equal windows. All but the first occurrence are
   duplicates, so a shard emits a passage at most once, however frequent it is.
3. First occurrences may still duplicate windows in other shards. Each suffix array is split into
   sorted runs, and the runs of all shards are merged by binary search, earliest first.

Runs are split and partitioned by *anchor*, the minimum hash of a window's short substrings (its
minimizer). Equal windows have equal anchors, and adjacent windows usually do, so they can share
their bytes. A run whose anchor occurs in only one shard cannot match another shard's windows and is
not shuffled. Hashes only determine where windows are compared, never whether they are equal, so the
result is exact.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from orderloom.llm import arrays
from orderloom.llm.columns import (
    bind,
    merge_spans,
    split_around_spans,
    span,
    unused_column_name,
)
from orderloom.llm.executors import ship_library, get_shuffle_partitions
from orderloom.llm.suffix_arrays import (
    MAX_SHARD_BYTES,
    SuffixMerger,
    build_lcp_array,
    build_suffix_array,
    sliding_uint64_words,
)
from orderloom.sources.scratch import materialize, stores_only_its_result

_BLOCKS_PER_SHARD = 32
_SHARDS_PER_BUCKET = 32
_MAX_RUN_LENGTH = 2**12
_MIN_SENTENCE_BYTES = 40
_NO_SHARD = -1
_SPAN_SCHEMA = "doc_id long, start int, end int"
_RUN_COLUMNS = ("doc_id", "start", "anchor", "lane", "bytes", "suffixes")
_MERGE_KEY = ("anchor", "lane", "group")


def _compute_anchors(block: np.ndarray, length: int) -> np.ndarray:
    """Compute each window's anchor from substrings of about a third of the window length."""
    words = sliding_uint64_words(block).copy()
    n_words = max(1, length // 24)
    hashes = np.zeros(len(words) - 8 * (n_words - 1), np.uint64)
    for shift in range(0, 8 * n_words, 8):
        hashes ^= words[shift : shift + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 29
    width, target_width = 1, length - 8 * n_words + 1
    while width < target_width:
        step = min(width, target_width - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes.view(np.int64)


def _build_sharded_blocks(
    docs: DataFrame, length: int, shard_bytes: int, n_base_shards: int
) -> DataFrame:
    """Split documents into sharded blocks that contain each window exactly once.

    Returns ``shard``, ``doc_id``, ``start`` and ``bytes``. A block's base shard (``home``) is
    derived from the minimum hash of its sentences, which near duplicates tend to share. Skewed
    base shards are salted into several shards.
    """
    stride = shard_bytes // _BLOCKS_PER_SHARD
    block_structs = bind(
        col("text").cast("binary"),
        lambda text_bytes: transform(
            sequence(lit(0), F.length(text_bytes) - length, lit(stride)),
            lambda offset: struct(
                offset.alias("start"),
                substring(text_bytes, offset + 1, stride + length - 1).alias("bytes"),
            ),
        ),
    )
    hashes = transform(
        split(col("bytes").cast("string"), r"\."),
        lambda sentence: when(
            octet_length(sentence) >= _MIN_SENTENCE_BYTES, xxhash64(sentence)
        ),
    )
    base_shard = pmod(
        coalesce(array_min(hashes), xxhash64("bytes")), lit(n_base_shards)
    )
    blocks = docs.select("doc_id", inline(block_structs)).withColumn("home", base_shard)
    split_counts = blocks.groupBy("home").agg(
        F.round(F.sum(F.length("bytes")) / shard_bytes).cast("long").alias("n_parts")
    )
    skewed_shards = materialize(split_counts.filter(col("n_parts") > 1))
    salt = coalesce(pmod(xxhash64("doc_id", "start"), col("n_parts")), lit(0))
    shard = col("home") + salt * n_base_shards
    return blocks.join(skewed_shards, "home", "left").select(
        shard.alias("shard"), "doc_id", "start", "bytes"
    )


def _split_local_and_shared_anchors(
    anchor: np.ndarray, shard: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return single-shard anchors and their shards, then the other distinct anchor-shard pairs."""
    order = np.argsort(anchor)
    anchor, shard = anchor[order], shard[order]
    is_group_start = arrays.mark_run_starts(anchor)
    group = np.cumsum(is_group_start)
    is_shared = np.zeros(len(anchor) + 1, bool)
    is_shared[group[arrays.mark_run_starts(shard) & ~is_group_start]] = True
    local_mask = is_group_start & ~is_shared[group]
    shared_idx = np.flatnonzero(is_shared[group])
    shared_idx = shared_idx[np.argsort(shard[shared_idx], kind="stable")]
    shared_idx = shared_idx[
        arrays.mark_run_starts(anchor[shared_idx])
        | arrays.mark_run_starts(shard[shared_idx])
    ]
    return anchor[local_mask], shard[local_mask], anchor[shared_idx], shard[shared_idx]


def _find_shared_anchors(blocks: DataFrame, length: int, n_buckets: int) -> DataFrame:
    """Return each ``shard`` with lists of its ``anchors`` that also occur in another shard.

    Anchors are bucketed by value. An anchor already seen in two shards within a batch is sent to
    its bucket once, as a sentinel entry; its anchor-shard pairs are salted across buckets, each
    with its own sentinel. This limits skew: even the hottest anchor adds only one entry per batch
    to its bucket.
    """

    def bucket_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "bytes", 2**24):
            data, offsets = arrays.byte_view(batch["bytes"])
            block_anchors = (
                _compute_anchors(block, length)
                for block in np.split(data, offsets[1:-1])
            )
            block_anchors = [
                values[arrays.mark_run_starts(values)] for values in block_anchors
            ]
            shards = np.repeat(
                batch["shard"].to_numpy(), [len(values) for values in block_anchors]
            )
            local, local_shards, shared, shards = _split_local_and_shared_anchors(
                np.concatenate(block_anchors), shards
            )
            sentinels = np.unique(shared)
            salted_keys = shared + shards
            anchor = np.concatenate([local, shared, shared, sentinels])
            shard = np.concatenate(
                [local_shards, shards, np.full(len(shared) + len(sentinels), _NO_SHARD)]
            )
            bucket = (
                np.concatenate([local, salted_keys, salted_keys, sentinels]) % n_buckets
            )
            order = np.argsort(bucket * (shard.max() + 2) + shard)
            bounds = arrays.group_offsets(arrays.mark_run_starts(bucket[order]))
            yield pa.record_batch(
                {
                    "bucket": bucket[order[bounds[:-1]]],
                    "anchors": arrays.build_list_array(anchor[order], bounds),
                    "shards": arrays.build_list_array(shard[order], bounds),
                }
            )

    def find_shared_in_bucket(rows: pa.Table) -> pa.Table:
        entries = (arrays.list_view(rows[name])[0] for name in ("anchors", "shards"))
        _, _, anchor, shard = _split_local_and_shared_anchors(*entries)
        bounds = arrays.group_offsets(arrays.mark_run_starts(shard))
        return pa.table(
            {
                "shard": shard[bounds[:-1]],
                "anchors": arrays.build_list_array(anchor, bounds),
            }
        )

    return (
        blocks.select("shard", "bytes")
        .mapInArrow(
            bucket_anchors, "bucket long, anchors array<long>, shards array<long>"
        )
        .groupBy("bucket")
        .applyInArrow(find_shared_in_bucket, "shard long, anchors array<long>")
    )


def _windows_to_spans(doc_id: np.ndarray, start: np.ndarray, length: int) -> pa.Table:
    """Merge windows, sorted by document and offset, into the byte spans they cover."""
    is_span_start = arrays.mark_run_starts(doc_id)
    is_span_start[1:] |= np.diff(start) > length
    bounds = arrays.group_offsets(is_span_start)
    first = bounds[:-1]
    last = bounds[1:] - 1
    start = start.astype(np.int32)
    return pa.table(
        {"doc_id": doc_id[first], "start": start[first], "end": start[last] + length}
    )


def _search_shard(blocks: pa.Table, shared_anchors: pa.Table, length: int) -> pa.Table:
    """Return a shard's local duplicate spans (null anchor) and the runs to merge across shards."""
    blocks = blocks.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    key_changes = [
        arrays.mark_run_starts(blocks[name].to_numpy()) for name in ("doc_id", "start")
    ]
    blocks = blocks.filter(np.logical_or(*key_changes))
    data, offsets = arrays.byte_view(blocks["bytes"])
    anchor = np.zeros(len(data), np.int64)
    is_window = np.zeros(len(data), bool)
    for block_start, block_end in zip(offsets.tolist(), offsets[1:].tolist()):
        anchor[block_start : block_end - length + 1] = _compute_anchors(
            data[block_start:block_end], length
        )
        is_window[block_start : block_end - length + 1] = True

    def to_doc_offsets(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        block = np.searchsorted(offsets, positions, "right") - 1
        start = blocks["start"].to_numpy()[block] + positions - offsets[block]
        return blocks["doc_id"].to_numpy()[block], start.astype(np.int32)

    suffix_array = build_suffix_array(data, length)
    group = np.cumsum(
        build_lcp_array(data, suffix_array, length) < length, dtype=np.int32
    )
    within_block = is_window.take(suffix_array)
    suffix_array = suffix_array[within_block]
    is_first = arrays.mark_run_starts(group[within_block])
    duplicate_positions = np.sort(suffix_array[~is_first])

    anchor_bounds = arrays.group_offsets(arrays.mark_run_starts(anchor))
    is_shared = np.isin(
        anchor[anchor_bounds[:-1]], arrays.list_view(shared_anchors["anchors"])[0]
    )
    needs_merge = np.repeat(is_shared, np.diff(anchor_bounds)) & is_window
    needs_merge[duplicate_positions] = False
    positions = np.flatnonzero(needs_merge)
    suffixes = suffix_array[needs_merge.take(suffix_array)]
    is_run_start = arrays.mark_run_starts(anchor[positions]) | (
        positions % _MAX_RUN_LENGTH == 0
    )
    is_run_start[1:] |= np.diff(positions) > 1
    bounds = arrays.group_offsets(is_run_start)
    run_starts = positions[bounds[:-1]]
    run_sizes = np.diff(bounds)
    suffixes = suffixes[
        np.argsort(np.searchsorted(run_starts, suffixes, "right"), kind="stable")
    ]
    run_bytes = data[arrays.concat_ranges(run_starts, run_sizes + length - 1)]
    runs = dict(zip(("doc_id", "start"), to_doc_offsets(run_starts))) | {
        "anchor": anchor[run_starts],
        "bytes": arrays.build_binary_array(
            run_bytes, arrays.lengths_to_offsets(run_sizes + length - 1)
        ),
        "suffixes": arrays.build_list_array(
            (suffixes - np.repeat(run_starts, run_sizes)).astype(np.int16), bounds
        ),
    }
    tables = [
        _windows_to_spans(*to_doc_offsets(duplicate_positions), length),
        pa.table(runs),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _with_lanes(runs: DataFrame, length: int, merge_windows: int) -> DataFrame:
    """Salt the runs of hot anchors by window hash, splitting them into bounded ``lane``s."""
    lane_counts = runs.groupBy("anchor").agg(
        ceil(F.sum(size("suffixes")) / merge_windows).alias("n")
    )
    hot_anchors = materialize(lane_counts.filter(col("n") > 1))

    def assign_lane(suffix: Column) -> Column:
        return pmod(xxhash64(substring("bytes", suffix + 1, length)), col("n"))

    def build_lane(lane: Column, suffixes: Column) -> Column:
        return struct(lane.cast("long").alias("lane"), suffixes.alias("suffixes"))

    def split_by_lane(lanes: Column) -> Column:
        return transform(
            array_distinct(lanes),
            lambda lane: build_lane(
                lane, F.filter("suffixes", lambda _, i: lanes[i] == lane)
            ),
        )

    lane_structs = when(
        col("n").isNull(), array(build_lane(lit(0), col("suffixes")))
    ).otherwise(bind(transform("suffixes", assign_lane), split_by_lane))
    joined = runs.join(hot_anchors, "anchor", "left").withColumn(
        "is_common", col("n").isNotNull()
    )
    return joined.select(
        "anchor", "is_common", "doc_id", "start", "bytes", inline(lane_structs)
    )


def _arrange_for_merge(runs: DataFrame, n_groups: int) -> DataFrame:
    """Hash-partition each lane's runs into groups, sorted by ``doc_id`` and ``start``."""
    group = pmod(xxhash64("doc_id", "start"), lit(n_groups))
    return (
        runs.select(*_RUN_COLUMNS, group.alias("group"))
        .repartition(get_shuffle_partitions(runs.sparkSession), *_MERGE_KEY)
        .sortWithinPartitions(*_MERGE_KEY, "doc_id", "start")
    )


def _merge_batches(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.Table]]:
    """Yield each batch, a mask of the suffixes already seen in their group, and their spans."""
    current_key, merger = None, SuffixMerger()
    for batch in batches:
        data, offsets = arrays.byte_view(batch["bytes"])
        windows = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=1)
        suffixes, bounds = arrays.list_view(batch["suffixes"])
        row = np.repeat(np.arange(len(batch)), np.diff(bounds))
        positions = offsets[row] + suffixes
        is_duplicate = np.empty(len(suffixes), bool)
        keys = zip(*(batch[name].to_numpy().tolist() for name in _MERGE_KEY))
        for key, start, end in zip(keys, bounds.tolist(), bounds[1:].tolist()):
            if key != current_key:
                current_key, merger = key, SuffixMerger()
            is_duplicate[start:end] = merger.add(windows[positions[start:end]])
        row = row[is_duplicate]
        positions = np.sort(positions[is_duplicate])
        spans = _windows_to_spans(
            row, batch["start"].to_numpy()[row] + positions - offsets[row], length
        )
        yield batch, is_duplicate, spans.set_column(
            0, "doc_id", batch["doc_id"].take(spans[0])
        )


def _merge_in_groups(runs: DataFrame, length: int, n_groups: int) -> DataFrame:
    """Return the duplicate spans within each group (null anchor) and the deduplicated runs."""

    def deduplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, is_duplicate, spans in _merge_batches(batches, length):
            suffixes, bounds = arrays.list_view(batch["suffixes"])
            bounds = arrays.lengths_to_offsets(~is_duplicate)[bounds]
            remaining_runs = {name: batch[name] for name in _RUN_COLUMNS}
            remaining_runs["suffixes"] = arrays.build_list_array(
                suffixes[~is_duplicate], bounds
            )
            tables = [spans, pa.table(remaining_runs).filter(np.diff(bounds) > 0)]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    schema = f"{_SPAN_SCHEMA}, anchor long, lane long, bytes binary, suffixes array<smallint>"
    return materialize(
        _arrange_for_merge(runs, n_groups).mapInArrow(deduplicate_runs, schema)
    )


def _split_spans_and_runs(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_span = col("anchor").isNull()
    return df.filter(is_span).select("doc_id", "start", "end"), df.filter(
        ~is_span
    ).drop("end")


def _merge_across_shards(
    runs: DataFrame, length: int, n_shards: int, merge_windows: int
) -> DataFrame:
    """Return the spans of windows that also occur in an earlier run.

    Copies of a window always hash to the same lane, and every shard may emit one. Hot anchors are
    therefore tree-reduced: each group keeps one copy, until the remaining copies fit in one task.
    """
    runs = _with_lanes(runs, length, merge_windows)
    span_dfs = []
    n_groups = n_shards
    while n_groups > merge_windows:
        n_groups = math.ceil(n_groups / merge_windows)
        spans, remaining_runs = _split_spans_and_runs(
            _merge_in_groups(runs.filter("is_common"), length, n_groups)
        )
        runs = runs.filter("NOT is_common").unionByName(
            remaining_runs.withColumn("is_common", lit(True))
        )
        span_dfs.append(spans)
    final_spans = _arrange_for_merge(runs, 1).mapInArrow(
        lambda batches: (
            batch
            for *_, spans in _merge_batches(batches, length)
            for batch in spans.to_batches()
        ),
        _SPAN_SCHEMA,
    )
    return reduce(DataFrame.unionByName, span_dfs, final_spans)


@stores_only_its_result
def repeated_spans(
    docs: DataFrame,
    length: int = 100,
    shard_bytes: int = 2**19,
    merge_windows: int = 2**18,
) -> DataFrame:
    """Return ``doc_id`` and ``repeats``, the maximal ``(start, end)`` byte spans of duplicate text.

    Texts are treated as UTF-8. Matches may overlap but never cross documents, and all are evaluated
    against the original input. Documents without duplicate text, such as null or short ones,
    produce no row. Rows with the same ``doc_id`` count as a single document and are not matched
    against each other; rows with a null ``doc_id`` are ignored. ``shard_bytes`` and
    ``merge_windows`` bound task memory and do not affect the result.
    """
    if (
        not 8 <= length <= shard_bytes // _BLOCKS_PER_SHARD
        or 4 * shard_bytes > MAX_SHARD_BYTES + 1
    ):
        raise ValueError(
            "length must be 8 or more, and shard_bytes from 32 lengths to 512 KB"
        )
    if merge_windows < 2:
        raise ValueError("merge_windows must be 2 or more")
    ship_library(docs.sparkSession)
    docs = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull() & (octet_length("text") >= length)
    )
    n_shards = math.ceil(
        (docs.agg(F.sum(octet_length("text"))).first()[0] or 1) / shard_bytes
    )
    blocks = _build_sharded_blocks(docs, length, shard_bytes, n_shards)
    shared_anchors = materialize(
        _find_shared_anchors(blocks, length, math.ceil(n_shards / _SHARDS_PER_BUCKET))
    )
    spans_and_runs = materialize(
        blocks.groupBy("shard")
        .cogroup(shared_anchors.groupBy("shard"))
        .applyInArrow(
            lambda shard_blocks, anchors: _search_shard(shard_blocks, anchors, length),
            f"{_SPAN_SCHEMA}, anchor long, bytes binary, suffixes array<smallint>",
        )
    )
    local_spans, runs = _split_spans_and_runs(spans_and_runs)
    return (
        local_spans.unionByName(
            _merge_across_shards(runs, length, n_shards, merge_windows)
        )
        .groupBy("doc_id")
        .agg(merge_spans(collect_list(struct("start", "end"))).alias("repeats"))
    )


def with_repeats(docs: DataFrame, name: str = "repeats", **options) -> DataFrame:
    """Add or replace column ``name`` with each row's ``repeated_spans``, or an empty array."""
    spans = repeated_spans(docs, **options).withColumnRenamed("repeats", name)
    empty_spans = array().cast("array<struct<start:int,end:int>>")
    joined = docs.drop(name).join(spans, docs["doc_id"] == spans["doc_id"], "left")
    return joined.drop(spans["doc_id"]).withColumn(name, coalesce(name, empty_spans))


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` outside ``spans``. A null text is treated as empty."""
    parts = split_around_spans(coalesce(text, lit("")).cast("binary"), spans)
    return array_join(parts.cast("array<string>"), "").cast("binary")


def _trim_to_char_boundaries(text: Column, spans: Column) -> Column:
    """Shrink the spans to exclude partially covered UTF-8 characters."""

    def find_boundary(text_bytes: Column, offset: Column, step: int) -> Column:
        candidates = array(*[offset + step * distance for distance in range(4)])
        continuation_range = (lit(b"\x80"), lit(b"\xbf"))
        return F.filter(
            candidates,
            lambda pos: ~substring(text_bytes, pos + 1, 1).between(*continuation_range),
        )[0]

    return bind(
        text.cast("binary"),
        lambda text_bytes: transform(
            spans,
            lambda s: span(
                find_boundary(text_bytes, s["start"], 1),
                find_boundary(text_bytes, s["end"], -1),
            ),
        ),
    )


def remove_repeats(docs: DataFrame, **options) -> DataFrame:
    """Remove duplicate spans from ``text`` and drop documents that are entirely duplicated.

    Partially covered characters are kept, so texts remain valid UTF-8. Other columns, rows with a
    null id, and texts that were already null or empty are left unchanged.
    """
    spans_col = unused_column_name(docs)
    text, spans = col("text"), col(spans_col)
    deduplicated_text = remove_byte_spans(
        text, _trim_to_char_boundaries(text, spans)
    ).cast("string")
    is_full_duplicate = exists(
        spans, lambda s: s["end"] - s["start"] == octet_length(text)
    )
    return (
        with_repeats(docs, spans_col, **options)
        .filter(~is_full_duplicate)
        .withColumn("text", when(size(spans) == 0, text).otherwise(deduplicated_text))
        .drop(spans_col)
    )
