"""Document fingerprints from locally consistent parsing.

A text is split into phrases of a few symbols, each phrase is hashed, and the hashes are parsed
recursively until a single root hash remains. Deterministic coin tossing (Cole and Vishkin) places
each phrase boundary using only a few neighbouring symbols. Two occurrences of a substring therefore
parse identically except at their edges, regardless of offset, and share their interior hashes.

A fingerprint is a hex string: the document's root hash followed by a bottom-k sketch of its phrase
hashes, which is used to estimate the Jaccard similarity of two documents.
"""

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrow_udf,
    col,
    concat,
    element_at,
    lit,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    substr,
    when,
)

from orderloom.llm import arrays
from orderloom.llm.columns import bind
from orderloom.llm.executors import ship_library

SKETCH_SIZE = 64
# Phrases at this level span about seven characters. Shorter ones are too common to be useful.
SKETCH_LEVEL = 2
_ROOT_DIGITS, _NAME_DIGITS = 16, 8
# Four rounds reduce 64-bit hashes to six labels.
_COIN_TOSS_ROUNDS = 4
_HASH_BASE = 0x9E3779B97F4A7C15
_CHUNK_BYTES = 2**16


class ParseLevel(NamedTuple):
    """The phrases of one parse tree level, in text order.

    ``start`` is the code point offset into the concatenated texts, and ``name`` is the phrase hash.
    """

    number: int
    text: np.ndarray
    start: np.ndarray
    name: np.ndarray
    is_root: np.ndarray


def _deterministic_coin_toss(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Relabel each symbol by the lowest bit in which it differs from its left neighbour."""
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)


def _phrase_offsets(hashes: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return phrase offsets, splitting at local maxima of the labels. Adjacent hashes must differ."""
    labels = hashes
    text_starts = np.flatnonzero(is_text_start)
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _deterministic_coin_toss(labels, text_starts)
    is_local_max = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_phrase_start = is_text_start.copy()
    is_phrase_start[1:-1] |= is_local_max & ~is_text_start[:-2] & ~is_text_start[2:]
    return arrays.group_offsets(is_phrase_start)


def parse(texts: Sequence[str]) -> Iterator[ParseLevel]:
    """Parse a batch of texts, yielding one level at a time. Empty texts have no phrases."""
    hashes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    hashes = arrays.splitmix64(hashes + 1)
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in texts]
    )
    starts = np.arange(len(hashes), dtype=np.int32)
    powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    inverses = np.cumprod(np.full(len(hashes), pow(_HASH_BASE, -1, 2**64), np.uint64))
    for level_number in count(1):
        if not len(hashes):
            return
        # Run-length encode: replace each run with one symbol derived from its hash and length.
        runs = arrays.group_offsets(
            arrays.mark_run_starts(hashes) | arrays.mark_run_starts(text_ids)
        )
        hashes, text_ids, starts = (
            values.take(runs[:-1]) for values in (hashes, text_ids, starts)
        )
        repeats = np.flatnonzero(np.diff(runs) > 1)
        hashes[repeats] = arrays.splitmix64(
            hashes[repeats] + (runs[repeats + 1] - runs[repeats]).astype(np.uint64)
        )

        offsets = _phrase_offsets(hashes, arrays.mark_run_starts(text_ids))
        prefix_sums = np.cumulative_sum(
            hashes * powers[: len(hashes)], include_initial=True
        )
        hashes = arrays.splitmix64(
            np.diff(prefix_sums.take(offsets)) * inverses.take(offsets[:-1])
        )
        text_ids, starts = text_ids.take(offsets[:-1]), starts.take(offsets[:-1])

        is_text_start = arrays.mark_run_starts(text_ids)
        is_root = is_text_start & np.append(is_text_start[1:], True)
        yield ParseLevel(level_number, text_ids, starts, hashes, is_root)
        if is_root.any():
            hashes, text_ids, starts = (
                hashes[~is_root],
                text_ids[~is_root],
                starts[~is_root],
            )


def compute_fingerprints(texts: Sequence[str]) -> list[str]:
    roots = np.zeros(len(texts), np.uint64)
    keys = [np.empty(0, np.uint64)]
    for level in parse(texts):
        roots[level.text[level.is_root]] = level.name[level.is_root]
        selected = level.is_root if level.number < SKETCH_LEVEL else slice(None)
        keys.append(
            level.text[selected].astype(np.uint64) << 32 | level.name[selected] >> 32
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[arrays.mark_run_starts(keys)]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << 32)
    hashes = keys.astype(">u4")
    return [
        f"{root:0{_ROOT_DIGITS}x}{hashes[start:end][:SKETCH_SIZE].tobytes().hex()}"
        for root, start, end in zip(roots.tolist(), offsets, offsets[1:])
    ]


def with_fingerprint(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add or replace ``output_col`` with the fingerprint of the full text in ``text_col``.

    Equal texts have equal fingerprints. Null is treated as empty text, whose fingerprint is all
    zeros. All rows and other columns are preserved. No shuffle is needed, and task memory scales
    with the longest single text.
    """
    ship_library(docs.sparkSession)

    @arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        fingerprints: list[str] = []
        for chunk in arrays.chunk_slices(arrays.byte_view(texts)[1], _CHUNK_BYTES):
            fingerprints += compute_fingerprints(
                [value or "" for value in texts[chunk].to_pylist()]
            )
        return pa.array(fingerprints, pa.string())

    return docs.withColumn(output_col, fingerprint(text_col))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two fingerprints' phrase sets: 0 to 1, and 1 if equal."""

    def extract_hashes(fingerprint: Column) -> Column:
        sketch = substr(fingerprint, lit(_ROOT_DIGITS + 1))
        return regexp_extract_all(sketch, lit(f".{{{_NAME_DIGITS}}}"), 0)

    def compute_overlap(hashes: Column) -> Column:
        """Return the fraction of the union's bottom-k hashes that appear in both sketches."""
        bottom_k = F.slice(array_distinct(hashes), 1, SKETCH_SIZE)
        return bind(
            bottom_k,
            lambda sample: (
                size(hashes)
                + 1
                - array_position(reverse(hashes), element_at(sample, -1))
            )
            / size(sample)
            - 1,
        )

    merged_hashes = sort_array(concat(extract_hashes(left), extract_hashes(right)))
    return when(left == right, 1.0).otherwise(bind(merged_hashes, compute_overlap))


def extract_phrases(docs: DataFrame, min_level: int = 4) -> DataFrame:
    """Return parse tree nodes: ``doc_id``, ``level``, ``start``, ``end`` (code points), ``name``.

    ``name`` is the hash of the phrase, so grouping by it finds shared passages at any offset. Phrase
    length nearly triples with each level. Null and empty texts produce no rows.
    """
    ship_library(docs.sparkSession)

    def list_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", _CHUNK_BYTES):
            texts = [value or "" for value in batch["text"].to_pylist()]
            offsets = arrays.lengths_to_offsets([len(value) for value in texts])
            for level in parse(texts):
                if level.number < min_level:
                    continue
                end = np.minimum(
                    np.append(level.start[1:], offsets[-1]), offsets[level.text + 1]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(level.text),
                        "level": np.full(len(end), level.number, np.int32),
                        "start": level.start - offsets[level.text],
                        "end": end - offsets[level.text],
                        "name": level.name.view(np.int64),
                    }
                )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        list_phrases, "doc_id long, level int, start long, end long, name long"
    )
