"""A similarity self-join on word n-grams: MinHash LSH followed by exact verification.

1. Documents are deduplicated by n-gram set, so any number of exact duplicates costs one row.
2. The sets are shuffled on their MinHash band hashes. Those that share no bucket need no comparison.
3. The candidates are partitioned into cells of bounded size, co-locating near neighbours. Two cells
   that share a bucket form a tile. Each pair of sets belongs to one tile, however many bands it
   shares, and a large group of near-duplicates is spread across many tiles.
4. Each tile computes an exact similarity matrix from its full sets. It returns link counts and a
   spanning forest, so pairs are never materialized as rows.

Counting links requires comparing every pair in a group. If only classes are needed, members of a
large group that are connected within their own cells are resolved first and need no further
comparison with each other.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    first,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from orderloom.llm import arrays
from orderloom.llm.components import connected_components
from orderloom.llm.executors import ship_library, get_shuffle_partitions
from orderloom.llm.joins import join_with_bitmap_filter, allow_skew_join
from orderloom.sources.scratch import materialize, stores_only_its_result

MAX_HASHES = 128
# Each set counts as at least this many n-grams in a cell, which bounds a tile's matrix dimensions.
_MIN_LOAD = 512
_CHUNK_SIZE = 2**10


def choose_bands(
    threshold: float, recall: float, max_hashes: int = MAX_HASHES
) -> tuple[int, int]:
    """Return the bands and rows per band that find a pair at ``threshold`` with the given ``recall``.

    More rows per band mean fewer false positives, so this uses as many as ``max_hashes`` allows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if (1 - threshold**rows) ** bands <= 1 - recall:
                return bands, rows
    return math.ceil(math.log1p(-recall) / math.log1p(-threshold)), 1


def hash_ngrams(text: str | None, n: int) -> np.ndarray:
    """Return sorted, distinct 64-bit word n-gram hashes. Short texts are padded to one n-gram."""
    words = list(
        map(xxhash.xxh3_64_intdigest, map(str.encode, (text or "").lower().split()))
    )
    words = np.array(words + [0] * (n - len(words)), np.uint64)
    ngrams = np.zeros(len(words) - n + 1, np.uint64)
    for shift in range(n):
        ngrams = (
            ngrams * np.uint64(0x9E3779B97F4A7C15) + words[shift : shift + len(ngrams)]
        )
    ngrams = np.sort(arrays.splitmix64(ngrams))
    return ngrams[arrays.mark_run_starts(ngrams)]


def _band_hashes(ngrams: np.ndarray, multipliers: np.ndarray, bands: int) -> np.ndarray:
    """Return one hash per MinHash band. Each odd multiplier permutes the 32-bit integers."""
    values = ngrams.astype(np.uint32)
    minhashes = np.uint32(2**32 - 1)
    for start in range(0, len(values), _CHUNK_SIZE):
        minhashes = np.minimum(
            minhashes,
            (multipliers[:, None] * values[start : start + _CHUNK_SIZE]).min(axis=1),
        )
    salted = arrays.splitmix64(multipliers.astype(np.uint64) << 32 | minhashes)
    return salted.reshape(bands, -1).sum(axis=1).view(np.int64)


def _compute_signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    multipliers = (
        arrays.splitmix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", 2**21):
            sets = [hash_ngrams(text, n) for text in batch["text"].to_pylist()]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": [xxhash.xxh3_128_digest(ngrams) for ngrams in sets],
                    "load": [max(len(ngrams), _MIN_LOAD) for ngrams in sets],
                    "buckets": [
                        _band_hashes(ngrams, multipliers, bands) for ngrams in sets
                    ],
                }
            )

    return docs.mapInArrow(
        hash_batches, "doc_id long, digest binary, load long, buckets array<long>"
    )


def _candidates(sets: DataFrame) -> DataFrame:
    """Return the sets that share an LSH bucket, with each such bucket's minimum id in ``hubs``.

    Sets with the same minimum hub form a ``family``, with that hub as its representative.
    """
    bucket_entries = sets.select("set_id", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        bucket_entries.groupBy("bucket")
        .agg(F.min("set_id").alias("hub"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    collisions = join_with_bitmap_filter(bucket_entries, shared_buckets, "bucket")
    hubs = collisions.groupBy("set_id").agg(collect_set("hub").alias("hubs"))
    with_family = hubs.withColumns(
        {"family": array_min("hubs"), "is_settled": lit(False)}
    )
    return with_family.join(sets.select("set_id", "copies", "load"), "set_id")


def _assign_cells(members: DataFrame, cell_ngrams: int) -> DataFrame:
    """Hash-partition each ``family`` into ``n_cells`` cells and add each member's ``cell``."""
    cell_counts = members.groupBy("family").agg(
        ceil(F.sum("load") / cell_ngrams).alias("n_cells")
    )
    cell = xxhash64("family", pmod(xxhash64("set_id"), col("n_cells")))
    return members.join(allow_skew_join(cell_counts), "family").withColumn("cell", cell)


def _with_candidate_cells(members: DataFrame) -> DataFrame:
    """Return each member with ``partners``, the cells it may need to be compared against."""
    member_hubs = members.withColumn("hub", explode("hubs"))
    hub_families = member_hubs.groupBy("hub").agg(
        collect_set(struct("family", "n_cells")).alias("met")
    )
    candidate_families = F.filter(
        array_distinct(flatten(collect_list("met"))),
        lambda x: ~col("is_settled") | (x["family"] != col("family")),
    )
    cells = transform(
        candidate_families,
        lambda x: transform(
            sequence(lit(0), x["n_cells"] - 1),
            lambda index: xxhash64(x["family"], index),
        ),
    )
    return (
        member_hubs.join(allow_skew_join(hub_families), "hub")
        .groupBy("set_id", "copies", "cell", "family", "is_settled")
        .agg(flatten(cells).alias("partners"))
    )


def _build_inverted_index(
    sets: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the set sizes, distinct n-grams, flattened posting lists and posting list offsets."""
    data, offsets = arrays.byte_view(sets)
    ngrams = data.view(np.uint64)
    sizes = np.diff(offsets) // 8
    order = np.argsort(ngrams)
    ngrams = ngrams[order]
    posting_offsets = arrays.group_offsets(arrays.mark_run_starts(ngrams))
    postings = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
    return sizes, ngrams[posting_offsets[:-1]], postings, posting_offsets


def similar_pairs(
    left: pa.ChunkedArray, right: pa.ChunkedArray, threshold: float
) -> np.ndarray:
    """Return a boolean matrix marking the left/right pairs that meet the Jaccard ``threshold``.

    N-grams shared by many pairs are counted by matrix multiplication, the rest by scatter-add.
    """
    left_sizes, left_ngrams, left_postings, left_offsets = left_index = (
        _build_inverted_index(left)
    )
    right_sizes, right_ngrams, right_postings, right_offsets = (
        left_index if right is left else _build_inverted_index(right)
    )
    right_matches = np.searchsorted(right_ngrams, left_ngrams).clip(
        max=len(right_ngrams) - 1
    )
    left_matches = np.flatnonzero(right_ngrams[right_matches] == left_ngrams)
    right_matches = right_matches[left_matches]
    left_starts = left_offsets[left_matches]
    left_counts = np.diff(left_offsets)[left_matches]
    right_starts = right_offsets[right_matches]
    right_counts = np.diff(right_offsets)[right_matches]

    def build_incidence_matrix(
        n_sets: int, postings: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ):
        matrix = np.zeros((len(starts), n_sets), np.float32)
        matrix[
            np.repeat(np.arange(len(starts)), counts),
            postings[arrays.concat_ranges(starts, counts)],
        ] = 1
        return matrix

    overlaps = np.zeros((len(left), len(right)), np.int32)
    n_pairs = left_counts * right_counts
    is_frequent = n_pairs * _CHUNK_SIZE >= overlaps.size
    frequent = np.flatnonzero(is_frequent)
    rare = np.flatnonzero(~is_frequent)
    for start in range(0, len(frequent), _CHUNK_SIZE):
        chunk = frequent[start : start + _CHUNK_SIZE]
        rows = build_incidence_matrix(
            len(left), left_postings, left_starts[chunk], left_counts[chunk]
        )
        columns = build_incidence_matrix(
            len(right), right_postings, right_starts[chunk], right_counts[chunk]
        )
        np.add(overlaps, rows.T @ columns, out=overlaps, casting="unsafe")
    for chunk_slice in arrays.chunk_slices(
        arrays.lengths_to_offsets(n_pairs[rare]), 2**20
    ):
        chunk = rare[chunk_slice]
        expanded = np.repeat(chunk, left_counts[chunk])
        rows = left_postings[
            arrays.concat_ranges(left_starts[chunk], left_counts[chunk])
        ]
        columns = right_postings[
            arrays.concat_ranges(right_starts[expanded], right_counts[expanded])
        ]
        flat_indices = (
            np.repeat(rows * np.int64(len(right)), right_counts[expanded]) + columns
        )
        np.add.at(overlaps.reshape(-1), flat_indices, np.int32(1))
    return np.array(
        [
            overlap / (size + right_sizes - overlap) >= threshold
            for size, overlap in zip(left_sizes, overlaps)
        ]
    )


def _min_component_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the minimum id in each node's connected component. ``adjacency`` must be symmetric."""
    roots = ids.copy()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = np.array([unvisited.argmax()])
        members = []
        while len(frontier):
            unvisited[frontier] = False
            members += frontier.tolist()
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
        roots[members] = ids[members].min()
    return roots


def _verified(
    docs: DataFrame, placed: DataFrame, n: int, threshold: float
) -> DataFrame:
    """Verify candidates, returning each linked set's link count and minimum reachable id per tile."""

    @arrow_udf("binary")
    def pack_ngrams(texts: pa.Array) -> pa.Array:
        return pa.array(
            (hash_ngrams(text.as_py(), n).tobytes() for text in texts), pa.binary()
        )

    def verify_tile(tile: pa.Table) -> pa.Table:
        # Deduplicate by set_id, since duplicate input rows repeat the same set.
        tile = tile.take(np.unique(tile["set_id"].to_numpy(), return_index=True)[1])
        ids, copies, is_left = (
            tile[name].to_numpy() for name in ("set_id", "copies", "is_left")
        )
        sets = tile["ngrams"]
        adjacency = np.zeros((len(ids), len(ids)), bool)
        if tile["low"][0] == tile["high"][0]:
            adjacency = similar_pairs(sets, sets, threshold)
            np.fill_diagonal(adjacency, False)
        elif is_left.any() and not is_left.all():
            cross_links = similar_pairs(
                sets.filter(is_left), sets.filter(~is_left), threshold
            )
            order = np.argsort(~is_left, kind="stable")
            ids = ids[order]
            copies = copies[order]
            n_left = len(cross_links)
            adjacency[:n_left, n_left:], adjacency[n_left:, :n_left] = (
                cross_links,
                cross_links.T,
            )
        link_counts = np.einsum("ij,j->i", adjacency, copies)
        roots = _min_component_ids(adjacency, ids)
        has_links = link_counts > 0
        return pa.table(
            {
                "set_id": ids[has_links],
                "links": link_counts[has_links],
                "reached": roots[has_links],
            }
        )

    tile_rows = (
        join_with_bitmap_filter(
            docs.withColumnRenamed("doc_id", "set_id"), placed, "set_id"
        )
        .select(
            "set_id", "copies", "cell", "partners", pack_ngrams("text").alias("ngrams")
        )
        .withColumn("partner", explode_outer("partners"))
        .select(
            least("cell", "partner").alias("low"),
            greatest("cell", "partner").alias("high"),
            (col("cell") <= col("partner")).alias("is_left"),
            "set_id",
            "copies",
            "ngrams",
        )
    )
    tiles = tile_rows.repartition(
        get_shuffle_partitions(docs.sparkSession), "low", "high"
    )
    return tiles.groupBy("low", "high").applyInArrow(
        verify_tile, "set_id long, links long, reached long"
    )


def _find_resolved_members(
    docs: DataFrame, members: DataFrame, n: int, threshold: float
) -> DataFrame:
    """Find members of multi-cell families connected to their representative within their own cell."""
    multi_cell_members = members.filter(col("n_cells") > 1).withColumnRenamed(
        "family", "reached"
    )
    candidate_edges = multi_cell_members.select("set_id", "reached")
    if candidate_edges.isEmpty():
        return candidate_edges
    representatives = multi_cell_members.select("reached", "cell").distinct()
    intra_cell = multi_cell_members.select("set_id", "cell").union(representatives)
    intra_cell = intra_cell.withColumns(
        {"copies": lit(1).cast("long"), "partners": array("cell")}
    )
    verified = _verified(docs, materialize(intra_cell), n, threshold)
    return materialize(
        candidate_edges.join(verified, candidate_edges.columns, "left_semi")
    )


@stores_only_its_result
def similarity_classes(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    cell_ngrams: int = 2**20,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and, if ``count_links``, ``n_links`` for each document.

    Two documents are linked if the Jaccard similarity of their word n-gram sets is at least
    ``threshold``. Text is lowercased and split on whitespace. There are no false positives, and a
    pair exactly at the threshold is found with probability ``recall``. ``class_id`` is the minimum
    ``doc_id`` in the connected component. ``cell_ngrams`` bounds task memory.

    Duplicate rows count as ordinary duplicates. Rows with a null ``doc_id`` are dropped, as are other
    columns. A text with fewer than ``n`` words links only to texts with the same words. Null, empty
    and blank texts are duplicates of each other. Empty input returns no rows.
    """
    ship_library(docs.sparkSession)
    docs = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    signatures = materialize(
        _compute_signatures(docs, n, *choose_bands(threshold, recall))
    )
    sets = materialize(
        signatures.groupBy("digest").agg(
            F.min("doc_id").alias("set_id"),
            count("*").alias("copies"),
            first("load").alias("load"),
            first("buckets").alias("buckets"),
        )
    )
    candidates = materialize(_candidates(sets))
    members = materialize(_assign_cells(candidates, cell_ngrams))
    resolved = _find_resolved_members(
        docs, members.filter(lit(not count_links)), n, threshold
    )
    if not resolved.isEmpty():
        is_resolved = col("reached").isNotNull()
        regroup_cols = {
            "family": xxhash64("family", is_resolved),
            "is_settled": is_resolved,
        }
        regrouped = candidates.join(resolved, "set_id", "left").withColumns(
            regroup_cols
        )
        members = materialize(_assign_cells(regrouped, cell_ngrams))
    cell_assignments = materialize(
        _with_candidate_cells(members).filter(F.size("partners") > 0)
    )
    verified = materialize(_verified(docs, cell_assignments, n, threshold))

    link_counts = verified.groupBy("set_id").agg(F.sum("links").alias("links"))
    edges = verified.select(resolved.columns).union(resolved)
    roots = connected_components(edges, "set_id", "reached").withColumnRenamed(
        "node", "set_id"
    )
    classes = (
        sets.join(link_counts, "set_id", "left")
        .join(roots, "set_id", "left")
        .select(
            "digest",
            coalesce("root", "set_id").alias("class_id"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )
    )
    return signatures.join(classes, "digest").select(
        "doc_id", "class_id", *["n_links"] * count_links
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the minimum ``doc_id`` in each similarity class, with all its columns.

    Duplicate rows of that document are removed. Rows with a null id belong to no class and are kept.
    """
    classes = similarity_classes(docs, count_links=False, **options)
    is_representative = col("doc_id") == col("class_id")
    duplicates = classes.filter(~is_representative).select("doc_id")
    deduplicated = docs.join(
        duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    representative_counts = classes.filter(is_representative).groupBy("doc_id").count()
    if representative_counts.filter(col("count") > 1).isEmpty():
        return deduplicated
    has_id = col("doc_id").isNotNull()
    return (
        deduplicated.filter(has_id)
        .dropDuplicates(["doc_id", "text"])
        .union(deduplicated.filter(~has_id))
    )
