"""Exact top-k maximum inner product search (MIPS) using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot. By the triangle
inequality, the distance between a query and a vector is at least the difference of their pivot
distances. Since ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, this gives an upper bound on the scores in
an entire annulus around a pivot.

Each query first searches one cell of its nearest pivot to get a lower bound on its k-th best score,
then prunes pivots that cannot reach that threshold. Within a cell, the search expands inwards and
outwards from the annulus at the query's pivot distance until the upper bounds fall below the k-th
best score. Queries are shuffled in blocks and cells have bounded size, so neither side is broadcast
or has to fit in a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from orderloom.llm import arrays
from orderloom.llm.executors import ship_library, get_shuffle_partitions
from orderloom.sources.scratch import materialize, stores_only_its_result

_NO_SCORE = np.iinfo(np.int64).min
# Relative tolerance added to the bounds, well above their floating-point error.
_TOLERANCE = 1e-6
_KMEANS_ITERATIONS = 8
_QUERIES_PER_BLOCK = 1024
_QUERY_BLOCK_SCHEMA = "pivot int, part array<int>, query_ids array<long>, floors array<long>, queries binary"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed_vectors.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to matrix rows, truncated or zero-padded to ``dim`` columns."""
    values, offsets = arrays.list_view(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=dim)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    if _squared_norms(matrix).max(initial=0) >= 2.0**63:
        raise OverflowError(
            "a vector is so long that its scores may not fit into 64 bits"
        )
    return np.ascontiguousarray(matrix[:, :dim])


def _pack_matrix(matrix: np.ndarray) -> bytes:
    """Serialize a matrix in the smallest signed dtype that fits, after a one-byte item size."""
    dtype = np.min_scalar_type(-1 - int(np.abs(matrix).max()))
    return bytes([dtype.itemsize]) + matrix.astype(dtype).tobytes()


def _unpack_matrix(data: bytes, dim: int) -> np.ndarray:
    return np.frombuffer(data, f"i{data[0]}", offset=1).reshape(-1, dim)


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.square(points, dtype=np.float64).sum(axis=1)


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        _squared_norms(points)[:, None]
        + _squared_norms(pivots)
        - 2 * points.astype(float) @ pivots.T
    )
    return np.sqrt(sq_distances.clip(min=0))


def _score_upper_bounds(
    query_sq_norms: np.ndarray,
    pivot_distances: np.ndarray,
    inner_radii: np.ndarray,
    outer_radii: np.ndarray,
    max_sq_norms: np.ndarray,
) -> np.ndarray:
    """Return a score upper bound per query and annulus, given each annulus's max squared norm."""
    min_distances = np.maximum(
        inner_radii - pivot_distances, pivot_distances - outer_radii
    ).clip(min=0)
    sq_norm_sums = query_sq_norms[:, None] + max_sq_norms
    return (sq_norm_sums - min_distances**2) / 2 + _TOLERANCE * (
        sq_norm_sums + pivot_distances**2 + outer_radii**2
    )


@dataclass(frozen=True)
class _PivotMetadata:
    """Each pivot's coordinates, cell count, inner and outer radius, and maximum squared norm."""

    pivots: np.ndarray
    n_cells: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    most: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """Each row of ``cells`` holds one partition of a pivot's vectors, sorted by pivot distance."""

    directory: _PivotMetadata
    cells: DataFrame


def _fit_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    pivots = np.unique(sample[:n_pivots], axis=0).astype(float)
    for _ in range(_KMEANS_ITERATIONS if len(sample) else 0):
        labels = _pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return pivots


def build_index(
    vectors: DataFrame,
    n_pivots: int = 32,
    max_sample: int = 4096,
    cell_vectors: int = 4096,
) -> PivotIndex:
    """Build a pivot index from the ``vec_id`` and ``vector`` (integer array) columns.

    Pivots are k-means centroids of at most ``max_sample`` vectors, sampled by id hash; they affect
    search speed but not results. Each pivot's vectors are partitioned into cells of about
    ``cell_vectors``. Rows with a null id, vector or element are dropped, shorter vectors are
    zero-padded, and other columns are ignored. Duplicate rows are indexed once.
    """
    ship_library(vectors.sparkSession)
    valid_vectors = _filter_valid_vectors(vectors)
    dim = valid_vectors.agg(F.max(size("vector"))).first()[0] or 1
    sample = (
        valid_vectors.orderBy(xxhash64("vec_id"), "vec_id").limit(max_sample).toArrow()
    )
    pivots = _fit_pivots(_to_matrix(sample["vector"], dim), n_pivots)

    @arrow_udf("int")
    def find_nearest_pivot(batch: pa.Array) -> pa.Array:
        return pa.array(
            _pairwise_distances(_to_matrix(batch, dim), pivots).argmin(axis=1),
            pa.int32(),
        )

    def pack_cell(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        pivot, part = (value.as_py() for value in key)
        group = group.take(np.unique(group["vec_id"].to_numpy(), return_index=True)[1])
        points = _to_matrix(group["vector"], dim)
        distances = np.sqrt(_squared_norms(points - pivots[pivot]))
        order = np.argsort(distances)
        cell = {
            "pivot": np.int32(pivot),
            "part": np.int32(part),
            "most": _squared_norms(points).max(),
            "vec_ids": group["vec_id"].to_numpy()[order],
            "distances": distances[order],
            "vectors": _pack_matrix(points[order]),
        }
        return pa.Table.from_pylist([cell])

    assigned_vectors = valid_vectors.withColumn("pivot", find_nearest_pivot("vector"))
    n_cells = np.zeros(len(pivots), np.int32)
    for pivot, n_vectors in assigned_vectors.groupBy("pivot").count().collect():
        n_cells[pivot] = -(-n_vectors // cell_vectors)
    n_cells_col = lit(n_cells.tolist()).cast("array<int>")[col("pivot")]
    cells = materialize(
        assigned_vectors.withColumn("part", pmod(F.hash("vec_id"), n_cells_col))
        .groupBy("pivot", "part")
        .applyInArrow(
            pack_cell,
            "pivot int, part int, most double, "
            "vec_ids array<long>, distances array<double>, vectors binary",
        )
    )
    pivot_stats = np.zeros((3, len(pivots)))
    aggregations = (
        F.min(array_min("distances")),
        F.max(array_max("distances")),
        F.max("most"),
    )
    for pivot, *stats in cells.groupBy("pivot").agg(*aggregations).collect():
        pivot_stats[:, pivot] = stats
    return PivotIndex(_PivotMetadata(pivots, n_cells, *pivot_stats), cells)


def _build_query_blocks(
    queries: DataFrame, metadata: _PivotMetadata, nearest_only: bool
) -> DataFrame:
    """Batch queries into blocks and route each block to the cells it must search.

    With ``nearest_only``, a query goes to one cell of its nearest pivot. Otherwise, it goes to all
    cells of every pivot whose upper bound reaches the query's score threshold.
    """
    pivots = metadata.pivots
    n_cells = metadata.n_cells

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if len(pivots) else ():
            query_ids = batch["vec_id"].to_numpy()
            thresholds = batch["floor"].to_numpy()
            points = _to_matrix(batch["vector"], pivots.shape[1])
            distances = _pairwise_distances(points, pivots)
            nearest_pivots = np.where(n_cells > 0, distances, np.inf).argmin(axis=1)
            pivot_stats = metadata.inner, metadata.outer, metadata.most
            is_candidate = (
                _score_upper_bounds(_squared_norms(points), distances, *pivot_stats)
                >= thresholds[:, None]
            )
            for pivot in np.flatnonzero(n_cells).astype(np.int32):
                routed_rows = np.flatnonzero(
                    nearest_pivots == pivot if nearest_only else is_candidate[:, pivot]
                )
                for start in range(0, len(routed_rows), _QUERIES_PER_BLOCK):
                    rows = routed_rows[start : start + _QUERIES_PER_BLOCK]
                    parts = np.arange(n_cells[pivot], dtype=np.int32)
                    hashed_part = arrays.splitmix64(
                        query_ids[rows[:1]].view(np.uint64)
                    ) % len(parts)
                    block = {
                        "pivot": pivot,
                        "part": parts[hashed_part] if nearest_only else parts,
                        "query_ids": query_ids[rows],
                        "floors": thresholds[rows],
                        "queries": _pack_matrix(points[rows]),
                    }
                    yield pa.RecordBatch.from_pylist([block])

    return queries.mapInArrow(route_queries, _QUERY_BLOCK_SCHEMA).withColumn(
        "part", explode("part")
    )


@dataclass(frozen=True)
class Cell:
    """A partition of vectors, sorted by their ``distances`` to ``pivot``."""

    pivot: np.ndarray
    vec_ids: np.ndarray
    distances: np.ndarray
    points: np.ndarray

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        k: int,
        annulus_vectors: int,
    ) -> tuple[pa.RecordBatch, int]:
        """Return each query's top ``k`` at or above its threshold, and the count of scored pairs."""
        starts = np.arange(0, len(self.points), annulus_vectors)
        inner_radii = self.distances[starts]
        outer_radii = np.maximum.reduceat(self.distances, starts)
        max_sq_norms = np.maximum.reduceat(_squared_norms(self.points), starts)
        query_sq_norms = _squared_norms(queries)
        pivot_distances = np.sqrt(_squared_norms(queries - self.pivot))
        upper_bounds = _score_upper_bounds(
            query_sq_norms,
            pivot_distances[:, None],
            inner_radii,
            outer_radii,
            max_sq_norms,
        )
        search_order = np.argsort(-upper_bounds, axis=1)
        # Below this limit, float64 products are exact and much faster than int64.
        dtype = (
            float if query_sq_norms.max() * max_sq_norms.max() < 2.0**104 else np.int64
        )
        query_matrix = queries.astype(dtype)
        point_matrix = self.points.astype(dtype)

        top_scores = np.full((len(query_ids), k), _NO_SCORE)
        thresholds = np.maximum(thresholds, _NO_SCORE + 1)
        active = np.arange(len(query_ids))
        candidates = [np.empty((3, 0), np.int64)]
        n_scored = 0
        for next_annulus in search_order.T:
            active = active[
                upper_bounds[active, next_annulus[active]] >= thresholds[active]
            ]
            for annulus_id in np.unique(next_annulus[active]):
                rows = active[next_annulus[active] == annulus_id]
                annulus_slice = slice(
                    starts[annulus_id], starts[annulus_id] + annulus_vectors
                )
                scores = (query_matrix[rows] @ point_matrix[annulus_slice].T).astype(
                    np.int64
                )
                scores[query_ids[rows, None] == self.vec_ids[annulus_slice]] = _NO_SCORE
                top_scores[rows] = np.partition(
                    np.hstack([top_scores[rows], scores]), -k
                )[:, -k:]
                thresholds[rows] = np.maximum(thresholds[rows], top_scores[rows, 0])
                row, column = np.nonzero(scores >= thresholds[rows, None])
                candidates.append(
                    [
                        rows[row],
                        self.vec_ids[annulus_slice][column],
                        scores[row, column],
                    ]
                )
                n_scored += scores.size
            candidates = [_top_k_per_query(np.hstack(candidates), k)]
        row, vec_id, score = candidates[0]
        return (
            pa.record_batch(
                {"query_id": query_ids[row], "vec_id": vec_id, "score": score}
            ),
            n_scored,
        )


def _top_k_per_query(candidates: np.ndarray, k: int) -> np.ndarray:
    """Keep the top ``k`` (query, vec_id, score) columns per query, breaking ties by smaller id."""
    candidates = candidates[
        :, np.lexsort((candidates[1], -candidates[2], candidates[0]))
    ]
    return candidates[
        :,
        np.arange(candidates.shape[1]) - np.searchsorted(candidates[0], candidates[0])
        < k,
    ]


def _search(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    annulus_vectors: int,
    nearest_only: bool,
) -> DataFrame:
    pivots = index.directory.pivots

    def unpack_vectors(packed: pa.Scalar) -> np.ndarray:
        return _unpack_matrix(packed.as_py(), pivots.shape[1])

    def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                vec_ids, distances, query_ids, thresholds = (
                    row[name].values.to_numpy()
                    for name in ("vec_ids", "distances", "query_ids", "floors")
                )
                pivot = pivots[row["pivot"].as_py()]
                cell = Cell(pivot, vec_ids, distances, unpack_vectors(row["vectors"]))
                yield cell.search(
                    query_ids,
                    unpack_vectors(row["queries"]),
                    thresholds,
                    k,
                    annulus_vectors,
                )[0]

    blocks = _build_query_blocks(queries, index.directory, nearest_only)
    partitioned_blocks = blocks.repartition(
        get_shuffle_partitions(queries.sparkSession), "pivot", "part"
    )
    block_cell_pairs = partitioned_blocks.join(
        index.cells.hint("merge"), ["pivot", "part"]
    )
    candidates = block_cell_pairs.mapInArrow(
        search_cells, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


@stores_only_its_result
def highest_products(
    queries: DataFrame, index: PivotIndex, k: int, annulus_vectors: int = 256
) -> DataFrame:
    """Return the top ``k`` indexed vectors by inner product for each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. ``queries``
    follows the input schema and rules of ``build_index``. A query never matches the vector with its
    own id, and matches all others if there are fewer than ``k``. Ties are broken by smaller id.
    Scores are exact; a vector whose squared norm exceeds 63 bits raises an error. The result is
    empty if the index or ``queries`` is empty.
    """
    queries = materialize(_filter_valid_vectors(queries).distinct())
    no_threshold = lit(int(_NO_SCORE))
    initial_matches = _search(
        index, queries.withColumn("floor", no_threshold), k, annulus_vectors, True
    )
    thresholds = initial_matches.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), "score"
    )
    queries_with_thresholds = queries.join(thresholds, "vec_id", "left").select(
        "vec_id", "vector", coalesce("score", no_threshold).alias("floor")
    )
    return _search(
        index, materialize(queries_with_thresholds), k, annulus_vectors, False
    )
