import math

import numpy as np

from orderloom.llm import queries, top_k
from tests.llm import brute_force
from tests.llm.corpora import duplicate_rows, with_conflicting_columns
from tests.support import assert_rows_equal


def table(spark, vectors):
    vectors_df = spark.createDataFrame(
        list(vectors.items()), "vec_id long, vector array<long>"
    )
    return with_conflicting_columns(vectors_df)


def test_sample_matches_brute_force(spark, sample):
    rows = queries.read_table(spark, sample, "embeddings").collect()
    vectors = {row.vec_id: [math.floor(64 * x) for x in row.embedding] for row in rows}
    expected = brute_force.top_k_by_dot_product(
        vectors, [n for n in vectors if n % 20 == 0], 20
    )
    assert_rows_equal(queries.nearest_embeddings(spark, sample), expected)


def test_matches_brute_force_with_clusters_ties_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.integers(-60, 60, (6, 4))[rng.integers(6, size=600)]
    points += rng.integers(-3, 4, points.shape)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), -100))
    vectors |= {
        700: [],
        707: [5],
        714: [0] * 4,
        721: [2**31 - 1, 1],
        728: [2**31 - 3, 2**31 - 1],
    }
    vectors_df = duplicate_rows(
        table(spark, vectors | {735: None, 742: [1, None], None: [9, 9]})
    )
    index = top_k.build_index(vectors_df, n_pivots=8, max_sample=100, cell_vectors=50)
    result_df = top_k.highest_products(
        vectors_df.filter("vec_id % 7 = 0"), index, 5, annulus_vectors=8
    )
    assert_rows_equal(
        result_df,
        brute_force.top_k_by_dot_product(
            vectors, [n for n in vectors if n % 7 == 0], 5
        ),
    )


def test_score_bounds_terminate_search_early():
    angles = np.linspace(0, np.pi, 2000)
    points = np.rint(1000 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(
        np.int64
    )
    distances = np.linalg.norm(points - points[0], axis=1)
    order = np.argsort(distances)
    cell = top_k.Cell(points[0], order, distances[order], points[order])
    actual, n_scored = cell.search(
        np.array([500]), points[500:501], np.array([-(2**63)]), 3, 20
    )
    expected = brute_force.top_k_by_dot_product(
        dict(enumerate(points.tolist())), [500], 3
    )
    assert (
        actual["vec_id"].to_pylist() == [row[2] for row in expected] and n_scored <= 200
    )


def test_skips_invalid_embeddings_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    rows = [(0, [0.5, -0.01]), (1, [1.0, 1.0]), (20, None), (40, [math.nan, 0.0])]
    rows += [(60, [0.0, -math.inf]), (80, [None, 1.0])]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_rows_equal(
        queries.nearest_embeddings(spark, str(tmp_path)), [(0, 1, 1, 32 * 64 - 64)]
    )


def test_empty_index_or_query_set_returns_no_rows(spark):
    empty_df = table(spark, {})
    single_vector_df = table(spark, {1: [1, 2]})
    assert top_k.highest_products(
        single_vector_df, top_k.build_index(empty_df), 3
    ).isEmpty()
    assert top_k.highest_products(
        empty_df, top_k.build_index(single_vector_df), 3
    ).isEmpty()
