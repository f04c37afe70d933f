import random

import pytest

from orderloom.llm import jaccard_join, queries
from orderloom.llm.components import connected_components
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    assign_doc_ids,
    generate_text,
    duplicate_rows,
)
from tests.support import assert_rows_equal


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (1, 0.9), (0.01, 0.9)]
)
def test_chooses_minimum_bands_for_target_recall(threshold, recall):
    bands, rows = jaccard_join.choose_bands(threshold, recall)
    assert (
        (1 - threshold**rows) ** bands
        <= 1 - recall
        < (1 - threshold**rows) ** (bands - 1)
    )


def test_sample_clusters_match_brute_force(spark, sample, sample_texts):
    actual = queries.near_duplicate_classes(spark, sample)
    assert_rows_equal(actual, brute_force.find_similarity_clusters(sample_texts))


def test_multi_cell_cluster_chain_and_edge_cases_match_brute_force(spark):
    base_text = generate_text(1, 200)
    words = generate_text(2, 900).split()
    variants = [apply_random_edits(base_text, seed, seed % 6) for seed in range(240)]
    chain = [" ".join(words[start : start + 200]) for start in range(0, 700, 15)]
    random.Random(1).shuffle(chain)
    long_text = generate_text(3, 40_000)
    texts = assign_doc_ids(
        [
            *variants,
            *chain,
            *EDGE_CASE_TEXTS,
            "X",
            base_text.upper(),
            long_text,
            apply_random_edits(long_text, 0, 50),
        ]
    )
    docs = make_documents(spark, texts)
    expected = brute_force.find_similarity_clusters(texts)
    assert_rows_equal(
        jaccard_join.similarity_classes(docs, cell_ngrams=2**14), expected
    )
    clusters = jaccard_join.similarity_classes(
        docs, cell_ngrams=2**14, count_links=False
    )
    assert_rows_equal(clusters, [row[:2] for row in expected])


def test_clustering_without_link_counts_assigns_each_near_duplicate_to_one_tile(
    spark, monkeypatch
):
    tile_counts = []
    original_verify = jaccard_join._verified

    def verify_spy(docs, assignments, *args):
        tile_counts.extend(len(row.partners) for row in assignments.collect())
        return original_verify(docs, assignments, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    docs = make_documents(
        spark,
        {
            seed: apply_random_edits(generate_text(1, 300), seed, 1)
            for seed in range(300)
        },
    )
    deduplicated = jaccard_join.drop_near_duplicates(docs, cell_ngrams=2**14)
    assert [row.doc_id for row in deduplicated.collect()] == [0] and sum(
        tile_counts
    ) <= 310


def test_deduplicates_pair_at_threshold_and_keeps_lowest_id_unchanged(spark):
    words = [f"w{n}" for n in range(104)]
    docs = make_documents(
        spark, {5: " ".join(words), 3: " ".join(words[:84]), 4: " ".join(words[21:])}
    )
    deduplicated = jaccard_join.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(deduplicated, docs.filter("doc_id < 5").collect())


def test_duplicate_rows_are_linked_and_deduplicated(spark):
    docs = duplicate_rows(
        make_documents(
            spark,
            {
                1: generate_text(1, 200),
                2: generate_text(1, 201),
                3: "other",
                None: "other",
            },
        )
    )
    assert_rows_equal(
        jaccard_join.similarity_classes(docs), [(1, 1, 3), (2, 1, 3), (3, 3, 1)] * 2
    )
    deduplicated = jaccard_join.drop_near_duplicates(docs)
    assert_rows_equal(deduplicated.select("doc_id"), [(1,), (3,), (None,), (None,)])


def test_handles_input_without_similar_pairs(spark):
    assert jaccard_join.similarity_classes(make_documents(spark, {})).isEmpty()
    unmatched_docs = make_documents(spark, {1: "one", None: "one", 2: "two"})
    assert_rows_equal(
        jaccard_join.similarity_classes(unmatched_docs), [(1, 1, 0), (2, 2, 0)]
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((250, leaf) for leaf in range(200, 300)),
        (7, 7),
        (500, 500),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert_rows_equal(
        actual,
        [(node, node // 100 * 100) for node in [*range(1, 100), *range(201, 300)]],
    )
