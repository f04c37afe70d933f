import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from orderloom.llm import language_id, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def training(spark):
    """Training data in which one label spans two scripts and some rows lack letters or a label."""
    styles = [("north", "nn"), ("south", "ss"), ("east", "ss")]
    rows = [
        (n, generate_text(n, 150, styles[n % 3][0]), styles[n % 3][1])
        for n in range(150)
    ]
    rows += [
        (200, None, "xx"),
        (201, "123", "xx"),
        (202, generate_text(1, 99, "west"), None),
    ]
    return with_conflicting_columns(spark.createDataFrame(rows, LABELLED_SCHEMA))


@pytest.fixture(scope="module")
def model(training):
    return language_id.fit(training)


def collect_predictions(spark, model, texts):
    predictions_df = language_id.with_language(
        make_documents(spark, dict(enumerate(texts))), model
    )
    return (
        predictions_df.orderBy("doc_id")
        .select("lang_pred", "rejected", "score")
        .collect()
    )


def test_held_out_documents_are_classified_correctly_and_accepted(spark, sample):
    labels_df = queries.read_table(spark, sample, "documents").select("doc_id", "lang")
    predictions = (
        queries.document_languages(spark, sample).join(labels_df, "doc_id").toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == labels_df.count()
        and 0.25 < len(held_out) / len(predictions) < 0.4
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.99
    assert held_out.rejected.mean() <= 0.01 and predictions.score.between(0, 1).all()


def test_multi_script_label_has_centroids_for_each_script(spark, model):
    predictions = collect_predictions(
        spark,
        model,
        [generate_text(999, 300, style) for style in ("south", "east", "north")],
    )
    assert [row[:2] for row in predictions] == [
        ("ss", False),
        ("ss", False),
        ("nn", False),
    ]
    assert min(row.score for row in predictions) > 0.9


def test_rejects_unknown_languages_but_accepts_short_and_long_known_texts(spark, model):
    texts = [
        generate_text(5, 200, "west"),
        "why jump over the hedge " * 9,
        generate_text(5, 3),
        generate_text(5, 10**5),
    ]
    predictions = collect_predictions(spark, model, texts)
    assert [row.rejected for row in predictions] == [True, True, False, False]
    assert {row.lang_pred for row in predictions} <= {"nn", "ss"}


def test_only_texts_without_letters_are_undetermined(spark, model):
    for text, row in zip(
        EDGE_CASE_TEXTS, collect_predictions(spark, model, EDGE_CASE_TEXTS)
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            row.lang_pred in ("nn", "ss")
            if has_letter
            else tuple(row) == ("und", True, 0.0)
        )


def test_capped_training_sample_is_independent_of_partitioning(training):
    single_partition_model, multi_partition_model = (
        language_id.fit(training.repartition(n), max_documents_per_language=9)
        for n in (1, 5)
    )
    assert single_partition_model.languages == ["nn", "ss"] and np.array_equal(
        single_partition_model.centroids, multi_partition_model.centroids
    )


@pytest.mark.parametrize(
    "ending",
    [lambda n: "", lambda n: f" {n}", lambda n: " " + generate_text(n, 2)],
    ids=["exact", "numbered", "reworded"],
)
def test_retains_clean_documents_when_a_third_of_rows_are_duplicates(
    spark, sample, ending
):
    def get_retained_ids(df):
        retained_df = corpus_pipeline.keep_known_languages(spark, df, sample)
        return {row.doc_id for row in retained_df.select("doc_id").collect()}

    docs_df = queries.read_table(spark, sample, "documents").select(
        "doc_id", "text", "lang"
    )
    source = (
        docs_df.where("lang = 'de' AND length(text) > 1000").orderBy("doc_id").first()
    )
    excerpt = " ".join(source.text.split()[40:52])
    duplicates = [
        (-1 - n, excerpt + ending(n), "de") for n in range(docs_df.count() // 2)
    ]
    dropped_ids = get_retained_ids(docs_df) - get_retained_ids(
        docs_df.union(spark.createDataFrame(duplicates, LABELLED_SCHEMA))
    )
    assert len(dropped_ids) == 0


@pytest.mark.parametrize("per_language, expected", [(20, 20), (100, 31)])
def test_near_duplicates_count_once_toward_training_sample_limit(
    spark, per_language, expected
):
    texts = [generate_text(n, 60) for n in range(30)]
    texts += [f"{generate_text(99, 60)} {generate_text(n, 2)}" for n in range(2000)]
    docs_df = spark.createDataFrame(
        [(n, text, "nn") for n, text in enumerate(texts)], LABELLED_SCHEMA
    )
    assert (
        language_id._build_training_sample(docs_df, per_language, 1).count() == expected
    )


def test_similarity_calibration_uses_entire_sample():
    texts = [generate_text(0, 50, "west")] * 100 + [generate_text(0, 50)] * 200
    ngram_counts = list(map(language_id.ngram_counts, texts))
    idf = np.ones(language_id.N_FEATURES)
    centroids = language_id._spherical_kmeans(
        [language_id._tfidf_vector(ngram_counts[-1], idf)], 1
    )
    _, cosines = language_id._calibrate_similarity(ngram_counts, idf, centroids)
    assert cosines[-1] == pytest.approx(1)


def test_language_ties_are_broken_alphabetically(spark):
    tied_df = spark.createDataFrame(
        [(1, "same text", "zz"), (2, "same text", "aa")], LABELLED_SCHEMA
    )
    assert (
        collect_predictions(spark, language_id.fit(tied_df), ["same text"])[0].lang_pred
        == "aa"
    )


def test_empty_model_rejects_only_texts_without_letters(spark, training):
    model = language_id.fit(training.where(lit(False)))
    predictions = collect_predictions(spark, model, ["word", None])
    assert [tuple(row) for row in predictions] == [
        ("und", False, 0.0),
        ("und", True, 0.0),
    ]
    assert collect_predictions(spark, model, []) == []
