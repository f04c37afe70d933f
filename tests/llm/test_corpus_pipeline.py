import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run(spark, data_dir, rows):
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    return corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/stages")


def test_each_stage_handles_its_cases_and_preserves_clean_documents(
    spark, tmp_path, byte_pairs
):
    clean_texts = {
        doc_id: generate_text(doc_id, 200, ("north", "south")[doc_id % 2])
        for doc_id in range(40)
    }
    clean_texts[40] = generate_text(40, 30_000)
    repeated_span = clean_texts[2][100:500]
    unique_text = generate_text(50, 150)
    prefix = generate_text(51, 150)
    unlabelled_texts = {
        41: None,
        42: "",
        43: generate_text(43, 200, "west"),
        44: clean_texts[0],
        45: clean_texts[1] + " la",
        46: f"{unique_text}<{repeated_span}>",
        47: repeated_span,
        48: f"{prefix} password=madeup99 ka",  # fake credential
    }
    rows = [
        (doc_id, text, "ns"[doc_id % 2], "web", len(text))
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (doc_id, text, None, None, None) for doc_id, text in unlabelled_texts.items()
    ]
    packed = run(spark, tmp_path, rows + rows[:3])

    stages = [
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    source = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert all(stage.dtypes == source.dtypes for stage in stages[:-1])
    remaining_ids = [
        {row.doc_id for row in stage.collect()} - set(clean_texts) for stage in stages
    ]
    assert remaining_ids == [
        {44, 45, 46, 47, 48},
        {46, 47, 48},
        {46, 48},
        {46, 48},
        {46, 48},
    ]

    expected = clean_texts | {
        46: f"{unique_text}<>",
        48: f"{prefix} password=[REDACTED] ka",
    }
    final_rows = stages[-2].collect()
    assert sorted(row[:2] for row in final_rows) == sorted(expected.items())
    assert all(
        row.n_chars == len(row.text) and row.score == "extra" for row in final_rows
    )
    tokens_by_doc = {}
    for row in packed.orderBy("piece").collect():
        tokens_by_doc.setdefault(row.doc_id, []).extend(row.ids)
    assert tokens_by_doc == brute_force.tokenize_texts(expected, byte_pairs, 2)


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert run(spark, tmp_path, []).isEmpty()
