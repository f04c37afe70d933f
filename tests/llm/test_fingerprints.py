from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from orderloom.llm import fingerprints
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    assign_doc_ids,
    generate_text,
)


def phrase_names(text: str) -> set[int]:
    levels = fingerprints.parse([text])
    return {
        name
        for level in levels
        if level.number >= fingerprints.SKETCH_LEVEL
        for name in level.name
    }


def compute_similarities(spark, pairs):
    rows = [
        (index, *fingerprints.compute_fingerprints(pair))
        for index, pair in enumerate(pairs)
    ]
    df = spark.createDataFrame(rows, "n int, one string, other string").orderBy("n")
    return [
        row[0]
        for row in df.select(fingerprints.estimate_jaccard(df.one, df.other)).collect()
    ]


def test_fingerprint_depends_only_on_full_text(spark):
    long_text = generate_text(1, 60_000)
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            "a" * 5001,
            long_text,
            long_text + "!",
            "ab",
            "ba",
        ]
    )
    rows = fingerprints.with_fingerprint(make_documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert all(
        [row.fingerprint] == fingerprints.compute_fingerprints([row.text or ""])
        for row in rows
    )
    assert len({row.fingerprint for row in rows}) == len(
        {row.text or "" for row in rows}
    )


@pytest.mark.parametrize("shift", [1, 2, 3, 17, 1000])
def test_interior_phrases_are_shift_invariant(shift):
    passage = generate_text(2, 2000)
    shifted_text = (
        "q" * (shift % 2)
        + generate_text(3, 999, "south")[:shift]
        + passage
        + generate_text(4, 50, "south")
    )
    for original_level, shifted_level in zip(
        fingerprints.parse([passage]), fingerprints.parse([shifted_text])
    ):
        assert len(set(original_level.name) - set(shifted_level.name)) <= 12


def test_phrases_cover_text_exactly_without_name_collisions(spark):
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 300),
            generate_text(2, 7) + generate_text(1, 300),
        ]
    )
    phrases_by_level = defaultdict(list)
    phrases_by_name = defaultdict(set)
    for row in sorted(
        fingerprints.extract_phrases(
            make_documents(spark, texts), min_level=1
        ).collect()
    ):
        phrases_by_level[row.doc_id, row.level].append(
            texts[row.doc_id][row.start : row.end]
        )
        phrases_by_name[row.name].add(phrases_by_level[row.doc_id, row.level][-1])
    assert {doc_id for doc_id, _ in phrases_by_level} == {
        doc_id for doc_id in texts if texts[doc_id]
    }
    assert all(len(phrases) == 1 for phrases in phrases_by_name.values())
    for (doc_id, level), parts in phrases_by_level.items():
        assert "".join(parts) == texts[doc_id]
        assert level == 1 or 2 * len(parts) <= len(phrases_by_level[doc_id, level - 1])


def test_estimate_jaccard_approximates_exact_phrase_similarity(spark):
    text = generate_text(1, 1000)
    other_text = generate_text(2, 1000, "south")
    pairs = [
        (text, text[:offset] + other_text[offset:]) for offset in (0, 1500, 3000, 5500)
    ]
    pairs.append((text[:90], text[:60] + other_text[:30]))
    exact = [
        len(a & b) / len(a | b) for a, b in (map(phrase_names, pair) for pair in pairs)
    ]
    estimated = compute_similarities(spark, pairs)
    assert estimated == pytest.approx(exact, abs=0.15) and estimated[
        -1
    ] == pytest.approx(exact[-1])
    assert compute_similarities(
        spark, [(text, text), ("", ""), ("", text), ("a", "b")]
    ) == [1, 1, 0, 0]


def test_empty_input_returns_empty_output(spark):
    empty_docs = make_documents(spark, {})
    assert (
        fingerprints.with_fingerprint(empty_docs)
        .filter(length("fingerprint") > 0)
        .isEmpty()
    )
    assert fingerprints.extract_phrases(empty_docs).isEmpty()
