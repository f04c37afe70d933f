"""Preprocess raw documents into packed training sequences.

Each stage reads the previous stage's output, and all but the last preserve their input columns,
regardless of name. Texts are never truncated, and empty input produces empty output. Rows with a
null ``doc_id`` are never treated as duplicates, but are excluded from packing.

    spark-submit --py-files orderloom.zip corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from orderloom.llm import jaccard_join, language_id, packing, repeated_text, secret_scan
from orderloom.llm.queries import (
    BYTE_PAIR_VOCABULARY,
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    read_table,
)
from orderloom.llm.tokens import vocabulary_path
from orderloom.session import build_session, configure_shuffle_partitions
from orderloom.sources.files import join_path, get_size_in_bytes
from orderloom.sources.outputs import Outputs
from orderloom.sources.scratch import scratch_scope


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` if present. Rows with null text keep their existing value."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a classifier on the labelled languages and drop documents that match none of them.

    Texts that are null or have no letters are also dropped. With no labels, only those are dropped.
    """
    classified_df = language_id.with_language(
        docs.select(struct("*").alias("row"), "text"), language_id.fit(docs)
    )
    return classified_df.filter(~col("rejected")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ``doc_id`` per group.

    Null and blank texts are treated as duplicates of each other.
    """
    return jaccard_join.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 100-byte substring and drop documents left empty.

    Null and short texts are unchanged, and copies of the same row are not matched to each other.
    """
    return _update_char_counts(repeated_text.remove_repeats(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder. No rows are dropped, and clean documents are unchanged."""
    return _update_char_counts(secret_scan.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a sequence.

    Null or empty text yields one piece containing the end token ID. Other columns are dropped.
    """
    vocab_path = vocabulary_path(BYTE_PAIR_VOCABULARY)
    pieces_df = packing.tokenize_into_pieces(
        docs, vocab_path, SEQUENCE_END_ID, SEQUENCE_TOKENS
    )
    return packing.pack(pieces_df, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result under its stage name."""
    outputs = Outputs.at(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = outputs.write(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="where each stage stores its result")
    args = parser.parse_args()
    spark = build_session()
    configure_shuffle_partitions(
        spark, get_size_in_bytes(spark, join_path(args.data_dir, "documents.parquet"))
    )
    packed_df = run(spark, args.data_dir, args.output_dir)
    n_sequences, lower_bound = packing.get_packing_bounds(packed_df, SEQUENCE_TOKENS)
    print(f"{n_sequences} sequences; no packing has fewer than {lower_bound}")


if __name__ == "__main__":
    main()
