"""Corpus jobs with their production settings. Each takes a Spark session and a data directory.

The directory contains ``documents.parquet``, ``pages.parquet`` and ``embeddings.parquet``.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from orderloom.llm import (
    arrays,
    jaccard_join,
    language_id,
    packing,
    piece_coding,
    repeated_text,
    token_records,
    top_k,
    warc,
)
from orderloom.llm.tokens import vocabulary_path
from orderloom.sources.files import join_path
from orderloom.sources.scratch import create_scratch_folder

BYTE_PAIR_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit(docs.filter(~is_held_out))
    return language_id.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join.similarity_classes(read_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's duplicate spans of 100 bytes or more and hash the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text = col("text")
    repeats = col("repeats")
    zero = lit(0).cast("long")
    return repeated_text.with_repeats(docs).select(
        "doc_id",
        coalesce(octet_length(text), zero).alias("n_bytes"),
        aggregate(
            repeats, zero, lambda acc, span: acc + span["end"] - span["start"]
        ).alias("n_removed"),
        size(repeats).cast("long").alias("n_spans"),
        sha2(repeated_text.remove_byte_spans(text, repeats), 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the page inventory."""
    archive_dir = output_dir or create_scratch_folder(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.page_inventory(warc.read_archives(spark, archive_dir))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of every document piece in training sequences of 1,024 tokens."""
    pieces = packing.tokenize_into_pieces(
        read_table(spark, data_dir, "documents"),
        vocabulary_path(BYTE_PAIR_VOCABULARY, tokenizer_dir),
        SEQUENCE_END_ID,
        SEQUENCE_TOKENS,
        with_ids=False,
    )
    return packing.pack(pieces, SEQUENCE_TOKENS)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours, by quantised dot product, of every ``query_stride``-th id."""
    quantised = transform(
        col("embedding").cast("array<double>"),
        lambda x: when(F.abs(x) < float("inf"), floor(64 * x)),
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantised.alias("vector")
    )
    queries = vectors.filter(col("vec_id") % query_stride == 0)
    return top_k.highest_products(queries, top_k.build_index(vectors), k)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to record files, then read back counts and checksums."""

    @arrow_udf("n_tokens long, ids_crc32 long")
    def summarize_ids(id_lists: pa.Array) -> pa.Array:
        ids, offsets = arrays.list_view(id_lists)
        checksums = [zlib.crc32(part) for part in np.split(ids, offsets[1:-1])]
        return pa.StructArray.from_arrays(
            [np.diff(offsets), checksums], ["n_tokens", "ids_crc32"]
        )

    records_dir = output_dir or create_scratch_folder(spark)
    tokenizer_path = vocabulary_path(BYTE_PAIR_VOCABULARY, tokenizer_dir)
    token_records.write_records(
        read_table(spark, data_dir, "documents"), records_dir, tokenizer_path, 0
    )
    records = token_records.read_records(spark, records_dir)
    return records.select("doc_id", "start", summarize_ids("ids").alias("read")).select(
        "doc_id", "start", "read.*"
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_path = vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return piece_coding.with_piece_ids(docs, model_path).select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )
