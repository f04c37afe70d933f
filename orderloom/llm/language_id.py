"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a unit TF-IDF vector of hashed character n-grams. Spherical k-means fits
a few centroids per language, so one label can cover several scripts or genres. A text is assigned
the language of the centroid with the highest cosine similarity. The prediction is rejected if that
similarity is far below the typical value for texts of the same language and length.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    create_map,
    explode,
    lit,
    posexplode,
    row_number,
    xxhash64,
)

from orderloom.llm.arrays import list_view, splitmix64, split_batches
from orderloom.llm.executors import ship_library
from orderloom.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
N_FEATURES = 2**16
MAX_NGRAM_LENGTH = 3
# Each centroid takes 256 KB, so this bounds the size of the broadcast model.
MAX_CENTROIDS = 1024
_DOCUMENTS_PER_CENTROID = 10
_KMEANS_ITERATIONS = 10
_EXCERPT_NGRAMS = 4 ** np.arange(1, 10)
# 32 MinHash bands of 4 rows: texts with Jaccard similarity 0.6 share a bucket with 99% probability.
_BANDS = 32
_PERMUTATIONS = (
    splitmix64(np.arange(1, 4 * _BANDS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SHINGLE_LENGTH = 10
_SHINGLES_PER_STEP = 2**10

SparseVector = tuple[np.ndarray, np.ndarray]


@cache
def _letter_mask() -> np.ndarray:
    return np.strings.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def _normalize_code_points(text: str | None) -> np.ndarray:
    """Return the lowercased letters as code points, with one space around and between words."""
    code_points = np.frombuffer(
        f" {text or ''} ".lower().encode("utf-32-le"), np.uint32
    )
    is_letter = _letter_mask()[code_points]
    if not is_letter.any():
        return code_points[:0]
    keep_mask = is_letter | np.append(True, is_letter[:-1])
    return np.where(is_letter, code_points, np.uint32(ord(" ")))[keep_mask]


def ngram_counts(text: str | None) -> SparseVector:
    """Return hashed n-gram features and their counts, both empty if the text has no letters.

    The text is lowercased, and each run of non-letters is collapsed to a single space.
    """
    code_points = _normalize_code_points(text)
    if not len(code_points):
        return np.empty(0, np.int32), np.empty(0, np.int32)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    features = []
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[shift:]) * np.uint32(
            0x9E3779B1
        )
        features.append(hashes >> 16)
    features, counts = np.unique(np.concatenate(features), return_counts=True)
    return features.astype(np.int32), counts.astype(np.int32)


def _tfidf_vector(count_vector: SparseVector, idf: np.ndarray) -> SparseVector:
    features, counts = count_vector
    weights = (1 + np.log(counts)) * idf[features]
    return features, weights / (np.linalg.norm(weights) or 1)


def _cosine_similarities(vector: SparseVector, centroids: np.ndarray) -> np.ndarray:
    features, weights = vector
    return weights @ centroids.take(features, axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    Each centroid has one column in ``centroids`` and one entry in each of the last three fields.
    ``usual_cosines`` holds the median similarities of texts in that language with ``usual_sizes``
    distinct n-grams.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    usual_sizes: list[list[float]]
    usual_cosines: list[list[float]]

    def classify(
        self, text: str | None, min_similarity_ratio: float
    ) -> tuple[str, float, bool]:
        count_vector = ngram_counts(text)
        size = len(count_vector[0])
        if not size or not self.languages:
            return UNDETERMINED, 0.0, not size
        similarities = _cosine_similarities(
            _tfidf_vector(count_vector, self.idf), self.centroids
        )
        nearest = int(similarities.argmax())
        score = min(float(similarities[nearest]), 1.0)
        expected_score = np.interp(
            size, self.usual_sizes[nearest], self.usual_cosines[nearest]
        )
        return (
            self.languages[nearest],
            score,
            bool(score < min_similarity_ratio * expected_score),
        )


def _normalized_centroid(vectors: list[SparseVector]) -> np.ndarray:
    features, weights = map(np.concatenate, zip(*vectors))
    total = np.bincount(features, weights, N_FEATURES)
    return (total / np.linalg.norm(total)).astype(np.float32)


def _spherical_kmeans(vectors: list[SparseVector], k: int) -> np.ndarray:
    """Run spherical k-means with farthest-first initialization and return centroids as columns."""
    centroids = _normalized_centroid(vectors)[:, None]
    for _ in range(k - 1):
        farthest = min(
            vectors, key=lambda vector: _cosine_similarities(vector, centroids).max()
        )
        centroids = np.column_stack([centroids, _normalized_centroid([farthest])])
    for _ in range(_KMEANS_ITERATIONS):
        clusters: dict[int, list[SparseVector]] = {}
        for vector in vectors:
            clusters.setdefault(
                int(_cosine_similarities(vector, centroids).argmax()), []
            ).append(vector)
        centroids = np.column_stack(
            [_normalized_centroid(members) for members in clusters.values()]
        )
    return centroids


def _calibrate_similarity(
    count_vectors: list[SparseVector], idf: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the median feature count and cosine similarity for n-gram samples of increasing size.

    Calibrating by length is necessary because short texts score low against every centroid.
    """
    rng = np.random.default_rng(0)

    def score_sample(
        features: np.ndarray, counts: np.ndarray, sample_size: int
    ) -> tuple[int, float]:
        sampled_counts = rng.binomial(counts, min(1, sample_size / counts.sum()))
        vector = _tfidf_vector(
            (features[sampled_counts > 0], sampled_counts[sampled_counts > 0]), idf
        )
        return len(vector[0]), _cosine_similarities(vector, centroids).max()

    medians = np.median(
        [[score_sample(*vec, n) for vec in count_vectors] for n in _EXCERPT_NGRAMS],
        axis=1,
    )
    return np.maximum.accumulate(medians[:, 0]), medians[:, 1]


def _lsh_buckets(text: str | None) -> np.ndarray:
    """Return the MinHash band hashes of the normalized text, empty if it has no letters."""
    code_points = _normalize_code_points(text)
    if not len(code_points):
        return np.empty(0, np.int64)
    length = min(_SHINGLE_LENGTH, len(code_points))
    shingles = np.zeros(len(code_points) - length + 1, np.uint64)
    for shift in range(length):
        shingles = (
            shingles * np.uint64(0x9E3779B97F4A7C15)
            + code_points[shift : shift + len(shingles)]
        )
    shingles = splitmix64(shingles).astype(np.uint32)
    minhashes = np.uint32(2**32 - 1)
    for start in range(0, len(shingles), _SHINGLES_PER_STEP):
        permuted = _PERMUTATIONS[:, None] * shingles[start : start + _SHINGLES_PER_STEP]
        minhashes = np.minimum(minhashes, permuted.min(axis=1))
    salted = splitmix64(_PERMUTATIONS.astype(np.uint64) << 32 | minhashes)
    return salted.reshape(_BANDS, -1).sum(axis=1).view(np.int64)


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Drop near-duplicates per language and return the remaining ``lang`` and ``lot`` (text hash).

    A text is kept if it has the minimum hash in all of its LSH buckets. Map-side aggregation prevents
    heavily duplicated texts from overloading a single task.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", 2**20):
            buckets = pa.array(
                map(_lsh_buckets, batch["text"].to_pylist()), pa.list_(pa.int64())
            )
            yield pa.record_batch(
                {"lang": batch["lang"], "lot": batch["lot"], "buckets": buckets}
            )

    return (
        texts.mapInArrow(hash_batches, "lang string, lot long, buckets array<long>")
        .select("lang", "lot", posexplode("buckets").alias("band", "bucket"))
        .groupBy("lang", "band", "bucket")
        .agg(F.min("lot").alias("lot"))
        .groupBy("lang", "lot")
        .count()
        .filter(col("count") == _BANDS)
        .drop("count")
    )


def _sample_distinct_texts(
    labelled: DataFrame, doc_counts: dict[str, int], max_per_language: int
) -> DataFrame:
    """Sample up to ``max_per_language`` deduplicated texts per language, ranked by hash in ``place``.

    Only a text with a smaller hash (``lot``) can mark another as a duplicate, so texts above the
    cutoff need no LSH buckets. The sampling fraction grows until it yields enough distinct texts or
    covers the whole language.
    """
    target_size = 2 * max_per_language + 20
    fractions = {lang: target_size / n_docs for lang, n_docs in doc_counts.items()}
    deduplicated = labelled.select("lang", "lot").limit(0)
    while fractions:
        fraction = create_map(*[lit(x) for pair in fractions.items() for x in pair])[
            col("lang")
        ]
        sample = materialize(
            _deduplicate_texts(labelled.filter(col("lot") / 2.0**64 + 0.5 <= fraction))
        )
        deduplicated = deduplicated.union(sample)
        sample_counts = Counter(dict(sample.groupBy("lang").count().collect()))
        fractions = {
            lang: prev_fraction * target_size / max(sample_counts[lang], 1)
            for lang, prev_fraction in fractions.items()
            if prev_fraction < 1 and sample_counts[lang] < max_per_language
        }
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    return (
        deduplicated.distinct()
        .withColumn("place", rank)
        .filter(col("place") <= max_per_language)
    )


def _build_training_sample(
    docs: DataFrame, max_per_language: int, max_languages: int
) -> DataFrame:
    """Return n-gram counts for a hash-based sample of each language's deduplicated texts."""
    labelled = docs.select("lang", "text", xxhash64("text").alias("lot")).dropna(
        subset="lang"
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"lang has more than the {max_languages} values that a model can hold"
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", 2**20):
            features, counts = zip(*map(ngram_counts, batch["text"].to_pylist()))
            columns = [
                batch["lang"],
                batch["place"],
                pa.array(features),
                pa.array(counts),
            ]
            yield pa.record_batch(columns, ["lang", "place", "features", "counts"])

    return (
        labelled.join(
            broadcast(_sample_distinct_texts(labelled, doc_counts, max_per_language)),
            ["lang", "lot"],
        )
        .select("lang", "place", "text")
        .dropDuplicates(["lang", "place"])
        .mapInArrow(
            count_ngrams,
            "lang string, place int, features array<int>, counts array<int>",
        )
    )


def fit(
    docs: DataFrame,
    centroids_per_language: int = 4,
    max_documents_per_language: int = 1000,
) -> LanguageModel:
    """Fit a language identification model on ``docs`` (``text``, ``lang``).

    Training uses at most ``max_documents_per_language`` full texts per language, sampled by text
    hash. Duplicates and near-duplicates count once, so no single text can dominate its language.
    Rows with a null label or no letters are skipped; if none remain, the model has no languages.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    with scratch_scope(spark):
        max_languages = MAX_CENTROIDS // centroids_per_language
        sample = materialize(
            _build_training_sample(docs, max_documents_per_language, max_languages)
        )
        feature_counts = (
            sample.select(explode("features").alias("id"))
            .groupBy("id")
            .count()
            .toArrow()
        )
        doc_freq = np.bincount(
            feature_counts["id"].to_numpy(),
            feature_counts["count"].to_numpy(),
            N_FEATURES,
        )
        idf = 1 + np.log((1 + sample.count()) / (1 + doc_freq))

        def fit_centroids(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("place")
            (features, offsets), (counts, _) = map(
                list_view, (rows["features"], rows["counts"])
            )
            count_vectors = list(
                zip(np.split(features, offsets[1:-1]), np.split(counts, offsets[1:-1]))
            )
            k = min(
                centroids_per_language,
                1 + len(count_vectors) // _DOCUMENTS_PER_CENTROID,
            )
            centroids = _spherical_kmeans(
                [_tfidf_vector(vec, idf) for vec in count_vectors], k
            )
            sizes, similarities = _calibrate_similarity(count_vectors, idf, centroids)
            metadata = {
                "lang": rows["lang"][0].as_py(),
                "sizes": sizes,
                "cosines": similarities,
            }
            return pa.Table.from_pylist(
                [metadata | {"centroid": centroid} for centroid in centroids.T]
            )

        schema = "lang string, sizes array<double>, cosines array<double>, centroid array<float>"
        centroid_table = (
            sample.groupBy("lang")
            .applyInArrow(fit_centroids, schema)
            .toArrow()
            .sort_by("lang")
        )
    centroids = (
        list_view(centroid_table["centroid"])[0].reshape(-1, N_FEATURES).T.copy()
    )
    metadata_columns = [
        centroid_table[name].to_pylist() for name in ("lang", "sizes", "cosines")
    ]
    return LanguageModel(idf, centroids, *metadata_columns)


def with_language(
    docs: DataFrame, model: LanguageModel, min_similarity_ratio: float = 0.5
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` using ``text``.

    A text is rejected if its score is below ``min_similarity_ratio`` times the expected score;
    ``lang_pred`` still holds the nearest language, with ties broken by name. Null texts and texts
    without letters are labelled ``und``, score 0 and are rejected. A model with no languages also
    labels all other texts ``und``, but does not reject them. Texts are never truncated, and each row
    is classified independently, including duplicates.
    """
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    fields = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
    )

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def classify(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                broadcast_model.value.classify(x.as_py(), min_similarity_ratio)
                for x in texts
            ],
            fields,
        )

    prediction = classify("text")
    return docs.withColumns({field.name: prediction[field.name] for field in fields})
