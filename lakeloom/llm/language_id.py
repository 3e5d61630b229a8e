"""Nearest-centroid language identification with multiple centroids per language.

Each text is a unit-length TF-IDF vector over its hashed byte n-grams. Spherical k-means (Dhillon and Modha, 2001) fits
several centroids per language, so different scripts or registers need not share one. A prediction is rejected if the
text is much further from its nearest centroid than that language's training samples are.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    count,
    when,
)

from lakeloom.frames import create_local_df
from lakeloom.llm.documents import (
    with_doc_key,
    null_to_empty,
    hash_to_uniform,
    with_results,
)

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

BUCKET_BITS = 16
NUM_BUCKETS = 1 << BUCKET_BITS
MAX_NGRAM_LENGTH = 4
# The 32-bit golden ratio constant for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
NON_LETTER_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte) in string.ascii_letters else 0x20
    for byte in range(256)
)
CHUNK_BYTES = 1 << 20

# Each centroid takes 256 KB on every executor.
MAX_CENTROIDS = 1024
# A language's rejection threshold is FLOOR_SHARE times the FLOOR_QUANTILE quantile of its samples' cosine similarities.
FLOOR_SHARE, FLOOR_QUANTILE = 0.5, 0.01

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageCentroids:
    """Fitted model: the IDF per bucket, plus a language and minimum cosine similarity per column of `centroids`."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: Sequence[str]
    floors: np.ndarray


def fit_language_centroids(
    docs: DataFrame, centroids_per_language: int = 4, samples_per_language: int = 1000
) -> LanguageCentroids:
    """Fit a model on the rows with a non-null `lang` and a `text` containing at least one letter.

    The IDF is computed over all such rows. Centroids are fitted on a hash-based sample of at most
    `samples_per_language` distinct texts per language.
    """
    labelled = docs.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    aggregations = count("*").alias("rows"), approx_count_distinct("text").alias(
        "texts"
    )
    language_stats = labelled.groupBy("lang").agg(*aggregations).take(MAX_CENTROIDS + 1)
    if len(language_stats) * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(f"these languages need more than {MAX_CENTROIDS} centroids")
    idf = (
        np.log(
            (1 + sum(stats.rows for stats in language_stats))
            / (1 + _compute_document_frequencies(labelled))
        ).astype(np.float32)
        + 1
    )

    sampling_rates = [
        (stats.lang, samples_per_language / stats.texts) for stats in language_stats
    ]
    sample = (
        labelled.join(
            broadcast(
                create_local_df(
                    docs.sparkSession, sampling_rates, "lang string, rate double"
                )
            ),
            "lang",
        )
        .withColumn("draw", hash_to_uniform("text"))
        .filter("draw < rate")
        .distinct()
    )

    def fit_group(group: pa.Table) -> pa.Table:
        texts = group.sort_by([("draw", "ascending"), ("text", "ascending")])["text"][
            :samples_per_language
        ]
        centroids, similarities = _fit_spherical_k_means(
            [_compute_tfidf_vector(text.as_py(), idf) for text in texts],
            centroids_per_language,
        )
        common_fields = {
            "lang": group["lang"][0].as_py(),
            "floor": FLOOR_SHARE * float(np.quantile(similarities, FLOOR_QUANTILE)),
        }
        return pa.Table.from_pylist(
            [common_fields | {"centroid": centroid} for centroid in centroids.T]
        )

    fitted = sample.groupBy("lang").applyInArrow(
        fit_group, "lang string, floor double, centroid array<float>"
    )
    fitted = fitted.toArrow().sort_by("lang")
    centroids = (
        fitted["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_BUCKETS)
        .T.copy()
    )
    return LanguageCentroids(
        idf, centroids, fitted["lang"].to_pylist(), fitted["floor"].to_numpy()
    )


def identify_languages(docs: DataFrame, model: LanguageCentroids) -> DataFrame:
    """Add the `nearest` language, the `cosine` similarity to its centroid, `rejected` and `language` to each row.

    `language` is the nearest language, or `und` if the similarity is below its threshold. Null texts, texts without
    letters, and all texts under an empty model are rejected with `nearest` set to `und` and `cosine` set to 0. Ties go
    to the language that sorts first. Results depend only on the text, so duplicate rows get the same result. An empty
    input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_predict_language(text.as_py(), **broadcast_model.value) for text in texts]
        )

    input_text = null_to_empty(
        when(col("row.text").rlike(LETTER_PATTERN), col("row.text"))
    )
    prediction = arrow_udf(
        predict_batch, "nearest string, cosine double, rejected boolean"
    )(input_text)
    return with_results(
        with_doc_key(docs).withColumn("found", prediction),
        nearest=col("found.nearest"),
        cosine=col("found.cosine"),
        rejected=col("found.rejected"),
        language=when(col("found.rejected"), UNDETERMINED).otherwise(
            col("found.nearest")
        ),
    )


def _predict_language(
    text: str,
    idf: np.ndarray,
    centroids: np.ndarray,
    languages: Sequence[str],
    floors: np.ndarray,
) -> dict:
    if not text or not languages:
        return {"nearest": UNDETERMINED, "cosine": 0.0, "rejected": True}
    similarities = _compute_cosine_similarities(
        _compute_tfidf_vector(text, idf), centroids
    )
    best = similarities.argmax()
    similarity = min(float(similarities[best]), 1.0)
    return {
        "nearest": languages[best],
        "cosine": similarity,
        "rejected": bool(similarity < floors[best]),
    }


def _compute_document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(NUM_BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                doc_counts[_count_ngrams(text.as_py())[0]] += 1
        yield pa.record_batch(
            {
                "bucket": np.flatnonzero(doc_counts),
                "documents": doc_counts[doc_counts > 0],
            }
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_partition, "bucket bigint, documents bigint"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["documents"].to_numpy(), NUM_BUCKETS
    )


def _count_ngrams(text: str) -> SparseVector:
    """Count the full text's n-grams per hash bucket, ignoring case and treating ASCII non-letters as separators."""
    data = np.frombuffer(
        b" ".join(
            [b"", *text.lower().encode().translate(NON_LETTER_TO_SPACE).split(), b""]
        ),
        np.uint8,
    )
    if len(data) <= CHUNK_BYTES:
        return np.unique(_hash_ngrams_to_buckets(data), return_counts=True)
    starts = range(0, len(data), CHUNK_BYTES)
    counts = sum(
        np.bincount(_hash_ngrams_to_buckets(data[start:]), minlength=NUM_BUCKETS)
        for start in starts
    )
    return np.flatnonzero(counts), counts[counts > 0]


def _hash_ngrams_to_buckets(data: np.ndarray) -> np.ndarray:
    """Return the hash bucket of each n-gram that starts in the first `CHUNK_BYTES` bytes."""
    packed_ngrams = [data[:CHUNK_BYTES].astype(np.uint32)]
    for length in range(1, MAX_NGRAM_LENGTH):
        next_bytes = data[length : length + CHUNK_BYTES]
        packed_ngrams.append(packed_ngrams[-1][: len(next_bytes)] << 8 | next_bytes)
    return np.concatenate(packed_ngrams) * HASH_MULTIPLIER >> (32 - BUCKET_BITS)


def _compute_tfidf_vector(text: str, idf: np.ndarray) -> SparseVector:
    buckets, counts = _count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
    return buckets, weights / np.linalg.norm(weights)


def _compute_cosine_similarities(
    vector: SparseVector, centroids: np.ndarray
) -> np.ndarray:
    buckets, weights = vector
    return weights @ centroids.take(buckets, axis=0)


def _fit_spherical_k_means(
    vectors: list[SparseVector], n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `n_clusters` unit-length centroids as columns, and each vector's cosine similarity to the nearest.

    The vectors arrive in random order, so round-robin assignment acts as random initialization. Iteration stops when
    the mean similarity no longer improves.
    """
    assignments = np.arange(len(vectors)) % n_clusters
    prev_score = 0.0
    while True:
        sums = np.zeros((n_clusters, NUM_BUCKETS), np.float32)
        for (buckets, weights), cluster in zip(vectors, assignments):
            sums[cluster, buckets] += weights
        sums = sums[np.unique(assignments)]
        centroids = (sums.T / np.linalg.norm(sums, axis=1)).copy()
        similarities = np.array(
            [_compute_cosine_similarities(vector, centroids) for vector in vectors]
        )
        max_similarities = similarities.max(axis=1)
        if max_similarities.mean() < prev_score + 1e-4:
            return centroids, max_similarities
        assignments = similarities.argmax(axis=1)
        prev_score = max_similarities.mean()
