"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed byte n-grams over all of its
lowercased words. Spherical k-means fits several centroids per language to cover variation in
script, genre and length. A text is assigned the language of the nearest centroid by cosine
distance, and is rejected if that distance exceeds a threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, when

from chunkwell.llm.texts import map_texts, iter_text_slices, get_utf8_buffers
from chunkwell.llm.training import is_held_out, sample_labelled_texts
from chunkwell.operators.totals import sum_batches

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 4)
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
BUCKET_BITS = 14
NUM_BUCKETS = 1 << BUCKET_BITS
VECTORIZE_BATCH_ROWS = 32
VECTORIZE_BATCH_BYTES = 256 << 10
KMEANS_ITERATIONS = 10
SPACE = ord(" ")
# Treat every non-letter ASCII byte as a word separator.
BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else SPACE for b in range(256)], np.uint8
)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's nearest language, flagging low-similarity matches as ``rejected``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language_model(docs.where(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("nearest_lang").alias("lang_pred"),
        "score",
        "rejected",
    )


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 6,
    max_rows: int = 3000,
    max_bytes: int = 32 << 20,
) -> LanguageModel:
    """Fit a model on the rows of ``docs`` with non-null ``lang`` and ``text``.

    Document frequencies use all labelled rows. Centroids are fitted on a sample of untruncated
    texts, capped by ``max_rows`` and ``max_bytes``. Both limits are split evenly across languages,
    so increase them if there are many. With no labelled text, the model only predicts ``und``.
    """
    labelled_df = docs.where(col("lang").isNotNull() & col("text").isNotNull())
    texts_df = labelled_df.select(make_valid_utf8("text").alias("text"))
    counts = sum_batches(texts_df, _count_document_frequencies, (NUM_BUCKETS + 1,))
    idf = (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)

    labels_df = docs.select("doc_id", col("lang").cast("string").alias("label"))
    sample = sample_labelled_texts(labelled_df, labels_df, max_rows, max_bytes)
    centroids, centroid_labels = [], []
    for language in sorted(sample["label"].unique().to_pylist()):
        texts = sample.filter(pc.field("label") == language)["text"].combine_chunks()
        vectors = np.empty((len(texts), NUM_BUCKETS), np.float32)
        offset = 0
        for text_slice in iter_text_slices(
            texts, VECTORIZE_BATCH_BYTES, VECTORIZE_BATCH_ROWS
        ):
            vectors[offset : offset + len(text_slice)] = compute_tfidf_vectors(
                text_slice, idf
            )
            offset += len(text_slice)
        language_centroids = spherical_kmeans(vectors, centroids_per_language)
        centroids.extend(language_centroids)
        centroid_labels += [language] * len(language_centroids)
    if not centroids:
        return LanguageModel(
            idf, np.zeros((1, NUM_BUCKETS), np.float32), [UNDETERMINED]
        )
    return LanguageModel(idf, np.array(centroids), centroid_labels)


def identify_languages(
    docs: DataFrame, model: LanguageModel, max_distance: float = 0.8
) -> DataFrame:
    """Add ``nearest_lang``, ``score`` (cosine similarity), ``rejected`` and ``lang_pred`` columns.

    A text is rejected, with ``lang_pred`` set to ``und``, if its cosine distance to the nearest
    centroid exceeds ``max_distance``. Null texts and texts without letters are also rejected, with
    ``nearest_lang`` set to ``und`` and a score of 0. Texts are never truncated, and ties are broken
    alphabetically by language. Predictions depend only on ``text``, so duplicate rows get identical
    results. Empty input produces an empty DataFrame.
    """
    prediction = map_texts(
        model.nearest,
        "struct<language: string, cosine: double>",
        VECTORIZE_BATCH_BYTES,
        VECTORIZE_BATCH_ROWS,
    )
    scored_df = docs.drop("nearest_lang", "score", "rejected", "lang_pred").select(
        struct("*").alias("row"),
        prediction.alias("found"),
        coalesce(col("text").rlike(r"\p{L}"), lit(False)).alias("lettered"),
    )
    nearest_lang = when(col("lettered"), col("found.language")).otherwise(UNDETERMINED)
    score = when(col("lettered"), col("found.cosine")).otherwise(0.0)
    is_rejected = ~col("lettered") | (1 - score > max_distance)
    return scored_df.select(
        "row.*",
        nearest_lang.alias("nearest_lang"),
        score.alias("score"),
        is_rejected.alias("rejected"),
        when(is_rejected, UNDETERMINED).otherwise(nearest_lang).alias("lang_pred"),
    )


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid classifier. ``centroids[i]`` is a unit vector for ``languages[i]``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]

    def nearest(self, texts: pa.Array) -> pa.Array:
        similarities = compute_tfidf_vectors(texts, self.idf) @ self.centroids.T
        scores = similarities.astype(np.float64).round(5).clip(0, 1)
        labels = pa.array(self.languages, pa.string()).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=1)], ["language", "cosine"]
        )


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count n-grams per text and hash bucket, after normalizing to one space around each word."""
    space = pa.scalar(" ", texts.type)
    content, offsets = get_utf8_buffers(
        pc.binary_join_element_wise(space, space, pc.utf8_lower(texts))
    )
    normalized = BYTE_NORMALIZATION_TABLE[content]
    keep_mask = (normalized != SPACE) | (np.roll(normalized, 1) != SPACE)
    keep_mask[offsets[:-1]] = True
    row_starts = np.arange(len(texts), dtype=np.uint32) << BUCKET_BITS
    text_bytes = normalized[keep_mask]
    row_offsets = np.repeat(row_starts, np.diff(offsets))[keep_mask]

    flat_indices = []
    ngrams = text_bytes.astype(np.uint32)
    for length in range(2, max(NGRAM_SIZES) + 1):
        ngrams = (ngrams[:-1] << 8) | text_bytes[length - 1 :]
        if length in NGRAM_SIZES:
            start_rows = row_offsets[: len(ngrams)]
            end_rows = row_offsets[length - 1 :]
            buckets = (ngrams * NGRAM_HASH_MULTIPLIER) >> np.uint32(32 - BUCKET_BITS)
            flat_indices.append((start_rows | buckets)[start_rows == end_rows])
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * NUM_BUCKETS
    )
    return counts.reshape(len(texts), NUM_BUCKETS)


def compute_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Return L2-normalized TF-IDF vectors with log-scaled TF, or zeros for texts with no n-grams."""
    return _l2_normalize(np.log1p(count_ngrams(texts), dtype=np.float32) * idf)


def spherical_kmeans(vectors: np.ndarray, max_clusters: int) -> np.ndarray:
    """Fit up to ``max_clusters`` unit centroids to pre-shuffled unit vectors, ignoring zero vectors."""
    centroids = vectors[np.flatnonzero(vectors.any(axis=1))[:max_clusters]]
    for _ in range(KMEANS_ITERATIONS if len(centroids) else 0):
        assignments = (vectors @ centroids.T).argmax(axis=1)
        sums = np.eye(len(centroids), dtype=np.float32)[:, assignments] @ vectors
        centroids = _l2_normalize(sums[sums.any(axis=1)])
    return centroids


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    vectors *= (1 / np.maximum(norms, 1e-12))[:, None]
    return vectors


def _count_document_frequencies(batch: pa.RecordBatch) -> np.ndarray:
    """Return the document frequency of each hash bucket, followed by the total document count."""
    doc_freqs = np.zeros(NUM_BUCKETS)
    for texts in iter_text_slices(
        batch["text"], VECTORIZE_BATCH_BYTES, VECTORIZE_BATCH_ROWS
    ):
        doc_freqs += (count_ngrams(texts) > 0).sum(axis=0, dtype=np.uint8)
    return np.append(doc_freqs, len(batch))
