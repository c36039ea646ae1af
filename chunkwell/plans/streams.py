"""Replay recorded logs through the streaming jobs in several batches, with restarts in between."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from chunkwell.embedders import DEFAULT_EMBEDDER
from chunkwell.jobs.maintenance import (
    create_store_from_exports,
    build_index_from_centroids,
    reembed_store,
)
from chunkwell.session import new_scratch_path
from chunkwell.sources.tables import (
    DELETE_REQUESTS_SCHEMA,
    INDEX_CENTROIDS_SCHEMA,
    SAVED_QUERIES_SCHEMA,
    SEARCH_REQUESTS_SCHEMA,
    SOURCE_FILES_SCHEMA,
    STAGED_CHUNKS_SCHEMA,
)
from chunkwell.store import CHUNKS, INDEX, Store
from chunkwell.streaming import (
    ACTIVITY,
    ANSWERS,
    MATCHES,
    replay,
    stream_activity,
    stream_answers,
    stream_delete_requests,
    stream_deliveries,
    stream_matches,
    stream_staged,
)


def stream_ingest_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a stream of file deliveries, and return the store's contents.

    A late-arriving file never overwrites a newer version.
    """
    deliveries = spark.read.schema(SOURCE_FILES_SCHEMA).parquet(
        f"{data_dir}/source_files.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    replay(deliveries, partial(stream_deliveries, store), f"{store.path}/stream")
    contents = store.snapshot().contents()
    return contents.select(
        "filepath",
        "chunk_index",
        col("arrival_id").alias("delivery_id"),
        "chunk_text",
        "start_char",
        "end_char",
        "embedding",
        "created_at",
    )


def stream_upsert_staged(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of staged rows, and return chunks with their vectors and index list ids."""
    staged = spark.read.schema(STAGED_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/staged_chunks.parquet"
    )
    centroids = spark.read.schema(INDEX_CENTROIDS_SCHEMA).parquet(
        f"{data_dir}/index_centroids.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    create_store_from_exports(store, data_dir)
    build_index_from_centroids(store, centroids)
    replay(staged, partial(stream_staged, store), f"{store.path}/stream")

    snapshot = store.snapshot()
    return (
        snapshot.chunks.withColumnsRenamed({"id": "chunk_id", "arrival_id": "stage_id"})
        .join(snapshot.embeddings.hint("merge"), "chunk_id", "left")
        .join(snapshot.read(INDEX).select("chunk_id", "list_id"), "chunk_id", "left")
        .select(
            "document_id",
            "chunk_index",
            "stage_id",
            "chunk_text",
            "embedding",
            "list_id",
        )
    )


def stream_deletes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a stream of deletes, and return chunk and vector counts per remaining document."""
    deletions = spark.read.schema(DELETE_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/delete_requests.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    create_store_from_exports(store, data_dir)
    replay(deletions, partial(stream_delete_requests, store), f"{store.path}/stream")

    snapshot = store.snapshot()
    counts = (
        snapshot.chunks.join(snapshot.embeddings, col("id") == col("chunk_id"), "left")
        .groupBy("document_id")
        .agg(count("*").alias("n_chunks"), count("chunk_id").alias("n_vectors"))
    )
    paths = snapshot.documents.select(col("id").alias("document_id"), "filepath")
    return paths.join(counts, "document_id", "left").fillna(0)


def stream_retrieve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the results for a stream of search requests. Chunks are embedded once, up front."""
    requests = spark.read.schema(SEARCH_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/search_requests.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    create_store_from_exports(store, data_dir, [CHUNKS])
    reembed_store(store, DEFAULT_EMBEDDER)
    result_store = Store(spark, f"{store.path}/results")
    replay(
        requests,
        partial(stream_answers, store, result_store),
        f"{result_store.path}/stream",
    )
    return result_store.snapshot().read(ANSWERS)


def stream_standing_queries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top matches for each saved query over a stream of staged rows."""
    queries = spark.read.schema(SAVED_QUERIES_SCHEMA).parquet(
        f"{data_dir}/saved_queries.parquet"
    )
    staged = spark.read.schema(STAGED_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/staged_chunks.parquet"
    )
    result_store = Store(spark, output_dir or new_scratch_path(spark, "matches"))
    replay(
        staged,
        partial(stream_matches, result_store, queries),
        f"{result_store.path}/stream",
    )
    return result_store.snapshot().read(MATCHES)


def stream_ingest_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return hourly volume, distinct path and failure counts for a stream of file deliveries."""
    deliveries = spark.read.schema(SOURCE_FILES_SCHEMA).parquet(
        f"{data_dir}/source_files.parquet"
    )
    result_store = Store(spark, output_dir or new_scratch_path(spark, "activity"))
    replay(
        deliveries,
        partial(stream_activity, result_store),
        f"{result_store.path}/stream",
    )
    return result_store.snapshot().read(ACTIVITY)
