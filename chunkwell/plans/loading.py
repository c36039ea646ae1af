"""Ingest files and texts into a store. Each query returns the resulting store contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    from_json,
    isnotnull,
    length,
    lit,
    struct,
    to_json,
)

from chunkwell.jobs import ingest
from chunkwell.jobs.maintenance import create_store_from_exports
from chunkwell.operators.chunking import Chunker
from chunkwell.operators.joins import salted_join, repartition_if_small
from chunkwell.session import new_scratch_path
from chunkwell.sources.tables import (
    CHUNK_FEED_SCHEMA,
    CORPUS_SCHEMA,
    DELETE_REQUESTS_SCHEMA,
    SOURCE_FILES_SCHEMA,
)
from chunkwell.store import Store


def ingest_text_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a corpus table, chunking on newlines and storing id and language as metadata."""
    corpus = spark.read.schema(CORPUS_SCHEMA).parquet(f"{data_dir}/documents.parquet")
    filepath = concat(coalesce("source", lit("")), lit("/"), "doc_id", lit(".txt"))
    metadata = to_json(struct("doc_id", "lang"), {"ignoreNullFields": "false"})
    texts = repartition_if_small(corpus).withColumns(
        {"filepath": filepath, "metadata": metadata}
    )

    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    ingest.ingest_texts(store, texts, chunker=Chunker(separator="\n"))
    contents = store.snapshot().contents()
    return contents.select(
        "filepath",
        "chunk_index",
        "filename",
        "chunk_text",
        "start_char",
        "end_char",
        from_json("metadata", "lang string")["lang"].alias("lang"),
        "embedding",
    )


def ingest_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries_per_commit: int = ingest.DELIVERIES_PER_COMMIT,
) -> DataFrame:
    """Start or resume a long-running load into ``output_dir`` and return each document's size."""
    deliveries = spark.read.schema(SOURCE_FILES_SCHEMA).parquet(
        f"{data_dir}/source_files.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    ingest.load_resumably(
        store, repartition_if_small(deliveries), deliveries_per_commit
    )

    snapshot = store.snapshot()
    sizes = (
        snapshot.chunks.select(
            "id", "document_id", length("chunk_text").alias("n_chars")
        )
        .join(snapshot.embeddings, col("id") == col("chunk_id"), "left")
        .groupBy("document_id")
        .agg(
            count("*").alias("n_chunks"),
            count("chunk_id").alias("n_vectors"),
            F.sum("n_chars").alias("n_chars"),
        )
    )
    documents = snapshot.documents.withColumnRenamed("id", "document_id")
    return documents.join(sizes, "document_id", "left").drop("document_id").fillna(0)


def reingest_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply every delivery to a populated store. Chunks are upserted and never deleted."""
    deliveries = spark.read.schema(SOURCE_FILES_SCHEMA).parquet(
        f"{data_dir}/source_files.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    create_store_from_exports(store, data_dir)
    ingest.load_deliveries(store, repartition_if_small(deliveries))
    contents = store.snapshot().contents()
    return contents.select(
        "filepath",
        "chunk_index",
        "chunk_text",
        "start_char",
        "end_char",
        "embedding",
        "created_at",
        "updated_at",
    )


def reingest_prune_stale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the latest delivery per path and delete stale chunks from longer, earlier versions."""
    deliveries = spark.read.schema(SOURCE_FILES_SCHEMA).parquet(
        f"{data_dir}/source_files.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    create_store_from_exports(store, data_dir)
    ingest.load_latest_deliveries(store, deliveries, prune_stale=True)
    contents = (
        store.snapshot().contents().withColumnRenamed("arrival_id", "delivery_id")
    )
    return contents.select(
        "filepath", "chunk_index", "chunk_text", "embedding", "delivery_id"
    )


def reingest_changed_only(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the latest delivery per path, embed only new text and return each chunk's action."""
    deliveries = spark.read.schema(SOURCE_FILES_SCHEMA).parquet(
        f"{data_dir}/source_files.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    create_store_from_exports(store, data_dir)
    changes = ingest.load_latest_deliveries(store, deliveries, reuse_vectors=True)
    paths = changes.documents.select(col("id").alias("document_id"), "filepath")
    return (
        salted_join(changes.chunks, paths, ["document_id"], ["chunk_index"])
        .join(
            store.snapshot().embeddings.hint("merge"),
            col("id") == col("chunk_id"),
            "left",
        )
        .select(
            "filepath", "chunk_index", col("text_change").alias("action"), "embedding"
        )
    )


def replay_adds_and_deletes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the store by replaying deliveries and deletions in event-time order."""
    deliveries = spark.read.schema(SOURCE_FILES_SCHEMA).parquet(
        f"{data_dir}/source_files.parquet"
    )
    deletions = spark.read.schema(DELETE_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/delete_requests.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    create_store_from_exports(store, data_dir)
    ingest.replay_log(store, deliveries, deletions)

    snapshot = store.snapshot()
    paths = snapshot.documents.select(col("id").alias("document_id"), "filepath")
    return (
        salted_join(snapshot.chunks, paths, ["document_id"], ["chunk_index"])
        .join(
            snapshot.embeddings.select("chunk_id"), col("id") == col("chunk_id"), "left"
        )
        .withColumn("has_vector", isnotnull("chunk_id"))
        .select("filepath", "chunk_index", "chunk_text", "created_at", "has_vector")
    )


def add_chunks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Embed and store the chunk feed, applying each batch atomically."""
    feed = spark.read.schema(CHUNK_FEED_SCHEMA).parquet(
        f"{data_dir}/chunk_feed.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    create_store_from_exports(store, data_dir)
    ingest.add_chunks(store, feed)
    contents = store.snapshot().contents()
    return contents.select(
        "filepath",
        "chunk_index",
        "filename",
        "chunk_text",
        "start_char",
        "end_char",
        "metadata",
        "embedding",
        "created_at",
    )
