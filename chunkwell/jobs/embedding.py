"""Embedding jobs for paid models, using a cache or a rate-limited service."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from chunkwell.embedders import (
    DEFAULT_EMBEDDER,
    Embedder,
    HostedEmbedder,
    request_embeddings,
    with_embedding,
)
from chunkwell.operators.joins import salted_join
from chunkwell.session import measured, new_scratch_path, scratch_folder
from chunkwell.sources.filesystem import HadoopPath
from chunkwell.store import (
    COUNT,
    ID,
    TEXT,
    TIME,
    VECTOR,
    Snapshot,
    Store,
    Table,
    optional,
    required,
)

RECORDS_PER_COMMIT = 100_000

CACHE = Table(
    name="cache",
    comment="The vector of every text that was ever embedded",
    key=("text_digest",),
    columns=(
        required("text_digest", BinaryType(), "SHA-256 of the exact text"),
        required("embedding", VECTOR, "Made by the store's embedder"),
        required("n_chars", COUNT, "Length of the text"),
        required("first_seen_at", TIME, "When the text was first delivered"),
    ),
)

STORE_EMBEDDING_CACHE = Table(
    name="vectors",
    comment="Every vector that a store has had from a model whose calls cost",
    key=CACHE.key,
    columns=CACHE.columns[:2],
)

SERVICE_RESPONSES = Table(
    name="answers",
    comment="What an embedding service made of each record",
    key=("record_id",),
    columns=(
        required("record_id", ID, "The record whose text was sent"),
        required("batch_id", ID, "The records that succeed or fail together"),
        optional("embedding", VECTOR, "Null if there is an error"),
        optional("error", TEXT, "Why the text has no vector"),
    ),
)

FAILED_BATCHES = Table(
    name="failed_batches",
    comment="The batches in which a text got no vector",
    key=("batch_id",),
    columns=(
        required("batch_id", ID, "None of its records counts as embedded"),
        required("n_failed", COUNT, "Texts without a vector"),
        required("reason", TEXT, "The error of one of them"),
    ),
)


def embed_chunks_for_store(
    store: Snapshot, chunks: DataFrame, embedder: Embedder
) -> DataFrame:
    """Add an ``embedding`` column to chunks (``chunk_id``, ``chunk_text``) before they are stored.

    Ingestion is atomic, but the results of paid model calls must survive a rollback. Each distinct
    text is embedded once, and results are checkpointed in micro-batches to a per-model cache in the
    store's ``paid`` directory. A rerun after an interruption repeats at most one micro-batch.
    """
    if not embedder.texts_per_wave:
        return with_embedding(chunks, embedder)
    model_hash = hashlib.sha256(
        f"{embedder.name}:{embedder.dimension}".encode()
    ).hexdigest()
    cache = Store(store.spark, f"{store.root}/paid/{model_hash}")
    hashed_chunks = chunks.withColumn("text_digest", unhex(sha2("chunk_text", 256)))
    cache_misses = (
        hashed_chunks.select("text_digest", "chunk_text")
        .dropDuplicates(["text_digest"])
        .join(cache.snapshot().read(STORE_EMBEDDING_CACHE), "text_digest", "left_anti")
    )
    with scratch_folder(store.spark):
        cache_misses, metrics = measured(cache_misses, "unpaid", texts=F.count("*"))
        for texts in _split_by_key_hash(
            cache_misses, "text_digest", metrics["texts"] / embedder.texts_per_wave
        ):
            with cache.transaction() as txn:
                txn.use_embedder(embedder)
                txn.append(
                    STORE_EMBEDDING_CACHE,
                    with_embedding(texts, embedder).drop("chunk_text"),
                )
    vectors = cache.snapshot().read(STORE_EMBEDDING_CACHE).hint("merge")
    return salted_join(hashed_chunks, vectors, ["text_digest"], ["chunk_id"]).drop(
        "text_digest"
    )


def embed_with_cache(
    cache: Store, chunks: DataFrame, embedder: Embedder = DEFAULT_EMBEDDER
) -> tuple[DataFrame, DataFrame]:
    """Embed each distinct text missing from ``cache`` once and cache the result.

    ``chunks`` has ``delivery_id``, ``chunk_index``, ``chunk_text`` and ``added_at``. Returns the
    chunks with their ``embedding``, and the entries added to the cache.
    """
    hashed_chunks = chunks.withColumn("text_digest", unhex(sha2("chunk_text", 256)))
    distinct_texts = (
        hashed_chunks.groupBy("text_digest")
        .agg(
            first("chunk_text").alias("chunk_text"),
            F.min("added_at").alias("first_seen_at"),
        )
        .withColumn("n_chars", length("chunk_text"))
    )
    with cache.transaction() as txn:
        txn.use_embedder(embedder)
        cache_misses = distinct_texts.join(txn.read(CACHE), "text_digest", "left_anti")
        new_entries = txn.append(
            CACHE, with_embedding(cache_misses, embedder).drop("chunk_text")
        )
        vectors = txn.read(CACHE).select("text_digest", "embedding").hint("merge")
    embedded = salted_join(
        hashed_chunks, vectors, ["text_digest"], ["delivery_id", "chunk_index"]
    )
    return embedded.drop("text_digest"), new_entries


def embed_batches(
    result_store: Store,
    input_df: DataFrame,
    service: HostedEmbedder,
    records_per_wave: int = RECORDS_PER_COMMIT,
) -> DataFrame:
    """Embed each distinct record through a service. One failed record fails its whole batch.

    Responses are committed to ``SERVICE_RESPONSES`` in ``result_store`` in micro-batches of about
    ``records_per_wave`` records, so a task failure or interruption repeats the requests of at most
    one micro-batch. A rerun resumes from the last commit and retries a failed record only if the
    service was unavailable. Each failed ``batch_id`` is recorded in ``FAILED_BATCHES``.
    """
    spark = result_store.spark
    is_terminal = isnull("error") | col("error").startswith("refused")
    pending = (
        input_df.select("record_id", "batch_id", "chunk_text")
        .dropDuplicates(["record_id"])
        .join(
            result_store.snapshot().read(SERVICE_RESPONSES).where(is_terminal),
            "record_id",
            "left_anti",
        )
    )
    with scratch_folder(spark):
        for records in _split_by_key_hash(
            pending, "record_id", input_df.count() / records_per_wave
        ):
            responses = request_embeddings(records, service, "record_id").drop(
                "chunk_text"
            )
            with result_store.transaction() as txn:
                txn.use_embedder(service)
                txn.upsert(SERVICE_RESPONSES, responses)

    with result_store.transaction() as txn:
        responses = txn.read(SERVICE_RESPONSES)
        failed_batches = (
            responses.where(isnotnull("error"))
            .groupBy("batch_id")
            .agg(F.count("*").alias("n_failed"), F.min("error").alias("reason"))
        )
        failed_batches = txn.replace(FAILED_BATCHES, failed_batches)
    batch_succeeded = isnull("reason")
    return salted_join(
        responses, failed_batches, ["batch_id"], ["record_id"], "left"
    ).select(
        "record_id",
        "batch_id",
        when(batch_succeeded, "embedded").otherwise("failed").alias("status"),
        when(batch_succeeded, col("embedding")).alias("embedding"),
    )


def _split_by_key_hash(
    df: DataFrame, key_col: str, count: float
) -> Iterator[DataFrame]:
    """Hash-partition ``df`` by ``key_col``, stage it as Parquet and yield each non-empty partition.

    The number of partitions is ``count`` rounded up, with a minimum of one.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_path(df.sparkSession, "waves")
    bucketed = df.withColumn(
        "wave", pmod(xxhash64(key_col), lit(max(math.ceil(count), 1)))
    )
    bucketed.hint("rebalance", "wave").write.partitionBy("wave").parquet(staging_dir)
    for partition_dir in sorted(HadoopPath(spark, staging_dir).children()):
        if partition_dir.startswith("wave="):
            yield spark.read.schema(df.schema).parquet(f"{staging_dir}/{partition_dir}")
