"""Maintenance jobs that create, clean up, compact, index and re-embed a store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from chunkwell.defaults import DIMENSION, NUM_LISTS
from chunkwell.embedders import DEFAULT_EMBEDDER, Embedder
from chunkwell.jobs.embedding import embed_chunks_for_store
from chunkwell.jobs.index import get_index_table, train_index, write_flat_index
from chunkwell.jobs.writes import (
    apply_delete_requests,
    remove_vectors,
    with_vector_audit_columns,
    upsert_vectors,
)
from chunkwell.operators.ivf import Centroids, move_centroids
from chunkwell.operators.joins import salted_join, repartition_if_small
from chunkwell.session import run_concurrently
from chunkwell.store import (
    CENTROIDS,
    CHUNKS,
    CORE_TABLES,
    DOCUMENTS,
    EMBEDDINGS,
    INDEX,
    REGIONS,
    Store,
    Table,
    Transaction,
)

SEARCHED_TABLES = (*CORE_TABLES, INDEX)
EXPORTS = {
    DOCUMENTS: "store_documents",
    CHUNKS: "store_chunks",
    EMBEDDINGS: "store_vectors",
}


def create_store(
    store: Store,
    documents: DataFrame,
    chunks: DataFrame,
    embeddings: DataFrame,
    dimension: int = DIMENSION,
) -> None:
    """Copy the three core tables into a new store, rejecting missing values and invalid vectors."""
    with store.transaction() as txn:
        _initialize_store(txn, dimension)
        table_data = zip(CORE_TABLES, (documents, chunks, embeddings))
        run_concurrently(
            store.spark, *(partial(txn.replace, table, df) for table, df in table_data)
        )


def create_store_from_exports(
    store: Store,
    folder: str,
    tables: Sequence[Table] = CORE_TABLES,
    dimension: int = DIMENSION,
) -> None:
    """Create a store from the ``EXPORTS`` in a folder, without copying or modifying them."""
    with store.transaction() as txn:
        _initialize_store(txn, dimension)
        for table in tables:
            txn.adopt(table, f"{folder}/{EXPORTS[table]}.parquet")


def delete_documents(
    store: Store, requests: DataFrame, rewrite: bool = False
) -> DataFrame:
    """Delete documents, or single chunks where ``chunk_index`` is set, cascading to child rows.

    With ``rewrite``, the tables are compacted in the same commit. Returns the unmatched requests,
    which are also written to the ``unmatched_deletes`` report.
    """
    with store.transaction() as txn:
        unmatched = apply_delete_requests(txn, requests)
        if rewrite:
            compact_tables(txn)
    return unmatched


def purge_orphans(store: Store) -> DataFrame:
    """Delete orphaned chunks, their vectors and any orphaned vectors, then compact the store.

    Returns each deleted row's ``table_name``, ``id`` and ``reason``, which are also written to the
    ``orphans`` report.
    """
    with store.transaction() as txn:
        document_ids = txn.documents.select("id", lit(True)).toDF(
            "document_id", "filed"
        )
        chunks = salted_join(
            txn.chunks, document_ids, ["document_id"], ["chunk_index"], "left"
        )
        chunks = chunks.select("id", isnull("filed").alias("orphan"))
        orphan_chunks = chunks.where(col("orphan")).select(
            lit("chunks").alias("table_name"), "id", lit("no_document").alias("reason")
        )
        reason = when(isnull("orphan"), "no_chunk").when(col("orphan"), "cascade")
        orphan_vectors = (
            txn.embeddings.select(col("chunk_id").alias("id"))
            .join(chunks, "id", "left")
            .where(reason.isNotNull())
            .select(lit("embeddings"), "id", reason)
        )
        orphans = txn.set_aside("orphans", orphan_chunks.union(orphan_vectors))

        is_chunk = col("table_name") == "chunks"
        txn.delete(CHUNKS, orphans.where(is_chunk))
        remove_vectors(
            txn, orphans.where(~is_chunk).withColumnRenamed("id", "chunk_id")
        )
        compact_tables(txn)
    return orphans


def compact(store: Store, tables: Sequence[Table] = SEARCHED_TABLES) -> None:
    """Rewrite the tables with all changes applied, removing the merge-on-read overhead."""
    with store.transaction() as txn:
        compact_tables(txn, tables)


def build_index(
    store: Store, lists: int = NUM_LISTS, regions: int | None = None
) -> DataFrame:
    """Build an IVF index: train ``lists`` centroids on the stored vectors and assign each to one.

    Large numbers of lists are grouped into ``regions``, by default ``sqrt(lists)``; a single
    region gives a flat index. Subsequent loads and deletes keep the index in sync.
    """
    with store.transaction() as txn:
        return train_index(txn, lists, regions)


def build_index_from_centroids(
    store: Store, centroids: DataFrame, iterations: int = 0
) -> DataFrame:
    """Index the stored vectors using the given centroids, after ``iterations`` of retraining."""
    with store.transaction() as txn:
        model = Centroids.collect(centroids, txn.dimension)
        return write_flat_index(txn, move_centroids(txn.embeddings, model, iterations))


def backfill_vectors(store: Store, embedder: Embedder = DEFAULT_EMBEDDER) -> DataFrame:
    """Embed only the chunks that lack a vector. Returns the new vectors."""
    with store.transaction() as txn:
        return embed_missing(txn, embedder)


def embed_missing(store: Transaction, embedder: Embedder) -> DataFrame:
    """Like :func:`backfill_vectors`, but within an existing transaction."""
    store.use_embedder(embedder)
    texts = store.chunks.select(
        col("id").alias("chunk_id"),
        "chunk_text",
        lit(datetime.now().isoformat()).cast("timestamp_ntz").alias("created_at"),
        lit("inserted").alias("action"),
    )
    missing = texts.join(store.embeddings, "chunk_id", "left_anti")
    return upsert_vectors(store, embed_chunks_for_store(store, missing, embedder))


def reembed_store(store: Store, embedder: Embedder) -> DataFrame:
    """Re-embed every chunk with a new model. Returns the vectors, each with its ``action``.

    The vectors, the model metadata and the retrained index are committed atomically. Readers never
    see a mix of models, and later searches with the old model are rejected.
    """
    with store.transaction() as txn:
        texts = repartition_if_small(txn.chunks).select(
            col("id").alias("chunk_id"),
            "chunk_text",
            lit(datetime.now().isoformat())
            .cast("timestamp_ntz")
            .alias("first_arrived_at"),
        )
        texts = with_vector_audit_columns(txn, texts)
        txn.use_embedder(embedder, replacing=True)
        vectors = txn.replace(
            EMBEDDINGS, embed_chunks_for_store(txn, texts, embedder).drop("chunk_text")
        )
        if txn.has(INDEX):
            train_index(
                txn, *(txn.read(table).count() or 1 for table in (CENTROIDS, REGIONS))
            )
    return vectors


def compact_tables(
    store: Transaction, tables: Sequence[Table] = SEARCHED_TABLES
) -> None:
    """Like :func:`compact`, but within an existing transaction."""
    tables = [
        get_index_table(store) if table.name == INDEX.name else table
        for table in tables
    ]
    run_concurrently(store.spark, *(partial(store.compact, table) for table in tables))


def _initialize_store(store: Transaction, dimension: int) -> None:
    if store.version:
        raise FileExistsError("The store already has content")
    store.use_outside_model(dimension)
