"""Repair all issues found by a store's consistency checks in a single commit."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from chunkwell.embedders import DEFAULT_EMBEDDER, Embedder
from chunkwell.jobs.maintenance import compact_tables, embed_missing
from chunkwell.jobs.writes import remove_vectors
from chunkwell.operators.consistency import (
    get_path_aliases,
    find_provenance_errors,
    get_stale_chunks,
    repair_metadata,
)
from chunkwell.operators.joins import salted_join
from chunkwell.session import run_concurrently, scratch_folder, written
from chunkwell.store import CHUNKS, DOCUMENTS, Snapshot, Store


@dataclass(frozen=True)
class RepairResult:
    """The changes made by a repair.

    Attributes:
        removed: ``table_name``, ``id`` and ``reason`` of each removed row, as in ``removed_rows``.
        mended: ``chunk_id`` and ``n_mended``, the number of metadata keys that were set.
        embedded: The ``chunk_id`` of each new vector.
    """

    removed: DataFrame
    mended: DataFrame
    embedded: DataFrame


def repair_store(store: Store, embedder: Embedder = DEFAULT_EMBEDDER) -> RepairResult:
    """Remove duplicate, stale and orphaned rows, fix provenance metadata, and backfill vectors.

    Removed rows are listed in the ``removed_rows`` report, with one of these reasons:

    * ``alias``: a document superseded by a newer one with an equivalent path.
    * ``stale``: a chunk left over from an older, longer version of its file.
    * ``no_document``, ``no_chunk``: a row whose parent was already missing.
    * ``cascade``: a row whose parent was removed by this repair.

    Documents without chunks are kept. The tables are rewritten atomically, so a failure leaves the
    store unchanged. If there is nothing to repair, no new version is committed.
    """
    spark = store.spark
    with scratch_folder(spark), store.transaction() as txn:
        document_deletes, chunk_deletes, vector_deletes = _find_rows_to_delete(txn)
        remaining = txn.chunks.join(chunk_deletes, "id", "left_anti")
        errors = written(find_provenance_errors(remaining, txn.documents), "faults")
        unembedded = remaining.join(
            txn.embeddings, col("id") == col("chunk_id"), "left_anti"
        )
        removed = reduce(
            DataFrame.union, [document_deletes, chunk_deletes, vector_deletes]
        )
        if all(df.isEmpty() for df in (removed, errors, unembedded)):
            empty = errors.select("chunk_id").limit(0)
            return RepairResult(
                removed.limit(0), empty.withColumn("n_mended", lit(0)), empty
            )

        updates = repair_metadata(txn.chunks, errors)
        removed, *_ = run_concurrently(
            spark,
            partial(txn.set_aside, "removed_rows", removed),
            partial(txn.delete, DOCUMENTS, document_deletes),
            partial(txn.delete, CHUNKS, chunk_deletes),
            partial(
                remove_vectors, txn, vector_deletes.withColumnRenamed("id", "chunk_id")
            ),
        )
        repaired = txn.upsert(CHUNKS, updates).select(
            col("id").alias("chunk_id"), "n_mended"
        )
        embedded = embed_missing(txn, embedder).select("chunk_id")
        compact_tables(txn)
    return RepairResult(removed, repaired, embedded)


def _find_rows_to_delete(store: Snapshot) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the documents, chunks and vectors to delete.

    Each is a materialized DataFrame of ``table_name``, ``id`` and ``reason``.
    """

    def materialize_deletes(table_name: str, flagged: DataFrame) -> DataFrame:
        deletes = flagged.select(
            lit(table_name).alias("table_name"), "id", "reason"
        ).dropna()
        return written(deletes, "doomed")

    aliases = get_path_aliases(store.documents).where(~col("newest"))
    aliases = aliases.select(
        col("document_id").alias("id"), lit("alias").alias("reason")
    )
    documents = materialize_deletes("documents", aliases)

    def get_parent_status(
        parents: DataFrame, deletes: DataFrame, foreign_key: str
    ) -> DataFrame:
        flagged = parents.select("id").join(deletes, "id", "left")
        return flagged.select(
            col("id").alias(foreign_key), isnull("reason").alias("parent_stays")
        )

    parent_retained = col("parent_stays")
    stale = get_stale_chunks(store.chunks).select("chunk_id")
    document_status = get_parent_status(store.documents, documents, "document_id")
    reason = when(parent_retained.isNull(), "no_document").when(
        ~parent_retained, "cascade"
    )
    chunks = materialize_deletes(
        "chunks",
        salted_join(
            store.chunks, document_status, ["document_id"], ["chunk_index"], "left"
        )
        .join(stale, col("id") == col("chunk_id"), "left")
        .withColumn("reason", reason.when(isnotnull("chunk_id"), "stale")),
    )

    reason = when(parent_retained.isNull(), "no_chunk").when(
        ~parent_retained, "cascade"
    )
    vectors = store.embeddings.select(col("chunk_id").alias("id"))
    vectors = vectors.join(get_parent_status(store.chunks, chunks, "id"), "id", "left")
    return (
        documents,
        chunks,
        materialize_deletes("embeddings", vectors.withColumn("reason", reason)),
    )
