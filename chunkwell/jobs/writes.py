"""Upsert and delete operations shared by all load jobs.

They run inside the caller's transaction and keep vectors in sync with chunks, and the index, if
any, in sync with vectors. Each step reads the materialized output of the previous one, so nothing
is computed twice and losing an executor reruns only its own tasks. Small loads push their keys down
into the table scans, so their cost is roughly proportional to the rows they change.

Incoming rows, called arrivals, are ordered by ``arrived_at`` and ``arrival_id``. Only the first and
last arrival for a key affect the result, so applying them sequentially reduces to one aggregation
per key. Written rows have an ``action`` of ``inserted`` or ``updated``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from chunkwell.embedders import Embedder
from chunkwell.jobs.embedding import embed_chunks_for_store
from chunkwell.jobs.index import get_index_table, upsert_index_entries
from chunkwell.operators.joins import prune_by_keys, salted_join
from chunkwell.session import run_concurrently, scratch_folder
from chunkwell.store import CHUNKS, DOCUMENTS, EMBEDDINGS, INDEX, Transaction

NUM_ID_BUCKETS = 1 << 16
CHUNK_KEY = ["document_id", "chunk_index"]
CHUNK_PATH_KEY = ["filepath", "chunk_index"]
ARRIVAL_ORDER = ["arrived_at", "arrival_id"]
CHUNK_CONTENT_COLUMNS = [
    "chunk_text",
    "start_char",
    "end_char",
    "metadata",
    *ARRIVAL_ORDER,
]
# Maps staging column names to the arrival schema.
STAGED_ARRIVAL_MAPPING = {
    "doc_id": "document_id",
    "page_content": "chunk_text",
    "metadata_json": "metadata",
    "staged_at": "arrived_at",
    "stage_id": "arrival_id",
}


@dataclass(frozen=True)
class Changes:
    """The document and chunk rows that a load wrote, each with its ``action``."""

    documents: DataFrame
    chunks: DataFrame


def upsert_texts(
    store: Transaction,
    arrivals: DataFrame,
    embedder: Embedder,
    files: DataFrame | None = None,
    prune_stale: bool = False,
    reuse_vectors: bool = False,
    out_of_order: bool = False,
) -> Changes:
    """Upsert documents, chunks and vectors from chunk arrivals that have a ``filepath``.

    Only the final version of each chunk is embedded. ``files``, if given, replaces ``arrivals`` in
    the document upsert. ``prune_stale`` deletes any other chunks of the upserted documents.
    ``reuse_vectors`` keeps the existing vector when the text is unchanged, and gives the returned
    chunks a ``text_change`` of ``new``, ``changed``, ``unembedded`` or ``reused``.
    """
    store.use_embedder(embedder)
    old_chunks = store.chunks
    documents = upsert_documents(
        store, arrivals if files is None else files, out_of_order
    )
    chunks = upsert_chunks(store, arrivals, documents, out_of_order)

    if prune_stale:
        document_ids = documents.select(col("id").alias("document_id"))
        existing = prune_by_keys(old_chunks, "document_id", document_ids)
        existing = salted_join(
            existing, document_ids, ["document_id"], ["chunk_index"], "left_semi"
        )
        remove_chunks(store, existing.join(chunks, "id", "left_anti"))

    needs_vector = col("action") != "backdated"
    if reuse_vectors:
        embedded = prune_by_keys(store.embeddings, "chunk_id", chunks.select("id"))
        old_texts = (
            prune_by_keys(old_chunks, "id", chunks.select("id"))
            .select("id", col("chunk_text").alias("stored_text"))
            .join(embedded.select("chunk_id"), col("id") == col("chunk_id"), "left")
        )
        change_type = (
            when(isnull("stored_text"), "new")
            .when(col("stored_text") != col("chunk_text"), "changed")
            .when(isnull("chunk_id"), "unembedded")
            .otherwise("reused")
        )
        joined = chunks.join(old_texts, "id", "left")
        chunks = joined.select(*chunks.columns, change_type.alias("text_change"))
        needs_vector &= col("text_change") != "reused"

    texts = chunks.where(needs_vector).select(
        col("id").alias("chunk_id"), "chunk_text", "first_arrived_at"
    )
    upsert_vectors(
        store,
        embed_chunks_for_store(
            store, with_vector_audit_columns(store, texts), embedder
        ),
    )
    return Changes(documents, chunks)


def upsert_staged_rows(
    store: Transaction, staged: DataFrame, out_of_order: bool = False
) -> DataFrame:
    """Upsert distinct, valid staged rows. Returns the inserted and updated chunks.

    Vectors are joined on ``arrival_id``, so a chunk's text and vector come from the same row.
    """
    arrivals = staged.withColumnsRenamed(STAGED_ARRIVAL_MAPPING)
    chunks = upsert_chunks(store, arrivals, out_of_order=out_of_order)
    chunks = chunks.where(col("action") != "backdated")
    chunk_refs = chunks.select(
        col("id").alias("chunk_id"), "arrival_id", "first_arrived_at"
    )
    vectors = arrivals.select("arrival_id", "embedding")
    upsert_vectors(
        store,
        with_vector_audit_columns(store, chunk_refs).join(
            vectors.hint("merge"), "arrival_id"
        ),
    )
    return chunks


def upsert_documents(
    store: Transaction, arrivals: DataFrame, out_of_order: bool = False
) -> DataFrame:
    """Insert new paths with their earliest ``filename``, and set ``updated_at`` on existing ones.

    With ``out_of_order``, arrivals may be older than the stored row, so ``created_at`` can only
    decrease and ``updated_at`` can only increase.
    """
    incoming = arrivals.groupBy("filepath").agg(
        min_by("filename", struct(*ARRIVAL_ORDER)).alias("first_name"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    existing = prune_by_keys(store.documents, "filepath", arrivals.select("filepath"))
    last_arrived_at = col("last_arrived_at")
    merged = incoming.join(
        existing.withColumnRenamed("id", "stored_id"), "filepath", "left"
    ).select(
        get_or_assign_id("stored_id", ["filepath"], store.highest_id(DOCUMENTS)).alias(
            "id"
        ),
        "filepath",
        coalesce("filename", "first_name").alias("filename"),
        (
            greatest("updated_at", last_arrived_at) if out_of_order else last_arrived_at
        ).alias("updated_at"),
        *_created_at_and_action(out_of_order),
    )
    return store.upsert(DOCUMENTS, merged)


def upsert_chunks(
    store: Transaction,
    arrivals: DataFrame,
    documents: DataFrame | None = None,
    out_of_order: bool = False,
) -> DataFrame:
    """Upsert the latest arrival per chunk key, preserving the existing ``id`` and ``created_at``.

    Arrivals have either a ``document_id`` or a ``filepath`` that is looked up in ``documents``. Ids
    are resolved using only the key columns, so the texts are shuffled just once.

    With ``out_of_order``, a newer stored version is kept. It is rewritten, as ``backdated``, only
    if the late arrival predates its ``created_at``.
    """
    keys = CHUNK_KEY if documents is None else CHUNK_PATH_KEY
    chunk_keys = arrivals.select(*keys).distinct()
    parents = arrivals
    if documents is not None:
        parents = documents.select("filepath", col("id").alias("document_id"))
        chunk_keys = salted_join(chunk_keys, parents, ["filepath"], ["chunk_index"])
    existing = prune_by_keys(store.chunks, "document_id", parents.select("document_id"))
    existing_ids = existing.select(
        *CHUNK_KEY, col("id").alias("stored_id"), "created_at"
    )
    chunk_keys = chunk_keys.join(existing_ids, CHUNK_KEY, "left").withColumn(
        "id", get_or_assign_id("stored_id", CHUNK_KEY, store.highest_id(CHUNKS))
    )
    merged = get_latest_arrivals(
        arrivals.select(*keys, *CHUNK_CONTENT_COLUMNS), keys
    ).join(chunk_keys, keys)

    created_at, action = _created_at_and_action(out_of_order)
    if out_of_order:
        existing_versions = existing.where(isnotnull("arrived_at"))
        existing_versions = existing_versions.select(
            *CHUNK_KEY, struct(*CHUNK_CONTENT_COLUMNS).alias("rival")
        )
        existing_order = struct(*(f"rival.{name}" for name in ARRIVAL_ORDER))
        is_superseded = col("overtaken")
        latest_content = {
            name: when(is_superseded, col("rival")[name]).otherwise(col(name))
            for name in CHUNK_CONTENT_COLUMNS
        }
        merged = (
            merged.join(existing_versions, CHUNK_KEY, "left")
            .withColumn(
                "overtaken", (existing_order >= struct(*ARRIVAL_ORDER)).eqNullSafe(True)
            )
            .where(~is_superseded | (col("first_arrived_at") < col("created_at")))
            .withColumns(latest_content)
        )
        action = when(is_superseded, "backdated").otherwise(action).alias("action")
    rows = merged.select(
        "id", *CHUNK_KEY, *CHUNK_CONTENT_COLUMNS, created_at, "first_arrived_at", action
    )
    return store.upsert(CHUNKS, rows)


def get_latest_arrivals(arrivals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest arrival per key, with the earliest arrival time as ``first_arrived_at``."""
    payload = struct(*(name for name in arrivals.columns if name not in keys))
    return (
        arrivals.groupBy(*keys)
        .agg(
            max_by(payload, struct(*ARRIVAL_ORDER)).alias("latest"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
        .select(*keys, "latest.*", "first_arrived_at")
    )


def get_or_assign_id(id_col: str, keys: Sequence[str], max_id: int) -> Column:
    """Return the existing id in ``id_col``, or a new surrogate id greater than ``max_id``.

    Rows must be unique on ``keys``. Keys are hashed into buckets that are numbered in parallel, and
    each bucket owns every ``NUM_ID_BUCKETS``-th id. This avoids both the collisions of hashed ids
    and the global sort of a single sequence. The ids have gaps and do not depend on row order.
    """
    bucket = pmod(xxhash64(*keys), lit(NUM_ID_BUCKETS))
    row_num = row_number().over(
        Window.partitionBy(bucket).orderBy(asc_nulls_first(id_col), *keys)
    )
    return coalesce(
        id_col, max_id + 1 + bucket + (row_num.cast("long") - 1) * NUM_ID_BUCKETS
    )


def _created_at_and_action(out_of_order: bool = False) -> tuple[Column, Column]:
    is_new = isnull("stored_id")
    first_arrived_at = col("first_arrived_at")
    use_arrival_time = (
        is_new | (first_arrived_at < col("created_at")) if out_of_order else is_new
    )
    return (
        when(use_arrival_time, first_arrived_at)
        .otherwise(col("created_at"))
        .alias("created_at"),
        when(is_new, "inserted").otherwise("updated").alias("action"),
    )


def with_vector_audit_columns(store: Transaction, incoming: DataFrame) -> DataFrame:
    """Add the ``created_at`` and ``action`` columns for the vector upsert of each ``chunk_id``.

    Other columns pass through. Loads call this before embedding to avoid shuffling vectors.
    """
    existing = prune_by_keys(store.embeddings, "chunk_id", incoming.select("chunk_id"))
    existing_ids = existing.select(
        "chunk_id", col("chunk_id").alias("stored_id"), "created_at"
    )
    joined = incoming.join(existing_ids, "chunk_id", "left")
    return joined.select(*incoming.columns, *_created_at_and_action()).drop(
        "first_arrived_at"
    )


def upsert_vectors(store: Transaction, vectors: DataFrame) -> DataFrame:
    """Upsert vectors that already have audit columns, and incrementally update any index."""
    upserted = store.upsert(EMBEDDINGS, vectors.select(*EMBEDDINGS.names, "action"))
    if store.has(INDEX):
        upsert_index_entries(store, upserted)
    return upserted


def remove_vectors(store: Transaction, chunk_ids: DataFrame) -> None:
    """Delete vectors by ``chunk_id``, cascading to their index entries."""
    removed = store.delete(EMBEDDINGS, chunk_ids)
    if store.has(INDEX):
        store.delete(get_index_table(store), removed)


def remove_chunks(store: Transaction, ids: DataFrame) -> None:
    """Delete chunks by ``id``, cascading to their vectors and index entries."""
    remove_vectors(store, store.delete(CHUNKS, ids).withColumnRenamed("id", "chunk_id"))


def apply_delete_requests(store: Transaction, requests: DataFrame) -> DataFrame:
    """Apply delete requests. Returns the unmatched ones, also reported in ``unmatched_deletes``.

    A request has an exact ``filepath`` and a ``chunk_index``; a null index deletes the document.
    """
    document_ids = prune_by_keys(
        store.documents, "filepath", requests.select("filepath")
    )
    document_ids = document_ids.select("filepath", col("id").alias("document_id"))
    request_keys = requests.select(*CHUNK_PATH_KEY).distinct()
    resolved = salted_join(request_keys, document_ids, ["filepath"], ["chunk_index"])
    chunks = prune_by_keys(store.chunks, "document_id", resolved.select("document_id"))
    chunks = chunks.select("id", *CHUNK_KEY)
    is_document_delete = isnull("chunk_index")
    targets = resolved.join(chunks, CHUNK_KEY).unionByName(
        resolved.where(is_document_delete), True
    )

    with scratch_folder(store.spark) as scratch_dir:
        targets.write.parquet(f"{scratch_dir}/targets")
        targets = store.spark.read.schema(targets.schema).parquet(
            f"{scratch_dir}/targets"
        )
        document_deletes = targets.where(is_document_delete).select("document_id")
        cascade = salted_join(
            chunks, document_deletes, ["document_id"], ["chunk_index"], "left_semi"
        )
        chunk_deletes = (
            cascade.select("id").union(targets.select("id").dropna()).distinct()
        )

        # Wrap the join key in a struct so that null chunk indexes compare as equal.
        join_key = struct(*CHUNK_PATH_KEY).alias("target")
        requested = requests.distinct().select("*", join_key)
        matched = targets.select(join_key)
        unmatched = salted_join(
            requested, matched, ["target"], [F.hash("*")], "left_anti"
        )
        return run_concurrently(
            store.spark,
            lambda: store.set_aside("unmatched_deletes", unmatched.drop("target")),
            lambda: store.delete(DOCUMENTS, document_deletes.toDF("id")),
            lambda: remove_chunks(store, chunk_deletes),
        )[0]
