"""Write, upsert and delete operations on the store's tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    length,
    lit,
    struct,
)

from chunkwell.jobs import ingest, maintenance, repair
from chunkwell.jobs.writes import (
    CHUNK_PATH_KEY,
    CHUNK_KEY,
    STAGED_ARRIVAL_MAPPING,
    get_or_assign_id,
)
from chunkwell.operators.joins import salted_join
from chunkwell.operators.validation import (
    validate_records,
    validate_staged,
    validate_vectors,
)
from chunkwell.session import new_scratch_path, prepare_session
from chunkwell.sources.database import Database
from chunkwell.sources.delimited import dump_store, restore_store
from chunkwell.sources.tables import (
    CHUNK_FEED_SCHEMA,
    DELETE_REQUESTS_SCHEMA,
    STAGED_CHUNKS_SCHEMA,
    STORE_CHUNKS_SCHEMA,
    STORE_DOCUMENTS_SCHEMA,
    STORE_VECTORS_SCHEMA,
)
from chunkwell.store import (
    CHUNKS,
    CORE_TABLES,
    DOCUMENTS,
    EMBEDDINGS,
    TEXT,
    VECTOR,
    Store,
)


def store_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exported tables into a new store, then read them back and profile each column.

    ``total_length`` is the sum of the text or vector lengths in a column.
    """
    documents = spark.read.schema(STORE_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/store_documents.parquet"
    )
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )
    vectors = spark.read.schema(STORE_VECTORS_SCHEMA).parquet(
        f"{data_dir}/store_vectors.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    maintenance.create_store(store, documents, chunks, vectors)

    snapshot, profiles = store.snapshot(), []
    for table in CORE_TABLES:
        column_stats = []
        for column in table.columns:
            size_fn = {TEXT: length, VECTOR: array_size}.get(column.dataType)
            total = (
                coalesce(F.sum(size_fn(column.name)), lit(0)) if size_fn else lit(None)
            )
            stats = struct(
                lit(table.name).alias("table_name"),
                lit(column.name).alias("column_name"),
                lit(not column.nullable).alias("required"),
                count("*").alias("n_rows"),
                count_if(isnull(column.name)).alias("n_nulls"),
                total.cast("long").alias("total_length"),
            )
            column_stats.append(stats)
        profile = snapshot.read(table).agg(array(*column_stats).alias("figures"))
        profiles.append(profile.select(inline("figures")))
    return reduce(DataFrame.union, profiles)


def store_dump_restore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dump the store to CSV files, restore it, and return the restored chunks."""
    output_dir = output_dir or new_scratch_path(spark, "output")
    original = Store(spark, f"{output_dir}/original")
    maintenance.create_store_from_exports(original, data_dir)
    dump_store(original, f"{output_dir}/dump")

    restored = Store(spark, f"{output_dir}/restored")
    restore_store(restored, f"{output_dir}/dump")
    contents = restored.snapshot().contents(with_orphans=True)
    return contents.select(
        "chunk_id",
        "document_id",
        "filepath",
        "chunk_index",
        "chunk_text",
        "start_char",
        "end_char",
        "metadata",
        "created_at",
        "embedding",
    )


def join_chunks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the searchable view: each vector joined to its chunk's text and metadata."""
    vectors = spark.read.schema(STORE_VECTORS_SCHEMA).parquet(
        f"{data_dir}/store_vectors.parquet"
    )
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )
    view = chunks.join(vectors.hint("merge"), chunks.id == vectors.chunk_id).select(
        "chunk_id", *CHUNK_KEY, "chunk_text", "metadata", "embedding"
    )
    output_dir = output_dir or new_scratch_path(spark, "output")
    view.write.parquet(f"{output_dir}/searchable")
    return spark.read.schema(view.schema).parquet(f"{output_dir}/searchable")


def validate_staged_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the validation status of each staged row, and write the rejected rows."""
    prepare_session(spark)
    staged = spark.read.schema(STAGED_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/staged_chunks.parquet"
    )
    documents = spark.read.schema(STORE_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/store_documents.parquet"
    )
    output_dir = output_dir or new_scratch_path(spark, "output")

    validated = validate_staged(staged, documents).select(
        "stage_id", "load_id", "status", "dimension"
    )
    validated.write.parquet(f"{output_dir}/verdicts")
    validated = spark.read.parquet(f"{output_dir}/verdicts")
    rejected = validated.where(col("status") != "ok").select("stage_id", "status")
    rejected = rejected.join(staged.hint("merge"), "stage_id").dropDuplicates(
        ["stage_id"]
    )
    rejected.write.parquet(f"{output_dir}/refused_rows")
    return validated


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document and chunk ids to the feed's valid chunk keys, reusing any existing ids.

    New document ids also exceed every id referenced by a chunk, so that orphaned chunks cannot be
    linked to a new document.
    """
    prepare_session(spark)
    feed = spark.read.schema(CHUNK_FEED_SCHEMA).parquet(
        f"{data_dir}/chunk_feed.parquet"
    )
    documents = spark.read.schema(STORE_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/store_documents.parquet"
    )
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )

    chunk_keys = (
        validate_records(feed).where(col("status") == "ok").select(*CHUNK_PATH_KEY)
    )
    scratch_path = new_scratch_path(spark, "positions")
    chunk_keys.distinct().write.parquet(scratch_path)
    chunk_keys = spark.read.schema(chunk_keys.schema).parquet(scratch_path)

    used_ids = chunks.select("document_id", "id").union(documents.select("id", lit(0)))
    max_id_exprs = (greatest(F.max(column), lit(0)) for column in ("document_id", "id"))
    max_document_id, max_chunk_id = used_ids.agg(*max_id_exprs).first()

    existing_files = documents.select("filepath", col("id").alias("stored_document_id"))
    document_id = get_or_assign_id("stored_document_id", ["filepath"], max_document_id)
    files = (
        chunk_keys.select("filepath")
        .distinct()
        .join(existing_files, "filepath", "left")
        .withColumn("document_id", document_id)
    )
    return (
        salted_join(chunk_keys, files, ["filepath"], ["chunk_index"])
        .join(
            chunks.select(*CHUNK_KEY, col("id").alias("stored_chunk_id")),
            CHUNK_KEY,
            "left",
        )
        .select(*CHUNK_PATH_KEY, "stored_document_id", "stored_chunk_id", "document_id")
        .withColumn(
            "chunk_id", get_or_assign_id("stored_chunk_id", CHUNK_KEY, max_chunk_id)
        )
    )


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well-formed staged vector with the id of the stored chunk that shares its key."""
    staged = spark.read.schema(STAGED_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/staged_chunks.parquet"
    )
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )
    return validate_vectors(staged, chunks).where(col("status") == "ok").drop("status")


def upsert_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a document for every file in the feed, and return the document table."""
    feed = spark.read.schema(CHUNK_FEED_SCHEMA).parquet(
        f"{data_dir}/chunk_feed.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    maintenance.create_store_from_exports(store, data_dir, [DOCUMENTS])
    ingest.register_documents(store, feed)
    documents = store.snapshot().read(DOCUMENTS, with_actions=True)
    return documents.select(
        "filepath", "id", "filename", "created_at", "updated_at", "action"
    )


def upsert_chunks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the valid staged rows by chunk key, and return the chunk table."""
    staged = spark.read.schema(STAGED_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/staged_chunks.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    maintenance.create_store_from_exports(store, data_dir, [DOCUMENTS, CHUNKS])
    ingest.upsert_staged_texts(store, staged)
    chunks = store.snapshot().read(CHUNKS, with_actions=True)
    return chunks.select(
        *CHUNK_KEY,
        "id",
        "chunk_text",
        "start_char",
        "end_char",
        "metadata",
        "created_at",
        "action",
    )


def upsert_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the staged vectors of existing chunks, and return the vector table."""
    staged = spark.read.schema(STAGED_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/staged_chunks.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    maintenance.create_store_from_exports(store, data_dir, [CHUNKS, EMBEDDINGS])
    ingest.upsert_staged_vectors(store, staged)
    vectors = store.snapshot().read(EMBEDDINGS, with_actions=True)
    return vectors.select("chunk_id", "embedding", "created_at", "action")


def commit_staged_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Commit the valid loads, and return chunks and vectors with the ``load_id`` of each change."""
    staged = spark.read.schema(STAGED_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/staged_chunks.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    maintenance.create_store_from_exports(store, data_dir)
    ingest.commit_loads(store, staged)

    snapshot = store.snapshot()
    join_keys = [*CHUNK_KEY, "arrival_id"]
    loads = (
        staged.withColumnsRenamed(STAGED_ARRIVAL_MAPPING)
        .select(*join_keys, "load_id")
        .distinct()
    )
    return (
        snapshot.chunks.join(loads, join_keys, "left")
        .join(snapshot.embeddings.hint("merge"), col("id") == col("chunk_id"), "left")
        .select(*CHUNK_KEY, "chunk_text", "embedding", "load_id")
    )


def upsert_to_database(
    spark: SparkSession, data_dir: str, database: Database
) -> DataFrame:
    """Upsert the valid staged loads into a database, and return each load's outcome."""
    prepare_session(spark)
    staged = spark.read.schema(STAGED_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/staged_chunks.parquet"
    )
    documents = spark.read.schema(STORE_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/store_documents.parquet"
    )
    return database.upsert(staged, documents)


def delete_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested documents and chunks, and return the id of every remaining row."""
    deletions = spark.read.schema(DELETE_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/delete_requests.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    maintenance.create_store_from_exports(store, data_dir)
    maintenance.delete_documents(store, deletions, rewrite=True)

    snapshot = store.snapshot()
    remaining = (
        snapshot.read(table).select(lit(table.name), *table.key)
        for table in CORE_TABLES
    )
    return reduce(DataFrame.union, remaining).toDF("table_name", "id")


def purge_orphans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete orphaned chunks and vectors from the store, and return the deleted rows."""
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    maintenance.create_store_from_exports(store, data_dir)
    return maintenance.purge_orphans(store)


def repair_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fix the findings of all audits at once, and return the repaired store with a row per chunk.

    ``n_mended`` counts the metadata keys that were set, and ``added`` marks a new vector.
    """
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    maintenance.create_store_from_exports(store, data_dir)
    repairs = repair.repair_store(store)
    return (
        store.snapshot()
        .contents()
        .join(repairs.mended, "chunk_id", "left")
        .join(repairs.embedded.withColumn("added", lit(True)), "chunk_id", "left")
        .fillna({"n_mended": 0, "added": False})
        .select(
            "chunk_id",
            "document_id",
            "filepath",
            "chunk_index",
            "chunk_text",
            "metadata",
            "embedding",
            "n_mended",
            "added",
        )
    )
