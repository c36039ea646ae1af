"""Queries that turn source files and feed records into chunks with metadata."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from chunkwell.operators.chunking import (
    Chunker,
    chunk_documents,
    chunk_with_metadata,
    explode_metadata,
)
from chunkwell.operators.joins import repartition_if_small
from chunkwell.operators.validation import (
    validate_deliveries,
    validate_records,
    split_valid_deliveries,
)
from chunkwell.session import new_scratch_path, prepare_session
from chunkwell.sources.tables import (
    CHUNK_FEED_SCHEMA,
    SOURCE_FILES_SCHEMA,
    STORE_CHUNKS_SCHEMA,
)

SWEEP_SETTINGS = tuple(product((100, 300, 500, 1000), (0, 50)))


def validate_source_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each delivery's validation status, and write the rejected ones with their reason."""
    deliveries = spark.read.schema(SOURCE_FILES_SCHEMA).parquet(
        f"{data_dir}/source_files.parquet"
    )
    validated = (
        validate_deliveries(deliveries)
        .withColumn("n_chars", F.length("text").cast("long"))
        .drop("text")
        .distinct()
    )
    output_dir = output_dir or new_scratch_path(spark, "output")
    validated.where(col("status") != "ok").write.parquet(
        f"{output_dir}/refused_deliveries"
    )
    return validated.select(
        "delivery_id", "filepath", "chunk_size", "chunk_overlap", "status", "n_chars"
    )


def split_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each valid file's paragraphs up to its chunk size, without merging short chunks."""
    deliveries = spark.read.schema(SOURCE_FILES_SCHEMA).parquet(
        f"{data_dir}/source_files.parquet"
    )
    files, _ = split_valid_deliveries(deliveries)
    columns = ["chunk_index", "chunk_text"]
    chunks = chunk_documents(files, ["delivery_id"], columns, Chunker(merge_slack=None))
    return chunks.withColumnRenamed("chunk_index", "split_index")


def merge_small_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's chunks after merging short ones into the next, with the merge count."""
    deliveries = spark.read.schema(SOURCE_FILES_SCHEMA).parquet(
        f"{data_dir}/source_files.parquet"
    )
    files, _ = split_valid_deliveries(deliveries)
    return chunk_documents(
        files, ["delivery_id"], ["chunk_index", "chunk_text", "n_merged"]
    )


def chunk_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's final chunks with the cumulative offsets recorded in the store."""
    deliveries = spark.read.schema(SOURCE_FILES_SCHEMA).parquet(
        f"{data_dir}/source_files.parquet"
    )
    files, _ = split_valid_deliveries(deliveries)
    return chunk_documents(files, ["delivery_id", "filepath"]).select(
        "delivery_id", "chunk_index", "filepath", "chunk_text", "start_char", "end_char"
    )


def true_source_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's actual offsets in its file and the drift of its cumulative offset."""
    deliveries = spark.read.schema(SOURCE_FILES_SCHEMA).parquet(
        f"{data_dir}/source_files.parquet"
    )
    files, _ = split_valid_deliveries(deliveries)
    columns = ["chunk_index", "start_char", "source_start", "source_end", "verbatim"]
    return chunk_documents(files, ["delivery_id"], columns).select(
        "delivery_id",
        "chunk_index",
        "source_start",
        "source_end",
        (col("start_char") - col("source_start")).alias("drift"),
        "verbatim",
    )


def chunk_setting_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Sequence[tuple[int, int]] = SWEEP_SETTINGS,
) -> DataFrame:
    """Compute chunk statistics per (size, overlap) over all decodable files, without embedding.

    The files are scanned once, and no chunk text is kept.
    """
    deliveries = spark.read.schema(SOURCE_FILES_SCHEMA).parquet(
        f"{data_dir}/source_files.parquet"
    )
    files = validate_deliveries(deliveries).select("delivery_id", "text").distinct()

    setting_cols = ["chunk_size", "chunk_overlap"]
    pairs = (
        struct(lit(size), lit(overlap)) for size, overlap in dict.fromkeys(settings)
    )
    exploded_settings = inline(array(*pairs)).alias(*setting_cols)
    columns = ["start_char", "end_char", "n_merged"]
    chunks = chunk_documents(
        files.select("text", exploded_settings), setting_cols, columns
    )

    length = col("end_char") - col("start_char")
    return (
        chunks.unionByName(
            spark.range(1).select(exploded_settings), allowMissingColumns=True
        )
        .groupBy(*setting_cols)
        .agg(
            coalesce(F.sum("n_merged"), lit(0)).alias("n_split"),
            count("n_merged").alias("n_chunks"),
            count_if(length > col("chunk_size")).alias("n_oversize"),
            coalesce(F.sum(length), lit(0)).alias("total_chars"),
            F.max(length).cast("long").alias("max_chars"),
        )
    )


def attach_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the metadata that each chunk is stored with, one row per key."""
    prepare_session(spark)
    deliveries = spark.read.schema(SOURCE_FILES_SCHEMA).parquet(
        f"{data_dir}/source_files.parquet"
    )
    files, _ = split_valid_deliveries(deliveries)
    chunks = chunk_with_metadata(files, ["delivery_id"])
    return explode_metadata(chunks, ["delivery_id", "chunk_index"])


def decode_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the metadata of each stored chunk into one row per key."""
    prepare_session(spark)
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )
    chunks = repartition_if_small(chunks).withColumnRenamed("id", "chunk_id")
    return explode_metadata(chunks, ["chunk_id"])


def build_chunk_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each pre-chunked record into a typed row, with the rejection reason if invalid."""
    prepare_session(spark)
    feed = spark.read.schema(CHUNK_FEED_SCHEMA).parquet(
        f"{data_dir}/chunk_feed.parquet"
    )
    return validate_records(feed).drop("metadata", "received_at")
