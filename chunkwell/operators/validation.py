"""Validation of the store's inputs: files, pre-chunked records and embedded chunks.

Every row gets a ``status``, which is ``ok`` or the first rule that the row violates. Rows are
deduplicated unless a function says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    sort_array,
    try_variant_get,
    when,
)

from chunkwell.defaults import CHUNK_OVERLAP, CHUNK_SIZE, DIMENSION
from chunkwell.expressions import (
    decode_text,
    vector_validation_error,
    json_int,
    json_string,
    with_parsed_json,
)
from chunkwell.operators.chunking import POSITION_KEYS
from chunkwell.operators.joins import prune_by_keys, salted_join

# Matches any character except the whitespace that chunking strips.
NON_BLANK_PATTERN = r"[^\p{IsWhite_Space}\x1C-\x1F]"


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Decode each file into ``text``, apply default settings and validate it. Keeps duplicates."""
    decoded = deliveries.select(
        "delivery_id",
        "filepath",
        coalesce("chunk_size", lit(CHUNK_SIZE)).alias("chunk_size"),
        coalesce("chunk_overlap", lit(CHUNK_OVERLAP)).alias("chunk_overlap"),
        "metadata",
        "added_at",
        octet_length("content").alias("n_bytes"),
        decode_text("content").alias("text"),
    )
    size = col("chunk_size")
    overlap = col("chunk_overlap")
    status = (
        when(isnull("n_bytes"), "missing")
        .when(isnull("text"), "bad_encoding")
        .when((size < 1) | (overlap < 0) | (overlap > size), "bad_settings")
        .when(~col("text").rlike(NON_BLANK_PATTERN), "blank")
        .otherwise("ok")
    )
    return decoded.withColumn("status", status)


def split_valid_deliveries(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid deliveries with their ``text``, and the rejected ones without it."""
    validated = validate_deliveries(deliveries)
    valid_deliveries = validated.where(col("status") == "ok").dropDuplicates(
        ["delivery_id"]
    )
    return (
        valid_deliveries,
        validated.where(col("status") != "ok").drop("text").distinct(),
    )


def validate_records(feed: DataFrame) -> DataFrame:
    """Validate pre-chunked records and extract their file and position metadata as typed columns.

    A missing position field defaults to 0. The offsets may be JSON null, but the index may not.
    The extracted columns are null unless the record is ``ok``.
    """
    keys = ("filepath", "filename", *POSITION_KEYS)
    raw_fields = {key: try_variant_get("parsed", f"$.{key}", "variant") for key in keys}
    typed_fields = {
        key: json_string(raw_fields[key]) for key in ("filepath", "filename")
    }
    for key in POSITION_KEYS:
        typed_fields[key] = when(raw_fields[key].isNull(), 0).otherwise(
            json_int(raw_fields[key])
        )
    invalid_start, invalid_end = (
        isnull(key) & ~is_variant_null(raw_fields[key])
        for key in ("start_char", "end_char")
    )
    status = (
        when(isnull("chunk_text"), "no_text")
        .when(isnull("parsed") | ~col("metadata").rlike(r"\A\s*\{"), "bad_metadata")
        .when(isnull("filepath") | isnull("filename"), "no_source")
        .when(isnull("chunk_index") | invalid_start | invalid_end, "bad_position")
        .otherwise("ok")
    )
    is_ok = col("status") == "ok"
    extracted = (when(is_ok, col(key)).alias(key) for key in keys)
    return (
        with_parsed_json(feed)
        .withColumns(typed_fields)
        .withColumn("status", status)
        .select(
            "record_id",
            "batch_id",
            "status",
            *extracted,
            "chunk_text",
            "metadata",
            "received_at",
        )
        .dropDuplicates(["record_id", "filepath", "chunk_index"])
    )


def validate_staged(
    staged: DataFrame, documents: DataFrame, dimension: int = DIMENSION
) -> DataFrame:
    """Validate each embedded chunk against the constraints of its target tables."""
    has_null_field = (
        isnull("page_content") | isnull("chunk_index") | isnull("embedding")
    )
    row_status = (
        when(has_null_field, "null_field")
        .when(isnotnull("metadata_json") & isnull("parsed"), "bad_json")
        .otherwise(coalesce(vector_validation_error("embedding", dimension), lit("ok")))
    )
    validated = (
        with_parsed_json(staged, "metadata_json")
        .withColumns({"status": row_status, "dimension": array_size("embedding")})
        .drop("parsed")
        .dropDuplicates(["stage_id"])
    )
    known_docs = prune_by_keys(documents, "id", staged.select("doc_id"))
    known_docs = known_docs.select(col("id").alias("doc_id"), lit(True).alias("known"))
    is_orphan = isnull("known") & (col("status") != "null_field")
    return (
        salted_join(validated, known_docs, ["doc_id"], ["stage_id"], "left")
        .withColumn(
            "status", when(is_orphan, "unknown_document").otherwise(col("status"))
        )
        .drop("known")
    )


def validate_vectors(
    staged: DataFrame, chunks: DataFrame, dimension: int = DIMENSION
) -> DataFrame:
    """Validate each staged vector and look up its ``chunk_id`` by document and chunk index.

    ``status`` is ``ok``, the vector's validation error, or ``no_chunk``.
    """
    chunk_ids = prune_by_keys(chunks, "document_id", staged.select("doc_id")).select(
        col("document_id").alias("doc_id"), "chunk_index", col("id").alias("chunk_id")
    )
    lookup_status = when(isnull("chunk_id"), "no_chunk").otherwise("ok")
    status = coalesce(vector_validation_error("embedding", dimension), lookup_status)
    deduped = staged.dropDuplicates(["stage_id"])
    return salted_join(
        deduped, chunk_ids, ["doc_id", "chunk_index"], ["stage_id"], "left"
    ).select("stage_id", "chunk_id", "embedding", "staged_at", status.alias("status"))


def validate_transactions(
    df: DataFrame, transaction_col: str, position_cols: Sequence[str]
) -> DataFrame:
    """Return one outcome per transaction, an atomic group of validated rows.

    ``outcome`` is ``committed`` or ``rolled_back``. ``reason`` lists the violated rules, including
    ``duplicate_position`` when two valid rows share a position.
    """
    is_ok = col("status") == "ok"
    per_position = df.groupBy(transaction_col, *position_cols).agg(
        count("*").alias("n_rows"),
        when(count_if(is_ok) > 1, "duplicate_position").alias("clash"),
        collect_set(when(~is_ok, col("status"))).alias("broken"),
    )
    errors = posexplode(array_append("broken", col("clash"))).alias("nth", "fault")
    is_valid = count("fault") == 0
    reason = array_join(sort_array(collect_set("fault")), ", ")
    return (
        per_position.select(transaction_col, "n_rows", errors)
        .groupBy(transaction_col)
        .agg(
            F.sum(when(col("nth") == 0, col("n_rows"))).alias("n_rows"),
            when(is_valid, "committed").otherwise("rolled_back").alias("outcome"),
            when(~is_valid, reason).alias("reason"),
        )
    )
