"""Consistency checks on a store's rows, shared by audits and repairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    is_variant_null,
    isnotnull,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_entries,
    max_by,
    parse_json,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform_values,
    try_element_at,
    try_variant_get,
    when,
)

from chunkwell.expressions import json_string, json_type, with_parsed_json
from chunkwell.operators.chunking import POSITION_KEYS
from chunkwell.operators.joins import salted_join

# Maps each denormalized metadata key to the chunk or document column it duplicates.
MIRRORED_KEYS = {"source": "filepath", "filepath": "filepath", "filename": "filename"}
MIRRORED_KEYS |= {key: key for key in POSITION_KEYS}


def find_provenance_errors(chunks: DataFrame, documents: DataFrame) -> DataFrame:
    """Find the ``MIRRORED_KEYS`` in chunk metadata that do not match their source columns.

    Returns ``chunk_id``, ``meta_key``, ``problem`` (``absent`` or ``differs``) and ``expected``.
    Keys whose source column is null are skipped.
    """
    actual_columns, checks = [], []
    for key, column in MIRRORED_KEYS.items():
        value = try_variant_get("parsed", f"$.{key}", "variant")
        if key in POSITION_KEYS:
            typed_value = when(json_type(value) == "number", value.try_cast("double"))
        else:
            typed_value = json_string(value)
        is_absent = value.isNull() | is_variant_null(value)
        actual_columns.append(
            struct(is_absent.alias("absent"), typed_value.alias("value")).alias(
                f"said_{key}"
            )
        )

        actual = col(f"said_{key}")
        expected = col(column)
        differs = ~actual["value"].eqNullSafe(expected)
        check = struct(
            lit(key).alias("meta_key"),
            when(actual["absent"], "absent").when(differs, "differs").alias("problem"),
            expected.cast("string").alias("expected"),
        )
        checks.append(check)

    actuals = with_parsed_json(chunks).select(
        "id", "document_id", *POSITION_KEYS, *actual_columns
    )
    files = documents.select(col("id").alias("document_id"), "filepath", "filename")
    return (
        salted_join(actuals, files, ["document_id"], ["chunk_index"])
        .select(col("id").alias("chunk_id"), inline(array(*checks)))
        .where(isnotnull("problem") & isnotnull("expected"))
    )


def repair_metadata(chunks: DataFrame, errors: DataFrame) -> DataFrame:
    """Return the chunks listed in ``errors``, with those keys fixed and counted in ``n_mended``.

    Other keys are preserved. Metadata that is not a JSON object is treated as an empty object.
    """
    expected = col("expected")
    as_number = when(col("meta_key").isin(*POSITION_KEYS), parse_json(expected))
    entry = struct("meta_key", to_json(as_number.otherwise(expected.cast("variant"))))
    corrections = errors.groupBy(col("chunk_id").alias("id")).agg(
        map_from_entries(sort_array(collect_list(entry))).alias("mends")
    )
    metadata = col("parsed").try_cast("map<string, variant>")
    unchanged = map_filter(metadata, lambda key, _: ~map_contains_key("mends", key))
    repaired = transform_values("mends", lambda _, value: parse_json(value))
    return (
        with_parsed_json(chunks.join(corrections, "id"))
        .withColumn(
            "metadata", to_json(coalesce(map_concat(unchanged, repaired), repaired))
        )
        .select(*chunks.columns, size("mends").alias("n_mended"))
    )


def get_stale_chunks(chunks: DataFrame) -> DataFrame:
    """Return the chunks loaded before their document's chunk 0, which every load rewrites."""
    added_at = json_string(try_variant_get("parsed", "$.added_at", "variant"))
    load_times = with_parsed_json(chunks).select(
        col("id").alias("chunk_id"),
        "document_id",
        "chunk_index",
        added_at.alias("added_at"),
    )
    latest_loads = load_times.where(col("chunk_index") == 0).select(
        "document_id", col("added_at").alias("current_added_at")
    )
    return (
        salted_join(load_times, latest_loads, ["document_id"], ["chunk_index"])
        .where((col("added_at") < col("current_added_at")).eqNullSafe(True))
        .select(*load_times.columns, "current_added_at")
    )


def get_path_aliases(documents: DataFrame) -> DataFrame:
    """Return documents that share a ``canonical_path``, flagging the ``newest`` in each group."""
    paths = documents.select(
        col("id").alias("document_id"),
        "filepath",
        "updated_at",
        canonical_path(col("filepath")).alias("canonical_path"),
    )
    recency = struct("updated_at", bitwise_not("document_id"))
    duplicate_paths = (
        paths.groupBy("canonical_path")
        .agg(
            count("*").alias("spellings"),
            max_by("document_id", recency).alias("newest_id"),
        )
        .where(col("spellings") > 1)
    )
    is_newest = (col("document_id") == col("newest_id")).alias("newest")
    aliases = salted_join(paths, duplicate_paths, ["canonical_path"], ["document_id"])
    return aliases.select("document_id", "filepath", "canonical_path", is_newest)


def canonical_path(path: Column) -> Column:
    """Remove empty, ``.`` and resolvable ``..`` segments without accessing the file system."""
    is_absolute = path.startswith("/")

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment.isin("", "."), acc)
            .when(segment != "..", array_append(acc, segment))
            .when(try_element_at(acc, lit(-1)) != "..", F.slice(acc, 1, size(acc) - 1))
            .when(is_absolute, acc)
            .otherwise(array_append(acc, segment))
        )

    segments = aggregate(split(path, "/"), array().cast("array<string>"), apply_segment)
    return concat(when(is_absolute, "/").otherwise(""), array_join(segments, "/"))
