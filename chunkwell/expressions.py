"""Shared column expressions for strict JSON parsing, text decoding and vector validation."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    col,
    concat,
    create_map,
    isnull,
    lit,
    replace,
    schema_of_variant,
    size,
    substring,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from chunkwell.defaults import DIMENSION, SIMILARITY_DECIMALS
from chunkwell.matrices import directions, scatter
from chunkwell.session import ALLOW_DUPLICATE_KEYS_CONF

# Maps the first three letters of a variant's Spark type to its JSON type.
JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}


def with_parsed_json(df: DataFrame, column: str = "metadata") -> DataFrame:
    """Parse ``column`` into the variant column ``parsed``; null unless it is one valid JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array with its own hash as a sentinel, which must parse as the second element.
    """
    if df.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_CONF) != "true":
        raise ValueError(
            "Call prepare_session first, or JSON with a repeated key reads as invalid"
        )
    sentinel = xxhash64(column).cast("string")
    wrapped_json = try_parse_json(
        concat(lit("["), column, lit(","), sentinel, lit("]"))
    )
    is_valid = try_variant_get("sealed_json", "$[1]", "string") == sentinel
    return (
        df.withColumn("sealed_json", wrapped_json)
        .withColumn(
            "parsed", when(is_valid, variant_get("sealed_json", "$[0]", "variant"))
        )
        .drop("sealed_json")
    )


def json_type(value: Column) -> Column:
    """Return the JSON type (string, number, boolean, null, array, object); SQL null if missing."""
    type_map = create_map(*(lit(text) for pair in JSON_TYPES.items() for text in pair))
    return type_map[substring(schema_of_variant(value), 1, 3)]


def json_string(value: Column) -> Column:
    """Return the unescaped content of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_int(value: Column) -> Column:
    """Return a 32-bit JSON integer, or null for anything else, including ``3.0`` and ``"3"``."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def decode_text(content_col: str) -> Column:
    """Decode bytes as strict UTF-8 and normalize CRLF and CR to LF. Invalid UTF-8 yields null."""
    text = try_validate_utf8(col(content_col).cast("string"))
    for line_ending in ("\r\n", "\r"):
        text = replace(text, lit(line_ending), lit("\n"))
    return text


def is_finite(vector: Column | str) -> Column:
    """Check that no element is null, NaN or infinite. Returns false for a null vector.

    ``array_contains`` returns null when there is no match and the array contains a null. Relying
    on this avoids a higher-order function and keeps the check eligible for codegen.
    """
    has_nan, has_pos_inf, has_neg_inf = (
        array_contains(vector, lit(value).cast("float"))
        for value in (math.nan, math.inf, -math.inf)
    )
    return (has_nan | has_pos_inf | has_neg_inf).eqNullSafe(False)


def is_nonzero(vector: Column | str) -> Column:
    """Check that the vector has a non-zero element. Returns false for a null vector."""
    return ((array_max(vector) > 0) | (array_min(vector) < 0)).eqNullSafe(True)


def is_well_formed(vector: Column | str, dimension: int = DIMENSION) -> Column:
    """Check that the vector has exactly ``dimension`` finite elements, as required for storage."""
    return size(vector).eqNullSafe(dimension) & is_finite(vector)


def is_usable(vector: Column | str, dimension: int = DIMENSION) -> Column:
    """Check that the vector is well formed and non-zero, so cosine similarity is defined."""
    return is_well_formed(vector, dimension) & is_nonzero(vector)


def vector_validation_error(vector: Column | str, dimension: int = DIMENSION) -> Column:
    """Return the error code for a malformed vector, or null if it is well formed."""
    return (
        when(isnull(vector), "null_vector")
        .when(size(vector) != dimension, "wrong_dimension")
        .when(~is_finite(vector), "not_finite")
    )


def vector_literal(vector_col: str) -> Column:
    """Serialize a vector losslessly as a vector database literal, such as ``[0.25,-1,0]``."""
    elements = array_join(col(vector_col).cast("array<string>"), ",", "null")
    text = concat(lit("["), elements, lit("]"))
    for delimiter in ",]":
        text = replace(text, lit(f".0{delimiter}"), lit(delimiter))
    return text


def cosine(left: Column | str, right: Column | str) -> Column:
    """Compute the rounded cosine similarity of two vectors; null if either is null or all zeros.

    Mismatched dimensions or non-finite elements fail the job.
    """
    return arrow_udf(_cosine_similarity, "double")(left, right)


def _cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    non_null_mask = pc.and_(left.is_valid(), right.is_valid())
    a = directions(left.filter(non_null_mask))
    b = directions(right.filter(non_null_mask))
    if a.shape != b.shape:
        raise ValueError(f"Vectors differ in dimension: {[a.shape[1], b.shape[1]]}")
    similarities = np.einsum("ij,ij->i", a, b).round(SIMILARITY_DECIMALS) + 0.0
    return scatter(
        pa.array(similarities, mask=~(a.any(axis=1) & b.any(axis=1))), non_null_mask
    )
