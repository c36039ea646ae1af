"""Tests for reading and writing JSON chunk metadata."""

import json
from pyspark.sql.functions import col

from chunkwell.expressions import with_parsed_json
from chunkwell.plans import chunking
from tests import models
from tests.support import assert_rows, rows_of


def assert_metadata_rows(result_df, expected, *key_columns):
    """Assert that rows match, parsing ``json_value`` first since its formatting is unspecified."""
    assert_rows(result_df.drop("json_value"), expected, *key_columns)
    expected_values = {
        tuple(row[name] for name in key_columns): row["value"] for row in expected
    }
    for row in rows_of(result_df):
        assert (
            json.loads(row["json_value"])
            == expected_values[tuple(row[name] for name in key_columns)]
        )


def test_parses_only_well_formed_json(spark):
    valid = [
        "null",
        " 1 ",
        '"a"',
        "[]",
        '{"a": {"b": 1, "b": 2}}',
        '{"a": 1e400}',
        "-0.0",
        "\n{}\t",
    ]
    # Deliberately malformed JSON.
    malformed = [
        "",
        " ",
        "{} x",
        "{}{}",
        "{}]",
        "1,2",
        "1,2]",
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
    ]
    malformed += [
        "{a: 1}",
        '{"a": "\t"}',
        "\ufeff{}",
        "{} // note",
        '"\\x"',
        '"open',
        "[1",
        "tru",
    ]
    metadata_df = spark.createDataFrame(
        [(text,) for text in [*valid, *malformed, None]], "metadata string"
    )
    parsed_df = (
        with_parsed_json(metadata_df)
        .where(col("parsed").isNotNull())
        .select("metadata")
    )
    assert sorted(row.metadata for row in parsed_df.collect()) == sorted(valid)


def test_attach_metadata(spark, tables):
    expected = [
        row | models.make_metadata_row(key, value)
        for row in models.get_delivered_chunks(tables)
        for key, value in row["tags"].items()
    ]
    result_df = chunking.attach_metadata(spark, tables.path)
    assert_metadata_rows(result_df, expected, "delivery_id", "chunk_index", "meta_key")


def test_decode_metadata(spark, tables):
    expected = [
        {"chunk_id": row["id"]} | models.make_metadata_row(key, value)
        for row in tables.store_chunks
        for key, value in models.parse_json_object(row["metadata"]).items()
    ]
    assert_metadata_rows(
        chunking.decode_metadata(spark, tables.path), expected, "chunk_id", "meta_key"
    )


def test_build_chunk_records(spark, tables):
    assert_rows(
        chunking.build_chunk_records(spark, tables.path),
        models.records(tables),
        "record_id",
    )
