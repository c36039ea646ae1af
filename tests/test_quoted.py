"""Tests for reading a single CSV file in parallel splits. The malformed input is synthetic."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from chunkwell.sources import delimited
from chunkwell.sources.delimited import dump_table, restore_table
from chunkwell.sources.quoted import read_in_splits
from chunkwell.sources.tables import STORE_CHUNKS_SCHEMA, STORE_VECTORS_SCHEMA
from chunkwell.store import CHUNKS, EMBEDDINGS
from tests.support import get_executed_plan

NOTES_SCHEMA = StructType().add("id", "long").add("text", "string")


@pytest.fixture(autouse=True)
def small_splits(spark, monkeypatch):
    monkeypatch.setattr(delimited, "MAX_WHOLE_FILE_BYTES", 2048)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("files", [1, 3])
def test_special_characters_round_trip_across_splits(spark, tmp_path, request, files):
    if files > 1:
        request.getfixturevalue("no_broadcast")
    rng = random.Random(files)
    parts = [*'",\\\n\n\n\r \té\x00\ufeff\uffff#😀', '\n1,2,"3",4,,,,\n']
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(600)]
    texts[100:500:100] = ["7,8,row,9,,,,\n" * 600, "x" * 5000, "\n" * 5000, '"' * 5000]
    timestamps = [None, datetime(1, 1, 1), datetime(2025, 3, 9, 2, 30, 0, 1)]
    rows = [
        (
            n,
            -1,
            text,
            0,
            None,
            2,
            rng.choice([None, *texts[:50]]),
            rng.choice(timestamps),
        )
        for n, text in enumerate(texts)
    ]
    dump_table(
        CHUNKS,
        spark.createDataFrame(rows, STORE_CHUNKS_SCHEMA).coalesce(files),
        str(tmp_path),
    )
    restored = restore_table(spark, CHUNKS, str(tmp_path))
    assert "csv" not in get_executed_plan(restored).lower()
    assert sorted(restored.collect()) == rows


def test_split_boundary_can_fall_on_any_line_of_multiline_record(spark, tmp_path):
    rows = [(n, "\n".join(["abcdefg"] * (n % 7))) for n in range(60)]
    lines = "".join(f'{n},"{text}"\n' + "\n" * (n % 9 == 0) for n, text in rows)
    (tmp_path / "notes.csv").write_text(f"id,text\n{lines}60,")
    (tmp_path / "header.csv").write_text("id,text\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "19")
    assert sorted(read_in_splits(spark, str(tmp_path), NOTES_SCHEMA).collect()) == [
        *rows,
        (60, None),
    ]


@pytest.mark.parametrize(
    "line", ['2,"open\nto the end', '2,a"b"', "2", "2,a,b", "two,a"]
)
def test_malformed_record_fails_job(spark, tmp_path, line):
    (tmp_path / "notes.csv").write_text(f"id,text\n1,fine\n{line}\n")
    with pytest.raises(Exception, match="Malformed"):
        read_in_splits(spark, str(tmp_path), NOTES_SCHEMA).collect()


def test_single_vector_file_is_split_without_shuffle(spark, tmp_path):
    rows = [(n, [n / 4, -1.0, 0.0], None) for n in range(1000)]
    dump_table(
        EMBEDDINGS,
        spark.createDataFrame(rows, STORE_VECTORS_SCHEMA).coalesce(1),
        str(tmp_path),
    )
    restored = restore_table(spark, EMBEDDINGS, str(tmp_path), 3)
    assert "Exchange" not in get_executed_plan(restored)
    assert sorted(restored.collect()) == rows
    assert restored.select(spark_partition_id()).distinct().count() > 5
