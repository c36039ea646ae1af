"""Tests for reading and ingesting directories of text files, including through the CLI."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chunkwell.cli import main
from chunkwell.jobs.ingest import ingest_files
from chunkwell.session import get_checkpoint_dir
from chunkwell.sources.files import read_text_files
from chunkwell.store import CHUNKS, DOCUMENTS
from tests import models
from tests.support import assert_rows, recorded_jobs, rows_of

# Synthetic test data; bad.txt is deliberately invalid UTF-8.
FILES = {
    "crlf.txt": b"x\r\n\r\ny\r",
    "a b+c%20.txt": "\ufeffé ".encode(),
    "d1/n.txt": b"x",
    "d2/deep/er/n.txt": b"x",
    "_dir/.hidden": b"h",
    "_dir/_SUCCESS": b"s",
    "[1],{2}*#?.md": b"g",
    "雪 12:30.gz": b"not compressed",
    "empty.txt": b"",
    "blank.txt": b" \n",
    "bad.txt": b"a\xffb",
}


@pytest.fixture
def tree(tmp_path):
    root = tmp_path / "a tree%"
    for name, content in FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    (root / "nothing").mkdir()
    return root


def test_reads_each_file_once_regardless_of_name(spark, tree):
    expected = [
        {"filepath": name, "filename": name.split("/")[-1]}
        | {"valid": name != "bad.txt", "text": models.decode(content)}
        for name, content in FILES.items()
        if content
    ]
    paths = [tree, tree / "d1", f"file://{tree}/_dir/.hidden"]
    assert_rows(read_text_files(spark, paths, relative_to=tree), expected, "filepath")


def test_paths_are_absolute_by_default(spark, tree):
    assert (
        read_text_files(spark, f"{tree}/d2/../d1/./n.txt").first().filepath
        == f"{tree}/d1/n.txt"
    )


def test_strict_mode_raises_on_invalid_utf8(spark, tree):
    with pytest.raises(Exception, match="Not valid UTF-8: .*bad.txt"):
        read_text_files(spark, tree, strict=True).collect()


def test_missing_path_or_invalid_setting_commits_nothing(store, tree):
    with pytest.raises(FileNotFoundError, match="missing.txt"):
        ingest_files(store, [tree, tree / "missing.txt"])
    with pytest.raises(ValueError, match="overlap"):
        ingest_files(store, tree, chunk_size=10, chunk_overlap=11)
    assert store.snapshot().version == 0


def test_ingest_files(spark, store, tree):
    checkpoints_before = set(Path(get_checkpoint_dir(spark)).glob("chunkwell/*"))
    user_metadata = {
        "source": "x",
        "chunk_index": 9,
        "tags": ["a", {"b": True}],
        "z": None,
    }
    result = ingest_files(store, tree, 3, 1, metadata=user_metadata, relative_to=tree)
    assert (
        set(Path(get_checkpoint_dir(spark)).glob("chunkwell/*")) == checkpoints_before
    )
    assert result.files_processed == len(FILES) - 1
    assert store.snapshot().report("undecodable_files").collect() == [("bad.txt",)]
    assert store.snapshot().documents.count() == len(FILES) - 3

    is_second_chunk = (col("filepath") == "crlf.txt") & (col("chunk_index") == 1)
    (chunk,) = rows_of(store.snapshot().contents().where(is_second_chunk))
    assert (chunk["chunk_text"], chunk["embedding"]) == ("y", models.embed("y"))
    assert json.loads(chunk["metadata"]) == {
        **user_metadata,
        **dict.fromkeys(["source", "filepath", "filename"], "crlf.txt"),
        "chunk_size": 3,
        "chunk_overlap": 1,
        "added_at": chunk["created_at"].isoformat(),
        "chunk_index": 1,
        "start_char": 1,
        "end_char": 2,
    }


def test_command_line(store, tree, capsys):
    def run_cli(*args):
        main([store.path, *map(str, args)])
        return capsys.readouterr().out

    assert run_cli("add", tree) == "10 file(s) read, 1 not UTF-8, 8 chunk(s) stored\n"
    run_cli("index", "--lists", 2)
    assert run_cli("query", "Compressed?", "--probes", 2).startswith(
        "#1  similarity 0.707\nnot compressed\n"
    )
    assert run_cli("delete", tree / "雪 12:30.gz", "unknown") == "not stored: unknown\n"
    run_cli("compact")
    assert run_cli("repair") == "0 row(s) removed, 0 chunk(s) mended, 0 embedded\n"
    assert "compressed" not in run_cli("query", "compressed", "--top-k", 20)


def test_ingest_runs_no_extra_spark_jobs_for_counts(spark, store, tree):
    with recorded_jobs(spark) as listing_jobs:
        read_text_files(spark, tree)
    with recorded_jobs(spark) as first_run_jobs:
        ingest_files(store, tree)
    with recorded_jobs(spark) as second_run_jobs:
        ingest_files(store, tree)
    assert (len(listing_jobs), len(first_run_jobs), len(second_run_jobs)) == (1, 14, 17)
    with store.transaction() as txn, recorded_jobs(spark) as lookup_jobs:
        max_ids = [txn.highest_id(table) for table in (DOCUMENTS, CHUNKS)]
    assert not lookup_jobs
    assert max_ids == [
        df.agg(F.max("id")).first()[0] for df in (txn.documents, txn.chunks)
    ]


def test_accepts_paths_as_dataframe(spark, tree):
    path_rows = [(f"{tree}/_dir",), (f"file://{tree}/d1/n.txt",), (f"{tree}/d1/n.txt",)]
    files_df = read_text_files(
        spark, spark.createDataFrame(path_rows, "path string"), relative_to=tree
    )
    assert sorted(row.filepath for row in files_df.collect()) == [
        "_dir/.hidden",
        "_dir/_SUCCESS",
        "d1/n.txt",
    ]
