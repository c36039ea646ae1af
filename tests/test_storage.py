"""Tests for store transactions, table schemas, ID assignment and single-table upserts."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when

from chunkwell.jobs.ingest import PROGRESS, ingest_texts
from chunkwell.jobs.maintenance import EXPORTS, compact, create_store, delete_documents
from chunkwell.jobs.writes import get_or_assign_id
from chunkwell.plans import storage
from chunkwell.store import CHUNKS, DOCUMENTS, Snapshot, Store
from tests import models
from tests.support import assert_rows, assert_stored_ids_preserved, group_rows, rows_of


def documents(spark, **paths):
    rows = pa.table({"id": list(paths.values()), "filepath": list(paths)})
    defaults = {
        "filename": lit("name"),
        "created_at": lit(None),
        "updated_at": lit(None),
    }
    return spark.createDataFrame(rows).withColumns(defaults)


def collect_document_paths(snapshot):
    return sorted(snapshot.documents.select("id", "filepath").collect())


def test_snapshots_only_see_committed_transactions(spark, store):
    with store.transaction() as txn:
        txn.replace(DOCUMENTS, documents(spark, a=1, b=2))
    first_snapshot = store.snapshot()
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.upsert(DOCUMENTS, documents(spark, lost=1))
        assert collect_document_paths(txn) == [(1, "lost"), (2, "b")]
        raise ZeroDivisionError
    with store.transaction() as txn:
        txn.upsert(DOCUMENTS, documents(spark, c=2, d=3))
        assert collect_document_paths(store.snapshot()) == [(1, "a"), (2, "b")]
    assert collect_document_paths(Store(spark, store.path).snapshot()) == [
        (1, "a"),
        (2, "c"),
        (3, "d"),
    ]
    assert collect_document_paths(first_snapshot) == [(1, "a"), (2, "b")]


def test_conflicting_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as slow_txn:
        slow_txn.upsert(DOCUMENTS, documents(spark, slow=1))
        with Store(spark, store.path).transaction() as quick_txn:
            quick_txn.upsert(DOCUMENTS, documents(spark, quick=1))
    assert collect_document_paths(store.snapshot()) == [(1, "quick")]


@pytest.mark.parametrize("compaction_share", [0, 1000])
def test_compaction_preserves_upserts_and_deletes(
    spark, store, monkeypatch, compaction_share
):
    monkeypatch.setattr("chunkwell.store.MAX_FOLDERS", 2)
    monkeypatch.setattr("chunkwell.store.COMPACTION_SHARE", compaction_share)
    with store.transaction() as txn:
        txn.replace(DOCUMENTS, documents(spark, a=1, b=2, c=3))
        txn.delete(DOCUMENTS, documents(spark, a=1, b=2))
        txn.upsert(DOCUMENTS, documents(spark, back=2, d=4))
        txn.upsert(DOCUMENTS, documents(spark, again=2, e=5))
        txn.delete(DOCUMENTS, documents(spark, d=4))
    expected = [(2, "again"), (3, "c"), (5, "e")]
    assert collect_document_paths(store.snapshot()) == expected
    compact(store)
    assert collect_document_paths(store.snapshot()) == expected
    assert (
        len(
            {file.rsplit("/", 1)[0] for file in store.snapshot().documents.inputFiles()}
        )
        == 1
    )


@pytest.mark.parametrize(
    ("table", "column", "spoil"),
    [
        (0, "filename", lambda name: nullif(name, lit("other"))),
        (2, "embedding", lambda vector: F.slice(vector, 1, 383)),
    ],
)
def test_constraint_violation_leaves_store_empty(
    spark, odd, store, table, column, spoil
):
    export_dfs = [
        spark.read.parquet(f"{odd.path}/{name}.parquet") for name in EXPORTS.values()
    ]
    export_dfs[table] = export_dfs[table].withColumn(column, spoil(column))
    with pytest.raises(Exception, match=f"{column} must hold"):
        create_store(store, *export_dfs)
    assert store.snapshot().chunks.isEmpty()


def test_store_tables(spark, tables, store):
    nullable_columns = {
        "created_at",
        "updated_at",
        "start_char",
        "end_char",
        "metadata",
    }
    length_columns = {"filepath", "filename", "chunk_text", "metadata", "embedding"}
    expected = []
    for table, export in EXPORTS.items():
        rows = getattr(tables, export)
        for column in rows[0]:
            values = [row[column] for row in rows if row[column] is not None]
            expected.append(
                {
                    "table_name": table.name,
                    "column_name": column,
                    "required": column not in nullable_columns,
                }
                | {"n_rows": len(rows), "n_nulls": len(rows) - len(values)}
                | {
                    "total_length": (
                        sum(map(len, values)) if column in length_columns else None
                    )
                }
            )
    assert len(expected) == 16
    assert_rows(
        storage.store_tables(spark, tables.path, store.path),
        expected,
        "table_name",
        "column_name",
    )
    file_schema = spark.read.parquet(*store.snapshot().chunks.inputFiles()).schema
    assert [column.metadata for column in file_schema] == [
        column.metadata for column in CHUNKS.columns
    ]


def test_assign_ids(spark, tables):
    stored_documents = {row["filepath"]: row["id"] for row in tables.store_documents}
    stored_chunks = {
        (row["document_id"], row["chunk_index"]): row["id"]
        for row in tables.store_chunks
    }
    feed_keys = {
        (row["filepath"], row["chunk_index"])
        for row in models.records(tables)
        if row["status"] == "ok"
    }
    result = rows_of(storage.assign_ids(spark, tables.path))
    assert sorted((row["filepath"], row["chunk_index"]) for row in result) == sorted(
        feed_keys
    )

    pairs = {(row["filepath"], row["document_id"]) for row in result}
    assert (
        len(pairs)
        == len(group_rows(result, "filepath"))
        == len(group_rows(result, "document_id"))
    )
    assert len(group_rows(result, "chunk_id")) == len(result)
    used_doc_ids = {
        *stored_documents.values(),
        *(doc_id for doc_id, _ in stored_chunks),
    }
    for row in result:
        doc_id = stored_documents.get(row["filepath"])
        chunk_id = stored_chunks.get((doc_id, row["chunk_index"]))
        assert (row["stored_document_id"], row["stored_chunk_id"]) == (doc_id, chunk_id)
        assert (
            row["document_id"] not in used_doc_ids
            if doc_id is None
            else row["document_id"] == doc_id
        )
        assert (
            row["chunk_id"] not in stored_chunks.values()
            if chunk_id is None
            else row["chunk_id"] == chunk_id
        )


def test_new_ids_are_distinct_and_independent_of_row_order(spark):
    stored_id = when(col("key") < 10, col("key"))
    keys_df = spark.range(200_000).toDF("key").withColumn("stored", stored_id)
    ascending_df, descending_df = (
        df.withColumn("id", get_or_assign_id("stored", ["key"], 9))
        for df in (keys_df, keys_df.orderBy("key", ascending=False))
    )
    assert ascending_df.select("id").distinct().count() == 200_000
    assert ascending_df.exceptAll(descending_df).isEmpty()


def test_upsert_documents(spark, tables, store):
    expected = {
        row["filepath"]: row | {"action": "kept"} for row in tables.store_documents
    }
    rejected = []
    for record in models.deduplicate_log(tables.chunk_feed, "record_id", "received_at"):
        file_fields = {
            key: models.parse_json_object(record["metadata"]).get(key)
            for key in ("filepath", "filename")
        }
        if not all(isinstance(value, str) for value in file_fields.values()):
            rejected.append(record)
            continue
        new_row = file_fields | {
            "created_at": record["received_at"],
            "action": "inserted",
        }
        row = expected.setdefault(file_fields["filepath"], new_row)
        row.update(
            updated_at=record["received_at"],
            action=row["action"].replace("kept", "updated"),
        )
    result = storage.upsert_documents(spark, tables.path, store.path)
    assert_rows(result.drop("id"), expected.values(), "filepath")
    assert result.select("id").distinct().count() == len(expected)
    assert_stored_ids_preserved(store, tables)
    assert_rows(
        store.snapshot().report("records_without_file").select("record_id"),
        rejected,
        "record_id",
    )


def test_upsert_chunks(spark, tables, store):
    expected = {
        (row["document_id"], row["chunk_index"]): row | {"action": "kept"}
        for row in tables.store_chunks
    }
    valid_rows = models.get_valid_staged_chunks(tables)
    for staged in valid_rows:
        new_row = {
            "document_id": staged["doc_id"],
            "created_at": staged["staged_at"],
            "action": "inserted",
        }
        row = expected.setdefault((staged["doc_id"], staged["chunk_index"]), new_row)
        row.update(
            staged, chunk_text=staged["page_content"], metadata=staged["metadata_json"]
        )
        row["action"] = row["action"].replace("kept", "updated")
    result = storage.upsert_chunks(spark, tables.path, store.path)
    assert_rows(result.drop("id"), expected.values(), "document_id", "chunk_index")
    assert result.select("id").distinct().count() == len(expected)
    assert_stored_ids_preserved(store, tables)
    rejected_df = store.snapshot().report("refused_rows")
    assert rejected_df.count() == len(
        group_rows(tables.staged_chunks, "stage_id")
    ) - len(valid_rows)


def test_rejected_staged_rows_are_written_with_all_columns(spark, odd, tmp_path):
    validation_results = rows_of(
        storage.validate_staged_rows(spark, odd.path, tmp_path)
    )
    staged = {row["stage_id"]: row for row in odd.staged_chunks}
    expected = [
        staged[row["stage_id"]] | row
        for row in validation_results
        if row["status"] != "ok"
    ]
    report_df = spark.read.parquet(f"{tmp_path}/refused_rows").drop("embedding")
    assert_rows(report_df, expected, "stage_id")


def test_unmatched_delete_requests_are_reported(spark, odd, store):
    storage.delete_documents(spark, odd.path, store.path)
    model_store = models.InMemoryStore(odd)
    expected = [
        row
        for row in models.deduplicate_log(
            odd.delete_requests, "delete_id", "requested_at"
        )
        if row["filepath"] not in model_store.documents
        or (
            row["chunk_index"] is not None
            and not model_store.get(row["filepath"], row["chunk_index"])
        )
    ]
    assert_rows(store.snapshot().report("unmatched_deletes"), expected, "delete_id")


def test_folder_count_stays_bounded_across_commits(spark, store, monkeypatch):
    monkeypatch.setattr("chunkwell.store.MAX_FOLDERS", 3)
    monkeypatch.setattr("chunkwell.store.COMPACTION_SHARE", 1000)
    for i in range(9):
        with store.transaction() as txn:
            txn.upsert(DOCUMENTS, documents(spark, **{f"v{i}": i % 4}))
            txn.append(PROGRESS, spark.range(i, i + 1, 1, 1).toDF("delivery_id"))
            txn.set_aside("seen", spark.range(i, i + 1, 1, 1))
    snapshot = store.snapshot()
    for df in (snapshot.documents, snapshot.read(PROGRESS), snapshot.report("seen")):
        assert len({file.rsplit("/", 1)[0] for file in df.inputFiles()}) <= 4
    assert collect_document_paths(snapshot) == [
        (0, "v8"),
        (1, "v5"),
        (2, "v6"),
        (3, "v7"),
    ]
    assert snapshot.read(PROGRESS).count() == snapshot.report("seen").count() == 9


def test_deleted_ids_are_not_reused(spark, store, monkeypatch):
    def ingest_document(path):
        texts_df = spark.createDataFrame(
            [(path, "text")], "filepath string, text string"
        )
        return ingest_texts(store, texts_df).chunks.first()

    old_chunk = ingest_document("a")
    delete_documents(
        store, spark.createDataFrame([("a", None)], "filepath string, chunk_index int")
    )
    compact(store)
    new_chunk = ingest_document("a")
    assert new_chunk.id > old_chunk.id and new_chunk.document_id > old_chunk.document_id

    monkeypatch.delattr(Snapshot, "_scan")
    with store.transaction() as txn:
        assert txn.highest_id(CHUNKS) == new_chunk.id


def test_duplicate_filepaths_do_not_mix_chunks_from_different_texts(spark, store):
    rows = [(str(n), text) for n in range(8) for text in (f"A\n\nB\n\n{n}", f"x{n}")]
    texts_df = spark.createDataFrame(rows, "filepath string, text string")
    chunks_df = ingest_texts(store, texts_df, chunk_size=1).chunks.orderBy(
        "chunk_index"
    )
    chunk_groups = group_rows(rows_of(chunks_df), "document_id").values()
    full_texts = {
        "\n\n".join(chunk["chunk_text"] for chunk in group) for group in chunk_groups
    }
    assert len(full_texts) == 8 and full_texts <= {text for _, text in rows}
