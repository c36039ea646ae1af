"""Tests for store repair. The underlying audits are tested in ``test_audits``."""

import json

import pytest

from chunkwell import HashingEmbedder, build_index, repair_store
from chunkwell.operators.consistency import (
    get_path_aliases,
    find_provenance_errors,
    get_stale_chunks,
)
from chunkwell.plans import audits, storage
from chunkwell.store import INDEX
from tests import models
from tests.odd_tables import write_tables
from tests.support import (
    RecordingEmbedder,
    assert_rows,
    create_store_from_export,
    group_rows,
    rows_of,
)


def compute_expected_repaired_chunks(spark, tables):
    """Yield the chunks expected after a repair, computed row by row from the audit results."""
    aliases = rows_of(audits.find_path_aliases(spark, tables.path))
    superseded = {row["document_id"] for row in aliases if not row["newest"]}
    documents = {
        row["id"]: row for row in tables.store_documents if row["id"] not in superseded
    }
    stale = group_rows(
        rows_of(audits.find_stale_chunks(spark, tables.path)), "chunk_id"
    )
    errors = group_rows(
        rows_of(audits.audit_provenance(spark, tables.path)), "chunk_id"
    )
    vectors = {row["chunk_id"]: row["embedding"] for row in tables.store_vectors}
    for chunk in tables.store_chunks:
        if chunk["document_id"] in documents and chunk["id"] not in stale:
            row = documents[chunk["document_id"]] | chunk
            keys = [error["meta_key"] for error in errors[chunk["id"]]]
            corrections = {key: row.get(key, row["filepath"]) for key in keys}
            yield row | {
                "chunk_id": chunk["id"],
                "metadata": models.parse_json_object(chunk["metadata"]) | corrections,
                "embedding": vectors.get(chunk["id"])
                or models.embed(chunk["chunk_text"]),
                "n_mended": len(keys),
                "added": chunk["id"] not in vectors,
            }


def test_repair_store(spark, tables, store):
    result = storage.repair_store(spark, tables.path, store.path)
    expected = list(compute_expected_repaired_chunks(spark, tables))
    assert_rows(result.drop("metadata"), expected, "chunk_id")
    metadata = {row.chunk_id: json.loads(row.metadata) for row in result.collect()}
    assert metadata == {row["chunk_id"]: row["metadata"] for row in expected}

    snapshot = store.snapshot()
    assert snapshot.chunks.count() == snapshot.embeddings.count() == len(expected)
    assert (
        get_path_aliases(snapshot.documents).isEmpty()
        and get_stale_chunks(snapshot.chunks).isEmpty()
    )
    assert find_provenance_errors(snapshot.chunks, snapshot.documents).isEmpty()
    assert repair_store(store).removed.collect() == []
    assert store.snapshot().version == snapshot.version


def test_repair_fixes_known_errors_atomically(spark, tmp_path):
    def make_chunk(chunk_id, document_id, chunk_index, metadata):
        return (
            chunk_id,
            document_id,
            f"text {chunk_id}",
            chunk_index,
            None,
            None,
            metadata,
            None,
        )

    write_tables(
        tmp_path,
        store_documents=[
            (n, p, 'b"', None, None) for n, p in enumerate(["a/b", "a//b", "c"], 1)
        ],
        store_chunks=[
            make_chunk(
                10,
                1,
                0,
                '{"added_at": "2025-02", "chunk_index": "0", "x": {"y": null}}',
            ),
            make_chunk(11, 1, 1, '{"added_at": "2025-01"}'),
            make_chunk(12, 1, 2, "[1]"),
            make_chunk(20, 2, 0, None),
            make_chunk(90, 9, 0, None),
        ],
        store_vectors=[(n, models.embed(f"other {n}"), None) for n in (10, 11, 77)],
    )
    store = create_store_from_export(spark, str(tmp_path), tmp_path / "store")
    build_index(store, lists=2)
    with pytest.raises(ValueError, match="dimension"):
        repair_store(store, HashingEmbedder(8))
    assert store.snapshot().chunks.count() == 5

    embedder = RecordingEmbedder(spark)
    repair_store(store, embedder)
    snapshot = store.snapshot()
    embedder.assert_saw(["text 12"])
    assert sorted(snapshot.report("removed_rows").collect()) == [
        ("chunks", 11, "stale"),
        ("chunks", 20, "cascade"),
        ("chunks", 90, "no_document"),
        ("documents", 2, "alias"),
        ("embeddings", 11, "cascade"),
        ("embeddings", 77, "no_chunk"),
    ]
    assert sorted(row.id for row in snapshot.documents.collect()) == [1, 3]
    assert sorted(row.chunk_id for row in snapshot.read(INDEX).collect()) == [10, 12]
    provenance = {"source": "a/b", "filepath": "a/b", "filename": 'b"'}
    assert {row.id: json.loads(row.metadata) for row in snapshot.chunks.collect()} == {
        10: provenance | {"added_at": "2025-02", "chunk_index": 0, "x": {"y": None}},
        12: provenance | {"chunk_index": 2},
    }
