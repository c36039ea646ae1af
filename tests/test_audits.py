"""Tests for the store's data quality checks and profiling reports."""

from collections import Counter
from datetime import datetime

from pyspark.sql.functions import col

from chunkwell.operators.consistency import canonical_path
from chunkwell.plans import audits
from tests import models
from tests.odd_tables import write_tables
from tests.support import Tables, assert_rows, group_rows, rows_of


def compute_expected_violations(documents, chunks, vectors, dimension=384):
    def count_duplicates(rows, *key_columns):
        keys = [tuple(row[name] for name in key_columns) for row in rows]
        return sum(count - 1 for key, count in Counter(keys).items() if None not in key)

    def count_rows_with_nulls(rows, *columns):
        return sum(any(row[name] is None for name in columns) for row in rows)

    def count_orphans(rows, foreign_key, parents):
        allowed_ids = {None, *(parent["id"] for parent in parents)}
        return sum(row[foreign_key] not in allowed_ids for row in rows)

    embeddings = [row["embedding"] for row in vectors if row["embedding"] is not None]
    return {
        "document_id_unique": count_duplicates(documents, "id"),
        "filepath_unique": count_duplicates(documents, "filepath"),
        "chunk_id_unique": count_duplicates(chunks, "id"),
        "chunk_position_unique": count_duplicates(chunks, "document_id", "chunk_index"),
        "vector_id_unique": count_duplicates(vectors, "chunk_id"),
        "document_not_null": count_rows_with_nulls(
            documents, "id", "filepath", "filename"
        ),
        "chunk_not_null": count_rows_with_nulls(
            chunks, "id", "document_id", "chunk_text", "chunk_index"
        ),
        "vector_not_null": count_rows_with_nulls(vectors, "chunk_id", "embedding"),
        "chunk_has_document": count_orphans(chunks, "document_id", documents),
        "vector_has_chunk": count_orphans(vectors, "chunk_id", chunks),
        "vector_dimension": sum(len(vector) != dimension for vector in embeddings),
        "vector_finite": sum(not models.is_finite(vector) for vector in embeddings),
    }


def normalize_path(path):
    segments = []
    for segment in path.split("/"):
        if segment == ".." and segments and segments[-1] != "..":
            segments.pop()
        elif segment not in ("", ".") and not (
            segment == ".." and path.startswith("/")
        ):
            segments.append(segment)
    return "/" * path.startswith("/") + "/".join(segments)


def test_check_constraints(spark, tables):
    staged = [
        row
        | dict.fromkeys(["id", "chunk_id"], object())
        | {"document_id": row["doc_id"], "chunk_text": row["page_content"]}
        for row in models.deduplicate_log(tables.staged_chunks, "stage_id", "staged_at")
    ]
    documents = tables.store_documents
    chunks = tables.store_chunks
    vectors = tables.store_vectors
    before = compute_expected_violations(documents, chunks, vectors)
    after = compute_expected_violations(documents, chunks + staged, vectors + staged)
    expected = [
        {"rule": rule, "in_store": before[rule], "with_staged": after[rule]}
        for rule in before
    ]
    assert_rows(audits.check_constraints(spark, tables.path), expected, "rule")


def test_check_constraints_detects_violations_of_every_rule(spark, tmp_path):
    documents = [(1, "a", "a"), (1, "a", None), (None, None, "b"), (None, None, "b")]
    chunks = [
        (1, 1, "x", 0),
        (1, 1, None, 0),
        (2, 9, "x", None),
        (None, 9, "x", None),
        (3, None, "", 0),
    ]
    vectors = [(1, [1.0, None]), (1, [1.0]), (7, None), (None, [float("inf"), 0.0])]
    write_tables(
        tmp_path,
        store_documents=[(*row, None, None) for row in documents],
        store_chunks=[(*row, None, None, None, None) for row in chunks],
        store_vectors=[(*row, None) for row in vectors],
    )
    invalid_tables = Tables(tmp_path)
    expected = compute_expected_violations(
        invalid_tables.store_documents,
        invalid_tables.store_chunks,
        invalid_tables.store_vectors,
        2,
    )
    assert all(expected.values())
    counts = audits.check_constraints(spark, invalid_tables.path, dimension=2).collect()
    assert sorted(counts) == sorted(
        (rule, count, count) for rule, count in expected.items()
    )


def test_audit_provenance(spark, tables):
    documents = {row["id"]: row for row in tables.store_documents}
    expected = []
    for chunk in tables.store_chunks:
        if (document := documents.get(chunk["document_id"])) is None:
            continue
        expected_metadata = {key: document[key] for key in ("filepath", "filename")}
        expected_metadata |= {"source": document["filepath"]} | {
            key: chunk[key] for key in models.POSITION_COLUMNS
        }
        for key, value in expected_metadata.items():
            actual = models.parse_json_object(chunk["metadata"]).get(key)
            if value is not None and (actual != value or isinstance(actual, bool)):
                problem = "absent" if actual is None else "differs"
                expected.append(
                    {
                        "chunk_id": chunk["id"],
                        "meta_key": key,
                        "problem": problem,
                        "expected": str(value),
                    }
                )
    assert_rows(
        audits.audit_provenance(spark, tables.path), expected, "chunk_id", "meta_key"
    )


def test_find_stale_chunks(spark, tables):
    timestamps = {
        (row["document_id"], row["chunk_index"]): models.parse_json_object(
            row["metadata"]
        ).get("added_at")
        for row in tables.store_chunks
    }
    embedded_ids = {row["chunk_id"] for row in tables.store_vectors}
    expected = []
    for row in tables.store_chunks:
        chunk_ts, current_ts = (
            timestamps.get((row["document_id"], index))
            for index in (row["chunk_index"], 0)
        )
        if (
            isinstance(chunk_ts, str)
            and isinstance(current_ts, str)
            and chunk_ts < current_ts
        ):
            audit_fields = {
                "added_at": chunk_ts,
                "current_added_at": current_ts,
                "searchable": row["id"] in embedded_ids,
            }
            expected.append(row | audit_fields | {"chunk_id": row["id"]})
    assert_rows(audits.find_stale_chunks(spark, tables.path), expected, "chunk_id")


def test_canonical_paths(spark):
    cases = {
        "": "",
        "/": "/",
        "//a/": "/a",
        "/../a": "/a",
        "a/..": "",
        "../a/../../b": "../../b",
    }
    paths_df = spark.createDataFrame([(path,) for path in cases], "path string")
    assert dict(paths_df.select("path", canonical_path(col("path"))).collect()) == cases


def test_find_path_aliases(spark, tables):
    chunk_counts = Counter(row["document_id"] for row in tables.store_chunks)
    expected = []
    for path, group in group_rows(
        tables.store_documents, lambda row: normalize_path(row["filepath"])
    ).items():
        latest = max(
            group, key=lambda row: (row["updated_at"] or datetime.min, -row["id"])
        )
        expected += [
            row
            | {"document_id": row["id"], "canonical_path": path}
            | {"n_chunks": chunk_counts[row["id"]], "newest": row is latest}
            for row in group
            if len(group) > 1
        ]
    assert_rows(audits.find_path_aliases(spark, tables.path), expected, "document_id")


def test_metadata_key_profile(spark, tables):
    entries = [
        row | models.make_metadata_row(key, value)
        for row in tables.store_chunks
        for key, value in models.parse_json_object(row["metadata"]).items()
    ]
    expected = [
        group[0]
        | {"n_chunks": len(group), "n_documents": len(group_rows(group, "document_id"))}
        | {"coverage": len(group) / len(tables.store_chunks)}
        for group in group_rows(
            entries, lambda row: (row["meta_key"], row["value_type"])
        ).values()
    ]
    assert_rows(
        audits.metadata_key_profile(spark, tables.path),
        expected,
        "meta_key",
        "value_type",
    )


def test_chunk_length_estimates(spark, tables):
    def get_chunk_size(chunk):
        size = models.parse_json_object(chunk["metadata"]).get("chunk_size")
        return size if type(size) is int and 0 < size < 2**31 else 0

    groups = group_rows(tables.store_chunks, get_chunk_size)
    result = rows_of(audits.chunk_length_estimates(spark, tables.path))
    assert sorted(row["chunk_size"] for row in result) == sorted(groups)
    for row in result:
        size = row["chunk_size"]
        lengths = [len(chunk["chunk_text"]) for chunk in groups[size]]
        assert (row["n_chunks"], row["max_chars"]) == (len(lengths), max(lengths))
        assert row["n_oversize"] == (
            sum(length > size for length in lengths) if size else None
        )
        n_documents = len(group_rows(groups[size], "document_id"))
        assert abs(row["n_documents"] - n_documents) <= max(0.1 * n_documents, 2)
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_chars"]
            assert estimate in lengths
            assert (
                sum(length < estimate for length in lengths) / len(lengths)
                <= percentile / 100 + 0.005
            )
            assert (
                sum(length <= estimate for length in lengths) / len(lengths)
                >= percentile / 100 - 0.005
            )
