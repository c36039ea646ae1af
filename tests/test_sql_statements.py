"""Tests that compare Spark query results with their reference SQL run in DuckDB."""

import pytest

from chunkwell.plans import (
    audits,
    audits_sql,
    indexing,
    indexing_sql,
    retrieval,
    retrieval_sql,
    search,
    search_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
)
from tests.support import assert_rows

QUERY_RANK_KEY = ("query_id", "rank")
REQUEST_RANK_KEY = ("request_id", "rank")
CHUNK_POSITION_KEY = ("document_id", "chunk_index")
TABLE_ROW_KEY = ("table_name", "id")

SQL_CASES = [
    (search.cosine_similarity, search_sql.ADJACENT_SIMILARITY_SQL, ("chunk_id",)),
    (search.topk_exact, search_sql.NEAREST_VECTORS_SQL, QUERY_RANK_KEY),
    (search.topk_single_query, search_sql.NEAREST_TO_FIRST_VECTOR_SQL, ("rank",)),
    (search.rank_results, search_sql.RESULT_LISTS_SQL, QUERY_RANK_KEY),
    (search.search_filtered, search_sql.FILTERED_HITS_SQL, QUERY_RANK_KEY),
    (
        search.search_above_threshold,
        search_sql.HITS_ABOVE_THRESHOLD_SQL,
        QUERY_RANK_KEY,
    ),
    (search.search_documents, search_sql.TOP_DOCUMENTS_SQL, QUERY_RANK_KEY),
    (search.search_distinct_texts, search_sql.TOP_DISTINCT_TEXTS_SQL, QUERY_RANK_KEY),
    (search.search_with_context, search_sql.PASSAGES_SQL, QUERY_RANK_KEY),
    (search.search_after_changes, search_sql.HITS_AFTER_CHANGES_SQL, QUERY_RANK_KEY),
    (search.search_hybrid, search_sql.HYBRID_HITS_SQL, QUERY_RANK_KEY),
    (retrieval.retrieve, retrieval_sql.ANSWERS_SQL, REQUEST_RANK_KEY),
    (
        retrieval.document_hit_counts,
        retrieval_sql.HITS_PER_DOCUMENT_SQL,
        ("document_id",),
    ),
    (indexing.assign_ivf_lists, indexing_sql.LIST_ASSIGNMENT_SQL, ("chunk_id",)),
    (indexing.topk_ivf, indexing_sql.PROBED_HITS_SQL, QUERY_RANK_KEY),
    (indexing.ivf_recall_by_probes, indexing_sql.RECALL_BY_PROBES_SQL, ("probes",)),
    (indexing.maintain_ivf, indexing_sql.LIST_REASSIGNMENTS_SQL, ("chunk_id",)),
    (storage.join_chunks, storage_sql.SEARCHABLE_VIEW_SQL, ("chunk_id",)),
    (storage.validate_staged_rows, storage_sql.STAGED_VALIDATION_SQL, ("stage_id",)),
    (storage.link_embeddings, storage_sql.VECTOR_LINKS_SQL, ("stage_id",)),
    (storage.upsert_embeddings, storage_sql.MERGED_VECTORS_SQL, ("chunk_id",)),
    (storage.commit_staged_loads, storage_sql.COMMITTED_CHUNKS_SQL, CHUNK_POSITION_KEY),
    (storage.delete_documents, storage_sql.REMAINING_ROWS_SQL, TABLE_ROW_KEY),
    (storage.purge_orphans, storage_sql.ORPHANS_SQL, TABLE_ROW_KEY),
    (audits.store_inventory, audits_sql.INVENTORY_SQL, ("document_id",)),
    (
        audits.preview_staged_changes,
        audits_sql.PENDING_CHANGES_SQL,
        ("doc_id", "chunk_index"),
    ),
    (streams.stream_upsert_staged, streams_sql.INDEXED_CHUNKS_SQL, CHUNK_POSITION_KEY),
    (streams.stream_deletes, streams_sql.REMAINING_DOCUMENTS_SQL, ("document_id",)),
    (streams.stream_retrieve, streams_sql.TIMESTAMPED_ANSWERS_SQL, REQUEST_RANK_KEY),
    (
        streams.stream_standing_queries,
        streams_sql.STANDING_QUERY_MATCHES_SQL,
        QUERY_RANK_KEY,
    ),
]


@pytest.mark.parametrize(
    ("query", "statement", "key"),
    SQL_CASES,
    ids=[case[0].__name__ for case in SQL_CASES],
)
def test_query_matches_reference_sql(spark, tables, query, statement, key):
    expected = tables.sql(statement)
    result = query(spark, tables.path)
    assert expected.num_rows > 0
    assert result.columns == expected.column_names
    assert_rows(result, expected.to_pylist(), *key)
