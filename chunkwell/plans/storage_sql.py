"""DuckDB reference SQL for the queries in :mod:`chunkwell.plans.storage`."""

from chunkwell.plans.shared_sql import (
    DELETIONS_CTE,
    VALIDATED_ROWS_CTE,
    LINKED_VECTORS_CTE,
    is_deleted,
    merged_store_cte,
)

SEARCHABLE_VIEW_SQL = """
SELECT chunk_id, document_id, chunk_index, chunk_text, metadata, embedding
FROM store_vectors JOIN store_chunks ON id = chunk_id
"""

STAGED_VALIDATION_SQL = f"""
WITH {VALIDATED_ROWS_CTE}
SELECT stage_id, load_id, status, len(embedding)::INTEGER AS dimension FROM judged
"""

VECTOR_LINKS_SQL = f"WITH {LINKED_VECTORS_CTE} SELECT * FROM linked"

MERGED_VECTORS_SQL = f"""
WITH {LINKED_VECTORS_CTE}, fresh AS (
    SELECT chunk_id, last(embedding ORDER BY staged_at, stage_id) AS embedding,
        min(staged_at) AS first_at
    FROM linked GROUP BY chunk_id
)
SELECT chunk_id, coalesce(f.embedding, v.embedding) AS embedding,
    if(v.embedding IS NULL, first_at, created_at) AS created_at,
    CASE WHEN v.embedding IS NULL THEN 'inserted' WHEN f.embedding IS NULL THEN 'kept'
        ELSE 'updated' END AS action
FROM store_vectors v FULL JOIN fresh f USING (chunk_id)
"""

_VALID_LOAD_PREDICATE = """load_id IN (
    SELECT load_id FROM judged GROUP BY load_id
    HAVING bool_and(status = 'ok') AND count(DISTINCT (doc_id, chunk_index)) = count(*)
)"""

COMMITTED_CHUNKS_SQL = f"""
WITH {VALIDATED_ROWS_CTE}, {merged_store_cte(_VALID_LOAD_PREDICATE)}
SELECT document_id, chunk_index, chunk_text, embedding, load_id FROM merged
"""

REMAINING_ROWS_SQL = f"""
WITH {DELETIONS_CTE}, gone AS (SELECT id FROM store_chunks c WHERE {is_deleted("c")})
SELECT 'documents' AS table_name, id FROM store_documents
WHERE id NOT IN (SELECT document_id FROM deletions WHERE chunk_index IS NULL)
UNION ALL SELECT 'chunks', id FROM store_chunks WHERE id NOT IN (SELECT id FROM gone)
UNION ALL SELECT 'embeddings', chunk_id FROM store_vectors
WHERE chunk_id NOT IN (SELECT id FROM gone)
"""

ORPHANS_SQL = """
WITH lost AS (SELECT id FROM store_chunks WHERE document_id NOT IN (SELECT id FROM store_documents))
SELECT 'chunks' AS table_name, id, 'no_document' AS reason FROM lost
UNION ALL SELECT 'embeddings', chunk_id, 'cascade' FROM store_vectors
WHERE chunk_id IN (SELECT id FROM lost)
UNION ALL SELECT 'embeddings', chunk_id, 'no_chunk' FROM store_vectors
WHERE chunk_id NOT IN (SELECT id FROM store_chunks)
"""
