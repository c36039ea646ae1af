"""DuckDB SQL equivalents of the queries in :mod:`chunkwell.plans.audits`."""

from chunkwell.plans.shared_sql import VALIDATED_ROWS_CTE, VECTORS_CTE, cosine

INVENTORY_SQL = f"""
WITH {VECTORS_CTE}
SELECT d.id AS document_id, filepath, count(c.id) AS n_chunks, count(chunk_id) AS n_searchable,
    coalesce(sum(length(chunk_text)), 0)::BIGINT AS n_chars, max(length(chunk_text)) AS max_chars,
    greatest(max(chunk_index)::BIGINT + 1, 0) - count(*) FILTER (chunk_index >= 0) AS n_gaps
FROM store_documents d
LEFT JOIN store_chunks c ON c.document_id = d.id
LEFT JOIN vectors ON chunk_id = c.id
GROUP BY d.id, filepath
"""

PENDING_CHANGES_SQL = f"""
WITH {VALIDATED_ROWS_CTE}, latest AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id, chunk_index) AS n_versions
    FROM judged WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY doc_id, chunk_index ORDER BY staged_at DESC, stage_id DESC) = 1
)
SELECT doc_id, s.chunk_index, stage_id, n_versions,
    CASE
        WHEN c.id IS NULL THEN 'insert'
        WHEN page_content != chunk_text THEN 'new_text'
        WHEN s.embedding IS DISTINCT FROM v.embedding THEN 'new_vector'
        ELSE 'same'
    END AS action,
    {cosine("s.embedding", "v.embedding")} AS similarity
FROM latest s
LEFT JOIN store_chunks c ON c.document_id = s.doc_id AND c.chunk_index = s.chunk_index
LEFT JOIN store_vectors v ON v.chunk_id = c.id
"""
