"""DuckDB reference SQL for the final results of the queries in :mod:`chunkwell.plans.streams`."""

from chunkwell.plans.retrieval_sql import HITS_CTE
from chunkwell.plans.shared_sql import (
    DELETIONS_CTE,
    VALIDATED_ROWS_CTE,
    QUERIES_CTE,
    cosine,
    is_deleted,
    ranked_lists_sql,
    merged_store_cte,
    nonzero,
    rank,
    well_formed,
)

INDEXED_CHUNKS_SQL = f"""
WITH {VALIDATED_ROWS_CTE}, {merged_store_cte("status = 'ok'")}
SELECT document_id, chunk_index, stage_id, chunk_text, embedding, list_id
FROM merged
LEFT JOIN (SELECT * FROM {ranked_lists_sql("merged", "document_id, chunk_index")} WHERE nth = 1)
    USING (document_id, chunk_index)
"""

REMAINING_DOCUMENTS_SQL = f"""
WITH {DELETIONS_CTE}, kept AS (SELECT * FROM store_chunks c WHERE NOT {is_deleted("c")})
SELECT d.id AS document_id, filepath, count(kept.id) AS n_chunks, count(chunk_id) AS n_vectors
FROM store_documents d
LEFT JOIN kept ON kept.document_id = d.id
LEFT JOIN store_vectors ON chunk_id = kept.id
WHERE d.id NOT IN (SELECT document_id FROM deletions WHERE chunk_index IS NULL)
GROUP BY d.id, filepath
"""

TIMESTAMPED_ANSWERS_SQL = f"""
WITH {HITS_CTE}
SELECT request_id, rank, requested_at, chunk_id, similarity, chunk_text FROM hits
"""

STANDING_QUERY_MATCHES_SQL = f"""
WITH {QUERIES_CTE}, candidates AS MATERIALIZED (
    SELECT DISTINCT ON (stage_id) * FROM staged_chunks
    WHERE {well_formed("embedding")} AND {nonzero("embedding")}
)
SELECT query_id, {rank("query_id", "stage_id")} AS rank, stage_id, doc_id, chunk_index, similarity
FROM (
    SELECT query_id, c.*, {cosine("q.embedding", "c.embedding")} AS similarity
    FROM queries q, candidates c
)
QUALIFY rank <= 5
"""
