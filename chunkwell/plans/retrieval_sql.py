"""DuckDB reference SQL for the queries in :mod:`chunkwell.plans.retrieval`."""

from chunkwell.defaults import DIMENSION
from chunkwell.plans.shared_sql import rank


def _sparse_vectors_sql(table: str, key_col: str, text_col: str) -> str:
    """Build SQL for sparse hashed vectors: one row per populated slot, with the squared L2 norm."""
    tokens = rf"unnest(regexp_extract_all(lower({text_col}), '[\p{{L}}\p{{N}}]+'))"
    return f"""(
        SELECT {key_col}, bucket % {DIMENSION} AS slot,
            sum(if(bucket < {DIMENSION}, 1, -1))::DOUBLE AS weight,
            sum(weight * weight) OVER (PARTITION BY {key_col}) AS square
        FROM (
            SELECT {key_col}, ('0x' || left(md5({tokens}), 15))::BIGINT % {2 * DIMENSION} AS bucket
            FROM {table}
        )
        GROUP BY {key_col}, slot
    )"""


HITS_CTE = f"""asked AS (SELECT DISTINCT * FROM search_requests WHERE query_text IS NOT NULL),
q AS {_sparse_vectors_sql("asked", "request_id", "query_text")},
c AS {_sparse_vectors_sql("store_chunks", "id", "chunk_text")},
dots AS (
    SELECT request_id, id, sum(q.weight * c.weight) AS dot FROM q JOIN c USING (slot) GROUP BY ALL
),
scored AS (
    SELECT request_id, top_k, requested_at, id AS chunk_id, document_id, chunk_text, metadata,
        round(coalesce(dot, 0) / nullif(sqrt(a.square * b.square), 0), 9) + 0 AS similarity
    FROM (SELECT * FROM asked, store_chunks)
    LEFT JOIN dots USING (request_id, id)
    LEFT JOIN (SELECT DISTINCT request_id, square FROM q) a USING (request_id)
    LEFT JOIN (SELECT DISTINCT id, square FROM c) b USING (id)
),
hits AS (
    SELECT *, {rank("request_id", "chunk_id")} AS rank FROM scored
    QUALIFY rank <= coalesce(top_k, 5)
)"""

ANSWERS_SQL = f"""
WITH {HITS_CTE}
SELECT request_id, rank, chunk_id, similarity, chunk_text, metadata FROM hits
"""

HITS_PER_DOCUMENT_SQL = f"""
WITH {HITS_CTE}
SELECT d.id AS document_id, filepath, count(rank) AS n_hits,
    count(DISTINCT request_id) AS n_requests, count(*) FILTER (rank = 1) AS n_first,
    max(requested_at) AS last_hit_at
FROM store_documents d LEFT JOIN hits ON hits.document_id = d.id AND similarity IS NOT NULL
GROUP BY d.id, filepath
"""
