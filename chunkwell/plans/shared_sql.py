"""Common table expressions for the ``*_sql`` modules.

Those modules define each query's expected result in DuckDB SQL, written for clarity rather than
scale. Tests compare each query with its reference SQL; jobs never run it.
"""

from chunkwell.defaults import DIMENSION


def finite(vector: str) -> str:
    return f"len(list_filter({vector}, lambda x: isfinite(x))) = len({vector})"


def well_formed(vector: str) -> str:
    return f"len({vector}) = {DIMENSION} AND {finite(vector)}"


def nonzero(vector: str) -> str:
    return f"len(list_filter({vector}, lambda x: x != 0)) > 0"


def exact_cosine(left: str, right: str) -> str:
    """Build an unrounded cosine similarity expression that is null if either vector is all zero."""
    a, b = f"{left}::DOUBLE[]", f"{right}::DOUBLE[]"
    norm_product = f"sqrt(list_dot_product({a}, {a}) * list_dot_product({b}, {b}))"
    return f"list_dot_product({a}, {b}) / nullif({norm_product}, 0)"


def cosine(left: str, right: str) -> str:
    return f"round({exact_cosine(left, right)}, 9) + 0"


def rank(partition_by: str, tie_break: str) -> str:
    order_by = f"similarity DESC NULLS LAST, {tie_break}"
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INTEGER"


QUERIES_CTE = f"""queries AS MATERIALIZED (
    SELECT * FROM saved_queries WHERE {well_formed("embedding")} AND {nonzero("embedding")}
)"""

VECTORS_CTE = f"vectors AS (SELECT * FROM store_vectors WHERE {nonzero('embedding')})"

VALIDATED_ROWS_CTE = f"""judged AS MATERIALIZED (
    SELECT DISTINCT ON (stage_id) *, CASE
        WHEN page_content IS NULL OR chunk_index IS NULL OR embedding IS NULL THEN 'null_field'
        WHEN doc_id NOT IN (SELECT id FROM store_documents) THEN 'unknown_document'
        WHEN NOT json_valid(metadata_json) THEN 'bad_json'
        WHEN len(embedding) != {DIMENSION} THEN 'wrong_dimension'
        WHEN NOT {finite("embedding")} THEN 'not_finite'
        ELSE 'ok'
    END AS status
    FROM staged_chunks
)"""

LINKED_VECTORS_CTE = f"""linked AS (
    SELECT DISTINCT ON (stage_id) stage_id, c.id AS chunk_id, embedding, staged_at
    FROM staged_chunks s
    JOIN store_chunks c ON c.document_id = s.doc_id AND c.chunk_index = s.chunk_index
    WHERE {well_formed("embedding")}
)"""

DELETIONS_CTE = """deletions AS (
    SELECT d.id AS document_id, r.chunk_index
    FROM delete_requests r JOIN store_documents d USING (filepath)
)"""


def is_deleted(chunk_alias: str) -> str:
    """Build a predicate that is true if ``DELETIONS_CTE`` matches the chunk or its document."""
    return f"""EXISTS (
        SELECT 1 FROM deletions x
        WHERE x.document_id = {chunk_alias}.document_id
            AND coalesce(x.chunk_index, {chunk_alias}.chunk_index) = {chunk_alias}.chunk_index
    )"""


def merged_store_cte(condition: str) -> str:
    """Build CTEs for the stored chunks and vectors after an upsert.

    For each chunk key, the latest ``VALIDATED_ROWS_CTE`` row satisfying ``condition`` is applied.
    """
    return f"""latest AS (
        SELECT doc_id AS document_id, * FROM judged WHERE {condition}
        QUALIFY row_number() OVER (
            PARTITION BY doc_id, chunk_index ORDER BY staged_at DESC, stage_id DESC) = 1
    ), merged AS MATERIALIZED (
        SELECT document_id, chunk_index, stage_id, load_id,
            coalesce(page_content, chunk_text) AS chunk_text,
            coalesce(latest.embedding, v.embedding) AS embedding
        FROM store_chunks c
        LEFT JOIN store_vectors v ON v.chunk_id = c.id
        FULL JOIN latest USING (document_id, chunk_index)
    )"""


def ranked_lists_sql(table: str, key: str) -> str:
    """Build a subquery that ranks all index lists per non-zero vector; ``nth = 1`` is nearest."""
    return f"""(
        SELECT *, {rank(key, "list_id")} AS nth
        FROM (
            SELECT {key}, list_id, {cosine("embedding", "centroid")} AS similarity
            FROM {table}, index_centroids WHERE {nonzero("embedding")}
        )
    )"""
