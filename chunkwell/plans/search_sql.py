"""DuckDB reference SQL for the queries in :mod:`chunkwell.plans.search`."""

from chunkwell.plans.shared_sql import (
    DELETIONS_CTE,
    VALIDATED_ROWS_CTE,
    QUERIES_CTE,
    VECTORS_CTE,
    cosine,
    exact_cosine,
    finite,
    is_deleted,
    merged_store_cte,
    nonzero,
    rank,
    well_formed,
)

_RANK_EXPR = f"{rank('query_id', 'chunk_id')} AS rank"
_SIMILARITY_EXPR = f"{cosine('q.embedding', 'v.embedding')} AS similarity"
_COSINE_EXPR = exact_cosine("q.embedding", "v.embedding")
_SCORED_CTE = f"""{QUERIES_CTE}, {VECTORS_CTE}, scored AS (
    SELECT query_id, filter_key, filter_value, chunk_id, c.*, {_SIMILARITY_EXPR}, {_COSINE_EXPR} AS cosine
    FROM queries q, vectors v JOIN store_chunks c ON c.id = v.chunk_id
)"""

ADJACENT_SIMILARITY_SQL = f"""
SELECT a.id AS chunk_id, b.id AS next_chunk_id, a.document_id, {_SIMILARITY_EXPR}
FROM store_chunks a
JOIN store_chunks b ON b.document_id = a.document_id AND b.chunk_index = a.chunk_index::BIGINT + 1
JOIN store_vectors q ON q.chunk_id = a.id
JOIN store_vectors v ON v.chunk_id = b.id
"""

NEAREST_VECTORS_SQL = f"""
WITH q AS MATERIALIZED (SELECT * FROM saved_queries WHERE {well_formed("embedding")})
SELECT query_id, {_RANK_EXPR}, chunk_id, similarity
FROM (SELECT query_id, chunk_id, {_SIMILARITY_EXPR} FROM q, store_vectors v)
QUALIFY rank <= 5
"""

NEAREST_TO_FIRST_VECTOR_SQL = f"""
WITH formed AS (SELECT * FROM embeddings WHERE {finite("embedding")}),
q AS (SELECT * FROM formed WHERE {nonzero("embedding")} ORDER BY vec_id LIMIT 1),
v AS MATERIALIZED (SELECT * FROM formed WHERE len(embedding) = (SELECT len(embedding) FROM q))
SELECT {rank("1", "vec_id")} AS rank, vec_id, similarity
FROM (SELECT v.vec_id, {_SIMILARITY_EXPR} FROM q, v)
QUALIFY rank <= 5
"""

RESULT_LISTS_SQL = f"""
WITH {_SCORED_CTE}
SELECT query_id, {_RANK_EXPR}, chunk_id, round_even(cosine, 3) AS score, chunk_text, metadata
FROM scored
QUALIFY rank <= 5
"""

FILTERED_HITS_SQL = f"""
WITH {_SCORED_CTE}, tags AS (
    SELECT c.id AS chunk_id, tag.key, tag.type, tag.value ->> '$' AS text
    FROM store_chunks c, json_each(c.metadata) tag
    WHERE json_type(c.metadata) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY c.id, tag.key ORDER BY tag.id DESC) = 1
)
SELECT query_id, {_RANK_EXPR}, chunk_id, similarity
FROM scored s
WHERE filter_key IS NULL OR EXISTS (
    SELECT 1 FROM tags t
    WHERE t.chunk_id = s.chunk_id AND key = filter_key AND type = 'VARCHAR' AND text = filter_value
)
QUALIFY rank <= 5
"""

HITS_ABOVE_THRESHOLD_SQL = f"""
WITH {_SCORED_CTE}, hits AS (
    SELECT query_id, {_RANK_EXPR}, chunk_id, similarity FROM scored WHERE similarity >= 0.5
)
SELECT query_id, coalesce(rank, 0) AS rank, chunk_id, similarity
FROM queries LEFT JOIN hits USING (query_id)
"""

TOP_DOCUMENTS_SQL = f"""
WITH {_SCORED_CTE}, best AS (
    SELECT query_id, document_id, filepath, chunk_id, similarity
    FROM scored JOIN store_documents d ON d.id = document_id
    QUALIFY {rank("query_id, document_id", "chunk_id")} = 1
)
SELECT query_id, {_RANK_EXPR}, document_id, filepath, chunk_id, similarity FROM best QUALIFY rank <= 5
"""

TOP_DISTINCT_TEXTS_SQL = f"""
WITH {_SCORED_CTE}, best AS (
    SELECT query_id, chunk_id, similarity, chunk_text,
        count(*) OVER (PARTITION BY query_id, chunk_text) AS n_copies
    FROM scored
    QUALIFY {rank("query_id, chunk_text", "chunk_id")} = 1
)
SELECT query_id, {_RANK_EXPR}, chunk_id, similarity, chunk_text, n_copies FROM best QUALIFY rank <= 5
"""

PASSAGES_SQL = f"""
WITH {_SCORED_CTE}, hits AS (SELECT *, {_RANK_EXPR} FROM scored QUALIFY rank <= 5)
SELECT query_id, rank, chunk_id, similarity,
    min(n.chunk_index) AS first_index, max(n.chunk_index) AS last_index,
    string_agg(n.chunk_text, chr(10) || chr(10) ORDER BY n.chunk_index) AS passage
FROM hits h
JOIN store_chunks n
    ON n.document_id = h.document_id AND abs(n.chunk_index::BIGINT - h.chunk_index) <= 1
GROUP BY ALL
"""

HITS_AFTER_CHANGES_SQL = f"""
WITH {QUERIES_CTE}, {VALIDATED_ROWS_CTE}, {merged_store_cte("status = 'ok'")}, {DELETIONS_CTE}, scored AS (
    SELECT query_id, document_id, chunk_index, chunk_text, {_SIMILARITY_EXPR}
    FROM queries q, merged v
    WHERE {nonzero("v.embedding")} AND NOT {is_deleted("v")}
        AND document_id IN (SELECT id FROM store_documents)
)
SELECT query_id, {rank("query_id", "document_id, chunk_index")} AS rank,
    document_id, chunk_index, similarity, chunk_text
FROM scored
QUALIFY rank <= 5
"""

HYBRID_HITS_SQL = rf"""
WITH {QUERIES_CTE}, {VECTORS_CTE}, worded AS (
    SELECT id, regexp_extract_all(lower(chunk_text), '[\p{{L}}\p{{N}}]+') AS words FROM store_chunks
), postings AS (
    SELECT id, word, length, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT id, len(words) AS length, unnest(words) AS word FROM worded)
    GROUP BY id, word, length
), asked AS (
    SELECT DISTINCT query_id,
        unnest(regexp_extract_all(lower(query_text), '[\p{{L}}\p{{N}}]+')) AS word
    FROM saved_queries
), keywords AS (
    SELECT query_id, id, sum(
        ln(1 + (total - n + 0.5::DOUBLE) / (n + 0.5))
            * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))) AS bm25
    FROM asked JOIN postings USING (word),
        (SELECT count(*) AS total, avg(len(words)) AS mean FROM worded)
    GROUP BY ALL
), cosines AS (
    SELECT query_id, id, {_COSINE_EXPR} AS cosine
    FROM queries q, vectors v JOIN store_chunks ON id = chunk_id
), scored AS (
    SELECT query_id, id AS chunk_id, cosine, bm25, round((coalesce(cosine, 0)
        + coalesce(bm25 / max(bm25) OVER (PARTITION BY query_id), 0)) / 2, 9) AS score
    FROM keywords FULL JOIN cosines USING (query_id, id)
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, chunk_id))::INTEGER AS rank,
    chunk_id, score, round(cosine, 9) + 0 AS similarity,
    round(coalesce(bm25, 0), 9) AS keyword_score
FROM scored
QUALIFY rank <= 5
"""
