"""DuckDB reference SQL for the queries in :mod:`chunkwell.plans.indexing`."""

from chunkwell.plans.shared_sql import (
    DELETIONS_CTE,
    QUERIES_CTE,
    VECTORS_CTE,
    cosine,
    is_deleted,
    ranked_lists_sql,
    rank,
)
from chunkwell.plans.storage_sql import MERGED_VECTORS_SQL

LIST_ASSIGNMENT_SQL = f"""
SELECT chunk_id, list_id, similarity FROM {ranked_lists_sql("store_vectors", "chunk_id")}
WHERE nth = 1
"""

_PAIRS_CTE = f"""{QUERIES_CTE}, {VECTORS_CTE}, filed AS ({LIST_ASSIGNMENT_SQL}), pairs AS (
    SELECT query_id, chunk_id, list_id, nth, {cosine("q.embedding", "v.embedding")} AS similarity
    FROM {ranked_lists_sql("queries", "query_id")}
    JOIN filed USING (list_id) JOIN queries q USING (query_id) JOIN vectors v USING (chunk_id)
)"""

PROBED_HITS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT query_id, {rank("query_id", "chunk_id")} AS rank, chunk_id, list_id, similarity
FROM pairs WHERE nth <= 10
QUALIFY rank <= 5
"""

RECALL_BY_PROBES_SQL = f"""
WITH {_PAIRS_CTE},
marked AS (SELECT nth, {rank("query_id", "chunk_id")} <= 5 AS hit FROM pairs),
settings AS (SELECT (row_number() OVER ())::INTEGER AS probes FROM index_centroids)
SELECT probes,
    count(*) FILTER (hit AND nth <= probes) AS n_found,
    n_found / nullif(count(*) FILTER (hit), 0) AS recall,
    count(*) FILTER (nth <= probes) / nullif(count(nth), 0) AS scanned_share
FROM settings LEFT JOIN marked ON true
GROUP BY probes
"""

LIST_REASSIGNMENTS_SQL = f"""
WITH {DELETIONS_CTE}, remaining AS (
    SELECT * FROM ({MERGED_VECTORS_SQL})
    WHERE chunk_id NOT IN (SELECT id FROM store_chunks c WHERE {is_deleted("c")})
)
SELECT chunk_id, earlier.list_id AS old_list_id, later.list_id AS new_list_id
FROM ({LIST_ASSIGNMENT_SQL}) earlier
FULL JOIN (SELECT * FROM {ranked_lists_sql("remaining", "chunk_id")} WHERE nth = 1) later
    USING (chunk_id)
"""
