"""Tests against a small synthetic store with hand-computed expected results.

The only query lies along the first axis, so cosine similarity is a unit vector's first component.
"""

from datetime import datetime
from functools import partial

import pytest

from chunkwell.plans import audits, indexing, search, storage
from tests.odd_tables import write_tables

BASE_DATE = datetime(2025, 7, 1)


def vector(x: float, y: float) -> list[float]:
    return [x, y] + [0.0] * 382


@pytest.fixture(scope="module")
def small(tmp_path_factory) -> str:
    chunks = [
        (1, 10, "same", 0, '{"team": "ops"}', vector(1, 0)),
        (2, 10, "same", 1, '{"team": "law"}', vector(4, 3)),
        (3, 10, "third", 2, '{"team": ["ops"]}', vector(0, 0)),
        (4, 20, "other", 0, '{"team": "ops"}', vector(3, 4)),
        (5, 20, "rare word", 2, None, None),
        (6, 99, "lost", 0, None, vector(-1, 0)),
    ]
    data_dir = tmp_path_factory.mktemp("small")
    write_tables(
        data_dir,
        store_documents=[
            (10, "a", "a", BASE_DATE, BASE_DATE),
            (20, "b", "b", BASE_DATE, BASE_DATE),
        ],
        store_chunks=[(*row[:4], 0, 0, row[4], BASE_DATE) for row in chunks],
        store_vectors=[
            (7, vector(2, 0), BASE_DATE),
            *((r[0], r[5], BASE_DATE) for r in chunks if r[5]),
        ],
        index_centroids=[(0, vector(1, 0)), (1, vector(0, 1))],
        saved_queries=[(0, "Rare!", vector(5, 0), "team", "ops")],
        delete_requests=[
            (0, "a", 0, BASE_DATE),
            (1, "b", None, BASE_DATE),
            (2, "A", None, BASE_DATE),
        ],
        staged_chunks=[
            (0, 0, 10, "same", 1, 0, 0, None, vector(0, 1), BASE_DATE),
            (1, 0, 10, "new", 3, 0, 0, None, vector(3, 4), BASE_DATE),
            (2, 1, 99, "homeless", 0, 0, 0, None, vector(1, 0), BASE_DATE),
        ],
    )
    return str(data_dir)


CASES = [
    (search.cosine_similarity, "chunk_id similarity", [(1, 0.8), (2, None)]),
    (search.topk_exact, "rank chunk_id", [(1, 1), (2, 7), (3, 2), (4, 4), (5, 6)]),
    (search.rank_results, "rank score", [(1, 1.0), (2, 0.8), (3, 0.6), (4, -1.0)]),
    (search.search_filtered, "rank chunk_id", [(1, 1), (2, 4)]),
    (search.search_above_threshold, "rank chunk_id", [(1, 1), (2, 2), (3, 4)]),
    (search.search_documents, "rank filepath chunk_id", [(1, "a", 1), (2, "b", 4)]),
    (
        search.search_distinct_texts,
        "rank chunk_id n_copies",
        [(1, 1, 2), (2, 4, 1), (3, 6, 1)],
    ),
    (
        search.search_with_context,
        "chunk_id last_index",
        [(1, 1), (2, 2), (4, 0), (6, 0)],
    ),
    (search.search_after_changes, "rank chunk_text", [(1, "new"), (2, "same")]),
    (
        search.search_hybrid,
        "chunk_id score",
        [(1, 0.5), (2, 0.4), (4, 0.3), (5, 0.5), (6, -0.5)],
    ),
    (
        indexing.assign_ivf_lists,
        "chunk_id list_id",
        [(1, 0), (2, 0), (4, 1), (6, 1), (7, 0)],
    ),
    (partial(indexing.topk_ivf, probes=1), "rank chunk_id", [(1, 1), (2, 7), (3, 2)]),
    (
        indexing.ivf_recall_by_probes,
        "probes n_found scanned_share",
        [(1, 3, 0.6), (2, 5, 1.0)],
    ),
    (storage.validate_staged_rows, "status", [("ok",), ("ok",), ("unknown_document",)]),
    (storage.link_embeddings, "stage_id chunk_id", [(0, 2), (2, 6)]),
    (
        storage.purge_orphans,
        "id reason",
        [(6, "cascade"), (6, "no_document"), (7, "no_chunk")],
    ),
    (
        audits.store_inventory,
        "n_chunks n_searchable n_chars n_gaps",
        [(2, 1, 14, 1), (3, 2, 13, 0)],
    ),
    (
        audits.preview_staged_changes,
        "action similarity",
        [("insert", None), ("new_vector", 0.6)],
    ),
]


@pytest.mark.parametrize(("query", "columns", "expected"), CASES)
def test_query_matches_hand_computed_result(spark, small, query, columns, expected):
    assert sorted(query(spark, small).select(*columns.split()).collect()) == expected


def test_score_is_rounded_only_once(spark, tmp_path):
    """The cosine is 0.1234999997; rounding to nine decimals first would give 0.1235, then 0.124."""
    write_tables(
        tmp_path,
        store_chunks=[(1, 1, "text", 0, 0, 0, None, BASE_DATE)],
        store_vectors=[(1, vector(0.5204867720603943, 4.182204246520996), BASE_DATE)],
        saved_queries=[(0, None, vector(1, 0), None, None)],
    )
    assert search.rank_results(spark, str(tmp_path)).first().score == 0.123
