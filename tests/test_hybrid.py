"""Tests for the score bounds that let hybrid search prune most query-chunk pairs."""

import pytest

from chunkwell.operators import hybrid, neighbours
from chunkwell.plans import search_sql
from tests.support import assert_rows, get_executed_plan

INPUT_TABLES = "saved_queries", "store_chunks", "store_vectors"


def read_inputs(spark, tables):
    return [
        spark.read.parquet(f"{tables.path}/{name}.parquet") for name in INPUT_TABLES
    ]


@pytest.fixture
def scored(monkeypatch):
    """Record the number of fully scored pairs in each pass."""
    pair_counts, score_pairs = [], hybrid._scored
    monkeypatch.setattr(
        hybrid,
        "_scored",
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or score_pairs(pairs_df, *args),
    )
    return pair_counts


def test_results_are_exact_when_candidates_are_exhausted(
    spark, tables, scored, monkeypatch
):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_BYTES", 8000)
    monkeypatch.setattr(neighbours, "VECTOR_BLOCK_BYTES", 400_000)
    hits_df = hybrid.hybrid_hits(*read_inputs(spark, tables), spare_leads=0)
    assert_rows(
        hits_df, tables.sql(search_sql.HYBRID_HITS_SQL).to_pylist(), "query_id", "rank"
    )
    assert len(scored) == 2 and scored[1] > 0


def test_tokenises_texts_once_and_prunes_most_pairs(spark, sample, scored, monkeypatch):
    plans = []

    def record_plans(write):
        return lambda df, name, **kwargs: plans.append(get_executed_plan(df)) or write(
            df, name, **kwargs
        )

    for name in ("written", "measured"):
        monkeypatch.setattr(hybrid, name, record_plans(getattr(hybrid, name)))
    plans.append(get_executed_plan(hybrid.hybrid_hits(*read_inputs(spark, sample))))
    assert sum("chunk_text" in plan for plan in plans) == 1
    assert sum(scored) < len(sample.saved_queries) * len(sample.store_chunks) / 10


def test_top_hit_need_not_rank_first_by_keyword_or_vector_score(spark):
    rows = [
        (1, "fox fox", [0.0, 1.0]),
        (2, "hen hen", [1.0, 0.0]),
        (3, "fox hen", [4.0, 3.0]),
    ]
    chunks_df = spark.createDataFrame(
        rows, "id long, chunk_text string, embedding array<float>"
    )
    query_schema = "query_id long, query_text string, embedding array<float>"
    queries_df = spark.createDataFrame(
        [(7, "Fox!", [1.0, 0.0]), (8, None, None)], query_schema
    )
    vectors_df = chunks_df.withColumnRenamed("id", "chunk_id")
    (hit,) = hybrid.hybrid_hits(
        queries_df, chunks_df, vectors_df, 1, 2, spare_leads=0
    ).collect()
    assert hit[:3] == (7, 1, 3) and hit.similarity == 0.8
    assert hit.score == pytest.approx((0.8 + 1 / (2.2 * 2 / 3.2)) / 2)
