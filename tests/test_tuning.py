"""Tests for evaluating chunking settings by retrieval quality."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from chunkwell.operators import neighbours
from chunkwell.plans import tuning
from chunkwell.plans.tuning import CHUNK_SETTINGS_GRID, evaluate_chunking
from tests import models
from tests.odd_tables import write_tables
from tests.support import assert_rows, get_executed_plan


def judged(tables, size, overlap):
    chunks = {
        (document["doc_id"], row["chunk_index"]): row["chunk_text"]
        for document in tables.documents
        for row in models.chunk(document["text"] or "", size, overlap, "\n")
    }
    index = models.BruteForceIndex(
        {key: models.embed(text) for key, text in chunks.items()}
    )
    texts = {
        row["doc_id"]: row["text"]
        for row in tables.documents
        if row["text"] is not None
    }
    reciprocal_ranks, context_lengths = [], []
    for passage in (item["text"] for item in tables.benchmark):
        if source_ids := {doc_id for doc_id, text in texts.items() if passage in text}:
            hits = index.ranking(models.embed(passage))[:5]
            is_relevant = [
                key[0] in source_ids and similarity is not None
                for key, similarity in hits
            ]
            reciprocal_ranks.append(
                1 / (is_relevant.index(True) + 1) if any(is_relevant) else 0
            )
            context_lengths.append(sum(len(chunks[key]) for key, _ in hits))
    return {
        "chunk_size": size,
        "chunk_overlap": overlap,
        "n_chunks": len(chunks),
        "n_items": len(context_lengths),
        "n_found": np.count_nonzero(reciprocal_ranks),
        "mrr": np.mean(reciprocal_ranks),
        "mean_context_chars": np.mean(context_lengths),
    }


def test_all_settings_on_edge_cases_with_small_query_blocks(
    spark, odd, no_broadcast, monkeypatch
):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_BYTES", 4000)
    expected = [judged(odd, *setting) for setting in CHUNK_SETTINGS_GRID]
    assert_rows(
        evaluate_chunking(spark, odd.path), expected, "chunk_size", "chunk_overlap"
    )


def test_two_settings_on_sample_data(spark, sample):
    settings = [(100, 50), (1000, 0)]
    expected = [judged(sample, *setting) for setting in settings]
    assert all(0 < row["n_found"] for row in expected)
    assert_rows(evaluate_chunking(spark, sample.path, settings), expected, "chunk_size")


def test_metrics_match_hand_computed_example(spark, tmp_path):
    """A chunk with the same words reordered ties with the source; the lower ID ranks first."""
    texts = ["fox red", "blue whale\nred fox", "?!", None]
    write_tables(
        tmp_path,
        documents=[
            (doc_id, text, None, None, None) for doc_id, text in enumerate(texts)
        ],
        benchmark=list(enumerate(["red fox", "Red fox", "?!", None])),
    )
    (row,) = evaluate_chunking(spark, str(tmp_path), [(10, 0)], k=2).collect()
    assert row == (10, 0, 4, 2, 1, 0.25, (14 + 17) / 2)
    with pytest.raises(ValueError, match="overlap"):
        evaluate_chunking(spark, str(tmp_path), [(10, 11)])


def test_chunks_are_embedded_and_scored_in_the_same_task(spark, odd, monkeypatch):
    plans, original_write = {}, tuning.written

    def capture_plan(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return original_write(df, label)

    monkeypatch.setattr(tuning, "written", capture_plan)
    assert_rows(
        evaluate_chunking(spark, odd.path, [(100, 0)]),
        [judged(odd, 100, 0)],
        "chunk_size",
    )
    assert "MapInArrow" in plans["hits"] and "embedding" not in plans["hits"]


@pytest.mark.parametrize(
    ("passage", "k"), [("red fox", 1), ("red fox", 0), ("absent", 1)]
)
def test_edge_case_and_duplicate_documents_are_chunked_once_and_counted(
    spark, tmp_path, passage, k
):
    texts = [
        (1, "blue whale\nred fox"),
        (2, "hen"),
        (2, "hen"),
        (None, "owl"),
        (3, None),
        (4, " "),
    ]
    write_tables(
        tmp_path,
        documents=[(doc_id, text, None, None, None) for doc_id, text in texts],
        benchmark=[(0, passage), (1, None), (None, "hen")],
    )
    result = evaluate_chunking(spark, str(tmp_path), [(10, 0), (100, 0)], k=k)
    n_items = int(passage == "red fox")
    n_found = n_items * k
    expected = [(10, 0, 5, n_items, n_found), (100, 0, 4, n_items, n_found)]
    assert get_executed_plan(result).count("MapInArrow") == (0 if n_found else 1)
    assert sorted(row[:5] for row in result.collect()) == expected


@pytest.mark.parametrize(("k", "many_queries"), [(1, False), (1, True), (1001, False)])
def test_counts_vectors_per_cell_with_more_tasks_than_hits(spark, k, many_queries):
    """Every task produces identical counts, and no query probes cell 2."""
    query_schema = "query_id int, cells array<long>, embedding array<float>"
    queries_df = spark.createDataFrame([(7, [0, 1], [1.0])], query_schema)
    columns = {
        "cell": col("chunk_id") % 3,
        "embedding": lit([1.0]).cast("array<float>"),
    }
    vectors_df = spark.range(0, 60, 1, 4).toDF("chunk_id").withColumns(columns)
    match_spec = neighbours.MatchSpec(cell="cell", tally=True)
    rows = neighbours.nearest(
        queries_df, vectors_df, k, match_spec, 1, many_queries
    ).collect()
    cell_sizes = [
        sum(row.n_vectors or 0 for row in rows if row.cell == cell) for cell in range(3)
    ]
    assert cell_sizes == [20, 20, 0]
    hits = sorted((row.rank, row.chunk_id) for row in rows if row.query_id == 7)
    assert hits == list(
        enumerate([chunk_id for chunk_id in range(60) if chunk_id % 3 < 2][:k], 1)
    )


def test_scorer_skips_blocks_without_candidates_but_keeps_near_ties():
    """The last two blocks' scores are indistinguishable from the first block's in float32."""
    queries = pa.table({"query_id": [0], "k": [1], "embedding": [[1.0, 0.0]]})
    scorer = neighbours.BlockScorer(neighbours.ALL_VECTORS, queries)
    hits_per_block = [
        [hits["chunk_id"].to_pylist() for hits in scorer.hits(pa.record_batch(block))]
        for block in (
            {"chunk_id": [5], "embedding": [[1.0, 1e-4]]},
            {"chunk_id": [6], "embedding": [[1.0, 0.5]]},
            {"chunk_id": [4], "embedding": [[1.0, 1e-4]]},
            {"chunk_id": [7], "embedding": [[1.0, 0.0]]},
        )
    ]
    assert hits_per_block == [[[5]], [], [[4]], [[7]]]
