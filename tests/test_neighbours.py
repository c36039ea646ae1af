"""Tests for the similarity join, both with broadcast queries and with co-grouped blocks."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, least, lit, row_number

from chunkwell import matrices
from chunkwell.expressions import cosine
from chunkwell.operators import neighbours, totals
from chunkwell.operators.neighbours import (
    MatchSpec,
    threshold_search,
    nearest,
    rank_all,
)
from chunkwell.plans import search
from chunkwell.plans.search import search_vector
from tests import models
from tests.support import assert_rows, group_rows, get_executed_plan

# Three small integers per vector produce many ties and some all-zero vectors.
RNG = np.random.default_rng(5)
VECTORS = [
    {
        "chunk_id": int(chunk_id),
        "embedding": RNG.integers(-1, 2, 3).astype(float).tolist(),
        "shelf": int(RNG.choice([0, 0, 0, 1, 2, 3])),
        "owner": int(RNG.choice([0, 0, *range(6)])),
    }
    for chunk_id in RNG.permutation(150)
]
QUERIES = [
    {
        "query_id": query_id,
        "embedding": (
            RNG.integers(-1, 2, 3).astype(float).tolist() if query_id else [0.0] * 3
        ),
        "wanted": [3, 1, 0, 7, 500][query_id % 5],
        "cells": RNG.integers(0, 5, query_id % 4).tolist(),
        "owner": query_id % 7,
    }
    for query_id in range(30)
]
MATCHES = {
    "all": MatchSpec(),
    "cells": MatchSpec(cell="shelf"),
    "others": MatchSpec(other="owner"),
    "one per owner": MatchSpec(one_per="owner"),
    "everything": MatchSpec(cell="shelf", other="owner", one_per="owner"),
}


@pytest.fixture(params=["broadcast", "blocks"])
def strategy(request, monkeypatch):
    monkeypatch.setattr(matrices, "ROWS_PER_BLOCK", 9)
    if request.param == "blocks":
        monkeypatch.setattr(neighbours, "QUERY_BLOCK_BYTES", 600)
        monkeypatch.setattr(neighbours, "VECTOR_BLOCK_BYTES", 1500)
    return request.param


@pytest.fixture
def sides(spark):
    tables = map(pa.Table.from_pylist, (QUERIES, VECTORS))
    return [spark.createDataFrame(table).coalesce(2) for table in tables]


def search_brute_force(query, match):
    rows_by_id = {row["chunk_id"]: row for row in VECTORS}
    hits = []
    corpus = models.BruteForceIndex(
        {key: row["embedding"] for key, row in rows_by_id.items()}
    )
    for chunk_id, similarity in corpus.ranking(query["embedding"]):
        row = rows_by_id[chunk_id]
        if (
            (not match.cell or row["shelf"] in query["cells"])
            and (not match.other or row["owner"] != query["owner"])
            and (not match.one_per or row["owner"] not in group_rows(hits, "owner"))
        ):
            hits.append(query | row | {"similarity": similarity, "rank": len(hits) + 1})
    return hits


@pytest.mark.parametrize("match", MATCHES.values(), ids=MATCHES)
def test_nearest_matches_brute_force_search(sides, strategy, match):
    result = nearest(*sides, "wanted", match, dimension=3)
    assert ("FlatMapCoGroupsInArrow" in get_executed_plan(result)) == (
        strategy == "blocks"
    )
    expected = [
        hit
        for query in QUERIES
        for hit in search_brute_force(query, match)[: query["wanted"]]
    ]
    assert_rows(result, expected, "query_id", "rank")


def test_threshold_search_returns_all_pairs_at_or_above_threshold(sides, strategy):
    hits = [hit for query in QUERIES for hit in search_brute_force(query, MatchSpec())]
    expected = [hit for hit in hits if (hit["similarity"] or 0) >= 0.5]
    assert 0.5 in group_rows(expected, "similarity")
    assert_rows(
        threshold_search(*sides, 0.5, dimension=3), expected, "query_id", "chunk_id"
    )


def test_empty_input_returns_no_hits(sides, strategy):
    queries, vectors = sides
    for match in (MatchSpec(), MatchSpec(cell="shelf")):
        assert nearest(queries, vectors.limit(0), 5, match, dimension=3).isEmpty()
        assert nearest(
            queries.limit(0), vectors, 5, match, 3, many_queries=strategy == "blocks"
        ).isEmpty()


def test_search_vector_matches_hand_computed_results(spark):
    rows = {
        "f": [0, 0, 0],
        "e": [-1, 0, 0],
        "d": [0, 1, 0],
        "c": [1, 1, 0],
        "b": [2, 0, 0],
        "a": [1, 0, 0],
    }
    vectors = spark.createDataFrame(
        list(rows.items()), "chunk_id string, embedding array<int>"
    )
    hits = sorted(search_vector([1, 0, 0], vectors, k=10).collect())
    assert [hit[1:] for hit in hits] == list(
        zip("abcdef", [1, 1, 0.707106781, 0, -1, None])
    )
    assert search_vector([1, 0, 0], vectors, k=0).isEmpty()
    with pytest.raises(Exception, match="differ in dimension"):
        search_vector([1, 0], vectors).collect()
    with pytest.raises(ValueError, match="finite"):
        search_vector([1, 0, float("nan")], vectors)


def test_cosine_of_two_columns(spark):
    def compute_scores(*pairs):
        df = spark.createDataFrame(pairs, "a array<float>, b array<float>").coalesce(1)
        return [row[0] for row in df.select(cosine("a", "b")).collect()]

    pairs = (
        ([3.0, 4.0], [3e30, 0.0]),
        (None, [1.0, 0.0]),
        ([0.0, 0.0], [1.0, 0.0]),
        ([1.0, 0.0], [-2.0, 0.0]),
    )
    assert compute_scores(*pairs) == [0.6, None, None, -1]
    assert compute_scores((None, None)) == [None]
    with pytest.raises(Exception, match="differ in dimension"):
        compute_scores(([1.0], [1.0, 2.0]))
    with pytest.raises(Exception, match="NaN"):
        compute_scores(([1.0], [float("nan")]))


def test_rank_all_matches_row_number_across_partitions(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    columns = {"key": least(col("id") % 10, lit(2)), "score": col("id") % 3}
    df = spark.range(3000).withColumns(columns)
    rank_window = Window.partitionBy("key").orderBy(desc("score"), "id")
    expected = df.withColumn("rank", row_number().over(rank_window))
    assert sorted(rank_all(df, "key", "score", ["id"]).collect()) == sorted(
        expected.collect()
    )


def test_sum_batches_tree_aggregates_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(totals, "MAX_FAN_IN", 1)
    df = spark.range(0, 1000, numPartitions=20)
    total = totals.sum_batches(df, lambda batch: batch[0].to_numpy().sum(), (1,))
    assert total.tolist() == [499_500]


def test_search_diverse(spark, tables):
    chunks = group_rows(tables.store_chunks, "id")
    vectors = {
        row["chunk_id"]: row["embedding"]
        for row in tables.store_vectors
        if any(row["embedding"])
    }
    corpus = models.BruteForceIndex(
        {key: vector for key, vector in vectors.items() if key in chunks}
    )
    unit_vectors = {key: models.unit(vector) for key, vector in vectors.items()}
    expected = []
    for query in (
        row for row in tables.saved_queries if models.is_usable(row["embedding"])
    ):
        candidates = dict(corpus.ranking(query["embedding"])[:20])
        query_vector, selected = models.unit(query["embedding"]), list(candidates)[:1]
        while len(selected) < 5:
            mmr_scores = {}
            for key in sorted(candidates.keys() - selected):
                redundancy = max(
                    unit_vectors[key] @ unit_vectors[other] for other in selected
                )
                mmr_scores[key] = round(
                    unit_vectors[key] @ query_vector - redundancy, 9
                )
            selected.append(max(mmr_scores, key=mmr_scores.get))
        expected += [
            query | {"rank": rank, "chunk_id": key, "similarity": candidates[key]}
            for rank, key in enumerate(selected, 1)
        ]
    assert_rows(search.search_diverse(spark, tables.path), expected, "query_id", "rank")


def test_rejected_queries_and_vectors_are_written_with_reason(spark, odd, tmp_path):
    answered = search.topk_exact(spark, odd.path, tmp_path, k=1).select("query_id")
    rejected = spark.read.parquet(f"{tmp_path}/refused_queries").select("query_id")
    assert_rows(answered.union(rejected), odd.saved_queries, "query_id")

    search.topk_single_query(spark, odd.path, tmp_path)
    reasons = dict(spark.read.parquet(f"{tmp_path}/malformed_vectors").collect())
    assert reasons == {
        1: "not_finite",
        2: "null_vector",
        4: "wrong_dimension",
        5: "not_finite",
    }
