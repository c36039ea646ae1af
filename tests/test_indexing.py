"""Tests for IVF index training and approximate search accuracy."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from chunkwell.matrices import from_matrix, to_matrix
from chunkwell.operators.ivf import train_centroids
from chunkwell.plans import indexing
from chunkwell.store import EMBEDDINGS, INDEX
from tests import models
from tests.odd_tables import write_tables
from tests.support import (
    FLOAT_TOLERANCE,
    assert_rows,
    get_executed_plan,
    rows_of,
    compute_recall,
)


def get_nonzero_vectors(tables):
    return {
        row["chunk_id"]: row["embedding"]
        for row in tables.store_vectors
        if any(row["embedding"])
    }


def get_existing_centroids(tables):
    rows = sorted(tables.index_centroids, key=lambda row: row["list_id"])
    return [row["list_id"] for row in rows], models.unit(
        [row["centroid"] for row in rows]
    )


def members(points, centroids):
    assignments = (points @ centroids.T).round(9).argmax(axis=1)
    return [points[assignments == index] for index in range(len(centroids))]


def run_reference_kmeans(points, centroids, iterations=1):
    for _ in range(iterations):
        sums = [cluster.sum(axis=0) for cluster in members(points, centroids)]
        centroids = models.unit(
            [
                total if total.any() else centroid
                for total, centroid in zip(sums, centroids)
            ]
        )
    return centroids


def fit(points, centroids):
    return (points @ centroids.T).max(axis=1).mean()


def compute_list_stats(list_ids, points, centroids):
    return [
        {
            "list_id": list_id,
            "n_vectors": len(cluster),
            "share": len(cluster) / len(points),
            "mean_similarity": (cluster @ centroid).mean() if len(cluster) else None,
            "min_similarity": (cluster @ centroid).min() if len(cluster) else None,
            "drift": (
                1 - models.unit(cluster.sum(axis=0)) @ centroid
                if len(cluster)
                else None
            ),
        }
        for list_id, centroid, cluster in zip(
            list_ids, centroids, members(points, centroids)
        )
    ]


def collect_centroids(df):
    return np.array([row["centroid"] for row in rows_of(df.orderBy("list_id"))])


def test_refine_centroids(spark, tables):
    points, (list_ids, initial_centroids) = models.unit(
        list(get_nonzero_vectors(tables).values())
    ), get_existing_centroids(tables)
    expected_centroids = run_reference_kmeans(points, initial_centroids, 10)
    result_df = indexing.refine_centroids(spark, tables.path)
    assert_rows(
        result_df.drop("centroid"),
        compute_list_stats(list_ids, points, expected_centroids),
        "list_id",
    )
    assert (
        np.abs(collect_centroids(result_df) - expected_centroids).max()
        < FLOAT_TOLERANCE
    )


def test_build_ivf(spark, tables, store):
    points = models.unit(list(get_nonzero_vectors(tables).values()))
    result_df = indexing.build_ivf(spark, tables.path, store.path)
    centroids = collect_centroids(result_df)
    assert np.linalg.norm(centroids, axis=1) == pytest.approx([1] * 15)
    assert_rows(
        result_df.drop("centroid"),
        compute_list_stats(range(15), points, centroids),
        "list_id",
    )
    assert fit(points, centroids) >= 0.95 * fit(
        points, run_reference_kmeans(points, get_existing_centroids(tables)[1], 10)
    )
    assert (
        fit(points, run_reference_kmeans(points, centroids)) - fit(points, centroids)
        < 0.01
    )

    partition_df = store.snapshot().read(INDEX).where(col("list_id") == 3)
    assert partition_df.count() == len(members(points, centroids)[3])
    assert "PartitionFilters: [isnotnull(list_id" in get_executed_plan(partition_df)


@pytest.mark.parametrize(
    "precision, most_bytes", [("int8", 1), ("float16", 2.2), ("float32", 4.1)]
)
def test_compressed_vector_size_is_bounded_by_precision(
    spark, store, precision, most_bytes
):
    matrix = np.float32(
        np.random.default_rng(0).normal(0, 9, (3000, 384)).astype(precision)
    )
    columns = {"chunk_id": np.arange(len(matrix)), "embedding": from_matrix(matrix)}
    vectors_df = spark.createDataFrame(pa.table(columns))
    with store.transaction() as txn:
        txn.use_outside_model(384)
        txn.replace(
            EMBEDDINGS, vectors_df.coalesce(1).withColumn("created_at", lit(None))
        )
    (file,) = store.snapshot().embeddings.inputFiles()
    assert (
        to_matrix(pq.read_table(file).sort_by("chunk_id")["embedding"]) == matrix
    ).all()
    column_metadata = pq.read_metadata(file).row_group(0).column(1)
    assert column_metadata.total_compressed_size <= most_bytes * matrix.size


def test_centroid_count_is_capped_by_distinct_directions(spark):
    rows = [([0.1 * scale, 0.7 * scale],) for scale in range(200)] + [([-1.0, 0.0],)]
    centroids = train_centroids(
        spark.createDataFrame(rows, "embedding array<float>"), dimension=2
    )
    assert sorted(centroids.matrix.round(3).tolist()) == [[-1, 0], [0.141, 0.99]]


def test_ivf_list_health(spark, tables):
    points, (list_ids, centroids) = models.unit(
        list(get_nonzero_vectors(tables).values())
    ), get_existing_centroids(tables)
    assert_rows(
        indexing.ivf_list_health(spark, tables.path),
        compute_list_stats(list_ids, points, centroids),
        "list_id",
    )


def test_drift_is_null_when_member_vectors_cancel_out(spark, tmp_path):
    vectors = [(1, [0.0, 1.0], None), (2, [0.0, -2.0], None)]
    write_tables(tmp_path, store_vectors=vectors, index_centroids=[(4, [1.0, 0.0])])
    health_df = indexing.ivf_list_health(spark, str(tmp_path), dimension=2)
    assert health_df.collect() == [(4, 2, 1.0, 0.0, 0.0, None)]


@pytest.mark.parametrize("lists", [15, 600])
def test_centroid_seeding_covers_outliers_for_any_list_count(spark, lists):
    """Seeding covers the few outliers in 5,000 vectors that uniform sampling would miss."""
    matrix = np.eye(8)[0] + np.random.default_rng(1).normal(size=(5000, 8)) / 1000
    matrix[-7:] = np.eye(8)[1:]
    vectors_df = spark.createDataFrame(
        pa.table({"embedding": from_matrix(np.float32(matrix))})
    )
    seeds, repartitioned_seeds = (
        train_centroids(vectors_df.repartition(n), lists, 8, iterations=0)
        for n in (1, 3)
    )
    assert len(seeds) == lists and (seeds.matrix.max(axis=0) > 0.999).all()
    assert seeds.matrix == pytest.approx(repartitioned_seeds.matrix, abs=1e-6)


def test_search_compressed(spark, tables, tmp_path):
    exact_index = models.BruteForceIndex(get_nonzero_vectors(tables))
    valid_queries = [
        row for row in tables.saved_queries if models.is_usable(row["embedding"])
    ]
    ground_truth = {
        row["query_id"]: (exact_index.ranking(row["embedding"]), 5)
        for row in valid_queries
    }
    hits = rows_of(indexing.search_compressed(spark, tables.path, tmp_path))
    assert len(hits) == 5 * len(valid_queries)
    assert compute_recall(hits, "query_id", "chunk_id", ground_truth) >= 0.99
    assert (
        spark.read.parquet(f"{tmp_path}/codes").agg(F.max(length("code"))).first()[0]
        == 384
    )
