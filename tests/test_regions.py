"""Tests for the two-level IVF index and the tree aggregation used in training."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from chunkwell import build_index, compact, delete_documents, ingest_texts, retrieve
from chunkwell.jobs.index import probe_index
from chunkwell.matrices import from_matrix, to_matrix
from chunkwell.operators import splitting, totals
from chunkwell.operators.ivf import max_lists, train_centroids
from chunkwell.operators.regions import TwoLevelCentroids, apportion
from chunkwell.plans import indexing
from chunkwell.store import (
    EMBEDDINGS,
    INDEX,
    REGIONAL_CENTROIDS,
    REGIONAL_INDEX,
    REGIONS,
)
from tests import models
from tests.support import FLOAT_TOLERANCE, get_executed_plan, rows_of, compute_recall
from tests.test_indexing import (
    get_existing_centroids,
    fit,
    run_reference_kmeans,
    get_nonzero_vectors,
)


def make_vectors_df(spark, matrix):
    columns = {
        "chunk_id": np.arange(len(matrix)),
        "embedding": from_matrix(np.float32(matrix)),
    }
    return spark.createDataFrame(pa.table(columns))


def read_index_levels(store):
    """Return an (Arrow table, centroid matrix) pair for each index level, sorted by ID."""
    levels = [store.snapshot().read(table) for table in (REGIONS, REGIONAL_CENTROIDS)]
    tables = [level.toArrow().sort_by(level.columns[0]) for level in levels]
    return [(table, to_matrix(table["centroid"])) for table in tables]


def compute_nearest_lists(store, vectors, probes):
    """Find each vector's nearest lists within its nearest regions by brute-force cosine search."""
    (regions, region_matrix), (lists, list_matrix) = read_index_levels(store)
    list_ids = []
    for point in models.unit(vectors):
        probed = np.argsort(-(region_matrix @ point).round(9), stable=True)[:probes]
        candidates = np.flatnonzero(
            np.isin(lists["region_id"], regions["region_id"].take(probed))
        )
        list_ids.append(
            candidates[
                np.argsort(-(list_matrix[candidates] @ point).round(9), stable=True)[
                    :probes
                ]
            ]
        )
    return [ids.tolist() for ids in list_ids]


@pytest.mark.parametrize("partitions", [5, 40])
def test_tree_aggregate_fan_in_does_not_grow_with_partitions(
    spark, monkeypatch, partitions
):
    monkeypatch.setattr(totals, "MAX_FAN_IN", 3)
    monkeypatch.setattr(totals, "LEAST_FAN_IN", 3)

    def count_rows(batches):
        yield pa.record_batch({"rows": [sum(map(len, batches))], "widest": [0]})

    def merge_counts(batches):
        partials = pa.Table.from_batches(batches).to_pydict()
        max_fan_in = max(len(partials["rows"]), *partials["widest"])
        yield pa.record_batch({"rows": [sum(partials["rows"])], "widest": [max_fan_in]})

    df = spark.range(0, 1000, 1, partitions)
    merged = totals.tree_aggregate(
        df, count_rows, merge_counts, "rows long, widest long", 16
    )
    assert merged.to_pylist() == [{"rows": 1000, "widest": 3}]


def test_tree_aggregated_seeds_match_single_partition_seeds(spark, monkeypatch):
    monkeypatch.setattr(totals, "MAX_FAN_IN", 2)
    monkeypatch.setattr(totals, "LEAST_FAN_IN", 2)
    vectors = make_vectors_df(spark, np.random.default_rng(0).normal(size=(900, 6)))
    expected, actual = (
        train_centroids(vectors.repartition(n), 9, 6, iterations=0) for n in (1, 5)
    )
    assert actual.matrix == pytest.approx(expected.matrix, abs=1e-9)


def test_apportion_allocates_lists_by_size_within_limits():
    sizes = np.array([900, 90, 9, 1])
    assert apportion(13, sizes, sizes).tolist() == [10, 1, 1, 1]
    assert apportion(13, sizes, np.minimum(sizes, 5)).tolist() == [5, 5, 2, 1]
    assert apportion(5000, sizes, sizes).tolist() == sizes.tolist()


def test_build_index_uses_two_levels_above_max_lists(spark, store):
    num_lists = max_lists(384) + 2000
    matrix = np.random.default_rng(1).normal(size=(70_000, 8))
    with store.transaction() as txn:
        txn.use_outside_model(8)
        txn.replace(
            EMBEDDINGS,
            make_vectors_df(spark, matrix).withColumn("created_at", lit(None)),
        )
    assignments = build_index(store, num_lists).toArrow().sort_by("chunk_id")

    (regions, _), (centroids, list_matrix) = read_index_levels(store)
    assert len(regions) == 213 and centroids["list_id"].to_pylist() == list(
        range(num_lists)
    )
    assert np.abs(np.linalg.norm(list_matrix, axis=1) - 1).max() < 1e-12
    assert len(assignments) == len(matrix)
    expected = compute_nearest_lists(store, np.float32(matrix[::100]), 1)
    assert [
        [list_id] for list_id in assignments["list_id"].to_pylist()[::100]
    ] == expected


def test_heavily_duplicated_vector_uses_one_list(spark, monkeypatch, no_broadcast):
    monkeypatch.setattr(splitting, "BLOCK_VECTORS", 256)
    matrix = np.random.default_rng(2).normal(size=(3000, 4))
    matrix[::3] = matrix[0]
    vectors = make_vectors_df(spark, matrix)
    assignments = (
        TwoLevelCentroids.train(vectors, 60, 3, dimension=4).assign(vectors).toArrow()
    )
    sizes = np.bincount(assignments["list_id"])
    assert (
        (len(sizes), sizes.sum()) == (60, 3000)
        and sizes.min() > 0
        and sizes.max() >= 1000
    )

    small_model = TwoLevelCentroids.train(
        vectors.where(col("chunk_id") < 9), 60, 3, dimension=4
    )
    assert small_model.lists.count() == 7


def test_two_level_index_fits_vectors_and_finds_nearest_neighbours(
    spark, tables, store
):
    hits = rows_of(indexing.topk_two_level(spark, tables.path, store.path))
    vectors = get_nonzero_vectors(tables)
    valid_queries = [
        row for row in tables.saved_queries if models.is_usable(row["embedding"])
    ]
    corpus = models.BruteForceIndex(vectors)
    ground_truth = {
        row["query_id"]: (corpus.ranking(row["embedding"]), 5) for row in valid_queries
    }
    assert compute_recall(hits, "query_id", "chunk_id", ground_truth) >= 0.9

    labels = np.ravel(compute_nearest_lists(store, list(vectors.values()), 1))
    entries = store.snapshot().read(REGIONAL_INDEX)
    assert dict(entries.select("chunk_id", "list_id").collect()) == dict(
        zip(vectors, labels)
    )
    points = models.unit(list(vectors.values()))
    list_matrix = read_index_levels(store)[1][1]
    actual_fit = (points * list_matrix[labels]).sum() / len(points)
    best_fit = sum(
        np.linalg.norm(points[labels == label].sum(0)) for label in set(labels)
    ) / len(points)
    assert actual_fit >= 0.9 * fit(
        points, run_reference_kmeans(points, get_existing_centroids(tables)[1], 10)
    )
    assert -FLOAT_TOLERANCE <= best_fit - actual_fit <= 0.02

    for file in entries.inputFiles():
        list_ids = pq.read_table(file, columns=["list_id"])["list_id"].to_pylist()
        assert "/region_id=" in file and list_ids == sorted(list_ids)
    query = valid_queries[0]["embedding"]
    query_df = spark.createDataFrame(
        [(0, query)], "query_id long, embedding array<float>"
    )
    routed_queries, probed_entries = probe_index(store.snapshot(), query_df, 2)
    assert [routed_queries.first().cells] == compute_nearest_lists(store, [query], 2)
    assert "PartitionFilters: []" not in get_executed_plan(probed_entries)


def test_two_level_index_tracks_upserts_and_deletes_and_can_be_rebuilt_flat(
    spark, store
):
    def ingest(**texts):
        ingest_texts(
            store, spark.createDataFrame(list(texts.items()), ["filepath", "text"])
        )

    def retrieve_texts():
        hits = retrieve(store, "red fox", 9, probes=3).collect()
        return [hit.chunk_text for hit in sorted(hits, key=lambda hit: hit.rank)]

    ingest(a="red fox", b="red hen", c="blue whale", d="the red fox ran")
    build_index(store, lists=3, regions=2)
    ingest(a="?", e="fox red")
    delete_requests = spark.createDataFrame(
        [("d", None)], "filepath string, chunk_index int"
    )
    delete_documents(store, delete_requests)
    assert retrieve_texts() == ["fox red", "red hen", "blue whale"]
    compact(store)
    assert all(
        "/region_id=" in file
        for file in store.snapshot().read(REGIONAL_INDEX).inputFiles()
    )
    build_index(store, lists=3)
    assert retrieve_texts() == ["fox red", "red hen", "blue whale"]
    assert all(
        "/list_id=" in file for file in store.snapshot().read(INDEX).inputFiles()
    )
