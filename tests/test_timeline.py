"""Tests for point-in-time (as-of) search over versioned vectors."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from chunkwell.operators import neighbours, timeline
from chunkwell.operators.timeline import EpochSweep, nearest_as_of
from tests import models
from tests.support import assert_rows

# Daylight saving time starts on this date in the test time zone, so one hour is skipped.
START_TIME = datetime(2025, 3, 9)


def generate_history(n_requests, n_versions=400):
    """Generate test data with low-cardinality vectors and timestamps to force ties in both."""
    rng = np.random.default_rng(8)

    def generate_vector():
        return rng.integers(-1, 2, 3).astype(float).tolist()

    def to_timestamp(step):
        return START_TIME + timedelta(minutes=5 * int(step)) if 0 <= step < 60 else None

    starts = rng.integers(-20, 60, n_versions)
    ends = np.maximum(starts, 0) + rng.choice([0, 1, 4, 20, 99], n_versions)
    versions = [
        {
            "name": f"v{n}",
            "embedding": generate_vector(),
            "valid_from": to_timestamp(start),
            "valid_to": to_timestamp(end),
        }
        for n, (start, end) in enumerate(zip(starts, ends))
    ]
    queries = [
        {"query_id": n, "embedding": generate_vector() if n else [0.0] * 3}
        for n in range(12)
    ]
    requests = [
        {
            "request_id": n,
            "query_id": max(n % 18 - 6, 0) if n % 3 else 5,
            "k": [1, 3, 9][n % 7 % 3],
        }
        | {"requested_at": to_timestamp(rng.integers(60))}
        for n in range(n_requests)
    ]
    return requests, queries, versions


def compute_expected_as_of_hits(requests, queries, versions):
    by_name = {version["name"]: version for version in versions}
    index = models.BruteForceIndex(
        {name: version["embedding"] for name, version in by_name.items()}
    )
    rankings = [index.ranking(query["embedding"]) for query in queries]
    for request in requests:
        as_of = request["requested_at"]
        valid_hits = [
            by_name[name] | request | {"similarity": similarity}
            for name, similarity in rankings[request["query_id"]]
            if (by_name[name]["valid_from"] or as_of)
            <= as_of
            < (by_name[name]["valid_to"] or as_of.max)
        ]
        yield from (
            hit | {"rank": rank}
            for rank, hit in enumerate(valid_hits[: request["k"]], 1)
        )


def run_as_of_search(spark, tables, epochs):
    dfs = (
        spark.createDataFrame(table, from_arrow_schema(table.schema, True)).coalesce(2)
        for table in map(pa.Table.from_pylist, tables)
    )
    return nearest_as_of(*dfs, ["name"], 3, epochs)


@pytest.mark.parametrize("epochs, block_bytes", [(1, None), (7, 400)])
def test_as_of_search_matches_brute_force(spark, monkeypatch, epochs, block_bytes):
    monkeypatch.setattr(timeline, "VERSIONS_PER_PRODUCT", 9)
    if block_bytes:
        monkeypatch.setattr(neighbours, "QUERY_BLOCK_BYTES", block_bytes)
        monkeypatch.setattr(neighbours, "VECTOR_BLOCK_BYTES", 100 * block_bytes)
    tables = generate_history(200)
    assert_rows(
        run_as_of_search(spark, tables, epochs),
        compute_expected_as_of_hits(*tables),
        "request_id",
        "rank",
    )


@pytest.mark.parametrize("n_requests", [60, 3000])
def test_each_query_version_pair_is_scored_at_most_once(spark, monkeypatch, n_requests):
    pair_count = spark.sparkContext.accumulator(0)
    original_cosine_steps = timeline.cosine_steps

    def cosine_steps_spy(left, right):
        pair_count.add(len(left) * len(right))
        return original_cosine_steps(left, right)

    monkeypatch.setattr(timeline, "cosine_steps", cosine_steps_spy)
    _, queries, versions = tables = generate_history(n_requests)
    assert_rows(
        run_as_of_search(spark, tables, timeline.EPOCHS),
        compute_expected_as_of_hits(*tables),
        "request_id",
        "rank",
    )
    assert 0 < pair_count.value <= len(queries) * len(versions)


def test_prunes_candidates_outranked_by_k_versions_valid_for_entire_epoch():
    noon = START_TIME + timedelta(hours=12)
    query = {
        "query_id": [1],
        "embedding": [[1.0, 0.0]],
        "wishes": [[{"epoch": 0, "k": 1}]],
    }
    sweep = EpochSweep(
        pa.table(query),
        pa.table([[0], [START_TIME], [noon]], ["epoch", "a", "b"]),
        ["name"],
    )
    versions = {
        "name": ["gone", "passing", "lasting", "outranked"],
        "embedding": [[1.0, step] for step in range(4)],
        "valid_from": [None, noon, START_TIME, None],
        "valid_to": [START_TIME, None, None, None],
    }
    sweep.offer(pa.record_batch(versions))
    (candidates,) = sweep.contenders()
    assert candidates["name"].to_pylist() == ["passing", "lasting"]
    assert candidates["lasts"].to_pylist() == [False, True]
