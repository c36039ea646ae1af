"""Build, incrementally update and probe a store's IVF vector index.

An index with few inverted lists is flat: every task holds all centroids, and the table is
partitioned by list. A larger index has two levels: the table is partitioned by region and its files
are sorted by list, so a single list can still be read selectively with few partition directories.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from chunkwell.expressions import is_nonzero
from chunkwell.operators.ivf import (
    Centroids,
    assign_lists,
    probe_lists,
    train_centroids,
)
from chunkwell.operators.regions import TwoLevelCentroids
from chunkwell.session import run_concurrently, scratch_folder, written
from chunkwell.store import (
    CENTROIDS,
    INDEX,
    REGIONAL_CENTROIDS,
    REGIONAL_INDEX,
    REGIONS,
    Snapshot,
    Table,
    Transaction,
)

MAX_FLAT_LISTS = 1024


def get_index_table(snapshot: Snapshot) -> Table:
    """Return the index table for the store's layout, either flat or two-level."""
    return REGIONAL_INDEX if snapshot.has(REGIONS) else INDEX


def train_index(
    txn: Transaction, num_lists: int, num_regions: int | None = None
) -> DataFrame:
    """Replace the index with one trained on the store's vectors. One region gives a flat index.

    Returns the index entries with their ``centroid_similarity``.
    """
    if num_regions is None:
        num_regions = 1 if num_lists <= MAX_FLAT_LISTS else math.isqrt(num_lists)
    vectors = txn.embeddings.select("chunk_id", "embedding")
    if num_regions == 1:
        return write_flat_index(txn, train_centroids(vectors, num_lists, txn.dimension))
    with scratch_folder(txn.spark):
        model = TwoLevelCentroids.train(vectors, num_lists, num_regions, txn.dimension)
        region_centroids = model.regions.to_frame(txn.spark).toDF(*REGIONS.names)
        return run_concurrently(
            txn.spark,
            lambda: txn.replace(REGIONAL_INDEX, model.assign(vectors)),
            lambda: txn.replace(REGIONAL_CENTROIDS, model.lists),
            lambda: txn.replace(REGIONS, region_centroids),
        )[0]


def write_flat_index(txn: Transaction, centroids: Centroids) -> DataFrame:
    """Like :func:`train_index`, but build a flat index from precomputed centroids."""
    assignments = assign_lists(
        txn.embeddings.select("chunk_id", "embedding"), centroids
    )
    txn.drop(REGIONS)
    return run_concurrently(
        txn.spark,
        lambda: txn.replace(INDEX, assignments),
        lambda: txn.replace(CENTROIDS, centroids.to_frame(txn.spark)),
    )[0]


def upsert_index_entries(txn: Transaction, vectors: DataFrame) -> None:
    """Upsert index entries for the given materialized vectors using the existing centroids."""
    table = get_index_table(txn)
    vectors = vectors.select("chunk_id", "embedding")
    if txn.has(REGIONS):
        assignments = _read_regional_lists(txn).assign(vectors)
    else:
        assignments = assign_lists(
            vectors, Centroids.collect(txn.read(CENTROIDS), txn.dimension)
        )
    txn.upsert(table, assignments.select(*table.names))
    txn.delete(table, vectors.where(~is_nonzero("embedding")))


def probe_index(
    snapshot: Snapshot, queries: DataFrame, probes: int
) -> tuple[DataFrame, DataFrame]:
    """Return usable queries with their lists to probe (``cells``), and index entries covering them."""
    if not snapshot.has(REGIONS):
        centroids = Centroids.collect(snapshot.read(CENTROIDS), snapshot.dimension)
        return probe_lists(queries, centroids, probes), snapshot.read(INDEX)
    queries = written(_read_regional_lists(snapshot).probe(queries, probes), "probes")
    probed_regions = (
        queries.select(explode("regions")).distinct().toArrow()[0].to_pylist()
    )
    return queries, snapshot.read(REGIONAL_INDEX).where(
        col("region_id").isin(probed_regions)
    )


def _read_regional_lists(snapshot: Snapshot) -> TwoLevelCentroids:
    regions = Centroids.collect(
        snapshot.read(REGIONS).toDF(*CENTROIDS.names), snapshot.dimension
    )
    return TwoLevelCentroids(regions, snapshot.read(REGIONAL_CENTROIDS))
