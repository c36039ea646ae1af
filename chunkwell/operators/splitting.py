"""Cluster many groups of vectors by direction in parallel, and route rows to the child clusters.

Child centroids stay in a table, so there can be any number of them. A task holds only one block
of a group plus that group's children, so groups can be of any size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from chunkwell.matrices import directions, from_matrix, iter_blocks, to_packed
from chunkwell.operators.ivf import Centroids, sum_by_list
from chunkwell.operators.joins import salted_join
from chunkwell.operators.packing import is_packed

BLOCK_VECTORS = 8192
# Each round shrinks a full block at least fourfold, so reclustering takes only a few rounds.
MAX_CHILDREN = BLOCK_VECTORS // 4
ROWS_PER_MATMUL = 512
TIE_MARGIN = 1e-9

RouteFn = Callable[[pa.RecordBatch, Centroids, pa.Table], pa.RecordBatch]


def split_groups(
    points: DataFrame, max_group_size: int, widest: int, iterations: int
) -> DataFrame:
    """Split each group into clusters and return their ``parent_id``, ``child_id`` and ``centroid``.

    Each point has ``parent_id``, ``embedding``, ``weight`` and a hash column ``lot`` that selects
    the initial centroids and supplies the child ids. It also has its group's size in ``count``
    (at most ``max_group_size``) and the target number of children in ``wanted`` (at most ``widest``).

    All points are used for training. Blocks are clustered independently, and the resulting
    centroids are reclustered until one block per group remains (Guha et al., FOCS 2000).
    """
    vector = (
        col("embedding") if is_packed(points) else col("embedding").cast("array<float>")
    )
    clusters = points.select(
        "parent_id",
        "count",
        "wanted",
        col("lot").alias("child_id"),
        vector.alias("centroid"),
        col("weight").cast("double"),
    )
    schema = clusters.schema.toNullable()
    points_per_block = 0
    while points_per_block < max_group_size:
        points_per_block = points_per_block * (BLOCK_VECTORS // widest) or BLOCK_VECTORS
        block_id = pmod(
            xxhash64("child_id", lit(points_per_block)),
            ceil(col("count") / points_per_block),
        )
        blocks = clusters.withColumn("block", block_id).groupBy("parent_id", "block")
        clusters = blocks.applyInArrow(
            lambda rows: _cluster_block(rows, iterations), schema
        )
    return clusters.select("parent_id", "child_id", "centroid")


def route_to_children(
    rows: DataFrame,
    sizes: DataFrame,
    children: DataFrame,
    route: RouteFn,
    schema: StructType,
) -> DataFrame:
    """Call ``route`` with each batch of a group's ``rows``, its child centroids and child table.

    Each row has ``parent_id`` and a hash column ``lot``. ``sizes`` is a materialized table with
    each parent's row ``count``. Rows are hash-partitioned into blocks, and a group's children are
    replicated to each of its blocks.
    """
    arrow_schema = to_arrow_schema(schema.toNullable())

    def route_block(block: pa.Table, child_table: pa.Table) -> pa.Table:
        if not len(block) or not len(child_table):
            return arrow_schema.empty_table()
        child_table = child_table.sort_by("child_id")
        model = Centroids(
            child_table["child_id"].to_numpy(), directions(child_table["centroid"])
        )
        routed = (
            route(batch, model, child_table)
            for batch in iter_blocks(block.to_batches())
        )
        return (
            pa.Table.from_batches(routed).select(arrow_schema.names).cast(arrow_schema)
        )

    sizes = sizes.select(
        "parent_id", ceil(col("count") / BLOCK_VECTORS).alias("blocks")
    )
    rows_with_block_counts = salted_join(rows, sizes, ["parent_id"], ["lot"])
    replicated_children = (
        children.hint("merge")
        .join(sizes, "parent_id")
        .withColumn("copy", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumnRenamed("parent_id", "group_id")
        .drop("blocks")
    )
    return (
        rows_with_block_counts.withColumn("block", pmod("lot", "blocks"))
        .groupBy("parent_id", "block")
        .cogroup(replicated_children.groupBy("group_id", "copy"))
        .applyInArrow(route_block, schema.toNullable())
    )


def centroid_similarities(
    unit_vectors: np.ndarray, hashes: np.ndarray, model: Centroids
) -> np.ndarray:
    """Return cosines to the centroids. Hash jitter breaks ties, so equal vectors can be split."""
    jitter = np.outer(hashes | 1, model.list_ids | 1) / 2.0**63
    return unit_vectors @ model.matrix.T + TIE_MARGIN * jitter


def _cluster_block(block: pa.Table, iterations: int) -> pa.Table:
    block = block.sort_by("child_id").drop_columns("block")
    n_clusters = block["wanted"][0].as_py()
    if len(block) <= n_clusters:
        return block
    unit_vectors = directions(block["centroid"])
    weights = block["weight"].to_numpy()
    hashes = block["child_id"].to_numpy()
    model = Centroids(hashes[:n_clusters], unit_vectors[:n_clusters])
    batches = [
        slice(start, start + ROWS_PER_MATMUL)
        for start in range(0, len(block), ROWS_PER_MATMUL)
    ]
    for _ in range(iterations):
        assignments = np.hstack(
            [
                centroid_similarities(unit_vectors[batch], hashes[batch], model).argmax(
                    1
                )
                for batch in batches
            ]
        )
        model = model.moved_to(
            sum_by_list(unit_vectors * weights[:, None], assignments, n_clusters)
        )
    clusters = block.drop_columns(["centroid", "weight"]).slice(0, n_clusters)
    matrix = model.matrix.astype(np.float32)
    centroid_type = block["centroid"].type
    is_packed_type = pa.types.is_struct(centroid_type)
    centroids = (
        to_packed(matrix.astype(centroid_type[0].name))
        if is_packed_type
        else from_matrix(matrix)
    )
    clusters = clusters.append_column("centroid", centroids)
    return clusters.append_column(
        "weight", pa.array(np.bincount(assignments, weights, n_clusters))
    )
