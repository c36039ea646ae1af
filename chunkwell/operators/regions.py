"""A two-level coarse quantiser, for an IVF index with more lists than a task should hold.

A few *regions* partition the unit sphere, and only their centroids are sent to every task. Each
region is partitioned into lists, whose centroids stay in a table. A vector is assigned to the
nearest list in its nearest region. With L lists in about sqrt(L) regions, this takes about
2 sqrt(L) cosine computations instead of L.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from chunkwell.defaults import DIMENSION
from chunkwell.matrices import directions, to_matrix
from chunkwell.operators.ivf import (
    Centroids,
    assign_lists,
    direction_hashes,
    probe_lists,
    train_centroids,
)
from chunkwell.operators.splitting import MAX_CHILDREN, route_to_children, split_groups
from chunkwell.session import written

LIST_ITERATIONS = 8


@dataclass(frozen=True)
class TwoLevelCentroids:
    """Region centroids and a table of their lists (``list_id``, ``centroid``, ``region_id``).

    At both levels, the nearest centroid has the highest rounded cosine; ties go to the lowest id.
    """

    regions: Centroids
    lists: DataFrame

    @classmethod
    def train(
        cls, vectors: DataFrame, lists: int, regions: int, dimension: int = DIMENSION
    ) -> TwoLevelCentroids:
        """Cluster all non-zero embeddings. Too few distinct directions result in fewer lists.

        Vectors with the same direction are first deduplicated into one weighted point, and lists
        are allocated to regions by point count. A heavily duplicated vector therefore causes
        neither task skew nor empty lists. List ids start at 0 and are ordered by region.
        """
        if not regions <= lists <= regions * MAX_CHILDREN:
            raise ValueError(
                f"A region must hold from 1 to {MAX_CHILDREN} of the {lists} lists"
            )
        spark = vectors.sparkSession
        region_centroids = train_centroids(vectors, regions, dimension)

        @arrow_udf("long")
        def hash_direction(embeddings: pa.Array) -> pa.Array:
            return pa.array(direction_hashes(directions(embeddings)).view(np.int64))

        points = written(
            assign_lists(vectors.select("embedding"), region_centroids)
            .select(
                col("list_id").alias("parent_id"),
                hash_direction("embedding").alias("lot"),
                "embedding",
            )
            .groupBy("parent_id", "lot")
            .agg(F.min("embedding").alias("embedding"), F.count("*").alias("weight")),
            "directions",
        )
        region_sizes = (
            points.groupBy("parent_id").count().toArrow().sort_by("parent_id")
        )
        region_ids = region_sizes["parent_id"].to_numpy()
        point_counts = region_sizes["count"].to_numpy()
        list_counts = apportion(
            lists, point_counts, np.minimum(point_counts, MAX_CHILDREN)
        )
        quotas = region_sizes.append_column("wanted", pa.array(list_counts))
        quotas = quotas.append_column(
            "first_id", pa.array(list_counts.cumsum() - list_counts)
        )
        quotas = broadcast(spark.createDataFrame(quotas))

        max_points, max_lists = (
            int(counts.max(initial=1)) for counts in (point_counts, list_counts)
        )
        children = split_groups(
            points.join(quotas, "parent_id"), max_points, max_lists, LIST_ITERATIONS
        )
        child_rank = row_number().over(
            Window.partitionBy("parent_id").orderBy("child_id")
        )
        norm = sqrt(aggregate("centroid", lit(0.0), lambda acc, x: acc + x**2))
        list_centroids = (
            children.hint("merge")
            .join(quotas, "parent_id")
            .withColumn("length", norm)
            .select(
                (col("first_id") + child_rank - 1).alias("list_id"),
                transform("centroid", lambda x: x / col("length")).alias("centroid"),
                col("parent_id").alias("region_id"),
            )
        )
        return cls(
            Centroids(region_ids, region_centroids.matrix[region_ids]),
            written(list_centroids, "lists"),
        )

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add ``region_id``, ``list_id`` and ``centroid_similarity`` to each non-zero vector.

        ``vectors`` must have a ``chunk_id``. It is scanned twice, so it should be materialized.
        """
        assigned = (
            assign_lists(vectors, self.regions)
            .select(*vectors.columns, col("list_id").alias("parent_id"))
            .withColumn("lot", xxhash64("chunk_id"))
        )
        return self._nearest_lists(assigned, vectors.columns, 1)

    def probe(self, queries: DataFrame, probes: int) -> DataFrame:
        """Add the ``cells`` to search, nearest first, and their ``regions`` to each usable query.

        The cells are the ``probes`` nearest lists across the ``probes`` nearest regions.
        ``queries`` must have a ``query_id`` and should be materialized.
        """
        region_probes = probe_lists(
            queries.select("query_id", "embedding"), self.regions, probes
        ).select(
            "query_id",
            "embedding",
            explode("cells").alias("parent_id"),
            xxhash64("query_id").alias("lot"),
        )
        rank_window = Window.partitionBy("query_id").orderBy(
            desc("centroid_similarity"), "list_id"
        )
        sorted_lists = sort_array(collect_list(struct("place", "list_id")))
        list_probes = (
            self._nearest_lists(region_probes, ["query_id"], probes)
            .withColumn("place", row_number().over(rank_window))
            .where(col("place") <= probes)
            .groupBy("query_id")
            .agg(
                sorted_lists["list_id"].alias("cells"),
                collect_set("region_id").alias("regions"),
            )
        )
        return queries.hint("merge").join(list_probes, "query_id")

    def _nearest_lists(
        self, rows: DataFrame, keep_columns: list[str], count: int
    ) -> DataFrame:
        """Pair each row with each of the ``count`` nearest lists in its region (``parent_id``)."""
        sizes = rows.groupBy("parent_id").count().toArrow()
        children = self.lists.where(
            col("region_id").isin(sizes["parent_id"].to_pylist())
        )
        children = children.withColumnsRenamed(
            {"region_id": "parent_id", "list_id": "child_id"}
        )
        schema = StructType(
            [rows.schema[name] for name in [*keep_columns, "parent_id"]]
        )
        schema.add("list_id", "long").add("centroid_similarity", "double")
        sizes = rows.sparkSession.createDataFrame(sizes)
        routed = route_to_children(
            rows, sizes, children, partial(_select_nearest_lists, count), schema
        )
        return routed.withColumnRenamed("parent_id", "region_id")


def apportion(total: int, sizes: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Allocate ``total`` shares: one per group, then greedily by largest size per share.

    No group exceeds its limit, so the shares sum to less than ``total`` if the limits do.
    """
    shares = [1] * len(sizes)
    heap = [
        (-size, index) for index, size in enumerate(sizes.tolist()) if limits[index] > 1
    ]
    heapq.heapify(heap)
    for _ in range(min(total, limits.sum()) - len(sizes)):
        _, index = heapq.heappop(heap)
        shares[index] += 1
        if shares[index] < limits[index]:
            heapq.heappush(heap, (-sizes[index] / shares[index], index))
    return np.array(shares, np.int64)


def _select_nearest_lists(
    count: int, rows: pa.RecordBatch, lists: Centroids, _: pa.Table
) -> pa.RecordBatch:
    list_indices, cosines = lists.closest(to_matrix(rows["embedding"]), count)
    rows = rows.take(np.arange(len(rows)).repeat(list_indices.shape[1]))
    rows = rows.append_column("list_id", pa.array(lists.list_ids[list_indices.ravel()]))
    return rows.append_column("centroid_similarity", pa.array(cosines.ravel()))
