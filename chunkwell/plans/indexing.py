"""Build, evaluate and search approximate nearest neighbour indexes over the stored vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
)

from chunkwell.defaults import (
    DIMENSION,
    NUM_LISTS,
    NUM_PROBES,
    SIMILARITY_DECIMALS,
    TOP_K,
)
from chunkwell.expressions import cosine, vector_validation_error, is_nonzero, is_usable
from chunkwell.jobs.index import probe_index
from chunkwell.jobs.ingest import upsert_staged_vectors
from chunkwell.jobs.maintenance import (
    create_store_from_exports,
    build_index,
    delete_documents,
    build_index_from_centroids,
)
from chunkwell.matrices import directions, from_matrix, iter_blocks, to_matrix
from chunkwell.operators.ivf import (
    Centroids,
    assign_lists,
    sum_by_list,
    move_centroids,
    probe_lists,
    search_index,
)
from chunkwell.operators.joins import prune_by_keys
from chunkwell.operators.neighbours import MatchSpec, nearest
from chunkwell.session import new_scratch_path, prepare_session
from chunkwell.sources.tables import (
    DELETE_REQUESTS_SCHEMA,
    INDEX_CENTROIDS_SCHEMA,
    SAVED_QUERIES_SCHEMA,
    STAGED_CHUNKS_SCHEMA,
    STORE_VECTORS_SCHEMA,
)
from chunkwell.store import CENTROIDS, EMBEDDINGS, INDEX, Store

RESCORE_CANDIDATES = 50
TWO_LEVEL_PROBES = 24


def build_ivf(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_lists: int = NUM_LISTS,
    num_regions: int | None = None,
) -> DataFrame:
    """Train and write an IVF index over the stored vectors, and return per-list statistics."""
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    create_store_from_exports(store, data_dir, [EMBEDDINGS])
    assignments = build_index(store, num_lists, num_regions)
    return _describe_lists(store.snapshot().read(CENTROIDS), assignments)


def refine_centroids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    iterations: int = 10,
) -> DataFrame:
    """Retrain the existing centroids on the current vectors and write the updated centroids."""
    vectors = spark.read.schema(STORE_VECTORS_SCHEMA).parquet(
        f"{data_dir}/store_vectors.parquet"
    )
    centroids_df = spark.read.schema(INDEX_CENTROIDS_SCHEMA).parquet(
        f"{data_dir}/index_centroids.parquet"
    )
    refined = move_centroids(vectors, Centroids.collect(centroids_df), iterations)
    centroids_df = refined.to_frame(spark)
    centroids_df.write.parquet(
        f"{output_dir or new_scratch_path(spark, 'output')}/centroids"
    )
    rounded = transform("centroid", lambda value: F.round(value, SIMILARITY_DECIMALS))
    return _describe_lists(
        centroids_df.withColumn("centroid", rounded), assign_lists(vectors, refined)
    )


def _describe_lists(centroids_df: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each centroid with the count and mean cosine similarity of its assigned vectors."""
    list_stats = assignments.groupBy("list_id").agg(
        count("*").alias("n_vectors"),
        avg("centroid_similarity").alias("mean_similarity"),
    )
    return centroids_df.join(list_stats, "list_id", "left").fillna(0, "n_vectors")


def assign_ivf_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each stored vector to the nearest existing centroid, writing one partition per list."""
    centroids_df = spark.read.schema(INDEX_CENTROIDS_SCHEMA).parquet(
        f"{data_dir}/index_centroids.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    create_store_from_exports(store, data_dir, [EMBEDDINGS])
    assignments = build_index_from_centroids(store, centroids_df)
    return assignments.select(
        "chunk_id", "list_id", col("centroid_similarity").alias("similarity")
    )


def maintain_ivf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply upserts and deletes to a persisted index and return each chunk's old and new list."""
    centroids_df = spark.read.schema(INDEX_CENTROIDS_SCHEMA).parquet(
        f"{data_dir}/index_centroids.parquet"
    )
    staged = spark.read.schema(STAGED_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/staged_chunks.parquet"
    )
    deletions = spark.read.schema(DELETE_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/delete_requests.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    create_store_from_exports(store, data_dir)

    before = build_index_from_centroids(store, centroids_df).select(
        "chunk_id", col("list_id").alias("old_list_id")
    )
    upsert_staged_vectors(store, staged)
    delete_documents(store, deletions)
    after = (
        store.snapshot()
        .read(INDEX)
        .select("chunk_id", col("list_id").alias("new_list_id"))
    )
    return before.join(after, "chunk_id", "full")


def topk_ivf(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = TOP_K,
    probes: int = NUM_PROBES,
) -> DataFrame:
    """Return each query's top-k hits from its nearest lists. Write rejected queries with a reason."""
    prepare_session(spark)
    queries = spark.read.schema(SAVED_QUERIES_SCHEMA).parquet(
        f"{data_dir}/saved_queries.parquet"
    )
    vectors = spark.read.schema(STORE_VECTORS_SCHEMA).parquet(
        f"{data_dir}/store_vectors.parquet"
    )
    centroids_df = spark.read.schema(INDEX_CENTROIDS_SCHEMA).parquet(
        f"{data_dir}/index_centroids.parquet"
    )

    reason = coalesce(vector_validation_error("embedding"), lit("all_zero"))
    rejected = queries.where(~is_usable("embedding")).select(
        "query_id", reason.alias("reason")
    )
    rejected.write.parquet(
        f"{output_dir or new_scratch_path(spark, 'output')}/refused_queries"
    )
    hits = search_index(queries, vectors, Centroids.collect(centroids_df), k, probes)
    return hits.select("query_id", "rank", "chunk_id", "list_id", "similarity")


def topk_two_level(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = TOP_K,
    probes: int = TWO_LEVEL_PROBES,
) -> DataFrame:
    """Build a two-level IVF index sized to the store and return each query's top-k hits.

    Using sqrt(N) lists for N vectors means a search scans a smaller fraction as the store grows.
    """
    queries = spark.read.schema(SAVED_QUERIES_SCHEMA).parquet(
        f"{data_dir}/saved_queries.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    create_store_from_exports(store, data_dir, [EMBEDDINGS])
    num_lists = max(math.isqrt(store.snapshot().embeddings.count()), NUM_LISTS)
    build_index(store, num_lists, math.isqrt(num_lists))

    queries, entries = probe_index(store.snapshot(), queries, probes)
    hits = nearest(queries, entries, k, MatchSpec(cell="list_id"))
    return hits.select(
        "query_id", "rank", "chunk_id", "region_id", "list_id", "similarity"
    )


def ivf_recall_by_probes(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Compute recall and the fraction of vectors scanned for every probe count.

    One exact search is enough, since a true hit is found at every probe count that covers its list.
    """
    prepare_session(spark)
    queries = spark.read.schema(SAVED_QUERIES_SCHEMA).parquet(
        f"{data_dir}/saved_queries.parquet"
    )
    vectors = spark.read.schema(STORE_VECTORS_SCHEMA).parquet(
        f"{data_dir}/store_vectors.parquet"
    )
    centroids_df = spark.read.schema(INDEX_CENTROIDS_SCHEMA).parquet(
        f"{data_dir}/index_centroids.parquet"
    )

    centroids = Centroids.collect(centroids_df)
    assignments = assign_lists(vectors, centroids).select(
        "chunk_id", "list_id", "embedding"
    )
    probe_order = probe_lists(queries, centroids, max(len(centroids), 1)).select(
        "query_id", posexplode("cells").alias("place", "list_id")
    )
    exact_hits = (
        nearest(queries.where(is_usable("embedding")), assignments, k)
        .join(probe_order, ["query_id", "list_id"])
        .select("place", lit(1).alias("n_hits"))
    )
    scanned_pairs = (
        probe_order.groupBy("place", "list_id")
        .agg(count("*").cast("double").alias("n_queries"))
        .join(assignments.groupBy("list_id").count(), "list_id")
        .select("place", (col("n_queries") * col("count")).alias("n_pairs"))
    )
    first_probe = spark.range(min(len(centroids), 1)).toDF("place")

    def sum_probed(column: str) -> Column:
        is_probed = col("place") < col("probes")
        return coalesce(F.sum(when(is_probed, col(column))), lit(0))

    return (
        exact_hits.unionByName(scanned_pairs, allowMissingColumns=True)
        .unionByName(first_probe, allowMissingColumns=True)
        .groupBy("place")
        .agg(F.sum("n_hits").alias("n_hits"), F.sum("n_pairs").alias("n_pairs"))
        .withColumn("probes", explode(sequence(lit(1), lit(len(centroids)))))
        .groupBy("probes")
        .agg(
            sum_probed("n_hits").alias("n_found"),
            try_divide(sum_probed("n_hits"), F.sum("n_hits")).alias("recall"),
            try_divide(sum_probed("n_pairs"), F.sum("n_pairs")).alias("scanned_share"),
        )
    )


def ivf_list_health(
    spark: SparkSession, data_dir: str, dimension: int = DIMENSION
) -> DataFrame:
    """Report size skew, centroid similarity and centroid drift for the existing IVF lists.

    ``drift`` is the cosine distance between a centroid and the mean of its normalized vectors. In a
    single pass, each task emits one summary per list, and the partial sums are added element-wise.
    """
    prepare_session(spark)
    vectors = spark.read.schema(STORE_VECTORS_SCHEMA).parquet(
        f"{data_dir}/store_vectors.parquet"
    )
    centroids_df = spark.read.schema(INDEX_CENTROIDS_SCHEMA).parquet(
        f"{data_dir}/index_centroids.parquet"
    )

    centroids = Centroids.collect(centroids_df, dimension)
    nonzero_vectors = vectors.select("embedding").where(
        is_nonzero("embedding") & lit(len(centroids) > 0)
    )
    partial_stats = nonzero_vectors.mapInArrow(
        partial(_summarize_lists, centroids),
        "list_id bigint, n bigint, total double, least double, along double, sums array<double>",
    )
    drift = 1 - try_divide(F.max("along"), sqrt(F.sum(col("value") * col("value"))))
    list_stats = (
        partial_stats.select("*", posexplode("sums").alias("slot", "value"))
        .groupBy("list_id", "slot")
        .agg(
            *(F.sum(name).alias(name) for name in ("n", "total", "along", "value")),
            F.min("least").alias("least"),
        )
        .groupBy("list_id")
        .agg(
            F.max("n").alias("n"),
            (F.max("total") / F.max("n")).alias("mean_similarity"),
            F.min("least").alias("min_similarity"),
            F.round(drift, SIMILARITY_DECIMALS).alias("drift"),
        )
        .checkpoint()
    )
    return centroids_df.join(list_stats, "list_id", "left").select(
        "list_id",
        coalesce("n", lit(0)).alias("n_vectors"),
        coalesce(col("n") / list_stats.agg(F.sum("n")).scalar(), lit(0.0)).alias(
            "share"
        ),
        "mean_similarity",
        "min_similarity",
        "drift",
    )


def _summarize_lists(
    centroids: Centroids, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_lists = len(centroids)
    counts = np.zeros(num_lists, np.int64)
    cosine_sums = np.zeros(num_lists)
    min_cosines = np.full(num_lists, np.inf)
    vector_sums = np.zeros_like(centroids.matrix)
    for batch in iter_blocks(batches):
        unit_vectors = directions(batch["embedding"])
        list_indices, cosines = (
            column.ravel() for column in centroids.closest(unit_vectors, 1)
        )
        counts += np.bincount(list_indices, minlength=num_lists)
        cosine_sums += np.bincount(list_indices, cosines, num_lists)
        np.minimum.at(min_cosines, list_indices, cosines)
        vector_sums += sum_by_list(unit_vectors, list_indices, num_lists)
    summary = {
        "list_id": centroids.list_ids,
        "n": counts,
        "total": cosine_sums,
        "least": min_cosines,
        "along": np.einsum("ij,ij->i", vector_sums, centroids.matrix),
        "sums": from_matrix(vector_sums),
    }
    yield pa.record_batch(summary).filter(counts > 0)


def search_compressed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = TOP_K,
    num_candidates: int = RESCORE_CANDIDATES,
) -> DataFrame:
    """Write int8-quantized vectors, search them and rescore the top candidates at full precision.

    Each vector is scaled to the int8 range. Cosine is scale-invariant, so the scale is not stored.
    """
    prepare_session(spark)
    queries = spark.read.schema(SAVED_QUERIES_SCHEMA).parquet(
        f"{data_dir}/saved_queries.parquet"
    )
    vectors = spark.read.schema(STORE_VECTORS_SCHEMA).parquet(
        f"{data_dir}/store_vectors.parquet"
    )
    output_dir = output_dir or new_scratch_path(spark, "output")

    @arrow_udf("binary")
    def quantize(embeddings: pa.Array) -> pa.Array:
        matrix = to_matrix(embeddings)
        codes = np.rint(
            matrix / np.abs(matrix).max(axis=1, keepdims=True) * 127
        ).astype(np.int8)
        return pa.array(map(bytes, codes), pa.binary())

    codes = vectors.where(is_nonzero("embedding")).withColumn(
        "code", quantize("embedding")
    )
    codes.select("chunk_id", "code").write.parquet(f"{output_dir}/codes")
    codes = spark.read.parquet(f"{output_dir}/codes").withColumnRenamed(
        "code", "embedding"
    )

    queries = queries.where(is_usable("embedding"))
    nearest(queries, codes, max(num_candidates, k)).write.parquet(
        f"{output_dir}/candidates"
    )
    candidates = spark.read.parquet(f"{output_dir}/candidates")

    original_vectors = prune_by_keys(vectors, "chunk_id", candidates.select("chunk_id"))
    query_vectors = queries.select("query_id", col("embedding").alias("query"))
    rank_window = Window.partitionBy("query_id").orderBy(desc("similarity"), "chunk_id")
    return (
        candidates.join(original_vectors.hint("merge"), "chunk_id")
        .join(query_vectors.hint("merge"), "query_id")
        .select(
            "query_id", "chunk_id", cosine("query", "embedding").alias("similarity")
        )
        .select(
            "query_id",
            row_number().over(rank_window).alias("rank"),
            "chunk_id",
            "similarity",
        )
        .where(col("rank") <= k)
    )
