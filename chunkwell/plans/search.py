"""Exact similarity search using the saved query vectors.

Hits are ordered by rounded cosine descending, then ``chunk_id`` ascending. Searches that return
chunks exclude malformed and all-zero queries, all-zero vectors, and orphaned vectors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    bround,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    isnull,
    lead,
    lit,
    map_filter,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
)

from chunkwell.defaults import SCORE_DECIMALS, SEPARATOR, SIMILARITY_DECIMALS, TOP_K
from chunkwell.expressions import (
    cosine,
    vector_validation_error,
    is_finite,
    is_nonzero,
    is_usable,
    is_well_formed,
    json_string,
    with_parsed_json,
)
from chunkwell.jobs.ingest import upsert_staged
from chunkwell.jobs.maintenance import create_store_from_exports, delete_documents
from chunkwell.jobs.writes import CHUNK_KEY
from chunkwell.matrices import directions
from chunkwell.operators.hybrid import hybrid_hits
from chunkwell.operators.joins import fits_broadcast, prune_by_keys, salted_join
from chunkwell.operators.neighbours import (
    MatchSpec,
    threshold_search,
    nearest,
    nearest_chunks,
    rank_all,
)
from chunkwell.session import new_scratch_path, prepare_session
from chunkwell.sources.tables import (
    DELETE_REQUESTS_SCHEMA,
    LABELLED_VECTORS_SCHEMA,
    SAVED_QUERIES_SCHEMA,
    STAGED_CHUNKS_SCHEMA,
    STORE_CHUNKS_SCHEMA,
    STORE_DOCUMENTS_SCHEMA,
    STORE_VECTORS_SCHEMA,
)
from chunkwell.store import Store

HIT_COLUMNS = ("query_id", "rank", "chunk_id", "similarity")
NEIGHBOURS_PER_BLOCK = 64
KEY_BUCKETS = 256


def cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of adjacent chunks in each document to detect topic shifts.

    Documents are partitioned into blocks of consecutive chunks so that a long document cannot
    overload a task. Blocks overlap: the first chunk of each block also ends the previous one.
    """
    vectors = spark.read.schema(STORE_VECTORS_SCHEMA).parquet(
        f"{data_dir}/store_vectors.parquet"
    )
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )

    index = col("chunk_index").cast("long")
    blocks = array(
        *(floor(position / NEIGHBOURS_PER_BLOCK) for position in (index, index - 1))
    )
    block_window = Window.partitionBy("document_id", "block").orderBy("chunk_index")
    lead_columns = {
        f"next_{name}": lead(name).over(block_window)
        for name in ("chunk_id", "chunk_index", "embedding")
    }
    return (
        chunks.select(col("id").alias("chunk_id"), *CHUNK_KEY)
        .join(vectors.hint("merge"), "chunk_id")
        .withColumn("block", explode(array_distinct(blocks)))
        .withColumns(lead_columns)
        .where(col("next_chunk_index") == index + 1)
        .withColumn("similarity", cosine("embedding", "next_embedding"))
        .select("chunk_id", "next_chunk_id", "document_id", "similarity")
    )


def topk_exact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = TOP_K
) -> DataFrame:
    """Return the top-k stored vectors per query, and write malformed queries with a reason."""
    prepare_session(spark)
    queries = spark.read.schema(SAVED_QUERIES_SCHEMA).parquet(
        f"{data_dir}/saved_queries.parquet"
    )
    vectors = spark.read.schema(STORE_VECTORS_SCHEMA).parquet(
        f"{data_dir}/store_vectors.parquet"
    )

    rejected = queries.select(
        "query_id", vector_validation_error("embedding").alias("reason")
    ).dropna()
    rejected.write.parquet(
        f"{output_dir or new_scratch_path(spark, 'output')}/refused_queries"
    )
    hits = nearest(
        queries.where(is_well_formed("embedding")), vectors.drop("created_at"), k
    )
    return hits.select(*HIT_COLUMNS)


def topk_single_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = TOP_K
) -> DataFrame:
    """Return the ``k`` rows of ``embeddings`` nearest to its first usable vector, of any dimension.

    Rows that cannot be compared with that vector are written out with a rejection reason.
    """
    vectors = spark.read.schema(LABELLED_VECTORS_SCHEMA).parquet(
        f"{data_dir}/embeddings.parquet"
    )
    usable_vectors = vectors.where(is_finite("embedding") & is_nonzero("embedding"))
    first_row = usable_vectors.orderBy("vec_id").first()
    query, k = (first_row.embedding, k) if first_row else ([0.0], 0)

    validated = vectors.withColumn(
        "reason", vector_validation_error("embedding", len(query))
    )
    malformed = validated.select("vec_id", "reason").dropna()
    malformed.write.parquet(
        f"{output_dir or new_scratch_path(spark, 'output')}/malformed_vectors"
    )
    return search_vector(query, validated.where(isnull("reason")), k, "vec_id")


def search_vector(
    vector: Sequence[float],
    vectors: DataFrame,
    k: int = TOP_K,
    id_column: str = "chunk_id",
) -> DataFrame:
    """Return ``rank``, id and ``similarity`` of the top-k rows for one vector of any dimension."""
    if not len(vector) or not all(
        value is not None and math.isfinite(value) for value in vector
    ):
        raise ValueError("The query vector must hold finite numbers")
    query = vectors.sparkSession.createDataFrame(
        pa.table(
            {"query_id": [0], "embedding": pa.array([vector], pa.list_(pa.float64()))}
        )
    )
    match_spec = MatchSpec(tie_break=(id_column,))
    hits = nearest(
        query, vectors.select(id_column, "embedding"), k, match_spec, len(vector)
    )
    return hits.select("rank", id_column, "similarity")


def rank_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = TOP_K
) -> DataFrame:
    """Write and return ranked hits for display, with a rounded ``score``, text and metadata."""
    prepare_session(spark)
    queries = spark.read.schema(SAVED_QUERIES_SCHEMA).parquet(
        f"{data_dir}/saved_queries.parquet"
    )
    vectors = spark.read.schema(STORE_VECTORS_SCHEMA).parquet(
        f"{data_dir}/store_vectors.parquet"
    )
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )
    queries = queries.where(is_usable("embedding"))
    vectors = vectors.where(is_nonzero("embedding"))

    hits = nearest_chunks(
        queries, vectors, chunks.select("id"), k, MatchSpec(unrounded=True)
    )
    results = (
        hits.join(
            prune_by_keys(chunks, "id", hits.select("chunk_id")),
            hits.chunk_id == chunks.id,
        )
        .withColumn("score", bround("cosine", SCORE_DECIMALS))
        .select("query_id", "rank", "chunk_id", "score", "chunk_text", "metadata")
    )
    output_dir = output_dir or new_scratch_path(spark, "output")
    results.write.parquet(f"{output_dir}/results")
    return spark.read.schema(results.schema).parquet(f"{output_dir}/results")


def search_filtered(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Return the top-k chunks that match each query's metadata filter.

    A chunk matches if its metadata has the string ``filter_value`` under ``filter_key``. A null key
    matches every chunk. Every other filter defines a cell of matching chunks, and a query is scored
    only against its own cell. The chunk scan is prefiltered only by the hash buckets of the
    requested keys (out of ``KEY_BUCKETS``); a join with the filters then removes false positives.
    """
    prepare_session(spark)
    queries = spark.read.schema(SAVED_QUERIES_SCHEMA).parquet(
        f"{data_dir}/saved_queries.parquet"
    )
    vectors = spark.read.schema(STORE_VECTORS_SCHEMA).parquet(
        f"{data_dir}/store_vectors.parquet"
    )
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )
    queries = queries.where(is_usable("embedding"))
    vectors = vectors.where(is_nonzero("embedding"))

    unfiltered = queries.where(isnull("filter_key"))
    unfiltered_hits = nearest_chunks(unfiltered, vectors, chunks.select("id"), k)

    filter_cols = ["filter_key", "filter_value"]
    filter_hash = sha2(to_json(array(*filter_cols)), 256)
    filtered = queries.dropna(subset=filter_cols).withColumn(
        "cells", array(filter_hash)
    )
    requested_buckets = filtered.agg(
        collect_set(_key_bucket(col("filter_key")))
    ).scalar()
    metadata_map = col("parsed").try_cast("map<string, variant>")
    candidate_entries = map_filter(
        metadata_map, lambda key, _: array_contains("asked_buckets", _key_bucket(key))
    )
    tags = (
        with_parsed_json(chunks)
        .withColumn("asked_buckets", requested_buckets)
        .select(
            col("id").alias("chunk_id"), explode(candidate_entries).alias(*filter_cols)
        )
        .withColumn("filter_value", json_string(col("filter_value")))
    )
    matches = salted_join(
        tags, filtered.select(*filter_cols), filter_cols, ["chunk_id"], "left_semi"
    )
    matches = matches.select("chunk_id", filter_hash.alias("passed_filter"))
    scratch_path = new_scratch_path(spark, "passing")
    matches.write.parquet(scratch_path)
    matches = spark.read.schema(matches.schema).parquet(scratch_path)

    matches = matches.hint("broadcast" if fits_broadcast(matches) else "merge")
    candidates = vectors.select("chunk_id", "embedding").join(matches, "chunk_id")
    hits = nearest(filtered, candidates, k, MatchSpec(cell="passed_filter"))
    return hits.select(*HIT_COLUMNS).union(unfiltered_hits.select(*HIT_COLUMNS))


def _key_bucket(key: Column) -> Column:
    return pmod(F.hash(key), lit(KEY_BUCKETS))


def search_above_threshold(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return all hits with similarity >= ``threshold``. A query with no hits gets a rank 0 row."""
    prepare_session(spark)
    queries = spark.read.schema(SAVED_QUERIES_SCHEMA).parquet(
        f"{data_dir}/saved_queries.parquet"
    )
    vectors = spark.read.schema(STORE_VECTORS_SCHEMA).parquet(
        f"{data_dir}/store_vectors.parquet"
    )
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )
    queries = queries.where(is_usable("embedding"))
    vectors = vectors.where(is_nonzero("embedding"))

    hits = threshold_search(queries, vectors.drop("created_at"), threshold)
    hits = hits.join(chunks, col("chunk_id") == col("id"), "left_semi")
    ranked = rank_all(hits, "query_id", "similarity", ["chunk_id"])
    unmatched_queries = queries.join(
        ranked.where(col("rank") == 1), "query_id", "left_anti"
    )
    return ranked.select(*HIT_COLUMNS).unionByName(
        unmatched_queries.select("query_id", lit(0).alias("rank")),
        allowMissingColumns=True,
    )


def search_documents(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Return the top-k documents per query, ranked by their most similar chunk.

    Each document appears at most once per query, so a long one cannot dominate the results.
    """
    prepare_session(spark)
    queries = spark.read.schema(SAVED_QUERIES_SCHEMA).parquet(
        f"{data_dir}/saved_queries.parquet"
    )
    vectors = spark.read.schema(STORE_VECTORS_SCHEMA).parquet(
        f"{data_dir}/store_vectors.parquet"
    )
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )
    documents = spark.read.schema(STORE_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/store_documents.parquet"
    )
    queries = queries.where(is_usable("embedding"))
    vectors = vectors.where(is_nonzero("embedding"))

    paths = documents.select(col("id").alias("document_id"), "filepath")
    linked_chunks = salted_join(
        chunks, paths, ["document_id"], ["chunk_index"], "left_semi"
    )
    chunk_to_document = linked_chunks.select("id", "document_id")
    hits = nearest_chunks(
        queries, vectors, chunk_to_document, k, MatchSpec(one_per="document_id")
    )
    return hits.join(paths, "document_id").select(
        "query_id", "rank", "document_id", "filepath", "chunk_id", "similarity"
    )


def search_distinct_texts(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Return the top-k chunks per query, deduplicated by text, with an occurrence count."""
    prepare_session(spark)
    queries = spark.read.schema(SAVED_QUERIES_SCHEMA).parquet(
        f"{data_dir}/saved_queries.parquet"
    )
    vectors = spark.read.schema(STORE_VECTORS_SCHEMA).parquet(
        f"{data_dir}/store_vectors.parquet"
    )
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )
    queries = queries.where(is_usable("embedding"))
    vectors = vectors.where(is_nonzero("embedding"))

    digests = chunks.select("id", unhex(sha2("chunk_text", 256)).alias("text_digest"))
    hits = nearest_chunks(
        queries, vectors, digests, k, MatchSpec(one_per="text_digest")
    )
    copy_counts = (
        salted_join(digests, hits, ["text_digest"], ["id"], "left_semi")
        .join(vectors.select(col("chunk_id").alias("id")), "id", "left_semi")
        .groupBy("text_digest")
        .agg(count("*").alias("n_copies"))
    )
    texts = prune_by_keys(chunks, "id", hits.select("chunk_id")).withColumnRenamed(
        "id", "chunk_id"
    )
    results = hits.join(texts, "chunk_id").join(copy_counts, "text_digest")
    return results.select(*HIT_COLUMNS, "chunk_text", "n_copies")


def search_with_context(
    spark: SparkSession, data_dir: str, k: int = TOP_K, radius: int = 1
) -> DataFrame:
    """Return each query's top-k chunks as passages with up to ``radius`` chunks on either side."""
    prepare_session(spark)
    queries = spark.read.schema(SAVED_QUERIES_SCHEMA).parquet(
        f"{data_dir}/saved_queries.parquet"
    )
    vectors = spark.read.schema(STORE_VECTORS_SCHEMA).parquet(
        f"{data_dir}/store_vectors.parquet"
    )
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )
    queries = queries.where(is_usable("embedding"))
    vectors = vectors.where(is_nonzero("embedding"))

    hits = nearest_chunks(queries, vectors, chunks.select("id", *CHUNK_KEY), k)
    document_chunks = prune_by_keys(chunks, "document_id", hits.select("document_id"))
    centre = col("chunk_index").cast("long")
    positions = hits.withColumn(
        "chunk_index", explode(sequence(centre - radius, centre + radius))
    )
    sorted_chunks = sort_array(collect_list(struct("chunk_index", "chunk_text")))
    return (
        document_chunks.join(positions, CHUNK_KEY)
        .groupBy(*HIT_COLUMNS)
        .agg(
            F.min("chunk_index").alias("first_index"),
            F.max("chunk_index").alias("last_index"),
            array_join(sorted_chunks["chunk_text"], SEPARATOR).alias("passage"),
        )
    )


def search_diverse(
    spark: SparkSession, data_dir: str, k: int = TOP_K, num_candidates: int = 20
) -> DataFrame:
    """Select ``k`` diverse results from each query's top ``num_candidates`` hits.

    Uses maximal marginal relevance (Carbonell and Goldstein, SIGIR 1998) with equal weights.
    ``rank`` is the selection order.
    """
    prepare_session(spark)
    queries = spark.read.schema(SAVED_QUERIES_SCHEMA).parquet(
        f"{data_dir}/saved_queries.parquet"
    )
    vectors = spark.read.schema(STORE_VECTORS_SCHEMA).parquet(
        f"{data_dir}/store_vectors.parquet"
    )
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )
    queries = queries.where(is_usable("embedding"))
    vectors = vectors.where(is_nonzero("embedding"))

    hits = nearest_chunks(queries, vectors, chunks.select("id"), num_candidates)
    query_vectors = queries.select("query_id", col("embedding").alias("query"))
    return (
        hits.join(
            prune_by_keys(vectors, "chunk_id", hits.select("chunk_id")).hint("merge"),
            "chunk_id",
        )
        .join(query_vectors.hint("merge"), "query_id")
        .groupBy("query_id")
        .applyInArrow(
            lambda group: _rerank_mmr(group, k),
            "query_id bigint, rank int, chunk_id bigint, similarity double",
        )
    )


def _rerank_mmr(hits: pa.Table, k: int) -> pa.Table:
    hits = hits.sort_by("chunk_id")
    vectors = directions(hits["embedding"])
    relevance = vectors @ directions(hits["query"][:1])[0]
    similarities = vectors @ vectors.T
    selected = [hits["rank"].to_numpy().argmin()] if k > 0 else []
    while len(selected) < min(k, len(hits)):
        mmr_scores = (relevance - similarities[:, selected].max(axis=1)).round(
            SIMILARITY_DECIMALS
        )
        mmr_scores[selected] = -np.inf
        selected.append(mmr_scores.argmax())
    reranked = hits.select(["query_id", "chunk_id", "similarity"]).take(
        np.array(selected, np.int64)
    )
    return reranked.add_column(
        1, "rank", pa.array(range(1, len(selected) + 1), pa.int32())
    )


def search_after_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = TOP_K
) -> DataFrame:
    """Upsert the staged rows, apply the delete requests, and search the updated store."""
    queries = spark.read.schema(SAVED_QUERIES_SCHEMA).parquet(
        f"{data_dir}/saved_queries.parquet"
    )
    staged = spark.read.schema(STAGED_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/staged_chunks.parquet"
    )
    deletions = spark.read.schema(DELETE_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/delete_requests.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    create_store_from_exports(store, data_dir)
    upsert_staged(store, staged)
    delete_documents(store, deletions)

    snapshot = store.snapshot()
    chunks = snapshot.chunks
    doc_ids = snapshot.documents.select(col("id").alias("document_id"))
    linked_chunks = salted_join(
        chunks, doc_ids, ["document_id"], ["chunk_index"], "left_semi"
    )
    hits = nearest_chunks(
        queries.where(is_usable("embedding")),
        snapshot.embeddings.where(is_nonzero("embedding")),
        linked_chunks.select("id", *CHUNK_KEY),
        k,
        MatchSpec(tie_break=tuple(CHUNK_KEY)),
    )
    texts = prune_by_keys(chunks, "id", hits.select("chunk_id")).select(
        "id", "chunk_text"
    )
    return hits.join(texts, col("chunk_id") == col("id")).select(
        "query_id", "rank", *CHUNK_KEY, "similarity", "chunk_text"
    )


def search_hybrid(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Combine keyword and vector search so that rare terms and unembedded chunks can match.

    ``score`` is the mean of the cosine similarity (0 if missing) and the BM25 ``keyword_score``
    divided by its per-query maximum. A chunk is a candidate if it has a cosine similarity or shares
    a term with the query.
    """
    prepare_session(spark)
    queries = spark.read.schema(SAVED_QUERIES_SCHEMA).parquet(
        f"{data_dir}/saved_queries.parquet"
    )
    vectors = spark.read.schema(STORE_VECTORS_SCHEMA).parquet(
        f"{data_dir}/store_vectors.parquet"
    )
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )
    return hybrid_hits(queries, chunks, vectors, k)
