"""Embed chunks and search queries, and compare embedding models."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    log2,
    size,
    struct,
    to_date,
    when,
)

from chunkwell.defaults import DIMENSION, TOP_K
from chunkwell.embedders import (
    DEFAULT_EMBEDDER,
    Embedder,
    HashingEmbedder,
    HostedEmbedder,
    LatentEmbedder,
    PretrainedEmbedder,
    with_embedding,
)
from chunkwell.expressions import is_nonzero, is_usable
from chunkwell.jobs import embedding, maintenance
from chunkwell.jobs.retrieval import embed_distinct_texts, get_valid_requests, retrieve
from chunkwell.operators.chunking import chunk_documents
from chunkwell.operators.joins import salted_join, repartition_if_small
from chunkwell.operators.neighbours import nearest
from chunkwell.operators.validation import split_valid_deliveries
from chunkwell.plans.retrieval import ANSWER_COLUMNS
from chunkwell.session import new_scratch_path, prepare_session, scratch_folder
from chunkwell.sources.tables import (
    CHUNK_FEED_SCHEMA,
    MODEL_TOKENS_SCHEMA,
    RELEVANCE_LABELS_SCHEMA,
    SAVED_QUERIES_SCHEMA,
    SEARCH_REQUESTS_SCHEMA,
    SOURCE_FILES_SCHEMA,
    STORE_CHUNKS_SCHEMA,
    STORE_VECTORS_SCHEMA,
)
from chunkwell.store import CHUNKS, EMBEDDINGS, Store

WIDE_EMBEDDER = HashingEmbedder(1536)


def embed_chunks(
    spark: SparkSession, data_dir: str, embedder: Embedder = DEFAULT_EMBEDDER
) -> DataFrame:
    """Embed the text of each record in the chunk feed."""
    feed = spark.read.schema(CHUNK_FEED_SCHEMA).parquet(
        f"{data_dir}/chunk_feed.parquet"
    )
    records = feed.select("record_id", "chunk_text").distinct()
    return with_embedding(records, embedder).drop("chunk_text")


def embed_queries(
    spark: SparkSession, data_dir: str, embedder: Embedder = DEFAULT_EMBEDDER
) -> DataFrame:
    """Embed each search request's query text in the same way as chunk text."""
    requests = spark.read.schema(SEARCH_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/search_requests.parquet"
    )
    texts = requests.select("request_id", "query_text").distinct()
    return with_embedding(texts, embedder, "query_text").drop("query_text")


def embed_through_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: HostedEmbedder | None = None,
) -> DataFrame:
    """Embed the chunk feed with a rate-limited service. A rejected text fails its whole batch.

    ``service`` is configured from the environment by default. To resume an interrupted run, rerun
    with the same ``output_dir``.
    """
    service = service or HostedEmbedder.from_environment()
    feed = spark.read.schema(CHUNK_FEED_SCHEMA).parquet(
        f"{data_dir}/chunk_feed.parquet"
    )
    result_store = Store(spark, output_dir or new_scratch_path(spark, "answers"))
    return embedding.embed_batches(result_store, feed, service)


def embed_with_hosted_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: HostedEmbedder | None = None,
) -> DataFrame:
    """Embed the stored chunks with a hosted model and run a semantic search for each request.

    ``service`` is configured from the environment by default.
    """
    service = service or HostedEmbedder.from_environment()
    requests = spark.read.schema(SEARCH_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/search_requests.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    maintenance.create_store_from_exports(store, data_dir, [CHUNKS])
    maintenance.reembed_store(store, service)
    results = retrieve(store, requests, embedder=service)
    return results.select(*ANSWER_COLUMNS, lit(service.name).alias("model"))


def fit_corpus_embedder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a model on the stored chunks, embed them with it and run the search requests.

    The model is saved under ``model`` in the store directory for later ingestion and search.
    """
    requests = spark.read.schema(SEARCH_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/search_requests.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    maintenance.create_store_from_exports(store, data_dir, [CHUNKS])
    model = LatentEmbedder.fit(repartition_if_small(store.snapshot().chunks))
    model.save(spark, f"{store.path}/model")
    maintenance.reembed_store(store, model)
    results = retrieve(store, requests, embedder=model)
    return results.select(*ANSWER_COLUMNS, lit(model.name).alias("model"))


def backfill_missing_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Embed chunks that have no vector and return the updated vector table."""
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    maintenance.create_store_from_exports(store, data_dir, [CHUNKS, EMBEDDINGS])
    maintenance.backfill_vectors(store)
    vectors = store.snapshot().read(EMBEDDINGS, with_actions=True)
    return vectors.select(
        "chunk_id", "embedding", (col("action") == "inserted").alias("added")
    )


def reembed_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    embedder: Embedder = WIDE_EMBEDDER,
) -> DataFrame:
    """Re-embed the store with another model and return the updated vector table."""
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    maintenance.create_store_from_exports(store, data_dir, [CHUNKS, EMBEDDINGS])
    vectors = maintenance.reembed_store(store, embedder)
    return vectors.select(
        "chunk_id", "embedding", (col("action") == "updated").alias("replaced")
    )


def embed_with_cache(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Embed and write every delivered chunk using a cache, and report daily cache savings.

    The cache defaults to ``cache`` under ``output_dir``. Pass ``cache_dir`` to reuse an existing one.
    """
    output_dir = output_dir or new_scratch_path(spark, "output")
    cache = Store(spark, cache_dir or f"{output_dir}/cache")
    deliveries = spark.read.schema(SOURCE_FILES_SCHEMA).parquet(
        f"{data_dir}/source_files.parquet"
    )
    valid_deliveries, _ = split_valid_deliveries(deliveries)
    with scratch_folder(spark) as scratch_dir:
        chunk_documents(valid_deliveries, ["delivery_id", "added_at"]).write.parquet(
            f"{scratch_dir}/chunks"
        )
        vectors, new_entries = embedding.embed_with_cache(
            cache, spark.read.parquet(f"{scratch_dir}/chunks")
        )
        vectors.drop("chunk_text").write.parquet(f"{output_dir}/chunk_vectors")

    chunk_sizes = spark.read.parquet(f"{output_dir}/chunk_vectors").select(
        to_date("added_at").alias("load_date"),
        (col("end_char") - col("start_char")).alias("needed"),
    )
    embedded_sizes = new_entries.select(
        to_date("first_seen_at").alias("load_date"), col("n_chars").alias("embedded")
    )
    return (
        chunk_sizes.unionByName(embedded_sizes, allowMissingColumns=True)
        .groupBy("load_date")
        .agg(
            count("needed").alias("n_chunks"),
            F.sum("needed").alias("n_chars"),
            count("embedded").alias("n_embedded"),
            coalesce(F.sum("embedded"), lit(0)).alias("chars_embedded"),
        )
    )


def compare_embedders(
    spark: SparkSession,
    data_dir: str,
    embedder: Embedder = DEFAULT_EMBEDDER,
    k: int = TOP_K,
) -> DataFrame:
    """Compare the stored model with ``embedder`` by top hit and top-k overlap per saved query.

    Only queries and chunks with a usable vector under both models are included.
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

    def with_both_embeddings(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
        usable = df.where(is_usable("embedding")).withColumnRenamed("embedding", "old")
        reembedded = with_embedding(usable, embedder, text_col).where(
            is_nonzero("embedding")
        )
        return reembedded.select(
            key_col, "old", col("embedding").alias("new")
        ).checkpoint()

    embedded_chunks = chunks.join(vectors.hint("merge"), col("id") == col("chunk_id"))
    queries = with_both_embeddings(queries, "query_id", "query_text")
    vectors = with_both_embeddings(embedded_chunks, "chunk_id", "chunk_text")
    old_hits, new_hits = (
        nearest(
            queries.select("query_id", col(model).alias("embedding")),
            vectors.select("chunk_id", col(model).alias("embedding")),
            k,
            dimension=dimension,
        ).withColumn("model", lit(model))
        for model, dimension in (("old", DIMENSION), ("new", embedder.dimension))
    )
    top_chunk_id = when(col("rank") == 1, col("chunk_id"))
    return (
        old_hits.union(new_hits)
        .unionByName(queries.select("query_id"), allowMissingColumns=True)
        .groupBy("query_id")
        .agg(
            F.max(when(col("model") == "old", top_chunk_id)).alias("old_best"),
            F.max(when(col("model") == "new", top_chunk_id)).alias("new_best"),
            (count("chunk_id") - size(collect_set("chunk_id")))
            .cast("int")
            .alias("n_shared"),
        )
    )


def evaluate_retrieval(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = TOP_K
) -> DataFrame:
    """Compute precision@k and nDCG@k per request for the hashing, hosted and fitted models.

    A chunk takes the highest grade from any assessor and is relevant if that grade is above 0. Only
    requests with a relevant chunk are evaluated, each against all chunks. Hits with a null
    similarity count as irrelevant. The hosted model runs from its weights in ``model_tokens``, and
    no model has access to the labels. Metrics are written to ``by_request`` and their means to
    ``by_embedder``.
    """
    prepare_session(spark)
    labels = spark.read.schema(RELEVANCE_LABELS_SCHEMA).parquet(
        f"{data_dir}/relevance_labels.parquet"
    )
    requests = spark.read.schema(SEARCH_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/search_requests.parquet"
    )
    tokens = spark.read.schema(MODEL_TOKENS_SCHEMA).parquet(
        f"{data_dir}/model_tokens.parquet"
    )
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )
    texts = repartition_if_small(chunks).select(
        col("id").alias("chunk_id"), "chunk_text"
    )

    grades = (
        labels.where(col("grade") > 0)
        .groupBy("request_id", "chunk_id")
        .agg(F.max("grade").alias("grade"))
    )
    chunk_ids = chunks.select(col("id").alias("chunk_id"))
    relevant_counts = (
        salted_join(grades, chunk_ids, ["chunk_id"], ["request_id"], "left_semi")
        .groupBy("request_id")
        .agg(
            count("*").alias("n_relevant"), count_if(col("grade") == 2).alias("n_close")
        )
    )
    valid_requests = get_valid_requests(requests.withColumn("top_k", lit(k)))
    valid_requests = valid_requests.join(relevant_counts, "request_id").checkpoint()

    models = {
        "hashing": DEFAULT_EMBEDDER,
        "hosted": PretrainedEmbedder.collect(tokens),
        "fitted": LatentEmbedder.fit(texts),
    }
    hits_per_model = (
        nearest(
            embed_distinct_texts(valid_requests, model),
            texts,
            k,
            dimension=model.dimension,
            embedder=model,
        ).withColumn("embedder", lit(name))
        for name, model in models.items()
    )
    hits = reduce(DataFrame.unionByName, hits_per_model)

    # The ideal ranking puts close matches (grade 2) first, followed by the other relevant chunks.
    ideal_grades = (
        when(col("n_close") >= rank, 2).when(col("n_relevant") >= rank, 1).otherwise(0)
        for rank in range(1, k + 1)
    )
    ideal_dcg = sum(
        grade / math.log2(rank + 1) for rank, grade in enumerate(ideal_grades, 1)
    )
    metrics, mean_metrics = [], []
    for name in models:
        is_relevant = (
            (col("embedder") == name) & isnotnull("similarity") & isnotnull("grade")
        )
        discounted_gain = when(
            is_relevant, col("grade") / log2(col("rank") + 1)
        ).otherwise(0.0)
        metrics.append((count_if(is_relevant) / k).alias(f"{name}_precision"))
        metrics.append((F.sum(discounted_gain) / ideal_dcg).alias(f"{name}_ndcg"))
        mean_metrics.append(
            struct(lit(name), avg(f"{name}_precision"), avg(f"{name}_ndcg"))
        )
    by_request = (
        salted_join(
            valid_requests.drop("query_text"),
            hits,
            ["query_id"],
            [F.hash("request_id")],
        )
        .join(grades, ["request_id", "chunk_id"], "left")
        .groupBy("request_id", "n_relevant", "n_close")
        .agg(*metrics)
        .drop("n_close")
    )
    output_dir = output_dir or new_scratch_path(spark, "evaluation")
    by_request.write.parquet(f"{output_dir}/by_request")
    by_request = spark.read.parquet(f"{output_dir}/by_request")
    by_embedder = by_request.agg(array(*mean_metrics).alias("means")).select(
        inline("means").alias("embedder", "mean_precision", "mean_ndcg")
    )
    by_embedder.write.parquet(f"{output_dir}/by_embedder")
    return by_request
