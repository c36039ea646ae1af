"""Retrieve chunks for text queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    get_json_object,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    to_date,
    unix_date,
    when,
)

from chunkwell.defaults import NUM_LISTS, NUM_PROBES, TOP_K
from chunkwell.embedders import DEFAULT_EMBEDDER, Embedder, with_embedding
from chunkwell.jobs import retrieval
from chunkwell.jobs.maintenance import (
    create_store_from_exports,
    build_index,
    reembed_store,
)
from chunkwell.jobs.writes import CHUNK_PATH_KEY
from chunkwell.operators.chunking import chunk_documents
from chunkwell.operators.joins import prune_by_keys, salted_join, repartition_if_small
from chunkwell.operators.neighbours import MatchSpec, nearest, nearest_chunks
from chunkwell.operators.timeline import nearest_as_of
from chunkwell.operators.validation import split_valid_deliveries
from chunkwell.plans.loading import ingest_text_table
from chunkwell.session import new_scratch_path, prepare_session, written
from chunkwell.sources.tables import (
    BENCHMARK_SCHEMA,
    DELETE_REQUESTS_SCHEMA,
    SEARCH_REQUESTS_SCHEMA,
    SOURCE_FILES_SCHEMA,
    STORE_CHUNKS_SCHEMA,
    STORE_DOCUMENTS_SCHEMA,
)
from chunkwell.store import CHUNKS, Store

ANSWER_COLUMNS = (
    "request_id",
    "rank",
    "chunk_id",
    "similarity",
    "chunk_text",
    "metadata",
)


def retrieve(
    spark: SparkSession, data_dir: str, embedder: Embedder = DEFAULT_EMBEDDER
) -> DataFrame:
    """Return the most similar chunks for each search request, with text, metadata and score."""
    prepare_session(spark)
    requests = spark.read.schema(SEARCH_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/search_requests.parquet"
    )
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )
    valid_requests = retrieval.get_valid_requests(requests)
    hits = _search_chunks(valid_requests, chunks, embedder)
    return retrieval.join_hits_to_requests(valid_requests, hits, chunks).select(
        *ANSWER_COLUMNS
    )


def document_hit_counts(
    spark: SparkSession, data_dir: str, embedder: Embedder = DEFAULT_EMBEDDER
) -> DataFrame:
    """Replay the search log and count hits per document, including documents with no hits.

    Hits with a null similarity are excluded. Requests are pre-aggregated by query text and k to
    avoid materializing per-request results.
    """
    prepare_session(spark)
    requests = spark.read.schema(SEARCH_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/search_requests.parquet"
    )
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )
    documents = spark.read.schema(STORE_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/store_documents.parquet"
    )

    valid_requests = retrieval.get_valid_requests(requests)
    request_counts = valid_requests.groupBy("query_id", "k").agg(
        count("*").alias("times"), F.max("requested_at").alias("last_at")
    )
    hit_counts = (
        _search_chunks(valid_requests, chunks, embedder)
        .where(isnotnull("similarity"))
        .join(chunks, col("chunk_id") == col("id"))
        .join(request_counts, "query_id")
        .where(col("rank") <= col("k"))
        .groupBy(*request_counts.columns, "document_id")
        .agg(count("*").alias("n_hits"), F.min("rank").alias("best_rank"))
        .groupBy("document_id")
        .agg(
            F.sum(col("n_hits") * col("times")).alias("n_hits"),
            F.sum("times").alias("n_requests"),
            F.sum(when(col("best_rank") == 1, col("times"))).alias("n_first"),
            F.max("last_at").alias("last_hit_at"),
        )
    )
    paths = documents.select(col("id").alias("document_id"), "filepath")
    return paths.join(hit_counts, "document_id", "left").fillna(0)


def _search_chunks(
    requests: DataFrame, chunks: DataFrame, embedder: Embedder
) -> DataFrame:
    """Materialize the hits for each distinct query text, embedding chunks during the scan."""
    spark = requests.sparkSession
    queries = retrieval.embed_distinct_texts(requests, embedder)
    texts = repartition_if_small(chunks).select(
        col("id").alias("chunk_id"), "chunk_text"
    )
    hits = nearest(queries, texts, "k", dimension=embedder.dimension, embedder=embedder)
    hits_path = new_scratch_path(spark, "hits")
    hits.write.parquet(hits_path)
    return spark.read.schema(hits.schema).parquet(hits_path)


def retrieve_indexed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_lists: int = NUM_LISTS,
    probes: int = NUM_PROBES,
    num_regions: int | None = None,
) -> DataFrame:
    """Embed and index the stored chunks, then run the search requests against the persisted index."""
    requests = spark.read.schema(SEARCH_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/search_requests.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    create_store_from_exports(store, data_dir, [CHUNKS])
    reembed_store(store, DEFAULT_EMBEDDER)
    build_index(store, num_lists, num_regions)
    return retrieval.retrieve(store, requests, probes=probes).select(*ANSWER_COLUMNS)


def ingest_and_retrieve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = TOP_K
) -> DataFrame:
    """Ingest ``documents`` into a store and return the top-k chunks for each ``benchmark`` text."""
    benchmark = spark.read.schema(BENCHMARK_SCHEMA).parquet(
        f"{data_dir}/benchmark.parquet"
    )
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    ingest_text_table(spark, data_dir, store.path)

    snapshot = store.snapshot()
    doc_id = get_json_object("metadata", "$.doc_id").cast("long")
    hits = nearest_chunks(
        with_embedding(benchmark.dropna(), text="text"),
        snapshot.embeddings,
        snapshot.chunks.select("id", doc_id.alias("doc_id"), "chunk_index"),
        k,
        MatchSpec("item_id", tie_break=("doc_id", "chunk_index")),
    )
    texts = prune_by_keys(snapshot.chunks, "id", hits.select("chunk_id")).select(
        "id", "chunk_text"
    )
    return hits.join(texts, col("chunk_id") == col("id")).select(
        "item_id", "rank", "doc_id", "chunk_index", "similarity", "chunk_text"
    )


def retrieve_as_of(
    spark: SparkSession, data_dir: str, embedder: Embedder = DEFAULT_EMBEDDER
) -> DataFrame:
    """Run a point-in-time search as of each request's timestamp, to audit what users saw.

    Uses validity intervals instead of replaying history. Each chunk version, stored or delivered,
    is valid from its delivery until the next delivery for the same path and chunk index, or until
    the chunk or its document is deleted. Each distinct query text is scored once against all
    versions, and its requests are resolved in time order. On timestamp ties, deliveries come first
    (ordered by id), then deletions, then searches.
    """
    prepare_session(spark)
    requests = spark.read.schema(SEARCH_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/search_requests.parquet"
    )
    deliveries = spark.read.schema(SOURCE_FILES_SCHEMA).parquet(
        f"{data_dir}/source_files.parquet"
    )
    deletions = spark.read.schema(DELETE_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/delete_requests.parquet"
    )
    documents = spark.read.schema(STORE_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/store_documents.parquet"
    )
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )

    paths = documents.select(col("id").alias("document_id"), "filepath")
    stored_chunks = salted_join(chunks, paths, ["document_id"], ["chunk_index"])
    valid_deliveries, _ = split_valid_deliveries(deliveries)
    delivered_chunks = chunk_documents(
        valid_deliveries,
        ["filepath", "added_at", "delivery_id"],
        ["chunk_index", "chunk_text"],
    )
    delete_events = deletions.select(
        *CHUNK_PATH_KEY, col("requested_at").alias("valid_from")
    )
    events = (
        delivered_chunks.withColumnRenamed("added_at", "valid_from")
        .unionByName(
            stored_chunks.select(*CHUNK_PATH_KEY, "chunk_text"),
            allowMissingColumns=True,
        )
        .unionByName(
            delete_events.where(isnotnull("filepath")), allowMissingColumns=True
        )
        .withColumn("is_deletion", isnull("chunk_text"))
        .withColumn("event_id", monotonically_increasing_id())
    )
    events = written(events, "events")
    texts = events.select("event_id", "chunk_text")

    intervals = events.drop("chunk_text")
    intervals = _with_next_event_time(
        intervals, ["filepath"], isnull("chunk_index"), "removed_at"
    )
    intervals = _with_next_event_time(
        intervals, CHUNK_PATH_KEY, lit(True), "replaced_at"
    )
    versions = (
        intervals.where(~col("is_deletion"))
        .withColumn("valid_to", least("removed_at", "replaced_at"))
        .select("event_id", *CHUNK_PATH_KEY, "delivery_id", "valid_from", "valid_to")
        .join(texts, "event_id")
    )
    vectors = with_embedding(versions, embedder).drop("chunk_text")

    valid_requests = written(retrieval.get_valid_requests(requests), "requests")
    queries = retrieval.embed_distinct_texts(valid_requests, embedder)
    hits = nearest_as_of(
        valid_requests, queries, vectors, CHUNK_PATH_KEY, embedder.dimension
    )
    hits = written(hits, "hits")
    return salted_join(hits, texts, ["event_id"], [F.hash("request_id")]).select(
        "request_id",
        "rank",
        "filepath",
        "chunk_index",
        "delivery_id",
        "similarity",
        "chunk_text",
    )


def _with_next_event_time(
    events: DataFrame, key_cols: list[str], is_end_event: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the time of the next event per key that matches ``is_end_event``.

    Looks within the event's day first, then across later days, so that a hot key does not skew a
    single window partition.
    """
    end_time = when(is_end_event, col("valid_from"))
    base_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    later_days_window = base_window.partitionBy(*key_cols).orderBy(desc("day"))
    same_day_window = base_window.partitionBy(*key_cols, "day").orderBy(
        desc("valid_from"), desc("is_deletion"), desc("delivery_id")
    )
    events_with_day = events.withColumn(
        "day", coalesce(unix_date(to_date("valid_from")), lit(-(2**31)))
    )
    next_end_by_day = (
        events_with_day.groupBy(*key_cols, "day")
        .agg(F.min(end_time).alias("first_end"))
        .select(
            *key_cols,
            "day",
            F.min("first_end").over(later_days_window).alias(output_col),
        )
    )
    next_end_time = coalesce(F.min(end_time).over(same_day_window), output_col)
    return (
        events_with_day.join(next_end_by_day, [*key_cols, "day"])
        .withColumn(output_col, next_end_time)
        .drop("day")
    )
