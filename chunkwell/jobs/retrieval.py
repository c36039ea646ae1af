"""Similarity search over a store using text queries.

Repeated queries make up most of a search log, so each distinct text is embedded and searched once,
using the largest k requested for it. Chunk texts are fetched only for the top-k hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, sha2, unhex

from chunkwell.defaults import TOP_K
from chunkwell.embedders import DEFAULT_EMBEDDER, Embedder, with_embedding
from chunkwell.expressions import with_parsed_json
from chunkwell.jobs.index import probe_index
from chunkwell.operators.joins import prune_by_keys, salted_join
from chunkwell.operators.neighbours import ALL_VECTORS, MatchSpec, nearest_chunks
from chunkwell.session import new_scratch_path
from chunkwell.store import EMBEDDINGS, INDEX, Store


def retrieve(
    store: Store,
    requests: str | DataFrame,
    k: int = TOP_K,
    *,
    embedder: Embedder = DEFAULT_EMBEDDER,
    probes: int | None = None,
    decode_metadata: bool = False,
) -> DataFrame:
    """Return the ``k`` chunks most similar to a query string, or to each query in a DataFrame.

    A DataFrame needs ``request_id`` and ``query_text``; a non-null ``top_k`` overrides ``k``. Other
    columns pass through, alongside ``rank``, ``chunk_id``, ``similarity``, ``chunk_text`` and
    ``metadata``. ``metadata`` is a JSON string or, with ``decode_metadata``, a map of variants
    (null unless the JSON is an object). Orphaned vectors never count towards the top k.

    The search is exact unless ``probes`` sets the number of index lists to scan. A search that
    cannot run raises an error instead of returning an empty result.
    """
    snapshot = store.snapshot()
    if not snapshot.has(EMBEDDINGS if probes is None else INDEX):
        raise FileNotFoundError(
            f"{store.path} holds no {'vectors' if probes is None else 'index'}"
        )
    snapshot.check_embedder(embedder)
    if isinstance(requests, str):
        requests = (
            store.spark.range(1)
            .toDF("request_id")
            .withColumn("query_text", lit(requests))
        )
    if "top_k" not in requests.columns:
        requests = requests.withColumn("top_k", lit(k))

    valid_requests = get_valid_requests(requests, k)
    queries = embed_distinct_texts(valid_requests, embedder)
    chunks = snapshot.chunks
    if probes is None:
        vectors, match = snapshot.embeddings, ALL_VECTORS
    else:
        (queries, vectors), match = probe_index(snapshot, queries, probes), MatchSpec(
            cell="list_id"
        )
    hits = nearest_chunks(
        queries, vectors, chunks.select("id"), "k", match, embedder.dimension
    )

    results = join_hits_to_requests(valid_requests, hits.drop("list_id"), chunks)
    if decode_metadata:
        decoded = col("parsed").try_cast("map<string, variant>")
        results = (
            with_parsed_json(results).withColumn("metadata", decoded).drop("parsed")
        )
    return results


def get_valid_requests(requests: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return deduplicated requests that have a non-null query text and a positive ``k``.

    Adds the effective ``k`` and a ``query_id`` hashed from the text.
    """
    return (
        requests.withColumn("k", coalesce("top_k", lit(k)))
        .withColumn("query_id", unhex(sha2("query_text", 256)))
        .where(isnotnull("query_text") & (col("k") > 0))
        .dropDuplicates(["request_id"])
    )


def embed_distinct_texts(requests: DataFrame, embedder: Embedder) -> DataFrame:
    """Return the ``query_id``, maximum ``k`` and ``embedding`` for each distinct query text.

    The result is materialized so that each embedding is computed only once.
    """
    spark = requests.sparkSession
    texts = requests.groupBy("query_id", "query_text").agg(F.max("k").alias("k"))
    queries = with_embedding(texts, embedder, "query_text").drop("query_text")
    scratch_path = new_scratch_path(spark, "queries")
    queries.write.parquet(scratch_path)
    return spark.read.schema(queries.schema).parquet(scratch_path)


def join_hits_to_requests(
    requests: DataFrame, hits: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Join each valid request to its top ``k`` materialized hits, with chunk text and metadata."""
    hit_chunks = prune_by_keys(chunks, "id", hits.select("chunk_id"))
    hit_chunks = hit_chunks.select(
        col("id").alias("chunk_id"), "chunk_text", "metadata"
    )
    enriched_hits = hits.join(hit_chunks, "chunk_id")
    requests = requests.drop("query_text", "top_k")
    results = salted_join(requests, enriched_hits, ["query_id"], [F.hash("request_id")])
    return results.where(col("rank") <= col("k")).drop("query_id", "k")
