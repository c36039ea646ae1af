"""Structured Streaming jobs. Each returns a writer to start with a checkpoint and a trigger.

Every micro-batch is one commit. Each stored chunk carries the event time and id of its version, and
only a newer version replaces it. Late rows, duplicate rows and retried batches therefore need no
watermark and, except for the hourly metrics, no streaming state.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    day,
    desc,
    explode,
    hour,
    lit,
    make_timestamp_ntz,
    monotonically_increasing_id,
    month,
    row_number,
    when,
    year,
)
from pyspark.sql.streaming import DataStreamWriter

from chunkwell.defaults import DIMENSION, TOP_K
from chunkwell.embedders import DEFAULT_EMBEDDER, Embedder
from chunkwell.expressions import is_usable
from chunkwell.jobs.ingest import load_deliveries, upsert_staged
from chunkwell.jobs.maintenance import delete_documents
from chunkwell.jobs.retrieval import retrieve
from chunkwell.operators.chunking import DEFAULT_CHUNKER, Chunker
from chunkwell.operators.joins import prune_by_keys
from chunkwell.operators.neighbours import MatchSpec, nearest
from chunkwell.operators.validation import validate_deliveries
from chunkwell.session import scratch_folder
from chunkwell.sources.filesystem import HadoopPath
from chunkwell.store import (
    COUNT,
    ID,
    INT,
    NUMBER,
    TEXT,
    TIME,
    Store,
    Table,
    optional,
    required,
)

REPLAY_BATCHES = 3
BYTES_PER_STATE_PARTITION = 1 << 30

ANSWERS = Table(
    name="answers",
    comment="The hits of every answered search request",
    key=("request_id", "rank"),
    columns=(
        required("request_id", ID, "Answered once, however often it arrives"),
        required("rank", INT, "Counts from 1"),
        optional("requested_at", TIME, "When the search was made"),
        required("chunk_id", ID, "The chunk that was found"),
        optional("similarity", NUMBER, "Null if either text has no words"),
        required("chunk_text", TEXT, "As stored when the request was answered"),
    ),
    lookup_keys=("request_id",),
)

MATCHES = Table(
    name="matches",
    comment="Each standing query's best chunks so far",
    key=("query_id", "rank"),
    columns=(
        required("query_id", ID, "The standing query"),
        required("rank", INT, "Counts from 1"),
        required("stage_id", ID, "The staged row that was found"),
        optional("doc_id", ID, "As staged"),
        optional("chunk_index", INT, "As staged"),
        required("similarity", NUMBER, "Cosine with the query"),
    ),
)

ACTIVITY = Table(
    name="activity",
    comment="Deliveries per clock hour of their own time",
    key=("hour_start",),
    columns=(
        required(
            "hour_start", TIME, "The hour includes its start and excludes its end"
        ),
        required("n_deliveries", COUNT, "Distinct deliveries"),
        required("n_paths", COUNT, "Distinct paths"),
        required("n_bytes", COUNT, "Size of the delivered content"),
        required("n_ok", COUNT, "Deliveries that can be loaded"),
        required("n_blank", COUNT, "Deliveries without text"),
        required(
            "n_failed",
            COUNT,
            "Deliveries that are missing, undecodable or badly set up",
        ),
    ),
)


def stream_deliveries(
    store: Store,
    deliveries: DataFrame,
    chunker: Chunker = DEFAULT_CHUNKER,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataStreamWriter:
    """Chunk, embed and store delivered files as they arrive."""
    load = partial(
        load_deliveries, store, chunker=chunker, embedder=embedder, out_of_order=True
    )
    return for_each_batch(deliveries, load)


def stream_staged(store: Store, staged: DataFrame) -> DataStreamWriter:
    """Upsert embedded chunks into the store and its index as they arrive."""
    return for_each_batch(staged, partial(upsert_staged, store, out_of_order=True))


def stream_delete_requests(store: Store, requests: DataFrame) -> DataStreamWriter:
    """Delete documents and chunks as the requests arrive."""
    return for_each_batch(requests, partial(delete_documents, store))


def stream_answers(
    store: Store,
    result_store: Store,
    requests: DataFrame,
    embedder: Embedder = DEFAULT_EMBEDDER,
    probes: int | None = None,
) -> DataStreamWriter:
    """Run a vector search for each request and append the hits to ``ANSWERS`` in ``result_store``.

    Requests are deduplicated against the stored answers, so none is answered twice.
    """

    def answer_requests(batch: DataFrame) -> None:
        with result_store.transaction() as txn:
            answered = prune_by_keys(
                txn.read(ANSWERS), "request_id", batch.select("request_id")
            )
            new_requests = batch.join(
                answered.where(col("rank") == 1), "request_id", "left_anti"
            )
            hits = retrieve(store, new_requests, embedder=embedder, probes=probes)
            txn.append(ANSWERS, hits.select(*ANSWERS.names))

    return for_each_batch(requests, answer_requests)


def stream_matches(
    result_store: Store,
    queries: DataFrame,
    staged: DataFrame,
    k: int = TOP_K,
    dimension: int = DIMENSION,
) -> DataStreamWriter:
    """Maintain the top ``k`` staged rows for each query in ``MATCHES`` in ``result_store``.

    Only a batch's top ``k`` can replace stored matches, so state is at most ``k`` rows per query.
    """
    queries = queries.where(is_usable("embedding", dimension))
    match_spec = MatchSpec(tie_break=("stage_id",), one_per="stage_id")
    rank_window = Window.partitionBy("query_id").orderBy(desc("similarity"), "stage_id")

    def update_matches(batch: DataFrame) -> None:
        valid_rows = batch.where(is_usable("embedding", dimension))
        candidates = valid_rows.select("stage_id", "doc_id", "chunk_index", "embedding")
        hits = nearest(queries, candidates, k, match_spec, dimension)
        with result_store.transaction() as txn:
            top_matches = (
                hits.unionByName(txn.read(MATCHES))
                .dropDuplicates(["query_id", "stage_id"])
                .withColumn("rank", row_number().over(rank_window))
                .where(col("rank") <= k)
            )
            txn.replace(MATCHES, top_matches)

    return for_each_batch(staged, update_matches)


def aggregate_hourly_activity(deliveries: DataFrame) -> DataFrame:
    """Compute the ``ACTIVITY`` metrics from a batch or streaming DataFrame of deliveries.

    Streaming does not support distinct counts, so each delivery is exploded into two rows: one for
    its id and one for its path. A single deduplication per hour then lets regular counts give both
    distinct counts. There is no watermark, because deliveries count however late they arrive.
    """
    # Unlike date_trunc, this avoids any time zone conversion.
    time_parts = [extract("added_at") for extract in (year, month, day, hour)]
    hour_start = make_timestamp_ntz(*time_parts, lit(0), lit(0))
    is_path = col("is_path")
    status = col("status")
    return (
        validate_deliveries(deliveries)
        .withColumn("is_path", explode(lit([False, True])))
        .select(
            hour_start.alias("hour_start"),
            when(is_path, col("filepath")).alias("path"),
            when(~is_path, col("delivery_id")).alias("delivery"),
            when(~is_path, status).alias("status"),
            when(~is_path, col("n_bytes")).alias("size"),
        )
        .dropDuplicates(["hour_start", "delivery", "path"])
        .groupBy("hour_start")
        .agg(
            count("delivery").alias("n_deliveries"),
            count("path").alias("n_paths"),
            coalesce(F.sum("size"), lit(0)).alias("n_bytes"),
            count_if(status == "ok").alias("n_ok"),
            count_if(status == "blank").alias("n_blank"),
            count_if(~status.isin("ok", "blank")).alias("n_failed"),
        )
    )


def stream_activity(result_store: Store, deliveries: DataFrame) -> DataStreamWriter:
    """Upsert the hourly metrics updated by each batch into ``ACTIVITY`` in ``result_store``.

    State grows with the number of deliveries, so opening a store selects the RocksDB state store.
    """

    def upsert_activity(hourly_metrics: DataFrame, _batch_id: int) -> None:
        with result_store.transaction() as txn:
            txn.upsert(ACTIVITY, hourly_metrics)

    return (
        aggregate_hourly_activity(deliveries)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_activity)
    )


def for_each_batch(
    stream: DataFrame, job: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Return a writer that runs ``job`` per micro-batch. Start it with a checkpoint and a trigger.

    Spark retries interrupted batches, so the job must be idempotent. Each batch is materialized
    once and read back in the stream's parent session, so that the job can scan it repeatedly, its
    size is known, and adaptive query execution is enabled.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_folder(spark) as folder:
            batch.write.parquet(f"{folder}/batch")
            job(spark.read.schema(batch.schema).parquet(f"{folder}/batch"))

    return stream.writeStream.foreachBatch(process_batch)


def replay(
    event_log: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    folder: str,
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Replay an event log through a streaming job, using ``folder`` as a new working directory.

    Rows are split round-robin into ``num_batches`` batches, which are moved to the input folder one
    at a time. The job stops after each and restarts from its checkpoint, as under a scheduler.
    """
    spark = event_log.sparkSession
    batched = event_log.withColumn("part", monotonically_increasing_id() % num_batches)
    batched.write.partitionBy("part").parquet(f"{folder}/waiting")
    total_bytes = HadoopPath(spark, f"{folder}/waiting").size()
    state_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // BYTES_PER_STATE_PARTITION
    )
    reader = spark.readStream.schema(event_log.schema).option(
        "recursiveFileLookup", True
    )
    for batch_index in range(num_batches):
        pending_path = HadoopPath(spark, f"{folder}/waiting/part={batch_index}")
        if not pending_path.exists():
            continue
        pending_path.move_to(HadoopPath(spark, f"{folder}/inbox/{batch_index}"))
        writer = job(reader.parquet(f"{folder}/inbox")).trigger(availableNow=True)
        # A stream's shuffle partition count is fixed at start, and its state is never coalesced.
        original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", state_partitions)
        try:
            query = writer.start(checkpointLocation=f"{folder}/checkpoint")
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
        query.awaitTermination()
