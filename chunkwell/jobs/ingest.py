"""Ingestion jobs for files, text tables, delivery logs and pre-chunked data."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    row_number,
    substring_index,
    try_variant_get,
    when,
    xxhash64,
)

from chunkwell.defaults import CHUNK_OVERLAP, CHUNK_SIZE
from chunkwell.embedders import DEFAULT_EMBEDDER, Embedder
from chunkwell.expressions import json_string, with_parsed_json
from chunkwell.jobs.writes import (
    CHUNK_PATH_KEY,
    STAGED_ARRIVAL_MAPPING,
    Changes,
    get_latest_arrivals,
    apply_delete_requests,
    with_vector_audit_columns,
    upsert_chunks,
    upsert_documents,
    upsert_staged_rows,
    upsert_texts,
    upsert_vectors,
)
from chunkwell.operators.chunking import (
    DEFAULT_CHUNKER,
    Chunker,
    validate_chunk_settings,
    chunk_with_metadata,
)
from chunkwell.operators.joins import salted_join
from chunkwell.operators.validation import (
    validate_deliveries,
    validate_records,
    validate_staged,
    validate_transactions,
    validate_vectors,
    split_valid_deliveries,
)
from chunkwell.session import run_concurrently, measured, scratch_folder, written
from chunkwell.sources.files import Paths, read_text_files
from chunkwell.sources.listing import FileSystemRegistry
from chunkwell.store import ID, Store, Table, Transaction, required

log = logging.getLogger(__name__)

DELIVERIES_PER_COMMIT = 1_000_000
FEED_ARRIVAL_MAPPING = {"received_at": "arrived_at", "record_id": "arrival_id"}

PROGRESS = Table(
    name="progress",
    comment="The deliveries that a resumable load has stored or refused",
    key=("delivery_id",),
    columns=(
        required("delivery_id", ID, "Committed together with the delivery's chunks"),
    ),
)


@dataclass(frozen=True)
class FileLoadResult:
    """The number of non-empty files read, the undecodable files, and the rows written."""

    files_processed: int
    undecodable: DataFrame
    changes: Changes


def ingest_files(
    store: Store,
    paths: Paths,
    chunk_size: int = CHUNK_SIZE,
    chunk_overlap: int = CHUNK_OVERLAP,
    *,
    metadata: Mapping | None = None,
    relative_to: str | None = None,
    mounts: FileSystemRegistry | None = None,
    chunker: Chunker = DEFAULT_CHUNKER,
    embedder: Embedder = DEFAULT_EMBEDDER,
    prune_stale: bool = False,
    reuse_vectors: bool = False,
    loaded_at: datetime | None = None,
) -> FileLoadResult:
    """Read, chunk, embed and store text files, given as files, directories or a ``path`` column.

    ``metadata`` is added to every chunk. Non-UTF-8 files are listed in the ``undecodable_files``
    report. A missing path fails the load before anything is written.
    """
    spark = store.spark
    delivery_cols = _build_delivery_columns(chunk_size, chunk_overlap, loaded_at)
    options = {"prune_stale": prune_stale, "reuse_vectors": reuse_vectors}
    with scratch_folder(spark), store.transaction() as txn:
        files = read_text_files(spark, paths, relative_to, mounts=mounts)
        files = files.withColumns(
            {**delivery_cols, "metadata": lit(json.dumps(metadata))}
        )
        is_first_in_file = coalesce("chunk_index", lit(0)) == 0
        rows = _build_chunk_arrivals(files, chunker, "valid", outer=True)
        rows, metrics = measured(rows, "chunks", files=count(when(is_first_in_file, 1)))
        invalid = rows.where(~col("valid")).select("filepath")
        undecodable, changes = run_concurrently(
            spark,
            lambda: txn.set_aside("undecodable_files", invalid),
            lambda: upsert_texts(
                txn, rows.where(isnotnull("chunk_index")), embedder, **options
            ),
        )
    log.info("Processed %d file(s) into %s", metrics["files"], store.path)
    return FileLoadResult(metrics["files"], undecodable, changes)


def ingest_texts(
    store: Store,
    texts: DataFrame,
    chunk_size: int = CHUNK_SIZE,
    chunk_overlap: int = CHUNK_OVERLAP,
    *,
    chunker: Chunker = DEFAULT_CHUNKER,
    embedder: Embedder = DEFAULT_EMBEDDER,
    prune_stale: bool = False,
    reuse_vectors: bool = False,
    loaded_at: datetime | None = None,
) -> Changes:
    """Chunk, embed and store a DataFrame of ``filepath``, ``text`` and optional JSON ``metadata``.

    Rows are deduplicated by path before chunking, using a content hash as the tiebreaker. A text
    that yields no chunks is skipped and gets no document row. Set the separator on ``chunker``.
    """
    delivery_cols = _build_delivery_columns(chunk_size, chunk_overlap, loaded_at)
    if "metadata" not in texts.columns:
        texts = texts.withColumn("metadata", lit(None).cast("string"))
    texts = texts.select("filepath", "text", "metadata")
    if not texts.groupBy("filepath").count().where(col("count") > 1).isEmpty():
        window = Window.partitionBy("filepath").orderBy(xxhash64("text", "metadata"))
        texts = texts.withColumn("place", row_number().over(window)).where(
            col("place") == 1
        )
    options = {"prune_stale": prune_stale, "reuse_vectors": reuse_vectors}
    with scratch_folder(store.spark), store.transaction() as txn:
        arrivals = written(
            _build_chunk_arrivals(texts.withColumns(delivery_cols), chunker), "chunks"
        )
        return upsert_texts(txn, arrivals, embedder, **options)


def load_deliveries(
    store: Store,
    deliveries: DataFrame,
    *,
    chunker: Chunker = DEFAULT_CHUNKER,
    embedder: Embedder = DEFAULT_EMBEDDER,
    out_of_order: bool = False,
) -> Changes:
    """Upsert a log of file deliveries as if applied sequentially, ordered by ``added_at`` and id.

    Nothing is deleted, so trailing chunks from an earlier, longer version remain. Invalid
    deliveries are written to the ``refused_deliveries`` report. With ``out_of_order``, a
    late-arriving delivery never overwrites a newer one from an earlier load.
    """
    with store.transaction() as txn:
        return _load_log(txn, deliveries, chunker, embedder, out_of_order=out_of_order)


def load_latest_deliveries(
    store: Store,
    deliveries: DataFrame,
    *,
    chunker: Chunker = DEFAULT_CHUNKER,
    embedder: Embedder = DEFAULT_EMBEDDER,
    prune_stale: bool = False,
    reuse_vectors: bool = False,
) -> Changes:
    """Load only the latest valid delivery for each path.

    ``prune_stale`` deletes the chunks left over from a longer version. ``reuse_vectors`` embeds
    only the chunks whose text changed or that lack a vector.
    """
    with store.transaction() as txn:
        return _load_log(
            txn,
            deliveries,
            chunker,
            embedder,
            latest_only=True,
            prune_stale=prune_stale,
            reuse_vectors=reuse_vectors,
        )


def load_resumably(
    store: Store,
    deliveries: DataFrame,
    deliveries_per_commit: int = DELIVERIES_PER_COMMIT,
    *,
    chunker: Chunker = DEFAULT_CHUNKER,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> None:
    """Like :func:`load_deliveries`, but commit the log in time-based batches, oldest first.

    Each commit checkpoints its delivery ids. Rerunning after an interruption resumes with the
    pending deliveries and does not re-embed the committed ones.
    """
    pending = deliveries.join(
        store.snapshot().read(PROGRESS), "delivery_id", "left_anti"
    )
    num_pending, max_added_at = pending.agg(count("*"), F.max("added_at")).first()
    num_batches = math.ceil(num_pending / deliveries_per_commit)
    cutoffs = {max_added_at} if num_pending else set()
    if quantiles := [i / num_batches for i in range(1, num_batches)]:
        cutoffs.update(pending.agg(percentile_approx("added_at", quantiles)).first()[0])

    is_committed = lit(False)
    for cutoff in sorted(cutoffs):
        within_cutoff = col("added_at") <= lit(cutoff.isoformat()).cast("timestamp_ntz")
        batch = pending.where(within_cutoff & ~is_committed)
        is_committed = within_cutoff
        with store.transaction() as txn:
            _load_log(txn, batch, chunker, embedder, out_of_order=True)
            txn.append(PROGRESS, batch.select("delivery_id").distinct())
        log.info("Committed the deliveries up to %s", cutoff)


def replay_log(
    store: Store,
    deliveries: DataFrame,
    delete_requests: DataFrame,
    *,
    chunker: Chunker = DEFAULT_CHUNKER,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> Changes:
    """Apply interleaved deliveries and deletions as if in time order, deliveries first on a tie.

    The final state is computed directly. Existing rows are deleted by any matching request, and a
    delivered chunk is kept if and only if it arrived after the latest matching request.
    """

    def exclude_deleted(
        arrivals: DataFrame, requests: DataFrame, keys: list[str]
    ) -> DataFrame:
        latest_deletes = requests.groupBy(*keys).agg(
            F.max("requested_at").alias("deleted_at")
        )
        return (
            salted_join(
                arrivals, latest_deletes, keys, ["arrival_id", "chunk_index"], "left"
            )
            .where(isnull("deleted_at") | (col("arrived_at") > col("deleted_at")))
            .drop("deleted_at")
        )

    document_deletes = delete_requests.where(isnull("chunk_index"))
    chunk_deletes = delete_requests.where(isnotnull("chunk_index"))
    valid, rejected = split_valid_deliveries(deliveries)
    with scratch_folder(store.spark), store.transaction() as txn:
        arrivals = written(_build_chunk_arrivals(valid, chunker), "chunks")
        txn.set_aside("refused_deliveries", rejected)
        apply_delete_requests(txn, delete_requests)
        files = exclude_deleted(arrivals, document_deletes, ["filepath"])
        return upsert_texts(
            txn, exclude_deleted(files, chunk_deletes, CHUNK_PATH_KEY), embedder, files
        )


def add_chunks(
    store: Store, feed: DataFrame, embedder: Embedder = DEFAULT_EMBEDDER
) -> DataFrame:
    """Embed and store pre-chunked records, atomically per ``batch_id``.

    ``feed`` has ``chunk_text`` and JSON ``metadata`` that identifies the file and chunk position.
    Without ``record_id``, ``batch_id`` and ``received_at``, it is treated as one batch received
    now. Returns each batch's outcome, which is also written to the ``batches`` report. An empty
    feed writes nothing.
    """
    defaults = {
        "record_id": xxhash64("chunk_text", "metadata"),
        "batch_id": lit(0).cast("long"),
        "received_at": lit(datetime.now().isoformat()).cast("timestamp_ntz"),
    }
    missing_cols = (
        expr.alias(name) for name, expr in defaults.items() if name not in feed.columns
    )
    records = validate_records(feed.select("*", *missing_cols))
    if feed.isEmpty():
        return validate_transactions(records, "batch_id", CHUNK_PATH_KEY)
    with scratch_folder(store.spark) as scratch_dir, store.transaction() as txn:
        records.write.parquet(f"{scratch_dir}/records")
        records = store.spark.read.schema(records.schema).parquet(
            f"{scratch_dir}/records"
        )
        batches = validate_transactions(records, "batch_id", CHUNK_PATH_KEY)
        batches = txn.set_aside("batches", batches)
        rolled_back = batches.where(col("outcome") == "rolled_back").select("batch_id")
        accepted = salted_join(
            records, rolled_back, ["batch_id"], ["record_id"], "left_anti"
        )
        upsert_texts(txn, accepted.withColumnsRenamed(FEED_ARRIVAL_MAPPING), embedder)
    return batches


def register_documents(store: Store, feed: DataFrame) -> DataFrame:
    """Upsert a document for each file referenced in a feed.

    Records missing a file path or name are written to the ``records_without_file`` report.
    """
    file_cols = (
        json_string(try_variant_get("parsed", f"$.{key}", "variant")).alias(key)
        for key in ("filepath", "filename")
    )
    records = with_parsed_json(feed).select("record_id", "received_at", *file_cols)
    has_file = isnotnull("filepath") & isnotnull("filename")
    with scratch_folder(store.spark) as scratch_dir, store.transaction() as txn:
        records.write.parquet(f"{scratch_dir}/records")
        records = store.spark.read.schema(records.schema).parquet(
            f"{scratch_dir}/records"
        )
        arrivals = records.where(has_file).withColumnsRenamed(FEED_ARRIVAL_MAPPING)
        return run_concurrently(
            store.spark,
            lambda: upsert_documents(txn, arrivals),
            lambda: txn.set_aside(
                "records_without_file", records.where(~has_file).distinct()
            ),
        )[0]


def commit_loads(store: Store, staged: DataFrame) -> DataFrame:
    """Store pre-embedded chunks, atomically per ``load_id``.

    Returns each load's outcome, which is also written to the ``loads`` report.
    """
    with scratch_folder(store.spark) as scratch_dir, store.transaction() as txn:
        rows = _validate_staged_rows(txn, staged, scratch_dir)
        loads = validate_transactions(rows, "load_id", ["doc_id", "chunk_index"])
        loads = txn.set_aside("loads", loads)
        rolled_back = loads.where(col("outcome") == "rolled_back").select("load_id")
        upsert_staged_rows(
            txn, salted_join(rows, rolled_back, ["load_id"], ["stage_id"], "left_anti")
        )
    return loads


def upsert_staged(
    store: Store, staged: DataFrame, out_of_order: bool = False
) -> DataFrame:
    """Upsert each valid pre-embedded chunk independently. Returns inserted and updated chunks."""
    with scratch_folder(store.spark) as scratch_dir, store.transaction() as txn:
        valid = _validate_staged_rows(txn, staged, scratch_dir).where(
            col("status") == "ok"
        )
        return upsert_staged_rows(txn, valid, out_of_order)


def upsert_staged_texts(store: Store, staged: DataFrame) -> DataFrame:
    """Upsert valid staged rows into the chunks table only, leaving vectors unchanged."""
    with scratch_folder(store.spark) as scratch_dir, store.transaction() as txn:
        valid = _validate_staged_rows(txn, staged, scratch_dir).where(
            col("status") == "ok"
        )
        return upsert_chunks(txn, valid.withColumnsRenamed(STAGED_ARRIVAL_MAPPING))


def upsert_staged_vectors(store: Store, staged: DataFrame) -> DataFrame:
    """Upsert staged vectors only, matching them to existing chunks by document and chunk index.

    Malformed and unmatched vectors are written to the ``refused_vectors`` report.
    """
    with scratch_folder(store.spark) as scratch_dir, store.transaction() as txn:
        validated = validate_vectors(staged, txn.chunks, txn.dimension)
        validated.write.parquet(f"{scratch_dir}/vectors")
        validated = store.spark.read.schema(validated.schema).parquet(
            f"{scratch_dir}/vectors"
        )
        arrivals = validated.where(col("status") == "ok").withColumnsRenamed(
            STAGED_ARRIVAL_MAPPING
        )
        return run_concurrently(
            store.spark,
            lambda: upsert_vectors(
                txn,
                with_vector_audit_columns(
                    txn, get_latest_arrivals(arrivals, ["chunk_id"])
                ),
            ),
            lambda: txn.set_aside(
                "refused_vectors", validated.where(col("status") != "ok")
            ),
        )[0]


def _build_delivery_columns(
    size: int, overlap: int, loaded_at: datetime | None
) -> dict[str, Column]:
    """Validate the chunk settings and build the columns needed to load a text as a delivery."""
    validate_chunk_settings(size, overlap)
    return {
        "chunk_size": lit(size),
        "chunk_overlap": lit(overlap),
        "added_at": lit((loaded_at or datetime.now()).isoformat()).cast(
            "timestamp_ntz"
        ),
        "delivery_id": xxhash64("text"),
    }


def _build_chunk_arrivals(
    files: DataFrame, chunker: Chunker, *extra_cols: str, outer: bool = False
) -> DataFrame:
    """Chunk files into arrivals. Materialize the result, since every later load step reads it."""
    return (
        chunk_with_metadata(
            files, ["filepath", "added_at", "delivery_id", *extra_cols], chunker, outer
        )
        .withColumnsRenamed({"added_at": "arrived_at", "delivery_id": "arrival_id"})
        .withColumn("filename", substring_index("filepath", "/", -1))
    )


def _load_log(
    store: Transaction,
    deliveries: DataFrame,
    chunker: Chunker,
    embedder: Embedder,
    latest_only: bool = False,
    **options: bool,
) -> Changes:
    """Validate, chunk and upsert a delivery log, and report the rejected deliveries.

    Duplicate deliveries need no extra shuffle, because the upsert deduplicates by chunk key.
    """
    validated = validate_deliveries(deliveries)
    files = validated.where(col("status") == "ok")
    rejected = validated.where(col("status") != "ok").drop("text")
    if latest_only:
        window = Window.partitionBy("filepath").orderBy(
            desc("added_at"), desc("delivery_id")
        )
        files = files.withColumn("place", row_number().over(window)).where(
            col("place") == 1
        )
    arrivals = _build_chunk_arrivals(files, chunker)
    with scratch_folder(store.spark):
        return run_concurrently(
            store.spark,
            lambda: upsert_texts(
                store, written(arrivals, "chunks"), embedder, **options
            ),
            lambda: store.set_aside("refused_deliveries", rejected),
        )[0]


def _validate_staged_rows(
    store: Transaction, staged: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return all staged rows with a validation status, reporting rejects in ``refused_rows``."""
    validated = validate_staged(staged, store.documents, store.dimension)
    validated.write.parquet(f"{scratch_dir}/staged")
    validated = store.spark.read.schema(validated.schema).parquet(
        f"{scratch_dir}/staged"
    )
    store.set_aside("refused_rows", validated.where(col("status") != "ok"))
    return validated
