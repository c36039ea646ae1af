"""Spark session configuration and shared scratch storage for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chunkwell.sources.filesystem import HadoopPath

Result = TypeVar("Result")

SCRATCH_PROPERTY = "chunkwell.scratch"
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ARROW_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Optional tuning, for ``SparkSession.builder.config(map=SETTINGS)``.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Rows with a vector are kilobytes wide, so smaller batches fit in cache better.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1024",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    # Loads and micro-batches run many small plans; these reduce planning and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def prepare_session(spark: SparkSession) -> None:
    """Apply the session configuration that the jobs require. Also called when opening a store.

    Duplicate keys in a JSON object resolve to the last value. Unless already configured, streaming
    state uses RocksDB because it can outgrow the heap, Arrow batches are capped at 4 MB because
    idle Python workers retain their peak memory, and checkpoints go to the shared directory.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    if not spark.conf.get(STATE_STORE_PROVIDER_CONF, None):
        spark.conf.set(STATE_STORE_PROVIDER_CONF, ROCKSDB_PROVIDER)
    if not spark.conf.get(ARROW_MAX_BATCH_BYTES_CONF, None):
        spark.conf.set(ARROW_MAX_BATCH_BYTES_CONF, "4m")
    get_checkpoint_dir(spark)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which also takes the context's checkpoints.

    Only a local session may leave it unset, and then gets a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="chunkwell-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    scratch_dir = spark.sparkContext.getLocalProperty(SCRATCH_PROPERTY)
    parent_dir = scratch_dir or f"{get_checkpoint_dir(spark)}/chunkwell"
    return f"{parent_dir}/{label}-{uuid.uuid4().hex}"


def written(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the scratch directory and read them back.

    Like a checkpoint, this truncates the lineage. It also gives the planner accurate size
    statistics, whereas a checkpoint keeps an estimate that every join in an iteration multiplies.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def measured(
    rows: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` with :func:`written`, observing ``aggregates`` without an extra job.

    The metrics are collected in the final stage, where a retried task is counted only once.
    """
    observation = Observation()
    rows = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return written(rows, label), observation.get


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a parent directory for each ``new_scratch_path`` in the block and delete it on exit."""
    sc = spark.sparkContext
    scratch_dir = new_scratch_path(spark, "scratch")
    previous_dir = sc.getLocalProperty(SCRATCH_PROPERTY)
    sc.setLocalProperty(SCRATCH_PROPERTY, scratch_dir)
    try:
        yield scratch_dir
    finally:
        sc.setLocalProperty(SCRATCH_PROPERTY, previous_dir)
        HadoopPath(spark, scratch_dir).remove()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
