"""Tree aggregation of a DataFrame into one value of bounded size, used by all model training."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from chunkwell.matrices import iter_blocks

MAX_COLLECTED_BYTES = 16 << 20
LEAST_FAN_IN = 16
MAX_FAN_IN = 1024

TermFn = Callable[[pa.RecordBatch], np.ndarray]
FoldFn = Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def tree_aggregate(
    rows: DataFrame,
    fold_fn: FoldFn,
    merge_fn: FoldFn,
    schema: str,
    max_partial_bytes: int,
) -> pa.Table:
    """Aggregate each partition with ``fold_fn`` and combine the partial results with ``merge_fn``.

    A partial result must fit in ``max_partial_bytes``. In each merge stage, a task combines the
    output of a fixed number of tasks, until few enough results are left to collect. More
    partitions therefore make the tree deeper without increasing any task's input size.
    """
    max_collected = min(max(MAX_COLLECTED_BYTES // max_partial_bytes, 1), MAX_FAN_IN)
    fan_in = max(max_collected, LEAST_FAN_IN)
    num_partitions = rows.rdd.getNumPartitions()
    partials = rows.mapInArrow(fold_fn, schema)
    while num_partitions > max_collected:
        num_partitions = math.ceil(num_partitions / fan_in)
        partials = (
            partials.withColumn(
                "merger", floor(spark_partition_id() / fan_in).cast("int")
            )
            .repartitionById(num_partitions, "merger")
            .drop("merger")
            .mapInArrow(merge_fn, schema)
        )
    return pa.Table.from_batches(merge_fn(partials.toArrow().to_batches()))


def sum_batches(rows: DataFrame, term: TermFn, shape: tuple[int, ...]) -> np.ndarray:
    """Sum ``term(batch)`` over all batches of ``rows``."""
    size = math.prod(shape)
    fold_fn, merge_fn = (
        partial(_partial_sum, term=fn, size=size) for fn in (term, _sum_partials)
    )
    return _sum_partials(
        tree_aggregate(rows, fold_fn, merge_fn, "total binary", 8 * size)
    ).reshape(shape)


def _partial_sum(
    batches: Iterable[pa.RecordBatch], term: TermFn, size: int
) -> Iterable[pa.RecordBatch]:
    total = np.zeros(size)
    for batch in iter_blocks(batches):
        total += term(batch).ravel()
    yield pa.record_batch({"total": [total.tobytes()]})


def _sum_partials(sums: pa.RecordBatch | pa.Table) -> np.ndarray:
    return sum(np.frombuffer(total.as_buffer()) for total in sums["total"])
