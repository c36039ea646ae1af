"""Join and scan optimisations for skewed keys, selective lookups and under-partitioned tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType

SALT_BUCKETS = 4096
# Ranges of 2**5 consecutive values get the same salt.
NEIGHBOUR_BITS = 5
MAX_PUSHED_KEYS = 10_000
MIN_BYTES_PER_TASK = 512 << 10
FULL_SPLIT_BYTES = 128 << 20


def salted_join(
    rows: DataFrame,
    parents: DataFrame,
    key: Sequence[str],
    by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti join on a ``key`` that may be skewed in ``rows``.

    If ``parents`` fits the session's broadcast threshold, it is joined directly. Otherwise the integer
    columns in ``by`` hash each key's rows into up to ``SALT_BUCKETS`` buckets, and parent rows are
    replicated only for non-empty buckets. Consecutive values share a bucket, so a key with few rows
    needs only one copy. Salting reads ``rows`` twice, so it must be deterministic.
    """
    if fits_broadcast(parents):
        return rows.join(parents, list(key), how)
    salt_inputs = (shiftright(column, NEIGHBOUR_BITS) for column in by)
    rows = rows.withColumn("salt", pmod(xxhash64(*salt_inputs), lit(SALT_BUCKETS)))
    if how in ("left_semi", "left_anti"):
        parents = parents.select(*key).distinct()
    salted_parents = rows.select(*key, "salt").distinct().join(parents, list(key))
    return rows.join(salted_parents, [*key, "salt"], how).drop("salt")


def prune_by_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Prune non-matching rows from ``df`` before a join with the single-column ``keys``.

    A small key set is pushed down to the Parquet scan, where min/max statistics and Bloom filters
    skip row groups with no matches. A larger set is broadcast if it fits, so an outer join need not
    shuffle the whole table. If it does not fit, or the table is small, ``df`` is returned unchanged.
    """
    if estimated_bytes(df) <= broadcast_threshold(df.sparkSession):
        return df
    key_values = keys.dropna().limit(MAX_PUSHED_KEYS + 1).toArrow()[0]
    if len(key_values) <= MAX_PUSHED_KEYS:
        return df.where(col(column).isin(key_values.unique().to_pylist()))
    return (
        df.join(keys.toDF(column), column, "left_semi") if fits_broadcast(keys) else df
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan only if its files have too few row groups to use the available cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    target_partitions = min(n_cores, size_bytes // MIN_BYTES_PER_TASK)
    if target_partitions < 2 or size_bytes >= n_cores * FULL_SPLIT_BYTES:
        return df
    nonempty_partitions = len(
        df.select(spark_partition_id()).distinct().take(target_partitions)
    )
    return (
        df.repartition(target_partitions)
        if 2 * nonempty_partitions <= target_partitions
        else df
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's broadcast threshold.

    Spark estimates an array at only a few bytes, so tables with array columns never qualify. For the
    same reason, jobs apply the ``merge`` hint when joining vector tables.
    """
    if any(isinstance(column.dataType, ArrayType) for column in rows.schema):
        return False
    return estimated_bytes(rows) <= broadcast_threshold(rows.sparkSession)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate for ``rows``, which the Python API does not expose."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, regardless of the configured unit."""
    return spark._jconf.autoBroadcastJoinThreshold()
