"""A salted join and a bucketed running sum for data with heavily skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)

from chunkwell.operators.joins import fits_broadcast

ROWS_PER_SALT = 128
MAX_SALTS = 1 << 14
MAX_SALTED_KEYS = 1 << 12
OFFSET_BUCKETS = 1 << 12


def skew_join(
    rows: DataFrame,
    parents: DataFrame,
    key: str,
    count: str,
    by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` many-to-one to ``parents`` on ``key``, salting hot keys to spread the load.

    ``parents`` must be a materialized table whose ``count`` column holds the row count per key. Up
    to ``MAX_SALTED_KEYS`` of the most frequent keys are salted with a hash of ``by``, and their
    parent rows are replicated for each salt. Every other key accounts for less than
    ``2 / MAX_SALTED_KEYS`` of the rows.
    """
    if fits_broadcast(parents):
        return rows.join(broadcast(parents), key, how)
    hot_key_salts = least(ceil(col(count) / ROWS_PER_SALT), lit(MAX_SALTS))
    is_hot_key = col(count) > find_salting_threshold(parents, count)
    hot_keys = broadcast(
        parents.where(is_hot_key).select(key, hot_key_salts.alias("ways"))
    )
    num_salts = coalesce("ways", lit(1))
    salted_rows = rows.join(hot_keys, key, "left").withColumn(
        "way", pmod(xxhash64(by), num_salts)
    )
    salted_parents = parents.join(hot_keys, key, "left").withColumn(
        "way", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_rows.drop("ways")
        .join(salted_parents.drop("ways"), [key, "way"], how)
        .drop("way")
    )


def find_salting_threshold(parents: DataFrame, count: str) -> int:
    """Return a row count that at most ``MAX_SALTED_KEYS`` keys exceed, using a log2 histogram."""
    histogram = (
        parents.where(col(count) > ROWS_PER_SALT)
        .groupBy(floor(log2(count)))
        .agg(F.max(count), F.count("*"))
    )
    key_budget = MAX_SALTED_KEYS
    for _, max_count, num_keys in sorted(histogram.collect(), reverse=True):
        key_budget -= num_keys
        if key_budget < 0:
            return max_count
    return ROWS_PER_SALT


def with_offsets(
    rows: DataFrame, key: str, size: Column, order_col: str, name: str
) -> DataFrame:
    """Add column ``name`` with the exclusive running sum of ``size`` within each ``key``.

    Rows are bucketed by a hash of ``order_col``. Running sums are computed within each bucket and
    across bucket totals, so no window partition holds all of a key's rows. The offsets do not
    depend on the input partitioning.
    """
    running_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sum_across_buckets = F.sum("extent").over(
        running_window.partitionBy(key).orderBy("lane")
    )
    sum_in_bucket = F.sum("extent").over(
        running_window.partitionBy(key, "lane").orderBy(order_col)
    )

    bucketed = rows.withColumns(
        {"lane": pmod(xxhash64(order_col), lit(OFFSET_BUCKETS)), "extent": size}
    )
    bucket_offsets = (
        bucketed.groupBy(key, "lane")
        .agg(F.sum("extent").alias("extent"))
        .select(key, "lane", (sum_across_buckets - col("extent")).alias("lane_start"))
    )
    return (
        bucketed.join(bucket_offsets, [key, "lane"])
        .withColumn(name, col("lane_start") + sum_in_bucket - col("extent"))
        .drop("lane", "lane_start", "extent")
    )
