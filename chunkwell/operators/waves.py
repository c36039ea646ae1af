"""Limit disk usage for jobs that shuffle many copies of a table.

Spark keeps shuffle files until garbage collection runs on the driver, so they accumulate during an
iterative job. Here they are removed as soon as the result is written, and a step that replicates
every row to many partitions runs in sequential batches, called waves.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from chunkwell.session import new_scratch_path, scratch_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
COPIES_PER_WAVE = 3
MIN_ROWS_PER_WAVE = 500_000


@dataclass(frozen=True)
class Wave:
    """One of ``count`` hash buckets that a job is split into."""

    number: int
    count: int

    def of(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` hashes to this wave."""
        return df.where(pmod(xxhash64(key, lit("wave")), self.count) == self.number)


def materialize_in_waves(
    spark: SparkSession,
    wave_fn: Callable[[Wave], DataFrame],
    shuffle_rows: int,
    input_rows: int,
    label: str,
) -> DataFrame:
    """Run ``wave_fn`` for each wave, write the results to Parquet and return their union.

    ``shuffle_rows`` is the total number of row copies shuffled for a table of ``input_rows`` rows.
    A wave handles a fixed multiple of the table, so the number of waves does not grow with table
    size. A wave's shuffle files and intermediate output are removed before the next one starts.
    """
    num_waves = max(
        math.ceil(shuffle_rows / max(COPIES_PER_WAVE * input_rows, MIN_ROWS_PER_WAVE)),
        1,
    )
    output_path = new_scratch_path(spark, label)
    for wave_number in range(num_waves):
        with scratch_folder(spark), shuffles_released(spark):
            wave_result = wave_fn(Wave(wave_number, num_waves))
            wave_result.write.mode("append").parquet(output_path)
    return spark.read.schema(wave_result.schema).parquet(output_path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark remove each action's shuffle files when the action completes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)
