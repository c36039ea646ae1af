"""Read plain-text files recursively, one row per file.

Spark's built-in file sources skip names that start with ``_`` or ``.`` and treat brackets as globs,
so tasks list and read the files through Arrow file systems (local, HDFS, S3, GCS, Azure) instead.
Neither the listing nor any file content is collected to the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    regexp_replace,
    substr,
    substring_index,
    when,
)

from chunkwell.expressions import decode_text
from chunkwell.sources.filesystem import HadoopPath
from chunkwell.sources.listing import URI_PREFIX_PATTERN, FileSystemRegistry, list_files

Paths = str | os.PathLike | Iterable[str | os.PathLike] | DataFrame

BYTES_PER_TASK = 64 << 20
BYTES_PER_BATCH = 4 << 20
FILES_PER_TASK = 2000
MAX_CONCURRENT_REMOTE_READS = 8


def read_text_files(
    spark: SparkSession,
    paths: Paths,
    relative_to: str | None = None,
    strict: bool = False,
    mounts: FileSystemRegistry | None = None,
) -> DataFrame:
    """Return ``filepath``, ``filename``, ``valid`` and ``text`` for each non-empty input file.

    ``paths`` lists files and directories, or is a DataFrame of any size with absolute paths in a
    ``path`` column. Text is decoded as strict UTF-8 with line endings normalized to LF. A file that
    cannot be decoded has null text, or fails the job if ``strict``. A missing path is always an
    error. ``filepath`` is absolute unless the file is under ``relative_to``. ``mounts`` configures
    connections and pagination for remote file systems.
    """
    mounts = mounts or FileSystemRegistry()
    parallelism = spark.sparkContext.defaultParallelism
    files, n_files, n_bytes = list_files(*_resolve_locations(spark, paths), mounts)
    n_partitions = max(
        min(n_files, parallelism),
        n_files // FILES_PER_TASK,
        n_bytes // BYTES_PER_TASK,
        1,
    )
    contents = (
        files.repartition(n_partitions, "location")
        .dropDuplicates(["location"])
        .mapInArrow(partial(_read, mounts), "location string, content binary")
    )
    filepath = col("location")
    text = decode_text("content")
    if relative_to is not None:
        root = f"{_to_absolute_uri(spark, relative_to).rstrip('/')}/"
        relative_path = substr("location", lit(len(root) + 1))
        filepath = when(filepath.startswith(root), relative_path).otherwise(filepath)
    if strict:
        text = coalesce(text, raise_error(concat(lit("Not valid UTF-8: "), "location")))
    return contents.withColumns({"filepath": filepath, "text": text}).select(
        "filepath",
        substring_index("filepath", "/", -1).alias("filename"),
        isnotnull("text").alias("valid"),
        "text",
    )


def _resolve_locations(spark: SparkSession, paths: Paths) -> tuple[DataFrame, int]:
    """Return a DataFrame with the absolute ``location`` of each path, and its row count."""
    if isinstance(paths, DataFrame):
        locations = paths.select(
            regexp_replace("path", "^file:(//)?", "").alias("location")
        )
        return locations, locations.count()
    paths = [paths] if isinstance(paths, str | os.PathLike) else paths
    absolute_paths = pa.array(
        [_to_absolute_uri(spark, path) for path in paths], pa.string()
    )
    return spark.createDataFrame(pa.table({"location": absolute_paths})), len(
        absolute_paths
    )


def _to_absolute_uri(spark: SparkSession, path: str | os.PathLike) -> str:
    """Qualify a path. URIs with an authority are unchanged, so they need no Spark connector."""
    path = os.fspath(path)
    if (uri_match := URI_PREFIX_PATTERN.match(path)) and uri_match[2] not in (
        None,
        "//",
    ):
        return path
    return HadoopPath(spark, path).qualified().removeprefix("file:")


def _read(
    mounts: FileSystemRegistry, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read about ``BYTES_PER_BATCH`` at a time. Remote reads are I/O-bound, so they use threads."""

    def read_file(location: str) -> bytes:
        fs, path = mounts.find(location)
        with fs.open_input_stream(path, compression=None) as stream:
            return stream.read()

    with ThreadPoolExecutor(MAX_CONCURRENT_REMOTE_READS) as pool:
        for batch in batches:
            group_ids = batch["size"].to_numpy().cumsum() // BYTES_PER_BATCH
            for group_id in np.unique(group_ids):
                locations = batch["location"].filter(group_ids == group_id).to_pylist()
                map_fn = (
                    pool.map if any(map(URI_PREFIX_PATTERN.match, locations)) else map
                )
                contents = pa.array(map_fn(read_file, locations), pa.binary())
                yield pa.record_batch({"location": locations, "content": contents})
