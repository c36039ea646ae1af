"""Distributed recursive file listing that scales to deep trees and very large directories.

The listing is a table of results and pending entries, and each Spark job expands the entries left
pending by the previous one. A task traverses subdirectories until its budget is exhausted and
leaves the rest pending, so a small tree takes one job and a large one is spread across the cluster.

Remote directories are paginated by key range. A task that does not finish its range splits the
remainder into new ranges, which other tasks list in parallel. A locally mounted directory has no
key order to split on, so one task streams its entry names and other tasks look up the sizes.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import islice, pairwise, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from chunkwell.session import measured
from chunkwell.sources.pagers import DirectoryEntry, Pager, default_pagers

ENTRIES_PER_PAGE = 2000
ENTRIES_PER_RANGE = 5000
MAX_SPLITS = 64
RANGES_PER_TASK = 100
LOOKUPS_PER_TASK = 2000
# Traversal budget per task, in entries. Expanding a remote entry counts as many entries.
ENTRIES_PER_TASK = 20_000
REMOTE_STEP_COST = 500
URI_PREFIX_PATTERN = re.compile(r"(\w+):(//[^/]*)?")

# Listing entry kinds: two for final results and three for pending work.
FILE, MISSING = "file", "missing"
NAMED_PATH = "named path"
FOUND_PATH = "found path"
RANGE = "range"


class ListingEntry(NamedTuple):
    """A row of the listing. A range entry covers a directory's keys in ``(after, until]``."""

    location: str
    kind: str
    size: int | None = None
    after: str = ""
    until: str | None = None


ENTRY_SCHEMA = pa.schema(
    dict.fromkeys(ListingEntry._fields, pa.string()) | {"size": pa.int64()}
)


class Listing(NamedTuple):
    """Each file's ``location`` and ``size``, once per input path that includes it, plus totals."""

    files: DataFrame
    count: int
    size: int


class FileSystemRegistry:
    """Resolves locations to file systems within tasks, opening each file system only once.

    Args:
        pagers: Directory pagers by URI scheme. Remote directories without a pager are listed in a
            single call, since Arrow file systems do not expose pagination.
        connect: Returns the Arrow file system and base path for a URI like ``s3://bucket/``.
    """

    def __init__(
        self,
        pagers: Mapping[str, Pager] | None = None,
        connect: Callable[[str], tuple[FileSystem, str]] | None = None,
    ):
        self._pagers = default_pagers() | dict(pagers or {})
        self._connect = connect
        self._opened: dict[str, tuple[FileSystem, str]] = {}

    def find(self, location: str) -> tuple[FileSystem, str]:
        """Return the file system and path for a location. The path is never parsed as a URI."""
        scheme, authority, path = _parse_location(location)
        if (root := f"{scheme}:{authority}/") not in self._opened:
            self._opened[root] = (self._connect or FileSystem.from_uri)(root)
        fs, base_path = self._opened[root]
        return fs, base_path.rstrip("/") + path

    def pager(self, location: str) -> Pager | None:
        return self._pagers.get(_parse_location(location)[0])


def _parse_location(location: str) -> tuple[str, str, str]:
    if not (uri_match := URI_PREFIX_PATTERN.match(location)):
        return "file", "//", location
    scheme, authority = uri_match.groups("//")
    return "s3" if scheme == "s3a" else scheme, authority, location[uri_match.end() :]


def list_files(paths: DataFrame, n_paths: int, mounts: FileSystemRegistry) -> Listing:
    """List the non-empty files at or under each ``location``. Raise if a location is missing."""
    parallelism = paths.sparkSession.sparkContext.defaultParallelism
    kind = col("kind")
    pending = paths.select("location", lit(NAMED_PATH).alias("kind"))
    n_partitions = 1 + n_paths // RANGES_PER_TASK
    listing = None
    while n_partitions:
        pending = (
            pending.repartition(n_partitions)
            if n_partitions > 1
            else pending.coalesce(1)
        )
        entries, metrics = measured(
            pending.mapInArrow(
                partial(_list_entry_batches, mounts), from_arrow_schema(ENTRY_SCHEMA)
            ),
            "listing",
            files=F.count("size"),
            size=coalesce(F.sum("size"), lit(0)),
            ranges=F.count(when(kind == RANGE, 1)),
            lookups=F.count(when(kind == FOUND_PATH, 1)),
            missing=F.min(when(kind == MISSING, col("location"))),
        )
        if metrics["missing"] is not None:
            raise FileNotFoundError(metrics["missing"])
        files = entries.where(kind == FILE).select("location", "size")
        previous_files, n_files, n_bytes = listing or (files.limit(0), 0, 0)
        listing = Listing(
            previous_files.union(files),
            n_files + metrics["files"],
            n_bytes + metrics["size"],
        )
        min_partitions = (
            metrics["ranges"] // RANGES_PER_TASK
            + metrics["lookups"] // LOOKUPS_PER_TASK
        )
        n_partitions = max(
            min_partitions, min(metrics["ranges"] + metrics["lookups"], parallelism)
        )
        pending = entries.where(kind != FILE)
    return listing


def split_range(
    listed_keys: list[str], until: str | None
) -> list[tuple[str, str | None]]:
    """Split the key space after the sorted ``listed_keys``, up to ``until``, into ranges.

    The remaining keys are unknown, so split points are heuristic: each takes a prefix of the last
    key and replaces the next character with a higher one of the same class (alphanumeric or not),
    sampled from where the listed keys differ. A poor split point costs one empty page, and an
    oversized range is split again using longer prefixes.
    """
    last_key = listed_keys[-1]
    common_len = len(os.path.commonprefix([listed_keys[0], listed_keys[-1]]))
    alphabet = {
        char for key in listed_keys for char in key[common_len : common_len + 3]
    }
    candidates = {
        last_key[:prefix_len] + char
        for prefix_len, original_char in enumerate(last_key[: common_len + 1])
        for char in alphabet
        if char.isalnum() == original_char.isalnum()
    }
    split_points = sorted(
        key for key in candidates if last_key < key and (until is None or key < until)
    )
    return list(
        pairwise(
            [last_key, *split_points[:: 1 + len(split_points) // MAX_SPLITS], until]
        )
    )


def _list_entry_batches(
    mounts: FileSystemRegistry, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_entries() -> Iterator[ListingEntry]:
        budget = ENTRIES_PER_TASK
        for input_entry in (
            ListingEntry(**row) for batch in batches for row in batch.to_pylist()
        ):
            pending = deque([input_entry])
            while pending and (pending[0] is input_entry or budget > 0):
                budget -= (
                    REMOTE_STEP_COST
                    if URI_PREFIX_PATTERN.match(pending[0].location)
                    else 1
                )
                for entry in _expand_entry(mounts, pending.popleft()):
                    budget -= 1
                    if entry.kind == RANGE and not entry.after and budget > 0:
                        pending.append(entry)
                    else:
                        yield entry
            yield from pending

    entries = iter_entries()
    while page := list(islice(entries, ENTRIES_PER_PAGE)):
        yield pa.RecordBatch.from_struct_array(pa.array(page, pa.struct(ENTRY_SCHEMA)))


def _expand_entry(
    mounts: FileSystemRegistry, entry: ListingEntry
) -> Iterator[ListingEntry]:
    fs, path = mounts.find(entry.location)
    folder = entry.location.rstrip("/")
    if entry.kind != RANGE:
        info = fs.get_file_info(path)
        if info.type == FileType.NotFound and entry.kind == NAMED_PATH:
            yield ListingEntry(entry.location, MISSING)
        yield from _classify_location(
            entry.location, info.type == FileType.Directory, info.size
        )
    elif pager := mounts.pager(entry.location):
        remaining = (
            child for child in pager(path, entry.after) if child.key > entry.after
        )
        in_range = takewhile(
            lambda child: entry.until is None or child.key <= entry.until, remaining
        )
        keys = []
        for child in islice(in_range, ENTRIES_PER_RANGE):
            keys.append(child.key)
            yield from _classify_child(folder, child)
        if len(keys) == ENTRIES_PER_RANGE:
            for after, until in split_range(keys, entry.until):
                yield entry._replace(after=after, until=until)
    elif isinstance(fs, LocalFileSystem):
        with os.scandir(path) as children:
            lookups = (
                ListingEntry(f"{folder}/{child.name}", FOUND_PATH) for child in children
            )
            for lookup in islice(lookups, ENTRIES_PER_RANGE):
                yield from _expand_entry(mounts, lookup)
            yield from lookups
    else:
        for info in fs.get_file_info(FileSelector(path)):
            yield from _classify_child(
                folder, DirectoryEntry(info.base_name, not info.is_file, info.size)
            )


def _classify_child(folder: str, child: DirectoryEntry) -> Iterator[ListingEntry]:
    return _classify_location(
        f"{folder}/{child.key.rstrip('/')}", child.is_folder, child.size
    )


def _classify_location(
    location: str, is_folder: bool, size: int | None
) -> Iterator[ListingEntry]:
    if is_folder:
        yield ListingEntry(location, RANGE)
    elif size:
        yield ListingEntry(location, FILE, size)
