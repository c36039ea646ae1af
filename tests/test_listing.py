"""Tests for listing large directories, using a fake object store and a fake HDFS NameNode."""

import hashlib
import json
from bisect import bisect_right
from collections import Counter
from urllib.parse import parse_qs, urlsplit

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import FileInfo, FileType

from chunkwell import ingest_files
from chunkwell.sources import listing
from chunkwell.sources.files import read_text_files
from chunkwell.sources.listing import FILE, FOUND_PATH, NAMED_PATH, FileSystemRegistry
from chunkwell.sources.pagers import S3Pager, WebHdfsPager

NAMING_SCHEMES = {
    "padded": lambda n: f"part-{n:09d}.txt",
    "plain": str,
    "hashed": lambda n: hashlib.sha1(str(n).encode()).hexdigest(),
    "dated": lambda n: f"2025-{n % 12 + 1:02d}-{n % 28 + 1:02d} отчёт {n}",
}


class Bucket:
    """Fake S3 bucket that only supports paginated listing. Each object's content is its key."""

    def __init__(self, keys, page_size):
        self.keys = sorted(keys)
        self.page_size = page_size
        self.requests = 0

    def mounts(self):
        return FileSystemRegistry(
            {"s3": S3Pager(lambda: self)}, lambda root: (self, "bucket")
        )

    def list_objects_v2(
        self, Bucket, Prefix, Delimiter, StartAfter="", ContinuationToken=None
    ):
        self.requests += 1
        offset = int(
            ContinuationToken
            or bisect_right(self.keys, StartAfter or Prefix[:-1] + ".")
        )
        files, folders = [], {}
        while offset < len(self.keys) and self.keys[offset][: len(Prefix)] <= Prefix:
            name, is_folder, _ = (key := self.keys[offset])[len(Prefix) :].partition(
                Delimiter
            )
            if len(files) + len(folders) == self.page_size and not (
                is_folder and name in folders
            ):
                break
            if key.startswith(Prefix) and is_folder:
                folders[name] = {"Prefix": f"{Prefix}{name}/"}
            elif key.startswith(Prefix):
                files.append(
                    {"Key": key, "Size": 0 if key.endswith("/") else len(key.encode())}
                )
            offset += 1
        is_page_full = len(files) + len(folders) == self.page_size
        page = {"Contents": files, "CommonPrefixes": list(folders.values())}
        return page | ({"NextContinuationToken": str(offset)} if is_page_full else {})

    def get_file_info(self, path):
        key = path.removeprefix("bucket/")
        if key in self.keys:
            return FileInfo(path, FileType.File, size=len(key.encode()))
        is_folder = any(object_key.startswith(f"{key}/") for object_key in self.keys)
        return FileInfo(path, FileType.Directory if is_folder else FileType.NotFound)

    def open_input_stream(self, path, compression):
        return pa.BufferReader(path.removeprefix("bucket/").encode())


def simulate_listing_tasks(filesystems, location):
    """Simulate one task per pending entry and return each task's output rows, grouped by level."""
    pending, levels = [{"location": location, "kind": NAMED_PATH}], []
    while pending:
        tasks = (
            listing._list_entry_batches(
                filesystems, [pa.RecordBatch.from_pylist([entry])]
            )
            for entry in pending
        )
        levels.append(
            [[row for page in task for row in page.to_pylist()] for task in tasks]
        )
        pending = [row for task in levels[-1] for row in task if row["kind"] != FILE]
    return levels


def get_file_locations(levels):
    rows = (row for level in levels for task in level for row in task)
    return sorted(row["location"] for row in rows if row["kind"] == FILE)


@pytest.mark.parametrize(
    ("location", "root", "base", "path"),
    [
        ("hdfs://node:8020/a b/c%", "hdfs://node:8020/", "/", "/a b/c%"),
        ("s3a://bucket/a#1", "s3://bucket/", "bucket", "bucket/a#1"),
    ],
)
def test_parses_only_root_of_remote_location_as_uri(location, root, base, path):
    assert FileSystemRegistry(connect=lambda uri: (uri, base)).find(location) == (
        root,
        path,
    )


@pytest.mark.parametrize("naming", NAMING_SCHEMES)
def test_large_remote_directory_listing_is_split_across_tasks(monkeypatch, naming):
    monkeypatch.setattr(listing, "ENTRIES_PER_RANGE", 500)
    bucket = Bucket(
        (f"in/{NAMING_SCHEMES[naming](n)}" for n in range(100_000)), page_size=100
    )
    levels = simulate_listing_tasks(bucket.mounts(), "s3://bucket/in")
    assert get_file_locations(levels) == [f"s3://bucket/{key}" for key in bucket.keys]
    assert (
        max(len(task) for level in levels for task in level) <= 501 + listing.MAX_SPLITS
    )
    assert len(levels) <= 6 and bucket.requests <= 3 * 1000


@settings(deadline=None)
@given(
    st.sets(
        st.from_regex(r"[a0. é😀]{1,3}(/[a0.]{1,2}){0,2}/?", fullmatch=True), min_size=1
    )
)
def test_range_splits_list_each_key_exactly_once(names):
    bucket = Bucket(
        ["in/", "in.txt", "in0", *(f"in/{name}" for name in names)], page_size=3
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(listing, "ENTRIES_PER_RANGE", 2)
        locations = get_file_locations(
            simulate_listing_tasks(bucket.mounts(), "s3://bucket/in")
        )
    assert locations == sorted(
        f"s3://bucket/in/{name}" for name in names if name[-1] != "/"
    )


def test_reads_and_ingests_remote_directory_tree(spark, store, monkeypatch):
    monkeypatch.setattr(listing, "ENTRIES_PER_RANGE", 40)
    keys = [
        *(f"in/{n}.txt" for n in range(400)),
        *(f"in/{n}/_a b%.md" for n in range(90)),
    ]
    filesystems = Bucket(keys, page_size=25).mounts()
    root = "s3a://bucket"
    files_df = read_text_files(
        spark, f"{root}/in", relative_to=root, mounts=filesystems
    )
    assert sorted(files_df.select("filepath", "text").collect()) == sorted(
        zip(keys, keys)
    )
    result = ingest_files(
        store, [f"{root}/in/7", f"{root}/in/7.txt"], mounts=filesystems
    )
    assert result.files_processed == store.snapshot().embeddings.count() == 2
    with pytest.raises(FileNotFoundError, match="bucket/out"):
        read_text_files(spark, f"{root}/out", mounts=filesystems)


def test_webhdfs_pager_fetches_pages_lazily():
    names = ["a b", "a&b", "b", "c+", "d"]
    requests = []

    def fetch(url):
        requests.append(urlsplit(url))
        remaining = [
            name
            for name in names
            if [name] > parse_qs(requests[-1].query).get("startAfter", [])
        ]
        page = [
            {"pathSuffix": name, "type": "FILE", "length": 3} for name in remaining[:2]
        ]
        partial_listing = {"partialListing": {"FileStatuses": {"FileStatus": page}}}
        return json.dumps(
            {
                "DirectoryListing": partial_listing
                | {"remainingEntries": len(remaining[2:])}
            }
        )

    children = WebHdfsPager("http://node.invalid:9870/", fetch)("/in #1", "a b")
    assert next(children) == ("a&b", False, 3) and len(requests) == 1
    assert [child.key for child in children] == names[2:] and len(requests) == 2
    assert (
        requests[0].path == "/webhdfs/v1/in%20%231"
        and "op=LISTSTATUS_BATCH" in requests[0].query
    )


def test_large_local_directory_is_streamed_and_defers_size_lookups(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "ENTRIES_PER_RANGE", 100)
    names = [f"{'_.x'[n % 3]}{n}" for n in range(listing.ENTRIES_PER_PAGE + 500)]
    for name in names:
        (tmp_path / name).write_text(name)
    files_df = read_text_files(spark, tmp_path, relative_to=tmp_path).select(
        "filepath", "text"
    )
    assert sorted(files_df.collect()) == sorted(zip(names, names))

    input_batch = pa.record_batch({"location": [str(tmp_path)], "kind": [NAMED_PATH]})
    kind_counts = [
        Counter(page["kind"].to_pylist())
        for page in listing._list_entry_batches(FileSystemRegistry(), [input_batch])
    ]
    assert kind_counts == [
        {FILE: 100, FOUND_PATH: listing.ENTRIES_PER_PAGE - 100},
        {FOUND_PATH: 500},
    ]
