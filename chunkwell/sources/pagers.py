"""Paginated listing of remote directories, starting after any key.

A pager is a picklable callable that takes a directory path and a start key. It yields the entries
after that key in key order, fetching each page lazily once the previous one is consumed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from importlib import import_module
from importlib.util import find_spec
from typing import Any, NamedTuple
from urllib.parse import quote, urlencode
from urllib.request import urlopen

TIMEOUT_SECONDS = 60


class DirectoryEntry(NamedTuple):
    """A directory entry. ``key`` is its name, with a trailing slash if the store sorts by one."""

    key: str
    is_folder: bool
    size: int | None


Pager = Callable[[str, str], Iterator[DirectoryEntry]]


def default_pagers() -> dict[str, Pager]:
    """Return the pagers that need no configuration: S3, if ``boto3`` is installed."""
    return {"s3": S3Pager()} if find_spec("boto3") else {}


def _create_s3_client() -> Any:
    return import_module("boto3").client("s3")


def _fetch(url: str) -> bytes:
    with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
        return response.read()


@dataclass
class S3Pager:
    """Pager for S3 and compatible object stores, using ``ListObjectsV2``.

    ``connect`` creates the client once per task. Paths start with the bucket name.
    """

    connect: Callable[[], Any] = _create_s3_client

    def __call__(self, path: str, after: str) -> Iterator[DirectoryEntry]:
        bucket, _, prefix = f"{path.strip('/')}/".partition("/")
        list_params = {"Bucket": bucket, "Prefix": prefix, "Delimiter": "/"}
        page_params = {"StartAfter": prefix + after} if after else {}
        while page_params is not None:
            page = self._client.list_objects_v2(**list_params, **page_params)
            files = (
                (item["Key"], False, item["Size"]) for item in page.get("Contents", [])
            )
            folders = (
                (item["Prefix"], True, None) for item in page.get("CommonPrefixes", [])
            )
            for key, is_folder, size in sorted([*files, *folders]):
                # Skip the directory's own marker object, whose relative name is empty.
                if key[len(prefix) :].strip("/"):
                    yield DirectoryEntry(key[len(prefix) :], is_folder, size)
            token = page.get("NextContinuationToken")
            page_params = {"ContinuationToken": token} if token else None

    @cached_property
    def _client(self) -> Any:
        return self.connect()


@dataclass
class WebHdfsPager:
    """Pager for WebHDFS, using ``LISTSTATUS_BATCH`` on a NameNode such as ``http://namenode:9870``.

    ``fetch`` returns the response body for a URL; pass a custom function to add authentication.
    """

    address: str
    fetch: Callable[[str], bytes] = _fetch

    def __call__(self, path: str, after: str) -> Iterator[DirectoryEntry]:
        remaining = True
        while remaining:
            query = urlencode({"op": "LISTSTATUS_BATCH", "startAfter": after})
            body = self.fetch(
                f"{self.address.rstrip('/')}/webhdfs/v1{quote(path)}?{query}"
            )
            page = json.loads(body)["DirectoryListing"]
            for status in page["partialListing"]["FileStatuses"]["FileStatus"]:
                after = status["pathSuffix"]
                yield DirectoryEntry(
                    after, status["type"] == "DIRECTORY", status["length"]
                )
            remaining = page["remainingEntries"]
