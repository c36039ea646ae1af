"""Tests for WARC I/O. Pages are synthetic, and some archives are deliberately corrupted."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import datetime, timezone
from itertools import accumulate

import pyarrow as pa
import pytest

from chunkwell.llm.warc import (
    GZIP_MAGIC,
    ArchiveReader,
    MalformedRecordError,
    archive_round_trip,
    compress_record,
    read_archives,
    write_archives,
)
from tests.llm.corpus import create_test_df, generate_text
from tests.support import group_rows, rows_of

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def compute_payload_digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def resource(block: bytes) -> bytes:
    return compress_record({"WARC-Type": "resource"}, block)


def stored(block: bytes) -> bytes:
    """Build a record at gzip level 0, so its block appears verbatim in the archive."""
    return gzip.compress(gzip.decompress(resource(block)), 0)


def find_record_offsets(content: bytes, split: int) -> list[int]:
    reader = ArchiveReader(pa.BufferReader(content))
    ranges = [
        (start, min(start + split, len(content)))
        for start in range(0, len(content), split)
    ]
    return [
        record.start for start, end in ranges for record in reader.records(start, end)
    ]


@pytest.mark.parametrize("split", [1, 2, 3, 97, 10**6])
def test_each_record_is_read_by_exactly_one_split_regardless_of_payload(split):
    members = [
        resource(b""),
        stored(GZIP_MAGIC * 9),
        stored(gzip.compress(b"no record")),
        stored(resource(b"inner") * 3),
        resource(random.Random(0).randbytes(20_000)),
        stored(resource(b"last")),
    ]
    assert find_record_offsets(b"".join(members), split) == [
        0,
        *accumulate(map(len, members[:-1])),
    ]


def test_skips_nested_archive_spanning_multiple_splits():
    outer_record = stored(resource(random.Random(0).randbytes(3000)) * 70)
    assert find_record_offsets(outer_record + resource(b""), 20_000) == [
        0,
        len(outer_record),
    ]


@pytest.mark.parametrize("split", [500, 90_000, 10**6])
def test_corrupt_archive_raises_malformed_record_error(split):
    member = resource(random.Random(0).randbytes(9000))
    for corrupt_archive in (
        member * 11 + b"\0" + member[1:] + member * 11,
        (member * 20)[:-3],
    ):
        with pytest.raises(MalformedRecordError):
            find_record_offsets(corrupt_archive, split)


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_round_trip_of_edge_case_pages(
    spark, no_broadcast, tmp_path, min_revisit_bytes
):
    html_bodies = ["<p>é\r\n\r\n</p>"] * 300 + [
        None,
        "",
        generate_text(1, 40_000),
        "WARC/1.1\r\n\r\n",
    ]
    pages = [
        {"page_id": n, "url": f"http://a.test/{n}", "html": html}
        for n, html in enumerate(html_bodies)
    ]
    pages += [pages[0], pages[299], pages[1] | {"page_id": None, "url": None}]
    pages[302]["url"] = "http://a.test/é b\r\nWARC-Type: x"
    folder = str(tmp_path / "a b%20")
    warc_date = datetime(2025, 7, 1, 12, tzinfo=timezone.utc)
    assert write_archives(
        create_test_df(spark, pages, PAGE_SCHEMA), folder, min_revisit_bytes, warc_date
    ) == len(pages)

    original_ids = {str(n): "299" for n in range(299)} | {None: "299"}
    original_ids |= {} if min_revisit_bytes else {"300": "301"}
    pages_by_id = group_rows(
        pages, lambda page: None if page["page_id"] is None else str(page["page_id"])
    )
    records = [
        r | dict(r["fields"])
        for r in rows_of(read_archives(spark, folder, split_bytes=9000))
    ]
    assert Counter(r.get("page-id") for r in records) == {
        n: len(p) for n, p in pages_by_id.items()
    }
    record_ids = {record.get("page-id"): record["warc-record-id"] for record in records}
    for record in records:
        html, original_id = pages_by_id[record.get("page-id")][0][
            "html"
        ], original_ids.get(record.get("page-id"))
        payload = (html or "").encode()
        assert (record["payload_bytes"], record["payload_digest"]) == (
            len(payload),
            compute_payload_digest(html),
        )
        assert record["record_type"] == ("revisit" if original_id else "response")
        assert record["payload"] == (b"" if original_id else payload)
        assert record.get("refers-to-page-id") == original_id
        assert record.get("warc-refers-to") == (original_id and record_ids[original_id])
        assert record["warc-date"] == "2025-07-01T12:00:00Z"
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: ") == len(pages)


def test_read_fails_on_digest_mismatch(spark, tmp_path):
    fields = {
        "WARC-Type": "resource",
        "WARC-Payload-Digest": f"sha1:{compute_payload_digest('a')}",
    }
    (tmp_path / "one.warc.gz").write_bytes(compress_record(fields, b"b"))
    with pytest.raises(Exception, match="does not match its digest"):
        read_archives(spark, str(tmp_path)).collect()


def test_handles_empty_input_and_rejects_non_empty_output_directory(spark, tmp_path):
    assert (
        write_archives(create_test_df(spark, [], PAGE_SCHEMA), str(tmp_path / "new"))
        == 0
    )
    assert rows_of(read_archives(spark, str(tmp_path / "new"))) == []
    with pytest.raises(FileExistsError):
        write_archives(create_test_df(spark, [], PAGE_SCHEMA), str(tmp_path))


def test_query_round_trips_sample_pages(spark, sample):
    expected = [
        (
            page["page_id"],
            len(page["html"].encode()),
            compute_payload_digest(page["html"]),
            "response",
            None,
        )
        for page in sample.pages
    ]
    assert sorted(archive_round_trip(spark, sample.path).collect()) == sorted(expected)
