"""Write web pages to compressed WARC archives and read archives in parallel by byte range.

A gzip stream is not splittable, but an archive compresses each record separately. A task scans its
split for the gzip magic bytes, validates a candidate offset by decoding WARC headers from it, and
reads every record that starts within the split. Read parallelism thus scales with archive size.

Tasks access the files through Arrow's file systems: local, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    nullif,
    sequence,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chunkwell.llm.skew import skew_join
from chunkwell.session import new_scratch_path, scratch_folder
from chunkwell.sources.files import FileSystemRegistry
from chunkwell.sources.filesystem import HadoopPath

GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION = "WARC/1.1"
VERSION_PREFIX = b"WARC/"
BLANK_LINE = b"\r\n\r\n"
COMPRESSION_LEVEL = 4
READ_AHEAD_BYTES = 4 << 20
STEP_BYTES = 8 << 10
# Maximum size of a deflate stored (uncompressed) block before another block header is required.
STORED_BLOCK_BYTES = 65_535

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:blank"
MIN_SPLIT_BYTES = 256 << 10
MAX_SPLIT_BYTES = 64 << 20
SPLITS_PER_CORE = 4
BYTES_PER_BATCH = 4 << 20
RECORDS_PER_BATCH = 2048
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages in shared scratch storage, read them back and return record metadata."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    folder = new_scratch_path(spark, "archives")
    write_archives(pages, folder)
    return read_archives(spark, folder, payloads=False).select(
        col("fields")["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("fields")["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder; return the count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id``
    gets a response record and the rest get revisit records. The ``Page-ID`` and
    ``Refers-To-Page-ID`` fields hold the ids. Each task commits its archive by renaming it once
    complete, so a failed task leaves no visible records.

    Null html becomes an empty payload, long pages are not split, and a null URL becomes
    ``about:blank``. A null ``page_id`` is omitted from its record and sorts lowest. Exact
    duplicates of a response row are also written as responses. Other columns are ignored, and empty
    input produces no archives.
    """
    spark = pages.sparkSession
    target = HadoopPath(spark, folder)
    if target.exists():
        raise FileExistsError(folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_archive, folder=target.qualified(), date=date)

    hashed_pages = pages.select(
        struct(col("page_id").cast("long").alias("id"), "url").alias("page"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", unhex(sha2("payload", 256)))
    duplicates = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    with scratch_folder(spark) as scratch_dir:
        duplicates.write.parquet(f"{scratch_dir}/repeated")
        duplicates = spark.read.parquet(f"{scratch_dir}/repeated")
        (record_count,) = (
            skew_join(
                hashed_pages, duplicates, "digest", "copies", by="page", how="left"
            )
            .select("page", nullif("original", "page").alias("original"), "payload")
            .mapInArrow(write_partition, "records long")
            .agg(F.sum("records"))
            .first()
        )
    HadoopPath(spark, f"{folder}/_SUCCESS").write_bytes(b"")
    return record_count or 0


def read_archives(
    spark: SparkSession,
    path: str,
    split_bytes: int | None = None,
    payloads: bool = True,
) -> DataFrame:
    """Read the archives at ``path`` (a file, folder or glob pattern) into one row per record.

    Payload length and digest are computed from the payload bytes. A mismatch with the declared
    digest raises an error, as does a corrupt or truncated gzip member. Revisit records report the
    length and digest declared for the original. If ``payloads`` is False, all records are still
    read and validated, but the ``payload`` column is null.
    """
    files = spark.read.format("binaryFile").load(path)
    files = files.select("path", "length").where(col("length") > 0)
    total_bytes, num_files = files.agg(
        coalesce(F.sum("length"), lit(0)), count("*")
    ).first()
    target_splits = SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    split_bytes = split_bytes or min(
        max(total_bytes // target_splits, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES
    )
    splits = files.withColumn(
        "start", explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    ).select("path", "start", least(col("start") + split_bytes, "length").alias("end"))
    num_partitions = max(
        min(num_files + total_bytes // split_bytes, target_splits),
        total_bytes // MAX_SPLIT_BYTES,
        1,
    )
    return splits.repartition(num_partitions).mapInArrow(
        partial(_read_splits, payloads=payloads), from_arrow_schema(RECORD_SCHEMA)
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    members = (
        _build_gzip_member(row.as_py(), date)
        for batch in batches
        for row in batch.to_struct_array()
    )
    if (first_member := next(members, None)) is None:
        return
    fs, path = FileSystemRegistry().find(folder)
    fs.create_dir(path)
    temp_path = f"{path}/_{uuid.uuid4().hex}"
    record_count = 1
    with fs.open_output_stream(temp_path, None, BYTES_PER_BATCH) as stream:
        stream.write(first_member)
        for member in members:
            stream.write(member)
            record_count += 1
    fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz")
    yield pa.record_batch({"records": [record_count]})


def _build_gzip_member(row: dict, date: str) -> bytes:
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = format_head(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if not original:
        return compress_record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _encode_uri(original),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["id"],
    }
    return compress_record(fields | revisit_fields, http_headers)


def _encode_uri(page: dict) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters in the page URL."""
    return quote(page["url"] or UNKNOWN_URI, safe=string.punctuation)


def _record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic id so a revisit can reference an original written by another task."""
    name = f"{_encode_uri(page)} {page['id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _read_splits(
    batches: Iterator[pa.RecordBatch], payloads: bool
) -> Iterator[pa.RecordBatch]:
    mounts = FileSystemRegistry()
    rows = []
    batch_bytes = 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        for row in _read_split(mounts, **split):
            rows.append(row if payloads else row | {"payload": None})
            batch_bytes += len(row["payload"])
            if batch_bytes >= BYTES_PER_BATCH or len(rows) >= RECORDS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _read_split(
    mounts: FileSystemRegistry, path: str, start: int, end: int
) -> Iterator[dict]:
    fs, fs_path = mounts.find(path)
    with fs.open_input_file(fs_path) as file:
        try:
            for record in ArchiveReader(file).records(start, end):
                yield {"archive": path, **_record_to_row(record)}
        except MalformedRecordError as error:
            raise ValueError(f"{path}: {error}") from error


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = split_head(record.block) if is_http else ({}, record.block)
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    declared_digest = (
        declared_digest.upper()
        if algorithm.lower() == "sha1" and len(declared_digest) == 32
        else None
    )
    if fields["warc-type"] == "revisit":
        length = http_headers.get("content-length", "")
        size = int(length) if length.isdecimal() else None
        digest = declared_digest
    else:
        size = len(payload)
        digest = payload_digest(payload)
        if (
            declared_digest not in (None, digest)
            and "transfer-encoding" not in http_headers
        ):
            raise MalformedRecordError(
                f"the payload at byte {record.start} does not match its digest"
            )
    return {
        "offset": record.start,
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "fields": fields,
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


class MalformedRecordError(ValueError):
    """Raised when no complete, valid WARC record starts at the given byte offset."""


class Record(NamedTuple):
    """A WARC record in the byte range ``[start, end)``. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def format_head(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Format a WARC or HTTP header block, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def split_head(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its header fields and body."""
    header, _, body = message.partition(BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}, body


def compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    header = format_head(VERSION, {**fields, "Content-Length": len(block)})
    return gzip.compress(header + block + BLANK_LINE, COMPRESSION_LEVEL, mtime=0)


class ArchiveReader:
    """Reads byte ranges of a file that has one gzip member per record."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records that start in ``[start, end)``; the last may extend past ``end``.

        Also check that the next split will accept the following record. Corruption therefore always
        fails one of the two splits and is never silently skipped.
        """
        position = self._first_record(start, end) if start else 0
        if position is None:
            return
        while position < end:
            record = self._record_at(position)
            position = record.end
            yield record
        self._follow(position)

    def _first_record(self, start: int, end: int) -> int | None:
        for candidate in self._magic_positions(start, end):
            try:
                self._follow(candidate)
            except MalformedRecordError:
                continue
            return candidate
        return None

    def _magic_positions(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, end, STEP_BYTES):
            chunk = self._read(
                chunk_start, min(STEP_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1
            )
            match_offset = -1
            while (match_offset := chunk.find(GZIP_MAGIC, match_offset + 1)) >= 0:
                yield chunk_start + match_offset

    def _follow(self, position: int) -> None:
        """Validate a record boundary by decoding past one stored block's length, or to EOF.

        A payload may itself be an archive, whose gzip members deflate stores verbatim. Each looks
        like a valid record, but a consecutive sequence of them cannot extend past the stored block.
        """
        validation_end = min(position + STORED_BLOCK_BYTES + 1, self._size)
        while position < validation_end:
            position = self._record_at(position).end

    def _record_at(self, start: int) -> Record:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        content = bytearray()
        position = start
        while not decompressor.eof:
            compressed = self._read(position, STEP_BYTES)
            position += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error as error:
                raise MalformedRecordError(f"no gzip member at byte {start}") from error
            if not compressed or not VERSION_PREFIX.startswith(
                content[: len(VERSION_PREFIX)]
            ):
                raise MalformedRecordError(f"no whole record at byte {start}")
        fields, body = split_head(bytes(content))
        block = body.removesuffix(BLANK_LINE)
        if "warc-type" not in fields or fields.get("content-length") != str(len(block)):
            raise MalformedRecordError(
                f"the member at byte {start} is not exactly one record"
            )
        return Record(start, position - len(decompressor.unused_data), fields, block)

    def _read(self, position: int, length: int) -> bytes:
        length = min(length, self._size - position)
        if not 0 <= position - self._buffer_start <= len(self._buffer) - length:
            read_size = min(READ_AHEAD_BYTES, self._size - position)
            self._buffer, self._buffer_start = (
                self._file.read_at(read_size, position),
                position,
            )
        buffer_offset = position - self._buffer_start
        return self._buffer[buffer_offset : buffer_offset + length]
