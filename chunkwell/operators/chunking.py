"""Split documents into numbered chunks and build each chunk's JSON metadata.

Chunking has three steps:

1. Split: split on the separator and pack whole segments into chunks of at most ``chunk_size``, each
   overlapping the previous one by up to ``chunk_overlap``. Oversized segments are kept intact.
2. Merge: while a chunk is shorter than ``chunk_size - merge_slack``, append the next one to it.
3. Number: index chunks from 0 and assign running offsets.

Each boundary depends on the previous one, so a document is chunked in a single linear pass and
Spark processes documents in parallel. No shuffle is needed.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    map_filter,
    nullif,
    replace,
    rpad,
    struct,
    substr,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from chunkwell.defaults import MERGE_TOLERANCE, SEPARATOR
from chunkwell.expressions import json_type, with_parsed_json
from chunkwell.matrices import text_slices

CHUNK_COLUMNS = {
    "chunk_index": IntegerType(),
    "chunk_text": StringType(),
    "start_char": IntegerType(),
    "end_char": IntegerType(),
    "n_merged": IntegerType(),
    "source_start": IntegerType(),
    "source_end": IntegerType(),
    "verbatim": BooleanType(),
}
STORED_COLUMNS = ("chunk_index", "chunk_text", "start_char", "end_char")
INPUT_COLUMNS = ("text", "chunk_size", "chunk_overlap")
CHUNKS_PER_BATCH = 4096
# How much text a task materializes as Python strings at a time.
BYTES_PER_SLICE = 1 << 20

# Metadata keys set on every chunk. They override user-supplied keys of the same name.
PROVENANCE_KEYS = (
    "source",
    "filename",
    "filepath",
    "chunk_size",
    "chunk_overlap",
    "added_at",
)
POSITION_KEYS = ("chunk_index", "start_char", "end_char")


class Span(NamedTuple):
    """A piece of text with its start and end offsets in the source document."""

    text: str
    start: int
    end: int


@dataclass(frozen=True)
class Chunker:
    """Chunking settings shared by all documents; size and overlap are per-document columns.

    Set ``merge_slack`` to None to disable merging. The default ``glue`` is empty, so merging
    concatenates the last word of one chunk directly with the first word of the next.
    """

    separator: str = SEPARATOR
    merge_slack: int | None = MERGE_TOLERANCE
    glue: str = ""

    def __post_init__(self) -> None:
        if not self.separator:
            raise ValueError("The separator must not be empty")

    def cut(self, text: str, size: int, overlap: int) -> Iterator[tuple]:
        """Yield one tuple per chunk, with fields in ``CHUNK_COLUMNS`` order."""
        validate_chunk_settings(size, overlap)
        min_size = 0 if self.merge_slack is None else size - self.merge_slack
        offset = 0
        for index, spans in enumerate(
            self._merge(self._split(text, size, overlap), min_size)
        ):
            chunk = self.glue.join([span.text for span in spans])
            start, end = spans[0].start, spans[-1].end
            is_verbatim = end - start == len(chunk) and text.startswith(chunk, start)
            yield index, chunk, offset, offset + len(chunk), len(
                spans
            ), start, end, is_verbatim
            offset += len(chunk) + 1 - overlap

    def _split(self, text: str, size: int, overlap: int) -> Iterator[Span]:
        """Find each chunk's range of segments by binary search over their cumulative lengths."""
        sep_len = len(self.separator)
        splits = text.split(self.separator)
        split_starts = accumulate((len(split) + sep_len for split in splits), initial=0)
        source_starts = [start for start, split in zip(split_starts, splits) if split]
        segments = [split for split in splits if split]
        offsets = list(
            accumulate((len(segment) + sep_len for segment in segments), initial=0)
        )

        def to_source_offset(position: int) -> int:
            index = bisect_right(offsets, position) - 1
            return source_starts[index] + position - offsets[index]

        first = stop = 0
        while stop < len(segments):
            min_offset = (
                max(offsets[stop] - overlap, offsets[stop + 1] - size) - sep_len
            )
            first = bisect_left(offsets, min_offset, first, stop)
            stop = max(
                bisect_right(offsets, offsets[first] + size + sep_len) - 1, stop + 1
            )
            joined = self.separator.join(segments[first:stop]).rstrip()
            if chunk := joined.lstrip():
                end = offsets[first] + len(joined)
                yield Span(
                    chunk,
                    to_source_offset(end - len(chunk)),
                    to_source_offset(end - 1) + 1,
                )

    def _merge(self, spans: Iterable[Span], min_size: int) -> Iterator[list[Span]]:
        """Group consecutive spans until they reach ``min_size``. The last group may be shorter."""
        group, length = [], 0
        for span in spans:
            length += len(span.text) + (len(self.glue) if group else 0)
            group.append(span)
            if length >= min_size:
                yield group
                group, length = [], 0
        if group:
            yield group


DEFAULT_CHUNKER = Chunker()


def validate_chunk_settings(size: int, overlap: int) -> None:
    """Raise ``ValueError`` unless ``size >= 1`` and ``0 <= overlap <= size``."""
    if size < 1 or not 0 <= overlap <= size:
        raise ValueError(
            f"Need a chunk size of at least 1 and an overlap from 0 to it, not {size} and {overlap}"
        )


def chunk_documents(
    documents: DataFrame,
    passthrough_columns: Sequence[str],
    columns: Sequence[str] = STORED_COLUMNS,
    chunker: Chunker = DEFAULT_CHUNKER,
    outer: bool = False,
) -> DataFrame:
    """Split each ``text`` into one row per chunk, using its ``chunk_size`` and ``chunk_overlap``.

    Null or blank text produces no rows, or one row with null chunk columns if ``outer`` is set.
    ``passthrough_columns`` are copied from the input to each chunk, and ``columns`` selects from:

    * ``chunk_index`` and ``chunk_text``.
    * ``start_char``, ``end_char``: the running offsets persisted in the store. They ignore dropped
      separators, assume the full overlap and can be negative, so they are not true positions.
    * ``source_start``, ``source_end``: the true positions in the text. ``verbatim`` indicates
      whether that substring equals the chunk.
    * ``n_merged``: the number of split chunks merged into this one.
    """
    fields = [documents.schema[name] for name in passthrough_columns]
    schema = StructType(
        fields + [StructField(name, CHUNK_COLUMNS[name]) for name in columns]
    )
    arrow_types = {name: to_arrow_type(CHUNK_COLUMNS[name]) for name in columns}
    fallback_chunks = [(None,) * len(CHUNK_COLUMNS)] if outer else []

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[part]
            for batch in batches
            for part in text_slices(batch["text"], BYTES_PER_SLICE)
        )
        for batch in slices:
            inputs = enumerate(
                zip(*(batch[name].to_pylist() for name in INPUT_COLUMNS))
            )
            chunks = (
                (row_index, *chunk)
                for row_index, (text, size, overlap) in inputs
                for chunk in list(chunker.cut(text or "", size, overlap))
                or fallback_chunks
            )
            while block := list(islice(chunks, CHUNKS_PER_BATCH)):
                values = dict(zip(("row", *CHUNK_COLUMNS), zip(*block)))
                row_indices = pa.array(values["row"])
                yield pa.record_batch(
                    {
                        name: batch[name].take(row_indices)
                        for name in passthrough_columns
                    }
                    | {
                        name: pa.array(values[name], dtype)
                        for name, dtype in arrow_types.items()
                    }
                )

    required_columns = dict.fromkeys([*passthrough_columns, *INPUT_COLUMNS])
    return documents.select(*required_columns).mapInArrow(chunk_batches, schema)


def chunk_with_metadata(
    files: DataFrame,
    passthrough_columns: Sequence[str],
    chunker: Chunker = DEFAULT_CHUNKER,
    outer: bool = False,
) -> DataFrame:
    """Chunk files and build each chunk's ``metadata`` from user, provenance and position keys.

    ``files`` has ``filepath``, ``text``, ``chunk_size``, ``chunk_overlap``, ``added_at`` and the
    user-supplied ``metadata``, which is ignored unless it is a JSON object. JSON is parsed once per
    file; each chunk's position is added by string concatenation.
    """

    def merge_json(left: Column, right: Column) -> Column:
        """Merge two non-empty JSON objects with disjoint keys."""
        return concat(F.left(left, F.length(left) - 1), lit(","), substr(right, lit(2)))

    # ISO 8601 with microseconds (omitted on a whole second), regardless of session time zone.
    iso = replace(col("added_at").cast("string"), lit(" "), lit("T"))
    provenance = to_json(
        struct(
            col("filepath").alias("source"),
            substring_index("filepath", "/", -1).alias("filename"),
            "filepath",
            "chunk_size",
            "chunk_overlap",
            when(iso.contains("."), rpad(iso, 26, "0"))
            .otherwise(iso)
            .alias("added_at"),
        )
    )
    metadata = col("parsed").try_cast("map<string, variant>")
    user_json = to_json(
        map_filter(metadata, lambda key, _: ~key.isin(*PROVENANCE_KEYS, *POSITION_KEYS))
    )
    tags = coalesce(merge_json(nullif(user_json, lit("{}")), provenance), provenance)
    tagged_files = with_parsed_json(files).withColumn("tags", tags)
    return (
        chunk_documents(
            tagged_files, [*passthrough_columns, "tags"], chunker=chunker, outer=outer
        )
        .withColumn(
            "metadata", merge_json(col("tags"), to_json(struct(*POSITION_KEYS)))
        )
        .drop("tags")
    )


def explode_metadata(df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Explode ``metadata`` into one row per top-level key. Only JSON objects produce rows.

    Each row has ``meta_key``, ``value_type`` and ``json_value``. Depending on its type, the value
    is also returned as ``text_value`` (strings and booleans) or ``number_value``.
    """
    metadata = col("parsed").try_cast("map<string, variant>")
    value = col("value")
    value_type = col("value_type")
    return (
        with_parsed_json(df)
        .select(*passthrough_columns, explode(metadata).alias("meta_key", "value"))
        .withColumn("value_type", json_type(value))
        .select(
            *passthrough_columns,
            "meta_key",
            "value_type",
            when(value_type.isin("string", "boolean"), value.cast("string")).alias(
                "text_value"
            ),
            when(value_type == "number", value.try_cast("double")).alias(
                "number_value"
            ),
            to_json(value).alias("json_value"),
        )
    )
