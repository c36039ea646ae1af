"""Token alignment between two tokenizers, for transferring knowledge across vocabularies.

Both tokenizers encode the text with a leading space. Byte offsets where both end a token split the
two sequences into groups, and each A token is linked to every B token whose byte span it overlaps.
The count of an id pair is its document frequency: the number of documents in which it is linked.

Tasks operate on Arrow data. They flatten the id lists, compute token end offsets with a cumulative
sum per document, and hash-join the two sides on document and end offset. Each joined row ends one
link. ``Table.group_by`` aggregates the links into partial counts, which Spark then sums.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    shiftleft,
    shiftright,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from chunkwell.llm.texts import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    iter_text_slices,
    get_utf8_buffers,
)
from chunkwell.llm.tokenizer_pair import TokenizerPair
from chunkwell.session import new_scratch_path

# Texts are encoded one block at a time, and their tokens are aligned one slice at a time.
BLOCK_BYTES = 1 << 20
SLICE_TOKENS = 1 << 16
MAX_PENDING_PAIRS = 1 << 20
# Each broadcast pair takes 17 bytes.
MAX_BROADCAST_PAIRS = 1 << 21
PACK_SHIFT_BITS = 32
# Bit flag set on a link when a token of that side ends there.
TOKEN_END_FLAGS = {"a": 1, "b": 2}
SUMMARY_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

Batches = Iterable[pa.RecordBatch]
TokenWidths = tuple[pa.Array, pa.Array]


class Alignment(NamedTuple):
    """The result of aligning a corpus.

    Attributes:
        documents: ``doc_id``, ``SUMMARY_COLUMNS`` and ``groups``, formatted ``a1,a2|b1;a3|b2,b3``.
            ``n_best`` counts links with an ``is_best`` pair; ``count_sum`` sums all links' counts.
        pairs: ``id_a``, ``id_b``, their ``count``, and ``is_best``, which is true if the pair has
            the highest count for its A id. Tied pairs are all marked as best.
    """

    documents: DataFrame
    pairs: DataFrame


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document token alignment and link frequency statistics for two tokenizers."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    digest = when(col("n_a") > 0, sha2("groups", 256)).otherwise("")
    return align_tokens(docs).documents.select(
        "doc_id", *SUMMARY_COLUMNS, digest.alias("groups_sha256")
    )


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair | None = None) -> Alignment:
    """Align each text without truncation and count the linked pairs across the corpus.

    A text gets no tokens, zero counts and no groups if it is null or empty, or if either side's
    tokens do not reconstruct it. Every row is a document, even with a null or duplicate ``doc_id``.
    Other columns are ignored, regardless of their names. Empty input produces empty results.

    Texts are encoded once and written to shared storage. Pair counts are broadcast if there are at
    most ``MAX_BROADCAST_PAIRS``. Otherwise, each block of documents is cogrouped with its own pairs.
    """
    spark = docs.sparkSession
    tokenizers = tokenizers or TokenizerPair.from_folder()
    scratch_dir = new_scratch_path(spark, "alignment")
    id_type = tokenizers.open().id_type
    doc_id_field = f"doc_id {docs.select('doc_id').dtypes[0][1]}"

    texts = docs.select(
        "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
    )
    tokens_schema = f"{doc_id_field}, block long, a binary, b binary, ends binary"
    encode = partial(_encode_blocks, spark.sparkContext.broadcast(tokenizers))
    texts.mapInArrow(encode, tokens_schema).write.parquet(f"{scratch_dir}/tokens")
    tokens = spark.read.schema(tokens_schema).parquet(f"{scratch_dir}/tokens")

    id_a = shiftright("pair", PACK_SHIFT_BITS)
    counts = (
        tokens.mapInArrow(
            partial(_count_pairs_in_partition, id_type), "pair long, count long"
        )
        .groupBy("pair")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "is_best", col("count") == F.max("count").over(Window.partitionBy(id_a))
        )
    )
    counts.write.parquet(f"{scratch_dir}/counts")
    counts = spark.read.schema(counts.schema).parquet(f"{scratch_dir}/counts")

    summary_schema = ", ".join(
        [doc_id_field, *(f"{name} long" for name in SUMMARY_COLUMNS), "groups string"]
    )
    if counts.count() <= MAX_BROADCAST_PAIRS:
        counts_bc = spark.sparkContext.broadcast(counts.toArrow().sort_by("pair"))
        documents = tokens.mapInArrow(
            lambda rows: _summarize_documents(id_type, counts_bc.value, rows),
            summary_schema,
        )
    else:
        block_pairs = tokens.mapInArrow(
            partial(_iter_block_pairs, id_type), "block long, pair long"
        )
        counts_by_block = (
            block_pairs.distinct().join(counts.hint("merge"), "pair").groupBy("block")
        )
        blocks = tokens.groupBy("block").cogroup(counts_by_block)
        documents = blocks.applyInArrow(
            lambda rows, pairs: pa.Table.from_batches(
                _summarize_documents(id_type, pairs.sort_by("pair"), rows.to_batches())
            ),
            summary_schema,
        )
    id_b = col("pair") - shiftleft(id_a, PACK_SHIFT_BITS)
    pairs = counts.select(id_a.alias("id_a"), id_b.alias("id_b"), "count", "is_best")
    return Alignment(documents, pairs)


def parse_groups() -> Column:
    """Parse the ``groups`` column into an array of structs with id arrays ``a`` and ``b``."""

    def parse_ids(group: Column, side: int) -> Column:
        return split(substring_index(group, "|", side), ",").cast("array<int>")

    return transform(
        array_remove(split("groups", ";"), ""),
        lambda group: struct(
            parse_ids(group, 1).alias("a"), parse_ids(group, -1).alias("b")
        ),
    )


def compute_token_ends(ids: pa.ListArray, widths: pa.Array, side: str) -> pa.Table:
    """Return each token's join ``key`` (packed row index and end byte offset) and side flag."""
    flat_ids = pc.list_flatten(ids)
    row_indices = pc.list_parent_indices(ids)
    byte_offsets = pa.concat_arrays(
        [pa.array([0]), pc.cumulative_sum(widths.take(flat_ids))]
    )
    row_starts = byte_offsets.take(pc.subtract(ids.offsets, ids.offsets[0]))
    ends = pc.subtract(byte_offsets[1:], row_starts.take(row_indices))
    return pa.table(
        {
            "key": _pack_int64(row_indices, ends),
            side: np.full(len(flat_ids), TOKEN_END_FLAGS[side], np.uint8),
        }
    )


def join_token_ends(tokens: pa.RecordBatch, widths: TokenWidths) -> pa.BinaryArray:
    """Join ``a`` and ``b`` on token end offset and return each row's flags, one byte per link."""
    a, b = (
        compute_token_ends(tokens[side], width, side)
        for side, width in zip(TOKEN_END_FLAGS, widths)
    )
    ends = a.join(b, "key", join_type="full outer", use_threads=False).sort_by("key")
    flags = pc.bit_wise_or(ends["a"].fill_null(0), ends["b"].fill_null(0)).to_numpy()
    link_offsets = np.searchsorted(
        ends["key"].to_numpy(), np.arange(len(tokens) + 1) << PACK_SHIFT_BITS
    )
    return _as_binary(flags, link_offsets)


def build_links(tokens: pa.RecordBatch) -> pa.Table:
    """Return the ``row`` index and packed id ``pair`` of each link, in text order."""
    flags, link_offsets = get_utf8_buffers(tokens["ends"])
    ids = (
        pc.list_flatten(tokens[side]).take(_count_ended_tokens(flags, side)[:-1])
        for side in TOKEN_END_FLAGS
    )
    return pa.table(
        {"row": offsets_to_row_indices(link_offsets), "pair": _pack_int64(*ids)}
    )


def _count_ended_tokens(flags: np.ndarray, side: str) -> np.ndarray:
    """Return the number of ``side`` tokens that end before each link, followed by the total."""
    return lengths_to_offsets(flags & TOKEN_END_FLAGS[side] > 0)


def _pack_int64(high: pa.Array, low: pa.Array) -> pa.Array:
    return pc.add(pc.multiply(high.cast(pa.int64()), 1 << PACK_SHIFT_BITS), low)


def _as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """View numeric rows as binary, which Spark stores and transfers far more cheaply than arrays."""
    buffers = map(pa.py_buffer, [(offsets * values.itemsize).astype(np.int32), values])
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def _encode_blocks(tokenizers: Broadcast, batches: Batches) -> Batches:
    encoder = tokenizers.value.open()
    block_id = TaskContext.get().partitionId() << PACK_SHIFT_BITS
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_text_slices(batch["text"], BLOCK_BYTES):
            encoded = dict(
                zip(TOKEN_END_FLAGS, encoder.encode(texts)),
                doc_id=doc_ids[: len(texts)],
            )
            for tokens in _slice_by_token_count(pa.record_batch(encoded)):
                columns = {
                    "doc_id": tokens["doc_id"],
                    "block": np.full(len(tokens), block_id),
                }
                for side in TOKEN_END_FLAGS:
                    ids, offsets = from_list_array(tokens[side])
                    columns[side] = _as_binary(ids.astype(encoder.id_type), offsets)
                yield pa.record_batch(
                    columns | {"ends": join_token_ends(tokens, encoder.widths)}
                )
            doc_ids = doc_ids[len(texts) :]
            block_id = block_id + 1
    pa.default_memory_pool().release_unused()


def _read_slices(id_type: np.dtype, batches: Batches) -> Batches:
    """Yield slices of the stored tokens, with the binary ids converted back to lists."""
    for batch in batches:
        for side in TOKEN_END_FLAGS:
            content, offsets = get_utf8_buffers(batch[side])
            ids = to_list_array(content.view(id_type), offsets // id_type.itemsize)
            batch = batch.drop_columns(side).append_column(side, ids)
        yield from _slice_by_token_count(batch)


def _slice_by_token_count(tokens: pa.RecordBatch) -> Batches:
    """Group whole documents into slices of about ``SLICE_TOKENS``, so joins fit in the CPU cache."""
    slice_ids = pc.list_value_length(tokens["a"]).to_numpy().cumsum() // SLICE_TOKENS
    _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
    return map(tokens.slice, starts.tolist(), lengths.tolist())


def _drop_duplicates(rows: pa.Table) -> pa.Table:
    return rows.group_by(rows.column_names, use_threads=False).aggregate([])


def _count_pairs_in_partition(id_type: np.dtype, batches: Batches) -> Batches:
    """Yield partial document counts per pair, flushing early if too many pairs are buffered."""

    def merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
        by_pair = pa.concat_tables(partial_counts).group_by("pair", use_threads=False)
        return by_pair.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    pending: list[pa.Table] = []
    for tokens in _read_slices(id_type, batches):
        distinct_links = _drop_duplicates(build_links(tokens))
        slice_counts = distinct_links.group_by("pair", use_threads=False).aggregate(
            [("row", "count")]
        )
        pending.append(slice_counts.rename_columns({"row_count": "count"}))
        if sum(map(len, pending)) > MAX_PENDING_PAIRS:
            pending = [merge_counts(pending)]
            if 2 * len(pending[0]) > MAX_PENDING_PAIRS:
                yield from pending.pop().to_batches()
    if pending:
        yield from merge_counts(pending).to_batches()


def _iter_block_pairs(id_type: np.dtype, batches: Batches) -> Batches:
    for tokens in _read_slices(id_type, batches):
        links = build_links(tokens)
        block_ids = tokens["block"].take(links["row"])
        yield from _drop_duplicates(
            pa.table({"block": block_ids, "pair": links["pair"]})
        ).to_batches()


def _summarize_documents(
    id_type: np.dtype, counts: pa.Table, batches: Batches
) -> Batches:
    """Yield ``Alignment.documents`` rows, given the ``counts`` of their pairs sorted by pair."""
    sorted_pairs, pair_counts, is_best = (
        counts[name].to_numpy() for name in ("pair", "count", "is_best")
    )
    for tokens in _read_slices(id_type, batches):
        pairs = build_links(tokens)["pair"].combine_chunks().dictionary_encode()
        pair_indices = np.searchsorted(sorted_pairs, pairs.dictionary.to_numpy())[
            pairs.indices.to_numpy()
        ]
        groups = _format_groups(tokens)
        link_offsets = get_utf8_buffers(tokens["ends"])[1]
        columns = [
            tokens["doc_id"],
            *(
                pc.list_value_length(tokens[side]).cast(pa.int64())
                for side in TOKEN_END_FLAGS
            ),
            pc.list_value_length(groups).cast(pa.int64()),
            np.diff(link_offsets),
            row_sums(is_best[pair_indices], link_offsets),
            row_sums(pair_counts[pair_indices], link_offsets),
            pc.binary_join(groups, ";"),
        ]
        yield pa.record_batch(columns, ["doc_id", *SUMMARY_COLUMNS, "groups"])


def _format_groups(tokens: pa.RecordBatch) -> pa.ListArray:
    """Format each document's groups as strings like ``a1,a2|b1``."""
    flags, link_offsets = get_utf8_buffers(tokens["ends"])
    group_offsets = np.append(
        0, np.flatnonzero(flags == sum(TOKEN_END_FLAGS.values())) + 1
    )
    sides = []
    for side in TOKEN_END_FLAGS:
        id_strings = pc.list_flatten(tokens[side]).cast(pa.string())
        sides.append(
            pc.binary_join(
                to_list_array(
                    id_strings, _count_ended_tokens(flags, side)[group_offsets]
                ),
                ",",
            )
        )
    return to_list_array(
        pc.binary_join_element_wise(*sides, "|"),
        np.searchsorted(group_offsets, link_offsets),
    )
