"""Block-level sampling of data sources according to target mixture weights.

Each source's words are concatenated into a stream and split into fixed-length blocks. Every output
shard samples a slot count per source, a per-source permutation maps those slots to blocks, and a
join on the block index finds the documents in each block. Planning uses only ids and sizes; text
is shuffled only when requested.

A shard's slots are determined by the seed and the source sizes alone, so tasks compute their
shards independently and task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from chunkwell.llm.skew import with_offsets
from chunkwell.llm.texts import ranges, splitmix64
from chunkwell.session import new_scratch_path

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

MAX_SOURCES = 100_000
SLOTS_PER_TASK = 1 << 20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_WITH_SPACE_PATTERN = WORD_PATTERN + r"[\x20\x09-\x0D]*"
STREAM_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "stream": pa.int64(),
        "source_size": pa.int64(),
        "target": pa.float64(),
    }
)
FEISTEL_ROUNDS = 4
SLOT_SCHEMA = "shard long, slot long, stream long, epoch long, block long, words long"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size.

    Weights cycle through 5, 2 and 1 over the sorted sources, with at most two epochs per source.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(
        docs, repeating_weights(5, 2, 1), ratio=1.5, max_epochs=2
    ).usage()


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    ratio: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    shard_blocks: int = 256,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``ratio`` times the total word count, allocated by weight per ``source``.

    Each source meets its target to the nearest word, and no word is sampled more than
    ``max_epochs`` times. ``weights`` is a mapping from source to weight, or a callable that builds
    one from the sorted sources. More than ``MAX_SOURCES`` sources raise ``ValueError``. The result
    is deterministic for the same rows and seed.

    Null is treated as a regular source and sorts last. Sources without a weight and null or blank
    texts contribute nothing; long texts span multiple blocks. Duplicate rows and rows with null ids
    count as separate documents. Other columns pass through. Empty input produces an empty mix.
    """
    if min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError("max_epochs, block_words and shard_blocks must be positive")
    spark = docs.sparkSession
    scratch_dir = new_scratch_path(spark, "mix")
    doc_sizes = docs.select(
        _row_key(),
        col("source").cast("string").alias("origin"),
        zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long").alias("size"),
    )
    doc_sizes.write.parquet(f"{scratch_dir}/sizes")
    doc_sizes = spark.read.parquet(f"{scratch_dir}/sizes")

    # Assign one stream per source, with sources sorted by code point.
    size_by_source = dict(doc_sizes.groupBy("origin").sum("size").take(MAX_SOURCES + 1))
    if len(size_by_source) > MAX_SOURCES:
        raise ValueError(f"A mix can weigh at most {MAX_SOURCES:,} sources")
    sources = sorted(size_by_source, key=lambda source: (source is None, source))
    sizes = [size_by_source[source] for source in sources]
    weight_by_source = weights(sources) if callable(weights) else weights
    source_weights = [weight_by_source.get(source, 0) for source in sources]
    targets = compute_capped_targets(sizes, source_weights, ratio, max_epochs)
    streams = pa.table(
        [sources, range(len(sources)), sizes, targets], schema=STREAM_SCHEMA
    )

    stream_docs = doc_sizes.join(
        broadcast(spark.createDataFrame(streams)),
        col("origin").eqNullSafe(col("source")),
    )
    layout = with_offsets(
        stream_docs.drop("origin"), "stream", col("size"), "key", "offset"
    )
    layout.write.parquet(f"{scratch_dir}/layout")
    layout = spark.read.parquet(f"{scratch_dir}/layout")

    quotas = np.rint(targets).astype(np.int64)
    schedule = Schedule(
        np.array(sizes, np.int64), quotas, block_words, shard_blocks, seed
    )
    num_tasks = 1 + schedule.shards * shard_blocks // SLOTS_PER_TASK
    slots = spark.range(0, schedule.shards, 1, num_tasks).mapInArrow(
        schedule.slots, SLOT_SCHEMA
    )

    # The merge hint prevents a broadcast: Spark estimates the size of slots from the input range.
    offset, size = col("offset"), col("size")
    blocks = sequence(
        floor(offset / block_words), floor((offset + size - 1) / block_words)
    )
    start = greatest(col("block") * block_words - offset, lit(0))
    end = least(col("block") * block_words + col("words") - offset, size)
    pieces = (
        layout.where(size > 0)
        .select(
            "key", "source", "stream", "offset", "size", explode(blocks).alias("block")
        )
        .join(slots.hint("merge"), ["stream", "block"])
        .where(end > start)
        .withColumns({"start": start, "length": end - start})
    )
    return MixPlan(docs, layout, pieces)


def repeating_weights(*pattern: float) -> Weights:
    """Return a callable that assigns weights to the sorted sources by cycling ``pattern``."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing ``docs``.

    ``layout`` holds each document's ``stream`` and its ``offset`` within it. ``pieces`` has one row
    per document per slot, with the ``start`` and ``length`` of the sampled word range.
    """

    docs: DataFrame
    layout: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return the number of words sampled from each input row.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        """
        sampled_counts = self.pieces.groupBy("stream", "offset").agg(
            F.sum("length").alias("taken")
        )
        return (
            self.layout.where(col("size") > 0)
            .join(sampled_counts, ["stream", "offset"], "left")
            .unionByName(self.layout.where(col("size") == 0), allowMissingColumns=True)
            .select("key.doc_id", "size", "source_size", "target", "taken", "source")
            .fillna(0, "taken")
        )

    def placement(self) -> DataFrame:
        """Return the sampled order without text, as one row per document per shard slot.

        Each row places ``n_words`` words of ``doc_id``, starting from ``first_word``, at
        ``position`` in the block. Both are zero-based word offsets. ``epoch`` identifies the pass
        over the ``source``.
        """
        block_window = Window.partitionBy("stream", "block", "epoch")
        stream_offset = col("offset") + col("start")
        return self.pieces.select(
            "shard",
            "slot",
            (stream_offset - F.min(stream_offset).over(block_window)).alias("position"),
            "source",
            "epoch",
            "key.doc_id",
            col("start").alias("first_word"),
            col("length").alias("n_words"),
        )

    def documents(self, placed: bool = False) -> DataFrame:
        """Return each input row once per contiguous span of words sampled from it in an epoch.

        Fully sampled documents keep their text unchanged; others get a substring of the original.
        If ``placed`` is true, also include the ``epoch`` and the starting ``shard`` and ``slot``.
        """
        ends = transform("pieces", lambda piece: piece["start"] + piece["length"])
        span_starts = F.filter(
            "pieces", lambda piece, i: ~piece["start"].eqNullSafe(get("ends", i - 1))
        )
        spans = zip_with(
            span_starts,
            array_except("ends", "pieces.start"),
            lambda piece, end: piece.withField("length", end - piece["start"]),
        )
        is_full_doc = col("taken") == col("size")
        full_doc = col("pieces")[0].dropFields("start", "length")
        full_doc = full_doc.withField("text", col("row.text"))
        row = col("row")
        for name in ("text", "epoch", "shard", "slot") if placed else ("text",):
            row = row.withField(name, col(name))
        return (
            self._with_texts("epoch")
            .withColumn("ends", ends)
            .withColumn("pieces", spans)
            .select(
                "*",
                inline(
                    when(is_full_doc, array(full_doc)).otherwise(_extract_piece_texts())
                ),
            )
            .select(row.alias("row"))
            .select("row.*")
        )

    def blocks(self) -> DataFrame:
        """Return ``shard``, ``slot``, ``source``, ``doc_ids`` and ``texts`` for each slot."""
        sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "text")))
        return (
            self._with_texts()
            .select(
                "offset", "row.doc_id", "row.source", inline(_extract_piece_texts())
            )
            .groupBy("shard", "slot", "source")
            .agg(
                sorted_pieces["doc_id"].alias("doc_ids"),
                sorted_pieces["text"].alias("texts"),
            )
        )

    def _with_texts(self, *group_cols: str) -> DataFrame:
        """Group ``pieces`` by document, then join its input ``row`` so text is fetched once."""
        piece = struct("start", "length", "shard", "slot")
        doc_pieces = self.pieces.groupBy(
            "stream", "offset", "key", "size", *group_cols
        ).agg(
            F.sum("length").alias("taken"),
            sort_array(collect_list(piece)).alias("pieces"),
        )
        keyed_docs = self.docs.select(struct("*").alias("row"), _row_key())
        if not self.layout.groupBy("key").count().where(col("count") > 1).isEmpty():
            keyed_docs = keyed_docs.dropDuplicates(["key"])
        return keyed_docs.join(doc_pieces, "key")


def _row_key() -> Column:
    """Build a join ``key`` that distinguishes documents with a null or duplicate ``doc_id``."""
    content_hash = xxhash64(col("text").isNull(), "source", "text")
    return struct("doc_id", content_hash.alias("content")).alias("key")


def _extract_piece_texts() -> Column:
    """Return each piece's ``shard``, ``slot`` and ``text``, tokenizing the document only once."""

    def slice_pieces(words: Column) -> Column:
        def add_text(piece: Column) -> Column:
            text = array_join(F.slice(words, piece["start"] + 1, piece["length"]), "")
            return piece.dropFields("start", "length").withField("text", text)

        return transform("pieces", add_text)

    return transform(
        array(regexp_extract_all("row.text", lit(WORD_WITH_SPACE_PATTERN), 0)),
        slice_pieces,
    )[0]


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], ratio: float, max_epochs: int
) -> list[float]:
    """Allocate ``ratio`` times the total word count by weight, capped at ``max_epochs`` per source.

    Any excess is redistributed to the other sources by weight. A weight of 0 gets a target of 0.
    """
    if ratio < 0 or any(weight < 0 for weight in weights):
        raise ValueError("The ratio and the weights must not be negative")
    exact_weights = [Fraction(weight) for weight in weights]
    words_left = Fraction(ratio) * sum(sizes)
    weight_left = sum(exact_weights)
    targets = [0.0] * len(sizes)
    nonzero_indexes = [index for index, weight in enumerate(exact_weights) if weight]
    for index in sorted(
        nonzero_indexes, key=lambda index: sizes[index] / exact_weights[index]
    ):
        target = min(
            words_left * exact_weights[index] / weight_left, max_epochs * sizes[index]
        )
        targets[index] = float(target)
        words_left = words_left - target
        weight_left = weight_left - exact_weights[index]
    return targets


@dataclass(frozen=True)
class Schedule:
    """A schedule that samples exactly ``quotas[i]`` words from stream ``i`` of length ``sizes[i]``.

    Each epoch (one pass over a stream) reads the full blocks in a new random order, followed by
    the trailing partial block. The last sampled block is truncated to meet the quota.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def draws(self) -> np.ndarray:
        """The total number of slots allocated to each stream."""
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * self._blocks_for(self.sizes) + self._blocks_for(remainder)

    @property
    def shards(self) -> int:
        return -(-int(self.draws.sum()) // self.shard_blocks)

    def counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-stream slot counts for all preceding shards combined and for this shard.

        Shard counts are independent multinomial samples conditioned on summing to the quotas, so
        the first half of the shards holds a uniform random subset of all slots. This allows
        bisection: sample the split between the halves, then repeat on the half containing ``shard``.
        """
        low = 0
        high = self.shards
        range_counts = self.draws
        offsets = np.zeros_like(range_counts)
        while high - low > 1:
            mid = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = _sample_slot_counts(
                rng, (mid - low) * self.shard_blocks, range_counts
            )
            if shard < mid:
                high, range_counts = mid, left_counts
            else:
                low = mid
                range_counts = range_counts - left_counts
                offsets = offsets + left_counts
        return offsets, range_counts

    def slots(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a ``SLOT_SCHEMA`` batch for each shard number in the ``id`` column."""
        for batch in batches:
            yield from map(self._slots_of, batch["id"].to_pylist())

    def _slots_of(self, shard: int) -> pa.RecordBatch:
        offsets, counts = self.counts(shard)
        streams = np.repeat(np.arange(len(counts)), counts)
        sizes = self.sizes[streams]
        epochs, blocks = np.divmod(ranges(offsets, counts), self._blocks_for(sizes))
        epoch_quotas = np.minimum(self.quotas[streams] - epochs * sizes, sizes)
        words_left = epoch_quotas - blocks * self.block_words

        num_full_blocks = sizes // self.block_words
        is_full = blocks < num_full_blocks
        keys = splitmix64(splitmix64(streams) + np.uint64(self.seed)) + epochs.astype(
            np.uint64
        )
        blocks[is_full] = permute(
            blocks[is_full], num_full_blocks[is_full], keys[is_full]
        )
        rng = np.random.default_rng([self.seed, shard, shard + 1])
        return pa.record_batch(
            {
                "shard": np.full(len(streams), shard),
                "slot": rng.permutation(len(streams)),
                "stream": streams,
                "epoch": epochs,
                "block": blocks,
                "words": np.minimum(words_left, self.block_words),
            }
        )

    def _blocks_for(self, word_counts: np.ndarray) -> np.ndarray:
        return -(-word_counts // self.block_words)


def _sample_slot_counts(
    rng: np.random.Generator, slots: int, available: np.ndarray
) -> np.ndarray:
    """Uniformly sample ``slots`` of the ``available`` slots and return the count per stream.

    Independent binomial draws give a uniform subset of roughly the requested size, and further
    draws correct the difference. Unlike NumPy's hypergeometric sampler, this has no size limit.
    """
    counts = np.zeros_like(available)
    while delta := slots - counts.sum():
        pool = available - counts if delta > 0 else counts
        counts = counts + np.sign(delta) * rng.binomial(pool, abs(delta) / pool.sum())
    return counts


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` given by its key.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values.
    """
    half_bits = np.maximum((np.frexp(sizes - 1)[1] + 1) // 2, 1).astype(np.uint64)
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        key = keys[pending]
        for _ in range(FEISTEL_ROUNDS):
            key = splitmix64(key)
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        values[pending] = (left << bits) | right
        pending = pending[values[pending].astype(np.int64) >= sizes[pending]]
    return values.astype(np.int64)
