"""Sharding by best-fit-decreasing bin packing, keeping each group of rows in one shard.

The best-fit bin for a group remains the best fit for further groups of the same size until it runs
out of space. Equal-sized groups can therefore be assigned in runs, and the packing is fully
determined by the histogram of group sizes.

Spark computes that histogram, and nothing else is collected to the driver. The distinct sizes sum
to at most the corpus size, so there are fewer than ``sqrt(2 * bytes)`` of them. The driver computes
the runs, and Spark joins each group to its run by its index among groups of the same size. The
result is identical to packing the groups one at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from chunkwell.llm.skew import skew_join, with_offsets
from chunkwell.session import new_scratch_path

Histogram = Sequence[tuple[int, int]]
Bin = tuple[int, int]

PARTS_PER_GROUP = 1 << 16
GROUPS_PER_BLOCK = 1 << 10
RUN_SCHEMA = pa.schema(
    {"size": pa.int64(), "first": pa.int64(), "last": pa.int64(), "shard": pa.int32()}
)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, co-locating identical texts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    return assign_shards(docs.withColumn("text_crc32", checksum), shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | str | None = None,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (a contiguous 0-based index per shard) to ``docs``.

    Pass either ``capacity`` in bytes to pack into few shards of that size, or ``shards`` to balance
    across at most that many. A document's size is its UTF-8 byte length plus one for a separator.
    Rows with the same ``group`` (by default, the same text) are assigned to the same shard.

    A group or text larger than the capacity gets its own shard. Null and empty texts have size 1
    and form one group; null group keys also form one group. Duplicate rows and rows with null ids
    each get their own slot. If there are too few groups, the trailing shards stay empty. Empty
    input produces an empty result.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    spark = docs.sparkSession
    scratch_dir = new_scratch_path(spark, "shards")

    # Salt each group into parts so that a large group is never processed by a single task.
    text = coalesce("text", lit(""))
    salted_docs = docs.select(
        struct("*").dropFields("size", "shard", "slot").alias("row"),
        (octet_length(text).cast("long") + 1).alias("size"),
        xxhash64(text if group is None else group).alias("group"),
        pmod(xxhash64("doc_id"), lit(PARTS_PER_GROUP)).alias("part"),
    )
    total_size = F.sum("size").alias("size")
    parts = salted_docs.groupBy("group", "part").agg(
        total_size, F.count("*").alias("members")
    )
    parts.write.parquet(f"{scratch_dir}/parts")
    parts = spark.read.parquet(f"{scratch_dir}/parts")
    parts.groupBy("group").agg(total_size, F.count("*").alias("parts")).write.parquet(
        f"{scratch_dir}/groups"
    )
    groups = spark.read.parquet(f"{scratch_dir}/groups")

    size_counts = groups.groupBy("size").count().toArrow()
    histogram = list(
        zip(size_counts["size"].to_pylist(), size_counts["count"].to_pylist())
    )
    runs = (
        pack_best_fit(histogram, capacity)
        if capacity
        else pack_evenly(histogram, shards)
    )

    # Split the runs into blocks to turn the group-to-run range join into a balanced equi-join.
    first = col("first")
    last = col("last")
    group_index = col("number")
    blocks = sequence(floor(first / GROUPS_PER_BLOCK), floor(last / GROUPS_PER_BLOCK))
    runs_df = spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(runs, pa.struct(RUN_SCHEMA)))
    )
    assigned_groups = (
        with_offsets(groups, "size", lit(1), "group", "number")
        .withColumn("block", floor(group_index / GROUPS_PER_BLOCK))
        .join(runs_df.withColumn("block", explode(blocks)), ["size", "block"])
        .where(group_index.between(first, last))
    )
    assigned_groups.select("group", "parts", "shard").write.parquet(
        f"{scratch_dir}/placed"
    )
    assigned_groups = spark.read.parquet(f"{scratch_dir}/placed")

    assigned_parts = skew_join(
        parts, assigned_groups, "group", "parts", by="part"
    ).select("shard", "members", struct("group", "part").alias("name"))
    part_offsets = with_offsets(
        assigned_parts, "shard", col("members"), "name", "first_slot"
    )
    rank_in_part = row_number().over(
        Window.partitionBy("group", "part").orderBy("row.doc_id")
    )
    return (
        salted_docs.join(
            part_offsets.select("name.*", "shard", "first_slot"), ["group", "part"]
        )
        .withColumn("slot", col("first_slot") + rank_in_part - 1)
        .select("row.*", "size", "shard", "slot")
    )


def write_shards(sharded_docs: DataFrame, folder: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, splitting large shards across tasks."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(folder)


class ShardRun(NamedTuple):
    """Assigns items ``first`` through ``last`` (inclusive) of a given ``size`` to one ``shard``."""

    size: int
    first: int
    last: int
    shard: int


def pack_best_fit(
    histogram: Histogram, capacity: int, max_bins: int | None = None
) -> list[ShardRun]:
    """Pack a histogram of ``(size, count)`` pairs into bins using best-fit decreasing.

    A new bin is opened only if an item fits in no existing bin. Ties go to the lowest bin index,
    and an item larger than ``capacity`` gets its own bin. Once ``max_bins`` are open, an item that
    fits nowhere goes to the bin with the most free space.
    """
    runs, tree, num_bins = [], None, 0
    for size, count in sorted(histogram, reverse=True):
        num_packed = 0
        while num_packed < count:
            required_space = (
                min(size, _max_free_space(tree)) if num_bins == max_bins else size
            )
            tree, best_fit = _pop_best_fit(tree, required_space)
            free_space, shard = best_fit or (capacity, num_bins)
            num_bins += best_fit is None
            run_length = min(max(free_space // size, 1), count - num_packed)
            runs.append(ShardRun(size, num_packed, num_packed + run_length - 1, shard))
            num_packed += run_length
            if max_bins or free_space > run_length * size:
                tree = _insert(tree, (free_space - run_length * size, shard))
    return runs


def pack_evenly(histogram: Histogram, num_bins: int) -> list[ShardRun]:
    """Pack items into at most ``num_bins`` bins, with the capacity chosen to balance the load."""
    return pack_best_fit(histogram, _even_bin_capacity(histogram, num_bins), num_bins)


def _even_bin_capacity(histogram: Histogram, num_bins: int) -> int:
    """Return the average load per bin, rounded up, after giving oversized items their own bins."""
    total = sum(size * count for size, count in histogram)
    for size, count in sorted(histogram, reverse=True):
        if size * num_bins <= total:
            break
        total = total - size * count
        num_bins = num_bins - count
    return max(-(-total // num_bins), 1)


class AvlTree(NamedTuple):
    """An AVL tree of open bins, keyed by (free space, bin index)."""

    bin: Bin
    left: AvlTree | None
    right: AvlTree | None
    height: int


def _insert(tree: AvlTree | None, new_bin: Bin) -> AvlTree:
    if tree is None:
        return _make_node(new_bin, None, None)
    if new_bin < tree.bin:
        return _rebalance(tree.bin, _insert(tree.left, new_bin), tree.right)
    return _rebalance(tree.bin, tree.left, _insert(tree.right, new_bin))


def _max_free_space(tree: AvlTree) -> int:
    return _max_free_space(tree.right) if tree.right else tree.bin[0]


def _pop_best_fit(tree: AvlTree | None, size: int) -> tuple[AvlTree | None, Bin | None]:
    """Remove the best-fit bin for ``size`` and return the new tree and that bin, if any."""
    if tree is None:
        return None, None
    if tree.bin[0] < size:
        right, best_fit = _pop_best_fit(tree.right, size)
        return _rebalance(tree.bin, tree.left, right), best_fit
    left, best_fit = _pop_best_fit(tree.left, size)
    if best_fit:
        return _rebalance(tree.bin, left, tree.right), best_fit
    right, successor = _pop_best_fit(tree.right, 0)
    return _rebalance(successor, left, right) if successor else left, tree.bin


def _rebalance(root: Bin, left: AvlTree | None, right: AvlTree | None) -> AvlTree:
    """Join two trees whose heights differ by at most two, rotating if they differ by two."""
    if _height(left) > _height(right) + 1:
        outer, inner = left.left, left.right
        if _height(outer) >= _height(inner):
            return _make_node(left.bin, outer, _make_node(root, inner, right))
        return _make_node(
            inner.bin,
            _make_node(left.bin, outer, inner.left),
            _make_node(root, inner.right, right),
        )
    if _height(right) > _height(left) + 1:
        inner, outer = right.left, right.right
        if _height(outer) >= _height(inner):
            return _make_node(right.bin, _make_node(root, left, inner), outer)
        return _make_node(
            inner.bin,
            _make_node(root, left, inner.left),
            _make_node(right.bin, inner.right, outer),
        )
    return _make_node(root, left, right)


def _make_node(root: Bin, left: AvlTree | None, right: AvlTree | None) -> AvlTree:
    return AvlTree(root, left, right, 1 + max(_height(left), _height(right)))


def _height(tree: AvlTree | None) -> int:
    return tree.height if tree else 0
