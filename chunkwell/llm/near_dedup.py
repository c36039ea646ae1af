"""Near-duplicate detection with bottom-k MinHash sketches.

Each document is represented by its set of word shingles after ASCII lowercasing; a text shorter
than the shingle width forms a single shingle. One hash function maps shingles to 64 bits, and the
sketch keeps the k smallest hashes. Documents with identical sets collapse into one graph node. An
inverted index on sketch values generates candidates, the sketch of their union estimates their
similarity, and each edge is verified against the full sets.

The pairs in a posting list are never materialized:

1. Prefix filtering. Two sketches that pass the estimate share many values, so a node can be
   dropped from its longest posting lists without losing a match. Boilerplate lines and passages
   therefore generate few candidates.
2. Pivot comparison. Each node is assigned a pivot (the ``home`` column): the most representative
   node in its longest remaining posting list. A pivot's nodes are hash-partitioned into tiles of
   bounded size, the pivot is replicated to each, and tasks compare nodes within a tile. This
   connects any number of near-duplicates of one text in linear time.
3. Block comparison. A posting list is unresolved if it has nodes that are not connected and did
   not share a tile. Counting shingles over their full sets prunes nodes with too many exclusive
   shingles. Each remaining node is assigned to one block and compared against the blocks it shares
   a posting list with, so each pair is considered once.

Every tile is first filtered using sketches: by set size, by the number of shared values, and by how
many of those fall within the union's sketch. A text is shuffled to a tile only if it has a
candidate there that passes all three filters.

Only the last step is superlinear, and only in the sketches of texts that share passages with very
many others. Posting lists are never truncated.

Null or blank texts have an empty set and match nothing; long texts are shingled in full. Duplicate
rows are treated as identical documents. A component's id is null only if every member's ``doc_id``
is null. Other columns are ignored, regardless of name. Empty input produces no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import accumulate, count, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from chunkwell.llm.skew import skew_join
from chunkwell.llm.texts import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    map_texts,
    ranges,
    row_sums,
    splitmix64,
    iter_text_slices,
    split_words,
    get_utf8_buffers,
)
from chunkwell.operators.joins import salted_join
from chunkwell.session import new_scratch_path, scratch_folder, written

SKETCH_SCHEMA = "struct<size: long, fingerprint: binary, sketch: array<long>>"
TEXTS_PER_BLOCK = 512
# Texts with more shingles than this count proportionally more toward a block's capacity.
SHINGLES_PER_TEXT = 1024
# Keys are fixed-width. Broadcasting up to this many is worthwhile to avoid shuffling full texts.
MAX_BROADCAST_KEYS = 1 << 19
LINKS_PER_BATCH = 4096
SHINGLES_PER_BUCKET = 1 << 21
MERGE_BATCH_BYTES = 4 << 20
MULTIPLE_OWNERS = -1
# A node's assignment to a tile. Connected nodes share a `label`, rows are processed in ascending
# `turn` order, and two nodes are compared if their `side` values sum to 0.
TILE_ASSIGNMENT_COLUMNS = ["tile", "node", "label", "turn", "side"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at
    least ``threshold``. A sketch holds the ``sketch_size`` smallest hashes of a set.
    ``miss_chance`` is the false negative probability of the sketch filter for a pair exactly at
    the threshold; it drops sharply for more similar pairs.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be in (0, 1] and shingles must have words"
            )
        if not self.least_estimate:
            raise ValueError(
                "The sketch is too small for this threshold and chance of a miss"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding cannot reject a pair exactly at it."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    @cached_property
    def least_estimate(self) -> float:
        """The estimate cutoff that rejects a true match with probability at most ``miss_chance``."""
        k, p = self.sketch_size, self.threshold
        binomial_pmf = (
            math.comb(k, hits) * p**hits * (1 - p) ** (k - hits)
            for hits in range(k + 1)
        )
        return sum(tail <= self.miss_chance for tail in accumulate(binomial_pmf)) / k


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to components using a Jaccard threshold of 0.75 on five-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mark_near_duplicates(docs)


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and rows with that id are kept.
    ``block_texts`` limits how many texts a task compares at once and does not affect the result.
    """
    return _find_canonical_rows(docs, similarity, block_texts).select(
        col("key.doc_id").alias("doc_id"),
        col("size").alias("n_shingles"),
        col("winner.doc_id").alias("component_id"),
        col("key.doc_id").eqNullSafe(col("winner.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Keep exactly one row per component, with all its columns. Duplicate rows collapse to one."""
    marked = _find_canonical_rows(docs, similarity, block_texts)
    keyed_docs = docs.select(struct("*").alias("row"), _row_key())
    if not marked.groupBy("key").count().where(col("count") > 1).isEmpty():
        keyed_docs = keyed_docs.dropDuplicates(["key"])
    duplicate_keys = marked.where(col("key") != col("winner")).select("key")
    if duplicate_keys.count() <= MAX_BROADCAST_KEYS:
        duplicate_keys = broadcast(duplicate_keys)
    return keyed_docs.join(duplicate_keys, "key", "left_anti").select("row.*")


def _row_key() -> Column:
    """Build a join ``key`` that distinguishes documents with a null or duplicate ``doc_id``."""
    content_hash = xxhash64(col("text").isNull(), "text")
    return struct("doc_id", content_hash.alias("content")).alias("key")


def _find_canonical_rows(
    docs: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return each row's ``key`` and ``size``, and its component's canonical key as ``winner``.

    Each step is materialized to shared storage, so losing an executor reruns only its tasks.
    """
    spark = docs.sparkSession
    output_path = new_scratch_path(spark, "near-duplicates")
    with scratch_folder(spark) as scratch_dir:
        sketch_col = map_texts(
            partial(sketch_texts, similarity=similarity), SKETCH_SCHEMA
        )
        rows = docs.select(_row_key(), sketch_col.alias("sketched")).select(
            "key", "sketched.*"
        )
        rows.write.parquet(f"{scratch_dir}/rows")
        rows = spark.read.parquet(f"{scratch_dir}/rows")
        nonempty_rows = rows.where(col("size") > 0)
        empty_rows = rows.where(col("size") == 0)

        sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
        nodes = nonempty_rows.groupBy("fingerprint", "size").agg(
            F.min(sort_key).alias("claim"),
            F.count("*").alias("copies"),
            first("sketch").alias("sketch"),
        )
        nodes.withColumn("node", monotonically_increasing_id()).write.parquet(
            f"{scratch_dir}/nodes"
        )
        nodes = spark.read.parquet(f"{scratch_dir}/nodes")

        postings = _build_inverted_index(nodes, similarity, scratch_dir)
        node_pivots = _assign_pivots(nodes, postings, block_texts, scratch_dir)
        texts = _fetch_texts(docs, node_pivots, scratch_dir)
        sketches = nodes.select("node", "size", "sketch")
        pivot_candidates = _filter_candidates(
            _build_pivot_assignments(node_pivots), sketches, similarity
        )
        edges = written(_compare(pivot_candidates, texts, similarity), "home-links")
        unresolved_postings = _get_unresolved_postings(
            postings, node_pivots, edges, scratch_dir
        )
        if not unresolved_postings.isEmpty():
            linkable_nodes = _filter_linkable_nodes(
                unresolved_postings, texts, similarity, scratch_dir
            )
            assignments = _build_block_assignments(
                unresolved_postings, linkable_nodes, block_texts
            )
            edges = edges.union(
                _compare(
                    _filter_candidates(assignments, sketches, similarity),
                    texts,
                    similarity,
                )
            )

        roots = connected_components(edges, scratch_dir)
        nodes_with_roots = nodes.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        components = nodes_with_roots.groupBy("root").agg(
            F.min("claim")["key"].alias("winner"), F.count("*").alias("nodes")
        )
        components.write.parquet(f"{scratch_dir}/components")
        components = spark.read.parquet(f"{scratch_dir}/components")
        canonical_keys = skew_join(
            nodes_with_roots, components, "root", "nodes", by="node"
        )
        canonical_keys.select("fingerprint", "copies", "winner").write.parquet(
            f"{scratch_dir}/winners"
        )
        canonical_keys = spark.read.parquet(f"{scratch_dir}/winners")

        marked = skew_join(
            nonempty_rows, canonical_keys, "fingerprint", "copies", by="key"
        )
        singletons = empty_rows.select("key", "size", col("key").alias("winner"))
        marked.select("key", "size", "winner").union(singletons).write.parquet(
            output_path
        )
    return spark.read.parquet(output_path)


def _build_inverted_index(
    nodes: DataFrame, similarity: SimilarityConfig, scratch_dir: str
) -> DataFrame:
    """Return prefix-filtered postings with columns ``value``, ``node`` and ``typicality``.

    If two sketches share at least ``m`` values, the rarest of them is not among the ``m - 1`` most
    frequent values of either sketch. Those values are dropped, as are values unique to one node.
    """
    spark = nodes.sparkSession
    postings = nodes.select(
        "node", size("sketch").alias("values"), explode("sketch").alias("value")
    )
    frequencies = postings.groupBy("value").count().where(col("count") > 1)
    frequencies.write.parquet(f"{scratch_dir}/lengths")
    frequencies = spark.read.parquet(f"{scratch_dir}/lengths")

    rank_window = Window.partitionBy("node").orderBy(desc("count"), "value")
    node_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_postings = (
        skew_join(postings, frequencies, "value", "count", by="node")
        .withColumn("place", row_number().over(rank_window))
        .withColumn("typicality", F.sum("count").over(node_window))
        .where(col("place") / col("values") >= similarity.least_estimate)
    )
    prefix_postings.select("value", "node", "typicality").write.parquet(
        f"{scratch_dir}/postings"
    )
    return spark.read.parquet(f"{scratch_dir}/postings")


def _assign_pivots(
    nodes: DataFrame, postings: DataFrame, block_texts: int, scratch_dir: str
) -> DataFrame:
    """Assign a pivot (``home``) and a ``tile`` to each node that shares a posting list.

    Each row also carries its pivot's node count (``guests``) and tile count (``blocks``).
    """
    spark = nodes.sparkSession
    list_stats = postings.groupBy("value").agg(
        F.count("*").alias("length"),
        F.max(struct("typicality", "node"))["node"].alias("home"),
    )
    list_stats.where(col("length") > 1).write.parquet(f"{scratch_dir}/lists")
    list_stats = spark.read.parquet(f"{scratch_dir}/lists")

    assigned_nodes = (
        skew_join(postings, list_stats, "value", "length", by="node")
        .groupBy("node")
        .agg(F.max(struct("length", "home"))["home"].alias("home"))
        .join(nodes.select("node", "claim.key", "size"), "node")
    )
    assigned_nodes.write.parquet(f"{scratch_dir}/homed")
    assigned_nodes = spark.read.parquet(f"{scratch_dir}/homed")

    pivot_sizes = assigned_nodes.groupBy("home").agg(
        F.count("*").alias("guests"), _required_block_count(block_texts)
    )
    pivot_sizes.write.parquet(f"{scratch_dir}/homes")
    pivot_sizes = spark.read.parquet(f"{scratch_dir}/homes")

    tile = xxhash64("home", pmod(xxhash64("node"), "blocks"))
    node_pivots = skew_join(assigned_nodes, pivot_sizes, "home", "guests", by="node")
    node_pivots.withColumn("tile", tile).write.parquet(f"{scratch_dir}/seats")
    return spark.read.parquet(f"{scratch_dir}/seats")


def _required_block_count(block_texts: int) -> Column:
    """Compute how many ``blocks`` a group of nodes needs for each block to fit in a task."""
    total_size = F.sum(greatest("size", lit(SHINGLES_PER_TEXT)))
    return ceil(total_size / (block_texts * SHINGLES_PER_TEXT)).alias("blocks")


def _fetch_texts(
    docs: DataFrame, node_pivots: DataFrame, scratch_dir: str
) -> DataFrame:
    """Fetch ``node`` and ``text`` for nodes with a pivot, in the second and final corpus scan."""
    texts = docs.select(_row_key(), "text")
    if node_pivots.count() <= MAX_BROADCAST_KEYS:
        texts = texts.join(broadcast(node_pivots.select("key")), "key", "left_semi")
    texts = texts.dropDuplicates(["key"]).join(node_pivots, "key")
    texts.select("node", make_valid_utf8("text").alias("text")).write.parquet(
        f"{scratch_dir}/texts"
    )
    return docs.sparkSession.read.parquet(f"{scratch_dir}/texts")


def _build_pivot_assignments(node_pivots: DataFrame) -> DataFrame:
    """Build tile assignments for the pivot pass. The pivot sorts first to be its matches' root."""
    members = node_pivots.where(col("node") != col("home")).select(
        "tile", "node", lit(1)
    )
    pivots = node_pivots.select("tile", "home", lit(0)).distinct()
    assignments = members.union(pivots).toDF("tile", "node", "turn")
    return assignments.withColumns(
        {"label": col("node"), "side": lit(0), "reach": lit(None)}
    )


def _filter_candidates(
    assignments: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep assignments with a candidate that passes the sketch filters.

    Each connected group of candidates becomes a new ``tile``.
    """
    numerator, denominator = similarity.ratio
    schema = ", ".join(f"{name} long" for name in [*TILE_ASSIGNMENT_COLUMNS, "group"])
    return (
        assignments.join(sketches.hint("merge"), "node")
        .withColumn(
            "reach", least("reach", floor(col("size") * denominator / numerator))
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "turn", "node")
        .mapInArrow(partial(_filter_tile_candidates, similarity=similarity), schema)
        .withColumn("tile", xxhash64("tile", "group"))
        .select(*TILE_ASSIGNMENT_COLUMNS)
    )


def _compare(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Partition texts by ``tile``, compare them in ``turn`` order and return verified edges."""
    return (
        assignments.join(texts.hint("merge"), "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "turn", "node")
        .mapInArrow(partial(_link_tiles, similarity=similarity), "node long, root long")
    )


def _get_unresolved_postings(
    postings: DataFrame, node_pivots: DataFrame, edges: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return postings of lists unresolved by the pivot pass, with each list's ``largest`` pivot.

    Connected nodes share a ``label``. ``in_crowd`` flags nodes that are connected to their pivot
    when that pivot spans multiple tiles.
    """
    spark = postings.sparkSession
    labelled = node_pivots.join(edges, "node", "left").withColumn(
        "label", coalesce("root", "node")
    )
    labelled = labelled.drop("key", "root")
    postings.select("value", "node").join(labelled, "node").write.parquet(
        f"{scratch_dir}/labelled"
    )
    postings = spark.read.parquet(f"{scratch_dir}/labelled")

    is_unresolved = (F.min("label") != F.max("label")) & (
        F.min("tile") != F.max("tile")
    )
    list_stats = postings.groupBy("value").agg(
        F.count("*").alias("length"),
        is_unresolved.alias("open"),
        F.max(struct("guests", "home")).alias("largest"),
    )
    list_stats.where(col("open")).write.parquet(f"{scratch_dir}/open-lists")
    list_stats = spark.read.parquet(f"{scratch_dir}/open-lists")

    unresolved = skew_join(postings, list_stats, "value", "length", by="node")
    in_large_cluster = ((col("label") == col("home")) & (col("blocks") > 1)).alias(
        "in_crowd"
    )
    return written(
        unresolved.select(
            "value", "node", "size", "label", "largest", in_large_cluster
        ),
        "open",
    )


def _filter_linkable_nodes(
    postings: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch_dir: str,
) -> DataFrame:
    """Return the unresolved nodes that can still match, with their ``reach`` and ``party``.

    At threshold ``t``, a match needs an overlap of ``t / (1 + t)`` times the sum of both set sizes,
    and shingles exclusive to one node cannot contribute. ``reach`` is the largest candidate size
    for which that overlap is still possible. ``party`` is the blocking key: it groups either a
    large connected cluster, or the nodes that share posting lists with the same large pivot.

    These texts overlap heavily, so tasks deduplicate each slice's shingles map-side, then shuffle
    one array per hash bucket instead of one row per shingle.
    """
    spark = postings.sparkSession
    nodes = postings.groupBy("node", "size", "label", "in_crowd")
    nodes.agg(F.max("largest")["home"].alias("region")).write.parquet(
        f"{scratch_dir}/open-nodes"
    )
    nodes = spark.read.parquet(f"{scratch_dir}/open-nodes")

    num_shingles = nodes.agg(F.sum("size")).first()[0]
    buckets = (
        spark.sparkContext.defaultParallelism + num_shingles // SHINGLES_PER_BUCKET
    )
    exclusive_counts = (
        texts.join(nodes, "node", "left_semi")
        .mapInArrow(
            partial(
                _partition_shingles, width=similarity.shingle_words, buckets=buckets
            ),
            "bucket long, values array<long>, holders array<long>",
        )
        .groupBy("bucket")
        .applyInArrow(_count_exclusive_shingles, "node long, own long")
        .groupBy("node")
        .agg(F.sum("own").alias("own"))
    )

    numerator, denominator = similarity.ratio
    max_overlap = col("size") - coalesce("own", lit(0))
    max_match_size = floor(max_overlap * (denominator + numerator) / numerator) - col(
        "size"
    )
    blocking_key = struct(
        when(col("in_crowd"), col("label")).otherwise(col("region")).alias("name"),
        "in_crowd",
        (max_match_size >= col("size")).alias("close"),
    )
    linkable_nodes = (
        nodes.join(exclusive_counts, "node", "left")
        .where(max_overlap * denominator >= col("size") * numerator)
        .select(
            "node",
            "label",
            "size",
            max_match_size.alias("reach"),
            blocking_key.alias("party"),
        )
    )
    linkable_nodes.write.parquet(f"{scratch_dir}/members")
    return spark.read.parquet(f"{scratch_dir}/members")


def _build_block_assignments(
    postings: DataFrame, nodes: DataFrame, block_texts: int
) -> DataFrame:
    """Assign each node to one ``tile`` (a block pair) per block it shares a posting list with.

    Whole blocking groups (``party``) are pruned from a list before being expanded into blocks.
    Lists in which a group has the same blocks, such as those from one shared passage, are
    deduplicated by a block set signature (``presence``).
    """
    block_counts = written(
        nodes.groupBy("party").agg(_required_block_count(block_texts)), "parties"
    )
    block = xxhash64("party", pmod(xxhash64("node"), "blocks"))
    node_blocks = salted_join(nodes, block_counts, ["party"], ["node"]).withColumn(
        "block", block
    )
    node_postings = written(
        postings.select("value", "node").join(node_blocks, "node"), "listed"
    )
    signature = bit_xor("other_block").over(Window.partitionBy("value", "other"))
    block_postings = written(
        node_postings.groupBy(
            "value", col("party").alias("other"), col("block").alias("other_block")
        )
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
        .withColumn("presence", signature),
        "present",
    )
    group_bounds = block_postings.groupBy("value", "other", "presence").agg(
        F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    )
    is_connected = col("party.in_crowd") & col("other.in_crowd")
    is_connected &= col("party.name") == col("other.name")
    in_bounds = (col("size") <= col("most_reach")) & (col("reach") >= col("least_size"))
    candidates = salted_join(node_postings, group_bounds, ["value"], ["node"]).where(
        in_bounds & ~is_connected
    )
    candidates = candidates.select(
        "node", "label", "reach", "block", "presence"
    ).distinct()

    this_block = col("block")
    other_block = col("other_block")
    blocks = block_postings.select("presence", "other_block").distinct()
    return (
        salted_join(written(candidates, "wanted"), blocks, ["presence"], ["node"])
        .withColumn(
            "tile",
            xxhash64(least(this_block, other_block), greatest(this_block, other_block)),
        )
        .withColumn(
            "side",
            when(this_block < other_block, -1)
            .when(this_block > other_block, 1)
            .otherwise(0),
        )
        .withColumn("turn", col("side"))
        .select(*TILE_ASSIGNMENT_COLUMNS, "reach")
        .distinct()
    )


def connected_components(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Compute connected components by rewriting (``node``, ``root``) edges into star graphs.

    Returns one row per connected node other than the star's centre, with that centre as ``root``.
    Alternates large-star and small-star steps (Kiveris et al., SoCC 2014). The number of steps is
    logarithmic in the longest path, and each step is materialized under ``scratch_dir``.
    """
    spark = edges.sparkSession
    node = col("node")
    root = col("root")
    min_neighbour = col("smallest")
    for step in count():
        edges.where(node != root).distinct().write.parquet(
            f"{scratch_dir}/links-{step}"
        )
        edges = spark.read.parquet(f"{scratch_dir}/links-{step}")

        reversed_edges = edges.select("root", "node", lit(False))
        symmetric_edges = edges.select("node", "root", lit(True).alias("points")).union(
            reversed_edges
        )
        needs_update = (F.count("*") > 1) & bool_or("points")
        node_status = symmetric_edges.groupBy("node").agg(
            needs_update.alias("unsettled")
        )
        if not node_status.where(col("unsettled")).count():
            return edges

        is_large_star = step % 2 == 0
        neighbours = (
            symmetric_edges if is_large_star else symmetric_edges.where(root < node)
        )
        neighbour_stats = neighbours.groupBy("node").agg(
            F.min("root").alias("smallest"), F.count("*").alias("degree")
        )
        neighbour_stats.write.parquet(f"{scratch_dir}/smallest-{step}")
        neighbour_stats = spark.read.parquet(f"{scratch_dir}/smallest-{step}")
        neighbours = skew_join(neighbours, neighbour_stats, "node", "degree", by="root")
        if is_large_star:
            # Large-star: connect larger neighbours to the minimum of the node and its neighbours.
            edges = neighbours.where(root > node).select(
                root, least(min_neighbour, node)
            )
        else:
            # Small-star: connect each node and its smaller neighbours to the smallest of them.
            edges = neighbours.select(
                when(root == min_neighbour, node).otherwise(root), min_neighbour
            )
        edges = edges.toDF("node", "root")


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as flat values and offsets."""
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes, vocab_offsets = get_utf8_buffers(words.vocabulary)
    positions = ranges(0, np.diff(vocab_offsets)).astype(np.uint64) << np.uint64(32)
    word_hashes = splitmix64(
        row_sums(splitmix64(positions + vocab_bytes).view(np.int64), vocab_offsets)
    )

    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
    hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    hashes[ranges(padded_offsets[:-1], word_counts)] = word_hashes[words.ids]
    factors = splitmix64(np.arange(width)) | np.uint64(1)
    window_hashes = sum(hashes[i : i - width] * factors[i] for i in range(width))
    lengths = np.where(word_counts > 0, np.diff(padded_offsets) - width + 1, 0)
    values = splitmix64(window_hashes[ranges(padded_offsets[:-1], lengths)]).view(
        np.int64
    )

    offsets = lengths_to_offsets(lengths)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_new = values != np.roll(values, 1)
    is_new[offsets[:-1][lengths > 0]] = True
    return values[is_new], lengths_to_offsets(is_new)[offsets]


def sketch_texts(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Compute a ``SKETCH_SCHEMA`` struct per text. The 128-bit fingerprint covers the full set."""
    values, offsets = compute_shingle_sets(texts, similarity.shingle_words)
    sizes = np.diff(offsets)
    sketch_sizes = np.minimum(sizes, similarity.sketch_size)
    checksums = [
        row_sums(terms, offsets)
        for terms in (values, splitmix64(values).view(np.int64))
    ]
    return pa.StructArray.from_arrays(
        [
            sizes,
            pa.array(map(bytes, np.column_stack(checksums)), pa.binary()),
            to_list_array(
                values[ranges(offsets[:-1], sketch_sizes)],
                lengths_to_offsets(sketch_sizes),
            ),
        ],
        ["size", "fingerprint", "sketch"],
    )


def _filter_tile_candidates(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the assignments that have a candidate match in their tile, with their ``group`` id."""

    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            values, offsets = from_list_array(batch["sketch"])
            columns = (
                batch[name].to_numpy().tolist()
                for name in [*TILE_ASSIGNMENT_COLUMNS, "size", "reach"]
            )
            yield from zip(*columns, np.split(values, offsets[1:-1]))

    def iter_candidates() -> Iterator[tuple]:
        for _, rows in groupby(iter_rows(), itemgetter(0)):
            rows = list(rows)
            _, _, labels, _, sides, sizes, max_match_sizes, sketches = zip(*rows)
            arrays = map(np.array, (labels, sides, sizes, max_match_sizes))
            groups = _group_candidates(*arrays, list(sketches), similarity)
            for row in np.flatnonzero(np.bincount(groups)[groups] > 1).tolist():
                yield *rows[row][: len(TILE_ASSIGNMENT_COLUMNS)], groups[row]

    candidates = iter_candidates()
    while chunk := list(islice(candidates, LINKS_PER_BATCH)):
        yield pa.record_batch(
            list(np.array(chunk, np.int64).T), [*TILE_ASSIGNMENT_COLUMNS, "group"]
        )


def _group_candidates(
    labels: np.ndarray,
    sides: np.ndarray,
    sizes: np.ndarray,
    max_match_sizes: np.ndarray,
    sketches: list[np.ndarray],
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Return a group id per row, merging the groups of any pair that passes all sketch filters."""
    tile = Tile(sketches, similarity.sketch_size)
    groups = np.arange(len(sketches))
    for row in np.flatnonzero(sides[:-1] <= 0).tolist():
        is_eligible = (
            (groups != groups[row]) & (labels != labels[row]) & (sides == -sides[row])
        )
        is_eligible &= (sizes <= max_match_sizes[row]) & (max_match_sizes >= sizes[row])
        others = row + np.flatnonzero(is_eligible[row:])
        if len(others):
            tile.focus(row)
            containment = tile.shared_counts()[others] / len(sketches[row])
            others = others[containment >= similarity.least_estimate]
        if len(others):
            candidates = others[tile.estimates(others) >= similarity.least_estimate]
            groups[np.isin(groups, groups[candidates])] = groups[row]
    return groups


def _link_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield edges spanning the near-duplicates in each ``tile``. Input must be sorted by tile."""

    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            slices = (
                compute_shingle_sets(t, similarity.shingle_words)
                for t in iter_text_slices(batch["text"])
            )
            sets = (
                shingles
                for values, offsets in slices
                for shingles in np.split(values, offsets[1:-1])
            )
            yield from zip(
                *(batch[name].to_pylist() for name in ("tile", "label", "side")), sets
            )

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, rows in groupby(iter_rows(), itemgetter(0)):
            _, labels, sides, sets = zip(*rows)
            yield from _build_spanning_forest(
                list(labels), np.array(sides), list(sets), similarity
            )

    edges = iter_edges()
    while chunk := list(islice(edges, LINKS_PER_BATCH)):
        nodes, roots = np.array(chunk, np.int64).T
        yield pa.record_batch({"node": nodes, "root": roots})


def _build_spanning_forest(
    labels: list[int],
    sides: np.ndarray,
    sets: list[np.ndarray],
    similarity: SimilarityConfig,
) -> set[tuple[int, int]]:
    """Return edges from each label to the first label of its component within the tile.

    Pairs are filtered by the union sketch, then verified on the full sets. Rows already known to be
    connected are not compared, and a tile produces fewer edges than it has rows.
    """
    if len(set(labels)) < 2:
        return set()
    tile, (numerator, denominator) = (
        Tile(sets, similarity.sketch_size),
        similarity.ratio,
    )
    _, first_indexes, inverse = np.unique(
        labels, return_index=True, return_inverse=True
    )
    roots = first_indexes[inverse]
    for row in range(len(sets) - 1):
        others = row + np.flatnonzero(
            (roots[row:] != roots[row]) & (sides[row:] == -sides[row])
        )
        if len(others):
            tile.focus(row)
            others = others[tile.estimates(others) >= similarity.least_estimate]
        if len(others):
            intersection, union = tile.overlaps(others)
            merged_roots = roots[
                np.append(others[intersection * denominator >= union * numerator], row)
            ]
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    pairs = zip(labels, (labels[root] for root in roots.tolist()))
    return {(label, root) for label, root in pairs if label != root}


class Tile:
    """Sorted sets with vectorized comparison against a query set selected by ``focus``."""

    def __init__(self, sets: list[np.ndarray], sketch_size: int):
        self._sizes = np.array([len(values) for values in sets])
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        distinct, self._ids = np.unique(np.concatenate(sets), return_inverse=True)
        self._columns = np.arange(sketch_size)
        self._sketches = np.where(
            self._columns < self._sizes[:, None],
            self._ids.take(self._starts[:, None] + self._columns, mode="clip"),
            len(distinct),
        )
        self._places = np.full(len(distinct) + 1, -1, np.int32)
        self._focused = self._ids[:0]

    def focus(self, row: int) -> None:
        self._places[self._focused] = -1
        self._focused = self._ids[self._starts[row] :][: self._sizes[row]]
        self._places[self._focused] = np.arange(len(self._focused))

    def shared_counts(self) -> np.ndarray:
        """Count the values each set shares with the query set, using the inverted index."""
        postings, offsets = self._inverted
        starts = offsets[self._focused]
        ends = offsets[self._focused + 1]
        return np.bincount(
            postings[ranges(starts, ends - starts)], minlength=len(self._sizes)
        )

    @cached_property
    def _inverted(self) -> tuple[np.ndarray, np.ndarray]:
        row_indexes = np.repeat(np.arange(len(self._sizes)), self._sizes)
        return row_indexes[np.argsort(self._ids)], lengths_to_offsets(
            np.bincount(self._ids)
        )

    def estimates(self, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity as the fraction of the union's bottom k in both sketches."""
        k = len(self._columns)
        positions = self._places[self._sketches[others]]
        in_both = (positions >= 0) & (positions < k)
        cum_shared = in_both.cumsum(axis=1)
        in_union_sketch = positions + self._columns + 1 - cum_shared < k
        union = (
            min(len(self._focused), k)
            + np.minimum(self._sizes[others], k)
            - cum_shared[:, -1]
        )
        return (in_both & in_union_sketch).sum(axis=1) / np.minimum(union, k)

    def overlaps(self, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return exact intersection and union sizes of the query set with each of ``others``."""
        sizes = self._sizes[others]
        in_query = self._places[self._ids[ranges(self._starts[others], sizes)]] >= 0
        intersection = row_sums(in_query, lengths_to_offsets(sizes))
        return intersection, len(self._focused) + sizes - intersection


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        for texts in iter_text_slices(batch["text"], MERGE_BATCH_BYTES):
            values, offsets = compute_shingle_sets(texts, width)
            values, owners = _merge_shingle_owners(
                values, nodes[offsets_to_row_indices(offsets)]
            )
            nodes = nodes[len(texts) :]
            order = np.argsort(values % buckets)
            bucket_ids, starts = np.unique(values[order] % buckets, return_index=True)
            bucket_offsets = np.append(starts, len(order))
            lists = [
                to_list_array(column[order], bucket_offsets)
                for column in (values, owners)
            ]
            yield pa.record_batch([bucket_ids, *lists], ["bucket", "values", "holders"])


def _count_exclusive_shingles(bucket: pa.Table) -> pa.Table:
    values, owners = (
        pc.list_flatten(bucket[name]).to_numpy() for name in ("values", "holders")
    )
    owners = _merge_shingle_owners(values, owners)[1]
    nodes, counts = np.unique(owners[owners != MULTIPLE_OWNERS], return_counts=True)
    return pa.table({"node": nodes, "own": counts})


def _merge_shingle_owners(
    values: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct hash with its owner node, or ``MULTIPLE_OWNERS`` if it has several."""
    distinct, first_indexes, counts = np.unique(
        values, return_index=True, return_counts=True
    )
    return distinct, np.where(counts == 1, owners[first_indexes], MULTIPLE_OWNERS)
