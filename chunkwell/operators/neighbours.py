"""The similarity join behind every search: a table of queries against a table of vectors.

The cross join is never materialized. Each task multiplies a block of queries by a block of vectors
and emits only its top candidates, which Spark then merges. There are two join strategies:

* If the queries fit in ``QUERY_BLOCK_BYTES``, they are broadcast and the vectors are scored
  without a shuffle.
* Otherwise both sides are hash-partitioned into blocks of bounded size and co-grouped. The number
  of blocks scales with each cell's row counts, so a skewed cell is spread over many tasks. Small
  cells are bundled together, since every group has a fixed overhead.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, LongType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from chunkwell.defaults import DIMENSION, SIMILARITY_DECIMALS, TOP_K
from chunkwell.embedders import Embedder, embed_texts, with_embedding
from chunkwell.expressions import is_well_formed
from chunkwell.matrices import directions, group_rows, iter_blocks, to_matrix
from chunkwell.operators.joins import salted_join
from chunkwell.operators.packing import is_packed
from chunkwell.session import new_scratch_path, written

QUERY_BLOCK_BYTES = 8 << 20
VECTOR_BLOCK_BYTES = 24 << 20
MAX_PUSHED_CELLS = 1000
PAIRS_PER_TASK = 1 << 25
MAX_TASKS_PER_CORE = 32
EXTRA_HITS = 60
TILE_KEYS = ("query_block", "vector_block", "bundle")
# The largest k for which Spark, by default, applies a window group limit before the shuffle.
MAX_GROUP_LIMIT = 1000

# Cosines are represented as fixed-point scores. Two sentinels below the valid range mark pairs
# with an undefined cosine, which rank last, and pairs that are excluded from the results.
SCORE_SCALE = 10.0**SIMILARITY_DECIMALS
UNDEFINED_SCORE = -2 * SCORE_SCALE
EXCLUDED_SCORE = -3 * SCORE_SCALE
PAIRS_PER_MATMUL = 1 << 19
# Total across all queries in a block.
MAX_RETAINED_SCORES = 1 << 21
TEXT = "chunk_text"


@dataclass(frozen=True)
class MatchSpec:
    """Options for selecting a query's candidate vectors and breaking ties between them.

    Attributes:
        query_id: The column that identifies a query.
        tie_break: Vector columns that identify a vector and break ties, in ascending order.
        cell: A vector column. A query only matches vectors whose value is in its ``cells``.
        cell_of: Computes the integer ``cell`` from a matrix, for vectors that lack the column.
        other: A column on both sides. Pairs with equal values are excluded.
        one_per: A vector column to deduplicate on, keeping the best vector for each value.
        threshold: If set, every pair scoring at least this value is a hit, and ``k`` is ignored.
        unrounded: Whether hits also include the unrounded ``cosine``.
        weight: A factor of at most 1 applied to each cosine before rounding, for composite scores.
        tally: Whether to count vectors during the search. If so, the output includes rows with a
            null query id, whose ``n_vectors`` sum to the size of each queried ``cell``.
    """

    query_id: str = "query_id"
    tie_break: tuple[str, ...] = ("chunk_id",)
    cell: str | None = None
    cell_of: Callable[[np.ndarray], np.ndarray] | None = None
    other: str | None = None
    one_per: str | None = None
    threshold: float | None = None
    unrounded: bool = False
    weight: float = 1.0
    tally: bool = False


ALL_VECTORS = MatchSpec()


def nearest(
    queries: DataFrame,
    vectors: DataFrame,
    k: int | str = TOP_K,
    match: MatchSpec = ALL_VECTORS,
    dimension: int = DIMENSION,
    many_queries: bool = False,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Return the exact top ``k`` vectors for each query, by cosine similarity of ``embedding``.

    ``k`` is a number or a column of ``queries``. Hits contain the query id, the other columns of
    ``vectors`` (which should be narrow), the rounded ``similarity`` and a 1-based ``rank``. A pair
    with an all-zero vector has a null similarity and ranks last. A malformed vector on either
    side fails the job. ``many_queries`` skips the attempt to broadcast.

    With an ``embedder``, ``vectors`` has ``chunk_text`` instead of an embedding. If the queries are
    broadcast, each text is embedded and scored in the same task, so its vector is never shuffled.
    """
    queries = queries.withColumn("k", col(k) if isinstance(k, str) else lit(k))
    hits, max_k = _block_hits(
        queries, vectors, match, dimension, many_queries, embedder
    )
    if not match.tally:
        return _top_k_hits(hits, match, max_k).drop("k")
    # Rank each task's cell count in its own group, so the top-k filter never drops it.
    count_key = when(isnotnull("n_vectors"), struct(spark_partition_id(), match.cell))
    hits = hits.withColumn(match.query_id, struct(match.query_id, count_key))
    ranked = _top_k_hits(hits, match, max_k).drop("k")
    return ranked.withColumn(match.query_id, col(match.query_id)[match.query_id])


def threshold_search(
    queries: DataFrame,
    vectors: DataFrame,
    threshold: float,
    match: MatchSpec = ALL_VECTORS,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return all pairs whose rounded cosine similarity is at least ``threshold``, unranked."""
    match = replace(match, threshold=threshold)
    hits, _ = _block_hits(queries.withColumn("k", lit(1)), vectors, match, dimension)
    return hits.drop("k")


def nearest_chunks(
    queries: DataFrame,
    vectors: DataFrame,
    chunks: DataFrame,
    k: int | str,
    match: MatchSpec = ALL_VECTORS,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return the materialized top ``k`` hits among vectors with a matching row in ``chunks``.

    ``match`` may refer to columns of ``chunks``. Joining first would shuffle every vector, so the
    search runs first, over-fetches, and joins only the hits. The result is still exact: any query
    left with too few hits is rerun against the joined tables.
    """
    spark = queries.sparkSession
    scratch_path = new_scratch_path(spark, "hits")
    requested_k = (col(k) if isinstance(k, str) else lit(k)).cast("long")
    queries = queries.withColumn("k", requested_k).where(col("k") > 0)
    chunk_metadata = chunks.withColumnRenamed("id", "chunk_id")
    vectors = vectors.select(
        "chunk_id", "embedding", *([match.cell] if match.cell else [])
    )

    vector_match = replace(match, tie_break=ALL_VECTORS.tie_break, one_per=None)
    overfetch_queries = queries.withColumn("k", col("k") + EXTRA_HITS)
    hits, max_k = _block_hits(overfetch_queries, vectors, vector_match, dimension)
    hits = (
        _top_k_hits(hits, vector_match, max_k)
        .drop("rank")
        .withColumn("k", col("k") - EXTRA_HITS)
        .join(chunk_metadata, "chunk_id")
    )
    if match.tie_break != vector_match.tie_break:
        # Vectors that were not fetched may share the lowest score and win the tie-break.
        min_similarity = F.min("similarity").over(Window.partitionBy(match.query_id))
        hits = hits.withColumn("certain", col("similarity") > min_similarity)
        hits = hits.where(col("certain")).drop("certain")
    top_hits = _top_k_hits(hits, match, max_k)
    top_hits.write.parquet(f"{scratch_path}/best")
    top_hits = spark.read.schema(top_hits.schema).parquet(f"{scratch_path}/best")

    complete_ids = top_hits.where(col("rank") == col("k")).select(match.query_id)
    retry_queries = queries.join(complete_ids, match.query_id, "left_anti")
    if retry_queries.isEmpty():
        return top_hits.drop("k")
    retry_hits = nearest(
        retry_queries,
        chunk_metadata.join(vectors.hint("merge"), "chunk_id"),
        "k",
        match,
        dimension,
    )
    retry_hits.write.parquet(f"{scratch_path}/again")
    retry_hits = spark.read.schema(retry_hits.schema).parquet(f"{scratch_path}/again")
    return (
        top_hits.join(complete_ids, match.query_id, "left_semi")
        .drop("k")
        .unionByName(retry_hits)
    )


def score_in_blocks(
    queries: DataFrame,
    rows: DataFrame,
    score: Callable[[pa.Table, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType,
    row_key: Sequence[str],
    query_bytes: Column,
    row_bytes: Column,
) -> DataFrame:
    """Evaluate every query-row pair once, for searches that need a custom ``score`` function.

    ``score`` receives a non-empty block of queries and batches of rows. Blocks are sized using
    ``query_bytes`` and ``row_bytes``. A single query block is broadcast; multiple blocks are
    co-grouped with the rows. ``queries`` should be materialized, with its key as the first column.
    """
    n_queries, total_query_bytes = queries.agg(F.count("*"), F.sum(query_bytes)).first()
    sc = queries.sparkSession.sparkContext
    if not n_queries:
        return queries.sparkSession.createDataFrame(
            to_arrow_schema(schema).empty_table(), schema
        )
    if total_query_bytes <= QUERY_BLOCK_BYTES:
        broadcast_queries = sc.broadcast(queries.toArrow())
        return rows.mapInArrow(
            lambda batches: score(broadcast_queries.value, batches), schema
        )

    tile_keys = ["query_block", "vector_block"]
    empty_table = to_arrow_schema(schema).empty_table()

    def score_tile(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        batches = row_block.drop_columns(tile_keys).to_batches()
        hits = list(score(query_block, batches)) if len(query_block) else []
        return pa.Table.from_batches(hits) if hits else empty_table

    n_rows, total_row_bytes = rows.agg(F.count("*"), F.sum(row_bytes)).first()
    block_counts = (
        1 + total_query_bytes // QUERY_BLOCK_BYTES,
        1 + (total_row_bytes or 0) // VECTOR_BLOCK_BYTES,
    )
    sides = _replicate_to_tiles(
        queries, rows, queries.columns[0], row_key, *map(lit, block_counts)
    )
    n_tasks = _task_count(n_queries * n_rows, sc.defaultParallelism)
    query_side, row_side = (
        side.repartition(n_tasks, *tile_keys).groupBy(*tile_keys) for side in sides
    )
    return query_side.cogroup(row_side).applyInArrow(score_tile, schema)


def rank_all(
    rows: DataFrame, key: str, score: str, tie_break: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``rank`` within each ``key``, ordered by descending score.

    To handle groups of any size, rows are range-partitioned in ranking order. Each partition is
    numbered independently, then offset by the group's row count in the preceding partitions.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, "ranking")
    order = [desc(score), *tie_break]
    # Range partitioning samples the input in a separate pass; materialize to avoid recomputing it.
    rows.write.parquet(f"{scratch_path}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{scratch_path}/rows")
    partitioned = rows.repartitionByRange(key, *order).withColumn(
        "part", spark_partition_id()
    )
    partitioned.write.parquet(f"{scratch_path}/ranges")
    partitioned = spark.read.schema(partitioned.schema).parquet(
        f"{scratch_path}/ranges"
    )

    offset = F.sum("count").over(Window.partitionBy(key).orderBy("part")) - col("count")
    offsets = (
        partitioned.groupBy(key, "part")
        .count()
        .select(key, "part", offset.alias("before"))
    )
    local_rank = row_number().over(Window.partitionBy(key, "part").orderBy(*order))
    rank = (col("before") + local_rank).cast("int")
    return partitioned.join(offsets, [key, "part"]).select(
        *rows.columns, rank.alias("rank")
    )


def _top_k_hits(hits: DataFrame, match: MatchSpec, max_k: int) -> DataFrame:
    """Return the top ``k`` hits for each query, where no ``k`` exceeds ``max_k``.

    Spark applies a constant limit both before and after the shuffle, so each task sends at most
    ``max_k`` rows per query.
    """
    rank_window = Window.orderBy(desc("similarity"), *match.tie_break)
    if match.one_per:
        group_rank = row_number().over(
            rank_window.partitionBy(match.query_id, match.one_per)
        )
        hits = (
            hits.withColumn("place", group_rank).where(col("place") == 1).drop("place")
        )
    if max_k <= MAX_GROUP_LIMIT:
        rank = row_number().over(rank_window.partitionBy(match.query_id))
        ranked = hits.withColumn("rank", rank).where(col("rank") <= max_k)
    else:
        ranked = rank_all(hits, match.query_id, "similarity", match.tie_break)
    return ranked.where(col("rank") <= col("k"))


def _block_hits(
    queries: DataFrame,
    vectors: DataFrame,
    match: MatchSpec,
    dimension: int,
    many_queries: bool = False,
    embedder: Embedder | None = None,
) -> tuple[DataFrame, int]:
    """Return the candidate hits from every pair of blocks, and the largest ``k`` of any query."""
    error = raise_error(f"A query vector must hold {dimension} finite numbers")
    validated = when(
        is_well_formed("embedding", dimension), col("embedding")
    ).otherwise(error)
    queries = queries.where(col("k") > 0).select(
        match.query_id,
        "embedding" if is_packed(queries) else validated.alias("embedding"),
        "k",
        *([array_distinct("cells").alias("cells")] if match.cell else []),
        *([match.other] if match.other else []),
    )
    capacity = _rows_per_block(QUERY_BLOCK_BYTES, dimension)
    many_queries = (
        many_queries or len(block := queries.limit(capacity + 1).toArrow()) > capacity
    )
    if embedder and (many_queries or embedder.max_tasks):
        vectors = with_embedding(vectors, embedder, TEXT).drop(TEXT)
        embedder = None
    if many_queries:
        queries = written(queries, "queries")
        max_k = queries.agg(F.max("k")).first()[0]
        return _cogrouped_hits(queries, vectors, match, dimension), max_k or 0

    if not len(block):
        vectors = vectors.limit(0)
    elif match.cell and not match.cell_of:
        queried_cells = pc.unique(pc.list_flatten(block["cells"])).to_pylist()
        if len(queried_cells) <= MAX_PUSHED_CELLS:
            vectors = vectors.where(col(match.cell).isin(queried_cells))
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(block)
    schema = _hit_schema(queries, vectors.drop(TEXT) if embedder else vectors, match)
    scan = partial(_scan, match, broadcast_queries, embedder)
    if match.tally:
        schema = schema.toNullable().add("n_vectors", LongType())
        scan = partial(_scan_with_counts, scan, match.cell, to_arrow_schema(schema))
    return vectors.mapInArrow(scan, schema), pc.max(block["k"]).as_py() or 0


def _cogrouped_hits(
    queries: DataFrame, vectors: DataFrame, match: MatchSpec, dimension: int
) -> DataFrame:
    spark = queries.sparkSession
    schema = _hit_schema(queries, vectors, match)
    tile_keys = TILE_KEYS if match.cell else TILE_KEYS[:2]
    if cell_of := match.cell_of:

        @arrow_udf("long")
        def assign_cell(embeddings: pa.Array) -> pa.Array:
            return pa.array(cell_of(to_matrix(embeddings)))

        vectors = vectors.withColumn(match.cell, assign_cell("embedding")).checkpoint()
        match = replace(match, cell_of=None)

    if match.cell:
        queries = queries.withColumn(match.cell, explode("cells"))
        queries = queries.withColumn("cells", array(match.cell))
        query_counts = queries.groupBy(match.cell).agg(F.count("*").alias("n_queries"))
        vector_counts = vectors.groupBy(match.cell).agg(F.count("*").alias("n_vectors"))
        cell_counts = query_counts.join(vector_counts, match.cell)
        scratch_path = new_scratch_path(spark, "cells")
        cell_counts.write.parquet(scratch_path)
        cell_counts = spark.read.schema(cell_counts.schema).parquet(scratch_path)
        cell_pairs = col("n_queries").cast("double") * col("n_vectors")
        cell_rows = col("n_queries") + col("n_vectors")
        capacity = _rows_per_block(QUERY_BLOCK_BYTES, dimension)
        n_pairs, n_rows = cell_counts.agg(F.sum(cell_pairs), F.sum(cell_rows)).first()
        n_bundles = max(
            (n_rows or 0) // capacity, 4 * spark.sparkContext.defaultParallelism
        )
        cell_hash = xxhash64(match.cell)
        bundle = when(4 * cell_rows <= capacity, pmod(cell_hash, n_bundles)).otherwise(
            cell_hash
        )
        query_side = salted_join(
            queries, cell_counts, [match.cell], [F.hash(match.query_id)]
        )
        vector_side = salted_join(
            vectors, cell_counts, [match.cell], [F.hash(*match.tie_break)]
        )
        query_side, vector_side = (
            side.withColumn("bundle", bundle) for side in (query_side, vector_side)
        )
    else:
        counts = {"n_queries": queries.count(), "n_vectors": vectors.count()}
        columns = {name: lit(count) for name, count in counts.items()}
        query_side, vector_side = queries.withColumns(columns), vectors.withColumns(
            columns
        )
        n_pairs = math.prod(counts.values())

    n_query_blocks = 1 + floor(
        col("n_queries") / _rows_per_block(QUERY_BLOCK_BYTES, dimension)
    )
    n_vector_blocks = 1 + floor(
        col("n_vectors") / _rows_per_block(VECTOR_BLOCK_BYTES, dimension)
    )
    query_side, vector_side = _replicate_to_tiles(
        query_side,
        vector_side,
        match.query_id,
        match.tie_break,
        n_query_blocks,
        n_vector_blocks,
    )
    query_side = query_side.select(*queries.columns, *tile_keys)
    vector_side = vector_side.select(*vectors.columns, *tile_keys)
    n_tasks = _task_count(n_pairs or 0, spark.sparkContext.defaultParallelism)
    query_side, vector_side = (
        side.repartition(n_tasks, *tile_keys).groupBy(*tile_keys)
        for side in (query_side, vector_side)
    )
    hits = query_side.cogroup(vector_side).applyInArrow(
        lambda queries, vectors: _score_tile(match, schema, queries, vectors), schema
    )
    if match.tally:
        count_rows = cell_counts.select(match.cell, "n_vectors", lit(1).alias("k"))
        return hits.unionByName(count_rows, allowMissingColumns=True)
    return hits


def _replicate_to_tiles(
    queries: DataFrame,
    rows: DataFrame,
    query_key: str,
    row_key: Sequence[str],
    n_query_blocks: Column,
    n_vector_blocks: Column,
) -> tuple[DataFrame, DataFrame]:
    """Hash each side into blocks and replicate its rows once per block of the other side."""
    query_side = queries.select(
        "*",
        pmod(xxhash64(query_key), n_query_blocks).alias("query_block"),
        explode(sequence(lit(0), n_vector_blocks.cast("long") - 1)).alias(
            "vector_block"
        ),
    )
    row_side = rows.select(
        "*",
        explode(sequence(lit(0), n_query_blocks.cast("long") - 1)).alias("query_block"),
        pmod(xxhash64(*row_key), n_vector_blocks).alias("vector_block"),
    )
    return query_side, row_side


def _rows_per_block(block_bytes: int, dimension: int) -> int:
    return max(block_bytes // (4 * dimension + 64), 1)


def _task_count(n_pairs: float, n_cores: int) -> int:
    """Choose an explicit task count, since tiles are CPU-bound and AQE coalesces by data size."""
    return min(n_cores + int(n_pairs // PAIRS_PER_TASK), MAX_TASKS_PER_CORE * n_cores)


def _hit_schema(queries: DataFrame, vectors: DataFrame, match: MatchSpec) -> StructType:
    query_fields = [queries.schema[match.query_id], queries.schema["k"]]
    schema = StructType([*query_fields, *vectors.drop("embedding").schema])
    if match.cell_of:
        schema.add(match.cell, LongType())
    schema.add("similarity", DoubleType())
    return schema.add("cosine", DoubleType()) if match.unrounded else schema


def _scan(
    match: MatchSpec,
    queries: Broadcast,
    embedder: Embedder | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    scorer = BlockScorer(match, queries.value)
    for batch in iter_blocks(batches):
        if not embedder:
            yield from scorer.hits(batch)
            continue
        labels = batch.drop_columns(TEXT)
        for row_slice, embeddings, embedding_indices in embed_texts(
            batch[TEXT], embedder
        ):
            yield from scorer.hits_among_copies(
                labels[row_slice], embeddings, embedding_indices
            )


def _scan_with_counts(
    scan: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    cell: str,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the hits from ``scan``, followed by one row per cell with this task's ``n_vectors``.

    Counts emitted as rows stay exact when a stage is retried, unlike observed metrics.
    """
    counts = Counter()

    def update_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, sizes = pc.value_counts(batch[cell]).flatten()
        counts.update(dict(zip(values.to_pylist(), sizes.to_pylist())))
        return batch

    for hits in scan(map(update_counts, batches)):
        yield hits.append_column("n_vectors", pa.nulls(len(hits), pa.int64())).cast(
            schema
        )
    count_rows = [
        {cell: value, "n_vectors": count, "k": 1} for value, count in counts.items()
    ]
    yield pa.RecordBatch.from_pylist(count_rows, schema)


def _score_tile(
    match: MatchSpec, schema: StructType, queries: pa.Table, vectors: pa.Table
) -> pa.Table:
    if not len(queries) or not len(vectors):
        return to_arrow_schema(schema).empty_table()
    batches = vectors.drop_columns(
        TILE_KEYS if match.cell else TILE_KEYS[:2]
    ).to_batches()
    scorer = BlockScorer(match, queries)
    return pa.Table.from_batches(
        hits for block in iter_blocks(batches) for hits in scorer.hits(block)
    )


class BlockScorer:
    """Scores one block of queries against any number of vector blocks.

    Each query's top scores are tracked across blocks, so later blocks emit fewer hits, and most
    queries are pruned from a block after a single-precision matrix multiplication.
    """

    def __init__(self, match: MatchSpec, queries: pa.Table):
        self.match = match
        (self.queries,) = queries.sort_by("k").combine_chunks().to_batches()
        self.labels = self.queries.select([match.query_id, "k"])
        self.directions = directions(self.queries["embedding"])
        self.rough = (self.directions * match.weight).astype(np.float32)
        # Twice the worst-case error of a single-precision dot product of unit vectors.
        self.margin = (self.rough.shape[1] + 2) * float(np.finfo(np.float32).eps)
        self.k = self.queries["k"].to_numpy()
        self.floors = np.full(len(self.k), UNDEFINED_SCORE)
        n_retained = min(
            self.k.max(), MAX_GROUP_LIMIT, max(MAX_RETAINED_SCORES // len(self.k), 1)
        )
        self.best = np.full((len(self.k), n_retained), UNDEFINED_SCORE)
        if match.cell:
            cells = self.queries["cells"]
            query_indices = pc.list_parent_indices(cells).to_numpy()
            values, order, starts = group_rows(cells.flatten())
            self.askers = dict(
                zip(values.to_pylist(), np.split(query_indices[order], starts[1:]))
            )

    def hits(self, vectors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield a block's candidates: query id, ``k``, the vector columns and ``similarity``."""
        sort_keys = [(name, "ascending") for name in self.match.tie_break]
        vectors = vectors.sort_by(sort_keys)
        unit_vectors = directions(vectors["embedding"])
        if unit_vectors.shape[1] != self.directions.shape[1]:
            dimensions = [self.directions.shape[1], unit_vectors.shape[1]]
            raise ValueError(f"Vectors differ in dimension: {dimensions}")
        if self.match.cell_of:
            vectors = vectors.append_column(
                self.match.cell, pa.array(self.match.cell_of(unit_vectors))
            )
        metadata = vectors.drop_columns("embedding")
        for query_indices, vector_indices in self._pairings(vectors):
            candidates = metadata.take(vector_indices)
            block = (
                unit_vectors
                if len(vector_indices) == len(unit_vectors)
                else unit_vectors[vector_indices]
            )
            batch_size = max(PAIRS_PER_MATMUL // len(vector_indices), 1)
            query_indices = self._hopeful(query_indices, block, batch_size)
            for start in range(0, len(query_indices), batch_size):
                batch_indices = query_indices[start : start + batch_size]
                scores = self._score(batch_indices, block, candidates)
                rows, columns, hit_scores = self._select(
                    scores, batch_indices, candidates
                )
                hit_queries = self.labels.take(batch_indices[rows])
                hit_vectors = candidates.take(columns)
                similarity = pa.array(
                    hit_scores / SCORE_SCALE + 0.0, mask=hit_scores == UNDEFINED_SCORE
                )
                hits = pa.record_batch(
                    [*hit_queries.columns, *hit_vectors.columns, similarity],
                    [
                        *hit_queries.column_names,
                        *hit_vectors.column_names,
                        "similarity",
                    ],
                )
                if self.match.unrounded:
                    pairs = zip(batch_indices[rows], columns)
                    cosines = [
                        self.directions[query] @ block[vector]
                        for query, vector in pairs
                    ]
                    hits = hits.append_column("cosine", pa.array(cosines, pa.float64()))
                yield hits

    def hits_among_copies(
        self, labels: pa.RecordBatch, embeddings: pa.Array, places: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        """Yield :meth:`hits` for rows that index into deduplicated ``embeddings`` via ``places``.

        An embedding that cannot reach any query's top k is pruned once for all rows that share it.
        """
        if len(embeddings) and self.floors.min() > UNDEFINED_SCORE:
            unique_queries, inverse = self._distinct_queries
            lower_bounds = np.full(len(unique_queries), np.inf)
            np.minimum.at(
                lower_bounds, inverse, self.floors / SCORE_SCALE - self.margin
            )
            unit_vectors = directions(embeddings).astype(np.float32)
            batches = np.array_split(
                unit_vectors,
                1 + len(unit_vectors) * len(unique_queries) // PAIRS_PER_MATMUL,
            )
            is_candidate = np.hstack(
                [
                    (batch @ unique_queries.T >= lower_bounds).any(axis=1)
                    for batch in batches
                ]
            )
            row_mask = pa.array(is_candidate).take(places).fill_null(True)
            labels = labels.filter(row_mask)
            places = places.filter(row_mask)
        if len(labels):
            yield from self.hits(
                labels.append_column("embedding", embeddings.take(places))
            )

    @cached_property
    def _distinct_queries(self) -> tuple[np.ndarray, np.ndarray]:
        unique_queries, inverse = np.unique(self.rough, axis=0, return_inverse=True)
        return unique_queries, inverse.ravel()

    def _pairings(
        self, vectors: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield groups of query indices, each with the indices of its candidate vectors."""
        if not self.match.cell:
            yield np.arange(len(self.queries)), np.arange(len(vectors))
            return
        values, order, starts = group_rows(vectors[self.match.cell])
        for value, vector_indices in zip(
            values.to_pylist(), np.split(order, starts[1:])
        ):
            if value in self.askers:
                yield self.askers[value], vector_indices

    def _hopeful(
        self, query_indices: np.ndarray, block: np.ndarray, batch_size: int
    ) -> np.ndarray:
        """Return the ``query_indices`` for which a vector in ``block`` may reach the top k."""
        lower_bounds = self.floors[query_indices]
        if (lower_bounds == UNDEFINED_SCORE).all():
            return query_indices
        block_f32 = block.astype(np.float32)
        batches = np.split(
            query_indices, range(batch_size, len(query_indices), batch_size)
        )
        max_scores = np.hstack(
            [(self.rough[batch] @ block_f32.T).max(axis=1) for batch in batches]
        )
        return query_indices[max_scores >= lower_bounds / SCORE_SCALE - self.margin]

    def _score(
        self, query_indices: np.ndarray, block: np.ndarray, candidates: pa.RecordBatch
    ) -> np.ndarray:
        queries = self.directions[query_indices]
        scores = cosine_steps(queries * self.match.weight, block)
        scores[~queries.any(axis=1)] = UNDEFINED_SCORE
        scores[:, ~block.any(axis=1)] = UNDEFINED_SCORE
        if self.match.other:
            query_values = np.asarray(
                self.queries[self.match.other].take(query_indices)
            )
            scores[
                query_values[:, None] == np.asarray(candidates[self.match.other])
            ] = EXCLUDED_SCORE
        return scores

    def _select(
        self, steps: np.ndarray, query_indices: np.ndarray, candidates: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each hit's row, column and score. ``steps`` columns must be in tie-break order."""
        if self.match.threshold is not None:
            rows, columns = np.nonzero(
                steps / SCORE_SCALE >= max(self.match.threshold, -1.0)
            )
            return rows, columns, steps[rows, columns]
        k = self.k[query_indices, None]
        groups = candidates[self.match.one_per] if self.match.one_per else None
        columns, scores = top_k_columns(steps, k.max(), groups)
        is_hit = (np.arange(scores.shape[1]) < k) & (
            scores >= self._floor(query_indices, scores)
        )
        return np.nonzero(is_hit)[0], columns[is_hit], scores[is_hit]

    def _floor(self, query_indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Update the running top scores and return a lower bound on each query's k-th best score.

        With ``one_per``, two blocks may contain the same group, so their scores cannot be pooled.
        """
        k = self.k[query_indices, None]
        previous = self.best[query_indices, : k.max()]
        n_retained = previous.shape[1]
        mergeable = (
            np.full_like(previous, UNDEFINED_SCORE) if self.match.one_per else previous
        )
        best = np.maximum(
            previous, -np.sort(-np.hstack([mergeable, scores]))[:, :n_retained]
        )
        self.best[query_indices, :n_retained] = best
        self.floors[query_indices] = np.where(
            np.arange(1, n_retained + 1) == k, best, UNDEFINED_SCORE
        ).max(axis=1)
        return self.floors[query_indices, None]


def cosine_steps(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise cosines of unit-length rows, scaled by ``SCORE_SCALE`` and rounded."""
    scores = (left * SCORE_SCALE) @ right.T
    return np.rint(scores, out=scores)


def top_k_columns(
    steps: np.ndarray, count: int, groups: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``count`` columns and their scores, at most one per ``groups`` value.

    Ties go to the lower column index. Score and index are packed into one exact number, modifying
    ``steps`` in place, so a plain partial sort resolves any number of ties.
    """
    n_columns = steps.shape[1]
    steps *= n_columns
    steps += np.arange(n_columns - 1.0, -1.0, -1.0)
    if groups is not None:
        _, order, starts = group_rows(groups)
        steps = np.maximum.reduceat(steps[:, order], starts, axis=1)
    if count < steps.shape[1]:
        steps.partition(-count, axis=1)
    scores, reversed_indices = np.divmod(
        np.sort(steps[:, -count:], axis=1)[:, ::-1], n_columns
    )
    return n_columns - 1 - reversed_indices.astype(np.int64), scores
