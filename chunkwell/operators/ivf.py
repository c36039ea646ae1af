"""Inverted-file (IVF) index (Jégou et al., TPAMI 2011), trained with spherical k-means.

Each vector is assigned to its nearest centroid's list, and a query probes only its nearest lists.
Scores are exact, but better matches in other lists are missed. All-zero vectors have no direction
and are excluded from the index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from chunkwell.defaults import DIMENSION, NUM_LISTS, NUM_PROBES, TOP_K
from chunkwell.expressions import is_nonzero, is_usable
from chunkwell.matrices import (
    directions,
    from_matrix,
    iter_blocks,
    to_matrix,
    normalize_rows,
)
from chunkwell.operators.neighbours import (
    PAIRS_PER_MATMUL,
    SCORE_SCALE,
    MatchSpec,
    top_k_columns,
    cosine_steps,
    nearest,
)
from chunkwell.operators.totals import tree_aggregate, sum_batches

MAX_MODEL_BYTES = 128 << 20
MIN_ROWS_PER_MATMUL = 128
SEEDING_ROUNDS = 3
# Oversampling: each seeding round samples one candidate per list, plus this many.
EXTRA_SEED_CANDIDATES = 64
TRIALS_PER_SEED = 8
CANDIDATE_ITERATIONS = 10
SAMPLE_SCHEMA = "lot double, embedding array<double>"
# Above this many probes, the list ids would take more broadcast space than the query vectors.
MAX_BROADCAST_PROBES = 1000


def max_lists(dimension: int) -> int:
    """Return the maximum number of centroids that can be sent to every task."""
    return MAX_MODEL_BYTES // (8 * dimension)


@dataclass(frozen=True)
class Centroids:
    """The complete IVF model: list ids in ascending order and their unit-length centroids."""

    list_ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def collect(cls, df: DataFrame, dimension: int = DIMENSION) -> Centroids:
        """Collect ``list_id`` and ``centroid``, raising if the model is too large for tasks."""
        table = (
            df.select("list_id", "centroid").limit(max_lists(dimension) + 1).toArrow()
        )
        if len(table) > max_lists(dimension):
            raise ValueError(f"An index may have at most {max_lists(dimension)} lists")
        table = table.sort_by("list_id")
        matrix = directions(table["centroid"]).reshape(len(table), dimension)
        return cls(table["list_id"].to_numpy(), matrix)

    def __len__(self) -> int:
        return len(self.list_ids)

    @property
    def dimension(self) -> int:
        return self.matrix.shape[1]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        table = pa.table(
            {"list_id": self.list_ids, "centroid": from_matrix(self.matrix)}
        )
        return spark.createDataFrame(table).coalesce(1)

    def closest(self, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and similarities of each vector's ``count`` nearest centroids.

        Centroids are ranked by rounded cosine similarity. Ties go to the lower list id.
        """
        block_size = max(
            PAIRS_PER_MATMUL // max(self.matrix.shape), MIN_ROWS_PER_MATMUL
        )
        blocks = np.split(vectors, range(block_size, len(vectors), block_size))
        top_k = (
            top_k_columns(cosine_steps(normalize_rows(block), self.matrix), count)
            for block in blocks
        )
        indices, scaled_scores = map(np.vstack, zip(*top_k))
        return indices, scaled_scores / SCORE_SCALE + 0.0

    def lists_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of each vector's nearest list."""
        return self.list_ids[self.closest(vectors, 1)[0].ravel()]

    def moved_to(self, sums: np.ndarray) -> Centroids:
        """Return centroids set to their normalized cluster sums, or unchanged if a sum is zero."""
        has_nonzero_sum = sums.any(axis=1, keepdims=True)
        return Centroids(
            self.list_ids, np.where(has_nonzero_sum, normalize_rows(sums), self.matrix)
        )


def train_centroids(
    vectors: DataFrame,
    n_lists: int = NUM_LISTS,
    dimension: int = DIMENSION,
    iterations: int = 25,
    tolerance: float = 0.002,
) -> Centroids:
    """Cluster every non-zero ``embedding`` by cosine similarity.

    Centroids are initialized with k-means|| (Bahmani et al., VLDB 2012). Each round samples
    candidates from all vectors, weighted by distance from earlier candidates, and tree-aggregates
    the per-task samples. Vectors are then summed by nearest candidate, and the sums are clustered.
    Training continues until an iteration improves the mean similarity by at most ``tolerance``.
    Fewer than ``n_lists`` centroids are returned if there are too few distinct directions.

    ``vectors`` is scanned once per step, so it should be materialized.
    """
    list_limit = max_lists(dimension) // SEEDING_ROUNDS - EXTRA_SEED_CANDIDATES
    if not 0 < n_lists <= list_limit:
        raise ValueError(
            f"One level of an index needs from 1 to {list_limit} lists, not {n_lists}"
        )
    points = vectors.select("embedding").where(is_nonzero("embedding"))
    candidates = Centroids(np.arange(0), np.zeros((0, dimension)))
    sample_size = n_lists + EXTRA_SEED_CANDIDATES
    for seed in range(SEEDING_ROUNDS):
        sample_partition = partial(
            _sample_candidates, earlier=candidates, count=sample_size, seed=seed
        )
        merge_samples = partial(
            _bottom_k_sample, count=sample_size, dimension=dimension
        )
        sample = tree_aggregate(
            points,
            sample_partition,
            merge_samples,
            SAMPLE_SCHEMA,
            8 * sample_size * (dimension + 1),
        )
        matrix = np.vstack([candidates.matrix, *directions(sample["embedding"])])
        candidates = Centroids(np.arange(len(matrix)), matrix)
        if len(sample) < sample_size:
            break
    if not len(candidates):
        return candidates

    shape = (len(candidates), dimension + 1)
    totals = sum_batches(points, partial(_sums_and_counts, candidates), shape)
    seeds = _cluster_candidates(
        candidates.matrix, totals[:, :-1], totals[:, -1], n_lists
    )
    return move_centroids(vectors, seeds, iterations, tolerance)


def move_centroids(
    vectors: DataFrame,
    centroids: Centroids,
    iterations: int,
    tolerance: float | None = None,
) -> Centroids:
    """Run Lloyd's algorithm, preserving list ids. Tasks return sums to avoid shuffling vectors."""
    points = vectors.select("embedding").where(is_nonzero("embedding"))
    for _ in range(iterations if len(centroids) else 0):
        shape = (len(centroids), centroids.dimension + 1)
        totals = sum_batches(points, partial(_sums_and_counts, centroids), shape)
        sums, count = totals[:, :-1], totals[:, -1].sum()
        previous_matrix = centroids.matrix
        centroids = centroids.moved_to(sums)
        shift = centroids.matrix - previous_matrix
        if (
            np.abs(shift).max() < 1e-13
            or tolerance
            and (shift * sums).sum() <= tolerance * count
        ):
            break
    return centroids


def assign_lists(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest ``list_id`` and the ``centroid_similarity`` to each non-zero vector."""

    @arrow_udf("list_id bigint, centroid_similarity double")
    def assign(embeddings: pa.Array) -> pa.Array:
        indices, similarities = centroids.closest(to_matrix(embeddings), 1)
        columns = [centroids.list_ids[indices.ravel()], similarities.ravel()]
        return pa.StructArray.from_arrays(columns, ["list_id", "centroid_similarity"])

    return (
        vectors.where(is_nonzero("embedding") & lit(len(centroids) > 0))
        .withColumn("filed", assign.asNondeterministic()("embedding"))
        .select(*vectors.columns, "filed.*")
    )


def probe_lists(queries: DataFrame, centroids: Centroids, probes: int) -> DataFrame:
    """Add ``cells`` to each valid query: the ids of the lists to probe, nearest first."""
    if probes < 1:
        raise ValueError(f"A search must probe at least one list, not {probes}")

    @arrow_udf("array<bigint>")
    def probe(embeddings: pa.Array) -> pa.Array:
        indices, _ = centroids.closest(
            to_matrix(embeddings), min(probes, len(centroids))
        )
        return from_matrix(centroids.list_ids[indices])

    queries = queries.where(is_usable("embedding", centroids.dimension))
    return queries.withColumn("cells", probe.asNondeterministic()("embedding"))


def search_index(
    queries: DataFrame,
    index: DataFrame,
    centroids: Centroids,
    k: int | str = TOP_K,
    probes: int = NUM_PROBES,
) -> DataFrame:
    """Return the top ``k`` vectors from each query's ``probes`` nearest lists.

    ``index`` has ``chunk_id`` and ``embedding``. If it is partitioned by ``list_id``, a small batch
    of queries reads only the lists it probes. Without that column, vectors are assigned to lists
    during the scoring pass.
    """
    if "list_id" in index.columns:
        vectors = index.select("chunk_id", "list_id", "embedding")
        match_spec = MatchSpec(cell="list_id")
    else:
        vectors = index.select("chunk_id", "embedding")
        vectors = vectors.where(is_nonzero("embedding") & lit(len(centroids) > 0))
        match_spec = MatchSpec(cell="list_id", cell_of=centroids.lists_of)
    queries = probe_lists(queries, centroids, probes)
    skip_broadcast = min(probes, len(centroids)) > MAX_BROADCAST_PROBES
    return nearest(queries, vectors, k, match_spec, centroids.dimension, skip_broadcast)


def direction_hashes(unit_vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each unit vector, rounded to six decimals."""
    multipliers = (
        np.random.default_rng(seed).integers(1 << 63, size=unit_vectors.shape[1]) | 1
    )
    return (np.rint(unit_vectors * 1e6).astype(np.int64) @ multipliers).view(np.uint64)


def sum_by_list(
    vectors: np.ndarray, assignments: np.ndarray, n_lists: int
) -> np.ndarray:
    """Sum the vectors in each list, given each vector's list index in ``assignments``."""
    order = np.argsort(assignments, kind="stable")
    nonempty_lists, starts = np.unique(assignments[order], return_index=True)
    sums = np.zeros((n_lists, vectors.shape[1]))
    for list_index, row_indices in zip(nonempty_lists, np.split(order, starts[1:])):
        sums[list_index] = vectors[row_indices].sum(axis=0)
    return sums


def _sums_and_counts(centroids: Centroids, batch: pa.RecordBatch) -> np.ndarray:
    unit_vectors = directions(batch["embedding"])
    assignments = centroids.closest(unit_vectors, 1)[0].ravel()
    counts = np.bincount(assignments, minlength=len(centroids))
    return np.column_stack(
        [sum_by_list(unit_vectors, assignments, len(centroids)), counts]
    )


def _sample_candidates(
    batches: Iterator[pa.RecordBatch], earlier: Centroids, count: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Return the ``count`` vectors in a partition with the lowest sampling keys (``lot``).

    The lowest keys across all partitions form a distance-weighted sample. Keys come from a hash of
    the unit vector, so duplicates share a key and the sample is independent of partitioning.
    """

    def add_sampling_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        unit_vectors = directions(batch["embedding"])
        distances = (
            1 - earlier.closest(unit_vectors, 1)[1][:, 0]
            if len(earlier)
            else np.ones(len(unit_vectors))
        )
        unit_vectors = unit_vectors[distances > 0]
        distances = distances[distances > 0]
        keys = (
            -np.log((direction_hashes(unit_vectors, seed) + 0.5) / 2.0**64) / distances
        )
        return pa.record_batch({"lot": keys, "embedding": from_matrix(unit_vectors)})

    return _bottom_k_sample(
        map(add_sampling_keys, iter_blocks(batches)), count, earlier.dimension
    )


def _bottom_k_sample(
    samples: Iterable[pa.RecordBatch], count: int, dimension: int
) -> Iterator[pa.RecordBatch]:
    keys = np.zeros(0)
    vectors = np.zeros((0, dimension))
    for sample in filter(len, samples):
        keys, indices = np.unique(np.append(keys, sample["lot"]), return_index=True)
        keys = keys[:count]
        vectors = np.vstack([vectors, to_matrix(sample["embedding"])])[indices[:count]]
    yield pa.record_batch({"lot": keys, "embedding": from_matrix(vectors)})


def _cluster_candidates(
    candidates: np.ndarray, sums: np.ndarray, weights: np.ndarray, n_lists: int
) -> Centroids:
    """Select seeds with greedy weighted k-means++, then refine them by clustering ``sums``."""
    rng = np.random.default_rng(0)
    seed_indices = []
    distances = np.full(len(candidates), 2.0)
    while len(seed_indices) < n_lists and (costs := weights * distances).any():
        trials = rng.choice(len(costs), TRIALS_PER_SEED, p=costs / costs.sum())
        similarities = cosine_steps(candidates[trials], candidates) / SCORE_SCALE
        trial_distances = np.clip(1 - similarities, 0, distances)
        best_trial = (trial_distances @ weights).argmin()
        seed_indices.append(trials[best_trial])
        distances = trial_distances[best_trial]
    seeds = Centroids(np.arange(len(seed_indices)), candidates[seed_indices])
    for _ in range(CANDIDATE_ITERATIONS):
        seeds = seeds.moved_to(sum_by_list(sums, seeds.lists_of(sums), len(seeds)))
    return seeds
