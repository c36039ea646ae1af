"""Point-in-time similarity join between timestamped requests and vectors with validity intervals.

Requests share a few query texts, so each query is scored against each version only once. Time is
split into epochs with roughly equal request counts, and a sweep over them keeps each query's
candidates: the versions outranked by fewer than k versions valid for the whole epoch. That leaves k
versions, plus the few that became valid or expired during the epoch. Each request then ranks the
candidates that were valid at its own timestamp.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    lit,
    percentile_approx,
    row_number,
    size,
    struct,
)
from pyspark.sql.types import StructType

from chunkwell.defaults import DIMENSION
from chunkwell.matrices import directions
from chunkwell.operators.joins import salted_join
from chunkwell.operators.neighbours import (
    SCORE_SCALE,
    UNDEFINED_SCORE,
    cosine_steps,
    score_in_blocks,
)
from chunkwell.session import written

EPOCHS = 64
VERSIONS_PER_PRODUCT = 128


def nearest_as_of(
    requests: DataFrame,
    queries: DataFrame,
    versions: DataFrame,
    tie_break: Sequence[str],
    dimension: int = DIMENSION,
    num_epochs: int = EPOCHS,
) -> DataFrame:
    """Return the exact top ``k`` versions per request, among those valid at its ``requested_at``.

    ``requests`` also has ``request_id`` and a ``query_id``, whose ``embedding`` is in ``queries``;
    both DataFrames should be materialized. A version has an ``embedding`` and is valid from
    ``valid_from`` (inclusive) to ``valid_to`` (exclusive), where null means unbounded. The result
    has ``request_id``, the versions' other columns, ``similarity`` and ``rank``. ``num_epochs``
    has no effect on the result.
    """
    quantiles = [i / num_epochs for i in range(num_epochs)]
    epoch_starts = (
        requests.agg(percentile_approx("requested_at", quantiles)).first()[0] or []
    )
    epoch_starts = lit([start.isoformat() for start in epoch_starts]).cast(
        "array<timestamp_ntz>"
    )
    started_epochs = F.filter(epoch_starts, lambda start: start <= col("requested_at"))
    requests = requests.withColumn("epoch", size(started_epochs))
    spans = (
        requests.groupBy("epoch")
        .agg(F.min("requested_at"), F.max("requested_at"))
        .toArrow()
    )

    epoch_limits = (
        requests.groupBy("query_id", "epoch")
        .agg(F.max("k").cast("long").alias("k"))
        .groupBy("query_id")
        .agg(collect_list(struct("epoch", "k")).alias("wishes"))
    )
    queries = (
        queries.select("query_id", "embedding")
        .hint("merge")
        .join(epoch_limits, "query_id")
    )
    versions = versions.where(~(col("valid_from") >= col("valid_to")).eqNullSafe(True))
    payload = versions.drop("embedding")
    schema = StructType([queries.schema["query_id"], *payload.schema]).toNullable()
    schema.add("similarity", "double").add("epoch", "long").add("places", "long")
    block_candidates = score_in_blocks(
        written(queries, "queries"),
        versions,
        partial(_find_candidates, spans, tie_break),
        schema.add("lasts", "boolean"),
        row_key=tie_break,
        query_bytes=lit(4 * dimension + 16 * num_epochs),
        row_bytes=lit(4 * dimension + 256),
    )

    rank_window = Window.orderBy(desc("similarity"), *tie_break)
    preceding_window = rank_window.partitionBy("query_id", "epoch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    candidates = block_candidates.withColumn(
        "ahead", count_if("lasts").over(preceding_window)
    )
    candidates = written(candidates.where(col("ahead") < col("places")), "contenders")
    as_of = col("requested_at")
    return (
        salted_join(requests, candidates, ["query_id", "epoch"], [F.hash("request_id")])
        .where(
            ~((as_of < col("valid_from")) | (as_of >= col("valid_to"))).eqNullSafe(True)
        )
        .withColumn("rank", row_number().over(rank_window.partitionBy("request_id")))
        .where(col("rank") <= col("k"))
        .select("request_id", *payload.columns, "similarity", "rank")
    )


def _find_candidates(
    spans: pa.Table,
    tie_break: Sequence[str],
    queries: pa.Table,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sweep = EpochSweep(queries, spans, tie_break)
    for batch in batches:
        for offset in range(0, len(batch), VERSIONS_PER_PRODUCT):
            sweep.offer(batch.slice(offset, VERSIONS_PER_PRODUCT))
    yield from sweep.contenders()


class EpochSweep:
    """Tracks the top-k candidates for a block of queries across all versions scored so far.

    ``spans`` has each epoch's number and the timestamps of its first and last requests.
    """

    def __init__(self, queries: pa.Table, spans: pa.Table, tie_break: Sequence[str]):
        self._ids = queries["query_id"]
        self._directions = directions(queries["embedding"])
        self._spans = list(zip(*(column.to_numpy() for column in spans.columns)))
        self._order = [("query", "ascending"), ("steps", "descending")]
        self._order += [(name, "ascending") for name in tie_break]

        epoch_limits = queries["wishes"].combine_chunks()
        epochs, k = (column.to_numpy() for column in epoch_limits.flatten().flatten())
        self._places = np.zeros((pc.max(spans[0]).as_py() + 1, len(queries)), np.int64)
        self._places[epochs, pc.list_parent_indices(epoch_limits).to_numpy()] = k
        # Pruning threshold per epoch and query: a lower bound on the k-th best score among
        # versions valid for the whole epoch.
        self._floors = np.where(self._places > 0, UNDEFINED_SCORE, np.inf)
        self._pairs: list[pa.Table] = []

    def offer(self, versions: pa.RecordBatch) -> None:
        """Score a batch of versions, pruning outranked pairs whenever the buffer has doubled."""
        unit_vectors = directions(versions["embedding"])
        scores = cosine_steps(self._directions, unit_vectors)
        scores[~self._directions.any(axis=1)] = UNDEFINED_SCORE
        scores[:, ~unit_vectors.any(axis=1)] = UNDEFINED_SCORE
        rows, columns = np.nonzero(scores >= self._floors.min(axis=0)[:, None])
        if not len(rows):
            return
        pairs = pa.table(versions.drop_columns("embedding").take(columns))
        pairs = pairs.append_column("query", [rows]).append_column(
            "steps", [scores[rows, columns]]
        )
        self._pairs.append(pairs)
        if sum(map(len, self._pairs)) >= 2 * len(self._pairs[0]):
            pairs = pa.concat_tables(self._pairs).sort_by(self._order)
            is_candidate = np.zeros(len(pairs), bool)
            for _, is_epoch_candidate, _ in self._sweep(pairs):
                is_candidate |= is_epoch_candidate
            self._pairs = [pairs.filter(is_candidate)]

    def contenders(self) -> Iterator[pa.RecordBatch]:
        """Yield the candidates for each epoch.

        ``places`` is the largest k requested for the query in that epoch, and ``lasts`` is true
        if the version is valid for the whole epoch.
        """
        if not self._pairs:
            return
        pairs = pa.concat_tables(self._pairs).sort_by(self._order)
        for epoch, is_candidate, covers_epoch in self._sweep(pairs):
            candidates = pairs.filter(is_candidate)
            query_idx = candidates["query"].to_numpy()
            scores = candidates["steps"].to_numpy()
            payload = candidates.drop_columns(["query", "steps"])
            columns = {
                "query_id": self._ids.take(query_idx),
                **dict(zip(payload.column_names, payload.columns)),
                "similarity": pa.array(
                    scores / SCORE_SCALE + 0.0, mask=scores == UNDEFINED_SCORE
                ),
                "epoch": np.full(len(candidates), epoch, np.int64),
                "places": self._places[epoch, query_idx],
                "lasts": covers_epoch[is_candidate],
            }
            yield from pa.table(columns).to_batches()

    def _sweep(self, pairs: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(epoch, is_candidate, covers_epoch)``, with boolean masks over the sorted pairs.

        As a side effect, this tightens the pruning thresholds in ``_floors``.
        """
        query_idx = pairs["query"].to_numpy()
        scores = pairs["steps"].to_numpy()
        valid_from = pairs["valid_from"].to_numpy()
        valid_to = pairs["valid_to"].to_numpy()
        query_offsets = np.searchsorted(query_idx, query_idx)
        for epoch, epoch_start, epoch_end in self._spans:
            # Any comparison with a null (unbounded) endpoint is false.
            covers_epoch = ~((valid_from > epoch_start) | (valid_to <= epoch_end))
            overlaps_epoch = ~((valid_from > epoch_end) | (valid_to <= epoch_start))
            prefix_counts = covers_epoch.cumsum() - covers_epoch
            free_slots = self._places[epoch, query_idx] - (
                prefix_counts - prefix_counts[query_offsets]
            )
            is_kth_best = covers_epoch & (free_slots == 1)
            self._floors[epoch, query_idx[is_kth_best]] = scores[is_kth_best]
            yield epoch, overlaps_epoch & (free_slots > 0), covers_epoch
