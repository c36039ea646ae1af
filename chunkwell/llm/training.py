"""Shared classifier utilities: the holdout split, bounded stratified sampling and an optimiser."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

FOLDS = 5
MAX_LABELS = 1000
OVERSAMPLING = 2


def is_held_out() -> Column:
    """Flag the holdout set: a fifth of the documents by ``doc_id`` hash, plus any with null ids."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    return coalesce(fold == 0, lit(True))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample distinct, untruncated texts with labels, up to ``max_rows`` and ``max_bytes`` total.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. Each label
    gets an equal share of both limits, filled in ``doc_id`` hash order. This keeps the sample
    deterministic and stops frequent labels from displacing rare ones.
    """
    labels = labels.select("doc_id", "label").dropna()
    counts = labels.groupBy("label").count().limit(MAX_LABELS + 1).toArrow()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"A classifier can tell at most {MAX_LABELS:,} labels apart")
    rows_per_label = max_rows // max(len(counts), 1)
    bytes_per_label = max_bytes // max(len(counts), 1)

    sample_key = pmod(xxhash64("doc_id"), lit(1 << 52)) / (1 << 52)
    rank_window = Window.partitionBy("label").orderBy("lot", "doc_id")
    sampled_labels = (
        labels.join(broadcast(docs.sparkSession.createDataFrame(counts)), "label")
        .withColumn("lot", sample_key)
        .where(col("lot") * col("count") < OVERSAMPLING * rows_per_label)
        .distinct()
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= rows_per_label)
    )
    cumulative_window = Window.partitionBy("label").orderBy("place", "text")
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("text", make_valid_utf8(coalesce("text", lit(""))))
        .where(octet_length("text") <= bytes_per_label)
        .groupBy("label", "text")
        .agg(F.min("place").alias("place"))
        .withColumn("bytes", F.sum(octet_length("text")).over(cumulative_window))
        .withColumn("place", row_number().over(cumulative_window))
        .where((col("place") <= rows_per_label) & (col("bytes") <= bytes_per_label))
    )
    sorted_sample = sample.toArrow().sort_by(
        [("place", "ascending"), ("label", "ascending")]
    )
    return sorted_sample.select(["text", "label"])


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates named weight arrays in place."""

    def __init__(self, weights: dict[str, np.ndarray], learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: dict[str, np.ndarray], pace: float = 1.0) -> None:
        self._steps += 1
        step_size = (
            pace * self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, weights in self._weights.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradients[name] - first_moment)
            second_moment += 0.001 * (gradients[name] ** 2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
