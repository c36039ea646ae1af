"""Tests for linking similar chunks: hierarchical clustering and NN-descent refinement."""

import logging
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from chunkwell.matrices import from_matrix
from chunkwell.operators import splitting
from tests import models
from tests.test_indexing import get_nonzero_vectors


def make_store_dfs(spark, matrix, document_ids):
    ids = np.arange(len(matrix))
    embeddings = from_matrix(np.float32(matrix))
    vectors = spark.createDataFrame(
        pa.table({"chunk_id": ids, "embedding": embeddings})
    )
    return vectors, spark.createDataFrame(
        pa.table({"id": ids, "document_id": document_ids})
    )


def test_split_groups_trains_on_all_vectors_of_oversized_list(spark, monkeypatch):
    """With a single centroid, omitting any vector from any block would shift the result."""
    monkeypatch.setattr(splitting, "BLOCK_VECTORS", 16)
    matrix = np.float32(np.eye(300)[0] * 50 + np.eye(300))
    members = spark.createDataFrame(
        pa.table({"lot": range(300), "embedding": from_matrix(matrix)})
    )
    group = {"parent_id": 0, "count": 300, "wanted": 1, "weight": 1}
    members = members.withColumns({name: lit(value) for name, value in group.items()})
    (child,) = splitting.split_groups(members, 300, widest=2, iterations=4).collect()
    assert child.centroid == pytest.approx(
        models.unit(models.unit(matrix).sum(axis=0)), rel=0.01
    )
