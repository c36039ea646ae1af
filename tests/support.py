"""Test helpers for reading tables without Spark and comparing results."""

from __future__ import annotations

import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import AccumulatorParam
from pyspark.sql import DataFrame, SparkSession

from chunkwell import Embedder, HashingEmbedder, Store
from chunkwell.jobs.maintenance import create_store_from_exports

FLOAT_TOLERANCE = 1.1e-9


class Tables:
    """A directory of input tables, each exposed as an attribute holding a list of dicts."""

    def __init__(self, folder: Path):
        self.path = str(folder)

    def __getattr__(self, name: str) -> list[dict]:
        if name.startswith("_"):
            raise AttributeError(name)
        return _read(f"{self.path}/{name}.parquet")

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for file in Path(self.path).glob("*.parquet"):
                connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
            return pa.table(connection.sql(statement))


@cache
def _read(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


class RecordingEmbedder(Embedder):
    """Wrapper around the default embedder that records its input texts in an accumulator."""

    def __init__(self, spark: SparkSession):
        self.model = HashingEmbedder()
        self.name, self.dimension = self.model.name, self.model.dimension
        self.texts = spark.sparkContext.accumulator([], _ListAccumulatorParam())

    def embed(self, texts: pa.Array):
        self.texts.add(texts.to_pylist())
        return self.model.embed(texts)

    def assert_saw(self, texts: Iterable[str]) -> None:
        """Assert that exactly these texts were embedded, each at most as often as it is listed."""
        actual_counts = Counter(self.texts.value)
        max_counts = Counter(texts)
        assert actual_counts.keys() == max_counts.keys() and actual_counts <= max_counts


class _ListAccumulatorParam(AccumulatorParam):
    def zero(self, value: list) -> list:
        return []

    def addInPlace(self, first: list, second: list) -> list:
        return first + second


def create_store_from_export(spark: SparkSession, data_dir: str, folder: Path) -> Store:
    store = Store(spark, folder)
    create_store_from_exports(store, data_dir)
    return store


def rows_of(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def group_rows(rows: Iterable[dict], key: str | Callable) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key] if isinstance(key, str) else key(row)].append(row)
    return groups


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the ids of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def assert_rows(df: DataFrame, expected: Iterable[dict], *keys: str) -> None:
    """Assert that ``df`` matches ``expected``, ignoring row order and extra expected columns."""
    actual = sorted(rows_of(df), key=itemgetter(*keys))
    expected = sorted(expected, key=itemgetter(*keys))
    assert list(map(itemgetter(*keys), actual)) == list(
        map(itemgetter(*keys), expected)
    )
    for row, expected_row in zip(actual, expected):
        for column, value in row.items():
            assert _values_match(value, expected_row[column]), (
                row,
                column,
                expected_row[column],
            )


def compute_recall(
    hits: list[dict],
    query_col: str,
    id_col: str,
    ground_truth: dict[object, tuple[list, int]],
) -> float:
    """Return recall@k against exact search, counting ties with the k-th result as correct.

    ``ground_truth`` maps each query to its full ranking and k. Also asserts that every hit has the
    correct score and rank, regardless of recall.
    """
    n_correct, hits = 0, group_rows(sorted(hits, key=itemgetter("rank")), query_col)
    assert hits.keys() == ground_truth.keys()
    for key, (ranking, k) in ground_truth.items():
        scores = dict(ranking)
        sort_keys = [(-hit["similarity"], hit[id_col]) for hit in hits[key]]
        assert sort_keys == sorted(set(sort_keys))[:k]
        for rank, hit in enumerate(hits[key], 1):
            assert hit["rank"] == rank
            assert _values_match(hit["similarity"], scores[hit[id_col]])
            n_correct += scores[hit[id_col]] >= ranking[:k][-1][1]
    return n_correct / sum(len(ranking[:k]) for ranking, k in ground_truth.values())


def assert_stored_ids_preserved(store: Store, tables: Tables) -> None:
    """Assert that exported documents and chunks still in the store keep their original ids."""
    snapshot = store.snapshot()
    for exported_rows, stored_df, key in [
        (tables.store_documents, snapshot.documents, itemgetter("filepath")),
        (
            tables.store_chunks,
            snapshot.chunks,
            itemgetter("document_id", "chunk_index"),
        ),
    ]:
        exported_ids = {key(row): row["id"] for row in exported_rows}
        assert all(
            exported_ids.get(key(row), row["id"]) == row["id"]
            for row in rows_of(stored_df)
        )


def assert_no_new_integrity_violations(store: Store, tables: Tables) -> None:
    """Assert that ids are unique and that orphaned foreign keys match those in the export."""

    def find_orphans(
        documents: list[dict], chunks: list[dict], vectors: list[dict]
    ) -> tuple[set, set]:
        for rows, key in [(documents, "id"), (chunks, "id"), (vectors, "chunk_id")]:
            assert len(group_rows(rows, key)) == len(rows)
        return (
            group_rows(chunks, "document_id").keys() - group_rows(documents, "id"),
            group_rows(vectors, "chunk_id").keys() - group_rows(chunks, "id"),
        )

    snapshot = store.snapshot()
    stored = map(
        rows_of,
        (snapshot.documents, snapshot.chunks, snapshot.embeddings.select("chunk_id")),
    )
    exported = tables.store_documents, tables.store_chunks, tables.store_vectors
    assert find_orphans(*stored) == find_orphans(*exported)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-15, abs_tol=FLOAT_TOLERANCE)
    return actual == expected
