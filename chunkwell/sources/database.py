"""Bulk upserts of embedded chunks into a relational database, over any DB-API connection.

Loads are validated in Spark. All rows of the valid loads are inserted into a staging table, evenly
partitioned across tasks regardless of load size. Each load is then merged into the target tables
with a few set-based statements in its own transaction. A version table ensures that only a newer
row can overwrite a chunk, so the result does not depend on commit order or on whether another load
is rejected. Both steps are idempotent, so failed tasks can be retried safely.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from chunkwell.defaults import DIMENSION
from chunkwell.expressions import vector_literal
from chunkwell.operators.joins import salted_join
from chunkwell.operators.validation import validate_staged, validate_transactions
from chunkwell.session import new_scratch_path, scratch_folder

ROWS_PER_STATEMENT = 100
STAGING_COLUMNS = {
    "run_id": "TEXT",
    "load_id": "BIGINT",
    "stage_id": "BIGINT",
    "staged_at": "TIMESTAMP",
    "filepath": "TEXT",
    "filename": "TEXT",
    "chunk_index": "INTEGER",
    "page_content": "TEXT",
    "start_char": "INTEGER",
    "end_char": "INTEGER",
    "metadata_json": "TEXT",
    "embedding": "TEXT",
}


@dataclass(frozen=True)
class Dialect:
    """The parameter placeholder and the three column types that vary between databases."""

    parameter: str
    key_type: str
    json_type: str
    vector_type: str


POSTGRESQL = Dialect(
    "%s", "BIGINT GENERATED BY DEFAULT AS IDENTITY", "JSONB", "VECTOR({dimension})"
)
SQLITE = Dialect("?", "INTEGER", "TEXT", "TEXT")


@dataclass(frozen=True)
class Database:
    """A relational database sink for embedded chunks.

    ``connect`` is called on executors, by at most ``connections`` concurrent tasks.
    A PostgreSQL database must have the pgvector extension installed.
    """

    connect: Callable[[], Any]
    dialect: Dialect = POSTGRESQL
    connections: int = 8
    dimension: int = DIMENSION

    def create_tables(self) -> None:
        """Create the three target tables and the version and staging tables, if missing."""
        created_at_ddl = "created_at TIMESTAMP DEFAULT CURRENT_TIMESTAMP"
        tables = {
            "documents": f"""
                id {self.dialect.key_type} PRIMARY KEY, filepath TEXT NOT NULL UNIQUE,
                filename TEXT NOT NULL, {created_at_ddl},
                updated_at TIMESTAMP DEFAULT CURRENT_TIMESTAMP""",
            "chunks": f"""
                id {self.dialect.key_type} PRIMARY KEY,
                document_id BIGINT NOT NULL REFERENCES documents ON DELETE CASCADE,
                chunk_text TEXT NOT NULL, chunk_index INTEGER NOT NULL, start_char INTEGER,
                end_char INTEGER, metadata {self.dialect.json_type}, {created_at_ddl},
                UNIQUE (document_id, chunk_index)""",
            "embeddings": f"""
                chunk_id BIGINT PRIMARY KEY REFERENCES chunks ON DELETE CASCADE,
                embedding {self._vector_type} NOT NULL, {created_at_ddl}""",
            "chunk_versions": """
                document_id BIGINT REFERENCES documents ON DELETE CASCADE, chunk_index INTEGER,
                staged_at TIMESTAMP, stage_id BIGINT, PRIMARY KEY (document_id, chunk_index)""",
            "staging": "".join(
                f"{name} {sql_type}, " for name, sql_type in STAGING_COLUMNS.items()
            )
            + "PRIMARY KEY (run_id, load_id, stage_id)",
        }
        with closing(self.connect()) as connection:
            for name, columns in tables.items():
                connection.cursor().execute(
                    f"CREATE TABLE IF NOT EXISTS {name} ({columns})"
                )
            connection.commit()

    def upsert(self, staged: DataFrame, documents: DataFrame) -> DataFrame:
        """Upsert staged rows, one transaction per ``load_id``, and return each load's outcome.

        A load is rolled back if it violates a store constraint or the database rejects it, with the
        cause in ``reason``. Documents are matched by path, and the database generates its own ids.
        """
        spark = staged.sparkSession
        run_id = uuid.uuid4().hex
        output_path = new_scratch_path(spark, "loads")
        self.create_tables()
        with scratch_folder(spark) as work_dir:
            validate_staged(staged, documents, self.dimension).write.parquet(
                f"{work_dir}/rows"
            )
            rows = spark.read.parquet(f"{work_dir}/rows")
            loads = validate_transactions(rows, "load_id", ["doc_id", "chunk_index"])
            loads.write.parquet(f"{work_dir}/loads")
            loads = spark.read.parquet(f"{work_dir}/loads")

            valid_loads = loads.where(col("outcome") == "committed").select("load_id")
            files = documents.select(col("id").alias("doc_id"), "filepath", "filename")
            rows = salted_join(
                rows, valid_loads, ["load_id"], ["stage_id"], "left_semi"
            )
            rows = (
                salted_join(rows, files, ["doc_id"], ["stage_id"])
                .withColumn("run_id", lit(run_id))
                .withColumn("staged_at", col("staged_at").cast("string"))
                .withColumn("embedding", vector_literal("embedding"))
                .select(*STAGING_COLUMNS)
            )
            rows.repartition(self.connections).mapInArrow(
                self._stage, "staged long"
            ).count()

            rejected_loads = valid_loads.repartition(self.connections).mapInArrow(
                partial(self._commit, run_id), "load_id long, rejection string"
            )
            rejected_loads.write.parquet(f"{work_dir}/rejected")
            reason = coalesce("reason", "rejection")
            outcomes = loads.join(
                spark.read.parquet(f"{work_dir}/rejected"), "load_id", "left"
            ).select(
                "load_id",
                "n_rows",
                when(reason.isNull(), "committed")
                .otherwise("rolled_back")
                .alias("outcome"),
                reason.alias("reason"),
            )
            outcomes.write.parquet(output_path)

        # Keep rejected loads staged until now, or a retried task would treat them as committed.
        with closing(self.connect()) as connection:
            run_filter = f"run_id = {self.dialect.parameter}"
            connection.cursor().execute(
                f"DELETE FROM staging WHERE {run_filter}", (run_id,)
            )
            connection.commit()
        return spark.read.parquet(output_path)

    @property
    def _vector_type(self) -> str:
        return self.dialect.vector_type.format(dimension=self.dimension)

    def _stage(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_template = f"({', '.join([self.dialect.parameter] * len(STAGING_COLUMNS))})"
        with closing(self.connect()) as connection:
            for batch in batches:
                for offset in range(0, len(batch), ROWS_PER_STATEMENT):
                    rows = batch.slice(offset, ROWS_PER_STATEMENT).to_pylist()
                    placeholders = ", ".join([row_template] * len(rows))
                    connection.cursor().execute(
                        f"INSERT INTO staging VALUES {placeholders} ON CONFLICT DO NOTHING",
                        [value for row in rows for value in row.values()],
                    )
                connection.commit()
                yield pa.record_batch({"staged": [len(batch)]})

    def _commit(
        self, run_id: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Commit each load and yield those the database rejects. Operational errors propagate."""
        with closing(self.connect()) as connection:
            for load_id in chain.from_iterable(
                batch["load_id"].to_pylist() for batch in batches
            ):
                try:
                    for statement in self._statements():
                        connection.cursor().execute(statement, (run_id, load_id))
                    connection.commit()
                except (connection.IntegrityError, connection.DataError) as error:
                    connection.rollback()
                    yield pa.record_batch(
                        {"load_id": [load_id], "rejection": [str(error)]}
                    )

    def _statements(self) -> list[str]:
        """Build the SQL to merge one staged load. Paths are locked in order to avoid deadlocks."""
        load_filter = (
            f"run_id = {self.dialect.parameter} AND load_id = {self.dialect.parameter}"
        )
        source = "staging s JOIN documents d ON d.filepath = s.filepath"
        latest_source = f"""{source} JOIN chunk_versions v ON v.document_id = d.id
            AND v.chunk_index = s.chunk_index
            AND v.staged_at = s.staged_at AND v.stage_id = s.stage_id"""
        newer_version_filter = """ WHERE (excluded.staged_at, excluded.stage_id)
            > (chunk_versions.staged_at, chunk_versions.stage_id)"""
        version_columns = ["staged_at", "stage_id"]
        content_columns = ["chunk_text", "start_char", "end_char", "metadata"]
        return [
            _build_upsert_sql(
                "documents",
                ["filepath"],
                ["filename", "updated_at"],
                f"""SELECT filepath, min(filename), CURRENT_TIMESTAMP FROM staging
                    WHERE {load_filter} GROUP BY filepath ORDER BY filepath""",
                replaced=["updated_at"],
            ),
            _build_upsert_sql(
                "chunk_versions",
                ["document_id", "chunk_index"],
                version_columns,
                f"SELECT d.id, chunk_index, staged_at, stage_id FROM {source} WHERE {load_filter}",
                replaced=version_columns,
            )
            + newer_version_filter,
            _build_upsert_sql(
                "chunks",
                ["document_id", "chunk_index"],
                content_columns,
                f"""SELECT d.id, s.chunk_index, s.page_content, s.start_char, s.end_char,
                    CAST(s.metadata_json AS {self.dialect.json_type})
                    FROM {latest_source} WHERE {load_filter}""",
                replaced=content_columns,
            ),
            _build_upsert_sql(
                "embeddings",
                ["chunk_id"],
                ["embedding"],
                f"""SELECT c.id, CAST(s.embedding AS {self._vector_type}) FROM {latest_source}
                    JOIN chunks c ON c.document_id = d.id AND c.chunk_index = s.chunk_index
                    WHERE {load_filter}""",
                replaced=["embedding"],
            ),
            f"DELETE FROM staging WHERE {load_filter}",
        ]


def _build_upsert_sql(
    table: str,
    key_columns: list[str],
    value_columns: list[str],
    select_sql: str,
    replaced: list[str],
) -> str:
    assignments = ", ".join(f"{name} = excluded.{name}" for name in replaced)
    return (
        f"INSERT INTO {table} ({', '.join(key_columns + value_columns)}) {select_sql} "
        f"ON CONFLICT ({', '.join(key_columns)}) DO UPDATE SET {assignments}"
    )
