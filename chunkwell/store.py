"""Transactional store of Parquet tables for documents, chunks and embeddings.

Spark cannot overwrite a folder it is reading and has no multi-table commit. Jobs therefore only
write new folders, then publish a small manifest that lists the active ones. Tables are
merge-on-read: the base folders, minus the keys in the change folders, plus the latest changed rows.
The amount written by a load thus depends on the size of the change, not the size of the store.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, raise_error, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from chunkwell.defaults import DIMENSION
from chunkwell.embedders import Embedder
from chunkwell.expressions import is_well_formed
from chunkwell.operators.joins import broadcast_threshold, fits_broadcast, salted_join
from chunkwell.session import prepare_session
from chunkwell.sources.filesystem import HadoopPath

ID = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
COUNT = LongType()
NUMBER = DoubleType()
VECTOR = ArrayType(FloatType())

MAX_FOLDERS = 16
# Changes are compacted into a table's base once they reach this fraction of its size.
COMPACTION_SHARE = 0.5
BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#{}": "true",
    "parquet.bloom.filter.fpp#{}": "0.00001",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#{}": "10",
}
# Dictionary encoding compresses count vectors and half-precision vectors, which have at most 65,536
# distinct values. For other vectors, the writer should fall back to plain encoding early.
VECTOR_DICTIONARY_BYTES = 4 << 16


def required(name: str, data_type: DataType, comment: str) -> StructField:
    """Define a non-nullable column. The constraint is enforced on write."""
    return StructField(name, data_type, False, {"comment": comment})


def optional(name: str, data_type: DataType, comment: str) -> StructField:
    """Define a nullable column."""
    return StructField(name, data_type, True, {"comment": comment})


@dataclass(frozen=True)
class Table:
    """A table definition: schema, primary key and storage layout.

    ``tracking`` columns are internal metadata excluded from exports. ``lookup_keys`` are used for
    point lookups by searches and small loads; each gets a Bloom filter in every row group.
    """

    name: str
    comment: str
    key: tuple[str, ...]
    columns: tuple[StructField, ...]
    tracking: tuple[StructField, ...] = ()
    partition_by: str | None = None
    sort_by: str | None = None
    lookup_keys: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def file_schema(self) -> StructType:
        """The schema as read from Parquet: all columns, nullable and with their comments."""
        return StructType(list(self.columns + self.tracking)).toNullable()

    def checked(self, df: DataFrame, dimension: int) -> DataFrame:
        """Apply the declared types and comments to ``df``. Constraint violations fail the job."""
        validated_columns = []
        for column in self.columns:
            value = col(column.name).cast(column.dataType)
            if not column.nullable:
                is_valid, expected = value.isNotNull(), "a value"
                if column.dataType == VECTOR:
                    is_valid = is_well_formed(value, dimension)
                    expected = f"{dimension} finite numbers"
                error = raise_error(f"{self.name}.{column.name} must hold {expected}")
                value = when(is_valid, value).otherwise(error)
            validated_columns.append(value.alias(column.name, metadata=column.metadata))
        return df.select(
            *validated_columns, *(name for name in df.columns if name not in self.names)
        )


DOCUMENTS = Table(
    name="documents",
    comment="One row per stored file",
    key=("id",),
    columns=(
        required("id", ID, "Stays the same when the file is loaded again"),
        required("filepath", TEXT, "Unique path, compared exactly"),
        required("filename", TEXT, "The name given at the first load"),
        optional("created_at", TIME, "Time of the first load"),
        optional("updated_at", TIME, "Time of the latest load"),
    ),
    lookup_keys=("filepath", "id"),
)

CHUNKS = Table(
    name="chunks",
    comment="One row per passage of a document",
    key=("id",),
    columns=(
        required("id", ID, "Stays the same when the position is written again"),
        required("document_id", ID, "The document that the chunk is deleted with"),
        required("chunk_text", TEXT, "The passage"),
        required("chunk_index", INT, "Counts from 0; unique within the document"),
        optional("start_char", INT, "Running offset of the first character"),
        optional("end_char", INT, "Running offset past the last character"),
        optional("metadata", TEXT, "Provenance and the caller's keys, as JSON"),
        optional("created_at", TIME, "Time of the first write"),
    ),
    tracking=(
        optional("arrived_at", TIME, "Event time of the stored version"),
        optional(
            "arrival_id",
            ID,
            "The delivery, record or staged row behind the stored version",
        ),
    ),
    lookup_keys=("document_id", "id"),
)

EMBEDDINGS = Table(
    name="embeddings",
    comment="At most one vector per chunk",
    key=("chunk_id",),
    columns=(
        required("chunk_id", ID, "The chunk that the vector is deleted with"),
        required(
            "embedding", VECTOR, "Finite numbers, as many as the store's dimension"
        ),
        optional("created_at", TIME, "Time of the first write"),
    ),
    lookup_keys=("chunk_id",),
)

CENTROIDS = Table(
    name="centroids",
    comment="One row per list of the vector index",
    key=("list_id",),
    columns=(
        required("list_id", ID, "Counts from 0"),
        required(
            "centroid", ArrayType(NUMBER), "The direction that the list stands for"
        ),
    ),
)

INDEX = Table(
    name="index",
    comment="Every vector that is not all zero, filed under its nearest centroid",
    key=("chunk_id",),
    columns=(
        required("chunk_id", ID, "The chunk that the vector belongs to"),
        required("embedding", VECTOR, "A copy of the vector"),
        required("list_id", ID, "Each list is a folder of its own"),
    ),
    partition_by="list_id",
)

REGIONS = Table(
    name="regions",
    comment="One row per region of an index in two levels",
    key=("region_id",),
    columns=(
        required("region_id", ID, "Each region is a folder of the index"),
        required(
            "centroid", ArrayType(NUMBER), "The direction that the region stands for"
        ),
    ),
)

# Layouts of the centroid and index tables for a two-level index with regions.
REGIONAL_CENTROIDS = replace(
    CENTROIDS, columns=(*CENTROIDS.columns, REGIONS.columns[0])
)
REGIONAL_INDEX = replace(
    INDEX,
    columns=(*INDEX.columns[:2], CENTROIDS.columns[0], REGIONS.columns[0]),
    partition_by="region_id",
    sort_by="list_id",
)

CORE_TABLES = (DOCUMENTS, CHUNKS, EMBEDDINGS)

# Maps each table with store-generated ids to the child table and column that reference it.
FOREIGN_KEYS = {DOCUMENTS: (CHUNKS, "document_id"), CHUNKS: (EMBEDDINGS, "chunk_id")}


class Snapshot:
    """A view of one store version, isolated from later commits."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.root = root
        self._manifest = manifest

    @property
    def version(self) -> int:
        return self._manifest["version"]

    @property
    def embedder_name(self) -> str | None:
        """The recorded embedder name, or None if the vectors come from an external model."""
        return self._manifest.get("embedder")

    @property
    def dimension(self) -> int:
        return self._manifest.get("dimension", DIMENSION)

    @property
    def documents(self) -> DataFrame:
        return self.read(DOCUMENTS)

    @property
    def chunks(self) -> DataFrame:
        return self.read(CHUNKS)

    @property
    def embeddings(self) -> DataFrame:
        return self.read(EMBEDDINGS)

    def has(self, table: Table) -> bool:
        return table.name in self._manifest["tables"]

    def read(self, table: Table, with_actions: bool = False) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it does not exist.

        ``with_actions`` adds each row's latest ``action`` since the table was last fully rewritten.
        """
        if base_folders := self._folders(table, "base"):
            df = self._scan(table, base_folders)
        else:
            df = self.spark.range(0).select().to(table.file_schema).limit(0)
        df = df.withColumn("action", lit("kept"))
        if change_folders := self._folders(table, "changes"):
            changes = self._scan(table, change_folders, are_changes=True)
            versions = changes.unionByName(df.withColumn("change_number", lit(-1)))
            df = _drop_superseded(versions, changes, table).where(
                col("action") != "deleted"
            )
        return df if with_actions else df.drop("action")

    def contents(self, with_orphans: bool = False) -> DataFrame:
        """Join each chunk to its nullable ``embedding`` and document path, name and update time.

        Chunks without a document are excluded unless ``with_orphans`` is set.
        """
        chunks = self.chunks.withColumnRenamed("id", "chunk_id")
        documents = self.documents.drop("created_at").withColumnRenamed(
            "id", "document_id"
        )
        embeddings = self.embeddings.select("chunk_id", "embedding")
        join_type = "left" if with_orphans else "inner"
        joined = salted_join(
            chunks, documents, ["document_id"], ["chunk_index"], join_type
        )
        return joined.join(embeddings.hint("merge"), "chunk_id", "left")

    def report(self, name: str) -> DataFrame:
        """Return the deduplicated rows that jobs have written to the report ``name``."""
        paths = map(self._resolve, self._manifest["reports"][name])
        return self.spark.read.parquet(*paths, mergeSchema=True).distinct()

    def check_embedder(self, embedder: Embedder) -> None:
        """Raise ``ValueError`` if the embedder is incompatible with the stored vectors."""
        if "dimension" not in self._manifest:
            return
        if embedder.dimension != self.dimension or self.embedder_name not in (
            None,
            embedder.name,
        ):
            raise ValueError(
                f"The store holds vectors of {self.embedder_name or 'an outside model'} with "
                f"dimension {self.dimension}, not of {embedder.name} with {embedder.dimension}"
            )

    def _scan(
        self, table: Table, folders: list[str], are_changes: bool = False
    ) -> DataFrame:
        """Read the folders, one at a time if partitioned: partition discovery needs one root."""
        schema = table.file_schema
        paths = [self._resolve(folder) for folder in folders]
        if are_changes:
            schema = schema.add("action", "string").add("change_number", "integer")
        reader = self.spark.read.schema(schema)
        if table.partition_by:
            return reduce(DataFrame.unionByName, map(reader.parquet, paths))
        return reader.parquet(*paths)

    def _folders(self, table: Table, *kinds: str) -> list[str]:
        entry = self._manifest["tables"].get(table.name, {})
        return [folder for kind in kinds for folder in entry.get(kind, [])]

    def _resolve(self, folder: str) -> str:
        return folder if ":/" in folder else f"{self.root}/{folder}"


class Transaction(Snapshot):
    """A pending store version. It reads its own writes, which others see only after the commit.

    Each folder list is capped at ``MAX_FOLDERS``, regardless of how often a stream commits.
    """

    def use_embedder(self, embedder: Embedder, replacing: bool = False) -> None:
        """Record the embedder on first use or if ``replacing``; otherwise check compatibility."""
        if replacing or "dimension" not in self._manifest:
            self._manifest.update(embedder=embedder.name, dimension=embedder.dimension)
        self.check_embedder(embedder)

    def use_outside_model(self, dimension: int) -> None:
        """Record that the vectors about to be stored come from an external model."""
        self._manifest.update(embedder=None, dimension=dimension)

    def highest_id(self, table: Table) -> int:
        """Return the high-water mark of the document or chunk ids, which is at least 0.

        It is cached in the manifest, so only imported tables need a one-time scan. The scan covers
        deleted rows and orphaned foreign keys, so a new row never gets an id they still use.
        """
        high_water_marks = self._manifest.setdefault("highest_ids", {})
        if table.name not in high_water_marks:
            id_dfs = [
                self._scan(source_table, folders).select(col(column).alias("id"))
                for source_table, column in ((table, "id"), FOREIGN_KEYS[table])
                if (folders := self._folders(source_table, "base", "changes"))
            ]
            max_id = (
                id_dfs and reduce(DataFrame.union, id_dfs).agg(F.max("id")).first()[0]
            )
            high_water_marks[table.name] = max(max_id or 0, 0)
        return high_water_marks[table.name]

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet files as the table's data without copying or modifying them."""
        self._entry(table).update(
            base=[HadoopPath(self.spark, path).qualified()], changes=[]
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table. As with every write, return a scan of the written data."""
        folder, written = self._write(
            table.name, table.checked(df, self.dimension), table
        )
        self._entry(table).update(base=[folder], changes=[])
        return written

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows. Their keys must never have existed in the table."""
        folders = self._entry(table)["base"]
        if len(folders) >= MAX_FOLDERS:
            merge_start = self._first_to_merge(folders)
            merged = self._scan(table, folders[merge_start:])
            folders[merge_start:] = [self._write(table.name, merged, table)[0]]
        folder, written = self._write(
            table.name, table.checked(df, self.dimension), table
        )
        folders.append(folder)
        return written

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert full rows, one per key. Extra columns are preserved in the returned scan."""
        if not self.has(table):
            return self.replace(table, df)
        if "action" not in df.columns:
            df = df.withColumn("action", lit("upserted"))
        return self._change(table, table.checked(df, self.dimension))

    def delete(self, table: Table, keys: DataFrame) -> DataFrame:
        """Write tombstones for these keys. The rows stay in the table's files until compaction."""
        tombstones = keys.select(*table.key, lit("deleted").alias("action"))
        for name in filter(None, [table.partition_by, table.sort_by]):
            tombstones = tombstones.withColumn(
                name, lit(None).cast(table.file_schema[name].dataType)
            )
        return self._change(table, tombstones)

    def drop(self, table: Table) -> None:
        """Remove the table from the next version without deleting its files."""
        self._manifest["tables"].pop(table.name, None)

    def compact(self, table: Table) -> None:
        """Rewrite the table as one base folder in key order, so that reads need no join."""
        if self._folders(table, "changes") or len(self._folders(table, "base")) > 1:
            if table in FOREIGN_KEYS:
                self.highest_id(table)
            df = self.read(table)
            if table.lookup_keys:
                df = df.sortWithinPartitions(*table.lookup_keys)
            folder, _ = self._write(table.name, df, table)
            self._entry(table).update(base=[folder], changes=[])

    def set_aside(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to the report ``name``, which is committed atomically with the tables."""
        folders = self._manifest["reports"].setdefault(name, [])
        if len(folders) >= MAX_FOLDERS:
            merge_start = self._first_to_merge(folders)
            merged = self.spark.read.parquet(
                *map(self._resolve, folders[merge_start:]), mergeSchema=True
            )
            folders[merge_start:] = [self._write(f"reports/{name}", merged)[0]]
        folder, written = self._write(f"reports/{name}", df)
        folders.append(folder)
        return written

    def _change(self, table: Table, df: DataFrame) -> DataFrame:
        entry = self._entry(table)
        if len(folders := entry["changes"]) >= MAX_FOLDERS:
            if sum(self._sizes(folders)) >= COMPACTION_SHARE * sum(
                self._sizes(entry["base"])
            ):
                self.compact(table)
            else:
                merge_start = self._first_to_merge(folders)
                changes = self._scan(table, folders[merge_start:], are_changes=True)
                merged = _drop_superseded(changes, changes, table)
                merged = merged.withColumn("change_number", lit(merge_start))
                folders[merge_start:] = [self._write(table.name, merged, table)[0]]
        df = df.withColumn("change_number", lit(len(entry["changes"])))
        folder, written = self._write(table.name, df, table)
        entry["changes"].append(folder)
        return written.drop("change_number")

    def _first_to_merge(self, folders: list[str]) -> int:
        """Return the index of the first folder to include in a size-tiered merge.

        Start with the two newest folders and add each older one while it is no larger than those
        already selected combined. A large folder is thus rewritten only once an equal amount of
        newer data has accumulated.
        """
        sizes = self._sizes(folders)
        merge_start = len(folders) - 2
        while merge_start and sizes[merge_start - 1] <= sum(sizes[merge_start:]):
            merge_start -= 1
        return merge_start

    def _sizes(self, folders: list[str]) -> list[int]:
        return [
            HadoopPath(self.spark, self._resolve(folder)).size() for folder in folders
        ]

    def _entry(self, table: Table) -> dict:
        default_entry = {"comment": table.comment, "base": [], "changes": []}
        return self._manifest["tables"].setdefault(table.name, default_entry)

    def _write(
        self, parent: str, df: DataFrame, table: Table | None = None
    ) -> tuple[str, DataFrame]:
        """Write a new folder in the table's layout; return its name and a scan of it.

        Rebalancing splits a large partition across tasks and keeps a small one in a single file.
        The maximum id is collected as an observed metric, so tracking it needs no extra job.
        """
        folder = f"{parent}/{uuid.uuid4().hex}"
        writer = df.write
        observation = Observation()
        high_water_marks = self._manifest.get("highest_ids", {})
        if tracks_max_id := parent in high_water_marks:
            writer = df.observe(observation, F.max("id").alias("highest")).write
        if table and table.partition_by:
            rebalanced = df.hint("rebalance", table.partition_by)
            if table.sort_by:
                rebalanced = rebalanced.sortWithinPartitions(
                    table.partition_by, table.sort_by
                )
            writer = rebalanced.write.partitionBy(table.partition_by)
        for key in table.lookup_keys if table else ():
            writer.options(
                **{
                    name.format(key): value
                    for name, value in BLOOM_FILTER_OPTIONS.items()
                }
            )
        if any(
            column.dataType == VECTOR for column in (table.columns if table else ())
        ):
            writer.option("parquet.dictionary.page.size", VECTOR_DICTIONARY_BYTES)
        writer.parquet(self._resolve(folder))
        if tracks_max_id:
            high_water_marks[parent] = max(
                high_water_marks[parent], observation.get["highest"] or 0
            )
        return folder, self.spark.read.schema(df.schema).parquet(self._resolve(folder))


class Store:
    """A folder of versioned tables that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        prepare_session(spark)
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._seen = 0

    def snapshot(self) -> Snapshot:
        """Return the latest committed version. A missing folder is treated as an empty store."""
        return Snapshot(self.spark, self.path, self._newest_manifest())

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes atomically on exit. Nothing is committed if it raises.

        Raises ``FileExistsError`` if another writer committed concurrently.
        """
        base_manifest = self._newest_manifest()
        new_manifest = copy.deepcopy(base_manifest)
        yield Transaction(self.spark, self.path, new_manifest)
        if new_manifest != base_manifest:
            self._publish({**new_manifest, "version": base_manifest["version"] + 1})

    def _newest_manifest(self) -> dict:
        """Load the latest manifest. List the versions once, then only check for newer ones."""
        if not self._seen:
            filenames = HadoopPath(self.spark, f"{self.path}/versions").children()
            self._seen = max(
                (int(name.removesuffix(".json")) for name in filenames), default=0
            )
        while self._manifest_file(self._seen + 1).exists():
            self._seen += 1
        if not self._seen:
            return {"version": 0, "tables": {}, "reports": {}}
        return json.loads(self._manifest_file(self._seen).read_text())

    def _publish(self, manifest: dict) -> None:
        temp_file = HadoopPath(self.spark, f"{self.path}/draft-{uuid.uuid4().hex}.json")
        temp_file.write_text(json.dumps(manifest, indent=1))
        temp_file.move_to(self._manifest_file(manifest["version"]))

    def _manifest_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/versions/{version:012d}.json")


def _drop_superseded(
    versions: DataFrame, changes: DataFrame, table: Table
) -> DataFrame:
    """Drop row versions whose key has a later change. Small change sets need no shuffle."""
    columns = [*table.key, "change_number"]
    change_keys = changes.select(*columns).toDF(*(f"later_{name}" for name in columns))
    # Spark estimates from file size, which greatly overstates keys stored alongside vectors.
    max_broadcast_rows = broadcast_threshold(change_keys.sparkSession) // (
        8 * len(columns)
    )
    if (
        max_broadcast_rows > 0
        and not fits_broadcast(change_keys)
        and change_keys.count() <= max_broadcast_rows
    ):
        change_keys = broadcast(change_keys)
    join_conditions = [col(f"later_{name}") == col(name) for name in table.key]
    join_conditions.append(col("later_change_number") > col("change_number"))
    return versions.join(change_keys, join_conditions, "left_anti").drop(
        "change_number"
    )
