"""Lossless dump and restore of a store as CSV files that a database can bulk load.

Files are UTF-8 with a header. Quotes are escaped by doubling, an empty field is null and ``""`` is
an empty string. Text columns contain newlines, so their files are read whole. If a file is too
large for that, as a database export can be, the table is read in splits at the cost of a shuffle.
Vector files are always splittable.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, lit, split, when
from pyspark.sql.types import StructField, StructType

from chunkwell.defaults import DIMENSION
from chunkwell.expressions import vector_literal
from chunkwell.jobs.maintenance import create_store
from chunkwell.operators.joins import estimated_bytes, repartition_if_small
from chunkwell.session import run_concurrently
from chunkwell.sources.quoted import read_in_splits
from chunkwell.store import CORE_TABLES, TEXT, VECTOR, Store, Table

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
VECTOR_LITERAL_PATTERN = r"\A\[[-+.,0-9eE ]*\]\z"
MAX_WHOLE_FILE_BYTES = 1 << 30


def dump_store(store: Store, folder: str) -> None:
    """Write a snapshot of the store as one directory of CSV files per table."""
    snapshot = store.snapshot()

    def dump(table: Table) -> None:
        dump_table(table, repartition_if_small(snapshot.read(table)), folder)

    run_concurrently(store.spark, *(partial(dump, table) for table in CORE_TABLES))


def restore_store(store: Store, folder: str, dimension: int = DIMENSION) -> None:
    """Populate a new store from a dump. Any malformed record leaves the store empty."""
    tables = (
        restore_table(store.spark, table, folder, dimension) for table in CORE_TABLES
    )
    create_store(store, *tables, dimension)


def dump_table(table: Table, rows: DataFrame, folder: str) -> None:
    """Write the table's declared columns as CSV to the new directory ``folder/<table name>``."""
    for column in table.columns:
        if column.dataType == VECTOR:
            rows = rows.withColumn(column.name, vector_literal(column.name))
    rows.select(*table.names).write.options(**CSV_OPTIONS).csv(f"{folder}/{table.name}")


def restore_table(
    spark: SparkSession, table: Table, folder: str, dimension: int = DIMENSION
) -> DataFrame:
    """Read a dumped table. A malformed record or vector, or a missing value, fails the job.

    ``nullValue`` is set to a string that no field contains, or Spark would read ``""`` as null too.
    """
    vector_columns = [
        column.name for column in table.columns if column.dataType == VECTOR
    ]
    schema = StructType(
        [
            StructField(c.name, TEXT if c.name in vector_columns else c.dataType)
            for c in table.columns
        ]
    )
    path = f"{folder}/{table.name}"
    has_text = any(c.dataType == TEXT for c in table.columns)
    if has_text and _contains_large_file(spark, path):
        rows = read_in_splits(spark, path, schema)
    else:
        rows = (
            spark.read.schema(schema)
            .options(
                **CSV_OPTIONS,
                multiLine=has_text,
                mode="FAILFAST",
                nullValue=uuid.uuid4().hex,
            )
            .csv(path)
        )
    for name in vector_columns:
        vector = split(btrim(name, lit("[]")), ",").try_cast(VECTOR)
        rows = rows.withColumn(
            name, when(col(name).rlike(VECTOR_LITERAL_PATTERN), vector)
        )
    return table.checked(rows, dimension)


def _contains_large_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.format("binaryFile").load(path)
    if estimated_bytes(files) <= MAX_WHOLE_FILE_BYTES:
        return False
    return files.agg(F.max("length")).first()[0] > MAX_WHOLE_FILE_BYTES
