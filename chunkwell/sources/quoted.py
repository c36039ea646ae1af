"""Parallel reader for CSV files whose quoted fields contain newlines.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell
whether it is inside a quoted field. However, quotes are escaped by doubling, so a position is
inside a quoted field if and only if an odd number of quotes precede it. One scan computes the quote
parity per split, and a running sum gives each split's initial state. Lines are then assembled into
records within each split, and only records that cross a split boundary are merged separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from chunkwell.session import written

SPLIT_KEY_COLUMNS = ["file", "start"]
# Matches a quoted or unquoted field and its trailing comma. Never backtracks, even on long fields.
FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


def read_in_splits(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read UTF-8 CSV files that have a header row, using one task per input split.

    An empty field is read as null and ``""`` as an empty string. Empty lines between records are
    skipped. A stray or unclosed quote, a wrong field count or a type mismatch fails the job.
    """
    records = _read_records(spark, path).where(col("text") != "")
    fields = regexp_extract_all(concat("text", lit(",")), lit(FIELD_PATTERN))
    is_valid = (size("fields") == len(schema)) & (
        array_join("fields", ",") == col("text")
    )
    records = records.withColumn("fields", fields).withColumn(
        "fields",
        when(is_valid, col("fields")).otherwise(
            _raise_malformed_error("record", col("text"))
        ),
    )
    return records.select(
        *(
            _parse_field(col("fields")[index], field)
            for index, field in enumerate(schema)
        )
    )


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the raw ``text`` of every record, excluding each file's header."""
    without_quotes = replace("value", lit('"'))
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("text"),
        ((octet_length("value") - octet_length(without_quotes)) % 2).alias("flip"),
    )
    running_window = (
        Window.partitionBy(*SPLIT_KEY_COLUMNS)
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # The fragment with piece == 0 continues a record that started in an earlier split.
    fragments = (
        lines.join(
            written(_resolve_split_boundaries(lines), "splits"), SPLIT_KEY_COLUMNS
        )
        .withColumn("open", (col("inside") + F.sum("flip").over(running_window)) % 2)
        .withColumn("piece", count_if(col("open") == col("flip")).over(running_window))
        .where((col("start") > 0) | (col("piece") > 1))
        .groupBy(*SPLIT_KEY_COLUMNS, "continued", "piece")
        .agg(_concat_lines_ordered_by("line"), max_by("open", "line").alias("open"))
    )
    is_complete = (col("piece") > 0) & (col("open") == 0)
    origin_split = when(col("piece") > 0, col("start")).otherwise(col("continued"))
    cross_split_records = (
        fragments.where(~is_complete)
        .groupBy("file", origin_split)
        .agg(_concat_lines_ordered_by("start"))
    )
    return (
        fragments.where(is_complete)
        .select("text")
        .union(cross_split_records.select("text"))
    )


def _resolve_split_boundaries(lines: DataFrame) -> DataFrame:
    """Compute the parser state at the start of each split.

    ``inside`` is 1 if the split starts inside a quoted field. ``continued`` is the offset of the
    closest preceding split that starts a record. A split that starts inside a quoted field starts
    a new record only if another line follows its first line with an odd quote count.
    """
    preceding_splits = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_toggle_line = F.min(when(col("flip") == 1, col("line")))
    starts_record = (col("inside") == 0) | col("goes_on")
    return (
        lines.groupBy(*SPLIT_KEY_COLUMNS)
        .agg(
            F.sum("flip").alias("flips"),
            (first_toggle_line < F.max("line")).alias("goes_on"),
        )
        .withColumn("inside", zeroifnull(F.sum("flips").over(preceding_splits)) % 2)
        .withColumn(
            "continued", F.max(when(starts_record, col("start"))).over(preceding_splits)
        )
        .select(*SPLIT_KEY_COLUMNS, "inside", "continued")
    )


def _concat_lines_ordered_by(order_column: str) -> Column:
    sorted_lines = sort_array(collect_list(struct(order_column, "text")))
    return array_join(sorted_lines["text"], "\n").alias("text")


def _parse_field(raw: Column, field: StructField) -> Column:
    unescaped = replace(substring(raw, 2, length(raw) - 2), lit('""'), lit('"'))
    text = when(raw.startswith('"'), unescaped).when(raw != "", raw)
    value = text.try_cast(field.dataType)
    cast_failed = value.isNull() & text.isNotNull()
    return (
        when(cast_failed, _raise_malformed_error(field.name, raw))
        .otherwise(value)
        .alias(field.name)
    )


def _raise_malformed_error(label: str, text: Column) -> Column:
    return raise_error(concat(lit(f"Malformed {label}: "), left(text, lit(200))))
