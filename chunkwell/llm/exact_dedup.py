"""Skew-aware exact deduplication using only built-in Spark functions.

Texts are duplicates if they are identical after removing all ASCII whitespace. Each group keeps one
row, its ``winner``: the text with the most code points, with ties broken by smallest ``doc_id``.

A text that makes up a third of a crawl would overload one reducer, so a Misra-Gries summary first
finds candidate heavy-hitter digests. An exact count verifies them and selects their winners, which
are broadcast so that their duplicates are resolved map-side. Only the remaining rows are shuffled.

Null, empty and blank texts are all duplicates, and texts are hashed without truncation. A null
``doc_id`` sorts last. If rows tie on both length and id, exactly one is kept. Other columns are
ignored, regardless of their names. Empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    replace,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from chunkwell.session import measured, written

WHITESPACE = " \t\n\x0b\x0c\r"
COUNTERS = 1024
MAX_COUNTERS = 10_000
MAX_SUMMARIES = 2048
# Each row to drop is broadcast as just an id and a hash.
MAX_BROADCAST_LOSERS = 1 << 19


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its duplicate group, ignoring whitespace."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mark_exact_duplicates(docs)


def mark_exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are read once and never shuffled. Heavy-hitter rows are not shuffled either, even if they
    are fully identical: a unique row id in the sort key breaks those ties.
    """
    resolved, _ = _resolve_duplicates(docs, counters)
    return resolved.select(
        col("claim.doc_id").alias("doc_id"),
        col("winner.doc_id").alias("keep_id"),
        col("copies").alias("group_size"),
        (col("claim") == col("winner")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Return the deduplicated rows with all their columns.

    Up to ``MAX_BROADCAST_LOSERS`` rows are dropped by broadcast anti join, with no text shuffle. With
    more, or if a kept row is repeated, texts are shuffled after dropping outranked heavy-hitter rows.
    """
    join_key = struct("doc_id", xxhash64(col("text").isNull(), "text").alias("content"))
    resolved, heavy_hitters = _resolve_duplicates(docs, counters, join_key.alias("key"))
    is_kept = col("claim") == col("winner")
    keys_to_drop, metrics = measured(
        resolved.where(col("copies") > 1)
        .groupBy("key")
        .agg(bool_and(is_kept).alias("all_stay"), bool_or(is_kept).alias("one_stays"))
        .where(~col("all_stay")),
        "losers",
        count=count("*"),
        is_ambiguous=F.max("one_stays"),
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), join_key.alias("key"), *_digest_and_sort_key()
    )
    if metrics["count"] <= MAX_BROADCAST_LOSERS and not metrics["is_ambiguous"]:
        return keyed_docs.join(broadcast(keys_to_drop), "key", "left_anti").select(
            "row.*"
        )

    without_serial = {
        name: col(name).dropFields("serial") for name in ("claim", "winner")
    }
    heavy_hitters = broadcast(
        heavy_hitters.withColumn("winner", without_serial["winner"])
    )
    is_top_ranked = col("claim") == col("winner")
    candidates = keyed_docs.join(heavy_hitters, "digest", "left").where(
        isnull("winner") | is_top_ranked
    )
    # By default, Spark keeps one row per digest in each task before the window's shuffle. That adds
    # a sort over the full texts, and only pays off if a kept row is itself repeated many times.
    is_frequent = col("is_frequent")
    if (
        resolved.withColumns(without_serial).where(is_frequent & is_top_ranked).count()
        <= counters
    ):
        candidates = candidates.repartition("digest")
    row_num = row_number().over(Window.partitionBy("digest").orderBy("claim"))
    return (
        candidates.withColumn("place", row_num).where(col("place") == 1).select("row.*")
    )


def _resolve_duplicates(
    docs: DataFrame, counters: int, *extra_cols: Column
) -> tuple[DataFrame, DataFrame]:
    """Return rows with ``digest``, sort key ``claim`` and group ``winner``, plus the heavy hitters."""
    digest, sort_key = _digest_and_sort_key()
    sort_key = sort_key.withField("serial", monotonically_increasing_id()).alias(
        "claim"
    )
    digests = written(docs.select(digest, sort_key, *extra_cols), "digests")
    heavy_hitters = written(
        find_heavy_hitters(digests, counters).coalesce(1), "winners"
    )

    joined = digests.join(broadcast(heavy_hitters), "digest", "left")
    joined = joined.withColumn("is_frequent", isnotnull("winner"))
    digest_window = Window.partitionBy("digest")
    non_skewed = joined.where(~col("is_frequent")).withColumns(
        {
            "winner": F.min("claim").over(digest_window),
            "copies": count("*").over(digest_window),
        }
    )
    return joined.where(col("is_frequent")).unionByName(non_skewed), heavy_hitters


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``digest``, ``winner`` and ``copies`` for duplicates above ``1 / counters`` of all rows.

    ``freqItems`` implements Misra-Gries: each task keeps ``counters`` counters and decrements them all
    when none is free for a new digest, then the summaries are merged. It has no false negatives, and
    the exact count removes its false positives, so at most ``counters`` rows are returned.
    """
    if not 1 <= counters <= MAX_COUNTERS:
        raise ValueError(f"counters must be between 1 and {MAX_COUNTERS:,}")
    candidates = (
        digests.coalesce(MAX_SUMMARIES)
        .select(F.hex("digest").alias("digest"))
        .stat.freqItems(["digest"], 1 / counters)
        .select(explode("digest_freqItems").alias("digest"))
        .select(unhex("digest").alias("digest"))
    )
    return (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("claim").alias("winner"), count("*").alias("copies"))
        .where(col("copies") > max(digests.count() // counters, 1))
    )


def _digest_and_sort_key() -> tuple[Column, Column]:
    """Return the dedup key ``digest`` and sort key ``claim``. The first row per digest is kept."""
    text = normalized = coalesce("text", lit(""))
    for character in WHITESPACE:
        normalized = replace(normalized, lit(character))
    sort_key = struct(
        (-length(text)).alias("shortness"),
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
    )
    return unhex(sha2(normalized, 256)).alias("digest"), sort_key.alias("claim")


# DuckDB reference query for ``exact_duplicates``, used by the tests.
EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS points,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size,
    row_number() OVER ranked = 1 AS kept, text_sha256
FROM digests
WINDOW ranked AS (PARTITION BY text_sha256 ORDER BY points DESC, doc_id NULLS LAST)
"""
