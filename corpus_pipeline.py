"""Corpus pipeline: quality filtering, exact and near deduplication, mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of input tables, and all
but the last return the ``documents`` schema. Each output is materialized to shared storage and read
back, so no stage is recomputed and losing an executor only affects its running tasks.

Every stage processes texts without truncation and returns an empty result for empty input.
Extra columns pass through regardless of their names, except those a stage is documented to set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from chunkwell.llm.bpe import build_codec, encode_documents
from chunkwell.llm.exact_dedup import drop_exact_duplicates
from chunkwell.llm.mixing import mix_sources, repeating_weights
from chunkwell.llm.near_dedup import drop_near_duplicates
from chunkwell.llm.quality import drop_low_quality, fit_line_labeller
from chunkwell.llm.training import is_held_out
from chunkwell.session import new_scratch_path
from chunkwell.sources.filesystem import HadoopPath


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short (including null or empty), repetitive or mostly boilerplate."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_low_quality(docs, fit_line_labeller(docs, labels.where(~is_held_out())))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, including duplicate rows.

    Keep the longest, breaking ties by smallest id. Null and blank texts all compare equal.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def mix(
    spark: SparkSession, docs: DataFrame, sf_dir: str, placement_dir: str | None = None
) -> DataFrame:
    """Mix the sources by weight and return one row per contiguous span of sampled words.

    Texts without words produce no rows. The word budget is 150% of the corpus. Weights cycle
    through 5, 2 and 1 over the sorted sources, with at most two epochs per source. ``n_chars`` is
    set to the span length. The ``documents`` schema has no column for the sampling order, so the
    order is written to ``placement_dir`` if one is given.
    """
    mixed = mix_sources(docs, repeating_weights(5, 2, 1), ratio=1.5, max_epochs=2)
    if placement_dir:
        mixed.placement().write.parquet(placement_dir)
    return mixed.documents().withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. A null text produces no tokens."""
    encoded = encode_documents(docs, build_codec(docs)).drop("text")
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, placement_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is deleted once the next is written.

    The assignment of word spans to shard slots is written to the new folder ``placement_dir``,
    which defaults to ``placement`` next to the final stage's output.
    """
    folder = new_scratch_path(spark, "pipeline")
    previous_output = None
    stage_kwargs = {"mix": {"placement_dir": placement_dir or f"{folder}/placement"}}
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir, **stage_kwargs.get(name, {})).write.parquet(
            f"{folder}/{name}"
        )
        docs = spark.read.parquet(f"{folder}/{name}")
        if previous_output:
            previous_output.remove()
        previous_output = HadoopPath(spark, f"{folder}/{name}")
    return docs
