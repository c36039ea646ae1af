"""Tune chunk size and overlap by evaluating retrieval quality."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import product

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    contains,
    count,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    struct,
    try_divide,
    when,
)

from chunkwell.defaults import TOP_K
from chunkwell.embedders import DEFAULT_EMBEDDER, Embedder, with_embedding
from chunkwell.operators.chunking import (
    Chunker,
    validate_chunk_settings,
    chunk_documents,
)
from chunkwell.operators.joins import prune_by_keys, salted_join, repartition_if_small
from chunkwell.operators.neighbours import MatchSpec, nearest, score_in_blocks
from chunkwell.session import measured, prepare_session, written
from chunkwell.sources.tables import BENCHMARK_SCHEMA, CORPUS_SCHEMA

CHUNK_SETTINGS_GRID = tuple(product((100, 300, 500, 1000), (0, 50)))
LINE_CHUNKER = Chunker(separator="\n")
# Bytes per passage character when sizing a block. The automaton uses a few times this much.
BYTES_PER_STATE = 16


def evaluate_chunking(
    spark: SparkSession,
    data_dir: str,
    settings: Sequence[tuple[int, int]] = CHUNK_SETTINGS_GRID,
    embedder: Embedder = DEFAULT_EMBEDDER,
    k: int = TOP_K,
) -> DataFrame:
    """Evaluate retrieval of ``documents`` by ``benchmark`` passage for each size and overlap.

    Only the ``n_items`` passages that appear verbatim in a document are evaluated. A hit is
    relevant if its similarity is not null and its document contains the passage. ``n_found`` counts
    the passages with a relevant hit in their top ``k``, and ``mrr`` is the mean reciprocal rank of
    the first relevant hit, using 0 when there is none. ``mean_context_chars`` is the mean number of
    characters retrieved per passage.

    A single scan chunks, counts, embeds and searches the corpus for all settings. Vectors are
    scored in the task that computes them, and only each task's top-ranked chunks are shuffled.
    """
    prepare_session(spark)
    documents = spark.read.schema(CORPUS_SCHEMA).parquet(
        f"{data_dir}/documents.parquet"
    )
    items = spark.read.schema(BENCHMARK_SCHEMA).parquet(f"{data_dir}/benchmark.parquet")
    for size, overlap in settings:
        validate_chunk_settings(size, overlap)
    setting_structs = (struct(*map(lit, (i, *pair))) for i, pair in enumerate(settings))
    exploded_settings = inline(array(*setting_structs)).alias(
        "setting", "chunk_size", "chunk_overlap"
    )
    trials = repartition_if_small(documents).select("doc_id", "text", exploded_settings)

    passages = with_embedding(
        find_verbatim_passages(items, documents), embedder, "text"
    )
    passages = passages.withColumnRenamed("text", "passage")
    passages, metrics = measured(passages, "passages", items=count("*"))
    queries = passages.select("*", exploded_settings).select(
        struct("item_id", "setting").alias("query_id"),
        array("setting").alias("cells"),
        "embedding",
    )
    chunks = chunk_documents(
        trials, ["setting", "doc_id"], ["chunk_index", "chunk_text"], LINE_CHUNKER
    )
    chunks = chunks.withColumn("n_chars", length("chunk_text"))
    match_spec = MatchSpec(
        tie_break=("doc_id", "chunk_index"), cell="setting", tally=True
    )
    results = nearest(
        queries, chunks, k, match_spec, embedder.dimension, embedder=embedder
    )
    results = written(results.withColumn("item_id", col("query_id.item_id")), "hits")
    hits = results.where(isnull("n_vectors"))

    hit_documents = prune_by_keys(documents, "doc_id", hits.select("doc_id").distinct())
    candidates = hits.select("item_id", "doc_id").distinct()
    relevance_labels = (
        salted_join(
            candidates, hit_documents.select("doc_id", "text"), ["doc_id"], ["item_id"]
        )
        .join(passages.select("item_id", "passage"), "item_id")
        .select("item_id", "doc_id", contains("text", "passage").alias("is_source"))
    )
    is_relevant = col("is_source") & isnotnull("similarity")
    totals = (
        hits.join(relevance_labels, ["item_id", "doc_id"])
        .groupBy("setting", "item_id")
        .agg(
            F.min(when(is_relevant, col("rank"))).alias("first"),
            F.sum("n_chars").alias("chars"),
        )
        .groupBy("setting")
        .agg(
            count("first").alias("n_found"),
            F.sum(1 / col("first")).alias("reciprocals"),
            F.sum("chars").alias("chars"),
        )
    )
    if metrics["items"] and k > 0:
        chunk_counts = results.groupBy("setting").agg(F.sum("n_vectors").alias("count"))
    else:
        # An empty search never scans the chunks, so compute the counts separately.
        chunk_counts = (
            chunk_documents(trials, ["setting"], [], LINE_CHUNKER)
            .groupBy("setting")
            .count()
        )
    n_items = lit(metrics["items"]).cast("long")
    return (
        spark.range(1)
        .select(exploded_settings)
        .join(chunk_counts, "setting", "left")
        .join(totals, "setting", "left")
        .fillna(0)
        .select(
            "chunk_size",
            "chunk_overlap",
            col("count").alias("n_chunks"),
            n_items.alias("n_items"),
            "n_found",
            try_divide("reciprocals", n_items).alias("mrr"),
            try_divide("chars", n_items).alias("mean_context_chars"),
        )
    )


def find_verbatim_passages(items: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the ``items`` whose ``text`` is a substring of at least one document's ``text``.

    An Aho-Corasick automaton matches a whole block of passages in one pass over each document.
    """
    items = items.select("item_id", "text").dropna()
    matched_ids = score_in_blocks(
        items,
        documents.select("doc_id", "text").where(isnotnull("text")),
        _match_passages,
        items.select("item_id").schema,
        row_key=["doc_id"],
        query_bytes=BYTES_PER_STATE * (length("text") + 1),
        row_bytes=octet_length("text") + 16,
    )
    return items.join(matched_ids.distinct(), "item_id", "left_semi")


def _match_passages(
    items: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    automaton = ahocorasick.Automaton()
    matches = set()
    for passage in filter(None, items["text"].to_pylist()):
        automaton.add_word(passage, passage)
    automaton.make_automaton()
    for text in (text.as_py() for batch in batches for text in batch["text"]):
        matches.add("")
        if len(automaton):
            matches.update(passage for _, passage in automaton.iter(text))
    is_matched = pc.is_in(items["text"], pa.array(list(matches), items["text"].type))
    yield from items.select(["item_id"]).filter(is_matched).to_batches()
