"""Exact hybrid keyword and vector search that avoids joining all texts to all vectors.

A query-chunk pair's score is the mean of its cosine similarity and its BM25 score normalised by the
query's maximum. The search uses the threshold algorithm (Fagin et al., PODS 2001):

1. Search the vectors and the tokenised texts separately, for more than ``k`` candidates each.
2. Score those candidates in full, giving a threshold that ``k`` chunks are known to reach.
3. No other chunk is more similar than the last vector candidate, so it needs a minimum keyword score
   to reach the threshold. Repeat the keyword search only for queries whose keyword candidates do
   not extend below that minimum.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    log,
    lower,
    regexp_extract_all,
    row_number,
    sqrt,
    struct,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import LongType, StructField, StructType

from chunkwell.defaults import DIMENSION, SIMILARITY_DECIMALS, TOP_K
from chunkwell.expressions import is_nonzero, is_usable
from chunkwell.matrices import ROWS_PER_BLOCK, group_rows
from chunkwell.operators.joins import prune_by_keys, salted_join, repartition_if_small
from chunkwell.operators.neighbours import (
    PAIRS_PER_MATMUL,
    SCORE_SCALE,
    MatchSpec,
    nearest_chunks,
    score_in_blocks,
)
from chunkwell.session import measured, written

WORD_PATTERN = r"[\p{L}\p{N}]+"
# BM25 parameters: k1 controls term frequency saturation and b controls length normalisation.
BM25_K1 = 1.2
BM25_B = 0.75
EXTRA_CANDIDATES = 35
BYTES_PER_WORD = 24
PAIR_KEYS = ["query_id", "chunk_id"]
KEYWORD_HIT_SCHEMA = StructType([StructField(name, LongType()) for name in PAIR_KEYS])
KEYWORD_HIT_SCHEMA.add("keyword_score", "double")


def hybrid_hits(
    queries: DataFrame,
    chunks: DataFrame,
    vectors: DataFrame,
    k: int = TOP_K,
    dimension: int = DIMENSION,
    spare_leads: int = EXTRA_CANDIDATES,
) -> DataFrame:
    """Return the top ``k`` chunks for each query by hybrid score.

    Columns: ``query_id``, ``rank``, ``chunk_id``, ``score``, ``similarity`` and ``keyword_score``.

    A chunk is eligible if its cosine similarity is defined or it shares a word with the query. A
    missing similarity counts as 0, and ties go to the lower chunk id. ``spare_leads`` is the number
    of candidates to retrieve beyond ``k`` and does not affect the result.
    """
    depth = max(k, 1) + spare_leads
    keyword_score = col("keyword_score")
    query_vectors = queries.where(is_usable("embedding", dimension)).select(
        "query_id", "embedding"
    )
    vectors = vectors.where(is_nonzero("embedding")).select("chunk_id", "embedding")
    tokenised = (
        repartition_if_small(chunks)
        .select("id", extract_words("chunk_text"))
        .toDF("chunk_id", "words")
    )
    tokenised, corpus_stats = measured(
        tokenised, "words", count=count("*"), length=avg(F.size("words"))
    )

    def search_keywords(query_terms: DataFrame, depth: int | None) -> DataFrame:
        return score_in_blocks(
            query_terms,
            tokenised,
            partial(_keyword_hits, corpus_stats["length"], depth),
            KEYWORD_HIT_SCHEMA,
            row_key=["chunk_id"],
            query_bytes=BYTES_PER_WORD * (F.size("terms") + F.size("near")),
            row_bytes=BYTES_PER_WORD * (F.size("words") + 1),
        )

    vector_hits = nearest_chunks(
        query_vectors,
        vectors,
        chunks.select("id"),
        depth,
        MatchSpec(weight=0.5),
        dimension,
    )
    vector_summary = vector_hits.groupBy("query_id").agg(
        collect_list("chunk_id").alias("near"),
        F.min(when(col("rank") == depth, col("similarity"))).alias("last_lead"),
    )
    query_terms = _weight_query_terms(queries, tokenised, corpus_stats["count"]).join(
        vector_summary, "query_id", "left"
    )
    query_terms = query_terms.withColumns(
        {"near": coalesce("near", array()), "floor": lit(0.0)}
    )
    query_terms = written(query_terms, "terms")

    keyword_hits = written(search_keywords(query_terms, depth), "keyword-leads")
    keyword_window = Window.partitionBy("query_id").orderBy(
        desc("keyword_score"), "chunk_id"
    )
    top_keyword_hits = keyword_hits.withColumn(
        "place", row_number().over(keyword_window)
    )
    top_keyword_hits = top_keyword_hits.where(col("place") <= depth)
    keyword_bounds = top_keyword_hits.groupBy("query_id").agg(
        F.max(keyword_score).alias("greatest"),
        F.min(when(col("place") == depth, keyword_score)).alias("weakest"),
    )
    candidates = (
        vector_hits.select(*PAIR_KEYS)
        .union(top_keyword_hits.select(*PAIR_KEYS))
        .distinct()
    )
    candidates = candidates.join(keyword_hits, PAIR_KEYS, "left")
    candidates = written(candidates.join(keyword_bounds, "query_id", "left"), "leads")
    top_hits = written(
        _top_k(_scored(candidates, query_vectors, vectors), k), "hybrid-hits"
    )

    thresholds = top_hits.where(col("rank") == k).select(
        "query_id", "score", "greatest", "weakest"
    )
    score_gap = col("score") - greatest("last_lead", lit(0.0)) - 2 / SCORE_SCALE
    unresolved, unresolved_stats = measured(
        query_terms.join(thresholds, "query_id")
        .withColumn("floor", 2 * score_gap * col("greatest"))
        .where(col("floor") <= col("weakest")),
        "unsettled",
        count=count("*"),
    )
    if unresolved_stats["count"]:
        extra_hits = written(
            search_keywords(unresolved, None).join(candidates, PAIR_KEYS, "left_anti"),
            "more-leads",
        )
        unresolved_bounds = unresolved.select("query_id", "greatest", "weakest")
        extra_hits = _scored(
            salted_join(extra_hits, unresolved_bounds, ["query_id"], ["chunk_id"]),
            query_vectors,
            vectors,
        )
        top_hits = _top_k(top_hits.drop("rank").unionByName(extra_hits), k)
    return top_hits.select(
        "query_id", "rank", "chunk_id", "score", "similarity", "keyword_score"
    )


def extract_words(text: str) -> Column:
    """Tokenise text into lower-case alphanumeric words, returning an empty array for null."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)


def _weight_query_terms(
    queries: DataFrame, tokenised: DataFrame, n_chunks: int
) -> DataFrame:
    """Return each query's distinct ``terms`` found in the corpus, with their IDF (``rarity``)."""
    query_words = queries.select(
        "query_id", explode(array_distinct(extract_words("query_text")))
    )
    doc_freq = count("*")
    idf = (
        tokenised.select(explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(log(1 + (n_chunks - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity"))
    )
    return (
        salted_join(query_words.toDF("query_id", "word"), idf, ["word"], ["query_id"])
        .groupBy("query_id")
        .agg(collect_list(struct("word", "rarity")).alias("terms"))
    )


def _scored(pairs: DataFrame, queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add rounded hybrid, cosine and keyword scores, fetching only the vectors the pairs need."""

    def dot(left: str, right: str) -> Column:
        products = zip_with(left, right, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), lambda total, product: total + product)

    chunk_vectors = prune_by_keys(
        vectors, "chunk_id", pairs.select("chunk_id").distinct()
    )
    query_vectors = queries.toDF("query_id", "query").hint("merge")
    norm_product = sqrt(dot("query", "query") * dot("embedding", "embedding"))
    normalised_bm25 = col("keyword_score") / col("greatest")
    raw_scores = {
        "score": (zeroifnull("similarity") + zeroifnull(normalised_bm25)) / 2,
        "similarity": col("similarity"),
        "keyword_score": zeroifnull("keyword_score"),
    }
    return (
        salted_join(pairs, query_vectors, ["query_id"], ["chunk_id"], "left")
        .join(chunk_vectors.hint("merge"), "chunk_id", "left")
        .select(
            *pairs.columns,
            (dot("query", "embedding") / norm_product).alias("similarity"),
        )
        .withColumns(
            {
                name: F.round(value, SIMILARITY_DECIMALS)
                for name, value in raw_scores.items()
            }
        )
    )


def _top_k(scored: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "chunk_id")
    return scored.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _keyword_hits(
    mean_length: float,
    depth: int | None,
    queries: pa.Table,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield keyword matches that score at least the query's ``floor`` or are in its ``near`` list.

    If ``depth`` is set, matches outside ``near`` must also rank in the top ``depth`` seen so far.
    """
    query_ids = queries["query_id"].to_numpy()
    min_scores = queries["floor"].to_numpy()[:, None]
    neighbour_ids = pc.list_flatten(queries["near"])
    query_indices = pc.list_parent_indices(queries["near"])
    scorer = BM25Scorer(queries, mean_length)
    top_scores = np.zeros((len(queries), depth or 0))
    block_size = min(max(PAIRS_PER_MATMUL // len(queries), 1), ROWS_PER_BLOCK)
    for chunks in (
        batch.slice(offset, block_size)
        for batch in batches
        for offset in range(0, len(batch), block_size)
    ):
        scores = scorer.scores(chunks["words"])
        hit_mask = scores >= min_scores
        if depth:
            merged_scores = np.hstack(
                [
                    top_scores,
                    np.where(scores > top_scores.min(axis=1, keepdims=True), scores, 0),
                ]
            )
            top_indices = np.argpartition(-merged_scores, depth - 1, axis=1)[:, :depth]
            top_scores = np.take_along_axis(merged_scores, top_indices, 1)
            top_mask = np.zeros(merged_scores.shape, bool)
            np.put_along_axis(top_mask, top_indices, True, 1)
            hit_mask &= top_mask[:, depth:]
        columns = pc.index_in(neighbour_ids, chunks["chunk_id"])
        hit_mask[
            query_indices.filter(columns.is_valid()).to_numpy(),
            columns.drop_null().to_numpy(),
        ] = True
        rows, columns = np.nonzero(hit_mask & (scores > 0))
        hits = [
            query_ids[rows],
            chunks["chunk_id"].take(columns),
            scores[rows, columns],
        ]
        yield pa.record_batch(hits, KEYWORD_HIT_SCHEMA.names)


class BM25Scorer:
    """Compute BM25 scores for chunks using an inverted index over a block of queries."""

    def __init__(self, queries: pa.Table, mean_length: float):
        self._mean_length = mean_length
        self._n_queries = len(queries)
        terms = queries["terms"].combine_chunks()
        words, idf = terms.flatten().flatten()
        self._words, order, starts = group_rows(words)
        self._askers = pc.list_parent_indices(terms).to_numpy()
        self._rarities = idf.to_numpy()
        self._terms_of_word = pa.LargeListArray.from_arrays(
            np.append(starts, len(order)), order
        )

    def scores(self, words: pa.ListArray) -> np.ndarray:
        """Return a BM25 score matrix with one row per query and one column per tokenised chunk."""
        vocab_indices = pc.index_in(words.flatten(), self._words)
        parent_indices = (
            pc.list_parent_indices(words).filter(vocab_indices.is_valid()).to_numpy()
        )
        occurrences = (
            parent_indices * len(self._words) + vocab_indices.drop_null().to_numpy()
        )
        postings, term_freqs = np.unique(occurrences, return_counts=True)
        chunk_indices, word_indices = np.divmod(postings, len(self._words))
        relative_lengths = (
            pc.list_value_length(words).to_numpy()[chunk_indices] / self._mean_length
        )
        length_norms = BM25_K1 * (1 - BM25_B + BM25_B * relative_lengths)
        tf_weights = (BM25_K1 + 1) * term_freqs / (term_freqs + length_norms)

        terms = self._terms_of_word.take(word_indices)
        posting_indices = pc.list_parent_indices(terms).to_numpy()
        term_indices = terms.flatten().to_numpy()
        flat_indices = (
            self._askers[term_indices] * len(words) + chunk_indices[posting_indices]
        )
        size = self._n_queries * len(words)
        totals = np.bincount(
            flat_indices,
            self._rarities[term_indices] * tf_weights[posting_indices],
            size,
        )
        return totals.astype(np.float64, copy=False).reshape(
            self._n_queries, len(words)
        )
