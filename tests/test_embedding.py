"""Tests for the embedders and the embedding jobs."""

import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_set, lpad, size, when

from chunkwell import (
    Embedder,
    HashingEmbedder,
    LatentEmbedder,
    Store,
    build_index,
    retrieve,
)
from chunkwell.embedders import with_embedding
from chunkwell.jobs import embedding as jobs
from chunkwell.jobs import maintenance
from chunkwell.plans import embedding
from chunkwell.store import INDEX
from tests import models
from tests.support import (
    RecordingEmbedder,
    assert_rows,
    create_store_from_export,
    group_rows,
    rows_of,
)


@dataclass
class ConstantEmbedder(Embedder):
    vector: list
    name = "constant"
    dimension = 2

    def embed(self, texts):
        return [self.vector] * len(texts)


def test_hashing_embedder_returns_known_vector():
    (vector,) = HashingEmbedder().embed(pa.array(["The cat, the CAT; é"]))
    assert {index: vector[index] for index in np.flatnonzero(vector)} == {
        315: -1,
        365: 2,
        368: 2,
    }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("aB1 _-.'\n\t\x00\xa0ΣσİßЖ雪½Ⅷ\u0301😀", max_size=30), min_size=2)
)
def test_hashing_embedder_matches_reference_implementation(texts):
    vectors = HashingEmbedder(16).embed(pa.array(texts).slice(1))
    assert vectors.tolist() == [models.embed(text, 16) for text in texts[1:]]


def test_with_embedding_uses_custom_embedder_and_validates_output(spark):
    texts_df = spark.createDataFrame([(1, "a"), (2, None)], "id int, chunk_text string")
    vectors_df = with_embedding(texts_df, ConstantEmbedder([1, 2])).drop("chunk_text")
    assert dict(vectors_df.collect()) == {1: [1.0, 2.0], 2: None}
    with pytest.raises(Exception, match="one vector of dimension 2"):
        with_embedding(texts_df, ConstantEmbedder([1, 2, 3])).collect()
    with pytest.raises(Exception, match="not finite"):
        with_embedding(texts_df, ConstantEmbedder([1, float("nan")])).collect()


def test_embed_chunks(spark, tables):
    expected = [
        row | {"embedding": models.embed(row["chunk_text"])}
        for row in models.records(tables)
    ]
    assert_rows(embedding.embed_chunks(spark, tables.path), expected, "record_id")


def test_embed_queries(spark, tables):
    requests = models.deduplicate_log(
        tables.search_requests, "request_id", "requested_at"
    )
    expected = [
        row | {"embedding": models.embed(row["query_text"])} for row in requests
    ]
    assert_rows(embedding.embed_queries(spark, tables.path), expected, "request_id")


def test_backfill_missing_vectors(spark, tables):
    expected = {
        row["id"]: {
            "chunk_id": row["id"],
            "embedding": models.embed(row["chunk_text"]),
            "added": True,
        }
        for row in tables.store_chunks
    } | {row["chunk_id"]: row | {"added": False} for row in tables.store_vectors}
    assert_rows(
        embedding.backfill_missing_vectors(spark, tables.path),
        expected.values(),
        "chunk_id",
    )


def test_backfill_embeds_each_missing_chunk_once(spark, odd, tmp_path):
    store = create_store_from_export(spark, odd.path, tmp_path)
    embedder = RecordingEmbedder(spark)
    missing_ids = group_rows(odd.store_chunks, "id").keys() - group_rows(
        odd.store_vectors, "chunk_id"
    )
    assert maintenance.backfill_vectors(store, embedder).count() == len(missing_ids) > 0
    assert maintenance.backfill_vectors(store, embedder).isEmpty()
    embedder.assert_saw(
        row["chunk_text"] for row in odd.store_chunks if row["id"] in missing_ids
    )


def test_reembed_store(spark, tables):
    existing_vectors = group_rows(tables.store_vectors, "chunk_id")
    expected = [
        {
            "chunk_id": row["id"],
            "embedding": models.embed(row["chunk_text"], 1536),
            "replaced": row["id"] in existing_vectors,
        }
        for row in tables.store_chunks
    ]
    assert_rows(embedding.reembed_store(spark, tables.path), expected, "chunk_id")


def test_reembed_switches_model_atomically_and_rejects_old_embedder(
    spark, odd, tmp_path
):
    store = create_store_from_export(spark, odd.path, tmp_path)
    new_embedder = HashingEmbedder(32)
    build_index(store, lists=3)
    before = store.snapshot()
    maintenance.reembed_store(store, new_embedder)
    after = store.snapshot()
    assert (after.embedder_name, after.dimension) == (new_embedder.name, 32)
    for snapshot in (before, after):
        for vectors_df in (snapshot.embeddings, snapshot.read(INDEX)):
            dimensions = vectors_df.agg(collect_set(size("embedding"))).first()[0]
            assert dimensions == [snapshot.dimension]
    assert (
        retrieve(store, "the cat", 1, embedder=new_embedder, probes=1)
        .first()
        .similarity
        == 1
    )
    with pytest.raises(ValueError, match="dimension 32"):
        retrieve(store, "the cat")


def test_compare_embedders(spark, tables):
    stored_vectors = {row["chunk_id"]: row["embedding"] for row in tables.store_vectors}
    vector_pairs = {
        row["id"]: (stored_vectors.get(row["id"]), models.embed(row["chunk_text"]))
        for row in tables.store_chunks
    }
    vector_pairs = {
        key: pair
        for key, pair in vector_pairs.items()
        if all(map(models.is_usable, pair))
    }
    indexes = [
        models.BruteForceIndex({key: pair[i] for key, pair in vector_pairs.items()})
        for i in (0, 1)
    ]
    expected = []
    for query in tables.saved_queries:
        pair = query["embedding"], models.embed(query["query_text"])
        if all(map(models.is_usable, pair)):
            old_ids, new_ids = (
                [hit[0] for hit in index.ranking(vector)[:5]]
                for index, vector in zip(indexes, pair)
            )
            expected.append(
                query
                | {
                    "old_best": old_ids[0],
                    "new_best": new_ids[0],
                    "n_shared": len({*old_ids} & {*new_ids}),
                }
            )
    assert_rows(embedding.compare_embedders(spark, tables.path), expected, "query_id")


def test_embed_with_cache(spark, tables, tmp_path):
    chunks = models.get_delivered_chunks(tables)
    cached_texts = set()
    expected = []
    for load_date, rows in group_rows(
        chunks, lambda row: row["added_at"].date()
    ).items():
        texts = [row["chunk_text"] for row in rows]
        cache_misses = set(texts) - cached_texts
        cached_texts = cached_texts | set(texts)
        expected.append(
            {
                "load_date": load_date,
                "n_chunks": len(texts),
                "n_chars": sum(map(len, texts)),
            }
            | {
                "n_embedded": len(cache_misses),
                "chars_embedded": sum(map(len, cache_misses)),
            }
        )
    assert_rows(
        embedding.embed_with_cache(spark, tables.path, tmp_path), expected, "load_date"
    )
    expected_vectors = [
        row | {"embedding": models.embed(row["chunk_text"])} for row in chunks
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/chunk_vectors"),
        expected_vectors,
        "delivery_id",
        "chunk_index",
    )

    texts = [chunks[0]["chunk_text"], "never seen", "never seen"]
    incremental_df = spark.createDataFrame(
        [(1, index, text, chunks[0]["added_at"]) for index, text in enumerate(texts)],
        "delivery_id bigint, chunk_index int, chunk_text string, added_at timestamp_ntz",
    )
    embedder = RecordingEmbedder(spark)
    assert (
        jobs.embed_with_cache(
            Store(spark, tmp_path / "cache"), incremental_df, embedder
        )[0].count()
        == 3
    )
    embedder.assert_saw(["never seen"])


def test_latent_embedder_retrieves_held_out_texts_without_token_overlap(
    spark, tmp_path
):
    rng = random.Random(3)
    topics = [[f"t{topic}w{word}" for word in range(30)] for topic in range(8)]
    corpus = [
        (" ".join(rng.sample(words, 8) + ["the", "of"]),) for words in topics * 60
    ]
    fitted_model = LatentEmbedder.fit(
        spark.createDataFrame([*corpus, (None,), ("",)], "t string"),
        "t",
        8,
        iterations=6,
    )
    fitted_model.save(spark, f"{tmp_path}/model")
    loaded_model = LatentEmbedder.load(spark, f"{tmp_path}/model")
    assert loaded_model.name == fitted_model.name

    held_out = pa.array(" ".join(rng.sample(words[:15], 5)) for words in topics)
    queries = pa.array(" ".join(rng.sample(words[15:], 3)) for words in topics * 10)

    def compute_accuracy(embedder):
        scores = embedder.embed(queries) @ models.unit(embedder.embed(held_out)).T
        return np.mean(scores.argmax(axis=1) == np.arange(80) % 8)

    assert compute_accuracy(loaded_model) >= 0.95
    assert compute_accuracy(HashingEmbedder()) < 0.3


def test_fit_corpus_embedder_results_match_saved_model(spark, tables, tmp_path):
    result = rows_of(embedding.fit_corpus_embedder(spark, tables.path, tmp_path))
    model = LatentEmbedder.load(spark, f"{tmp_path}/model")
    vectors = model.embed(pa.array(row["chunk_text"] for row in tables.store_chunks))
    index = models.BruteForceIndex(
        {row["id"]: vector for row, vector in zip(tables.store_chunks, vectors)}
    )
    hits_by_request = group_rows(result, "request_id")
    requests = models.get_valid_requests(tables)
    assert len(hits_by_request) == len(requests)
    for request in requests:
        ranking = index.ranking(
            model.embed(pa.array([request["query_text"]]))[0].astype(float)
        )
        scores = [
            row["similarity"]
            for row in sorted(
                hits_by_request[request["request_id"]], key=lambda row: row["rank"]
            )
        ]
        assert scores == pytest.approx(
            [score for _, score in ranking[: request["k"]]], abs=1e-5
        )


def test_evaluate_retrieval(spark, tables, sample, tmp_path):
    weights = {row["token"]: row["embedding"] for row in tables.model_tokens}
    texts = {row["id"]: row["chunk_text"] for row in tables.store_chunks}
    embedders = {
        "hashing": models.embed,
        "hosted": lambda t: models.embed_by_tokens(t, weights),
    }
    indexes = {
        name: models.BruteForceIndex(
            {chunk_id: embed(text) for chunk_id, text in texts.items()}
        )
        for name, embed in embedders.items()
    }

    def compute_dcg(grades):
        return sum(
            grade / np.log2(rank + 1) for rank, grade in enumerate(grades[:5], 1)
        )

    labels = group_rows(tables.relevance_labels, "request_id")
    expected = []
    for request in models.deduplicate_log(
        tables.search_requests, "request_id", "requested_at"
    ):
        judgements = sorted(
            (row["chunk_id"], row["grade"] or 0)
            for row in labels[request["request_id"]]
        )
        grades = {
            chunk_id: grade
            for chunk_id, grade in judgements
            if grade and chunk_id in texts
        }
        if grades and request["query_text"] is not None:
            expected.append(row := request | {"n_relevant": len(grades)})
            for name, embed in embedders.items():
                hits = indexes[name].ranking(embed(request["query_text"]))[:5]
                hit_grades = [
                    grades.get(chunk_id, 0) * (similarity is not None)
                    for chunk_id, similarity in hits
                ]
                row[f"{name}_precision"] = np.count_nonzero(hit_grades) / 5
                row[f"{name}_ndcg"] = compute_dcg(hit_grades) / compute_dcg(
                    sorted(grades.values(), reverse=True)
                )

    result_df = embedding.evaluate_retrieval(spark, tables.path, tmp_path)
    assert_rows(
        result_df.drop("fitted_precision", "fitted_ndcg"), expected, "request_id"
    )
    mean_precision = dict(
        spark.read.parquet(f"{tmp_path}/by_embedder").drop("mean_ndcg").collect()
    )
    assert mean_precision["hosted"] == pytest.approx(
        np.mean([row["hosted_precision"] for row in expected])
    )
    assert tables is not sample or mean_precision["fitted"] >= mean_precision["hashing"]


@pytest.mark.parametrize(("dimension", "length"), [(4096, 10), (2, 20_000)])
def test_with_embedding_limits_batch_size_in_bytes(spark, dimension, length):
    class SizeCheckingEmbedder(Embedder):
        name = "frugal"

        def embed(self, texts):
            assert texts.nbytes + 4 * self.dimension * len(texts) < 5 << 20
            return np.array([int(text) for text in texts.to_pylist()])[:, None].repeat(
                dimension, 1
            )

    embedder = SizeCheckingEmbedder()
    padded_id = lpad(col("id").cast("string"), length, " ")
    embedder.dimension = dimension
    texts_df = spark.range(1000, numPartitions=1).withColumn(
        "text", when(col("id") != 7, padded_id)
    )
    first_elements_df = with_embedding(texts_df, embedder, "text").select(
        "id", col("embedding")[0]
    )
    assert dict(first_elements_df.collect()) == {
        n: None if n == 7 else n for n in range(1000)
    }
