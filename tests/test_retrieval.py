"""Tests for searching a store with text queries."""

import pytest

from chunkwell.embedders import HashingEmbedder
from chunkwell.jobs.ingest import ingest_texts
from chunkwell.jobs.maintenance import build_index, delete_documents
from chunkwell.jobs.retrieval import retrieve
from chunkwell.plans import retrieval
from chunkwell.store import CENTROIDS, INDEX
from tests import models
from tests.odd_tables import write_tables
from tests.support import assert_rows, create_store_from_export, compute_recall


def test_ingest_and_retrieve(spark, tables):
    chunks = {
        (document["doc_id"], row["chunk_index"]): document | row
        for document in tables.documents
        for row in models.chunk(document["text"] or "", separator="\n")
    }
    corpus = models.BruteForceIndex(
        {key: models.embed(row["chunk_text"]) for key, row in chunks.items()}
    )
    expected = [
        chunks[key] | item | {"rank": rank, "similarity": similarity}
        for item in tables.benchmark
        for rank, (key, similarity) in enumerate(
            corpus.ranking(models.embed(item["text"]))[:5], 1
        )
    ]
    assert_rows(
        retrieval.ingest_and_retrieve(spark, tables.path), expected, "item_id", "rank"
    )


@pytest.mark.parametrize("probes", [10, 15])
def test_retrieve_indexed(spark, tables, store, probes):
    result = retrieval.retrieve_indexed(spark, tables.path, store.path, probes=probes)
    centroids = models.BruteForceIndex(dict(store.snapshot().read(CENTROIDS).collect()))
    chunks = {
        row["id"]: row
        for row in tables.store_chunks
        if any(models.embed(row["chunk_text"]))
    }
    vectors = {key: models.embed(row["chunk_text"]) for key, row in chunks.items()}
    assignments = {
        key: centroids.ranking(vector)[0][0] for key, vector in vectors.items()
    }
    corpus, ground_truth, expected = models.BruteForceIndex(vectors), {}, []
    for request in models.get_valid_requests(tables):
        if any(query := models.embed(request["query_text"])):
            ranking, probed = corpus.ranking(query), dict(
                centroids.ranking(query)[:probes]
            )
            ground_truth[request["request_id"]] = ranking, request["k"]
            probed_hits = [hit for hit in ranking if assignments[hit[0]] in probed][
                : request["k"]
            ]
            expected += [
                chunks[key]
                | request
                | {"rank": rank, "chunk_id": key, "similarity": similarity}
                for rank, (key, similarity) in enumerate(probed_hits, 1)
            ]
    assert_rows(result, expected, "request_id", "rank")
    assert compute_recall(expected, "request_id", "chunk_id", ground_truth) >= (
        1 if probes == 15 else 0.7
    )

    # Exclude requests whose k covers the whole store: they can only get chunks in the probed lists.
    small_k_truth = {
        key: entry for key, entry in ground_truth.items() if entry[1] < len(chunks)
    }
    hits = [hit for hit in expected if hit["request_id"] in small_k_truth]
    assert compute_recall(hits, "request_id", "chunk_id", small_k_truth) >= 0.8


def test_index_tracks_upserts_and_deletes(spark, store):
    def ingest(**texts):
        ingest_texts(
            store,
            spark.createDataFrame(list(texts.items()), "filepath string, text string"),
        )

    def retrieve_texts(**options):
        return [
            hit.chunk_text
            for hit in retrieve(store, "red fox", 9, **options)
            .orderBy("rank")
            .collect()
        ]

    ingest(a="red fox", b="red hen", c="blue whale", d="the red fox ran")
    build_index(store, lists=2)
    ingest(a="?", e="fox red")
    delete_documents(
        store, spark.createDataFrame([("d", None)], "filepath string, chunk_index int")
    )
    assert retrieve_texts(probes=2) == ["fox red", "red hen", "blue whale"]
    assert retrieve_texts() == ["fox red", "red hen", "blue whale", "?"]
    assert all(
        "/list_id=" in file for file in store.snapshot().read(INDEX).inputFiles()
    )


def test_retrieve_raises_on_missing_vectors_missing_index_or_wrong_embedder(
    spark, store
):
    with pytest.raises(FileNotFoundError, match="no vectors"):
        retrieve(store, "text")
    ingest_texts(store, spark.createDataFrame([("a", "text")], ["filepath", "text"]))
    with pytest.raises(FileNotFoundError, match="no index"):
        retrieve(store, "text", probes=10)
    with pytest.raises(ValueError, match="hashing-md5-384"):
        retrieve(store, "text", embedder=HashingEmbedder(8))


@pytest.mark.parametrize("orphans", [1, 70])
def test_orphan_vectors_do_not_count_towards_top_k(spark, tmp_path, orphans):
    texts = {100: "red fox ran", 101: "red hen", 102: "blue whale"}
    texts_to_embed = dict.fromkeys(range(orphans), "red fox") | texts
    write_tables(
        tmp_path,
        store_chunks=[
            (n, 1, text, n, 0, 0, '{"tags": [1]}', None) for n, text in texts.items()
        ],
        store_vectors=[
            (n, models.embed(text), None) for n, text in texts_to_embed.items()
        ],
    )
    store = create_store_from_export(spark, str(tmp_path), tmp_path / "store")
    build_index(store, lists=2)
    for probes in (None, 2):
        hits = retrieve(
            store, "red fox", 2, probes=probes, decode_metadata=True
        ).collect()
        assert sorted((hit.rank, hit.chunk_id) for hit in hits) == [(1, 100), (2, 101)]
        assert hits[0].metadata["tags"].toPython() == [1]


def test_retrieve_as_of_matches_event_replay(spark, tables):
    events = [
        *(
            (row["added_at"], 0, row["delivery_id"], row)
            for row in models.get_loadable_deliveries(tables)
        ),
        *((row["requested_at"], 1, 0, row) for row in tables.delete_requests),
        *(
            (row["requested_at"], 2, 0, row)
            for row in models.get_valid_requests(tables)
        ),
    ]
    reference_store = models.InMemoryStore(tables)
    expected = []
    for _, event_type, _, row in sorted(events, key=lambda event: event[:3]):
        if event_type == 0:
            reference_store.load(row)
        elif event_type == 1:
            reference_store.delete(row["filepath"], row["chunk_index"])
        elif chunks := {
            (c["filepath"], c["chunk_index"]): c for c in reference_store.rows()
        }:
            corpus = models.BruteForceIndex(
                {key: models.embed(c["chunk_text"]) for key, c in chunks.items()}
            )
            top_hits = corpus.ranking(models.embed(row["query_text"]))[: row["k"]]
            expected += [
                chunks[key] | row | {"rank": rank, "similarity": similarity}
                for rank, (key, similarity) in enumerate(top_hits, 1)
            ]
    assert_rows(
        retrieval.retrieve_as_of(spark, tables.path), expected, "request_id", "rank"
    )
