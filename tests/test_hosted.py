"""Tests for the hosted embedding client, using offline stub transports and dummy API keys."""

import http.client
import json
import threading
import time
import uuid
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from chunkwell.embedders import HostedEmbedder, ServiceError
from chunkwell.jobs.embedding import FAILED_BATCHES, SERVICE_RESPONSES, embed_batches
from chunkwell.jobs.ingest import ingest_texts
from chunkwell.operators.neighbours import ALL_VECTORS, BlockScorer
from chunkwell.plans import embedding, retrieval_sql
from tests import models
from tests.support import assert_rows, group_rows, rows_of


def make_hosted_embedder(transport, **settings):
    settings |= {"transport": transport, "backoff_seconds": 0}
    return HostedEmbedder("https://models.invalid/v1/", lambda: "made-up", **settings)


def hashing_reply(url, headers, body):
    if not (text := json.loads(body)["input"]):
        return 400, b""
    return 200, json.dumps({"data": [{"embedding": models.embed(text)}]}).encode()


class SlowService:
    """Stub transport that adds latency and logs each request's start and end time to a folder."""

    def __init__(self, folder: Path):
        self.folder = folder

    def __call__(self, url, headers, body):
        start_time = time.monotonic()
        time.sleep(0.01 * (int(headers["X-Request-Id"]) % 5))
        (self.folder / uuid.uuid4().hex).write_text(
            json.dumps([start_time, time.monotonic()])
        )
        return hashing_reply(url, headers, body)


def test_api_key_is_required_and_not_exposed(monkeypatch):
    monkeypatch.setenv("EMBEDDING_ENDPOINT", "https://models.invalid")
    monkeypatch.delenv("EMBEDDING_API_KEY", raising=False)
    with pytest.raises(ValueError, match="settings: api_key"):
        HostedEmbedder.from_environment()
    monkeypatch.setenv("EMBEDDING_API_KEY", "made-up")
    assert "made-up" not in repr(HostedEmbedder.from_environment())
    assert b"made-up" not in cloudpickle.dumps(HostedEmbedder.from_environment())


def test_default_transport_posts_each_text_and_reuses_connection(monkeypatch):
    connected_hosts, requests = [], []

    def get_response():
        status = 429 if len(requests) == 1 else 200
        return SimpleNamespace(
            status=status, read=lambda: b'{"data": [{"embedding": [1, 2]}]}'
        )

    def connect(host, timeout):
        connected_hosts.append(host)
        return SimpleNamespace(
            request=lambda *request: requests.append(request), getresponse=get_response
        )

    monkeypatch.setattr(http.client, "HTTPSConnection", connect)
    monkeypatch.setenv("EMBEDDING_API_KEY", "made-up")
    settings = {
        "model": "tiny",
        "dimension": 2,
        "max_in_flight": 1,
        "backoff_seconds": 0,
    }
    embedder = HostedEmbedder("https://models.invalid/v1/", **settings)
    assert embedder.embed(pa.array(["é", "b"])).tolist() == [[1, 2], [1, 2]]
    method, path, body, headers = requests[1]
    assert (connected_hosts, len(requests), method, path) == (
        ["models.invalid"],
        3,
        "POST",
        "/v1/embeddings",
    )
    assert headers["Authorization"] == "Bearer made-up"
    assert json.loads(body) == {"model": "tiny", "input": "é", "dimensions": 2}


@pytest.mark.parametrize(
    ("outcome", "calls", "message"),
    [
        (400, 1, "refused"),
        (401, 1, "check the endpoint"),
        (503, 3, "unavailable"),
        (None, 3, "TimeoutError"),
    ],
)
def test_retries_only_transient_failures(outcome, calls, message):
    request_bodies = []

    def transport(url, headers, body):
        request_bodies.append(body)
        if outcome is None:
            raise TimeoutError
        return outcome, b""

    with pytest.raises(ServiceError, match=message):
        make_hosted_embedder(transport, attempts=3).embed(pa.array(["text"]))
    assert len(request_bodies) == calls


def test_sends_long_text_untruncated_and_skips_empty_text():
    sent_texts, text = [], "apple ox " * 1000

    def transport(url, headers, body):
        sent_texts.append(json.loads(body)["input"])
        return hashing_reply(url, headers, body)

    long_text_vector, empty_text_vector = make_hosted_embedder(transport).embed(
        pa.array([text, ""])
    )
    assert (
        sent_texts == [text]
        and long_text_vector.tolist() == models.embed(text)
        and not empty_text_vector.any()
    )


def test_raises_on_dimension_mismatch():
    with pytest.raises(ServiceError, match="384 elements, not 8"):
        make_hosted_embedder(hashing_reply, dimension=8).embed(pa.array(["text"]))


def test_batches_fail_atomically_and_job_respects_concurrency_limit(
    spark, odd, store, tmp_path
):
    (tmp_path / "calls").mkdir()
    embedder = make_hosted_embedder(SlowService(tmp_path / "calls"), max_in_flight=5)
    result_df = embedding.embed_through_service(spark, odd.path, store.path, embedder)

    records = models.records(odd)
    failed_batch_ids = {row["batch_id"] for row in records if not row["chunk_text"]}
    expected = [
        (
            row | {"status": "failed", "embedding": None}
            if row["batch_id"] in failed_batch_ids
            else row
            | {"status": "embedded", "embedding": models.embed(row["chunk_text"])}
        )
        for row in records
    ]
    assert_rows(result_df, expected, "record_id")
    assert (
        group_rows(rows_of(store.snapshot().read(FAILED_BATCHES)), "batch_id").keys()
        == failed_batch_ids
    )

    spans = [json.loads(file.read_text()) for file in (tmp_path / "calls").iterdir()]
    events = sorted(
        (timestamp, delta) for span in spans for timestamp, delta in zip(span, (1, -1))
    )
    assert len(spans) == len(records)
    assert 1 < max(accumulate(delta for _, delta in events)) <= 5


def test_embed_with_hosted_model_searches_with_service_vectors(spark, odd):
    result_df = embedding.embed_with_hosted_model(
        spark, odd.path, service=make_hosted_embedder(hashing_reply)
    )
    model_column = {"model": "text-embedding-3-small-384"}
    expected = [
        row | model_column for row in odd.sql(retrieval_sql.ANSWERS_SQL).to_pylist()
    ]
    assert_rows(result_df, expected, "request_id", "rank")


def test_restart_skips_committed_records(spark, odd, store, tmp_path):
    feed_df = spark.read.parquet(f"{odd.path}/chunk_feed.parquet")
    versions_dir = Path(store.path, "versions")

    def reject_after_first_commit(url, headers, body):
        return (
            (401, b"") if versions_dir.exists() else hashing_reply(url, headers, body)
        )

    with pytest.raises(Exception, match="check the endpoint"):
        embed_batches(
            store,
            feed_df,
            make_hosted_embedder(reject_after_first_commit),
            records_per_wave=60,
        )
    committed_count = store.snapshot().read(SERVICE_RESPONSES).count()
    record_count = len(models.records(odd))
    assert 0 < committed_count < record_count

    (tmp_path / "calls").mkdir()
    result_df = embed_batches(
        store, feed_df, make_hosted_embedder(SlowService(tmp_path / "calls")), 60
    )
    assert result_df.count() == record_count
    assert len(list((tmp_path / "calls").iterdir())) == record_count - committed_count


def test_resumed_ingest_repeats_at_most_one_batch_of_requests(spark, store, tmp_path):
    def make_embedder_failing_after(max_requests, log_dir):
        def transport(url, headers, body):
            if len(list(log_dir.iterdir())) >= max_requests:
                return 503, b""
            (log_dir / uuid.uuid4().hex).write_text(json.loads(body)["input"])
            return hashing_reply(url, headers, body)

        log_dir.mkdir()
        return make_hosted_embedder(transport, texts_per_wave=20)

    rows = [(f"file {n}", f"text {n % 80}") for n in range(120)]
    texts_df = spark.createDataFrame(rows, ["filepath", "text"])
    with pytest.raises(Exception, match="unavailable"):
        ingest_texts(
            store,
            texts_df,
            embedder=make_embedder_failing_after(55, tmp_path / "first"),
        )
    assert store.snapshot().version == 0
    ingest_texts(
        store, texts_df, embedder=make_embedder_failing_after(80, tmp_path / "second")
    )

    first_texts, second_texts = (
        [file.read_text() for file in (tmp_path / run).iterdir()]
        for run in ("first", "second")
    )
    assert (
        len(second_texts) == len(set(second_texts))
        and len(set(first_texts) & set(second_texts)) <= 25
    )
    stored_rows = rows_of(store.snapshot().contents())
    assert len(stored_rows) == 120
    assert all(
        row["embedding"] == models.embed(row["chunk_text"]) for row in stored_rows
    )


@pytest.mark.parametrize(
    ("cores", "tasks", "each"), [(1, 1, 10), (8, 5, 2), (12, 10, 1)]
)
def test_distributes_requests_across_cores_within_concurrency_limit(cores, tasks, each):
    embedder = make_hosted_embedder(hashing_reply).spread_over(cores)
    assert (embedder.max_tasks, embedder.requests_per_task) == (tasks, each)
    assert (
        make_hosted_embedder(hashing_reply, requests_per_task=5)
        .spread_over(cores)
        .max_tasks
        == 2
    )


def test_single_request_per_task_runs_on_calling_thread():
    threads = set()

    def transport(url, headers, body):
        threads.add(threading.current_thread())
        return hashing_reply(url, headers, body)

    make_hosted_embedder(transport, requests_per_task=1).embed(pa.array(["a", "b"]))
    assert threads == {threading.current_thread()}


def test_large_k_search_prunes_hits_outranked_by_earlier_blocks():
    scorer = BlockScorer(
        ALL_VECTORS, pa.table({"query_id": [0], "k": [200], "embedding": [[1.0]]})
    )
    blocks = (
        {"chunk_id": range(300), "embedding": [[sign]] * 300} for sign in (1.0, -1.0)
    )
    assert [sum(map(len, scorer.hits(pa.record_batch(block)))) for block in blocks] == [
        200,
        0,
    ]
