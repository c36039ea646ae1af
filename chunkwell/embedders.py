"""Embedding models and helpers to apply them to DataFrames. Subclass ``Embedder`` to add one."""

from __future__ import annotations

import hashlib
import http.client
import json
import math
import os
import random
import re
import time
import uuid
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from queue import Empty, SimpleQueue
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, size

from chunkwell.defaults import DIMENSION, HOSTED_MODEL, MAX_CONCURRENT_REQUESTS
from chunkwell.matrices import from_matrix, scatter, text_slices, to_matrix
from chunkwell.operators.totals import sum_batches

TOKEN_PATTERN = re.compile(r"[^\W_]+")
MAX_CACHED_WORDS = 200_000
MAX_CACHED_WORD_LENGTH = 40
# Target combined size of the input texts and output vectors of one model call.
BYTES_PER_CALL = 4 << 20

# HTTP status codes that reject a single input, and retryable status codes below 500.
INVALID_INPUT_STATUS_CODES = (400, 413, 422)
RETRYABLE_STATUS_CODES = (408, 409, 429)
TIMEOUT_SECONDS = 60
TEXTS_PER_COMMIT = 100_000

Transport = Callable[[str, Mapping[str, str], bytes], tuple[int, bytes]]
API_KEY_ENV_VAR = "EMBEDDING_API_KEY"

NUM_FEATURES = 4096
MAX_WEIGHTS = 1 << 24
CELLS_PER_BLOCK = 1 << 22


class Embedder(ABC):
    """A picklable model that Spark tasks call on batches of texts.

    Attributes:
        name: Identifies the vector space. A store records it and rejects other models.
        dimension: Embedding dimension. Every vector is validated against it.
        max_tasks: Maximum number of tasks calling the model concurrently, or None for no limit.
        texts_per_wave: Texts per checkpoint for paid models, which bounds the work lost when
            ingestion is interrupted. None disables checkpointing.
    """

    name: str
    dimension: int
    max_tasks: int | None = None
    texts_per_wave: int | None = None

    @abstractmethod
    def embed(self, texts: pa.Array) -> ArrayLike:
        """Return one vector per text, in input order. The batch is never empty and has no nulls."""

    def spread_over(self, num_cores: int) -> Embedder:
        """Return this model configured for a job running on ``num_cores`` cores."""
        return self


@dataclass(frozen=True)
class HashingEmbedder(Embedder):
    """Default offline embedder using signed feature hashing (Weinberger et al., ICML 2009).

    Captures lexical overlap, not semantic similarity. Tokens are runs of Unicode letters and
    numbers in the lowercased text. The first 15 hex digits of a token's MD5, modulo twice the
    dimension, determine its feature index and sign. Vectors are not normalized.
    """

    dimension: int = DIMENSION

    @property
    def name(self) -> str:
        return f"hashing-md5-{self.dimension}"

    def embed(self, texts: pa.Array) -> np.ndarray:
        row_indices, buckets = self._occurrences(texts)
        signs = np.where(buckets < self.dimension, np.float32(1), np.float32(-1))
        vectors = np.zeros(len(texts) * self.dimension, np.float32)
        np.add.at(
            vectors, row_indices * self.dimension + buckets % self.dimension, signs
        )
        return vectors.reshape(len(texts), self.dimension)

    def _occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash bucket of every token.

        Words are dictionary-encoded so that each distinct word is processed in Python only once.
        """
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        buckets = list(map(self._buckets.__getitem__, distinct_words))
        word_buckets = pa.array(buckets, pa.list_(pa.int32())).take(words.indices)
        row_indices = pc.list_parent_indices(word_lists).take(
            pc.list_parent_indices(word_buckets)
        )
        return row_indices.to_numpy(), word_buckets.flatten().to_numpy()

    @cached_property
    def _buckets(self) -> _WordBucketCache:
        return _WordBucketCache(2 * self.dimension)


class _WordBucketCache(dict):
    """Bounded cache mapping each word to its tokens' hash buckets. Entries are not pickled."""

    def __init__(self, count: int):
        self.count = count

    def __missing__(self, word: str) -> list[int]:
        lowercased, buckets = word.lower(), []
        for token in (
            [lowercased] if lowercased.isalnum() else TOKEN_PATTERN.findall(lowercased)
        ):
            digest = hashlib.md5(token.encode(), usedforsecurity=False).digest()
            buckets.append((int.from_bytes(digest[:8], "big") >> 4) % self.count)
        if len(self) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = buckets
        return buckets

    def __reduce__(self) -> tuple:
        return type(self), (self.count,)


DEFAULT_EMBEDDER = HashingEmbedder()


def with_embedding(
    df: DataFrame, embedder: Embedder = DEFAULT_EMBEDDER, text: str = "chunk_text"
) -> DataFrame:
    """Add an ``embedding`` column computed from each full text. Null text yields null.

    The model is called on slices of about ``BYTES_PER_CALL``, regardless of Spark's batch size.
    Texts are deduplicated within each call, which keeps frequent texts cheap without a shuffle.
    A vector with the wrong dimension or non-finite values fails the job. The UDF is marked
    non-deterministic so that Spark never re-evaluates it in a pushed-down filter.
    """
    embedder = embedder.spread_over(df.sparkSession.sparkContext.defaultParallelism)

    @arrow_udf("array<float>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                vectors.take(indices)
                for _, vectors, indices in embed_texts(texts, embedder)
            )

    if embedder.max_tasks:
        df = df.repartition(embedder.max_tasks)
    return df.withColumn("embedding", embed.asNondeterministic()(text))


def embed_texts(
    texts: pa.Array, embedder: Embedder
) -> Iterator[tuple[slice, pa.Array, pa.Array]]:
    """Embed ``texts`` one slice at a time, deduplicating within each slice.

    Yields the slice, the vectors of its distinct texts, and each text's index into those vectors.
    """
    for text_slice in text_slices(texts, BYTES_PER_CALL, 4 * embedder.dimension):
        encoded = texts[text_slice].dictionary_encode()
        distinct_texts = encoded.dictionary
        vectors = embedder.embed(distinct_texts) if len(distinct_texts) else []
        yield text_slice, _validate_vectors(
            vectors, len(distinct_texts), embedder
        ), encoded.indices


def request_embeddings(
    df: DataFrame,
    service: HostedEmbedder,
    request_id_col: str,
    text: str = "chunk_text",
) -> DataFrame:
    """Like :func:`with_embedding`, but record per-text failures in an ``error`` column."""
    service = service.spread_over(df.sparkSession.sparkContext.defaultParallelism)

    @arrow_udf("embedding array<float>, error string")
    def fetch_embeddings(texts: pa.Array, request_ids: pa.Array) -> pa.Array:
        results = service.request_all(texts.to_pylist(), request_ids.to_pylist())
        errors = pa.array([result.error for result in results], pa.string())
        vectors = [result.embedding for result in results if result.error is None]
        embeddings = scatter(
            _validate_vectors(vectors, len(vectors), service), errors.is_null()
        )
        return pa.StructArray.from_arrays([embeddings, errors], ["embedding", "error"])

    return (
        df.repartition(service.max_tasks)
        .withColumn(
            "answer", fetch_embeddings.asNondeterministic()(text, request_id_col)
        )
        .select(*df.columns, "answer.*")
    )


def _validate_vectors(vectors: ArrayLike, count: int, embedder: Embedder) -> pa.Array:
    if len(vectors) != count or any(
        len(vector) != embedder.dimension for vector in vectors
    ):
        raise ValueError(
            f"{embedder.name} must give each text one vector of dimension {embedder.dimension}"
        )
    matrix = np.asarray(vectors, np.float32).reshape(count, embedder.dimension)
    if not np.isfinite(matrix).all():
        raise ValueError(f"{embedder.name} gave a vector that is not finite")
    return from_matrix(matrix)


class ServiceError(RuntimeError):
    """Raised when the service rejects the configuration or fails to return a required vector."""


class EmbeddingResult(NamedTuple):
    """Result of embedding one text: either a vector or an error message."""

    embedding: np.ndarray | None
    error: str | None


class ConnectionPool:
    """Default transport that sends HTTP POST requests, reusing connections within a task."""

    def __init__(self) -> None:
        self._idle: SimpleQueue[http.client.HTTPConnection] = SimpleQueue()

    def __reduce__(self) -> tuple:
        return type(self), ()

    def __call__(
        self, url: str, headers: Mapping[str, str], body: bytes
    ) -> tuple[int, bytes]:
        parsed_url = urlsplit(url)
        try:
            connection = self._idle.get_nowait()
        except Empty:
            is_http = parsed_url.scheme == "http"
            connection_cls = (
                http.client.HTTPConnection if is_http else http.client.HTTPSConnection
            )
            connection = connection_cls(parsed_url.netloc, timeout=TIMEOUT_SECONDS)
        try:
            connection.request("POST", parsed_url.path, body, headers)
            response = connection.getresponse()
            result = response.status, response.read()
        except (OSError, http.client.HTTPException):
            connection.close()
            raise
        self._idle.put(connection)
        return result


def key_from_environment() -> str:
    """Read the API key from the environment of the process that sends the requests."""
    if not os.environ.get(API_KEY_ENV_VAR):
        raise ValueError(
            f"The embedding service needs these settings: api_key ({API_KEY_ENV_VAR})"
        )
    return os.environ[API_KEY_ENV_VAR]


@dataclass(frozen=True)
class HostedEmbedder(Embedder):
    """Embedder backed by an HTTP endpoint that implements the common ``POST /embeddings`` API.

    Sends one full text per request and retries transient failures with exponential backoff.
    ``api_key`` is called on the executors, so the key itself is never serialized with a task.

    ``max_in_flight`` limits concurrent requests across the whole Spark job. It is split among tasks
    that each run ``requests_per_task`` requests concurrently. By default that is as few as the core
    count allows, since a task's requests share one core. Keep speculative execution disabled, as
    speculative tasks would send additional requests. Disable ``send_dimension`` for models with a
    fixed dimension.
    """

    endpoint: str
    api_key: Callable[[], str] = field(default=key_from_environment, repr=False)
    model: str = HOSTED_MODEL
    dimension: int = DIMENSION
    send_dimension: bool = True
    max_in_flight: int = MAX_CONCURRENT_REQUESTS
    requests_per_task: int | None = None
    attempts: int = 5
    backoff_seconds: float = 0.5
    transport: Transport = field(default_factory=ConnectionPool, repr=False)
    texts_per_wave: int | None = TEXTS_PER_COMMIT

    def __post_init__(self) -> None:
        missing = [
            name for name in ("endpoint", "api_key", "model") if not getattr(self, name)
        ]
        if missing:
            raise ValueError(
                f"The embedding service needs these settings: {', '.join(missing)}"
            )
        if min(self._open_requests, self.attempts) < 1:
            raise ValueError("The limits of an embedding service must be positive")

    @classmethod
    def from_environment(cls, **overrides) -> HostedEmbedder:
        """Create an embedder from ``EMBEDDING_ENDPOINT`` and, if set, ``EMBEDDING_MODEL``.

        ``EMBEDDING_API_KEY`` must be set on the executors. It is also checked on the driver, so
        that a missing key fails fast.
        """
        env_settings = {
            "endpoint": os.environ.get("EMBEDDING_ENDPOINT", ""),
            "model": os.environ.get("EMBEDDING_MODEL", HOSTED_MODEL),
        }
        service = cls(**{**env_settings, **overrides})
        service.api_key()
        return service

    @property
    def name(self) -> str:
        return f"{self.model}-{self.dimension}"

    @property
    def max_tasks(self) -> int:
        return self.max_in_flight // self._open_requests

    @property
    def _open_requests(self) -> int:
        if self.requests_per_task is None:
            return self.max_in_flight
        return min(self.requests_per_task, self.max_in_flight)

    def spread_over(self, num_cores: int) -> HostedEmbedder:
        requests_per_core = math.ceil(self.max_in_flight / num_cores)
        return replace(
            self, requests_per_task=self.requests_per_task or requests_per_core
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed texts through the service, raising ``ServiceError`` if any request fails.

        Services reject empty texts, so those are skipped and get a zero vector.
        """
        texts_by_row = {row: text for row, text in enumerate(texts.to_pylist()) if text}
        results = self.request_all(
            list(texts_by_row.values()), [uuid.uuid4() for _ in texts_by_row]
        )
        vectors = np.zeros((len(texts), self.dimension), np.float32)
        for (row, text), result in zip(texts_by_row.items(), results):
            if result.error:
                raise ServiceError(
                    f"No vector for {len(text)} characters of text: {result.error}"
                )
            vectors[row] = result.embedding
        return vectors

    def request_all(
        self, texts: Sequence[str | None], request_ids: Sequence
    ) -> list[EmbeddingResult]:
        """Return one result per text in input order, regardless of completion order."""
        send_request = partial(self._request, self.api_key())
        if self._open_requests == 1:
            return list(map(send_request, texts, request_ids))
        with ThreadPoolExecutor(self._open_requests) as pool:
            return list(pool.map(send_request, texts, request_ids))

    def _request(
        self, api_key: str, text: str | None, request_id: object
    ) -> EmbeddingResult:
        url = f"{self.endpoint.rstrip('/')}/embeddings"
        headers = {
            "Authorization": f"Bearer {api_key}",
            "Content-Type": "application/json",
            "X-Request-Id": str(request_id),
        }
        dimension_param = {"dimensions": self.dimension} if self.send_dimension else {}
        body = json.dumps(
            {"model": self.model, "input": text, **dimension_param}
        ).encode()
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(
                    self.backoff_seconds * 2 ** (attempt - 1) * random.uniform(0.5, 1.5)
                )
            try:
                status, response_body = self.transport(url, headers, body)
            except (OSError, http.client.HTTPException) as error:
                last_error = type(error).__name__
                continue
            last_error = f"HTTP {status}"
            if status == 200:
                return EmbeddingResult(self._vector_in(response_body), None)
            if status in INVALID_INPUT_STATUS_CODES:
                return EmbeddingResult(None, f"refused ({last_error})")
            if status < 500 and status not in RETRYABLE_STATUS_CODES:
                raise ServiceError(
                    f"{url} answered {last_error}; check the endpoint, key and model"
                )
        return EmbeddingResult(None, f"unavailable ({last_error})")

    def _vector_in(self, response_body: bytes) -> np.ndarray:
        vector = np.array(json.loads(response_body)["data"][0]["embedding"], np.float32)
        if vector.shape != (self.dimension,):
            raise ServiceError(
                f"{self.model} gave {vector.size} elements, not {self.dimension}"
            )
        return vector


class PretrainedEmbedder(Embedder):
    """Embedder that sums pretrained token vectors, ignoring out-of-vocabulary tokens.

    Tokenization matches :class:`HashingEmbedder`. Row ``i`` of ``weights`` embeds ``tokens[i]``.
    """

    def __init__(self, tokens: Sequence[str], weights: np.ndarray):
        self.rows = {token: row for row, token in enumerate(tokens)}
        self.weights = np.ascontiguousarray(weights, np.float32)
        self.dimension = self.weights.shape[1]
        content = " ".join(tokens).encode() + self.weights.tobytes()
        self.name = f"pretrained-{hashlib.sha256(content).hexdigest()[:12]}"

    @classmethod
    def collect(cls, df: DataFrame, dimension: int = DIMENSION) -> PretrainedEmbedder:
        """Build a model by collecting the ``token`` and ``embedding`` columns to the driver.

        Raises ``ValueError`` if the model is too large to serialize with tasks.
        """
        max_tokens = MAX_WEIGHTS // dimension
        vocab = (
            df.select("token", "embedding")
            .limit(max_tokens + 1)
            .toArrow()
            .sort_by("token")
        )
        if len(vocab) > max_tokens:
            raise ValueError(
                f"A model of dimension {dimension} may have at most {max_tokens} tokens"
            )
        weights = to_matrix(vocab["embedding"]).reshape(len(vocab), dimension)
        return cls(vocab["token"].to_pylist(), weights)

    def embed(self, texts: pa.Array) -> np.ndarray:
        vectors = np.zeros((len(texts), self.dimension), np.float32)
        for vector, text in zip(vectors, texts.to_pylist()):
            counts = Counter(map(self.rows.get, TOKEN_PATTERN.findall(text.lower())))
            counts.pop(None, None)
            vector += (
                np.array(list(counts.values()), np.float32) @ self.weights[list(counts)]
            )
        return vectors


class LatentEmbedder(Embedder):
    """Embedder trained on the corpus using latent semantic analysis over hashed word features.

    Words that co-occur in chunks get similar vectors, so a query can match a chunk with no words
    in common (Deerwester et al., JASIS 1990). Sublinear term frequencies are projected through a
    ``slots`` by ``dimension`` matrix, which is computed by randomized subspace iteration (Halko et
    al., SIAM Review 2011) with one distributed pass per iteration.
    """

    def __init__(self, weights: np.ndarray):
        self.weights = np.ascontiguousarray(weights, np.float32)
        self.dimension = self.weights.shape[1]
        self.name = f"latent-{hashlib.sha256(self.weights.tobytes()).hexdigest()[:12]}"

    def embed(self, texts: pa.Array) -> np.ndarray:
        return np.vstack(
            [
                block @ self.weights
                for block in _iter_term_frequencies(texts, len(self.weights))
            ]
        )

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        text: str = "chunk_text",
        dimension: int = 128,
        slots: int = NUM_FEATURES,
        iterations: int = 2,
        seed: int = 0,
    ) -> LatentEmbedder:
        """Fit the model on all texts in ``corpus``. Tasks emit only model-sized partial sums."""
        if not 0 < dimension <= slots or dimension * slots > MAX_WEIGHTS:
            raise ValueError(
                f"Need 0 < dimension <= slots and at most {MAX_WEIGHTS} weights"
            )
        texts = corpus.select(text).dropna()
        doc_counts = sum_batches(
            texts, partial(_count_document_frequencies, slots=slots), (slots + 1,)
        )
        idf = np.log((2 + doc_counts[-1]) / (1 + doc_counts[:-1])).astype(np.float32)
        basis = np.random.default_rng(seed).standard_normal(
            (slots, dimension), np.float32
        )
        for _ in range(iterations):
            multiply_gram = partial(_multiply_gram_matrix, rarity=idf, basis=basis)
            basis = np.linalg.qr(sum_batches(texts, multiply_gram, basis.shape))[
                0
            ].astype(np.float32)
        return cls(idf[:, None] * basis)

    def save(self, spark: SparkSession, path: str) -> None:
        columns = {
            "slot": np.arange(len(self.weights)),
            "weights": from_matrix(self.weights),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LatentEmbedder:
        model_df = spark.read.schema("slot bigint, weights array<float>").parquet(path)
        if (
            not 0
            < (model_df.agg(F.sum(size("weights"))).first()[0] or 0)
            <= MAX_WEIGHTS
        ):
            raise ValueError(f"{path} holds no saved model")
        return cls(to_matrix(model_df.toArrow().sort_by("slot")["weights"]))


def _iter_term_frequencies(texts: pa.Array, slots: int) -> Iterator[np.ndarray]:
    """Yield signed, square-root-scaled term frequencies in blocks of bounded size."""
    block_size = max(CELLS_PER_BLOCK // slots, 1)
    hasher = HashingEmbedder(slots)
    for offset in range(0, len(texts), block_size):
        counts = hasher.embed(texts.slice(offset, block_size))
        repeated_indices = np.flatnonzero((counts > 1) | (counts < -1))
        values = counts.take(repeated_indices)
        counts.put(repeated_indices, np.copysign(np.sqrt(np.abs(values)), values))
        yield counts


def _count_document_frequencies(batch: pa.RecordBatch, slots: int) -> np.ndarray:
    """Return the document frequency of each feature, followed by the number of texts."""
    doc_freqs = sum(
        np.count_nonzero(block, axis=0)
        for block in _iter_term_frequencies(batch[0], slots)
    )
    return np.append(doc_freqs, batch.num_rows)


def _multiply_gram_matrix(
    batch: pa.RecordBatch, rarity: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute this batch's contribution to ``A'A @ basis``.

    ``A`` holds L2-normalized TF-IDF rows, with ``rarity`` as the IDF weights.
    """
    total = np.zeros(basis.shape)
    for block in _iter_term_frequencies(batch[0], len(rarity)):
        block *= rarity
        squared_norms = np.einsum("ij,ij->i", block, block)
        total += block.T @ (
            block @ basis / np.where(squared_norms > 0, squared_norms, 1)[:, None]
        )
    return total
