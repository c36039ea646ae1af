"""Toxicity scoring using a bidirectional GRU with attention over word and character features.

Each text is covered by overlapping word windows and takes the maximum window score, so one abusive
passage at the end of a long page is not diluted. Labels are document-level, so training also uses
the highest-scoring window of each document.

A word's input vector concatenates its embedding with the mean of its character n-gram embeddings.
Words and n-grams are hashed into two zero-initialised tables, trained only by backpropagation
through the network. Updates use proximal gradient descent with a group lasso penalty (Yuan and Lin,
2006), which shrinks every row towards zero at each step. A row stays nonzero only if many texts
update it in the same direction, so rare words in a toxic text are not learned as toxic.

Network arrays have shape (steps, features, windows), so every operation in a time step works on
long contiguous rows.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chunkwell.llm.near_dedup import SimilarityConfig, sketch_texts
from chunkwell.llm.texts import (
    TokenizedTexts,
    from_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    map_texts,
    ranges,
    splitmix64,
    iter_text_slices,
    split_words,
)
from chunkwell.llm.training import Adam, is_held_out, sample_labelled_texts

Weights = dict[str, np.ndarray]
Step = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

DIRECTIONS = (slice(None), slice(None, None, -1))
WINDOW_WORDS = 128
STRIDE_WORDS = 96
WINDOWS_PER_BATCH = 1024
HIDDEN_SIZE = 8
TRAINING_STEPS = 300
CLEAN_PER_STEP, TOXIC_PER_STEP = 24, 8
NETWORK_LEARNING_RATE = 0.003
EMBEDDING_LEARNING_RATE = 30
# Clip updates because the word that dominates attention receives the whole window's gradient.
MAX_UPDATE_NORM = 0.05
# Per-step group lasso shrinkage of the row norms in each embedding table.
SHRINKAGE = {"words": 0.003, "grams": 0.016}
WARMUP_FRACTION = 0.5
WORD_DROPOUT = 0.3
INPUT_NOISE = 0.25
# Compensates for averaging about twenty n-grams, which dilutes each one's gradient and effect.
NGRAM_UPDATE_SCALE = 120

PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
NGRAM_LENGTHS = (4, 5, 7)
NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
EMBEDDING_TABLE_ROWS = 1 << 18
EMBEDDING_DIM = 4


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the ``labels`` that are not held out and score every document for toxicity."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity_model(docs, labels.where(~is_held_out()))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 16 << 20,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
    table_rows: int = EMBEDDING_TABLE_ROWS,
) -> ToxicityModel:
    """Train on a sample of untruncated texts, limited to ``max_rows`` and ``max_bytes``.

    Each class of ``toxic`` gets half of both limits. Null labels and texts without words are
    dropped. All remaining sampled texts are used, and near-duplicates share one text's weight. If
    only one class remains, the model always predicts it; if none remains, it predicts 0. Words and
    n-grams are each hashed into ``table_rows`` embeddings.
    """
    binary_labels = labels.select("doc_id", (col("toxic") != 0).alias("label"))
    sample = sample_labelled_texts(docs, binary_labels, max_rows, max_bytes)
    texts = sample["text"].combine_chunks()
    is_toxic = sample["label"].to_numpy()
    return train(texts, is_toxic, steps, seed, table_rows)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``score`` column in [0, 1] and ``predicted``: 1 if ``score >= threshold``, else 0.

    Null, empty and blank texts score 0, and long texts are never truncated. Ties for the
    highest-scoring window do not affect the result. Only ``text`` is read, so duplicate rows get
    identical results. Empty input returns an empty DataFrame.
    """
    scored = docs.withColumn("score", map_texts(model.scores, "double"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. If ``weights`` is empty, every text with words scores ``base_rate``."""

    weights: Weights
    base_rate: float

    def scores(self, texts: pa.Array) -> pa.Array:
        words = extract_normalized_words(texts)
        has_words = np.diff(words.offsets) > 0
        scores = has_words * self.base_rate
        if self.weights and has_words.any():
            windows = Windows(words)
            vectors = embed(
                self.weights,
                hash_embedding_indices(words.vocabulary, len(self.weights["words"])),
            )
            logits = _window_logits(self.weights, vectors, windows)
            scores[has_words] = sigmoid(
                np.maximum.reduceat(logits, windows.offsets[:-1][has_words])
            )
        return pa.array(scores.round(5))


class Windows:
    """Sliding word windows over a batch of texts. Each text's last window is aligned to its end."""

    def __init__(self, words: TokenizedTexts):
        lengths = np.diff(words.offsets)
        max_shifts = np.maximum(lengths - WINDOW_WORDS, 0)
        counts = (lengths > 0) - (-max_shifts // STRIDE_WORDS)
        self.offsets = lengths_to_offsets(counts)
        text_indices = offsets_to_row_indices(self.offsets)
        shifts = np.minimum(ranges(0, counts) * STRIDE_WORDS, max_shifts[text_indices])
        self.starts = words.offsets[text_indices] + shifts
        self._ends = words.offsets[text_indices + 1]
        self._ids = words.ids

    def words(self, selected: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-step word ids for the ``selected`` windows and a mask (False for padding)."""
        positions = np.arange(WINDOW_WORDS)[:, None] + self.starts[selected]
        return self._ids.take(positions, mode="clip"), positions < self._ends[selected]


def train(
    texts: pa.Array,
    labels: np.ndarray,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
    table_rows: int = EMBEDDING_TABLE_ROWS,
) -> ToxicityModel:
    has_words = np.asarray(pc.not_equal(pc.ascii_trim_whitespace(texts), ""))
    texts, labels = texts.filter(has_words), labels[has_words]
    if labels.all() or not labels.any():
        return ToxicityModel({}, float(labels.any()))
    rng = np.random.default_rng(seed)
    sample_weights = compute_sample_weights(texts, labels)
    tables = {
        name: np.zeros((table_rows, EMBEDDING_DIM), np.float32)
        for name in ("words", "grams")
    }
    network = init_weights(rng, 2 * EMBEDDING_DIM, HIDDEN_SIZE)
    model = ToxicityModel(tables | network, float(labels.mean()))

    def sample_class(mask: np.ndarray, count: int) -> np.ndarray:
        return rng.choice(
            len(texts), count, p=sample_weights * mask / sample_weights[mask].sum()
        )

    optimiser = Adam(network, NETWORK_LEARNING_RATE)
    for progress in (np.arange(steps) / steps).tolist():
        batch = np.r_[
            sample_class(~labels, CLEAN_PER_STEP), sample_class(labels, TOXIC_PER_STEP)
        ]
        words = extract_normalized_words(texts.take(batch))
        lr_scale = min(1.0, 3 * (1 - progress))
        gradients, indices, d_vectors = _batch_gradients(
            model, words, labels[batch], rng, progress < WARMUP_FRACTION
        )
        optimiser.step(gradients, lr_scale)
        update_embeddings(
            tables,
            indices,
            lr_scale
            * clip_row_norms(EMBEDDING_LEARNING_RATE * d_vectors, MAX_UPDATE_NORM),
        )
        for name, table in tables.items():
            soft_threshold_rows(table, lr_scale * SHRINKAGE[name])
    return model


def _batch_gradients(
    model: ToxicityModel,
    words: TokenizedTexts,
    labels: np.ndarray,
    rng: np.random.Generator,
    is_warmup: bool,
) -> tuple[Weights, EmbeddingIndices, np.ndarray]:
    """Compute gradients on each text's highest-scoring window, or a random one during warmup.

    Word dropout zeroes some word embeddings so the network also learns to use character n-grams.
    """
    indices = hash_embedding_indices(words.vocabulary, len(model.weights["words"]))
    windows = Windows(words)
    dropout_mask = np.ones((len(indices.words), 2 * EMBEDDING_DIM), np.float32)
    dropout_mask[rng.random(len(dropout_mask)) < WORD_DROPOUT, :EMBEDDING_DIM] = 0
    vectors = embed(model.weights, indices) * dropout_mask
    if is_warmup:
        selected = rng.integers(windows.offsets[:-1], windows.offsets[1:])
    else:
        logits = _window_logits(model.weights, vectors, windows)
        selected = np.array(
            [
                start + logits[start:end].argmax()
                for start, end in pairwise(windows.offsets)
            ]
        )
    ids, mask = windows.words(selected)
    vectors += INPUT_NOISE * rng.standard_normal(vectors.shape, np.float32)
    gradients, d_inputs = network_gradients(
        model.weights,
        _build_inputs(vectors, ids, mask),
        mask,
        labels.astype(np.float32),
    )
    d_vectors = np.zeros_like(vectors)
    np.add.at(d_vectors, ids[mask], d_inputs.transpose(0, 2, 1)[mask])
    return gradients, indices, d_vectors * dropout_mask


def _window_logits(
    weights: Weights, vectors: np.ndarray, windows: Windows
) -> np.ndarray:
    logits = []
    for start in range(0, len(windows.starts), WINDOWS_PER_BATCH):
        ids, mask = windows.words(slice(start, start + WINDOWS_PER_BATCH))
        logits.append(network_logits(weights, _build_inputs(vectors, ids, mask), mask))
    return np.concatenate(logits)


def _build_inputs(vectors: np.ndarray, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
    inputs = vectors.take(ids, axis=0)
    inputs[~mask] = 0
    return inputs.transpose(0, 2, 1)


def compute_sample_weights(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return each text's training weight: 1 if unique, 1 / n for each of n near-duplicates.

    Without downweighting, duplicates of one toxic text would make all of its words look toxic.
    """
    sketches = [
        sketch_texts(chunk, SimilarityConfig()).field("sketch")
        for chunk in iter_text_slices(texts)
    ]
    hashes, offsets = from_list_array(pa.concat_arrays(sketches))
    text_indices = offsets_to_row_indices(offsets)
    _, inverse, counts = np.unique(
        hashes + labels[text_indices], return_inverse=True, return_counts=True
    )
    return np.bincount(text_indices, 1 / counts[inverse]) / np.diff(offsets)


class EmbeddingIndices(NamedTuple):
    """Embedding table row indices for a set of words and their n-grams."""

    words: np.ndarray
    grams: np.ndarray
    gram_offsets: np.ndarray


def extract_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words and strip the surrounding punctuation."""
    words = split_words(texts)
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), PUNCTUATION
    ).dictionary_encode()
    return TokenizedTexts(
        normalized.dictionary, normalized.indices.to_numpy()[words.ids], words.offsets
    )


def hash_embedding_indices(words: pa.Array, table_rows: int) -> EmbeddingIndices:
    """Pad each word with a space on both sides, then hash it and its n-grams to row indices."""
    padded = "".join(f" {word} " for word in words.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(code_points))
    hashes = np.zeros(len(code_points), np.uint64)
    ngram_hashes = []
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        hashes = (
            hashes + np.roll(code_points, 1 - length) * (remaining >= length)
        ) * NGRAM_HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            ngram_hashes.append(hashes)
    # A word shorter than the smallest n-gram is treated as a single n-gram.
    is_valid = remaining[:, None] >= NGRAM_LENGTHS
    is_valid[offsets[:-1], 0] = True
    word_hashes = np.add.reduceat(
        splitmix64(remaining << 32 | code_points), offsets[:-1]
    )
    indices = (
        (keys >> 32) * table_rows >> 32
        for keys in (word_hashes, np.column_stack(ngram_hashes)[is_valid])
    )
    gram_offsets = lengths_to_offsets(is_valid.ravel())[offsets * len(NGRAM_LENGTHS)]
    return EmbeddingIndices(*(array.view(np.int64) for array in indices), gram_offsets)


def embed(tables: Weights, indices: EmbeddingIndices) -> np.ndarray:
    """Concatenate each word's embedding with the mean of its n-gram embeddings."""
    ngram_vectors = np.add.reduceat(
        tables["grams"].take(indices.grams, axis=0), indices.gram_offsets[:-1]
    )
    ngram_vectors /= np.diff(indices.gram_offsets)[:, None]
    return np.hstack([tables["words"].take(indices.words, axis=0), ngram_vectors])


def update_embeddings(
    tables: Weights, indices: EmbeddingIndices, updates: np.ndarray
) -> None:
    """Subtract per-word ``updates`` from the corresponding word and n-gram rows, in place."""
    counts = np.diff(indices.gram_offsets)
    ngram_updates = (
        updates[:, EMBEDDING_DIM:] / counts[:, None] * NGRAM_UPDATE_SCALE
    ).astype(np.float32)
    for column in range(EMBEDDING_DIM):
        np.subtract.at(tables["words"][:, column], indices.words, updates[:, column])
        np.subtract.at(
            tables["grams"][:, column],
            indices.grams,
            ngram_updates[:, column].repeat(counts),
        )


def clip_row_norms(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Return ``vectors`` with each row's L2 norm clipped to ``max_norm``."""
    return vectors * (
        max_norm / np.linalg.norm(vectors, axis=1, keepdims=True).clip(max_norm)
    )


def soft_threshold_rows(table: np.ndarray, threshold: float) -> None:
    """Shrink each row's L2 norm by ``threshold``, in place. Rows with a smaller norm are zeroed."""
    nonzero_rows = np.flatnonzero(np.einsum("rw,rw->r", table, table))
    table[nonzero_rows] -= clip_row_norms(table[nonzero_rows], threshold)


def init_weights(
    rng: np.random.Generator, input_size: int, hidden_size: int
) -> Weights:
    """Initialise random weights so states favour the current word and attention tracks the score.

    The highest-scoring word then receives most of a window's gradient. With uniform attention, the
    network would memorise whole texts before finding the few words they have in common.
    """

    def random_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    output = np.sign(random_normal(2 * hidden_size))
    gate_bias = np.zeros((2, 3 * hidden_size, 1), np.float32)
    gate_bias[:, :hidden_size] = -1
    return {
        "input": random_normal(2, 3 * hidden_size, input_size),
        "recurrent": random_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": gate_bias,
        "attention": output / 2,
        "output": output,
        "output_bias": np.log([TOXIC_PER_STEP / CLEAN_PER_STEP], dtype=np.float32),
    }


def network_logits(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the logit of each window. ``mask`` is True at steps that are not padding."""
    states = _compute_hidden_states(weights, inputs, lambda direction, step: None)
    return _attention_readout(weights, states, mask)[0]


def network_gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean cross-entropy with respect to the weights and inputs."""
    traces: tuple[list[Step], list[Step]] = [], []
    states = _compute_hidden_states(
        weights, inputs, lambda direction, step: traces[direction].append(step)
    )
    logits, pooled, attention = _attention_readout(weights, states, mask)

    d_logits = (sigmoid(logits) - labels) / len(labels)
    d_pooled = np.outer(weights["output"], d_logits)
    d_attn_scores = attention * np.einsum("thw,hw->tw", states - pooled, d_pooled)
    d_states = (
        attention[:, None] * d_pooled
        + weights["attention"][:, None] * d_attn_scores[:, None]
    )
    gradients = {
        name: np.zeros_like(weights[name])
        for name in ("input", "recurrent", "gate_bias")
    }
    gradients["attention"] = np.einsum("thw,tw->h", states, d_attn_scores)
    gradients["output"], gradients["output_bias"] = pooled @ d_logits, d_logits.sum(
        keepdims=True
    )

    d_inputs = np.zeros_like(inputs)
    for direction, (order, d_hidden) in enumerate(
        zip(DIRECTIONS, np.split(d_states, 2, axis=1))
    ):
        d_gates, d_recurrent = _backprop_through_time(
            weights["recurrent"][direction], traces[direction], d_hidden[order]
        )
        gradients["recurrent"][direction] = d_recurrent
        gradients["input"][direction] = np.tensordot(
            d_gates, inputs[order], axes=((0, 2), (0, 2))
        )
        gradients["gate_bias"][direction, :, 0] = d_gates.sum(axis=(0, 2))
        d_inputs[order] += weights["input"][direction].T @ d_gates
    return gradients, d_inputs


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, on_step: Callable[[int, Step], None]
) -> np.ndarray:
    """Run the GRU and return the concatenated forward and backward hidden states at each step."""
    steps, _, num_windows = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    states = np.empty((steps, 2, hidden_size, num_windows), inputs.dtype)
    for direction, order in enumerate(DIRECTIONS):
        state = np.zeros((hidden_size, num_windows), inputs.dtype)
        for step in range(steps)[order]:
            input_proj = (
                weights["input"][direction] @ inputs[step]
                + weights["gate_bias"][direction]
            )
            hidden_proj = weights["recurrent"][direction] @ state
            gates = sigmoid(input_proj[:-hidden_size] + hidden_proj[:-hidden_size])
            candidate = np.tanh(
                input_proj[-hidden_size:]
                + gates[hidden_size:] * hidden_proj[-hidden_size:]
            )
            on_step(direction, (state, gates, hidden_proj[-hidden_size:], candidate))
            states[step, direction] = state = candidate + gates[:hidden_size] * (
                state - candidate
            )
    return states.reshape(steps, 2 * hidden_size, num_windows)


def _attention_readout(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    attn_scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(attn_scores - attn_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("thw,tw->hw", states, attention)
    return weights["output"] @ pooled + weights["output_bias"], pooled, attention


def _backprop_through_time(
    recurrent: np.ndarray, trace: list[Step], d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one direction's gradients for its per-step input projections and recurrent weights."""
    hidden_size = recurrent.shape[1]
    d_input_proj = []
    d_recurrent = np.zeros_like(recurrent)
    d_state = np.zeros_like(d_states[0])
    for (prev_state, gates, hidden_proj, candidate), d_output in zip(
        trace[::-1], d_states[::-1]
    ):
        update_gate = gates[:hidden_size]
        reset_gate = gates[hidden_size:]
        d_state = d_state + d_output
        d_candidate = d_state * (1 - update_gate) * (1 - candidate**2)
        d_gates = np.concatenate(
            [d_state * (prev_state - candidate), d_candidate * hidden_proj]
        )
        d_gates *= gates * (1 - gates)
        d_hidden_proj = np.concatenate([d_gates, d_candidate * reset_gate])
        d_input_proj.append(np.concatenate([d_gates, d_candidate]))
        d_recurrent += d_hidden_proj @ prev_state.T
        d_state = d_state * update_gate + recurrent.T @ d_hidden_proj
    return np.array(d_input_proj[::-1]), d_recurrent


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
