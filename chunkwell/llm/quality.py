"""Quality filtering by labelling each line as content or boilerplate.

A linear-chain conditional random field (CRF) scores a text's lines jointly, so a short line within
prose is labelled content and an ordinary line within a menu is not. Viterbi decoding finds the best
label sequence for the non-blank lines. A document is kept if it passes two base rules and enough
of its words are in content lines. All weights, for both line features and words, are learned.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    lit,
    size,
    split,
    struct,
    transform,
)

from chunkwell.llm.quality_examples import LabelledPage, generate_synthetic_pages
from chunkwell.llm.texts import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    map_texts,
    ranges,
    row_sums,
    splitmix64,
    iter_text_slices,
    split_words,
    get_utf8_buffers,
)
from chunkwell.llm.training import Adam, is_held_out, sample_labelled_texts

METRICS_SCHEMA = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, "
    "n_repeat_words: long, content_share: double, boilerplate_lines: array<int>>"
)

MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"
SENTENCE_END_PATTERN = r"[.!?…。！？][\"'”’»)]*$"
SHORT_LINE_WORDS = 3
LONG_LINE_WORDS = 20
WORD_BUCKETS = 1 << 16

CONTENT, BOILERPLATE = 0, 1
NUM_SYNTHETIC_PAGES = 500
LINES_PER_CHAIN = 32
TRAINING_STEPS = 100
LEARNING_RATE = 0.3
PRIOR_VARIANCE = 10.0


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and the line labeller."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_line_labeller(docs, labels.where(~is_held_out()))
    return assess_quality(docs, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "content_share",
    )


def fit_line_labeller(
    docs: DataFrame, labels: DataFrame, max_rows: int = 2000, max_bytes: int = 16 << 20
) -> LineCrf:
    """Train a line CRF on synthetic pages plus a sample of labelled documents.

    The sample contains whole texts and is capped at ``max_rows`` rows and ``max_bytes`` bytes.
    Lines inherit their label from the document's ``quality``, where 0 means boilerplate. High- and
    low-quality documents are interleaved so that the model sees transitions between the labels.
    """
    doc_labels = labels.select("doc_id", (col("quality") == 0).alias("label"))
    sample = sample_labelled_texts(docs, doc_labels, max_rows, max_bytes).to_pylist()
    # A text may be labelled low quality just for being short, which says nothing about its lines.
    eligible = (
        row
        for row in sample
        if not row["label"] or len(row["text"].split()) >= MIN_WORDS
    )
    pages = [
        (row["text"], [row["label"]] * (row["text"].count("\n") + 1))
        for row in eligible
    ]
    return (
        fit_to_pages([*generate_synthetic_pages(NUM_SYNTHETIC_PAGES), *pages])
        if pages
        else standard_labeller()
    )


def fit_to_pages(pages: Iterable[LabelledPage]) -> LineCrf:
    """Train a line CRF on texts with per-line labels, where ``True`` means boilerplate."""
    texts, labels = zip(*pages)
    label_iter = iter(labels)
    features = []
    targets = []
    word_batches = []
    line_offset = 0
    for lines in map(measure_lines, iter_text_slices(pa.array(texts))):
        for line_numbers in np.split(lines.numbers, lines.offsets[1:-1]):
            targets.append(np.array(next(label_iter))[line_numbers])
        features.append(lines.features)
        word_batches.append(
            (line_offset + offsets_to_row_indices(lines.word_offsets), lines.buckets)
        )
        line_offset += len(lines.features)
    return fit_line_crf(
        np.vstack(features), *map(np.hstack, (targets, *zip(*word_batches)))
    )


@cache
def standard_labeller() -> LineCrf:
    """Train the default model deterministically on ``NUM_SYNTHETIC_PAGES`` synthetic pages only."""
    return fit_to_pages(generate_synthetic_pages(NUM_SYNTHETIC_PAGES))


def assess_quality(
    docs: DataFrame,
    model: LineCrf | None = None,
    min_words: int = MIN_WORDS,
    max_repeat_share: float = 0.5,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add the ``METRICS_SCHEMA`` columns and the ``base_failed`` and ``kept`` flags to ``docs``.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words in repeated trigrams. ``boilerplate_lines`` holds zero-based line numbers.
    ``model`` defaults to :func:`standard_labeller`. Ties resolve to content.

    Null, empty or blank text gets 0 for all metrics and is not kept, and long text is not
    truncated. Only ``text`` is read, so duplicate rows get identical results. Empty input returns
    an empty DataFrame.
    """
    metrics = map_texts(
        partial(measure_texts, model=model or standard_labeller()), METRICS_SCHEMA
    )
    nested_df = docs.select(struct("*").alias("row"), metrics.alias("measures"))
    passthrough_fields = col("row").dropFields(*nested_df.select("measures.*").columns)
    metrics_df = nested_df.withColumn("row", passthrough_fields).select(
        "row.*", "measures.*"
    )

    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        col("n_repeat_words") > n_words * max_repeat_share
    )
    passes_filter = ~base_failed & (col("content_share") >= min_content_share)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_filter})


def drop_low_quality(
    docs: DataFrame, model: LineCrf | None = None, **thresholds: float
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with their original columns unchanged."""
    nested_df = docs.select(struct("*").alias("document"), "text")
    return (
        assess_quality(nested_df, model, **thresholds)
        .where(col("kept"))
        .select("document.*")
    )


def strip_boilerplate() -> Column:
    """Return ``text`` without the ``boilerplate_lines`` found by :func:`assess_quality`."""
    lines = split(coalesce("text", lit("")), "\n")
    indices = array_except(F.sequence(lit(0), size(lines) - 1), "boilerplate_lines")
    content = transform(array(lines), lambda arr: transform(indices, lambda i: arr[i]))
    return array_join(content[0], "\n")


def measure_texts(texts: pa.Array, model: LineCrf) -> pa.Array:
    lines = measure_lines(texts)
    is_boilerplate = model.decode(lines)
    metrics = {
        name: row_sums(counts, lines.offsets) for name, counts in lines.counts.items()
    }
    n_content_words = row_sums(lines.counts["n_words"] * ~is_boilerplate, lines.offsets)
    metrics["content_share"] = n_content_words / np.maximum(metrics["n_words"], 1)
    metrics["boilerplate_lines"] = to_list_array(
        lines.numbers[is_boilerplate].astype(np.int32),
        lengths_to_offsets(is_boilerplate)[lines.offsets],
    )
    return pa.StructArray.from_arrays(metrics.values(), metrics.keys())


class Lines(NamedTuple):
    """Counts and features for the non-blank lines in a batch of texts.

    The lines of text ``i`` are at ``offsets[i]:offsets[i + 1]``.
    """

    offsets: np.ndarray
    numbers: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray
    buckets: np.ndarray
    word_offsets: np.ndarray


def measure_lines(texts: pa.Array) -> Lines:
    lines = pc.split_pattern(texts, "\n")
    vocabulary, word_ids, raw_word_offsets = split_words(lines.flatten())
    has_words = np.diff(raw_word_offsets) > 0
    offsets = lengths_to_offsets(has_words)[lines.offsets.to_numpy()]
    word_offsets = np.append(raw_word_offsets[:-1][has_words], len(word_ids))
    n_words = np.diff(word_offsets)
    text_ids = offsets_to_row_indices(offsets)

    def sum_per_line(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values, word_offsets[:-1], dtype=np.int64)

    def mean_per_line(vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        return sum_per_line(np.asarray(vocab_values)[word_ids]) / n_words

    vocab_bytes, byte_offsets = get_utf8_buffers(vocabulary)
    symbol_counts = row_sums(np.isin(vocab_bytes, list(SYMBOLS)), byte_offsets)
    line_codes = (
        lines.flatten().filter(has_words).dictionary_encode().indices.to_numpy()
    )
    _, first_idx, occurrences = np.unique(
        text_ids << 32 | line_codes, return_index=True, return_counts=True
    )
    is_duplicate = np.ones(len(n_words), np.int64)
    is_original = np.zeros(len(n_words), bool)
    is_duplicate[first_idx], is_original[first_idx] = 0, occurrences > 1
    counts = {
        "n_words": n_words,
        "word_chars": sum_per_line(pc.utf8_length(vocabulary).to_numpy()[word_ids]),
        "n_symbols": sum_per_line(symbol_counts[word_ids]),
        "n_dup_lines": is_duplicate,
        "n_repeat_words": sum_per_line(
            _repeated_trigram_mask(word_ids, word_offsets[offsets])
        ),
    }

    position = ranges(0, np.diff(offsets))
    symbol_share = mean_per_line(symbol_counts > 0)
    ends_sentence = pc.match_substring_regex(
        vocabulary.take(word_ids[word_offsets[1:] - 1]), SENTENCE_END_PATTERN
    )
    is_all_caps = pc.and_(
        pc.utf8_is_upper(vocabulary), pc.greater(pc.utf8_length(vocabulary), 1)
    )
    features = {
        "bias": np.ones(len(n_words)),
        "short": n_words <= SHORT_LINE_WORDS,
        "long": n_words >= LONG_LINE_WORDS,
        "first_or_last": (position == 0) | (position == np.diff(offsets)[text_ids] - 1),
        "unfinished": ~np.asarray(ends_sentence),
        "duplicate": is_duplicate,
        "many_symbols": symbol_share > 1 / 4,
        "symbol_share": symbol_share,
        "letterless_share": 1
        - mean_per_line(pc.match_substring_regex(vocabulary, r"\pL")),
        "capital_share": mean_per_line(is_all_caps),
        "exclaimed_share": mean_per_line(pc.ends_with(vocabulary, "!")),
        # Do not penalise the first occurrence of a line for its later duplicates.
        "repeated_share": counts["n_repeat_words"] / n_words * ~is_original,
    }
    line_numbers = ranges(0, np.diff(lines.offsets.to_numpy()))[has_words]
    feature_matrix = np.column_stack(list(features.values()))
    return Lines(
        offsets,
        line_numbers,
        counts,
        feature_matrix,
        _buckets(vocabulary)[word_ids],
        word_offsets,
    )


def _buckets(words: pa.Array) -> np.ndarray:
    """Hash each word to a bucket after lowercasing it and trimming surrounding punctuation."""
    word_bytes, offsets = get_utf8_buffers(
        pc.ascii_trim(pc.ascii_lower(words), string.punctuation)
    )
    byte_hashes = splitmix64(ranges(0, np.diff(offsets)) << 8 | word_bytes).view(
        np.int64
    )
    return row_sums(byte_hashes, offsets) % WORD_BUCKETS


def _repeated_trigram_mask(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text."""
    text_ids = offsets_to_row_indices(offsets)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    ngram_ids = text_ids[starts]
    for step in range(3):
        keys = ngram_ids.astype(np.int64) << 32 | word_ids[starts + step]
        ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(word_ids), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


class LineCrf(NamedTuple):
    """A linear-chain CRF with weights for line features and hashed words.

    ``transitions[a, b]`` is the score of a transition from label ``a`` to label ``b``.
    """

    weights: np.ndarray
    word_weights: np.ndarray
    transitions: np.ndarray

    def scores(
        self, features: np.ndarray, buckets: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each line's boilerplate emission score, with the content score fixed at 0.

        Word weights are averaged over the line.
        """
        word_scores = np.add.reduceat(
            self.word_weights[buckets], offsets[:-1]
        ) / np.diff(offsets)
        return (features * self.weights).sum(axis=1) + word_scores

    def decode(self, lines: Lines) -> np.ndarray:
        """Return a per-line boilerplate mask from the best label sequence for each text."""
        scores = self.scores(lines.features, lines.buckets, lines.word_offsets).tolist()
        sequences = (
            scores[start:end] for start, end in pairwise(lines.offsets.tolist())
        )
        return np.array(
            [label for sequence in sequences for label in self.viterbi(sequence)], bool
        )

    def viterbi(self, scores: list[float]) -> list[bool]:
        """Return the best label sequence for these boilerplate scores. Ties resolve to content."""
        if not scores:
            return []
        (stay_content, to_boilerplate), (to_content, stay_boilerplate) = (
            self.transitions.tolist()
        )
        best_content = 0.0
        best_boilerplate = scores[0]
        backpointers = []
        for score in scores[1:]:
            content_paths = best_content + stay_content, best_boilerplate + to_content
            boilerplate_paths = (
                best_content + to_boilerplate,
                best_boilerplate + stay_boilerplate,
            )
            backpointers.append(
                [paths[1] > paths[0] for paths in (content_paths, boilerplate_paths)]
            )
            best_content = max(content_paths)
            best_boilerplate = max(boilerplate_paths) + score
        labels = [best_boilerplate > best_content]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward-backward algorithm on equal-length chains.

        Return each line's boilerplate probability and the expected transition counts.
        """
        emissions = np.stack([np.zeros_like(scores), scores], axis=2)
        edge_scores = self.transitions + emissions[:, 1:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for t in range(1, scores.shape[1]):
            forward[:, t] = _logsumexp(
                forward[:, t - 1, :, None] + edge_scores[:, t - 1], 1
            )
            backward[:, -t - 1] = _logsumexp(
                edge_scores[:, -t] + backward[:, -t, None, :], 2
            )
        backward -= _logsumexp(forward[:, -1], 1)[:, None, None]
        edge_probs = np.exp(
            forward[:, :-1, :, None] + edge_scores + backward[:, 1:, None, :]
        )
        return np.exp(forward + backward)[:, :, BOILERPLATE], edge_probs.sum(
            axis=(0, 1)
        )


def fit_line_crf(
    features: np.ndarray,
    labels: np.ndarray,
    word_to_line: np.ndarray,
    buckets: np.ndarray,
) -> LineCrf:
    """Maximise the likelihood of labelled lines under a zero-mean Gaussian prior (L2 penalty)."""
    chain_length = min(LINES_PER_CHAIN, len(labels))
    chains = np.resize(
        np.arange(len(labels)), (-(-len(labels) // chain_length), chain_length)
    )
    targets = labels[chains].astype(int)
    n_words = np.bincount(word_to_line)
    observed = np.bincount(
        (2 * targets[:, :-1] + targets[:, 1:]).ravel(), minlength=4
    ).reshape(2, 2)

    model = LineCrf(
        np.zeros(features.shape[1]), np.zeros(WORD_BUCKETS), np.zeros((2, 2))
    )
    optimiser = Adam(model._asdict(), LEARNING_RATE)
    for step in range(TRAINING_STEPS):
        scores = model.scores(features, buckets, lengths_to_offsets(n_words))
        probs, expected = model.marginals(scores[chains])
        errors = np.bincount(chains.ravel(), (probs - targets).ravel())
        word_grads = np.bincount(
            buckets, (errors / n_words).repeat(n_words), WORD_BUCKETS
        )
        loss_grads = zip(
            model._fields, (errors @ features, word_grads, expected - observed), model
        )
        gradients = {
            name: grad + param / PRIOR_VARIANCE for name, grad, param in loss_grads
        }
        optimiser.step(gradients, pace=1 - step / TRAINING_STEPS)
    return model


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp(values.take(CONTENT, axis), values.take(BOILERPLATE, axis))
