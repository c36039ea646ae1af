"""A semi-Markov conditional random field (Sarawagi and Cohen, NIPS 2004).

A labelling of a line is a set of non-overlapping segments, each with an entity type; all other
tokens are labelled ``OUTSIDE``. Its score is the sum of the segment feature weights and the
transition weights between adjacent labels. Dynamic programming finds boundaries and types jointly.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np

from chunkwell.llm.segments import (
    TEMPLATE_BITS,
    NUM_SEGMENT_TEMPLATES,
    Features,
    SegmentLattice,
    Tokens,
    added_at,
    sum_feature_weights,
)
from chunkwell.llm.training import Adam

OUTSIDE = 0
SLOT_BITS = 20
TOKENS_PER_LATTICE = 4096
# Decoding sums quantized integer weights, so a line's score does not depend on its position.
# These bounds keep the score of the longest segment from overflowing int16.
QUANTIZATION_SCALE = 32
MAX_WEIGHT = 12
# Training clips segment-level feature weights to this bound, which decoding uses for pruning.
MAX_SEGMENT_FEATURE_WEIGHT = 1

MIN_OCCURRENCES = 4
BATCH_SIZE = 128
EPOCHS = 3
LEARNING_RATE = 0.2
WEIGHT_DECAY = 1e-5
TRANSITION_DECAY = 1e-3

# (start, exclusive end, entity type). Entity types are 1-based.
Entity = tuple[int, int, int]


class FeatureTable:
    """Maps feature hashes to weight rows. Unknown features share one row per template.

    ``keys`` must be in descending order of importance: the first key wins a slot collision.
    """

    def __init__(self, keys: np.ndarray):
        slots, first_idx = np.unique(self._slot_of(keys), return_index=True)
        templates = np.arange(TEMPLATE_BITS + 1, dtype=np.uint64)
        self._keys = np.append(templates, keys[np.sort(first_idx)])
        self._rows = np.zeros(1 << SLOT_BITS, np.min_scalar_type(len(self._keys)))
        self._rows[slots[np.argsort(first_idx)]] = np.arange(
            len(templates), len(self._keys)
        )

    def __len__(self) -> int:
        return len(self._keys)

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        rows = self._rows.take(self._slot_of(hashes))
        fallback_rows = (hashes & TEMPLATE_BITS).astype(rows.dtype)
        return np.maximum(rows * (self._keys.take(rows) == hashes), fallback_rows)

    @staticmethod
    def _slot_of(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)


class SegmentCrf:
    """Quantized CRF: ``weights[row, t - 1]`` scores type t, ``transitions[a, b]`` scores a -> b."""

    def __init__(
        self, table: FeatureTable, weights: np.ndarray, transitions: np.ndarray
    ):
        self.table = table
        self.weights, self.transitions = (
            np.rint(values.clip(-MAX_WEIGHT, MAX_WEIGHT) * QUANTIZATION_SCALE).astype(
                np.int16
            )
            for values in (weights, transitions)
        )

    def decode(self, text: str) -> list[Entity]:
        """Return the entities in each line's highest-scoring labelling, with code point offsets."""
        tokens = Tokens(text)
        path = viterbi_decode(self._arcs(tokens), self.transitions.tolist())
        starts, ends, labels = np.array(path, np.int64).reshape(-1, 3).T
        columns = tokens.starts[starts], tokens.ends[ends - 1], labels
        return list(zip(*(column.tolist() for column in columns)))

    def _arcs(self, tokens: Tokens) -> Iterator[tuple[int, int, int, int]]:
        """Score every (segment, type) pair and yield those that could be on the best path.

        An arc is pruned if its two transitions cannot lift it above the ``OUTSIDE`` labelling.
        Segment-level features are skipped if it would be pruned even with their maximum weights.
        """
        trans = self.transitions
        cutoffs = -(
            (trans - trans[:, :1]).max(axis=0) + (trans - trans[:1]).max(axis=1)
        )[1:]
        # NumPy copies 32-byte rows fastest. The padding columns never exceed their cutoff.
        weights = np.pad(self.weights, [(0, 0), (0, -len(cutoffs) % 16)])
        cutoffs = np.pad(
            cutoffs, (0, -len(cutoffs) % 16), constant_values=np.iinfo(np.int16).max
        )
        early_cutoffs = cutoffs - round(
            NUM_SEGMENT_TEMPLATES * MAX_SEGMENT_FEATURE_WEIGHT * QUANTIZATION_SCALE
        )
        for start in range(0, len(tokens), TOKENS_PER_LATTICE):
            lattice = SegmentLattice(tokens, start, start + TOKENS_PER_LATTICE)
            scores = lattice.scores(
                Features(*map(self.table.rows, lattice.features())), weights
            )
            candidates = np.flatnonzero(scores > early_cutoffs.min()) // len(cutoffs)
            candidates = candidates[np.diff(candidates, prepend=-1) > 0]
            segment_scores = sum_feature_weights(
                weights, self.table.rows(lattice.whole_features(candidates))
            )
            scores = scores.take(candidates, axis=0) + segment_scores
            rows, cols = np.divmod(np.flatnonzero(scores > cutoffs), len(cutoffs))
            bounds = (
                lattice.firsts[candidates[rows]],
                lattice.lasts[candidates[rows]] + 1,
            )
            yield from zip(
                *(field.tolist() for field in (*bounds, cols + 1, scores[rows, cols]))
            )


def viterbi_decode(
    arcs: Iterable[tuple[int, int, int, float]], moves: list[list]
) -> list[Entity]:
    """Return the best path through ``(start, end, type, score)`` arcs sorted by start.

    ``moves`` is the transition matrix. ``OUTSIDE`` tokens score zero, so only arc endpoints are
    visited. Ties resolve to ``OUTSIDE``.
    """
    outside_score, best_path = 0, None
    paths_by_end, end_heap = defaultdict(list), []

    def advance_to(position: float) -> None:
        nonlocal outside_score, best_path
        while end_heap and end_heap[0] < position:
            for path_score, label, path in paths_by_end.pop(heapq.heappop(end_heap)):
                if path_score + moves[label][OUTSIDE] > outside_score:
                    outside_score, best_path = path_score + moves[label][OUTSIDE], path

    for start, end, label, score in arcs:
        advance_to(start)
        best_score, backpointer = outside_score + moves[OUTSIDE][label], best_path
        for path_score, prev_label, path in paths_by_end.get(start, ()):
            if path_score + moves[prev_label][label] > best_score:
                best_score, backpointer = path_score + moves[prev_label][label], path
        if end not in paths_by_end:
            heapq.heappush(end_heap, end)
        paths_by_end[end].append(
            (best_score + score, label, ((start, end, label), backpointer))
        )
    advance_to(np.inf)

    entities = []
    while best_path:
        entity, best_path = best_path
        entities.append(entity)
    return entities[::-1]


def fit_segment_crf(
    examples: Sequence[tuple[str, list[Entity]]], num_types: int
) -> SegmentCrf:
    """Fit by maximum conditional likelihood, ignoring entities that match no candidate segment."""
    batch_starts = range(0, len(examples), BATCH_SIZE)
    batches = [
        TrainingBatch(examples[start : start + BATCH_SIZE]) for start in batch_starts
    ]
    keys, counts = np.unique(
        np.concatenate(
            [group.ravel() for batch in batches for group in batch.features()]
        ),
        return_counts=True,
    )
    by_count = np.argsort(-counts, kind="stable")
    table = FeatureTable(keys[by_count[: np.count_nonzero(counts >= MIN_OCCURRENCES)]])
    encoded_batches = [
        (batch, [table.rows(group) for group in batch.features()]) for batch in batches
    ]

    # Cap per-token weights at zero so that repeating a token cannot inflate a segment's score.
    max_weights = np.full((len(table), 1), MAX_WEIGHT, np.float32)
    for _, (*_, token_rows, segment_rows) in encoded_batches:
        max_weights[token_rows], max_weights[segment_rows] = (
            0,
            MAX_SEGMENT_FEATURE_WEIGHT,
        )

    weights = np.zeros((len(table), num_types), np.float32)
    trans = np.zeros((num_types + 1, num_types + 1))
    optimiser = Adam({"weights": weights, "moves": trans}, LEARNING_RATE)
    for step, (batch, rows) in enumerate(encoded_batches * EPOCHS):
        d_weights, d_trans = (
            grad / BATCH_SIZE for grad in batch.gradients(rows, weights, trans)
        )
        d_weights = d_weights.astype(np.float32) + WEIGHT_DECAY * weights
        d_trans += TRANSITION_DECAY * trans
        d_trans[OUTSIDE, OUTSIDE] = 0
        lr_scale = 1 - step / (len(encoded_batches) * EPOCHS)
        optimiser.step({"weights": d_weights, "moves": d_trans}, lr_scale)
        np.minimum(weights, max_weights, out=weights)
    return SegmentCrf(table, weights, trans)


class TrainingBatch:
    """Labelled texts in one lattice. Node ``n`` precedes token ``n``; each line is its own chain."""

    def __init__(self, examples: Sequence[tuple[str, list[Entity]]]):
        tokens = Tokens("\n".join(text for text, _ in examples))
        self.lattice = SegmentLattice(tokens, 0, len(tokens))
        self._starts, self._ends = self.lattice.firsts, self.lattice.lasts + 1
        line_breaks = np.flatnonzero(tokens.is_break)
        line_ids = tokens.lines - tokens.is_break
        self._finals = line_breaks[line_ids]
        depths = np.arange(len(tokens)) - np.append(0, line_breaks + 1)[line_ids]
        depth_arrays = (depths, depths[self._starts], depths[self._ends])
        self._levels = list(
            zip(*(_group_by_depth(arr, depths.max()) for arr in depth_arrays))
        )

        offsets = accumulate((len(text) + 1 for text, _ in examples), initial=0)
        gold_labels = {
            (offset + start << 32) + offset + end: label
            for offset, (_, entities) in zip(offsets, examples)
            for start, end, label in entities
        }
        spans = (tokens.starts[self._starts] << 32) + tokens.ends[self.lattice.lasts]
        self._true_segments = np.flatnonzero(np.isin(spans, list(gold_labels)))
        self._true_types = np.array(
            [gold_labels[span] for span in spans[self._true_segments]], int
        )
        self._true_moves = prev_labels, next_labels = tuple(
            np.zeros((2, len(tokens)), int)
        )
        prev_labels[self._ends[self._true_segments]] = self._true_types
        next_labels[self._starts[self._true_segments]] = self._true_types

    def features(self) -> list[np.ndarray]:
        return [*self.lattice.features(), self.lattice.whole_features()]

    def gradients(
        self, rows: list[np.ndarray], weights: np.ndarray, moves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients for the feature and transition weights.

        Each gradient is the expected count minus the observed count.
        """
        scores = self.lattice.scores(
            Features(*rows[:-1]), weights
        ) + sum_feature_weights(weights, rows[-1])
        d_scores, d_trans = self._marginals(scores, np.exp(moves))
        d_scores[self._true_segments, self._true_types - 1] -= 1
        np.subtract.at(d_trans, self._true_moves, 1)
        groups = zip(rows, [*self.lattice.shares(d_scores), d_scores])
        indices, values = zip(
            *((row_ids, grads.T) for group, grads in groups for row_ids in group)
        )
        return (
            added_at(np.hstack(indices).astype(int), np.hstack(values).T, len(weights)),
            d_trans,
        )

    def _marginals(
        self, scores: np.ndarray, exp_trans: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return segment marginals and expected transition counts.

        Runs the forward-backward algorithm on all lines at once, one token position at a time.
        """
        alpha_end, alpha_start, beta_start, beta_end = np.full(
            (4, len(self._finals), len(exp_trans)), -np.inf
        )
        alpha_end[self._levels[0][0], OUTSIDE] = beta_start[self._finals, OUTSIDE] = 0
        for depth, (nodes, outgoing, _) in enumerate(self._levels):
            if depth:
                alpha_end[nodes, OUTSIDE] = alpha_start[nodes - 1, OUTSIDE]
            alpha_start[nodes] = _log_matmul(alpha_end[nodes], exp_trans)
            ends = self._ends[outgoing]
            messages = alpha_start[self._starts[outgoing], 1:]
            alpha_end[ends, 1:] = _logaddexp(
                alpha_end[ends, 1:], messages + scores[outgoing]
            )
        for depth, (nodes, _, incoming) in reversed(list(enumerate(self._levels))):
            beta_end[nodes] = _log_matmul(beta_start[nodes], exp_trans.T)
            if depth:
                beta_start[nodes - 1, OUTSIDE] = beta_end[nodes, OUTSIDE]
            starts = self._starts[incoming]
            messages = beta_end[self._ends[incoming], 1:]
            beta_start[starts, 1:] = _logaddexp(
                beta_start[starts, 1:], messages + scores[incoming]
            )

        log_z = alpha_start[self._finals, OUTSIDE, None]
        shifts = alpha_end.max(axis=1, keepdims=True)
        marginals = np.exp(
            (alpha_start - log_z)[self._starts, 1:] + scores + beta_end[self._ends, 1:]
        )
        return marginals, exp_trans * (
            np.exp(alpha_end - shifts).T @ np.exp(beta_start + shifts - log_z)
        )


def _group_by_depth(depths: np.ndarray, max_depth: int) -> list[np.ndarray]:
    order = np.argsort(depths, kind="stable")
    return np.split(order, np.searchsorted(depths[order], np.arange(max_depth) + 1))


def _log_matmul(log_values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    row_max = log_values.max(axis=1, keepdims=True)
    return np.log(np.exp(log_values - row_max) @ matrix) + row_max


def _logaddexp(values: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.maximum(values, other) + np.log1p(np.exp(-np.abs(values - other)))
