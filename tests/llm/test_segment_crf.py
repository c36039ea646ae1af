"""Tests for the segment lattice and CRF. All card and account numbers are synthetic."""

import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chunkwell.llm import segment_crf
from chunkwell.llm.segment_crf import (
    MAX_SEGMENT_FEATURE_WEIGHT,
    TrainingBatch,
    FeatureTable,
    SegmentCrf,
)
from chunkwell.llm.segments import MAX_GAPS, MAX_TOKENS, SegmentLattice, Tokens

LINE = "Ab 12-x (y"


def make_lattice(text: str) -> tuple[SegmentLattice, list[tuple[int, int]]]:
    tokens = Tokens(text)
    lattice = SegmentLattice(tokens, 0, len(tokens))
    starts = tokens.starts[lattice.firsts]
    ends = tokens.ends[lattice.lasts]
    return lattice, list(zip(starts.tolist(), ends.tolist()))


def make_random_model(seed: int) -> tuple[FeatureTable, np.ndarray, np.ndarray]:
    features = TrainingBatch([(LINE, [])]).features()
    table = FeatureTable(
        np.unique(np.concatenate([group.ravel() for group in features]))
    )
    rng = np.random.default_rng(seed)
    transitions = rng.normal(size=(3, 3))
    transitions[0, 0] = 0
    return (
        table,
        rng.uniform(
            -MAX_SEGMENT_FEATURE_WEIGHT, MAX_SEGMENT_FEATURE_WEIGHT, (len(table), 2)
        ),
        transitions,
    )


def score_all_labellings(
    table: FeatureTable, weights: np.ndarray, transitions: np.ndarray
) -> dict:
    """Score every labelling of ``LINE`` by brute force, looking up each feature individually."""
    lattice, spans = make_lattice(LINE)
    tokens, labellings = lattice.tokens, [((), 0, [0], 0.0)]
    for first, last, span in zip(
        lattice.firsts[:, None], lattice.lasts[:, None], spans
    ):
        features = [
            *tokens.opening_features(first),
            *tokens.closing_features(last),
            *tokens.inside_features(np.arange(first[0], last[0] + 1)),
            *tokens.whole_features(first, last),
        ]
        emissions = weights[table.rows(np.concatenate(features))].sum(axis=0)
        labellings += [
            (
                (*segments, (*span, label)),
                last[0] + 1,
                [*labels, *[0] * gap, label],
                score + emission,
            )
            for segments, end, labels, score in labellings
            if (gap := first[0] - end) >= 0
            for label, emission in enumerate(emissions, 1)
        ]
    return {
        segments: score
        + sum(transitions[label_pair] for label_pair in pairwise([*labels, 0]))
        for segments, _, labels, score in labellings
    }


@settings(deadline=None)
@given(st.text("aÉ7 -+(\n😀_", max_size=70))
def test_lattice_contains_all_single_line_segments_within_limits(text):
    tokens = list(re.finditer(r"[^\W_]+|\S", text))
    expected = [
        (first.start(), last.end())
        for index, first in enumerate(tokens)
        for last in tokens[index : index + MAX_TOKENS]
        if (first[0].isalnum() or first[0] in "+(") and last[0].isalnum()
        if "\n" not in (span := text[first.start() : last.end()])
        if len(span.split()) - 1 <= MAX_GAPS
    ]
    assert make_lattice(text)[1] == expected


def test_whole_features_cover_full_segment_and_ignore_context():
    def extract_features(prefix: str, span: str) -> np.ndarray:
        lattice, spans = make_lattice(f"{prefix}{span} 77")
        return lattice.whole_features()[
            :, spans.index((len(prefix), len(prefix + span)))
        ]

    for span in (
        "4111 1111 1111 1111",
        "DE89 3704 0044 0532 0130 00",
        "a" * 90 + "-b.7",
    ):
        assert (
            extract_features("", span) == extract_features("9 x\n314 (", span)
        ).all()
        assert (
            extract_features("", span) != extract_features("", span[:-1] + "x")
        ).any()
    for valid_number in ("4111 1111 1111 1111", "DE89 3704 0044 0532 0130 00"):
        assert (
            extract_features("5 ", valid_number)
            != extract_features("5 ", valid_number[:-1] + "2")
        ).sum() == 2


@pytest.mark.parametrize("seed", range(12))
def test_decode_returns_highest_scoring_labelling(monkeypatch, seed):
    monkeypatch.setattr(segment_crf, "TOKENS_PER_LATTICE", 1 + seed)
    model = SegmentCrf(*make_random_model(seed))
    scores = score_all_labellings(model.table, model.weights, model.transitions)
    assert scores[tuple(model.decode(LINE))] == max(scores.values())
    shifted_spans = [
        (start - 4, end - 4, label)
        for start, end, label in model.decode(f"--.\n{LINE}\n!")
    ]
    assert shifted_spans == model.decode(LINE)


def test_gradients_match_finite_differences():
    (table, weights, transitions), gold_spans = make_random_model(0), (
        (0, 2, 1),
        (3, 7, 2),
    )

    def compute_loss() -> float:
        scores = score_all_labellings(table, weights, transitions)
        return (
            2 * np.logaddexp.reduce(list(scores.values()))
            - scores[gold_spans]
            - scores[()]
        )

    batch = TrainingBatch([(LINE, list(gold_spans)), ("", []), (LINE, [])])
    base_loss = compute_loss()
    gradients = batch.gradients(
        [table.rows(group) for group in batch.features()], weights, transitions
    )
    checked_indices = [(row, row % 2) for row in range(0, len(table), 3)], [
        (0, 1),
        (1, 2),
        (2, 0),
    ]
    for values, gradient, indices in zip(
        (weights, transitions), gradients, checked_indices
    ):
        for index in indices:
            values[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            values[index] -= 1e-6
