"""Tests for quality filtering. The low-quality texts are deliberately corrupted."""

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chunkwell.llm.quality import (
    LineCrf,
    assess_quality,
    strip_boilerplate,
    drop_low_quality,
    fit_line_labeller,
    measure_texts,
    quality_verdicts,
    standard_labeller,
)
from chunkwell.llm.quality_examples import generate_synthetic_pages
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    create_test_df,
    labels,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.models import compute_quality_counts
from tests.support import rows_of

LABELLINGS = np.array(list(product((0, 1), repeat=7)))


def make_symbol_heavy_text(seed: int) -> str:
    return generate_text(seed, 90).replace(" ", "### ")


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = LineCrf(None, None, rng.normal(size=(2, 2)))
    emissions = rng.normal(size=7)
    transitions = LABELLINGS[:, :-1], LABELLINGS[:, 1:]
    scores = LABELLINGS @ emissions + model.transitions[transitions].sum(axis=1)
    assert model.viterbi(emissions.tolist()) == LABELLINGS[scores.argmax()].tolist()

    probabilities = np.exp(scores) / np.exp(scores).sum()
    line_marginals, transition_marginals = model.marginals(emissions[None])
    assert line_marginals[0] == pytest.approx(probabilities @ LABELLINGS)
    assert transition_marginals[0, 1] == pytest.approx(
        probabilities @ (transitions[0] < transitions[1]).sum(axis=1)
    )


@settings(deadline=None)
@given(st.lists(st.text("ab|é \n\r\xa0", max_size=60), min_size=1, max_size=4))
def test_counts_match_reference(texts):
    results = measure_texts(pa.array(texts), standard_labeller())
    for text, metrics in zip(texts, results.to_pylist()):
        assert compute_quality_counts(text).items() <= metrics.items()


def test_flags_boilerplate_lines_and_filters_by_content_share(spark):
    body = f"{generate_text(1, 36)}\nA short aside\n{generate_text(2, 36)}"
    menu = "Home | News | Contact"
    texts = [
        f"{menu}\n\n{body}\n{menu}\nCopyright 2020 Nobody.",
        make_symbol_heavy_text(3),
        f"{generate_text(4, 30)}\n{' | '.join(generate_text(5, 60).split())}",
        generate_text(6, 49),
        generate_text(7, 50),
        f"{generate_text(8, 40)} " * 2,
    ]
    assessed_df = assess_quality(create_test_df(spark, documents(texts))).withColumn(
        "content", strip_boilerplate()
    )
    rows = rows_of(assessed_df.orderBy("doc_id"))
    assert [row["base_failed"] for row in rows] == [
        False,
        False,
        False,
        True,
        False,
        True,
    ]
    assert [row["kept"] for row in rows] == [True, False, False, False, True, False]
    assert (rows[0]["boilerplate_lines"], rows[0]["content"]) == (
        [0, 5, 6],
        f"\n{body}",
    )


def test_duplicate_lines_are_boilerplate_after_first_occurrence():
    text = "\n".join([generate_text(1, 8), generate_text(2, 36), generate_text(1, 8)])
    (metrics,) = measure_texts(pa.array([text]), standard_labeller()).to_pylist()
    assert metrics["boilerplate_lines"] == [2]


def test_fitted_labeller_detects_low_quality_text_missed_by_standard_labeller(spark):
    texts = [
        generate_text(n, 360).replace(".", "" if n % 2 else ".") for n in range(302)
    ]
    labels_df = labels(
        spark, "quality", {n: 1 - n % 2 for n in range(300)} | {300: None}
    )
    model = fit_line_labeller(create_test_df(spark, documents(texts)), labels_df)
    models = standard_labeller(), model
    content_shares = (
        measure_texts(pa.array(texts[300:]), m).field("content_share") for m in models
    )
    assert [share.to_pylist() for share in content_shares] == [[1, 1], [1, 0]]


def test_line_label_accuracy_on_unseen_pages():
    texts, expected_labels = zip(*generate_synthetic_pages(300, seed=1))
    predictions = measure_texts(pa.array(texts), standard_labeller()).field(
        "boilerplate_lines"
    )
    is_correct = [
        (line_index in boilerplate_lines) == label
        for boilerplate_lines, line_labels in zip(
            predictions.to_pylist(), expected_labels
        )
        for line_index, label in enumerate(line_labels)
    ]
    assert np.mean(is_correct) >= 0.97


def test_single_keyword_does_not_flag_prose_as_boilerplate():
    recipe = [
        "These cookies need butter, brown sugar, two eggs and plenty of oats.",
        "Shape the cookies with a spoon and set them well apart on a tray.",
        "Bake the cookies for twelve minutes, until their edges turn golden.",
        "Let the cookies cool on a rack before you try to move them.",
        "In a tin, the cookies keep for about a week, if nobody finds it.",
    ]
    page = pa.array(["\n".join([*recipe, "This site uses cookies."])])
    assert measure_texts(page, standard_labeller())[0]["boilerplate_lines"].as_py() == [
        5
    ]


def test_handles_edge_case_rows(spark):
    docs_df = create_test_df(spark, make_edge_case_documents())
    model = fit_line_labeller(
        docs_df, labels(spark, "quality", {9000: 0, 9002: 1, None: 1})
    )
    rows = rows_of(assess_quality(docs_df, model))
    filtered_rows = rows_of(drop_low_quality(docs_df, model))
    assert len(rows) == len(make_edge_case_documents())
    assert all(
        compute_quality_counts(row["text"]).items() <= row.items() for row in rows
    )
    assert all(row["kept"] == (row["n_words"] >= 50) for row in rows)
    assert len(filtered_rows) == sum(row["kept"] for row in rows)
    assert_extra_columns_preserved(rows, "n_words", "kept")
    assert_extra_columns_preserved(filtered_rows)


def test_handles_empty_input(spark):
    model = fit_line_labeller(create_test_df(spark, []), labels(spark, "quality", {}))
    assert (
        model is standard_labeller()
        and rows_of(assess_quality(create_test_df(spark, []), model)) == []
    )


def test_query_agrees_with_held_out_labels(spark, sample):
    rows_by_id = {
        row["doc_id"]: row for row in rows_of(quality_verdicts(spark, sample.path))
    }
    assert all(
        compute_quality_counts(d["text"]).items() <= rows_by_id[d["doc_id"]].items()
        for d in sample.documents
    )
    held_out = [
        label for label in sample.labels if zlib.crc32(b"%d" % label["doc_id"]) % 5 == 0
    ]
    labelled_rows = [
        (rows_by_id[label["doc_id"]], label["quality"]) for label in held_out
    ]
    assert (
        np.mean(
            [
                row["kept"] == expected
                for row, expected in labelled_rows
                if not row["base_failed"]
            ]
        )
        >= 0.99
    )
