"""Tests for toxicity scoring. The insults are invented words."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chunkwell.llm.toxicity import (
    STRIDE_WORDS,
    WINDOW_WORDS,
    Windows,
    embed,
    fit_toxicity_model,
    hash_embedding_indices,
    init_weights,
    network_gradients,
    network_logits,
    compute_sample_weights,
    extract_normalized_words,
    score_toxicity,
    soft_threshold_rows,
    toxicity_scores,
    train,
)
from chunkwell.llm.training import sample_labelled_texts
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    create_test_df,
    labels,
    make_edge_case_documents,
    generate_text,
)
from tests.support import rows_of

INSULTS = ["gorblax", "gorblaxed", "gorblaxing", "gorblaxer", "vumpkin"]


def make_toxic_text(seed: int) -> str:
    words = generate_text(seed, 90).split()
    for index in range(seed % 20, 90, 30):
        words[index] = INSULTS[(seed + index // 30) % len(INSULTS)]
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(n) if n % 4 == 0 else generate_text(n, 30 + n)
        for n in range(200)
    ]
    labels_by_id = {n: int(n % 4 == 0) for n in range(200)} | {
        9000: 1,
        9001: 0,
        9003: None,
        None: 1,
    }
    docs_df = create_test_df(spark, documents(texts) + make_edge_case_documents())
    return fit_toxicity_model(docs_df, labels(spark, "toxic", labels_by_id), steps=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = init_weights(rng, 3, 2)
    weights = {
        name: rng.normal(size=value.shape) for name, value in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    targets = np.array([0.0, 1, 1, 0])
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]

    def compute_loss() -> float:
        logits = network_logits(weights, inputs, mask)
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    (gradients, d_inputs), base_loss = (
        network_gradients(weights, inputs, mask, targets),
        compute_loss(),
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


@pytest.mark.parametrize("length", [1, WINDOW_WORDS, WINDOW_WORDS + 1, 1000])
def test_windows_overlap_and_cover_every_word(length):
    words = extract_normalized_words(
        pa.array([" ".join(map(str, range(length))), "", "next"])
    )
    windows = Windows(words)
    ids, mask = windows.words(slice(0, windows.offsets[1]))
    assert set(ids[mask]) == set(range(length))
    assert (ids[0, 1:] < ids[-1, :-1]).all()


def test_detects_toxicity_at_end_of_long_text_and_in_unseen_word_forms(model):
    long_text = generate_text(500, 8000)
    unseen_text = (
        f"{generate_text(501, 30)} GORBLAXISH! {generate_text(502, 30)} gorblaxers"
    )
    scores = model.scores(
        pa.array([long_text, f"{long_text} {make_toxic_text(503)}", unseen_text])
    ).to_pylist()
    assert scores[0] < 0.5 < min(scores[1:])


def test_scores_match_per_window_reference_gru(model):
    weights = {name: values.astype(float) for name, values in model.weights.items()}

    def sigmoid(values):
        return 1 / (1 + np.exp(-values))

    def run_gru(vectors, direction):
        state = np.zeros(weights["recurrent"].shape[2])
        for vector in vectors:
            input_proj = np.split(
                weights["input"][direction] @ vector
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
            update = sigmoid(input_proj[0] + hidden_proj[0])
            reset = sigmoid(input_proj[1] + hidden_proj[1])
            yield (
                state := update * state
                + (1 - update) * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )

    def score_window(words):
        vectors = [
            embed(weights, hash_embedding_indices(pa.array([w]), len(weights["words"])))
            for w in words
        ]
        padded = np.pad(np.vstack(vectors), [(0, WINDOW_WORDS - len(words)), (0, 0)])
        hidden_states = np.hstack(
            [[*run_gru(padded, 0)], [*run_gru(padded[::-1], 1)][::-1]]
        )[: len(words)]
        pooled = np.average(
            hidden_states, axis=0, weights=np.exp(hidden_states @ weights["attention"])
        )
        return sigmoid(pooled @ weights["output"] + weights["output_bias"][0])

    for text in (
        generate_text(600, 7),
        generate_text(601, 300),
        f"{generate_text(602, 200)} gorblaxish",
        make_toxic_text(603),
    ):
        words = text.replace(".", "").split()
        last_start = max(len(words) - WINDOW_WORDS, 0)
        windows = (
            words[start:][:WINDOW_WORDS]
            for start in [*range(0, last_start, STRIDE_WORDS), last_start]
        )
        expected = max(map(score_window, windows))
        assert model.scores(pa.array([text]))[0].as_py() == pytest.approx(
            expected, abs=1e-4
        )


def test_near_duplicates_share_sample_weight():
    texts = pa.array([generate_text(1, 99), *[generate_text(2, 99)] * 5])
    assert compute_sample_weights(texts, np.arange(6) < 5).tolist() == [
        1,
        0.25,
        0.25,
        0.25,
        0.25,
        1,
    ]


def test_soft_threshold_preserves_direction_and_zeroes_low_norm_rows():
    table = np.array([[3, -4], [0.3, 0.4], [0, 0]], np.float32)
    soft_threshold_rows(table, 1)
    assert table[0] == pytest.approx([2.4, -3.2]) and not table[1:].any()


def test_embeddings_are_zero_before_training():
    texts = pa.array(
        [make_toxic_text(n) if n % 2 else generate_text(n, 90) for n in range(60)]
    )
    untrained = train(texts, np.arange(60) % 2 == 1, steps=0)
    assert not untrained.weights["words"].any() and not untrained.weights["grams"].any()
    assert len(set(untrained.scores(texts).to_pylist())) == 1


@pytest.mark.parametrize("seed", [0, 1])
def test_model_learns_from_pages_with_shared_boilerplate(seed):
    is_toxic = np.arange(500) % 4 == 0
    bodies = (
        make_toxic_text(n) if label else generate_text(n, 90)
        for n, label in enumerate(is_toxic)
    )
    pages = pa.array(
        [f"{generate_text(900, 60)} {body} {generate_text(901, 60)}" for body in bodies]
    )
    scores = train(pages[:400], is_toxic[:400], seed=seed).scores(pages[400:])
    assert np.mean((scores.to_numpy() >= 0.5) == is_toxic[400:]) >= 0.98


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    rows = documents(
        make_toxic_text(n) if n % 2 else generate_text(n, 50) for n in range(40)
    )
    results = []
    pq.write_table(
        pa.Table.from_pylist(rows).select([0, 1]), tmp_path / "documents.parquet"
    )
    for flip in (0, 1):
        toxic_labels = [
            (n + flip * (zlib.crc32(b"%d" % n) % 5 == 0)) % 2 for n in range(40)
        ]
        pq.write_table(
            pa.table({"doc_id": range(40), "toxic": toxic_labels}),
            tmp_path / "labels.parquet",
        )
        results.append(toxicity_scores(spark, str(tmp_path)).collect())
    assert results[0] == results[1] and any(row.held_out for row in results[0])


def test_handles_edge_case_rows(spark, model):
    rows = rows_of(
        score_toxicity(create_test_df(spark, make_edge_case_documents()), model)
    )
    assert len(rows) == len(make_edge_case_documents())
    assert_extra_columns_preserved(rows, "score")
    assert all(0 <= row["score"] < 0.5 and row["predicted"] == 0 for row in rows)
    assert all(row["score"] == 0 for row in rows if not row["text"])
    assert rows_of(score_toxicity(create_test_df(spark, []), model)) == []


@pytest.mark.parametrize("marks, score", [({}, 0), ({0: 0}, 0), ({0: 1}, 1)])
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, score):
    model = fit_toxicity_model(
        create_test_df(spark, documents(["a"])), labels(spark, "toxic", marks)
    )
    assert model.scores(pa.array(["b", ""])).to_pylist() == [score, 0]


def test_sampling_respects_limits_and_keeps_minority_class(spark):
    docs_df = create_test_df(spark, documents(generate_text(n, 20) for n in range(400)))
    labels_df = labels(spark, "label", {n: int(n < 3) for n in range(400)})
    row_limited_sample = sample_labelled_texts(docs_df, labels_df, 40, 1 << 20)
    assert sorted(row_limited_sample["label"].to_pylist()) == [0] * 20 + [1] * 3
    assert row_limited_sample == sample_labelled_texts(
        docs_df.coalesce(1), labels_df, 40, 1 << 20
    )
    assert (
        0
        < sum(
            map(
                len,
                sample_labelled_texts(docs_df, labels_df, 40, 900)["text"].to_pylist(),
            )
        )
        <= 900
    )


def test_query_ranks_held_out_documents(spark, sample):
    rows = rows_of(toxicity_scores(spark, sample.path))
    assert len(rows) == len(sample.documents)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    labels_by_id = {row["doc_id"]: row["toxic"] for row in sample.labels}
    held_out = [
        (r["score"], labels_by_id[r["doc_id"]])
        for r in rows
        if r["held_out"] and r["doc_id"] in labels_by_id
    ]
    scores, is_toxic = np.array(held_out).T
    assert np.mean(scores[is_toxic == 1, None] > scores[is_toxic == 0]) >= 0.9
    assert np.mean((scores >= 0.5) == is_toxic) >= 0.95
