"""Tests for PII detection. All addresses, numbers, names and secrets are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chunkwell.llm.personal_data import (
    find_personal_data,
    fit_span_model,
    personal_data_spans,
    redact_text,
    spans_of_texts,
    standard_span_model,
)
from chunkwell.llm.personal_data_examples import generate_synthetic_examples
from chunkwell.llm.personal_data_patterns import Span
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    create_test_df,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.models import find_pattern_spans
from tests.support import rows_of

FRAGMENTS = [
    *"@.-+ _(\né😀a0",
    "a.b",
    "1",
    "25",
    "256",
    "1.2.3",
    "4111 1111",
    "11111111",
    "+1 555 010",
]


def detect_spans(text: str) -> list[dict]:
    return spans_of_texts(pa.array([text]), standard_span_model())[0].as_py()


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_base_spans_match_reference_patterns(text):
    base_spans = [
        (span["kind"], span["start"], span["end"])
        for span in detect_spans(text)
        if span["base"]
    ]
    assert base_spans == find_pattern_spans(text)


@pytest.mark.parametrize(
    "text, added",
    [
        (
            "write to kim [at] example [dot] org soon",
            {"kim [at] example [dot] org": "email"},
        ),
        ("from 2001:db8::8a2e:370 came", {"2001:db8::8a2e:370": "ip"}),
        ("ring (202) 555-0142 today", {"(202) 555-0142": "phone"}),
        (
            "pay to DE89 3704 0044 0532 0130 00, thanks",
            {"DE89 3704 0044 0532 0130 00": "iban"},
        ),
        (
            "ask Dr. Quill Marrow, born 1971-04-12",
            {"Quill Marrow": "person", "1971-04-12": "birth_date"},
        ),
        ("set password=0c6ee1e6be69b81aa0 first", {"0c6ee1e6be69b81aa0": "secret"}),
        (
            "use +1 (202) 555-0142 4111111111111111 here",
            {"+1 (202) 555-0142": "phone", "4111111111111111": "card"},
        ),
        (
            "Version 2.0 of 2019 costs $12.50, see 4111111111111112 or 300.1.2.3 on 2020-01-02.",
            {},
        ),
        ("Please contact John Smith", {"John Smith": "person"}),
        ("kim AT example DOT org", {"kim AT example DOT org": "email"}),
        ("PASSWORD=correcthorse", {"correcthorse": "secret"}),
        ("DOB: 03/14/1985", {"03/14/1985": "birth_date"}),
        ("password: hunter2", {"hunter2": "secret"}),
        ("1600 Quillmarrow Ave NW", {"1600 Quillmarrow Ave NW": "address"}),
        ("The key: Always be kind", {}),
        ("We meet at noon by the Old Town Hall, as we did in 1999 Main Season.", {}),
    ],
)
def test_model_detects_spans_missed_by_patterns(text, added):
    assert {
        text[s["start"] : s["end"]]: s["kind"]
        for s in detect_spans(text)
        if not s["base"]
    } == added


def test_span_accuracy_on_unseen_examples():
    examples = list(generate_synthetic_examples(500, seed=1))
    predictions = spans_of_texts(
        pa.array([text for text, _ in examples]), standard_span_model()
    )
    is_correct = [
        [tuple(span.values())[:3] for span in spans] == expected
        for spans, (_, expected) in zip(predictions.to_pylist(), examples)
    ]
    assert np.mean(is_correct) >= 0.95


def test_custom_model_detects_entities_on_lines_without_cues():
    def make_example(seed: int) -> tuple[str, list[Span]]:
        prefix, name, suffix = (
            generate_text(3 * seed + part, 2).rstrip(".") for part in range(3)
        )
        start = len(f"{prefix} hails ")
        return f"{prefix} hails {name} {suffix}", [
            Span("person", start, start + len(name))
        ]

    model = fit_span_model(
        make_example(n) if n % 4 else (generate_text(n, 14), []) for n in range(2000)
    )
    text, expected = make_example(9000)
    predicted, false_positives = spans_of_texts(
        pa.array([text, generate_text(9001, 400)]), model
    ).to_pylist()
    assert [
        tuple(span.values())[:3] for span in predicted
    ] == expected and not false_positives


def test_no_false_positives_in_logs_or_numeric_tables():
    randrange = random.Random(0).randrange
    log_template = '[10/Oct/2024:13:{:02}:07 +0000] "GET /item/{} HTTP/1.1" 200 {}\n'
    logs = "".join(
        log_template.format(randrange(60), randrange(10**5), randrange(10**4))
        for _ in range(500)
    )
    table = "".join(
        f"{randrange(10**4)},{randrange(10**6) / 1000},{randrange(9)}\n"
        for _ in range(2000)
    )
    assert detect_spans(logs + table) == []


def test_long_character_runs_do_not_take_quadratic_time():
    for text in ("a" * 500_000 + "@", "7" * 500_000 + ".1.1.1", "+1" + "(" * 100_000):
        assert detect_spans(text) == []


def test_detection_and_redaction_handle_edge_case_rows(spark):
    long_text = (
        f"😀 {generate_text(1, 20_000)}\nto kim@example.org or 10.0.0.1@example.org."
    )
    docs_df = create_test_df(spark, make_edge_case_documents() + documents([long_text]))
    rows = rows_of(find_personal_data(docs_df).withColumn("redacted", redact_text()))
    assert len(rows) == len(make_edge_case_documents()) + 1
    assert_extra_columns_preserved(rows, "spans")
    (pii_row,) = [row for row in rows if row["spans"]]
    assert [
        tuple(span.values())[:3] for span in pii_row["spans"]
    ] == find_pattern_spans(long_text)
    assert pii_row["redacted"] == long_text[:-40] + "[email] or [email][ip]."
    assert all(
        row["redacted"] == (row["text"] or "") for row in rows if not row["spans"]
    )
    assert rows_of(find_personal_data(create_test_df(spark, []))) == []


def test_query_does_not_flag_plain_prose(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in sample.documents}
    for row in rows_of(personal_data_spans(spark, sample.path)):
        text, detected_spans = texts.pop(row["doc_id"]), set(
            filter(None, row["spans"].split(","))
        )
        base_spans = {":".join(map(str, span)) for span in find_pattern_spans(text)}
        assert base_spans <= detected_spans
        assert {span.split(":")[0] for span in detected_spans - base_spans} <= {
            "secret",
            "card",
            "phone",
        }
    assert not texts
