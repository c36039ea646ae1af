import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from chunkwell.llm import licenses
from chunkwell.llm.license_templates import GNU_HEADER, LICENSE_GRANTS, Template
from chunkwell.llm.licenses import (
    Catalogue,
    find_approximate_matches,
    count_votes,
    find_licenses,
    license_findings,
    merge_diagonals,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    create_test_df,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.models import TO_LOWER
from tests.support import get_executed_plan, rows_of

LETTERS = st.lists(st.sampled_from("abc"), max_size=9)


def split_normalized_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(TO_LOWER))
    )


@cache
def distance(left: tuple, right: tuple) -> int:
    if not left or not right:
        return len(left) + len(right)
    substitution_cost = distance(left[:-1], right[:-1]) + (left[-1] != right[-1])
    return min(
        substitution_cost,
        distance(left[:-1], right) + 1,
        distance(left, right[:-1]) + 1,
    )


def find_fuzzy_spans(
    pattern: tuple, words: tuple, max_edits: int
) -> list[tuple[int, int, int]]:
    best_by_end = {
        end: min(
            (distance(pattern, words[start:end]), start) for start in range(end + 1)
        )
        for end in range(len(words) + 1)
    }
    return [
        (start, end, edits)
        for end, (edits, start) in best_by_end.items()
        if edits <= max_edits
    ]


def scan_brute_force(text: str, catalogue: Catalogue) -> list[tuple]:
    """Match every template against every span of the full text."""
    words = split_normalized_words(text)
    spans = sorted(
        (2 * edits - len(pattern.words), start, end, index, pattern.template)
        for index, pattern in enumerate(catalogue.patterns)
        for start, end, edits in find_fuzzy_spans(
            tuple(pattern.words), words, pattern.edits
        )
    )
    matches, covered_positions = [], set()
    for _, start, end, _, template in spans:
        if template.is_phrase or covered_positions.isdisjoint(range(start, end)):
            matches.append((start, end, template.label))
            covered_positions.update(() if template.is_phrase else range(start, end))
    return sorted(matches)


def collect_license_matches(spark, *texts: str) -> list[list[dict]]:
    matches_df = find_licenses(create_test_df(spark, documents(texts))).orderBy(
        "doc_id"
    )
    return [row["licenses"] for row in rows_of(matches_df)]


@settings(deadline=None)
@given(LETTERS.filter(len), LETTERS, st.integers(0, 3))
def test_approximate_matching_finds_best_span_per_end_position(
    pattern, words, max_edits
):
    expected = find_fuzzy_spans(tuple(pattern), tuple(words), max_edits)
    assert list(find_approximate_matches(pattern, words, max_edits)) == expected


@pytest.mark.parametrize("gram_words, broadcast_bands", [(2, 0), (3, 1000)])
def test_ngram_voting_matches_brute_force_scan(
    spark, monkeypatch, gram_words, broadcast_bands
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_BANDS", broadcast_bands)
    rng = random.Random(gram_words)
    notices = [rng.choices("abcdefg", k=length) for length in (4, 9, 15)]
    templates = [Template(f"t{len(words)}", " ".join(words)) for words in notices]
    catalogue = Catalogue((*templates, Template("twice", "a a", True)), gram_words, 0.7)

    def generate_noisy_text() -> str:
        words = [word for _ in range(rng.randint(1, 3)) for word in rng.choice(notices)]
        for _ in range(rng.randrange(7)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = rng.choices(
                "abx", k=rng.randrange(3)
            )
        return " ".join(words)

    rows = rows_of(
        find_licenses(
            create_test_df(spark, documents(generate_noisy_text() for _ in range(60))),
            catalogue,
        )
    )
    for row in rows:
        actual = [
            (hit["first_word"], hit["end_word"], hit["label"])
            for hit in row["licenses"]
        ]
        assert actual == scan_brute_force(row["text"], catalogue)
    assert sum(hit["similarity"] < 1 for row in rows for hit in row["licenses"]) > 20


def test_insertion_shifts_votes_to_adjacent_diagonal(spark):
    catalogue = Catalogue((Template("t", "a b c d e f g h i j"),))
    texts_df = spark.createDataFrame(
        [(1, "x a b c d e y f g h i j x x x a b c")], ["key", "text"]
    )
    votes_df = count_votes(texts_df, catalogue)
    assert sorted(votes_df.select("diagonal", "votes").collect()) == [
        (1, 3),
        (2, 3),
        (15, 1),
    ]
    assert merge_diagonals(votes_df).collect() == [(1, 0, 1, 2)]


def test_identifies_standard_notices_despite_comment_markers_and_edits(spark):
    header = (
        LICENSE_GRANTS["mit"]
        .replace("hereby", "now and hereby")
        .replace(", ", ",\n * ")
    )
    source = f"😀 {generate_text(1, 30)}\n/* {header} */"
    (mit_hit,), lgpl_hits, (cc_hit,), false_positives = collect_license_matches(
        spark,
        source,
        "This library " + GNU_HEADER.format("Lesser General"),
        "Shared under CC BY-NC-SA 4.0.",
        "Permission is hereby granted to park here; submit license plates to the general public.",
    )
    assert (mit_hit["label"], source[mit_hit["start"] : mit_hit["end"]]) == (
        "mit",
        header,
    )
    assert mit_hit["similarity"] == 1 - 2 / len(
        split_normalized_words(LICENSE_GRANTS["mit"])
    )
    assert [(hit["label"], hit["is_phrase"]) for hit in lgpl_hits] == [
        ("lgpl", False),
        ("gpl", True),
    ]
    assert (cc_hit["label"], false_positives) == ("cc-by-nc-sa", [])


def test_edge_case_rows(spark):
    boundary_rows = documents(
        [f"{generate_text(1, 50_000)} MIT License", "mit", "license"], 20
    )
    duplicate_id_rows = documents(
        ["Apache License", "MIT License", "MIT License"], doc_id=None
    )
    duplicate_id_rows = [
        row | {"doc_id": doc_id} for row in duplicate_id_rows for doc_id in (None, 7)
    ]
    rows = rows_of(
        find_licenses(
            create_test_df(
                spark, make_edge_case_documents() + boundary_rows + duplicate_id_rows
            )
        )
    )
    assert len(rows) == len(make_edge_case_documents()) + len(boundary_rows) + len(
        duplicate_id_rows
    )
    assert_extra_columns_preserved(rows, "n_words")
    for row in rows:
        words = split_normalized_words(row["text"])
        expected = (
            [(len(words) - 2, words[-2])] if words[1:][-1:] == ("license",) else []
        )
        assert row["n_words"] == len(words)
        assert [
            (hit["first_word"], hit["label"]) for hit in row["licenses"]
        ] == expected
    assert rows_of(find_licenses(create_test_df(spark, []))) == []
    assert [
        row["n_words"]
        for row in rows_of(find_licenses(create_test_df(spark, documents([""]))))
    ] == [0]


def test_rejects_template_without_words():
    with pytest.raises(ValueError, match="with words"):
        Catalogue((Template("empty", "(*)"),))


def test_query_labels_license_lines_without_shuffling_text(spark, sample):
    result = license_findings(spark, sample.path)
    assert "BroadcastHashJoin" in get_executed_plan(
        result
    ) and "SortMergeJoin" not in get_executed_plan(result)
    phrases = {"cc-by-nc": " under cc by nc ", "reserved": " all rights reserved "}
    texts = {
        row["doc_id"]: f" {' '.join(split_normalized_words(row['text']))} "
        for row in sample.documents
    }
    for row in result.collect():
        phrase_labels = {
            label for label, phrase in phrases.items() if phrase in texts[row.doc_id]
        }
        assert row.labels == ",".join(
            sorted(phrase_labels | set(filter(None, row.base_labels.split(","))))
        )
        assert row.score == bool(row.labels)
    assert not result.where(col("labels") != col("base_labels")).isEmpty()
