import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chunkwell.llm.language import (
    BUCKET_BITS,
    NUM_BUCKETS,
    NGRAM_HASH_MULTIPLIER,
    fit_language_model,
    count_ngrams,
    identify_languages,
    languages,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    create_test_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import rows_of


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model in which the synthetic language ``xx`` uses two scripts."""
    rows = [
        *documents((generate_text(n, 60, "en") for n in range(40)), 0, lang="en"),
        *documents((generate_text(n, 60, "de") for n in range(30)), 100, lang="xx"),
        *documents((generate_text(n, 60, "ru") for n in range(30)), 200, lang="xx"),
    ]
    return fit_language_model(create_test_df(spark, rows + make_edge_case_documents()))


def test_ngrams_do_not_cross_document_boundaries():
    texts = ["Ab,  ab!", "", "É"]
    normalized = [b" ab ab ", b" ", " é ".encode()]
    for counts, text in zip(count_ngrams(pa.array(texts)), normalized):
        ngrams = Counter(
            text[i : i + n] for n in (2, 3, 4) for i in range(len(text) - n + 1)
        )
        assert sorted(counts[counts > 0]) == sorted(ngrams.values())


def test_fits_centroids_per_script_and_rejects_unknown_languages(spark, model):
    mixed_text = f"{generate_text(1, 300, 'en')} {generate_text(2, 9000, 'ru')}"
    texts = [
        *(generate_text(900, 80, lang) for lang in ("en", "de", "ru")),
        mixed_text,
        "γεια σου κόσμε",
    ]
    rows = rows_of(
        identify_languages(create_test_df(spark, documents(texts)), model).orderBy(
            "doc_id"
        )
    )
    assert [row["lang_pred"] for row in rows] == ["en", "xx", "xx", "xx", "und"]
    assert min(row["score"] for row in rows[:3]) > 0.7
    assert rows[-1]["rejected"] and rows[-1]["nearest_lang"] in model.languages
    assert np.linalg.norm(model.centroids, axis=1) == pytest.approx(1, abs=1e-4)


def test_scores_match_tf_idf_cosine_similarity_and_ties_break_alphabetically(spark):
    def count_hashed_ngrams(text: str) -> np.ndarray:
        normalized = f" {' '.join(text.replace('.', '').split())} ".encode()
        ngrams = (
            normalized[i : i + n]
            for n in (2, 3, 4)
            for i in range(len(normalized) - n + 1)
        )
        hashes = [
            int.from_bytes(ngram, "big") * int(NGRAM_HASH_MULTIPLIER) % 2**32
            for ngram in ngrams
        ]
        return np.bincount(np.array(hashes) >> 32 - BUCKET_BITS, minlength=NUM_BUCKETS)

    train_texts = {
        "zz": generate_text(1, 50, "en"),
        "aa": generate_text(1, 50, "en"),
        "de": generate_text(2, 50, "de"),
    }
    idf = 1 + np.log(
        4 / (1 + sum(count_hashed_ngrams(text) > 0 for text in train_texts.values()))
    )

    def cosine_similarity(left: str, right: str) -> float:
        a, b = (np.log1p(count_hashed_ngrams(text)) * idf for text in (left, right))
        return a @ b / np.sqrt((a @ a) * (b @ b))

    rows = [
        row | {"lang": lang}
        for row, lang in zip(documents(train_texts.values()), train_texts)
    ]
    model = fit_language_model(create_test_df(spark, rows))
    for lang, text in [
        ("aa", generate_text(3, 70, "en")),
        ("de", generate_text(4, 70, "de")),
    ]:
        expected = {
            "language": lang,
            "cosine": pytest.approx(
                cosine_similarity(text, train_texts[lang]), abs=2e-5
            ),
        }
        assert model.nearest(pa.array([text]))[0].as_py() == expected


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    langs, results = ["en", "de"] * 20, []
    columns = {
        "doc_id": range(40),
        "text": [generate_text(n, 30, lang) for n, lang in enumerate(langs)],
    }
    for held_out_label in ("en", "xx"):
        labels = [
            lang if zlib.crc32(b"%d" % n) % 5 else held_out_label
            for n, lang in enumerate(langs)
        ]
        pq.write_table(
            pa.table(columns | {"lang": labels}), tmp_path / "documents.parquet"
        )
        results.append(languages(spark, str(tmp_path)).collect())
    assert results[0] == results[1] and any(row.held_out for row in results[0])


def test_edge_case_rows(spark, model):
    rows = rows_of(
        identify_languages(
            create_test_df(spark, make_edge_case_documents() + documents(["12 ?"])),
            model,
        )
    )
    assert len(rows) == len(make_edge_case_documents()) + 1
    assert_extra_columns_preserved(rows, "score")
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["nearest_lang"] in model.languages and 0 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["nearest_lang"], row["score"]) == (
                "und",
                "und",
                0,
            )


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(create_test_df(spark, []))
    assert (
        identify_languages(create_test_df(spark, documents(["a"])), model)
        .first()
        .lang_pred
        == "und"
    )
    assert rows_of(identify_languages(create_test_df(spark, []), model)) == []


def test_query_accuracy_on_held_out_documents(spark, sample):
    true_labels = {row["doc_id"]: row["lang"] for row in sample.documents}
    rows = rows_of(languages(spark, sample.path))
    assert len(rows) == len(true_labels)
    assert (
        np.mean(
            [r["lang_pred"] == true_labels[r["doc_id"]] for r in rows if r["held_out"]]
        )
        >= 0.97
    )
