import hashlib
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chunkwell.llm.bpe import (
    DEFAULT_TOKENIZER,
    Transducer,
    Vocabulary,
    build_codec,
    compile_lexicon,
    decode_documents,
    encode_documents,
    token_round_trip,
)
from chunkwell.llm.texts import to_list_array, get_utf8_buffers
from chunkwell.session import SCRATCH_PROPERTY
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    create_test_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import rows_of

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "'s",
    "'LL",
    "!'",
    "İ",
    "ΑΣ",
    "\x85",
]
LOSSLESS_TOKENIZER = "byte_bpe_50k.json"
WHITESPACE_CHARS = " \t\n\r\x0b\x1c\x85\xa0\u2003\u2028\u3000"
LEXICONS = st.dictionaries(
    st.text("abé", min_size=1, max_size=5),
    st.lists(st.integers(0, 2), max_size=3).map(tuple),
)


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def library(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def vocabulary(definition) -> Vocabulary:
    return Vocabulary(definition)


@pytest.fixture(scope="module")
def lossless() -> tuple[Vocabulary, Tokenizer]:
    definition = Path(os.environ["TOKENIZER_DIR"], LOSSLESS_TOKENIZER).read_text(
        encoding="utf-8"
    )
    return Vocabulary(definition), Tokenizer.from_str(definition)


def encode_with_library(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def build_transducer(entries: dict[str, tuple[int, ...]]) -> Transducer:
    return compile_lexicon(
        sorted((word.encode(), ids) for word, ids in entries.items())
    )


@settings(deadline=None)
@given(LEXICONS, st.lists(st.text("abéz", min_size=1, max_size=6)))
def test_transducer_accepts_exactly_the_lexicon_words(entries, extra_words):
    words = [*entries, *extra_words]
    is_known, ids, offsets = build_transducer(entries).translate(
        *get_utf8_buffers(pa.array(words, pa.string()))
    )
    assert is_known.tolist() == [word in entries for word in words]
    assert to_list_array(ids, offsets).to_pylist() == [
        list(entries.get(word, ())) for word in words
    ]


@settings(deadline=None)
@given(LEXICONS)
def test_transducer_is_minimal(entries):
    """Expect one state per distinct set of prefix continuations, plus the start and end states."""

    def get_continuations(prefix: bytes) -> frozenset:
        matches = {
            w.encode(): ids
            for w, ids in entries.items()
            if w.encode().startswith(prefix)
        }
        common_len = len(os.path.commonprefix(list(matches.values())))
        return frozenset(
            (word[len(prefix) :], ids[common_len:]) for word, ids in matches.items()
        )

    prefixes = {
        word.encode()[: n + 1] for word in entries for n in range(len(word.encode()))
    }
    assert (
        build_transducer(entries).states
        == len(set(map(get_continuations, prefixes))) + 2
    )


def test_lexicon_file_is_memory_mapped(tmp_path):
    (tmp_path / "words").write_bytes(
        build_transducer({"walking": (1, 9), "talking": (2, 9)}).to_bytes()
    )
    mapped = Transducer.mapped(str(tmp_path / "words"))
    assert not any(table.flags.owndata or table.flags.writeable for table in mapped)
    assert mapped.states == len("walking") + 2
    assert mapped.translate(*get_utf8_buffers(pa.array(["talking"])))[1].tolist() == [
        2,
        9,
    ]


@settings(max_examples=300, deadline=None)
@given(
    parts=st.lists(
        st.text(max_size=6)
        | st.text("ab.' ", max_size=70)
        | st.sampled_from(EDGE_CASE_FRAGMENTS)
    )
)
def test_merge_matches_library(vocabulary, library, parts):
    text = "".join(parts)
    merged = vocabulary.merge(pa.array(split_words(text), pa.string()))
    assert [merged.flatten().to_pylist()] == encode_with_library(library, [text])


def test_merge_matches_library_for_low_code_points_and_long_words(vocabulary, library):
    words = split_words(
        " ".join(
            f"A{chr(code_point)}{chr(code_point)}'s.{chr(code_point)}"
            for code_point in range(0x500)
        )
    )
    words += [
        "a" * 301,
        "!" * 100,
        "".join(generate_text(1, 400).replace(".", "").split()),
    ]
    assert vocabulary.merge(pa.array(words)).to_pylist() == encode_with_library(
        library, words
    )


@pytest.mark.parametrize(
    "name, part, option, value",
    [
        (DEFAULT_TOKENIZER, "model", "dropout", 0.1),
        (LOSSLESS_TOKENIZER, "model", "ignore_merges", True),
        (LOSSLESS_TOKENIZER, "pre_tokenizer", "add_prefix_space", True),
        (LOSSLESS_TOKENIZER, "pre_tokenizer", "use_regex", False),
    ],
)
def test_rejects_unsupported_tokenizer_options(name, part, option, value):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    )
    spec[part][option] = value
    with pytest.raises(ValueError, match="each word on its own"):
        Vocabulary(json.dumps(spec))


@settings(max_examples=500, deadline=None)
@given(
    parts=st.lists(
        st.text(max_size=4)
        | st.text(f"aé1.'{WHITESPACE_CHARS}")
        | st.sampled_from(EDGE_CASE_FRAGMENTS)
    )
)
def test_whitespace_preserving_encoding_matches_library(lossless, parts):
    (vocabulary, library), text = lossless, "".join(parts)
    words = vocabulary.split_words(pa.array([text]))
    merged = vocabulary.merge(words.vocabulary).take(words.ids)
    assert [merged.flatten().to_pylist()] == encode_with_library(library, [text])


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 255) | st.integers(0, 50_256)))
def test_decoding_partial_utf8_sequences_matches_library(lossless, ids):
    vocabulary, library = lossless
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_lossless_tokenizer_round_trips_all_texts(spark, sample, lossless):
    input_rows = (
        make_edge_case_documents()
        + documents([WHITESPACE_CHARS.join(EDGE_CASE_FRAGMENTS)])
        + sample.documents
    )
    docs = create_test_df(spark, input_rows)
    codec = build_codec(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], LOSSLESS_TOKENIZER)
    )
    rows = rows_of(decode_documents(encode_documents(docs, codec), codec))
    texts = [row["text"] or "" for row in rows]
    assert len(rows) == len(input_rows)
    assert [row["token_ids"] for row in rows] == encode_with_library(lossless[1], texts)
    assert [row["decoded"] for row in rows] == texts


@pytest.mark.parametrize("lexicon_words", [0, 500])
def test_edge_case_token_ids_are_independent_of_lexicon_size(
    spark, library, lexicon_words
):
    docs = create_test_df(
        spark,
        make_edge_case_documents()
        + documents(
            ["a".join(EDGE_CASE_FRAGMENTS), " ".join(EDGE_CASE_FRAGMENTS * 99)]
        ),
    )
    codec = build_codec(docs, lexicon_words=lexicon_words)
    rows = rows_of(decode_documents(encode_documents(docs, codec), codec))
    assert len(rows) == len(make_edge_case_documents()) + 2
    assert_extra_columns_preserved(rows, "token_ids")
    for row in rows:
        assert [row["token_ids"]] == encode_with_library(library, [row["text"] or ""])
        assert row["decoded"] == library.decode(
            row["token_ids"], skip_special_tokens=False
        )


def test_empty_input_and_unknown_token_ids(spark):
    codec = build_codec(create_test_df(spark, []))
    assert rows_of(encode_documents(create_test_df(spark, []), codec)) == []
    ids_df = spark.createDataFrame(
        [(None,), ([0, None, -1, 99999, 1],)], "token_ids array<int>"
    )
    assert [row["decoded"] for row in rows_of(decode_documents(ids_df, codec))] == [
        "",
        '! "',
    ]


def test_query(spark, sample, library):
    expected = {
        row["doc_id"]: (
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(
                library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for row in sample.documents
        for ids in encode_with_library(library, [row["text"]])
    }
    assert {
        r[0]: r[1:] for r in token_round_trip(spark, sample.path).collect()
    } == expected


def test_scratch_path_may_contain_spaces(spark, tmp_path):
    docs = create_test_df(spark, documents(["a b a b c"]))
    expected = encode_documents(docs, build_codec(docs)).first().token_ids
    spark.sparkContext.setLocalProperty(SCRATCH_PROPERTY, str(tmp_path / "with space"))
    try:
        assert encode_documents(docs, build_codec(docs)).first().token_ids == expected
    finally:
        spark.sparkContext.setLocalProperty(SCRATCH_PROPERTY, None)
