import hashlib
import os
import re
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chunkwell.llm import alignment
from chunkwell.llm.alignment import (
    SUMMARY_COLUMNS,
    align_tokens,
    parse_groups,
    token_alignment,
)
from chunkwell.llm.tokenizer_pair import SENTENCEPIECE_FILE, TokenizerPair
from tests.llm.corpus import (
    documents,
    create_test_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import rows_of

FRAGMENTS = [
    *" \n\t\r\xa0\u2003\u3000\x85\x00\x1c\ufeff▁é雪😀7.'",
    "  ",
    "the",
    "'s",
    "<s>",
]
EDGE_CASE_TEXTS = [
    " lead",
    "trail  ",
    "a  b   c \n d",
    "<|endoftext|> </s> <unk>",
    "under▁line",
    "𓀀 ꙮ",
]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_pair = TokenizerPair.from_folder()
    tokenizer_a = Tokenizer.from_str(tokenizer_pair.byte_level)
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_proto=tokenizer_pair.pieces)


@cache
def encoder():
    return TokenizerPair.from_folder().open()


def tokenize_with_offsets(text: str | None) -> list[list[tuple[int, int, int]]]:
    """Encode the full text with each tokenizer and return (id, start byte, end byte) per token."""
    tokenizer_a, tokenizer_b = libraries()
    encoding_a = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    ids_b = tokenizer_b.encode(text or "")
    pieces = [
        bytes.fromhex(piece[3:5]) if re.fullmatch("<0x..>", piece) else piece.encode()
        for piece in (
            tokenizer_b.id_to_piece(token_id).replace("▁", " ") for token_id in ids_b
        )
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return [[], []]
    sides = []
    for token_ids, tokens in ((encoding_a.ids, encoding_a.tokens), (ids_b, pieces)):
        ends = list(accumulate(map(len, tokens)))
        sides.append(list(zip(token_ids, [0, *ends], ends)))
    return sides


def compute_reference_alignment(rows: list[dict]) -> tuple[list[tuple], Counter]:
    """Pair the tokens that cover each byte and return the per-row results and pair counts."""
    aligned = []
    for row in rows:
        a, b = tokenize_with_offsets(row["text"])
        tokens_by_byte = (
            [token for token in side for _ in range(*token[1:])] for side in (a, b)
        )
        links = [
            (token_a[0], token_b[0])
            for token_a, token_b in dict.fromkeys(zip(*tokens_by_byte))
        ]
        boundaries = {token[2] for token in a} & {token[2] for token in b}
        sides = (
            "".join(f"{n}{';' if end in boundaries else ','}" for n, _, end in s)
            for s in (a, b)
        )
        groups = list(map("|".join, zip(*(side.split(";")[:-1] for side in sides))))
        aligned.append((row["doc_id"], len(a), len(b), groups, links))
    counts = Counter(pair for *_, links in aligned for pair in set(links))
    max_counts = Counter()
    for (id_a, _), count in counts.items():
        max_counts[id_a] = max(max_counts[id_a], count)
    results = []
    for *head, groups, links in aligned:
        num_best_links = sum(counts[pair] == max_counts[pair[0]] for pair in links)
        total = sum(counts[pair] for pair in links)
        results.append(
            (*head, len(groups), len(links), num_best_links, total, ";".join(groups))
        )
    return results, counts


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    a, b = (side.to_pylist() for side in encoder().encode(pa.array(texts)))
    for text, *ids in zip(texts, a, b):
        assert ids == [
            [token[0] for token in side] for side in tokenize_with_offsets(text)
        ]


def test_alignment_matches_hand_computed_example():
    """Tokenizer A splits ``abcdef`` into ab, c, def; tokenizer B splits it into a, bc, d, ef."""
    tokens = pa.record_batch({"a": [[], [0, 1, 2], [1]], "b": [[], [0, 1, 0, 1], [0]]})
    ends = alignment.join_token_ends(tokens, (pa.array([2, 1, 3]), pa.array([1, 2])))
    assert [list(row) for row in ends.to_pylist()] == [[], [2, 1, 3, 2, 3], [3]]
    links = alignment.build_links(tokens.append_column("ends", ends)).to_pylist()
    assert [(link["row"], *divmod(link["pair"], 1 << 32)) for link in links] == [
        (1, 0, 0),
        (1, 0, 1),
        (1, 1, 1),
        (1, 2, 0),
        (1, 2, 1),
        (2, 1, 0),
    ]


@pytest.mark.parametrize("is_large", [False, True])
def test_edge_case_rows_with_and_without_broadcast(spark, monkeypatch, is_large):
    if is_large:
        limits = {"MAX_BROADCAST_PAIRS": 0, "MAX_PENDING_PAIRS": 50, "BLOCK_BYTES": 900}
        for name, limit in (limits | {"SLICE_TOKENS": 200}).items():
            monkeypatch.setattr(alignment, name, limit)
    texts = EDGE_CASE_TEXTS + [
        generate_text(n, 40, lang) for n in range(6) for lang in ("en", "de", "ru")
    ]
    rows = make_edge_case_documents() + documents(texts)
    expected, counts = compute_reference_alignment(rows)
    aligned = align_tokens(create_test_df(spark, rows))
    assert Counter(aligned.documents.collect()) == Counter(expected)
    assert {
        (row.id_a, row.id_b): row["count"] for row in aligned.pairs.collect()
    } == counts


def test_parse_groups_returns_arrays(spark):
    aligned = align_tokens(
        create_test_df(spark, documents([None, "Tokenization, naïvely"]))
    )
    (null_text_groups,), (groups,) = (
        aligned.documents.sort("doc_id").select(parse_groups()).collect()
    )
    assert null_text_groups == []
    for side, tokens in zip("ab", tokenize_with_offsets("Tokenization, naïvely")):
        assert [n for group in groups for n in group[side]] == [
            token[0] for token in tokens
        ]


def test_empty_input(spark):
    assert [rows_of(result) for result in align_tokens(create_test_df(spark, []))] == [
        [],
        [],
    ]


def test_rejects_tokenizer_that_drops_whitespace():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    lossy = TokenizerPair.from_files(
        tokenizer_dir / "word_bpe_49k.json", tokenizer_dir / SENTENCEPIECE_FILE
    )
    with pytest.raises(ValueError, match="byte-level"):
        lossy.open()


def test_query(spark, sample):
    expected = [
        (*head, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *head, groups in compute_reference_alignment(sample.documents)[0]
    ]
    result = token_alignment(spark, sample.path)
    assert result.columns == ["doc_id", *SUMMARY_COLUMNS, "groups_sha256"]
    assert sorted(result.collect()) == sorted(expected)
