"""BPE encoding and decoding, with a precomputed lexicon of the corpus's frequent words.

Spark counts every word. The most frequent are encoded once and compiled into a minimal acyclic
finite-state transducer (FST) that maps words to token ids. Each executor fetches the FST file from
shared storage and its workers memory-map it. Words missing from it fall back to exact BPE merging
(lowest rank first, leftmost on ties), so the lexicon affects only speed, never the ids.

The FST emits each id on the first arc that determines it. Words with a common suffix then have
equal outputs on their last arcs too, and share those states (Mihov and Maurel, 2001). The compiled
FST is a single flat array that is searched without deserialization.

Two kinds of byte-level tokenizer are supported. One lowercases and drops whitespace. The other is
lossless, so decoding restores the original text; its words include their leading whitespace.

Null or empty text encodes to no tokens, and an empty token list decodes to an empty string. Texts
and words are never truncated. Only ``text`` is read, so duplicate rows get identical results. Empty
input produces empty output.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    make_valid_utf8,
)
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Split

from chunkwell.llm.texts import (
    TokenizedTexts,
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    map_texts,
    ranges,
    iter_text_slices,
    split_words,
    get_utf8_buffers,
)
from chunkwell.session import new_scratch_path, written
from chunkwell.sources.filesystem import HadoopPath

DEFAULT_TOKENIZER = "word_bpe_49k.json"
LEXICON_WORDS = 100_000
MAX_ENTRY_BYTES = 64
# Each distinct word in a slice is looked up once, so larger slices repeat less work.
SLICE_BYTES = 4 << 20
MERGE_BATCH_BYTES = 128 << 10
TOKEN_DIGESTS_SCHEMA = (
    "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>"
)

TokenIds = tuple[int, ...]
Arc = tuple[int, TokenIds, int]

# This byte never occurs in valid UTF-8, so it is safe as an end-of-word sentinel.
END_OF_WORD = 0xFF
FINAL_STATE = 0
CELL_DTYPE = np.dtype("<u4")
LABELS_PER_CELL = 32
CELLS_PER_STATE = 256 // LABELS_PER_CELL

UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Printable Latin characters: stable across Unicode versions, and normalization only lowercases them.
LATIN_CHARS = "".join(map(chr, [*range(0x21, 0x7F), *range(0xA1, 0x250)]))
NON_LATIN_PATTERN = r"[^\x21-\x7E\xA1-\x{24F}]"
# Pre-tokenization pattern for the tokenizers that preserve whitespace.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
ASCII_SPACES = list(b" \t\n\x0b\x0c\r")
# The last UTF-8 byte of each whitespace character. The highest whitespace code point is U+3000.
WHITESPACE_LAST_BYTES = [
    chr(code_point).encode()[-1]
    for code_point in range(0x3001)
    if chr(code_point).isspace()
]
# Pieces are never empty, so the empty string is safe as a word delimiter.
WORD_BREAK = ""
NO_MATCH = "(?!)"
REMOVED_SYMBOL = -1
LONG_WORD_SYMBOLS = 48


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    codec = build_codec(docs)

    def hash_rows(values: np.ndarray, offsets: np.ndarray) -> list[str]:
        return [
            hashlib.sha256(values[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ]

    def compute_digests(texts: pa.Array) -> pa.Array:
        id_lists = codec.encode(texts)
        ids, offsets = from_list_array(id_lists)
        columns = {
            "n_tokens": np.diff(offsets),
            "ids_sha256": hash_rows(ids.astype("<u4"), offsets),
            "decoded_sha256": hash_rows(
                *get_utf8_buffers(codec.vocabulary.decode(id_lists))
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    token_digests = map_texts(compute_digests, TOKEN_DIGESTS_SCHEMA, SLICE_BYTES)
    return docs.select("doc_id", token_digests.alias("tokens")).select(
        "doc_id", "tokens.*"
    )


def build_codec(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    lexicon_words: int = LEXICON_WORDS,
) -> Codec:
    """Build a codec from up to ``lexicon_words`` of the most frequent repeated words in ``docs``.

    Words tied on frequency are all included or all excluded; this does not affect the token ids.
    The tokenizer defaults to ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory.
    """
    spark = docs.sparkSession
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    with open(path, encoding="utf-8") as tokenizer_file:
        vocabulary = Vocabulary(tokenizer_file.read())

    word_counts = written(
        docs.where(col("text").isNotNull())
        .select(make_valid_utf8("text").alias("text"))
        .mapInArrow(
            partial(_count_words, split=vocabulary.split_words), "word string, n long"
        )
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(col("n") > 1),
        "word-counts",
    )
    # Safe to collect: distinct counts sum to at most the corpus size, so there are < sqrt(2 * words).
    histogram = (
        word_counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    )
    excluded_counts = histogram["n"].to_numpy()[
        histogram["count"].to_numpy().cumsum() > lexicon_words
    ]
    frequent_words = word_counts.where(col("n") > int(excluded_counts.max(initial=0)))
    words = frequent_words.toArrow()["word"].combine_chunks().sort()
    word_bytes = words.cast(pa.binary()).to_pylist()
    ids = _merge(words, vocabulary).to_pylist()

    lexicon_path = HadoopPath(spark, f"{new_scratch_path(spark, 'lexicon')}.fst")
    lexicon_path.write_bytes(
        compile_lexicon(zip(word_bytes, map(tuple, ids))).to_bytes()
    )
    spark.sparkContext.addFile(lexicon_path.uri())
    return Codec(vocabulary, lexicon_path.qualified().rpartition("/")[2])


def encode_documents(docs: DataFrame, codec: Codec) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, without adding special tokens."""
    return docs.withColumn(
        "token_ids", map_texts(codec.encode, "array<int>", SLICE_BYTES)
    )


def decode_documents(docs: DataFrame, codec: Codec) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, including special tokens."""
    ids = coalesce(array_compact("token_ids"), array())
    return docs.withColumn("decoded", arrow_udf(codec.vocabulary.decode, "string")(ids))


@dataclass(frozen=True)
class Codec:
    """A vocabulary and the ``SparkFiles`` name of its compiled lexicon."""

    vocabulary: Vocabulary
    lexicon_file: str

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts by lexicon lookup, falling back to BPE merging for missing words."""
        words = self.vocabulary.split_words(texts)
        lexicon = Transducer.mapped(SparkFiles.get(self.lexicon_file))
        in_lexicon, ids, offsets = lexicon.translate(
            *get_utf8_buffers(words.vocabulary)
        )
        fallback_ids = _merge(words.vocabulary.filter(~in_lexicon), self.vocabulary)
        tokens = interleave_by_mask(
            in_lexicon, to_list_array(ids, offsets).filter(in_lexicon), fallback_ids
        ).take(words.ids)
        return to_list_array(tokens.values, tokens.offsets.to_numpy()[words.offsets])


def split_spaced_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts losslessly at the start of whitespace runs. No pre-token spans such a boundary."""
    content, offsets = get_utf8_buffers(texts)
    may_follow_space = np.roll(np.isin(content, WHITESPACE_LAST_BYTES), 1)
    is_boundary = np.append(np.isin(content, ASCII_SPACES) & ~may_follow_space, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(content)]
    words = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
    words = words.cast(pa.string()).dictionary_encode()
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )


def _count_words(
    batches: Iterator[pa.RecordBatch], split: Callable[[pa.Array], TokenizedTexts]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_slices(batch["text"], SLICE_BYTES):
            words = split(texts)
            counts = pa.record_batch(
                {"word": words.vocabulary, "n": np.bincount(words.ids)}
            )
            yield counts.filter(
                pc.binary_length(words.vocabulary).to_numpy() <= MAX_ENTRY_BYTES
            )


def _merge(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    merged = map(
        vocabulary.merge, iter_text_slices(words, MERGE_BATCH_BYTES, MERGE_BATCH_BYTES)
    )
    return pa.chunked_array(list(merged), pa.list_(pa.int32())).combine_chunks()


class Transducer(NamedTuple):
    """An FST with states stored as label bitsets. An arc's index is the count of set bits before it.

    The start state is stored last, and arc ``i`` emits ``outputs[bounds[i] : bounds[i + 1]]``.
    """

    labels: np.ndarray
    arcs_before: np.ndarray
    targets: np.ndarray
    bounds: np.ndarray
    outputs: np.ndarray

    @property
    def states(self) -> int:
        return len(self.labels) // CELLS_PER_STATE

    def to_bytes(self) -> bytes:
        return (
            np.concatenate([[len(table) for table in self], *self])
            .astype(CELL_DTYPE)
            .tobytes()
        )

    @classmethod
    def mapped(cls, path: str) -> Transducer:
        """Load a transducer by memory-mapping a local file."""
        cells = np.asarray(np.memmap(path, CELL_DTYPE, "r"))
        n_tables = len(cls._fields)
        return cls(
            *np.split(cells[n_tables:], lengths_to_offsets(cells[:n_tables])[1:-1])
        )

    def translate(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up words and return a match mask, the flat token ids and per-word id offsets.

        Missing words get no ids. Traversal is vectorized across all words, one byte per step.
        """
        lengths = np.diff(offsets)
        content = np.insert(content, offsets[1:], END_OF_WORD)
        starts = offsets[:-1] + np.arange(len(lengths))
        in_lexicon = np.zeros(len(lengths), bool)
        id_counts = np.zeros(len(lengths), np.int64)
        active_words = np.arange(len(lengths))
        states = np.full(len(lengths), self.states - 1)
        steps = []
        while len(active_words):
            labels = content[starts[active_words] + len(steps)]
            has_arc, arcs = self._arcs(states, labels)
            active_words = active_words[has_arc]
            is_word_end = labels[has_arc] == END_OF_WORD
            n_emitted = self.bounds[arcs + 1] - self.bounds[arcs]
            steps.append(
                (active_words, id_counts[active_words], self.bounds[arcs], n_emitted)
            )
            id_counts[active_words] += n_emitted
            in_lexicon[active_words[is_word_end]] = True
            active_words = active_words[~is_word_end]
            states = self.targets[arcs[~is_word_end]]

        id_offsets = lengths_to_offsets(id_counts * in_lexicon)
        ids = np.empty(id_offsets[-1], np.int32)
        for active_words, prior_counts, output_starts, n_emitted in steps:
            n_emitted = n_emitted * in_lexicon[active_words]
            positions = ranges(id_offsets[active_words] + prior_counts, n_emitted)
            ids[positions] = self.outputs[ranges(output_starts, n_emitted)]
        return in_lexicon, ids, id_offsets

    def _arcs(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the states with an arc for their label, and the indices of those arcs."""
        cells = states * CELLS_PER_STATE + labels // LABELS_PER_CELL
        bitsets = self.labels[cells]
        bits = np.uint32(1) << (labels % LABELS_PER_CELL)
        has_arc = bitsets & bits > 0
        arcs = self.arcs_before[cells] + np.bitwise_count(bitsets & (bits - 1))
        return has_arc, arcs[has_arc].astype(np.int64)


def compile_lexicon(entries: Iterable[tuple[bytes, TokenIds]]) -> Transducer:
    """Build a minimal transducer in one pass from distinct words sorted in ascending order.

    Only states on the latest word's path are mutable. When the next word diverges, each state off
    its path is frozen: its common output prefix moves to the incoming arc, and it is deduplicated.
    """
    state_registry: dict[tuple[Arc, ...], int] = {(): FINAL_STATE}
    path: list[list[Arc]] = [[]]

    def freeze_suffix(word: bytes, depth: int) -> None:
        while len(path) > depth + 1:
            arcs = sorted(path.pop())
            output_prefix = commonprefix([ids for _, ids, _ in arcs])
            state = tuple(
                (label, ids[len(output_prefix) :], target)
                for label, ids, target in arcs
            )
            state_id = state_registry.setdefault(state, len(state_registry))
            path[-1].append((word[len(path) - 1], output_prefix, state_id))

    prev_word = b""
    for word, ids in entries:
        freeze_suffix(prev_word, len(commonprefix([prev_word, word])))
        path += [[] for _ in range(len(word) + 1 - len(path))]
        path[-1].append((END_OF_WORD, ids, FINAL_STATE))
        prev_word = word
    freeze_suffix(prev_word, 0)
    return _flatten_states([*state_registry, tuple(sorted(path[0]))])


def _flatten_states(states: list[tuple[Arc, ...]]) -> Transducer:
    arcs = [arc for state in states for arc in state]
    sources = np.repeat(np.arange(len(states)), [len(state) for state in states])
    cells, bits = np.divmod(
        np.array([arc[0] for arc in arcs], CELL_DTYPE), LABELS_PER_CELL
    )
    labels = np.zeros(len(states) * CELLS_PER_STATE, CELL_DTYPE)
    np.bitwise_or.at(labels, sources * CELLS_PER_STATE + cells, np.uint32(1) << bits)
    return Transducer(
        labels,
        lengths_to_offsets(np.bitwise_count(labels))[:-1].astype(CELL_DTYPE),
        np.array([target for _, _, target in arcs], CELL_DTYPE),
        lengths_to_offsets(
            np.array([len(ids) for _, ids, _ in arcs], CELL_DTYPE)
        ).astype(CELL_DTYPE),
        np.array([token for _, ids, _ in arcs for token in ids], CELL_DTYPE),
    )


class Vocabulary:
    """BPE tokens and merge rules that produce the same ids as the ``tokenizers`` library.

    That library normalizes and pre-tokenizes words with characters outside ``LATIN_CHARS``, because
    the result depends on its own Unicode tables. All merging is done here. ``split_words`` splits
    texts into words that can be encoded independently.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._lossless = _keeps_white_space(spec)
        is_supported_kind = self._lossless or _drops_white_space(spec, tokenizer)
        if not is_supported_kind or not _has_plain_merges(spec):
            raise ValueError(
                "Only byte-level BPE that encodes each word on its own is supported"
            )
        if self._lossless:
            self.split_words = split_spaced_words
            pattern = BYTE_LEVEL_SPLIT_PATTERN
        else:
            self.split_words = split_words
            pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._normalizer = tokenizer.normalizer
        self._splitter = Split(Regex(pattern), "removed", invert=True)
        self._latin_splitter = regex.compile(f"({pattern})|\n")

        self._added = {
            token["content"]: [token["id"]] for token in spec["added_tokens"]
        }
        added_patterns = [
            regex.escape(token) for token in sorted(self._added, key=len)[::-1]
        ]
        self._added_splitter = regex.compile(
            f"({'|'.join(added_patterns) or NO_MATCH})"
        )
        self._unusual = "|".join([NON_LATIN_PATTERN, *added_patterns])

        model = spec["model"]
        token_to_id = spec["model"]["vocab"]
        tokens = list(map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())))
        self._tokens = pa.array(_tokens_to_bytes(tokens) if self._lossless else tokens)
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        rules = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        self._merges = Merges(*np.array(rules, np.int32).reshape(-1, 3).T)
        self._inner_symbols, self._last_symbols = (
            np.array(
                [token_to_id[char + suffix] for char in _build_byte_alphabet()],
                np.int32,
            )
            for suffix in ("", model["end_of_word_suffix"] or "")
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Apply the BPE merge rules to words from ``split_words`` and return their token ids."""
        needs_slow_path = self._lossless | np.asarray(
            pc.match_substring_regex(words, self._unusual)
        )
        latin_text = "\n".join(
            [*words.filter(~needs_slow_path).to_numpy(zero_copy_only=False), ""]
        )
        slow_path_pieces = [
            part
            for word in words.filter(needs_slow_path).to_pylist()
            for part in self._split(word)
        ]
        latin_ids = self._merge_pieces(self._latin_splitter.findall(latin_text.lower()))
        return interleave_by_mask(
            needs_slow_path, self._merge_pieces(slow_path_pieces), latin_ids
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode token ids to text, joining tokens with spaces if the tokenizer drops whitespace.

        Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        ids, offsets = from_list_array(id_lists)
        in_vocab = (ids >= 0) & (ids < len(self._tokens))
        tokens = to_list_array(
            self._tokens.take(ids[in_vocab]), lengths_to_offsets(in_vocab)[offsets]
        )
        if not self._lossless:
            return pc.binary_join(tokens, " ")
        contents = pc.binary_join(tokens, b"").to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in contents], pa.string()
        )

    def _split(self, word: str) -> Iterator[str]:
        for part in self._added_splitter.split(word):
            if part in self._added:
                yield part
            else:
                normalized = (
                    part if self._lossless else self._normalizer.normalize_str(part)
                )
                yield from (
                    piece for piece, _ in self._splitter.pre_tokenize_str(normalized)
                )
        yield WORD_BREAK

    def _merge_pieces(self, delimited_pieces: list[str]) -> pa.ListArray:
        """Return token ids per word from pre-tokenized pieces, with ``WORD_BREAK`` after each word."""
        pieces = pa.array(delimited_pieces, pa.string())
        is_piece = pc.not_equal(pieces, WORD_BREAK).to_numpy(zero_copy_only=False)
        pieces = pieces.filter(is_piece)
        is_added = np.asarray(
            pc.is_in(pieces, pa.array(list(self._added), pa.string()))
        )

        content, offsets = get_utf8_buffers(pieces.filter(~is_added))
        symbols = self._inner_symbols[content]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._last_symbols[content[last_indices]]
        merged_ids = to_list_array(*self._merges.apply(symbols, offsets))
        added_ids = pa.array(
            map(self._added.get, pieces.filter(is_added).to_pylist()), merged_ids.type
        )

        ids, offsets = from_list_array(
            interleave_by_mask(is_added, added_ids, merged_ids)
        )
        return to_list_array(
            ids, offsets[np.append(0, lengths_to_offsets(is_piece)[1:][~is_piece])]
        )


def interleave_by_mask(
    mask: np.ndarray, if_true: pa.Array, if_false: pa.Array
) -> pa.Array:
    """Interleave rows, taking from ``if_true`` where ``mask`` is set and ``if_false`` elsewhere."""
    indices = np.where(mask, mask.cumsum(), len(if_true) + (~mask).cumsum()) - 1
    return pa.concat_arrays([if_true, if_false]).take(indices)


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable, otherwise the next unused code point."""
    alphabet = set(ByteLevel.alphabet())
    unused_code_points = count(256)
    return [
        chr(byte if chr(byte) in alphabet else next(unused_code_points))
        for byte in range(256)
    ]


def _tokens_to_bytes(tokens: list[str]) -> list[bytes]:
    """Convert byte-level tokens to raw bytes. Added tokens outside the alphabet are UTF-8 encoded."""
    char_to_byte = {char: byte for byte, char in enumerate(_build_byte_alphabet())}
    return [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in tokens
    ]


def _has_plain_merges(spec: dict) -> bool:
    """Return whether a word's token ids are determined by the merge rules alone."""
    options = [
        token[name]
        for token in spec["added_tokens"]
        for name in UNSUPPORTED_TOKEN_OPTIONS
    ]
    options += [regex.search(r"\s", token["content"]) for token in spec["added_tokens"]]
    options += map(spec["model"].get, UNSUPPORTED_OPTIONS)
    return spec["model"]["type"] == "BPE" and not any(options)


def _keeps_white_space(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    decoder = spec["decoder"] or {}
    return (
        pre_tokenizer.get("type") == decoder.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not any([pre_tokenizer["add_prefix_space"], spec["normalizer"]])
        and not spec["model"].get("end_of_word_suffix")
    )


def _drops_white_space(spec: dict, tokenizer: Tokenizer) -> bool:
    steps = [
        step["type"] for step in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    ]
    return (
        steps == ["Split", "ByteLevel"]
        and [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str("a b")]
        == ["a", "b"]
        and tokenizer.normalizer is not None
        and tokenizer.normalizer.normalize_str(LATIN_CHARS) == LATIN_CHARS.lower()
        and not spec["decoder"]
    )


class Merges:
    """BPE merge rules in rank order: ``lefts[i]`` and ``rights[i]`` merge into ``results[i]``."""

    def __init__(self, lefts: np.ndarray, rights: np.ndarray, results: np.ndarray):
        pairs = lefts.astype(np.int64) << 32 | rights
        order = np.argsort(pairs)
        self._results, self._never = results, len(results)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, self._never)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's symbols and return the flat token ids and per-word offsets."""
        symbols = symbols.copy()
        lengths = np.diff(offsets)
        is_long = lengths > LONG_WORD_SYMBOLS
        self._merge_in_step(symbols, offsets[:-1][~is_long], lengths[~is_long])
        for word_idx in np.flatnonzero(is_long):
            self._merge_by_heap(symbols[offsets[word_idx] : offsets[word_idx + 1]])
        keep_mask = symbols != REMOVED_SYMBOL
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _rank(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        pairs = lefts.astype(np.int64) << 32 | rights
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._never
        )

    def _merge_in_step(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge words in place, applying one merge per unfinished word in each vectorized pass."""
        starts = starts[lengths > 1]
        lengths = lengths[lengths > 1]
        positions = ranges(starts, lengths)
        ranks = self._rank(symbols[positions], np.roll(symbols[positions], -1))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self._never
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best >> 32 < self._never
            merge_idx = best[has_merge] & 0xFFFFFFFF
            symbols[positions[merge_idx]] = merged = self._results[ranks[merge_idx]]
            symbols[positions[merge_idx + 1]] = REMOVED_SYMBOL
            ranks[merge_idx - 1] = self._rank(symbols[positions[merge_idx - 1]], merged)
            ranks[merge_idx] = self._rank(
                merged, symbols[positions.take(merge_idx + 2, mode="clip")]
            )

            keep_mask = has_merge[offsets_to_row_indices(offsets)]
            keep_mask[merge_idx + 1] = False
            positions = positions[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[has_merge] - 1

    def _merge_by_heap(self, word: np.ndarray) -> None:
        """Merge one word of any length in place in ``O(n log n)``, using a heap and a linked list."""
        next_pos = list(range(1, len(word) + 1))
        prev_pos = list(range(-1, len(word)))
        ranks = [*self._rank(word[:-1], word[1:]).tolist(), self._never]
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank < self._never
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            removed_pos = next_pos[pos]
            word[pos], word[removed_pos] = self._results[rank], REMOVED_SYMBOL
            ranks[pos] = ranks[removed_pos] = self._never
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < len(word):
                    ranks[left] = int(self._rank(word[left], word[next_pos[left]]))
                    if ranks[left] < self._never:
                        heapq.heappush(heap, (ranks[left], left))
