"""Encode texts with both a byte-level BPE tokenizer (A) and a SentencePiece BPE model (B).

Neither tokenizer merges a single space between two words with the preceding word. Texts are
therefore split before such spaces, and only words missing from the task's cache are tokenized. If
splitting could change a tokenizer's ids, each text is encoded whole instead.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from chunkwell.llm.texts import (
    to_list_array,
    lengths_to_offsets,
    row_sums,
    get_utf8_buffers,
)

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
SPACE = ord(" ")
SPACE_MARK = "▁"
# Bytes that map to themselves in a byte-level vocabulary; the rest map to code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 lead bytes of control characters and of all Unicode whitespace.
WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
WORDS_PER_CALL = 64
MAX_CACHE_BYTES = 24 << 20
TOKEN_IDS_TYPE = pa.list_(pa.int32())
# A word, its token ids from each tokenizer, and whether both round-trip to the word's bytes.
CACHE_ENTRY_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "a": TOKEN_IDS_TYPE,
        "b": TOKEN_IDS_TYPE,
        "is_spelled": pa.bool_(),
    }
)


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of both tokenizer files, held in memory so executors do not need the files."""

    byte_level: str
    pieces: bytes

    @classmethod
    def from_files(
        cls, byte_level_path: str | os.PathLike, sentencepiece_path: str | os.PathLike
    ) -> TokenizerPair:
        return cls(
            Path(byte_level_path).read_text("utf-8"),
            Path(sentencepiece_path).read_bytes(),
        )

    @classmethod
    def from_folder(cls, folder: str | os.PathLike | None = None) -> TokenizerPair:
        """Load the standard tokenizer files from ``folder`` (default: ``$TOKENIZER_DIR``)."""
        folder = Path(folder or os.environ["TOKENIZER_DIR"])
        return cls.from_files(folder / BYTE_LEVEL_FILE, folder / SENTENCEPIECE_FILE)

    def open(self) -> PairEncoder:
        return PairEncoder(self)


class PairEncoder:
    """Encodes texts with both tokenizers, treating special-token strings as plain text.

    Attributes:
        widths: For each tokenizer, the byte length of each token, indexed by token id.
        id_type: The smallest dtype that holds the token ids of both tokenizers.
    """

    def __init__(self, files: TokenizerPair):
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_str(files.byte_level)
        if not isinstance(self._a.decoder, decoders.ByteLevel):
            raise ValueError("Tokenizer A must be a byte-level one")
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_proto=files.pieces)
        vocab_a = _byte_level_vocab_bytes(self._a)
        vocab_b = _sentencepiece_vocab_bytes(self._b)
        self._spellings = [pa.array(vocab, pa.binary()) for vocab in (vocab_a, vocab_b)]
        self.widths = tuple(
            pc.binary_length(vocab).cast(pa.int64()) for vocab in self._spellings
        )
        self.id_type = np.min_scalar_type(max(len(vocab_a), len(vocab_b)) - 1)
        self._goes_by_words = (
            getattr(self._a.pre_tokenizer, "use_regex", False)
            and self._a.normalizer is None
            and not any(b" " in piece.lstrip(b" ") for piece in vocab_b)
        )
        self._remembered = CACHE_ENTRY_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Encode each text with a leading space and return the token ids from each tokenizer.

        A text gets no ids if it is empty or if either tokenizer fails to round-trip its bytes.
        """
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
        )
        words, text_offsets = self._cut(prefixed)
        entries, word_ids = self._look_up(words.dictionary), words.indices.to_numpy()
        is_valid = (
            row_sums(~entries["is_spelled"].to_numpy()[word_ids], text_offsets) == 0
        )
        counts = np.diff(text_offsets)
        word_ids, text_offsets = word_ids[
            np.repeat(is_valid, counts)
        ], lengths_to_offsets(counts * is_valid)
        token_ids = (entries[column].combine_chunks().take(word_ids) for column in "ab")
        return [
            to_list_array(ids.flatten(), ids.offsets.to_numpy()[text_offsets])
            for ids in token_ids
        ]

    def _cut(self, prefixed: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into space-prefixed words; return the words and per-text word offsets."""
        content, offsets = get_utf8_buffers(prefixed)
        is_word_start = np.zeros(len(content) + 1, bool)
        if self._goes_by_words:
            is_space = content == SPACE
            is_word_start[1:-2] = (
                is_space[1:-1]
                & ~is_space[:-2]
                & ~WHITESPACE_LEAD_BYTE_MASK[content[2:]]
            )
        is_word_start[offsets] = True
        starts = np.flatnonzero(is_word_start)
        words = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(content)
        )
        return words.cast(pa.string()).dictionary_encode(), np.searchsorted(
            starts, offsets
        )

    def _look_up(self, words: pa.Array) -> pa.Table:
        """Return a cache entry for each distinct word, in order, encoding only cache misses."""
        hits = self._remembered.filter(pc.is_in(self._remembered["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        encode = (
            self._encode_in_runs
            if self._goes_by_words and len(misses)
            else self._encode_each
        )
        entries = encode(misses)
        if self._remembered.nbytes + entries.nbytes <= MAX_CACHE_BYTES:
            self._remembered = pa.concat_tables([self._remembered, entries])
        entries = pa.concat_tables([hits, entries])
        return entries.take(pc.index_in(words, entries["word"]))

    def _encode_in_runs(self, words: pa.Array) -> pa.Table:
        """Encode words in batches, returning the same rows as ``_encode_each`` in arbitrary order.

        Per-call overhead exceeds the per-word cost, so words whose boundaries survive concatenation
        are encoded together, and their tokens are assigned back by byte offset. The remaining
        words, and those in a batch that fails to round-trip, are encoded individually.
        """
        content, offsets = get_utf8_buffers(words)
        second_bytes, last_bytes = content.take(offsets + [[1], [-1]], mode="clip")
        can_batch = ~WHITESPACE_LEAD_BYTE_MASK[second_bytes[:-1]] & (
            last_bytes[1:] != SPACE
        )
        bounds = np.append(
            np.arange(0, can_batch.sum(), WORDS_PER_CALL), can_batch.sum()
        )
        batches = self._encode_each(
            pc.binary_join(to_list_array(words.filter(can_batch), bounds), "")
        )
        can_batch[can_batch] = np.repeat(
            batches["is_spelled"].to_numpy(), np.diff(bounds)
        )

        word_ends = lengths_to_offsets(np.diff(offsets)[can_batch])
        id_columns = []
        for column, token_lengths in zip("ab", self.widths):
            ids = (
                batches[column].filter(batches["is_spelled"]).combine_chunks().flatten()
            )
            token_ends = lengths_to_offsets(token_lengths.take(ids).to_numpy())
            id_columns.append(
                to_list_array(ids, np.searchsorted(token_ends, word_ends))
            )
        entries = pa.table(
            [words.filter(can_batch), *id_columns, can_batch[can_batch]],
            schema=CACHE_ENTRY_SCHEMA,
        )
        return pa.concat_tables([entries, self._encode_each(words.filter(~can_batch))])

    def _encode_each(self, prefixed: pa.Array) -> pa.Table:
        """Encode each space-prefixed string individually into a ``CACHE_ENTRY_SCHEMA`` row."""
        strings = prefixed.to_pylist()
        ids_a = [
            self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in strings
        ]
        ids_b = [self._b.encode(text[1:]) for text in strings]
        id_columns = [pa.array(ids, TOKEN_IDS_TYPE) for ids in (ids_a, ids_b)]
        is_lossless = np.ones(len(prefixed), bool)
        for ids, vocab in zip(id_columns, self._spellings):
            decoded = pc.binary_join(
                to_list_array(vocab.take(ids.values), ids.offsets), b""
            )
            is_lossless &= np.asarray(pc.equal(decoded, prefixed.cast(pa.binary())))
        return pa.table([prefixed, *id_columns, is_lossless], schema=CACHE_ENTRY_SCHEMA)


def _byte_level_vocab_bytes(tokenizer: Tokenizer) -> list[bytes]:
    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    byte_decoder = dict(
        chain(zip(PRINTABLE_BYTES, PRINTABLE_BYTES), zip(count(0x100), non_printable))
    )
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [
        (token or "").translate(byte_decoder).encode("latin-1", "replace")
        for token in tokens
    ]


def _sentencepiece_vocab_bytes(model: SentencePieceProcessor) -> list[bytes]:
    ids = list(range(len(model)))
    return [
        (
            bytes.fromhex(piece[3:-1])
            if is_byte
            else piece.replace(SPACE_MARK, " ").encode()
        )
        for piece, is_byte in zip(model.id_to_piece(ids), model.is_byte(ids))
    ]
