"""Working on whole texts inside tasks, a bounded slice of them at a time.

Words, lines and tokens are ragged data: flat values, with offsets that mark where each row begins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    result: str,
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Column:
    """``function`` of the ``text`` column, applied to one bounded slice of texts at a time.

    It sees a null text as empty, and bytes that are not UTF-8 as U+FFFD. It is declared
    non-deterministic only so that a filter on its result does not run it twice.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(function, iter_text_slices(texts, max_bytes, max_rows))
        # Workers are reused, and would carry this task's peak of memory into all later jobs.
        pa.default_memory_pool().release_unused()

    text = make_valid_utf8(coalesce("text", lit("")))
    return arrow_udf(apply, result).asNondeterministic()(text)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[pa.Array]:
    """Runs of whole texts that bound a task's working memory. A longer text is a run of its own."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        fitting = (
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1 - start
        )
        rows = min(max(int(fitting), 1), max_rows)
        yield texts.slice(start, rows)
        start += rows


class TokenizedTexts(NamedTuple):
    """The words of some texts: text ``i`` is ``vocabulary[ids[offsets[i] : offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Cut texts at ASCII white space. Equal words get equal ids, so later steps see each once."""
    parts = pc.ascii_split_whitespace(texts)
    pieces = parts.flatten()
    is_word = pc.binary_length(pieces).to_numpy() > 0
    words = (pieces if is_word.all() else pieces.filter(is_word)).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row of the given length begins, followed by the total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length - 1``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row of integers or booleans; 0 for an empty row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The flat values and the offsets of lists without nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def get_utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings, not copied, and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, content = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection on 64 bits whose outputs look independent."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))
