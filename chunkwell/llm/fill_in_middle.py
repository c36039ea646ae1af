"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022).

Each text is split into a prefix, middle and suffix, each preceded by a sentinel token. The middle
is moved to the end so that a left-to-right model learns infilling. The two split points are sampled
as unit indices, and an indexable skip list (Pugh, 1990) converts them to code point offsets.
Built-in Spark string functions apply and reverse the reordering.

All random values are derived from the seed and ``doc_id``, so results are deterministic across
reruns and duplicate rows, and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product
from typing import Literal, NamedTuple, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    left,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substr,
    substring,
    substring_index,
    when,
)

from chunkwell.llm.texts import iter_text_slices, get_utf8_buffers

Unit = Literal["code_point", "word", "line"]

# On average, one in this many skip list nodes is promoted to the next level.
PROMOTION_FACTOR = 8
WHITESPACE = list(b" \t\n\x0b\x0c\r")
SPLIT_SCHEMA = "n long, prefix_chars long, middle_chars long"


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for splitting and reordering texts.

    Texts are split only at ``unit`` boundaries; words and lines include their trailing whitespace.
    ``percent`` is the percentage of texts to transform, and ``suffix_first_percent`` of those use
    suffix-first order. ``sentinels`` holds the prefix, suffix and middle tokens, in that order.
    """

    unit: Unit = "code_point"
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if self.unit not in get_args(Unit):
            raise ValueError(
                f"The unit must be one of {get_args(Unit)}, not {self.unit!r}"
            )
        has_substring = any(a in b for a, b in permutations(self.sentinels, 2))
        has_overlap = any(
            b.startswith(a[start:])
            for a, b in product(self.sentinels, repeat=2)
            for start in range(1, len(a))
        )
        if has_substring or has_overlap:
            raise ValueError(
                "Sentinels that can overlap would make the output ambiguous"
            )


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's FIM format, split lengths, and output and restored text hashes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return apply_fill_in_middle(docs).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(), 256).alias("restored_sha256"),
    )


def apply_fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add ``n`` (unit count), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` columns.

    ``form`` is the segment order, ``psm`` or ``spm``. It is ``plain``, with null lengths and the
    text unchanged, if the row is not sampled, the text is null, empty or contains a sentinel, or
    ``doc_id`` is null. Equal split points produce an empty middle. Texts are never truncated, and
    invalid UTF-8 bytes are replaced with U+FFFD. Input columns are preserved unless their names
    collide with the new columns. Empty input produces an empty DataFrame.
    """
    text = make_valid_utf8(coalesce("row.text", lit("")))
    digest = sha2(concat(lit(f"{config.seed}:"), col("row.doc_id").cast("string")), 256)
    split_hash_a, split_hash_b, sample_hash, order_hash = (
        conv(substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    )
    should_transform = (text != "") & (sample_hash % 100 < config.percent)
    for sentinel in config.sentinels:
        should_transform &= ~text.contains(sentinel)
    sampled_form = when(
        order_hash % 100 < config.suffix_first_percent, "spm"
    ).otherwise("psm")

    @arrow_udf(SPLIT_SCHEMA)
    def compute_splits(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, *hash_columns in batches:
            split_hashes = np.column_stack(
                [column.fill_null(0).to_numpy() for column in hash_columns]
            )
            for text_slice in iter_text_slices(texts):
                yield find_split_points(
                    text_slice, split_hashes[: len(text_slice)], config.unit
                )
                split_hashes = split_hashes[len(text_slice) :]

    prefix_chars = col("cut.prefix_chars")
    middle_chars = col("cut.middle_chars")
    prefix_token, suffix_token, middle_token = map(lit, config.sentinels)
    prefix = concat(prefix_token, left(text, prefix_chars))
    middle = concat(middle_token, substr(text, prefix_chars + 1, middle_chars))
    suffix = concat(suffix_token, substr(text, prefix_chars + middle_chars + 1))
    form = col("form")
    new_columns = {
        "n": col("cut.n"),
        "form": form,
        "prefix_chars": when(form != "plain", prefix_chars),
        "middle_chars": when(form != "plain", middle_chars),
        "output": when(form == "psm", concat(prefix, suffix, middle))
        .when(form == "spm", concat(suffix, prefix, middle))
        .otherwise(text),
    }
    passthrough_columns = (
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_columns
    )
    return (
        docs.select(struct("*").alias("row"))
        .withColumn("cut", compute_splits(text, split_hash_a, split_hash_b))
        .withColumn("form", when(should_transform, sampled_form).otherwise("plain"))
        .select(
            *passthrough_columns,
            *(column.alias(name) for name, column in new_columns.items()),
        )
    )


def restore_text(config: InfillingConfig = InfillingConfig()) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` columns."""
    output, form = col("output"), col("form")
    prefix, suffix, middle = config.sentinels

    def extract(start_token: str, end_token: str | None = None) -> Column:
        head = substring_index(output, end_token, 1) if end_token else output
        return substring_index(head, start_token, -1)

    return (
        when(
            form == "psm",
            concat(extract(prefix, suffix), extract(middle), extract(suffix, middle)),
        )
        .when(
            form == "spm",
            concat(extract(prefix, middle), extract(middle), extract(suffix, prefix)),
        )
        .otherwise(output)
    )


def find_split_points(
    texts: pa.Array, split_hashes: np.ndarray, unit: Unit
) -> pa.StructArray:
    """Return a ``SPLIT_SCHEMA`` struct for each text.

    A text with ``n`` units is split at the unit indices given by its two ``split_hashes`` modulo
    ``n + 1``. A single skip list indexes the concatenated units of all texts.
    """
    content, offsets = get_utf8_buffers(texts)
    code_point_offsets = np.flatnonzero(content & 0xC0 != 0x80)
    text_starts = np.searchsorted(code_point_offsets, offsets)
    is_unit_start = np.append(_unit_start_mask(content[code_point_offsets], unit), True)
    is_unit_start[text_starts] = True
    unit_starts = np.flatnonzero(is_unit_start)

    first_units = np.searchsorted(unit_starts, text_starts)
    unit_counts = np.diff(first_units)
    low, high = np.sort(split_hashes % (unit_counts[:, None] + 1), axis=1).T
    skip_list = SkipList(np.diff(unit_starts))
    ranks = np.concatenate(
        [first_units[:-1], first_units[:-1] + low, first_units[:-1] + high]
    )
    start, prefix_end, middle_end = skip_list.points_before(ranks).reshape(3, -1)
    return pa.StructArray.from_arrays(
        [unit_counts, prefix_end - start, middle_end - prefix_end],
        ["n", "prefix_chars", "middle_chars"],
    )


def _unit_start_mask(lead_bytes: np.ndarray, unit: Unit) -> np.ndarray:
    """Return a mask of the code points that start a unit, given their UTF-8 lead bytes."""
    if unit == "line":
        return np.roll(lead_bytes == ord("\n"), 1)
    if unit == "word":
        is_space = np.isin(lead_bytes, WHITESPACE)
        return np.roll(is_space, 1) & ~is_space
    return np.ones(len(lead_bytes), bool)


class SkipListLevel(NamedTuple):
    """Each node's link width in units and code points, and its index in the level below."""

    units: np.ndarray
    points: np.ndarray
    below: np.ndarray | None


class SkipList:
    """An array-backed indexable skip list over units of the given widths.

    The bottom level has one node per unit plus an end node. Nodes are promoted at random, and
    the head node appears in every level.
    """

    def __init__(self, widths: np.ndarray):
        rng = np.random.default_rng(0)
        self.lanes = [
            SkipListLevel(
                np.ones(len(widths) + 1, np.int64), np.append(widths, 0), None
            )
        ]
        while len((top := self.lanes[-1]).units) > PROMOTION_FACTOR:
            is_promoted = (
                rng.integers(PROMOTION_FACTOR, size=len(top.units), dtype=np.uint8) == 0
            )
            is_promoted[0] = True
            promoted_indices = np.flatnonzero(is_promoted)
            units, code_points = (
                np.add.reduceat(width, promoted_indices)
                for width in (top.units, top.points)
            )
            self.lanes.append(SkipListLevel(units, code_points, promoted_indices))

    def points_before(self, ranks: np.ndarray) -> np.ndarray:
        """Return the code point offset of each unit index in ``ranks``, in one vectorized search.

        Each search advances until the next link would pass its target, then descends one level.
        """
        remaining = ranks.astype(np.int64)
        nodes = np.zeros_like(remaining)
        offsets = np.zeros_like(remaining)
        for level in reversed(self.lanes):
            active = np.arange(len(remaining))
            while len(
                active := active[level.units[nodes[active]] <= remaining[active]]
            ):
                remaining[active] -= level.units[nodes[active]]
                offsets[active] += level.points[nodes[active]]
                nodes[active] += 1
            if level.below is not None:
                nodes = level.below[nodes]
        return offsets


# DuckDB reference query for ``infilling_round_trip``, used in tests.
INFILLING_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
        [('0x' || substr(sha256('1:' || doc_id), nth, 8))::BIGINT FOR nth IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        '<P>' || substr(whole, 1, low) AS prefix,
        '<M>' || substr(whole, low + 1, high - low) AS middle,
        '<S>' || substr(whole, high + 1) AS suffix,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR doc_id IS NULL OR h[3] % 100 >= 90
            THEN 'plain' WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, low) AS prefix_chars,
    if(form = 'plain', NULL, high - low) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle
        WHEN 'spm' THEN suffix || prefix || middle ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""
