"""License notice detection using n-gram diagonal voting.

Texts are tokenized into runs of letters, digits and non-ASCII characters, with ASCII letters
lowercased, so comment markers and line breaks do not affect matching.

1. Hash every word n-gram of every text and join the hashes to an index of template positions.
   Each hit votes for a diagonal: its position in the text minus its position in the template.
2. Merge neighbouring diagonals into bands. An exact match puts all its votes on one diagonal,
   while word insertions and deletions shift later votes to a neighbouring one.
3. Align the words of each band that meets the vote threshold with the template to get the exact
   span and its edit distance.

One edit affects at most n of a template's n-grams (Ukkonen, 1992). The vote threshold is derived
from this bound, so there are no false negatives relative to aligning every template with every
full text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    lag,
    lit,
    make_valid_utf8,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from chunkwell.llm.license_templates import STANDARD_TEMPLATES, Template
from chunkwell.llm.texts import (
    to_list_array,
    map_texts,
    ranges,
    splitmix64,
    iter_text_slices,
    get_utf8_buffers,
)
from chunkwell.session import new_scratch_path

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
IS_WORD_BYTE = np.array([bool(WORD_PATTERN.match(chr(byte))) for byte in range(256)])
# Broadcast size limits. Template index rows and band rows each hold a few fixed-width numbers.
MAX_TEMPLATE_WORDS = 1 << 19
MAX_BROADCAST_BANDS = 1 << 19
ROLLING_HASH_BASE = np.uint64(0x100000001B3)

MATCH_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "is_phrase": pa.bool_(),
        "similarity": pa.float64(),
    }
)
SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "licenses": pa.list_(MATCH_TYPE)})


class Pattern(NamedTuple):
    """A tokenized template with its n-gram size (``width``) and maximum edit distance (``edits``)."""

    template: Template
    words: list[str]
    width: int
    edits: int

    @property
    def least_votes(self) -> int:
        return len(self.words) - self.width + 1 - self.width * self.edits


@dataclass(frozen=True)
class Catalogue:
    """License templates and their matching thresholds.

    A span's similarity is one minus the ratio of word edits to template length. A notice must reach
    ``least_similarity``, and edits are capped so at least one n-gram of ``gram_words`` stays intact.
    """

    templates: Sequence[Template] = STANDARD_TEMPLATES
    gram_words: int = 3
    least_similarity: float = 0.8

    def __post_init__(self) -> None:
        if self.gram_words < 1 or not 0 < self.least_similarity <= 1:
            raise ValueError(
                "Grams must have words, and the similarity must be in (0, 1]"
            )
        lengths = [len(split_words(template.text)) for template in self.templates]
        if not min(lengths, default=0) or sum(lengths) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Need templates with words, at most {MAX_TEMPLATE_WORDS:,} in all"
            )

    @cached_property
    def patterns(self) -> list[Pattern]:
        patterns = []
        for template in self.templates:
            words = split_words(template.text)
            width = min(self.gram_words, len(words))
            edit_budget = int(round((1 - self.least_similarity) * len(words), 9))
            max_edits = (
                0 if template.is_phrase else min(edit_budget, len(words) // width - 1)
            )
            patterns.append(Pattern(template, words, width, max_edits))
        return patterns

    @property
    def widths(self) -> list[int]:
        return sorted({pattern.width for pattern in self.patterns})


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license name mentions, matched labels and highest similarity."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    all_matches = col("licenses")
    phrase_matches = F.filter(all_matches, lambda match: match["is_phrase"])

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return find_licenses(docs).select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches["first_word"]).alias("first_word"),
        array_max(phrase_matches["first_word"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        coalesce(array_max(all_matches["similarity"]), lit(0.0)).alias("score"),
    )


def find_licenses(docs: DataFrame, catalogue: Catalogue | None = None) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of ``MATCH_TYPE`` structs ordered by position.

    Spans are zero-based and end-exclusive, in both words and code points. Every occurrence of a
    phrase is returned. When notices overlap, the one with the highest score (template length minus
    twice the edit distance) is kept. Ties are broken by span position, then by template order.

    Null and empty texts have no words or matches, and long texts are never truncated. Rows with a
    null or duplicate ``doc_id`` are all returned, each with the matches for its own text. Other
    columns are preserved. Empty input produces an empty DataFrame.

    Candidate generation shuffles only votes. Texts are read again for verification, and are
    shuffled only if there are more than ``MAX_BROADCAST_BANDS`` bands.
    """
    spark, catalogue = docs.sparkSession, catalogue or Catalogue()
    join_key = struct("doc_id", xxhash64("text").alias("content")).alias("key")
    bands_df = merge_diagonals(count_votes(docs.select(join_key, "text"), catalogue))
    scratch_path = new_scratch_path(spark, "license-bands")
    bands_df.write.parquet(scratch_path)
    bands_df = spark.read.schema(bands_df.schema).parquet(scratch_path)

    band = struct("template", "low", "high")
    candidates_df = bands_df.groupBy("key").agg(collect_list(band).alias("bands"))
    candidates_df = candidates_df.hint(
        "broadcast" if bands_df.count() <= MAX_BROADCAST_BANDS else "merge"
    )

    @arrow_udf(from_arrow_type(SCAN_RESULT_TYPE))
    def verify_candidates(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, bands in batches:
            for text_slice in iter_text_slices(texts):
                yield _build_scan_results(
                    text_slice, bands[: len(text_slice)], catalogue.patterns
                )
                bands = bands[len(text_slice) :]

    text = make_valid_utf8(coalesce("row.text", lit("")))
    passthrough_columns = (
        name for name in docs.columns if name.lower() not in SCAN_RESULT_TYPE.names
    )
    return (
        docs.select(struct("*").alias("row"), join_key)
        .join(candidates_df, "key", "left")
        .withColumn("findings", verify_candidates.asNondeterministic()(text, "bands"))
        .select(
            *(col("row")[name].alias(name) for name in passthrough_columns),
            "findings.*",
        )
    )


def count_votes(texts: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Count matching n-grams (``votes``) per ``key``, ``template`` and ``diagonal``."""
    widths = catalogue.widths
    index_rows = [
        (ngram_hash, template_id, position, pattern.edits, pattern.least_votes)
        for template_id, pattern in enumerate(catalogue.patterns)
        for position, ngram_hash in enumerate(_hash_template_ngrams(pattern))
    ]
    ngram_index = pa.table(
        list(zip(*index_rows)), ["gram", "template", "place", "edits", "least_votes"]
    )
    ngram_hashes = map_texts(partial(gram_hashes, widths=widths), "array<long>")
    return (
        texts.select("key", ngram_hashes.alias("grams"))
        .select("key", posexplode("grams").alias("slot", "gram"))
        .join(broadcast(texts.sparkSession.createDataFrame(ngram_index)), "gram")
        .withColumn("diagonal", floor(col("slot") / len(widths)) - col("place"))
        .groupBy("key", "template", "edits", "least_votes", "diagonal")
        .agg(count("*").alias("votes"))
    )


def merge_diagonals(votes_df: DataFrame) -> DataFrame:
    """Return the ``low`` and ``high`` diagonals of each band that meets the vote threshold.

    A new band starts when the gap between consecutive diagonals exceeds the maximum edit distance.
    """
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window) > col("edits")
    return (
        votes_df.withColumn("is_apart", is_new_band)
        .withColumn("band", count_if("is_apart").over(window))
        .groupBy("key", "template", "least_votes", "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("diagonal").alias("low"),
            F.max("diagonal").alias("high"),
        )
        .where(col("votes") >= col("least_votes"))
        .select("key", "template", "low", "high")
    )


def split_words(text: str) -> list[str]:
    return WORD_PATTERN.findall(_ascii_lower(text))


def gram_hashes(texts: pa.Array, widths: Sequence[int]) -> pa.ListArray:
    """Hash the n-grams starting at each word of each text, one for each size in ``widths``.

    ``widths`` must be in ascending order. N-grams that extend past the end of a text hash to 0.
    """
    content, starts, ends, offsets = _find_word_spans(texts)
    lengths = ends - starts
    byte_positions = ranges(0, lengths)
    byte_hashes = splitmix64(byte_positions << 8 | content[IS_WORD_BYTE[content]])
    word_hashes = splitmix64(
        np.add.reduceat(byte_hashes, np.flatnonzero(byte_positions == 0))
    )

    remaining_words = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(word_hashes)
    )
    rolling_hashes = np.zeros_like(word_hashes)
    columns = []
    for width in range(1, widths[-1] + 1):
        rolling_hashes = rolling_hashes * ROLLING_HASH_BASE + np.roll(
            word_hashes, 1 - width
        )
        if width in widths:
            columns.append(
                np.where(remaining_words >= width, rolling_hashes.view(np.int64), 0)
            )
    return to_list_array(np.column_stack(columns).ravel(), offsets * len(widths))


def _hash_template_ngrams(pattern: Pattern) -> list[int]:
    ngram_hashes = gram_hashes(pa.array([pattern.template.text]), [pattern.width])[
        0
    ].as_py()
    return ngram_hashes[: len(ngram_hashes) - pattern.width + 1]


def _find_word_spans(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased bytes, word start and end offsets, and each text's first word index."""
    content, offsets = get_utf8_buffers(pc.ascii_lower(texts))
    in_word = IS_WORD_BYTE[content]
    is_boundary = np.diff(in_word, prepend=False, append=False)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return content, starts, ends, np.searchsorted(starts, offsets)


def _ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def _build_scan_results(
    texts: pa.Array, bands: pa.Array, patterns: list[Pattern]
) -> pa.StructArray:
    """Return a ``SCAN_RESULT_TYPE`` struct per text. Only candidates are converted to Python strings."""
    matches: list[list[tuple]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(bands.is_valid()).tolist():
        matches[row] = verify_bands(texts[row].as_py(), bands[row].as_py(), patterns)
    *_, word_offsets = _find_word_spans(texts)
    columns = [np.diff(word_offsets), pa.array(matches, pa.list_(MATCH_TYPE))]
    return pa.StructArray.from_arrays(columns, SCAN_RESULT_TYPE.names)


def verify_bands(text: str, bands: list[dict], patterns: list[Pattern]) -> list[tuple]:
    """Verify a text's candidate bands by alignment and return matches as ``MATCH_TYPE`` tuples."""
    tokens = list(WORD_PATTERN.finditer(_ascii_lower(text)))
    spans = set()
    for band in bands:
        _, template_words, _, max_edits = patterns[band["template"]]
        offset = max(band["low"] - max_edits, 0)
        words = [
            token[0]
            for token in tokens[offset : band["high"] + len(template_words) + max_edits]
        ]
        for start, end, edits in find_approximate_matches(
            template_words, words, max_edits
        ):
            spans.add(
                (
                    2 * edits - len(template_words),
                    offset + start,
                    offset + end,
                    band["template"],
                    edits,
                )
            )

    matches = []
    is_covered = np.zeros(len(tokens), bool)
    for _, start, end, template_id, edits in sorted(spans):
        template, template_words, *_ = patterns[template_id]
        if not template.is_phrase:
            if is_covered[start:end].any():
                continue
            is_covered[start:end] = True
        span = start, end, tokens[start].start(), tokens[end - 1].end()
        matches.append(
            (*span, template.label, template.is_phrase, 1 - edits / len(template_words))
        )
    return sorted(matches)


def find_approximate_matches(
    wanted: list[str], words: list[str], max_edits: int
) -> Iterator[tuple[int, ...]]:
    """Return ``(start, end, edits)`` for the best match within ``max_edits`` at each end position.

    Uses Sellers' dynamic programming algorithm, one row at a time. Each cell encodes
    ``edits * edit_cost + start``, so ties in edit distance resolve to the longest span.
    """
    vocab = {word: word_id for word_id, word in enumerate(wanted)}
    word_ids = np.array([vocab.get(word, -1) for word in words], np.int64)
    edit_cost = len(words) + 1
    row = np.arange(edit_cost)
    insertion_costs = row * edit_cost
    for word in wanted:
        substitution_costs = row[:-1] + edit_cost * (word_ids != vocab[word])
        row = row + edit_cost
        np.minimum(row[1:], substitution_costs, out=row[1:])
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    edits, starts = np.divmod(row, edit_cost)
    ends = np.flatnonzero(edits <= max_edits)
    return zip(starts[ends].tolist(), ends.tolist(), edits[ends].tolist())


# DuckDB reference query for ``license_findings``, used in tests. It omits ``labels`` and ``score``
# because they depend on notice matching.
NAMED_LICENSES_SQL = r"""
WITH worded AS (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT row_id, place - 1 AS place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER onwards = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER onwards = 'public'
            AND lead(word, 2) OVER onwards = 'license' THEN 'gpl' END AS label
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW onwards AS (PARTITION BY row_id ORDER BY place)
), named AS (
    SELECT row_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM places WHERE label IS NOT NULL GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
    coalesce(base_labels, '') AS base_labels
FROM worded LEFT JOIN named USING (row_id)
"""
