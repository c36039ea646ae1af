"""Personal data (PII) detection using regexes and a semi-Markov conditional random field (CRF).

Regexes with validators detect the standard formats of four entity types. The model covers the
rest: obfuscated emails, IPv6, national phone numbers, card numbers adjacent to another number, bank
accounts, national IDs, birth dates, street addresses, names, and secrets.

Every segment of every line is scored, with no prefiltering: see :mod:`chunkwell.llm.segments` for
the features and :mod:`chunkwell.llm.segment_crf` for the model.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from functools import cache, partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    greatest,
    lit,
    make_valid_utf8,
    sha2,
    size,
    struct,
    substr,
    substring,
    transform,
)

from chunkwell.llm.personal_data_examples import generate_synthetic_examples
from chunkwell.llm.personal_data_patterns import Span, find_base_spans
from chunkwell.llm.segment_crf import SegmentCrf, fit_segment_crf
from chunkwell.llm.texts import map_texts

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "iban",
    "national_id",
    "birth_date",
    "address",
    "person",
    "secret",
)

NUM_SYNTHETIC_EXAMPLES = 12_000
BYTES_PER_SLICE = 128 << 10
SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, base: boolean>>"
SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "base": pa.bool_()}
)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base (regex) span counts, their SHA-256 digest, and all its spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(docs).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def find_personal_data(docs: DataFrame, model: SegmentCrf | None = None) -> DataFrame:
    """Add a ``spans`` column of detected PII, sorted by start offset and then by ``KINDS`` order.

    Offsets are in code points, and the end is exclusive. All validated regex matches are included
    and flagged as ``base``; predicted spans are added unless they overlap a base span.

    Null or empty text has no spans, and long text is not truncated. Only ``text`` is read, so
    duplicate rows get identical results. Empty input returns an empty DataFrame.
    """
    find_spans = partial(spans_of_texts, model=model or standard_span_model())
    return docs.withColumn(
        "spans", map_texts(find_spans, SPANS_SCHEMA, BYTES_PER_SLICE)
    )


def redact_text() -> Column:
    """Return ``text`` with each of its ``spans`` replaced by a placeholder such as ``[email]``."""
    text = make_valid_utf8(coalesce("text", lit("")))

    def redact_span(acc: Column, span: Column) -> Column:
        prefix = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        parts = array_append(
            acc["parts"], format_string("%s[%s]", prefix, span["kind"])
        )
        return struct(
            parts.alias("parts"), greatest(acc["end"], span["end"]).alias("end")
        )

    def finish(acc: Column) -> Column:
        return concat(array_join(acc["parts"], ""), substr(text, acc["end"] + 1))

    initial = struct(array(lit("")).alias("parts"), lit(0).cast("long").alias("end"))
    return aggregate("spans", initial, redact_span, finish)


def fit_span_model(examples: Iterable[tuple[str, list[Span]]]) -> SegmentCrf:
    """Train a segment CRF on ``(text, spans)`` pairs. Each span's kind must be in ``KINDS``."""
    encoded_examples = [
        (text, [(start, end, KINDS.index(kind) + 1) for kind, start, end in spans])
        for text, spans in examples
    ]
    return fit_segment_crf(encoded_examples, len(KINDS))


@cache
def standard_span_model() -> SegmentCrf:
    """Train the default model deterministically on ``NUM_SYNTHETIC_EXAMPLES`` synthetic lines."""
    return fit_span_model(generate_synthetic_examples(NUM_SYNTHETIC_EXAMPLES))


def spans_of_texts(texts: pa.Array, model: SegmentCrf) -> pa.Array:
    """Return a list of ``SPAN_TYPE`` structs for each text.

    Lines are labelled independently, so the batch is concatenated and decoded in one call.
    """
    strings = texts.to_pylist()
    offsets = list(accumulate((len(text) + 1 for text in strings), initial=0))
    predicted: list[list[Span]] = [[] for _ in strings]
    for start, end, kind_id in model.decode("\n".join(strings)):
        row = bisect_right(offsets, start) - 1
        predicted[row].append(
            Span(KINDS[kind_id - 1], start - offsets[row], end - offsets[row])
        )
    return pa.array(
        list(map(_merge_spans, find_base_spans(texts), predicted)), pa.list_(SPAN_TYPE)
    )


def _merge_spans(
    base: list[Span], predicted: list[Span]
) -> list[tuple[str, int, int, bool]]:
    """Return all base spans plus the predicted spans that do not overlap any of them."""
    starts = sorted(span.start for span in base)
    ends = sorted(span.end for span in base)
    disjoint = (
        s
        for s in predicted
        if bisect_left(starts, s.end) == bisect_right(ends, s.start)
    )
    spans = [(*span, True) for span in base] + [(*span, False) for span in disjoint]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


# DuckDB reference query for ``personal_data_spans``, used in tests. The ``spans`` column is
# omitted because it depends on the model.
PATTERN_SPANS_SQL = r"""
WITH patterns (place, kind, pattern) AS (VALUES
    (1, 'email', '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'),
    (2, 'ip', '[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)'),
    (3, 'card', '[0-9]([\x20-]?[0-9])+'),
    (4, 'phone', '\+[0-9][\x20().0-9-]+[0-9]')
), pieces AS (
    SELECT doc_id, place, kind, regexp_extract_all(text, pattern) AS matches,
        regexp_split_to_array(text, pattern) AS gaps
    FROM documents, patterns
), found AS (
    SELECT doc_id, place, kind, matches[nth] AS matched,
        length(array_to_string(gaps[:nth] || matches[:nth], '')) AS stop,
        reverse(regexp_replace(matched, '[^0-9]', '', 'g')) AS digits
    FROM pieces, unnest(generate_series(1, len(matches))) AS numbers (nth)
), valid AS (
    SELECT *, stop - length(matched) AS start FROM found
    WHERE CASE kind
        WHEN 'ip' THEN list_max(string_split(matched, '.')::DOUBLE[]) <= 255
        WHEN 'phone' THEN length(digits) BETWEEN 10 AND 15
        WHEN 'card' THEN length(digits) BETWEEN 14 AND 19 AND list_sum([
            if(n % 2 = 1, digits[n]::INT, digits[n]::INT * 2 % 10 + digits[n]::INT // 5)
            FOR n IN generate_series(1, length(digits))]) % 10 = 0
        ELSE true END
), per_document AS (
    SELECT doc_id, list(kind) AS kinds,
        string_agg(concat_ws(':', kind, start, stop), ',' ORDER BY start, place) AS listed
    FROM valid GROUP BY doc_id
)
SELECT doc_id,
    coalesce(len([kind FOR kind IN kinds IF kind = 'email']), 0) AS n_email,
    coalesce(len([kind FOR kind IN kinds IF kind = 'ip']), 0) AS n_ip,
    coalesce(len([kind FOR kind IN kinds IF kind = 'card']), 0) AS n_card,
    coalesce(len([kind FOR kind IN kinds IF kind = 'phone']), 0) AS n_phone,
    sha256(coalesce(listed, '')) AS base_sha256
FROM documents LEFT JOIN per_document USING (doc_id)
"""
