"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0d]+")
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ein ung ber ü ä keit pf zu ach lich ß".split(),
    "ru": "на по ст ов ен ко ра ли то ни ть же".split(),
}
# Names that collide with the operators' intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key size count digest claim winner copies place group part shard slot lane way ways node "
    "taken offset stream epoch pieces fields found score kept spans n_words token_ids"
).split() + ["a.b c"]


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate random text with twelve words per sentence and three sentences per line."""
    rng, parts = random.Random(seed), []
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        parts.append(
            word
            + (".\n" if position % 36 == 0 else ". " if position % 12 == 0 else " ")
        )
    return "".join(parts).rstrip(". \n") + "."


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def documents(
    texts: Iterable[str | None], first_id: int = 0, **columns: object
) -> list[dict]:
    defaults = (
        dict.fromkeys(DOCUMENT_SCHEMA.names) | {"lang": "en", "source": "web"} | columns
    )
    return [
        defaults | {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_documents() -> list[dict]:
    """Return rows covering nulls in each column, blank and long texts, and duplicate rows and ids."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "x",
        "\xa0  \x1c\x00",
        "😀 é İ ΣΑΣ",
        "z" * 70_000,
    ]
    rows = documents(
        [
            *texts,
            generate_text(1, 30_000),
            generate_text(2, 80),
            generate_text(3, 70),
            None,
        ],
        9000,
    )
    return [
        *rows,
        rows[8],
        rows[8] | {"text": generate_text(4, 90)},
        rows[9] | {"doc_id": None},
        rows[9] | {"doc_id": None, "text": generate_text(5, 60)},
        rows[9]
        | {"doc_id": -3, "text": generate_text(6, 75), "lang": None, "source": None},
    ]


def create_test_df(
    spark: SparkSession, rows: list[dict], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame from the rows, with ``CONFLICTING_COLUMNS`` added."""
    df = spark.createDataFrame(pa.Table.from_pylist(rows, schema)).repartition(3)
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def labels(
    spark: SparkSession, name: str, values: dict[int | None, int | None]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), name: pa.int32()})
    return spark.createDataFrame(
        pa.table([list(values), list(values.values())], schema=schema)
    )


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def assert_extra_columns_preserved(rows: list[dict], *overwritten: str) -> None:
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten
    )
