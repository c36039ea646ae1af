"""Small input tables covering edge cases. All data, including malformed text, is synthetic.

The data is skewed: one hot path accounts for about a third of every table. Tied timestamps and
duplicate vectors are common.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chunkwell.defaults import DIMENSION
from chunkwell.sources import tables as declared

SCHEMAS = {
    "store_documents": declared.STORE_DOCUMENTS_SCHEMA,
    "store_chunks": declared.STORE_CHUNKS_SCHEMA,
    "store_vectors": declared.STORE_VECTORS_SCHEMA,
    "index_centroids": declared.INDEX_CENTROIDS_SCHEMA,
    "source_files": declared.SOURCE_FILES_SCHEMA,
    "chunk_feed": declared.CHUNK_FEED_SCHEMA,
    "staged_chunks": declared.STAGED_CHUNKS_SCHEMA,
    "delete_requests": declared.DELETE_REQUESTS_SCHEMA,
    "search_requests": declared.SEARCH_REQUESTS_SCHEMA,
    "saved_queries": declared.SAVED_QUERIES_SCHEMA,
    "relevance_labels": declared.RELEVANCE_LABELS_SCHEMA,
    "model_tokens": declared.MODEL_TOKENS_SCHEMA,
    "benchmark": declared.BENCHMARK_SCHEMA,
    "documents": declared.CORPUS_SCHEMA,
    "embeddings": declared.LABELLED_VECTORS_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}
WORDS = [
    "the",
    "Cat,",
    "CAT",
    "é",
    "e\u0301t\u0301",
    "ёж",
    "ЁЖ",
    "雪山",
    "½",
    "😀",
    "a_b",
    "x1",
    '"q"',
    "\\n",
]
SEPARATORS = [" "] * 12 + [
    "\n",
    "\n\n",
    "\n\n",
    "\n\n\n",
    "\n\n\n\n",
    "\n\n \n\n",
    "\r\n\r\n",
    "\r",
    "\u3000",
    "\x1f",
]
HOT_PATH = "/c/journal.txt"
PATHS = [
    HOT_PATH,
    "/c/a.txt",
    "/c/./a.txt",
    "/c//x/../a.txt",
    "/../c/a.txt",
    "/c/A.txt",
    "../../up.txt",
    "x/../../../up.txt",
    "/c/a b+c%20.txt",
    "/c/_hidden",
    "/c/.dot.crc",
    "/c/[1],{2}*#?.md",
    "/c/12:30.gz",
    '/c/é"\\雪.txt',
]
NEW_PATHS = ["/new/a.txt", "/new/b.txt", "plain"]
CUSTOM_METADATA = [
    '"team": "ops"',
    '"team": "ops", "team": "legal", "n": {"x": 1, "x": [2, null]}',
    '"Team": "ops", "doc.kind": "guide", "rev": 2, "": false',
    '"t\\u0065am": "\\u00e9tudes", "rev": "2", "note": null, "w": 0.5e1',
    '"big": 12345678901234567890123, "tags": ["a", {"b": true}], "a\\"b": "\\ud83d\\ude42"',
    '"source": 7, "chunk_index": 9.5, "filename": null',
]
NON_OBJECT_JSON = [None, "[]", '"{}"', "null", "3", '[{"team": "ops"}]']
MALFORMED_JSON = [
    "",
    "{'a': 1}",
    '{"team": "o',
    '{"a": 1} x',
    '{"a": 1}]',
    '{"a": 1},{"b": 2}',
]
EDGE_CASE_POSITIONS = [
    "null",
    '"1"',
    "1.0",
    "1e0",
    "true",
    "[0]",
    "2147483648",
    "-2147483648",
    "2147483647",
]

# Just before the DST transition in New York, when clocks skip from 2:00 to 3:00.
START_TIME = datetime(2025, 3, 9, 1, 30)


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    write_tables(folder, **_TableGenerator(seed).tables())


def write_tables(folder: Path, **tables: list[tuple]) -> None:
    """Write every input table to Parquet. Tables that are not provided are written empty."""
    for name, ddl in SCHEMAS.items():
        columns = dict(column.split() for column in ddl.split(", "))
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, schema)
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=25)


class _TableGenerator(random.Random):
    def tables(self) -> dict[str, list[tuple]]:
        self.topics = [[self.gauss(0, 1) for _ in range(DIMENSION)] for _ in range(6)]
        self.common_texts = ["", " ?! ", "the cat", self.words(30)]
        chunks = self.chunks()
        embedded_ids = [chunk[0] for chunk in chunks if self.random() < 0.9] + [
            9001,
            9002,
        ]
        vectors = {chunk_id: self.vector() for chunk_id in embedded_ids}
        return {
            "store_documents": [
                (
                    document_id,
                    path,
                    self.choice([path.split("/")[-1], "other"]),
                    self.when(),
                    self.when(),
                )
                for document_id, path in enumerate(PATHS)
            ],
            "store_chunks": chunks,
            "store_vectors": [
                (chunk_id, vector, self.when()) for chunk_id, vector in vectors.items()
            ],
            "index_centroids": [(2 * i, self.centroid(i)) for i in reversed(range(15))],
            "source_files": self.log(self.delivery, 70),
            "chunk_feed": self.log(self.record, 150),
            "staged_chunks": self.log(lambda i: self.staged(i, chunks, vectors), 120),
            "delete_requests": self.log(self.deletion, 25),
            "search_requests": self.log(self.request, 40),
            "saved_queries": [self.saved_query(i) for i in range(45)],
            "documents": [
                (
                    i,
                    self.maybe(self.text(250)),
                    self.maybe("en"),
                    self.maybe("s/1"),
                    None,
                )
                for i in range(3, 30)
            ],
            "benchmark": list(enumerate([*self.common_texts, self.words(80)])),
            "embeddings": [
                (0, [0.0, 0.0, 0.0], None),
                (1, [math.nan, 1.0, 1.0], 1),
                (2, None, 1),
                (3, [1.0, 2.0, 0.0], 1),
                (4, [1.0, 2.0], 1),
                (5, [-1.0, None, 0.0], 1),
                (6, [2.0, 4.0, 0.0], 1),
                (7, [-1.0, 0.0, 0.0], 1),
            ],
            "model_tokens": [
                (i, token, self.choices([-1.0, 0.0, 1.0] if i else [0.0], k=DIMENSION))
                for i, token in enumerate(["x1", "cat", "é", "ёж", "雪山", "a", "q"])
            ],
            "relevance_labels": 2 * [self.label(i, embedded_ids) for i in range(900)],
        }

    def log(self, row_factory, count: int) -> list[tuple]:
        rows = [(row_id, *row_factory(row_id), self.time()) for row_id in range(count)]
        rows += self.choices(rows, k=count // 5)
        return self.sample(rows, len(rows))

    def maybe(self, value, null_probability: float = 0.1):
        return None if self.random() < null_probability else value

    def time(self) -> datetime:
        microseconds = self.choice([0, 0, 120_000])
        return START_TIME + timedelta(
            minutes=self.choice([0, 30, 45, 90, 2000, 4000]), microseconds=microseconds
        )

    def when(self) -> datetime | None:
        return self.maybe(self.time(), 0.2)

    def words(self, max_words: int) -> str:
        return "".join(
            self.choice(WORDS) + self.choice(SEPARATORS)
            for _ in range(self.randint(1, max_words))
        )

    def text(self, max_words: int = 25) -> str:
        return (
            self.choice(self.common_texts)
            if self.random() < 0.3
            else self.words(max_words)
        )

    def path(self) -> str:
        return HOT_PATH if self.random() < 0.33 else self.choice(PATHS + NEW_PATHS)

    def vector(self) -> list[float]:
        topic = self.choice(self.topics)
        random_draw = self.random()
        if random_draw < 0.06:
            return [0.0] * DIMENSION
        if random_draw < 0.3:
            scale = self.choice([1, 1, 4, 2.0**-60, 2.0**70])
            return [value * scale for value in self.topics[0]]
        return [value + self.gauss(0, 1) for value in topic]

    def any_vector(self) -> list | None:
        if self.random() < 0.85:
            return self.vector()
        non_finite = [
            [x, *self.vector()[1:]] for x in (None, math.nan, math.inf, -math.inf)
        ]
        return self.choice([None, [], [1.0] * 383, [math.nan] * 385, *non_finite])

    def centroid(self, index: int) -> list[float]:
        if index < 2:
            return [value * (index + 1) for value in self.topics[0]]
        return [value + self.gauss(0, 3) for value in self.choice(self.topics)]

    def metadata(self, path: str, index: int) -> str:
        fields = {
            "source": path,
            "filepath": path,
            "filename": self.choice([path.split("/")[-1], "other"]),
            "added_at": self.time().isoformat(),
            "chunk_size": self.choice([20, 300, 0, -5, "300", 2**31]),
            "chunk_index": index,
            "start_char": self.maybe(0),
            "end_char": 10,
        }
        pairs = [
            f'"{key}": {json.dumps(value)}'
            for key, value in fields.items()
            if self.random() < 0.96
        ]
        pairs.insert(0, self.choice(CUSTOM_METADATA))
        if self.random() < 0.15:
            pairs.append(
                f'"{self.choice(list(fields)[1:])}": {self.choice(EDGE_CASE_POSITIONS)}'
            )
        return " {" + ", ".join(pairs) + "}\n"

    def chunks(self) -> list[tuple]:
        chunk_keys = {(0, index) for index in range(30)} | {
            (1, 2**31 - 1),
            (1, -1),
            (2, -3),
        }
        chunk_keys |= {
            (self.choice([*range(1, 12), 500]), self.randrange(7)) for _ in range(90)
        }
        rows = []
        for chunk_id, (doc_id, index) in zip(
            self.sample(range(-9, 900), 200), sorted(chunk_keys)
        ):
            metadata = self.metadata(PATHS[doc_id % len(PATHS)], index)
            metadata = (
                self.choice([*NON_OBJECT_JSON, "{}"])
                if self.random() < 0.1
                else metadata
            )
            offsets = self.maybe(0), self.maybe(10)
            rows.append(
                (chunk_id, doc_id, self.text(), index, *offsets, metadata, self.when())
            )
        return rows

    def delivery(self, _row_id: int) -> tuple:
        content = self.text(300).encode()
        if self.random() < 0.25:
            invalid_utf8 = [b"a\xffb", b"\xed\xa0\x80", b"\xc0\xaf", b"ab\xe2\x82"]
            blank = [b"", "\r\n\x1c\x85\u00a0\u2028".encode()]
            content = self.choice(
                [None, *invalid_utf8, *blank, "\ufeff".encode(), "\u200b\x00".encode()]
            )
        settings = [(None, None)] * 4 + [
            (150, 40),
            (40, 15),
            (30, 30),
            (None, 50),
            (1, 0),
            (120, None),
        ]
        size, overlap = self.choice(
            settings * 3 + [(0, 0), (20, 21), (50, -1), (None, 301)]
        )
        metadata = self.choice(
            [
                *(f"{{{fields}}}" for fields in CUSTOM_METADATA * 3),
                "{}",
                *NON_OBJECT_JSON,
                *MALFORMED_JSON,
            ]
        )
        return self.path(), content, size, overlap, metadata

    def record(self, row_id: int) -> tuple:
        metadata = self.metadata(self.path(), self.randrange(4))
        metadata = (
            self.choice(NON_OBJECT_JSON + MALFORMED_JSON)
            if self.random() < 0.08
            else metadata
        )
        return row_id // 2, self.maybe(self.text(), 0.03), metadata

    def staged(self, row_id: int, chunks: list[tuple], vectors: dict) -> tuple:
        chunk_id, doc_id, text, index, *_ = self.choice(chunks)
        vector = vectors.get(chunk_id) if self.random() < 0.6 else self.vector()
        if self.random() < 0.7:
            doc_id = self.choice([0, 0, 0, 1, 2, 13])
            index = self.maybe(self.randrange(5), 0.03)
            text = self.maybe(self.text(), 0.03)
            vector = self.any_vector()
        metadata = self.choice(['{"a": 1}'] * 40 + NON_OBJECT_JSON + MALFORMED_JSON)
        return (
            row_id // 2,
            doc_id,
            text,
            index,
            self.maybe(1),
            self.maybe(2),
            metadata,
            vector,
        )

    def deletion(self, _row_id: int) -> tuple:
        return (
            self.maybe(self.choice(PATHS + NEW_PATHS)),
            self.maybe(self.choice([0, 0, 1, 2, 99]), 0.3),
        )

    def request(self, _row_id: int) -> tuple:
        return self.maybe(self.text(4)), self.choice(
            [None, None, None, 1, 3, 20, 0, -1, 2**31 - 1]
        )

    def label(self, row_id: int, chunk_ids: list[int]) -> tuple:
        request_id = row_id if row_id < 45 else self.randrange(20)
        return row_id, request_id, self.choice(chunk_ids), self.maybe(self.randrange(3))

    def saved_query(self, row_id: int) -> tuple:
        filters = [
            ("team", "ops"),
            ("team", "legal"),
            ("team", "études"),
            ("rev", "2"),
            ("team", None),
        ]
        filters += [
            ("doc.kind", "guide"),
            ("0", "ops"),
            ("", "false"),
            (None, "ops"),
            (None, None),
        ]
        return (
            row_id,
            self.maybe(self.text(6)),
            self.any_vector(),
            *self.choice(filters),
        )
