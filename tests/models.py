"""Brute-force reference implementations of the jobs in plain Python, processed row by row."""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterable
from functools import cache

import numpy as np
import regex

from tests.support import Tables, group_rows

INVALID_JSON = object()
POSITION_COLUMNS = ("chunk_index", "start_char", "end_char")
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def deduplicate_log(
    rows: Iterable[dict], id_column: str, time_column: str
) -> list[dict]:
    """Deduplicate log rows by id and sort them by event time, then id."""
    distinct = {row[id_column]: row for row in rows}.values()
    return sorted(distinct, key=lambda row: (row[time_column], row[id_column]))


def try_parse_json(text: str | None):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID_JSON


def parse_json_object(text: str | None) -> dict:
    value = try_parse_json(text)
    return value if isinstance(value, dict) else {}


def make_metadata_row(key: str, value: object) -> dict:
    value_type = JSON_TYPES[type(value)]
    return {
        "meta_key": key,
        "value_type": value_type,
        "text_value": {"string": value, "boolean": json.dumps(value)}.get(value_type),
        "number_value": float(value) if value_type == "number" else None,
        "value": value,
    }


@cache
def embed(text: str | None, dimension: int = 384) -> list[float] | None:
    if text is None:
        return None
    vector = [0.0] * dimension
    for token in regex.findall(r"[\p{L}\p{N}]+", text.lower()):
        bucket = int(hashlib.md5(token.encode()).hexdigest()[:15], 16) % (2 * dimension)
        vector[bucket % dimension] += 1 if bucket < dimension else -1
    return vector


def embed_by_tokens(text: str, weights: dict[str, list[float]]) -> list[float]:
    tokens = regex.findall(r"[\p{L}\p{N}]+", text.lower())
    return np.sum(
        [[0.0] * 384, *filter(None, map(weights.get, tokens))], axis=0
    ).tolist()


def is_finite(vector: list) -> bool:
    return all(value is not None and math.isfinite(value) for value in vector)


def is_usable(vector: list | None) -> bool:
    return (
        vector is not None and len(vector) == 384 and is_finite(vector) and any(vector)
    )


def unit(vectors) -> np.ndarray:
    vectors = np.array(vectors, float)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


class BruteForceIndex:
    """Exact cosine similarity search over vectors stored by key."""

    def __init__(self, vectors: dict):
        self.keys = sorted(vectors)
        self.matrix = np.array([vectors[key] for key in self.keys], float)
        self.lengths = np.linalg.norm(self.matrix, axis=-1)

    def ranking(self, query: list[float]) -> list[tuple[object, float | None]]:
        """Return all (key, similarity) pairs in descending order of similarity."""
        with np.errstate(invalid="ignore"):
            scores = (
                self.matrix @ query / (self.lengths * np.linalg.norm(query))
            ).round(9)
        order = np.argsort(-scores, kind="stable").tolist()
        scores = scores.tolist()
        return [
            (self.keys[i], None if math.isnan(scores[i]) else scores[i]) for i in order
        ]


def split(
    text: str, size: int, overlap: int, separator: str = "\n\n"
) -> list[list[int]]:
    """Split ``text`` and return each chunk as a list of source character offsets."""
    spans, start = [], 0
    for segment in text.split(separator):
        if segment:
            spans.append(range(start, start + len(segment)))
        start += len(segment) + len(separator)

    def join_spans(buffer: list[range]) -> list[int]:
        offsets = [
            offset
            for span in buffer
            for offset in range(span.start, span.stop + len(separator))
        ]
        return offsets[: -len(separator)]

    emitted, buffer = [], []
    for segment in spans:
        if buffer and len(join_spans([*buffer, segment])) > size:
            emitted.append(join_spans(buffer))
            while buffer and (
                len(join_spans(buffer)) > overlap
                or len(join_spans([*buffer, segment])) > size
            ):
                buffer = buffer[1:]
        buffer.append(segment)
    chunks = []
    for offsets in [*emitted, join_spans(buffer)]:
        non_whitespace = [
            i for i, offset in enumerate(offsets) if not text[offset].isspace()
        ]
        if non_whitespace:
            chunks.append(offsets[non_whitespace[0] : non_whitespace[-1] + 1])
    return chunks


@cache
def chunk(
    text: str, size: int = 300, overlap: int = 0, separator: str = "\n\n"
) -> list[dict]:
    groups: list[list[list[int]]] = []
    for offsets in split(text, size, overlap, separator):
        if groups and sum(map(len, groups[-1])) < size - 100:
            groups[-1].append(offsets)
        else:
            groups.append([offsets])
    texts = [
        "".join(text[offset] for offsets in group for offset in offsets)
        for group in groups
    ]
    rows = []
    for index, group in enumerate(groups):
        start = sum(map(len, texts[:index])) + index * (1 - overlap)
        first_offset = group[0][0]
        last_offset = group[-1][-1]
        rows.append(
            {
                "chunk_index": index,
                "chunk_text": texts[index],
                "start_char": start,
                "end_char": start + len(texts[index]),
                "n_merged": len(group),
                "source_start": first_offset,
                "source_end": last_offset + 1,
                "drift": start - first_offset,
                "verbatim": text[first_offset : last_offset + 1] == texts[index],
            }
        )
    return rows


def decode(content: bytes | None) -> str | None:
    try:
        return regex.sub(r"\r\n?", "\n", content.decode())
    except (AttributeError, UnicodeDecodeError):
        return None


def get_deliveries(tables: Tables) -> list[dict]:
    rows = []
    for row in deduplicate_log(tables.source_files, "delivery_id", "added_at"):
        text = decode(row["content"])
        size = 300 if row["chunk_size"] is None else row["chunk_size"]
        overlap = row["chunk_overlap"] or 0
        if text is None:
            status = "missing" if row["content"] is None else "bad_encoding"
        elif size < 1 or overlap not in range(size + 1):
            status = "bad_settings"
        else:
            status = "ok" if text.strip() else "blank"
        derived = {
            "text": text,
            "status": status,
            "n_chars": None if text is None else len(text),
        }
        rows.append(row | derived | {"chunk_size": size, "chunk_overlap": overlap})
    return rows


def get_loadable_deliveries(tables: Tables) -> list[dict]:
    return [row for row in get_deliveries(tables) if row["status"] == "ok"]


def chunk_delivery(delivery: dict) -> list[dict]:
    """Return one row per chunk, with the delivery's columns and the chunk metadata in ``tags``."""
    path = delivery["filepath"]
    settings = {key: delivery[key] for key in ("chunk_size", "chunk_overlap")}
    tags = parse_json_object(delivery["metadata"]) | settings
    tags |= {"source": path, "filepath": path, "filename": path.split("/")[-1]}
    tags |= {"added_at": delivery["added_at"].isoformat()}
    return [
        delivery
        | row
        | {
            "filename": tags["filename"],
            "tags": tags | {key: row[key] for key in POSITION_COLUMNS},
        }
        for row in chunk(delivery["text"], *settings.values())
    ]


def get_delivered_chunks(tables: Tables) -> list[dict]:
    return [
        row
        for delivery in get_loadable_deliveries(tables)
        for row in chunk_delivery(delivery)
    ]


def records(tables: Tables) -> list[dict]:
    rows = []
    for row in deduplicate_log(tables.chunk_feed, "record_id", "received_at"):
        metadata = parse_json_object(row["metadata"])
        source_fields = {key: metadata.get(key) for key in ("filepath", "filename")}
        positions = {key: metadata.get(key, 0) for key in POSITION_COLUMNS}
        values_to_check = [
            value
            for key, value in positions.items()
            if value is not None or key == "chunk_index"
        ]
        if row["chunk_text"] is None:
            status = "no_text"
        elif not isinstance(try_parse_json(row["metadata"]), dict):
            status = "bad_metadata"
        elif not all(isinstance(value, str) for value in source_fields.values()):
            status = "no_source"
        elif not all(
            type(value) is int and -(2**31) <= value < 2**31
            for value in values_to_check
        ):
            status = "bad_position"
        else:
            status = "ok"
        extracted = source_fields | positions
        rows.append(
            row
            | {"status": status}
            | (extracted if status == "ok" else dict.fromkeys(extracted))
        )
    return rows


def is_valid_batch(batch: list[dict]) -> bool:
    chunk_keys = {(row["filepath"], row["chunk_index"]) for row in batch}
    return all(row["status"] == "ok" for row in batch) and len(chunk_keys) == len(batch)


def get_valid_staged_chunks(tables: Tables) -> list[dict]:
    document_ids = {row["id"] for row in tables.store_documents}
    return [
        row
        for row in deduplicate_log(tables.staged_chunks, "stage_id", "staged_at")
        if None not in (row["page_content"], row["chunk_index"], row["embedding"])
        and row["doc_id"] in document_ids
        and (
            row["metadata_json"] is None
            or try_parse_json(row["metadata_json"]) is not INVALID_JSON
        )
        and len(row["embedding"]) == 384
        and is_finite(row["embedding"])
    ]


class InMemoryStore:
    """Reference store backed by nested dicts, with documents keyed by path and chunks by index."""

    def __init__(self, tables: Tables | None = None):
        self.documents: dict[str, dict] = {}
        if tables is None:
            return
        vectors = {row["chunk_id"]: row["embedding"] for row in tables.store_vectors}
        chunks_by_document = group_rows(tables.store_chunks, "document_id")
        for document in tables.store_documents:
            chunks_by_index = {
                row["chunk_index"]: row
                | {"embedding": vectors.get(row["id"]), "delivery_id": None}
                for row in chunks_by_document[document["id"]]
            }
            self.documents[document["filepath"]] = document | {
                "chunks": chunks_by_index
            }

    def get(self, filepath: str, chunk_index: int) -> dict | None:
        return self.documents.get(filepath, {"chunks": {}})["chunks"].get(chunk_index)

    def put(self, row: dict, timestamp) -> None:
        new_document = {
            "filepath": row["filepath"],
            "filename": row["filename"],
            "created_at": timestamp,
            "chunks": {},
        }
        document = self.documents.setdefault(row["filepath"], new_document)
        document["updated_at"] = timestamp
        previous = self.get(row["filepath"], row["chunk_index"]) or new_document
        derived = {
            "created_at": previous["created_at"],
            "embedding": embed(row["chunk_text"]),
        }
        document["chunks"][row["chunk_index"]] = row | derived

    def load(self, *deliveries: dict) -> InMemoryStore:
        for delivery in deliveries:
            for row in chunk_delivery(delivery):
                self.put(row, delivery["added_at"])
        return self

    def delete(self, filepath: str | None, chunk_index: int | None) -> None:
        if chunk_index is None:
            self.documents.pop(filepath, None)
        elif self.get(filepath, chunk_index):
            del self.documents[filepath]["chunks"][chunk_index]

    def rows(self) -> list[dict]:
        return [
            row
            | {key: document[key] for key in ("filepath", "filename", "updated_at")}
            | {"has_vector": row["embedding"] is not None}
            for document in self.documents.values()
            for row in document["chunks"].values()
        ]

    def sizes(self) -> list[dict]:
        return [
            document
            | dict.fromkeys(["n_chunks", "n_vectors"], len(document["chunks"]))
            | {
                "n_chars": sum(
                    len(row["chunk_text"]) for row in document["chunks"].values()
                )
            }
            for document in self.documents.values()
        ]


def get_valid_requests(tables: Tables) -> list[dict]:
    requests = deduplicate_log(tables.search_requests, "request_id", "requested_at")
    requests = [
        row | {"k": 5 if row["top_k"] is None else row["top_k"]} for row in requests
    ]
    return [row for row in requests if row["query_text"] is not None and row["k"] > 0]
