"""Conversions between Arrow vector columns and NumPy matrices, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROWS_PER_BLOCK = 2048


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks small enough for their matrices to fit in the CPU cache."""
    for batch in batches:
        for offset in range(0, len(batch), ROWS_PER_BLOCK):
            yield batch.slice(offset, ROWS_PER_BLOCK)


def text_slices(
    texts: pa.Array, target_bytes: int, overhead: int = 0
) -> Iterator[slice]:
    """Return row slices of about ``target_bytes``, counting ``overhead`` extra bytes per text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + overhead
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // target_bytes, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a vector column to a matrix with one row per vector. Binary is read as int8."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pa.types.is_struct(vectors.type):
        (packed,) = vectors.flatten()
        values = np.frombuffer(b"".join(packed.to_pylist()), vectors.type[0].name)
        dimensions = pc.unique(pc.divide(pc.binary_length(packed), values.itemsize))
    elif vectors.type in (pa.binary(), pa.large_binary()):
        dimensions = pc.unique(pc.binary_length(vectors))
        values = np.frombuffer(b"".join(vectors.drop_null().to_pylist()), np.int8)
    else:
        dimensions = pc.unique(pc.list_value_length(vectors))
        values = vectors.flatten().to_numpy(zero_copy_only=False)
    if len(dimensions) > 1 or dimensions.null_count:
        raise ValueError(f"Vectors differ in dimension: {dimensions.to_pylist()}")
    return values.reshape(len(vectors), dimensions[0].as_py() if len(dimensions) else 0)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one vector per row, without copying."""
    n_rows, dimension = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * dimension, matrix.ravel()
    )


def to_packed(matrix: np.ndarray) -> pa.StructArray:
    """Serialize each row to a binary field named after its dtype, readable by :func:`to_matrix`.

    Spark copies binary values in bulk, whereas it converts arrays element by element.
    """
    packed = pa.array([row.tobytes() for row in matrix], pa.binary())
    return pa.StructArray.from_arrays([packed], [matrix.dtype.name])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. All-zero rows stay zero."""
    rows = matrix.astype(np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    if not np.isfinite(norms).all():
        raise ValueError("A vector holds a null, NaN or infinite element")
    rows /= np.where(norms > 0, norms, 1.0)[:, None]
    return rows


def directions(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a vector column to unit vectors, whose dot products are cosine similarities."""
    return normalize_rows(to_matrix(vectors))


def scatter(values: pa.Array, is_present: pa.BooleanArray) -> pa.Array:
    """Invert ``filter(is_present)``: restore the original positions and fill gaps with nulls."""
    mask = is_present.to_numpy(zero_copy_only=False)
    return (
        values if mask.all() else values.take(pa.array(np.cumsum(mask) - 1, mask=~mask))
    )


def group_rows(
    keys: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct keys, the row indices stably sorted by key, and each group's offset."""
    unique_keys = pc.unique(keys)
    codes = pc.index_in(keys, unique_keys).to_numpy()
    order = np.argsort(codes, kind="stable")
    return (
        unique_keys,
        order,
        np.searchsorted(codes[order], np.arange(len(unique_keys))),
    )
