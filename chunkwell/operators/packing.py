"""Lossless binary encoding of vectors, for jobs that shuffle them repeatedly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import FloatType, StructType

from chunkwell.matrices import to_matrix, to_packed


def pack_embeddings(df: DataFrame, dimension: int) -> DataFrame:
    """Pack the ``embedding`` column into bytes. A malformed vector fails the job."""
    is_float32 = df.schema["embedding"].dataType.elementType == FloatType()
    dtype = "float32" if is_float32 else "float64"

    @arrow_udf(f"{dtype} binary")
    def pack(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors).astype(dtype, copy=False)
        if matrix.shape[1] != dimension or not np.isfinite(matrix).all():
            raise ValueError(f"A vector must hold {dimension} finite numbers")
        return to_packed(matrix)

    return df.withColumn("embedding", pack("embedding"))


def is_packed(df: DataFrame) -> bool:
    """Return whether the ``embedding`` column is packed, and therefore already validated."""
    return isinstance(df.schema["embedding"].dataType, StructType)
