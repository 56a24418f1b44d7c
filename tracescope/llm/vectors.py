"""Vectors as whole numbers, so that their distances and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256


def usable(vector_col: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(F.col(vector_col), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector_col).isNotNull() & ~bad


def scaled(vector_col: str, scale: float = SCALE) -> Column:
    """The vector's components times ``scale``, rounded down."""
    return F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long"))


def matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; those shorter than ``width`` end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    values, sizes = vectors.flatten().to_numpy(), vectors.value_lengths().to_numpy()
    if len(sizes) * width == len(values) and (sizes == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(sizes), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows
