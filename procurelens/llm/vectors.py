"""Reading columns of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite(rows: DataFrame, vector: str, length: int | None = None) -> DataFrame:
    """The rows whose vector has components, all of them finite numbers, and ``length`` of
    them if that is given."""
    inside = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.where(inside & (F.size(vector) > 0 if length is None else F.size(vector) == length))


def first_length(rows: DataFrame, key: str, vector: str) -> int:
    """The length of the first finite vector by key; 0 for a table without one."""
    size = F.size(vector).alias("length")
    first = F.min(F.struct(F.col(key).isNull(), F.col(key), size))
    return finite(rows, vector).agg(first.alias("first")).select("first.length").first()[0] or 0


def matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Vectors of ``length`` components as the rows of a matrix of doubles."""
    return np.asarray(pc.list_flatten(column), np.float64).reshape(len(column), length)
