"""Choosing the rows of a table whose vectors can be compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True for vectors with at least one component and none that is null, infinite or not a number."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & fine, F.lit(False))


def usual_length(vectors: DataFrame, vector: str) -> int:
    """The length that most vectors have, the greater one of a tie; 0 for an empty table."""
    lengths = vectors.groupBy(F.size(vector).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return most["length"] if most else 0


def as_matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """The lists of an Arrow column, all of one length and without nulls, as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)
