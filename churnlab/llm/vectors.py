"""Columns of vectors: which are usable, and how they become integers and numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector that has components, none of them null, NaN or infinite; never null."""
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def scaled_rows(column: pa.ListArray, scale: int) -> np.ndarray:
    """A batch of equally long vectors as rows of whole numbers floor(scale * component), held as doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * values).reshape(len(column), -1) + 0.0
