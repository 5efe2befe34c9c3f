"""Vector columns: which are complete, and how tasks read them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_complete(vector: Column) -> Column:
    """Is a vector present, without null, NaN or infinite entries?"""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def stacked(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of a matrix; shorter ones end in zeros."""
    lengths = vectors.map(len).to_numpy(int)
    if len(lengths) and (lengths == width).all():
        return np.stack(vectors.to_list()).astype(float)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = np.concatenate([np.empty(0), *vectors])
    return matrix
