"""Column expressions shared by the operators."""

from reccraft.functions.columns import (
    MAX_ID,
    cosine,
    dot,
    is_finite,
    is_finite_vector,
    is_usable_vector,
    norm,
    round6,
    split_bucket,
    valid_id,
    valid_rating,
)

__all__ = [
    "MAX_ID", "cosine", "dot", "is_finite", "is_finite_vector", "is_usable_vector",
    "norm", "round6", "split_bucket", "valid_id", "valid_rating",
]
