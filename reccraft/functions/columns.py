"""Column expressions used across the library.

All of them are built-in Catalyst expressions, so they stay on the JVM and
inside whole-stage code generation where the operator allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest id accepted for users and items: ALS keys are 32-bit signed ints.
MAX_ID = 2147483647

_INF = float("inf")


def round6(c: Column) -> Column:
    """Round half up to 6 decimals as ``floor(x * 1e6 + 0.5) / 1e6``.

    The built-in ``round`` functions of different engines disagree on ties,
    so every rounded output in the library goes through this one formula.
    """
    return (F.floor(c * F.lit(1e6) + F.lit(0.5)) / F.lit(1e6)).cast("double")


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def valid_id(c: Column) -> Column:
    """True for a non-null id that fits ALS's 32-bit keys."""
    return c.isNotNull() & c.between(0, MAX_ID)


def valid_rating(c: Column, lo: float = 1.0, hi: float = 5.0) -> Column:
    """True for a finite rating inside ``[lo, hi]``."""
    return is_finite(c) & (c >= F.lit(lo)) & (c <= F.lit(hi))


def split_bucket(user: Column, item: Column, seed: int = 42) -> Column:
    """Deterministic bucket 0-99 of a (user, item) pair.

    The first 8 hex digits of ``md5("<seed>:<user>:<item>")`` read as an
    unsigned integer, modulo 100. It depends only on the pair, never on row
    order, partitioning or the other rows.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), user.cast("string"), item.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(100))


def is_finite_vector(v: Column) -> Column:
    """True when every component of an array is finite."""
    return F.forall(v, lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(_INF)))


def is_usable_vector(v: Column, rank: int | Column) -> Column:
    """Non-null, of length ``rank`` and all finite."""
    rank_col = rank if isinstance(rank, Column) else F.lit(rank)
    return v.isNotNull() & (F.size(v) == rank_col) & is_finite_vector(v)


def dot(a: Column, b: Column) -> Column:
    """Dot product of two double arrays, summed in index order."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def norm(v: Column) -> Column:
    """Euclidean length of a double array."""
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two double arrays; null when either is a zero vector."""
    denom = norm(a) * norm(b)
    return F.when(denom > 0, dot(a, b) / denom)
