"""Whitening of embeddings: leading principal components, scaled to variance one.

The covariance matrix is never formed. The components come from subspace
iteration with a Chebyshev filter: a block of directions is multiplied by the
covariance, as centred data times directions and back, in one pass over the
data for each multiplication. A three-term recurrence combines the products so
that the unwanted end of the spectrum is damped like a Chebyshev polynomial
and the leading directions grow. After each filter the block is
orthonormalised, a small eigenproblem within it (Rayleigh-Ritz) gives the
components, and their residuals decide whether another round is needed.

The data stay where they are, in packed blocks; a pass sends out the directions
and brings back one small matrix for each of a bounded number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reccraft.llm.vectors import is_complete, stacked
from reccraft.session import checkpoint

SPARE = 24
DEGREE = 12
TOLERANCE = 1e-13
ROUNDS = 200
_BLOCK = 8192


@dataclass
class Whitening:
    """A fitted transform: ``rows`` vectors with the given ``sums`` for each
    dimension, and the components (columns) with their variances.

    ``total`` is the variance of all dimensions together, ``identity_error``
    the largest entry of the whitened data's covariance minus the identity.
    """

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total if self.total else self.variances

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.rows) @ self.components / np.sqrt(self.variances)

    def apply(self, vector: Column) -> Column:
        """The whitened values of a vector column, leading component first."""
        model = self

        @F.pandas_udf("array<double>")
        def whitened(vectors: pd.Series) -> pd.Series:
            return pd.Series(list(model.whitened(stacked(vectors, len(model.sums)))), dtype=object)

        return whitened(vector)


def comparable(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is complete and has the most common length."""
    whole = vectors.filter(is_complete(F.col(vector)) & (F.size(vector) > 0))
    usual = whole.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return whole.filter(F.size(vector) == (usual["n"] if usual else -1))


class _Data:
    """Packed blocks of vectors, and sums over all of them."""

    def __init__(self, vectors: DataFrame, vector: str):
        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), _BLOCK):
                    part = np.stack(batch["vector"].iloc[at:at + _BLOCK]).astype(float)
                    yield pd.DataFrame({"width": [part.shape[1]], "data": [part.tobytes()]})

        whole = vectors.select(F.col(vector).cast("array<double>").alias("vector"))
        self.blocks = checkpoint(whole.mapInPandas(pack, "width int, data binary"))
        # Each task returns one matrix, so their number bounds what the driver receives.
        self.tasks = 2 * vectors.sparkSession.sparkContext.defaultParallelism

    def sum(self, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = None
            for batch in batches:
                for width, data in zip(batch["width"], batch["data"]):
                    part = of(np.frombuffer(data).reshape(-1, width))
                    total = part if total is None else total + part
            if total is not None:
                yield pd.DataFrame({"rows": [len(total)], "data": [total.tobytes()]})

        parts = self.blocks.coalesce(self.tasks).mapInPandas(add, "rows int, data binary").collect()
        return sum(np.frombuffer(p["data"]).reshape(p["rows"], -1) for p in parts) if parts else None


def _low_end(times: Callable[[np.ndarray], np.ndarray], width: int, steps: int = 12) -> float:
    """A lower estimate of the smallest variance, from a few Lanczos steps."""
    basis = np.random.default_rng(1).normal(size=(width, 1))
    basis /= np.linalg.norm(basis)
    products = np.empty((width, 0))
    for _ in range(min(steps, width)):
        products = np.column_stack([products, times(basis[:, -1:])])
        rest = products[:, -1] - basis @ (basis.T @ products[:, -1])
        rest -= basis @ (basis.T @ rest)
        length = np.linalg.norm(rest)
        if length <= 1e-12 * np.abs(products[:, 0]).max(initial=1e-300):
            break
        basis = np.column_stack([basis, rest / length])
    basis = basis[:, :products.shape[1]]
    values, inner = np.linalg.eigh(basis.T @ products)
    off = np.linalg.norm(products @ inner[:, 0] - values[0] * (basis @ inner[:, 0]))
    return max(0.0, values[0] - off)


def _filtered(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, low: float, cut: float, top: float) -> np.ndarray:
    """The block after a Chebyshev polynomial that is small from ``low`` to
    ``cut`` and about one at ``top``."""
    half, middle = max((cut - low) / 2, 1e-9 * top), (cut + low) / 2
    scale = first = half / (top - middle)
    before, now = block, (times(block) - middle * block) * (scale / half)
    for _ in range(DEGREE - 1):
        new = 1 / (2 / first - scale)
        before, now = now, (times(now) - middle * now) * (2 * new / half) - scale * new * before
        scale = new
    return now


def fit_whitening(vectors: DataFrame, count: int = 8, vector: str = "embedding") -> Whitening | None:
    """The transform to the ``count`` leading principal components of all
    vectors, which ``comparable`` should have chosen; None without vectors.

    Components are certified: each one's residual is below ``TOLERANCE`` times
    the largest variance. Components without variance are left out, so there
    can be fewer than ``count``. Signs are arbitrary but fixed.
    """
    data = _Data(vectors, vector)
    sums = data.sum(lambda x: np.vstack([x.sum(axis=0), np.full(x.shape[1], len(x))]))
    if sums is None:
        return None
    rows, sums = int(sums[1, 0]), sums[0]
    mean, width = sums / rows, len(sums)
    total = float(data.sum(lambda x: np.array([[((x - mean) ** 2).sum()]]))[0, 0]) / rows

    def times(block: np.ndarray) -> np.ndarray:
        """The covariance times a block of directions."""
        def product(x: np.ndarray) -> np.ndarray:
            off = x - mean
            return off.T @ (off @ block)

        return data.sum(product) / rows

    size = min(width, count + SPARE)
    block = np.eye(width) if size == width else np.linalg.qr(np.random.default_rng(0).normal(size=(width, size)))[0]
    low = 0.0 if size == width else _low_end(times, width)
    for _ in range(ROUNDS):
        product = times(block)
        values, inner = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        order = np.argsort(-values)
        values, inner = values[order], inner[:, order]
        block, product = block @ inner, product @ inner
        off = np.linalg.norm(product - block * values, axis=0)[:count]
        if off.max() <= TOLERANCE * max(values[0], 1e-300) or total == 0:
            break
        block = np.linalg.qr(_filtered(times, block, low, values[-1], values[0]))[0]
    else:
        raise ArithmeticError(f"components not certified after {ROUNDS} rounds: residual {off.max():.3g}")

    kept = np.flatnonzero(values[:count] > 1e-12 * total)
    found = Whitening(rows, sums, block[:, kept], values[kept], total)
    if len(kept):
        squares = data.sum(lambda x: (lambda w: w.T @ w)(found.whitened(x))) / rows
        found.identity_error = float(np.abs(squares - np.eye(len(kept))).max())
    return found
