"""Text quality: a linear support-vector model over Naive Bayes features.

A text's features are which n-grams occur in it: three and four successive
bytes, hashed into ``BINS`` indicators, and n-grams of repetition, which say
that words recur at a distance of one to three, once or several times in a
row. Each indicator is scaled by the log ratio of its frequency in the two
classes. A hinge-loss model over the scaled, length-normalised indicators is
then fitted by dual coordinate descent, and a logistic curve fitted on rows
that the model has not seen turns its margins into probabilities.

Class frequencies cover every labelled row. The fit uses a sample of at most
``SAMPLE`` labelled rows, and of fewer if these hold over ``SAMPLE_FEATURES``
features together. A null text counts as an empty one. Without labels
every score is the middle one; with labels of one class, it is near that class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reccraft.llm.shared import Shared
from reccraft.llm.text import words
from reccraft.session import checkpoint

BINS = 1 << 18
SAMPLE = 8000
SAMPLE_FEATURES = 50_000_000
BROADCAST_ROWS = 2_000_000

_SHIFT = np.uint32(32 - 18)
_LAGS = (1, 2, 3)
_RUNS = (1, 3)
_SIZE = BINS + len(_LAGS) * len(_RUNS)
_PASSES = 8


def features(text: str | None) -> np.ndarray:
    """Sorted distinct feature numbers of a text."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    present = np.zeros(_SIZE, bool)
    for size in (3, 4):
        count = len(data) - size + 1
        if count > 0:
            code = np.full(count, size, np.uint32)
            for i in range(size):
                code = code * np.uint32(257) + data[i:i + count]
            present[(code * np.uint32(2654435761)) >> _SHIFT] = True
    found = words(text)
    known = np.fromiter(map(hash, found), np.int64, len(found))
    for i, lag in enumerate(_LAGS):
        again = np.concatenate([[0], np.cumsum(known[lag:] == known[:-lag])]) if len(known) > lag else np.zeros(1, int)
        for j, run in enumerate(_RUNS):
            present[BINS + i * len(_RUNS) + j] = len(again) > run and bool(np.any(again[run:] - again[:-run] == run))
    return np.flatnonzero(present).astype(np.int32)


def _count_classes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros((2, _SIZE), np.int64)
    for batch in batches:
        for text, good in zip(batch["text"], batch["good"]):
            counts[int(good), features(text)] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"feature": seen, "bad": counts[0, seen], "good": counts[1, seen]})


def dual_coordinate_descent(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray,
                            cost: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model; both classes weigh the same."""
    weights, bias = np.zeros(len(ratios)), 0.0
    signs = np.where(good, 1.0, -1.0)
    most = cost * np.where(good, 1.0, min(20.0, good.sum() / max(1, (~good).sum())))
    scales = [_scale(ratios[x]) for x in rows]
    duals = np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(_PASSES):
        for i in order.permutation(len(rows)):
            at, sign = rows[i], signs[i]
            values = ratios[at] * scales[i]
            slack = sign * (weights[at] @ values + bias) - 1
            dual = min(max(duals[i] - slack / (values @ values + 1), 0.0), most[i])
            if dual != duals[i]:
                step = (dual - duals[i]) * sign
                weights[at] += step * values
                bias += step
                duals[i] = dual
    return weights, bias


def _scale(values: np.ndarray) -> float:
    return 1 / np.sqrt(values @ values + 1)


def _logistic_fit(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the curve from margins to probabilities."""
    slope, offset = 1.0, 0.0
    # Smoothed targets keep the curve finite where the margins part the classes.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        spread, off = np.maximum(p * (1 - p), 1e-9), p - target
        gradient = np.array([off @ margins + 1e-3 * (slope - 1), off.sum()])
        hessian = np.array([[spread @ margins**2 + 1e-3, spread @ margins], [spread @ margins, spread.sum() + 1e-3]])
        step = np.linalg.solve(hessian, gradient)
        slope, offset = slope - np.clip(step[0], -2, 2), offset - np.clip(step[1], -2, 2)
    return max(slope, 0.1), offset


@dataclass
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        values = self.ratios[found]
        return float(self.weights[found] @ values * _scale(values) + self.bias)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.offset, -30, 30))))


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                  sample: int = SAMPLE) -> QualityModel:
    """The model for texts whose ``key`` has a 0/1 label in ``labels``; null
    labels don't count, and of several for one key the lowest does.

    What reaches the driver is bounded by ``BINS`` and ``sample``; the sample
    is drawn by a hash of the key, so a rerun draws the same rows.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    known = checkpoint(labels.filter(F.col(label).isNotNull()).groupBy(F.col(key).alias("key")).agg((F.min(label) > 0).alias("good")))
    rows = texts.join(F.broadcast(known) if known.count() <= BROADCAST_ROWS else known, "key")
    counts = (rows.select("text", "good").mapInPandas(_count_classes, "feature long, bad long, good long")
              .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas())
    seen = np.ones((2, _SIZE))
    seen[:, counts["feature"]] += counts[["bad", "good"]].to_numpy(float).T
    seen /= seen.sum(axis=1, keepdims=True)
    ratios = np.log(seen[1] / seen[0])

    @F.pandas_udf("array<int>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts], dtype=object)

    drawn = texts.join(F.broadcast(known.orderBy(F.xxhash64("key"), "key").limit(sample)), "key").select(
        "key", found("text").alias("found"), "good")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        given, good, held = [], [], 0
        for batch in batches:
            for row, label in zip(batch["found"], batch["good"]):
                if held <= SAMPLE_FEATURES:
                    given.append(np.asarray(row, np.int32))
                    good.append(label)
                    held += len(row)
        good = np.array(good, bool)
        if good.all() or not good.any():
            offset = float(np.log((good.sum() + 1) / ((~good).sum() + 1)))
            yield pd.DataFrame({"weights": [[]], "bias": [0.0], "slope": [1.0], "offset": [offset]})
            return
        unseen = np.arange(len(good)) % 4 == 0
        if len({*good[unseen]}) < 2 or len({*good[~unseen]}) < 2:
            unseen[:] = True
        fitted = np.flatnonzero(~unseen) if not unseen.all() else np.arange(len(good))
        weights, bias = dual_coordinate_descent([given[i] for i in fitted], good[fitted], ratios)
        margins = np.array([weights[x] @ ratios[x] * _scale(ratios[x]) + bias for x, new in zip(given, unseen) if new])
        slope, offset = _logistic_fit(margins, good[unseen])
        yield pd.DataFrame({"weights": [weights], "bias": [bias], "slope": [slope], "offset": [offset]})

    # One task fits the model: the sample is bounded, whatever the corpus.
    model = drawn.repartition(1).sortWithinPartitions(F.xxhash64("key"), "key").select("found", "good").mapInPandas(fit, "weights array<double>, bias double, slope double, offset double").first()
    weights = np.array(model["weights"] if model and model["weights"] else np.zeros(_SIZE))
    if model is None:
        return QualityModel(ratios, weights, 0.0, 1.0, 0.0)
    return QualityModel(ratios, weights, model["bias"], model["slope"], model["offset"])


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add ``into``: how likely each text is of good quality, 0 to 1."""
    shared = Shared(docs.sparkSession, model)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return docs.withColumn(into, scores(F.col(text)))
