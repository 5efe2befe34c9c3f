"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint is a bottom-k sketch: the ``size`` smallest distinct 64-bit
hashes of the text's five-word shingles, as text (11 characters a hash, in
ascending order). Sketches of the parts of a document or of a collection merge
into the sketch of the whole, and two sketches estimate resemblance (shared
shingles over all shingles of both), containment and the number of distinct
shingles. Sketches with fewer than ``size`` hashes hold every shingle, so
estimates from them are exact.

A text with fewer than five words has one shingle, the whole sequence. Null
and empty texts have the empty fingerprint; two empty fingerprints resemble
each other fully, an empty and a non-empty one not at all.
"""

from __future__ import annotations

import base64
import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reccraft.llm.text import run_hashes, word_hashes, words

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
_WIDTH = 11


def sketch(text: str | None, size: int = SKETCH_SIZE) -> np.ndarray:
    hashes = word_hashes(words(text))
    shingles = run_hashes(hashes, min(SHINGLE_WORDS, max(1, len(hashes))))
    if len(shingles) > 8 * size:
        # The distinct smallest are nearly always among the 4 * size smallest.
        smallest = np.unique(np.partition(shingles, 4 * size)[:4 * size])
        if len(smallest) >= size:
            return smallest[:size]
    return np.unique(shingles)[:size]


def encode(values: np.ndarray) -> str:
    """Hashes as text that sorts and splits by position."""
    raw = np.zeros((len(values), 9), np.uint8)
    raw[:, :8] = values.astype(">u8").view(np.uint8).reshape(-1, 8)
    coded = base64.b64encode(raw.tobytes())
    return np.frombuffer(coded, np.uint8).reshape(-1, 12)[:, :_WIDTH].tobytes().decode("ascii")


def decode(fingerprint: str | None) -> np.ndarray:
    if not fingerprint:
        return np.empty(0, np.uint64)
    coded = np.full((len(fingerprint) // _WIDTH, 12), ord("A"), np.uint8)
    coded[:, :_WIDTH] = np.frombuffer(fingerprint.encode("ascii"), np.uint8).reshape(-1, _WIDTH)
    raw = np.frombuffer(base64.b64decode(coded.tobytes()), np.uint8).reshape(-1, 9)
    return np.ascontiguousarray(raw[:, :8]).view(">u8").ravel().astype(np.uint64)


def distinct_shingles_of(values: np.ndarray, size: int = SKETCH_SIZE) -> float:
    if len(values) < size:
        return float(len(values))
    return (size - 1) / ((float(values[-1]) + 1.0) / 2.0**64)


def resemblance_of(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    union = np.union1d(a, b)[:size]
    return len(np.intersect1d(np.intersect1d(a, b, True), union, True)) / len(union)


def containment_of(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Share of a's shingles that b has too."""
    if not len(a):
        return 1.0
    alike = resemblance_of(a, b, size)
    total = distinct_shingles_of(a, size) + distinct_shingles_of(b, size)
    return min(1.0, alike / (1.0 + alike) * total / distinct_shingles_of(a, size))


def fingerprint(text: Column, size: int = SKETCH_SIZE) -> Column:
    """The fingerprint of a text column."""
    @F.pandas_udf("string")
    def sketches(texts: pd.Series) -> pd.Series:
        return pd.Series([encode(sketch(t, size)) for t in texts], dtype=object)

    return sketches(text)


def _estimate(estimate, columns: list[Column], size: int) -> Column:
    @F.pandas_udf("double")
    def estimates(*sketches: pd.Series) -> pd.Series:
        return pd.Series([float(estimate(*map(decode, row), size)) for row in zip(*sketches)],
                         dtype=float)

    return estimates(*columns)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated shared shingles over all shingles of two fingerprints, 0 to 1."""
    return _estimate(resemblance_of, [a, b], size)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of a's shingles that b has too, 0 to 1."""
    return _estimate(containment_of, [a, b], size)


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles behind a fingerprint."""
    return _estimate(distinct_shingles_of, [a], size)


def merge_fingerprints(parts: DataFrame, key: str, column: str, size: int = SKETCH_SIZE) -> DataFrame:
    """One fingerprint per ``key`` from those of its parts: (key, column).

    Hashes are de-duplicated and cut to the smallest ``size`` before they
    meet, so a key with any number of parts stays small. Keys whose parts are
    all null or empty keep the empty fingerprint.
    """
    one = F.col("hash")
    hashes = parts.select(key, F.explode_outer(
        F.regexp_extract_all(F.coalesce(F.col(column), F.lit("")), F.lit(f".{{{_WIDTH}}}"), 0)).alias("hash"))
    # Base64 text doesn't sort as its bytes do; the decoded bytes do.
    order = F.unbase64(F.concat(one, F.lit("A")))
    ranked = hashes.distinct().withColumn(
        "place", F.row_number().over(Window.partitionBy(key).orderBy(order.asc_nulls_last())))
    return (ranked.filter(F.col("place") <= size).groupBy(key)
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.when(one.isNotNull(), F.struct("place", "hash")))),
                                          lambda x: x["hash"]), "").alias(column)))


def with_next(docs: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """Add ``name``: the ``column`` of the next row by descending numeric ``key``;
    after the last row comes the first. Null keys come last; rows with equal
    keys go by ``column``.

    The rows are dealt to ranges of the key, so that each task looks only at
    its own range; the first row of a range is also sent to the range before
    it. What reaches the driver is one key for each range, and there are as
    many ranges as shuffle partitions.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    edges = sorted(set(docs.approxQuantile(key, shares, 0.1 / ranges))) if shares else []
    placed = docs.withColumn("_key", F.col(key).cast("double"))
    if edges:
        placed = Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol="_key", outputCol="_range", handleInvalid="keep").transform(placed)
    else:
        placed = placed.withColumn("_range", F.lit(0.0))
    placed = placed.withColumn("_range", F.when(F.col(key).isNull(), -1.0).otherwise(F.col("_range"))).drop("_key")
    heads = placed.select("_range", key).groupBy("_range").agg(F.max(key).alias("head")).collect()
    heads.sort(key=lambda r: (r["head"] is None, -r["_range"]))
    if not heads:
        return docs.withColumn(name, F.col(column))
    guests = spark.createDataFrame(
        [(r["_range"], r["head"], heads[i - 1]["_range"]) for i, r in enumerate(heads)],
        "_range double, _head long, _before double")
    own, guest = (F.struct(F.col(at).alias("at"), F.lit(g).alias("guest"))
                  for at, g in (("_range", False), ("_before", True)))
    # One row for each range: small enough to broadcast at any input size.
    slots = F.when(F.col(key).eqNullSafe(F.col("_head")), F.array(own, guest)).otherwise(F.array(own))
    dealt = placed.join(F.broadcast(guests), "_range").withColumn("_slot", F.explode(slots))
    order = Window.partitionBy("_slot.at").orderBy("_slot.guest", F.col(key).desc_nulls_last(), column)
    return (dealt.withColumn(name, F.lead(column).over(order)).filter(~F.col("_slot.guest"))
            .drop("_range", "_head", "_before", "_slot"))
