"""Mix sources to target weights by entropy balancing.

Each source gets a target number of words. Among all rates that meet the
targets, entropy balancing takes those closest to using every document once.
With rates kept between 0 and ``MOST`` they are ``MOST / (1 + exp(-tilt *
length))``: exponentially tilted by the document's length, with one tilt for
each source. The tilts solve a convex dual problem. Newton's method finds them
in a few passes, each a distributed sum over the documents' length classes.

Rates then become whole copies. Documents of a source that fall into the same
length class and hash bucket share a number of copies. The largest such cells
are rounded first and each passes its rounding error on to the next, so what
remains in the end is less than the smallest cell. A source has a bounded
number of cells (length classes times buckets), whatever its size.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reccraft.operators.popular import global_positions
from reccraft.session import checkpoint

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST = 2

_BUCKETS = 64
_CLASSES_PER_E = 50
_WIDEST_TILT = 4096.0
_TOLERANCE = 1e-4
_MAX_STEPS = 60


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: int = MOST) -> DataFrame:
    """(source, source_size, target) for documents given as (source, size).

    Sources by code point, null last, take ``weights`` in turn and share
    ``share`` times all sizes in proportion. No target exceeds ``most`` times
    its source's size; the excess goes to the others by weight, again and
    again until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = global_positions(totals, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = checkpoint(placed.select("source", "source_size", weight.alias("weight")))
    level, open_before = None, None
    while True:
        full = F.lit(False) if level is None else F.col("weight") * level >= most * F.col("source_size")
        left = sources.agg((share * F.sum("source_size") - F.coalesce(F.sum(F.when(full, most * F.col("source_size"))), F.lit(0))),
                           F.sum(F.when(~full, F.col("weight"))), F.count(F.when(~full, 1))).first()
        if not left[2] or left[2] == open_before:
            break
        level, open_before = max(0.0, left[0]) / left[1], left[2]
    return sources.select("source", "source_size", F.least(
        (most * F.col("source_size")).cast("double"), F.col("weight") * F.lit(level or 0.0)).alias("target"))


def _rate(most: int) -> Column:
    return most / (1 + F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), F.col("tilt") * F.col("length")))))


def _tilts(cells: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """(source, tilt) that make the rates meet each source's target."""
    spread = cells.join(targets.select(F.col("source").alias("_source"), "target"),
                        F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    spread = checkpoint(spread.filter(F.col("target") < most * F.col("source_size") * (1 - 1e-9)))
    state = spread.groupBy("source").agg(F.first("target").alias("target")).select(
        "source", F.lit(0.0).alias("tilt"), F.lit(-_WIDEST_TILT).alias("low"), F.lit(_WIDEST_TILT).alias("high"),
        F.lit(1.0).alias("gap"))
    for _ in range(_MAX_STEPS):
        now = state.withColumnRenamed("source", "_source").drop("gap")
        rate = _rate(most)
        sums = (spread.join(now, F.col("source").eqNullSafe(F.col("_source"))).groupBy("source", "tilt", "low", "high", "target")
                .agg((F.sum(rate * F.col("words")) - F.col("target")).alias("over"),
                     F.sum(rate * (1 - rate / most) * F.col("length") * F.col("words")).alias("slope")))
        low = F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("over") >= 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide("over", "slope")
        # A step that leaves the bracket around the root is halved into it.
        after = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        gap = F.abs("over") / F.greatest(F.col("target"), F.lit(1.0))
        met = gap <= _TOLERANCE
        state = checkpoint(sums.select("source", F.when(met, F.col("tilt")).otherwise(after).alias("tilt"),
                                       low.alias("low"), high.alias("high"), gap.alias("gap")))
        widest = state.agg(F.max("gap")).first()[0]
        if widest is None or widest <= _TOLERANCE:
            break
    # Sums depend on the order of their terms in the last digits; reruns must not.
    return state.select("source", F.round("tilt", 6).alias("tilt"))


def _round_cells(most: int):
    def rounded(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["words", "length_class", "bucket"], ascending=[False, True, True])
        carried = cells["target"].iloc[0] - cells["wanted"].sum()
        copies = []
        for words, wanted in zip(cells["words"], cells["wanted"]):
            carried += wanted
            copies.append(int(min(max(carried / words + 0.5, 0), most)))
            carried -= copies[-1] * words
        return cells[["source", "length_class", "bucket"]].assign(copies=copies)

    return rounded


def document_copies(docs: DataFrame, key: str, source: str, size: Column, weights: tuple[float, ...] = WEIGHTS,
                    share: float = SHARE, most: int = MOST) -> DataFrame:
    """(key, size, source_size, target, copies) for every row of ``docs``.

    ``size`` is the document's number of words. Documents of size 0 keep one
    copy: they weigh nothing. A null source is a source of its own. Repeated
    rows count each time and share their number of copies. The same input
    always gives the same copies.
    """
    sized = checkpoint(docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"), size.cast("long").alias("size"),
        F.floor(F.log(F.greatest(size, F.lit(1))) * _CLASSES_PER_E).cast("int").alias("length_class"),
        F.pmod(F.xxhash64(key), F.lit(_BUCKETS)).cast("int").alias("bucket")))
    targets = checkpoint(source_targets(sized, weights, share, most))
    by_source = targets.select(F.col("source").alias("_source"), "source_size", "target")
    means = sized.filter("size > 0").groupBy("source").agg(F.avg("size").alias("mean"), F.sum("size").alias("source_size"))
    cells = (sized.filter("size > 0").groupBy("source", "length_class", "bucket")
             .agg(F.sum("size").alias("words"), F.avg("size").alias("size"))
             .join(means.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
             .select("source", "length_class", "bucket", "words", "source_size", (F.col("size") / F.col("mean")).alias("length")))
    cells = checkpoint(cells)
    tilts = _tilts(cells, targets, most).withColumnRenamed("source", "_tilted")
    wanted = (cells.drop("source_size").join(by_source, F.col("source").eqNullSafe(F.col("_source")))
              .join(tilts, F.col("source").eqNullSafe(F.col("_tilted")), "left")
              # A source without a tilt is used in full.
              .withColumn("wanted", F.col("words") * F.when(F.col("tilt").isNull(), most).otherwise(_rate(most)))
              .select("source", "length_class", "bucket", "words", "wanted", "target"))
    copies = wanted.groupBy("source").applyInPandas(
        _round_cells(most), "source string, length_class int, bucket int, copies int")
    copies = copies.select(F.col("source").alias("_cell_source"), "length_class", "bucket", "copies")
    same_cell = (F.col("source").eqNullSafe(F.col("_cell_source")) & (sized["length_class"] == copies["length_class"])
                 & (sized["bucket"] == copies["bucket"]))
    return (sized.join(by_source, F.col("source").eqNullSafe(F.col("_source")))
            .join(copies, same_cell, "left")
            .select(F.col("key").alias(key), "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.col("copies")).otherwise(1).alias("copies")))
