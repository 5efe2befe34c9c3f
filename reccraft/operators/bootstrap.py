"""Intervals for means by the bootstrap: how would the mean have come out had
other users been drawn?"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reccraft.session import checkpoint

REPLICATES = 2000
GROUP = 4096


def draws_of_group(edges: np.ndarray, group: int, replicates: int, seed: int) -> np.ndarray:
    """How many of each replicate's draws fall on one group of users.

    ``edges`` counts the users before each group and, last, all of them. Every
    replicate draws as many users as there are. Its draws are halved again and
    again between the groups to either side, with random numbers that depend
    only on the place of the cut, so each group finds its share alone and the
    shares of all groups add up.
    """
    low, high = 0, len(edges) - 1
    drawn = np.full(replicates, edges[-1])
    while high - low > 1:
        middle = (low + high) // 2
        share = (edges[middle] - edges[low]) / max(1, edges[high] - edges[low])
        left = np.random.default_rng([seed, low, high]).binomial(drawn, share)
        drawn, low, high = (left, low, middle) if group < middle else (drawn - left, middle, high)
    return drawn


def bootstrap_means(values: DataFrame, key: str, columns: list[str], replicates: int = REPLICATES,
                    low: float = 0.025, high: float = 0.975, seed: int = 42, group_size: int = GROUP) -> DataFrame:
    """``name, n, mean, low, high`` for each of the ``columns``.

    The ends are quantiles of the mean over ``n`` rows drawn anew, with
    replacement; all columns share the draws. Rows are dealt by a hash of
    ``key`` (unique) to groups of bounded size that draw on their own, and a
    rerun draws the same whatever the order of rows. Without rows ``n`` is 0 and
    the rest null.
    """
    values = checkpoint(values.select(F.col(key).alias("key"), *columns))
    groups = max(1, math.ceil(values.count() / group_size))
    dealt = values.withColumn("group", F.pmod(F.xxhash64("key"), F.lit(groups)).cast("int"))
    sizes = np.zeros(groups, np.int64)
    for r in dealt.groupBy("group").count().collect():  # one number for each group
        sizes[r["group"]] = r["count"]
    edges = np.r_[0, np.cumsum(sizes)]

    def draw(part: pd.DataFrame) -> pd.DataFrame:
        group = int(part["group"].iloc[0])
        x = part.sort_values("key")[columns].to_numpy(float)
        counts = draws_of_group(edges, group, replicates, seed)
        rng = np.random.default_rng([seed, groups, group])
        sums = [rng.multinomial(some, np.full(len(x), 1 / len(x))) @ x for some in np.array_split(counts, max(1, replicates // 200))]
        return pd.DataFrame(np.concatenate(sums), columns=columns).assign(replicate=np.arange(replicates))

    schema = ", ".join(f"`{c}` double" for c in columns) + ", replicate int"
    means = dealt.groupBy("group").applyInPandas(draw, schema).groupBy("replicate").agg(
        *(F.round(F.sum(c) / int(edges[-1] or 1), 12).alias(c) for c in columns))

    def long_form(df: DataFrame, aggregates: dict) -> DataFrame:
        rows = [F.struct(F.lit(c).alias("name"), *(of(c).alias(name) for name, of in aggregates.items())) for c in columns]
        return df.groupBy().agg(F.array(*rows).alias("rows")).select(F.inline("rows"))

    exact = long_form(values, {"n": lambda c: F.count(F.lit(1)), "mean": lambda c: F.round(F.avg(c), 12)})
    ends = long_form(means, {"low": lambda c: F.percentile(c, F.lit(low)), "high": lambda c: F.percentile(c, F.lit(high))})
    return exact.join(ends, "name").select("name", "n", "mean", "low", "high")
