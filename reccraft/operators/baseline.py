"""The bias baseline: global mean plus item bias plus user bias.

``b_i = sum(r - mu) / (n_i + damping)`` over an item's training ratings, then
``b_u = sum(r - mu - b_i) / (n_u + damping)`` over a user's. An id without
training ratings has bias 0. It is the yardstick a factor model must beat.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reccraft.functions import round6


@dataclass
class Baseline:
    mu: Column            # scalar subquery: the training mean
    item_bias: DataFrame  # item_id, b_i, n_i
    user_bias: DataFrame  # user_id, b_u, n_u


def fit_baseline(train: DataFrame, damping: float = 0.0) -> Baseline:
    """Fit the biases. The mean enters as a scalar subquery, which Spark runs
    once and inlines as a literal, so no row ever meets in one task."""
    mu = train.groupBy().agg(F.avg("rating")).scalar()
    item_bias = (train.groupBy("item_id")
                 .agg(F.sum(F.col("rating") - mu).alias("s"), F.count("*").alias("n_i"))
                 .select("item_id", (F.col("s") / (F.col("n_i") + F.lit(damping))).alias("b_i"), "n_i"))
    user_bias = (train.join(item_bias.select("item_id", "b_i"), "item_id")
                 .groupBy("user_id")
                 .agg(F.sum(F.col("rating") - mu - F.col("b_i")).alias("s"), F.count("*").alias("n_u"))
                 .select("user_id", (F.col("s") / (F.col("n_u") + F.lit(damping))).alias("b_u"), "n_u"))
    return Baseline(mu, item_bias, user_bias)


def baseline_predict(model: Baseline, pairs: DataFrame) -> DataFrame:
    """Add ``prediction = mu + b_i + b_u`` (rounded to 6 decimals, not clipped)."""
    p = (pairs.join(model.item_bias.select("item_id", "b_i"), "item_id", "left")
         .join(model.user_bias.select("user_id", "b_u"), "user_id", "left"))
    pred = model.mu + F.coalesce("b_i", F.lit(0.0)) + F.coalesce("b_u", F.lit(0.0))
    return p.select(*pairs.columns, round6(pred).alias("prediction"))


def global_mean_predict(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the training mean as every pair's prediction."""
    mu = train.groupBy().agg(F.avg("rating")).scalar()
    return pairs.select(*pairs.columns, mu.alias("prediction"))


def bias_table(model: Baseline) -> DataFrame:
    """``side, id, bias, n_ratings`` for every item and user with training data."""
    items = model.item_bias.select(F.lit("item").alias("side"), F.col("item_id").alias("id"),
                                   round6(F.col("b_i")).alias("bias"), F.col("n_i").alias("n_ratings"))
    users = model.user_bias.select(F.lit("user").alias("side"), F.col("user_id").alias("id"),
                                   round6(F.col("b_u")).alias("bias"), F.col("n_u").alias("n_ratings"))
    return items.unionByName(users)
