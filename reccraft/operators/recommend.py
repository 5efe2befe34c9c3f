"""Top-k lists from a factor model, seen-item filtering and cold-start fill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reccraft.operators.topk import block_top_k
from reccraft.sources.model_store import FactorModel


def recommend_for_users(model: FactorModel, k: int = 10, users: DataFrame | None = None,
                        seen: DataFrame | None = None, items: DataFrame | None = None) -> DataFrame:
    """Best ``k`` items per user of the model by rounded dot product.

    ``users`` (``user_id``) restricts the users; the subset is applied to the
    factor table before blocking. ``seen`` (``user_id, item_id``) pairs are
    removed before the cut, so lists stay ``k`` long while candidates last.
    ``items`` (``item_id``) restricts the candidates.
    """
    q = model.users
    if users is not None:
        wanted = users.select(F.col("user_id").alias("id")).distinct()
        q = q.join(wanted, "id", "left_semi")
        if seen is not None:
            # Only the requested users' seen pairs travel into the blocks.
            seen = seen.join(wanted.withColumnRenamed("id", "user_id"), "user_id", "left_semi")
    c = model.items
    if items is not None:
        c = c.join(items.select(F.col("item_id").alias("id")).distinct(), "id", "left_semi")
    ex = None
    if seen is not None:
        ex = seen.select(F.col("user_id").alias("query_id"), F.col("item_id").alias("candidate_id"))
    top = block_top_k(q, c, k, exclude=ex)
    return top.select(F.col("query_id").alias("user_id"), F.col("candidate_id").alias("item_id"),
                      "score", "rank")


def recommend_for_items(model: FactorModel, k: int = 10, items: DataFrame | None = None,
                        seen: DataFrame | None = None) -> DataFrame:
    """Best ``k`` users per item (``item_id, user_id, score, rank``)."""
    q = model.items
    if items is not None:
        wanted = items.select(F.col("item_id").alias("id")).distinct()
        q = q.join(wanted, "id", "left_semi")
        if seen is not None:
            seen = seen.join(wanted.withColumnRenamed("id", "item_id"), "item_id", "left_semi")
    ex = None
    if seen is not None:
        ex = seen.select(F.col("item_id").alias("query_id"), F.col("user_id").alias("candidate_id"))
    top = block_top_k(q, model.users, k, exclude=ex)
    return top.select(F.col("query_id").alias("item_id"), F.col("candidate_id").alias("user_id"),
                      "score", "rank")


def exclude_seen(candidates: DataFrame, ratings: DataFrame) -> DataFrame:
    """Drop candidate rows whose (user_id, item_id) is rated; ranks unchanged."""
    return candidates.join(ratings.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")


def fill_cold_start(recs: DataFrame, users: DataFrame, popular: DataFrame) -> DataFrame:
    """A list for every user of ``users``: its model rows (``source`` =
    ``model``) or else the popular list (``source`` = ``popular``).

    The popular list is at most k rows; it enters as one array-valued scalar
    subquery and is exploded per cold user, so no join pairs users with it.
    """
    u = users.select("user_id").distinct()
    model_rows = (recs.join(u, "user_id", "left_semi")
                  .select("user_id", "item_id", "score", "rank", F.lit("model").alias("source")))
    pop = popular.groupBy().agg(F.array_sort(F.collect_list(
        F.struct("rank", "item_id", "score"))).alias("l")).scalar()
    cold = u.join(recs.select("user_id").distinct(), "user_id", "left_anti")
    cold_rows = (cold.select("user_id", F.explode(pop).alias("p"))
                 .select("user_id", "p.item_id", "p.score", "p.rank", F.lit("popular").alias("source")))
    return model_rows.unionByName(cold_rows)
