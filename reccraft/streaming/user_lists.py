"""Every user's list kept current while ratings stream in.

Between trainings the titles' vectors stay as they are; a user's own vector is
a small least-squares fit to the user's ratings. So a batch of events changes
the lists of the users in it and no others: their whole histories are read from
the stored ratings, their vectors refitted and their unseen titles ranked again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reccraft.operators.als import fold_in
from reccraft.operators.topk import block_top_k
from reccraft.session import checkpoint
from reccraft.sources.model_store import FactorModel
from reccraft.streaming.sinks import MergeSink


class UserListsSink:
    """Two log-structured tables: the ratings so far and the lists so far.

    A batch writes one row for each of its users to the lists: the batch number
    and the whole new list, which replaces any of an earlier batch, also when no
    title is left to offer. Every write depends only on the ratings up to the
    batch, so a replayed batch writes the same again.
    """

    def __init__(self, ratings: MergeSink, root: str, model: FactorModel, k: int = 10):
        self.ratings = ratings
        self.lists = MergeSink(root, ["user_id"], {"latest": "max"}, lambda b: b)
        self.model = model
        self.k = k

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.ratings(batch, batch_id)
        spark = batch.sparkSession
        users = self.ratings.delta(spark, batch_id).select("user_id").distinct()
        history = checkpoint(self.ratings.read(spark, batch_id).join(users, "user_id", "left_semi"))
        vectors = checkpoint(fold_in(history, self.model.items, self.model.rank, self.model.reg_param))
        seen = history.select(F.col("user_id").alias("query_id"), F.col("item_id").alias("candidate_id"))
        ranked = (block_top_k(vectors, self.model.items, self.k, exclude=seen)
                  .groupBy(F.col("query_id").alias("user_id"))
                  .agg(F.array_sort(F.collect_list(F.struct("rank", F.col("candidate_id").alias("item_id"), "score"))).alias("list")))
        none = F.array().cast("array<struct<rank: int, item_id: bigint, score: double>>")
        latest = F.struct(F.lit(batch_id).cast("bigint").alias("batch_id"), F.coalesce("list", none).alias("list"))
        self.lists(users.join(ranked, "user_id", "left").select("user_id", latest.alias("latest")), batch_id)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """``user_id, item_id, score, rank`` of all users' current lists."""
        state = self.lists.read(spark)
        if state is None:
            return None
        return (state.select("user_id", F.explode("latest.list").alias("x"))
                .select("user_id", "x.item_id", "x.score", "x.rank"))
