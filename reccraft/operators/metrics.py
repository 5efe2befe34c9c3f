"""Quality measures: rating error and top-k list quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rating_metrics(predictions: DataFrame, label: str = "rating",
                   prediction: str = "prediction") -> DataFrame:
    """RMSE, MSE, MAE and R^2 over rows with a prediction, plus the counts of
    scored and unscored rows, in one aggregate pass.

    ``R^2 = 1 - MSE / var_pop(label)`` over the scored rows, which equals
    ``1 - SSE / SST``; it is null when the labels do not vary.
    """
    scored = F.col(prediction).isNotNull()
    err = F.when(scored, F.col(prediction) - F.col(label))
    agg = predictions.groupBy().agg(
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop(F.when(scored, F.col(label))).alias("var"),
        F.count(F.when(scored, F.lit(1))).alias("n_scored"),
        F.count(F.when(~scored, F.lit(1))).alias("n_unscored"))
    return agg.select(
        F.sqrt("mse").alias("rmse"), "mse", "mae",
        F.when(F.col("var") > 0, F.lit(1.0) - F.col("mse") / F.col("var")).alias("r2"),
        "n_scored", "n_unscored")


def error_summary(predictions: DataFrame, label: str = "rating",
                  prediction: str = "prediction") -> DataFrame:
    """``rmse, mae, n_scored`` over rows with a prediction."""
    m = rating_metrics(predictions, label, prediction)
    return m.select("rmse", "mae", "n_scored")


MEASURES = ("precision_at_k", "recall_at_k", "map_at_k", "ndcg_at_k")


def user_ranking_metrics(recs: DataFrame, test: DataFrame, k: int = 10,
                         relevant_at: float = 4.0) -> DataFrame:
    """Each user's precision, recall, average precision and NDCG at ``k``.

    ``recs``: ``user_id, item_id, rank``. Relevant items are test pairs rated
    at least ``relevant_at``. Users are those with a relevant item; a user
    without a list scores 0. With ``n`` relevant items and ``m = min(n, k)``:
    precision = hits / k, recall = hits / n, AP = sum over hits at rank r of
    (hits within 1..r) / r, divided by m; NDCG = sum over hits of
    1 / log2(r + 1) over the same sum for ranks 1..m.
    """
    relevant = test.filter(F.col("rating") >= relevant_at).select("user_id", "item_id")
    n_rel = relevant.groupBy("user_id").agg(F.count("*").alias("n_rel"))
    hits = (recs.filter(F.col("rank") <= k).select("user_id", "item_id", "rank")
            .join(relevant, ["user_id", "item_id"]))
    running = F.row_number().over(Window.partitionBy("user_id").orderBy("rank"))
    per_hit = hits.select("user_id", "rank", running.alias("nth"))
    per_user = per_hit.groupBy("user_id").agg(
        F.count("*").alias("hits"),
        F.sum(F.col("nth") / F.col("rank")).alias("ap_sum"),
        F.sum(F.lit(1.0) / F.log2(F.col("rank") + 1)).alias("dcg"))
    u = n_rel.join(per_user, "user_id", "left").fillna(0, subset=["hits", "ap_sum", "dcg"])
    m = F.least(F.col("n_rel"), F.lit(k))
    idcg = F.aggregate(F.sequence(F.lit(1), m.cast("int")), F.lit(0.0),
                       lambda acc, r: acc + F.lit(1.0) / F.log2(r + 1))
    return u.select(
        "user_id",
        (F.col("hits") / F.lit(float(k))).alias("precision_at_k"),
        (F.col("hits") / F.col("n_rel")).alias("recall_at_k"),
        (F.col("ap_sum") / m).alias("map_at_k"),
        (F.col("dcg") / idcg).alias("ndcg_at_k"))


def ranking_metrics(recs: DataFrame, test: DataFrame, k: int = 10,
                    relevant_at: float = 4.0) -> DataFrame:
    """The means of ``user_ranking_metrics`` over all users, and their number."""
    per = user_ranking_metrics(recs, test, k, relevant_at)
    return per.groupBy().agg(F.count("*").alias("n_users"), *(F.avg(m).alias(m) for m in MEASURES))
