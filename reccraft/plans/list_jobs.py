"""Jobs that produce, compare and publish ranked lists from a saved model."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reccraft.functions import norm
from reccraft.operators import export as xops
from reccraft.operators.approx import ivf_top_k
from reccraft.operators.diversity import diversified_lists
from reccraft.operators.graph_walk import walk_lists
from reccraft.operators import popular as pops
from reccraft.operators import recommend as recs
from reccraft.operators import similarity as sims
from reccraft.operators.reasons import reasons
from reccraft.operators.segments import taste_segments as segment_users
from reccraft.plans.common import chosen_model, job_dir, materialize, previous_model_id, publish, ratings_r
from reccraft.sources import storage, tables

K = 10


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unseen titles for every user the chosen model knows."""
    return recs.recommend_for_users(chosen_model(spark, data_dir), K, seen=ratings_r(spark, data_dir))


def recommend_including_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten titles per user of the model, seen or not (raw candidates)."""
    return recs.recommend_for_users(chosen_model(spark, data_dir), K)


def exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw candidate lists minus rated titles; ranks keep their gaps."""
    return recs.exclude_seen(recommend_including_seen(spark, data_dir), ratings_r(spark, data_dir))


def recommend_for_new_members(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """Ten unseen titles for members who joined during ``year`` (UTC).

    The member subset is applied to the user factors before scoring.
    """
    lo = int(_dt.datetime(year, 1, 1, tzinfo=_dt.timezone.utc).timestamp() * 1_000_000)
    hi = int(_dt.datetime(year + 1, 1, 1, tzinfo=_dt.timezone.utc).timestamp() * 1_000_000)
    joined = F.unix_micros(F.col("joined_at"))
    new = tables.members(spark, data_dir).filter((joined >= lo) & (joined < hi)).select("user_id")
    return recs.recommend_for_users(chosen_model(spark, data_dir), K, users=new,
                                    seen=ratings_r(spark, data_dir))


def recommend_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every title, the ten users most likely to rate it highly who have not."""
    return recs.recommend_for_items(chosen_model(spark, data_dir), K, seen=ratings_r(spark, data_dir))


def fill_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """A list for every member: model rows, else the popular list."""
    members = tables.members(spark, data_dir)
    r = ratings_r(spark, data_dir)
    model_lists = materialize(recs.recommend_for_users(chosen_model(spark, data_dir), K, seen=r))
    return recs.fill_cold_start(model_lists, members, pops.popular_items(r, K, by="count"))


def recommendations_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users' lists with each title's display name (null if unknown)."""
    titles = tables.movies(spark, data_dir).select("item_id", "title")
    return (recommend_for_users(spark, data_dir).join(titles, "item_id", "left")
            .select("user_id", "rank", "item_id", "title"))


def similar_items_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return sims.similar_by_factors(chosen_model(spark, data_dir).items, K)


def similar_users_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return sims.similar_by_factors(chosen_model(spark, data_dir).users, K)


def similar_items_by_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sims.similar_by_ratings(ratings_r(spark, data_dir), K)


def similar_items_by_ratings_capped(spark: SparkSession, data_dir: str, max_per_user: int = 100) -> DataFrame:
    return sims.similar_by_ratings(ratings_r(spark, data_dir), K, max_per_user=max_per_user)


def neighbors_for_unknown_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten known titles for each title the chosen model cannot place, such as
    a new one: those with the most alike genres, more rated ones first."""
    titles = tables.movies(spark, data_dir).select(F.col("item_id").alias("id"), pops.clean_genres(F.col("genres")).alias("tags"))
    known = chosen_model(spark, data_dir).items.select("id")
    rated = ratings_r(spark, data_dir).groupBy(F.col("item_id").alias("id")).agg(F.count("*").alias("n"))
    placed = (titles.join(known, "id", "left_semi").join(rated, "id", "left")
              .select("id", "tags", F.coalesce("n", F.lit(0)).alias("weight")))
    return sims.similar_by_sets(titles.join(known, "id", "left_anti"), placed, K)


def graph_walk_user_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unseen titles for each user with ratings but without a vector in the
    chosen model, from random walks over who rated what."""
    r = materialize(ratings_r(spark, data_dir))
    known = chosen_model(spark, data_dir).users.select(F.col("id").alias("user_id"))
    return walk_lists(r, r.select("user_id").distinct().join(known, "user_id", "left_anti"), K)


def diversified_user_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unseen titles per user that are not all of one genre."""
    genres = tables.movies(spark, data_dir).select("item_id", pops.clean_genres(F.col("genres")).alias("tags"))
    return diversified_lists(chosen_model(spark, data_dir), genres, K, seen=ratings_r(spark, data_dir))


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """"Because you liked ...": the liked title behind each recommended one."""
    model, r = chosen_model(spark, data_dir), materialize(ratings_r(spark, data_dir))
    lists = materialize(recs.recommend_for_users(model, K, seen=r))
    return reasons(lists, r, model.items, model.rank, model.reg_param)


def taste_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Twenty groups of users with like taste. The centres are stored, so that
    new users can be placed without regrouping."""
    placed, centres = segment_users(chosen_model(spark, data_dir).users)
    publish(centres, f"{job_dir(spark, 'taste_segments', out_dir, data_dir)}/centres")
    return placed


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the catalog reached by the users' lists and the most listed title."""
    lists = materialize(recommend_for_users(spark, data_dir))
    n_catalog = tables.movies(spark, data_dir).select(F.count_distinct("item_id")).scalar()
    per_item = lists.groupBy("item_id").agg(F.count_distinct("user_id").alias("n"))
    top = per_item.groupBy().agg(F.max(F.struct("n", (-F.col("item_id")).alias("neg"))).alias("t")).scalar()
    summary = lists.groupBy().agg(F.count_distinct("item_id").alias("n_recommended"),
                                  F.count_distinct("user_id").alias("n_lists"))
    return summary.select(
        n_catalog.alias("n_catalog"), "n_recommended",
        F.try_divide(F.col("n_recommended"), n_catalog).cast("double").alias("coverage"),
        "n_lists", (-top.getField("neg")).alias("top_item"), top.getField("n").alias("top_item_lists"))


def _approx_neighbors(factors: DataFrame, probe_fraction: float) -> DataFrame:
    factors = factors.filter(norm(F.col("features")) > 0)
    top = ivf_top_k(factors, factors, K, exclude_same_id=True, cosine=True, probe_fraction=probe_fraction)
    return top.select(F.col("query_id").alias("id"), F.col("candidate_id").alias("neighbor_id"),
                      F.col("score").alias("similarity"), "rank")


def approx_similar_items(spark: SparkSession, data_dir: str, probe_fraction: float = 0.1) -> DataFrame:
    """Each title's ten nearest titles by factor cosine from an IVF index."""
    return _approx_neighbors(chosen_model(spark, data_dir).items, probe_fraction)


def approx_similar_users(spark: SparkSession, data_dir: str, probe_fraction: float = 0.1) -> DataFrame:
    """Each user's ten nearest users by factor cosine from an IVF index, for
    look-alike audiences in member bases too large to compare all pairs."""
    return _approx_neighbors(chosen_model(spark, data_dir).users, probe_fraction)


def approx_recommend_for_items(spark: SparkSession, data_dir: str, probe_fraction: float = 0.1) -> DataFrame:
    """Ten likely users per title, who have not rated it, from an IVF index
    over the user vectors."""
    model = chosen_model(spark, data_dir)
    seen = ratings_r(spark, data_dir).select(F.col("item_id").alias("query_id"),
                                             F.col("user_id").alias("candidate_id"))
    top = ivf_top_k(model.items, model.users, K, exclude=seen, probe_fraction=probe_fraction)
    return top.select(F.col("query_id").alias("item_id"), F.col("candidate_id").alias("user_id"), "score", "rank")


def approx_user_recommendations(spark: SparkSession, data_dir: str, probe_fraction: float = 0.1) -> DataFrame:
    """Ten unseen titles per user from an IVF index over the item vectors."""
    model = chosen_model(spark, data_dir)
    seen = ratings_r(spark, data_dir).select(F.col("user_id").alias("query_id"),
                                             F.col("item_id").alias("candidate_id"))
    top = ivf_top_k(model.users, model.items, K, exclude=seen, probe_fraction=probe_fraction)
    return top.select(F.col("query_id").alias("user_id"), F.col("candidate_id").alias("item_id"), "score", "rank")


# --- key-value exports ------------------------------------------------------

def _export(spark: SparkSession, kv: DataFrame, job: str, out_dir: str | None, data_dir: str) -> DataFrame:
    return publish(kv, f"{job_dir(spark, job, out_dir, data_dir)}/key_value")


def user_lists(spark: SparkSession, data_dir: str, model_id: str | None = None) -> DataFrame:
    """``user:<id>`` -> ten unseen titles from a saved model."""
    lists = recs.recommend_for_users(chosen_model(spark, data_dir, model_id), K,
                                     seen=ratings_r(spark, data_dir))
    return xops.export_key_value(lists, "user_id", "item_id", "user")


def user_lists_from_saved_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _export(spark, user_lists(spark, data_dir), "user_lists", out_dir, data_dir)


def similar_items_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    kv = xops.export_key_value(similar_items_by_factors(spark, data_dir), "id", "neighbor_id", "item")
    return _export(spark, kv, "similar_items", out_dir, data_dir)


def rating_neighbors_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    kv = xops.export_key_value(similar_items_by_ratings(spark, data_dir), "id", "neighbor_id", "item")
    return _export(spark, kv, "rating_neighbors", out_dir, data_dir)


def item_audience_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    kv = xops.export_key_value(recommend_for_items(spark, data_dir), "item_id", "user_id", "audience")
    return _export(spark, kv, "item_audience", out_dir, data_dir)


def member_lists_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    kv = xops.export_key_value(fill_cold_start(spark, data_dir), "user_id", "item_id", "user")
    return _export(spark, kv, "member_lists", out_dir, data_dir)


def popular_list_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row, ``popular:count`` -> the global most-rated list."""
    top = pops.popular_items(ratings_r(spark, data_dir), K, by="count").withColumn("list", F.lit("count"))
    kv = xops.export_key_value(top, "list", "item_id", "popular")
    return _export(spark, kv, "popular_list", out_dir, data_dir)


def model_list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: how the served list moves from the older to the newer model."""
    r = ratings_r(spark, data_dir)
    old = recs.recommend_for_users(chosen_model(spark, data_dir, previous_model_id(spark, data_dir)), K, seen=r)
    new = recs.recommend_for_users(chosen_model(spark, data_dir), K, seen=r)
    return xops.list_overlap(old, new)


def serving_store_delta(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sets and deletes that move the store from the older model's lists to
    the newer one's, applied to the stored key-value table.

    The stored table starts as the older lists when nothing is stored yet.
    """
    old = materialize(user_lists(spark, data_dir, previous_model_id(spark, data_dir)))
    new = user_lists(spark, data_dir)
    delta = xops.key_value_delta(old, new)
    root = job_dir(spark, "serving_store", out_dir, data_dir)
    stored = storage.read_latest(spark, f"{root}/key_value")
    if stored is None:
        stored = publish(old, f"{root}/key_value")
    delta = publish(delta, f"{root}/delta")
    publish(xops.apply_delta(stored, delta), f"{root}/key_value")
    return delta
