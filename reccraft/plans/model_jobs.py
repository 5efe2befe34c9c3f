"""Jobs that train, load, check, refresh and evaluate factor models."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reccraft.functions import is_finite_vector
from reccraft.operators import als as als_ops
from reccraft.operators import baseline as bops
from reccraft.operators import metrics as mops
from reccraft.operators import ratings as rops
from reccraft.operators.export import export_key_value
from reccraft.operators.popular import popular_unseen
from reccraft.operators.recommend import recommend_for_users
from reccraft.operators.scoring import predict
from reccraft.plans.common import chosen_model, job_dir, materialize, publish, ratings_r, split_r
from reccraft.plans.log_jobs import ingest_rating_events
from reccraft.session import new_run_id
from reccraft.sources import model_store
from reccraft.sources.model_store import FactorModel
from reccraft.sources.tables import rating_events, read_table

# Grid searched by ``tune_als_grid``: rank (outer) by regularisation (inner).
TUNE_RANKS = (5, 10, 20)
TUNE_REGS = (0.01, 0.1, 1.0)


def factor_rows(model: FactorModel) -> DataFrame:
    """``side, id, features`` for both factor tables."""
    return (model.users.select(F.lit("user").alias("side"), "id", "features")
            .unionByName(model.items.select(F.lit("item").alias("side"), "id", "features")))


def flat_factor_rows(model: FactorModel) -> DataFrame:
    """``side, id, dim, value``: one row per vector component."""
    return factor_rows(model).select("side", "id", F.posexplode("features").alias("dim", "value"))


def _train_and_save(spark: SparkSession, ratings: DataFrame, store: str, rank: int = 10, max_iter: int = 10,
                    reg: float = 0.1, seed: int = 42, implicit: bool = False) -> FactorModel:
    """Fit ALS under a new model_id, save it and load it back. The run is
    recorded ``failed`` with its start time before the fit begins."""
    model_id, started = f"{'implicit' if implicit else 'als'}-{new_run_id()}", _dt.datetime.now(_dt.timezone.utc)
    model_store.record_run(spark, store, {"model_id": model_id, "rank": rank, "max_iter": max_iter,
                                          "reg_param": reg, "seed": seed}, "failed", started)
    model_store.save_model(als_ops.fit_als(ratings, rank, max_iter, reg, seed, model_id, implicit=implicit), store, started)
    return model_store.load_saved_model(spark, store, model_id)


def train_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                rank: int = 10, max_iter: int = 10, reg: float = 0.1, seed: int = 42) -> DataFrame:
    """Fit ALS on R and save it in a model store under a new model_id.

    The run is recorded ``failed`` before the fit starts and
    ``complete`` after both factor tables commit. Returns the saved factors
    (``side, id, features``), read back from the store.
    """
    store = job_dir(spark, "models", out_dir, data_dir)
    ratings = materialize(ratings_r(spark, data_dir))
    return factor_rows(_train_and_save(spark, ratings, store, rank, max_iter, reg, seed))


def train_implicit_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         rank: int = 10, max_iter: int = 10, reg: float = 0.1, seed: int = 42) -> DataFrame:
    """Fit ALS on interactions instead of stars and save it as ``train_model``
    does, in a store of its own: its scores are preferences, not ratings.

    Every event counts, with or without a usable rating, so titles that people
    engage with are placed too. Returns the saved factors.
    """
    store = job_dir(spark, "implicit_models", out_dir, data_dir)
    pairs = materialize(rops.interactions(rating_events(spark, data_dir)))
    return factor_rows(_train_and_save(spark, pairs, store, rank, max_iter, reg, seed, implicit=True))


def fit_als_factors_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors of R from a stated start, the same to the last bit in every run."""
    return factor_rows(als_ops.fit_als_exact(ratings_r(spark, data_dir)))


def save_and_reload_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Persist the chosen model to a store, load it back, flatten the copy."""
    model = chosen_model(spark, data_dir)
    store = job_dir(spark, "saved_models", out_dir, data_dir)
    run = model_store.choose_run(read_table(spark, data_dir, "model_runs"), model.model_id)
    model_store.save_model(model, store, run["trained_at"])
    return flat_factor_rows(model_store.load_saved_model(spark, store, model.model_id))


def factor_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved factor rows scoring must not use, for every run, first issue wins:
    unknown_run, null_vector, wrong_length, non_finite, zero_vector, repeated."""
    runs = model_store.resolve_runs(read_table(spark, data_dir, "model_runs")).select("model_id", "rank")
    sides = (read_table(spark, data_dir, "user_factors").withColumn("side", F.lit("user"))
             .unionByName(read_table(spark, data_dir, "item_factors").withColumn("side", F.lit("item"))))
    per_key = (sides.groupBy("side", "model_id", "id")
               .agg(F.count("*").alias("n_rows"), F.first("features", ignorenulls=False).alias("features")))
    j = per_key.join(runs, "model_id", "left")
    f = F.col("features")
    issue = (F.when(F.col("rank").isNull(), F.lit("unknown_run"))
             .when(f.isNull(), F.lit("null_vector"))
             .when(F.size(f) != F.col("rank"), F.lit("wrong_length"))
             .when(~is_finite_vector(f), F.lit("non_finite"))
             .when(F.forall(f, lambda x: x == 0), F.lit("zero_vector"))
             .when(F.col("n_rows") > 1, F.lit("repeated")))
    return (j.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("side", "model_id", "id", "issue", "n_rows"))


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users, items and pairs of R the chosen model can score."""
    r = ratings_r(spark, data_dir)
    m = chosen_model(spark, data_dir)
    ku = m.users.select(F.col("id").alias("user_id"), F.lit(True).alias("ku"))
    ki = m.items.select(F.col("id").alias("item_id"), F.lit(True).alias("ki"))
    j = r.join(ku, "user_id", "left").join(ki, "item_id", "left")
    agg = j.groupBy().agg(
        F.count_distinct("user_id").alias("u"), F.count_distinct(F.when(F.col("ku"), F.col("user_id"))).alias("uk"),
        F.count_distinct("item_id").alias("i"), F.count_distinct(F.when(F.col("ki"), F.col("item_id"))).alias("ik"),
        F.count("*").alias("p"), F.count(F.when(F.col("ku") & F.col("ki"), F.lit(1))).alias("pk"))
    rows = F.array(
        F.struct(F.lit("user").alias("side"), F.col("u").alias("n_ids"), F.col("uk").alias("n_known")),
        F.struct(F.lit("item").alias("side"), F.col("i").alias("n_ids"), F.col("ik").alias("n_known")),
        F.struct(F.lit("pair").alias("side"), F.col("p").alias("n_ids"), F.col("pk").alias("n_known")))
    return (agg.select(F.explode(rows).alias("s"))
            .select("s.side", "s.n_ids", "s.n_known", (F.col("s.n_ids") - F.col("s.n_known")).alias("n_unknown")))


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out pairs scored by the chosen model; unscorable pairs dropped."""
    _, test = split_r(spark, data_dir)
    return predict(chosen_model(spark, data_dir), test, cold_start="drop")


def predict_ratings_keep_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out pairs scored by the chosen model; unscorable ones get null."""
    _, test = split_r(spark, data_dir)
    return predict(chosen_model(spark, data_dir), test, cold_start="null")


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out pairs predicted by mean + item bias + user bias (undamped)."""
    train, test = split_r(spark, data_dir)
    return bops.baseline_predict(bops.fit_baseline(train), test)


def baseline_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = split_r(spark, data_dir)
    return bops.bias_table(bops.fit_baseline(train))


def rating_metrics_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return mops.rating_metrics(predict_ratings_keep_unknown(spark, data_dir))


def rating_metrics_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return mops.rating_metrics(baseline_predictions(spark, data_dir))


def rating_metrics_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = split_r(spark, data_dir)
    return mops.rating_metrics(bops.global_mean_predict(train, test))


def ranking_metrics_model(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List quality of the chosen model with training pairs as the seen set.

    Only users with a relevant held-out rating enter the means, so lists are
    scored for those users only.
    """
    train, test = split_r(spark, data_dir)
    judged = test.filter(F.col("rating") >= 4.0).select("user_id").distinct()
    recs = recommend_for_users(chosen_model(spark, data_dir), k, users=judged, seen=train)
    return mops.ranking_metrics(recs, test, k)


def ranking_metrics_popular(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List quality of the unseen-popular fallback."""
    r = ratings_r(spark, data_dir)
    train, test = rops.train_test(r)
    return mops.ranking_metrics(popular_unseen(r, train, k), test, k)


def tune_als_grid(spark: SparkSession, data_dir: str, max_iter: int = 10, seed: int = 42) -> DataFrame:
    """Held-out RMSE for each (rank, reg) of the grid, rank outer and reg
    inner; the lowest is flagged (ties to the earlier entry)."""
    grid = [{"rank": r, "max_iter": max_iter, "reg": g, "seed": seed} for r in TUNE_RANKS for g in TUNE_REGS]
    return als_ops.tune_als(ratings_r(spark, data_dir), grid, seed=seed)


def model_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE/MAE of the global mean, the bias baseline and a fresh ALS fit."""
    train, test = split_r(spark, data_dir)
    train = materialize(train)
    gm = mops.error_summary(bops.global_mean_predict(train, test)).select(F.lit("global_mean").alias("method"), "*")
    bl = mops.error_summary(bops.baseline_predict(bops.fit_baseline(train), test)).select(
        F.lit("baseline").alias("method"), "*")
    model = als_ops.fit_als(train)
    al = mops.error_summary(als_ops.predict_als(model, test)).select(F.lit("als").alias("method"), "*")
    return gm.unionByName(bl).unionByName(al)


def fold_in_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors for users of R the chosen model does not know, solved against
    its item vectors with its regularisation (scaled by each user's count)."""
    m = chosen_model(spark, data_dir)
    r = ratings_r(spark, data_dir)
    new_users = r.join(m.users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    x = als_ops.fold_in(new_users, m.items, m.rank, m.reg_param)
    return x.select(F.col("id").alias("user_id"), "features")


def als_sweeps_from_saved_model(spark: SparkSession, data_dir: str, sweeps: int = 2) -> DataFrame:
    """Two ALS sweeps on current ratings, starting from the chosen model's
    item vectors; ``side, id, features`` after each side's last step."""
    m = chosen_model(spark, data_dir)
    x, y = als_ops.als_sweeps(ratings_r(spark, data_dir), m.items, m.rank, m.reg_param, sweeps)
    return (x.select(F.lit("user").alias("side"), "id", "features")
            .unionByName(y.select(F.lit("item").alias("side"), "id", "features")))


def nightly_user_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 k: int = 10) -> DataFrame:
    """End to end: rating log -> R -> ALS -> ten unseen titles per user ->
    key-value table for the serving store.

    R and the quarantine are written first (validated, de-duplicated), the
    model is trained on the written R and saved under a new run id, and the
    key-value table is written as a new version that replaces the previous
    one whole. Every user of R gets up to ``k`` items of R it has not rated.
    """
    root = job_dir(spark, "nightly", out_dir, data_dir)
    r = ingest_rating_events(spark, data_dir, f"{root}/ratings_log")
    saved = _train_and_save(spark, r, f"{root}/models")
    lists = recommend_for_users(saved, k, seen=r)
    return publish(export_key_value(lists, "user_id", "item_id", "user"), f"{root}/key_value")
