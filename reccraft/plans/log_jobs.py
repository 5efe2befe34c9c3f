"""Jobs over the live rating log: ingest, clean, validate, summarise, rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reccraft.operators import popular as pops
from reccraft.operators import ratings as rops
from reccraft.operators import stats as sops
from reccraft.plans.common import job_dir, publish, ratings_r
from reccraft.sources import tables


def ingest_rating_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rating log -> ratings table R, invalid events set aside.

    Reads the log with its explicit schema, quarantines invalid events (one
    per event_id, with a reason), and writes R and the quarantine as new
    versions, so a rerun after a stop replaces both whole. Returns R.
    """
    events = tables.rating_events(spark, data_dir)
    root = job_dir(spark, "ingest_rating_events", out_dir, data_dir)
    publish(rops.quarantine_events(events), f"{root}/quarantine")
    return publish(rops.ratings_from_events(events), f"{root}/ratings")


def clean_rating_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A de-duplicated, normalised copy of the log, written as a new version."""
    cleaned = rops.clean_log(tables.rating_events(spark, data_dir))
    return publish(cleaned, f"{job_dir(spark, 'clean_rating_log', out_dir, data_dir)}/events")


def ratings_from_events_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per pair with re-rates merged by their mean, and the event count."""
    return rops.ratings_from_events(tables.rating_events(spark, data_dir), combine="mean", check_ids=False)


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's last rating by event time."""
    return rops.latest_per_pair(tables.rating_events(spark, data_dir))


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that break a ratings invariant, with the first broken rule."""
    return rops.validate_events(tables.rating_events(spark, data_dir))


def validate_rating_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events pointing at accounts or titles missing from the catalogs."""
    return rops.validate_references(tables.rating_events(spark, data_dir),
                                    tables.members(spark, data_dir), tables.movies(spark, data_dir))


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """R with ``is_train`` from the fixed hash split."""
    return rops.with_split(ratings_r(spark, data_dir))


def cold_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with no usable rating (no pair in R), with their join time."""
    users = (tables.rating_events(spark, data_dir).filter(rops.valid_event())
             .select("user_id").distinct())
    return (tables.members(spark, data_dir).select("user_id", "joined_at")
            .join(users, "user_id", "left_anti"))


def unrated_catalog_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles nobody has rated."""
    items = (tables.rating_events(spark, data_dir).filter(rops.valid_event())
             .select("item_id").distinct())
    return (tables.movies(spark, data_dir).select("item_id", "title", "added_at")
            .join(items, "item_id", "left_anti"))


def rating_stats_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return sops.rating_stats(ratings_r(spark, data_dir))


def rating_stats_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return sops.rating_stats(ratings_r(spark, data_dir), by="user_id")


def rating_stats_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return sops.rating_stats(ratings_r(spark, data_dir), by="item_id")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return sops.rating_stats(ratings_r(spark, data_dir), by="rating")


def rating_stats_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return sops.stats_by_client(tables.rating_events(spark, data_dir))


def monthly_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sops.monthly_activity(tables.rating_events(spark, data_dir))


def guest_account_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the log and of R the shared guest account (user 1) holds."""
    return sops.guest_impact(tables.rating_events(spark, data_dir), ratings_r(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delays per client: late share, largest delay, clocks ahead."""
    return sops.late_arrival_profile(tables.rating_events(spark, data_dir))


def popular_items_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return pops.popular_items(ratings_r(spark, data_dir), by="count")


def popular_items_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return pops.popular_items(ratings_r(spark, data_dir), by="mean")


def popular_items_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return pops.popular_by_genre(ratings_r(spark, data_dir), tables.movies(spark, data_dir))


def approx_distinct_raters(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct raters per title (HyperLogLog++, ~2% error)."""
    ev = tables.rating_events(spark, data_dir).filter(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    return ev.groupBy("item_id").agg(F.approx_count_distinct("user_id", rsd).alias("n_users_approx"))


def approx_median_rating(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median rating per title (Greenwald-Khanna sketch)."""
    return (ratings_r(spark, data_dir).groupBy("item_id")
            .agg(F.percentile_approx("rating", 0.5, accuracy).alias("median_approx")))
