"""Summaries of ratings: size, spread and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reccraft.functions import valid_rating
from reccraft.operators.ratings import distinct_events, normalise_client


def rating_stats(ratings: DataFrame, by: str | None = None) -> DataFrame:
    """Count, distinct users and items, mean, population deviation, minimum
    and maximum of the ratings, overall or per value of ``by``.

    ``ratings`` holds one row per (user_id, item_id), so within one user the
    distinct item count equals the row count (and the other way round);
    those cases skip the distinct aggregation.
    """
    n = F.count("*").alias("n_ratings")
    if by == "user_id":
        n_users, n_items = F.lit(1).cast("bigint"), F.count("*")
    elif by == "item_id":
        n_users, n_items = F.count("*"), F.lit(1).cast("bigint")
    else:
        n_users, n_items = F.count_distinct("user_id"), F.count_distinct("item_id")
    aggs = [n, n_users.alias("n_users"), n_items.alias("n_items"),
            F.avg("rating").alias("mean_rating"),
            F.stddev_pop("rating").alias("stddev_rating"),
            F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating")]
    grouped = ratings.groupBy(by) if by else ratings.groupBy()
    return grouped.agg(*aggs)


def _usable_events(events: DataFrame) -> DataFrame:
    """Distinct events with user, item and a finite 1-5 rating (ids unchecked)."""
    return distinct_events(
        events.filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
                      & valid_rating(F.col("rating"))))


def stats_by_client(events: DataFrame) -> DataFrame:
    """Events, distinct users and mean rating per normalised client name."""
    ev = _usable_events(events).withColumn("client", normalise_client(F.col("client")))
    return ev.groupBy("client").agg(F.count("*").alias("n_events"),
                                   F.count_distinct("user_id").alias("n_users"),
                                   F.avg("rating").alias("mean_rating"))


def utc_date(ts: F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def monthly_activity(events: DataFrame) -> DataFrame:
    """Events, distinct users and items and mean rating per UTC month of
    ``rated_at``; late arrivals count in the month they were rated."""
    ev = _usable_events(events.filter(F.col("rated_at").isNotNull()))
    month = F.trunc(utc_date(F.col("rated_at")), "month")
    return ev.groupBy(month.alias("month")).agg(
        F.count("*").alias("n_events"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.avg("rating").alias("mean_rating"))


def guest_impact(events: DataFrame, ratings: DataFrame, guest_id: int = 1) -> DataFrame:
    """Share of distinct events and of rating pairs that belong to one account,
    and the number of item pairs that account co-rates.

    Two single-row aggregates; the pair counts enter the event row as a
    scalar subquery, so no join or driver round trip is needed.
    """
    pairs = ratings.groupBy().agg(F.struct(
        F.count(F.when(F.col("user_id") == guest_id, F.lit(1))).alias("n_pairs"),
        F.count("*").alias("all_pairs")).alias("p")).scalar()
    ev = events.select("event_id", "user_id").groupBy().agg(
        F.count_distinct("event_id").alias("all_events"),
        F.count_distinct(F.when(F.col("user_id") == guest_id, F.col("event_id"))).alias("n_events"))
    n_pairs = pairs.getField("n_pairs")
    return ev.select(
        "n_events",
        F.try_divide(F.col("n_events"), F.col("all_events")).cast("double").alias("share_events"),
        n_pairs.alias("n_pairs"),
        F.try_divide(n_pairs, pairs.getField("all_pairs")).cast("double").alias("share_pairs"),
        (n_pairs * (n_pairs - 1) / 2).cast("bigint").alias("n_co_pairs"))


def late_arrival_profile(events: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """How late rating events arrive, per normalised client.

    Over distinct events with both timestamps: ``n_events``, ``n_late``
    (received more than ``late_after_hours`` after being rated),
    ``share_late``, ``max_delay_days`` (largest arrival delay) and
    ``n_clock_ahead`` (rated_at after received_at: a device clock running
    ahead). These figures size watermark delays for the streaming jobs.
    """
    ev = distinct_events(events.filter(F.col("rated_at").isNotNull() & F.col("received_at").isNotNull()))
    delay = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("rated_at"))
    ev = ev.select(normalise_client(F.col("client")).alias("client"), delay.alias("d"))
    late = F.col("d") > F.lit(int(late_after_hours * 3_600_000_000))
    return ev.groupBy("client").agg(
        F.count("*").alias("n_events"),
        F.count(F.when(late, F.lit(1))).alias("n_late"),
        (F.count(F.when(late, F.lit(1))) / F.count("*")).alias("share_late"),
        (F.max("d") / F.lit(86_400_000_000.0)).alias("max_delay_days"),
        F.count(F.when(F.col("d") < 0, F.lit(1))).alias("n_clock_ahead"))
