"""From the rating log to the ratings table R, and checks on the log.

R is one row per (user_id, item_id): the log's rows with user, item and
rating present, ids within 32 bits, a finite rating from 1 to 5, each
delivered event counted once and re-rates merged (by maximum by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reccraft.functions import is_finite, split_bucket, valid_id, valid_rating

# ASCII white space, trimmed from client names.
_ASCII_SPACE_EDGES = r"^[ \t\n\r\f\x0b]+|[ \t\n\r\f\x0b]+$"


def valid_event() -> F.Column:
    """The row filter of R: ids and rating present and in range."""
    return (valid_id(F.col("user_id")) & valid_id(F.col("item_id"))
            & valid_rating(F.col("rating")))


def invalid_reason() -> F.Column:
    """Why an event is not usable as a rating, first match wins; null if usable."""
    return (F.when(F.col("user_id").isNull() | F.col("item_id").isNull() | F.col("rating").isNull(),
                   F.lit("null_field"))
            .when(~(valid_id(F.col("user_id")) & valid_id(F.col("item_id"))), F.lit("id_out_of_range"))
            .when(~valid_rating(F.col("rating")), F.lit("rating_out_of_range")))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id (repeated deliveries are identical rows)."""
    return events.dropDuplicates(["event_id"])


def ratings_from_events(events: DataFrame, combine: str = "max", check_ids: bool = True) -> DataFrame:
    """The ratings table R: one row per (user_id, item_id).

    ``combine`` merges re-rates: ``max`` (default), ``mean`` or ``sum``. A
    maximum is unchanged by repeated deliveries, so it needs no event
    de-duplication and runs as one aggregate with map-side partial
    aggregation. ``mean`` and ``sum`` count each event once: events are first
    de-duplicated by event id (unique keys, so no task is hot), then merged
    per pair with map-side partial aggregation, so even a pair holding a
    large share of the log reaches its reducer as one row per map task.
    ``check_ids=False`` keeps ids outside the 32-bit range (for tables that
    are not fed to ALS).
    """
    keep = valid_event() if check_ids else (
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & valid_rating(F.col("rating")))
    valid = events.filter(keep).select("event_id", "user_id", "item_id", "rating")
    if combine == "max":
        return valid.groupBy("user_id", "item_id").agg(F.max("rating").alias("rating"))
    if combine not in ("mean", "sum"):
        raise ValueError(f"unknown combine {combine!r}")
    per_event = valid.dropDuplicates(["event_id"])
    agg = F.avg("rating") if combine == "mean" else F.sum("rating")
    return per_event.groupBy("user_id", "item_id").agg(agg.alias("rating"),
                                                       F.count("*").alias("n_events"))


def interactions(events: DataFrame) -> DataFrame:
    """How many distinct events each (user_id, item_id) has, as ``rating``,
    whatever stars they carry, if any."""
    ids = events.filter(valid_id(F.col("user_id")) & valid_id(F.col("item_id"))).select("event_id", "user_id", "item_id")
    return (ids.dropDuplicates(["event_id"]).groupBy("user_id", "item_id")
            .agg(F.count("*").cast("double").alias("rating")))


def ratings_from_table(df: DataFrame, user: str, item: str, rating: str,
                       combine: str = "max") -> DataFrame:
    """Map any interaction table to ratings, merging repeated pairs by
    ``max``, ``avg`` or ``sum`` (one aggregate with map-side partial
    aggregation)."""
    fns = {"max": F.max, "avg": F.avg, "mean": F.avg, "sum": F.sum}
    if combine not in fns:
        raise ValueError(f"unknown combine {combine!r}")
    return (df.select(F.col(user).cast("bigint").alias("user_id"), F.col(item).cast("bigint").alias("item_id"),
                      F.col(rating).cast("double").alias("rating"))
            .groupBy("user_id", "item_id").agg(fns[combine]("rating").alias("rating")))


def validate_ratings(ratings: DataFrame, lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """Rows of a ratings table that break an invariant, with ``reason``
    (first match): ``null_field``, ``id_out_of_range``,
    ``rating_out_of_range`` (outside ``[lo, hi]`` or NaN), ``duplicate_pair``.
    Clean input gives no rows. Pair counts come from a partial aggregate
    joined back, so a hot pair never gathers in one task."""
    pairs = (ratings.filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
             .groupBy("user_id", "item_id").agg(F.count("*").alias("_n")))
    reason = (F.when(F.col("user_id").isNull() | F.col("item_id").isNull() | F.col("rating").isNull(),
                     F.lit("null_field"))
              .when(~(valid_id(F.col("user_id")) & valid_id(F.col("item_id"))), F.lit("id_out_of_range"))
              .when(~valid_rating(F.col("rating"), lo, hi), F.lit("rating_out_of_range"))
              .when(F.col("_n") > 1, F.lit("duplicate_pair")))
    return (ratings.join(pairs, ["user_id", "item_id"], "left").withColumn("reason", reason)
            .filter(F.col("reason").isNotNull()).drop("_n"))


def quarantine_events(events: DataFrame) -> DataFrame:
    """Events that cannot become ratings, one per event_id, with a reason."""
    return (events.withColumn("reason", invalid_reason())
            .filter(F.col("reason").isNotNull())
            .dropDuplicates(["event_id"]))


def validate_events(events: DataFrame) -> DataFrame:
    """Every distinct event that breaks a ratings invariant, with the first
    broken rule: ``null_field``, ``id_out_of_range``, ``rating_out_of_range``,
    ``duplicate_pair`` (another distinct event has the same user and item).

    Pair counts come from an aggregate with map-side partial aggregation and
    are joined back (AQE splits a skewed join partition), rather than from a
    window that would put every event of a hot pair in one task.
    """
    distinct = distinct_events(events.select("event_id", "user_id", "item_id", "rating"))
    pairs = (distinct.filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
             .groupBy("user_id", "item_id").agg(F.count("*").alias("n_pair")))
    joined = distinct.join(pairs, ["user_id", "item_id"], "left")
    reason = F.coalesce(invalid_reason(), F.when(F.col("n_pair") > 1, F.lit("duplicate_pair")))
    return (joined.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select("event_id", "user_id", "item_id", "rating", "reason"))


def validate_references(events: DataFrame, members: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct events whose user is not a member (``unknown_user``) or else
    whose item is not in the catalog (``unknown_item``). Null ids are skipped."""
    ev = distinct_events(events.select("event_id", "user_id", "item_id"))
    users = members.select("user_id").distinct().withColumn("_known_user", F.lit(True))
    items = movies.select("item_id").distinct().withColumn("_known_item", F.lit(True))
    joined = ev.join(users, "user_id", "left").join(items, "item_id", "left")
    reason = (F.when(F.col("user_id").isNotNull() & F.col("_known_user").isNull(), F.lit("unknown_user"))
              .when(F.col("item_id").isNotNull() & F.col("_known_item").isNull(), F.lit("unknown_item")))
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("event_id", "user_id", "item_id", "reason"))


def normalise_client(c: F.Column) -> F.Column:
    """Trim ASCII white space and lower-case a client name."""
    return F.lower(F.regexp_replace(c, _ASCII_SPACE_EDGES, ""))


def clean_log(events: DataFrame) -> DataFrame:
    """One row per event_id with client normalised and non-finite ratings
    set to null; every event is kept, valid or not."""
    return (distinct_events(events)
            .select("event_id", "user_id", "item_id",
                    F.when(is_finite(F.col("rating")), F.col("rating")).alias("rating"),
                    "rated_at", "received_at",
                    normalise_client(F.col("client")).alias("client")))


def latest_per_pair(events: DataFrame, check_ids: bool = False) -> DataFrame:
    """Each pair's last rating by event time (ties to the higher event_id).

    Uses events with user, item, rating and rated_at present and a finite
    rating from 1 to 5 (ids within 32 bits too when ``check_ids``). A max over
    ``struct(rated_at, event_id, rating)`` picks the winner in one aggregate,
    so repeated deliveries need no separate de-duplication.
    """
    keep = (F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
            & F.col("rated_at").isNotNull() & valid_rating(F.col("rating")))
    if check_ids:
        keep = keep & valid_id(F.col("user_id")) & valid_id(F.col("item_id"))
    return (events.filter(keep)
            .groupBy("user_id", "item_id")
            .agg(F.max(F.struct("rated_at", "event_id", "rating")).alias("w"))
            .select("user_id", "item_id", "w.rating", "w.rated_at", "w.event_id"))


def with_split(ratings: DataFrame, train_pct: int = 80, seed: int = 42) -> DataFrame:
    """Add ``is_train``: the pair's hash bucket is below ``train_pct``."""
    return ratings.withColumn(
        "is_train", split_bucket(F.col("user_id"), F.col("item_id"), seed) < F.lit(train_pct))


def train_test(ratings: DataFrame, train_pct: int = 80, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    s = with_split(ratings, train_pct, seed)
    return (s.filter("is_train").drop("is_train"), s.filter(~F.col("is_train")).drop("is_train"))


def standin_ratings(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Explicit-style ratings from order lines: customer x part, rating
    ``ceil(max quantity / 10)``; pairs outside 1-5 or 32-bit ids are dropped."""
    o = orders.select("o_orderkey", "o_custkey").filter(F.col("o_custkey").isNotNull())
    li = (lineitem.select("l_orderkey", "l_partkey", "l_quantity")
          .filter(F.col("l_partkey").isNotNull() & is_finite(F.col("l_quantity"))))
    pairs = (o.join(li, o.o_orderkey == li.l_orderkey)
             .groupBy(F.col("o_custkey").alias("user_id"), F.col("l_partkey").alias("item_id"))
             .agg(F.max("l_quantity").alias("q")))
    rating = F.ceil(F.col("q") / 10).cast("double")
    return (pairs.select("user_id", "item_id", rating.alias("rating"))
            .filter(valid_id(F.col("user_id")) & valid_id(F.col("item_id"))
                    & (F.col("rating") >= 1) & (F.col("rating") <= 5)))


def upsert_latest(stored: DataFrame | None, file_ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge file ratings and events into a ratings table so each pair holds
    its most recent known rating.

    ``stored`` is an earlier result, or None: ``user_id, item_id, rating,
    source, updated_at, event_id``; file rows have neither time nor event.
    ``file_ratings``: ``user_id, item_id, rating``. ``updates``: ``user_id,
    item_id, rating, rated_at, event_id``. A pair's latest event wins (ties:
    higher event_id), otherwise its highest file rating, so the same table
    results from one merge of everything and from any number of merges.
    """
    def rows(df: DataFrame, event: F.Column, file_rating: F.Column) -> DataFrame:
        return df.select("user_id", "item_id", event.alias("event"), file_rating.alias("file_rating"))

    none = F.lit(None)
    event_type = "struct<updated_at: timestamp, event_id: bigint, rating: double>"
    both = (rows(file_ratings, none.cast(event_type), F.col("rating"))
            .unionAll(rows(updates, F.struct(F.col("rated_at").alias("updated_at"), "event_id", "rating"), none.cast("double"))))
    if stored is not None:
        is_event = F.col("source") == "event"
        both = both.unionAll(rows(stored, F.when(is_event, F.struct("updated_at", "event_id", "rating")),
                                  F.when(~is_event, F.col("rating"))))
    return (both.groupBy("user_id", "item_id").agg(F.max("event").alias("event"), F.max("file_rating").alias("file_rating"))
            .select("user_id", "item_id", F.coalesce("event.rating", "file_rating").alias("rating"),
                    F.when(F.col("event").isNotNull(), "event").otherwise("file").alias("source"),
                    "event.updated_at", "event.event_id"))
