"""Popularity lists: global, per genre, and per user excluding seen items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reccraft.functions import round6
from reccraft.session import checkpoint

_ASCII_SPACE_EDGES = r"^[ \t\n\r\f\x0b]+|[ \t\n\r\f\x0b]+$"


def _ranked_top(scored: DataFrame, k: int, id_col: str = "item_id") -> DataFrame:
    """Top ``k`` rows by score descending, then id ascending, ranked 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each partition keeps
    its own top k and only those rows meet in one task.
    """
    top = scored.orderBy(F.col("score").desc(), F.col(id_col).asc()).limit(k)
    w = Window.orderBy(F.col("score").desc(), F.col(id_col).asc())
    return top.select(id_col, "score", F.row_number().over(w).alias("rank"))


def popular_items(ratings: DataFrame, k: int = 10, by: str = "count", min_count: int = 1) -> DataFrame:
    """The global top ``k`` items by rating count or by mean rating.

    ``score`` is the count (as a double) or the mean rounded to 6 decimals.
    """
    agg = ratings.groupBy("item_id").agg(F.count("*").alias("n"), F.avg("rating").alias("mean"))
    agg = agg.filter(F.col("n") >= min_count)
    if by == "count":
        scored = agg.select("item_id", F.col("n").cast("double").alias("score"))
    elif by == "mean":
        scored = agg.select("item_id", round6(F.col("mean")).alias("score"))
    else:
        raise ValueError(f"unknown popularity measure {by!r}")
    return _ranked_top(scored, k)


def clean_genres(genres: F.Column) -> F.Column:
    """Genres trimmed, lower-cased and sorted, each once; null and blank
    entries dropped. Null for a null list."""
    return F.array_sort(F.array_distinct(F.filter(
        F.transform(genres, lambda g: F.lower(F.regexp_replace(g, _ASCII_SPACE_EDGES, ""))),
        lambda g: g.isNotNull() & (g != ""))))


def item_genres(movies: DataFrame) -> DataFrame:
    """``item_id, genre``: one row per genre of a title."""
    return movies.select("item_id", F.explode(clean_genres(F.col("genres"))).alias("genre"))


def popular_by_genre(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-rated items of each genre.

    Item counts are aggregated before the join to the catalog, and the
    ``row_number() <= k`` filter lets Spark insert a per-partition group limit
    ahead of the window's shuffle.
    """
    counts = ratings.groupBy("item_id").agg(F.count("*").alias("n_ratings"))
    g = counts.join(item_genres(movies), "item_id")
    w = Window.partitionBy("genre").orderBy(F.col("n_ratings").desc(), F.col("item_id").asc())
    return (g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("genre", "item_id", "n_ratings", "rank"))


def global_positions(df: DataFrame, order: list, name: str = "pos") -> DataFrame:
    """Add the 1-based position of every row in a total ``order``.

    The rows are sorted with Spark's range-partitioned sort; each sorted
    partition numbers its own rows and adds the row count of all earlier
    partitions (one small row per partition), so no task ever holds more
    than its own partition. The numbered rows are checkpointed to fix their
    partition assignment before the offsets are taken.
    """
    tagged = checkpoint(df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")))
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sort: bounded by the partition count.
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .select(*df.columns, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).alias(name)))


def popular_unseen(ratings: DataFrame, seen: DataFrame, k: int = 10) -> DataFrame:
    """For every user of ``ratings``: the ``k`` items with most ``seen`` pairs
    (ties to lower item_id) among items the user has no ``seen`` pair for.

    Items are ranked once globally (``global_positions``). A user's list is
    the first ``k`` global positions that are not among the user's seen
    positions, so it always lies
    within the first ``k + |seen of user|`` positions; each user's seen
    positions up to that bound are gathered (bounded by the user's history)
    and the free positions are found with array functions. Nothing is paired
    beyond ``k`` rows per user.
    """
    counts = seen.groupBy("item_id").agg(F.count("*").alias("n"))
    positions = global_positions(counts, [F.col("n").desc(), F.col("item_id").asc()]).select("item_id", "pos")
    n_items = positions.groupBy().agg(F.count("*")).scalar()
    per_user_seen = (seen.select("user_id", "item_id").join(positions, "item_id")
                     .groupBy("user_id").agg(F.collect_list("pos").alias("seen_pos")))
    users = ratings.select("user_id").distinct()
    u = users.join(per_user_seen, "user_id", "left").withColumn(
        "seen_pos", F.coalesce("seen_pos", F.array().cast("array<int>")))
    bound = F.least(F.size("seen_pos") + F.lit(k), n_items.cast("int"))
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.greatest(bound, F.lit(1))), "seen_pos"), 1, k)
    lists = (u.select("user_id", F.posexplode(F.when(bound >= 1, free).otherwise(F.array().cast("array<int>")))
                      .alias("i", "pos"))
             .select("user_id", "pos", (F.col("i") + 1).alias("rank")))
    return (lists.join(positions.join(counts, "item_id"), "pos")
            .select("user_id", "item_id", F.col("n").cast("double").alias("score"), "rank"))
