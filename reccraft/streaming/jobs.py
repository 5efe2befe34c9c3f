"""Streaming jobs over the rating log.

The log is read with ``readStream`` and its explicit schema, from single files
or from folders of part files. An event counts once, whenever it arrives and
however far apart its repeated deliveries are: event ids are remembered without
a watermark, so no row is ever too late. That state grows with the log, one id
per event; it is partitioned by the id and kept on the executors' disks
(RocksDB) with its changes in the query's checkpoint.

Every statistic here is a sum or a maximum at a fine grain (a pair, or a
title or day with one user), so each micro-batch is pre-aggregated on its own
and merged into a log-structured sink. The source offsets live in the query's
checkpoint and every sink write is keyed by the batch id, so a query stopped
at any point resumes without losing or counting anything twice.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reccraft.functions import valid_rating
from reccraft.operators import ratings as rops
from reccraft.operators.stats import utc_date
from reccraft.session import checkpoint, new_run_id, output_dir
from reccraft.sources import model_store, schemas
from reccraft.sources.model_store import FactorModel
from reccraft.streaming.sinks import MergeSink, MisraGriesSink, latest_state
from reccraft.streaming.user_lists import UserListsSink

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
TOP_ITEMS_CAPACITY = 2000


@dataclass
class StreamPaths:
    """Where one streaming job keeps its checkpoint and its output table."""

    checkpoint: str
    table: str

    @classmethod
    def under(cls, root: str) -> StreamPaths:
        return cls(checkpoint=f"{root}/checkpoint", table=f"{root}/table")


def read_rating_stream(spark: SparkSession, source_dir: str, pattern: str = "rating_events*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The rating log as a stream of the Parquet files, and of the files in the
    folders, that match ``pattern`` below ``source_dir``."""
    reader = spark.readStream.schema(schemas.RATING_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")


def distinct_stream(events: DataFrame) -> DataFrame:
    """Each delivered event once, in whatever order and batch it arrives."""
    events.sparkSession.conf.set(_STATE_STORE, _DISK_STATE)
    return events.dropDuplicates(["event_id"])


def _run(df: DataFrame, sink, paths: StreamPaths, name: str, processing_time: str | None = None):
    writer = (df.writeStream.outputMode("append").foreachBatch(sink)
              .option("checkpointLocation", paths.checkpoint).queryName(name))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- per-batch partial aggregates and how they merge -------------------------

def _valid_item_user(events: DataFrame) -> DataFrame:
    keep = (F.col("item_id").isNotNull() & F.col("user_id").isNotNull() & valid_rating(F.col("rating")))
    return events.filter(keep)


def ratings_sink(paths: StreamPaths) -> MergeSink:
    """R: the highest valid rating per pair. A maximum is unchanged by
    repeated deliveries, so this stream needs no de-duplication state."""
    return MergeSink(paths.table, ["user_id", "item_id"], {"rating": "max"},
                     lambda b: b.groupBy("user_id", "item_id").agg(F.max("rating").alias("rating")))


def latest_sink(paths: StreamPaths) -> MergeSink:
    """Each pair's last rating by event time, ties to the higher event id. The
    greatest of all is the same in any order and however often an event comes."""
    return MergeSink(paths.table, ["user_id", "item_id"], {"latest": "max"},
                     lambda b: b.groupBy("user_id", "item_id").agg(
                         F.max(F.struct("rated_at", "event_id", "rating")).alias("latest")))


def user_lists_sink(paths: StreamPaths, model: FactorModel) -> UserListsSink:
    return UserListsSink(ratings_sink(StreamPaths(paths.checkpoint, f"{paths.table}/ratings")), f"{paths.table}/lists", model)


def item_user_sink(paths: StreamPaths) -> MergeSink:
    """Per (item, user): events, rating sum and latest rated_at; per-item
    counts, distinct users and means follow exactly from these."""
    return MergeSink(paths.table, ["item_id", "user_id"], {"n": "sum", "s": "sum", "last": "max"},
                     lambda b: b.groupBy("item_id", "user_id").agg(
                         F.count("*").alias("n"), F.sum("rating").alias("s"), F.max("rated_at").alias("last")))


def day_user_sink(paths: StreamPaths) -> MergeSink:
    """Per (UTC day of rated_at, user): events and the sum and count of the
    valid ratings among them. Null users form their own row."""
    ok = valid_rating(F.col("rating"))
    return MergeSink(paths.table, ["day", "user_id"], {"n": "sum", "s": "sum", "c": "sum"},
                     lambda b: b.groupBy(utc_date(F.col("rated_at")).alias("day"), "user_id").agg(
                         F.count("*").alias("n"), F.sum(F.when(ok, F.col("rating"))).alias("s"),
                         F.count(F.when(ok, F.lit(1))).alias("c")))


# --- final results read from the sinks --------------------------------------

def ratings_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    state = ratings_sink(paths).read(spark)
    if state is None:
        return spark.createDataFrame([], schemas.RATINGS)
    return state.select("user_id", "item_id", "rating")


def latest_ratings_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    state = latest_sink(paths).read(spark)
    if state is None:
        return spark.createDataFrame(
            [], "user_id bigint, item_id bigint, rating double, rated_at timestamp, event_id bigint")
    return state.select("user_id", "item_id", "latest.rating", "latest.rated_at", "latest.event_id")


def user_lists_table(spark: SparkSession, paths: StreamPaths, model: FactorModel) -> DataFrame:
    lists = user_lists_sink(paths, model).read(spark)
    return spark.createDataFrame([], "user_id bigint, item_id bigint, score double, rank int") if lists is None else lists


def item_stats_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    state = item_user_sink(paths).read(spark)
    if state is None:
        return spark.createDataFrame(
            [], "item_id bigint, n_events bigint, n_users bigint, mean_rating double, last_rated_at timestamp")
    return state.groupBy("item_id").agg(
        F.sum("n").alias("n_events"), F.count("*").alias("n_users"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"), F.max("last").alias("last_rated_at"))


def daily_counts_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    state = day_user_sink(paths).read(spark)
    if state is None:
        return spark.createDataFrame([], "day date, n_events bigint, n_users bigint, mean_rating double")
    return state.groupBy("day").agg(
        F.sum("n").alias("n_events"), F.count("user_id").alias("n_users"),
        F.try_divide(F.sum("s"), F.sum("c")).alias("mean_rating"))


def top_items_table(spark: SparkSession, paths: StreamPaths, k: int = 10) -> DataFrame:
    state = latest_state(spark, paths.table)
    if state is None:
        return spark.createDataFrame([], "rank int, item_id bigint, count_approx bigint")
    top = state.orderBy(F.col("c").desc(), F.col("item_id").asc()).limit(k)
    w = Window.orderBy(F.col("c").desc(), F.col("item_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "item_id", F.col("c").alias("count_approx"))


# --- runnable jobs -------------------------------------------------------------

def _source(spark: SparkSession, source_dir: str, kw: dict) -> DataFrame:
    return read_rating_stream(spark, source_dir, kw.pop("pattern", "rating_events*.parquet"),
                              kw.pop("max_files_per_trigger", None))


def start_ratings_ingest(spark: SparkSession, source_dir: str, paths: StreamPaths, **kw):
    events = _source(spark, source_dir, kw).filter(rops.valid_event())
    return _run(events.select("user_id", "item_id", "rating"), ratings_sink(paths), paths,
                "ratings_ingest", **kw)


def start_latest_ratings(spark: SparkSession, source_dir: str, paths: StreamPaths, **kw):
    events = _valid_item_user(_source(spark, source_dir, kw)).filter(F.col("rated_at").isNotNull())
    return _run(events.select("user_id", "item_id", "rating", "rated_at", "event_id"), latest_sink(paths), paths,
                "latest_ratings", **kw)


def start_user_lists(spark: SparkSession, source_dir: str, paths: StreamPaths, model: FactorModel, **kw):
    """``model``'s item vectors should be stored or checkpointed: every batch reads them."""
    events = _source(spark, source_dir, kw).filter(rops.valid_event())
    return _run(events.select("user_id", "item_id", "rating"), user_lists_sink(paths, model), paths, "user_lists", **kw)


def start_item_stats(spark: SparkSession, source_dir: str, paths: StreamPaths, **kw):
    events = distinct_stream(_valid_item_user(_source(spark, source_dir, kw)))
    return _run(events.select("item_id", "user_id", "rating", "rated_at"), item_user_sink(paths), paths,
                "item_rating_stats", **kw)


def start_daily_counts(spark: SparkSession, source_dir: str, paths: StreamPaths, **kw):
    events = distinct_stream(_source(spark, source_dir, kw).filter(F.col("rated_at").isNotNull()))
    return _run(events.select("user_id", "rating", "rated_at"), day_user_sink(paths), paths,
                "daily_rating_counts", **kw)


def start_top_items(spark: SparkSession, source_dir: str, paths: StreamPaths,
                    capacity: int = TOP_ITEMS_CAPACITY, **kw):
    events = distinct_stream(_valid_item_user(_source(spark, source_dir, kw))).select("item_id")
    return _run(events, MisraGriesSink(paths.table, "item_id", capacity), paths, "top_items", **kw)


def _paths(spark: SparkSession, job: str, out_dir: str | None) -> StreamPaths:
    return StreamPaths.under(out_dir or f"{output_dir(spark, job)}/run-{new_run_id()}")


def _finish(query) -> None:
    query.awaitTermination()
    query.stop()
    if query.exception() is not None:
        raise query.exception()


def stream_ratings_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep R current from the streamed log; returns the table after all of it."""
    paths = _paths(spark, "stream_ratings_ingest", out_dir)
    _finish(start_ratings_ingest(spark, data_dir, paths))
    return ratings_table(spark, paths)


def stream_latest_rating_per_pair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each user's current rating of each title, late events included."""
    paths = _paths(spark, "stream_latest_rating_per_pair", out_dir)
    _finish(start_latest_ratings(spark, data_dir, paths))
    return latest_ratings_table(spark, paths)


def stream_user_lists(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten unseen titles for every user with ratings, refitted as they arrive
    against the titles of the chosen model."""
    paths = _paths(spark, "stream_user_lists", out_dir)
    model = model_store.load_model(spark, data_dir)
    model = replace(model, items=checkpoint(model.items))
    _finish(start_user_lists(spark, data_dir, paths, model))
    return user_lists_table(spark, paths, model)


def stream_item_rating_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running per-title statistics; returns the final values."""
    paths = _paths(spark, "stream_item_rating_stats", out_dir)
    _finish(start_item_stats(spark, data_dir, paths))
    return item_stats_table(spark, paths)


def stream_daily_rating_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings per event-time day, late arrivals included; final values."""
    paths = _paths(spark, "stream_daily_rating_counts", out_dir)
    _finish(start_daily_counts(spark, data_dir, paths))
    return daily_counts_table(spark, paths)


def stream_top_items_approx(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Most-rated titles so far from a bounded summary; final top ten."""
    paths = _paths(spark, "stream_top_items_approx", out_dir)
    _finish(start_top_items(spark, data_dir, paths))
    return top_items_table(spark, paths)
