"""Jobs over legacy ``user::item::rating`` dump files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reccraft.operators import ratings as rops
from reccraft.plans.common import job_dir, publish, standin_ratings
from reccraft.session import new_run_id
from reccraft.sources import rating_lines as lines_src
from reccraft.sources import storage, tables


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed values of every non-blank line that parses, as written."""
    return lines_src.parsed_ratings(tables.spread(tables.rating_lines(spark, data_dir)))


def rating_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank lines that do not parse, with ``field_count`` or ``bad_number``."""
    return lines_src.rejected_lines(tables.spread(tables.rating_lines(spark, data_dir)))


def ingest_rating_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dump lines -> ratings table plus quarantine, both written as new
    versions (a rerun replaces both whole). Returns the ratings."""
    ratings, quarantine = lines_src.ratings_from_lines(tables.spread(tables.rating_lines(spark, data_dir)))
    root = job_dir(spark, "ingest_rating_files", out_dir, data_dir)
    publish(quarantine, f"{root}/quarantine")
    return publish(ratings, f"{root}/ratings")


def upsert_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the log's latest valid rating per pair and the file ratings into
    the stored table.

    The table's latest committed version, if any, is merged by (user_id,
    item_id) with all lines and events of now and written as a new version;
    rerunning with the same input gives the same table.
    """
    root = job_dir(spark, "upsert_ratings", out_dir, data_dir)
    stored = storage.read_latest(spark, f"{root}/ratings")
    file_ratings, _ = lines_src.ratings_from_lines(tables.spread(tables.rating_lines(spark, data_dir)))
    updates = rops.latest_per_pair(tables.rating_events(spark, data_dir), check_ids=True)
    return publish(rops.upsert_latest(stored, file_ratings, updates), f"{root}/ratings").drop("event_id")


def rating_text_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write stand-in ratings as ``::`` text into a fresh folder and load them
    back through the dump-line loader; the result equals the input."""
    folder = f"{job_dir(spark, 'rating_text_roundtrip', out_dir, data_dir)}/run-{new_run_id()}"
    lines_src.write_ratings_text(standin_ratings(spark, data_dir), folder)
    ratings, _ = lines_src.ratings_from_lines(lines_src.read_text_lines(spark, folder))
    return ratings
