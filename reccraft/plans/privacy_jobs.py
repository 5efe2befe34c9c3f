"""Jobs that erase personal data on request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reccraft.operators.purge import purge_accounts
from reccraft.plans.common import job_dir
from reccraft.sources import rating_lines, storage, tables


def purge_deleted_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Erase accounts that are no longer members from the rating log, the
    legacy files and all saved user factors, and report what was removed.

    The three purged tables are put into use together, below ``out_dir``
    (``storage.read_tables``); a run that stops earlier changes nothing. Lines
    that do not parse name no account and stay.
    """
    lines = rating_lines.parse_lines(tables.spread(tables.rating_lines(spark, data_dir)))
    kept, removed = purge_accounts({
        "rating_events": (tables.rating_events(spark, data_dir), F.col("user_id")),
        "user_factors": (tables.read_table(spark, data_dir, "user_factors"), F.col("id")),
        "rating_lines": (lines, F.when(F.col("parsed"), F.col("user_id"))),
    }, tables.members(spark, data_dir))
    kept["rating_lines"] = kept["rating_lines"].select("file_name", "line_no", "line")
    storage.switch_tables(kept, job_dir(spark, "purged", out_dir, data_dir))
    return removed
