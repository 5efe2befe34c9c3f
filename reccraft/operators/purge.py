"""Erasing all that deleted accounts left in several tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reccraft.session import checkpoint


def purge_accounts(tables: dict[str, tuple[DataFrame, Column]], members: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove the rows of accounts that are not in ``members`` (``user_id``).

    ``tables`` gives each table with the account its rows belong to; rows whose
    account is null belong to nobody and stay. Returns the tables without the
    removed rows, otherwise unchanged, and the report ``source, user_id,
    n_rows``.

    Rows are counted per account first, so what is joined with ``members``, and
    back with the tables, is a row for each account however much it left.
    """
    counts = reduce(DataFrame.unionAll, [
        df.select(account.cast("bigint").alias("user_id")).filter(F.col("user_id").isNotNull())
        .groupBy("user_id").agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("source"), "user_id", "n_rows")
        for name, (df, account) in tables.items()])
    removed = checkpoint(counts.join(members.select("user_id"), "user_id", "left_anti").select("source", "user_id", "n_rows"))
    deleted = removed.select(F.col("user_id").alias("_deleted")).distinct()
    kept = {name: df.withColumn("_account", account.cast("bigint")).join(deleted, F.col("_account") == F.col("_deleted"), "left_anti")
            .drop("_account") for name, (df, account) in tables.items()}
    return kept, removed
