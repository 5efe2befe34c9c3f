"""Versioned table storage on any Hadoop-compatible file system.

Each write goes to a fresh folder ``<root>/version=<run id>``; Spark's commit
protocol adds ``_SUCCESS`` only when every task has committed. Readers take
the newest committed version, so a job that stops midway never leaves a half
table behind and a rerun replaces the table whole. Old versions are left in
place for the operator's retention policy; nothing here deletes data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reccraft.session import new_run_id

_PREFIX = "version="
_IN_USE = "name string, path string"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Paths of the committed versions under ``root``, oldest first."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    found = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            path = status.getPath().toString()
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
            if fs.exists(success):
                found.append(path)
    return sorted(found)


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``; return its path."""
    path = f"{root.rstrip('/')}/{_PREFIX}{new_run_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The newest committed version of the table at ``root``, or None."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(versions[-1])


def replace_table(df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a new version and return a DataFrame over what was committed."""
    path = write_version(df, root, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path)


def switch_tables(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write new versions of several tables and put them into use together.

    Readers (``read_tables``) follow one record that names a version of each
    table. It is written last, so a job that stops between two tables leaves
    all the old ones in use.
    """
    written = [(name, write_version(df, f"{root.rstrip('/')}/{name}")) for name, df in tables.items()]
    spark = next(iter(tables.values())).sparkSession
    write_version(spark.createDataFrame(written, _IN_USE).coalesce(1), f"{root.rstrip('/')}/in_use")
    return {name: spark.read.schema(tables[name].schema).parquet(path) for name, path in written}


def read_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables that the last ``switch_tables`` put into use; none before it."""
    record = read_latest(spark, f"{root.rstrip('/')}/in_use", _IN_USE)
    # One short row for each table.
    return {r["name"]: spark.read.parquet(r["path"]) for r in record.collect()} if record is not None else {}
