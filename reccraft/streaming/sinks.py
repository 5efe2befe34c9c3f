"""Exactly-once table sinks for ``foreachBatch``.

``foreachBatch`` may run a micro-batch again after a failure, with the same
batch id. Every write here goes to a folder named by the batch id
(overwritten on a rerun) and depends only on that batch and on state from
earlier batches, so replaying a batch gives the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reccraft.sources import storage

_PREFIX = "version="


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{batch_id:020d}"


def state_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The committed table state from the newest batch before ``batch_id``."""
    versions = [v for v in storage.committed_versions(spark, root)
                if int(v.rsplit(_PREFIX, 1)[1]) < batch_id]
    return spark.read.parquet(versions[-1]) if versions else None


def latest_state(spark: SparkSession, root: str) -> DataFrame | None:
    return storage.read_latest(spark, root)


def write_state(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_path(root, batch_id))


class MergeSink:
    """A log-structured table of mergeable per-key aggregates.

    Each micro-batch writes only its own per-key partial aggregate, as
    ``delta/batch=<n>`` (overwritten if the batch is replayed), so the cost of
    a batch grows with the batch, not with the table. Every
    ``compact_every`` batches the deltas are folded into a snapshot
    ``snapshot/version=<n>``. Reading merges the newest snapshot with the
    deltas after it. ``merges`` maps each value column to ``sum`` or ``max``;
    ``prepare`` turns a batch of rows into per-key partials.
    """

    def __init__(self, root: str, keys: list[str], merges: dict[str, str], prepare,
                 compact_every: int = 16):
        self.root = root.rstrip("/")
        self.keys = keys
        self.merges = merges
        self.prepare = prepare
        self.compact_every = compact_every

    def _merge(self, df: DataFrame) -> DataFrame:
        fns = {"sum": F.sum, "max": F.max}
        return df.groupBy(*self.keys).agg(*[fns[how](col).alias(col) for col, how in self.merges.items()])

    def delta(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What one batch brought, as written."""
        return spark.read.parquet(f"{self.root}/delta/batch={batch_id:020d}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        part = self.prepare(batch)
        part.write.mode("overwrite").parquet(f"{self.root}/delta/batch={batch_id:020d}")
        if (batch_id + 1) % self.compact_every == 0:
            # A replayed batch must not read the snapshot that it writes again.
            snapshot = self._merged(batch.sparkSession, batch_id, batch_id - 1)
            write_state(snapshot, f"{self.root}/snapshot", batch_id)

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame | None:
        """The merged table after batch ``upto`` (default: the newest)."""
        return self._merged(spark, upto, upto)

    def _merged(self, spark: SparkSession, upto: int | None, last_snapshot: int | None) -> DataFrame | None:
        cols = [*self.keys, *self.merges]
        snaps = [v for v in storage.committed_versions(spark, f"{self.root}/snapshot")
                 if last_snapshot is None or int(v.rsplit(_PREFIX, 1)[1]) <= last_snapshot]
        parts = []
        after = -1
        if snaps:
            after = int(snaps[-1].rsplit(_PREFIX, 1)[1])
            parts.append(spark.read.parquet(snaps[-1]).select(*cols))
        if storage.exists(spark, f"{self.root}/delta"):
            deltas = spark.read.option("basePath", f"{self.root}/delta").parquet(f"{self.root}/delta")
            keep = F.col("batch") > after
            if upto is not None:
                keep = keep & (F.col("batch") <= upto)
            parts.append(deltas.filter(keep).select(*cols))
        if not parts:
            return None
        return self._merge(reduce(DataFrame.unionByName, parts))


class MisraGriesSink:
    """A bounded frequent-items summary of at most ``capacity`` counters.

    Each batch's exact per-item counts (a distributed aggregate) are merged
    into the stored summary by the mergeable Misra-Gries rule: add the
    counters, subtract the (capacity+1)-th largest from all, keep the
    positive ones. Every kept counter underestimates its item's true count by
    at most N / (capacity + 1) over N events.
    """

    def __init__(self, root: str, item_col: str, capacity: int):
        self.root = root
        self.item_col = item_col
        self.capacity = capacity

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = batch.groupBy(self.item_col).agg(F.count("*").alias("c"))
        base = state_before(spark, self.root, batch_id)
        if base is not None:
            counts = (base.select(self.item_col, "c").unionByName(counts)
                      .groupBy(self.item_col).agg(F.sum("c").alias("c")))
        kth = (counts.orderBy(F.col("c").desc()).limit(self.capacity + 1)
               .groupBy().agg(F.struct(F.min("c").alias("m"), F.count("*").alias("n"))).scalar())
        cut = F.when(kth.getField("n") > self.capacity, kth.getField("m")).otherwise(F.lit(0))
        summary = (counts.select(self.item_col, (F.col("c") - cut).cast("bigint").alias("c"))
                   .filter(F.col("c") > 0))
        write_state(summary, self.root, batch_id)
