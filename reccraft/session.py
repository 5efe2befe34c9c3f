"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. AQE re-plans joins from runtime sizes,
# splits skewed shuffle partitions and coalesces small ones; timestamps are
# handled in UTC. Partition sizes keep Spark's defaults, which suit both
# small and very large inputs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "reccraft",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Scratch folders made for local sessions that name no shared folder, by
# application id.
_LOCAL_SCRATCH: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, written intermediate tables and job outputs live below it, so
    every executor can read them. The setting is read from the session and is
    never invented for a cluster: a job that needs it fails clearly when it
    is unset. A single-machine (``local``) session without it gets a private
    scratch folder for that application.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if sc.applicationId in _LOCAL_SCRATCH:
        return _LOCAL_SCRATCH[sc.applicationId]
    current = sc.getCheckpointDir()
    if current:
        # SparkContext adds a per-application sub-folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="reccraft-")
        _LOCAL_SCRATCH[sc.applicationId] = folder
        sc.setCheckpointDir(f"{folder}/checkpoints")
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD/Dataset checkpoints go to the shared folder."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{base}/checkpoints")
    return base


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    An eager checkpoint runs the plan once for its own count and once more to
    write the files unless the rows are persisted, so they are persisted for
    the duration of the checkpoint and released afterwards; the returned
    DataFrame reads the written files.
    """
    ensure_checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = held.checkpoint()
    held.unpersist()
    return out


def new_run_id() -> str:
    """A sortable, unique id for one run of a job."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, job: str) -> str:
    """Default root for a job's stored tables, below the shared folder."""
    return f"{shared_dir(spark)}/reccraft/{job}"
