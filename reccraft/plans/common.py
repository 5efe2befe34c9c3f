"""Inputs shared by the named jobs: R, the chosen model and the stand-ins."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reccraft.functions import is_finite_vector
from reccraft.operators import ratings as rops
from reccraft.session import checkpoint, output_dir
from reccraft.sources import model_store, storage, tables
from reccraft.sources.model_store import FactorModel
from reccraft.sources.tables import read_table


def ratings_r(spark: SparkSession, data_dir: str) -> DataFrame:
    """R: the ratings table built from the rating log (max merge)."""
    return rops.ratings_from_events(tables.rating_events(spark, data_dir))


def split_r(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and test pairs of R by the fixed hash split (80%, seed 42)."""
    return rops.train_test(ratings_r(spark, data_dir))


def chosen_model(spark: SparkSession, data_dir: str, model_id: str | None = None) -> FactorModel:
    """The latest complete run (or ``model_id``) with its usable vectors."""
    return model_store.load_model(spark, data_dir, model_id)


def previous_model_id(spark: SparkSession, data_dir: str) -> str:
    """The complete run that the latest complete run replaces."""
    return model_store.choose_run(read_table(spark, data_dir, "model_runs"), back=1)["model_id"]


def standin_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in ratings derived from the order tables."""
    return rops.standin_ratings(read_table(spark, data_dir, "orders"),
                                read_table(spark, data_dir, "lineitem"))


def embedding_model(spark: SparkSession, data_dir: str, dim: int = 64) -> FactorModel:
    """A fixed stand-in model from ``embeddings``: ids divisible by 5 are
    users, the rest items; vectors of ``dim`` finite values, widened to double."""
    e = (read_table(spark, data_dir, "embeddings")
         .filter(F.col("embedding").isNotNull() & (F.size("embedding") == dim)
                 & is_finite_vector(F.col("embedding")))
         .select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("features"),
                 "label"))
    is_user = F.pmod(F.col("id"), F.lit(5)) == 0
    return FactorModel(model_id="embeddings", rank=dim, max_iter=0, reg_param=0.0, seed=0,
                       users=e.filter(is_user).select("id", "features"),
                       items=e.filter(~is_user).select("id", "features", "label"))


def job_dir(spark: SparkSession, job: str, out_dir: str | None, data_dir: str | None = None) -> str:
    """``out_dir`` if given, else the job's folder below the shared folder,
    keyed by the input folder so jobs over different inputs never share
    stored tables, while reruns over the same input find their own."""
    if out_dir:
        return out_dir
    root = output_dir(spark, job)
    if data_dir:
        root = f"{root}/{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}"
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and cut its lineage,
    for results read by more than one branch of a plan; a lost executor then
    re-reads the written copy instead of recomputing it."""
    return checkpoint(df)


def publish(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as a new version of the table at ``root`` and return the
    committed copy, replacing the previous version whole."""
    return storage.replace_table(df, root)
