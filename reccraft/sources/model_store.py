"""Factor models: choosing a run, loading its usable vectors, saving runs.

A model store has the same three tables as a data folder: ``model_runs``
(one record per run and status), ``user_factors`` and ``item_factors``
(``model_id, id, features``). Every save writes its factors to folders of its
own, which its ``complete`` record names, so loading reads one save's files and
saving a run again never touches what an earlier save left.

A run is recorded ``failed`` before its factors are written and ``complete``
only after both factor tables have committed, so a run that stops midway is
never chosen as complete and a save stopped midway is never loaded.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reccraft.functions import is_usable_vector
from reccraft.session import new_run_id
from reccraft.sources import schemas, storage
from reccraft.sources.tables import read_table


@dataclass
class FactorModel:
    """A matrix-factorisation model: parameters plus two factor tables.

    ``users`` and ``items`` have columns ``id bigint, features array<double>``.
    """

    model_id: str
    rank: int
    max_iter: int
    reg_param: float
    seed: int
    users: DataFrame
    items: DataFrame

    @property
    def parameters(self) -> dict:
        return {"model_id": self.model_id, "rank": self.rank, "max_iter": self.max_iter,
                "reg_param": self.reg_param, "seed": self.seed}


def resolve_runs(model_runs: DataFrame) -> DataFrame:
    """One row per model_id; ``complete`` wins over any other record."""
    return (model_runs
            .groupBy("model_id")
            .agg(F.max(F.struct((F.col("status") == "complete").alias("done"),
                                "trained_at", "status", "rank", "max_iter",
                                "reg_param", "seed")).alias("r"))
            .select("model_id", "r.trained_at", "r.status", "r.rank", "r.max_iter",
                    "r.reg_param", "r.seed"))


def choose_run(model_runs: DataFrame, model_id: str | None = None, back: int = 0):
    """The run record to use: ``model_id`` if given (it must be complete),
    else the complete run with the latest ``trained_at``, or the one ``back``
    complete runs before it.

    Only a few small parameter rows reach the driver.
    """
    runs = resolve_runs(model_runs).filter(F.col("status") == "complete")
    if model_id is not None:
        runs = runs.filter(F.col("model_id") == model_id)
    row = runs.orderBy(F.col("trained_at").desc(), F.col("model_id").desc()).limit(back + 1).collect()
    if len(row) <= back:
        raise ValueError(f"no complete model run{'' if model_id is None else ' ' + model_id}")
    return row[back]


def usable_factors(factors: DataFrame, model_id: str, rank: int) -> DataFrame:
    """Usable vectors of one run: not null, length ``rank``, all finite.

    Repeated rows count once. Rows repeated for one (model_id, id) are
    identical copies, so a hash ``distinct`` over the whole row removes them
    (a de-duplication by id alone would plan a sort-based aggregate because
    of the array column). Features are widened to double exactly.
    """
    return (factors
            .filter((F.col("model_id") == model_id) & is_usable_vector(F.col("features"), rank))
            .select("id", F.col("features").cast("array<double>").alias("features"))
            .distinct())


def model_from_tables(model_runs: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                      model_id: str | None = None) -> FactorModel:
    run = choose_run(model_runs, model_id)
    return FactorModel(
        model_id=run["model_id"], rank=int(run["rank"]), max_iter=int(run["max_iter"]),
        reg_param=float(run["reg_param"]), seed=int(run["seed"]),
        users=usable_factors(user_factors, run["model_id"], int(run["rank"])),
        items=usable_factors(item_factors, run["model_id"], int(run["rank"])),
    )


def load_model(spark: SparkSession, data_dir: str, model_id: str | None = None) -> FactorModel:
    """Load a run from the ``model_runs``/``*_factors`` tables of a data folder."""
    return model_from_tables(read_table(spark, data_dir, "model_runs"),
                             read_table(spark, data_dir, "user_factors"),
                             read_table(spark, data_dir, "item_factors"), model_id)


# --- a writable store -------------------------------------------------------

_SAVED_RUNS = T.StructType([*schemas.MODEL_RUNS.fields, T.StructField("saved_as", T.StringType())])


def record_run(spark: SparkSession, store: str, parameters: dict, status: str,
               trained_at: _dt.datetime, saved_as: str | None = None) -> None:
    """Append one run record (``failed`` or ``complete``).

    ``trained_at`` is when the run started, with its time zone; ``saved_as``
    names the folders of a complete save.
    """
    row = {**parameters, "reg_param": float(parameters["reg_param"]), "trained_at": trained_at,
           "status": status, "saved_as": saved_as}
    (spark.createDataFrame([tuple(row[name] for name in _SAVED_RUNS.names)], _SAVED_RUNS).coalesce(1)
     .write.mode("append").parquet(f"{store}/model_runs"))


def save_model(model: FactorModel, store: str,
               trained_at: _dt.datetime | None = None) -> None:
    """Save factors and parameters under ``model.model_id``.

    The run is recorded ``failed`` first and ``complete`` last, so a stopped
    save is never loaded; an earlier complete save of the run stays whole.
    """
    spark = model.users.sparkSession
    trained_at = trained_at or _dt.datetime.now(_dt.timezone.utc)
    saved_as = new_run_id()
    record_run(spark, store, model.parameters, "failed", trained_at)
    for side, df in (("user_factors", model.users), ("item_factors", model.items)):
        (df.select(F.lit(model.model_id).alias("model_id"), "id", F.col("features").cast("array<float>").alias("features"))
         .write.parquet(f"{store}/{side}/{saved_as}"))
    record_run(spark, store, model.parameters, "complete", trained_at, saved_as)


def load_saved_model(spark: SparkSession, store: str, model_id: str | None = None) -> FactorModel:
    """Load the newest complete save of a run (default: of the latest complete
    run) from a store written by ``save_model``."""
    if not storage.exists(spark, f"{store}/model_runs"):
        raise ValueError(f"no model store at {store}")
    runs = spark.read.schema(_SAVED_RUNS).parquet(f"{store}/model_runs")
    run = choose_run(runs, model_id)
    saved_as = (runs.filter((F.col("model_id") == run["model_id"]) & (F.col("status") == "complete"))
                .agg(F.max("saved_as")).first()[0])
    users, items = (spark.read.schema(schemas.FACTORS).parquet(f"{store}/{side}/{saved_as}")
                    for side in ("user_factors", "item_factors"))
    return model_from_tables(runs, users, items, run["model_id"])
