"""Models in tasks: objects of this package, sent to each worker once."""

from __future__ import annotations

from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Model = TypeVar("Model")


class Shared(Generic[Model]):
    """A broadcast object whose class the executors need not have installed.

    It is pickled together with its class. A worker process unpickles it on
    first use and keeps it beside the broadcast data for its later tasks.
    """

    def __init__(self, spark: SparkSession, model: Model):
        self._data = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    @property
    def value(self) -> Model:
        if not hasattr(self._data, "unpickled"):
            self._data.unpickled = cloudpickle.loads(self._data.value)
        return self._data.unpickled


def limit_text_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send texts to Python workers at most ``rows`` at a time.

    Spark's default of 10,000 suits short rows; as many long documents may not
    fit in a worker's memory. A smaller limit of the session is kept.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))
