"""reccraft: batch recommendation analytics on Spark.

Load and validate user-item ratings, summarise them, train and tune ALS
matrix-factorisation models, produce exact or approximate top-k lists and
similar-item lists, measure their quality and publish the results as
key-value tables. Everything is expressed as DataFrame operations so that
Catalyst plans the joins, aggregates and shuffles.

Layout:

* ``sources``   - explicit-schema readers for the rating log, dump lines,
                  text files, catalogs and saved factor models; versioned writers.
* ``functions`` - column expressions shared by the operators (rounding, the
                  hash split, validity predicates, vector arithmetic).
* ``operators`` - the DataFrame-in, DataFrame-out building blocks.
* ``plans``     - named end-to-end jobs over a folder of tables.
* ``streaming`` - Structured Streaming jobs over the rating log.

``python -m reccraft JOB DATA_DIR OUTPUT`` runs one named job.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (pandas UDFs,
# mapInPandas kernels) are shipped by value, so executors need no installed
# copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["session"]
