"""Academic records reporting on Apache Spark.

Every job takes a SparkSession and a source (a directory of Parquet tables or a :class:`Records`
instance) and returns a DataFrame. See :mod:`rollbook.catalog` for the full list.
"""

import sys

from pyspark import cloudpickle

from rollbook.session import build_session
from rollbook.sources.records import Records

__all__ = ["Records", "build_session"]

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
