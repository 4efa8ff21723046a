"""Broadcast models to executors that do not have this package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Wrapper that pickles a value with its class definitions and unpickles to the value itself."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value with its classes, which Spark would pickle by reference."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
