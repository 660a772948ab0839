"""Helpers for broadcasting models and vocabularies to executors."""

import pickle
from dataclasses import dataclass
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class _SelfContainedPickle:
    """Wrapper that serializes with cloudpickle and unpickles as `value`.

    A plain broadcast would require the value's class to be installed on the executors.
    """

    value: Any

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a `kernels` object with its code. Its size must not depend on the corpus.

    Each worker deserializes it once and reuses it, including any cached state, across tasks.
    """
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))
