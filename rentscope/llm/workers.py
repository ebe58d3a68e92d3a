"""Python worker utilities: Arrow batch sizing and caching of state across tasks."""

from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from rentscope.runtime import apply_defaults

Built = TypeVar("Built")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a size.

    With Spark's 64 MB default, several copies of a batch would be held outside the executor's heap.
    """
    apply_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Return a function that tasks call to get ``factory(*args)``, built lazily once per worker.

    The arguments are broadcast, so the caller is responsible for their size. A worker that replaces
    a lost one rebuilds the value.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
