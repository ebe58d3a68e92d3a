"""Spark session utilities for shared storage, configuration and job execution."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentscope.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether all executors share the driver's local filesystem."""
    return spark.sparkContext.master.startswith("local")


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to one partition per core, unless it already has more than that.

    Intended for small but CPU-intensive inputs: JSON compresses twentyfold, so a small file can
    keep one task busy for minutes. Large inputs are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() <= cores else df


def _create_temp_dir(spark: SparkSession, parent_dir: str) -> str:
    temp_dir = files.join(parent_dir, f"rentscope-{uuid.uuid4().hex}")
    filesystem, path = files.resolve_hadoop_path(spark, temp_dir)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return temp_dir


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data that must survive executor loss.

    On a cluster, set it with ``spark.checkpoint.dir``. Only a single-machine session may omit the
    setting; it then gets a temporary directory that is deleted when the Spark application exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not runs_on_one_machine(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = _create_temp_dir(spark, Path(tempfile.gettempdir()).as_uri())
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a subdirectory of the checkpoint directory that is deleted on application exit."""
    return _create_temp_dir(spark, get_checkpoint_dir(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so that executor loss cannot change its rows."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the ``settings`` that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Like ``apply_defaults``, but only for the duration of a ``with`` block."""
    applied_keys = apply_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows without a Python worker, converting NaN to null."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct)
    table = pa.table(
        [pa.array(values, from_pandas=True) for values in columns], struct.names
    )
    return spark.createDataFrame(table, struct)


def register_pickle_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
