"""Read corpus tables and checkpoint intermediate results in long-running jobs."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rentscope.runtime import temporary_defaults, create_scratch_dir
from rentscope.sources import files

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}

# A step's shuffle files are no longer needed once its result is checkpointed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

CheckpointFn = Callable[[DataFrame], DataFrame]


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the known columns of the Parquet file or directory ``<table_name>.parquet``."""
    df = spark.read.parquet(files.join(data_dir, f"{table_name}.parquet"))
    return df.select(
        *(column for column in COLUMNS[table_name] if column in df.columns)
    )


@contextmanager
def checkpoint_workspace(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function that checkpoints a DataFrame to shared scratch storage and reads it back.

    Checkpoints truncate lineage and survive executor loss. They are deleted when the context exits.
    """
    scratch_dir = create_scratch_dir(spark)

    def checkpoint(df: DataFrame) -> DataFrame:
        table_path = files.join(scratch_dir, uuid.uuid4().hex)
        df.write.parquet(table_path)
        return spark.read.schema(df.schema).parquet(table_path)

    try:
        with temporary_defaults(spark, _SHUFFLE_CLEANUP_CONF):
            yield checkpoint
    finally:
        filesystem, path = files.resolve_hadoop_path(spark, scratch_dir)
        filesystem.delete(path, True)
