"""Bounded-size sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by the hash of ``key_col``, in deterministic order.

    Rows are pre-filtered to roughly ``max_rows`` before the limit. With a limit alone, every task
    would send that many rows to a single partition.
    """
    bucket = F.pmod(F.xxhash64(key_col), F.lit(max(df.count(), 1)))
    return (
        df.filter(bucket < max_rows)
        .distinct()
        .orderBy(bucket, *df.columns)
        .limit(max_rows)
    )
