"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    **aggregations: Column
) -> DataFrame:
    """Return the latest record for each key, ordered by ``version_cols``.

    Columns named in ``aggregations`` are aggregated over all rows of the key instead of being
    taken from the latest record.

    The selection is also an aggregate, so each task shuffles one candidate per key regardless of
    skew. Spark runs it as a sort-based aggregation; grouping by a hash of the key first lets the
    sort compare one number instead of several strings.
    """
    payload_cols = [name for name in df.columns if name not in (*keys, *aggregations)]
    return (
        df.groupBy(F.xxhash64(*keys), *keys)
        .agg(
            F.max_by(F.struct(*payload_cols), F.struct(*version_cols)).alias("winner"),
            *(aggregate.alias(name) for name, aggregate in aggregations.items()),
        )
        .select(*keys, "winner.*", *aggregations)
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies a ``row_number`` limit both before and after the shuffle, so each task
    shuffles at most ``limit`` rows per key.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= limit
    )
