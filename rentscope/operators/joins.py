"""Join helpers for dimension tables, group aggregates and code lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row limit for broadcasting a code list. Larger lists use a shuffle join, with the same result.
MAX_BROADCAST_ROWS = 10_000


def _mask_partitioning(col_name: str) -> Column:
    """Wrap a column in a no-op expression that hides its partitioning from the Spark planner."""
    return F.greatest(col_name, col_name)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Enrich ``df`` with the columns of ``lookup_df``, which must have one row per join key.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise both sides are shuffled and
    adaptive query execution (AQE) splits skewed partitions. AQE skips this optimization when an
    adjacent aggregate shares the join's partitioning, so the keys' partitioning is masked before
    and after the join.
    """
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    aliased_df = lookup_df.withColumns(
        {alias: _mask_partitioning(key) for key, alias in aliases.items()}
    ).drop(*join_keys)
    equality_op = "<=>" if match_nulls else "="
    join_condition = " AND ".join(
        f"`{key}` {equality_op} `{alias}`" for key, alias in aliases.items()
    )
    joined_df = df.join(aliased_df, F.expr(join_condition), how).drop(*aliases.values())
    return joined_df.withColumns({key: _mask_partitioning(key) for key in join_keys})


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose key is in ``lookup_df``. Preserves row count."""
    lookup_keys_df = (
        lookup_df.select(*join_keys).distinct().withColumn(flag_col, F.lit(True))
    )
    return lookup_join(df, lookup_keys_df, join_keys, "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def broadcast_if_small(codes_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the actual row count is at most ``MAX_BROADCAST_ROWS``.

    Shuffling on a low-cardinality key would leave most tasks idle. Larger DataFrames are returned
    unchanged and use the default join strategy.
    """
    return (
        F.broadcast(codes_df)
        if codes_df.offset(MAX_BROADCAST_ROWS).isEmpty()
        else codes_df
    )


def cross_join_codes(df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Cross join ``df`` with a code list, for results that require the full Cartesian product."""
    return df.crossJoin(broadcast_if_small(codes_df))
