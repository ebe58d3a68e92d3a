"""Data profiling: missing values, duplicates and numeric distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.functions.numeric import finite_or_null
from rentscope.operators.ordering import sort_into_partitions, with_running_total
from rentscope.operators.quantiles import describe
from rentscope.operators.screening import replace_nan_with_null
from rentscope.runtime import run_concurrently, create_literal_df


def count_duplicates(df: DataFrame, dedup_keys: Sequence[str] = ()) -> DataFrame:
    """Return one row with ``duplicate_rows``, the number of rows deduplication would remove.

    If ``dedup_keys`` are known to determine row equality, only those columns are read and shuffled.
    """
    counts_df = df.groupBy(*(dedup_keys or df.columns)).agg(
        F.count("*").alias("_copies")
    )
    return counts_df.agg(F.expr("coalesce(sum(_copies - 1), 0) AS duplicate_rows"))


def _count_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's type and counts of present and missing values, in a single pass."""
    row_count, *counts = (
        replace_nan_with_null(df).agg(F.count("*"), *map(F.count, df.columns)).first()
    )
    return create_literal_df(
        df.sparkSession,
        [
            (*column, row_count, n, row_count - n)
            for column, n in zip(df.dtypes, counts)
        ],
        "column_name string, data_type string, row_count bigint, present bigint, missing bigint",
    )


def describe_columns(
    df: DataFrame, numeric_cols: Sequence[str], dedup_keys: Sequence[str] = ()
) -> DataFrame:
    """Return each column's type and missing count, with the table's row and duplicate counts.

    Columns in ``numeric_cols`` also get the mean, standard deviation, min, max and exact quartiles
    of their finite values. NaN counts as missing. See ``count_duplicates`` for ``dedup_keys``.
    """
    numeric_df = (
        df.select(
            *(
                finite_or_null(F.col(name).cast("double")).alias(name)
                for name in numeric_cols
            )
        )
        .unpivot([], list(numeric_cols), "column_name", "number")
        .dropna()
    )
    stats_df, missing_counts_df, (duplicate_count,) = run_concurrently(
        df.sparkSession,
        lambda: describe(numeric_df, ["column_name"], "number").drop("n"),
        lambda: _count_missing_values(df),
        count_duplicates(df, dedup_keys).first,
    )
    counts_df = missing_counts_df.select(
        "column_name",
        "data_type",
        "row_count",
        F.lit(duplicate_count).cast("bigint").alias("duplicate_rows"),
        "present",
        "missing",
    )
    # Safe to broadcast: the statistics have at most one row per input column.
    return counts_df.join(F.broadcast(stats_df), "column_name", "left")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null value in ``columns`` and rank it by frequency within its column."""
    counts_df = (
        df.select(*(F.col(name).cast("string") for name in columns))
        .unpivot([], list(columns), "column_name", "value_text")
        .dropna()
        .groupBy("column_name", "value_text")
        .agg(F.count("*").alias("row_count"))
    )
    sorted_df = sort_into_partitions(
        counts_df, ["column_name", F.desc("row_count"), "value_text"]
    )
    ranked_df = with_running_total(sorted_df, ["column_name"], F.lit(1))
    return ranked_df.select(
        *counts_df.columns, F.col("running_total").alias("count_rank")
    )
