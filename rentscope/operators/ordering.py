"""Global row numbers and running aggregates for data too large for a single task.

An unpartitioned window moves all rows to one task. These helpers instead sort rows into range
partitions across the cluster. Each partition is processed independently and then adjusted with a
single aggregate of the preceding partitions.
"""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rentscope.runtime import materialize

PARTITION_ID_COL = "_slice"
ROW_INDEX_COL = "_place"

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def sort_into_partitions(
    df: DataFrame, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Sort ``df`` and add each row's partition id and index within that partition.

    The result is materialized because Spark samples the range boundaries, which must stay the same
    in later passes. Tied rows share a partition, so ``order_by`` should be nearly unique to avoid
    skew. If ``order_by`` is empty, the existing row order is used and no shuffle occurs.
    """
    sorted_df = df.orderBy(*order_by) if order_by else df
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return materialize(
        sorted_df.withColumns(
            {PARTITION_ID_COL: F.spark_partition_id(), ROW_INDEX_COL: row_index}
        )
    )


def _is_single_partition(sorted_df: DataFrame) -> bool:
    return sorted_df.rdd.getNumPartitions() == 1


def _repartition_by_id(sorted_df: DataFrame) -> DataFrame:
    """Repartition directly by partition id, since hashing could send several ids to one task."""
    num_partitions = sorted_df.rdd.getNumPartitions()
    return (
        sorted_df.repartitionById(num_partitions, F.col(PARTITION_ID_COL))
        if num_partitions > 1
        else sorted_df
    )


def _collect_partition_stats(sorted_df: DataFrame, *agg_exprs: Column) -> list[Row]:
    """Collect one aggregate row per non-empty partition, in order. Skipped for a single partition."""
    return (
        []
        if _is_single_partition(sorted_df)
        else sorted(sorted_df.groupBy(PARTITION_ID_COL).agg(*agg_exprs).collect())
    )


def _combine_preceding_partitions(
    partition_stats: list[Row], field: str, combine: Callable, data_type: str
) -> Column:
    """Return ``field`` reduced over all partitions before each row's own; null in the first."""
    cumulative = accumulate((stats[field] for stats in partition_stats), combine)
    prefix_by_id = {
        stats[PARTITION_ID_COL]: value
        for stats, value in zip(partition_stats[1:], cumulative)
    }
    prefix_values = [
        prefix_by_id.get(partition_id)
        for partition_id in range(max(prefix_by_id, default=0) + 1)
    ]
    # Use a single JSON literal; ``lit`` on a list would create one expression per partition.
    return F.get(
        F.from_json(F.lit(json.dumps(prefix_values)), f"array<{data_type}>"),
        PARTITION_ID_COL,
    )


def with_global_row_number(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number across all partitions."""
    offset = _combine_preceding_partitions(
        _collect_partition_stats(sorted_df, F.count("*").alias("size")),
        "size",
        add,
        "bigint",
    )
    return sorted_df.withColumn(
        output_col, F.coalesce(offset, F.lit(0)) + F.col(ROW_INDEX_COL) + 1
    )


def assign_row_numbers(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Assign consecutive row numbers starting at 1, sorted by ``order_by`` if given."""
    return with_global_row_number(sort_into_partitions(df, order_by), output_col).drop(
        PARTITION_ID_COL, ROW_INDEX_COL
    )


def with_running_minimum(
    sorted_df: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add the running minimum of ``value_col``, a non-null double, including the current row."""
    preceding_min = _combine_preceding_partitions(
        _collect_partition_stats(sorted_df, F.min(value_col).alias(value_col)),
        value_col,
        min,
        "double",
    )
    running_window = (
        Window.partitionBy(PARTITION_ID_COL)
        .orderBy(ROW_INDEX_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.withColumn(
        output_col, F.least(F.min(value_col).over(running_window), preceding_min)
    )


def with_lag(sorted_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Add a ``previous_<name>`` lag for each non-null double column. It is null in the first row."""
    last_values = _collect_partition_stats(
        sorted_df, *(F.max_by(name, ROW_INDEX_COL).alias(name) for name in value_cols)
    )
    partition_window = Window.partitionBy(PARTITION_ID_COL).orderBy(ROW_INDEX_COL)
    return sorted_df.withColumns(
        {
            f"previous_{name}": F.coalesce(
                F.lag(name).over(partition_window),
                _combine_preceding_partitions(
                    last_values, name, lambda _, last: last, "double"
                ),
            )
            for name in value_cols
        }
    )


def with_running_total(
    sorted_df: DataFrame,
    group_keys: Sequence[str],
    weight: Column | str,
    **extra_totals: Column,
) -> DataFrame:
    """Add the cumulative sum (``running_total``) and overall sum (``total``) of ``weight`` per key.

    ``extra_totals`` are also summed per key. The input must be sorted with ``group_keys`` as the
    leading sort columns, which lets a large group span any number of partitions.
    """
    totals = {"total": weight, **extra_totals}
    local_window = Window.partitionBy(PARTITION_ID_COL, *group_keys).orderBy(
        ROW_INDEX_COL
    )
    full_local_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_totals_df = _repartition_by_id(sorted_df).withColumns(
        {
            "running_total": F.sum(weight).over(
                local_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            **{
                name: F.sum(value).over(full_local_window)
                for name, value in totals.items()
            },
        }
    )
    if _is_single_partition(sorted_df):
        return local_totals_df

    key_window = Window.partitionBy(*group_keys)
    preceding_window = key_window.orderBy(PARTITION_ID_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundary_totals_df = (
        sorted_df.groupBy(PARTITION_ID_COL, *group_keys)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            F.struct(PARTITION_ID_COL, *group_keys).alias("_part"),
            F.count("*").over(key_window).alias("_parts"),
            F.sum("total").over(preceding_window).alias("_earlier"),
            *(F.sum(name).over(key_window).alias(f"_{name}") for name in totals),
        )
        .filter("_parts > 1")
    )
    global_totals = {
        "running_total": F.expr("running_total + coalesce(_earlier, 0)"),
        **{name: F.coalesce(f"_{name}", name) for name in totals},
    }
    # Only a partition's first and last keys can cross a boundary, so the broadcast has at most
    # two rows per partition.
    join_condition = F.struct(PARTITION_ID_COL, *group_keys) == F.col("_part")
    joined_df = local_totals_df.join(
        F.broadcast(boundary_totals_df), join_condition, "left"
    )
    return joined_df.withColumns(global_totals).drop(*boundary_totals_df.columns)
