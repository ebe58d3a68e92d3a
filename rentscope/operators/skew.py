"""Data skew handling: isolate keys that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.operators.joins import lookup_join
from rentscope.runtime import shuffle_partitions, create_literal_df

# A key is not skewed if this many keys of its size fit in an average shuffle partition.
KEYS_PER_PARTITION = 10


def split_by_key_size(
    df: DataFrame, keys: Sequence[str], size_agg: Column, min_skew_threshold: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of non-skewed keys, partitioned by key, and of skewed keys, unshuffled.

    Aggregations and windows over a non-skewed key then need no further shuffle. ``size_agg`` is the
    integer aggregate that measures a key's size. Keys up to ``min_skew_threshold`` in size are never
    skewed, regardless of their share of the input. Fewer partitions are used if the input is too
    small to fill the session's shuffle partitions with keys of that size.

    Only the skewed keys are collected and broadcast, and there are at most
    ``KEYS_PER_PARTITION`` of them per shuffle partition. ``df`` is read once for the key sizes
    and again for each output, so it should be a plain scan.
    """
    spark = df.sparkSession
    key_sizes_df = df.groupBy(*keys).agg(size_agg.alias("_size")).persist()
    try:
        total_size = key_sizes_df.agg(F.sum("_size")).first()[0] or 0
        partitions_needed = total_size // (KEYS_PER_PARTITION * min_skew_threshold) + 1
        n_partitions = min(partitions_needed, shuffle_partitions(spark))
        skew_threshold = max(
            min_skew_threshold, total_size // (KEYS_PER_PARTITION * n_partitions)
        )
        skewed_keys_df = key_sizes_df.filter(F.col("_size") > skew_threshold).select(
            *keys
        )
        broadcast_keys_df = F.broadcast(
            create_literal_df(
                spark, skewed_keys_df.collect(), skewed_keys_df.schema.simpleString()
            )
        )
    finally:
        key_sizes_df.unpersist()
    non_skewed_df = lookup_join(
        df, broadcast_keys_df, keys, "left_anti", match_nulls=True
    )
    skewed_df = lookup_join(df, broadcast_keys_df, keys, "left_semi", match_nulls=True)
    # Without an explicit count, AQE would coalesce partitions by bytes, underestimating their work.
    return non_skewed_df.repartition(n_partitions, *keys), skewed_df
