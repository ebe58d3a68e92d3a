"""Quantiles, box plots and histograms per group.

Spark's exact ``percentile`` collects all values of a group in one task. The exact operators here
count each distinct value first and then rank the counts across partitions, so they scale to groups
of any size. All of them expect finite values.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.operators.joins import lookup_join
from rentscope.operators.ordering import sort_into_partitions, with_running_total
from rentscope.operators.skew import split_by_key_size
from rentscope.runtime import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tukey's fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5

# Merging sketches can lose accuracy, so build them with higher accuracy than requested.
_SKETCH_ACCURACY_FACTOR = 5


def _sorted_frequencies(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    counts_df = df.groupBy(*keys, F.col(value_col).alias("value")).agg(
        F.count("*").alias("frequency")
    )
    return sort_into_partitions(counts_df, [*keys, "value"])


def _rank_across_partitions(
    frequencies_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    weighted_value = F.col("frequency") * F.col("value")
    return with_running_total(
        frequencies_df, keys, "frequency", value_sum=weighted_value
    )


def _rank_within_partitions(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ranked frequencies with one local sort of input already partitioned by key.

    Equal values are counted by run length, because grouping would hold them all in memory.
    """
    window = Window.partitionBy(*keys).orderBy("value")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(window).cast("bigint")
    # Adding zero normalizes -0.0 to 0.0, matching groupBy semantics.
    values_df = df.select(*keys, (F.col(value_col) + 0).alias("value"))
    runs_df = values_df.withColumns(
        {
            "running_total": row_number,
            "frequency": row_number - F.rank().over(window) + 1,
            "next_value": F.lead("value").over(window),
        }
    )
    run_ends_df = runs_df.filter("value IS DISTINCT FROM next_value").drop("next_value")
    return run_ends_df.withColumns(
        {
            "total": F.sum("frequency").over(unbounded_window),
            "value_sum": F.sum(F.col("frequency") * F.col("value")).over(
                unbounded_window
            ),
        }
    )


def _interpolate_quantile(probability: float) -> Column:
    """Aggregate ranked frequencies to the value at zero-based position ``probability * (n - 1)``."""
    position = f"{probability}D * (total - 1)"
    lower = f"min(value) FILTER (WHERE running_total > floor({position}))"
    upper = f"min(value) FILTER (WHERE running_total > ceil({position}))"
    return F.expr(
        f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"
    )


def _aggregate_summary_stats(
    ranked_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    is_constant = "min(value) = max(value)"
    sum_of_squares = (
        f"IF({is_constant}, 0D, sum(frequency * pow(value - value_sum / total, 2)))"
    )
    return ranked_df.groupBy(*keys).agg(
        F.expr("sum(frequency) AS n"),
        F.expr(f"IF({is_constant}, min(value), max(value_sum / total)) AS mean"),
        F.expr(f"sqrt(try_divide({sum_of_squares}, sum(frequency) - 1)) AS std"),
        F.expr("min(value) AS minimum"),
        *(
            _interpolate_quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        F.expr("max(value) AS maximum"),
        *extra_aggs,
    )


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    many_keys: bool = False,
    **transforms: Callable[[Column], Column],
) -> DataFrame:
    """Return ``n``, ``mean``, sample ``std``, min, max and linearly interpolated quartiles per key.

    Each entry in ``transforms`` adds a column with the mean of the transformed value.

    With ``many_keys``, the input is materialized and counted first, and only large keys are ranked
    across partitions. Rows of the remaining keys are then shuffled once instead of three times.
    """
    frequency = F.col("frequency")
    mean_aggs = (
        (F.sum(frequency * transform(F.col("value"))) / F.sum(frequency)).alias(name)
        for name, transform in transforms.items()
    )
    if many_keys:
        non_skewed_df, skewed_df = split_by_key_size(
            materialize(df.select(*keys, value_col)), keys, F.count("*")
        )
        non_skewed_ranks_df = _rank_within_partitions(non_skewed_df, keys, value_col)
        skewed_ranks_df = _rank_across_partitions(
            _sorted_frequencies(skewed_df, keys, value_col), keys
        )
        ranked_df = non_skewed_ranks_df.union(
            skewed_ranks_df.select(non_skewed_ranks_df.columns)
        )
    else:
        ranked_df = _rank_across_partitions(
            _sorted_frequencies(df, keys, value_col), keys
        )
    return _aggregate_summary_stats(ranked_df, keys, *mean_aggs)


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Estimate quantiles in one pass with a mergeable sketch, along with exact ``n``, min and max.

    Each estimate is a value in the group whose rank is within ``rank_error * n`` of the target.
    """
    accuracy = math.ceil(_SKETCH_ACCURACY_FACTOR / rank_error)
    stats_df = df.groupBy(*keys).agg(
        F.count(value_col).alias("n"),
        F.min(value_col).alias("minimum"),
        F.percentile_approx(value_col, list(probabilities.values()), accuracy).alias(
            "quantiles"
        ),
        F.max(value_col).alias("maximum"),
    )
    quantile_cols = (
        F.get("quantiles", index).alias(name)
        for index, name in enumerate(probabilities)
    )
    return stats_df.select(*keys, "n", "minimum", *quantile_cols, "maximum")


def box_statistics(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``n``, quartiles, Tukey whiskers and the ``outliers`` count per key."""
    frequencies_df = _sorted_frequencies(df, keys, value_col)
    quartiles_df = _aggregate_summary_stats(
        _rank_across_partitions(frequencies_df, keys), keys
    ).select(*keys, *QUARTILES)
    fence_offset = f"{IQR_MULTIPLIER}D * (q3 - q1)"
    is_inlier = f"value BETWEEN q1 - {fence_offset} AND q3 + {fence_offset}"
    return (
        lookup_join(frequencies_df, quartiles_df, keys, match_nulls=True)
        .groupBy(*keys, *QUARTILES)
        .agg(
            F.sum("frequency").alias("n"),
            F.expr(f"min(value) FILTER (WHERE {is_inlier}) AS whisker_low"),
            F.expr(f"max(value) FILTER (WHERE {is_inlier}) AS whisker_high"),
            F.expr(f"sum(if({is_inlier}, 0, frequency)) AS outliers"),
        )
        .select(*keys, "n", *QUARTILES, "whisker_low", "whisker_high", "outliers")
    )


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, bins: int
) -> DataFrame:
    """Count values in ``bins`` equal-width bins over each key's range, including empty bins.

    The last bin includes its upper edge. A zero-width range is padded by 0.5 on both sides.
    """
    values_df = df.select(*keys, F.col(value_col).alias("value"))
    padding = "if(min(value) = max(value), 0.5D, 0D)"
    ranges_df = values_df.groupBy(*keys).agg(
        F.expr(f"min(value) - {padding} AS low"),
        F.expr(f"max(value) + {padding} AS high"),
    )
    bin_index = F.expr(
        f"least(floor(try_divide({bins} * (value - low), high - low)), {bins - 1})"
    )
    counts_sql = ", ".join(f"count_if(index = {i})" for i in range(bins))
    return (
        lookup_join(values_df, ranges_df, keys, match_nulls=True)
        .withColumn("index", bin_index)
        .groupBy(*keys, "low", "high")
        .agg(F.expr(f"array({counts_sql}) AS counts"))
        .select("*", F.posexplode("counts").alias("index", "frequency"))
        .select(
            *keys,
            F.expr("index + 1 AS bin"),
            F.expr(f"low + (high - low) * index / {bins} AS bin_low"),
            F.expr(f"low + (high - low) * (index + 1) / {bins} AS bin_high"),
            "frequency",
        )
    )
