"""Cluster bootstrap for the difference-in-differences estimate."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.operators.ordering import sort_into_partitions, with_running_total
from rentscope.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_CLUSTERS = 2_048

# Per-cluster sufficient statistics, mapped to the SQL expressions that compute them.
_CLUSTER_SUMS = {
    "clusters": "1",
    "n_pre": "count_if(post = 0)",
    "n_post": "count_if(post = 1)",
    "sum_pre": "sum(IF(post = 0, outcome, 0))",
    "sum_post": "sum(IF(post = 1, outcome, 0))",
}


def block_draw_counts(
    seed: list[int], total: int, block_size: int, block_id: int, num_replicates: int
) -> np.ndarray:
    """Return how many of each replicate's ``total`` draws fall in a block of ``block_size`` clusters.

    The block range is repeatedly bisected towards this block, with a binomial split of the draws
    at each step. Each split is seeded by its range, so all blocks compute the same splits without
    coordination and their counts sum to exactly ``total``.
    """
    draws = np.full(num_replicates, total)
    start, end = 0, -(-total // block_size)
    while end - start > 1:
        mid = (start + end) // 2
        left_prob = (
            (mid - start)
            * block_size
            / (min(end * block_size, total) - start * block_size)
        )
        left_draws = np.random.default_rng([*seed, start, end]).binomial(
            draws, left_prob
        )
        draws, start, end = (
            (left_draws, start, mid)
            if block_id < mid
            else (draws - left_draws, mid, end)
        )
    return draws


def _resample_block(
    clusters: pa.Table, num_replicates: int, seed: int, block_size: int
) -> pa.Table:
    """Compute one block's partial sums for each replicate. Replicate 0 is the original sample."""
    treated, block_id, total = (
        clusters[name][0].as_py() for name in ("treated", "block", "total")
    )
    sorted_clusters = clusters.sort_by("running_total")
    sums = np.column_stack([sorted_clusters[name].to_numpy() for name in _CLUSTER_SUMS])
    rng = np.random.default_rng([seed, treated, block_id, block_id + 1])
    weights = np.ones((num_replicates + 1, len(sums)))
    for replicate, draws in enumerate(
        block_draw_counts([seed, treated], total, block_size, block_id, num_replicates)
    ):
        sampled_indices = rng.integers(len(sums), size=draws)
        weights[replicate + 1] = np.bincount(sampled_indices, minlength=len(sums))
    return pa.table(
        {
            "treated": np.full(len(weights), treated),
            "replicate": np.arange(len(weights)),
            **dict(zip(_CLUSTER_SUMS, (weights @ sums).T)),
        }
    )


def bootstrap_replicates(
    panel_df: DataFrame,
    outcome_col: str,
    cluster_col: str,
    num_replicates: int,
    seed: int,
    block_size: int = BLOCK_CLUSTERS,
) -> DataFrame:
    """Return the ``clusters`` count and ``estimate`` (null if a cell is empty) per ``replicate``.

    Each replicate samples whole clusters with replacement, preserving each group's cluster count.
    Clusters are pre-aggregated and resampled in fixed-size blocks, so the draws are deterministic
    for a given seed, regardless of partitioning or task retries.
    """
    cluster_sums_df = (
        panel_df.select(
            "treated", "post", cluster_col, F.col(outcome_col).alias("outcome")
        )
        .groupBy("treated", cluster_col)
        .agg(
            *(F.expr(f"double({sql}) AS {name}") for name, sql in _CLUSTER_SUMS.items())
        )
    )
    ranked_df = with_running_total(
        sort_into_partitions(cluster_sums_df, ["treated", cluster_col]),
        ["treated"],
        F.lit(1),
    )
    resampled_df = (
        ranked_df.withColumn("block", F.expr(f"(running_total - 1) div {block_size}"))
        .groupBy("treated", "block")
        .applyInArrow(
            lambda clusters: _resample_block(
                clusters, num_replicates, seed, block_size
            ),
            "treated long, replicate long, "
            + ", ".join(f"{name} double" for name in _CLUSTER_SUMS),
        )
    )

    def build_change_sql(treated: int) -> str:
        sum_exprs = {
            name: f"sum({name}) FILTER (WHERE treated = {treated})"
            for name in _CLUSTER_SUMS
        }
        return "(try_divide({sum_post}, {n_post}) - try_divide({sum_pre}, {n_pre}))".format(
            **sum_exprs
        )

    return resampled_df.groupBy("replicate").agg(
        F.expr("bigint(sum(clusters)) AS clusters"),
        F.expr(f"{build_change_sql(1)} - {build_change_sql(0)} AS estimate"),
    )


def bootstrap_interval(replicates_df: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Return one row with the point estimate, bootstrap standard error and percentile interval."""
    return replicates_df.selectExpr(
        "coalesce(max(clusters), 0) AS clusters",
        "max(estimate) FILTER (WHERE replicate = 0) AS estimate",
        "stddev_samp(estimate) FILTER (WHERE replicate > 0) AS std_error",
        f"percentile(estimate, {alpha / 2}) FILTER (WHERE replicate > 0) AS ci_low",
        f"percentile(estimate, {1 - alpha / 2}) FILTER (WHERE replicate > 0) AS ci_high",
    )
