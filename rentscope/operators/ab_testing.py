"""Batch analysis of A/B tests.

``users`` has one row per participant: an ``arm`` of ``A`` (control) or ``B`` (variant), a 0/1
``converted`` flag and a continuous metric, each null if invalid. ``keys`` identify an experiment or
a segment of one; with no keys, all rows form a single test. Users are partially aggregated per arm
before any shuffle by key, so uneven experiment sizes do not cause data skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions import two_sample
from rentscope.functions.distributions import minimum_detectable_effect
from rentscope.functions.moments import summarize
from rentscope.operators.joins import lookup_join
from rentscope.operators.ordering import (
    sort_into_partitions,
    with_global_row_number,
    with_running_minimum,
)

CONTROL, VARIANT = ARMS = ("A", "B")


def _aggregate_by_arm(
    agg_func: Callable[[Column], Column], outcome_col: str, prefix: str = ""
) -> list[Column]:
    return [
        agg_func(F.when(F.col("arm") == arm, F.col(outcome_col))).alias(
            prefix + arm.lower()
        )
        for arm in ARMS
    ]


def conversion_counts(users: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each arm's users and conversions per key, as structs ``a`` and ``b``."""
    return users.groupBy(*keys).agg(
        *_aggregate_by_arm(two_sample.binomial_counts, "converted")
    )


def cumulative_conversion_counts(
    users: DataFrame, keys: Sequence[str], day_col: str
) -> DataFrame:
    """Return running totals of ``conversion_counts`` per key as of the end of each day.

    The window runs over daily aggregates, so its size is bounded by the number of days.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(day_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def running_totals(arm: str) -> Column:
        return F.struct(
            *(F.sum(f"{arm}.{n}").over(window).alias(n) for n in ("n", "successes"))
        )

    daily_counts = conversion_counts(users, [*keys, day_col])
    return daily_counts.withColumns(
        {"a": running_totals("a"), "b": running_totals("b")}
    )


def contingency_cells(counts: DataFrame) -> DataFrame:
    """Unpivot each 2x2 contingency table of ``arm`` by ``converted`` into one row per cell.

    Each row has the ``observed`` count and the ``expected`` count under independence.
    """
    cells = counts.selectExpr(
        "*",
        f"""stack(4, '{CONTROL}', 1, a.successes, a.n, '{CONTROL}', 0, a.n - a.successes, a.n,
                     '{VARIANT}', 1, b.successes, b.n, '{VARIANT}', 0, b.n - b.successes, b.n)
            AS (arm, converted, observed, _arm_size)""",
    )
    rate = F.expr("try_divide(a.successes + b.successes, a.n + b.n)")
    expected = F.col("_arm_size") * F.when(F.col("converted") == 1, rate).otherwise(
        1 - rate
    )
    return cells.withColumn("expected", expected).drop("a", "b", "_arm_size")


def metric_summaries(
    users: DataFrame, keys: Sequence[str], metric_col: str
) -> DataFrame:
    """Summarize ``metric_col`` for each arm per key, as structs ``a`` and ``b``."""
    return users.groupBy(*keys).agg(*_aggregate_by_arm(summarize, metric_col))


def arm_aggregates(metric_col: str) -> list[Column]:
    """Return the aggregate expressions that ``evaluate_experiments`` requires.

    They are named ``conversion_a``, ``conversion_b``, ``metric_a`` and ``metric_b``.
    """
    return [
        *_aggregate_by_arm(two_sample.binomial_counts, "converted", "conversion_"),
        *_aggregate_by_arm(summarize, metric_col, "metric_"),
    ]


def compare_arms(
    arm_stats: DataFrame, comparison: Callable[[Column, Column], Column]
) -> DataFrame:
    """Apply a ``two_sample`` comparison to ``a`` and ``b`` and add its result fields as columns."""
    compared = arm_stats.withColumn("comparison", comparison(F.col("a"), F.col("b")))
    return compared.select(*arm_stats.columns, "comparison.*")


def evaluate_experiments(arm_stats: DataFrame, alpha: float) -> DataFrame:
    """Add both lifts as structs ``conversion`` and ``metric``, their p-values and a ``decision``.

    The decision is ``ship`` only if both outcomes improve significantly and the confidence interval
    of the conversion lift is entirely above zero. Undefined statistics result in ``hold``.
    """
    counts = F.col("conversion_a"), F.col("conversion_b")
    summaries = F.col("metric_a"), F.col("metric_b")
    results = arm_stats.withColumns(
        {
            "conversion": two_sample.rate_lift(*counts),
            "conversion_p": two_sample.chi_square_test(*counts)["p_value"],
            "metric": two_sample.mean_lift(*summaries),
            "metric_p": two_sample.pooled_t_test(*summaries)["p_value"],
        }
    )
    significant = (F.col("conversion_p") < alpha) & (F.col("metric_p") < alpha)
    improved = F.expr("conversion.ci_low > 0 AND metric.lift > 0")
    return results.withColumn(
        "decision", F.when(significant & improved, "ship").otherwise("hold")
    )


def with_sample_size(plans: DataFrame) -> DataFrame:
    """Add ``effect_size`` and the unrounded ``users_needed`` per arm; null for an invalid plan.

    A plan has ``baseline_rate``, ``target_rate``, ``alpha`` and ``target_power``. The power
    equation is solved once per distinct significance level and power, not once per plan.
    """
    param_cols = ["alpha", "target_power"]
    valid_params = "0 < alpha AND alpha < target_power AND target_power < 1"
    detectable_effects = (
        plans.select(param_cols)
        .filter(valid_params)
        .distinct()
        .withColumn("_shift", minimum_detectable_effect(*param_cols))
    )
    is_valid_plan = F.expr(
        f"""{valid_params} AND baseline_rate != target_rate
            AND 0 < baseline_rate AND baseline_rate < 1 AND 0 < target_rate AND target_rate < 1"""
    )
    effect_size = two_sample.cohens_h("baseline_rate", "target_rate")
    return (
        lookup_join(plans, detectable_effects, param_cols, "left")
        .withColumn("effect_size", F.when(is_valid_plan, effect_size))
        .withColumn(
            "users_needed",
            two_sample.users_needed(F.col("effect_size"), F.col("_shift")),
        )
        .drop("_shift")
    )


def with_q_values(tests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``q_value``, the FDR-adjusted ``p_value`` (Benjamini and Hochberg, 1995)."""
    sorted_tests = sort_into_partitions(tests, [F.desc("p_value"), *keys])
    n_tests = sorted_tests.count()
    scaled = with_global_row_number(sorted_tests, "_position").withColumn(
        "_scaled", F.col("p_value") * (n_tests / (n_tests + 1 - F.col("_position")))
    )
    return with_running_minimum(scaled, "_scaled", "q_value").select(
        *tests.columns, "q_value"
    )
