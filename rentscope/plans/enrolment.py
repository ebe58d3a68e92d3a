"""A/B test enrolment jobs: required sample sizes, arm balance and distinct user counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions import two_sample
from rentscope.functions.distributions import minimum_detectable_effect
from rentscope.operators.ab_testing import (
    CONTROL,
    VARIANT,
    conversion_counts,
    with_sample_size,
)
from rentscope.plans.participants import (
    EXPERIMENT_KEY,
    load_all_participants,
    load_valid_participants,
)
from rentscope.sources.tables import read_table
from rentscope.study import ALPHA, MINIMUM_GAIN, POWER

__all__ = [
    "sample_size_plan",
    "segment_sample_size",
    "arm_balance_check",
    "approx_distinct_users",
]

# 2^15 registers give 32 KB HyperLogLog sketches with a standard error of 0.6%.
SKETCH_PRECISION = 15


def _sample_size_reached() -> Column:
    return F.expr("least(users_a, users_b) >= per_arm")


def sample_size_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each planned experiment's required sample size and whether it has been reached.

    The per-arm and total sizes are rounded down. Both are null if the plan has invalid parameters,
    such as a percentage where a fraction is expected.
    """
    plans_df = with_sample_size(read_table(spark, data_dir, "experiments"))
    enrolment_df = conversion_counts(
        load_valid_participants(spark, data_dir, "converted"), EXPERIMENT_KEY
    )
    sample_sizes_df = plans_df.join(
        enrolment_df, list(EXPERIMENT_KEY), "left"
    ).selectExpr(
        *EXPERIMENT_KEY,
        "effect_size",
        "floor(users_needed) AS per_arm",
        "floor(2 * users_needed) AS total",
        "coalesce(a.n, 0) AS users_a",
        "coalesce(b.n, 0) AS users_b",
    )
    return sample_sizes_df.withColumn("enough", _sample_size_reached())


def segment_sample_size(
    spark: SparkSession,
    data_dir: str,
    gain: float = MINIMUM_GAIN,
    alpha: float = ALPHA,
    power: float = POWER,
) -> DataFrame:
    """Check whether each experiment has enough users per device to detect ``gain`` over arm A."""
    if not 0 < alpha < power < 1:
        raise ValueError("alpha and power must satisfy 0 < alpha < power < 1")
    (standardized_mde,) = (
        spark.sql("SELECT 1")
        .select(minimum_detectable_effect(F.lit(alpha), F.lit(power)))
        .first()
    )
    users_df = load_valid_participants(spark, data_dir, "converted", "device").filter(
        "device IS NOT NULL"
    )
    baseline = two_sample.success_rate(F.col("a"))
    effect_size = F.when(
        baseline < 1 - gain, two_sample.cohens_h(baseline, baseline + gain)
    )
    sample_sizes_df = conversion_counts(users_df, [*EXPERIMENT_KEY, "device"]).select(
        *EXPERIMENT_KEY,
        "device",
        F.col("a.n").alias("users_a"),
        F.col("b.n").alias("users_b"),
        baseline.alias("baseline"),
        F.floor(two_sample.users_needed(effect_size, F.lit(standardized_mde))).alias(
            "per_arm"
        ),
    )
    return sample_sizes_df.withColumn("enough", _sample_size_reached())


def arm_balance_check(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA
) -> DataFrame:
    """Test each experiment for sample ratio mismatch; an uneven split means broken assignment."""
    users_a, users_b = (F.count_if(F.col("arm") == arm) for arm in (CONTROL, VARIANT))
    counts_df = (
        load_all_participants(spark, data_dir, "arm")
        .groupBy(*EXPERIMENT_KEY)
        .agg(
            F.sum("repeated_rows").alias("repeated_rows"),
            users_a.alias("users_a"),
            users_b.alias("users_b"),
            (F.count("*") - users_a - users_b).alias("users_other"),
        )
    )
    return (
        counts_df.withColumn(
            "split",
            two_sample.sample_ratio_mismatch_test(F.col("users_a"), F.col("users_b")),
        )
        .select(*counts_df.columns, "split.*")
        .withColumn("unbalanced", F.col("p_value") < alpha)
    )


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users exposed to experiments, per month and overall (``all``).

    A single scan builds one HyperLogLog sketch per month; the overall count merges those sketches.
    """
    monthly_df = (
        read_table(spark, data_dir, "experiment_users")
        .groupBy(F.trunc(F.to_date("exposed_at"), "month").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch"),
        )
    )
    overall_df = monthly_df.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.hll_union_agg("sketch", allowDifferentLgConfigK=True).alias("sketch"),
    )
    return monthly_df.unionByName(overall_df, allowMissingColumns=True).select(
        F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("all")).alias("period"),
        "row_count",
        F.hll_sketch_estimate("sketch").alias("approx_users"),
    )
