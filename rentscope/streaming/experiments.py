"""Streaming aggregations of A/B test outcomes.

Spark's state store tracks every participant, so duplicates are dropped however late they arrive.
New participants in each micro-batch are aggregated and merged into the stored metrics.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.moments import pool_summaries, sample_variance, summarize
from rentscope.plans.participants import (
    EXPERIMENT_ARM_KEY,
    nullify_invalid_values,
    validity_conditions,
)
from rentscope.sources.keyed_table import aggregate_by_key
from rentscope.sources.tables import PARTICIPANT_KEY, stream_table
from rentscope.streaming.runner import StreamJob

__all__ = ["stream_experiment_monitor", "stream_daily_conversions"]

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"

_ARM_METRICS_SCHEMA = """
    experiment_id bigint, arm string, users bigint, outcomes bigint, conversions bigint,
    times struct<n: bigint, mean: double, squares: double>"""
_DAILY_COUNTS_SCHEMA = """
    experiment_id bigint, arm string, exposure_date date, users bigint, conversions bigint,
    late_users bigint"""


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to the same task, whereas partial
    aggregation collapses them before the shuffle. A row is new if all its occurrences so far
    belong to a single batch.
    """
    return (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(stream_df.columns)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _sum_columns(*col_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in col_names]


def stream_experiment_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the conversion rate and time-on-page statistics for each arm."""
    job = StreamJob(spark, output_dir, "experiment_monitor")
    count_cols = ("users", "outcomes", "conversions")
    time_stats = pool_summaries(F.collect_list("times"))
    merge_strategy = aggregate_by_key(
        EXPERIMENT_ARM_KEY, *_sum_columns(*count_cols), time_stats.alias("times")
    )
    metrics_table = job.table("arm_figures", _ARM_METRICS_SCHEMA, merge_strategy)

    def process_batch(new_users_df: DataFrame, batch_id: int) -> None:
        batch_metrics_df = new_users_df.groupBy(*EXPERIMENT_ARM_KEY).agg(
            F.count("*").alias("users"),
            F.count("converted").alias("outcomes"),
            F.expr("count_if(converted = 1) AS conversions"),
            summarize("time_on_page").alias("times"),
        )
        metrics_table.append(batch_metrics_df, batch_id)

    stream_df = stream_table(spark, data_dir, "experiment_users", files_per_batch)
    users_df = nullify_invalid_values(
        stream_df.filter(validity_conditions()["arm"])
    ).select(*PARTICIPANT_KEY, *validity_conditions())
    job.catch_up(deduplicate_stream(users_df), process_batch)
    return metrics_table.read().select(
        *EXPERIMENT_ARM_KEY,
        *count_cols,
        F.try_divide("conversions", "outcomes").alias("rate"),
        F.col("times.mean").alias("mean_time"),
        F.sqrt(sample_variance(F.col("times"))).alias("std_time"),
    )


def stream_daily_conversions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count users and conversions per arm and exposure date, including late-arriving records.

    ``late_users`` counts the users whose record arrived more than 24 hours after exposure.
    """
    job = StreamJob(spark, output_dir, "daily_conversions")
    key_cols = [*EXPERIMENT_ARM_KEY, "exposure_date"]
    merge_strategy = aggregate_by_key(
        key_cols, *_sum_columns("users", "conversions", "late_users")
    )
    counts_table = job.table("daily_counts", _DAILY_COUNTS_SCHEMA, merge_strategy)

    def process_batch(new_users_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = new_users_df.groupBy(key_cols).agg(
            F.count("*").alias("users"),
            F.sum("converted").alias("conversions"),
            F.count_if("late").alias("late_users"),
        )
        counts_table.append(batch_counts_df, batch_id)

    users_df = (
        stream_table(spark, data_dir, "experiment_users", files_per_batch)
        .filter(validity_conditions()["arm"] & validity_conditions()["converted"])
        .selectExpr(
            *PARTICIPANT_KEY,
            "arm",
            "converted",
            "date(exposed_at) AS exposure_date",
            f"received_at > exposed_at + {LATENESS_THRESHOLD} AS late",
        )
    )
    job.catch_up(deduplicate_stream(users_df), process_batch)
    return counts_table.read()
