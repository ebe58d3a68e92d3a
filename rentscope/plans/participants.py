"""Loading and validation of A/B test participants, shared by all experiment jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.numeric import is_finite
from rentscope.operators.ab_testing import ARMS
from rentscope.sources.tables import PARTICIPANT_KEY, read_table

EXPERIMENT_KEY = ("experiment_id",)
EXPERIMENT_ARM_KEY = ("experiment_id", "arm")


def validity_conditions() -> dict[str, Column]:
    """Return the validity predicate for the arm and each outcome, keyed by column name."""
    return {
        "arm": F.col("arm").isin(*ARMS),
        "converted": F.col("converted").isin(0, 1),
        "time_on_page": is_finite("time_on_page"),
    }


def nullify_invalid_values(users: DataFrame) -> DataFrame:
    """Replace invalid arm and outcome values with null."""
    return users.withColumns(
        {
            name: F.when(is_valid, F.col(name))
            for name, is_valid in validity_conditions().items()
        }
    )


def load_valid_participants(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load distinct users of arms A and B with ``columns``; any selected outcome must be valid.

    Deduplicating by user avoids skew: even the largest experiment is spread across all tasks.
    """
    selected_columns = [*PARTICIPANT_KEY, "arm", *columns]
    users = read_table(spark, data_dir, "experiment_users").select(selected_columns)
    for name, condition in validity_conditions().items():
        if name in selected_columns:
            users = users.filter(condition)
    return users.distinct()


def load_all_participants(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load all distinct users, valid or not, with ``columns`` and a ``repeated_rows`` count."""
    users = read_table(spark, data_dir, "experiment_users")
    return users.groupBy(*PARTICIPANT_KEY, *columns).agg(
        F.expr("count(*) - 1 AS repeated_rows")
    )
