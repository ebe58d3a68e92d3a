"""Test checkpointing, task retries and other runtime helpers."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext

from rentscope import runtime
from rentscope.operators.ordering import assign_row_numbers


def mock_cluster_session(**settings):
    """Return a minimal mock of a cluster session for testing checkpoint directory selection."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        conf=settings, sparkContext=context, checkpoint_dirs=checkpoint_dirs
    )


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session(**{runtime.CHECKPOINT_SETTING: "hdfs:///shared"})
    assert runtime.get_checkpoint_dir(session) == "hdfs:///shared"
    assert session.checkpoint_dirs == ["hdfs:///shared"]


def test_materialized_df_is_checkpointed_and_survives_source_overwrite(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path), mode="overwrite")
    runtime.get_checkpoint_dir(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    paths_before = set(checkpoint_dir.iterdir())
    materialized_df = runtime.materialize(spark.read.parquet(str(tmp_path)))
    assert set(checkpoint_dir.iterdir()) - paths_before
    spark.range(0).write.parquet(str(tmp_path), mode="overwrite")
    assert materialized_df.count() == 10


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("order", [[], ["id"]], ids=["as they lie", "sorted"])
def test_row_numbers_are_consecutive_after_task_retries(spark, order):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")

    df = spark.range(500, numPartitions=2).mapInArrow(fail_first_attempt, "id long")
    ids, row_numbers = zip(*assign_row_numbers(df, "n", order).collect())
    assert sorted(ids) == list(range(500))
    assert sorted(row_numbers) == list(range(1, 501))


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        runtime.repartition_to_cores(
            spark.range(99, numPartitions=1)
        ).rdd.getNumPartitions()
        == cores
    )
    partitioned_df = spark.range(99, numPartitions=cores + 1)
    assert runtime.repartition_to_cores(partitioned_df) is partitioned_df


def test_temporary_defaults_respect_and_restore_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_conf = spark.conf.getAll
    with runtime.temporary_defaults(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_conf[configured_key],
            "99",
        )
    assert spark.conf.getAll == original_conf


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
