"""Test KeyedTable upserts, compaction and commit handling."""

import pytest
from pyspark.sql import functions as F

from rentscope.sources.keyed_table import (
    COMPACTION_THRESHOLD,
    KeyedTable,
    aggregate_by_key,
    keep_latest_version,
)
from rentscope.sources.manifest import Manifest
from tests.support import assert_rows, make_df, count_rows_per_file

SCHEMA = "id long, version long, amount long"


@pytest.fixture
def open_table(spark, tmp_path):
    keep_latest = keep_latest_version(["id"], ["version"])
    return lambda combine=keep_latest: KeyedTable(spark, str(tmp_path), SCHEMA, combine)


def upsert(spark, table, *rows):
    return table.merge(make_df(spark, rows, SCHEMA))


def test_upsert_keeps_highest_version_regardless_of_arrival_order(spark, open_table):
    assert_rows(open_table().read(), [])
    upsert(spark, open_table(), (1, 2, 20), (-2, 1, 10))
    upsert(spark, open_table(), (1, 1, 99), (-2, 2, None), (3, 1, 30), (3, 1, 30))
    upsert(spark, open_table())
    assert_rows(open_table().read(), [(1, 2, 20), (-2, 2, None), (3, 1, 30)])


def test_compaction_skips_large_segment_and_preserves_previous_snapshot(
    spark, open_table, tmp_path
):
    open_table().merge(
        spark.range(100_000).selectExpr("id", "0L AS version", "id AS amount")
    )
    large_segment_files = count_rows_per_file(tmp_path)
    batches = range(1, 2 * COMPACTION_THRESHOLD + 2)
    for version in batches:
        previous_snapshot = open_table().read(among=spark.range(1))
        upsert(spark, open_table(), (0, version, -version), (version, 1, None))
        assert_rows(previous_snapshot, [(0, version - 1, 1 - version)])
    assert large_segment_files.items() < count_rows_per_file(tmp_path).items()
    assert sum(count_rows_per_file(tmp_path).values()) < 100_100
    assert len(list(tmp_path.glob("segment-*"))) <= COMPACTION_THRESHOLD + 2
    updated_rows = [(0, batches[-1], -batches[-1]), *((id, 1, None) for id in batches)]
    assert_rows(open_table().read().filter("version > 0"), updated_rows)


@pytest.mark.parametrize(
    "stored", [[], [(1, 1, 10)]], ids=["first write", "later write"]
)
def test_failed_merge_leaves_table_unchanged(spark, open_table, monkeypatch, stored):
    def fail_publish(*_):
        raise OSError("stopped")

    upsert(spark, open_table(), *stored)
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(Manifest, "publish", fail_publish)
        upsert(spark, open_table(), (1, 2, 11), (2, 1, 20))
    assert_rows(open_table().read(), stored)
    upsert(spark, open_table(), (9, 1, 90))
    assert_rows(open_table().read(), [*stored, (9, 1, 90)])


def test_merge_is_idempotent_per_batch_id(spark, open_table):
    sum_by_key = aggregate_by_key(
        ["id"], *(F.sum(name).alias(name) for name in ("version", "amount"))
    )
    for batch_id in (0, 0, 1, 1):
        open_table(sum_by_key).merge(make_df(spark, [(1, 1, 10)], SCHEMA), batch_id)
    assert_rows(open_table(sum_by_key).read(), [(1, 2, 20)])


def test_merge_from_stale_handle_preserves_newer_commits(spark, open_table):
    stale_table = open_table()
    upsert(spark, open_table(), (1, 1, 10))
    upsert(spark, stale_table, (9, 1, 90))
    assert_rows(open_table().read(), [(1, 1, 10), (9, 1, 90)])


def test_manifest_detects_concurrent_write_conflict(spark, tmp_path):
    first = Manifest(spark, tmp_path)
    second = Manifest(spark, tmp_path)
    first.publish({"writer": 1})
    with pytest.raises(FileExistsError):
        second.publish({"writer": 2})
    assert Manifest(spark, tmp_path).content == {"writer": 1}
