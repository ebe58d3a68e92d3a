"""Test that streaming jobs match batch results regardless of arrival order and batching."""

import re

import pytest

from rentscope.jobs import JOBS
from rentscope.sources.keyed_table import KeyedTable
from rentscope.sources.manifest import Manifest
from rentscope.sources.store import TableStore
from rentscope.streaming.runner import ROCKSDB_STATE_SETTINGS
from tests.odd_tables import (
    CITIES,
    UNIT_TYPES,
    make_rate_body,
    make_report,
    make_series_body,
)
from tests.support import (
    assert_rows,
    parse_timestamp,
    write_input_tables,
    get_physical_plan,
    settings,
    count_rows_per_file,
)

STREAMED_TABLES = {
    "stream_rent_feed_upsert": "series_responses",
    "stream_annual_rates": "rate_responses",
    "stream_monthly_ingest": "monthly_rents",
    "stream_province_rents": "monthly_rents",
    "stream_experiment_monitor": "experiment_users",
    "stream_daily_conversions": "experiment_users",
}


@pytest.fixture
def run(spark, tmp_path):
    """Yield a function that runs a streaming job on ``tmp_path``, one file per micro-batch."""
    write_input_tables(tmp_path, cities=CITIES, unit_types=UNIT_TYPES)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield lambda job: JOBS[job](
            spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1
        )


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of each DataFrame passed to ``KeyedTable.append``, in order."""
    plans, original_append = [], KeyedTable.append

    def append_spy(table, changes, batch=None):
        plans.append(get_physical_plan(changes))
        return original_append(table, changes, batch)

    monkeypatch.setattr(KeyedTable, "append", append_spy)
    return plans


def shuffle_keys(plan):
    """Return the first partition key of each shuffle in a plan, in reverse execution order."""
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


def rate_response(response_id, series_id, fetched_at, *observations):
    """Build a rate response row, padding POLICY bodies with spaces to simulate a long history."""
    body = make_rate_body(series_id, *observations).ljust(
        100_000 if series_id == "POLICY" else 0
    )
    return response_id, series_id, parse_timestamp(fetched_at), 200, body


def make_failing_publish(fail_after_publish):
    """Return a ``Manifest.publish`` replacement that raises just before or after publishing."""
    original_publish = Manifest.publish

    def failing_publish(manifest, content):
        if fail_after_publish:
            original_publish(manifest, content)
        raise OSError("stopped on purpose")

    return failing_publish


def test_experiment_monitor_uses_rocksdb_without_changing_session_config(
    spark, run, tmp_path
):
    timestamp = parse_timestamp("2025-01-01")
    write_input_tables(
        tmp_path,
        experiment_users=[(1, 1, "A", 1, 60.0, None, None, timestamp, timestamp)],
    )
    run("stream_experiment_monitor")
    first_offset_file = (
        tmp_path / "out" / "experiment_monitor" / "progress" / "offsets" / "0"
    )
    assert "RocksDBStateStoreProvider" in first_offset_file.read_text()
    assert not ROCKSDB_STATE_SETTINGS.keys() & spark.conf.getAll.keys()


def test_upsert_writes_only_rows_from_current_batch(run, tmp_path):
    def make_responses(fetch_year, geo_ids, *points):
        response_fields = (
            parse_timestamp(f"{fetch_year}-01-01"),
            200,
            make_series_body(*points),
        )
        return [
            (fetch_year * 1000 + geo_id, geo_id, 3, 3, *response_fields)
            for geo_id in geo_ids
        ]

    history = [(f"{year}-01-01", 1000) for year in range(2000, 2020)]
    write_input_tables(
        tmp_path, series_responses=make_responses(2020, range(200), *history)
    )
    run("stream_rent_feed_upsert")
    files_before = count_rows_per_file(tmp_path / "out")
    write_input_tables(
        tmp_path,
        series_responses=make_responses(2021, range(0, 200, 5), ("2019-01-01", 1100)),
    )
    rents_df = run("stream_rent_feed_upsert")
    assert_rows(
        rents_df.groupBy("avg_rent_cad").count(), [(1000.0, 3960), (1100.0, 40)]
    )
    assert (
        sum(
            n
            for file, n in count_rows_per_file(tmp_path / "out").items()
            if file not in files_before
        )
        == 40
    )


def test_small_series_shuffle_once_and_skewed_series_is_repartitioned(
    run, tmp_path, stored_plans
):
    observation = "2020-01-02", "1.00"
    series_ids = [f"S{n}" for n in range(50)] * 2 + ["POLICY"] * 40
    responses = [
        rate_response(n, series_id, "2025-01-01", observation)
        for n, series_id in enumerate(series_ids)
    ]
    write_input_tables(tmp_path, rate_responses=responses)
    assert_rows(
        run("stream_annual_rates"),
        [(series_id, 2020, 1, 1.0) for series_id in set(series_ids)],
    )
    small_series_plan, skewed_series_plan = stored_plans[0].split("\n   +- ")
    assert shuffle_keys(small_series_plan) == ["series_id"]
    assert "Generate" not in small_series_plan.split("Exchange hashpartitioning")[1]
    assert shuffle_keys(skewed_series_plan)[-1] == "response_id"


def test_single_small_series_is_not_treated_as_skewed(run, tmp_path, stored_plans):
    write_input_tables(
        tmp_path,
        rate_responses=[rate_response(1, "S1", "2025-01-01", ("2020-01-02", "1.00"))],
    )
    assert_rows(run("stream_annual_rates"), [("S1", 2020, 1, 1.0)])
    assert "response_id" not in shuffle_keys(stored_plans[0])


def test_only_subsequent_batches_join_stored_daily_rates(run, tmp_path, stored_plans):
    history = ("2020-01-02", "1.00"), ("2020-01-03", "2.00"), ("2021-01-04", "5.00")
    write_input_tables(
        tmp_path,
        rate_responses=[rate_response(1, "POLICY", "2025-01-01", *history)] * 2,
    )
    assert_rows(
        run("stream_annual_rates"), [("POLICY", 2020, 2, 1.5), ("POLICY", 2021, 1, 5.0)]
    )
    assert "Join" not in stored_plans[-1]
    write_input_tables(
        tmp_path,
        rate_responses=[rate_response(2, "POLICY", "2025-02-01", ("2020-01-03", "4"))],
    )
    assert_rows(
        run("stream_annual_rates"), [("POLICY", 2020, 2, 2.5), ("POLICY", 2021, 1, 5.0)]
    )
    assert "LeftSemi" in stored_plans[-1]


def test_small_and_skewed_series_handle_revisions_duplicates_and_invalid_responses(
    run, tmp_path
):
    series_ids = [f"S{n}" for n in range(60)] + ["POLICY"] * 40
    history = ("2020-01-02", "1.00"), ("2020-01-03", "2.00"), ("2021-01-04", "5.00")
    revision = ("2020-01-03", "9.00"), ("2020-01-03", "3.00"), ("2020-01-02", "closed")
    older = [
        rate_response(100 + n, series_id, "2025-01-01", *history)
        for n, series_id in enumerate(series_ids)
    ]
    newer = [
        rate_response(n, series_id, "2025-02-01", *revision)
        for n, series_id in enumerate(series_ids)
    ]
    # The null and truncated bodies are synthetic test cases.
    null_bodies = [
        (200, "S1", parse_timestamp("2025-03-01"), 200, None),
        (201, "X", parse_timestamp("2025-03-01"), None, None),
    ]
    truncated = (
        202,
        "S2",
        parse_timestamp("2025-03-01"),
        200,
        make_rate_body("S2", ("2020-01-02", "7.00"))[:-1],
    )
    null_series_response = rate_response(203, None, "2025-03-01", *history)

    write_input_tables(tmp_path, rate_responses=null_bodies)
    assert_rows(run("stream_annual_rates"), [])
    write_input_tables(
        tmp_path,
        rate_responses=older[::2]
        + newer[1::2] * 2
        + newer[::4]
        + [truncated, null_series_response],
    )
    write_input_tables(tmp_path, rate_responses=older[1::2] + newer[::2])
    annual_rates = (2020, 2, 2.0), (2021, 1, 5.0)
    expected = [
        (series_id, *annual_rate)
        for series_id in set(series_ids)
        for annual_rate in annual_rates
    ]
    assert_rows(run("stream_annual_rates"), expected)


def test_correction_retracts_previous_rent_from_aggregate(run, tmp_path):
    write_input_tables(
        tmp_path,
        monthly_rents=[
            make_report(2),
            make_report(3, obs_month=2, avg_rent_cad=2000.0),
        ],
    )
    assert_rows(run("stream_province_rents"), [("BC", 2024, 2, 1500)])
    write_input_tables(tmp_path, monthly_rents=[make_report(4, avg_rent_cad=None)])
    write_input_tables(tmp_path, monthly_rents=[make_report(1, avg_rent_cad=5.0)])
    assert_rows(run("stream_province_rents"), [("BC", 2024, 1, 2000)])


def test_rejected_rows_are_quarantined_by_batch(spark, run, tmp_path):
    for invalid_report in (
        make_report(1, city_name="Nowhere"),
        make_report(2, obs_month=0, data_source=None),
    ):
        write_input_tables(tmp_path, monthly_rents=[invalid_report])
        assert run("stream_monthly_ingest").isEmpty()
    failed_response = (
        7,
        1,
        3,
        3,
        parse_timestamp("2025-01-01"),
        200,
        make_series_body(status="FAILED"),
    )
    write_input_tables(tmp_path, series_responses=[failed_response])
    assert run("stream_rent_feed_upsert").isEmpty()

    store = TableStore(spark, tmp_path / "out")
    reports_df = store.read("monthly_ingest/quarantine").select(
        "batch_id", "obs_id", "reasons"
    )
    assert_rows(
        reports_df, [(0, 1, "unknown_city"), (1, 2, "bad_month,missing_source")]
    )
    responses_df = store.read("rent_feed/quarantine").select("response_id", "reasons")
    assert_rows(responses_df, [(7, "refused")])
