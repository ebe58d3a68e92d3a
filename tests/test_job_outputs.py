"""Test job side outputs, logging and parameter handling."""

import logging

import pytest

from rentscope.plans import experiments, feeds, policy, staging
from rentscope.sources.store import TableStore
from tests.odd_tables import CITIES, make_rate_body, make_series_body
from tests.support import assert_rows, parse_timestamp, parse_date, write_input_tables

FETCHED_AT = parse_timestamp("2025-01-01")


@pytest.fixture
def log(caplog):
    caplog.set_level(logging.INFO, "rentscope")
    return caplog


def test_policy_study_recovers_known_effect_with_custom_policy_year(spark, tmp_path):
    def simulate_rent(geo_id, year):
        return (
            1000.0
            + geo_id
            + 20 * (year - 2010)
            + (75 if geo_id < 3 and year >= 2013 else 0)
        )

    years = range(2010, 2016)
    annual_rents = [
        (
            geo_id,
            None,
            None,
            None,
            3,
            "2-Bedroom",
            parse_date(f"{year}-01-01"),
            simulate_rent(geo_id, year),
            0,
        )
        for geo_id in (1, 2, 5, 8)
        for year in years
    ]
    rates = [(parse_date(f"{year}-06-01"), year % 2 + 0.5) for year in years[1:]]
    data_dir = write_input_tables(
        tmp_path, cities=CITIES, annual_rents=annual_rents, daily_rates=rates
    )
    effects = policy.policy_effect_study(spark, data_dir, policy_year=2013)
    expected = [("baseline", 20, 4, 75.0), ("controlled", 20, 4, 75.0)]
    assert_rows(effects.select("model", "n", "excluded", "estimate"), expected)


def test_readout_respects_alpha_and_reports_invalid_rows(spark, tmp_path, log):
    def make_user(user_id, arm, converted, seconds):
        return user_id, 1, arm, converted, seconds, None, None, FETCHED_AT, FETCHED_AT

    users = [make_user(i, "A", int(i < 141), 50.0 + i % 20) for i in range(902)]
    users += [make_user(1000 + i, "B", int(i < 183), 65.0 + i % 20) for i in range(902)]
    users += [
        users[0],
        users[0],
        make_user(-1, "holdout", 1, 9.0),
        make_user(-2, "A", 2, None),
    ]
    data_dir = write_input_tables(tmp_path, experiment_users=users)
    store = TableStore(spark, tmp_path / "out")

    for alpha, decision in ((0.01, "hold"), (0.05, "ship")):
        experiments.experiment_readout(spark, data_dir, store.root, alpha)
        assert_rows(
            store.read("decisions").select("users", "decision"), [(1805, decision)]
        )
    assert_rows(store.read("faulty_rows"), [(1, 2, 1, 1, 1)])
    assert "'repeated_rows': 2, 'unusable_arm': 1" in log.text
    intervals = store.read("arm_summaries").select(
        "arm", "conversions", "ci_low", "ci_high"
    )
    expected = [("A", 141, 0.134083, 0.181471), ("B", 183, 0.177924, 0.230361)]
    assert_rows(intervals, expected, relative=1e-5)


def test_failed_responses_are_deduplicated_before_counting(spark, tmp_path, log):
    # Synthetic failed and malformed responses.
    valid_body = make_series_body(("2019-01-01", 1.5))
    http_results = [
        (200, valid_body),
        (None, None),
        (500, valid_body),
        (200, valid_body[:-1]),
        (200, "[]"),
    ]
    responses = [
        (i, 1, 3, 3, FETCHED_AT, *result) for i, result in enumerate(http_results)
    ]
    points = feeds.rent_series_points(
        spark, write_input_tables(tmp_path, series_responses=responses * 2)
    )
    assert_rows(points, [(0, 1, 1, 3, 3, "2019-01-01", 2019, 1.5, None)])
    assert (
        "4 failed rent responses: {'http_error': 1, 'malformed': 2, 'no_reply': 1}"
        in log.text
    )


def test_invalid_rates_are_quarantined_and_not_backfilled(spark, tmp_path):
    older = make_rate_body("R", ("2019-01-02", "9"))
    newer = make_rate_body(
        "R", ("2019-01-01", "1.5"), ("2019-01-02", ""), ("2019-02-30", "2")
    )
    bodies = [older, newer, "{}"]
    responses = [(i, "R", FETCHED_AT, 200, body) for i, body in enumerate(bodies)]
    data_dir = write_input_tables(
        tmp_path, rate_responses=[*responses, (9, "S", FETCHED_AT, 200, older)]
    )
    store = TableStore(spark, tmp_path / "out")
    rates = feeds.rate_observations(spark, data_dir, store.root)
    assert_rows(rates, [("R", 1, parse_date("2019-01-01"), 1.5)])
    failed = store.read("quarantine/rate_responses")
    assert_rows(failed.select("response_id", "reasons"), [(2, "no_observations")])
    invalid_rates = store.read("quarantine/rate_observations").select(
        "series_id", "reasons"
    )
    assert_rows(
        invalid_rates, [("R", "bad_number"), ("R", "bad_date"), ("S", "missing_key")]
    )


def test_enrichment_logs_row_counts_by_match_status(spark, odd_dir, log):
    enriched = staging.enrich_city_attributes(spark, odd_dir)
    counts = dict(sorted(enriched.groupBy("match_status").count().collect()))
    assert f"rows by match status: {counts}" in log.text
