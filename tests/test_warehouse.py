"""Test warehouse loads: keys, constraints, quarantine and state after a failure."""

import re
from decimal import Decimal

import pytest
from rentscope.operators.joins import MAX_BROADCAST_ROWS
from rentscope.plans import feeds, loads, quality, warehouse_reports
from rentscope.sources.store import TableStore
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
    parse_date,
    make_df,
    write_input_tables,
)

FETCHED_AT = parse_timestamp("2025-01-01")


def collect_warehouse_rows(warehouse):
    """Return all stored rows by table name, excluding the load timestamp."""
    return {
        table.name: sorted(warehouse.read(table).drop("loaded_at").collect())
        for table in warehouse.stored_tables()
    }


def reasons(warehouse, table_name):
    return sorted(
        row.reasons
        for row in warehouse.store.read(f"quarantine/{table_name}").collect()
    )


def make_table_df(spark, table, rows):
    return make_df(spark, rows, table.schema.simpleString())


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    """Write feeds with one valid rent series, one valid rate history and synthetic failures."""
    points = (
        ("2017-01-01", 1500),
        ("2018-01-01", 1),
        ("2018-10-01", "1600.005"),
        ("2019", 5),
    )
    rates = ("2018-01-02", "1.00"), ("2018-01-03", "1.25"), ("2018-01-04", "closed")
    return write_input_tables(
        tmp_path_factory.mktemp("feeds"),
        cities=CITIES,
        unit_types=UNIT_TYPES,
        series_responses=[
            (1, 1, 3, 3, FETCHED_AT, 200, make_series_body(("2001-01-01", 900))),
            (
                2,
                1,
                3,
                3,
                FETCHED_AT,
                200,
                make_series_body(*points, ("2020-01-01", "withheld")),
            ),
            (3, 1, 3, 3, FETCHED_AT, 503, make_series_body(*points)),
            (4, 10, 3, 3, FETCHED_AT, 200, make_series_body(points[0])),
        ],
        rate_responses=[
            (1, "POLICY", FETCHED_AT, 200, make_rate_body("POLICY", *rates)),
            (2, "POLICY", FETCHED_AT, 200, "<html>"),
        ],
    )


def test_refresh_loads_requested_series_and_periods(spark, tmp_path):
    points = ("2017-01-01", 1500), ("2018-01-01", 1600)
    data_dir = write_input_tables(
        tmp_path,
        cities=CITIES,
        unit_types=UNIT_TYPES,
        series_responses=[(1, 1, 4, 3, FETCHED_AT, 200, make_series_body(*points))],
        rate_responses=[
            (
                1,
                "PRIME",
                FETCHED_AT,
                200,
                make_rate_body("PRIME", ("2018-05-01", "3.45")),
            )
        ],
    )
    mart_df = loads.warehouse_refresh(
        spark, data_dir, structure_code=4, rate_series="PRIME", periods=1
    )
    assert_rows(mart_df, [(1, "Alder", "BC", 1, "2-Bedroom", 2018, 1600.0, 3.45)])


def test_duplicate_dimension_names_do_not_duplicate_facts(spark, tmp_path):
    duplicate_city = 99, "Alder", "Coast", "BC", 7, None, None, 0
    data_dir = write_input_tables(
        tmp_path,
        cities=[*CITIES, duplicate_city],
        unit_types=[*UNIT_TYPES, (77, "2-Bedroom", None)],
        monthly_rents=[make_report(1)],
    )
    assert_rows(
        loads.monthly_fact_upsert(spark, data_dir).select("geo_id", "unit_id"),
        [(99, 77)],
    )


def test_upsert_of_late_arriving_reports_matches_full_load(spark, tmp_path):
    def run_upsert(output_subdir):
        facts_df = loads.monthly_fact_upsert(
            spark, str(tmp_path), str(tmp_path / output_subdir)
        )
        return {row.obs_month: row for row in facts_df.collect()}

    def make_dated_report(obs_id, month, reported_year):
        return make_report(
            obs_id,
            obs_month=month,
            reported_at=parse_timestamp(f"{reported_year}-06-01"),
        )

    write_input_tables(tmp_path, cities=CITIES, unit_types=UNIT_TYPES)
    write_input_tables(
        tmp_path,
        monthly_rents=[
            make_dated_report(1, 1, 2021),
            make_dated_report(2, 2, 2024),
            make_dated_report(6, 4, 2024),
        ],
    )
    initial_load = run_upsert("kept")
    write_input_tables(
        tmp_path,
        monthly_rents=[
            make_dated_report(3, 1, 2022),
            make_dated_report(4, 3, 2020),
            make_dated_report(5, 2, 2022),
        ],
    )
    incremental_load = run_upsert("kept")
    full_load = run_upsert("fresh")

    expected = {1: (3, "kept"), 2: (2, "updated"), 3: (4, "kept"), 4: (6, "inserted")}
    for facts in (incremental_load, full_load):
        assert {
            month: (row.obs_id, row.action) for month, row in facts.items()
        } == expected
    assert all(
        incremental_load[month].rent_id == row.rent_id
        for month, row in initial_load.items()
    )
    assert incremental_load[3].rent_id > max(
        row.rent_id for row in initial_load.values()
    )


def test_handles_unit_types_above_broadcast_limit_and_long_year_ranges(spark, tmp_path):
    unit_types = [
        (unit_id, f"size {unit_id}", None) for unit_id in range(MAX_BROADCAST_ROWS + 1)
    ]
    data_dir = write_input_tables(
        tmp_path,
        cities=CITIES[:2],
        unit_types=unit_types,
        monthly_rents=[make_report(1, property_type=unit_types[-1][1])],
        annual_rents=[
            (1, None, None, None, 0, "size 0", parse_date("2019-01-01"), 5.0, 0)
        ],
        series_responses=[],
    )
    databases_before = spark.catalog.listDatabases()
    assert_rows(
        loads.monthly_warehouse_load(spark, data_dir).select("type_name"),
        [unit_types[-1][1:2]],
    )
    assert spark.catalog.listDatabases() == databases_before
    assert feeds.series_request_plan(spark, data_dir).count() == 2 * len(unit_types)
    completeness_df = quality.series_completeness(spark, data_dir, 1951, 2020)
    assert completeness_df.count() == 2 * len(unit_types)
    missing_years = ",".join(str(year) for year in range(1951, 2021) if year != 2019)
    assert_rows(
        completeness_df.filter("years_present > 0"), [(1, 0, 1, 1, missing_years)]
    )


def test_policy_study_recovers_known_treatment_effect_from_feeds(spark, tmp_path):
    years = range(2014, 2022)

    def make_city_body(geo_id):
        effect_by_year = {year: 75 * (geo_id < 3 and year >= 2018) for year in years}
        return make_series_body(
            *(
                (f"{y}-01-01", geo_id + 20 * (y - 1964) + effect_by_year[y])
                for y in years
            )
        )

    rate_body = make_rate_body(
        "POLICY", *((f"{year}-06-01", year % 3 + 0.5) for year in years[1:])
    )
    data_dir = write_input_tables(
        tmp_path,
        cities=CITIES,
        unit_types=UNIT_TYPES,
        series_responses=[
            (geo_id, geo_id, 3, 3, FETCHED_AT, 200, make_city_body(geo_id))
            for geo_id in (1, 2, 5, 8, 9)
        ],
        rate_responses=[(1, "POLICY", FETCHED_AT, 200, rate_body)],
    )
    store = TableStore(spark, tmp_path / "study")
    effects_df = warehouse_reports.warehouse_policy_study(
        spark, data_dir, output_dir=store.root
    )
    expected = [("baseline", 35, 5, 75.0), ("controlled", 35, 5, 75.0)]
    assert_rows(effects_df.select("model", "n", "excluded", "estimate"), expected)
    assert_rows(store.read("cell_sizes"), [(0, 12, 12, 3, 21), (1, 8, 8, 2, 14)])
    expected_trends = [(2018, 0, 3, 3, 1080 + 22 / 3), (2018, 1, 2, 2, 1156.5)]
    assert_rows(store.read("group_trends").filter("year = 2018"), expected_trends)
    changes_df = store.read("city_changes").select("treatment_group", "change_abs")
    assert_rows(changes_df, [(1, 115)] * 2 + [(0, 40)] * 3)
    assert store.read("coefficients").count() == 4 + 5
    fit_stats_df = store.read("fit_statistics").select("model", "df_resid")
    assert_rows(fit_stats_df, [("baseline", 31), ("controlled", 30)])
