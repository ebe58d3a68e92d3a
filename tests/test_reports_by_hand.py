"""Test the quality, staging and report jobs on small inputs against hand-calculated results."""

from decimal import Decimal

import pytest

from rentscope.functions.statements import LossyCastError, find_bare_cast
from rentscope.jobs import JOBS
from rentscope.plans import reports
from tests.odd_tables import CITIES, NAN, UNIT_TYPES, make_report
from tests.support import assert_rows, parse_date, write_input_tables

# A duplicate, a correction, an earlier year, the same name in another province, and an invalid row.
MONTHLY = [
    make_report(1, avg_rent_cad=900.0, vacancy_rate=9.0),
    *[make_report(2, avg_rent_cad=1000.0, vacancy_rate=1.0)] * 2,
    make_report(3, obs_month=2, avg_rent_cad=1000.25, vacancy_rate=1.25),
    make_report(4, obs_year=2017, obs_month=10, avg_rent_cad=800.005, population=7),
    make_report(5, province_code="ON", avg_rent_cad=NAN),
    make_report(
        6, city_name="alder", obs_month=13, property_type="Loft", avg_rent_cad=5000.0
    ),
]

# A duplicate, two observations in one year, a missing rent, and an undated row for an unknown city.
Y2019 = parse_date("2019-01-01")
LATE_2019 = parse_date("2019-10-01")
Y2020 = parse_date("2020-01-01")
ANNUAL = [
    *[(1, "Alder", "Coast", "BC", 3, "2-Bedroom", Y2019, 100.0, 0)] * 2,
    (1, "Alder", "Coast", "BC", 3, "2-Bedroom", LATE_2019, 400.0, 0),
    (1, "Alder", "Coast", "BC", 1, "Bachelor", Y2020, NAN, 1),
    (77, None, None, "BC", 3, "2-Bedroom", None, 200.0, None),
]


def format_missing_years(*present_years):
    return ",".join(
        str(year) for year in range(2010, 2025) if year not in present_years
    )


ALDER = 1, "Alder", "Coast", "BC"
ATTRIBUTES = 1000, 49.2827, -123.1207, 1, "both"
JANUARY = parse_date("2024-01-01")
FEBRUARY = parse_date("2024-02-01")
OCTOBER = parse_date("2017-10-01")

EXPECTED = {
    "monthly_coverage_summary": [(7, 2, 2, 2, 3, 2017, 2024)],
    "annual_value_counts": [
        ("reference_period", "2019-01-01", 2, 1),
        ("reference_period", "2019-10-01", 1, 2),
        ("reference_period", "2020-01-01", 1, 3),
        ("symbol_code", "0", 3, 1),
        ("symbol_code", "1", 1, 2),
        ("city_name", "Alder", 4, 1),
    ],
    "annual_extract_preview": [
        (1, "Alder", "Bachelor", Y2020, 1, None),
        (2, "Alder", "2-Bedroom", Y2019, 1, 100.0),
        (3, "Alder", "2-Bedroom", Y2019, 1, 100.0),
        (4, "Alder", "2-Bedroom", LATE_2019, 1, 400.0),
        (5, None, "2-Bedroom", None, 77, 200.0),
    ],
    "series_completeness": [
        (1, 1, 1, 0, format_missing_years(2020)),
        (1, 3, 1, 1, format_missing_years(2019)),
        (5, 1, 0, 0, format_missing_years()),
        (5, 3, 0, 0, format_missing_years()),
    ],
    "key_lookup_audit": [
        (1, "city", 7, 6, 1, 1),
        (2, "time", 7, 6, 1, 1),
        (3, "property_type", 7, 6, 1, 1),
    ],
    "unmatched_city_keys": [
        ("monthly_rents", "alder", "BC", 1),
        ("annual_rents", None, "BC", 1),
    ],
    "latest_series_periods": [
        (1, 1, Y2020, 1, 2020, 1, None),
        (1, 3, LATE_2019, 1, 2019, 1, 400.0),
        (1, 3, Y2019, 2, 2019, 1, 100.0),
    ],
    "enrich_city_attributes": [
        *[(*ALDER, "2-Bedroom", Y2019, 100.0, *ATTRIBUTES)] * 2,
        (*ALDER, "2-Bedroom", LATE_2019, 400.0, *ATTRIBUTES),
        (*ALDER, "Bachelor", Y2020, None, *ATTRIBUTES),
        (
            77,
            None,
            None,
            "BC",
            "2-Bedroom",
            None,
            200.0,
            None,
            None,
            None,
            None,
            "left_only",
        ),
    ],
    "city_dimension": [
        ("Alder", "Coast", "BC", None, None, None, 4, 2),
        ("Alder", "Coast", "BC", 7, None, None, 1, 2),
        ("Alder", "Coast", "ON", None, None, None, 1, 1),
        ("alder", "Coast", "BC", None, None, None, 1, 1),
    ],
    "time_dimension": [
        (1, 2017, 10, 4, "2017-10"),
        (2, 2024, 1, 1, "2024-01"),
        (3, 2024, 2, 1, "2024-02"),
    ],
    "stacked_rent_sources": [
        ("monthly", "Alder", "BC", "2-Bedroom", 2024, 1, 900.0, 9.0),
        *[("monthly", "Alder", "BC", "2-Bedroom", 2024, 1, 1000.0, 1.0)] * 2,
        ("monthly", "Alder", "BC", "2-Bedroom", 2024, 2, 1000.25, 1.25),
        ("monthly", "Alder", "BC", "2-Bedroom", 2017, 10, 800.005, None),
        ("monthly", "Alder", "ON", "2-Bedroom", 2024, 1, None, None),
        ("monthly", "alder", "BC", "Loft", 2024, 13, 5000.0, None),
        *[("annual", "Alder", "BC", "2-Bedroom", 2019, 1, 100.0, None)] * 2,
        ("annual", "Alder", "BC", "2-Bedroom", 2019, 1, 400.0, None),
        ("annual", "Alder", "BC", "Bachelor", 2020, 1, None, None),
        ("annual", None, "BC", "2-Bedroom", None, 1, 200.0, None),
    ],
    "city_rent_report": [
        ("Alder", "ON", None, None, 1),
        ("Alder", "BC", Decimal("1000.13"), Decimal("1.13"), 2),
    ],
    "province_rent_report": [("BC", 2017, 1, Decimal("800.01"))],
    "records_per_city": [("Alder", "BC", 3, 5, 1), ("Alder", "ON", 1, 1, 2)],
    "city_rent_ranking": [("alder", 1, 5000.0, 1), ("Alder", 5, 940.051, 2)],
    "city_rent_series": [
        ("Alder", "BC", OCTOBER, 800.005),
        ("Alder", "BC", JANUARY, 1000.0),
        ("Alder", "BC", FEBRUARY, 1000.25),
        ("Alder", "ON", JANUARY, None),
    ],
    "province_vacancy_series": [
        ("BC", OCTOBER, 0, None),
        ("BC", JANUARY, 3, 11 / 3),
        ("BC", FEBRUARY, 1, 1.25),
        ("ON", JANUARY, 0, None),
    ],
    "rent_box_stats": [("2-Bedroom", 3, 5, 900.0, 1000.0, 1000.0, 800.005, 1000.25, 0)],
    "warehouse_sql_query": [
        ("BC", "2-Bedroom", 2019, 3, 1, 200.0, 100.0, 400.0),
        ("BC", "Bachelor", 2020, 1, 1, None, None, None),
    ],
    "warehouse_report_batch": [
        ("sized_cast", "ok", "BC", 2017, 1, Decimal("800.01")),
        ("sized_cast", "ok", "BC", 2024, 2, Decimal("1000.13")),
        ("sized_cast", "ok", "ON", 2024, 1, None),
        ("bare_cast", "refused", None, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("by_hand"),
        cities=[CITIES[0], CITIES[3]],
        unit_types=[UNIT_TYPES[0], UNIT_TYPES[2]],
        monthly_rents=MONTHLY,
        annual_rents=ANNUAL,
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, data_dir, job):
    assert_rows(JOBS[job](spark, data_dir), EXPECTED[job], relative=1e-12)


def test_overview_jobs_profile_columns(spark, data_dir):
    def get_column_profiles(job, *columns):
        profile_df = JOBS[job](spark, data_dir)
        return profile_df.filter(profile_df.column_name.isin(*columns))

    quartiles = 100.0, 100.0, 150.0, 250.0, 400.0
    rent_stats = "avg_rent_cad", "double", 5, 1, 4, 1, 200.0, 20_000**0.5, *quartiles
    city_stats = "city_name", "string", 5, 1, 4, 1, *[None] * 7
    assert_rows(
        get_column_profiles("annual_data_overview", "avg_rent_cad", "city_name"),
        [rent_stats, city_stats],
    )
    population_stats = "population", "int", 7, 1, 1, 6, 7.0, None, *[7.0] * 5
    assert_rows(
        get_column_profiles("monthly_data_overview", "population"), [population_stats]
    )


@pytest.mark.parametrize(
    ("statement", "cast"),
    [
        ("SELECT round(avg(x)::numeric, 2)", "::numeric"),
        ("SELECT x :: /* why (not */ NUMERIC", "::numeric"),
        ("SELECT CAST(avg(f(x))\n AS Numeric -- (10, 2)\n)", "cast(... as numeric)"),
        ("SELECT 'it''s', '\\'', try_cast(x AS dec)", "try_cast(... as dec)"),
        ("SELECT r'\\', x::numeric(9, 2)::decimal, ''", "::decimal"),
        ("SELECT decimal(x)", "decimal(...)"),
        ("SELECT x::array<numeric>", "array<numeric>"),
        ("SELECT numeric '1.50'", "numeric '...'"),
        (
            "SELECT x::numeric (10, 2), CAST(x AS decimal/* sized */(10)), numeric_rent",
            None,
        ),
        ("SELECT x AS numeric, (SELECT y AS numeric), numeric FROM t AS dec", None),
        ("SELECT '::numeric', \"::numeric\", `::numeric` -- ::numeric", None),
        ("SELECT /* outer /* inner */ ::numeric */ 1", None),
    ],
)
def test_detects_bare_numeric_casts_outside_comments_and_quotes(statement, cast):
    assert find_bare_cast(statement) == cast


def test_sql_query_rejects_lossy_cast(spark, data_dir):
    with pytest.raises(
        LossyCastError, match=r"::numeric has no precision.*numeric\(12, 2\)"
    ):
        reports.warehouse_sql_query(
            spark, data_dir, "SELECT avg_rent_cad::numeric FROM annual_rents"
        )
