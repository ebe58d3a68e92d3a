"""Test feed jobs against hand-computed results. All response bodies are synthetic."""

import json

import pytest

from rentscope.plans import feeds, loads
from tests.odd_tables import CITIES, UNIT_TYPES, make_series_body
from tests.support import assert_rows, parse_timestamp, parse_date, write_input_tables

FETCHED_AT = parse_timestamp("2025-01-01")
VALID_POINT = '{"refPer":"2019-01-01","value":7,"symbolCode":0}'


def make_response_body(*points):
    return (
        '[{"status":"SUCCESS","object":{"vectorDataPoint":[' + ",".join(points) + "]}}]"
    )


# Maps each raw JSON data point to its expected parsed (period, rent, symbol).
POINTS = {
    '{"refPer":"2020-01-01","value":{"a":1,"a":2}}': ("2020-01-01", None, None),
    '{"value":1,"value":2,"note":{"a":1,"a":2}}': (None, 2.0, None),
    '{"refPer":2019.50,"symbolCode":1.0}': ("2019.5", None, None),
    '{"symbolCode":"1","value":"1.5"}': (None, 1.5, None),
    '{"symbolCode":" 2 ","value":" 2"}': (None, None, None),
    '{"symbolCode":-3,"value":"' + "9" * 400 + '"}': (None, None, -3),
    '{"symbolCode":true,"value":' + "9" * 400 + "}": (None, None, None),
}

MALFORMED_JSON_BODIES = [
    make_response_body(VALID_POINT) + suffix
    for suffix in (
        '],"x":[',
        '],"closed":true} junk',
        "]}} junk",
        ']},"x":{"y":[',
        ",[]",
        "]",
        " x",
    )
]


def test_field_parsing_is_independent_of_sibling_elements(spark, tmp_path):
    bodies, expected = [], []
    for point, fields in POINTS.items():
        for invalid_points in ([], ["7"], ['"text"', "[1]"]):
            rows = [
                fields,
                ("2019-01-01", 7.0, 0),
                *[(None, None, None)] * len(invalid_points),
            ]
            expected += [
                (len(bodies), position, *row) for position, row in enumerate(rows, 1)
            ]
            bodies.append(make_response_body(point, VALID_POINT, *invalid_points))
    responses = [
        (id, 1, 3, 3, FETCHED_AT, 200, body)
        for id, body in enumerate(bodies + MALFORMED_JSON_BODIES)
    ]
    data_dir = write_input_tables(tmp_path, series_responses=responses)
    points = feeds.rent_series_points(spark, data_dir)
    assert_rows(points.drop("geo_id", "structure_code", "unit_id", "year"), expected)
    outcomes = [
        ("ok", len(bodies), 1, len(expected)),
        ("malformed", len(MALFORMED_JSON_BODIES), 1, 0),
    ]
    assert_rows(
        feeds.rent_response_audit(spark, data_dir).drop("fetch_month"), outcomes
    )


def test_warehouse_refresh_loads_latest_valid_response(spark, tmp_path):
    valid_edge_case = make_response_body(
        '{"refPer":"2020-01-01","value":1,"value":8}', "7"
    )
    bodies = [make_response_body(VALID_POINT), valid_edge_case, *MALFORMED_JSON_BODIES]
    data_dir = write_input_tables(
        tmp_path,
        cities=CITIES,
        unit_types=UNIT_TYPES,
        series_responses=[
            (id, 1, 3, 3, FETCHED_AT, 200, body) for id, body in enumerate(bodies)
        ],
        rate_responses=[],
    )
    assert_rows(
        loads.warehouse_refresh(spark, data_dir).select("year", "avg_rent_cad"),
        [(2020, 8.0)],
    )


@pytest.mark.parametrize("stray", ["", ",4"])
def test_rate_observations_use_last_value_of_duplicate_json_key(spark, tmp_path, stray):
    duplicate_keys = (
        '{"d":"2019-01-01","d":"2019-01-02","R":{"v":"1"},"R":{"v":"2","v":"3"}}'
    )
    overflowing_rate = '{"d":"2019-01-03","R":{"v":"' + "9" * 400 + '"}}'
    body = '{"observations":[' + f"{duplicate_keys},{overflowing_rate}{stray}" + "]}"
    rates = feeds.rate_observations(
        spark,
        write_input_tables(tmp_path, rate_responses=[(1, "R", FETCHED_AT, 200, body)]),
    )
    assert_rows(rates, [("R", 1, parse_date("2019-01-02"), 3.0)])


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory):
    oldest = make_series_body(("2010-01-01", 1))
    older = make_series_body(
        ("2016-01-01", 1), ("2017-01-01", 2), ("2018-01-01", 3), ("2019-01-01", None)
    )
    newer = make_series_body(
        *(("2017-01-01", 9), ("2017-01-01", "2.0"), ("2018-01-01", "x")),
        *(("2019-01-01", "withheld"), ("2020-01-01", 5), ("2021", 6)),
    )
    responses = [
        (9, 1, 3, 3, parse_timestamp("2025-01-05"), 200, oldest),
        (1, 1, 3, 3, parse_timestamp("2025-01-31 23:59:59"), 200, older),
        *[(2, 1, 3, 3, parse_timestamp("2025-01-31 23:59:59"), 200, newer)] * 3,
        (3, 1, 3, 3, parse_timestamp("2025-02-01"), 503, oldest),
        (4, 1, 3, 3, parse_timestamp("2025-02-02"), None, None),
        (
            5,
            2,
            3,
            3,
            parse_timestamp("2025-02-03"),
            200,
            make_series_body(status="FAILED"),
        ),
        *[(6, 2, 1, 3, parse_timestamp("2025-02-04"), 200, oldest)] * 2,
        (7, 1, 3, 2, parse_timestamp("2025-02-05"), 200, make_series_body()),
        (8, 77, 3, 3, parse_timestamp("2025-02-06"), 200, "[]"),
    ]
    data_dir = tmp_path_factory.mktemp("history")
    return write_input_tables(
        data_dir,
        series_responses=responses,
        cities=CITIES[:2],
        unit_types=UNIT_TYPES[1:3],
    )


def test_revisions(spark, history_dir):
    changes = [
        (2016, "dropped", 1.0, None),
        (2018, "revised", 3.0, None),
        (2020, "added", None, 5.0),
    ]
    expected = [
        (1, 3, 3, parse_date(f"{year}-01-01"), *change) for year, *change in changes
    ]
    assert_rows(feeds.rent_revisions(spark, history_dir), expected)


def test_audit(spark, history_dir):
    february = [
        ("2025-02", outcome, 1, 1, 0)
        for outcome in ("http_error", "no_reply", "refused")
    ]
    february += [("2025-02", "empty", 1, 1, 0), ("2025-02", "malformed", 1, 1, 0)]
    expected = [("2025-01", "ok", 3, 1, 11), ("2025-02", "ok", 1, 1, 1), *february]
    assert_rows(feeds.rent_response_audit(spark, history_dir), expected)


def test_request_plan(spark, history_dir):
    zeros = ".0" * 7
    expected = [
        (
            1,
            2,
            "Alder",
            "1-Bedroom",
            f"1.3.2{zeros}",
            1,
            parse_timestamp("2025-02-05"),
            False,
        ),
        (
            1,
            3,
            "Alder",
            "2-Bedroom",
            f"1.3.3{zeros}",
            5,
            parse_timestamp("2025-01-31 23:59:59"),
            False,
        ),
        (2, 2, "Alderton", "1-Bedroom", f"2.3.2{zeros}", 0, None, True),
        (2, 3, "Alderton", "2-Bedroom", f"2.3.3{zeros}", 1, None, True),
    ]
    assert_rows(feeds.series_request_plan(spark, history_dir), expected)


@pytest.fixture(scope="module")
def cube_dir(tmp_path_factory):
    def make_cube_body(**cube):
        return json.dumps([{"status": "SUCCESS", "object": cube}])

    alderton = {"memberId": 2**40, "memberNameEn": "ALDERTON, Côte"}
    places = {
        "dimensionNameEn": "Place",
        "member": [alderton, alderton, {"memberId": 1.5}, {}],
    }
    latest_body = make_cube_body(
        cubeTitleFr="Été", frequencyCode=12, cubeEndDate=None, dimension=[places, {}]
    )
    responses = [
        (1, 34, FETCHED_AT, 200, make_cube_body(cubeTitleEn="Replaced")),
        *[(2, 34, FETCHED_AT, 200, latest_body)] * 2,
        (3, 34, FETCHED_AT, 200, latest_body[:-1]),
        (4, 35, FETCHED_AT, 200, make_cube_body(cubeTitleEn="", cubeStartDate="2006")),
        (5, 36, FETCHED_AT, 500, latest_body),
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("cubes"), cube_responses=responses, cities=CITIES
    )


def test_cube_catalog(spark, cube_dir):
    cube = "N/A", "Été", "N/A", "N/A", "12", 2
    no_dimensions_row = 35, 0, "", "N/A", "2006", "N/A", "N/A", 0, "N/A", 0
    expected = [(34, 1, *cube, "Place", 4), (34, 2, *cube, "N/A", 0), no_dimensions_row]
    assert_rows(feeds.cube_catalog(spark, cube_dir), expected)


def test_cube_members_and_member_search(spark, cube_dir):
    alderton = 2**40, "ALDERTON, Côte"
    members = enumerate([alderton, alderton, (None, None), (None, None)], 1)
    assert_rows(
        feeds.cube_members(spark, cube_dir),
        [(34, 1, n, "Place", *m) for n, m in members],
    )
    matches = [
        (term, 34, rank, *alderton) for term in ("Alder", "Alderton") for rank in (1, 2)
    ]
    assert_rows(feeds.cube_member_search(spark, cube_dir), matches)
