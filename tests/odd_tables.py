"""Generate small input tables with a high proportion of edge-case rows.

All data is synthetic, and the malformed JSON bodies are intentional.
"""

import datetime
import json
import math
import random

from tests.support import parse_timestamp

NAN, INF = math.nan, math.inf
LARGE_ID = 2**40

UNIT_TYPES = [
    (1, "Bachelor", "One room"),
    (2, "1-Bedroom", None),
    (3, "2-Bedroom", "Two bedrooms"),
    (LARGE_ID, "3-Bedroom", "Three bedrooms"),
]

CITIES = [
    (1, "Alder", "Coast", "BC", 1000, 49.2827, -123.1207, 1),
    (2, "Alderton", "Coast", "BC", None, None, NAN, 1),
    (3, 'Port "Élan", Upper', "Coast", "BC", 30, 1234.5, 7.0, 1),
    (5, "Alder", "Lakes", "ON", 2000, 43.0, -79.0, 0),
    (8, "Birch", "Lakes", "ON", 50, 44.0, -78.0, 0),
    (9, "C.dar", "Lakes", "ON", 60, 44.5, -77.0, 0),
    (10, "Long" * 26, "Lakes", "ON", 70, 45.0, -76.0, 0),
    (11, "Elm", "Plains", "PLN", 80, 50.0, -100.0, 0),
    (12, "Fir", "Plains", "PL", 90, 51.0, -101.0, None),
    (13, "Gum", "Plains", "PL", 95, 52.0, -102.0, 2),
    (LARGE_ID, "Île-Hêtre", "Rivers", "RV", 99, 46.0, -73.0, 0),
]


def make_series_body(*points, status="SUCCESS"):
    """Build a rent series JSON response body from (date, value) pairs or prebuilt data points."""
    data_points = [
        dict(zip(("refPer", "value"), p)) if isinstance(p, tuple) else p for p in points
    ]
    return json.dumps([{"status": status, "object": {"vectorDataPoint": data_points}}])


def make_rate_body(series_id, *observations):
    """Build a rate JSON response body from (date, value) pairs."""
    return json.dumps(
        {"observations": [{"d": d, series_id: {"v": v}} for d, v in observations]}
    )


def make_report(obs_id, **overrides):
    """Build a monthly report from valid defaults, with ``overrides`` applied."""
    return {
        "obs_id": obs_id,
        "city_name": "Alder",
        "province": "Coast",
        "province_code": "BC",
        "obs_year": 2024,
        "obs_month": 1,
        "property_type": "2-Bedroom",
        "avg_rent_cad": 1000.0,
        "data_source": "landlords",
        "reported_at": parse_timestamp("2024-02-01"),
        **overrides,
    }


class EdgeCaseTableGenerator:
    def __init__(self, seed):
        self.draw = random.Random(seed)

    def mostly(self, default, *edge_cases, share=0.12):
        return self.draw.choice(edge_cases) if self.draw.random() < share else default

    def with_copies(self, rows):
        rows = rows + self.draw.sample(rows, len(rows) // 10)
        return self.draw.sample(rows, len(rows))

    def all(self):
        def generate_rows(make_row, count):
            return self.with_copies([make_row(LARGE_ID + i) for i in range(count)])

        return {
            "cities": CITIES,
            "unit_types": UNIT_TYPES,
            "series_responses": generate_rows(self.series_response, 220),
            "rate_responses": generate_rows(self.rate_response, 30),
            "cube_responses": generate_rows(self.cube_response, 50),
            "monthly_rents": generate_rows(self.monthly_rent, 1500),
            "annual_rents": generate_rows(self.annual_rent, 3000),
            "daily_rates": self.daily_rates(),
            "experiments": [self.plan(experiment_id) for experiment_id in range(2, 40)],
            "experiment_users": generate_rows(self.user, 2500),
        }

    def fetch(self, payload):
        body = json.dumps(payload, ensure_ascii=self.draw.random() < 0.5)
        malformed = (
            None,
            "",
            "<html>",
            body[:-1],
            body + " x",
            "[]",
            "{}",
            "[7]",
            '"text"',
        )
        fetched_at = parse_timestamp(f"2025-0{self.draw.randint(1, 3)}-28 23:59:59")
        return (
            fetched_at,
            self.mostly(200, None, 503),
            self.mostly(body, *malformed, share=0.2),
        )

    def envelope(self, payload):
        status = self.mostly("SUCCESS", "success", "FAILED", None)
        first_item = {
            "object": self.mostly(payload, "nothing", {}, share=0.06),
            "status": status,
        }
        extra_items = self.mostly([], [7], [{"status": "SUCCESS", "object": payload}])
        return self.fetch([first_item, *extra_items])

    def date_text(self, year, month_day):
        edge_cases = (
            f"{year}-02-30",
            f"{year}-1-1",
            f"{year}/{year + 1}",
            "",
            None,
            year,
        )
        return self.mostly(f"{year}-{month_day}", *edge_cases)

    def series_response(self, response_id):
        def make_point():
            year = self.draw.randint(1995, 2025)
            edge_cases = (
                None,
                "withheld",
                "",
                "1200.505",
                "1e3",
                1e20,
                99999999.995,
                True,
                [1],
                7,
            )
            fields = {
                "symbolCode": self.mostly(0, 1, None, "x", 1.5, 2**40),
                "refPer": self.date_text(year, self.mostly("01-01", "10-01")),
                "value": self.mostly(
                    year - 1000 + self.draw.choice([0, 0.005, 50]), *edge_cases
                ),
            }
            return self.mostly(fields, {}, None, 3, share=0.01)

        request = (
            self.mostly(self.draw.choice(CITIES)[0], 77),
            self.mostly(3, 1),
            self.mostly(self.draw.choice(UNIT_TYPES)[0], 9),
        )
        points = [make_point() for _ in range(self.mostly(60, 0, 2))]
        return response_id, *request, *self.envelope({"vectorDataPoint": points})

    def rate_response(self, response_id):
        series_id = self.draw.choice(
            ["POLICY", "POLICY", "policy", "V.1", "LONG RATE", "SHORT"]
        )

        def make_observation():
            rate = self.draw.choice(["1.00", "1.25", "-0.10"])
            value = self.mostly(rate, "", "closed", 2.5, None)
            date = self.date_text(
                self.draw.randint(2003, 2026), f"03-0{self.draw.randint(1, 3)}"
            )
            entry = self.mostly(
                {"v": value}, {"note": "", "v": "3"}, {}, "1.5", share=0.06
            )
            return self.mostly(
                {self.mostly(series_id, "OTHER"): entry, "d": date}, 4, share=0.005
            )

        observations = self.mostly(
            [make_observation() for _ in range(90)], [], None, {}
        )
        return response_id, series_id, *self.fetch({"observations": observations})

    def cube_response(self, response_id):
        def sample_fields(fields):
            return {
                name: value
                for name, value in fields.items()
                if self.draw.random() > 0.1
            }

        def make_member():
            name = ", ".join(self.draw.choice(CITIES)[1:3])
            edge_case_names = name.upper(), "Cedar", "Ile-Hetre", "", None
            member_id = self.draw.randrange(LARGE_ID)
            name = self.mostly(name, *edge_case_names, share=0.4)
            return sample_fields({"memberId": member_id, "memberNameEn": name})

        def make_dimension():
            members = [make_member() for _ in range(self.mostly(40, 0))]
            return sample_fields(
                {
                    "dimensionNameEn": self.mostly("Géographie", None, ""),
                    "member": members,
                }
            )

        cube = {
            "cubeTitleEn": 'Rents "by size"',
            "cubeTitleFr": self.mostly("Loyers d'été", None),
            "cubeStartDate": "2006-01-01",
            "cubeEndDate": "2025-01-01",
            "frequencyCode": 12,
            "dimension": [make_dimension() for _ in range(self.mostly(2, 0))],
        }
        return response_id, self.draw.randrange(20), *self.envelope(sample_fields(cube))

    def monthly_rent(self, obs_id):
        _, name, province, code, population, latitude, longitude, _ = self.mostly(
            self.draw.choice(CITIES), CITIES[0], share=0.3
        )

        def maybe_replace(default, *edge_cases):
            return self.mostly(default, *edge_cases, share=0.04)

        return (
            obs_id,
            maybe_replace(name, name.upper(), name + " ", "", None),
            maybe_replace(province, "p" * 51, None),
            maybe_replace(code, code.lower(), None),
            maybe_replace(population, 1, None),
            maybe_replace(latitude, NAN, 999.9999995, 999.9999994, -0.0),
            maybe_replace(longitude, None, -INF),
            maybe_replace(self.draw.choice([2017, 2019, 2024]), 999, 20190, -4, None),
            maybe_replace(self.draw.choice([1, 4, 12]), 0, 13, None),
            maybe_replace(
                self.mostly("2-Bedroom", "Bachelor", "3-Bedroom", share=0.4),
                "2-bedroom",
                None,
            ),
            self.mostly(
                self.draw.uniform(900, 2000), None, NAN, INF, 0.0, -1.005, 1000.005, 1e8
            ),
            self.mostly(
                self.draw.uniform(0, 9), None, NAN, -INF, -1.0, 100.0, 999.995, 2.675
            ),
            self.mostly(
                "landlords", None, "", "s" * 101, ' a "b", c\\', "two\r\nlines"
            ),
            parse_timestamp(
                f"{self.draw.randint(2021, 2024)}-01-01 00:00:00.00000{self.draw.randint(0, 1)}"
            ),
        )

    def annual_rent(self, _):
        geo_id, name, province, code, *_, group = self.draw.choice(CITIES)
        unknown_unit = 9, "Loft", None
        unit_id, unit_type, _ = self.mostly(
            UNIT_TYPES[2], *UNIT_TYPES, unknown_unit, share=0.5
        )
        year = self.draw.randint(2004, 2025)
        growth = 1.03 ** (year - 2004) * (1.1 if group == 1 and year >= 2018 else 1)
        rent = (800 + geo_id % 7 * 40) * growth + self.draw.gauss(0, 15)
        edge_case_periods = None, datetime.date(year, 10, 1), datetime.date(999, 1, 1)
        return (
            self.mostly(geo_id, 77, share=0.02),
            self.mostly(name, None, name.lower(), share=0.05),
            province,
            code,
            unit_id,
            unit_type,
            self.mostly(datetime.date(year, 1, 1), *edge_case_periods),
            self.mostly(rent, None, NAN, INF, -INF, 0.0, share=0.08),
            self.mostly(0, 1, None),
        )

    def daily_rates(self):
        days = [
            datetime.date(year, 6, day) for year in range(2008, 2026) for day in (1, 2)
        ]
        return [
            (day, self.mostly(self.draw.randint(1, 20) / 4, None, NAN, INF, share=0.25))
            for day in days
        ]

    def plan(self, experiment_id):
        return (
            experiment_id,
            "form",
            self.mostly(0.15, None, 0.0, 15.0, NAN, 0.3),
            self.mostly(0.2, None, 1.0, 0.15),
            self.mostly(0.05, None, 0.01, 0.0, 0.9, share=0.3),
            self.mostly(0.8, None, 80.0, 0.9, 0.06, share=0.3),
        )

    def user(self, user_id):
        experiment_id = self.mostly(self.draw.randint(1, 9), *range(10, 40), share=0.04)
        arm = "A" if experiment_id == 3 else self.draw.choice("AB")
        has_lift = arm == "B" and experiment_id < 3
        converted = {4: 0, 5: 1}.get(
            experiment_id, int(self.draw.random() < 0.2 + 0.3 * has_lift)
        )
        seconds = (
            0.1
            if experiment_id == 6
            else round(self.draw.gauss(60 + 20 * has_lift, 25), 1)
        )
        exposed_at = parse_timestamp(
            self.draw.choice(["2024-03-09 12:00", "2024-03-31 23:59:59", "2024-11-03"])
        )
        delay = datetime.timedelta(hours=24, microseconds=self.draw.choice([-1, 0, 1]))
        return (
            user_id,
            experiment_id,
            self.mostly(arm, None, "a", "B ", ""),
            self.mostly(converted, None, -1, 2),
            self.mostly(seconds, None, NAN, INF),
            self.draw.choice(["phone", "Phone", None]),
            self.mostly(self.draw.choice(CITIES)[0], None, 77),
            exposed_at,
            exposed_at + delay,
        )
