"""Column expressions: rounding, dates, JSON values, distributions and two-sample statistics."""

import math
from decimal import Decimal
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from rentscope.functions import distributions, moments, numeric, periods, two_sample
from rentscope.functions.json_values import json_numeric_string, with_parsed_json
from tests.support import parse_date, make_df

NAN, INF = math.nan, math.inf


def evaluate(spark, column, values, data_type="double"):
    """Evaluate ``column`` for each of ``values``, supplied as input column ``x``."""
    df = make_df(spark, list(enumerate(values)), f"i int, x {data_type}")
    return [row[1] for row in sorted(df.select("i", column).collect())]


def evaluate_aggregate(spark, column, values, data_type="double"):
    return (
        make_df(spark, [(value,) for value in values], f"x {data_type}")
        .agg(column)
        .first()[0]
    )


def evaluate_constant(spark, column):
    return spark.range(1).select(column).first()[0]


def arm(n, successes):
    return F.expr(f"struct({n}L AS n, {successes}L AS successes)")


def test_missing_and_infinite_values(spark):
    values = [1.5, NAN, INF, -INF, None]
    assert evaluate(spark, numeric.finite_or_null("x"), values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, numeric.nan_to_null("x"), values) == [
        1.5,
        None,
        INF,
        -INF,
        None,
    ]
    assert evaluate(spark, numeric.clamp("x", 5, 300), [1.0, 7.0, 900.0, None]) == [
        5,
        7,
        300,
        None,
    ]


def test_doubles_round_half_even(spark):
    rounded = evaluate(spark, numeric.round_half_even("x", 2), [1.125, 1.375, 1.015])
    assert rounded == [1.12, 1.38, 1.01]


@pytest.mark.parametrize(
    ("numerals", "mean"),
    [
        (["1.00", "1.25"], 1.12),
        (["1.01", "1.02"], 1.02),
        (["-0.10", "-0.15"], -0.12),
        (["1" + "0" * 30, "0"], 5e29),
    ],
)
def test_mean_of_rates_rounds_half_even(spark, numerals, mean):
    assert (
        evaluate_aggregate(spark, numeric.mean_half_even("x", 2), numerals, "string")
        == mean
    )


def test_parse_iso_date_accepts_only_valid_iso_dates(spark):
    padded = ["2019-01-01T00:00", " 2019-01-01", "2019-01-01\n"]
    invalid = ["2019-02-29", "2019-1-1", "2019", *padded, None]
    dates = evaluate(
        spark, periods.parse_iso_date("x"), ["2020-02-29", *invalid], "string"
    )
    assert dates == [parse_date("2020-02-29")] + [None] * len(invalid)


def test_malformed_json_parses_to_null(spark):
    # Synthetic malformed response bodies.
    invalid = [
        "[1] x",
        "[1][2]",
        "[1],[2]",
        "[1]]",
        "[1",
        "[1,]",
        "['1']",
        "[NaN]",
        "",
        "<p>",
        None,
    ]
    df = make_df(spark, [(text,) for text in [" [1]\n", *invalid]], "text string")
    parsed = with_parsed_json(df, "parsed", F.col("text"), "array<int>")
    assert dict(parsed.collect()) == {" [1]\n": [1], **dict.fromkeys(invalid)}


def test_json_type_mismatch_does_not_affect_sibling_elements(spark):
    df = make_df(
        spark, [('[{"a":1}, 7, {"a":"x"}, null, {"b":0,"a":2}]',)], "text string"
    )
    parsed = with_parsed_json(df, "parsed", F.col("text"), "array<struct<a: int>>")
    assert parsed.select("parsed.a").first()[0] == [1, None, None, None, 2]


def test_json_numeric_string_accepts_only_numbers_and_decimal_strings(spark):
    expected = {
        "12": 12.0,
        "1e3": 1000.0,
        "1e20": 1e20,
        "0.00000001": 1e-8,
        '"-1.50"': -1.5,
        **dict.fromkeys(
            ['"1e3"', '"NaN"', '" 1"', '""', "1e999", "true", "null", "[1]"]
        ),
    }
    number = json_numeric_string(F.parse_json("x")).cast("double")
    assert evaluate(spark, number, expected, "string") == list(expected.values())


def test_chi_square_p_value(spark):
    statistics = [0.0, 0.3, 3.84, 100.0, 1300.0]
    p_values = evaluate(
        spark, distributions.chi_square_p_value("x"), [*statistics, 1400.0, 1e9, None]
    )
    expected = [math.erfc(math.sqrt(x / 2)) for x in statistics]
    assert p_values[:-3] == pytest.approx(expected, rel=1e-10, abs=0)
    assert p_values[-3:] == [0.0, 0.0, None]


@pytest.mark.parametrize(
    ("df", "tail"),
    [
        (1, lambda t: 2 / math.pi * math.atan2(1, abs(t))),
        (2, lambda t: 1 - abs(t) / math.sqrt(2 + t * t)),
        (10**15, lambda t: math.erfc(abs(t) / math.sqrt(2))),
    ],
)
def test_student_p_value_matches_closed_forms(spark, df, tail):
    values = [0.0, -0.01, 1.0, -2.5, 30.0]
    p_values = evaluate(spark, distributions.student_p_value("x", F.lit(df)), values)
    assert p_values == pytest.approx([tail(t) for t in values], rel=1e-8, abs=0)
    critical = evaluate_constant(
        spark, distributions.student_critical_value(0.05, F.lit(df))
    )
    assert tail(critical) == pytest.approx(0.05, rel=1e-10)


@pytest.mark.parametrize("t", [0.5, 2.0, 35.0])
def test_student_p_value_is_continuous_at_approximation_threshold(spark, t):
    p_value = distributions.student_p_value(F.lit(t), "x")
    below, above = evaluate(spark, p_value, [100_000.0, 100_000.000001])
    assert above == pytest.approx(below, rel=1e-8, abs=0)


def test_student_functions_return_null_for_invalid_degrees_of_freedom(spark):
    p_value = distributions.student_p_value(F.lit(1.0), "x")
    assert evaluate(spark, p_value, [0.0, None]) == [None] * 2
    assert evaluate(spark, distributions.student_critical_value(0.05, "x"), [-2.0]) == [
        None
    ]


def test_f_p_value_with_two_model_terms(spark):
    p_value = evaluate_constant(
        spark, distributions.f_p_value(F.lit(3.0), F.lit(2), F.lit(10))
    )
    assert p_value == pytest.approx((1 + 2 * 3.0 / 10) ** -5)


@pytest.mark.parametrize(("alpha", "power"), [(0.05, 0.8), (1e-9, 0.999), (0.5, 0.501)])
def test_minimum_detectable_effect_solves_power_equation(spark, alpha, power):
    effect = evaluate_constant(
        spark, distributions.minimum_detectable_effect(F.lit(alpha), F.lit(power))
    )
    normal = NormalDist()
    z = -normal.inv_cdf(alpha / 2)
    assert normal.cdf(effect - z) + normal.cdf(-effect - z) == pytest.approx(
        power, abs=1e-12
    )


def test_pooled_variance_of_constant_values_is_zero(spark):
    df = make_df(spark, [(i % 7, 0.1) for i in range(100)], "part int, x double")
    summaries = df.groupBy("part").agg(moments.summarize("x").alias("summary"))
    assert summaries.agg(moments.pool_summaries(F.collect_list("summary"))).first()[
        0
    ] == (100, 0.1, 0.0)


def test_conversion_statistics_match_worked_example(spark):
    a, b = arm(902, 141), arm(902, 183)
    result = evaluate_constant(spark, two_sample.chi_square_test(a, b))
    assert result == pytest.approx((162, 6.324082, 0.011911), abs=1e-6)
    assert evaluate_constant(spark, two_sample.chi_square_test(b, a)) == result
    interval = evaluate_constant(spark, two_sample.wilson_interval(a, 0.05))
    assert (interval.ci_low, interval.ci_high) == pytest.approx(
        (0.134083, 0.181471), abs=1e-6
    )
    lift = evaluate_constant(spark, two_sample.rate_lift(a, b))
    expected = (0.046563, 0.011201, 0.081925, 0.297872, 0.121536, "Small")
    assert lift[2:] == pytest.approx(expected, abs=1e-6)


def test_conversion_statistics_edge_cases(spark):
    assert evaluate_constant(
        spark, two_sample.chi_square_test(arm(5, 0), arm(9, 0))
    ) == (0, None, None)
    assert evaluate_constant(
        spark, two_sample.chi_square_test(arm(5, 2), arm(0, 0))
    ) == (0, None, None)
    assert evaluate_constant(spark, two_sample.chi_square_test(arm(4, 2), arm(5, 2)))[
        1:
    ] == (0, 1)
    assert (
        evaluate_constant(
            spark, two_sample.rate_lift(arm(5, 0), arm(5, 5))
        ).relative_lift
        is None
    )
    assert (
        evaluate_constant(spark, two_sample.wilson_interval(arm(7, 0), 0.05)).ci_low
        == 0
    )
    assert (
        evaluate_constant(spark, two_sample.wilson_interval(arm(7, 7), 0.05)).ci_high
        == 1
    )


def test_chi_square_does_not_overflow_on_large_counts(spark):
    a = arm(10**12, 10**11)
    b = arm(10**12, 10**11 + 10**6)
    result = evaluate_constant(spark, two_sample.chi_square_test(a, b))
    assert result.chi_square == pytest.approx(1e12 / (2 * 0.09e12), rel=1e-4)


def compare_times(spark, comparison, times_a, times_b):
    rows = [(t, None) for t in times_a] + [(None, t) for t in times_b]
    summaries = (moments.summarize(name).alias(name) for name in "ab")
    arms = make_df(spark, rows, "a double, b double").agg(*summaries)
    return arms.select(comparison(F.col("a"), F.col("b"))).first()[0]


def test_standard_error_is_pooled_for_t_test_and_unpooled_for_mean_lift(spark):
    times = [50, 55, 60, 65, 70], [60, 70, 80, 90]
    result = compare_times(spark, two_sample.pooled_t_test, *times)
    assert result == pytest.approx((-2.160247, 7, 0.067583), abs=1e-6)
    swapped = compare_times(spark, two_sample.pooled_t_test, *reversed(times))
    assert swapped == (-result.t_value, 7, result.p_value)
    lift = compare_times(spark, two_sample.mean_lift, *times)
    expected = (60, 75, 15, 0.574791, 29.425209, 0.25, 1.449138, "Large")
    assert lift == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "times", [([0.1] * 9, [0.7] * 3), ([1.0], [2.0, 3.0]), ([], [2.0, 3.0])]
)
def test_t_test_and_effect_size_are_null_when_undefined(spark, times):
    assert compare_times(spark, two_sample.pooled_t_test, *times) == (None, None, None)
    assert compare_times(spark, two_sample.mean_lift, *times)[-2:] == (None, None)
