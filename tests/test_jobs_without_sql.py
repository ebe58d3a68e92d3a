"""Test jobs with no SQL equivalent against brute force on edge cases or by held-out accuracy."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from rentscope.plans import (
    enrolment,
    experiments,
    policy,
    projections,
    reports,
    robustness,
)
from rentscope.sources.store import TableStore
from tests.odd_tables import CITIES, NAN
from tests.support import (
    assert_rows,
    parse_date,
    write_input_tables,
    least_squares,
    student_t_p_value,
)

TERMS = ["intercept", "treated", "post", "treated_post", "rate"]


def test_durbin_watson_and_condition_number(spark, odd_dir, sample):
    expected = []
    for model, terms in {"baseline": TERMS[:4], "controlled": TERMS}.items():
        _, residuals = least_squares(sample[terms], sample.rent)
        durbin_watson = (np.diff(residuals) ** 2).sum() / (residuals**2).sum()
        expected.append(
            (model, len(sample), durbin_watson, np.linalg.cond(sample[terms]))
        )
    assert_rows(
        policy.did_residual_autocorrelation(spark, odd_dir), expected, relative=1e-9
    )


def test_clustered_standard_errors(spark, odd_dir, sample):
    x = sample[TERMS]
    estimates, errors = least_squares(x, sample.rent)
    scores = x.mul(errors, axis=0).groupby(sample.geo_id).sum().to_numpy()
    n = len(x)
    n_cities = len(scores)
    xtx_inv = np.linalg.inv(x.T @ x)
    covariance = (
        xtx_inv
        @ scores.T
        @ scores
        @ xtx_inv
        * n_cities
        / (n_cities - 1)
        * (n - 1)
        / (n - 5)
    )
    errors = np.diag(covariance) ** 0.5
    p_values = [student_t_p_value(t, n_cities - 1) for t in estimates / errors]
    expected = zip(TERMS, [n] * 5, [n_cities] * 5, estimates, errors, p_values)
    assert_rows(robustness.did_clustered_errors(spark, odd_dir), expected)


def test_two_way_fixed_effects(spark, odd_dir, panel):
    series = pd.get_dummies(panel.groupby(["geo_id", "unit_id"]).ngroup())
    years = pd.get_dummies(panel.year)
    estimates, _ = least_squares(
        np.column_stack([panel.treated_post, series, years]), panel.rent
    )
    expected = len(panel), series.shape[1], years.shape[1], estimates[0]
    assert_rows(robustness.did_two_way_fixed_effects(spark, odd_dir), [expected])


def test_robust_fit_matches_reweighted_least_squares(spark, odd_dir, sample):
    x = sample[TERMS].to_numpy()
    y = sample.rent.to_numpy()
    estimates, residuals = least_squares(x, y)
    threshold = 1.345 * math.sqrt((residuals**2).sum() / (len(y) - 5))
    for _ in range(200):
        sqrt_weights = np.sqrt(
            threshold / np.maximum(threshold, np.abs(y - x @ estimates))
        )
        estimates, _ = least_squares(x * sqrt_weights[:, None], y * sqrt_weights)
    expected = zip(TERMS, [len(y)] * 5, [threshold] * 5, estimates)
    assert_rows(robustness.did_robust_fit(spark, odd_dir), expected, relative=1e-8)


def test_city_bootstrap(spark, odd_dir, sample):
    city_totals = sample.pivot_table(
        "rent", ["treated", "geo_id"], "post", ["sum", "count"], 0
    )
    effects = 0
    for treated, sign in ((0, -1), (1, 1)):
        cities = city_totals.loc[treated].to_numpy()
        indices = np.random.default_rng(treated).integers(
            len(cities), size=(50_000, len(cities))
        )
        sum_pre, sum_post, n_pre, n_post = cities[indices].sum(axis=1).T
        effects += sign * (sum_post / n_post - sum_pre / n_pre)
    result = robustness.did_city_bootstrap(spark, odd_dir).first()
    assert result.city_count == len(city_totals)
    assert result.estimate == pytest.approx(
        least_squares(sample[TERMS[:4]], sample.rent)[0][3]
    )
    assert result.std_error == pytest.approx(effects.std(), rel=0.1)
    assert result[3:] == pytest.approx(
        np.percentile(effects, [2.5, 97.5]), abs=effects.std() / 2
    )


def test_engagement_model_maximizes_likelihood(spark, odd_dir, users):
    visits = users[users.converted.isin([0, 1]) & np.isfinite(users.time_on_page)]
    arm_b = 1.0 * (visits.arm == "B")
    minutes = visits.time_on_page.clip(5, 300) / 60
    x = np.column_stack([np.ones(len(visits)), arm_b, minutes, arm_b * minutes])
    fit = experiments.conversion_engagement_model(spark, odd_dir).toPandas()
    assert list(fit.term) == ["intercept", "arm_b", "minutes", "arm_b_minutes"]
    assert set(fit.n) == {len(visits)}
    probabilities = 1 / (1 + np.exp(-x @ fit.estimate))
    assert x.T @ (visits.converted - probabilities) == pytest.approx(0, abs=1e-7)
    assert list(fit.odds_ratio) == pytest.approx(list(np.exp(fit.estimate)))


def test_engagement_model_is_null_with_perfect_separation_in_one_arm(
    spark, odd_rows, tmp_path
):
    separated = [
        (*user[:3], int((user[4] or 0) > 60), *user[4:]) if user[2] == "B" else user
        for user in odd_rows["experiment_users"]
    ]
    fit = experiments.conversion_engagement_model(
        spark, write_input_tables(tmp_path, experiment_users=separated)
    )
    assert_rows(fit.select("estimate", "odds_ratio"), [(None, None)] * 4)


def users_needed(baseline, target, alpha, power):
    """Return Cohen's h and the unrounded per-arm sample size for ``power``, found by bisection."""
    normal = NormalDist()
    h = 2 * (math.asin(math.sqrt(target)) - math.asin(math.sqrt(baseline)))
    z = normal.inv_cdf(1 - alpha / 2)
    low = 0.0
    high = 1e9
    for _ in range(100):
        n = (low + high) / 2
        achieved_power = normal.cdf(h * math.sqrt(n / 2) - z) + normal.cdf(
            -h * math.sqrt(n / 2) - z
        )
        low, high = (n, high) if achieved_power < power else (low, n)
    return h, low


def test_sample_size_plan(spark, odd_dir, tables, users):
    enrolled = (
        users[users.converted.isin([0, 1])].groupby(["experiment_id", "arm"]).size()
    )
    expected = []
    for experiment_id, _, *params in tables["experiments"].itertuples(index=False):
        baseline, target, alpha, power = params
        arm_sizes = [enrolled.get((experiment_id, arm), 0) for arm in "AB"]
        if (
            all(0 < param < 1 for param in params)
            and baseline != target
            and power > alpha
        ):
            h, n = users_needed(*params)
            expected.append(
                (
                    experiment_id,
                    h,
                    int(n),
                    int(2 * n),
                    *arm_sizes,
                    min(arm_sizes) >= int(n),
                )
            )
        else:
            expected.append((experiment_id, None, None, None, *arm_sizes, None))
    assert (902, 1804) in [row[2:4] for row in expected]
    assert_rows(enrolment.sample_size_plan(spark, odd_dir), expected)


def test_segment_sample_size(spark, odd_dir, users):
    expected = []
    for segment, rows in users[users.converted.isin([0, 1])].groupby(
        ["experiment_id", "device"]
    ):
        arm_sizes = [(rows.arm == arm).sum() for arm in "AB"]
        baseline = rows.converted[rows.arm == "A"].mean() if arm_sizes[0] else None
        if baseline is not None and baseline < 0.95:
            per_arm = int(users_needed(baseline, baseline + 0.05, 0.05, 0.8)[1])
            expected.append(
                (*segment, *arm_sizes, baseline, per_arm, min(arm_sizes) >= per_arm)
            )
        else:
            expected.append((*segment, *arm_sizes, baseline, None, None))
    assert_rows(enrolment.segment_sample_size(spark, odd_dir), expected)


def assert_quantiles(result, groups, levels, rank_error):
    """Assert one row per group, with each quantile an observed value within ``rank_error``."""
    rows = result.collect()
    assert sorted(row[:2] for row in rows) == sorted(key for key, _ in groups)
    for row in rows:
        values = groups.get_group(row[:2]).to_numpy()
        assert row.n == len(values)
        for name, level in levels.items():
            assert row[name] in values
            assert (values < row[name]).mean() <= level + rank_error
            assert (values <= row[name]).mean() >= level - rank_error


def test_approximate_rent_quartiles(spark, odd_dir, tables):
    rents = tables["monthly_rents"][np.isfinite(tables["monthly_rents"].avg_rent_cad)]
    groups = rents.groupby(["province_code", "property_type"]).avg_rent_cad
    result = reports.approx_rent_quartiles(spark, odd_dir)
    assert_quantiles(result, groups, {"q1": 0.25, "median": 0.5, "q3": 0.75}, 0.01)
    assert_quantiles(result, groups, {"minimum": 0, "maximum": 1}, 0)


def test_approximate_time_percentiles(spark, odd_dir, users):
    groups = (
        users[np.isfinite(users.time_on_page)]
        .groupby(["experiment_id", "arm"])
        .time_on_page
    )
    result = experiments.approx_time_percentiles(spark, odd_dir)
    assert_quantiles(result, groups, {"p50": 0.5, "p90": 0.9, "p99": 0.99}, 0.005)


def test_approx_distinct_users_counts_returning_users_once(spark, sample_dir):
    rows = pd.read_parquet(f"{sample_dir}/experiment_users.parquet")
    periods = {
        "all": rows,
        **dict(iter(rows.groupby(rows.exposed_at.dt.strftime("%Y-%m")))),
    }
    result = enrolment.approx_distinct_users(spark, sample_dir).collect()
    assert sorted(row.period for row in result) == sorted(periods)
    for period, row_count, approx_users in result:
        assert row_count == len(periods[period])
        assert approx_users == pytest.approx(
            periods[period].user_id.nunique(), rel=0.05, abs=2
        )


def test_approx_distinct_users_edge_cases(spark, odd_dir, tables):
    rows = tables["experiment_users"]
    monthly_users = rows.groupby(rows.exposed_at.dt.strftime("%Y-%m")).user_id.nunique()
    result = enrolment.approx_distinct_users(spark, odd_dir).select(
        "period", "approx_users"
    )
    expected = {"all": rows.user_id.nunique(), **monthly_users}
    assert dict(result.collect()) == pytest.approx(expected, rel=0.05)


def make_yearly_rent(geo_id, year, rent):
    return (
        geo_id,
        None,
        None,
        None,
        3,
        "2-Bedroom",
        parse_date(f"{year}-01-01"),
        rent,
        0,
    )


def test_forecast_outperforms_naive_baseline(spark, sample_dir):
    held_out = projections.rent_forecast(spark, sample_dir).toPandas().dropna()
    assert len(held_out) >= 100
    errors = (
        held_out[["predicted_rent", "last_rent"]].div(held_out.actual_rent, axis=0) - 1
    )
    assert errors.predicted_rent.abs().median() < errors.last_rent.abs().median()


def test_forecast_covers_edge_case_series_without_data_leakage(
    spark, odd_dir, odd_rows, tmp_path
):
    rents = [row for row in set(odd_rows["annual_rents"]) if row[6]]
    cutoff_rents = [
        row for row in rents if row[6].year == 2024 and 0 < (row[7] or 0) < math.inf
    ]
    forecasts = projections.rent_forecast(spark, odd_dir).drop("actual_rent").collect()
    assert sorted(row[:2] for row in forecasts) == sorted(
        {(row[0], row[4]) for row in cutoff_rents}
    )
    assert all(0 < row.predicted_rent < math.inf for row in forecasts)

    altered_rents = [row for row in rents if row[6].year <= 2024] + [
        make_yearly_rent(1, 2025, 9e9)
    ]
    rerun = projections.rent_forecast(
        spark, write_input_tables(tmp_path, annual_rents=altered_rents)
    )
    assert_rows(rerun.drop("actual_rent"), forecasts, relative=1e-12)


@pytest.mark.parametrize(
    "n_others", [0, 300], ids=["alone", "among slow and noisy series"]
)
def test_forecast_extrapolates_high_constant_growth_rate(spark, tmp_path, n_others):
    rng = np.random.default_rng(1)
    years = range(2015, 2026)
    high_growth = [
        make_yearly_rent(-1, year, 100 * 1.4 ** (year - 2020)) for year in years[5:]
    ]
    low_growth = [
        make_yearly_rent(city, year, 900 * 1.03 ** (year - 2015) * rng.normal(1, 0.01))
        for city in range(n_others)
        for year in years
    ]
    forecasts = projections.rent_forecast(
        spark, write_input_tables(tmp_path, annual_rents=high_growth + low_growth)
    )
    assert forecasts.where("geo_id = -1").first().predicted_rent == pytest.approx(
        537.82, rel=0.02
    )


def run_synthetic_control(spark, base_dir, years, series, **options):
    rents = [
        make_yearly_rent(city, *point)
        for city in series
        for point in zip(years, series[city])
    ]
    data_dir = write_input_tables(base_dir, cities=CITIES, annual_rents=rents * 2)
    store = TableStore(spark)
    return projections.synthetic_control(spark, data_dir, store.root, **options), store


def test_synthetic_control_fits_yearly_rents_and_reports_every_treated_city(
    spark, tmp_path
):
    years = np.arange(2000, 2030)
    sawtooth = 800 + 200.0 * ((years - 2000) % 3)
    is_post = years >= 2018
    rents_with_gap = np.where((years < 2009) | is_post, sawtooth + 50 * is_post, NAN)
    # Donor 8 matches the treated cities' mean over any three years, but not their yearly rents.
    series = {
        1: sawtooth,
        2: rents_with_gap,
        5: sawtooth + 1,
        8: 2000 - sawtooth + 300 * is_post,
    }
    result, _ = run_synthetic_control(spark, tmp_path, years, series)
    metrics = result.select(
        "geo_id", "main_donor_geo_id", "pre_years", "post_years", "gap", "reason"
    )
    without_rents = 3, None, None, None, None, "no_comparable_rent_before_policy"
    assert_rows(
        metrics, [(1, 5, 18, 12, -1.0, None), (2, 5, 9, 12, 49.0, None), without_rents]
    )


def test_synthetic_control_weights_match_reference_solver(spark, tmp_path):
    years = np.arange(2005, 2022)
    rng = np.random.default_rng(2)
    donors = {
        city: 1000 + rng.normal(0, 60, len(years)).cumsum()
        for city in (5, 8, 9, 10, 11)
    }
    treated = (
        0.4 * donors[5] + 0.35 * donors[8] + 0.25 * donors[9] + 100 * (years >= 2018)
    )
    series = {1: treated, 2: np.where(years % 4 == 0, NAN, treated), **donors}
    result, store = run_synthetic_control(spark, tmp_path, years, series, penalty=0.01)

    stored = store.read("donor_weights").collect()
    for city in (1, 2):
        offsets = (np.array(list(donors.values())) - treated)[
            :, (years < 2018) & (series[city] > 0)
        ]
        gram = offsets @ offsets.T / (offsets**2).sum()
        weights = np.full(len(donors), 1 / len(donors))
        for _ in range(50_000):
            weights *= np.exp(-2 * gram @ weights - 0.01 * np.diag(gram))
            weights /= weights.sum()
        actual = {row.donor: row.weight for row in stored if row.geo_id == city}
        assert [actual.get(donor, 0) for donor in donors] == pytest.approx(
            weights, abs=1e-5
        )
    assert_rows(
        result.where("reason IS NULL").select("gap"), [(100.0,)] * 2, relative=0.05
    )


def test_missing_donor_rents_are_imputed_from_control_growth(spark, tmp_path):
    years = np.arange(2010, 2022)
    growth = np.cumprod(1 + years % 3 / 20)
    donor_with_gaps = np.where(
        np.isin(years, [2010, 2011, 2015, 2019, 2021]), NAN, 1000 * growth
    )
    series = {
        1: 1000 * growth + 80 * (years >= 2018),
        5: donor_with_gaps,
        8: 3000 * growth,
    }
    series[2] = np.where(years < 2018, series[1], NAN)
    result, _ = run_synthetic_control(spark, tmp_path, years, series)
    metrics = result.where("geo_id < 3").select(
        "main_donor_geo_id", "pre_rmse", "gap", "reason"
    )
    assert_rows(
        metrics,
        [(5, 0.0, 80.0, None), (5, 0.0, None, "no_comparable_rent_after_policy")],
    )
    bachelor_result, _ = run_synthetic_control(
        spark, tmp_path / "again", years, series, unit_type="Bachelor"
    )
    assert_rows(bachelor_result.select("reason"), [("no_donors",)] * 3)
