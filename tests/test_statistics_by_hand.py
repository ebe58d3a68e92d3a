"""Test the statistical jobs against NumPy reference implementations on edge-case data."""

import math

import numpy as np
import pandas as pd
import pytest

from rentscope.plans import enrolment, experiments, policy, robustness
from tests.support import assert_rows, least_squares, student_t_p_value


@pytest.fixture(scope="module")
def two_bedrooms(panel):
    return panel[panel.unit_type == "2-Bedroom"]


@pytest.fixture(scope="module")
def outcomes(users):
    return users[users.converted.isin([0, 1])]


def fit_interaction(y, group, covariate):
    """Fit OLS with main effects; return the interaction's estimate, classical SE and p-value."""
    x = np.column_stack([np.ones(len(y)), group, covariate, group * covariate]).astype(
        float
    )
    if np.linalg.matrix_rank(x) < 4:
        return None, None, None
    estimates, residuals = least_squares(x, np.asarray(y))
    std_error = math.sqrt(
        residuals @ residuals / (len(y) - 4) * np.linalg.inv(x.T @ x)[3, 3]
    )
    return (
        estimates[3],
        std_error,
        student_t_p_value(estimates[3] / std_error, len(y) - 4),
    )


def chi_square_p_value(statistic):
    return math.erfc(math.sqrt(statistic / 2))


def contingency_tables(rows):
    """Return the observed and expected user counts by arm and outcome."""
    observed = np.array(
        [
            [((rows.arm == a) & (rows.converted == c)).sum() for c in (0, 1)]
            for a in "AB"
        ]
    )
    return (
        observed,
        np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum(),
    )


def test_false_discovery(spark, odd_dir, outcomes):
    p_values = {}
    for experiment_id, rows in outcomes.groupby("experiment_id"):
        observed, expected = contingency_tables(rows)
        if expected.all():
            yates_deviations = np.maximum(np.abs(observed - expected) - 0.5, 0)
            p_values[experiment_id] = chi_square_p_value(
                (yates_deviations**2 / expected).sum()
            )
    ranked = list(enumerate(sorted(p_values.values()), 1))
    rows = []
    for experiment_id, p in p_values.items():
        q = min(
            other_p * len(ranked) / rank for rank, other_p in ranked if other_p >= p
        )
        rows.append((experiment_id, p, q, q < 0.05))
    assert {row[3] for row in rows} == {True, False}
    assert_rows(experiments.experiment_false_discovery(spark, odd_dir), rows)


def test_contingency_table(spark, odd_dir, outcomes):
    rows = []
    for experiment_id, users in outcomes.groupby("experiment_id"):
        observed, expected = contingency_tables(users)
        rows += [
            (experiment_id, "AB"[a], c, n, expected[a, c])
            for (a, c), n in np.ndenumerate(observed)
        ]
    assert_rows(experiments.conversion_contingency_table(spark, odd_dir), rows)


def test_arm_balance(spark, odd_dir, tables):
    expected = []
    for experiment_id, rows in tables["experiment_users"].groupby("experiment_id"):
        arms = rows.drop_duplicates("user_id").arm
        n_a = (arms == "A").sum()
        n_b = (arms == "B").sum()
        test_result = None, None, None
        if n_a + n_b:
            p = chi_square_p_value((n_a - n_b) ** 2 / (n_a + n_b))
            test_result = (n_a - n_b) ** 2 / (n_a + n_b), p, p < 0.05
        expected.append(
            (
                experiment_id,
                len(rows) - len(arms),
                n_a,
                n_b,
                len(arms) - n_a - n_b,
                *test_result,
            )
        )
    assert_rows(enrolment.arm_balance_check(spark, odd_dir), expected)


def test_lift_by_day(spark, odd_dir, outcomes):
    expected = []
    for (experiment_id, date), _ in outcomes.groupby(
        ["experiment_id", outcomes.exposed_at.dt.date]
    ):
        cumulative = outcomes[
            (outcomes.experiment_id == experiment_id)
            & (outcomes.exposed_at.dt.date <= date)
        ]
        a, b = (cumulative.converted[cumulative.arm == arm] for arm in "AB")
        if len(a) and len(b):
            lift = b.mean() - a.mean()
            margin = 1.96 * math.sqrt(a.var(ddof=0) / len(a) + b.var(ddof=0) / len(b))
            expected.append((experiment_id, date, lift - margin, lift + margin))
    result_df = experiments.conversion_lift_by_day(spark, odd_dir)
    assert_rows(
        result_df.select(
            "experiment_id", "exposure_date", "ci_low", "ci_high"
        ).dropna(),
        expected,
    )


def test_placebo_years(spark, odd_dir, sample):
    pre_period = sample[sample.year < 2018]
    expected = [
        (
            year,
            len(pre_period),
            *fit_interaction(
                pre_period.rent, pre_period.treated, pre_period.year >= year
            ),
        )
        for year in sorted(set(pre_period.year))[1:]
    ]
    assert_rows(robustness.did_placebo_years(spark, odd_dir), expected)


def test_effect_per_treated_city(spark, odd_dir, sample):
    expected = []
    for geo_id in set(sample.geo_id[sample.treated == 1]):
        rows = sample[(sample.geo_id == geo_id) | (sample.treated == 0)]
        expected.append(
            (geo_id, len(rows), *fit_interaction(rows.rent, rows.treated, rows.post))
        )
    assert_rows(robustness.did_per_treated_city(spark, odd_dir), expected)


def test_event_study(spark, odd_dir, two_bedrooms):
    expected = []
    for year in set(two_bedrooms.year) - {2017}:
        rows = two_bedrooms[two_bedrooms.year.isin([year, 2017])]
        effect = fit_interaction(rows.rent, rows.treated, rows.year == year)
        expected.append((year, year - 2018, len(rows), *effect))
    assert_rows(
        robustness.did_event_study(spark, odd_dir).drop("ci_low", "ci_high"), expected
    )


def test_pre_trend(spark, odd_dir, two_bedrooms):
    pre_period = two_bedrooms[two_bedrooms.year < 2018]
    slopes = [
        np.polyfit(rows.year, rows.rent, 1)[0]
        for _, rows in pre_period.groupby("treated")
    ]
    slope_diff = fit_interaction(
        pre_period.rent, pre_period.treated, pre_period.year - 2010
    )
    assert_rows(
        robustness.pre_trend_test(spark, odd_dir),
        [(len(pre_period), *slopes, *slope_diff)],
    )


def test_counterfactual_path(spark, odd_dir, two_bedrooms):
    means = two_bedrooms.pivot_table("rent", "year", "treated").dropna()
    baseline_gap = (means[1] - means[0])[means.index < 2018].mean()
    expected = []
    for year, control, treated in means.itertuples():
        projected = (
            (control + baseline_gap, treated - control - baseline_gap)
            if year >= 2018
            else (None, None)
        )
        expected.append((year, treated, control, *projected))
    assert_rows(policy.did_counterfactual_path(spark, odd_dir), expected)


def test_parallel_trends(spark, odd_dir, two_bedrooms):
    groups = two_bedrooms.groupby(["year", "treated"])
    expected = [
        (*key, len(rows), rows.geo_id.nunique(), rows.rent.mean())
        for key, rows in groups
    ]
    assert_rows(policy.parallel_trends(spark, odd_dir), expected)


def test_design_crosstab(spark, odd_dir, whole_panel):
    flags = {
        "pre": whole_panel.post == 0,
        "post": whole_panel.post == 1,
        "without_rate": whole_panel.rate.isna(),
        "complete": whole_panel.rate.notna() & np.isfinite(whole_panel.rent),
    }
    expected = pd.DataFrame(flags).groupby(whole_panel.treated).sum()
    assert_rows(policy.design_crosstab(spark, odd_dir), expected.itertuples())


def test_vacancy_effect(spark, odd_dir, tables):
    city_keys = ["city_name", "province_code"]
    reports = tables["monthly_rents"].dropna(subset="obs_year")
    rows = (
        reports.merge(tables["cities"][city_keys])
        .query("property_type == '2-Bedroom' and 1 <= obs_month <= 12")
        .query("province_code in ('BC', 'ON')")
        .sort_values(["reported_at", "obs_id"])
        .drop_duplicates([*city_keys, "obs_year", "obs_month"], keep="last")
        .query("0 <= vacancy_rate <= 100")
    )
    treated = 1 * (rows.province_code == "BC")
    post = 1 * (rows.obs_year >= 2018)
    means = rows.vacancy_rate.groupby([treated, post]).mean()
    effect = fit_interaction(rows.vacancy_rate, treated, post)
    assert_rows(
        robustness.vacancy_did(spark, odd_dir), [(len(rows), *means, *effect[:2])]
    )
