"""Robustness checks of the policy effect with alternative samples, models and error assumptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import study
from rentscope.operators import did
from rentscope.operators.bootstrap import bootstrap_interval, bootstrap_replicates
from rentscope.operators.fixed_effects import fit_two_way
from rentscope.operators.m_estimation import fit_huber
from rentscope.operators.regression import coefficient_table, fit_ols
from rentscope.operators.residuals import clustered_coefficients
from rentscope.plans.panel import CONTROLLED, EFFECT_TERM, RentPanel
from rentscope.plans.policy import EFFECT_COLUMNS
from rentscope.runtime import materialize, create_literal_df
from rentscope.sources.tables import read_table
from rentscope.study import FOCUS_UNIT, POLICY_YEAR
from rentscope.warehouse.monthly import get_latest_reports

__all__ = [
    "did_by_unit_type",
    "did_per_treated_city",
    "did_placebo_years",
    "did_event_study",
    "pre_trend_test",
    "did_city_fixed_effects",
    "did_two_way_fixed_effects",
    "did_clustered_errors",
    "did_city_bootstrap",
    "did_robust_fit",
    "vacancy_did",
]

_TEST_COLUMNS = ("estimate", "std_error", "p_value")


def did_by_unit_type(
    spark: SparkSession, data_dir: str, policy_year: int = POLICY_YEAR
) -> DataFrame:
    """Estimate the policy effect separately for each unit type."""
    sample = RentPanel(spark, data_dir, policy_year).sample()
    effects = did.difference_in_differences(sample, "rent", ["unit_type"])
    return effects.select("unit_type", "n", *EFFECT_COLUMNS)


def did_per_treated_city(
    spark: SparkSession, data_dir: str, policy_year: int = POLICY_YEAR
) -> DataFrame:
    """Estimate the effect separately for each treated city, against the pooled control cities."""
    sample = RentPanel(spark, data_dir, policy_year).sample()
    return did.effect_per_treated(sample, "rent", "geo_id").select(
        "geo_id", "n", *_TEST_COLUMNS
    )


def did_placebo_years(
    spark: SparkSession, data_dir: str, policy_year: int = POLICY_YEAR
) -> DataFrame:
    """Repeat the estimate with placebo years before the policy, where no effect is expected."""
    panel = RentPanel(spark, data_dir, policy_year)
    placebos = did.placebo_effects(panel.sample(panel.before_policy), "rent")
    return placebos.select("placebo_year", "n", *_TEST_COLUMNS)


def did_event_study(
    spark: SparkSession,
    data_dir: str,
    policy_year: int = POLICY_YEAR,
    unit_type: str = FOCUS_UNIT,
) -> DataFrame:
    """Estimate each year's treated-control gap, relative to the last pre-policy year.

    Pre-policy estimates should be near zero; later ones show how the effect develops over time.
    """
    rents = RentPanel(spark, data_dir, policy_year).of_size(unit_type)
    effects = did.yearly_effects(rents, "rent", base_year=policy_year - 1)
    years_since_policy = (F.col("year") - policy_year).alias("years_since_policy")
    return effects.select("year", years_since_policy, "n", *EFFECT_COLUMNS)


def pre_trend_test(
    spark: SparkSession,
    data_dir: str,
    policy_year: int = POLICY_YEAR,
    unit_type: str = FOCUS_UNIT,
) -> DataFrame:
    """Test for parallel trends by comparing the pre-policy slopes of treated and control rents."""
    panel = RentPanel(spark, data_dir, policy_year)
    rents = panel.of_size(unit_type, panel.before_policy).selectExpr(
        "rent",
        "treated",
        f"year - {policy_year} AS trend",
        "treated * trend AS treated_trend",
    )
    fit = fit_ols(rents, "rent", {"trends": ["trend", "treated", "treated_trend"]})
    slopes = fit.withColumn(
        "control_slope", F.map_from_arrays("terms", "estimates")["trend"]
    )
    return (
        coefficient_table(slopes)
        .filter("term = 'treated_trend'")
        .selectExpr(
            "n",
            "control_slope",
            "control_slope + estimate AS treated_slope",
            "estimate AS slope_gap",
            "std_error",
            "p_value",
        )
    )


def did_city_fixed_effects(
    spark: SparkSession, data_dir: str, policy_year: int = POLICY_YEAR
) -> DataFrame:
    """Estimate the effect with city fixed effects, to control for changes in sample composition."""
    sample = RentPanel(spark, data_dir, policy_year).sample()
    fit = fit_ols(
        sample, "rent", {"within": ["post", EFFECT_TERM, "rate"]}, absorb=["geo_id"]
    )
    coefficients = coefficient_table(fit).withColumnRenamed("intercepts", "city_count")
    return coefficients.select("term", "n", "city_count", *_TEST_COLUMNS)


def did_two_way_fixed_effects(
    spark: SparkSession, data_dir: str, policy_year: int = POLICY_YEAR
) -> DataFrame:
    """Estimate the effect with series and year fixed effects, allowing for an unbalanced panel."""
    rents = RentPanel(spark, data_dir, policy_year).observed()
    fit = fit_two_way(rents, ["geo_id", "unit_id"], "year", EFFECT_TERM, "rent")
    schema = "n bigint, series_count bigint, year_count bigint, estimate double"
    return create_literal_df(spark, [fit], schema)


def did_clustered_errors(
    spark: SparkSession, data_dir: str, policy_year: int = POLICY_YEAR
) -> DataFrame:
    """Fit the rate-controlled regression with standard errors clustered by city."""
    sample = RentPanel(spark, data_dir, policy_year).sample()
    sample = materialize(sample.select("geo_id", "rent", *CONTROLLED))
    (fit,) = fit_ols(sample, "rent", {"controlled": CONTROLLED}).collect()
    coefficients = clustered_coefficients(sample, "rent", fit, "geo_id")
    return coefficients.select("term", "n", "clusters", *_TEST_COLUMNS)


def did_city_bootstrap(
    spark: SparkSession,
    data_dir: str,
    policy_year: int = POLICY_YEAR,
    replicates: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap the effect's confidence interval by resampling whole cities within each group."""
    sample = RentPanel(spark, data_dir, policy_year).sample()
    interval = bootstrap_interval(
        bootstrap_replicates(sample, "rent", "geo_id", replicates, seed)
    )
    return interval.withColumnRenamed("clusters", "city_count")


def did_robust_fit(
    spark: SparkSession, data_dir: str, policy_year: int = POLICY_YEAR
) -> DataFrame:
    """Refit the rate-controlled regression with Huber loss to limit the influence of outliers."""
    fit = fit_huber(
        RentPanel(spark, data_dir, policy_year).sample(), "rent", CONTROLLED
    )
    rows = [
        (term, fit.n, fit.threshold, estimate)
        for term, estimate in fit.estimates.items()
    ]
    return create_literal_df(
        spark, rows, "term string, n bigint, threshold double, estimate double"
    )


def vacancy_did(
    spark: SparkSession,
    data_dir: str,
    policy_year: int = POLICY_YEAR,
    unit_type: str = FOCUS_UNIT,
) -> DataFrame:
    """Estimate the policy effect on vacancy by comparing the treated and control provinces."""
    province = F.col("province_code")
    reports = read_table(spark, data_dir, "monthly_rents").filter(
        province.isin(study.TREATED_PROVINCE, study.CONTROL_PROVINCE)
    )
    flags = {
        "treated": (province == study.TREATED_PROVINCE).cast("int"),
        "post": did.post_flag("obs_year", policy_year),
    }
    panel = (
        get_latest_reports(
            reports, read_table(spark, data_dir, "cities"), unit_type, "vacancy_rate"
        )
        .filter("vacancy_rate BETWEEN 0 AND 100")
        .withColumns(flags)
    )
    cell_means = (f"{cell}.mean AS {cell}" for cell in did.CELLS)
    effect = did.difference_in_differences(panel, "vacancy_rate")
    return effect.selectExpr("n", *cell_means, "estimate", "std_error")
