"""Difference-in-differences jobs that estimate the policy's effect on rents in treated cities.

The regressions return null statistics when a model is rank-deficient or fits exactly, since the
effect or its uncertainty is then not identified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.periods import within_years
from rentscope.operators import did, residuals
from rentscope.operators.joins import broadcast_if_small, lookup_join
from rentscope.operators.ordering import sort_into_partitions
from rentscope.operators.regression import coefficient_table, fit_ols, fit_statistics
from rentscope.plans.panel import CONTROLLED, EFFECT_TERM, MODELS, RentPanel
from rentscope.runtime import materialize, run_concurrently
from rentscope.sources.store import TableStore
from rentscope.sources.tables import read_table
from rentscope.study import CITY_KEY, FOCUS_UNIT, POLICY_YEAR

__all__ = [
    "policy_effect_study",
    "policy_panel",
    "design_crosstab",
    "pre_post_change",
    "naive_did",
    "parallel_trends",
    "did_counterfactual_path",
    "did_baseline",
    "did_rate_controlled",
    "did_fit_statistics",
    "did_residual_normality",
    "did_residual_autocorrelation",
]

EFFECT_COLUMNS = ("estimate", "std_error", "p_value", "ci_low", "ci_high")


def _cell_sizes(panel_with_rate: DataFrame) -> DataFrame:
    sizes = did.cell_sizes(panel_with_rate.filter("treated IN (0, 1)"), "rent", "rate")
    return sizes.withColumnRenamed("treated", "treatment_group")


def _compute_city_changes(rents: DataFrame, policy_year: int) -> DataFrame:
    city_keys = ["geo_id", "city_name", "treated"]
    years = [policy_year - 1, policy_year + 1]
    yearly_means = did.pivot_yearly_means(rents, "rent", city_keys, years, "rent_")
    return did.with_change(yearly_means, *(f"rent_{year}" for year in years))


def _naive_effect(changes: DataFrame) -> DataFrame:
    renames = {"treated_count": "treated_cities", "control_count": "control_cities"}
    return did.naive_effect(changes).withColumnsRenamed(renames)


def _group_trends(rents: DataFrame) -> DataFrame:
    return rents.groupBy("year", "treatment_group").agg(
        F.count("*").alias("n"),
        F.count_distinct("geo_id").alias("city_count"),
        F.avg("rent").alias("mean_rent"),
    )


def _coefficients(fits: DataFrame) -> DataFrame:
    return coefficient_table(fits).select(
        "model",
        "term",
        "n",
        "estimate",
        "std_error",
        "t_value",
        "p_value",
        "ci_low",
        "ci_high",
    )


def _goodness_of_fit(fits: DataFrame) -> DataFrame:
    return fit_statistics(fits).select(
        "model",
        "n",
        "df_resid",
        "r_squared",
        "adj_r_squared",
        "f_value",
        "f_p_value",
        "log_likelihood",
        "aic",
        "bic",
    )


def run_study(source: RentPanel, store: TableStore) -> DataFrame:
    """Write the ``policy_effect_study`` tables for any panel and return both effect estimates."""
    source_count, _ = run_concurrently(
        source.spark,
        source.extract().count,
        lambda: store.write("panel", source.with_rate(source.rows())),
    )
    panel = store.read("panel")
    observed = panel.filter("rent IS NOT NULL AND treated IN (0, 1)")
    focus_rents = observed.filter(F.col("unit_type") == FOCUS_UNIT)
    changes = _compute_city_changes(focus_rents, source.policy_year)
    fits = materialize(fit_ols(observed, "rent", MODELS))
    store.replace_all(
        {
            "cell_sizes": _cell_sizes(panel),
            "city_changes": changes.withColumnRenamed("treated", "treatment_group"),
            "naive_effect": _naive_effect(changes),
            "group_trends": _group_trends(focus_rents),
            "coefficients": _coefficients(fits),
            "fit_statistics": _goodness_of_fit(fits),
        }
    )
    effects = store.read("coefficients").filter(F.col("term") == EFFECT_TERM)
    return effects.select(
        "model", "n", (source_count - F.col("n")).alias("excluded"), *EFFECT_COLUMNS
    )


def policy_effect_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy_year: int = POLICY_YEAR,
) -> DataFrame:
    """Run the whole study and return the policy effect with and without the rate control.

    Writes the tables ``panel``, ``cell_sizes``, ``city_changes``, ``naive_effect``,
    ``group_trends``, ``coefficients`` and ``fit_statistics``. The panel is built once, and all the
    others are computed from the stored copy. ``excluded`` counts the distinct rows of the extract
    that the regressions could not use.
    """
    return run_study(
        RentPanel(spark, data_dir, policy_year), TableStore(spark, output_dir)
    )


def policy_panel(
    spark: SparkSession, data_dir: str, policy_year: int = POLICY_YEAR
) -> DataFrame:
    """Build the panel by city, unit type and year, with indicators and the annual policy rate."""
    panel = RentPanel(spark, data_dir, policy_year)
    unit_types = read_table(spark, data_dir, "unit_types").select(
        "unit_id", "type_name"
    )
    enriched = lookup_join(panel.rows(), broadcast_if_small(unit_types), ["unit_id"])
    return panel.with_rate(enriched).selectExpr(
        *CITY_KEY,
        "treatment_group",
        "type_name AS unit_type",
        "year",
        f"post AS post_{policy_year}",
        "rent AS avg_rent_cad",
        "rate AS avg_policy_rate",
    )


def design_crosstab(
    spark: SparkSession, data_dir: str, policy_year: int = POLICY_YEAR
) -> DataFrame:
    """Count the panel's rows by group and period, and how many the regressions can use."""
    panel = RentPanel(spark, data_dir, policy_year)
    return _cell_sizes(panel.with_rate(panel.rows()))


def _load_city_changes(
    spark: SparkSession, data_dir: str, policy_year: int
) -> DataFrame:
    year_filter = within_years("reference_period", policy_year - 1, policy_year + 1)
    return _compute_city_changes(
        RentPanel(spark, data_dir).of_size(FOCUS_UNIT, year_filter), policy_year
    )


def pre_post_change(
    spark: SparkSession, data_dir: str, policy_year: int = POLICY_YEAR
) -> DataFrame:
    """Compare each city's two-bedroom rent one year before and one year after the policy."""
    changes = _load_city_changes(spark, data_dir, policy_year)
    return changes.withColumnRenamed("treated", "treatment_group")


def naive_did(
    spark: SparkSession, data_dir: str, policy_year: int = POLICY_YEAR
) -> DataFrame:
    """Estimate the naive effect: mean percent change in treated cities minus that in controls."""
    return _naive_effect(_load_city_changes(spark, data_dir, policy_year))


def parallel_trends(
    spark: SparkSession, data_dir: str, unit_type: str = FOCUS_UNIT
) -> DataFrame:
    """Compute both groups' annual mean rents, to check for parallel pre-policy trends."""
    return _group_trends(RentPanel(spark, data_dir).of_size(unit_type))


def did_counterfactual_path(
    spark: SparkSession,
    data_dir: str,
    policy_year: int = POLICY_YEAR,
    unit_type: str = FOCUS_UNIT,
) -> DataFrame:
    """Compare each year's treated rents with the counterfactual implied by the control trend."""
    rents = RentPanel(spark, data_dir, policy_year).of_size(unit_type)
    return did.counterfactual_path(rents, "rent")


def _fit_single_model(
    spark: SparkSession, data_dir: str, policy_year: int, model: str
) -> DataFrame:
    sample = RentPanel(spark, data_dir, policy_year).sample()
    return _coefficients(fit_ols(sample, "rent", {model: MODELS[model]})).drop("model")


def did_baseline(
    spark: SparkSession, data_dir: str, policy_year: int = POLICY_YEAR
) -> DataFrame:
    """Return coefficients for rent on group, period and their interaction (the policy effect)."""
    return _fit_single_model(spark, data_dir, policy_year, "baseline")


def did_rate_controlled(
    spark: SparkSession, data_dir: str, policy_year: int = POLICY_YEAR
) -> DataFrame:
    """Return coefficients for the policy regression, controlling for the interest rate."""
    return _fit_single_model(spark, data_dir, policy_year, "controlled")


def did_fit_statistics(
    spark: SparkSession, data_dir: str, policy_year: int = POLICY_YEAR
) -> DataFrame:
    """Compare the fit of both policy regressions by R squared, F test, likelihood, AIC and BIC."""
    sample = RentPanel(spark, data_dir, policy_year).sample()
    return _goodness_of_fit(fit_ols(sample, "rent", MODELS))


def did_residual_normality(
    spark: SparkSession, data_dir: str, policy_year: int = POLICY_YEAR
) -> DataFrame:
    """Test the residuals of both policy regressions for normality."""
    sample = RentPanel(spark, data_dir, policy_year).sample()
    sample = materialize(sample.select("rent", *CONTROLLED))
    return residuals.normality_tests(
        sample, "rent", fit_ols(sample, "rent", MODELS).collect()
    )


def did_residual_autocorrelation(
    spark: SparkSession, data_dir: str, policy_year: int = POLICY_YEAR
) -> DataFrame:
    """Measure residual autocorrelation and numerical conditioning for both regressions.

    Residuals are ordered by city, unit type and date. A Durbin-Watson statistic far below 2 means
    that the classical standard errors are too small.
    """
    sort_keys = ["city_name", "geo_id", "unit_type", "reference_period", "rent"]
    sample = (
        RentPanel(spark, data_dir, policy_year).sample().select(*sort_keys, *CONTROLLED)
    )
    ordered = sort_into_partitions(sample, sort_keys)
    return residuals.serial_correlation(
        ordered, "rent", fit_ols(ordered, "rent", MODELS).collect()
    )
