"""Counterfactual and forecasting jobs: matched controls, synthetic control and rent forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import study
from rentscope.functions.numeric import is_finite
from rentscope.functions.periods import before_year, within_years
from rentscope.operators.did import pivot_yearly_means
from rentscope.operators.forecast import forecast_next_year
from rentscope.operators.gaps import compute_growth_index, interpolate_missing_years
from rentscope.operators.joins import lookup_join
from rentscope.operators.neighbours import NeighbourSearch
from rentscope.operators.synthetic import donor_weights
from rentscope.plans.panel import RentPanel
from rentscope.runtime import materialize, create_literal_df
from rentscope.sources.store import TableStore
from rentscope.sources.tables import read_table

__all__ = ["matched_control_cities", "synthetic_control", "rent_forecast"]

# Length of the pre-policy window over which ``matched_control_cities`` compares cities.
PRE_POLICY_YEARS = 9


def _load_city_profiles(
    spark: SparkSession, data_dir: str, years: Sequence[int]
) -> DataFrame:
    """Return one row per study city with its yearly mean two-bedroom rents as ``rent_<year>``."""
    year_filter = within_years("reference_period", min(years), max(years))
    rents = RentPanel(spark, data_dir).of_size(study.FOCUS_UNIT, year_filter)
    return materialize(
        pivot_yearly_means(rents, "rent", ["geo_id", "treated"], years, "rent_")
    )


def matched_control_cities(
    spark: SparkSession,
    data_dir: str,
    policy_year: int = study.POLICY_YEAR,
    matches: int = 4,
) -> DataFrame:
    """Match each treated city to its nearest control cities by pre-policy rent.

    Cities are compared on the first, middle and last year of the pre-policy window; those missing
    any of the three are dropped. The search is exact, and controls are matched with replacement.
    """
    start = policy_year - PRE_POLICY_YEARS
    end = policy_year - 1
    years = start, (start + end) // 2, end
    profiles = _load_city_profiles(spark, data_dir, years).dropna()
    controls = profiles.filter("treated = 0").withColumnRenamed(
        "geo_id", "control_geo_id"
    )
    treated = profiles.filter("treated = 1").withColumnRenamed(
        "geo_id", "treated_geo_id"
    )
    search = NeighbourSearch(
        controls, "control_geo_id", [f"rent_{y}" for y in years], matches
    )
    nearest = search.nearest(treated, "treated_geo_id")
    return nearest.select("treated_geo_id", "match_rank", "control_geo_id", "distance")


def _fit_city_weights(
    treated: DataFrame, donors: DataFrame, pre_years: Sequence[int], penalty: float
) -> DataFrame:
    """Fit donor weights for each treated city that has a rent in any of ``pre_years``."""
    if not pre_years:
        return create_literal_df(
            treated.sparkSession, [], "geo_id bigint, donor bigint, weight double"
        )
    rent_columns = {
        f"rent_{year}": F.col("path")[i]["rent"] for i, year in enumerate(pre_years)
    }
    targets = pivot_yearly_means(treated, "rent", ["geo_id"], pre_years, "rent_")
    return donor_weights(
        targets, donors.withColumns(rent_columns), "geo_id", list(rent_columns), penalty
    )


def _compute_synthetic_rents(weights: DataFrame, donors: DataFrame) -> DataFrame:
    return (
        lookup_join(weights, donors.withColumnRenamed("geo_id", "donor"), ["donor"])
        .select("geo_id", "weight", F.inline("path"))
        .groupBy("geo_id", "year")
        .agg(F.expr("sum(weight * rent) AS synthetic_rent"))
    )


def _summarize_donor_weights(weights: DataFrame) -> DataFrame:
    return weights.groupBy("geo_id").agg(
        F.count("*").alias("donors"),
        F.max_by("donor", F.struct("weight", "donor")).alias("main_donor_geo_id"),
        F.max("weight").alias("main_donor_weight"),
    )


def _summarize_gaps(rent_paths: DataFrame, policy_year: int) -> DataFrame:
    pre_filter = f"FILTER (WHERE year < {policy_year})"
    post_filter = f"FILTER (WHERE year >= {policy_year} AND gap IS NOT NULL)"
    return (
        rent_paths.withColumn("gap", F.col("rent") - F.col("synthetic_rent"))
        .groupBy("geo_id")
        .agg(
            F.expr(f"count(gap) {pre_filter} AS pre_years"),
            F.expr(f"sqrt(avg(gap * gap) {pre_filter}) AS pre_rmse"),
            F.expr(f"count(gap) {post_filter} AS post_years"),
            F.expr(f"avg(rent) {post_filter} AS actual_rent"),
            F.expr(f"avg(synthetic_rent) {post_filter} AS synthetic_rent"),
            F.expr(f"avg(gap) {post_filter} AS gap"),
        )
    )


def synthetic_control(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy_year: int = study.POLICY_YEAR,
    unit_type: str = study.FOCUS_UNIT,
    penalty: float = 0.1,
) -> DataFrame:
    """Build a synthetic control for each treated city and measure the post-policy rent gap.

    Donor weights are fitted to the city's ``unit_type`` rent in every pre-policy year observed for
    both the city and at least one control. Every control with a pre-policy rent is a donor. A
    donor's missing years are imputed from its nearest rents using the controls' growth index.

    Writes the weights to ``donor_weights`` and the actual and synthetic rents of all years to
    ``rent_paths``. Returns every treated city with its main donor, the yearly pre-policy fit error
    (``pre_rmse``) and the mean post-policy ``gap``. A gap no larger than ``pre_rmse`` is weak
    evidence of an effect. If ``gap`` is null, ``reason`` explains why.
    """
    rents = RentPanel(spark, data_dir).of_size(unit_type)
    yearly_rents = materialize(
        rents.groupBy("geo_id", "treated", "year").agg(F.avg("rent").alias("rent"))
    )
    controls, treated = (
        yearly_rents.filter(f"treated = {group}").drop("treated") for group in (0, 1)
    )
    growth_index = compute_growth_index(controls, "geo_id", "rent")
    pre_years = [year for year in growth_index if year < policy_year]
    donors = interpolate_missing_years(controls, "geo_id", "rent", growth_index)
    donors = materialize(donors.filter(F.col("first_year") < policy_year))
    weights = _fit_city_weights(treated, donors, pre_years, penalty)
    rent_paths = _compute_synthetic_rents(weights, donors).join(
        treated, ["geo_id", "year"], "full"
    )
    store = TableStore(spark, output_dir)
    store.replace_all({"donor_weights": weights, "rent_paths": rent_paths})

    reason = (
        F.when(F.lit(not pre_years), "no_donors")
        .when(F.isnull("donors"), "no_comparable_rent_before_policy")
        .when(F.isnull("gap"), "no_comparable_rent_after_policy")
    )
    return (
        read_table(spark, data_dir, "cities")
        .filter("treatment_group = 1")
        .select("geo_id")
        .join(_summarize_donor_weights(store.read("donor_weights")), "geo_id", "left")
        .join(_summarize_gaps(store.read("rent_paths"), policy_year), "geo_id", "left")
        .withColumn("reason", reason)
    )


def rent_forecast(
    spark: SparkSession, data_dir: str, last_year: int = study.REPORT_YEAR
) -> DataFrame:
    """Forecast each series' rent for the year after ``last_year``, with the actual rent if known.

    The model only uses data up to ``last_year``, so the comparison is out of sample.
    """
    series_keys = ["geo_id", "unit_id"]
    yearly_rents = (
        read_table(spark, data_dir, "annual_rents")
        .filter(is_finite("avg_rent_cad") & (F.col("avg_rent_cad") > 0))
        .filter(before_year("reference_period", last_year + 2))
        .distinct()
        .groupBy(*series_keys, F.year("reference_period").alias("year"))
        .agg(F.avg("avg_rent_cad").alias("rent"))
    )
    forecasts = forecast_next_year(yearly_rents, series_keys, "rent", last_year)
    return forecasts.toDF(*series_keys, "last_rent", "actual_rent", "predicted_rent")
