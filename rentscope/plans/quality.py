"""Data quality jobs that profile the raw rent tables before loading."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import study
from rentscope.functions.numeric import is_finite
from rentscope.functions.periods import MONTH_RANGE, within_years
from rentscope.operators.joins import broadcast_if_small, flag_matches, cross_join_codes
from rentscope.operators.profiling import describe_columns, value_counts
from rentscope.operators.screening import replace_nan_with_null
from rentscope.sources.tables import read_table
from rentscope.study import CITY_KEY

__all__ = [
    "monthly_data_overview",
    "annual_data_overview",
    "monthly_coverage_summary",
    "annual_value_counts",
    "annual_extract_preview",
    "series_completeness",
    "key_lookup_audit",
    "unmatched_city_keys",
]


def monthly_data_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the monthly reports: types, missing values, duplicate rows and numeric summaries."""
    numeric_columns = [
        "population",
        "latitude",
        "longitude",
        "obs_year",
        "obs_month",
        "avg_rent_cad",
        "vacancy_rate",
    ]
    return describe_columns(
        read_table(spark, data_dir, "monthly_rents"), numeric_columns, ["obs_id"]
    )


def annual_data_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the annual extract: types, missing values, duplicate rows and rent distribution."""
    return describe_columns(
        read_table(spark, data_dir, "annual_rents"), ["avg_rent_cad"]
    )


def monthly_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the coverage of the raw monthly reports: rows, cities, unit types and years."""
    # Spark expands each input row once per distinct count, so pre-aggregate first.
    pre_aggregated = (
        read_table(spark, data_dir, "monthly_rents")
        .groupBy(*CITY_KEY, "property_type")
        .agg(
            F.count("*").alias("row_count"),
            F.min("obs_year").alias("first_year"),
            F.max("obs_year").alias("last_year"),
        )
    )
    return pre_aggregated.selectExpr(
        "coalesce(sum(row_count), 0) AS row_count",
        "count(DISTINCT city_name) AS city_names",
        "count(DISTINCT province_code) AS province_codes",
        "count(DISTINCT property_type) AS property_types",
        "count(DISTINCT city_name, province_code) AS city_keys",
        "min(first_year) AS first_year",
        "max(last_year) AS last_year",
    )


def annual_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the periods, quality codes and city names in the annual extract."""
    extract = read_table(spark, data_dir, "annual_rents")
    return value_counts(extract, ["reference_period", "symbol_code", "city_name"])


def annual_extract_preview(
    spark: SparkSession, data_dir: str, rows: int = 10
) -> DataFrame:
    """Return the annual extract's first rows by city, unit type (smallest first) and period."""
    columns = ["city_name", "unit_type", "reference_period", "geo_id", "avg_rent_cad"]
    extract = replace_nan_with_null(
        read_table(spark, data_dir, "annual_rents").select(columns)
    )
    type_order = F.nullifzero(
        F.array_position(F.lit(list(study.UNIT_ORDER)), F.col("unit_type"))
    )
    sort_keys = [
        "city_name",
        type_order,
        "unit_type",
        "reference_period",
        "geo_id",
        "avg_rent_cad",
    ]
    preview = extract.orderBy(*map(F.asc_nulls_last, sort_keys)).limit(rows)
    # orderBy followed by limit yields one sorted partition, so the IDs are consecutive.
    return preview.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("position"), *columns
    )


def series_completeness(
    spark: SparkSession,
    data_dir: str,
    first_year: int = study.EXTRACT_YEARS[0],
    last_year: int = study.EXTRACT_YEARS[1],
) -> DataFrame:
    """Report the annual extract's coverage and missing years for every city and unit type."""
    if last_year < first_year:
        raise ValueError("the plan must span at least one year")
    year = F.year("reference_period")
    observed_series = (
        read_table(spark, data_dir, "annual_rents")
        .filter(within_years("reference_period", first_year, last_year))
        .groupBy("geo_id", "unit_id")
        .agg(
            F.collect_set(year).alias("present"),
            F.collect_set(F.when(is_finite("avg_rent_cad"), year)).alias("with_rent"),
        )
    )
    expected_series = cross_join_codes(
        read_table(spark, data_dir, "cities").select("geo_id"),
        read_table(spark, data_dir, "unit_types").select("unit_id"),
    )
    present, with_rent = (
        F.coalesce(column, F.array()) for column in ("present", "with_rent")
    )
    missing_years = F.array_except(
        F.sequence(F.lit(first_year), F.lit(last_year)), present
    )
    return expected_series.join(observed_series, ["geo_id", "unit_id"], "left").select(
        "geo_id",
        "unit_id",
        F.size(present).alias("years_present"),
        F.size(with_rent).alias("years_with_rent"),
        F.array_join(missing_years.cast("array<string>"), ",").alias("missing_years"),
    )


def key_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched monthly reports for the city, month and unit type lookups."""
    in_calendar = F.col("obs_year").between(*study.MONTHLY_YEARS) & F.col(
        "obs_month"
    ).between(*MONTH_RANGE)
    # Pre-aggregate by the join keys so that each combination is looked up only once.
    key_counts = (
        read_table(spark, data_dir, "monthly_rents")
        .withColumn("found_time", in_calendar.eqNullSafe(True))
        .groupBy(*CITY_KEY, F.col("property_type").alias("type_name"), "found_time")
        .agg(F.count("*").alias("reports"))
    )
    cities, unit_types = (
        read_table(spark, data_dir, name) for name in ("cities", "unit_types")
    )
    flagged = flag_matches(key_counts, cities, CITY_KEY, "found_city")
    flagged = flag_matches(
        flagged, broadcast_if_small(unit_types), ["type_name"], "found_property_type"
    )

    def count_reports(condition: str) -> Column:
        return F.expr(f"coalesce(sum(reports) FILTER (WHERE {condition}), 0)")

    lookups = ("city", "time", "property_type")
    step_summaries = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(name).alias("lookup"),
            count_reports("true").alias("row_count"),
            count_reports(f"found_{name}").alias("matched"),
            count_reports(f"NOT found_{name}").alias("unmatched"),
            count_reports(
                " OR ".join(f"NOT found_{lookup}" for lookup in lookups[:step])
            ).alias("unmatched_so_far"),
        )
        for step, name in enumerate(lookups, 1)
    ]
    return flagged.agg(F.array(*step_summaries).alias("steps")).select(
        F.inline("steps")
    )


def unmatched_city_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the city keys in either rent table that have no match in the ``cities`` table."""
    monthly, annual = (
        read_table(spark, data_dir, name).select(
            F.lit(name).alias("source_table"), *CITY_KEY
        )
        for name in ("monthly_rents", "annual_rents")
    )
    key_counts = (
        monthly.union(annual)
        .groupBy(monthly.columns)
        .agg(F.count("*").alias("row_count"))
    )
    unmatched = key_counts.join(
        read_table(spark, data_dir, "cities"), list(CITY_KEY), "left_anti"
    )
    return unmatched.select(key_counts.columns)
