"""Staging jobs that expose each transformation from the raw rent tables to the star schema."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import study
from rentscope.functions.numeric import finite_or_null
from rentscope.functions.periods import is_calendar_month
from rentscope.operators.joins import lookup_join
from rentscope.operators.screening import replace_nan_with_null
from rentscope.operators.versions import top_per_key
from rentscope.sources.tables import read_table
from rentscope.study import CITY_KEY
from rentscope.warehouse.directories import CITY_ATTRIBUTES, city_directory
from rentscope.warehouse.star import time_dimension_of
from rentscope.warehouse.yearly import YEARLY_MONTH

__all__ = [
    "latest_series_periods",
    "enrich_city_attributes",
    "city_dimension",
    "time_dimension",
    "stacked_rent_sources",
]

log = logging.getLogger(__name__)


def latest_series_periods(
    spark: SparkSession, data_dir: str, periods: int = study.RETAINED_PERIODS
) -> DataFrame:
    """Return the latest periods of each annual rent series, with the maximum rent per period."""
    series_keys = ["geo_id", "unit_id"]
    max_rents = (
        read_table(spark, data_dir, "annual_rents")
        .filter("reference_period IS NOT NULL")
        .groupBy(*series_keys, "reference_period")
        .agg(F.max(finite_or_null("avg_rent_cad")).alias("avg_rent_cad"))
    )
    return top_per_key(
        max_rents, series_keys, [F.desc("reference_period")], periods, "recency"
    ).select(
        *series_keys,
        "reference_period",
        "recency",
        F.year("reference_period").alias("year"),
        F.lit(YEARLY_MONTH).alias("month"),
        "avg_rent_cad",
    )


def enrich_city_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join population, coordinates and treatment flag to the annual extract on the city key.

    All rows are kept. ``match_status`` is ``both`` for matched rows and ``left_only`` for unmatched
    ones; the row count of each status is logged.
    """
    extract = read_table(spark, data_dir, "annual_rents")
    cities = city_directory(read_table(spark, data_dir, "cities"), *CITY_ATTRIBUTES)
    attributes = cities.drop("geo_id").withColumn("match_status", F.lit("both"))

    def enrich(df: DataFrame) -> DataFrame:
        return lookup_join(df, attributes, CITY_KEY, "left").fillna(
            {"match_status": "left_only"}
        )

    counts = (
        enrich(extract.groupBy(*CITY_KEY).count()).groupBy("match_status").sum("count")
    )
    log.info(
        "rows by match status: %s",
        {"both": 0, "left_only": 0, **dict(counts.collect())},
    )
    return replace_nan_with_null(enrich(extract.drop("unit_id", "symbol_code")))


def city_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct combinations of city attributes in the monthly reports.

    A city with ``variants`` greater than one violates the dimension's unique key.
    """
    city_variants = (
        replace_nan_with_null(read_table(spark, data_dir, "monthly_rents"))
        .groupBy(
            "city_name",
            "province",
            "province_code",
            "population",
            "latitude",
            "longitude",
        )
        .agg(F.count("*").alias("source_rows"))
    )
    # Using ``source_rows`` keeps the aggregate the same on both join sides, so they share one scan.
    variant_counts = city_variants.groupBy(*CITY_KEY).agg(
        F.expr("count_if(source_rows > 0) AS variants")
    )
    return lookup_join(city_variants, variant_counts, CITY_KEY, match_nulls=True)


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension, with ID, quarter and label, from the months in the reports."""
    reports = read_table(spark, data_dir, "monthly_rents")
    valid_reports = reports.filter(is_calendar_month("obs_year", "obs_month"))
    return time_dimension_of(
        valid_reports.selectExpr("obs_year AS year", "obs_month AS month")
    )


def stacked_rent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all monthly and annual rent rows into one schema, with their source in ``batch``."""
    monthly = read_table(spark, data_dir, "monthly_rents").selectExpr(
        "'monthly' AS batch",
        *CITY_KEY,
        "property_type AS unit_type",
        "obs_year AS year",
        "obs_month AS month",
        "avg_rent_cad",
        "vacancy_rate",
    )
    annual = read_table(spark, data_dir, "annual_rents").selectExpr(
        "'annual' AS batch",
        *CITY_KEY,
        "unit_type",
        "year(reference_period) AS year",
        f"{YEARLY_MONTH} AS month",
        "avg_rent_cad",
    )
    return replace_nan_with_null(monthly.unionByName(annual, allowMissingColumns=True))
