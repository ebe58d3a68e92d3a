"""Validation, key resolution and deduplication of monthly reports for the warehouse load."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.numeric import overflows, to_decimal
from rentscope.functions.periods import MONTH_RANGE, YEAR_RANGE
from rentscope.operators.joins import broadcast_if_small, flag_matches, lookup_join
from rentscope.operators.screening import (
    ValidationResult,
    screen,
    replace_nan_with_null,
)
from rentscope.operators.versions import get_latest_records
from rentscope.sources.tables import REPORT_ORDER
from rentscope.study import CITY_KEY
from rentscope.warehouse.directories import city_directory, unit_directory
from rentscope.warehouse.schema import DEGREES, DIM_CITY, FACT_RENT, MONEY, PERCENT

MONTH_KEY = ("obs_year", "obs_month")
FACT_KEY = (*CITY_KEY, *MONTH_KEY, "property_type")
FACT_IDS = ("geo_id", "unit_id", *MONTH_KEY)
CITY_DETAILS = ("province", "population", "latitude", "longitude")

KEY_RULES = ("unique_city", "unique_fact")

_TEXT_FIELDS = (
    *(DIM_CITY[name] for name in (*CITY_KEY, "province")),
    FACT_RENT["data_source"],
)


def report_validation_rules() -> dict[str, Column]:
    """Map each star schema constraint to a condition that is true when a report violates it."""
    required_cols = (*FACT_KEY, "province", "data_source")
    return {
        "not_null": reduce(or_, map(F.isnull, required_cols)),
        "length": reduce(
            or_, (F.length(field.name) > field.max_length for field in _TEXT_FIELDS)
        ),
        "month_range": ~F.col("obs_month").between(*MONTH_RANGE),
        "year_range": ~F.col("obs_year").between(*YEAR_RANGE),
        "type_reference": F.isnotnull("property_type") & ~F.col("known_type"),
        "rent_precision": overflows("avg_rent_cad", MONEY),
        "vacancy_precision": overflows("vacancy_rate", PERCENT),
        "position_precision": overflows("latitude", DEGREES)
        | overflows("longitude", DEGREES),
    }


def validate_reports(reports: DataFrame, unit_types: DataFrame) -> ValidationResult:
    """Split reports into accepted and rejected rows using ``report_validation_rules``."""
    type_lookup = broadcast_if_small(
        unit_types.selectExpr("type_name AS property_type")
    )
    flagged = flag_matches(reports, type_lookup, ["property_type"], "known_type")
    return ValidationResult(
        *(df.drop("known_type") for df in screen(flagged, report_validation_rules()))
    )


def find_conflicting_keys(reports: DataFrame) -> DataFrame:
    """Return city keys with inconsistent attributes and fact keys with multiple reports.

    ``rule`` names the violated constraint. Duplicate rows share an ``obs_id`` and do not conflict.
    """
    city_attributes = (
        replace_nan_with_null(reports).select(*CITY_KEY, *CITY_DETAILS).distinct()
    )
    cities = city_attributes.groupBy(*CITY_KEY).agg(F.expr("count(*) > 1 AS conflict"))
    facts = reports.groupBy(*FACT_KEY).agg(
        F.expr("min(obs_id) < max(obs_id) AS conflict")
    )
    city_conflicts, fact_conflicts = (
        keys.dropna()
        .filter("conflict")
        .drop("conflict")
        .withColumn("rule", F.lit(rule))
        for keys, rule in zip((cities, facts), KEY_RULES)
    )
    return fact_conflicts.unionByName(city_conflicts, allowMissingColumns=True)


def rounded_measures() -> dict[str, Column]:
    """Cast rent and vacancy to the fact table types; non-finite values and overflows become null."""
    return {
        "avg_rent_cad": to_decimal("avg_rent_cad", MONEY),
        "vacancy_rate": to_decimal("vacancy_rate", PERCENT),
    }


def get_latest_rents(valid_reports: DataFrame) -> DataFrame:
    """Return the latest valid report per fact key, in the schema ``write_star`` expects."""
    measures = rounded_measures()
    versions = valid_reports.select(
        *FACT_KEY, *measures, "data_source", *CITY_DETAILS, *REPORT_ORDER
    )
    renames = {"obs_year": "year", "obs_month": "month", "property_type": "type_name"}
    return (
        get_latest_records(versions, FACT_KEY, REPORT_ORDER)
        .withColumns(measures)
        .withColumnsRenamed(renames)
    )


def get_latest_cities(rents: DataFrame) -> DataFrame:
    """Return each city's attributes from its latest valid report.

    That report is also the latest for its fact key, so ``get_latest_rents`` always retains it.
    ``treatment_group`` is null because reports have no treatment flag.
    """
    cities = get_latest_records(
        rents.select(*CITY_KEY, *CITY_DETAILS, *REPORT_ORDER), CITY_KEY, REPORT_ORDER
    )
    return cities.drop(*REPORT_ORDER).withColumn(
        "treatment_group", F.lit(None).cast("int")
    )


def resolve_dimension_keys(
    reports: DataFrame, cities: DataFrame, unit_types: DataFrame, **extra_rules: Column
) -> ValidationResult:
    """Look up ``geo_id`` and ``unit_id`` by name, and reject reports without a valid fact key."""
    unit_lookup = unit_directory(unit_types).selectExpr(
        "type_name AS property_type", "unit_id"
    )
    joined = lookup_join(reports, city_directory(cities), CITY_KEY, "left")
    joined = lookup_join(
        joined, broadcast_if_small(unit_lookup), ["property_type"], "left"
    )
    rules = {
        "unknown_city": F.isnull("geo_id"),
        "unknown_type": F.isnull("unit_id"),
        "missing_year": F.isnull("obs_year"),
        "bad_month": F.isnull("obs_month") | ~F.col("obs_month").between(*MONTH_RANGE),
    }
    return screen(joined, rules | extra_rules)


def filter_valid_months(reports: DataFrame) -> DataFrame:
    """Return reports with a non-null year and a valid month."""
    return reports.filter(
        F.isnotnull("obs_year") & F.col("obs_month").between(*MONTH_RANGE)
    )


def get_latest_reports(
    reports: DataFrame, cities: DataFrame, unit_type: str, *measures: str
) -> DataFrame:
    """Return the latest ``unit_type`` report per known city and month, even with null measures."""
    keys = (*CITY_KEY, *MONTH_KEY)
    unit_reports = filter_valid_months(reports).filter(
        F.col("property_type") == unit_type
    )
    latest = get_latest_records(
        unit_reports.select(*keys, *measures, *REPORT_ORDER), keys, REPORT_ORDER
    )
    return lookup_join(latest, cities.select(*CITY_KEY), CITY_KEY, "left_semi")
