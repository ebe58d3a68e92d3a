"""Prepare yearly rents and rates from the feeds or the flat extract for the warehouse load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.numeric import is_finite, overflows, to_decimal
from rentscope.functions.periods import YEAR_RANGE
from rentscope.operators.joins import broadcast_if_small, flag_matches
from rentscope.operators.screening import ValidationResult, has_violation, screen
from rentscope.operators.versions import get_latest_records
from rentscope.sources import rent_feed
from rentscope.sources.rate_feed import mean_rate
from rentscope.study import CITY_KEY
from rentscope.warehouse.directories import city_directory, unit_directory
from rentscope.warehouse.schema import DIM_CITY, MONEY, PERCENT

FEED_SOURCE = "rent_feed"
EXTRACT_SOURCE = "annual_extract"

# Month assigned to all yearly facts, regardless of their reference date.
YEARLY_MONTH = 1


def annual_rates(daily_rates: DataFrame, rate_col: str) -> DataFrame:
    """Average the finite ``rate_col`` values into ``avg_policy_rate`` by year of ``rate_date``."""
    finite_rates = daily_rates.filter(is_finite(F.col(rate_col).cast("double")))
    return finite_rates.groupBy(F.year("rate_date").alias("year")).agg(
        mean_rate(rate_col).alias("avg_policy_rate")
    )


def _city_validation_rules() -> dict[str, Column]:
    fields = (DIM_CITY[name] for name in (*CITY_KEY, "province"))
    return {
        name: condition
        for field in fields
        for name, condition in field.faults().items()
    }


def validate_cities(cities: DataFrame) -> ValidationResult:
    """Split cities into accepted and rejected rows using the ``dim_city`` constraints."""
    rules = _city_validation_rules()
    valid_cities = cities.filter(~has_violation(rules))
    attribute_cols = [
        name for name in cities.columns if name not in (*CITY_KEY, "geo_id")
    ]
    accepted = city_directory(valid_cities, *attribute_cols)
    unmatched = cities.join(accepted, "geo_id", "left_anti")
    _, rejected = screen(unmatched, {**rules, "name_repeated": ~has_violation(rules)})
    return ValidationResult(accepted, rejected)


def _to_fact_rows(rents: DataFrame, source: str) -> DataFrame:
    return rents.select(
        *CITY_KEY,
        "type_name",
        "year",
        F.lit(YEARLY_MONTH).alias("month"),
        to_decimal("avg_rent_cad", MONEY).alias("avg_rent_cad"),
        F.lit(None).cast(PERCENT).alias("vacancy_rate"),
        F.lit(source).alias("data_source"),
    )


def build_feed_facts(
    series: DataFrame, cities: DataFrame, unit_types: DataFrame, years: int
) -> DataFrame:
    """Build fact rows for known cities and unit types from parsed responses, one per series."""
    unit_lookup = broadcast_if_small(
        unit_directory(unit_types).select("unit_id", "type_name")
    )
    enriched = series.join(unit_lookup, "unit_id").join(
        cities.select("geo_id", *CITY_KEY), "geo_id"
    )
    return _to_fact_rows(rent_feed.yearly_points(enriched, years), FEED_SOURCE)


def find_invalid_points(series: DataFrame) -> DataFrame:
    """Return feed data points that are skipped (invalid date) or loaded as null (invalid value)."""
    rules = {
        "bad_date": F.isnull("reference_period"),
        "bad_number": F.isnotnull("value_text") & F.isnull("avg_rent_cad"),
        "too_large": overflows("avg_rent_cad", MONEY),
    }
    return screen(rent_feed.points(series), rules).rejected


def validate_extract(
    extract: DataFrame, cities: DataFrame, unit_types: DataFrame
) -> ValidationResult:
    """Split the flat extract by whether each row has a valid year, unit type and city."""
    type_lookup = broadcast_if_small(unit_types.selectExpr("type_name AS unit_type"))
    flagged = flag_matches(extract, cities, CITY_KEY, "known_city")
    flagged = flag_matches(flagged, type_lookup, ["unit_type"], "known_type")
    rules = {
        "missing_period": F.isnull("reference_period"),
        "year_range": ~F.year("reference_period").between(*YEAR_RANGE),
        "unknown_type": ~F.col("known_type"),
        "no_usable_city": ~F.col("known_city"),
    }
    return ValidationResult(
        *(df.select(extract.columns) for df in screen(flagged, rules))
    )


def build_extract_facts(accepted: DataFrame) -> DataFrame:
    """Build one fact per city, unit type and year, ranked by latest period, then highest rent."""
    candidates = accepted.select(
        *CITY_KEY,
        F.col("unit_type").alias("type_name"),
        F.year("reference_period").alias("year"),
        "reference_period",
        to_decimal("avg_rent_cad", MONEY).alias("avg_rent_cad"),
    )
    fact_key = [*CITY_KEY, "type_name", "year"]
    latest = get_latest_records(
        candidates, fact_key, ["reference_period", "avg_rent_cad"]
    )
    return _to_fact_rows(latest, EXTRACT_SOURCE)
