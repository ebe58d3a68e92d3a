"""Rent and vacancy reports and chart datasets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import study
from rentscope.functions.numeric import (
    finite_or_null,
    is_finite,
    mean_half_up,
    to_decimal,
)
from rentscope.functions.periods import is_calendar_month, month_start
from rentscope.functions.statements import run_select
from rentscope.operators.joins import broadcast_if_small, lookup_join
from rentscope.operators.ordering import assign_row_numbers
from rentscope.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    box_statistics,
)
from rentscope.operators.versions import get_latest_records
from rentscope.runtime import materialize
from rentscope.sources.tables import REPORT_ORDER, read_table, register_tables
from rentscope.study import CITY_KEY
from rentscope.warehouse import monthly
from rentscope.warehouse.monthly import MONTH_KEY
from rentscope.warehouse.schema import MONEY, PERCENT
from rentscope.warehouse.storage import Warehouse

__all__ = [
    "city_rent_report",
    "province_rent_report",
    "records_per_city",
    "city_rent_ranking",
    "city_rent_series",
    "province_vacancy_series",
    "rent_box_stats",
    "approx_rent_quartiles",
    "warehouse_sql_query",
]

PROVINCE_SUMMARY_SQL = """
    SELECT province_code, type_name, year,
           count(*) AS row_count, count(DISTINCT geo_id) AS city_count,
           avg(rent) AS mean_rent, min(rent) AS min_rent, max(rent) AS max_rent
    FROM (SELECT geo_id, unit_id, year(reference_period) AS year,
                 IF(abs(avg_rent_cad) < double('Infinity'), avg_rent_cad, NULL) AS rent
          FROM annual_rents
          WHERE reference_period IS NOT NULL)
    JOIN cities USING (geo_id)
    JOIN unit_types USING (unit_id)
    GROUP BY province_code, type_name, year
"""


def city_means(facts: DataFrame) -> DataFrame:
    """Compute exact mean rent and vacancy per city, with ``position`` by descending rent."""
    means = facts.groupBy(*CITY_KEY).agg(
        mean_half_up("avg_rent_cad", MONEY).alias("avg_rent"),
        mean_half_up("vacancy_rate", PERCENT).alias("avg_vacancy"),
    )
    return assign_row_numbers(
        means, "position", [F.desc_nulls_first("avg_rent"), *CITY_KEY]
    )


def province_means(facts: DataFrame, year: str) -> DataFrame:
    """Compute the non-null rent count (``rents``) and exact mean rent per province and year."""
    return facts.groupBy("province_code", F.col(year).alias("year")).agg(
        F.count("avg_rent_cad").alias("rents"),
        mean_half_up("avg_rent_cad", MONEY).alias("avg_rent"),
    )


def city_rent_report(
    spark: SparkSession,
    data_dir: str,
    year: int = study.REPORT_YEAR,
    unit_type: str = study.FOCUS_UNIT,
) -> DataFrame:
    """Report each city's mean rent and vacancy for one year and unit type, highest rent first.

    Uses only the latest version of each monthly report, rounded to warehouse precision. Cities
    with no reported rent sort first to make missing data visible.
    """
    reports = read_table(spark, data_dir, "monthly_rents").filter(
        F.col("obs_year") == year
    )
    measures = monthly.rounded_measures()
    latest_reports = monthly.get_latest_reports(
        reports, read_table(spark, data_dir, "cities"), unit_type, *measures
    )
    return city_means(latest_reports.withColumns(measures))


def province_rent_report(
    spark: SparkSession,
    data_dir: str,
    policy_year: int = study.POLICY_YEAR,
    unit_type: str = study.FOCUS_UNIT,
) -> DataFrame:
    """Compare the treated and control provinces' mean rents a year before and after the policy."""
    reports = read_table(spark, data_dir, "monthly_rents").filter(
        F.col("province_code").isin(study.TREATED_PROVINCE, study.CONTROL_PROVINCE)
        & F.col("obs_year").isin(policy_year - 1, policy_year + 1)
    )
    latest_reports = monthly.get_latest_reports(
        reports, read_table(spark, data_dir, "cities"), unit_type, "avg_rent_cad"
    )
    rounded_reports = latest_reports.withColumn(
        "avg_rent_cad", to_decimal("avg_rent_cad", MONEY)
    )
    return province_means(rounded_reports, "obs_year")


def records_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct fact records and source rows per city to reconcile a monthly load."""
    unit_types = read_table(spark, data_dir, "unit_types").selectExpr(
        "type_name AS property_type"
    )
    reports = monthly.filter_valid_months(read_table(spark, data_dir, "monthly_rents"))
    counts = (
        lookup_join(
            reports, broadcast_if_small(unit_types), ["property_type"], "left_semi"
        )
        .groupBy(*CITY_KEY)
        .agg(
            F.count_distinct(*MONTH_KEY, "property_type").alias("record_count"),
            F.count("*").alias("delivered_rows"),
        )
    )
    matched_counts = counts.join(
        read_table(spark, data_dir, "cities"), list(CITY_KEY), "left_semi"
    )
    return assign_row_numbers(matched_counts, "position", CITY_KEY)


def city_rent_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank city names by mean rent across all raw monthly reports."""
    rent = finite_or_null("avg_rent_cad")
    means = (
        read_table(spark, data_dir, "monthly_rents")
        .filter("city_name IS NOT NULL")
        .groupBy("city_name")
        .agg(F.count(rent).alias("rents"), F.avg(rent).alias("mean_rent"))
    )
    # Recomputing a floating-point mean can change its last digit and therefore the sort order.
    means = materialize(means)
    return assign_row_numbers(
        means, "position", [F.desc_nulls_last("mean_rent"), "city_name"]
    )


def _chart_filter(unit_type: str) -> Column:
    return (F.col("property_type") == unit_type) & is_calendar_month(*MONTH_KEY)


def city_rent_series(
    spark: SparkSession, data_dir: str, unit_type: str = study.FOCUS_UNIT
) -> DataFrame:
    """Return the latest reported rent per city and month for one unit type, for trend charts."""
    keys = (*CITY_KEY, *MONTH_KEY)
    reports = (
        read_table(spark, data_dir, "monthly_rents")
        .filter(_chart_filter(unit_type))
        .filter("city_name IS NOT NULL AND province_code IS NOT NULL")
    )
    return get_latest_records(
        reports.select(*keys, "avg_rent_cad", *REPORT_ORDER), keys, REPORT_ORDER
    ).select(
        *CITY_KEY,
        month_start(*MONTH_KEY).alias("month_start"),
        finite_or_null("avg_rent_cad").alias("avg_rent_cad"),
    )


def province_vacancy_series(
    spark: SparkSession, data_dir: str, unit_type: str = study.FOCUS_UNIT
) -> DataFrame:
    """Return mean vacancy per province and month for one unit type, across all raw reports."""
    vacancy = finite_or_null("vacancy_rate")
    return (
        read_table(spark, data_dir, "monthly_rents")
        .filter(_chart_filter(unit_type) & F.isnotnull("province_code"))
        .groupBy("province_code", month_start(*MONTH_KEY).alias("month_start"))
        .agg(F.count(vacancy).alias("reports"), F.avg(vacancy).alias("mean_vacancy"))
    )


def rent_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of reported rents for each unit type."""
    unit_types = F.lit(list(study.UNIT_ORDER))
    rents = (
        read_table(spark, data_dir, "monthly_rents")
        .filter(
            is_finite("avg_rent_cad") & F.col("property_type").isin(*study.UNIT_ORDER)
        )
        .withColumn(
            "type_order",
            F.array_position(unit_types, F.col("property_type")).cast("int"),
        )
    )
    stats = box_statistics(rents, ["type_order"], "avg_rent_cad")
    return stats.select(
        F.element_at(unit_types, F.col("type_order")).alias("property_type"), "*"
    )


def approx_rent_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.01
) -> DataFrame:
    """Estimate rent quartiles per province and unit type in one pass, without sorting the rents."""
    rents = (
        read_table(spark, data_dir, "monthly_rents")
        .filter(is_finite("avg_rent_cad"))
        .filter("province_code IS NOT NULL AND property_type IS NOT NULL")
    )
    keys = ["province_code", "property_type"]
    return approximate_quantiles(rents, keys, "avg_rent_cad", QUARTILES, rank_error)


def warehouse_sql_query(
    spark: SparkSession,
    data_dir: str,
    statement: str = PROVINCE_SUMMARY_SQL,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Register the input tables as views and run one SELECT, by default a yearly province summary.

    If ``warehouse_dir`` points to a loaded warehouse, its tables are registered too. Casts to
    ``numeric`` without a precision are rejected because Spark would drop the cents.
    """
    register_tables(spark, data_dir)
    if warehouse_dir:
        Warehouse(spark, warehouse_dir).register_views()
    return run_select(spark, statement)
