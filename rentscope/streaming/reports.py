"""Streaming ingestion of monthly reports, where corrections supersede earlier versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import study
from rentscope.functions.numeric import to_decimal
from rentscope.operators.joins import lookup_join
from rentscope.plans.reports import province_means
from rentscope.runtime import run_concurrently
from rentscope.sources.keyed_table import keep_latest_version
from rentscope.sources.tables import REPORT_ORDER, read_table, stream_table
from rentscope.streaming.runner import StreamJob
from rentscope.study import CITY_KEY
from rentscope.warehouse import monthly
from rentscope.warehouse.schema import MONEY

__all__ = ["stream_monthly_ingest", "stream_province_rents"]

_FACTS_SCHEMA = """
    geo_id bigint, unit_id bigint, obs_year int, obs_month int, obs_id bigint,
    avg_rent_cad decimal(10, 2), vacancy_rate decimal(5, 2), reported_at timestamp_ntz"""
_CITY_RENTS_SCHEMA = """
    city_name string, province_code string, obs_year int, obs_month int,
    avg_rent_cad decimal(10, 2), reported_at timestamp_ntz, obs_id bigint"""
_PROVINCE_RENTS_SCHEMA = """
    province_code string, year int, rents bigint, avg_rent decimal(10, 2), batch_id bigint"""


def stream_monthly_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest monthly reports: resolve dimension keys, quarantine invalid rows and upsert the rest.

    A report that arrives after its own correction does not overwrite it.
    """
    job = StreamJob(spark, output_dir, "monthly_ingest")
    fact_table = job.table(
        "facts", _FACTS_SCHEMA, keep_latest_version(monthly.FACT_IDS, REPORT_ORDER)
    )
    cities_df, unit_types_df = (
        read_table(spark, data_dir, name) for name in ("cities", "unit_types")
    )

    def process_batch(reports_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = monthly.resolve_dimension_keys(
            reports_df, cities_df, unit_types_df, missing_source=F.isnull("data_source")
        )
        run_concurrently(
            spark,
            lambda: job.quarantine(rejected_df, batch_id),
            lambda: fact_table.merge(
                valid_df.withColumns(monthly.rounded_measures()), batch_id
            ),
        )

    job.catch_up(
        stream_table(spark, data_dir, "monthly_rents", files_per_batch), process_batch
    )
    return fact_table.read().drop("reported_at")


def stream_province_rents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the mean two-bedroom rent per province and year, applying corrections.

    A running sum cannot retract a superseded rent, so the latest rent per city and month is stored
    and means are recomputed for the provinces and years affected by each batch.
    """
    job = StreamJob(spark, output_dir, "province_rents")
    city_month_key = [*CITY_KEY, *monthly.MONTH_KEY]
    province_year_key = ["province_code", "year"]
    rents_table = job.table(
        "city_rents",
        _CITY_RENTS_SCHEMA,
        keep_latest_version(city_month_key, REPORT_ORDER),
    )
    report_table = job.table(
        "report",
        _PROVINCE_RENTS_SCHEMA,
        keep_latest_version(province_year_key, ["batch_id"]),
    )
    cities_df = read_table(spark, data_dir, "cities").select(*CITY_KEY)

    def process_batch(reports_df: DataFrame, batch_id: int) -> None:
        matched_df = lookup_join(reports_df, cities_df, CITY_KEY, "left_semi")
        rounded_df = matched_df.withColumn(
            "avg_rent_cad", to_decimal("avg_rent_cad", MONEY)
        )
        affected_keys_df = rents_table.merge(rounded_df, batch_id).select(
            "province_code", "obs_year"
        )
        means_df = province_means(rents_table.read(among=affected_keys_df), "obs_year")
        report_table.append(means_df.withColumn("batch_id", F.lit(batch_id)), batch_id)

    stream_df = monthly.filter_valid_months(
        stream_table(spark, data_dir, "monthly_rents", files_per_batch)
    )
    job.catch_up(
        stream_df.filter(F.col("property_type") == study.FOCUS_UNIT), process_batch
    )
    return report_table.read().drop("batch_id")
