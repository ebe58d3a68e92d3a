"""Streaming ingestion of raw feed responses.

Each key keeps its latest value by fetch time, regardless of arrival order, so these streams need
no state beyond the target table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import study
from rentscope.operators.skew import split_by_key_size
from rentscope.runtime import run_concurrently, repartition_to_cores
from rentscope.sources import rate_feed, rent_feed
from rentscope.sources.keyed_table import keep_latest_version
from rentscope.sources.rate_feed import RATE_FEED
from rentscope.sources.rent_feed import RENT_FEED
from rentscope.sources.tables import FETCH_ORDER, stream_table
from rentscope.streaming.runner import StreamJob

__all__ = ["stream_rent_feed_upsert", "stream_annual_rates"]

# Roughly the size of one response with 20 years of daily rates, which one task must parse anyway.
SHORT_SERIES_BYTES = 256 * 1024

_RENTS_SCHEMA = """
    geo_id bigint, unit_id bigint, reference_period date, response_id bigint, avg_rent_cad double,
    fetched_at timestamp_ntz, point_position int"""
_DAILY_RATES_SCHEMA = """
    series_id string, year int, rate_date date, quoted_rate string, fetched_at timestamp_ntz,
    response_id bigint, item_position int"""
_ANNUAL_RATES_SCHEMA = (
    "series_id string, year int, days bigint, avg_rate double, batch_id bigint"
)


def stream_rent_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally upsert the latest rent for each series and period.

    Periods missing from newer responses are retained. Failed responses are quarantined.
    """
    job = StreamJob(spark, output_dir, "rent_feed")
    key_cols = ["geo_id", "unit_id", "reference_period"]
    rents_table = job.table(
        "rents",
        _RENTS_SCHEMA,
        keep_latest_version(key_cols, [*FETCH_ORDER, "point_position"]),
    )

    def upsert_points(responses_df: DataFrame, batch_id: int) -> None:
        points_df = rent_feed.points(RENT_FEED.all_parsed(responses_df))
        rents_table.merge(points_df.filter("reference_period IS NOT NULL"), batch_id)

    def process_batch(responses_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: job.quarantine(
                RENT_FEED.failures(repartition_to_cores(responses_df)), batch_id
            ),
            lambda: upsert_points(responses_df, batch_id),
        )

    stream_df = stream_table(spark, data_dir, "series_responses", files_per_batch)
    job.catch_up(
        stream_df.filter(F.col("structure_code") == study.STRUCTURE_CODE), process_batch
    )
    return rents_table.read().drop("fetched_at", "point_position")


def stream_annual_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update annual mean rates as new responses revise historical daily rates.

    The latest rate for each day is stored, and means are recomputed only for the series and years
    affected by a batch. The first batch affects all of them, so it skips the key filter.
    """
    job = StreamJob(spark, output_dir, "rate_feed")
    year_key = ["series_id", "year"]
    merge_strategy = keep_latest_version(
        [*year_key, "rate_date"], [*FETCH_ORDER, "item_position"]
    )
    daily_table = job.table("daily_rates", _DAILY_RATES_SCHEMA, merge_strategy)
    annual_table = job.table(
        "annual_rates",
        _ANNUAL_RATES_SCHEMA,
        keep_latest_version(year_key, ["batch_id"]),
    )

    def parse_daily_rates(responses_df: DataFrame) -> DataFrame:
        parsed_df = RATE_FEED.all_parsed(responses_df)
        valid_df, _ = rate_feed.validate_observations(parsed_df, study.RATE_YEARS)
        return valid_df.withColumn("year", F.year("rate_date"))

    def process_batch(responses_df: DataFrame, batch_id: int) -> None:
        # A JSON body is much smaller than its exploded rows, so shuffle by series before parsing.
        json_bytes = F.sum(F.octet_length("body"))
        split_dfs = split_by_key_size(
            responses_df, RATE_FEED.request_key, json_bytes, SHORT_SERIES_BYTES
        )
        has_history = daily_table.exists
        upserted_df = daily_table.merge(
            [parse_daily_rates(df) for df in split_dfs], batch_id
        )
        means_df = (
            daily_table.read(
                among=upserted_df.select(year_key) if has_history else None
            )
            .groupBy(year_key)
            .agg(
                F.count("*").alias("days"),
                rate_feed.mean_rate("quoted_rate").alias("avg_rate"),
            )
        )
        annual_table.append(means_df.withColumn("batch_id", F.lit(batch_id)), batch_id)

    job.catch_up(
        stream_table(spark, data_dir, "rate_responses", files_per_batch), process_batch
    )
    return annual_table.read().drop("batch_id")
