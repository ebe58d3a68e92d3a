"""Jobs over the landed JSON feeds: flatten them, audit them and plan the next requests."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rentscope import study
from rentscope.operators.joins import cross_join_codes
from rentscope.operators.substring_join import substring_join
from rentscope.operators.versions import top_per_key
from rentscope.runtime import materialize, repartition_to_cores
from rentscope.sources import cube_feed, rate_feed, rent_feed
from rentscope.sources.cube_feed import CUBE_FEED
from rentscope.sources.rate_feed import RATE_FEED
from rentscope.sources.rent_feed import RENT_FEED, SERIES_KEY
from rentscope.sources.responses import ENVELOPE_FAILURES, distinct_responses, succeeded
from rentscope.sources.store import TableStore
from rentscope.sources.tables import FETCH_ORDER, read_table

__all__ = [
    "rent_series_points",
    "rent_response_audit",
    "series_request_plan",
    "rent_revisions",
    "rate_observations",
    "annual_rate_means",
    "cube_catalog",
    "cube_members",
    "cube_member_search",
]

log = logging.getLogger(__name__)


def _log_failures(counts_by_reason: Mapping[str, int], feed_name: str) -> None:
    counts = {
        reason: count for reason, count in sorted(counts_by_reason.items()) if count
    }
    log.info(
        "skipped %d failed %s responses: %s", sum(counts.values()), feed_name, counts
    )


def rent_series_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten every successful rent response into one row per data point.

    Writes the unfiltered feed history to ``rent_points``: all fetches and all points are retained,
    and unparseable fields are null. Skipped responses are counted in the same pass and logged.
    """
    responses = read_table(spark, data_dir, "series_responses")
    observation = Observation()
    parsed = RENT_FEED.parse(distinct_responses(responses))
    failure_counts = (
        F.count_if(F.col("outcome") == reason).alias(reason)
        for reason in ENVELOPE_FAILURES
    )
    observed = parsed.observe(observation, *failure_counts)
    points = rent_feed.points(observed.filter(succeeded())).select(
        "response_id",
        "point_position",
        *SERIES_KEY,
        F.col("period_text").alias("reference_period"),
        F.year("reference_period").alias("year"),
        "avg_rent_cad",
        "symbol_code",
    )
    store = TableStore(spark, output_dir)
    store.write("rent_points", points)
    _log_failures(observation.get, "rent")
    return store.read("rent_points")


def rent_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rent requests by month and outcome, to show when and why the feed returned no data."""
    responses = read_table(spark, data_dir, "series_responses")
    num_points = F.coalesce(
        F.when(succeeded(), F.array_size(rent_feed.listed_points())), F.lit(0)
    )
    # Deduplicate after parsing to avoid shuffling the response bodies.
    outcomes = RENT_FEED.parse(
        repartition_to_cores(responses), rent_feed.OUTLINE_SCHEMA
    ).select(
        "response_id",
        *SERIES_KEY,
        F.date_format(F.to_date("fetched_at"), "yyyy-MM").alias("fetch_month"),
        F.when(succeeded() & (num_points == 0), "empty")
        .otherwise(F.col("outcome"))
        .alias("outcome"),
        num_points.alias("points"),
    )
    return (
        outcomes.distinct()
        .groupBy("fetch_month", "outcome")
        .agg(
            F.count("*").alias("responses"),
            F.count_distinct(*SERIES_KEY).alias("series"),
            F.sum("points").alias("points"),
        )
    )


def series_request_plan(
    spark: SparkSession, data_dir: str, structure_code: int = study.STRUCTURE_CODE
) -> DataFrame:
    """List a series to request per city and unit type, flagging those with no successful fetch."""
    responses = read_table(spark, data_dir, "series_responses")
    attempts = repartition_to_cores(
        responses.filter(F.col("structure_code") == structure_code)
    )
    outcomes = RENT_FEED.with_outcome(attempts)
    history = outcomes.groupBy("geo_id", "unit_id").agg(
        F.count_distinct("response_id").alias("attempts"),
        F.max(F.when(succeeded(), F.col("fetched_at"))).alias("last_success"),
    )
    expected_series = cross_join_codes(
        read_table(spark, data_dir, "cities").select("geo_id", "city_name"),
        read_table(spark, data_dir, "unit_types").select("unit_id", "type_name"),
    )
    coordinate = rent_feed.coordinate(
        F.col("geo_id"), F.lit(structure_code), F.col("unit_id")
    )
    return expected_series.join(history, ["geo_id", "unit_id"], "left").select(
        "geo_id",
        "unit_id",
        "city_name",
        "type_name",
        coordinate.alias("coordinate"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        "last_success",
        F.isnull("last_success").alias("needs_fetch"),
    )


def rent_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points added, dropped or revised between each series' last two successful responses.

    This is what the next warehouse refresh would change. A series fetched once has no revisions.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    recency_window = series_window.orderBy(*map(F.desc, FETCH_ORDER))
    # The rank limit is also applied before the shuffle. Duplicates share a rank and are only
    # removed after the shuffle.
    latest_two = (
        RENT_FEED.successes(
            repartition_to_cores(read_table(spark, data_dir, "series_responses"))
        )
        .withColumn("recency", F.dense_rank().over(recency_window))
        .filter("recency <= 2")
        .withColumn("previous", F.lag("recency", default=0).over(recency_window))
        .withColumn("versions", F.max("recency").over(series_window))
        .filter("recency > previous AND versions = 2")
    )
    comparison = (
        rent_feed.points(RENT_FEED.parse(latest_two))
        .filter("reference_period IS NOT NULL")
        .groupBy(*SERIES_KEY, "reference_period")
        .agg(
            F.expr(
                """CASE WHEN max(recency) = 1 THEN 'added' WHEN min(recency) = 2 THEN 'dropped'
                        ELSE 'revised' END AS change"""
            ),
            F.expr(
                "max_by(avg_rent_cad, point_position) FILTER (WHERE recency = 2) AS old_value"
            ),
            F.expr(
                "max_by(avg_rent_cad, point_position) FILTER (WHERE recency = 1) AS new_value"
            ),
        )
    )
    return comparison.filter(
        "change != 'revised' OR old_value IS DISTINCT FROM new_value"
    )


def rate_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each rate series' latest successful response into dated rates in the study period.

    Failed responses and unparseable observations are written to ``quarantine/`` with their reasons.
    """
    latest, failures = RATE_FEED.screen(
        repartition_to_cores(read_table(spark, data_dir, "rate_responses"))
    )
    accepted, rejected = rate_feed.validate_observations(latest, study.RATE_YEARS)
    TableStore(spark, output_dir).quarantine(
        rate_responses=failures, rate_observations=rejected
    )
    rate = F.col("quoted_rate").cast("double")
    return accepted.select(
        "series_id", "item_position", "rate_date", rate.alias("rate")
    )


def annual_rate_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each daily rate series to annual means, the grain of the rent models' control."""
    latest = RATE_FEED.newest(
        repartition_to_cores(read_table(spark, data_dir, "rate_responses"))
    )
    rates, _ = rate_feed.validate_observations(latest, study.RATE_YEARS)
    return rates.groupBy("series_id", F.year("rate_date").alias("year")).agg(
        F.count("*").alias("observations"),
        rate_feed.mean_rate("quoted_rate").alias("avg_rate"),
    )


def cube_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog every dataset's titles, date range, frequency and dimension sizes.

    Uses each dataset's latest successful metadata response and logs the number of failed responses.
    """
    latest, failures = CUBE_FEED.screen(
        repartition_to_cores(read_table(spark, data_dir, "cube_responses"))
    )
    _log_failures(dict(failures.groupBy("reasons").count().collect()), "cube")
    return cube_feed.extract_dimensions(latest)


def cube_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of every dimension of every dataset, in metadata order."""
    responses = repartition_to_cores(read_table(spark, data_dir, "cube_responses"))
    return cube_feed.extract_members(CUBE_FEED.newest(responses))


def cube_member_search(
    spark: SparkSession, data_dir: str, matches: int = 5
) -> DataFrame:
    """Search every dataset's geography members for each city name, to find the ids to request.

    Geography is a dataset's first dimension. Substring matching is case-insensitive but
    accent-sensitive. Returns the first ``matches`` hits per name and dataset, by member position.
    """
    members = cube_members(spark, data_dir).filter("dimension_position = 1")
    geo_members = materialize(members.drop("dimension_position", "dimension_name"))
    terms = (
        read_table(spark, data_dir, "cities").selectExpr("city_name AS term").distinct()
    )
    hits = substring_join(geo_members, F.lower("member_name"), terms, F.lower("term"))
    top_hits = top_per_key(
        hits, ["term", "product_id"], ["member_position"], matches, "match_rank"
    )
    return top_hits.select(
        "term", "product_id", "match_rank", "member_id", "member_name"
    )
