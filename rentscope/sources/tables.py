"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from rentscope.sources import files

_RESPONSE_SCHEMA = "fetched_at timestamp_ntz, http_status int, body string"

SCHEMAS = {
    "cities": """
        geo_id bigint, city_name string, province string, province_code string, population int,
        latitude double, longitude double, treatment_group int""",
    "unit_types": "unit_id bigint, type_name string, description string",
    "series_responses": f"""
        response_id bigint, geo_id bigint, structure_code int, unit_id bigint, {_RESPONSE_SCHEMA}""",
    "rate_responses": f"response_id bigint, series_id string, {_RESPONSE_SCHEMA}",
    "cube_responses": f"response_id bigint, product_id bigint, {_RESPONSE_SCHEMA}",
    "monthly_rents": """
        obs_id bigint, city_name string, province string, province_code string, population int,
        latitude double, longitude double, obs_year int, obs_month int, property_type string,
        avg_rent_cad double, vacancy_rate double, data_source string, reported_at timestamp_ntz""",
    "annual_rents": """
        geo_id bigint, city_name string, province string, province_code string, unit_id bigint,
        unit_type string, reference_period date, avg_rent_cad double, symbol_code int""",
    "daily_rates": "rate_date date, policy_rate double",
    "experiments": """
        experiment_id bigint, title string, baseline_rate double, target_rate double,
        alpha double, target_power double""",
    "experiment_users": """
        user_id bigint, experiment_id bigint, arm string, converted int, time_on_page double,
        device string, geo_id bigint, exposed_at timestamp_ntz, received_at timestamp_ntz""",
}

# Sort keys that order monthly report versions and request fetches from oldest to newest.
REPORT_ORDER = ("reported_at", "obs_id")
FETCH_ORDER = ("fetched_at", "response_id")

# Deduplication key for ``experiment_users``.
PARTICIPANT_KEY = ("experiment_id", "user_id")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join(data_dir, f"{name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a single-file path but accepts a glob that matches one.
    return reader.parquet(
        files.join(files.escape_glob(data_dir), f"{{{name}.parquet}}")
    )


def register_tables(spark: SparkSession, data_dir: str) -> None:
    """Register each input table found in ``data_dir`` as a temporary view of the same name."""
    existing_names = set(files.list_names(spark, data_dir))
    for name in SCHEMAS:
        if f"{name}.parquet" in existing_names:
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
