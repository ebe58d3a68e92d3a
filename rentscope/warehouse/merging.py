"""Upsert new and corrected reports into the monthly fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.functions.numeric import finite_or_null
from rentscope.operators.versions import get_latest_records
from rentscope.sources.keyed_table import KeyedTable
from rentscope.sources.store import TableStore
from rentscope.sources.tables import REPORT_ORDER
from rentscope.warehouse.monthly import FACT_IDS

_FACTS_SCHEMA = """
    rent_id bigint, geo_id bigint, unit_id bigint, obs_year int, obs_month int, obs_id bigint,
    avg_rent_cad double, vacancy_rate double, reported_at timestamp_ntz,
    first_reported_at timestamp_ntz"""


def _deduplicate_facts(versions: DataFrame) -> DataFrame:
    return get_latest_records(
        versions,
        FACT_IDS,
        REPORT_ORDER,
        rent_id=F.max("rent_id"),
        first_reported_at=F.min("first_reported_at"),
    )


def open_monthly_facts(store: TableStore) -> KeyedTable:
    """Open ``monthly_facts``, which holds each fact's latest version and earliest report time."""
    return KeyedTable(
        store.spark,
        store.path("monthly_facts"),
        _FACTS_SCHEMA,
        _deduplicate_facts,
        "rent_id",
    )


def _find_changed_facts(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return incoming facts that are new or have a later or earlier report than any merged so far.

    Facts that already exist carry their stored ``rent_id``.
    """
    lookup_df = existing_df.select(*FACT_IDS, F.struct("*").alias("known"))
    change_condition = """known IS NULL OR first_reported_at < known.first_reported_at
        OR (reported_at, obs_id) > (known.reported_at, known.obs_id)"""
    changes_df = incoming_df.join(lookup_df, list(FACT_IDS), "left").filter(
        change_condition
    )
    return changes_df.withColumn("rent_id", F.col("known.rent_id")).drop("known")


def merge_reports(fact_table: KeyedTable, keyed_reports_df: DataFrame) -> None:
    """Upsert reports into ``fact_table``, writing only new or changed facts.

    The ``rent_id`` surrogate key is stable across corrections. New facts get IDs above the current
    maximum. IDs are generated per partition, so they are not consecutive.
    """
    versions_df = keyed_reports_df.withColumns(
        {
            "rent_id": F.lit(None).cast("bigint"),
            "avg_rent_cad": finite_or_null("avg_rent_cad"),
            "vacancy_rate": finite_or_null("vacancy_rate"),
            "first_reported_at": F.col("reported_at"),
        }
    )
    changes_df = _deduplicate_facts(versions_df.select(fact_table.columns))
    if fact_table.exists:
        changes_df = _find_changed_facts(changes_df, fact_table.read())
    new_id = F.monotonically_increasing_id() + (fact_table.highest_serial + 1)
    # Sort so that ID assignment is deterministic across task retries.
    sorted_df = changes_df.sortWithinPartitions(*FACT_IDS)
    fact_table.append(sorted_df.withColumn("rent_id", F.coalesce("rent_id", new_id)))
