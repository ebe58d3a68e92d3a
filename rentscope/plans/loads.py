"""Jobs that load the warehouse.

Every load writes invalid rows to ``quarantine/`` with their rejection reasons, checks the schema's
constraints before overwriting anything, and is safe to rerun after a failure. With
``partition_by_period``, the fact table is partitioned by month and the mart by year.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import study
from rentscope.operators.constraints import ConstraintError
from rentscope.runtime import run_concurrently, create_literal_df
from rentscope.sources.store import TableStore
from rentscope.sources.tables import read_table
from rentscope.warehouse import monthly
from rentscope.warehouse.loading import load_extract, load_feeds, load_monthly_reports
from rentscope.warehouse.merging import merge_reports, open_monthly_facts
from rentscope.warehouse.schema import (
    DIM_CITY,
    DIM_PROPERTY_TYPE,
    FACT_RENT,
    MART,
    TABLES,
)
from rentscope.warehouse.storage import Warehouse

__all__ = [
    "warehouse_refresh",
    "monthly_warehouse_load",
    "annual_warehouse_reload",
    "constraint_violation_report",
    "monthly_fact_upsert",
]

log = logging.getLogger(__name__)


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    structure_code: int = study.STRUCTURE_CODE,
    rate_series: str = study.POLICY_RATE_SERIES,
    periods: int = study.RETAINED_PERIODS,
    partition_by_period: bool = False,
) -> DataFrame:
    """Rebuild the star schema and the analysis mart from the landed rent and rate feeds.

    For each city and unit type, loads the last ``periods`` years of the latest successful response
    for ``structure_code``. The mart adds the annual mean of ``rate_series``. Returns the stored
    mart joined to its city and property type dimensions.
    """
    warehouse = Warehouse(spark, output_dir, database, partition_by_period)
    load_feeds(warehouse, data_dir, structure_code, rate_series, periods)
    return warehouse.denormalized(MART, [DIM_CITY, DIM_PROPERTY_TYPE]).select(
        "rent_id",
        *study.CITY_KEY,
        "treatment_group",
        "type_name",
        "year",
        "avg_rent_cad",
        "avg_policy_rate",
    )


def monthly_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    partition_by_period: bool = False,
) -> DataFrame:
    """Recreate the star schema and load the monthly rent and vacancy reports into it.

    Invalid reports are quarantined, and corrections supersede the original reports. Returns the
    stored facts joined to their dimensions.
    """
    warehouse = Warehouse(spark, output_dir, database, partition_by_period)
    load_monthly_reports(warehouse, data_dir)
    return warehouse.denormalized(FACT_RENT).select(
        "rent_id",
        "city_id",
        "time_id",
        *study.CITY_KEY,
        "province",
        "population",
        "year_month_label",
        "quarter",
        "type_name",
        "avg_rent_cad",
        "vacancy_rate",
        "data_source",
    )


def annual_warehouse_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    partition_by_period: bool = False,
) -> DataFrame:
    """Reload the warehouse from the flat annual extract, with city attributes and annual rates.

    Returns control totals of the stored tables: their row counts, the sum of all rents, and the
    number of mart rows without a rate.
    """
    warehouse = Warehouse(spark, output_dir, database, partition_by_period)
    load_extract(warehouse, data_dir)
    rent_total_exprs = {FACT_RENT.name: "coalesce(sum(avg_rent_cad), 0)"}
    missing_rate_exprs = {MART.name: "count_if(avg_policy_rate IS NULL)"}
    totals = (
        warehouse.read(table).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"CAST({rent_total_exprs.get(name, 'NULL')} AS decimal(20, 2)) AS rent_total",
            f"CAST({missing_rate_exprs.get(name, 'NULL')} AS bigint) AS rows_without_rate",
        )
        for name, table in TABLES.items()
    )
    return reduce(DataFrame.union, totals)


def constraint_violation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    raise_on_refusal: bool = False,
) -> DataFrame:
    """Validate the monthly reports for a strict load and count violations per star schema rule.

    The violating rows and keys are written to ``violations/`` with the rule they fail. The
    warehouse in ``output_dir`` is loaded only if every rule passes, and is otherwise unchanged.
    With ``raise_on_refusal``, a rejected load raises ``ConstraintError``, for schedulers that need
    the job to fail.
    """
    warehouse = Warehouse(spark, output_dir)
    reports = read_table(spark, data_dir, "monthly_rents")
    _, invalid = monthly.validate_reports(
        reports, read_table(spark, data_dir, "unit_types")
    )
    row_violations = invalid.distinct().withColumn(
        "rule", F.explode(F.split("reasons", ","))
    )
    violation_tables = {
        "violations/rows": row_violations.drop("reasons"),
        "violations/keys": monthly.find_conflicting_keys(reports),
    }
    warehouse.store.replace_all(violation_tables)
    rows, keys = (
        warehouse.store.read(name).select("rule") for name in violation_tables
    )
    violation_counts = dict(rows.union(keys).groupBy("rule").count().collect())
    if not violation_counts:
        load_monthly_reports(warehouse, data_dir)
    elif raise_on_refusal:
        raise ConstraintError(violation_counts)
    else:
        log.info("strict load refused: %s", ConstraintError(violation_counts))
    rules = (*monthly.report_validation_rules(), *monthly.KEY_RULES)
    results = [
        (rule, violation_counts.get(rule, 0), rule not in violation_counts)
        for rule in rules
    ]
    return create_literal_df(
        spark, results, "rule string, violations bigint, passed boolean"
    )


def monthly_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str = "2023-01-01",
) -> DataFrame:
    """Upsert new and corrected reports into a stored fact table, without a full reload.

    Every unprocessed report is merged, however late it arrives. If the table does not exist yet,
    it is initialized with the reports issued before ``since``. Returns the stored facts, each
    marked ``kept`` (all its reports predate ``since``), ``inserted`` (none do) or ``updated``
    (only some do).
    """
    store = TableStore(spark, output_dir)
    facts = open_monthly_facts(store)
    valid, invalid = monthly.resolve_dimension_keys(
        *(
            read_table(spark, data_dir, name)
            for name in ("monthly_rents", "cities", "unit_types")
        )
    )
    cutoff = F.lit(since).cast("timestamp_ntz")

    def upsert_reports() -> None:
        before_cutoff = F.col("reported_at") < cutoff
        for batch in (
            [valid]
            if facts.exists
            else [valid.filter(before_cutoff), valid.filter(~before_cutoff)]
        ):
            merge_reports(facts, batch)

    run_concurrently(
        spark, upsert_reports, lambda: store.quarantine(monthly_rents=invalid)
    )
    action = (
        F.when(F.col("reported_at") < cutoff, "kept")
        .when(F.col("first_reported_at") >= cutoff, "inserted")
        .otherwise("updated")
    )
    return (
        facts.read()
        .withColumn("action", action)
        .drop("reported_at", "first_reported_at")
    )
