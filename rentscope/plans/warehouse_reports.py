"""Jobs that query the stored star schema instead of the raw tables.

Each job reads the warehouse in ``warehouse_dir``. If none is given, it first loads a warehouse into
the scratch directory, which makes the job an end-to-end check of the pipeline.
"""

import logging
import re
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import study
from rentscope.functions.statements import LossyCastError, run_select
from rentscope.operators.regression import coefficient_table, fit_ols
from rentscope.plans.panel import EFFECT_TERM, MODELS, MartPanel, with_design_columns
from rentscope.plans.policy import EFFECT_COLUMNS, run_study
from rentscope.plans.reports import city_means
from rentscope.runtime import create_literal_df
from rentscope.sources.store import TableStore
from rentscope.warehouse.loading import load_feeds, load_monthly_reports
from rentscope.warehouse.schema import (
    DIM_CITY,
    DIM_PROPERTY_TYPE,
    DIM_TIME,
    FACT_RENT,
    MART,
)
from rentscope.warehouse.storage import Warehouse

__all__ = [
    "warehouse_city_report",
    "warehouse_report_batch",
    "warehouse_policy_effect",
    "warehouse_policy_study",
]

log = logging.getLogger(__name__)

_PROVINCE_YEAR_SQL_TEMPLATE = """
    SELECT province_code, year, count(*) AS facts,
           CAST(round(try_divide(sum(avg_rent_cad), count(avg_rent_cad))::{}, 2) AS numeric(10, 2))
               AS avg_rent
    FROM fact_rent
    JOIN dim_property_type USING (property_type_id)
    JOIN dim_time USING (time_id)
    JOIN dim_city USING (city_id)
    WHERE type_name = '2-Bedroom'
    GROUP BY province_code, year
"""

# The same report with the explicit precision Spark needs, and with a PostgreSQL-style bare cast.
EXAMPLE_STATEMENTS = {
    "sized_cast": _PROVINCE_YEAR_SQL_TEMPLATE.format("numeric(30, 18)"),
    "bare_cast": _PROVINCE_YEAR_SQL_TEMPLATE.format("numeric"),
}


def _open_or_load_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    load: Callable[[Warehouse, str], Warehouse],
) -> Warehouse:
    return (
        Warehouse(spark, warehouse_dir)
        if warehouse_dir
        else load(Warehouse(spark), data_dir)
    )


def warehouse_city_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    year: int = study.REPORT_YEAR,
    unit_type: str = study.FOCUS_UNIT,
) -> DataFrame:
    """Rank cities by mean rent for one year and unit type, using a star join on the fact table."""
    warehouse = _open_or_load_warehouse(
        spark, data_dir, warehouse_dir, load_monthly_reports
    )
    facts = warehouse.denormalized(FACT_RENT, [DIM_TIME, DIM_PROPERTY_TYPE, DIM_CITY])
    return city_means(
        facts.filter((F.col("year") == year) & (F.col("type_name") == unit_type))
    )


def warehouse_report_batch(
    spark: SparkSession,
    data_dir: str,
    statements: Mapping[str, str] | None = None,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run named SELECT statements against the stored star schema and save each result.

    Each result overwrites the table ``reports/<name>``. A statement that is invalid or casts to
    ``numeric`` without a precision is skipped and recorded in ``refusals`` with its error message;
    the others still run. Returns all results unioned by column name, each row tagged with its
    ``statement`` and the ``status`` ``ok``, plus one ``refused`` row per rejected statement.
    """
    statements = EXAMPLE_STATEMENTS if statements is None else statements
    if invalid_names := [
        name for name in statements if not re.fullmatch(r"[^\W_][\w.-]*", name)
    ]:
        raise ValueError(f"these cannot be names of tables: {invalid_names}")
    _open_or_load_warehouse(
        spark, data_dir, warehouse_dir, load_monthly_reports
    ).register_views()
    accepted, rejected = {}, []
    for name, statement in statements.items():
        try:
            accepted[name] = run_select(spark, statement)
        except (LossyCastError, AnalysisException) as error:
            log.warning("statement %s was refused: %s", name, error)
            rejected.append((name, str(error)))

    store = TableStore(spark, output_dir)
    rejected_df = create_literal_df(spark, rejected, "statement string, message string")
    store.replace_all(
        {"refusals": rejected_df, **{f"reports/{n}": df for n, df in accepted.items()}}
    )
    results = (
        store.read(f"reports/{name}").withColumns(
            {"statement": F.lit(name), "status": F.lit("ok")}
        )
        for name in accepted
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        results,
        rejected_df.select("statement", F.lit("refused").alias("status")),
    )


def warehouse_policy_effect(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    policy_year: int = study.POLICY_YEAR,
) -> DataFrame:
    """Estimate the policy effect, with and without the rate control, on the stored mart."""
    mart = _open_or_load_warehouse(
        spark, data_dir, warehouse_dir, load_feeds
    ).denormalized(MART, [DIM_CITY])
    panel = with_design_columns(mart.filter("treatment_group IN (0, 1)"), policy_year)
    fits = fit_ols(
        panel.withColumnRenamed("avg_policy_rate", "rate"), "avg_rent_cad", MODELS
    )
    effects = coefficient_table(fits).filter(F.col("term") == EFFECT_TERM)
    return effects.select("model", "n", *EFFECT_COLUMNS)


def warehouse_policy_study(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
    policy_year: int = study.POLICY_YEAR,
) -> DataFrame:
    """Run the full policy study on the stored mart and return the effect under both models.

    Writes the same tables as ``policy_effect_study``: the panel, its cell sizes, per-city changes,
    group trends, and the coefficients and fit statistics of both regressions.
    """
    warehouse_root = _open_or_load_warehouse(
        spark, data_dir, warehouse_dir, load_feeds
    ).store.root
    return run_study(
        MartPanel(spark, warehouse_root, policy_year), TableStore(spark, output_dir)
    )
