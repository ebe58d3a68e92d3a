"""The rent panel used as input by all policy jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import study
from rentscope.functions.numeric import finite_or_null, is_finite
from rentscope.functions.periods import before_year
from rentscope.operators.did import post_flag
from rentscope.operators.joins import lookup_join
from rentscope.sources.tables import read_table
from rentscope.warehouse.schema import DIM_CITY, DIM_PROPERTY_TYPE, MART
from rentscope.warehouse.storage import Warehouse
from rentscope.warehouse.yearly import annual_rates

EFFECT_TERM = "treated_post"
BASELINE = ("treated", "post", EFFECT_TERM)
CONTROLLED = (*BASELINE, "rate")
MODELS = {"baseline": BASELINE, "controlled": CONTROLLED}


def with_design_columns(df: DataFrame, policy_year: int) -> DataFrame:
    """Add the regression's indicator columns, derived from ``year`` and ``treatment_group``."""
    treated = F.col("treatment_group")
    post = post_flag("year", policy_year)
    return df.withColumns(
        {"treated": treated, "post": post, EFFECT_TERM: treated * post}
    )


@dataclass(frozen=True)
class RentPanel:
    """Views of the annual extract as a panel of cities, unit types and years.

    Each row has the extract's ``geo_id``, ``unit_id``, ``unit_type`` and ``reference_period``, its
    ``year`` and finite ``rent``, the matching city's name, code and ``treatment_group``, and the
    indicators ``treated``, ``post`` and ``treated_post``. Duplicate source rows are dropped.
    """

    spark: SparkSession
    data_dir: str
    policy_year: int = study.POLICY_YEAR

    @property
    def before_policy(self) -> Column:
        """The predicate that filters the extract to pre-policy years."""
        return before_year("reference_period", self.policy_year)

    def extract(self) -> DataFrame:
        """Return the deduplicated annual rents, including invalid rows."""
        return read_table(self.spark, self.data_dir, "annual_rents").distinct()

    def rows(self, *conditions: Column) -> DataFrame:
        """Return rows with a date and a known city, applying any ``conditions`` to the extract."""
        extract = self.extract().filter("reference_period IS NOT NULL")
        for condition in conditions:
            extract = extract.filter(condition)
        points = extract.select(
            "geo_id",
            "unit_id",
            "unit_type",
            "reference_period",
            F.year("reference_period").alias("year"),
            finite_or_null("avg_rent_cad").alias("rent"),
        )
        cities = self._cities().select("geo_id", *study.CITY_KEY, "treatment_group")
        return with_design_columns(
            lookup_join(points, cities, ["geo_id"]), self.policy_year
        )

    def observed(self, *conditions: Column) -> DataFrame:
        """Return the rows that have a finite rent and belong to the treated or control group."""
        return self.rows(is_finite("avg_rent_cad"), *conditions).filter(
            "treated IN (0, 1)"
        )

    def of_size(self, unit_type: str, *conditions: Column) -> DataFrame:
        """Return the observed rows for one unit type."""
        return self.observed(F.col("unit_type") == unit_type, *conditions)

    def with_rate(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add each year's mean policy rate as ``rate``."""
        # Safe to broadcast: the rates table has only one row per year.
        return df.join(F.broadcast(self._rates().toDF("year", "rate")), "year", how)

    def sample(self, *conditions: Column) -> DataFrame:
        """Return observed rows for years with a rate, so that all models use the same sample."""
        return self.with_rate(self.observed(*conditions), "inner")

    def _cities(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "cities")

    def _rates(self) -> DataFrame:
        return annual_rates(
            read_table(self.spark, self.data_dir, "daily_rates"), "policy_rate"
        )


class MartPanel(RentPanel):
    """A rent panel backed by the warehouse mart in ``data_dir``, with its dimension keys as ids."""

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.data_dir)

    def extract(self) -> DataFrame:
        """Return the mart's rents, one row per city, unit type and year."""
        return self._warehouse.denormalized(MART, [DIM_PROPERTY_TYPE]).selectExpr(
            "city_id AS geo_id",
            "property_type_id AS unit_id",
            "type_name AS unit_type",
            "make_date(year, 1, 1) AS reference_period",
            "avg_rent_cad",
        )

    def _cities(self) -> DataFrame:
        return self._warehouse.read(DIM_CITY).withColumnRenamed("city_id", "geo_id")

    def _rates(self) -> DataFrame:
        return (
            self._warehouse.read(MART)
            .select("year", "avg_policy_rate")
            .dropna()
            .distinct()
        )
