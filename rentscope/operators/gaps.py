"""Gap filling for yearly time series using a shared growth index."""

import json
import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.formula import formula


def compute_growth_index(
    yearly_df: DataFrame, series_col: str, value_col: str
) -> dict[int, float]:
    """Return a chained growth index for every year in the data, sorted by year.

    Each link is the mean log growth of series observed in both consecutive years, so series
    entering or leaving do not shift the index. Only one row per year is collected to the driver.
    """
    series_window = Window.partitionBy(series_col).orderBy("year")
    is_consecutive = F.lag("year").over(series_window) == F.col("year") - 1
    log_growth = F.when(
        is_consecutive, F.ln(value_col) - F.ln(F.lag(value_col).over(series_window))
    ).alias("growth")
    means = dict(
        sorted(
            yearly_df.select("year", log_growth).groupBy("year").avg("growth").collect()
        )
    )
    return dict(
        zip(means, map(math.exp, accumulate(mean or 0.0 for mean in means.values())))
    )


def interpolate_missing_years(
    yearly_df: DataFrame,
    series_col: str,
    value_col: str,
    growth_index: Mapping[int, float],
) -> DataFrame:
    """Return each series' ``first_year`` and a ``path`` array of its value for every index year.

    For missing years, the series' ratio to ``growth_index`` is linearly interpolated between the
    nearest observed years, or backward- and forward-filled outside the observed range.
    """

    def interpolate_year(year: Column, index_level: Column) -> Column:
        ratio = formula(
            """coalesce(v.early.ratio + (v.late.ratio - v.early.ratio)
                            * try_divide(v.year - v.early.year, v.late.year - v.early.year),
                        v.early.ratio, v.late.ratio)""",
            year=year,
            early=F.array_max(F.filter("known", lambda obs: obs.year <= year)),
            late=F.array_min(F.filter("known", lambda obs: obs.year >= year)),
        )
        return F.struct(year.alias("year"), (ratio * index_level).alias(value_col))

    years = F.from_json(F.lit(json.dumps(list(growth_index))), "array<int>")
    index_levels = F.from_json(
        F.lit(json.dumps(list(growth_index.values()))), "array<double>"
    )
    ratio = F.col(value_col) / F.map_from_arrays(years, index_levels)[F.col("year")]
    return (
        yearly_df.groupBy(series_col)
        .agg(F.collect_list(F.struct("year", ratio.alias("ratio"))).alias("known"))
        .select(
            series_col,
            F.array_min("known.year").alias("first_year"),
            F.zip_with(years, index_levels, interpolate_year).alias("path"),
        )
    )
