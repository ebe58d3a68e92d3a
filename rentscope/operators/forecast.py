"""One-year-ahead forecasts of positive time series, using per-series trends and fitted corrections."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.formula import formula
from rentscope.functions.numeric import clamp
from rentscope.operators.m_estimation import HUBER_TUNING, huber_loss, minimize
from rentscope.operators.regression import INTERCEPT
from rentscope.operators.residuals import linear_combination
from rentscope.runtime import materialize

# Number of most recent observations used to fit each series' trend line.
TREND_POINTS = 10

_TERMS = (INTERCEPT, "doubt", "doubtful_trend", "surprise", "mild_surprise")

# Converts a median absolute deviation (MAD) to a standard deviation, assuming normality.
_SIGMA_PER_MAD = 1.4826

# Bin width for computing the median absolute error. Also sets a lower bound on the scale.
_ERROR_STEP = 1e-4

# Round coefficients so that floating-point summation order does not affect forecasts.
_COEFFICIENT_PLACES = 8


def _median(values: Column) -> Column:
    median_sql = "(get(v.sorted, (size(v.sorted) - 1) div 2) + get(v.sorted, size(v.sorted) div 2)) / 2"
    return formula(median_sql, sorted=F.sort_array(values))


def _with_robust_trend(
    yearly_df: DataFrame, series_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add a rolling log-linear trend per series, using medians for robustness to outliers.

    ``trend`` is the slope and ``level`` is the fitted log value for the current year. ``noise`` is
    the median absolute residual and ``surprise`` is the latest residual. ``actual`` is next year's
    value and ``error`` is its log residual from the extrapolated trend.
    """
    series_window = Window.partitionBy(*series_cols).orderBy("year")
    year = F.col("year")
    recent_points = F.collect_list(F.struct(year, F.ln(value_col).alias("log")))
    actual = F.when(
        F.lead(year).over(series_window) == year + 1,
        F.lead(value_col).over(series_window),
    )
    # Compute slopes between pairs of points half a window apart (Theil, 1950).
    slopes_sql = """transform(slice(points, size(points) div 2 + 1, size(points)), (late, early) ->
        try_divide(late.log - points[early].log, late.year - points[early].year))"""
    return (
        yearly_df.select(
            "*",
            actual.alias("actual"),
            recent_points.over(series_window.rowsBetween(1 - TREND_POINTS, 0)).alias(
                "points"
            ),
        )
        .withColumn("trend", F.zeroifnull(_median(F.expr(slopes_sql))))
        .withColumn(
            "levels", F.expr("transform(points, p -> p.log + trend * (year - p.year))")
        )
        .withColumn("level", _median(F.col("levels")))
        .select(
            *yearly_df.columns,
            "actual",
            "trend",
            "level",
            F.size("points").alias("n_points"),
            _median(F.expr("transform(levels, other -> abs(other - level))")).alias(
                "noise"
            ),
            (F.ln(value_col) - F.col("level")).alias("surprise"),
            F.expr("ln(actual) - level - trend AS error"),
        )
    )


def _with_regressors(df: DataFrame, scale: float) -> DataFrame:
    """Add the regressors. ``doubt`` is trend uncertainty, from 0 (stable) to 1 (noisy or too few points)."""
    uncertainty = F.when(
        F.col("n_points") > 3, F.tanh(8 * F.col("noise") / scale)
    ).otherwise(1.0)
    return df.withColumns(
        {
            "doubt": uncertainty,
            "doubtful_trend": uncertainty * F.col("trend"),
            "mild_surprise": 3 * scale * F.tanh(F.col("surprise") / (3 * scale)),
        }
    )


def forecast_next_year(
    yearly_df: DataFrame, series_cols: Sequence[str], value_col: str, cutoff_year: int
) -> DataFrame:
    """Return next year's ``predicted`` and ``actual`` values for each series in ``cutoff_year``.

    ``yearly_df`` has one row per series and ``year``. The baseline extrapolates each series' trend
    without capping its slope. A pooled Huber regression then fits the corrections: how much noisy
    trends shrink towards the common trend, and how much small and large residuals persist. The
    error scale is estimated from the data and a ridge penalty shrinks the corrections to zero on
    small samples, so the same model applies at any data size. Values after ``cutoff_year`` are
    used only for ``actual``.
    """
    trends_df = materialize(
        _with_robust_trend(yearly_df, series_cols, value_col).filter(
            F.col("year") <= cutoff_year
        )
    )
    train_df = trends_df.filter((F.col("year") < cutoff_year) & F.isnotnull("error"))
    (median_steps,) = train_df.agg(
        F.median(F.round(F.abs("error") / _ERROR_STEP))
    ).first()
    scale = _SIGMA_PER_MAD * _ERROR_STEP * max(median_steps or 0, 1)

    weighted_df = _with_regressors(train_df, scale).withColumn("frequency", F.lit(1))
    loss = huber_loss("error", HUBER_TUNING * scale)
    coefs = minimize(weighted_df, _TERMS, loss, [0.0] * len(_TERMS), ridge=scale**2)
    correction = linear_combination(
        _TERMS, (round(coef, _COEFFICIENT_PLACES) for coef in coefs.values())
    )
    prediction = F.exp(F.col("level") + F.col("trend") + correction)
    clamped_prediction = clamp(prediction, sys.float_info.min, sys.float_info.max)
    latest_df = _with_regressors(trends_df.filter(F.col("year") == cutoff_year), scale)
    return latest_df.select(
        *series_cols, value_col, "actual", clamped_prediction.alias("predicted")
    )
