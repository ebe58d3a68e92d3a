"""Direct solver for two-way fixed effects on an unbalanced panel."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rentscope.runtime import materialize, run_concurrently

# The exposure is collinear with the fixed effects if at most this fraction of its variation remains.
_COLLINEARITY_TOLERANCE = 1e-9


class TwoWayFit(NamedTuple):
    """Panel dimensions and the estimate, which is None if the fixed effects absorb the exposure."""

    n: int
    series_count: int
    period_count: int
    estimate: float | None


def _summarize_series(
    df: DataFrame,
    series_cols: Sequence[str],
    period_col: str,
    exposure_col: str,
    outcome_col: str,
) -> DataFrame:
    """Aggregate to one row per series, with its means and an array of per-period sums."""
    cells_df = (
        df.select(
            *series_cols,
            F.col(period_col).alias("period"),
            F.col(exposure_col).cast("double").alias("x"),
            F.col(outcome_col).alias("y"),
        )
        .groupBy(*series_cols, "period")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(x) AS sum_x"),
            F.expr("sum(y) AS sum_y"),
            F.expr("sum(x * x) AS sum_xx"),
            F.expr("sum(x * y) AS sum_xy"),
        )
    )
    return cells_df.groupBy(*series_cols).agg(
        F.expr(
            "collect_list(struct(period, n, sum_x, sum_y, sum_xx, sum_xy)) AS cells"
        ),
        F.expr("sum(n) AS size"),
        F.expr("sum(sum_x) / sum(n) AS mean_x"),
        F.expr("sum(sum_y) / sum(n) AS mean_y"),
    )


def _period_normal_equations(series_stats_df: DataFrame) -> DataFrame:
    """Compute the normal equation sums for each period after demeaning within each series."""
    return (
        series_stats_df.select(
            "mean_x", "mean_y", F.posexplode("cells").alias("place", "cell")
        )
        .select("*", "cell.*")
        .groupBy("period")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("count_if(place = 0) AS series"),
            F.expr("sum(sum_x - n * mean_x) AS x"),
            F.expr("sum(sum_y - n * mean_y) AS y"),
            F.expr("sum(sum_xx - sum_x * mean_x) AS xx"),
            F.expr("sum(sum_xy - sum_x * mean_y) AS xy"),
        )
    )


def _period_cross_products(series_stats_df: DataFrame) -> DataFrame:
    """Compute the cross product induced by demeaning for each pair of periods sharing a series."""
    return (
        series_stats_df.select("size", "cells", F.explode("cells").alias("one"))
        .select("size", "one", F.explode("cells").alias("other"))
        .filter("one.period <= other.period")
        .groupBy("one.period", "other.period")
        .agg(F.expr("sum(one.n / size * other.n)"))
    )


def _solve_slope(
    equations: Sequence[Row], cross_products: Sequence[Row]
) -> float | None:
    """Solve for the slope of y on x after partialling out period effects (Frisch-Waugh-Lovell)."""
    periods, n, _, x, y, xx, xy = map(np.array, zip(*equations))
    *period_pairs, products = zip(*cross_products)
    row_idx, col_idx = np.searchsorted(periods, period_pairs)
    cross_matrix = np.zeros((len(periods), len(periods)))
    cross_matrix[row_idx, col_idx] = cross_matrix[col_idx, row_idx] = products
    gram_matrix = np.diag(n) - cross_matrix

    # Each connected component has one redundant period; drop the corresponding zero eigenvalue.
    scale = np.sqrt(n)
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix / np.outer(scale, scale))
    is_nonzero = eigenvalues > _COLLINEARITY_TOLERANCE
    whitening_matrix = (
        eigenvectors[:, is_nonzero].T
        / scale
        / np.sqrt(eigenvalues[is_nonzero])[:, None]
    )
    x_projected = whitening_matrix @ x
    y_projected = whitening_matrix @ y

    residual_xx = xx.sum() - x_projected @ x_projected
    residual_xy = xy.sum() - x_projected @ y_projected
    return (
        float(residual_xy / residual_xx)
        if residual_xx > _COLLINEARITY_TOLERANCE * xx.sum()
        else None
    )


def fit_two_way(
    df: DataFrame,
    series_cols: Sequence[str],
    period_col: str,
    exposure_col: str,
    outcome_col: str,
) -> TwoWayFit:
    """Estimate the effect of ``exposure_col`` with fixed effects per series and integer period.

    Series effects are absorbed by demeaning, so any number of series is supported. This leaves one
    linear equation per calendar period, a system small enough to solve exactly on the driver.
    """
    series_stats_df = materialize(
        _summarize_series(df, series_cols, period_col, exposure_col, outcome_col).drop(
            *series_cols
        )
    )
    equations, cross_products = run_concurrently(
        df.sparkSession,
        _period_normal_equations(series_stats_df).collect,
        _period_cross_products(series_stats_df).collect,
    )
    if not equations:
        return TwoWayFit(0, 0, 0, None)
    return TwoWayFit(
        n=sum(equation.n for equation in equations),
        series_count=sum(equation.series for equation in equations),
        period_count=len(equations),
        estimate=_solve_slope(sorted(equations), cross_products),
    )
