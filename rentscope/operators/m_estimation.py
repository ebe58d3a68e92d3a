"""Newton's method for regressions with no closed-form solution.

Each iteration computes the loss, gradient and Hessian in a single aggregation. A few iterations
reach full precision, whereas a quasi-Newton method would need dozens of passes over the data.
Rows are first deduplicated with frequency weights, so each iteration scans only distinct rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.operators.regression import INTERCEPT, fit_ols
from rentscope.operators.residuals import linear_combination, term_sql
from rentscope.runtime import materialize

# Huber's tuning constant, in residual standard deviations: 95% efficiency under normal errors.
HUBER_TUNING = 1.345

# Convergence threshold for the expected relative decrease in loss.
_TOLERANCE = 1e-12

# A step that does not reduce the loss is divided by this factor and retried.
_BACKTRACK_FACTOR = 4

# Huber loss is linear beyond its threshold. A small curvature there keeps the Hessian nonsingular
# when all rows for a term fall in the tails; it affects the steps but not the minimum.
_TAIL_CURVATURE = 1e-3


@dataclass(frozen=True)
class Loss:
    """A convex loss and its first two derivatives, as SQL in the linear predictor ``eta``."""

    value: str
    slope: str
    curvature: str


class HuberFit(NamedTuple):
    """Huber regression result. The threshold and per-term estimates are None if the OLS fit fails."""

    n: int
    threshold: float | None
    estimates: dict[str, float | None]


def count_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each distinct combination of ``columns`` as ``frequency`` and materialize the result."""
    return materialize(df.groupBy(*columns).agg(F.count("*").alias("frequency")))


def _evaluate_loss(
    weighted_df: DataFrame, terms: Sequence[str], loss: Loss, coefs: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    term_exprs = [term_sql(term) for term in terms]
    upper_indices = np.triu_indices(len(terms))
    sum_exprs = [
        "sum(_value)",
        *(f"sum(_slope * {x})" for x in term_exprs),
        *(
            f"sum(_curvature * {term_exprs[i]} * {term_exprs[j]})"
            for i, j in zip(*upper_indices)
        ),
    ]
    (totals,) = (
        weighted_df.withColumn("eta", linear_combination(terms, coefs))
        .selectExpr(
            "*",
            f"frequency * ({loss.value}) AS _value",
            f"frequency * ({loss.slope}) AS _slope",
            f"frequency * ({loss.curvature}) AS _curvature",
        )
        .selectExpr(*(f"coalesce({expr}, 0D)" for expr in sum_exprs))
        .collect()
    )
    hessian = np.empty((len(terms), len(terms)))
    hessian[upper_indices] = hessian.T[upper_indices] = totals[1 + len(terms) :]
    return totals[0], np.array(totals[1 : 1 + len(terms)]), hessian


def minimize(
    weighted_df: DataFrame,
    terms: Sequence[str],
    loss: Loss,
    initial_coefs: Sequence[float],
    ridge: float = 0.0,
    max_iter: int = 200,
) -> dict[str, float]:
    """Return the coefficients of ``terms`` that minimize the total ``frequency``-weighted loss.

    The loss includes an L2 penalty of ``ridge`` times half the sum of squared coefficients.
    Raises ``ArithmeticError`` if the solver does not converge within ``max_iter`` iterations.
    """
    coefs = np.array(initial_coefs, dtype=float)
    step = np.zeros(len(terms))
    best_loss = expected_decrease = math.inf
    for _ in range(max_iter):
        trial_coefs = coefs + step
        trial_loss, gradient, hessian = _evaluate_loss(
            weighted_df, terms, loss, trial_coefs
        )
        trial_loss = trial_loss + ridge * trial_coefs @ trial_coefs / 2
        gradient = gradient + ridge * trial_coefs
        hessian += ridge * np.eye(len(terms))
        if trial_loss < best_loss:
            coefs, best_loss = trial_coefs, trial_loss
            step = -np.linalg.solve(hessian, gradient)
            expected_decrease = -gradient @ step
        else:
            step = step / _BACKTRACK_FACTOR
            expected_decrease = expected_decrease / _BACKTRACK_FACTOR
        if expected_decrease <= _TOLERANCE * best_loss:
            return dict(zip(terms, (coefs + step).tolist()))
    raise ArithmeticError(f"no convergence within {max_iter} passes")


def huber_loss(outcome_col: str, threshold: float) -> Loss:
    """Build the Huber loss: quadratic for residuals up to ``threshold`` and linear beyond it."""
    c = f"{threshold!r}D"
    residual = f"(eta - `{outcome_col}`)"
    is_inlier = f"abs({residual}) <= {c}"
    return Loss(
        value=f"IF({is_inlier}, {residual} * {residual} / 2, {c} * (abs({residual}) - {c} / 2))",
        slope=f"IF({is_inlier}, {residual}, {c} * signum({residual}))",
        curvature=f"IF({is_inlier}, 1D, {_TAIL_CURVATURE}D * {c} / abs({residual}))",
    )


def fit_huber(df: DataFrame, outcome_col: str, regressors: Sequence[str]) -> HuberFit:
    """Fit a Huber (1964) robust regression, with the threshold fixed from an initial OLS fit."""
    df = materialize(df.select(outcome_col, *regressors).dropna())
    (ols_fit,) = fit_ols(df, outcome_col, {"start": regressors}).collect()
    if ols_fit.estimates is None:
        return HuberFit(ols_fit.n, None, dict.fromkeys(ols_fit.terms))
    threshold = HUBER_TUNING * math.sqrt(ols_fit.ssr / ols_fit.df_resid)
    weighted_df = count_frequencies(df, df.columns)
    loss = huber_loss(outcome_col, threshold)
    return HuberFit(
        ols_fit.n,
        threshold,
        minimize(weighted_df, ols_fit.terms, loss, ols_fit.estimates),
    )


def fit_logistic(
    weighted_df: DataFrame,
    outcome_col: str,
    regressors: Sequence[str],
    base_rate: float = 0.5,
) -> dict[str, float]:
    """Fit an unpenalized logistic regression of a 0/1 outcome on ``count_frequencies`` output.

    The regressors must have full rank and must not separate the outcomes. Passing the overall
    positive rate as ``base_rate`` saves one or two iterations.
    """
    probability = "(1 / (1 + exp(-eta)))"
    loss = Loss(
        value=f"greatest(eta, 0D) + log1p(exp(-abs(eta))) - `{outcome_col}` * eta",
        slope=f"{probability} - `{outcome_col}`",
        curvature=f"{probability} * (1 - {probability})",
    )
    initial_coefs = [math.log(base_rate / (1 - base_rate)), *[0.0] * len(regressors)]
    return minimize(weighted_df, [INTERCEPT, *regressors], loss, initial_coefs)
