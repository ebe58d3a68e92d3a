"""Residual diagnostics for checking regression assumptions.

These operators make a second pass over the data. Their ``fits`` argument is the collected output
of ``fit_ols``, one row per model.
"""

import math
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rentscope.functions.distributions import chi_square_p_value
from rentscope.functions.formula import formula
from rentscope.operators.ordering import with_lag
from rentscope.operators.regression import INTERCEPT, with_t_inference

OMNIBUS_MIN_ROWS = 8

# A clustered variance below this fraction of the classical one is rounding error; treat it as zero.
_ZERO_VARIANCE_TOLERANCE = 1e-18

# The omnibus test converts skewness (D'Agostino, 1970) and kurtosis (Anscombe and Glynn, 1983) to
# z-scores. These are the papers' constants for sample size m.
_OMNIBUS_CONSTANTS = {
    "w": """sqrt(6 * (m * m + 27 * m - 70) * (m + 1) * (m + 3)
                 / ((m - 2) * (m + 5) * (m + 7) * (m + 9)) - 2) - 1""",
    "c": """6 * (m * m - 5 * m + 2) / ((m + 7) * (m + 9))
            * sqrt(6 * (m + 3) * (m + 5) / (m * (m - 2) * (m - 3)))""",
    "skew_error": "sqrt(6 * (m - 2) / ((m + 1) * (m + 3)))",
    "kurtosis_mean": "3 * (m - 1) / (m + 1)",
    "kurtosis_error": "sqrt(24 * m * (m - 2) * (m - 3) / (pow(m + 1, 2) * (m + 3) * (m + 5)))",
}
_OMNIBUS_SQL = """
    pow(asinh(skew / skew_error * sqrt((w - 1) / 2)), 2) / (ln(w) / 2)
    + pow(1 - 2 / (9 * v.a) - cbrt(try_divide(
          1 - 2 / v.a, 1 + (kurtosis - kurtosis_mean) / kurtosis_error * sqrt(2 / (v.a - 4)))), 2)
      / (2 / (9 * v.a))
"""


def term_sql(term: str) -> str:
    """Return the SQL expression for a model term."""
    return "1D" if term == INTERCEPT else f"`{term}`"


def linear_combination(terms: Sequence[str], weights: Iterable[float]) -> Column:
    """Return the row-wise weighted sum of model terms."""
    products = (
        f"{float(weight)!r}D * {term_sql(term)}" for term, weight in zip(terms, weights)
    )
    return F.expr(" + ".join(products))


def residual(outcome: str, fit: Row) -> Column:
    """Return the outcome minus its fitted value, or null if the model was not identified."""
    if fit.estimates is None:
        return F.lit(None).cast("double")
    return F.col(outcome) - linear_combination(fit.terms, fit.estimates)


def _residuals(outcome: str, fits: Sequence[Row]) -> dict[str, Column]:
    return {
        f"residual_{index}": residual(outcome, fit) for index, fit in enumerate(fits)
    }


def normality_tests(df: DataFrame, outcome: str, fits: Sequence[Row]) -> DataFrame:
    """Compute residual skewness, kurtosis, and the Jarque-Bera and omnibus tests per model."""
    residuals = _residuals(outcome, fits)
    # Residuals have zero mean, so their raw moments equal their central moments.
    moment_structs = [
        F.struct(
            F.lit(fit.model).alias("model"),
            F.count("*").alias("n"),
            F.expr(f"avg({e} * {e} * {e}) / pow(avg({e} * {e}), 1.5) AS skew"),
            F.expr(f"avg({e} * {e} * {e} * {e}) / pow(avg({e} * {e}), 2) AS kurtosis"),
        )
        for e, fit in zip(residuals, fits)
    ]
    omnibus = formula(
        _OMNIBUS_SQL, a=F.expr("6 + 8 / c * (2 / c + sqrt(1 + 4 / (c * c)))")
    )
    return (
        df.withColumns(residuals)
        .agg(
            F.array(*moment_structs).alias("shapes"),
            F.expr(f"IF(count(*) >= {OMNIBUS_MIN_ROWS}, double(count(*)), NULL) AS m"),
        )
        .selectExpr(
            "inline(shapes)",
            *(f"{sql} AS {name}" for name, sql in _OMNIBUS_CONSTANTS.items()),
        )
        .withColumns(
            {
                "jarque_bera": F.expr(
                    "n / 6 * (pow(skew, 2) + pow(kurtosis - 3, 2) / 4)"
                ),
                "omnibus": omnibus,
            }
        )
        .select(
            "model",
            "n",
            "skew",
            "kurtosis",
            "jarque_bera",
            chi_square_p_value("jarque_bera", 2).alias("jarque_bera_p"),
            "omnibus",
            chi_square_p_value("omnibus", 2).alias("omnibus_p"),
        )
    )


def condition_number(fit: Row) -> float | None:
    """Return the ratio of the design matrix's largest singular value to its smallest."""
    return None if fit.inverse is None else math.sqrt(np.linalg.cond(fit.inverse))


def serial_correlation(
    sorted_df: DataFrame, outcome: str, fits: Sequence[Row]
) -> DataFrame:
    """Return each model's Durbin-Watson statistic (in ``sorted_df`` order) and condition number."""
    residuals = _residuals(outcome, fits)
    statistics = [
        F.struct(
            F.lit(fit.model).alias("model"),
            F.count("*").alias("n"),
            F.expr(
                f"sum(pow({name} - previous_{name}, 2)) / sum(pow({name}, 2)) AS durbin_watson"
            ),
            F.lit(condition_number(fit)).cast("double").alias("condition_number"),
        )
        for name, fit in zip(residuals, fits)
    ]
    lagged_df = with_lag(sorted_df.withColumns(residuals), list(residuals))
    return lagged_df.agg(F.array(*statistics).alias("models")).select(
        F.inline("models")
    )


def clustered_coefficients(
    df: DataFrame, outcome: str, fit: Row, cluster_col: str
) -> DataFrame:
    """Return the coefficient table with sandwich standard errors clustered by ``cluster_col``.

    A row's influence on a coefficient is its residual times a fixed linear combination of its
    terms. Squaring the per-cluster sums of influence gives the diagonal of the sandwich estimator
    without building its middle matrix.
    """
    n_terms = len(fit.terms)
    residual_col = residual(outcome, fit)
    inverse = fit.inverse or np.zeros((n_terms, n_terms))
    influence_df = df.groupBy(cluster_col).agg(
        *(
            F.sum(residual_col * linear_combination(fit.terms, weights)).alias(
                f"pull_{index}"
            )
            for index, weights in enumerate(inverse)
        )
    )
    residual_variance = fit.ssr / fit.df_resid if fit.ssr else 0.0
    term_structs = [
        F.struct(
            F.lit(term).alias("term"),
            F.lit(fit.estimates and fit.estimates[index])
            .cast("double")
            .alias("estimate"),
            F.lit(float(residual_variance * inverse[index][index])).alias("classical"),
            F.sum(F.pow(f"pull_{index}", 2)).alias("sandwich"),
        )
        for index, term in enumerate(fit.terms)
    ]
    small_sample_correction = (
        f"try_divide(clusters, clusters - 1) * try_divide(n - 1, n - {n_terms})"
    )
    variance = f"IF(sandwich < {_ZERO_VARIANCE_TOLERANCE} * classical, 0D, sandwich * {small_sample_correction})"
    estimates_df = (
        influence_df.agg(
            F.count("*").alias("clusters"), F.array(*term_structs).alias("terms")
        )
        .select(F.lit(fit.n).cast("bigint").alias("n"), "clusters", F.inline("terms"))
        .selectExpr("*", "clusters - 1 AS df", f"sqrt({variance}) AS std_error")
        .drop("classical", "sandwich")
    )
    return with_t_inference(estimates_df, "df")
