"""Ordinary least squares as an aggregate.

One pass reduces the rows to their means and centred cross-products. Any number of models on
those columns is then solved from that single row with the sweep operator (Goodnight, 1979), so a
fit is a lazy DataFrame like any other, and can be made for every group of a key at once.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.functions.distributions import (
    f_p_value,
    student_critical_value,
    student_p_value,
)

INTERCEPT = "intercept"

# A column counts as fully explained once this little is left of its centred sum of squares,
# or, if it is constant, of its raw one. What remains then is rounding error.
_COLLINEARITY_TOLERANCE = 1e-11
_ZERO_VARIANCE_TOLERANCE = 1e-24

# Sweeping a regressor's pivot adds it to the model. Among the swept terms the matrix then holds
# minus the inverse of X'X; its last column holds their coefficients, and the residual sum of
# squares. The pivot of a fully explained regressor turns the whole matrix into null.
_SWEEP_SQL = """
    aggregate(pivots, matrix, (m, p) ->
        IF(m[p][p] > negligible[p],
           transform(m, (line, i) -> transform(line, (cell, j) -> CASE
               WHEN i = p AND j = p THEN -1 / m[p][p]
               WHEN i = p OR j = p THEN cell / m[p][p]
               ELSE cell - line[p] * m[p][j] / m[p][p] END)),
           NULL))
"""


def _array_sql(items: Sequence[str]) -> str:
    return f"array({', '.join(items)})"


def _cross_products(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str], absorb: Sequence[str]
) -> DataFrame:
    """Per key, the ``matrix`` of an intercept and ``columns``, with the intercept already swept."""
    axes = range(1, len(columns) + 1)
    pairs = list(combinations_with_replacement(axes, 2))
    values = [f"double(`{name}`) AS x{i}" for i, name in zip(axes, columns)]
    moments = (
        rows.dropna(subset=list(columns))
        .select(*keys, *absorb, *map(F.expr, values))
        .groupBy(*keys, *absorb)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("1L AS intercepts"),
            *(F.expr(f"avg(x{i}) AS m{i}") for i in axes),
            *(
                F.expr(f"covar_pop(x{i}, x{j}) * count(*) AS s{i}_{j}")
                for i, j in pairs
            ),
        )
    )
    if absorb:
        moments = moments.groupBy(*keys).agg(
            F.expr("coalesce(sum(n), 0) AS n"),
            F.expr("count(*) AS intercepts"),
            *(F.expr(f"sum(n * m{i}) / sum(n) AS m{i}") for i in axes),
            *(F.expr(f"sum(s{i}_{j}) AS s{i}_{j}") for i, j in pairs),
        )
    first_line = _array_sql(["try_divide(-1D, n)", *(f"m{j}" for j in axes)])
    lines = [
        _array_sql([f"m{i}", *(f"s{min(i, j)}_{max(i, j)}" for j in axes)])
        for i in axes
    ]
    negligible = [
        f"{_COLLINEARITY_TOLERANCE} * s{i}_{i} + {_ZERO_VARIANCE_TOLERANCE} * n * m{i} * m{i}"
        for i in axes
    ]
    return moments.select(
        *keys,
        "n",
        "intercepts",
        F.expr(f"{_array_sql([first_line, *lines])} AS matrix"),
        F.expr(f"{_array_sql(['0D', *negligible])} AS negligible"),
    )


def fit_ols(
    rows: DataFrame,
    outcome: str,
    models: Mapping[str, Sequence[str]],
    keys: Sequence[str] = (),
    absorb: Sequence[str] = (),
) -> DataFrame:
    """Regress ``outcome`` on the regressors of each named model: one row per key and ``model``.

    All models use the rows that are complete for all of them. Each has one intercept, or one per
    distinct value of the ``absorb`` columns; those fixed effects are removed by centring within
    each value and are not reported.

    A row holds ``n``, ``intercepts``, ``terms``, their ``estimates``, the ``inverse`` of X'X,
    ``df_resid``, and the residual and centred total sums of squares ``ssr`` and ``sst``. The last
    five are null if the model lacks full rank or leaves no residual variance.
    """
    regressors = list(
        dict.fromkeys(name for names in models.values() for name in names)
    )
    place = {name: index for index, name in enumerate(regressors, 1)}
    y = len(regressors) + 1
    specifications = [
        F.struct(
            F.lit(model).alias("model"),
            F.lit(list(names) if absorb else [INTERCEPT, *names]).alias("terms"),
            F.lit([place[name] for name in names]).cast("array<int>").alias("pivots"),
        )
        for model, names in models.items()
    ]
    shown = "pivots" if absorb else "array_prepend(pivots, 0)"
    df_resid = "n - intercepts - size(pivots)"
    identified = f"{df_resid} > 0 AND swept[{y}][{y}] > negligible[{y}]"
    results = {
        "estimates": f"transform({shown}, i -> swept[i][{y}])",
        "inverse": f"transform({shown}, i -> transform({shown}, j -> -swept[i][j]))",
        "df_resid": df_resid,
        "ssr": f"swept[{y}][{y}]",
        "sst": f"matrix[{y}][{y}]",
    }
    return (
        _cross_products(rows, [*regressors, outcome], keys, absorb)
        .select("*", F.inline(F.array(*specifications)))
        .withColumn("swept", F.expr(_SWEEP_SQL))
        .select(
            *keys,
            "model",
            "n",
            "intercepts",
            "terms",
            *(
                F.expr(f"IF({identified}, {sql}, NULL) AS {name}")
                for name, sql in results.items()
            ),
        )
    )


def with_t_inference(estimates: DataFrame, df: str, alpha: float = 0.05) -> DataFrame:
    """Add ``t_value``, ``p_value``, ``ci_low`` and ``ci_high`` to an estimate and its error."""
    return (
        estimates.withColumn("t_value", F.try_divide("estimate", "std_error"))
        .withColumns(
            {
                "p_value": student_p_value("t_value", df),
                "_t": student_critical_value(alpha, df),
            }
        )
        .selectExpr(
            "*",
            "estimate - _t * std_error AS ci_low",
            "estimate + _t * std_error AS ci_high",
        )
        .drop("_t")
    )


def coefficient_table(fits: DataFrame, alpha: float = 0.05) -> DataFrame:
    """One row per fit and ``term``: its estimate, classical standard error, test and interval."""
    per_term = fits.select("*", F.posexplode("terms").alias("_i", "term")).selectExpr(
        "*",
        "estimates[_i] AS estimate",
        "sqrt(ssr / df_resid * inverse[_i][_i]) AS std_error",
    )
    return with_t_inference(
        per_term.drop("_i", "terms", "estimates", "inverse"), "df_resid", alpha
    )


def fit_statistics(fits: DataFrame) -> DataFrame:
    """Add R squared, the F test, the log-likelihood and both information criteria to each fit."""
    return (
        fits.selectExpr(
            "*",
            "n - intercepts - df_resid AS df_model",
            "1 - ssr / sst AS r_squared",
            "1 - ssr / sst * (n - intercepts) / df_resid AS adj_r_squared",
            "-n / 2 * (ln(2 * pi() * ssr / n) + 1) AS log_likelihood",
        )
        .selectExpr(
            "*",
            "try_divide(sst - ssr, df_model) / (ssr / df_resid) AS f_value",
            "2 * (n - df_resid) - 2 * log_likelihood AS aic",
            "ln(n) * (n - df_resid) - 2 * log_likelihood AS bic",
        )
        .withColumn("f_p_value", f_p_value("f_value", "df_model", "df_resid"))
    )
