"""Tail probabilities and critical values, evaluated in the JVM.

Spark SQL has no special functions, so these call the Apache Commons Math classes that ship with
Spark. Each call costs microseconds, so apply them to aggregated rows rather than raw data.
"""

from pyspark.sql import Column

from rentscope.functions.formula import formula

# Smaller p-values are reported as 0 because they are too close to double underflow to be accurate.
MIN_P_VALUE = 1e-300

# Above this, the beta function loses precision but a corrected normal approximation does not.
_LARGE_DF = 100_000
_BISECTION_ITERATIONS = 60


def _special_function_sql(method: str, *args: str) -> str:
    class_name, method_name = f"org.apache.commons.math3.special.{method}".rsplit(
        ".", 1
    )
    return f"double(reflect('{class_name}', '{method_name}', {', '.join(args)}))"


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _normal_two_tailed_sql(z: str) -> str:
    return _special_function_sql("Erf.erfc", f"({z}) / sqrt(2)")


def _student_two_tailed_sql(t: str, df: str) -> str:
    # Hill's (1970) normalising transformation of t.
    approx_z_squared = f"({df} - 0.5D) * log1p({t} * {t} / {df})"
    z = f"sqrt({approx_z_squared}) * (1 + ({approx_z_squared} + 3) / (48 * pow({df} - 0.5D, 2)))"
    beta_tail = _special_function_sql(
        "Beta.regularizedBeta", f"{df} / ({df} + {t} * {t})", f"{df} / 2", "0.5D"
    )
    return f"IF({df} > {_LARGE_DF}, {_normal_two_tailed_sql(z)}, {beta_tail})"


def _bisect_sql(predicate: str, low: int, high: int) -> str:
    """Build SQL that bisects ``low..high`` to find the ``x`` where ``predicate`` becomes false."""
    midpoint = f"reached + {high - low} * pow(0.5D, halvings)"
    step = _let_sql("x", midpoint, f"IF({predicate}, x, reached)")
    return f"aggregate(sequence(1, {_BISECTION_ITERATIONS}), {low}D, (reached, halvings) -> {step})"


def _p_value(tail: str, is_defined: str, **inputs: Column | str) -> Column:
    thresholded = _let_sql("p", tail, f"IF(p < {MIN_P_VALUE}, 0D, p)")
    return formula(f"IF({is_defined}, {thresholded}, NULL)", **inputs)


def chi_square_p_value(statistic: Column | str, df: int = 1) -> Column:
    """Return the upper-tail probability of the chi-square distribution."""
    tail = _special_function_sql(
        "Gamma.regularizedGammaQ", f"{df / 2}D", "v.statistic / 2"
    )
    return _p_value(tail, "v.statistic >= 0", statistic=statistic)


def student_p_value(t: Column | str, df: Column | str) -> Column:
    """Return the two-sided p-value for Student's t, or null if ``df`` is not positive."""
    return _p_value(
        _student_two_tailed_sql("v.t", "v.df"),
        "v.t IS NOT NULL AND v.df > 0",
        t=t,
        df=df,
    )


def f_p_value(
    f: Column | str, df_model: Column | str, df_resid: Column | str
) -> Column:
    """Return the upper-tail probability of the F distribution."""
    x = "v.resid / (v.resid + v.model * v.f)"
    tail = _special_function_sql(
        "Beta.regularizedBeta", x, "v.resid / 2", "v.model / 2"
    )
    return _p_value(
        tail, "v.f >= 0 AND v.resid > 0", f=f, model=df_model, resid=df_resid
    )


def student_critical_value(alpha: float, df: Column | str) -> Column:
    """Return the two-sided critical t value at ``alpha``, or null if ``df`` is not positive."""
    log_t = _bisect_sql(
        f"{_student_two_tailed_sql('exp(x)', 'v.df')} > {alpha}D", -40, 40
    )
    return formula(f"IF(v.df > 0, exp({log_t}), NULL)", df=df)


def minimum_detectable_effect(alpha: Column | str, power: Column | str) -> Column:
    """Return the minimum detectable effect of a two-sided z-test, in standard errors.

    Power includes rejections in both tails. Requires ``0 < alpha < power < 1``.
    """
    z = formula(
        _bisect_sql(f"{_normal_two_tailed_sql('x')} > v.alpha", 0, 40), alpha=alpha
    )
    is_underpowered = f"{_normal_two_tailed_sql('v.z - x')} + {_normal_two_tailed_sql('v.z + x')} < 2 * v.power"
    return formula(_bisect_sql(is_underpowered, 0, 50), z=z, power=power)
