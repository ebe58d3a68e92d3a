"""Hypothesis tests, confidence intervals and effect sizes for control ``a`` and treatment ``b``.

Binary outcomes are passed as ``struct<n, successes>`` and continuous outcomes as summaries from
``moments``. Results are returned as structs, with null in any field that is undefined.
"""

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentscope.functions.distributions import chi_square_p_value, student_p_value
from rentscope.functions.moments import sample_variance

# Lift intervals use the conventional 95% z value, rounded to two decimal places.
LIFT_Z = 1.96

# An effect size gets the first label whose upper bound exceeds its absolute value.
EFFECT_LABELS = (("Small", 0.2), ("Medium", 0.5), ("Large", float("inf")))


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def binomial_counts(outcome: Column | str) -> Column:
    """Aggregate a 0/1 outcome into ``n`` and ``successes``, ignoring nulls."""
    return _named_struct(
        n=F.count(outcome), successes=F.coalesce(F.sum(outcome), F.lit(0))
    )


def success_rate(arm: Column) -> Column:
    """Return the proportion of successes, or null for an empty arm."""
    return F.try_divide(arm["successes"], arm["n"])


def cohens_h(rate_a: Column | str, rate_b: Column | str) -> Column:
    """Return the difference between two rates on the variance-stabilising arcsine scale."""
    return 2 * (F.asin(F.sqrt(rate_b)) - F.asin(F.sqrt(rate_a)))


def effect_label(effect_size: Column) -> Column:
    """Classify an effect size as Small, Medium or Large."""
    magnitude = F.abs(effect_size)
    return F.coalesce(
        *(F.when(magnitude < bound, label) for label, bound in EFFECT_LABELS)
    )


def wilson_interval(arm: Column, alpha: float) -> Column:
    """Return a non-empty arm's ``rate``, Wilson (1927) score interval and error-bar lengths."""
    z = NormalDist().inv_cdf(1 - alpha / 2)
    n = arm["n"]
    successes = arm["successes"]
    rate = success_rate(arm)
    centre = (successes + z * z / 2) / (n + z * z)
    margin = z * F.sqrt(successes * (1 - rate) + z * z / 4) / (n + z * z)
    low = F.when(successes == 0, 0.0).otherwise(centre - margin)
    high = F.when(successes == n, 1.0).otherwise(centre + margin)
    return _named_struct(
        rate=rate,
        ci_low=low,
        ci_high=high,
        error_low=rate - low,
        error_high=high - rate,
    )


def chi_square_test(a: Column, b: Column) -> Column:
    """Test independence of arm and outcome in a 2x2 table, with Yates' (1934) correction."""
    n_a = a["n"].cast("double")
    n_b = b["n"].cast("double")
    n_total = n_a + n_b
    successes = a["successes"] + b["successes"]
    failures = n_total - successes
    # All four cells have the same absolute deviation from their expected counts.
    deviation = F.try_divide(
        F.abs(a["successes"] * n_b - b["successes"] * n_a), n_total
    )
    corrected = F.greatest(deviation - 0.5, F.lit(0.0))
    statistic = F.try_divide(
        F.pow(corrected, 2) * F.pow(n_total, 3), (n_a * n_b) * (successes * failures)
    )
    return _named_struct(
        min_expected=F.try_divide(
            F.least(n_a, n_b) * F.least(successes, failures), n_total
        ),
        chi_square=statistic,
        p_value=chi_square_p_value(statistic),
    )


def sample_ratio_mismatch_test(n_a: Column, n_b: Column) -> Column:
    """Test whether the two arm sizes are consistent with a 50/50 split."""
    statistic = F.try_divide(F.pow(n_a - n_b, 2), n_a + n_b)
    return _named_struct(chi_square=statistic, p_value=chi_square_p_value(statistic))


def _pooled_stddev(a: Column, b: Column) -> Column:
    sum_squares = a["squares"] + b["squares"]
    is_defined = (F.least(a["n"], b["n"]) >= 2) & (sum_squares > 0)
    return F.when(is_defined, F.sqrt(F.try_divide(sum_squares, a["n"] + b["n"] - 2)))


def pooled_t_test(a: Column, b: Column) -> Column:
    """Run a two-sided Student's t-test. ``t_value`` is negative when ``b`` has the higher mean."""
    std_error = _pooled_stddev(a, b) * F.sqrt(F.pow(a["n"], -1) + F.pow(b["n"], -1))
    t = F.try_divide(a["mean"] - b["mean"], std_error)
    df = a["n"] + b["n"] - 2
    return _named_struct(
        t_value=t, df=F.when(t.isNotNull(), df), p_value=student_p_value(t, df)
    )


def _lift_fields(
    estimate_a: Column, estimate_b: Column, variance: Column
) -> dict[str, Column]:
    lift = estimate_b - estimate_a
    margin = LIFT_Z * F.sqrt(variance)
    return {
        "lift": lift,
        "ci_low": lift - margin,
        "ci_high": lift + margin,
        "relative_lift": F.try_divide(lift, estimate_a),
    }


def rate_lift(a: Column, b: Column) -> Column:
    """Return the rate lift of ``b`` over ``a``, with its unpooled Wald interval and Cohen's h."""
    rate_a, rate_b = success_rate(a), success_rate(b)
    variance = F.try_divide(rate_a * (1 - rate_a), a["n"]) + F.try_divide(
        rate_b * (1 - rate_b), b["n"]
    )
    h = cohens_h(rate_a, rate_b)
    lift = _lift_fields(rate_a, rate_b, variance)
    return _named_struct(
        rate_a=rate_a, rate_b=rate_b, **lift, cohens_h=h, effect_label=effect_label(h)
    )


def mean_lift(a: Column, b: Column) -> Column:
    """Return the lift in mean of ``b`` over ``a``, with its unpooled interval and Cohen's d."""
    mean_a, mean_b = a["mean"], b["mean"]
    variance = F.try_divide(sample_variance(a), a["n"]) + F.try_divide(
        sample_variance(b), b["n"]
    )
    d = F.try_divide(mean_b - mean_a, _pooled_stddev(a, b))
    lift = _lift_fields(mean_a, mean_b, variance)
    return _named_struct(
        mean_a=mean_a, mean_b=mean_b, **lift, cohens_d=d, effect_label=effect_label(d)
    )


def users_needed(effect_size: Column, noncentrality: Column) -> Column:
    """Return the unrounded per-arm size making ``effect_size`` ``noncentrality`` standard errors."""
    return 2 * F.pow(F.try_divide(noncentrality, effect_size), 2)
