"""Sample summary statistics, represented as ``struct<n, mean, squares>``.

``squares`` is the sum of squared deviations from the mean. These statistics are sufficient for
the hypothesis tests and effect sizes, so the source rows are aggregated only once.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentscope.functions.formula import formula

_POOLED_SUMMARY_SQL = """aggregate(
    filter(v.summaries, summary -> summary.n > 0),
    struct(0L AS n, double(NULL) AS mean, double(NULL) AS squares),
    (a, b) -> IF(a.n = 0, b, struct(
        a.n + b.n AS n,
        a.mean + (b.mean - a.mean) * b.n / (a.n + b.n) AS mean,
        a.squares + b.squares + pow(b.mean - a.mean, 2) * a.n * b.n / (a.n + b.n) AS squares)))"""


def summarize(value: Column | str) -> Column:
    """Aggregate non-null values into a summary. If there are none, only ``n`` is non-null.

    A constant sample gets its exact value as ``mean`` and exactly 0 as ``squares``. Floating-point
    error would otherwise leave a tiny variance in the denominator of a test statistic.
    """
    n = F.count(value)
    is_constant = F.min(value) == F.max(value)
    return F.struct(
        n.alias("n"),
        F.when(is_constant, F.min(value)).otherwise(F.avg(value)).alias("mean"),
        F.when(is_constant, 0.0).otherwise(F.var_pop(value) * n).alias("squares"),
    )


def pool_summaries(summaries: Column) -> Column:
    """Merge an array of sample summaries into one (Chan, Golub and LeVeque, 1979)."""
    return formula(_POOLED_SUMMARY_SQL, summaries=summaries)


def sample_variance(summary: Column) -> Column:
    """Return the unbiased sample variance, or null for fewer than two values."""
    return F.try_divide(summary["squares"], summary["n"] - 1)
