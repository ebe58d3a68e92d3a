"""Jobs that analyse all A/B tests at once. Arm A is the control and arm B is the variant."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rentscope.functions import two_sample
from rentscope.functions.moments import sample_variance
from rentscope.functions.numeric import clamp
from rentscope.operators import ab_testing
from rentscope.operators.ab_testing import (
    ARMS,
    VARIANT,
    compare_arms,
    conversion_counts,
)
from rentscope.operators.joins import lookup_join
from rentscope.operators.m_estimation import fit_logistic, count_frequencies
from rentscope.operators.quantiles import approximate_quantiles, describe, histogram
from rentscope.operators.regression import INTERCEPT
from rentscope.plans.participants import (
    EXPERIMENT_KEY,
    EXPERIMENT_ARM_KEY,
    load_all_participants,
    load_valid_participants,
    nullify_invalid_values,
)
from rentscope.runtime import materialize, run_concurrently, create_literal_df
from rentscope.sources.store import TableStore
from rentscope.sources.tables import read_table
from rentscope.study import ALPHA, VISIT_SECONDS

__all__ = [
    "experiment_readout",
    "experiment_scorecard",
    "conversion_by_arm",
    "conversion_contingency_table",
    "conversion_chi_square",
    "conversion_lift",
    "segment_conversion_lift",
    "conversion_lift_by_day",
    "experiment_false_discovery",
    "time_on_page_by_arm",
    "time_on_page_t_test",
    "time_on_page_lift",
    "time_on_page_histogram",
    "approx_time_percentiles",
    "conversion_engagement_model",
]

log = logging.getLogger(__name__)

TIME = "time_on_page"


def _compute_experiment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per experiment with per-arm outcome aggregates and data quality counts."""
    users = nullify_invalid_values(
        load_all_participants(spark, data_dir, "arm", "converted", TIME)
    )
    return users.groupBy(*EXPERIMENT_KEY).agg(
        F.count("arm").alias("users"),
        *ab_testing.arm_aggregates(TIME),
        F.expr(
            f"""struct(sum(repeated_rows) AS repeated_rows,
                       count_if(arm IS NULL) AS unusable_arm,
                       count_if(arm IS NOT NULL AND converted IS NULL) AS unusable_conversion,
                       count_if(arm IS NOT NULL AND {TIME} IS NULL) AS unusable_time) AS faults"""
        ),
    )


def _summarize_arms(metrics: DataFrame, alpha: float) -> DataFrame:
    stack_args = ", ".join(
        f"'{arm}', conversion_{arm.lower()}, metric_{arm.lower()}" for arm in ARMS
    )
    arms = metrics.selectExpr(
        *EXPERIMENT_KEY, f"stack(2, {stack_args}) AS (arm, tally, times)"
    )
    counts = F.col("tally")
    time_stats = F.col("times")
    interval = F.when(counts["n"] > 0, two_sample.wilson_interval(counts, alpha))
    return arms.withColumn("wilson", interval).select(
        *EXPERIMENT_ARM_KEY,
        counts["n"].alias("outcomes"),
        counts["successes"].alias("conversions"),
        "wilson.*",
        time_stats["n"].alias("visits"),
        time_stats["mean"].alias("mean_time"),
        F.sqrt(sample_variance(time_stats)).alias("std_time"),
    )


def experiment_readout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alpha: float = ALPHA,
) -> DataFrame:
    """Evaluate every A/B test and return a ``ship`` or ``hold`` decision for each.

    Overwrites the tables ``decisions`` (which is returned), ``arm_summaries`` with Wilson
    intervals, and ``faulty_rows``, whose duplicate and invalid row totals are also logged. All
    three are computed in a single pass over the users.
    """
    store = TableStore(spark, output_dir)
    metrics = materialize(_compute_experiment_metrics(spark, data_dir))
    nonempty = metrics.filter("users > 0")
    quality_counts = metrics.select(*EXPERIMENT_KEY, "faults.*")
    decisions = ab_testing.evaluate_experiments(nonempty, alpha).selectExpr(
        *EXPERIMENT_KEY,
        "users",
        "conversion.lift AS conversion_lift",
        "conversion.ci_low AS lift_low",
        "conversion_p",
        "conversion.cohens_h",
        "metric.lift AS time_lift",
        "metric_p AS time_p",
        "metric.cohens_d",
        "decision",
    )
    tables = {
        "decisions": decisions,
        "arm_summaries": _summarize_arms(nonempty, alpha),
        "faulty_rows": quality_counts,
    }
    totals = quality_counts.agg(
        *(F.sum(name).alias(name) for name in quality_counts.columns[1:])
    ).fillna(0)
    totals_row, _ = run_concurrently(
        spark, totals.first, lambda: store.replace_all(tables)
    )
    log.info("faulty experiment rows: %s", totals_row.asDict())
    return store.read("decisions")


def _build_scorecard_row(
    outcome: str, result: str, level: str, effect_size: str
) -> Column:
    """Map either result struct of ``evaluate_experiments`` to the common scorecard schema."""
    lift = F.col(result)
    return F.struct(
        F.lit(outcome).alias("outcome"),
        lift[f"{level}_a"].alias("value_a"),
        lift[f"{level}_b"].alias("value_b"),
        *(
            lift[name].alias(name)
            for name in ("lift", "ci_low", "ci_high", "relative_lift")
        ),
        F.col(f"{result}_p").alias("p_value"),
        lift[effect_size].alias("effect_size"),
        lift["effect_label"].alias("effect_label"),
    )


def experiment_scorecard(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA
) -> DataFrame:
    """Build a dashboard scorecard: one row per test and outcome, with the test's overall decision.

    ``effect_size`` is Cohen's h for conversion and Cohen's d for time on page.
    """
    evaluated = ab_testing.evaluate_experiments(
        _compute_experiment_metrics(spark, data_dir).filter("users > 0"), alpha
    )
    outcome_rows = F.array(
        _build_scorecard_row(
            "conversion", result="conversion", level="rate", effect_size="cohens_h"
        ),
        _build_scorecard_row(
            TIME, result="metric", level="mean", effect_size="cohens_d"
        ),
    )
    scorecard = evaluated.select(*EXPERIMENT_KEY, F.inline(outcome_rows), "decision")
    return scorecard.withColumn("significant", F.col("p_value") < alpha)


def _load_conversion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion_counts(
        load_valid_participants(spark, data_dir, "converted"), EXPERIMENT_KEY
    )


def conversion_by_arm(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA
) -> DataFrame:
    """Compute each arm's conversion rate with its Wilson interval and error-bar lengths."""
    return (
        load_valid_participants(spark, data_dir, "converted")
        .groupBy(*EXPERIMENT_ARM_KEY)
        .agg(two_sample.binomial_counts("converted").alias("tally"))
        .withColumn("wilson", two_sample.wilson_interval(F.col("tally"), alpha))
        .selectExpr(
            *EXPERIMENT_ARM_KEY,
            "tally.n AS users",
            "tally.successes AS conversions",
            "wilson.*",
        )
    )


def conversion_contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's observed and expected user counts by arm and outcome."""
    return ab_testing.contingency_cells(_load_conversion_counts(spark, data_dir))


def conversion_chi_square(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA
) -> DataFrame:
    """Run a chi-square test on each experiment's contingency table of arm and conversion."""
    return compare_arms(
        _load_conversion_counts(spark, data_dir), two_sample.chi_square_test
    ).selectExpr(
        *EXPERIMENT_KEY,
        "a.successes AS a_yes",
        "a.n - a.successes AS a_no",
        "b.successes AS b_yes",
        "b.n - b.successes AS b_no",
        "min_expected",
        "chi_square",
        "p_value",
        f"p_value < {alpha} AS significant",
    )


def _compute_lifts(counts: DataFrame) -> DataFrame:
    return compare_arms(counts.filter("a.n > 0 AND b.n > 0"), two_sample.rate_lift)


def _compute_lift_intervals(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _compute_lifts(counts).selectExpr(
        *keys, "a.n AS users_a", "b.n AS users_b", "lift", "ci_low", "ci_high"
    )


def conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion lift, its confidence interval and effect size per two-armed experiment."""
    return _compute_lifts(_load_conversion_counts(spark, data_dir)).drop("a", "b")


def segment_conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each experiment's conversion lift by the province of the user's city."""
    provinces = read_table(spark, data_dir, "cities").select("geo_id", "province_code")
    users = lookup_join(
        load_valid_participants(spark, data_dir, "converted", "geo_id"),
        provinces,
        ["geo_id"],
    )
    segment_keys = [*EXPERIMENT_KEY, "province_code"]
    return _compute_lift_intervals(conversion_counts(users, segment_keys), segment_keys)


def conversion_lift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's cumulative conversion lift by exposure date.

    A lift that decays as users accumulate suggests a novelty effect rather than a better page.
    Confidence intervals are pointwise: stopping a test as soon as one excludes zero inflates the
    false positive rate.
    """
    users = load_valid_participants(spark, data_dir, "converted", "exposed_at")
    exposures = users.withColumn("exposure_date", F.to_date("exposed_at"))
    cumulative = ab_testing.cumulative_conversion_counts(
        exposures, EXPERIMENT_KEY, "exposure_date"
    )
    return _compute_lift_intervals(cumulative, [*EXPERIMENT_KEY, "exposure_date"])


def experiment_false_discovery(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA
) -> DataFrame:
    """Flag significant conversion results at an overall false discovery rate of ``alpha``."""
    tests = compare_arms(
        _load_conversion_counts(spark, data_dir), two_sample.chi_square_test
    )
    adjusted = ab_testing.with_q_values(
        tests.select(*EXPERIMENT_KEY, "p_value").dropna(), EXPERIMENT_KEY
    )
    return adjusted.withColumn("discovery", F.col("q_value") < alpha)


def time_on_page_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each arm's time on page, including a mean with implausible durations clamped."""
    users = load_valid_participants(spark, data_dir, TIME)
    stats = describe(
        users,
        EXPERIMENT_ARM_KEY,
        TIME,
        many_keys=True,
        clamped_mean=lambda t: clamp(t, *VISIT_SECONDS),
    )
    return stats.selectExpr(
        *EXPERIMENT_ARM_KEY, "n AS users", "mean", "std", "median", "clamped_mean"
    )


def _load_time_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ab_testing.metric_summaries(
        load_valid_participants(spark, data_dir, TIME), EXPERIMENT_KEY, TIME
    )


def time_on_page_t_test(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA
) -> DataFrame:
    """Test each experiment's difference in time on page with the pooled two-sample t-test."""
    return compare_arms(
        _load_time_summaries(spark, data_dir), two_sample.pooled_t_test
    ).selectExpr(
        *EXPERIMENT_KEY,
        "a.n AS n_a",
        "b.n AS n_b",
        "t_value",
        "df",
        "p_value",
        f"p_value < {alpha} AS significant",
    )


def time_on_page_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-on-page lift, its confidence interval and effect size per experiment."""
    eligible = _load_time_summaries(spark, data_dir).filter("a.n >= 2 AND b.n >= 2")
    return compare_arms(eligible, two_sample.mean_lift).drop("a", "b")


def time_on_page_histogram(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Count each arm's users in equal-width bins over that arm's own range of time on page."""
    counts = histogram(
        load_valid_participants(spark, data_dir, TIME), EXPERIMENT_ARM_KEY, TIME, bins
    )
    return counts.withColumnRenamed("frequency", "users")


def approx_time_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.005
) -> DataFrame:
    """Estimate each arm's p50, p90 and p99 time on page without a full sort."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    users = load_valid_participants(spark, data_dir, TIME)
    return approximate_quantiles(
        users, EXPERIMENT_ARM_KEY, TIME, probabilities, rank_error
    ).drop("minimum", "maximum")


def _times_overlap(cells: Sequence[Row]) -> bool:
    """Check that the time ranges of converted and unconverted users overlap in both arms."""
    time_ranges = {(cell.arm_b, cell.converted): cell for cell in cells}
    return len(time_ranges) == 4 and all(
        cell.shortest < time_ranges[arm, 1 - converted].longest
        for (arm, converted), cell in time_ranges.items()
    )


def conversion_engagement_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of conversion on arm and minutes on page, pooling all tests.

    The interaction term ``arm_b_minutes`` shows whether longer visits convert more or less often
    in the variant. Each arm has its own intercept and slope, so the estimates exist if and only if
    the times of converted and unconverted users overlap in both arms; otherwise they are null.
    """
    visits = load_valid_participants(spark, data_dir, "converted", TIME).select(
        "converted",
        (F.col("arm") == VARIANT).cast("int").alias("arm_b"),
        (clamp(TIME, *VISIT_SECONDS) / 60).alias("minutes"),
    )
    frequencies = count_frequencies(visits, visits.columns)
    cells = (
        frequencies.groupBy("arm_b", "converted")
        .agg(
            F.sum("frequency").alias("n"),
            F.min("minutes").alias("shortest"),
            F.max("minutes").alias("longest"),
        )
        .collect()
    )
    n = sum(cell.n for cell in cells)
    regressors = ["arm_b", "minutes", "arm_b_minutes"]
    if _times_overlap(cells):
        design = frequencies.withColumn(
            "arm_b_minutes", F.col("arm_b") * F.col("minutes")
        )
        base_rate = sum(cell.n for cell in cells if cell.converted) / n
        estimates = fit_logistic(design, "converted", regressors, base_rate)
    else:
        estimates = dict.fromkeys([INTERCEPT, *regressors], math.nan)
    rows = [(term, n, estimate) for term, estimate in estimates.items()]
    coefficients = create_literal_df(
        spark, rows, "term string, n bigint, estimate double"
    )
    return coefficients.withColumn("odds_ratio", F.exp("estimate"))
