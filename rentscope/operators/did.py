"""Difference-in-differences (DiD) estimation from group means.

``panel_df`` has one row per observation, with an outcome, a ``year`` and the 0/1 flags ``treated``
and ``post``. The flags define four cells, whose summary statistics are sufficient to compute the
effect and its classical standard error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.moments import pool_summaries, summarize
from rentscope.functions.numeric import round_half_even
from rentscope.operators.regression import with_t_inference
from rentscope.runtime import materialize

# Maps each cell name to its (treated, post) flags.
CELLS = {
    "control_pre": (0, 0),
    "control_post": (0, 1),
    "treated_pre": (1, 0),
    "treated_post": (1, 1),
}


def post_flag(year_col: str, policy_year: int) -> Column:
    """Return 1 for years in or after the policy year and 0 for earlier years."""
    return (F.col(year_col) >= policy_year).cast("int")


def _summarize_cells(
    panel_df: DataFrame, outcome_col: str, group_keys: Sequence[Column | str]
) -> DataFrame:
    def mask_outcome(treated: int, post: int) -> Column:
        return F.expr(
            f"IF(treated = {treated} AND post = {post}, `{outcome_col}`, NULL)"
        )

    summaries = (
        summarize(mask_outcome(*flags)).alias(name) for name, flags in CELLS.items()
    )
    return panel_df.groupBy(*group_keys).agg(*summaries)


def _yearly_summaries(panel_df: DataFrame, outcome_col: str) -> DataFrame:
    """Return one row whose ``yearly`` array holds summary statistics per calendar year and group."""
    yearly_df = panel_df.groupBy("year", "treated").agg(
        summarize(outcome_col).alias("summary")
    )
    return yearly_df.agg(F.expr("sort_array(collect_list(struct(*))) AS yearly"))


def _pooled_cells(pre: str, post: str) -> list[Column]:
    """Pool ``yearly`` into the four cells, using SQL predicates on each array element ``y``."""

    def pool_cell(treated: int, is_post: int) -> Column:
        predicate = f"y.treated = {treated} AND {post if is_post else pre}"
        return pool_summaries(F.expr(f"filter(yearly, y -> {predicate}).summary"))

    return [pool_cell(*flags).alias(name) for name, flags in CELLS.items()]


def _with_effect(cells_df: DataFrame) -> DataFrame:
    """Add the DiD estimate, its standard error and t-based inference.

    The estimate and standard error are null if any cell is empty. The standard error is also null
    if every cell has zero variance.
    """
    n = " + ".join(f"{cell}.n" for cell in CELLS)
    sum_squares = " + ".join(f"{cell}.squares" for cell in CELLS)
    inverse_sizes = " + ".join(f"try_divide(1, {cell}.n)" for cell in CELLS)
    estimate = "(treated_post.mean - treated_pre.mean) - (control_post.mean - control_pre.mean)"
    dof = f"{n} - {len(CELLS)}"
    estimates_df = cells_df.selectExpr(
        "*",
        f"{n} AS n",
        f"{dof} AS df",
        f"{estimate} AS estimate",
        f"sqrt(try_divide(nullif({sum_squares}, 0), {dof}) * ({inverse_sizes})) AS std_error",
    )
    return with_t_inference(estimates_df, "df")


def difference_in_differences(
    panel_df: DataFrame, outcome_col: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the four cell summaries, the DiD estimate and its inference statistics per key."""
    return _with_effect(_summarize_cells(panel_df, outcome_col, group_keys))


def effect_per_treated(
    panel_df: DataFrame, outcome_col: str, entity_col: str
) -> DataFrame:
    """Estimate the DiD effect for each treated entity against the pooled control group.

    Controls are aggregated into a single row, which is attached to every treated entity.
    """
    treated_entity = F.when(F.col("treated") == 1, F.col(entity_col)).alias(entity_col)
    cells_df = materialize(
        _summarize_cells(panel_df, outcome_col, ["treated", treated_entity])
    )
    controls_df = cells_df.filter("treated = 0")
    control_cells = {
        name: controls_df.agg(pool_summaries(F.collect_list(name))).scalar()
        for name in ("control_pre", "control_post")
    }
    return _with_effect(cells_df.filter("treated = 1").withColumns(control_cells))


def yearly_effects(panel_df: DataFrame, outcome_col: str, base_year: int) -> DataFrame:
    """Run an event study, estimating the DiD effect of all other years against ``base_year``."""
    comparison_years = F.array_remove(F.array_distinct("yearly.year"), base_year)
    years_df = _yearly_summaries(panel_df, outcome_col).withColumn(
        "year", F.explode(comparison_years)
    )
    cells = _pooled_cells(pre=f"y.year = {base_year}", post="y.year = year")
    return _with_effect(years_df.select("year", *cells))


def placebo_effects(panel_df: DataFrame, outcome_col: str) -> DataFrame:
    """Estimate the DiD effect using each year except the first as the ``placebo_year``.

    The panel is scanned once, and its yearly summaries are re-pooled for each pre/post split.
    """
    placebo_years = F.expr(
        "array_remove(array_distinct(yearly.year), array_min(yearly.year))"
    )
    splits_df = _yearly_summaries(panel_df, outcome_col).withColumn(
        "placebo_year", F.explode(placebo_years)
    )
    cells = _pooled_cells(pre="y.year < placebo_year", post="y.year >= placebo_year")
    return _with_effect(splits_df.select("placebo_year", *cells))


def cell_sizes(panel_df: DataFrame, outcome_col: str, covariate_col: str) -> DataFrame:
    """Count each group's pre and post rows, rows with a null covariate, and complete cases."""
    return panel_df.groupBy("treated").agg(
        F.expr("nullif(count_if(post = 0), 0) AS pre_rows"),
        F.expr("nullif(count_if(post = 1), 0) AS post_rows"),
        F.count_if(F.isnull(covariate_col)).alias(f"without_{covariate_col}"),
        F.count_if(F.isnotnull(covariate_col) & F.isnotnull(outcome_col)).alias(
            "complete_rows"
        ),
    )


def pivot_yearly_means(
    panel_df: DataFrame,
    outcome_col: str,
    group_keys: Sequence[str],
    years: Sequence[int],
    prefix: str,
) -> DataFrame:
    """Return one row per key present in any of ``years``, with yearly means as ``<prefix><year>``.

    Uses conditional aggregation instead of ``pivot`` because it needs one shuffle rather than two.
    """
    mean_exprs = (
        F.expr(f"avg(`{outcome_col}`) FILTER (WHERE year = {y}) AS {prefix}{y}")
        for y in years
    )
    return (
        panel_df.filter(F.col("year").isin(*years))
        .groupBy(*group_keys)
        .agg(*mean_exprs)
    )


def with_change(profiles_df: DataFrame, before_col: str, after_col: str) -> DataFrame:
    """Add ``change_pct``, rounded to two decimals, and ``change_abs``, rounded to whole units."""
    change = F.col(after_col) - F.col(before_col)
    return profiles_df.withColumns(
        {
            "change_pct": round_half_even(F.try_divide(change, before_col) * 100, 2),
            "change_abs": round_half_even(change, 0),
        }
    )


def naive_effect(changes_df: DataFrame) -> DataFrame:
    """Return one row with the treated minus control difference in mean ``change_pct``."""
    return changes_df.selectExpr(
        "count(change_pct) FILTER (WHERE treated = 1) AS treated_count",
        "count(change_pct) FILTER (WHERE treated = 0) AS control_count",
        "avg(change_pct) FILTER (WHERE treated = 1) AS treated_change",
        "avg(change_pct) FILTER (WHERE treated = 0) AS control_change",
    ).withColumn("did_points", F.expr("treated_change - control_change"))


def counterfactual_path(panel_df: DataFrame, outcome_col: str) -> DataFrame:
    """Return group means and the post-policy treatment effect for each year with both groups.

    The counterfactual is the control mean plus the average pre-policy gap between the groups.
    """
    yearly_df = panel_df.groupBy("year", "post").agg(
        F.expr(f"avg(`{outcome_col}`) FILTER (WHERE treated = 1) AS treated_mean"),
        F.expr(f"avg(`{outcome_col}`) FILTER (WHERE treated = 0) AS control_mean"),
    )
    return (
        yearly_df.dropna()
        .selectExpr(
            "sort_array(collect_list(struct(*))) AS yearly",
            "avg(treated_mean - control_mean) FILTER (WHERE post = 0) AS usual_gap",
        )
        .select("usual_gap", F.inline("yearly"))
        .withColumn(
            "counterfactual", F.expr("IF(post = 1, control_mean + usual_gap, NULL)")
        )
        .withColumn("effect", F.expr("treated_mean - counterfactual"))
        .drop("usual_gap", "post")
    )
