"""Tests for gradient-boosted trees."""

import numpy as np
import pytest

from rentscope.llm.boosting import BoostingParams, fit_boosted_trees
from tests.support import make_df

SCHEMA = "key int, x double, y double, constant double, label boolean"
FEATURES = ["x", "y", "constant"]


def make_checkerboard(seed):
    points = np.column_stack(
        [np.random.default_rng(seed).normal(size=(2000, 2)), np.ones(2000)]
    )
    return points, (points[:, 0] > 0.3) ^ (points[:, 1] > -0.2)


def make_labeled_df(spark, points, labels):
    return make_df(
        spark,
        list(zip(range(len(labels)), *points.T.tolist(), labels.tolist())),
        SCHEMA,
    )


def test_learns_feature_interaction_and_spark_scores_match_numpy(spark):
    model = fit_boosted_trees(
        make_labeled_df(spark, *make_checkerboard(1)),
        FEATURES,
        "label",
        "key",
        BoostingParams(),
    )
    points, labels = make_checkerboard(2)
    assert ((model.log_odds(points) > 0) == labels).mean() > 0.96
    scored = make_labeled_df(spark, points, labels).select(
        "key", model.log_odds_column()
    )
    assert [odds for _, odds in sorted(scored.collect())] == pytest.approx(
        model.log_odds(points)
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    examples = make_labeled_df(spark, *make_checkerboard(1))
    params = BoostingParams(trees=0, max_examples=9)
    models = [
        fit_boosted_trees(df, FEATURES, "label", "key", params)
        for df in (examples, examples.repartition(5), examples.filter("label"))
    ]
    assert models[0] == models[1]
    assert models[2].prior == pytest.approx(np.log(9.5 / 0.5))
