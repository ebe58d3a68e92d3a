"""Test generic operators against brute-force results, with groups spanning many partitions."""

import math
import random
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentscope.operators import (
    joins,
    neighbours,
    ordering,
    profiling,
    quantiles,
    substring_join,
)
from rentscope.operators.screening import screen
from rentscope.operators.skew import split_by_key_size
from rentscope.operators.versions import get_latest_records
from tests.support import assert_rows, make_df, get_physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")

few_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture(scope="module")
def groups():
    """Return a large group with a dominant value, a null-key group and several small groups."""
    rng = random.Random(1)
    return {
        "large": [7.0] * 300 + [round(rng.gauss(5, 30), 1) for _ in range(601)],
        None: [rng.random() for _ in range(40)],
        "offset": [1e9 + i for i in range(10)],
        "one": [-3.0],
        "same": [0.1] * 3,
    }


def make_grouped_df(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return make_df(spark, rows, "key string, x double")


def test_get_latest_records_keeps_all_columns_of_latest_row(spark):
    rows = [
        ("a", 1, 9, 5.0),
        ("a", 2, 1, 6.0),
        ("a", 2, 2, None),
        (None, 1, 3, 7.0),
    ] * 2
    versions = make_df(spark, rows, "key string, issued int, id int, x double")
    assert_rows(
        get_latest_records(versions, ["key"], ["issued", "id"]),
        [("a", 2, 2, None), (None, 1, 3, 7.0)],
    )


def test_screen_preserves_all_rows_and_lists_all_rejection_reasons(spark):
    df = make_df(spark, [(2,), (-1,), (3,), (None,)], "x int")
    accepted, rejected = screen(
        df, {"negative": F.expr("x < 0"), "odd": F.expr("x % 2 != 0")}
    )
    assert_rows(accepted, [(2,), (None,)])
    assert_rows(rejected, [(-1, "negative,odd"), (3, "odd")])


def test_flag_matches_does_not_duplicate_rows_or_match_null_keys(spark):
    df = make_df(spark, [("a",), ("a",), ("b",), (None,)], "key string")
    lookup_df = make_df(spark, [("a",), ("a",), (None,)], "key string")
    flagged = joins.flag_matches(df, lookup_df, ["key"], "known")
    assert_rows(flagged, [("a", True), ("a", True), ("b", False), (None, False)])


@pytest.mark.parametrize("dominant", ["7", None])
def test_split_by_key_size_isolates_skewed_keys_and_colocates_small_keys(
    spark, dominant
):
    small_keys = [
        (key,) for key in [None, *map(str, range(200))] if key != dominant
    ] * 2
    df = make_df(spark, small_keys + [(dominant,)] * 100, "key string")
    small_df, skewed_df = split_by_key_size(df, ["key"], F.count("*"))
    assert_rows(small_df, small_keys)
    assert_rows(skewed_df, [(dominant,)] * 100)
    assert small_df.select("key", F.spark_partition_id()).distinct().count() == 200


def test_row_number_lag_and_running_minimum_span_partitions(spark):
    values = random.Random(2).sample(range(10_000), 500)
    df = make_df(
        spark, [(i, float(x)) for i, x in enumerate(values)], "i int, x double"
    )
    sorted_df = ordering.sort_into_partitions(df.repartition(5), ["i"])
    assert sorted_df.select(ordering.PARTITION_ID_COL).distinct().count() == 8
    result = ordering.with_lag(
        ordering.with_global_row_number(sorted_df, "position"), ["x"]
    )
    result = ordering.with_running_minimum(result, "x", "least")
    expected = zip(range(500), range(1, 501), [None, *values], accumulate(values, min))
    assert sorted(
        result.select("i", "position", "previous_x", "least").collect()
    ) == list(expected)


@pytest.mark.parametrize(("size", "slices"), [(0, 0), (1, 1), (500, 8)])
def test_running_total_uses_one_task_per_partition(spark, size, slices):
    df = spark.range(size).selectExpr("id", "string(NULL) AS key")
    totals_df = ordering.with_running_total(
        ordering.sort_into_partitions(df, ["key", "id"]), ["key"], "id"
    )
    actual = sorted(totals_df.withColumn("task", F.spark_partition_id()).collect())
    assert [row.running_total for row in actual] == list(accumulate(range(size)))
    assert (
        len({row.task for row in actual})
        == len({row[ordering.PARTITION_ID_COL] for row in actual})
        == slices
    )


@pytest.mark.parametrize("size", [0, 3, 200])
def test_row_numbers_are_consecutive_with_empty_partitions(spark, size):
    numbered = ordering.assign_row_numbers(spark.range(size).repartition(16, "id"), "n")
    assert sorted(row.n for row in numbered.collect()) == list(range(1, size + 1))


def test_describe_matches_numpy(spark, groups):
    expected = [
        (
            key,
            len(x),
            np.mean(x),
            np.std(x, ddof=1) if len(x) > 1 else None,
            *np.percentile(x, [0, 25, 50, 75, 100]),
            np.abs(x).mean(),
        )
        for key, x in groups.items()
    ]
    result = quantiles.describe(
        make_grouped_df(spark, groups), ["key"], "x", magnitude=F.abs
    )
    assert_rows(result, expected, relative=1e-12)


def test_describe_with_many_keys_matches_default(spark, groups):
    small_groups = {
        None: [2.5, 1.0, 2.5, 9.0, 1.0, 2.5],
        "zero": [-0.0],
        "zeros": [0.0, -0.0, 1.0],
    }
    for input_groups in (
        {**groups, **small_groups},
        {None: groups["large"], "one": [1.0]},
        {},
    ):
        df = make_grouped_df(spark, input_groups)
        default_df = quantiles.describe(df, ["key"], "x", magnitude=F.abs)
        many_keys_df = quantiles.describe(
            df, ["key"], "x", many_keys=True, magnitude=F.abs
        )
        assert many_keys_df.schema == default_df.schema
        assert_rows(many_keys_df, default_df.collect(), relative=1e-12)
        assert "=-0.0," not in repr(many_keys_df.collect())


def test_box_statistics(spark):
    df = make_grouped_df(
        spark, {"a": [1, 2, 3, 4, 100], "on the fence": [-1, 2, 3, 4, 7], "one": [5]}
    )
    expected = [
        ("a", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1),
        ("on the fence", 5, 2.0, 3.0, 4.0, -1.0, 7.0, 0),
        ("one", 1, 5.0, 5.0, 5.0, 5.0, 5.0, 0),
    ]
    assert_rows(quantiles.box_statistics(df, ["key"], "x"), expected)


def test_histogram_matches_numpy(spark, groups):
    groups = {**groups, "edges": [0, 1, 2, 3, 4], "same": [5, 5]}
    expected = []
    for key, values in groups.items():
        counts, edges = np.histogram(values, bins=4)
        expected += [(key, i + 1, edges[i], edges[i + 1], counts[i]) for i in range(4)]
    assert_rows(
        quantiles.histogram(make_grouped_df(spark, groups), ["key"], "x", 4), expected
    )


def test_approximate_quantiles_stay_within_rank_error(spark, groups):
    groups = {
        **groups,
        "long": np.random.default_rng(3).lognormal(size=120_000).tolist(),
    }
    levels = {"low": 0.25, "middle": 0.5, "tail": 0.99}
    df = make_grouped_df(spark, groups).repartition(40)
    for row in quantiles.approximate_quantiles(
        df, ["key"], "x", levels, 0.005
    ).collect():
        values = np.array(groups.pop(row.key))
        assert (row.n, row.minimum, row.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, level in levels.items():
            assert row[name] in values
            assert (values < row[name]).mean() <= level + 0.005
            assert (values <= row[name]).mean() >= level - 0.005
    assert not groups


def test_count_duplicates_includes_rows_with_null_and_nan(spark):
    rows = [(None, math.nan)] * 3 + [("", math.nan), (None, None)]
    assert (
        profiling.count_duplicates(make_df(spark, rows, "a string, b double")).first()[
            0
        ]
        == 2
    )


def test_value_counts_rank_within_each_column(spark):
    rng = random.Random(4)
    rows = [
        (rng.randrange(90), rng.choice(["", "é", "Z", "a", None])) for _ in range(400)
    ]
    expected = []
    for name, values in zip("ab", zip(*rows)):
        counts = Counter(str(value) for value in values if value is not None)
        ranked = sorted(counts, key=lambda text: (-counts[text], text))
        expected += [
            (name, text, counts[text], rank) for rank, text in enumerate(ranked, 1)
        ]
    assert_rows(
        profiling.value_counts(make_df(spark, rows, "a int, b string"), "ab"), expected
    )


def assert_substring_join(spark, texts, substrings):
    matches = substring_join.substring_join(
        make_df(spark, [(text,) for text in [*texts, None]], "text string"),
        F.col("text"),
        make_df(
            spark, [(substring,) for substring in [*substrings, None]], "needle string"
        ),
        F.col("needle"),
    )
    assert_rows(
        matches,
        [
            (text, substring)
            for text in texts
            for substring in substrings
            if substring in text
        ],
    )
    return matches


@few_examples
@given(
    texts=st.lists(st.text("aé%. 𝄞", max_size=40), min_size=30, max_size=40),
    needles=st.lists(st.text("aé%. 𝄞", max_size=5), min_size=30, max_size=40),
)
def test_substring_join_matches_brute_force(spark, texts, needles):
    needles = [
        *needles,
        "",
        *(text[3:] for text in texts),
        *(text + "a" for text in texts),
    ]
    assert_substring_join(spark, texts, needles)


@pytest.mark.parametrize("sieve_bits", [substring_join.MAX_SIEVE_BITS, 64])
def test_substring_join_is_exact_on_long_text_regardless_of_prefilter_saturation(
    spark, monkeypatch, sieve_bits
):
    monkeypatch.setattr(substring_join, "MAX_SIEVE_BITS", sieve_bits)
    text = "".join(random.Random(6).choices("abcdé", k=20_000))
    starts = [0, *range(254, 258), len(text) - 15]
    substrings = [
        text[start : start + size] for start in starts for size in (15, 16, 31, 511)
    ]
    matches = assert_substring_join(
        spark, [text, text[:256]], [*substrings, text, text + "a"]
    )
    stage_plan = (
        get_physical_plan(matches)
        .split("Generate explode(sizes")[0]
        .split("Exchange")[-1]
    )
    assert re.search(
        r"HashAggregate\(keys=\[_text_hash#\d+L, _needle_hash#\d+L\]", stage_plan
    )


@pytest.mark.parametrize(
    ("point_count", "broadcast_limit"),
    [(0, 10**6), (3, 10**6), (2500, 10**6), (2500, 0)],
)
def test_nearest_neighbours_match_brute_force(
    spark, monkeypatch, point_count, broadcast_limit
):
    monkeypatch.setattr(neighbours, "BROADCAST_COORDINATES", broadcast_limit)
    rng = np.random.default_rng(5)
    # Integer coordinates give many ties; a third of the points are identical and some are outliers.
    points = rng.integers(-12, 12, size=(point_count, 3)).astype(float)
    points[::3] = 4
    points[1::500] *= 1e9
    queries = np.vstack(
        [rng.integers(-20, 20, size=(60, 3)), [[4, 4, 4], [1e7, 0, -1e7]]]
    )
    queries[:9, 1] = math.nan
    expected = []
    for query_id, location in enumerate(queries):
        distances = np.sqrt(np.nansum((points - location) ** 2, axis=1))
        nearest = np.argsort(distances, kind="stable")[:4]
        expected += [
            (query_id, rank, i, distances[i]) for rank, i in enumerate(nearest, 1)
        ]

    def make_points_df(id_col, locations):
        rows = [(i, *location) for i, location in enumerate(locations)]
        df = make_df(spark, rows, f"{id_col} long, x double, y double, z double")
        return df.replace(math.nan, None)

    search = neighbours.NeighbourSearch(
        make_points_df("point", points), "point", "xyz", 4
    )
    matches = search.nearest(make_points_df("query", queries), "query")
    assert_rows(matches.select("query", "match_rank", "point", "distance"), expected)
