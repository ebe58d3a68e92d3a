"""Tests for the Jaccard join and its connected components against an all-pairs comparison."""

import random
from concurrent.futures import ThreadPoolExecutor, wait
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rentscope.llm import jaccard_join
from rentscope.llm.components import connected_components
from rentscope.llm.jaccard_join import (
    SimilarityParams,
    choose_size_boundary,
    drop_near_duplicates,
    jaccard_groups,
    jaccard_links,
)
from rentscope.llm.queries import jaccard_components
from rentscope.llm.tables import checkpoint_workspace
from tests.llm.corpus import (
    BLANK_TEXTS,
    TextGenerator,
    write_corpus_tables,
    shingles,
    table,
)
from tests.support import assert_rows, make_df


def numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


@pytest.fixture(scope="module")
def documents():
    generator = TextGenerator(1)
    passage = generator.prose(60)
    long_text = generator.prose(30_000)
    texts = [
        *BLANK_TEXTS,
        *BLANK_TEXTS,
        "one",
        "ONE",
        "one two",
        "É",
        "é",
        "a a a a a a",
        "a " * 9,
    ]
    texts += [long_text, generator.edited(long_text, 300), long_text[:50_000]]
    # Pairs exactly at and just below the threshold, and a chain whose ends only link transitively.
    texts += [numbered_words(0, 7), numbered_words(0, 8)]
    texts += [numbered_words(100, 178), numbered_words(100, 203)]
    texts += [numbered_words(start, start + 40) for start in range(1000, 1100, 4)]
    texts += [
        f"{generator.prose(generator.randint(0, 40))} {passage}" for _ in range(40)
    ]
    for _ in range(25):
        original = generator.prose(generator.choice([6, 9, 14, 30, 80, 200]))
        texts += [
            original,
            original,
            original.upper().replace(" ", "\n"),
            f"{original} more",
        ]
        texts += [generator.edited(original, generator.randint(1, 6)) for _ in range(4)]
    rows = list(zip(generator.sample(range(-50, 10**12), len(texts)), texts))
    return [
        *rows,
        *rows[:20],
        (None, texts[-1]),
        (None, "nameless"),
        (rows[30][0], passage),
    ]


def reference_similar_pairs(texts, similarity):
    shingle_sets = {text: shingles(text, similarity.width) for text in texts}
    for left, right in combinations(filter(shingle_sets.get, shingle_sets), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        if intersection_size >= similarity.ratio * union_size:
            yield left, right, intersection_size, union_size


def smallest_id(rows, texts):
    return min(
        (doc_id for doc_id, text in rows if text in texts and doc_id is not None),
        default=None,
    )


def expected_groups(rows):
    groups = {text: {text} for _, text in rows}
    for left, right, *_ in reference_similar_pairs(groups, SimilarityParams()):
        groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    sizes = {text: len(shingles(text)) for text in groups}
    return [
        (doc_id, sizes[t], smallest_id(rows, groups[t]) if sizes[t] else doc_id)
        for doc_id, t in rows
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_components_match_brute_force_after_shuffle_output_loss(
    spark, documents, tmp_path
):
    spark_env = spark.sparkContext._jsc.sc().env()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jaccard_components,
            spark,
            write_corpus_tables(tmp_path, documents=documents),
        )
        # Spark aborts a stage on its fourth failure.
        for _ in range(3):
            wait([future], timeout=2)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    result = future.result()
    assert result.columns == ["doc_id", "n_shingles", "component_id"]
    assert_rows(result, expected_groups(documents))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityParams(boundary=1),
        SimilarityParams(boundary=60),
        SimilarityParams(2, 0.55, boundary=400),
    ],
    ids=["all heavy", "mixed", "mostly light"],
)
def test_finds_all_similar_pairs_regardless_of_size_boundary(
    spark, documents, similarity
):
    expected = [
        (
            *sorted(smallest_id(documents, {text}) for text in pair),
            intersection_size,
            union_size,
        )
        for *pair, intersection_size, union_size in reference_similar_pairs(
            {text for _, text in documents}, similarity
        )
    ]
    assert_rows(
        jaccard_links(table(spark, "documents", documents), similarity), expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark, documents):
    conflicting_cols = dict.fromkeys(
        ["digest", "key", "row", "size", "id", "component_id"], F.lit("kept")
    )
    df = table(spark, "documents", documents).withColumns(conflicting_cols)
    deduplicated = drop_near_duplicates(df)
    assert deduplicated.columns == df.columns
    expected = {
        row
        for row, (doc_id, _, component_id) in zip(documents, expected_groups(documents))
        if doc_id == component_id
    }
    assert_rows(
        deduplicated.select("doc_id", "text", "digest"),
        [(*row, "kept") for row in expected],
    )


def test_large_near_duplicate_group_needs_few_comparisons(spark, monkeypatch):
    generator = TextGenerator(2)
    verify = jaccard_join._verified
    candidate_counts = []
    original = generator.prose(200)
    passage = generator.prose(100)
    texts = [generator.edited(original, generator.randint(1, 4)) for _ in range(600)]
    texts += [f"{passage} {generator.prose(50)}" for _ in range(600)]

    def count_and_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return verify(candidates, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    groups = jaccard_groups(table(spark, "documents", list(enumerate(texts))))
    expected = [(doc_id, 0 if doc_id < 600 else doc_id) for doc_id in range(len(texts))]
    assert_rows(groups.select("doc_id", "component_id"), expected)
    assert sum(candidate_counts) <= 2 * len(texts)


def test_empty_input_returns_no_groups(spark):
    assert_rows(jaccard_groups(table(spark, "documents", [])), [])


@pytest.mark.parametrize(
    ("frequencies", "boundary"), [((900, 2, 2, 2), 9), ((9, 9, 9, 9), 1)]
)
def test_size_boundary_avoids_long_posting_lists(spark, frequencies, boundary):
    small_set_rows = [
        (9, reach, frequency) for reach, frequency in enumerate(frequencies, 7)
    ] * 20
    large_set_rows = [(400, reach, 2) for reach in range(300, 402)]
    prefixes = make_df(
        spark, small_set_rows + large_set_rows, "size long, reach long, frequency long"
    )
    assert choose_size_boundary(prefixes, SimilarityParams()) == boundary


@pytest.mark.parametrize(
    "settings", [{"threshold": 0.5}, {"width": 0}, {"boundary": 0}]
)
def test_rejects_invalid_similarity_params(settings):
    with pytest.raises(ValueError):
        SimilarityParams(**settings)


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(3).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((150, leaf) for leaf in range(100, 200))]
    edges += [(300, 301), (301, 300), (302, 302), (303, None)]
    expected = [
        *((n, 0) for n in range(1, 60)),
        *((n, 100) for n in range(101, 200)),
        (301, 300),
    ]
    with checkpoint_workspace(spark) as workspace:
        assert_rows(
            connected_components(make_df(spark, edges, "a long, b long"), workspace),
            expected,
        )
