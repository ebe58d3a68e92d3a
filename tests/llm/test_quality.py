"""Tests for importance resampling: held-out accuracy, sampling distribution and exact top-k."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentscope.llm.quality import (
    ResamplingParams,
    fit_log_ratios,
    kth_largest,
    resample_by_quality,
    with_sampling_key,
)
from rentscope.llm.queries import quality_resampling
from rentscope.llm.tables import read_corpus
from tests.llm.corpus import BLANK_TEXTS, TextGenerator, write_corpus_tables, table
from tests.support import assert_rows, make_df

TEXT_GENERATOR = TextGenerator(1)

# Synthetic low-quality text: navigation menus, all caps and keyword stuffing.
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: "".join(f"{word} " * 15 for word in text.replace(",", "").split()[:9]),
]
CLEAN_TEXTS = [
    *(TEXT_GENERATOR.prose(TEXT_GENERATOR.randint(20, 300)) for _ in range(300)),
    TEXT_GENERATOR.prose(200_000),
    "a",
]
CORRUPTED_TEXTS = [
    TEXT_CORRUPTIONS[i % 3](TEXT_GENERATOR.prose(TEXT_GENERATOR.randint(60, 200)))
    for i in range(60)
]
DOCUMENTS = [
    *enumerate(CLEAN_TEXTS),
    *enumerate(CORRUPTED_TEXTS, 1000),
    *enumerate(BLANK_TEXTS, 2000),
]
LABELS = [
    (doc_id, int(doc_id < 1000), 0)
    for doc_id in (*range(0, 300, 2), *range(1000, 1060, 2))
]


def test_selects_only_clean_documents_including_unlabelled(spark, tmp_path):
    documents = [*DOCUMENTS, DOCUMENTS[0], (None, CLEAN_TEXTS[1])]
    labels = [*LABELS, LABELS[0], (None, 1, 0), (1001, None, None), (9999, 0, 1)]
    result = quality_resampling(
        spark, write_corpus_tables(tmp_path, documents=documents, labels=labels)
    )
    expected = [
        (doc_id, text in CLEAN_TEXTS, text in BLANK_TEXTS) for doc_id, text in documents
    ]
    assert_rows(result.select("doc_id", "selected", F.isnull("log_weight")), expected)


def test_predicts_held_out_labels_on_sample_tables(spark, sample_dir):
    labels_df = read_corpus(spark, sample_dir, "labels")
    train_df = labels_df.filter("doc_id % 2 = 0")
    held_out_df = labels_df.filter("doc_id % 2 = 1")
    sample = resample_by_quality(read_corpus(spark, sample_dir, "documents"), train_df)
    decisions_df = sample.decisions().join(held_out_df, "doc_id")
    selection_rates = dict(
        decisions_df.groupBy("quality").agg(F.expr("avg(int(selected))")).collect()
    )
    assert selection_rates[1] >= 0.98
    assert selection_rates[0] <= 0.1


def test_keeps_exact_top_k_and_preserves_input_columns(spark):
    conflicting_cols = dict.fromkeys(
        ["log_weight", "sampling_key", "original", "target_id"], F.lit("kept")
    )
    documents_df = table(spark, "documents", DOCUMENTS).withColumns(conflicting_cols)
    sample = resample_by_quality(documents_df, table(spark, "labels", LABELS), k=70)
    top_rows = sample.decisions().orderBy(F.desc("sampling_key")).limit(70).collect()
    selected_df = sample.keep(documents_df.repartition(3))
    assert selected_df.columns == documents_df.columns
    assert_rows(
        selected_df.select("doc_id", "log_weight"),
        [(row.doc_id, "kept") for row in top_rows],
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 1, 0)], [(1000, 0, 0)]], ids=["none", "good", "bad"]
)
def test_rejects_nothing_when_a_label_class_is_missing(spark, labels):
    documents_df = table(
        spark, "documents", [(0, CLEAN_TEXTS[0]), (1000, CORRUPTED_TEXTS[0])]
    )
    sample = resample_by_quality(documents_df, table(spark, "labels", labels))
    assert_rows(sample.decisions().select("selected"), [(True,), (True,)])


def test_empty_input_returns_empty_sample(spark):
    sample = resample_by_quality(
        table(spark, "documents", []), table(spark, "labels", LABELS)
    )
    assert_rows(sample.decisions(), [])


def test_weight_is_target_to_raw_likelihood_ratio(spark):
    documents_df = table(spark, "documents", [(0, "x"), (1, "x"), (2, "y"), (3, "y")])
    params = ResamplingParams(smoothing=1.0, passage_tokens=1)
    log_ratios = fit_log_ratios(documents_df, F.col("doc_id") == 0, params)
    # Each text has one unigram and one bigram. Under the raw model, each n-gram has an expected
    # count of 0.5 in the target set.
    x = 2 * math.log((1 + 1) / (0.5 + 1))
    y = 2 * math.log((0 + 1) / (0.5 + 1))
    weighted_df = with_sampling_key(documents_df, log_ratios, params)
    assert_rows(
        weighted_df.select("doc_id", "log_weight"), [(0, x), (1, x), (2, y), (3, y)]
    )


def test_selection_probability_is_proportional_to_weight(spark):
    pairs_df = spark.range(8000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'x', 'y') AS text"
    )
    params = ResamplingParams(passage_tokens=1)
    # Both n-grams of "y" are twice as likely in the target as those of "x", giving 4:1 odds.
    log_ratios = fit_log_ratios(pairs_df, F.expr("doc_id % 4 > 0"), params)
    grouped_pairs = with_sampling_key(pairs_df, log_ratios, params).groupBy(
        F.expr("doc_id div 2")
    )
    selected_df = grouped_pairs.agg(F.max_by("text", "sampling_key").alias("text"))
    assert selected_df.filter("text = 'y'").count() / 4000 == pytest.approx(
        0.8, abs=0.025
    )


def test_kth_largest_is_exact_with_ties_and_outliers(spark):
    values = [
        *np.random.default_rng(1).normal(size=500).tolist(),
        *[0.25] * 250,
        1e12,
        -1e-300,
    ]
    df = make_df(spark, [(v,) for v in [*values, None]], "v double")
    descending = sorted(values)[::-1]
    ranks = [0, 1, 2, 300, len(values), len(values) + 1]
    expected = [[math.inf, *descending, -math.inf][k] for k in ranks]
    assert [kth_largest(df, k) for k in ranks] == expected
