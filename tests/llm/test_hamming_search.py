"""Tests for multi-index hashing against a brute-force Hamming distance search."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentscope.llm.hamming_search import find_nearest_codes, sign_code
from rentscope.llm.queries import hamming_neighbours
from tests.llm.corpus import write_corpus_tables
from tests.support import assert_rows, make_df

CODES_SCHEMA = "id long, code long"


def to_signed_int64(code):
    return code - (code >> 63 << 64)


def reference_nearest_neighbors(corpus, queries, k):
    corpus, queries = (
        {row for row in rows if None not in row} for rows in (corpus, queries)
    )
    for query_id, query in queries:
        by_distance = sorted(
            (((query ^ code) % 2**64).bit_count(), code_id) for code_id, code in corpus
        )
        for rank, (distance, code_id) in enumerate(by_distance[:k], 1):
            yield query_id, rank, code_id, distance


@pytest.mark.usefixtures("like_a_cluster")
def test_distributed_index_with_skewed_buckets_matches_brute_force(spark):
    rng = random.Random(1)
    centers = [rng.getrandbits(64) for _ in range(12)]

    def flip_bits(code, n_bits):
        return code ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    codes = [flip_bits(rng.choice(centers), rng.randint(0, 9)) for _ in range(900)]
    codes += [centers[0]] * 600 + [centers[1] ^ rng.getrandbits(12) for _ in range(400)]
    corpus = list(
        zip(rng.sample(range(-9, 10**12), len(codes)), map(to_signed_int64, codes))
    )
    corpus += [
        *corpus[:30],
        (None, corpus[0][1]),
        (5, None),
        (corpus[1][0], corpus[2][1]),
    ]
    queries = [
        *corpus[::9],
        *corpus[-3:],
        (7, to_signed_int64(flip_bits(centers[2], 3))),
    ]
    corpus_df = make_df(spark, corpus, CODES_SCHEMA).withColumns(
        dict.fromkeys(["rank", "query"], F.lit("ignored"))
    )
    result = find_nearest_codes(
        corpus_df, make_df(spark, queries, CODES_SCHEMA), k=6, block_rows=100
    )
    assert_rows(result, reference_nearest_neighbors(corpus, queries, 6))


def test_queries_every_twentieth_embedding_against_full_corpus(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(400, 64))
    codes = list(
        enumerate(
            np.packbits(vectors > 0, axis=1, bitorder="little")
            .view("<i8")[:, 0]
            .tolist()
        )
    )
    embeddings = [*enumerate(vectors.tolist()), (420, None), (440, [])]
    result = hamming_neighbours(
        spark, write_corpus_tables(tmp_path, embeddings=embeddings)
    )
    assert_rows(result, reference_nearest_neighbors(codes, codes[::20], 10))


@pytest.mark.parametrize(
    ("corpus", "queries"),
    [([(1, 0), (2, -1)], [(3, 0)]), ([], [(3, 0)]), ([(1, 0)], [])],
    ids=["fewer than k and far apart", "no corpus", "no queries"],
)
def test_small_and_empty_tables(spark, corpus, queries):
    result = find_nearest_codes(
        make_df(spark, corpus, CODES_SCHEMA), make_df(spark, queries, CODES_SCHEMA)
    )
    assert_rows(result, reference_nearest_neighbors(corpus, queries, 10))


def test_sign_code_handles_edge_case_vectors(spark):
    long_vector = [1.0, -1.0, *[0.0] * 62, -2.0, 3.0]
    vectors = [[1.0, -1.0, None, math.nan, math.inf], long_vector, [1.0] * 64, [], None]
    df = make_df(spark, list(enumerate(vectors)), "id int, vector array<float>")
    assert_rows(
        df.select("id", sign_code(F.col("vector"))),
        enumerate([0b10001, 0b10, -1, None, None]),
    )
