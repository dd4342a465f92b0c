"""Test exact top-k search against brute-force scoring of every pair."""

import math
import random

import numpy as np
import pytest

from cargolink.llm.vector_search import (
    VectorApproximationFile,
    quantize_embeddings,
    search_top_k,
)
from tests.builders import make_df
from tests.comparison import collect_rows
from tests.llm.corpus import with_conflicting_columns
from tests.observation import recorded_tasks

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force(vectors, queries, k):
    for query_id, query in queries:
        candidates = [
            (-sum(map(math.prod, zip(query, v))), n)
            for n, v in vectors
            if n != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(("spread", "bits"), [(2, 1), (1000, 4), (10**9, 8)])
def test_results_match_brute_force_across_shards(spark, spread, bits):
    rng = random.Random(spread)
    vectors = [
        (n, [rng.randint(-spread, spread) for _ in range(6)]) for n in range(-50, 250)
    ]
    vectors += [(n, vectors[0][1]) for n in range(250, 400)] + [
        vectors[1],
        (400, []),
        (410, [1, 2]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(
            spark, VECTOR_SCHEMA, [*vectors, (None, [1]), (500, None), (510, [1, None])]
        )
    )
    result_df = search_top_k(
        vectors_df,
        vectors_df.where("vec_id % 10 = 0"),
        7,
        bits,
        shard_rows=100,
        block_rows=20,
    )
    queries = [row for row in vectors if row[0] % 10 == 0]
    assert collect_rows(result_df) == sorted(brute_force(vectors, queries, 7))


def test_returns_all_candidates_when_fewer_than_k(spark):
    df = make_df(spark, VECTOR_SCHEMA, [(0, [1]), (0, [1]), (1, [-2])])
    assert collect_rows(search_top_k(df, df)) == [
        (0, 1, 1, -2),
        (1, 1, 0, -2),
        (1, 2, 0, -2),
    ]
    assert (
        search_top_k(df.limit(0), df).collect()
        == search_top_k(df, df.limit(0)).collect()
        == []
    )


def test_heavily_duplicated_row_fills_top_k_without_shard_skew(spark):
    vectors = [(n, [n, 1]) for n in range(20)] + [(20, [18, 2])] * 3000
    vectors_df = make_df(spark, VECTOR_SCHEMA, vectors)
    with recorded_tasks(spark) as tasks:
        actual = collect_rows(
            search_top_k(vectors_df, vectors_df.where("vec_id < 3"), k=5)
        )
    assert actual == sorted(brute_force(vectors, vectors[:3], 5))
    assert 0 < max(task.shuffled for task in tasks) < 100


def test_index_prunes_most_exact_vector_reads():
    vectors = np.random.default_rng(1).integers(-500, 500, (5000, 32))
    index = VectorApproximationFile(np.arange(5000), vectors, bits=6)
    assert len(list(index.search(np.arange(20), vectors[:20], 10))) == 20
    assert index.exact_reads < 0.02 * 20 * 5000


def test_quantization_floors_components_and_drops_invalid_vectors(spark):
    invalid_vectors = [None, [None, 1.0], [math.nan], [1.0, math.inf], [-math.inf]]
    embeddings_df = make_df(
        spark,
        "vec_id long, embedding array<float>",
        enumerate([[0.5, -1e-9], *invalid_vectors]),
    )
    assert quantize_embeddings(embeddings_df, 1024).collect() == [(0, [512, -1])]
