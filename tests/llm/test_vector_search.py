"""Tests for exact and approximate vector search, checked against brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledgerwind.llm.graph_search import measure_recall, find_nearest_neighbours
from ledgerwind.llm.neighbour_graph import (
    GraphSettings,
    build_graph,
    scale_nonzero_vectors,
)
from ledgerwind.llm.top_k import MAX_SCORE, quantize_embeddings, top_k_search
from tests.llm.samples import make_embeddings_df, make_invalid_embeddings


def brute_force_top_k(queries, vectors, k, score_fn):
    for query_id, query in queries.items():
        scores = sorted(
            (-score_fn(query, vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


def integer_product(first, second):
    return sum(
        math.floor(64 * left) * math.floor(64 * right)
        for left, right in zip(first, second)
    )


def cosine(first, second):
    return math.sumprod(first, second) / (math.hypot(*first) * math.hypot(*second))


def random_vectors(count, dimension, scale=1.0):
    return dict(
        enumerate(
            (
                np.random.default_rng(count).normal(size=(count, dimension)) * scale
            ).tolist()
        )
    )


TOP_K_CASES = {
    "many tiles and passes": (
        random_vectors(300, 8),
        {"tile_rows": 50, "bits_per_pass": 6},
    ),
    "a third are copies": (
        random_vectors(200, 4, 0.03) | {n: [0.1] * 4 for n in range(200, 300)},
        {},
    ),
    "scores beyond doubles": (random_vectors(60, 4, 4e6), {"bits_per_pass": 16}),
    "one huge vector": (
        random_vectors(40, 3) | {40: [1e12, -3e11, 0.5]},
        {"bits_per_pass": 16},
    ),
    "huge products that cancel": (
        {0: [1e16, 1e16, 1.0], 1: [1e16, -1e16, 3.0]},
        {"bits_per_pass": 16},
    ),
    "fewer than k, of any length": (
        {0: [1.0, -1.0], 1: [], 2: [0.0, 0.0], 3: [-0.001], 5: [1.0, 2.0, 3.0]},
        {},
    ),
    "no other row": ({0: [1.0]}, {}),
    "no usable row": ({}, {}),
}


@pytest.mark.parametrize("case", TOP_K_CASES)
def test_top_k_matches_brute_force(spark, side_by_side, case):
    def run_case(case):
        vectors, options = TOP_K_CASES[case]
        rows = [
            *vectors.items(),
            *list(vectors.items())[:3],
            *make_invalid_embeddings(1000),
            (2000, [1e300, 1.0]),
        ]
        candidates_df = quantize_embeddings(make_embeddings_df(spark, rows), 64)
        actual = top_k_search(
            candidates_df.filter("vec_id % 5 = 0"), candidates_df, 20, **options
        ).collect()
        queries = {
            vec_id: vector for vec_id, vector in vectors.items() if vec_id % 5 == 0
        }
        assert sorted(map(tuple, actual)) == list(
            brute_force_top_k(queries, vectors, 20, integer_product)
        )

    side_by_side(run_case)


def test_overflowing_scores_are_clamped_to_max_score(spark):
    quantized_df = quantize_embeddings(
        make_embeddings_df(
            spark, list(enumerate([[1e12], [2e12], [3e12], [-1e12], [1.0]]))
        ),
        64,
    )
    actual = sorted(
        top_k_search(
            quantized_df.filter("vec_id = 0"), quantized_df, bits_per_pass=16
        ).collect()
    )
    assert [row[2:] for row in actual] == [
        (1, MAX_SCORE),
        (2, MAX_SCORE),
        (4, 4096 * 10**12),
        (3, -MAX_SCORE),
    ]


@pytest.fixture(scope="module")
def vectors():
    distinct_vectors = random_vectors(3000, 12)
    return distinct_vectors | dict.fromkeys(range(3000, 4500), distinct_vectors[7])


@pytest.fixture(scope="module")
def graph(spark, vectors):
    rows = [
        *vectors.items(),
        (1, vectors[1]),
        *make_invalid_embeddings(5000),
        (5050, [0.0] * 12),
        (5100, []),
    ]
    return build_graph(make_embeddings_df(spark, rows), GraphSettings(degree=12))


def test_nn_descent_builds_graph_with_high_neighbour_recall(graph, vectors):
    assert graph.size == 3000 and sorted(
        row.vec_id for row in graph.rows.collect()
    ) == list(vectors)
    unit_vectors = np.array([vectors[n] for n in range(3000)])
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    true_neighbours = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)[:, 1:6]
    neighbourhoods = dict(
        graph.neighbourhoods.select("node", col("members.node")).collect()
    )
    assert max(map(len, neighbourhoods.values())) <= 2 * 12 + 1
    assert (
        np.mean(
            [
                np.isin(true_neighbours[node], neighbourhoods[node])
                for node in range(3000)
            ]
        )
        >= 0.95
    )


def test_search_finds_nearest_neighbours_of_indexed_and_unseen_vectors(
    spark, graph, vectors
):
    queries = {n: vectors[n] for n in range(0, 4500, 50)} | {
        -n - 1: v for n, v in random_vectors(40, 12).items()
    }
    queries_df = make_embeddings_df(
        spark, [*queries.items(), *make_invalid_embeddings(5000)]
    )
    result_df = find_nearest_neighbours(graph, queries_df, beam=48)
    actual = sorted(result_df.collect())
    expected = sorted(brute_force_top_k(queries, vectors, 5, cosine))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.95 * len(expected)
    assert all(
        abs(row.score - cosine(queries[row.query_id], vectors[row.vec_id])) < 1e-12
        for row in actual
    )
    assert [row.vec_id for row in actual if row.query_id == 3000] == [
        7,
        3001,
        3002,
        3003,
        3004,
    ]
    assert measure_recall(
        graph, scale_nonzero_vectors(queries_df), result_df.filter("rank <= 2"), 5, 50
    ) == pytest.approx(0.4)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([(0, [1.0])], []),
        (
            [(0, [3e300, 4e300]), (1, [5e-324]), (2, [-3.0, -4.0, 0.0])],
            [(0, 1, 1, 0.6), (0, 2, 2, -1.0)],
        ),
    ],
)
def test_search_handles_fewer_than_k_vectors_of_any_magnitude_or_dimension(
    spark, side_by_side, rows, expected
):
    def run_case(rows, expected):
        embeddings_df = make_embeddings_df(spark, rows)
        actual = find_nearest_neighbours(
            build_graph(embeddings_df), embeddings_df.filter("vec_id = 0")
        ).collect()
        assert sorted((*row[:3], round(row.score, 12)) for row in actual) == expected

    side_by_side(run_case)
