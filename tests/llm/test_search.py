"""Tests for top-k inner product search against a brute-force reference."""

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.making import with_conflicting_columns
from vaultmart.llm.ball_tree import NO_SCORE, BallTree, TopKSearch
from vaultmart.llm.search import ShardingOptions, quantise, top_inner_products

SMALL_SHARDING = ShardingOptions(shard_rows=20, block_queries=16, leaf_rows=3)


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")


def reference_search(rows, queries, k):
    result = []
    for query_id, query in queries:
        scored = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], 1)
        result += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return result


@pytest.mark.parametrize("spread", [2, 10**9])
def test_matches_brute_force_with_ties_and_large_values(spark, as_if_large, spread):
    values = np.random.default_rng(0).integers(-spread, spread + 1, (400, 4))
    values[::3] = values[0]
    rows = list(enumerate([*values.tolist(), [0, 0, 0, 0]], start=-50))
    result_df = top_inner_products(
        vectors(spark, rows), vectors(spark, rows[::10]), 5, SMALL_SHARDING
    )
    assert collect_sorted_rows(result_df) == reference_search(rows, rows[::10], 5)


def test_bounds_prune_search_and_initial_threshold_improves_pruning():
    values = np.random.default_rng(1).integers(-1000, 1000, (5000, 3))
    ids = np.arange(len(values))
    tree = BallTree(ids, values, leaf_rows=16)
    baseline = TopKSearch(tree, ids[:50], values[:50], np.full(50, NO_SCORE), k=3)
    with_threshold = TopKSearch(
        tree, ids[:50], values[:50], baseline.hits()[2][2::3], k=3
    )
    assert (
        with_threshold.products_computed
        < baseline.products_computed
        < 50 * len(values) / 10
    )
    assert np.array_equal(with_threshold.hits(), baseline.hits())


def test_handles_edge_case_vectors_fewer_than_k_candidates_and_empty_input(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [-1, -1, 7])]
    excluded_rows = [
        (4, [-1, -1, 7]),
        (4, [9]),
        (None, [9, 9]),
        (5, None),
        (6, [1, None]),
    ]
    vectors_df = with_conflicting_columns(vectors(spark, valid_rows + excluded_rows))
    assert collect_sorted_rows(
        top_inner_products(vectors_df, vectors_df, 10)
    ) == reference_search(valid_rows, valid_rows, 10)
    assert top_inner_products(vectors_df, vectors_df.limit(0), 10).count() == 0
    assert top_inner_products(vectors_df.limit(0), vectors_df, 10).count() == 0


def test_only_finite_vectors_are_quantised(spark):
    rows = enumerate(
        [[0.5, -0.0001], [float("nan")], [1.0, float("-inf")], [None, 1.0], None]
    )
    embeddings_df = spark.createDataFrame(list(rows), "n int, embedding array<float>")
    actual = collect_sorted_rows(
        embeddings_df.select("n", quantise("embedding", 1024).alias("vector"))
    )
    assert [vector for _, vector in actual] == [[512, -1], None, None, None, None]
