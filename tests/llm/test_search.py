"""Test the top-k threshold algorithm against brute-force search."""

import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse.llm.queries import top_inner_products
from tallyhouse.llm.search import SortedLists, threshold_top_k
from tallyhouse.llm.vectors import quantize
from tests.support import assert_matches_definition, assert_rows

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), match_id)
            for match_id, vector in candidates
            if match_id != query_id
        ]
        for rank, (neg_score, match_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, match_id, -neg_score


@pytest.mark.parametrize("spread", [1, 4, 300, 10**9])
@pytest.mark.parametrize("width", [1, 2, 6])
def test_block_search_is_exact_with_ties_and_mixed_signs(spread, width):
    vectors = np.random.default_rng(width).integers(-spread, spread + 1, (400, width))
    ids = np.random.default_rng(0).permutation(400)
    actual = SortedLists(ids, vectors).search(ids[:30], vectors[:30], 5)
    rows = list(zip(ids.tolist(), vectors.tolist()))
    expected = [
        [query, match, score]
        for query, _, match, score in brute_force_top_k(rows[:30], rows, 5)
    ]
    assert actual.T.tolist() == expected


def test_search_terminates_early_at_threshold():
    vectors = np.random.default_rng(1).normal(0, 1000, (20_000, 3)).astype(np.int64)
    index = SortedLists(np.arange(20_000), vectors)
    index.search(np.arange(10), vectors[:10], 5)
    assert index.n_scored < 0.2 * 10 * 20_000


def test_merges_blocks_into_global_top_k_with_many_duplicates(frame):
    vectors = np.random.default_rng(2).integers(-3, 4, (300, 5))
    vectors[::3] = 3
    rows = list(enumerate(vectors.tolist()))
    result = threshold_top_k(
        frame(rows[::4], VECTORS_SCHEMA), frame(rows, VECTORS_SCHEMA), 7, block_rows=40
    )
    assert_rows(result, brute_force_top_k(rows[::4], rows, 7))


def test_returns_k_matches_when_all_vectors_are_identical(frame):
    rows = [(vec_id, [2, 1]) for vec_id in range(50)]
    result = threshold_top_k(
        frame(rows, VECTORS_SCHEMA), frame(rows, VECTORS_SCHEMA), 3
    )
    assert_rows(result, brute_force_top_k(rows, rows, 3))


def test_handles_edge_case_rows(frame):
    valid = [(1, [1, 2]), (2, [0, 0]), (3, [5]), (4, []), (5, [-1, 1, 9])]
    dropped = [(1, [1, 2]), (1, [0, 9]), (None, [9, 9]), (6, None), (7, [1, None])]
    df = frame(
        [(*row, 0, 0) for row in valid + dropped], VECTORS_SCHEMA + ", id int, rank int"
    )
    assert_rows(threshold_top_k(df, df, 9), brute_force_top_k(valid, valid, 9))


def test_large_values_raise_only_if_returned_score_overflows(frame):
    vectors = [
        [1.0, 0.0, 0.0],
        [2e7, 0.0, 0.0],
        [-1e30, 1.0, 0.0],
        [1.0, 0.0, 1e30],
        [0.0, 2.0],
    ]
    df = frame(enumerate(vectors), "vec_id long, v array<double>")
    df = df.select("vec_id", quantize("v", 256).alias("embedding")).coalesce(1)
    top_score = 1_310_720_000_000
    expected = [
        (0, 1, 1, top_score),
        (0, 2, 3, 65_536),
        (1, 1, 0, top_score),
        (1, 2, 3, top_score),
    ]
    assert_rows(threshold_top_k(df.filter("vec_id < 2"), df, 2), expected)
    with pytest.raises(SparkRuntimeException, match="0 and 2 does not fit a long"):
        threshold_top_k(df.filter("vec_id = 0"), df, 4).collect()


def test_no_queries_or_candidates_returns_empty_result(frame):
    single_row_df = frame([(1, [1])], VECTORS_SCHEMA)
    empty_df = frame([], VECTORS_SCHEMA)
    for queries, candidates in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert threshold_top_k(queries, candidates, 5).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(frame):
    vectors = [[0.5, -0.001], [math.nan], [math.inf, 1.0], [None], None]
    quantized = frame(zip(vectors), "v array<float>").select(quantize("v", 256))
    assert_rows(quantized, zip([[128, -1], None, None, None, None]))


def test_sample_embeddings_match_sql_definition(spark, sample_dir):
    assert_matches_definition(
        top_inner_products(spark, sample_dir), top_inner_products, sample_dir
    )
