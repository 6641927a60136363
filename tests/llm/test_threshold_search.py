import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cuvee.llm.threshold_search import TopKBuffer, SortedLists, quantize, top_k
from tests.llm.corpus import with_conflicting_columns
from tests.support import INF, NAN, create_df, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        candidates = (
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def create_empty_top_k(k, n_queries):
    return TopKBuffer(k, np.full(n_queries, -INF), np.zeros(n_queries, np.int64))


@settings(deadline=None)
@given(st.integers(0, 999), st.integers(1, 300), st.integers(0, 5), st.integers(1, 12))
def test_block_search_matches_brute_force_with_many_ties(seed, n_rows, n_dims, k):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(n_rows)
    vectors = rng.integers(-2, 3, (n_rows, n_dims))
    buffer = create_empty_top_k(k, len(ids[:5]))
    SortedLists(ids, vectors).search(vectors[:5], buffer, ids[:5])
    query_indices, neighbor_ids, scores = buffer.hits()
    rows = list(zip(ids, vectors))
    expected = [
        (query_id, *hit) for query_id, _, *hit in brute_force_top_k(rows[:5], rows, k)
    ]
    assert list(zip(ids[query_indices], neighbor_ids, scores)) == expected


def test_upper_bound_stops_search_early_and_min_score_prunes_further():
    vectors = np.random.default_rng(0).normal(0, 1000, (20_000, 3)).astype(np.int64)
    sorted_lists = SortedLists(np.arange(20_000), vectors)
    query = np.array([[5, -3, 1]])
    buffer = create_empty_top_k(10, 1)
    n_scored = sorted_lists.search(query, buffer)
    expected_ids = np.argsort(-vectors @ query[0], kind="stable")[:10].tolist()
    assert buffer.hits()[1].tolist() == expected_ids
    assert n_scored < 3000

    min_score_buffer = TopKBuffer(10, buffer.scores[:, 1], buffer.ids[:, 1])
    assert sorted_lists.search(query, min_score_buffer) < n_scored
    assert min_score_buffer.hits()[1].tolist() == expected_ids[:1]
    assert (
        sorted_lists.search(query, TopKBuffer(10, np.array([1e9]), np.array([0]))) == 0
    )


def test_multi_round_search_breaks_ties_exactly_with_skewed_vectors_and_ids(spark):
    values = np.random.default_rng(2).integers(-9, 9, (600, 3)).tolist()
    rows = [(n, vector if n % 3 else [8, 8, -8]) for n, vector in enumerate(values)]
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows + [rows[7]] * 300)
    result_df = top_k(
        create_df(spark, VECTORS_SCHEMA, rows[:8]), vectors_df, 6, block_rows=8
    )
    assert collect_sorted_tuples(result_df) == list(
        brute_force_top_k(rows[:8], rows, 6)
    )


@pytest.mark.parametrize("largest", [3, 10**5, 10**9])
def test_merged_block_results_match_brute_force(spark, largest):
    values = np.random.default_rng(1).integers(-largest, largest, (150, 4)).tolist()
    rows = [*enumerate(values), (150, [0, 0, 0, 0]), (151, [largest]), (152, [])]
    invalid_rows = [(None, [1, 1, 1, 1]), (200, None), (201, [1, None, 1, 1])]
    duplicate_id_rows = [rows[3], (4, [largest] * 4)]
    vectors_df = with_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, rows + invalid_rows + duplicate_id_rows),
        "score",
        "rank",
        "id",
    )
    assert collect_sorted_tuples(
        top_k(vectors_df, vectors_df, 5, block_rows=40)
    ) == list(brute_force_top_k(rows, rows, 5))


def test_handles_fewer_than_k_rows_and_empty_input(spark):
    two_row_df = create_df(spark, VECTORS_SCHEMA, [(1, [2]), (2, [-3])])
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    assert collect_sorted_tuples(top_k(two_row_df, two_row_df)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert collect_sorted_tuples(top_k(two_row_df, two_row_df, 1, skip_own=False)) == [
        (1, 1, 1, 4),
        (2, 1, 2, 9),
    ]
    assert (
        top_k(two_row_df, empty_df).count() == top_k(empty_df, two_row_df).count() == 0
    )


def test_quantize_rounds_down_and_maps_invalid_components_to_null(spark):
    df = create_df(spark, "v array<float>", [([0.5, -0.0001, NAN, INF, -INF, None],)])
    assert df.select(quantize("v")).first()[0] == [512, -1, None, None, None, None]
