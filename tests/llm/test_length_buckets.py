import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cuvee.llm.length_buckets import fill_batches, optimal_edges, plan_batches
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, collect_sorted_tuples

TOKEN_COUNTS_SCHEMA = "doc_id bigint, n_tokens bigint"


def padded_size(histogram, edges):
    return sum(
        count * min(edge for edge in edges if edge >= length)
        for length, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 99), st.integers(1, 50), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_optimal_edges_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    min_padded_size = min(
        padded_size(histogram, [*candidate, max_length]) for candidate in candidates
    )
    edges = optimal_edges(histogram, n_buckets)
    assert len(edges) <= n_buckets
    assert padded_size(histogram, edges) == min_padded_size


def test_plan_assigns_each_token_once_and_fills_batches(spark):
    rng = random.Random(0)
    rows = [(n, rng.choice([20, rng.randint(1, 150)])) for n in range(3000)]
    rows += [(None, 7), (-1, 10_000), (-2, 0), (-3, None), *[(-4, 20)] * 1000]
    docs_df = with_conflicting_columns(
        create_df(spark, TOKEN_COUNTS_SCHEMA, rows), "bucket", "start", "slot", "piece"
    )
    settings = {"n_buckets": 4, "max_length": 64, "token_budget": 500}
    plan_df = plan_batches(docs_df, **settings)
    plan_rows = plan_df.collect()

    assert Counter(row[:3] for row in plan_rows) == Counter(
        (doc_id, start, min(64, n - start))
        for doc_id, n in rows
        for start in range(0, n or 0, 64)
    )
    histogram = Counter(row.n_tokens for row in plan_rows)
    min_padded_size = padded_size(histogram, optimal_edges(histogram, 4))
    assert sum(row.padded_length for row in plan_rows) == min_padded_size
    slots_by_batch = defaultdict(list)
    for row in plan_rows:
        slots_by_batch[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in slots_by_batch) == list(
        range(len(slots_by_batch))
    )
    for (batch_id, length), slots in slots_by_batch.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 500
        assert (
            len(slots) == 500 // length or (batch_id + 1, length) not in slots_by_batch
        )
    assert collect_sorted_tuples(
        plan_batches(docs_df.repartition(5), **settings)
    ) == collect_sorted_tuples(plan_df)


def test_batches_are_filled_with_padded_ids(spark):
    tokens_df = create_df(
        spark, "doc_id bigint, ids array<int>", [(1, [1, 2, 3, 4, 5]), (2, [6])]
    )
    plan_df = plan_batches(
        create_df(spark, TOKEN_COUNTS_SCHEMA, [(1, 5), (2, 1)]),
        2,
        max_length=3,
        token_budget=6,
    )
    batches = fill_batches(plan_df, tokens_df, pad_id=-1).collect()
    rows = [row for batch in batches for row in zip(batch.input_ids, batch.lengths)]
    assert sorted(ids[:length] for ids, length in rows) == [[1, 2, 3], [4, 5], [6]]
    assert sum(ids.count(-1) for ids, _ in rows) == 1
    assert all(len(set(map(len, batch.input_ids))) == 1 for batch in batches)


def test_empty_input_returns_no_batches_and_insufficient_budget_raises(spark):
    assert plan_batches(create_df(spark, TOKEN_COUNTS_SCHEMA, [])).count() == 0
    with pytest.raises(ValueError):
        plan_batches(
            create_df(spark, TOKEN_COUNTS_SCHEMA, []), max_length=10, token_budget=9
        )
