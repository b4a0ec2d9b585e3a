import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.top_k import SortedLists, quantize, top_inner_products
from rollbook.operators.schema import create_inline_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.integers(1, 80),
    st.integers(1, 4),
    st.integers(1, 6),
    st.sampled_from([1, 3, 2**29]),
)
def test_search_matches_brute_force(size, dim, k, max_value):
    rng = np.random.default_rng(size)
    queries, vectors = (
        rng.integers(-max_value, max_value + 1, (n, dim)) for n in (3, size)
    )
    indices, scores, _ = SortedLists(vectors).search(queries, k)
    expected = np.argsort(-queries @ vectors.T, axis=1, kind="stable")[:, :k]
    assert (indices[:, :size] == expected).all()
    assert (
        scores[:, :size] == np.take_along_axis(queries @ vectors.T, expected, 1)
    ).all()


def test_search_terminates_early_using_score_bound():
    vectors = np.random.default_rng(0).normal(0, 100, (20_000, 3)).astype(np.int64)
    _, scores, n_scored = SortedLists(vectors).search(vectors[:10], 5)
    assert n_scored.max() < len(vectors) / 4
    shard = SortedLists(vectors[:500])
    n_without_bound, n_with_bound = (
        shard.search(vectors[:10], 5, *args)[2] for args in ([], [scores[:, -1]])
    )
    assert n_with_bound.sum() < n_without_bound.sum() / 2


def test_returns_global_top_k_across_shards_and_blocks(spark):
    valid = dict(
        enumerate(
            (np.random.default_rng(1).integers(-9, 9, (70, 3)) / 256).tolist(), -9
        )
    )
    valid |= {
        100: [],
        101: [0.5],
        102: [0.0] * 3,
        103: [2.0**20, -1.0],
        104: [0.25] * 900,
    }
    valid |= {105: [1e7] + [0.0] * 63, 106: [0.0, 2.0**40]}
    invalid = [None, [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], [-math.inf]]
    records = [
        *valid.items(),
        *enumerate(invalid, 200),
        (None, [1.0]),
        (101, [0.5]),
        (101, [0.25]),
    ]
    vectors_df = quantize(
        with_conflicting_columns(
            create_inline_table(spark, records, EMBEDDING_SCHEMA), "vector", "score"
        )
    )
    actual_df = top_inner_products(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, 5, 16, 8
    )

    def score(a: int, b: int) -> int:
        return sum(
            math.floor(64 * x) * math.floor(64 * y) for x, y in zip(valid[a], valid[b])
        )

    expected = []
    for query_id in (n for n in sorted(valid) if n % 2 == 0):
        top_k = sorted(
            (-score(query_id, vec_id), vec_id) for vec_id in valid if vec_id != query_id
        )[:5]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    assert rows(actual_df) == expected


@pytest.mark.parametrize(
    "size, expected", [(0, []), (1, []), (2, [(0, 1, 1, 4096), (1, 1, 0, 4096)])]
)
def test_returns_all_candidates_when_fewer_than_k(spark, size, expected):
    vectors_df = quantize(
        create_inline_table(spark, [(n, [1.0]) for n in range(size)], EMBEDDING_SCHEMA)
    )
    assert (
        rows(top_inner_products(vectors_df, vectors_df, shard_rows=1, block_rows=1))
        == expected
    )


@pytest.mark.parametrize("large, fault", [(1e30, "component"), (1e10, "score")])
def test_overflow_raises_instead_of_dropping_vectors(spark, large, fault):
    vectors_df = quantize(
        create_inline_table(spark, [(1, [large]), (2, [large])], EMBEDDING_SCHEMA)
    )
    with pytest.raises(Exception, match=f"a {fault} of vector . overflows"):
        top_inner_products(vectors_df, vectors_df).collect()


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = quantize(create_inline_table(spark, [(1, [1.0])], EMBEDDING_SCHEMA))
    assert top_inner_products(vectors_df.limit(0), vectors_df).collect() == []
    assert top_inner_products(vectors_df, vectors_df.limit(0)).collect() == []
