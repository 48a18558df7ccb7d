"""Test top-k search against a brute-force reference."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col

from fraudloom.llm.top_k import SortedLists, quantize, top_k
from tests.builders import frame
from tests.llm.texts import get_physical_plan, with_colliding_columns

VECTOR_SCHEMA = "vec_id long, vector array<double>"


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@settings(deadline=None, max_examples=150)
@given(st.data(), st.integers(1, 40), st.integers(1, 5))
def test_sorted_lists_return_top_k_with_ties(data, num_vectors, num_dims):
    matrix, queries = (
        data.draw(arrays(float, (num_rows, num_dims), elements=st.integers(-3, 3)))
        for num_rows in (num_vectors, 4)
    )
    k = data.draw(st.integers(1, num_vectors))
    top_indices, _ = SortedLists(matrix).winners(queries, k)
    assert (
        top_indices
        == np.sort(np.argsort(-queries @ matrix.T, axis=1, kind="stable")[:, :k])
    ).all()


def test_search_terminates_early_when_a_few_rows_dominate():
    matrix = np.random.default_rng(0).integers(0, 10, (1000, 4)).astype(float)
    matrix[[5, 50, 500]] += 100
    top_indices, depths = SortedLists(matrix).winners(np.ones((1, 4)), 3)
    assert top_indices.tolist() == [[5, 50, 500]] and depths[0] < 20


def test_multi_block_search_matches_brute_force(spark):
    matrix = np.random.default_rng(1).integers(-9, 10, (150, 6))
    matrix[::3] = matrix[0]
    vectors_df = with_colliding_columns(
        frame(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    )
    result_df = top_k(vectors_df.filter("vec_id < 40"), vectors_df, k=4, block_rows=16)
    expected = []
    for query_id, scores in enumerate(matrix[:40] @ matrix.T):
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:4]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    assert found(result_df) == expected
    assert "Broadcast" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_handles_edge_case_vectors(spark):
    invalid_rows = [
        (1, None),
        (2, [1, None]),
        (3, [math.nan, 1]),
        (4, [-math.inf, 1]),
        (None, [9, 9]),
    ]
    valid_rows = [
        (0, [2, 1]),
        (5, []),
        (6, [3]),
        (7, [1, 1, 50]),
        (7, [1, 1, 50]),
        (8, [5, 5]),
        (8, [-1, 0]),
        (9, [1e30]),
    ]
    df = frame(spark, VECTOR_SCHEMA, invalid_rows + valid_rows)
    ranked = [(9, None), (6, 6), (7, 3), (5, 0), (8, -2)]
    assert found(top_k(df.filter("vec_id < 5"), df)) == [
        (0, rank, *row) for rank, row in enumerate(ranked, start=1)
    ]
    assert found(
        top_k(df.filter("vec_id = 0"), df.filter("vec_id < 6"), k=1, skip_own=False)
    ) == [(0, 1, 0, 5)]


def test_scores_stay_exact_beyond_double_precision(spark):
    df = frame(
        spark, VECTOR_SCHEMA, [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2])]
    )
    assert found(top_k(df.limit(1), df, block_rows=1)) == [
        (0, 1, 2, 2**60 + 2),
        (0, 2, 1, 2**60 + 1),
    ]


def test_empty_inputs_return_no_rows(spark):
    df = frame(spark, VECTOR_SCHEMA, [(0, [1])])
    assert (
        found(top_k(df, df.limit(0)))
        == found(top_k(df.limit(0), df))
        == found(top_k(df, df))
        == []
    )
    with pytest.raises(ValueError, match="at least 1"):
        top_k(df, df, k=0)


def test_quantize_rounds_down(spark):
    df = frame(
        spark, "embedding array<float>", [([0.5, -1e-30, 0.0009, 2.0**100, None],)]
    )
    assert df.select(quantize(col("embedding"))).first()[0] == [
        512,
        -1,
        0,
        2.0**110,
        None,
    ]
