"""Tests for bit-sliced arithmetic and the exact top-k search built on it."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoalcast.llm import bit_slices, top_k
from tests.llm.corpus import frame, relaxed_settings

VECTORS_SCHEMA = "vec_id long, embedding array<float>, score string"


@given(
    st.integers(1, 150),
    st.integers(0, 19),
    st.sampled_from([0, 1, 3, 700, 2**28]),
    st.data(),
)
@relaxed_settings
def test_bit_sliced_dot_products_and_top_k_match_reference(
    n_rows, n_dims, max_abs, data
):
    rng = np.random.default_rng(data.draw(st.integers(0, 999)))
    rows, weights = (
        rng.integers(-max_abs, max_abs + 1, (n, n_dims)) for n in (n_rows, 3)
    )
    eligible = rng.random((3, n_rows)) < 0.9
    products = weights @ rows.T
    slices = bit_slices.to_bit_slices(rows.T, bit_slices.digits_needed(max_abs))
    scores = bit_slices.weighted_sums(slices, weights)

    query_idx, row_idx = bit_slices.top_k_positions(scores, eligible, 5)
    assert (
        bit_slices.read_values(scores, query_idx, row_idx)
        == products[query_idx, row_idx]
    ).all()
    for n in range(3):
        expected = sorted(
            np.flatnonzero(eligible[n]), key=lambda r: (-products[n, r], r)
        )[:5]
        assert list(row_idx[query_idx == n]) == sorted(expected)


def test_score_exceeding_64_bits_raises_overflow_error():
    large_values = np.array([[2**40]])
    scores = bit_slices.weighted_sums(
        bit_slices.to_bit_slices(large_values, 42), large_values
    )
    with pytest.raises(OverflowError):
        bit_slices.read_values(scores, np.array([0]), np.array([0]))


def run_top_k_search(spark, rows, k=10):
    vectors = top_k.quantise(frame(spark, rows, VECTORS_SCHEMA).repartition(3))
    result = top_k.search(
        top_k.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k
    )
    return sorted(map(tuple, result.collect()))


def test_search_is_exact_across_query_batches_with_ties_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 70)
    monkeypatch.setattr(top_k, "LANE_QUERIES", 10)
    values = np.random.default_rng(0).normal(size=(600, 9)).astype(np.float32)
    values[::3] = values[0]
    valid = [
        *enumerate(values.tolist()),
        (3, values[3].tolist()),
        (20, values[20].tolist()),
    ]
    valid += [(700, []), (720, [0.5, -9.0])]
    invalid = [
        (None, [9.0]),
        (800, None),
        (820, [9.0, None]),
        (840, [math.nan]),
        (1, [math.inf]),
    ]

    quantised = [(n, [math.floor(1024 * x) for x in vector]) for n, vector in valid]
    expected = []
    for query_id, query in (row for row in quantised if row[0] % 20 == 0):
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in quantised
            if n != query_id
        ]
        ranked = enumerate(sorted(scores)[:10], start=1)
        expected += [(query_id, rank, n, -score) for rank, (score, n) in ranked]
    assert run_top_k_search(spark, valid + invalid) == sorted(expected)


def test_fewer_than_k_rows_and_empty_input(spark):
    assert run_top_k_search(spark, [(0, [1.0]), (1, [-0.0005])]) == [(0, 1, 1, -1024)]
    assert run_top_k_search(spark, []) == []
