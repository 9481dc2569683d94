"""Tests for resampling sources to target mixture weights."""

from __future__ import annotations

from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shoalcast.llm import frames, mixing, queries
from shoalcast.llm.mixing import (
    assign_cyclic_weights,
    fit_budget,
    mix_sources,
    repeat_rows,
)
from tests.llm.corpus import frame, read_rows, relaxed_settings, words

DOCUMENTS_SCHEMA = "doc_id long, source string, size long"


def reference_mixing_targets(sizes: dict) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = [
            name for name, weight in weights.items() if scale * weight > 3 * sizes[name]
        ]
        if not over_cap:
            return capped | {name: scale * weight for name, weight in weights.items()}
        for name in over_cap:
            capped[name] = 3 * sizes[name]
            del weights[name]


def sum_by_group(rows, value_fn) -> dict:
    sums = Counter()
    for row in rows:
        sums[row["source"]] += value_fn(row)
    return dict(sums)


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5), max_size=4), st.floats(0, 1)
)
@relaxed_settings
def test_knapsack_finds_closest_sum(size_counts, fraction):
    sizes = np.array(list(size_counts), int)
    counts = np.array(list(size_counts.values()), int)
    budget = int(fraction * (sizes @ counts))
    selected = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    choices = product(*(range(count + 1) for count in counts))
    assert ((0 <= selected) & (selected <= counts)).all()
    assert abs(sizes @ selected - budget) == min(
        abs(sizes @ choice - budget) for choice in choices
    )


def test_rounding_preserves_exact_fit_for_long_documents():
    sizes = np.array([50_000, 60_000])
    counts = np.array([2, 1])
    for seed in range(50):
        assert fit_budget(
            sizes, counts, 100_000, np.random.default_rng(seed)
        ).tolist() == [2, 0]


def test_knapsack_finds_closest_sum_with_minimal_initial_window(monkeypatch):
    monkeypatch.setattr(mixing, "KNAPSACK_TOKENS", 1)
    rng = np.random.default_rng(0)
    for _ in range(1000):
        sizes = rng.choice(30, 3, replace=False) + 1
        counts = rng.choice([1, 2, 3, 150], 3)
        budget, sums_bitset = int(rng.integers(sizes @ counts)), 1
        for size in sizes.repeat(counts).tolist():
            sums_bitset |= sums_bitset << size
        errors = (
            abs(n - budget)
            for n, bit in enumerate(bin(sums_bitset)[:1:-1])
            if bit == "1"
        )
        selected = fit_budget(sizes, counts, budget, rng)
        assert ((0 <= selected) & (selected <= counts)).all()
        assert abs(sizes @ selected - budget) == min(errors)


def test_knapsack_scales_to_large_budget_without_exact_fit():
    sizes = np.array([1, 512])
    counts = np.array([1, 10**10])
    budget = 512 * 10**9 + 100
    assert (
        sizes @ fit_budget(sizes, counts, budget, np.random.default_rng(0))
        == budget - 99
    )


def test_large_budget_is_met_exactly_without_length_bias():
    sizes = np.arange(10, 20_000)
    counts = 10**11 // sizes**2
    budget = int(sizes @ counts) // 3
    selected = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    assert sizes @ selected == budget
    assert np.abs(selected / counts - 1 / 3).max() < 0.01


def test_mixing_handles_caps_nulls_duplicates_skew_and_repartitioning(
    spark, monkeypatch
):
    rows = [(n, "b", 7) for n in range(2000)] + [
        (2000 + n, None, 1 + n % 50) for n in range(500)
    ]
    rows += [(9000, "c", 3)] * 900 + [(None, "c", 3)] * 50
    rows += [(9001, "Z", 10), (9002, "Z", None), (9003, "d", 0)]
    docs = frame(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {"copies": lit("old"), "draw": lit("own")}
    )
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    result = mix_sources(docs, weights)
    mixed = result.collect()

    targets = reference_mixing_targets(sum_by_group(mixed, lambda row: row.size or 0))
    sampled_sizes = sum_by_group(mixed, lambda row: (row.size or 0) * row.copies)
    assert Counter(row[:3] for row in mixed) == Counter(rows)
    assert {row.source: row.target for row in mixed} == pytest.approx(targets)
    assert targets["Z"] == sampled_sizes["Z"] == 30
    for source, step in {"b": 7, "c": 3, None: 1}.items():
        assert abs(sampled_sizes[source] - round(targets[source])) <= step / 2
    assert {row.draw for row in mixed} == {"own"} and max(
        row.copies for row in mixed
    ) == 3
    assert repeat_rows(result).count() == sum(row.copies for row in mixed)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    assert Counter(mix_sources(docs.repartition(5), weights).collect()) == Counter(
        mixed
    )


def test_quota_can_split_duplicate_rows_and_excludes_unweighted_sources(spark):
    docs = frame(spark, [(1, "a", 2)] * 1000 + [(2, "b", 400)], DOCUMENTS_SCHEMA)
    mixed = mix_sources(
        docs, frame(spark, [("a", 1.0)], "source string, weight double"), 0.25
    )
    assert sum_by_group(mixed.collect(), lambda row: row.size * row.copies) == {
        "a": 600,
        "b": 0,
    }


def test_empty_input(spark):
    docs = frame(spark, [], DOCUMENTS_SCHEMA)
    assert mix_sources(docs, assign_cyclic_weights(docs, (1,))).collect() == []


def test_source_mix_query_selects_subset_closest_to_each_target(spark, medium_dir):
    mixed = queries.source_mix(spark, medium_dir).collect()
    sizes = sum_by_group(
        read_rows(medium_dir, "documents"), lambda doc: len(words(doc["text"]))
    )
    targets = reference_mixing_targets(sizes)
    assert {row.source: row.source_size for row in mixed} == sizes
    assert {row.source: row.target for row in mixed} == pytest.approx(targets)
    for source, sampled_size in sum_by_group(mixed, lambda row: row.taken).items():
        sums_bitset = 1
        for size in (row.size for row in mixed if row.source == source):
            sums_bitset |= sums_bitset << size
        remainder = round(targets[source]) % sizes[source]
        errors = (
            abs(n - remainder)
            for n, bit in enumerate(bin(sums_bitset)[:1:-1])
            if bit == "1"
        )
        assert abs(sampled_size - round(targets[source])) == min(errors)
