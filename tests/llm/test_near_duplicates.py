"""Tests for SetSketch, connected components and near-duplicate detection."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shoalcast.llm import frames, near_duplicates, set_sketch
from shoalcast.llm.linking import connected_components, label_components, link_groups
from shoalcast.llm.near_duplicates import (
    SketchConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, frame, lower_words


def sketch_ranges(*ranges: range, registers: int = 4096) -> np.ndarray:
    elements = set_sketch.splitmix64(np.concatenate(ranges).astype(np.uint64))
    return set_sketch.sketch(elements, np.array([len(r) for r in ranges]), registers)


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = lower_words(text)
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    } - {()}


def reference_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def generate_near_duplicate(
    rng: random.Random, original: list[str], n_changes: int
) -> str:
    tokens = list(original)
    for i in rng.sample(range(len(tokens)), n_changes):
        tokens[i] = f"new{rng.random()}"
    return " ".join(tokens)


def test_merged_sketches_equal_sketch_of_union():
    left, right, union = sketch_ranges(range(3), range(2, 9000), range(9000))
    assert (set_sketch.merge(left, right) == union).all()


@pytest.mark.parametrize(
    "other", [range(1000), range(100, 1100), range(500), range(1000, 1003)]
)
def test_register_match_rate_and_joint_estimate_approximate_jaccard(other):
    base = range(1000)
    similarity = len({*base} & {*other}) / len({*base, *other})
    sketches = sketch_ranges(base, other)
    estimate = set_sketch.estimate_jaccard(
        sketches[0], 1000, sketches[1:], np.array([len(other)])
    )
    assert np.mean(sketches[0] == sketches[1]) == pytest.approx(similarity, abs=0.03)
    assert estimate[0] == pytest.approx(similarity, abs=0.02)


def test_comparison_count_is_linear_when_all_items_are_similar():
    comparison_counts = []

    def always_similar(item, others):
        comparison_counts.append(len(others))
        return np.ones(len(others), bool)

    assert not label_components(np.arange(1000), always_similar).any()
    assert sum(comparison_counts) == 999


def test_connected_components_on_shuffled_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(12), 12)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(100, 400)),
        (7, 7),
        (500, 100),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(frame(spark, edges, "node long, root long")).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_groups_match_brute_force_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(4)
    first, second, passage = ([f"{prefix}{n}" for n in range(120)] for prefix in "abp")
    texts = [generate_near_duplicate(rng, first, rng.randint(0, 5)) for _ in range(150)]
    texts += [generate_near_duplicate(rng, second, 2) for _ in range(60)]
    texts += [" ".join(passage[:60]) + f" own{n}" * n for n in range(30)]
    texts += [
        " ".join(f"c{n}" for n in range(start, start + 93)) for start in (0, 10, 20, 31)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", " one\ntwo Three", "école"]
    rng.shuffle(texts)

    sets = [shingles(text, 4) for text in texts]
    pairs = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    edges = [
        (a, b)
        for a, b, n in pairs
        if n and 5 * n >= 4 * (len(sets[a]) + len(sets[b]) - n)
    ]
    roots = reference_connected_components(range(len(sets)), edges)

    docs = documents(spark, texts).withColumns({"kept": lit("old"), "digest": lit(0)})
    result = find_near_duplicates(docs, SketchConfig(width=4), block_bytes=16_000).drop(
        "text"
    )
    assert sorted(result.collect()) == [
        (n, 0, len(sets[n]), r, n == r) for n, r in roots.items()
    ]


def test_shared_boilerplate_does_not_create_large_candidate_groups(spark, monkeypatch):
    max_group_sizes = []

    def link_groups_spy(members, *args):
        max_group_sizes.append(
            members.groupBy("group").count().agg(F.max("count")).first()[0]
        )
        return link_groups(members, *args)

    monkeypatch.setattr(near_duplicates, "link_groups", link_groups_spy)
    boilerplate = " ".join(f"p{n}" for n in range(70))
    texts = [
        boilerplate + "".join(f" own{n}.{k}" for k in range(30)) for n in range(1000)
    ]
    result = find_near_duplicates(
        documents(spark, [*texts, texts[7] + " more"]), block_bytes=16_000
    )
    assert result.filter("NOT kept").select("doc_id", "component_id").collect() == [
        (1000, 7)
    ]
    assert max(max_group_sizes) <= 40


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text = " ".join(f"w{n}" for n in range(100))
    expected = [
        (1, text),
        (1, "same id"),
        (None, "no id"),
        (5, None),
        (5, None),
        (6, ""),
    ]
    duplicates = [(1, text), (2, text + " more"), (None, text), (None, "no id")]
    result = drop_near_duplicates(
        frame(spark, duplicates + expected, "doc_id long, text string")
    )
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
