"""Tests for text metrics and the quality rule cascade."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import example, given
from pyspark.sql.functions import lit

from shoalcast.llm import queries
from shoalcast.llm.measures import TextMetrics
from shoalcast.llm.quality_rules import (
    RULES,
    TOO_SHORT,
    Rule,
    RuleProfile,
    apply_cascade,
    judge_quality,
    profile_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    read_rows,
    short_texts,
    relaxed_settings,
    words,
)

CLEAN_TEXT = " ".join(f"word{n}" for n in range(80))


def reference_quality_metrics(text: str | None) -> dict[str, int]:
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if words(line)]
    repeat_positions = {
        i + n for i, gram in enumerate(trigrams) if counts[gram] > 1 for n in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeat_positions),
    }


@given(short_texts)
@example([text or "" for text in EDGE_CASE_TEXTS])
@relaxed_settings
def test_metrics_match_reference_before_and_after_filtering(texts):
    metrics = TextMetrics(pa.array(["skipped", *texts], pa.string())[1:])
    assert list(metrics.n_distinct_words) == [len(set(words(text))) for text in texts]
    filtered = metrics.only(np.arange(len(texts)) % 2 == 0)
    expected = [reference_quality_metrics(text) for text in texts]
    for name in reference_quality_metrics(""):
        assert list(getattr(filtered, name)) == [
            counts[name] for counts in expected[::2]
        ]
        assert list(getattr(metrics, name)) == [counts[name] for counts in expected]


def test_cascade_orders_rules_by_marginal_rejections_per_second():
    rules = [Rule(name, len) for name in ("slow", "cheap", "echo", "idle")]
    slow, cheap, redundant, noop = rules
    outcomes = np.array([[1, 1, 1, 0], [1, 0, 0, 0], [0, 0, 0, 0]], bool)
    profile = RuleProfile(
        rules, outcomes, np.array([10, 30, 60]), np.array([20, 1, 2, 0.5])
    )
    assert profile.cascade() == [cheap, slow, noop, redundant]


def test_profiling_detects_expensive_rule(spark):
    costly = Rule("costly", lambda m: m.n_words < 50 + 0 * sum(range(500_000)))
    profile = profile_rules(
        documents(spark, ["short", "short", CLEAN_TEXT]), [costly, TOO_SHORT]
    )
    assert list(profile.documents @ profile.outcomes) == [2, 2]
    assert profile.cascade() == [TOO_SHORT, costly]


def test_cascade_short_circuits_rejected_documents(spark):
    probe_rule = Rule("sees_short", lambda m: np.full(len(m), (m.n_words < 50).any()))
    result = apply_cascade(
        documents(spark, ["a", CLEAN_TEXT]).coalesce(1), [TOO_SHORT, probe_rule]
    )
    assert [row.rejected_by for row in result.collect()] == ["too_short", None]


def test_each_rule_rejects_text_that_violates_it(spark):
    # Synthetic texts, deliberately corrupted for this test.
    text_by_rule = {
        None: CLEAN_TEXT,
        "too_short": " ".join(CLEAN_TEXT.split()[:49]),
        "repeated_phrases": "buy this now " * 30,
        "repeated_lines": CLEAN_TEXT + "\nmenu" * 5,
        "many_symbols": CLEAN_TEXT.replace(" ", "## "),
        "upper_case": CLEAN_TEXT.upper(),
        "few_letters": CLEAN_TEXT.replace("word", "100"),
        "short_words": " ".join(map(chr, range(0x4E00, 0x4E50))),
        "long_words": CLEAN_TEXT.replace("word", "word" * 5),
    }
    result = apply_cascade(documents(spark, list(text_by_rule.values())), RULES)
    assert [row.rejected_by for row in result.collect()] == list(text_by_rule)


def test_handles_edge_case_texts_column_name_collisions_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, CLEAN_TEXT, CLEAN_TEXT]
    docs = documents(spark, texts).withColumns({"kept": lit("old"), "a.b": lit(1)})
    result = judge_quality(docs, report=["n_words"])
    assert result.columns == ["doc_id", "text", "kept", "a.b", "n_words", "rejected_by"]
    assert [row.kept for row in result.collect()] == [
        text == CLEAN_TEXT for text in texts
    ]
    assert judge_quality(documents(spark, [])).collect() == []


def test_query_matches_reference_metrics_and_labels(spark, medium_dir):
    results = collect_by_key(queries.evaluate_quality_rules(spark, medium_dir))
    for doc in read_rows(medium_dir, "documents"):
        expected, row = reference_quality_metrics(doc["text"]), results[doc["doc_id"]]
        assert {name: row[name] for name in expected} == expected
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
    for label in read_rows(medium_dir, "labels"):
        row = results[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)
