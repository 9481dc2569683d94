"""Tests for scoring text with a probabilistic suffix tree."""

from __future__ import annotations

import math
import random
import time
import zlib
from collections import Counter
from functools import cache
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, repeat

from shoalcast.llm import language_model, queries, run_lookup, runs
from shoalcast.llm.frames import SHUFFLE_CLEANUP_SETTING
from shoalcast.llm.language_model import fit_suffix_tree
from shoalcast.llm.runs import END
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    lower_words,
    read_rows,
)
from tests.work import count_input_and_shuffle_rows


def tokens(text: str | None) -> tuple[str, ...]:
    return (*lower_words(text), END)


class ReferenceContextTree:
    """Pure-Python reference implementation of the suffix tree model."""

    def __init__(self, texts):
        self.counts = Counter()
        for text, length in product(map(tokens, texts), (1, 2, 3, 4)):
            self.counts.update(
                text[pos : pos + length] for pos in range(len(text) - length + 1)
            )
        self.symbols = [ngram[0] for ngram in self.counts if len(ngram) == 1] + [
            "unknown"
        ]
        self.total = sum(self.counts[symbol,] for symbol in self.symbols)
        self.listed, self.probability = cache(self.listed), cache(self.probability)
        candidates = (
            ngram
            for ngram, count in self.counts.items()
            if len(ngram) < 4 and count >= 5
        )
        self.states = {
            c[n:] for c in filter(self.diverges, candidates) for n in range(len(c))
        }

    def listed(self, context):
        return [symbol for symbol in self.symbols if self.counts[*context, symbol] >= 5]

    def probability(self, context, symbol):
        if not context:
            return (self.counts[symbol,] + 1) / (self.total + len(self.symbols))
        if symbol in self.listed(context):
            return (self.counts[*context, symbol] - 0.75) / self.counts[context]
        remaining_mass, parent_remaining_mass = (
            1 - sum(self.probability(c, other) for other in self.listed(context))
            for c in (context, context[1:])
        )
        return (
            remaining_mass
            / parent_remaining_mass
            * self.probability(context[1:], symbol)
        )

    def diverges(self, context):
        prob_pairs = (
            [self.probability(c, s) for c in (context, context[1:])]
            for s in self.symbols
        )
        weighted_kl = self.counts[context] * sum(
            p * math.log(p / q) for p, q in prob_pairs
        )
        return weighted_kl > len(self.listed(context)) * math.log(self.total) / 2 + 1e-9

    def score(self, text):
        sequence, score, depth = tokens(text), 0.0, 0
        for pos, symbol in enumerate(sequence):
            suffixes = (sequence[start:pos] for start in range(max(pos - 3, 0), pos))
            state = next((suffix for suffix in suffixes if suffix in self.states), ())
            score = score + math.log10(self.probability(state, symbol))
            depth = depth + len(state)
        return score, depth / len(sequence)


def generate_context_dependent_text(rng: random.Random) -> str:
    """Generate text in which the word after `x y` depends on the word before it."""
    phrases = [
        "a x y one",
        "B x y two",
        "y three",
        "a",
        "b",
        "c",
        f"rare{rng.randrange(400)}",
    ]
    return " ".join(rng.choices(phrases, k=rng.randrange(12)))


def test_scores_match_reference_and_beat_unigram_baseline_on_unseen_texts(spark):
    rng = random.Random(0)
    train_texts = [
        None,
        "",
        *(generate_context_dependent_text(rng) for _ in range(400)),
    ]
    unseen_texts = [generate_context_dependent_text(rng) for _ in range(50)]
    texts = unseen_texts + train_texts[:20] + EDGE_CASE_TEXTS + unseen_texts[:1]
    reference = ReferenceContextTree(train_texts)
    assert {("a", "x", "y"), ("b", "x", "y")} <= reference.states and (
        "c",
        "c",
    ) not in reference.states
    for state in reference.states:
        assert sum(
            reference.probability(state, s) for s in reference.symbols
        ) == pytest.approx(1)

    model = fit_suffix_tree(documents(spark, train_texts).repartition(3))
    docs_df = documents(spark, texts).withColumns(
        {"score": lit("old"), "gain": lit("own")}
    )
    scores = collect_by_key(model.score(docs_df))
    for doc_id, text in enumerate(texts):
        row = scores[doc_id]
        assert (row.score, row.mean_depth) == pytest.approx(
            reference.score(text), rel=1e-9
        )
        assert row.gain == "own"
    rows = [scores[doc_id] for doc_id in range(len(unseen_texts))]
    assert sum(row.score for row in rows) > 0.7 * sum(row.base_score for row in rows)


def test_context_at_min_count_is_retained_in_large_corpus(spark):
    filler_df = spark.range(110).select(repeat(lit("a "), 100_000).alias("text"))
    model = fit_suffix_tree(
        filler_df.union(documents(spark, ["x y"] * 5).select("text"))
    )
    (row,) = model.score(documents(spark, ["x y"])).collect()
    first_token_prob = 6 / (model.n_tokens + model.n_distinct + 1)
    assert row.mean_depth == pytest.approx(2 / 3)
    assert row.score == pytest.approx(
        math.log10(first_token_prob * (4.25 / 5) ** 2), rel=1e-9
    )


@pytest.mark.parametrize("n_hot", [0, 20])
def test_scores_unaffected_by_broadcast_limit_and_saturated_filter(
    spark, monkeypatch, n_hot
):
    monkeypatch.setattr(language_model, "MAX_HOT_RUNS", n_hot)
    monkeypatch.setattr(runs, "MAX_FILTER_SLOTS", 1)
    monkeypatch.setattr(runs, "TOKENS_PER_BUCKET", 500)
    rng = random.Random(1)
    train_texts = [generate_context_dependent_text(rng) for _ in range(400)]
    texts = [generate_context_dependent_text(rng) for _ in range(50)] + EDGE_CASE_TEXTS
    reference = ReferenceContextTree(train_texts)
    model = fit_suffix_tree(documents(spark, train_texts).repartition(3))
    assert n_hot / 2 <= len(model.hot.value.table) <= n_hot
    scores = collect_by_key(model.score(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        row = scores[doc_id]
        assert (row.score, row.mean_depth) == pytest.approx(
            reference.score(text), rel=1e-9
        )
        assert row.n_known == sum(
            reference.counts[token,] > 0 for token in tokens(text)
        )


def test_non_broadcast_ngrams_are_shuffled_in_batches(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(language_model, "MAX_HOT_RUNS", 0)
    model = fit_suffix_tree(documents(spark, ["a x y one"] * 20))
    docs_df = documents(spark, ["a x y one unseen " * 1000] * 4)
    _, n_shuffled = count_input_and_shuffle_rows(
        spark, tmp_path, lambda: model.score(docs_df).collect()
    )
    assert n_shuffled < 200


def test_scores_unaffected_by_batching_bucketing_and_bucket_replication(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "MAX_HOT_RUNS", 20)
    rng = random.Random(2)
    model = fit_suffix_tree(
        documents(spark, [generate_context_dependent_text(rng) for _ in range(400)])
    )
    texts = (
        [generate_context_dependent_text(rng) for _ in range(60)]
        + EDGE_CASE_TEXTS
        + [None] * 300
    )
    docs_df = documents(spark, texts).coalesce(2)
    expected = collect_by_key(model.score(docs_df))
    monkeypatch.setattr("shoalcast.llm.frames.SLICE_BYTES", 100)
    monkeypatch.setattr(runs, "LOT_BYTES", 300)
    monkeypatch.setattr(run_lookup, "RUNS_PER_BUCKET", 50)
    monkeypatch.setattr(run_lookup, "ASKED_PER_TASK", 10)
    assert collect_by_key(model.score(docs_df)) == expected and len(expected) == len(
        texts
    )


def test_fit_cleans_up_intermediate_shuffle_files(spark):
    def get_shuffle_file_sizes() -> dict[str, int]:
        manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
        local_dirs = [Path(local_dir.getPath()) for local_dir in manager.localDirs()]
        paths = [
            str(path)
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        ]
        return {path: spark._jvm.java.io.File(path).length() for path in paths}

    def count_leaked_bytes() -> int:
        return sum(
            size
            for path, size in get_shuffle_file_sizes().items()
            if path not in existing_files
        )

    rng = random.Random(3)
    existing_files = get_shuffle_file_sizes()
    fit_suffix_tree(
        documents(spark, [generate_context_dependent_text(rng) for _ in range(400)]),
        max_depth=1,
    )
    deadline = time.monotonic() + 5
    while count_leaked_bytes() > 1000 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert count_leaked_bytes() <= 1000
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_suffix_tree(documents(spark, []))
    assert model.score(documents(spark, ["a b"])).collect() == [
        (0, 3, 0, 0.0, 0.0, 0.0)
    ]
    assert model.score(documents(spark, []).select("text")).collect() == []


def test_scoring_query_counts_all_training_tokens(spark, medium_dir):
    texts = {
        doc["doc_id"]: tokens(doc["text"]) for doc in read_rows(medium_dir, "documents")
    }
    holdout_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if doc_id not in holdout_ids
        for token in text
    )
    total = counts.total()

    scores = collect_by_key(queries.language_model_scores(spark, medium_dir))
    for doc_id, text in texts.items():
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in text
        )
        n_known = sum(token in counts for token in text)
        assert scores[doc_id][:5] == (
            doc_id,
            doc_id in holdout_ids,
            len(text),
            n_known,
            total,
        )
        assert scores[doc_id].base_score == pytest.approx(base_score, rel=1e-11)
    assert (
        sum(scores[doc_id].score - scores[doc_id].base_score for doc_id in holdout_ids)
        > 0
    )
