"""Tests for each stage of the corpus pipeline."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import frame, read_rows, words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept int, size int"


@pytest.fixture
def run_recorded(spark, medium_dir, tmp_path, monkeypatch):
    """Provide a pipeline runner that takes rows and returns each stage's input and the result."""
    stage_inputs = []

    def record_input(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(docs.collect())
            return stage(spark, docs, sf_dir)

        return wrapper

    def run(rows):
        stages = [(name, record_input(stage)) for name, stage in corpus_pipeline.STAGES]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        frame(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        (tmp_path / "labels.parquet").symlink_to(f"{medium_dir}/labels.parquet")
        result = corpus_pipeline.run(spark, str(tmp_path)).collect()
        return [*stage_inputs, result]

    return run


def test_each_stage_transforms_previous_stage_output(run_recorded, medium_dir):
    docs = {doc["doc_id"]: doc for doc in read_rows(medium_dir, "documents")}
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")}
    passing_ids = {
        n for n, label in labels.items() if label and len(words(docs[n]["text"])) >= 50
    }
    word_pool = [word for n in sorted(passing_ids) for word in words(docs[n]["text"])]
    new_text = " ".join(random.Random(0).sample(word_pool, 400))
    injected_rows = [
        (-4, new_text),
        (-4, new_text),
        (-3, new_text),
        (-2, new_text + " more."),
    ]
    injected_rows += [(-1, None), (None, "")]

    raw, filtered, classified, deduped, mixed, encoded = run_recorded(
        [tuple(doc.values()) for doc in docs.values()] + injected_rows
    )
    assert set(raw) >= set(filtered) >= set(classified) >= set(deduped) >= set(mixed)
    assert {row.doc_id for row in classified} & labels.keys() == passing_ids
    assert sorted(row.doc_id for row in classified if row.doc_id < 0) == [
        -4,
        -4,
        -3,
        -2,
    ]
    assert [row.doc_id for row in deduped if row.doc_id < 0] == [-4]
    assert len({row.text for row in deduped}) == len(deduped)
    assert max(Counter(mixed).values()) in (2, 3) and set(mixed) < set(deduped)
    before, after = (
        sum(len(words(row.text)) for row in rows) for rows in (deduped, mixed)
    )
    assert after == pytest.approx(before, rel=0.001)
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded)


def test_empty_input(run_recorded):
    assert run_recorded([]) == [[]] * 6
