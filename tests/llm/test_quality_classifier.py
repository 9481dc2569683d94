"""Tests for the kernel-based document quality classifier."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shoalcast.llm import queries
from shoalcast.llm.quality_classifier import (
    N_STATISTICS,
    FourierFeatures,
    fit_classifier,
    fit_isotonic_curve,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    frame,
    read_rows,
)

EXAMPLES_SCHEMA = "statistics array<double>, label int"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(scales, 20_000, seed=2)(pa.array(points.tolist()))
    squared_distances = (((points[:, None] - points) / scales) ** 2).sum(axis=2)
    assert np.abs(features @ features.T - np.exp(-squared_distances / 2)).max() < 0.03


def test_isotonic_regression_pools_violators_by_weight():
    knots, values = fit_isotonic_curve(
        [(0.9, 2, 2), (0.1, 4, 0), (0.4, 1, 1), (0.6, 3, 0)]
    )
    assert knots.tolist() == [0.1, 0.4, 0.6, 0.9]
    assert values.tolist() == [0, 0.25, 0.25, 1]


def test_classifier_solves_ridge_regression_and_is_calibrated_on_noisy_radial_data(
    spark,
):
    rng = np.random.default_rng(3)
    points = np.zeros((6000, N_STATISTICS))
    points[:, :2] = rng.normal(size=(6000, 2))
    radius = np.hypot(points[:, 0], points[:, 1])
    labels = (rng.random(6000) < np.where(radius < 1.2, 0.9, 0.2)).astype(int)
    rows = list(zip(points.tolist(), labels.tolist()))
    invalid_rows = [(None, 1), (rows[0][0], None), (rows[0][0], 7)]
    model = fit_classifier(
        frame(spark, rows[:4000] + invalid_rows, EXAMPLES_SCHEMA).repartition(3)
    )

    features = model.features(pa.array(points[:4000].tolist()))
    gradient = (
        features.T @ (features @ model.weights - labels[:4000]) + 0.1 * model.weights
    )
    assert np.abs(gradient).max() < 1e-6

    scored = model.score(
        frame(spark, rows[4000:], EXAMPLES_SCHEMA), "statistics"
    ).toPandas()
    assert scored.score[radius[4000:] < 0.8].mean() == pytest.approx(0.9, abs=0.04)
    assert scored.score[radius[4000:] > 1.6].mean() == pytest.approx(0.2, abs=0.04)
    assert (scored.predicted == (scored.score >= 0.7)).all()


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([1, 1], 1.0)])
def test_scores_edge_case_texts_with_empty_or_single_class_training_set(
    spark, labels, score
):
    model = fit_classifier(
        frame(spark, [([1.0] * N_STATISTICS, y) for y in labels], EXAMPLES_SCHEMA)
    )
    docs = documents(spark, EDGE_CASE_TEXTS * 2).withColumn("score", lit("old"))
    assert [row.score for row in model.score(docs).collect()] == [score] * 2 * len(
        EDGE_CASE_TEXTS
    )
    assert model.score(documents(spark, [])).collect() == []


def test_query_is_accurate_on_holdout_set_without_label_leakage(
    spark, medium_dir, tmp_path
):
    def is_held_out(row):
        return zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2

    labels = read_rows(medium_dir, "labels")
    flipped = [(row["doc_id"], row["quality"] ^ is_held_out(row)) for row in labels]
    frame(spark, flipped, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")

    scores = collect_by_key(queries.quality_scores(spark, str(tmp_path)))
    assert len(scores) == len(read_rows(medium_dir, "documents"))
    assert all(row.held_out == is_held_out(row) for row in scores.values())
    for quality in (0, 1):
        holdout = [
            scores[r["doc_id"]]
            for r in labels
            if is_held_out(r) and r["quality"] == quality
        ]
        assert np.mean([row.predicted == quality for row in holdout]) >= 0.95
        assert np.mean([row.score for row in holdout]) == pytest.approx(
            quality, abs=0.05
        )
