"""Tests for model training queries: counts and baselines are exact, and models beat baselines."""

from __future__ import annotations

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from shoalcast.ml.boosting import Model, TrainingConfig
from shoalcast.ml.families import BINNED, FAMILIES
from shoalcast.ml.residuals import Residuals
from shoalcast.queries import features_sql, layers_sql, models
from shoalcast.schemas import FEATURES, KEY, LABEL, PREDICTION
from tests.compare import assert_matches_sql, connect

TEN_TREE_RECIPE = TrainingConfig(BINNED, BINNED.defaults, 10)

FEATURES_WITH_SPLIT_SQL = f"""
    SELECT * FROM ({features_sql.MODEL_FEATURES})
    JOIN {features_sql.split_dates("panel_archive")} USING (fecha)
"""


@pytest.fixture(scope="module")
def archive(small_dir) -> pd.DataFrame:
    return connect(small_dir).sql(FEATURES_WITH_SPLIT_SQL).df()


def labels(archive: pd.DataFrame, *splits: str) -> pd.Series:
    return archive[archive.split.isin(splits)][LABEL]


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def assert_valid_trials(
    trials: pd.DataFrame, archive: pd.DataFrame, trials_per_family: int
) -> None:
    train = labels(archive, "train")
    valid = labels(archive, "valid")
    assert list(zip(trials.family, trials.trial)) == [
        (family, trial) for family in FAMILIES for trial in range(trials_per_family)
    ]
    assert set(zip(trials.n_train, trials.n_valid)) == {(len(train), len(valid))}
    assert np.allclose(trials.baseline_rmse, rmse(valid - train.mean()))
    assert trials.best_iteration.between(1, trials.tree_cap).all()
    for family, params_json in zip(trials.family, trials.params_json):
        FAMILIES[family].settings(**json.loads(params_json))
    best = trials[trials.is_best]
    assert sorted(best.index) == sorted(trials.groupby("family").rmse.idxmin())
    assert (best.rmse < best.baseline_rmse).all()


def assert_valid_batch_predictions(
    result, archive: pd.DataFrame, data_dir: str
) -> None:
    assert_matches_sql(
        result.select(KEY), "SELECT cell_id, fecha FROM scoring_batch", data_dir
    )
    predictions = result.toPandas()[PREDICTION]
    assert np.isfinite(predictions).all() and predictions.nunique() > 1
    assert archive[LABEL].min() < predictions.mean() < archive[LABEL].max()


@pytest.mark.parametrize(
    "fit", [models.fit_binned, models.fit_leaf_limited, models.fit_gain_pruned]
)
def test_each_family_beats_mean_baseline_on_test_split(spark, small_dir, archive, fit):
    result = fit(spark, small_dir, trees=10)
    test_split_sql = f"SELECT cell_id, fecha, {LABEL} FROM ({FEATURES_WITH_SPLIT_SQL}) WHERE split = 'test'"
    assert_matches_sql(result.drop(PREDICTION), test_split_sql, small_dir)
    scored = result.toPandas()
    baseline_rmse = rmse(scored[LABEL] - labels(archive, "train", "valid").mean())
    assert rmse(scored[LABEL] - scored[PREDICTION]) < 0.8 * baseline_rmse


@pytest.mark.parametrize(
    ("query", "n_refits"),
    [
        (models.fit_gain_pruned, 1),
        (models.fit_leaf_limited, 1),
        (models.feature_importance, 1),
        (models.publish_and_reload, 2),
        (models.walk_forward_validation, 4),
        (models.score_and_monitor, 1),
        (models.score_unlabelled, 1),
        (models.retrain_and_promote, 1),
    ],
)
def test_refits_do_not_wait_for_early_stopping(
    spark, small_dir, monkeypatch, query, n_refits
):
    tree_counts = {}

    def fake_rmse_curve(model, _):
        if model.recipe.trees == 220:
            raise InterruptedError
        return [abs(n - 69) for n in range(model.recipe.trees)]

    monkeypatch.setattr(
        Residuals,
        "boost",
        lambda residuals, n_trees: tree_counts.update({residuals: n_trees}),
    )
    monkeypatch.setattr(Model, "rmse_curve", fake_rmse_curve)
    with pytest.raises(InterruptedError):
        query(spark, small_dir)
    assert sorted(tree_counts.values()) == [70] * n_refits + [220]


def test_adaptive_search_guided_trials_have_lower_mean_rmse(spark, small_dir, archive):
    trials = models.adaptive_search(spark, small_dir, tree_cap=2).toPandas()
    assert_valid_trials(trials, archive, 30)
    assert list(trials.is_guided) == list(trials.trial >= 10)
    assert (
        trials[trials.trial >= 10].rmse.mean() < trials[trials.trial < 10].rmse.mean()
    )


def test_boosting_curve_ends_after_early_stopping_patience(spark, small_dir):
    curve = models.boosting_curve(spark, small_dir).toPandas()
    (best_iteration,) = curve.n_trees[curve.is_best]
    assert list(curve.n_trees) == list(range(1, best_iteration + 150 + 1))
    assert set(curve.tree_cap) == {4000}
    assert (curve.train_rmse.diff().dropna() < 0).all()
    assert list(curve.index[curve.is_best]) == [curve.valid_rmse.idxmin()]
    assert curve.valid_rmse.min() < curve.baseline_rmse[0]


def test_walk_forward_validation(spark, small_dir, archive):
    date_index = archive.fecha.rank(method="dense").astype(int) - 1
    fold_index = 5 * date_index // archive.fecha.nunique()
    folds = models.walk_forward_validation(spark, small_dir, TEN_TREE_RECIPE).collect()
    assert [fold.fold for fold in folds] == [1, 2, 3, 4]
    for fold in folds:
        train = archive[fold_index < fold.fold]
        test = archive[fold_index == fold.fold]
        dates = (
            train.fecha.max().date(),
            test.fecha.min().date(),
            test.fecha.max().date(),
        )
        assert fold[1:6] == (*dates, len(train), len(test))
        assert fold.baseline_rmse == pytest.approx(
            rmse(test[LABEL] - train[LABEL].mean())
        )
        assert fold.mae_log <= fold.rmse
    assert sum(fold.rmse for fold in folds) < sum(fold.baseline_rmse for fold in folds)


def test_feature_importance_ranks_every_feature(spark, small_dir):
    ranking = models.feature_importance(spark, small_dir, TEN_TREE_RECIPE).toPandas()
    assert sorted(ranking.feature) == sorted(FEATURES)
    assert (
        ranking.rmse_increase.is_monotonic_decreasing
        and ranking.rmse_increase[0] > 0.05
    )


def test_published_models_reload_exactly(spark, small_dir, archive):
    publications = models.publish_and_reload(
        spark, small_dir, TEN_TREE_RECIPE
    ).collect()
    assert [(row.publication, row.is_latest) for row in publications] == [
        (1, False),
        (2, True),
    ]
    for row, train in zip(publications, (archive[archive.split != "test"], archive)):
        assert (row.n_rows, row.features, row.target) == (len(train), FEATURES, LABEL)
        assert row.sst_mean == pytest.approx(train.sst_c.mean())
        assert row.label_std == pytest.approx(train[LABEL].std(ddof=0))
        assert row.reload_matches and row.train_rmse < row.label_std


def test_unlabelled_rows_are_scored_from_raw_feeds(spark, small_dir):
    result = models.score_unlabelled(spark, small_dir, TEN_TREE_RECIPE)
    unlabelled_sql = (
        f"SELECT cell_id, fecha FROM ({layers_sql.ROWS_TO_SCORE}) WHERE to_score"
    )
    assert_matches_sql(result.select(KEY), unlabelled_sql, small_dir)

    batch = connect(small_dir).sql(layers_sql.ROWS_TO_SCORE).df()
    anomalies = batch.sst_c - batch.groupby("cell_id").sst_c.transform("mean")
    expected = dict(zip(zip(batch.cell_id, batch.fecha.dt.date), anomalies))
    rows = result.collect()
    for row in rows:
        if np.isfinite(anomaly := expected[row.cell_id, row.fecha]):
            assert row.features[FEATURES.index("sst_anom")] == pytest.approx(anomaly)
    assert np.isfinite([row[PREDICTION] for row in rows]).all()
    assert len({row.inference_time for row in rows}) == 1


def test_challenger_is_evaluated_on_new_rows_from_latest_dates(
    spark, small_dir, archive
):
    incumbent, challenger = models.retrain_and_promote(
        spark, small_dir, TEN_TREE_RECIPE
    ).collect()
    all_keys_sql = f"""(
        SELECT cell_id, fecha FROM panel_archive
        UNION SELECT cell_id, fecha FROM ({layers_sql.RAW_TO_SILVER})
    )"""
    splits_sql = f"SELECT split FROM {all_keys_sql} JOIN {features_sql.split_dates(all_keys_sql)} USING (fecha)"
    is_test = connect(small_dir).sql(splits_sql).df().split == "test"
    assert (incumbent.n_fitted, challenger.n_fitted) == (len(archive), sum(~is_test))
    assert (
        incumbent.is_winner
        != challenger.is_winner
        == (challenger.rmse < incumbent.rmse)
    )
    for model in (incumbent, challenger):
        assert model.n_test == sum(is_test) and model.rmse < model.baseline_rmse
        assert model.n_serving_rows == (
            len(is_test) if challenger.is_winner else len(archive)
        )
