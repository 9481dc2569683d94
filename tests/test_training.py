"""Tests for tuning, training and the model registry, using holdout accuracy and exact reloads."""

from __future__ import annotations

import json
import math
import random
import re
import socket
import subprocess
import sys
from dataclasses import replace
from itertools import pairwise
from threading import Lock

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql.functions import col, when

from shoalcast.functions.curves import early_stopping
from shoalcast.ml.boosting import (
    Model,
    TrainingConfig,
    EarlyStoppingCurve,
    fit_with_early_stopping,
    tune_tree_count,
)
from shoalcast.ml.examples import VECTOR, Examples, ExampleSplits, feature_vector
from shoalcast.ml.export import OUTPUT, StoredTrees
from shoalcast.ml.families import BINNED, GAIN_PRUNED, LEAF_LIMITED
from shoalcast.ml.residuals import Residuals, _map_blocks
from shoalcast.ml.trees import Block, TreeParams, grow_tree, new_tree
from shoalcast.plans import training
from shoalcast.plans.features import build_model_features
from shoalcast.plans.gold import build_scoring_batch
from shoalcast.plans.silver import clean_feed
from shoalcast.sources import files
from tests.compare import assert_same_rows
from tests.frames import INF, frame, panel, week_start
from tests.work import count_input_and_shuffle_rows


@pytest.fixture(scope="module")
def examples(spark) -> Examples:
    """Return examples whose label depends on `signal` but not `noise`, which can be infinite."""
    rng = random.Random(1)
    signals = [rng.uniform(0, 6) for _ in range(600)]
    rows = [
        (week_start(n % 20), x, rng.choice([INF, n]), math.sin(x) + rng.gauss(0, 0.2))
        for n, x in enumerate(signals)
    ]
    df = frame(spark, "day date, signal double, noise double, y double", rows)
    return Examples.frozen(df.coalesce(1), ["noise", "signal"], "y", "day")


@pytest.fixture(scope="module")
def periods(examples) -> ExampleSplits:
    return ExampleSplits.of(examples)


@pytest.mark.parametrize(
    "settings", [{"depth": 11}, {"learning_rate": 0.5}, {"gamma": 1.0}]
)
def test_rejects_hyperparameters_outside_search_space(settings):
    with pytest.raises(ValueError):
        BINNED.settings(**settings)


def test_no_tree_exceeds_the_leaf_limit(examples):
    settings = LEAF_LIMITED.settings(max_depth=12, num_leaves=24, min_child_samples=5)
    model = TrainingConfig(LEAF_LIMITED, settings, 2).fit(examples)
    assert all((tree.numNodes + 1) // 2 <= 24 for tree in model.ensemble.trees)
    assert model.recipe.parameters["max_depth"] == model.ensemble.trees[0].depth == 4


def test_max_bins_is_configurable(examples):
    model = TrainingConfig(GAIN_PRUNED, GAIN_PRUNED.settings(max_bins=2), 1).fit(
        examples
    )
    assert model.ensemble.trees[0].depth <= len(examples.features)


def test_higher_min_split_gain_produces_smaller_trees(examples):
    configs = [
        TrainingConfig(GAIN_PRUNED, GAIN_PRUNED.settings(gamma=gamma), 2)
        for gamma in (1e-8, 5.0)
    ]
    low_gamma_nodes, high_gamma_nodes = (
        config.fit(examples).ensemble.totalNumNodes for config in configs
    )
    assert high_gamma_nodes < low_gamma_nodes


def test_early_stopping_is_consistent_between_training_and_logged_curves(spark):
    rng = random.Random(2)
    curves = [[float(rng.randrange(9)) for _ in range(1 + n % 15)] for n in range(100)]
    curves_df = frame(spark, "n int, curve array<double>", enumerate(curves))
    expected_results = [EarlyStoppingCurve.of(curve, patience=3) for curve in curves]
    assert_same_rows(
        curves_df.select("n", early_stopping("curve", 3).alias("stop")).select(
            "n", "stop.*"
        ),
        [
            (
                n,
                result.best_iteration,
                result.best_rmse,
                len(result.losses),
                result.stopped_early,
            )
            for n, result in enumerate(expected_results)
        ],
    )


def test_early_stopping_trains_far_fewer_trees_than_the_limit(periods):
    config = TrainingConfig(BINNED, BINNED.settings(depth=4), 4000)
    model, curve = fit_with_early_stopping(
        config, periods.train, periods.valid, patience=2
    )
    assert curve.stopped_early and model.ensemble.getNumTrees < 2 * len(curve.losses)
    refitted_model = replace(config, trees=curve.best_iteration).fit(periods.train)
    assert refitted_model.test(periods.valid)["rmse"] == pytest.approx(curve.best_rmse)


def test_early_stopping_trains_no_duplicate_or_extra_trees(periods, monkeypatch):
    original_boost = Residuals.boost
    new_tree_counts = []

    def spy_boost(residuals, n_trees):
        new_tree_counts.append(n_trees - len(residuals.trees))
        original_boost(residuals, n_trees)

    monkeypatch.setattr(Residuals, "boost", spy_boost)
    config = TrainingConfig(GAIN_PRUNED, GAIN_PRUNED.settings(max_depth=3), 4000)
    model, curve = fit_with_early_stopping(
        config, periods.train, periods.valid, patience=3
    )
    assert (
        len(new_tree_counts) > 1
        and sum(new_tree_counts) == len(curve.losses) == curve.best_iteration + 3
    )
    assert model.recipe.fit(periods.train).rmse_curve(periods.valid) == pytest.approx(
        curve.losses
    )


def test_refit_during_early_stopping_matches_sequential_refit(
    examples, periods, monkeypatch
):
    concurrent_config = tune_tree_count(
        periods, GAIN_PRUNED, [periods.refit], max_depth=3
    )
    monkeypatch.setattr("shoalcast.ml.examples.CACHED_ROWS_PER_CORE", 1)
    sequential_config = tune_tree_count(
        periods, GAIN_PRUNED, [periods.refit], max_depth=3
    )
    assert concurrent_config == sequential_config and concurrent_config.trees > 1
    assert (len(concurrent_config.refits), len(sequential_config.refits)) == (1, 0)
    for dataset in (periods.refit, examples):
        assert np.array_equal(
            concurrent_config.fit(dataset).grown, sequential_config.fit(dataset).grown
        )
    assert len(replace(concurrent_config, trees=1).fit(periods.refit).grown) == 1


@pytest.fixture(scope="module")
def coarse_examples(spark) -> Examples:
    """Return examples with low-cardinality features, so each distinct value gets its own bin."""
    rng = random.Random(3)
    feature_rows = [[float(rng.randrange(12)) for _ in range(3)] for _ in range(900)]
    rows = [
        (week_start(1), a, b, c, math.sin(a) * b + c + rng.gauss(0, 1))
        for a, b, c in feature_rows
    ]
    df = frame(spark, "day date, a double, b double, c double, y double", rows)
    return Examples.frozen(df.repartition(3), ["a", "b", "c"], "y", "day")


def test_trees_match_mllib_with_identical_bins(coarse_examples):
    settings = GAIN_PRUNED.settings(subsample=1.0, colsample_bytree=1.0, gamma=1e-8)
    model = TrainingConfig(GAIN_PRUNED, settings, 4).fit(coarse_examples)
    mllib_model = GBTRegressor(
        featuresCol=VECTOR,
        labelCol="y",
        maxIter=4,
        maxDepth=5,
        minInstancesPerNode=5,
        stepSize=0.2,
    ).fit(coarse_examples.vectors)
    mse_curve = mllib_model.evaluateEachIteration(coarse_examples.vectors, "squared")
    assert model.rmse_curve(coarse_examples) == pytest.approx(
        list(map(math.sqrt, mse_curve))
    )
    assert model.ensemble.totalNumNodes == mllib_model.totalNumNodes
    importances = mllib_model.featureImportances.toArray()
    assert list(model.gain_shares().values()) == pytest.approx(importances, abs=1e-3)


@pytest.mark.parametrize("histogram_cells", [0, 100_000])
def test_distributed_fit_matches_single_task_fit(
    spark, coarse_examples, monkeypatch, histogram_cells
):
    config = TrainingConfig(GAIN_PRUNED, GAIN_PRUNED.settings(colsample_bytree=0.6), 5)
    single_task_curve = config.fit(coarse_examples).rmse_curve(coarse_examples)
    monkeypatch.setattr("shoalcast.ml.examples.MAX_ROWS_PER_PARTITION", 300)
    monkeypatch.setattr("shoalcast.ml.residuals.MAX_HISTOGRAM_CELLS", histogram_cells)
    monkeypatch.setattr("shoalcast.ml.residuals.MAX_DIRECT_SUMS", histogram_cells)
    monkeypatch.setattr("shoalcast.ml.residuals.MAX_SUBTREE_ROWS", 400)
    monkeypatch.setattr("shoalcast.ml.residuals.UPDATES_PER_CHECKPOINT", 2)
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert config.fit(replace(coarse_examples)).rmse_curve(
        coarse_examples
    ) == pytest.approx(single_task_curve)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids


@pytest.mark.parametrize("n_bins", [4, 16, 256, 300])
@pytest.mark.parametrize("level", [0, 2, 8])
def test_histograms_aggregate_all_sampled_rows_per_node(n_bins, level):
    rng, n_rows = np.random.default_rng(4), 3000
    bins = rng.integers(n_bins, size=(5, n_rows)).astype(np.min_scalar_type(n_bins - 1))
    sampling_keys = rng.integers(1 << 32, size=n_rows, dtype=np.uint32)
    block = Block(bins, rng.normal(size=n_rows) + bins.sum(axis=0), sampling_keys)
    params = TreeParams(depth=9, bins=n_bins, learning_rate=0.1, seed=1, row_share=0.9)
    tree = new_tree(params)
    grow_tree(params, 1, tree, block.histograms)
    nodes = [node for node in range(1 << level, 2 << level, 2) if tree["count"][node]]

    expected = np.zeros((2, len(bins), len(nodes), n_bins))
    for row in np.flatnonzero(params.drawn_rows(1, sampling_keys)):
        node = 1
        for _ in range(level):
            node = 2 * node + int(bins[tree["feature"][node], row] > tree["cut"][node])
        if node in nodes:
            histogram_index = range(len(bins)), nodes.index(node), bins[:, row]
            expected[0][histogram_index] += 1
            expected[1][histogram_index] += 2 * block.residuals[row]
    np.testing.assert_allclose(
        block.histograms(params, 1, tree, np.array(nodes)), expected
    )
    assert list(expected[0, 0].sum(axis=1)) == list(tree["count"][nodes])


def test_node_ids_use_one_byte_in_upper_levels_of_deep_tree(monkeypatch):
    params = TreeParams(10, 2, 0.1, 1)
    original_goes_right = Block._goes_right
    item_sizes = []
    row_indices = np.arange(1024)
    bits = (row_indices >> np.arange(9, -1, -1)[:, None] & 1).astype(np.uint8)
    block = Block(bits, row_indices.astype(float), row_indices.astype(np.uint32))
    tree = new_tree(params)
    grow_tree(params, 0, tree, block.histograms)

    def spy_goes_right(self, tree, level, nodes):
        item_sizes.append(nodes.itemsize)
        return original_goes_right(self, tree, level, nodes)

    monkeypatch.setattr(Block, "_goes_right", spy_goes_right)
    assert np.array_equal(block.nodes(tree, 10), 1024 + row_indices)
    assert item_sizes == [1] * 8 + [2] * 2


def test_cached_blocks_use_deserialized_storage_level(spark, coarse_examples):
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with TrainingConfig(BINNED, BINNED.defaults, 1).start(coarse_examples) as residuals:
        residuals.boost(1)
        cached_rdds = spark.sparkContext._jsc.getPersistentRDDs()
        assert {
            cached_rdds[rdd_id].getStorageLevel().deserialized()
            for rdd_id in set(cached_rdds) - initial_rdd_ids
        } == {True}


def test_cached_blocks_serialize_without_code(coarse_examples):
    with TrainingConfig(BINNED, BINNED.defaults, 1).start(coarse_examples) as residuals:
        residuals.boost(1)
        serialized_size = residuals._blocks.map(cloudpickle.dumps).map(len).sum()
    assert serialized_size < 16 * coarse_examples.labels.n


def test_training_pass_receives_only_residuals(spark, coarse_examples):
    with TrainingConfig(BINNED, BINNED.defaults, 1).start(coarse_examples) as residuals:
        residuals.boost(1)
        serialized_size = residuals._blocks.map(cloudpickle.dumps).map(len).sum()
        assert serialized_size < 10 * coarse_examples.labels.n and files.exists(
            spark, residuals._folder
        )
    assert not files.exists(spark, residuals._folder)


def test_fit_is_unchanged_without_cache_or_mounted_path(coarse_examples, monkeypatch):
    config = TrainingConfig(GAIN_PRUNED, GAIN_PRUNED.settings(max_depth=3), 3)
    monkeypatch.setattr("shoalcast.ml.examples.MAX_ROWS_PER_PARTITION", 300)
    partitioned_examples = replace(coarse_examples)
    with config.start(partitioned_examples) as residuals:
        residuals.boost(2)
        # The next state is not materialized yet, so this leaves the cache empty.
        residuals._release_stale()
        recomputed_curve = config.fit(residuals).rmse_curve(partitioned_examples)
    monkeypatch.setattr("shoalcast.sources.files.mounted_path", lambda *_: None)
    assert config.fit(partitioned_examples).rmse_curve(
        partitioned_examples
    ) == pytest.approx(recomputed_curve)


def test_training_passes_do_not_reserialize_code(coarse_examples, monkeypatch):
    original_dumps = CloudPickleSerializer.dumps
    payloads = []

    def spy_dumps(serializer, command):
        payloads.append(original_dumps(serializer, command))
        return payloads[-1]

    monkeypatch.setattr("shoalcast.ml.examples.MAX_ROWS_PER_PARTITION", 300)
    with TrainingConfig(BINNED, BINNED.defaults, 2).start(
        replace(coarse_examples)
    ) as residuals:
        monkeypatch.setattr(CloudPickleSerializer, "dumps", spy_dumps)
        residuals.boost(2)
    assert len(payloads) == 12 and max(map(len, payloads)) < 8000


def test_forest_unpickles_without_shoalcast_installed(coarse_examples):
    forest = (
        TrainingConfig(BINNED, BINNED.defaults, 1).fit(coarse_examples).trees.forest
    )
    load_script = "import pickle, sys; sys.modules['shoalcast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script], input=cloudpickle.dumps(forest), check=True
    )


def test_map_blocks_enables_tcp_nodelay(coarse_examples):
    def read_tcp_nodelay(blocks):
        with socket.socket() as sock:
            option = socket.IPPROTO_TCP, socket.TCP_NODELAY
            yield from _map_blocks(lambda _: sock.getsockopt(*option), blocks)

    with TrainingConfig(BINNED, BINNED.defaults, 1).start(coarse_examples) as residuals:
        assert residuals._blocks.mapPartitions(read_tcp_nodelay).collect() == [1]


@pytest.mark.parametrize(("max_bins", "shuffles"), [(2, False), (64, True)])
def test_shuffles_rows_only_when_histograms_exceed_data_size(
    spark, coarse_examples, tmp_path, monkeypatch, max_bins, shuffles
):
    monkeypatch.setattr("shoalcast.ml.examples.MAX_ROWS_PER_PARTITION", 300)
    monkeypatch.setattr("shoalcast.ml.residuals.MAX_HISTOGRAM_CELLS", 5)
    config = TrainingConfig(
        GAIN_PRUNED, GAIN_PRUNED.settings(max_depth=3, max_bins=max_bins), 2
    )
    with config.start(replace(coarse_examples)) as residuals:
        residuals.boost(1)
        _, rows_shuffled = count_input_and_shuffle_rows(
            spark, tmp_path, lambda: residuals.boost(2)
        )
    assert bool(rows_shuffled) == shuffles


def test_fits_with_identical_bins_read_input_once(spark, coarse_examples, tmp_path):
    first_config, second_config = (
        TrainingConfig(family, family.defaults, 2)
        for family in (LEAF_LIMITED, GAIN_PRUNED)
    )
    fewer_bins_config = replace(
        second_config, settings=GAIN_PRUNED.settings(max_bins=3)
    )
    standalone_models = [
        config.fit(coarse_examples) for config in (second_config, fewer_bins_config)
    ]
    concurrent_models = []
    with first_config.start(coarse_examples) as residuals:
        residuals.boost(2)
        rows_read, _ = count_input_and_shuffle_rows(
            spark,
            tmp_path,
            lambda: concurrent_models.append(second_config.fit(coarse_examples)),
        )
        concurrent_models.append(fewer_bins_config.fit(coarse_examples))
    assert rows_read == 0
    assert all(
        np.array_equal(expected.grown, actual.grown)
        for expected, actual in zip(standalone_models, concurrent_models)
    )


def test_training_scan_codegen_stays_below_jit_method_size_limit(awkward, capsys):
    training.build_training_examples(awkward.read("panel_archive")).numbers.explain(
        "codegen"
    )
    (max_method_size,) = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert int(max_method_size) < 8000


@pytest.mark.parametrize(
    ("name", "gap"), [("a", None), ("b", math.nan), ("y", math.nan)]
)
def test_fit_rejects_null_and_nan_values(coarse_examples, name, gap):
    invalid_df = coarse_examples.rows.withColumn(
        name, when(col("c") > 0, col(name)).otherwise(gap)
    )
    with pytest.raises(ValueError, match="must not be null or NaN"):
        TrainingConfig(BINNED, BINNED.defaults, 1).fit(
            replace(coarse_examples, rows=invalid_df)
        )


def test_learning_rate_applies_to_every_tree_after_the_first(spark, examples, tmp_path):
    model = TrainingConfig(BINNED, BINNED.settings(depth=4, learning_rate=0.01), 5).fit(
        examples
    )
    curve = model.rmse_curve(examples)
    assert model.ensemble.treeWeights == [1] + [0.01] * 4
    assert all(next_rmse < prev_rmse for prev_rmse, next_rmse in pairwise(curve))

    model.save(spark, str(tmp_path), {})
    reloaded_model, _ = Model.load(spark, str(tmp_path))
    assert reloaded_model.recipe == model.recipe
    assert reloaded_model.test(examples)["rmse"] == pytest.approx(curve[-1])
    assert reloaded_model.rmse_curve(examples) == pytest.approx(curve)


def test_predictions_match_mllib_without_loading_mllib_model(
    spark, examples, tmp_path, monkeypatch
):
    model = TrainingConfig(GAIN_PRUNED, GAIN_PRUNED.settings(gamma=1.0), 30).fit(
        examples
    )
    _, bin_edges = examples.borders(64)
    signals = [*bin_edges.tolist(), -INF, INF, math.nan]
    df = frame(
        spark,
        "noise double, signal double",
        [(n, x) for n in (9, INF) for x in signals],
    )
    with monkeypatch.context() as patch:
        patch.setattr(GBTRegressionModel, "read", None)
        model.save(spark, str(tmp_path), {})
        reloaded_model, _ = Model.load(spark, str(tmp_path))
        df = reloaded_model.predict(model.predict(df, "grown"), "reloaded")
    reloaded_model.ensemble.save(str(tmp_path / "mllib"))
    saved_prediction = StoredTrees.read(
        spark, str(tmp_path / "mllib")
    ).forest.prediction(model.features)
    df = df.withColumns(
        {"saved": saved_prediction, VECTOR: feature_vector(model.features)}
    )
    for row in reloaded_model.ensemble.transform(df).collect():
        assert (
            row.grown
            == row.reloaded
            == row.saved
            == pytest.approx(row[OUTPUT], abs=1e-12)
        )
