"""Queries for model training, publishing and inference.

Queries that fit a single configuration use early stopping to select the tree count, as the training
job does, unless `trees` or `recipe` is given. A hyperparameter search repeats that work for every
trial, so the search queries default to the lower limits below; pass `Search()` to use the job's
limit of 4,000 trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoalcast.ml import diagnostics
from shoalcast.ml.boosting import MAX_TREES, TrainingConfig, tune_tree_count
from shoalcast.ml.examples import Examples, ExampleSplits
from shoalcast.ml.families import (
    BINNED,
    GAIN_PRUNED,
    LEAF_LIMITED,
    ModelFamily,
    Settings,
)
from shoalcast.ml.registry import Registry, get_latest_version
from shoalcast.ml.search import RANDOM_TRIALS, Search, TrialLog, trial_report
from shoalcast.plans import inference, promotion, silver, training
from shoalcast.schemas import (
    ARCHIVE_TABLE,
    BATCH_TABLE,
    DRIFT_TABLE,
    HISTORY_TABLE,
    MODEL_NAME,
    PREDICTIONS_TABLE,
    SST,
)
from shoalcast.session import run_concurrently
from shoalcast.sources.scratch import new_checkpoint_path, scratch_scope
from shoalcast.sources.tables import Tables, create_small_dataframe

SHORT_SEARCH = Search(n_trials=3, tree_cap=60)
FULL_SEARCH_TRIALS = 30
FULL_SEARCH_TREES = 8


@contextmanager
def _open_archive_examples(spark: SparkSession, data_dir: str) -> Iterator[Examples]:
    with scratch_scope(spark):
        yield training.build_training_examples(
            Tables(spark, data_dir).read(ARCHIVE_TABLE)
        )


def _create_registry(spark: SparkSession) -> Registry:
    return Registry(spark, new_checkpoint_path(spark, "registry"))


def _create_trial_log(spark: SparkSession) -> TrialLog:
    return TrialLog(spark, new_checkpoint_path(spark, "trials"))


def _fit_family(
    spark: SparkSession,
    data_dir: str,
    family: ModelFamily,
    trees: int | None,
    settings: Settings,
) -> DataFrame:
    model_dir = new_checkpoint_path(spark, family.name)
    with _open_archive_examples(spark, data_dir) as examples:
        splits = ExampleSplits.of(examples)
        if trees is None:
            recipe = tune_tree_count(splits, family, [splits.refit], **settings)
        else:
            recipe = TrainingConfig(family, family.settings(**settings), trees)
        return training.refit_and_test(recipe, splits, model_dir).test_predictions


def fit_binned(
    spark: SparkSession, data_dir: str, trees: int | None = None, **settings: float
) -> DataFrame:
    """Fit and save the family tuned on depth and bin count; return test predictions.

    The model is fitted on the training and validation splits and saved with its hyperparameters and
    test metrics. `settings` can override any of the family's defaults within the allowed range.
    """
    return _fit_family(spark, data_dir, BINNED, trees, settings)


def fit_leaf_limited(
    spark: SparkSession, data_dir: str, trees: int | None = None, **settings: float
) -> DataFrame:
    """Fit and save the family tuned on leaf count and leaf size; return test predictions."""
    return _fit_family(spark, data_dir, LEAF_LIMITED, trees, settings)


def fit_gain_pruned(
    spark: SparkSession, data_dir: str, trees: int | None = None, **settings: float
) -> DataFrame:
    """Fit and save the family tuned on split gain and child weight; return test predictions."""
    return _fit_family(spark, data_dir, GAIN_PRUNED, trees, settings)


def tune_families(
    spark: SparkSession, data_dir: str, search: Search = SHORT_SEARCH
) -> DataFrame:
    """Tune the hyperparameters of all three model families to minimize validation error.

    Returns one row per family and trial, with its seeded hyperparameters and best tree count.
    `baseline_rmse` is the error of always predicting the mean training label.
    """
    with _open_archive_examples(spark, data_dir) as examples:
        trials = search.run(ExampleSplits.of(examples), _create_trial_log(spark))
    return trial_report(spark, trials).drop("attempt")


def adaptive_search(
    spark: SparkSession, data_dir: str, tree_cap: int = FULL_SEARCH_TREES
) -> DataFrame:
    """Run an adaptive hyperparameter search with 30 trials per model family.

    The first ten trials per family are random. The rest, flagged `is_guided`, run in batches of
    five and sample near the best hyperparameters so far. Other columns match `tune_families`.
    """
    trials = tune_families(spark, data_dir, Search(FULL_SEARCH_TRIALS, tree_cap))
    return trials.withColumn("is_guided", col("trial") >= RANDOM_TRIALS)


def resume_tuning(
    spark: SparkSession,
    data_dir: str,
    search: Search = SHORT_SEARCH,
    first_budget: int = 4,
) -> DataFrame:
    """Run a search until `first_budget` is exhausted, then resume it from the trial log.

    Each trial is logged on completion, so an interruption loses only the trials in progress.
    `attempt` identifies which of the two attempts ran each trial.
    """
    trial_log = _create_trial_log(spark)
    for budget in (first_budget, None):
        with _open_archive_examples(spark, data_dir) as examples:
            trials = search.run(ExampleSplits.of(examples), trial_log, budget)
    return trial_report(spark, trials)


def boosting_curve(
    spark: SparkSession, data_dir: str, recipe: TrainingConfig | None = None
) -> DataFrame:
    """Return training and validation error per iteration, up to early stopping or the tree limit.

    The curve shows whether the model is still improving or has started to overfit. `is_best` flags
    the best tree count.
    """
    recipe = recipe or TrainingConfig(BINNED, BINNED.defaults, MAX_TREES)
    with _open_archive_examples(spark, data_dir) as examples:
        return diagnostics.boosting_curve(recipe, ExampleSplits.of(examples))


def walk_forward_validation(
    spark: SparkSession, data_dir: str, recipe: TrainingConfig | None = None
) -> DataFrame:
    """Compute error metrics on four consecutive folds, training on all earlier dates for each.

    A single test period can score well by chance; this checks that the hyperparameters generalize
    across periods. Fails if there are fewer than five dates.
    """
    with _open_archive_examples(spark, data_dir) as examples:
        return diagnostics.walk_forward(recipe, examples)


def feature_importance(
    spark: SparkSession, data_dir: str, recipe: TrainingConfig | None = None
) -> DataFrame:
    """Rank features by permutation importance on the test split.

    Each feature is permuted in turn to measure its effect on test error. Drift in a high-ranking
    feature matters, while drift in a low-ranking one has little effect on predictions.
    """
    with _open_archive_examples(spark, data_dir) as examples:
        splits = ExampleSplits.of(examples)
        model = (recipe or tune_tree_count(splits, refits=[splits.refit])).fit(
            splits.refit
        )
        return diagnostics.feature_importance(model, splits.test)


def train_and_publish(
    spark: SparkSession, data_dir: str, search: Search = SHORT_SEARCH
) -> DataFrame:
    """Run the training job on the archived panel and report the results per model family.

    Each family is tuned, refitted and tested on the latest dates. The one with the lowest test
    error (`is_winner`) is refitted on all rows and published with its feature statistics.
    """
    panel = Tables(spark, data_dir).read(ARCHIVE_TABLE)
    return training.train_and_publish(
        panel, _create_registry(spark), search=search
    ).report


def train_until_stopped(
    spark: SparkSession, data_dir: str, search: Search = Search()
) -> DataFrame:
    """Run the full-length training job and report each trial with its loss curve.

    Each trial stops after 150 consecutive trees without improvement, or at 4,000 trees. The best
    trial per family has a `test_rmse`, and the winner also has the published model's tree count.
    """
    panel = Tables(spark, data_dir).read(ARCHIVE_TABLE)
    registry = _create_registry(spark)
    run = training.train_and_publish(panel, registry, search=search)
    return training.build_trial_outcomes(
        run, registry.load(MODEL_NAME).model, search.patience
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, recipe: TrainingConfig | None = None
) -> DataFrame:
    """Publish a model trained on the archive and compare it with one also trained on the raw feeds.

    Returns one row each for the incumbent and the challenger, with their errors on the latest
    dates, which are held out from both. The challenger is published only if it wins (`is_winner`).
    """
    source = Tables(spark, data_dir)
    registry = _create_registry(spark)
    archive = source.read(ARCHIVE_TABLE)
    _, panel = run_concurrently(
        spark,
        [
            lambda: training.publish_recipe(archive, recipe, registry),
            lambda: silver.refresh_silver(source, Tables.fresh(spark, "silver")),
        ],
    )
    return promotion.retrain_and_promote(archive, panel, registry)


def publish_and_reload(
    spark: SparkSession, data_dir: str, recipe: TrainingConfig | None = None
) -> DataFrame:
    """Publish a tested model and then its refit on all rows, and verify both stored bundles.

    This is a registry round-trip check: each reloaded bundle must reproduce the original model's
    predictions, and loading by name must return the second version.
    """
    registry = _create_registry(spark)
    with _open_archive_examples(spark, data_dir) as examples:
        splits = ExampleSplits.of(examples)
        training_sets = [splits.refit, examples]
        recipe = recipe or tune_tree_count(splits, refits=training_sets)
        jobs = [
            partial(training.fit_with_statistics, recipe, dataset)
            for dataset in training_sets
        ]
        fitted = run_concurrently(spark, jobs)
        version_ids = [
            registry.publish(MODEL_NAME, model, stats, {"n_rows": dataset.labels.n})
            for (model, stats), dataset in zip(fitted, training_sets)
        ]
        latest_version_id = get_latest_version(
            registry.versions(), MODEL_NAME
        ).version_id

        def verify_version(index: int) -> dict:
            bundle = registry.load(MODEL_NAME, version_ids[index])
            (original_model, _), dataset = fitted[index], training_sets[index]
            return {
                "publication": index + 1,
                **{
                    key: bundle.metadata[key]
                    for key in ("n_rows", "features", "target")
                },
                "sst_mean": bundle.stats.filter(col("feature") == SST).first()["mean"],
                "is_latest": bundle.version_id == latest_version_id,
                "label_std": math.sqrt(dataset.labels.variance),
                **training.verify_bundle(bundle, original_model, dataset),
            }

        report = run_concurrently(
            spark, [partial(verify_version, i) for i in range(len(fitted))]
        )
    schema = (
        "publication bigint, n_rows bigint, features array<string>, target string, "
        "sst_mean double, is_latest boolean, reload_matches boolean, label_std double, "
        "train_rmse double"
    )
    return create_small_dataframe(spark, report, schema)


def score_and_monitor(
    spark: SparkSession, data_dir: str, recipe: TrainingConfig | None = None
) -> DataFrame:
    """Publish a model trained on the archive and run the inference job on a copy of the history.

    The job loads the model from the registry, scores the batch, and appends the predictions and a
    drift result per feature. Returns the appended predictions.
    """
    source = Tables(spark, data_dir)
    target = Tables.fresh(spark, "inference")
    registry = _create_registry(spark)
    predictions_path = target.locate(PREDICTIONS_TABLE)
    history = inference.prediction_history(spark, predictions_path)
    run_concurrently(
        spark,
        [
            lambda: training.publish_recipe(
                source.read(ARCHIVE_TABLE), recipe, registry
            ),
            lambda: history.append(source.read(HISTORY_TABLE)),
        ],
    )
    batch = source.read(BATCH_TABLE)
    drift_path = target.locate(DRIFT_TABLE)
    new_predictions, _ = inference.score_and_monitor(
        batch, registry, predictions_path, drift_path
    )
    return new_predictions


def score_unlabelled(
    spark: SparkSession, data_dir: str, recipe: TrainingConfig | None = None
) -> DataFrame:
    """Publish a model trained on the archive and score the raw feeds' unlabelled cells and dates.

    Each row's `features` are computed from its cell's full time series, including labelled rows.
    """
    source = Tables(spark, data_dir)
    registry = _create_registry(spark)
    training.publish_recipe(source.read(ARCHIVE_TABLE), recipe, registry)
    return inference.score_unlabelled(
        source, Tables.fresh(spark, "inference"), registry
    )


def raw_to_predictions(
    spark: SparkSession, data_dir: str, search: Search = SHORT_SEARCH
) -> DataFrame:
    """Run the end-to-end pipeline: refresh the layers, train and publish a model, score the batch.

    Returns the predictions, each with the winning family, its test error and the mean baseline's
    test error. If a stage fails, downstream stages do not run.
    """
    source = Tables(spark, data_dir)
    target = Tables.fresh(spark, "cycle")
    batch = source.read(BATCH_TABLE)
    return inference.full_cycle(
        source, target, batch, _create_registry(spark), search=search
    )
