"""Training job: tune and evaluate three model families, then refit and publish the best one."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, when

from shoalcast.functions.metrics import regression_metrics
from shoalcast.ml.boosting import (
    Model,
    TrainingConfig,
    EarlyStoppingCurve,
    evaluate_predictions,
    tune_tree_count,
)
from shoalcast.ml.examples import Examples, ExampleSplits, feature_array
from shoalcast.ml.families import BINNED
from shoalcast.ml.registry import ModelBundle, Registry
from shoalcast.ml.search import Search, Trial, TrialLog, best_trials
from shoalcast.operators.filling import Scope
from shoalcast.operators.splits import TEST, TemporalSplit
from shoalcast.plans.features import compute_feature_statistics, build_model_features
from shoalcast.schemas import DATE, FEATURES, KEY, LABEL, MODEL_NAME, PREDICTION
from shoalcast.session import run_concurrently, step
from shoalcast.sources import files
from shoalcast.sources.scratch import freeze, scratch_scope
from shoalcast.sources.tables import Tables, create_small_dataframe

RELOAD_TOLERANCE = 1e-9

REPORT_SCHEMA = (
    "family string, n_train bigint, n_valid bigint, n_test bigint, trials bigint, "
    "baseline_rmse double, rmse double, mae_log double, r2_log double, mae_real_ton_km2 double, "
    "best_validation_rmse double, best_params_json string, is_winner boolean"
)

OUTCOME_SCHEMA = (
    "family string, trial bigint, n_train bigint, n_valid bigint, baseline_rmse double, "
    "params_json string, loss_curve array<double>, best_iteration bigint, best_rmse double, "
    "stopped_early boolean, is_best boolean, test_rmse double, is_winner boolean, "
    "published_trees bigint"
)


def build_training_examples(df: DataFrame, fill_scope: Scope = "global") -> Examples:
    """Build and materialize the features and labels of a panel or gold table."""
    with step(df.sparkSession, "freeze the training features"):
        features_df = build_model_features(df, fill_scope).select(
            *KEY, *FEATURES, LABEL
        )
        return Examples.frozen(features_df, FEATURES, LABEL, DATE)


def build_feature_matrix(df: DataFrame) -> DataFrame:
    """Return each row's feature array, label and split ("refit" or "test")."""
    is_test = TemporalSplit.of(df, DATE).label(DATE) == TEST
    return build_model_features(df).select(
        *KEY,
        when(is_test, "test").otherwise("refit").alias("used_for"),
        feature_array(FEATURES).alias("features"),
        LABEL,
    )


@dataclass(frozen=True)
class Candidate:
    """A model fitted on the training and validation splits, with its test results."""

    model: Model
    metrics: Mapping[str, float]
    test_predictions: DataFrame

    @property
    def family(self) -> str:
        return self.model.recipe.family.name


def evaluate(model: Model, test: Examples, folder: str) -> Candidate:
    """Evaluate a model, and write its `test_predictions` and `metrics.json` to `folder`."""
    spark = test.rows.sparkSession
    scored_df = model.predict(test.rows, PREDICTION).select(*KEY, LABEL, PREDICTION)
    predictions_df = Tables(spark, folder).replace("test_predictions", scored_df)
    metrics = evaluate_predictions(predictions_df, LABEL, PREDICTION)
    files.write_text(spark, f"{folder}/metrics.json", json.dumps(metrics, indent=2))
    return Candidate(model, metrics, predictions_df)


def refit_and_test(
    recipe: TrainingConfig, periods: ExampleSplits, folder: str
) -> Candidate:
    """Fit a model on the training and validation splits, and evaluate it on the test split.

    The model, its config, `test_predictions` and `metrics.json` are written to `folder`.
    """
    spark = periods.test.rows.sparkSession
    with step(spark, f"refit and test {recipe.family.name}"):
        model = recipe.fit(periods.refit)
        metadata = {"n_rows": periods.refit.labels.n}
        evaluation_job = partial(evaluate, model, periods.test, folder)
        candidate, _ = run_concurrently(
            spark, [evaluation_job, partial(model.save, spark, folder, metadata)]
        )
    return candidate


def fit_with_statistics(
    recipe: TrainingConfig | None, examples: Examples, exact_statistics: bool = True
) -> tuple[Model, DataFrame]:
    """Fit a model and compute the training feature statistics needed for its bundle.

    If `recipe` is None, early stopping selects the tree count. The statistics are computed
    concurrently to use the cores that training leaves idle.
    """
    spark = examples.rows.sparkSession

    def fit_model() -> Model:
        return (
            recipe or tune_tree_count(ExampleSplits.of(examples), refits=[examples])
        ).fit(examples)

    with step(
        spark, f"fit {(recipe.family if recipe else BINNED).name} for publication"
    ):
        model, stats_df = run_concurrently(
            spark,
            [
                fit_model,
                lambda: freeze(
                    compute_feature_statistics(examples.rows, exact_statistics)
                ),
            ],
        )
    return model, stats_df


def publish_recipe(
    df: DataFrame,
    recipe: TrainingConfig | None,
    registry: Registry,
    model_name: str = MODEL_NAME,
    fill_scope: Scope = "global",
    exact_statistics: bool = True,
) -> int:
    """Fit a model on a full panel or gold table, publish it and return its version ID.

    If `recipe` is None, the default config is used with a tree count chosen by early stopping.
    """
    with scratch_scope(registry.spark):
        examples = build_training_examples(df, fill_scope)
        model, stats_df = fit_with_statistics(recipe, examples, exact_statistics)
        metadata = {"n_rows": examples.labels.n, "fill_scope": fill_scope}
        return registry.publish(model_name, model, stats_df, metadata)


def refit_latest_version(
    df: DataFrame,
    registry: Registry,
    model_name: str = MODEL_NAME,
    exact_statistics: bool = True,
) -> int:
    """Refit the latest version on new data and publish it, skipping the hyperparameter search."""
    latest_bundle = registry.load(model_name)
    return publish_recipe(
        df,
        latest_bundle.model.recipe,
        registry,
        model_name,
        latest_bundle.fill_scope,
        exact_statistics,
    )


def verify_bundle(
    bundle: ModelBundle, original_model: Model, examples: Examples
) -> dict[str, Any]:
    """Report whether a reloaded model's predictions match the original's, along with its RMSE."""
    predictions_df = bundle.model.predict(
        original_model.predict(examples.rows, "before"), "after"
    )
    within_tolerance = F.abs(col("after") - col("before")) <= RELOAD_TOLERANCE
    checks_df = predictions_df.agg(
        bool_and(within_tolerance).alias("reload_matches"),
        regression_metrics(examples.label, "after")["rmse"].alias("train_rmse"),
    )
    return checks_df.first().asDict()


@dataclass(frozen=True)
class TrainingRun:
    """Result of a training job: the published version ID, per-family report and trials."""

    version_id: int
    report: DataFrame
    trials: Sequence[Trial]


def train_and_publish(
    df: DataFrame,
    registry: Registry,
    model_name: str = MODEL_NAME,
    search: Search = Search(),
    run_id: str | None = None,
    fill_scope: Scope = "global",
    exact_statistics: bool = True,
) -> TrainingRun:
    """Tune and evaluate every model family on a panel or gold table, and publish the winner.

    The winner has the lowest test RMSE and is refitted on all rows before it is published. Trials
    and candidate models are stored under `runs/<run_id>` in the registry; rerunning with the same
    `run_id` skips completed trials. `fill_scope` is published with the model so that scoring fills
    missing values the same way as training.
    """
    spark = registry.spark
    run_folder = f"{registry.root}/runs/{run_id or uuid.uuid4().hex}"
    with scratch_scope(spark):
        examples = build_training_examples(df, fill_scope)
        periods = ExampleSplits.of(examples)
        trials = search.run(
            periods, TrialLog(spark, f"{run_folder}/trials-{fill_scope}")
        )
        best_per_family = best_trials(trials)
        candidates = _evaluate_candidates(
            [search.recipe(trial) for trial in best_per_family], periods, run_folder
        )
        ranked_candidates = sorted(
            candidates, key=lambda candidate: candidate.metrics["rmse"]
        )
        winner = ranked_candidates[0]
        (model, stats_df), recorded_run_id = run_concurrently(
            spark,
            [
                lambda: fit_with_statistics(
                    winner.model.recipe, examples, exact_statistics
                ),
                lambda: registry.record_run(trials, _union_holdout_scores(candidates)),
            ],
        )
        metadata = {
            "run_id": recorded_run_id,
            "n_rows": examples.labels.n,
            "fill_scope": fill_scope,
        }
        version_id = registry.publish(
            model_name,
            model,
            stats_df,
            _build_selection_metadata(ranked_candidates, periods) | metadata,
        )
        report_rows = [
            _build_report_row(candidate, best_trial, periods)
            | {"trials": search.n_trials, "is_winner": candidate is winner}
            for candidate, best_trial in zip(candidates, best_per_family)
        ]
    return TrainingRun(
        version_id, create_small_dataframe(spark, report_rows, REPORT_SCHEMA), trials
    )


def build_trial_outcomes(
    run: TrainingRun, published_model: Model, patience: int
) -> DataFrame:
    """Report each trial's loss curve and whether it was best in family, tested and published."""
    report_by_family = {row.family: row for row in run.report.collect()}
    best_per_family = best_trials(run.trials)

    def build_outcome_row(trial: Trial) -> dict[str, Any]:
        is_best = trial in best_per_family
        is_winner = is_best and report_by_family[trial.family].is_winner
        return asdict(trial) | {
            "best_rmse": trial.rmse,
            "stopped_early": EarlyStoppingCurve.of(
                trial.loss_curve, patience
            ).stopped_early,
            "is_best": is_best,
            "test_rmse": report_by_family[trial.family].rmse if is_best else None,
            "is_winner": is_winner,
            "published_trees": (
                published_model.ensemble.getNumTrees if is_winner else None
            ),
        }

    return create_small_dataframe(
        run.report.sparkSession, map(build_outcome_row, run.trials), OUTCOME_SCHEMA
    )


def _evaluate_candidates(
    configs: Sequence[TrainingConfig], periods: ExampleSplits, folder: str
) -> list[Candidate]:
    # Use a unique folder per attempt so that a retry never sees a partially written model.
    attempt_folder = f"{folder}/candidates-{uuid.uuid4().hex}"
    jobs = [
        partial(
            refit_and_test, config, periods, f"{attempt_folder}/{config.family.name}"
        )
        for config in configs
    ]
    return run_concurrently(periods.test.rows.sparkSession, jobs)


def _union_holdout_scores(candidates: Sequence[Candidate]) -> DataFrame:
    score_dfs = [
        c.test_predictions.withColumn("family", lit(c.family)) for c in candidates
    ]
    return reduce(DataFrame.unionByName, score_dfs)


def _build_report_row(
    candidate: Candidate, best_trial: Trial, periods: ExampleSplits
) -> dict[str, Any]:
    return {
        "family": candidate.family,
        "n_train": best_trial.n_train,
        "n_valid": best_trial.n_valid,
        "n_test": periods.test.labels.n,
        "baseline_rmse": periods.test.baseline_rmse(periods.refit),
        **candidate.metrics,
        "best_validation_rmse": best_trial.rmse,
        "best_params_json": json.dumps(candidate.model.recipe.parameters),
    }


def _build_selection_metadata(
    ranked_candidates: Sequence[Candidate], periods: ExampleSplits
) -> dict[str, Any]:
    return {
        "winner": ranked_candidates[0].family,
        "test_rmse": ranked_candidates[0].metrics["rmse"],
        "baseline_rmse": periods.test.baseline_rmse(periods.refit),
        "candidates": [
            {"name": c.family, "test_rmse": c.metrics["rmse"]}
            for c in ranked_candidates
        ],
    }
