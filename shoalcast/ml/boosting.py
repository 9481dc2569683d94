"""Training, scoring and persistence for gradient-boosted trees with squared loss.

MLlib supports neither resuming training nor early stopping with patience. Trees are therefore
trained on cached `Residuals`, so early stopping builds each tree once and builds no extra trees.
Models are saved in MLlib format.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from threading import Lock
from typing import Any

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from shoalcast.functions.curves import EARLY_STOPPING_PATIENCE
from shoalcast.functions.metrics import TEST_METRICS, regression_metrics
from shoalcast.ml.examples import Examples, ExampleSplits, can_cache
from shoalcast.ml.export import FittedTrees, StoredTrees
from shoalcast.ml.families import BINNED, FAMILIES, ModelFamily, Settings
from shoalcast.ml.residuals import Residuals
from shoalcast.ml.trees import TreeParams
from shoalcast.session import run_concurrently
from shoalcast.sources import files

SEED = 42
MAX_TREES = 4000

_PREDICTION = "_prediction"


def evaluate_predictions(
    predictions_df: DataFrame, label_col: str, prediction_col: str
) -> dict[str, float]:
    """Compute RMSE, MAE and R-squared on the label scale, and MAE with the log transform inverted."""
    metrics = regression_metrics(label_col, prediction_col)
    return (
        predictions_df.agg(*[metrics[name] for name in TEST_METRICS]).first().asDict()
    )


@dataclass(frozen=True)
class TrainingConfig:
    """The configuration needed to retrain a model on another dataset.

    `refits` holds (examples, model) pairs for datasets that have already been fitted.
    """

    family: ModelFamily
    settings: Settings
    trees: int
    seed: int = SEED
    refits: Sequence[tuple[Examples, Model]] = field(
        default=(), compare=False, repr=False
    )

    def __post_init__(self):
        if not 1 <= self.trees <= MAX_TREES:
            raise ValueError(f"a model has 1 to {MAX_TREES} trees, got {self.trees}")

    @property
    def parameters(self) -> dict[str, float]:
        """The hyperparameters, including the tree count and seed."""
        return {**self.settings, "n_trees": self.trees, "seed": self.seed}

    @contextmanager
    def start(self, examples: Examples) -> Iterator[Residuals]:
        """Cache the examples and yield resumable training state, valid until the context exits."""
        tree_kwargs = self.family.tree_parameters(self.settings)
        tree_params = TreeParams(
            learning_rate=self.settings["learning_rate"], seed=self.seed, **tree_kwargs
        )
        borders = examples.borders(tree_params.bins)
        with (
            examples.fit_slots,
            closing(Residuals(examples, tree_params, borders)) as state,
        ):
            yield state

    def fit(self, data: Examples | Residuals) -> Model:
        """Train on the full dataset. Given state from `start`, train only the remaining trees.

        The first tree has weight 1; all later trees are weighted by the learning rate.
        """
        if isinstance(data, Residuals):
            return self._continue(data)
        for examples, model in self.refits:
            if examples is data and model.recipe == self:
                return model
        with self.start(data) as state:
            return self._continue(state)

    def with_refits(self, states: Sequence[Residuals]) -> TrainingConfig:
        """Complete fits begun with `start` and return a config whose `fit` reuses their models."""
        if not states:
            return self
        jobs = [partial(self._continue, state) for state in states]
        models = run_concurrently(states[0].examples.rows.sparkSession, jobs)
        return replace(
            self,
            refits=[(state.examples, model) for state, model in zip(states, models)],
        )

    def fitted_together(self, datasets: Sequence[Examples]) -> TrainingConfig:
        """Fit the datasets concurrently if the cluster can cache them; `fit` reuses the models."""
        concurrent_datasets = datasets if can_cache(datasets) else ()
        with ExitStack() as stack:
            return self.with_refits(
                [
                    stack.enter_context(self.start(examples))
                    for examples in concurrent_datasets
                ]
            )

    def _continue(self, state: Residuals) -> Model:
        state.boost(self.trees)
        examples = state.examples
        trees = state.trees[: self.trees]
        fitted_trees = FittedTrees(trees, examples, state.rules, state.borders)
        return Model(fitted_trees, self, examples.features, examples.label, trees)


@dataclass(frozen=True, eq=False)
class Model:
    """A fitted tree ensemble with its training config, feature columns and target column."""

    trees: FittedTrees | StoredTrees = field(repr=False)
    recipe: TrainingConfig
    features: Sequence[str]
    target: str
    grown: Sequence[np.ndarray] = field(default=(), repr=False)
    _export_lock: Lock = field(default_factory=Lock, repr=False)

    @property
    def ensemble(self) -> GBTRegressionModel:
        """The equivalent MLlib model. Not required for prediction or publishing."""
        with self._export_lock:
            return self.trees.ensemble

    def predict(self, df: DataFrame, prediction_col: str) -> DataFrame:
        """Add a prediction column without a shuffle. Features must have no missing values."""
        return df.withColumn(
            prediction_col, self.trees.forest.prediction(self.features)
        )

    def test(self, examples: Examples) -> dict[str, float]:
        """Evaluate the model on the examples and return the `TEST_METRICS`."""
        return evaluate_predictions(
            self.predict(examples.rows, _PREDICTION), examples.label, _PREDICTION
        )

    def rmse_curve(self, data: Examples | Residuals) -> list[float]:
        """Compute the RMSE after each boosting iteration in a single pass over the data."""
        if isinstance(data, Residuals):
            return data.follow(self.grown)
        mse_curve = self.ensemble.evaluateEachIteration(data.vectors, "squared")
        return list(map(math.sqrt, mse_curve))

    def gain_shares(self) -> dict[str, float]:
        """Return feature importances as fractions of the split gain across all trees."""
        return dict(
            zip(self.features, self.ensemble.featureImportances.toArray().tolist())
        )

    def save(
        self, spark: SparkSession, path: str, extra_metadata: Mapping[str, Any]
    ) -> dict[str, Any]:
        """Save the model and its metadata, including `extra_metadata`, and return the metadata."""
        metadata = {
            **extra_metadata,
            "family": self.recipe.family.name,
            "best_params": self.recipe.parameters,
            "features": list(self.features),
            "target": self.target,
        }
        self.trees.write(spark, f"{path}/model")
        files.write_text(spark, f"{path}/metadata.json", json.dumps(metadata, indent=2))
        return metadata

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> tuple[Model, dict[str, Any]]:
        """Load a saved model and its metadata."""
        metadata = json.loads(files.read_text(spark, f"{path}/metadata.json"))
        settings = dict(metadata["best_params"])
        n_trees = settings.pop("n_trees")
        seed = settings.pop("seed")
        config = TrainingConfig(FAMILIES[metadata["family"]], settings, n_trees, seed)
        stored_trees = StoredTrees.read(spark, f"{path}/model")
        return (
            cls(stored_trees, config, metadata["features"], metadata["target"]),
            metadata,
        )


@dataclass(frozen=True)
class EarlyStoppingCurve:
    """Validation loss per boosting iteration, truncated at the early stopping point."""

    losses: Sequence[float]
    best_iteration: int
    stopped_early: bool

    @classmethod
    def of(
        cls, losses: Sequence[float], patience: int = EARLY_STOPPING_PATIENCE
    ) -> EarlyStoppingCurve:
        """Truncate the curve after `patience` consecutive iterations without improvement."""
        best_index = 0
        for index, loss in enumerate(losses):
            if loss < losses[best_index]:
                best_index = index
            elif index - best_index >= patience:
                return cls(losses[: index + 1], best_index + 1, True)
        return cls(losses, best_index + 1, False)

    @property
    def best_rmse(self) -> float:
        return self.losses[self.best_iteration - 1]


def fit_with_early_stopping(
    config: TrainingConfig,
    train: Examples,
    valid: Examples,
    patience: int = EARLY_STOPPING_PATIENCE,
    refits: Sequence[Residuals] = (),
) -> tuple[Model, EarlyStoppingCurve]:
    """Train up to `config.trees` trees, stopping after `patience` iterations without improvement.

    Early stopping cannot trigger until `patience` iterations after the best one, so training
    advances that far between validation passes. `refits` are trained concurrently up to the best
    iteration so far. The best iteration never decreases, so none of their trees are wasted.
    """
    best_iteration, spark = 1, train.rows.sparkSession
    with (
        config.start(train) as train_state,
        closing(
            Residuals(valid, train_state.rules, train_state.borders)
        ) as valid_state,
    ):
        while True:
            step_config = replace(
                config, trees=min(best_iteration + patience, config.trees)
            )
            jobs = [
                partial(step_config.fit, train_state),
                *(partial(state.boost, best_iteration) for state in refits),
            ]
            model, *_ = run_concurrently(spark, jobs)
            curve = EarlyStoppingCurve.of(model.rmse_curve(valid_state), patience)
            if curve.stopped_early or step_config.trees == config.trees:
                return model, curve
            best_iteration = curve.best_iteration


def tune_tree_count(
    splits: ExampleSplits,
    family: ModelFamily = BINNED,
    refits: Sequence[Examples] = (),
    **settings: float,
) -> TrainingConfig:
    """Return a config with the tree count chosen by early stopping on the validation split.

    `refits` are the datasets the config will later be fitted on. If the cluster can also cache
    them, they are fitted concurrently, since the tuning jobs leave cores idle much of the time.
    """
    config = TrainingConfig(family, family.settings(**settings), MAX_TREES)
    concurrent_datasets = (
        refits if can_cache([splits.train, splits.valid, *refits]) else ()
    )
    with ExitStack() as stack:
        refit_states = [
            stack.enter_context(config.start(examples))
            for examples in concurrent_datasets
        ]
        _, curve = fit_with_early_stopping(
            config, splits.train, splits.valid, refits=refit_states
        )
        return replace(config, trees=curve.best_iteration).with_refits(refit_states)
