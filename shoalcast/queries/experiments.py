"""Looking back at training runs and published versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoalcast.reports import experiments
from shoalcast.schemas import (
    ARCHIVE_TABLE,
    SCORES_TABLE,
    TRIALS_TABLE,
    VERSION_STATS_TABLE,
    VERSIONS_TABLE,
)
from shoalcast.sources.tables import Tables


def early_stopping_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each logged trial's best tree count under early stopping.

    A trial stops after 150 consecutive trees without a lower loss. `best_iteration` is the tree
    count for refitting, and `trees_used` is the number of trees the trial would have trained.
    """
    trials_df = Tables(spark, data_dir).read(TRIALS_TABLE)
    return experiments.find_early_stopping_points(trials_df.drop("params_json"))


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best trial per run and family, with the hyperparameters and tree count to refit.

    The best trial has the lowest validation error under early stopping; ties go to the earliest.
    Families without a usable loss curve are omitted.
    """
    return experiments.select_best_trials(Tables(spark, data_dir).read(TRIALS_TABLE))


def trial_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the logged trials into one row per trial and hyperparameter.

    Numbers go in `number_value`, and strings and booleans in `text_value`, so that values can be
    compared across runs. Trials with malformed JSON produce no rows.
    """
    return experiments.explode_trial_parameters(
        Tables(spark, data_dir).read(TRIALS_TABLE)
    )


def candidate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the test metrics and hyperparameter search results of each run's candidates.

    Returns one row per run and family: RMSE, MAE and R² on the log scale and MAE in tons per km²,
    computed over the test rows that have both a label and a prediction.
    """
    store = Tables(spark, data_dir)
    return experiments.build_candidate_report(
        store.read(SCORES_TABLE), store.read(TRIALS_TABLE)
    )


def candidate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's model families by test error and identify the winner.

    Training uses the same rule to select the model to publish. Ties are broken in the order
    `binned`, `leaf_limited`, `gain_pruned`.
    """
    return experiments.rank_candidates(Tables(spark, data_dir).read(SCORES_TABLE))


def winner_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin between each run's winner and every other family, paired by date.

    An `mse_gap` below about twice its `standard_error` is not statistically significant, so a
    change of winner between runs is then just noise.
    """
    return experiments.compute_winner_margins(
        Tables(spark, data_dir).read(SCORES_TABLE)
    )


def naive_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test errors of three naive baselines that a trained model should outperform.

    The baselines predict the overall mean label of the earlier splits, the cell's mean label over
    those splits, and the cell's previous label.
    """
    return experiments.evaluate_naive_baselines(
        Tables(spark, data_dir).read(ARCHIVE_TABLE)
    )


def latest_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each model and the completeness of its statistics.

    This is the version that scoring loads. `n_features` counts the features whose statistics
    support a drift test.
    """
    store = Tables(spark, data_dir)
    versions_df = store.read(VERSIONS_TABLE)
    stats_df = store.read(VERSION_STATS_TABLE)
    return experiments.latest_versions(versions_df, stats_df)


def model_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winner and test error of every published version, and the change from the one before.

    It shows whether retraining helps or harms over time. Broken metadata gives nulls, not a
    failure.
    """
    return experiments.build_metadata_history(
        Tables(spark, data_dir).read(VERSIONS_TABLE)
    )
