"""Reports on past training runs: their trials, test scores and published versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    min_by,
    nullif,
    row_number,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from shoalcast.functions import json_objects
from shoalcast.functions.curves import EARLY_STOPPING_PATIENCE, early_stopping
from shoalcast.functions.metrics import TEST_METRICS, error_metrics, regression_metrics
from shoalcast.functions.values import null_if_nan, round_for_comparison
from shoalcast.ml.families import FAMILIES
from shoalcast.ml.registry import get_latest_versions
from shoalcast.operators.series import Series
from shoalcast.operators.series_functions import Lag, Mean, RunningSum
from shoalcast.operators.splits import TEST, TemporalSplit, filter_labelled_rows
from shoalcast.plans.gold import build_cell_series
from shoalcast.schemas import DATE, FEATURES, KEY, LABEL, PREDICTION

CANDIDATE_KEY = ["run_id", "family"]


def find_early_stopping_points(
    trials: DataFrame, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Replace each trial's loss curve with its early stopping point."""
    with_stop = trials.withColumn("stop", early_stopping("loss_curve", patience))
    return with_stop.select(
        *[name for name in trials.columns if name != "loss_curve"], "stop.*"
    )


def _summarize_trials(trials: DataFrame) -> DataFrame:
    """Return the trial count and best trial (null if none is valid) per run and family."""
    params = coalesce("params_json", lit("{}")).alias("params_json")
    trial = struct("trial_id", "trial", "best_iteration", "best_rmse", params)
    sort_key = when(
        col("best_rmse").isNotNull(), struct("best_rmse", "trial", "trial_id")
    )
    return (
        find_early_stopping_points(trials)
        .groupBy(CANDIDATE_KEY)
        .agg(min_by(trial, sort_key).alias("best"), count("*").alias("trials"))
        .select(*CANDIDATE_KEY, "best.*", "trials")
    )


def select_best_trials(trials: DataFrame) -> DataFrame:
    """Select the trial with the lowest validation error per run and family (earliest on ties)."""
    return _summarize_trials(trials).filter(col("best_rmse").isNotNull())


def explode_trial_parameters(trials: DataFrame) -> DataFrame:
    """Return a row per trial and hyperparameter, skipping trials whose JSON is not an object."""
    value = col("value")
    text = coalesce(
        json_objects.as_string(value), json_objects.as_boolean(value).cast("string")
    )
    parsed = trials.withColumn(
        "members", json_objects.parse_json_members("params_json")
    )
    return parsed.select("trial_id", *CANDIDATE_KEY, inline("members")).select(
        "trial_id",
        *CANDIDATE_KEY,
        col("name").alias("param"),
        json_objects.as_number(value).alias("number_value"),
        text.alias("text_value"),
    )


def compute_candidate_metrics(scores: DataFrame) -> DataFrame:
    """Compute test metrics per run and family on the `n_test` rows with a label and prediction."""
    metrics = regression_metrics(LABEL, PREDICTION)
    return (
        scores.dropna(subset=[LABEL, PREDICTION])
        .groupBy(CANDIDATE_KEY)
        .agg(count("*").alias("n_test"), *[metrics[name] for name in TEST_METRICS])
    )


def build_candidate_report(scores: DataFrame, trials: DataFrame) -> DataFrame:
    """Join each candidate's test metrics with its trial count and best tuning result."""
    trial_summary = _summarize_trials(trials).select(
        *CANDIDATE_KEY,
        "trials",
        col("best_rmse").alias("best_validation_rmse"),
        col("params_json").alias("best_params_json"),
    )
    return (
        compute_candidate_metrics(scores)
        .join(trial_summary, CANDIDATE_KEY, "left")
        .fillna(0, ["trials"])
    )


def rank_candidates(scores: DataFrame) -> DataFrame:
    """Rank each run's families by test RMSE, breaking ties by `FAMILIES` order, then by name."""
    family_position = nullif(array_position(lit(list(FAMILIES)), col("family")), lit(0))
    rank_window = Window.partitionBy("run_id").orderBy(
        round_for_comparison("test_rmse"), family_position.asc_nulls_last(), "family"
    )
    return (
        compute_candidate_metrics(scores)
        .select(*CANDIDATE_KEY, col("rmse").alias("test_rmse"))
        .withColumn("family_rank", row_number().over(rank_window).cast("long"))
        .withColumn("is_winner", col("family_rank") == 1)
    )


def compute_winner_margins(scores: DataFrame) -> DataFrame:
    """Compute the test MSE difference between each losing family and the winner of its run.

    `mse_gap` is the difference over all test rows, which determined the winner. Errors on the same
    date are correlated, so uncertainty is estimated across dates: `daily_gap` is the mean
    difference over the `n_dates` both were tested on, and `standard_error` is its standard error.
    """
    daily_mse = (
        scores.dropna(subset=[LABEL, PREDICTION])
        .groupBy(*CANDIDATE_KEY, DATE)
        .agg(avg(F.pow(col(LABEL) - col(PREDICTION), 2)).alias("mse"))
    )
    ranking = rank_candidates(scores)
    mse = F.pow("test_rmse", 2)
    mse_gap = mse - F.min(mse).over(Window.partitionBy("run_id"))
    winners = ranking.filter("is_winner").select(CANDIDATE_KEY)
    winner_mse = daily_mse.join(winners, CANDIDATE_KEY).toDF(
        "run_id", "winner", DATE, "winner_mse"
    )
    daily_gap = col("mse") - col("winner_mse")
    return (
        daily_mse.join(winner_mse, ["run_id", DATE])
        .filter(col("family") != col("winner"))
        .groupBy(*CANDIDATE_KEY, "winner")
        .agg(
            count("*").alias("n_dates"),
            avg(daily_gap).alias("daily_gap"),
            (stddev_samp(daily_gap) / sqrt(count("*"))).alias("standard_error"),
        )
        .join(ranking.select(*CANDIDATE_KEY, mse_gap.alias("mse_gap")), CANDIDATE_KEY)
    )


def evaluate_naive_baselines(panel: DataFrame) -> DataFrame:
    """Compute test metrics for three naive baselines: global mean, cell mean and last value.

    The means are computed on the training and validation splits. If a cell has no rows in those
    splits or no earlier label, the global mean is used instead; `n_fallback` counts those rows.
    """
    labelled = filter_labelled_rows(panel.select(*KEY, LABEL), DATE, LABEL)
    is_before_test = TemporalSplit.of(labelled, DATE).label(DATE) != TEST
    global_mean = labelled.filter(is_before_test).agg(avg(LABEL)).scalar()
    cell_baselines = {
        "cell_mean": Mean(when(is_before_test, col(LABEL))),
        "last_value": Lag(LABEL),
    }
    forecasts = (
        build_cell_series(labelled)
        .with_columns(cell_baselines)
        .rows()
        .filter(~is_before_test)
        .withColumns({"global_mean": global_mean, "fallback": global_mean})
        .unpivot(
            [LABEL, "fallback"],
            ["global_mean", *cell_baselines],
            "baseline",
            "forecast",
        )
    )
    metrics = error_metrics(col(LABEL), coalesce("forecast", "fallback"))
    return forecasts.groupBy("baseline").agg(
        count("*").alias("n_test"),
        count_if(isnull("forecast")).alias("n_fallback"),
        *[metrics[name] for name in ("rmse", "mae_log", "mae_real_ton_km2")],
    )


def latest_versions(versions: DataFrame, stats: DataFrame) -> DataFrame:
    """Return each model's latest version and its count of features with a valid mean and stddev."""
    version_counts = versions.groupBy("name").agg(count("*").alias("n_versions"))
    has_valid_stats = null_if_nan("mean").isNotNull() & null_if_nan("std").isNotNull()
    feature_counts = (
        stats.filter(col("feature").isin(FEATURES) & has_valid_stats)
        .groupBy("version_id")
        .agg(count_distinct("feature").alias("n_features"))
    )
    return (
        get_latest_versions(versions)
        .join(version_counts, "name")
        .join(feature_counts, "version_id", "left")
        .select("name", "version_id", "create_time", "uri", "n_versions", "n_features")
        .fillna(0, ["n_features"])
    )


def build_metadata_history(versions: DataFrame) -> DataFrame:
    """Parse each version's metadata and compute its test RMSE change from the previous version."""

    def get_field(name: str) -> Column:
        return json_objects.get_member(col("members"), name)

    metadata = versions.withColumn(
        "members", json_objects.parse_json_members("metadata_json")
    ).select(
        "version_id",
        "name",
        "create_time",
        json_objects.as_string(get_field("winner")).alias("winner"),
        json_objects.as_number(get_field("test_rmse")).alias("test_rmse"),
        json_objects.as_list_length(get_field("candidates")).alias("n_candidates"),
        json_objects.as_list_length(get_field("features")).alias("n_features"),
    )
    test_rmse = col("test_rmse")
    version_series = Series.of(
        metadata, ["name"], ["create_time", "version_id"]
    ).with_columns({"version_no": RunningSum(lit(1)), "previous_rmse": Lag(test_rmse)})
    return version_series.rows().select(
        "version_id",
        "name",
        "version_no",
        "winner",
        "test_rmse",
        "n_candidates",
        "n_features",
        (test_rmse - col("previous_rmse")).alias("rmse_change"),
    )
