"""Drift detection queries for the scoring batch."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoalcast.ml.registry import get_latest_statistics
from shoalcast.operators.distributions import FEATURE
from shoalcast.plans import monitoring
from shoalcast.queries.features import model_features, scoring_features
from shoalcast.schemas import ARCHIVE_TABLE, BATCH_TABLE, DRIFT_TABLE, MODEL_NAME
from shoalcast.sources.scratch import leaves_only_its_result
from shoalcast.sources.tables import Tables


def _read_panel_and_batch(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    store = Tables(spark, data_dir)
    return store.read(ARCHIVE_TABLE), store.read(BATCH_TABLE)


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each feature against the latest model's statistics, and append to the drift history.

    Uses the scoring job's Kolmogorov-Smirnov test against 1,000 seeded normal samples with the
    stored mean and standard deviation, flagging drift at p < 0.05. Fails if no model is published.
    """
    _, stats_df = get_latest_statistics(Tables(spark, data_dir), MODEL_NAME)
    history = monitoring.drift_history(
        spark, Tables.fresh(spark, "drift").locate(DRIFT_TABLE)
    )
    run_time = datetime.now(UTC)
    history.append_run(
        monitoring.drift_report(scoring_features(spark, data_dir), stats_df), run_time
    )
    return history.read_run(run_time)


def feature_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count batch values outside the range and outer quantiles stored with the latest model.

    Trees predict a constant outside their training range, so these counts show how many rows may
    have unreliable predictions.
    """
    version_id, stats_df = get_latest_statistics(Tables(spark, data_dir), MODEL_NAME)
    counts_df = monitoring.range_check(scoring_features(spark, data_dir), stats_df)
    version_column = lit(version_id).cast("long").alias("version_id")
    return counts_df.select(FEATURE, version_column, *counts_df.drop(FEATURE).columns)


@leaves_only_its_result
def drift_against_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact two-sample test per feature between the training data and the batch.

    This requires the training data but, unlike `drift_report`, does not flag a feature just
    because it is not normally distributed.
    """
    train_df = model_features(spark, data_dir)
    batch_df = scoring_features(spark, data_dir)
    return monitoring.drift_against_training(train_df, batch_df)


@leaves_only_its_result
def drift_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each reading for drift against training data from the same zone.

    Returns one row per batch zone and reading. Drift in a single zone suggests a sensor problem
    rather than a climate shift.
    """
    return monitoring.drift_by_zone(*_read_panel_and_batch(spark, data_dir))


@leaves_only_its_result
def drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each reading for drift against training data from the same calendar month.

    Returns one row per batch month and reading. Matching on month avoids mistaking seasonality
    for drift.
    """
    return monitoring.drift_by_month(*_read_panel_and_batch(spark, data_dir))


@leaves_only_its_result
def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each reading.

    With enough rows any shift is statistically significant; PSI measures its size. By convention,
    below 0.1 is small and above 0.25 is large.
    """
    return monitoring.population_stability(*_read_panel_and_batch(spark, data_dir))


def approx_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a quantile summary of the training readings, and estimate the batch's drift from it.

    The summary holds 1,000 quantiles per reading, so scoring does not need the training data. The
    estimated distance is within about 0.001 of the exact value.
    """
    panel, batch_df = _read_panel_and_batch(spark, data_dir)
    target = Tables.fresh(spark, "drift")
    summary_df = target.replace("training_summary", monitoring.training_summary(panel))
    return monitoring.drift_from_summary(summary_df, batch_df)
