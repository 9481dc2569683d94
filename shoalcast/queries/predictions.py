"""Queries over the prediction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoalcast.reports import predictions
from shoalcast.schemas import BIOMASS, HISTORY_TABLE, LOCATION
from shoalcast.sources.scratch import leaves_only_its_result
from shoalcast.sources.tables import Tables


def _read_predictions_with_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Tables(spark, data_dir)
    history = store.read(HISTORY_TABLE)
    locations = store.read(LOCATION.raw_table)
    return predictions.get_predictions_with_zone(history, locations)


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction per cell and date, in tons, along with the previous prediction.

    Scoring runs overlap and the history is append-only, so it holds multiple values per key. This
    is the deduplicated view for downstream consumers.
    """
    return predictions.get_latest_predictions(
        Tables(spark, data_dir).read(HISTORY_TABLE)
    )


def scoring_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scoring run's duplicates, NaNs, distinct values and change from the previous run.

    Labels take a week or more to arrive. These metrics reveal on the day of the run whether a model
    predicts the same value for many cells or suddenly diverges from its predecessor.
    """
    return predictions.summarize_run_health(Tables(spark, data_dir).read(HISTORY_TABLE))


def prediction_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each past scoring run against the labels that have since arrived.

    Returns one row per run. Unlike test error, this measures performance on production data. A
    positive `bias` means the model overpredicted.
    """
    store = Tables(spark, data_dir)
    return predictions.backtest(
        store.read(HISTORY_TABLE), store.read(BIOMASS.raw_table)
    )


def errors_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the latest predictions per month and zone.

    Shows where and when the predictions are reliable, at the same grain as the monthly summary.
    """
    labels = Tables(spark, data_dir).read(BIOMASS.raw_table)
    return predictions.compute_errors_by_zone(
        _read_predictions_with_zone(spark, data_dir), labels
    )


@leaves_only_its_result
def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 90% prediction intervals, in tons, for the latest predictions that have no label yet.

    The width is calibrated on the residuals of labelled predictions in the same zone. Zones with
    fewer than nine residuals get null bounds.
    """
    labels = Tables(spark, data_dir).read(BIOMASS.raw_table)
    return predictions.compute_prediction_intervals(
        _read_predictions_with_zone(spark, data_dir), labels
    )


def predicted_zone_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the latest predicted densities per month and zone.

    The grain matches `zone_month_summary`, so the two can be compared directly. Predictions are
    converted to tons before averaging.
    """
    return predictions.summarize_predictions_by_zone_month(
        _read_predictions_with_zone(spark, data_dir)
    )


def predicted_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cells by predicted density for each zone and date.

    Uses each cell's latest valid prediction and current zone. Ties are broken by cell ID.
    """
    return predictions.find_hotspots(_read_predictions_with_zone(spark, data_dir))
