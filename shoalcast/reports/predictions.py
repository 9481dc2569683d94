"""Reports on the append-only history of predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expm1,
    expr,
    isnan,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
)

from shoalcast.functions.dates import calendar_parts
from shoalcast.functions.metrics import regression_metrics
from shoalcast.functions.values import null_if_nan
from shoalcast.operators.dedup import top_n_per_key
from shoalcast.operators.distributions import (
    VALUE,
    cumulative_counts,
    value_at_rank_sql,
)
from shoalcast.operators.joins import join_salted
from shoalcast.plans.feeds import deduplicate_by_parsed_date
from shoalcast.plans.gold import summarize_by_zone_month
from shoalcast.schemas import (
    BIOMASS,
    CELL,
    DATE,
    KEY,
    LABEL,
    LOCATION,
    MONTH,
    PREDICTION,
    PREDICTION_COLUMNS,
    INFERENCE_TIME,
    SUMMARY_KEY,
    YEAR,
    ZONE,
)
from shoalcast.sources.scratch import freeze


def get_latest_predictions(history: DataFrame) -> DataFrame:
    """Return the latest prediction (log scale and tons) and the previous one per cell and date.

    Duplicates from retried writes are dropped first, so each window partition has one row per run.
    """
    latest_first = Window.partitionBy(KEY).orderBy(desc(INFERENCE_TIME))
    all_runs = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = history.distinct().select(
        *KEY,
        INFERENCE_TIME,
        PREDICTION,
        expm1(PREDICTION).alias("predicted_ton_km2"),
        lead(PREDICTION).over(latest_first).alias("previous_log_densidad"),
        count("*").over(all_runs).alias("n_runs"),
        row_number().over(latest_first).alias("age"),
    )
    return ranked.filter(col("age") == 1).drop("age")


def summarize_run_health(history: DataFrame) -> DataFrame:
    """Compute health metrics for each scoring run without requiring labels.

    `n_repeats` counts duplicates from retried writes, `top_value_share` is the share of the most
    frequent prediction, and `mean_revision` is the mean absolute change from the previous run, over
    the `n_revised` keys where neither prediction is null or NaN.
    """
    prediction = null_if_nan(PREDICTION)
    frequency = col("times")
    # Duplicates are aggregated first, so each window partition has one row per run.
    revision = F.abs(
        prediction
        - lag(prediction).over(Window.partitionBy(KEY).orderBy(INFERENCE_TIME))
    )
    value_stats = (
        history.groupBy(PREDICTION_COLUMNS)
        .agg(count("*").alias("copies"))
        .withColumn("revision", revision)
        .groupBy(INFERENCE_TIME, PREDICTION)
        .agg(
            count("*").alias("times"),
            F.sum("copies").alias("copies"),
            count("revision").alias("n_revised"),
            F.sum("revision").alias("revision"),
        )
    )
    return value_stats.groupBy(INFERENCE_TIME).agg(
        F.sum(frequency).alias("n_predictions"),
        F.sum(col("copies") - frequency).alias("n_repeats"),
        F.sum(when(prediction.isNull(), frequency).otherwise(0)).alias("n_nan"),
        count(prediction).alias("n_values"),
        (F.max(frequency) / F.sum(frequency)).alias("top_value_share"),
        F.sum("n_revised").alias("n_revised"),
        try_divide(F.sum("revision"), F.sum("n_revised")).alias("mean_revision"),
    )


def backtest(history: DataFrame, raw_biomass: DataFrame) -> DataFrame:
    """Compute error metrics for each past run against the current labels."""
    return _errors(history.distinct(), raw_biomass, by=[INFERENCE_TIME])


def compute_errors_by_zone(predictions: DataFrame, raw_biomass: DataFrame) -> DataFrame:
    """Evaluate `get_predictions_with_zone` output against the current labels, per month and zone."""
    year, month, _ = calendar_parts(DATE)
    return _errors(
        predictions.withColumns({YEAR: year, MONTH: month}), raw_biomass, by=SUMMARY_KEY
    )


def compute_prediction_intervals(
    predictions: DataFrame, raw_biomass: DataFrame, coverage_pct: int = 90
) -> DataFrame:
    """Compute a prediction interval in tons for each unlabeled row of `get_predictions_with_zone`.

    Uses split conformal prediction: of the zone's n absolute errors, `margin` is the one at rank
    ceil(coverage_pct * (n + 1) / 100). The interval is null if that rank exceeds n.
    """
    with_labels = _with_labels(predictions, raw_biomass)
    abs_error = F.abs(col(PREDICTION) - null_if_nan(LABEL))
    with_errors = freeze(
        with_labels.select(*KEY, ZONE, PREDICTION, abs_error.alias(VALUE))
    )
    # Wrap the zone in a struct to make the join key null-safe.
    zone_key = struct(ZONE).alias("zone")
    margin = expr(
        value_at_rank_sql("n", f"({coverage_pct} * (n_total + 1) + 99) div 100")
    )
    margins = (
        cumulative_counts({"n": with_errors.filter(col(VALUE).isNotNull())}, [ZONE])
        .groupBy(zone_key)
        .agg(F.sum("n").alias("n_errors"), margin.alias("margin"))
    )
    unlabeled = with_errors.filter(col(VALUE).isNull()).select("*", zone_key)
    return join_salted(unlabeled, freeze(margins), ["zone"], KEY, "left").select(
        *KEY,
        ZONE,
        PREDICTION,
        coalesce("n_errors", lit(0)).alias("n_errors"),
        "margin",
        expm1(col(PREDICTION) - col("margin")).alias("lower_ton_km2"),
        expm1(col(PREDICTION) + col("margin")).alias("upper_ton_km2"),
    )


def _with_labels(predictions: DataFrame, raw_biomass: DataFrame) -> DataFrame:
    return predictions.join(
        deduplicate_by_parsed_date(raw_biomass, BIOMASS).select(*KEY, LABEL),
        KEY,
        "left",
    )


def _errors(predictions: DataFrame, raw_biomass: DataFrame, by: list[str]) -> DataFrame:
    return (
        _with_labels(predictions, raw_biomass)
        .groupBy(by)
        .agg(
            count("*").alias("n_predictions"),
            *regression_metrics(LABEL, PREDICTION).values(),
        )
    )


def get_predictions_with_zone(history: DataFrame, raw_location: DataFrame) -> DataFrame:
    """Return the latest non-NaN prediction per cell and date, with its current zone or null."""
    valid = history.filter(~isnan(PREDICTION))
    latest = valid.groupBy(KEY).agg(
        max_by(PREDICTION, INFERENCE_TIME).alias(PREDICTION)
    )
    return latest.join(
        deduplicate_by_parsed_date(raw_location, LOCATION).select(*KEY, ZONE),
        KEY,
        "left",
    )


def summarize_predictions_by_zone_month(predictions: DataFrame) -> DataFrame:
    """Average the predicted density per month and zone, inverting the log transform first."""
    with_tons = predictions.withColumn("tons", expm1(PREDICTION))
    return summarize_by_zone_month(with_tons, {"predicted_densidad_prom": "tons"})


def find_hotspots(predictions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` cells with the highest predictions for each non-null zone and date."""
    with_zone = predictions.filter(col(ZONE).isNotNull())
    ranked = top_n_per_key(
        with_zone, [ZONE, DATE], [desc(PREDICTION), asc(CELL)], top_n, "hotspot_rank"
    )
    return ranked.select(ZONE, DATE, col("hotspot_rank").cast("long"), CELL, PREDICTION)
