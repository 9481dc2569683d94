"""Audits of the side effects of feature engineering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit, min_by, struct

from shoalcast.functions.expressions import aggregate_to_rows, with_expressions
from shoalcast.functions.values import null_if_nan
from shoalcast.operators.filling import backfill
from shoalcast.operators.series import Series
from shoalcast.operators.series_functions import Lag
from shoalcast.plans.features import (
    SERIES_FEATURES,
    build_unfilled_features,
    with_series_features,
)
from shoalcast.plans.gold import build_cell_series
from shoalcast.schemas import CELL, CHLOROPHYLL, DATE, FEATURES, KEY, LABEL, OXYGEN, SST
from shoalcast.sources.scratch import freeze


def find_series_gaps(panel: DataFrame) -> DataFrame:
    """Find gaps between a cell's consecutive dates that exceed the table's most common interval."""
    intervals = freeze(
        build_cell_series(panel.select(KEY))
        .with_columns({"previous_fecha": Lag(DATE)})
        .rows()
        .withColumn("gap_days", datediff(DATE, "previous_fecha").cast("long"))
        .filter(col("gap_days").isNotNull())
    )
    most_frequent = min_by("gap_days", struct(-col("count"), "gap_days"))
    usual_days = intervals.groupBy("gap_days").count().agg(most_frequent).scalar()
    return intervals.withColumn("usual_days", usual_days).filter(
        col("gap_days") > col("usual_days")
    )


def audit_backfill(panel: DataFrame) -> DataFrame:
    """Count missing values by backfill source for each feature and the label.

    Replaces each non-null value with its cell ID and runs the regular backfill, so that each
    filled value identifies its source cell.
    """
    donor_cols = {name: f"_donor_{name}" for name in [*FEATURES, LABEL]}
    donor_exprs = {
        donor: f"if({name} IS NULL, NULL, {CELL})" for name, donor in donor_cols.items()
    }
    series = build_unfilled_features(panel).transform(
        lambda df: with_expressions(df, donor_exprs)
    )
    report_exprs = [f"""struct(
            '{name}' AS column_name,
            count(*) AS n_rows,
            count(*) - count({name}) AS n_missing,
            count_if({donor} = {CELL}) - count({name}) AS n_same_cell,
            count({donor}) - count_if({donor} = {CELL}) AS n_other_cell,
            count(*) - count({donor}) AS n_zero
        )""" for name, donor in donor_cols.items()]
    return aggregate_to_rows(
        backfill(series, list(donor_cols.values())).rows(), report_exprs
    )


def compute_train_serve_skew(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each batch row's time series features with and without its cell's history.

    The batch row takes precedence over a history row with the same cell and date.
    """
    input_cols = [*KEY, SST, CHLOROPHYLL, OXYGEN]
    combined = batch.select(*input_cols, lit(False).alias("is_history")).unionByName(
        history.select(*input_cols, lit(True).alias("is_history"))
    )
    deduplicated = (
        Series.of(combined, [CELL], [DATE, "is_history"])
        .with_columns({"previous": Lag(DATE)})
        .transform(lambda df: df.filter(~col("previous").eqNullSafe(col(DATE))))
    )
    history_names = {name: f"{name}_history" for name in SERIES_FEATURES}
    with_history = with_series_features(deduplicated).transform(
        lambda df: df.filter(~col("is_history")).withColumnsRenamed(history_names)
    )
    column_pairs = [
        (
            null_if_nan(name).alias(f"{name}_batch"),
            null_if_nan(history_name).alias(history_name),
        )
        for name, history_name in history_names.items()
    ]
    comparison = with_series_features(with_history).rows()
    return comparison.select(
        *KEY, *(column for pair in column_pairs for column in pair)
    )
