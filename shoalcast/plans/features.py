"""Feature engineering shared by model training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from shoalcast.functions.dates import cyclic_encode
from shoalcast.functions.values import null_if_nan
from shoalcast.operators.distributions import FEATURE
from shoalcast.operators.filling import Scope, backfill, nan_to_null
from shoalcast.operators.profiling import (
    approx_quantiles,
    exact_profile,
    profile_moments,
)
from shoalcast.operators.series import Series
from shoalcast.operators.series_functions import (
    Lag,
    Mean,
    PreviousNonNull,
    RollingMean,
    RunningMean,
    SeriesFunction,
)
from shoalcast.plans.gold import ROLLING_ROWS, build_cell_series, gold_feature_functions
from shoalcast.schemas import (
    CHLOROPHYLL,
    FEATURES,
    KEY,
    LABEL,
    MONTH,
    OXYGEN,
    READINGS,
    SST,
    STORED_QUANTILES,
    STORED_STATISTICS,
)

SEASON_FEATURES = ["mes_sin", "mes_cos"]
SERIES_FEATURES = ["sst_anom", "chl_roll4", "ox_lag1"]


def with_series_features(series: Series, **extra_functions: SeriesFunction) -> Series:
    """Add the temperature anomaly, rolling mean chlorophyll and lagged oxygen for each cell.

    The anomaly is relative to the mean of all the cell's rows, so it depends on which rows are in
    the input. Any `extra_functions` are computed in the same pass.
    """
    functions = {
        **extra_functions,
        "sst_anom": Mean(null_if_nan(SST)),
        "chl_roll4": RollingMean(null_if_nan(CHLOROPHYLL), ROLLING_ROWS),
        "ox_lag1": Lag(null_if_nan(OXYGEN)),
    }
    return series.with_columns(functions).transform(_mean_to_anomaly)


def _mean_to_anomaly(rows: DataFrame) -> DataFrame:
    return rows.withColumn("sst_anom", null_if_nan(SST) - col("sst_anom"))


def build_unfilled_features(rows: DataFrame) -> Series:
    """Add all features to panel, gold or scoring rows, leaving missing values as null.

    `sst_roll4` and `chl_lag1` are only computed if the input does not already have them.
    """
    missing_features = {
        name: f
        for name, f in gold_feature_functions().items()
        if name not in rows.columns
    }
    season_features = dict(zip(SEASON_FEATURES, cyclic_encode(col(MONTH))))
    series = with_series_features(build_cell_series(rows), **missing_features)
    return series.transform(lambda df: nan_to_null(df).withColumns(season_features))


def build_model_features(rows: DataFrame, scope: Scope = "global") -> DataFrame:
    """Build all features for training or scoring and fill missing values.

    Missing values in any column, including the label, are backfilled in (cell, date) order, or set
    to 0 if no value follows. By default the backfill can cross cells; scope "entity" prevents this.
    """
    series = build_unfilled_features(rows)
    derived_columns = [*SEASON_FEATURES, *SERIES_FEATURES]
    columns = [
        name for name in series.rows().columns if name not in derived_columns
    ] + derived_columns
    # Also backfill columns without nulls, so that the slice summaries need the same columns as the
    # rows and Spark can reuse one shuffle for both.
    value_columns = [name for name in columns if name not in KEY]
    return (
        backfill(series, value_columns, scope)
        .rows()
        .fillna(0, value_columns)
        .select(columns)
    )


def compute_feature_statistics(features_df: DataFrame, exact: bool = True) -> DataFrame:
    """Compute the twelve per-feature statistics that are stored with a model.

    If `exact` is false, quantiles are estimated from sketches, which avoids shuffling the values.
    """
    if exact:
        return exact_profile(features_df, FEATURES, STORED_QUANTILES)
    return (
        profile_moments(features_df, FEATURES)
        .join(approx_quantiles(features_df, FEATURES, STORED_QUANTILES), FEATURE)
        .select(FEATURE, *STORED_STATISTICS)
    )


def fill_readings_within_cell(panel: DataFrame) -> DataFrame:
    """Backfill missing readings within each cell, defaulting to 0. The label is not filled."""
    readings_df = nan_to_null(panel.select(*KEY, *READINGS, LABEL), READINGS)
    counted_df = readings_df.withColumn(
        "n_filled", sum(isnull(name).cast("long") for name in READINGS)
    )
    return (
        backfill(build_cell_series(counted_df), READINGS, "entity")
        .rows()
        .fillna(0, READINGS)
    )


def build_causal_features(panel: DataFrame) -> DataFrame:
    """Build per-cell anomaly, rolling and lag features without look-ahead bias, for backtesting.

    The anomaly uses the running mean, lags skip missing values, and nulls are not filled.
    """
    functions = {
        "sst_anom": RunningMean(null_if_nan(SST)),
        "sst_roll4": RollingMean(null_if_nan(SST), ROLLING_ROWS),
        "chl_roll4": RollingMean(null_if_nan(CHLOROPHYLL), ROLLING_ROWS),
        "chl_lag1": PreviousNonNull(null_if_nan(CHLOROPHYLL)),
        "ox_lag1": PreviousNonNull(null_if_nan(OXYGEN)),
    }
    features_df = build_cell_series(panel).with_columns(functions).rows()
    return _mean_to_anomaly(features_df).select(*KEY, *functions)
