"""Queries that build, profile and audit the model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoalcast.operators import profiling
from shoalcast.operators.splits import SPLIT, TemporalSplit, filter_labelled_rows
from shoalcast.plans import features, training
from shoalcast.reports import feature_audits
from shoalcast.schemas import (
    ARCHIVE_TABLE,
    BATCH_TABLE,
    DATE,
    FEATURES,
    KEY,
    LABEL,
    READINGS,
    STORED_QUANTILES,
    ZONE,
)
from shoalcast.sources.scratch import freeze, leaves_only_its_result, scratch_scope
from shoalcast.sources.tables import Tables


def _read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read(ARCHIVE_TABLE)


def _batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read(BATCH_TABLE)


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training features from the archived panel and impute all missing values.

    Adds seasonality, rolling means, lags and the temperature anomaly. Every column is then
    backfilled in (cell, date) order, even across cells. Missing values at the end of the table
    become 0.
    """
    return features.build_model_features(_read_panel(spark, data_dir))


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model features for the scoring batch, using only the batch's rows.

    Follows the same rules as `model_features`, except that the batch already includes `sst_roll4`
    and `chl_lag1`.
    """
    return features.build_model_features(_batch(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature arrays and labels used to refit and test tuned models.

    `features` follows the order of `schemas.FEATURES`. `used_for` is `test` for the latest dates
    and `refit` for all earlier ones.
    """
    return training.build_feature_matrix(_read_panel(spark, data_dir))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled panel row to the train, valid or test split.

    Distinct dates are split 70/15/15 chronologically, so a model is always evaluated on dates after
    its training data. Fails if there are fewer than three distinct dates.
    """
    labelled_df = filter_labelled_rows(
        _read_panel(spark, data_dir).select(*KEY, LABEL), DATE, LABEL
    )
    return labelled_df.withColumn(
        SPLIT, TemporalSplit.of(labelled_df, DATE).label(DATE)
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the twelve summary statistics of each feature's training distribution.

    The moments, min/max and exact quantiles are published with a model as the baseline for checking
    later batches. They are computed after imputation.
    """
    with scratch_scope(spark):
        features_df = freeze(model_features(spark, data_dir).select(FEATURES))
        stats_df = features.compute_feature_statistics(features_df)
        return Tables.fresh(spark, "profile").replace("feature_stats", stats_df)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's `STORED_QUANTILES` in one pass, within a small rank error.

    Unlike `feature_profile`, this does not shuffle the values, so it suits very large training sets.
    """
    return profiling.approx_quantiles(
        model_features(spark, data_dir), FEATURES, STORED_QUANTILES
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the features and the label.

    Returns one row per pair, to help identify redundant or uninformative features. The coefficient
    is null if either column is constant.
    """
    with scratch_scope(spark):
        df = freeze(model_features(spark, data_dir).select(*FEATURES, LABEL))
        return profiling.correlations(df, df.columns)


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's missing rate per zone in the archived panel and the scoring batch.

    The statistics stored with a model are computed after imputation and never show missing values,
    so this counts nulls and NaNs before imputation.
    """
    store = Tables(spark, data_dir)
    panel_df, batch_df = (
        store.read(name).select(lit(name).alias("dataset"), ZONE, *READINGS)
        for name in (ARCHIVE_TABLE, BATCH_TABLE)
    )
    return profiling.missing_counts(
        panel_df.unionByName(batch_df), READINGS, ["dataset", ZONE]
    )


@leaves_only_its_result
def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each cell's time series, which lags and rolling means span.

    A gap is an interval between consecutive dates that exceeds the table's most frequent interval,
    `usual_days`.
    """
    return feature_audits.find_series_gaps(_read_panel(spark, data_dir))


def backfill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training values imputed from later dates, from other cells or with zero.

    Returns one row per feature and one for the label. This quantifies the cross-cell leakage and
    imputed labels that the default backfill introduces.
    """
    return feature_audits.audit_backfill(_read_panel(spark, data_dir))


def backfill_within_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing readings using only values from the same cell.

    Uses the cell's next valid value, or 0 if there is none. `n_filled` counts the values imputed in
    each row. The label is left unchanged.
    """
    return features.fill_readings_within_cell(_read_panel(spark, data_dir))


def causal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build anomaly, rolling and lag features without look-ahead bias.

    The default anomaly and backfill leak future data, which makes backtests too optimistic. Here
    each row depends only on its cell's history, and unknown values stay null.
    """
    return features.build_causal_features(_read_panel(spark, data_dir))


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the batch's features computed with and without each cell's archived history.

    Training features are computed over years of data, but scoring features over a single batch. The
    `_batch` and `_history` columns show the resulting skew.
    """
    return feature_audits.compute_train_serve_skew(
        _batch(spark, data_dir), _read_panel(spark, data_dir)
    )
