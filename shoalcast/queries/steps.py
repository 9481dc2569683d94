"""Queries that run individual pipeline steps in isolation to inspect intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shoalcast.functions import dates, metrics, parsing, values
from shoalcast.ml.registry import get_latest_version
from shoalcast.operators import dedup, filling, joins, profiling, splits
from shoalcast.operators.series_functions import Lag, Mean, RollingMean
from shoalcast.plans import feeds, silver
from shoalcast.plans.gold import ROLLING_ROWS, build_cell_series
from shoalcast.schemas import (
    ARCHIVE_TABLE,
    BATCH_TABLE,
    BIOMASS,
    CELL,
    CELL_FEEDS,
    CHLOROPHYLL,
    CLIMATE,
    CURRENTS,
    DATE,
    INGESTED_AT,
    KEY,
    LABEL,
    LOCATION,
    MODEL_NAME,
    MONTH,
    OCEAN,
    OXYGEN,
    PANEL_TABLE,
    PREDICTION,
    READINGS,
    SCORES_TABLE,
    SST,
    STORED_QUANTILES,
    VERSIONS_TABLE,
    WEEK,
    YEAR,
    Feed,
)
from shoalcast.sources.scratch import freeze, leaves_only_its_result
from shoalcast.sources.tables import Tables, append_table


def _read_panel(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the archived panel's keys and the given columns, or all columns if none are given."""
    panel = Tables(spark, data_dir).read(ARCHIVE_TABLE)
    return panel.select(*KEY, *columns) if columns else panel


def _read_raw_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return Tables(spark, data_dir).read(feed.raw_table)


def _read_parsed_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return feeds.parse_feed(_read_raw_feed(spark, data_dir, feed), feed)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ocean feed with its declared schema."""
    return _read_raw_feed(spark, data_dir, OCEAN)


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the silver panel table with the archived panel."""
    return Tables.fresh(spark, "silver").replace(
        PANEL_TABLE, _read_panel(spark, data_dir)
    )


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the readings from the archive and then the scoring batch to a single table."""
    source = Tables(spark, data_dir)
    target = Tables.fresh(spark, "readings")
    for table_name in (ARCHIVE_TABLE, BATCH_TABLE):
        append_table(
            source.read(table_name).select(*KEY, *READINGS), target.locate("readings")
        )
    return target.read("readings")


def parquet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the scoring batch to isolate it from later changes to the source table."""
    return freeze(Tables(spark, data_dir).read(BATCH_TABLE))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the ocean feed with its parsed date and row count."""
    by_date_text = _read_raw_feed(spark, data_dir, OCEAN).groupBy(
        col(DATE).alias(feeds.DATE_TEXT)
    )
    row_counts = by_date_text.agg(count("*").alias("n_rows"))
    return row_counts.withColumn(DATE, parsing.parse_date(feeds.DATE_TEXT))


def safe_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the location feed to its target types; unparseable values become null."""
    return _read_parsed_feed(spark, data_dir, LOCATION)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the biomass feed and drop rows without a cell ID or a valid date."""
    return _read_parsed_feed(spark, data_dir, BIOMASS).dropna(subset=KEY)


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each temperature before and after replacing sentinel values with null."""
    repaired = silver.ocean_repair_expressions()[SST].alias("repaired")
    return _read_parsed_feed(spark, data_dir, OCEAN).select(*KEY, SST, repaired)


def repair_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw chlorophyll reading with its absolute value."""
    repaired = silver.ocean_repair_expressions()[CHLOROPHYLL].alias("repaired")
    return _read_parsed_feed(spark, data_dir, OCEAN).select(*KEY, CHLOROPHYLL, repaired)


def clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each temperature before and after clamping to the plausible range."""
    clamped = values.clamp(col(SST), *silver.SST_RANGE).alias("bounded")
    return _read_parsed_feed(spark, data_dir, OCEAN).select(*KEY, SST, clamped)


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest currents row per cell and date string, with the string and ingestion time."""
    return feeds.deduplicate_by_date_text(
        _read_raw_feed(spark, data_dir, CURRENTS), CURRENTS
    )


def dedup_latest_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest ocean row per cell and parsed date, without repairing values."""
    return feeds.deduplicate_by_parsed_date(
        _read_raw_feed(spark, data_dir, OCEAN), OCEAN
    )


def dedup_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate location rows by cell and date across date formats, as the panel does."""
    return silver.deduplicate_by_key(
        silver.clean_feed(_read_raw_feed(spark, data_dir, LOCATION), LOCATION)
    )


@leaves_only_its_result
def group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median temperature and chlorophyll per cell."""
    df = silver.with_cell_medians(
        silver.get_latest_ocean_readings(_read_raw_feed(spark, data_dir, OCEAN))
    )
    return dedup.dedup_any(df.select(CELL, *silver.MEDIAN_SOURCE_COLUMNS), [CELL])


@leaves_only_its_result
def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest temperature and chlorophyll after median imputation, before clamping."""
    df = silver.with_cell_medians(
        silver.get_latest_ocean_readings(_read_raw_feed(spark, data_dir, OCEAN))
    )
    return silver.impute_medians(df).select(*KEY, SST, CHLOROPHYLL)


def join_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the four feeds on cell and date, returning each feed's latest ingestion time."""
    ingestion_times = [
        _read_parsed_feed(spark, data_dir, feed)
        .groupBy(KEY)
        .agg(F.max(INGESTED_AT).alias(f"{feed.name}_at"))
        for feed in CELL_FEEDS
    ]
    return joins.join_feeds(ingestion_times, KEY)


def join_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the archived labels to the current climate index on date."""
    climate = silver.clean_climate(_read_raw_feed(spark, data_dir, CLIMATE))
    return joins.join_date_dimension(_read_panel(spark, data_dir, LABEL), climate, DATE)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the calendar year, month and ISO week for each row of the location feed."""
    date_parts = dict(zip((YEAR, MONTH, WEEK), dates.calendar_parts(DATE)))
    return (
        _read_parsed_feed(spark, data_dir, LOCATION).select(KEY).withColumns(date_parts)
    )


def cyclic_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each archived row's month as cyclical sine and cosine features."""
    sine, cosine = dates.cyclic_encode(col(MONTH))
    return _read_panel(spark, data_dir, MONTH).withColumns(
        {"mes_sin": sine, "mes_cos": cosine}
    )


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four-row rolling means of temperature and chlorophyll per cell, without imputing."""
    means = {
        "sst_roll4": RollingMean(SST, ROLLING_ROWS),
        "chl_roll4": RollingMean(values.null_if_nan(CHLOROPHYLL), ROLLING_ROWS),
    }
    return (
        build_cell_series(_read_panel(spark, data_dir, SST, CHLOROPHYLL))
        .with_columns(means)
        .rows()
    )


def lag_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag chlorophyll and oxygen by one row per cell, without imputing."""
    lags = {"chl_lag1": Lag(CHLOROPHYLL), "ox_lag1": Lag(OXYGEN)}
    return (
        build_cell_series(_read_panel(spark, data_dir, CHLOROPHYLL, OXYGEN))
        .with_columns(lags)
        .rows()
    )


def group_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each temperature with its cell's mean and its deviation from that mean."""
    temperature = values.null_if_nan(SST)
    series = build_cell_series(_read_panel(spark, data_dir, SST)).with_columns(
        {"sst_mean": Mean(temperature)}
    )
    return series.rows().withColumn("sst_anom", temperature - col("sst_mean"))


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill missing readings across the whole archive; trailing nulls remain."""
    df = filling.nan_to_null(_read_panel(spark, data_dir, *READINGS))
    return filling.backfill(build_cell_series(df), READINGS).rows()


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace nulls and NaNs in the archived readings with 0."""
    return _read_panel(spark, data_dir, *READINGS).fillna(0, READINGS)


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the archived panel by cell, then date."""
    return _read_panel(spark, data_dir).orderBy(dedup.ascending_order(KEY))


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived rows that have a label."""
    return splits.filter_labelled_rows(_read_panel(spark, data_dir), DATE, LABEL)


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date in the archive with its position and the total date count."""
    return splits.distinct_dates(_read_panel(spark, data_dir), DATE)


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived rows in the validation split."""
    panel = _read_panel(spark, data_dir)
    split = splits.TemporalSplit.of(panel, DATE)
    return splits.filter_date_range(
        panel, DATE, after=split.train_end, through=split.valid_end
    )


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived rows in the training and validation splits, using a single scan."""
    panel = _read_panel(spark, data_dir)
    return splits.filter_date_range(
        panel, DATE, through=splits.TemporalSplit.of(panel, DATE).valid_end
    )


def profile_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, stddev, min, max and missing rate per archived reading, before imputation."""
    return profiling.profile_moments(_read_panel(spark, data_dir), READINGS)


def profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles per archived reading, before imputation."""
    profile = profiling.exact_profile(
        _read_panel(spark, data_dir), READINGS, STORED_QUANTILES
    )
    return profile.select("feature", *STORED_QUANTILES)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics per model family across all runs, on the log scale and in tons."""
    scores = Tables(spark, data_dir).read(SCORES_TABLE)
    return scores.groupBy("family").agg(
        *metrics.regression_metrics(LABEL, PREDICTION).values()
    )


def latest_version(
    spark: SparkSession, data_dir: str, name: str = MODEL_NAME
) -> DataFrame:
    """Return the registry row that scoring would load. Fails if the model has no versions."""
    versions = Tables(spark, data_dir).read(VERSIONS_TABLE)
    return versions.filter(
        col("version_id") == get_latest_version(versions, name).version_id
    )
