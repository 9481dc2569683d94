"""Queries that build the silver and gold layers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoalcast.plans import gold, silver
from shoalcast.schemas import (
    ARCHIVE_TABLE,
    BIOMASS,
    CELL,
    CLIMATE,
    CURRENTS,
    DATE,
    HISTORY_TABLE,
    LOCATION,
    OCEAN,
    INFERENCE_TIME,
    Feed,
)
from shoalcast.sources.snapshots import read_snapshot, write_snapshot
from shoalcast.sources.tables import Tables


def _refresh_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return silver.refresh_feed(
        Tables(spark, data_dir), Tables.fresh(spark, "silver"), feed
    )


def silver_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest position, zone, coast distance and depth per cell and raw date string.

    Writes and returns `s_ubicacion`. Sources correct a row by resending it, so only the most
    recently ingested one is kept. Rows with the same date in different formats are not
    deduplicated, and rows with unparseable values are retained.
    """
    return _refresh_feed(spark, data_dir, LOCATION)


def silver_ocean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair, impute and clamp the latest ocean reading per cell and date.

    Writes and returns `s_oceanografia`. Removes sensor error codes, fixes sign errors, imputes
    missing temperature and chlorophyll with the cell's median, and clamps temperature to between
    10 and 30 degrees Celsius.
    """
    return _refresh_feed(spark, data_dir, OCEAN)


def silver_currents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest ocean current speed and components per cell and raw date string.

    Writes and returns `s_corrientes`, following the same rules as `silver_location`.
    """
    return _refresh_feed(spark, data_dir, CURRENTS)


def silver_biomass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest fish density and log density per cell and raw date string.

    Writes and returns `s_biomasa`, following the same rules as `silver_location`. Both values are
    kept as received; `label_consistency` reports mismatches between them.
    """
    return _refresh_feed(spark, data_dir, BIOMASS)


def silver_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean climate index per date.

    Writes and returns `s_enso`. This feed has no ingestion timestamps, so all readings for a date
    are averaged.
    """
    return _refresh_feed(spark, data_dir, CLIMATE)


def raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver layer from the raw feeds, and return the panel.

    Writes the five cleaned tables and `silver_panel`, which has one row per (cell, date) key present
    in all four cell feeds. All downstream processing starts from that panel.
    """
    return silver.refresh_silver(Tables(spark, data_dir), Tables.fresh(spark, "silver"))


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold layer from the archived panel, and return the feature table.

    Writes `gold_features` (the panel plus `sst_roll4` and `chl_lag1`) for training and
    `gold_agg_zona_mes` (the monthly summary) for reporting.
    """
    panel_df = Tables(spark, data_dir).read(ARCHIVE_TABLE)
    features_df, _ = gold.refresh_gold(panel_df, Tables.fresh(spark, "gold"))
    return features_df


def zone_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the archived panel's temperature, chlorophyll and density by month and zone.

    Writes and returns `gold_agg_zona_mes`. Rows with a null zone form their own group, and
    `n_celdas` counts rows, so it sums to the panel's row count.
    """
    panel_df = Tables(spark, data_dir).read(ARCHIVE_TABLE)
    return gold.refresh_summary(panel_df, Tables.fresh(spark, "gold"))


def raw_to_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both layers from the raw feeds, and return the monthly summary.

    This is the scheduled refresh. It overwrites all eight derived tables, each only after its
    upstream tables are complete.
    """
    _, summary_df = gold.refresh_all(
        Tables(spark, data_dir), Tables.fresh(spark, "layers")
    )
    return summary_df


def panel_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Rebuild the panel as of an ingestion time, defaulting to the time of the latest scoring run.

    Rows and corrections ingested later are excluded, reproducing the data available to a past run.
    """
    source = Tables(spark, data_dir)
    if as_of is None:
        (as_of,) = (
            source.read(HISTORY_TABLE)
            .agg(F.max(INFERENCE_TIME))
            .toArrow()[0]
            .to_pylist()
        )
    return silver.refresh_silver(source, Tables.fresh(spark, "silver"), as_of)


def rows_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scoring batch from the raw feeds, flagging unlabelled rows with `to_score`.

    Writes and returns `gold_features_infer`. Biomass data arrives after the other feeds, if at all,
    so a prediction is the best estimate for these rows. The other rows provide those cells' history.
    """
    target = Tables.fresh(spark, "silver")
    silver.refresh_feeds(Tables(spark, data_dir), target)
    return gold.refresh_batch(target, target)


def sorted_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archived panel sorted by cell and date, and read it back typed and indexed.

    Dates are exported as strings for tools that expect them. `row_index` is a zero-based index over
    the whole table. The read fails if a date cannot be parsed.
    """
    snapshot_path = Tables.fresh(spark, "export").locate("panel_snapshot")
    write_snapshot(
        Tables(spark, data_dir).read(ARCHIVE_TABLE), CELL, DATE, snapshot_path
    )
    return read_snapshot(spark, snapshot_path, DATE)
