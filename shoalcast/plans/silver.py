"""Silver layer: five cleaned feeds, joined into a panel with one row per cell and date."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count

from shoalcast.functions.dates import calendar_parts
from shoalcast.functions.values import clamp, sentinel_to_null
from shoalcast.operators.dedup import dedup_any
from shoalcast.operators.joins import join_date_dimension, join_feeds
from shoalcast.operators.medians import approx_median, with_group_medians
from shoalcast.operators.series import Series
from shoalcast.plans.feeds import (
    deduplicate_by_parsed_date,
    deduplicate_by_date_text,
    filter_as_of,
    parse_feed,
)
from shoalcast.schemas import (
    BIOMASS,
    CELL,
    CHLOROPHYLL,
    CLIMATE,
    DATE,
    ENSO,
    FEEDS,
    INGESTED_AT,
    KEY,
    MONTH,
    OCEAN,
    PANEL_COLUMNS,
    PANEL_TABLE,
    DATE_TEXT_KEYED_FEEDS,
    SST,
    WEEK,
    YEAR,
    Feed,
)
from shoalcast.session import run_concurrently
from shoalcast.sources.inputs import read_raw_feed
from shoalcast.sources.scratch import freeze, scratch_scope
from shoalcast.sources.tables import Tables

# Sea surface temperature in °C. Readings below the threshold are error codes; the range bounds
# the plausible values.
SST_SENTINEL_THRESHOLD = -50.0
SST_RANGE = (10.0, 30.0)

MEDIAN_SOURCE_COLUMNS = {"sst_median": SST, "chl_median": CHLOROPHYLL}


def get_latest_ocean_readings(raw_df: DataFrame) -> DataFrame:
    """Return the latest ocean reading per cell and date, plus at most one undated row per cell."""
    return deduplicate_by_parsed_date(raw_df, OCEAN, keep_undated=True)


def ocean_repair_expressions() -> dict[str, Column]:
    """Return expressions that null out SST error codes and take chlorophyll's absolute value."""
    return {
        SST: sentinel_to_null(col(SST), SST_SENTINEL_THRESHOLD),
        CHLOROPHYLL: F.abs(CHLOROPHYLL),
    }


def with_cell_medians(readings_df: DataFrame) -> DataFrame:
    """Repair the latest readings and add each cell's median temperature and chlorophyll."""
    repaired_df = freeze(
        readings_df.drop(INGESTED_AT).withColumns(ocean_repair_expressions())
    )
    return with_group_medians(
        Series.of(repaired_df, [CELL], [DATE]), MEDIAN_SOURCE_COLUMNS
    )


def approx_cell_medians(readings_df: DataFrame) -> DataFrame:
    """Count the repaired readings per cell and estimate their medians from sketches."""
    return (
        readings_df.withColumns(ocean_repair_expressions())
        .groupBy(CELL)
        .agg(
            count(SST).alias("n_sst"),
            count(CHLOROPHYLL).alias("n_chl"),
            *[
                approx_median(column).alias(name)
                for name, column in MEDIAN_SOURCE_COLUMNS.items()
            ],
        )
    )


def impute_medians(df: DataFrame) -> DataFrame:
    """Impute nulls in the output of `with_cell_medians` with the cell medians."""
    return df.withColumns(
        {
            column: coalesce(column, name)
            for name, column in MEDIAN_SOURCE_COLUMNS.items()
        }
    )


def finalize_ocean_readings(df: DataFrame) -> DataFrame:
    """Impute nulls, clamp the temperature and drop undated rows in `with_cell_medians` output."""
    clamped_df = impute_medians(df).withColumn(SST, clamp(col(SST), *SST_RANGE))
    return clamped_df.filter(col(DATE).isNotNull()).select(OCEAN.columns)


def clean_ocean(readings_df: DataFrame) -> DataFrame:
    """Repair the latest readings, impute nulls with the cell median and clamp the temperature.

    A cell's undated reading is included in its medians before being dropped.
    """
    return finalize_ocean_readings(with_cell_medians(readings_df))


def clean_climate(raw_df: DataFrame) -> DataFrame:
    """Average the climate index per valid date. Re-sent readings are not deduplicated."""
    dated_df = parse_feed(raw_df, CLIMATE).filter(col(DATE).isNotNull())
    return dated_df.groupBy(DATE).agg(avg(ENSO).alias(ENSO))


def clean_feed(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Clean a raw feed to produce its silver table."""
    if feed == CLIMATE:
        return clean_climate(raw_df)
    cleaned_df = (
        clean_ocean(get_latest_ocean_readings(raw_df))
        if feed == OCEAN
        else deduplicate_by_date_text(raw_df, feed)
    )
    return cleaned_df.select(feed.columns)


def deduplicate_by_key(cleaned_df: DataFrame) -> DataFrame:
    """Deduplicate date format variants per cell and date, keeping the lowest-valued row."""
    return dedup_any(
        cleaned_df.filter(col(CELL).isNotNull() & col(DATE).isNotNull()), KEY
    )


def build_panel(
    cleaned_feeds: Mapping[Feed, DataFrame], require_biomass: bool = True
) -> DataFrame:
    """Join the silver tables into one row per cell and date present in all four per-cell feeds.

    If `require_biomass` is false, biomass is left-joined and the label is null until it arrives.
    Date format variants are deduplicated first, so the join cannot fan out and can reuse the
    partitioning from the deduplication.
    """
    deduplicated_feeds = {
        feed: deduplicate_by_key(cleaned_feeds[feed]) for feed in DATE_TEXT_KEYED_FEEDS
    }
    labels_df = deduplicated_feeds.pop(BIOMASS)
    observations_df = join_feeds(
        [*deduplicated_feeds.values(), cleaned_feeds[OCEAN]], KEY
    )
    labelled_df = observations_df.join(
        labels_df, KEY, "inner" if require_biomass else "left"
    )
    panel = join_date_dimension(labelled_df, cleaned_feeds[CLIMATE], DATE)
    calendar_columns = dict(zip((YEAR, MONTH, WEEK), calendar_parts(DATE)))
    return panel.withColumns(calendar_columns).select(PANEL_COLUMNS)


def refresh_feed(
    source: Tables, target: Tables, feed: Feed, as_of: datetime | None = None
) -> DataFrame:
    """Rebuild and return one feed's silver table, excluding rows ingested after `as_of`."""

    def read_and_clean() -> DataFrame:
        raw_df = read_raw_feed(source.spark, source.locate(feed.raw_table), feed)
        return clean_feed(filter_as_of(raw_df, feed, as_of), feed)

    with scratch_scope(target.spark):
        return target.rebuild(feed.silver_table, read_and_clean)


def refresh_feeds(
    source: Tables, target: Tables, as_of: datetime | None = None
) -> dict[Feed, DataFrame]:
    """Rebuild the silver tables of all five feeds concurrently, and return them."""
    jobs = [partial(refresh_feed, source, target, feed, as_of) for feed in FEEDS]
    return dict(zip(FEEDS, run_concurrently(target.spark, jobs)))


def refresh_silver(
    source: Tables, target: Tables, as_of: datetime | None = None
) -> DataFrame:
    """Rebuild the five silver tables and the panel from the raw feeds, and return the panel.

    Pass `as_of` for a point-in-time rebuild that excludes later corrections. The climate feed has
    no ingestion times and is always read in full.
    """
    cleaned_feeds = refresh_feeds(source, target, as_of)
    return target.rebuild(PANEL_TABLE, lambda: build_panel(cleaned_feeds))
