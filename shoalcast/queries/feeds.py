"""Data quality queries for the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoalcast.plans import quarantine, silver
from shoalcast.plans.feeds import read_feeds
from shoalcast.reports import feed_audits
from shoalcast.schemas import BIOMASS, CELL_FEEDS, FEEDS, OCEAN, DATE_TEXT_KEYED_FEEDS
from shoalcast.sources.scratch import leaves_only_its_result, scratch_scope
from shoalcast.sources.tables import Tables


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, unparseable, NaN and valid values in each raw column.

    Cleaning silently converts unparseable text to null, so use this report to detect upstream
    format changes. All rows are counted, including superseded ones.
    """
    return feed_audits.build_quality_report(read_feeds(Tables(spark, data_dir), FEEDS))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows with invalid keys or unparseable measurements, and report the reasons.

    Splits each cell feed into an `_accepted` and a `_quarantine` table without dropping any rows.
    Each returned row lists its `bad_columns` and their raw `bad_values`.
    """
    raw_feeds = read_feeds(Tables(spark, data_dir), CELL_FEEDS)
    return quarantine.quarantine_feeds(raw_feeds, Tables.fresh(spark, "quarantine"))


@leaves_only_its_result
def ocean_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cell's imputation medians and how many values ocean cleaning replaces.

    Cleaning can mask a failing sensor with plausible values. High counts of sentinel, imputed or
    clamped values indicate such a failure.
    """
    return feed_audits.audit_ocean_repairs(
        Tables(spark, data_dir).read(OCEAN.raw_table)
    )


@leaves_only_its_result
def ocean_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each ocean reading.

    Helps explain why a past refresh differs from the current one. Each version is valid from
    `valid_from` to `valid_to`. A row with unchanged values does not start a new version.
    """
    with scratch_scope(spark):
        versions_df = feed_audits.ocean_versions(
            Tables(spark, data_dir).read(OCEAN.raw_table)
        )
        return Tables.fresh(spark, "history").replace("ocean_versions", versions_df)


def approx_cell_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cell's median temperature and chlorophyll within a small rank error.

    Each estimate is a value observed in the cell and uses fixed memory regardless of series length.
    `n_sst` and `n_chl` are exact.
    """
    raw_df = Tables(spark, data_dir).read(OCEAN.raw_table)
    return silver.approx_cell_medians(silver.get_latest_ocean_readings(raw_df))


def join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (cell, date) join keys dropped from the panel because a feed is missing them.

    One flag per feed shows whether it contains the key, identifying the source of the missing rows.
    """
    return feed_audits.find_unmatched_keys(
        read_feeds(Tables(spark, data_dir), CELL_FEEDS)
    )


def misspelled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cell IDs that appear malformed and suggest a normalized ID for each.

    IDs are matched exactly, so a row keyed on `c412-87` never joins to or supersedes rows keyed on
    `C412-87`. `is_known` indicates whether any feed uses the suggested ID.
    """
    return feed_audits.find_malformed_cell_ids(
        read_feeds(Tables(spark, data_dir), CELL_FEEDS)
    )


def date_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings that remain after cleaning because their date formats differ.

    The panel keeps the duplicate with the smallest values, not the latest one. `newest_lost` is
    true when a correction arrived in a different date format and was never applied.
    """
    return feed_audits.find_date_format_conflicts(
        read_feeds(Tables(spark, data_dir), DATE_TEXT_KEYED_FEEDS)
    )


def ingestion_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion delay in days per feed and month.

    The exact median, p95, p99 and maximum show when a month can be considered complete. `n_early`
    counts rows ingested before their observation date.
    """
    return feed_audits.compute_ingestion_delays(
        read_feeds(Tables(spark, data_dir), CELL_FEEDS)
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's distinct cell and (cell, date) counts, per month and overall.

    This is a cheap check for drops in coverage. The row with a null `month_start` is the feed's
    total, and the estimates are typically within one percent.
    """
    return feed_audits.estimate_coverage(
        read_feeds(Tables(spark, data_dir), CELL_FEEDS)
    )


def label_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the current labels that are inconsistent with their density.

    Error metrics in tons assume that the label is ln(1 + density). `problem` is `missing_label`,
    `missing_density`, `negative_density` or `mismatch`.
    """
    return feed_audits.find_inconsistent_labels(
        Tables(spark, data_dir).read(BIOMASS.raw_table)
    )
