"""Data quality reports on the raw feeds and the effects of cleaning them."""

from __future__ import annotations

import string
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    log1p,
    min_by,
    regexp_replace,
    struct,
    translate,
    when,
    xxhash64,
)

from shoalcast.functions.dates import month_start, utc_date
from shoalcast.functions.expressions import aggregate_to_rows
from shoalcast.functions.values import is_finite, is_out_of_range
from shoalcast.operators.dedup import (
    dedup_any,
    latest_first_sort_key,
    ascending_sort_key,
)
from shoalcast.operators.series import Series
from shoalcast.operators.series_functions import Lag, NextNonNull, RunningSum
from shoalcast.plans.feeds import (
    FEED,
    RawFeeds,
    deduplicate_by_parsed_date,
    deduplicate_by_date_text,
    parse_column,
    union_feed_reports,
    parse_feed,
    with_parsed_date,
)
from shoalcast.plans.silver import (
    MEDIAN_SOURCE_COLUMNS,
    SST_RANGE,
    SST_SENTINEL_THRESHOLD,
    get_latest_ocean_readings,
    with_cell_medians,
)
from shoalcast.schemas import (
    BIOMASS,
    CELL,
    CHLOROPHYLL,
    DATE,
    DENSITY,
    INGESTED_AT,
    KEY,
    LABEL,
    OCEAN,
    SST,
    Feed,
)
from shoalcast.sources.scratch import freeze

# Maximum label deviation from ln(1 + density) and maximum ingestion delay before a row is flagged.
LABEL_TOLERANCE = 0.01
LATE_AFTER_DAYS = 14

# HyperLogLog sketches use 2^14 registers, which keeps the standard error below 1%.
SKETCH_PRECISION = 14


def _union_dated_rows(raw_feeds: RawFeeds) -> DataFrame:
    """Return the feed, cell, parsed date and ingestion time of every row with a valid date."""
    combined = union_feed_reports(
        raw_feeds, lambda raw, _: raw.select(*KEY, INGESTED_AT)
    )
    return with_parsed_date(combined).filter(col(DATE).isNotNull())


def build_quality_report(raw_feeds: RawFeeds) -> DataFrame:
    """Count null, unparseable, NaN and valid values in each raw date and measurement column."""

    def column_report_sql(name: str) -> str:
        n_nan = "0L" if name == DATE else f"count_if(isnan(_read_{name}))"
        return f"""struct(
            '{name}' AS column_name,
            count(*) AS n_rows,
            count(*) - count({name}) AS n_null,
            count({name}) - count(_read_{name}) AS n_unreadable,
            {n_nan} AS n_nan,
            count(_read_{name}) - {n_nan} AS n_valid
        )"""

    def profile_feed(raw: DataFrame, feed: Feed) -> DataFrame:
        columns = [DATE, *feed.measurements]
        parsed = raw.withColumns(
            {f"_read_{name}": parse_column(name) for name in columns}
        )
        return aggregate_to_rows(parsed, map(column_report_sql, columns))

    return union_feed_reports(raw_feeds, profile_feed)


def audit_ocean_repairs(raw: DataFrame) -> DataFrame:
    """Report each cell's imputation medians and how many values each ocean cleaning rule changes."""
    quality_flags = {
        "is_sentinel": col(SST) < SST_SENTINEL_THRESHOLD,
        "is_negative": col(CHLOROPHYLL) < 0,
    }
    repairs = {
        "n_sentinel": col("is_sentinel"),
        "n_sign_fixed": col("is_negative"),
        "n_sst_imputed": isnull(SST) & ~isnull("sst_median"),
        "n_chl_imputed": isnull(CHLOROPHYLL) & ~isnull("chl_median"),
        "n_clamped": is_out_of_range(coalesce(SST, "sst_median"), *SST_RANGE),
    }
    has_date = col(DATE).isNotNull()
    cell_stats = (
        with_cell_medians(get_latest_ocean_readings(raw).withColumns(quality_flags))
        .groupBy(CELL)
        .agg(
            count(DATE).alias("n_kept"),
            *[F.max(name).alias(name) for name in MEDIAN_SOURCE_COLUMNS],
            *[
                count_if(has_date & condition).alias(name)
                for name, condition in repairs.items()
            ],
        )
    )
    return raw.groupBy(CELL).agg(count("*").alias("n_raw")).join(cell_stats, CELL)


def ocean_versions(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the uncleaned ocean readings, with validity intervals.

    Consecutive rows with identical values share a version; reverting to earlier values adds one.
    """
    readings = (
        parse_feed(raw, OCEAN)
        .select(*OCEAN.columns, INGESTED_AT)
        .dropna(subset=[*KEY, INGESTED_AT])
    )
    values = struct(*OCEAN.measurements)
    versions = (
        Series.of(freeze(dedup_any(readings, [*KEY, INGESTED_AT])), KEY, [INGESTED_AT])
        .with_columns({"previous": Lag(values)})
        .transform(lambda df: df.filter(~values.eqNullSafe(col("previous"))))
        .with_columns(
            {
                "version_no": RunningSum(lit(1)),
                "valid_to": NextNonNull(INGESTED_AT),
            }
        )
    )
    return versions.rows().select(
        *KEY,
        "version_no",
        *OCEAN.measurements,
        col(INGESTED_AT).alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def summarize_ocean_feed_health(raw: DataFrame) -> DataFrame:
    """Count ocean rows with each quality issue per UTC ingestion date, in batch or streaming."""
    ingest_date = utc_date(INGESTED_AT)
    issues = {
        "n_bad_key": isnull(CELL) | isnull(DATE),
        "n_sentinel": col(SST) < SST_SENTINEL_THRESHOLD,
        "n_negative_chl": col(CHLOROPHYLL) < 0,
        "n_late": datediff(ingest_date, DATE) > LATE_AFTER_DAYS,
    }
    return (
        parse_feed(raw, OCEAN)
        .groupBy(ingest_date.alias("ingest_date"))
        .agg(
            count("*").alias("n_rows"),
            *[count_if(flag).alias(name) for name, flag in issues.items()],
        )
    )


def find_unmatched_keys(raw_feeds: RawFeeds) -> DataFrame:
    """Find (cell, date) join keys that the panel drops because some feeds are missing them."""
    flags = {
        f"in_{feed.name}": bool_or(col(FEED) == feed.raw_table) for feed in raw_feeds
    }
    return (
        _union_dated_rows(raw_feeds)
        .filter(col(CELL).isNotNull())
        .groupBy(KEY)
        .agg(*[flag.alias(name) for name, flag in flags.items()])
        .filter(~reduce(and_, map(col, flags)))
    )


def find_malformed_cell_ids(raw_feeds: RawFeeds) -> DataFrame:
    """Count rows per feed for each cell ID with lowercase, whitespace or nonstandard dashes.

    `likely_cell_id` is the normalized ID, and `is_known` indicates whether any feed contains it.
    """
    without_whitespace = regexp_replace(CELL, r"[\t\n\r\p{Z}]", "")
    with_ascii_dashes = regexp_replace(without_whitespace, r"\p{Pd}", "-")
    normalized_id = translate(
        with_ascii_dashes, string.ascii_lowercase, string.ascii_uppercase
    )
    id_counts = (
        union_feed_reports(raw_feeds, lambda raw, _: raw.select(CELL).dropna())
        .groupBy(FEED, CELL)
        .agg(count("*").alias("n_rows"))
        .withColumn("likely_cell_id", normalized_id)
    )
    is_normalized = col(CELL) == col("likely_cell_id")
    # Each window partition has only one row per feed and ID variant.
    is_known = bool_or(is_normalized).over(Window.partitionBy("likely_cell_id"))
    return id_counts.withColumn("is_known", is_known).filter(~is_normalized)


def find_date_format_conflicts(raw_feeds: RawFeeds) -> DataFrame:
    """Find readings that still have duplicates after cleaning because their date formats differ.

    The panel keeps the duplicate with the smallest values; `newest_lost` indicates whether those
    differ from the values of the latest duplicate.
    """

    def find_conflicts(raw: DataFrame, feed: Feed) -> DataFrame:
        value_key = ascending_sort_key(feed.measurements)
        recency_key = latest_first_sort_key(INGESTED_AT, feed.measurements)
        # Each window partition has only one row per date string, however often it was resent.
        variants = (
            deduplicate_by_date_text(raw, feed)
            .dropna(subset=KEY)
            .withColumn("spellings", count("*").over(Window.partitionBy(KEY)))
            .filter(col("spellings") > 1)
            .groupBy(*KEY, *feed.measurements)
            .agg(count("*").alias("spellings"), F.max(INGESTED_AT).alias(INGESTED_AT))
        )
        return variants.groupBy(KEY).agg(
            F.sum("spellings").alias("n_spellings"),
            count("*").alias("n_variants"),
            (F.min(value_key) != min_by(value_key, recency_key)).alias("newest_lost"),
        )

    return union_feed_reports(raw_feeds, find_conflicts)


def compute_ingestion_delays(raw_feeds: RawFeeds) -> DataFrame:
    """Compute exact percentiles of the days from reading to ingestion, per feed and month.

    Rows are pre-aggregated, so each window partition has only one row per distinct delay.
    """
    delay = datediff(utc_date(INGESTED_AT), DATE).cast("long")
    month_window = Window.partitionBy(FEED, "month_start")
    counts = (
        _union_dated_rows(raw_feeds)
        .filter(col(INGESTED_AT).isNotNull())
        .groupBy(FEED, month_start(DATE).alias("month_start"), delay.alias("days"))
        .count()
        .withColumn("through", F.sum("count").over(month_window.orderBy("days")))
        .withColumn("total", F.sum("count").over(month_window))
    )
    percentiles = {"median_days": 50, "p95_days": 95, "p99_days": 99, "max_days": 100}
    return counts.groupBy(FEED, "month_start").agg(
        F.sum("count").alias("n_rows"),
        expr("sum(if(days < 0, count, 0)) AS n_early"),
        *[
            expr(
                f"min(days) FILTER (WHERE 100 * through >= {percentile} * total) AS {name}"
            )
            for name, percentile in percentiles.items()
        ],
    )


def estimate_coverage(raw_feeds: RawFeeds) -> DataFrame:
    """Estimate each feed's distinct cell and (cell, date) counts, per month and overall.

    The overall row has a null month and merges the monthly sketches to avoid a second scan.
    """
    distinct_cols = {"n_cells": [CELL], "n_keys": KEY}
    # Hash the inputs because sketches ignore the empty string, which is a valid cell ID.
    sketches = [
        hll_sketch_agg(xxhash64(*columns), SKETCH_PRECISION).alias(name)
        for name, columns in distinct_cols.items()
    ]
    monthly = (
        _union_dated_rows(raw_feeds)
        .filter(col(CELL).isNotNull())
        .groupBy(FEED, month_start(DATE).alias("month_start"))
        .agg(count("*").alias("n_rows"), *sketches)
    )
    return monthly.groupingSets(
        [[FEED, "month_start"], [FEED]], FEED, "month_start"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in distinct_cols
        ],
    )


def find_inconsistent_labels(raw_biomass: DataFrame) -> DataFrame:
    """Find current labels that differ from ln(1 + density); `problem` is the first failed check."""
    density = col(DENSITY)
    expected = when(is_finite(density) & (density >= 0), log1p(density))
    problem = (
        when(~is_finite(LABEL), "missing_label")
        .when(~is_finite(density), "missing_density")
        .when(density < 0, "negative_density")
        .when(F.abs(col(LABEL) - expected) > LABEL_TOLERANCE, "mismatch")
    )
    return (
        deduplicate_by_parsed_date(raw_biomass, BIOMASS)
        .select(
            *BIOMASS.columns, expected.alias("expected_log"), problem.alias("problem")
        )
        .filter(col("problem").isNotNull())
    )
