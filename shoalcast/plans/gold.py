"""Gold layer: training features, the scoring batch and the monthly summary."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from shoalcast.functions.dates import calendar_parts
from shoalcast.functions.values import null_if_nan
from shoalcast.operators.joins import join_salted
from shoalcast.operators.series import Series
from shoalcast.operators.series_functions import Lag, RollingMean, SeriesFunction
from shoalcast.plans.silver import build_panel, refresh_silver
from shoalcast.schemas import (
    BATCH_COLUMNS,
    CELL,
    CHLOROPHYLL,
    DATE,
    FEATURES_TABLE,
    FEEDS,
    LABEL,
    MONTH,
    SST,
    SUMMARY_MEANS,
    SUMMARY_TABLE,
    TO_SCORE,
    TO_SCORE_TABLE,
    YEAR,
    ZONE,
    Feed,
)
from shoalcast.session import run_concurrently
from shoalcast.sources.scratch import freeze, scratch_scope
from shoalcast.sources.tables import Tables

# Window size for rolling means. It counts rows, not days, so a window can span missing dates.
ROLLING_ROWS = 4


def build_cell_series(rows: DataFrame) -> Series:
    """Build one time series per cell from a table with one row per cell and date."""
    return Series.of(rows, [CELL], [DATE])


def gold_feature_functions() -> dict[str, SeriesFunction]:
    """Define rolling mean temperature and lagged chlorophyll. NaN is not treated as missing."""
    return {
        "sst_roll4": RollingMean(SST, ROLLING_ROWS),
        "chl_lag1": Lag(CHLOROPHYLL),
    }


def gold_features(panel: DataFrame) -> DataFrame:
    """Add `sst_roll4` and `chl_lag1` to the panel. Neither uses later dates or other cells."""
    return build_cell_series(panel).with_columns(gold_feature_functions()).rows()


def build_scoring_batch(cleaned_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the full series of each cell with unlabelled rows, flagging those rows as `to_score`.

    Labels arrive after the other feeds, so the unlabelled rows are the ones to predict. Labelled
    rows are included as history, from which scoring derives anomalies, lags and rolling means.
    """
    panel = build_panel(cleaned_feeds, require_biomass=False)
    flagged_df = freeze(panel.withColumn(TO_SCORE, null_if_nan(LABEL).isNull()))
    scoring_cells_df = flagged_df.filter(TO_SCORE).select(CELL).distinct()
    batch_df = freeze(
        join_salted(flagged_df, scoring_cells_df, [CELL], [DATE], "left_semi")
    )
    return gold_features(batch_df).select(*BATCH_COLUMNS, TO_SCORE)


def summarize_by_zone_month(
    panel: DataFrame, mean_columns: Mapping[str, str] = SUMMARY_MEANS
) -> DataFrame:
    """Average a batch or streaming panel by calendar month and zone. `n_celdas` counts rows."""
    year, month, _ = calendar_parts(DATE)
    return panel.groupBy(year.alias(YEAR), month.alias(MONTH), ZONE).agg(
        *[avg(column).alias(name) for name, column in mean_columns.items()],
        count("*").alias("n_celdas"),
    )


def refresh_summary(panel: DataFrame, target: Tables) -> DataFrame:
    """Rebuild and return the monthly summary table."""
    return target.rebuild(SUMMARY_TABLE, lambda: summarize_by_zone_month(panel))


def refresh_gold(panel: DataFrame, target: Tables) -> tuple[DataFrame, DataFrame]:
    """Rebuild the feature table and the monthly summary, and return them in that order."""
    features_df, summary_df = run_concurrently(
        target.spark,
        [
            lambda: target.rebuild(FEATURES_TABLE, lambda: gold_features(panel)),
            lambda: refresh_summary(panel, target),
        ],
    )
    return features_df, summary_df


def refresh_batch(silver_store: Tables, target: Tables) -> DataFrame:
    """Rebuild the table of rows to score from the five silver tables, and return it."""
    cleaned_feeds = {feed: silver_store.read(feed.silver_table) for feed in FEEDS}
    with scratch_scope(target.spark):
        return target.rebuild(
            TO_SCORE_TABLE, lambda: build_scoring_batch(cleaned_feeds)
        )


def refresh_all(
    source: Tables, target: Tables, as_of: datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Rebuild the six silver and two gold tables from the raw feeds, and return the gold tables.

    To resume an interrupted run, rerun with the same `run_id` on `target` to skip completed tables.
    """
    return refresh_gold(refresh_silver(source, target, as_of), target)
