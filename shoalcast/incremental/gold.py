"""Merge panel rows into the feature table, and keep both gold tables in sync with a panel."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    least,
    lit,
    make_date,
    sign,
    when,
)

from shoalcast.functions.dates import month_start
from shoalcast.functions.expressions import safe_lit
from shoalcast.incremental.silver import PanelStore
from shoalcast.operators.dedup import top_n_per_key
from shoalcast.operators.joins import STATUS, join_salted
from shoalcast.operators.series_functions import RollingMean
from shoalcast.plans.feeds import RawFeeds
from shoalcast.plans.gold import (
    ROLLING_ROWS,
    build_cell_series,
    gold_feature_functions,
    summarize_by_zone_month,
)
from shoalcast.schemas import (
    CELL,
    DATE,
    FEATURES_TABLE,
    GOLD_COLUMNS,
    KEY,
    MONTH,
    PANEL_COLUMNS,
    SUMMARY_KEY,
    SUMMARY_TABLE,
    YEAR,
)
from shoalcast.session import run_concurrently, step
from shoalcast.sources import files
from shoalcast.sources.keyed import KeyedTable, KeySet
from shoalcast.sources.scratch import freeze, scratch_scope
from shoalcast.sources.tables import Tables


@dataclass(frozen=True)
class FeatureStore:
    """The gold feature table in a directory, maintained by incremental merges."""

    tables: Tables

    @property
    def table(self) -> KeyedTable:
        return KeyedTable.named(self.tables, FEATURES_TABLE, KEY)

    def merge(self, panel_df: DataFrame) -> DataFrame:
        """Upsert panel rows for any dates, unique by cell and date, and return the affected rows.

        The result holds the incoming rows (`status` is "inserted") and the existing rows whose
        rolling window includes one of them (`status` is "recomputed"). An incoming row replaces the
        existing row with the same key. The input is read several times, so materialize it with
        `freeze` first if it is expensive to compute.
        """
        spark = self.tables.spark
        batch_df = panel_df.select(PANEL_COLUMNS)
        with step(spark, f"merge into {self.table.path}"), scratch_scope(spark):
            input_df = batch_df.withColumn("delivered", lit(1))
            if self.table.exists():
                neighbour_keys = KeySet(freeze(self._neighbour_keys(batch_df)))
                neighbours_df = freeze(
                    self.table.read(neighbour_keys).select(PANEL_COLUMNS)
                )
                input_df = input_df.unionByName(
                    neighbours_df.withColumn("delivered", lit(0))
                )
            incoming_share = {"delivered_share": RollingMean("delivered", ROLLING_ROWS)}
            features_df = (
                build_cell_series(input_df)
                .with_columns(gold_feature_functions() | incoming_share)
                .rows()
            )
            status = when(col("delivered") == 1, "inserted").otherwise("recomputed")
            affected_df = features_df.filter(col("delivered_share") > 0)
            return self.table.upsert(
                affected_df.select(*GOLD_COLUMNS, status.alias(STATUS))
            )

    def _neighbour_keys(self, batch_df: DataFrame) -> DataFrame:
        """Return the keys of existing rows that can share a rolling window with an incoming row.

        These rows fall within a cell's incoming date range, or are the nearest `ROLLING_ROWS - 1`
        on either side. Distance is measured from an anchor, the row's date clamped to that range,
        so a date inside the range is its own anchor. Only the key columns of the batch's cells are
        read.
        """
        date_ranges = batch_df.groupBy(CELL).agg(
            F.min(DATE).alias("first"), F.max(DATE).alias("last")
        )
        existing_keys = self.table.read(KeySet.cells_of(batch_df)).select(KEY)
        day_offset = datediff(DATE, "anchor")
        anchored_df = (
            join_salted(existing_keys, date_ranges, [CELL], spread_by=[DATE])
            .withColumn("anchor", greatest("first", least("last", DATE)))
            .withColumn("side", sign(day_offset))
        )
        partition_cols = [CELL, "anchor", "side"]
        nearest_df = top_n_per_key(
            anchored_df, partition_cols, [F.abs(day_offset)], ROLLING_ROWS - 1, "rank"
        )
        return nearest_df.select(KEY).join(batch_df, KEY, "left_anti")


@dataclass(frozen=True)
class LayerStore:
    """The panel and both gold tables in one directory: the incremental form of a full refresh."""

    panel: PanelStore

    @property
    def features(self) -> FeatureStore:
        return FeatureStore(self.panel.tables)

    @property
    def summary(self) -> KeyedTable:
        return KeyedTable.named(self.panel.tables, SUMMARY_TABLE, SUMMARY_KEY)

    def merge(self, raw_feeds: RawFeeds) -> None:
        """Merge raw rows from any of the feeds into the panel, then update the gold tables."""
        self.panel.merge(raw_feeds)
        self.follow_panel()

    def follow_panel(self) -> None:
        """Apply all unprocessed panel changes to the gold tables.

        The panel revision is checkpointed only after both tables are updated. Changes left by an
        interrupted run are therefore picked up by the next run, regardless of its input.
        """
        tables = self.panel.tables
        spark = tables.spark
        checkpoint_dir = f"{tables.location}/gold_followed"
        applied_revisions = [
            int(path.rpartition("/")[2])
            for path in files.find(spark, checkpoint_dir, "[0-9]*")
        ]
        latest_revision = self.panel.table.last_revision()
        if latest_revision == max(applied_revisions, default=0):
            return
        changed_keys = self.panel.changes(
            after=max(applied_revisions, default=0)
        ).select(KEY)
        with scratch_scope(spark):
            panel_df = self.panel.table.read(
                KeySet(changed_keys) if applied_revisions else None
            )
            run_concurrently(
                spark,
                [
                    lambda: self.features.merge(freeze(panel_df)),
                    lambda: self._resummarise(changed_keys),
                ],
            )
        files.write_text(spark, f"{checkpoint_dir}/{latest_revision}", "")

    def _resummarise(self, changed_keys: DataFrame) -> None:
        """Re-aggregate the changed months in full, as a zone correction may empty its old group."""
        month_starts = changed_keys.select(month_start(DATE)).distinct()
        months = [safe_lit(start) for (start,) in month_starts.collect()]
        if not months:
            return
        unchanged_df = self.summary.read().filter(
            ~make_date(YEAR, MONTH, lit(1)).isin(months)
        )
        recomputed_df = summarize_by_zone_month(
            self.panel.table.read().filter(month_start(DATE).isin(months))
        )
        self.summary.replace(unchanged_df.unionByName(recomputed_df))
