"""Incrementally merge raw batches into the silver ocean table and the panel.

Silver rows record neither their ingestion time nor whether a value was measured or imputed, so each
store also keeps the latest typed rows of its feeds and recomputes from those. The rows to recompute
depend only on the batch, never on the progress of an earlier attempt. Merges are therefore
idempotent and safe to retry after a failure at any point. The panel writes a marker file for each
fully merged batch, so replaying that batch costs only a scan.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StringType

from shoalcast.incremental.climate import ClimateStore
from shoalcast.operators.dedup import fingerprint, latest_first_order
from shoalcast.operators.joins import (
    CHANGED_COLUMNS,
    STATUS,
    detect_changes,
    join_date_dimension,
)
from shoalcast.plans.feeds import DATE_TEXT, RAW_KEY, RawFeeds, deduplicate_by_date_text
from shoalcast.plans.silver import (
    build_panel,
    clean_ocean,
    finalize_ocean_readings,
    get_latest_ocean_readings,
    with_cell_medians,
)
from shoalcast.schemas import (
    CHLOROPHYLL,
    CLIMATE,
    DATE,
    ENSO,
    FEEDS,
    INGESTED_AT,
    KEY,
    OCEAN,
    PANEL_TABLE,
    DATE_TEXT_KEYED_FEEDS,
    SST,
    Feed,
    typed_schema,
)
from shoalcast.session import run_concurrently, step
from shoalcast.sources import files
from shoalcast.sources.keyed import REVISION, KeyedTable, KeySet
from shoalcast.sources.scratch import freeze, scratch_scope
from shoalcast.sources.tables import Tables, replace_table, create_small_dataframe

CHANGES_TABLE = "panel_changes"

_MEASUREMENTS = [name for feed in FEEDS for name in feed.measurements]


def current_feed_table(tables: Tables, feed: Feed) -> KeyedTable:
    """Return the table of a feed's latest typed rows. Late-arriving older rows do not replace them."""
    schema = typed_schema([*feed.columns, INGESTED_AT])
    key = KEY
    if feed in DATE_TEXT_KEYED_FEEDS:
        schema = schema.add(DATE_TEXT, StringType())
        key = RAW_KEY
    path = tables.locate(f"{feed.raw_table}_current")
    return KeyedTable(
        tables.spark,
        path,
        schema,
        key,
        latest_first_order(INGESTED_AT, feed.measurements),
    )


def _upsert_feed_batch(tables: Tables, feed: Feed, raw: DataFrame) -> DataFrame:
    """Upsert a batch into the feed's current table and return the batch's (cell, date) keys."""
    latest_df = (
        get_latest_ocean_readings(raw)
        if feed == OCEAN
        else deduplicate_by_date_text(raw, feed)
    )
    return current_feed_table(tables, feed).upsert(latest_df).select(KEY)


@dataclass(frozen=True)
class OceanStore:
    """Directory-backed silver ocean table, maintained by incremental merges."""

    tables: Tables

    @property
    def table(self) -> KeyedTable:
        return KeyedTable.named(self.tables, OCEAN.silver_table, KEY)

    def merge(self, raw: DataFrame) -> DataFrame:
        """Merge raw ocean rows and return the inserted or updated silver rows.

        Every cell in the batch is recomputed in full, because a new reading can change the cell's
        median and therefore every value imputed from it.
        """
        spark = self.tables.spark
        with step(spark, f"merge into {self.table.path}"), scratch_scope(spark):
            batch_keys_df = _upsert_feed_batch(self.tables, OCEAN, raw)
            cells = KeySet.cells_of(batch_keys_df) if self.table.exists() else None
            cleaned_df = clean_ocean(current_feed_table(self.tables, OCEAN).read(cells))
            changes_df = detect_changes(
                cleaned_df, self.table.read(cells), KEY, OCEAN.measurements
            )
            return self.table.upsert(changes_df)

    def read_with_status(self, changes_df: DataFrame) -> DataFrame:
        """Return all rows with their `status` from a merge result, defaulting to "unchanged"."""
        with_status_df = self.table.read().join(
            changes_df.select(*KEY, STATUS), KEY, "left"
        )
        return with_status_df.fillna({STATUS: "unchanged"})


@dataclass(frozen=True)
class PanelStore:
    """Directory-backed panel table, maintained by incremental merges.

    The climate feed is ingested like any other, unless `climate` supplies a static silver table.
    """

    tables: Tables
    climate: DataFrame | None = None

    @property
    def table(self) -> KeyedTable:
        return KeyedTable.named(self.tables, PANEL_TABLE, KEY)

    def merge(self, batch: RawFeeds) -> DataFrame:
        """Merge raw rows from one or more feeds and return the changed panel rows.

        A (cell, date) key is added to the panel once it is present in all four per-cell feeds. A
        climate reading applies to every row with its date. Changes are written to `panel_changes`
        before the commit, so the change log never misses one.
        """
        if not batch:
            raise ValueError("a delivery holds at least one feed")
        if CLIMATE in batch and self.climate is not None:
            raise ValueError("this panel has a fixed climate table")
        spark = self.tables.spark
        climate_store = ClimateStore(self.tables)
        cell_feeds = {feed: raw for feed, raw in batch.items() if feed.per_cell}
        marker_path = self._receipt(cell_feeds)
        is_new_batch = bool(cell_feeds) and not files.exists(spark, marker_path)
        if not is_new_batch:
            cell_feeds = {OCEAN: create_small_dataframe(spark, [], OCEAN.raw_schema)}
        has_climate = CLIMATE in batch and not batch[CLIMATE].isEmpty()
        with step(spark, f"merge into {self.table.path}"), scratch_scope(spark):
            dates_df = climate_store.merge(batch[CLIMATE]) if has_climate else None
            climate_df = climate_store.read() if self.climate is None else self.climate
            changes_df = self._cell_changes(cell_feeds, climate_df)
            if has_climate and self.table.exists():
                changes_df = self._with_climate_changes(
                    freeze(changes_df), dates_df, climate_df
                )
            upserted_df = self.table.upsert(
                changes_df, before_commit=self._list_changes
            )
            if is_new_batch:
                files.write_text(spark, marker_path, "")
            return upserted_df

    def changes(self, after: int = 0) -> DataFrame:
        """Return keys changed after a revision, with `status`, `changed_columns` and `revision`."""
        in_committed_range = col(REVISION).between(
            after + 1, self.table.last_revision()
        )
        return self.tables.read(CHANGES_TABLE).filter(in_committed_range)

    def _receipt(self, batch: RawFeeds) -> str:
        """Return the path of the marker file written once this exact batch has been merged."""
        inputs = {
            f.raw_table: raw.select(f.raw_schema.names) for f, raw in batch.items()
        }
        if self.climate is not None:
            inputs[CLIMATE.silver_table] = self.climate
        jobs = [partial(fingerprint, df) for df in inputs.values()]
        fingerprints = sorted(zip(inputs, run_concurrently(self.tables.spark, jobs)))
        return f"{self.table.path}/_merged/{hashlib.sha256(repr(fingerprints).encode()).hexdigest()}"

    def _cell_changes(self, batch: RawFeeds, climate_df: DataFrame) -> DataFrame:
        jobs = [
            partial(_upsert_feed_batch, self.tables, feed, raw)
            for feed, raw in batch.items()
        ]
        batch_keys_df = reduce(
            DataFrame.unionByName, run_concurrently(self.tables.spark, jobs)
        )
        if self.table.exists():
            ocean_df = freeze(self._affected_ocean_rows(batch_keys_df))
            keys = KeySet(ocean_df.select(KEY))
        else:
            ocean_df, keys = (
                clean_ocean(current_feed_table(self.tables, OCEAN).read()),
                None,
            )
        cleaned_feeds = {
            feed: current_feed_table(self.tables, feed).read(keys).select(feed.columns)
            for feed in DATE_TEXT_KEYED_FEEDS
        }
        panel_df = build_panel({**cleaned_feeds, OCEAN: ocean_df, CLIMATE: climate_df})
        return detect_changes(panel_df, self.table.read(keys), KEY, _MEASUREMENTS)

    def _with_climate_changes(
        self, changes_df: DataFrame, dates_df: DataFrame, climate_df: DataFrame
    ) -> DataFrame:
        """Append updates for other existing rows on these dates whose ENSO index is stale."""
        existing_df = self.table.read(KeySet.dates_of(dates_df)).join(
            changes_df, KEY, "left_anti"
        )
        joined_df = join_date_dimension(
            existing_df.withColumnRenamed(ENSO, "old_index"), climate_df, DATE
        )
        updates_df = joined_df.filter(~col(ENSO).eqNullSafe(col("old_index"))).drop(
            "old_index"
        )
        change_metadata = {STATUS: lit("updated"), CHANGED_COLUMNS: lit([ENSO])}
        return changes_df.unionByName(updates_df.withColumns(change_metadata))

    def _list_changes(self, changes_df: DataFrame) -> None:
        partition_path = f"{self.tables.locate(CHANGES_TABLE)}/{REVISION}={self.table.last_revision() + 1}"
        replace_table(changes_df.select(*KEY, STATUS, CHANGED_COLUMNS), partition_path)

    def _affected_ocean_rows(self, batch_keys_df: DataFrame) -> DataFrame:
        """Return clean ocean rows for the batch keys, plus median-imputed rows in the same cells."""
        readings_df = current_feed_table(self.tables, OCEAN).read(
            KeySet.cells_of(batch_keys_df)
        )
        flagged_keys_df = batch_keys_df.distinct().withColumn("is_delivered", lit(True))
        with_medians_df = with_cell_medians(
            readings_df.join(flagged_keys_df, KEY, "left")
        )
        needs_imputation = isnull(SST) | isnull(CHLOROPHYLL)
        return finalize_ocean_readings(
            with_medians_df.filter(col("is_delivered") | needs_imputation)
        )
