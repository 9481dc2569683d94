"""Merge climate readings and propagate each date's climate index to existing rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, try_divide

from shoalcast.operators.dedup import fingerprint
from shoalcast.operators.joins import join_date_dimension
from shoalcast.plans.feeds import parse_feed
from shoalcast.schemas import (
    CLIMATE,
    DATE,
    DELIVERY,
    ENSO,
    KEY,
    N_READINGS,
    typed_schema,
)
from shoalcast.session import step
from shoalcast.sources.keyed import KeyedTable, KeySet
from shoalcast.sources.tables import Tables

_INDEX_COLUMNS = [ENSO, N_READINGS]


@dataclass(frozen=True)
class ClimateStore:
    """Climate readings from all batches, stored as a sum and a count per date and batch.

    Readings have no load timestamp, and a re-sent reading is counted again. To keep merges
    idempotent, a batch is identified by its `delivery` column, or else by a content fingerprint.
    """

    tables: Tables

    @property
    def _sums(self) -> KeyedTable:
        schema = typed_schema([DATE, "total"]).add("n", "long").add(DELIVERY, "string")
        name = f"{CLIMATE.raw_table}_sums"
        return KeyedTable.named(self.tables, name, [DATE, DELIVERY], schema)

    def read(self) -> DataFrame:
        """Return the silver climate table, aggregated over all merged batches."""
        return self.read_with_counts().drop(N_READINGS)

    def read_with_counts(self) -> DataFrame:
        """Return the mean climate index and the number of valid readings for each date."""
        mean = try_divide(F.sum("total"), F.sum("n"))
        return (
            self._sums.read()
            .groupBy(DATE)
            .agg(mean.alias(ENSO), F.sum("n").alias(N_READINGS))
        )

    def merge(self, raw_df: DataFrame) -> DataFrame:
        """Upsert a batch, overwrite the silver climate table, and return the batch's dates."""
        if DELIVERY not in raw_df.columns:
            raw_df = raw_df.withColumn(DELIVERY, lit(fingerprint(raw_df)))
        sums_df = (
            parse_feed(raw_df, CLIMATE)
            .filter(col(DATE).isNotNull())
            .groupBy(DATE, DELIVERY)
            .agg(F.sum(ENSO).alias("total"), count(ENSO).alias("n"))
        )
        upserted_df = self._sums.upsert(sums_df)
        self.tables.replace(CLIMATE.silver_table, self.read())
        return upserted_df.select(DATE)


@dataclass(frozen=True)
class PanelClimateStore:
    """Maintains the current climate index for every merged panel row."""

    tables: Tables

    @property
    def table(self) -> KeyedTable:
        return KeyedTable.named(
            self.tables, "panel_climate", KEY, typed_schema([*KEY, *_INDEX_COLUMNS])
        )

    def merge(self, panel_df: DataFrame, raw_climate_df: DataFrame) -> DataFrame:
        """Merge panel rows and climate readings, in any arrival order, and return the upserted rows.

        The result holds the incoming rows and the existing rows of every date whose index changed.
        A date without readings has a null index. Any index already in `panel_df` is ignored.
        """
        with step(self.tables.spark, f"merge into {self.table.path}"):
            dates_df = (
                None
                if raw_climate_df.isEmpty()
                else ClimateStore(self.tables).merge(raw_climate_df)
            )
            updates_df = self._with_index(panel_df.select(KEY))
            if dates_df is not None and self.table.exists():
                updates_df = updates_df.unionByName(
                    self._revised_rows(dates_df).join(updates_df, KEY, "left_anti")
                )
            return self.table.upsert(updates_df.select(*KEY, *_INDEX_COLUMNS))

    def _revised_rows(self, dates_df: DataFrame) -> DataFrame:
        existing_df = self.table.read(KeySet.dates_of(dates_df))
        recomputed_df = self._with_index(
            existing_df.select(*KEY, struct(*_INDEX_COLUMNS).alias("before"))
        )
        return recomputed_df.filter(
            ~col("before").eqNullSafe(struct(*_INDEX_COLUMNS))
        ).drop("before")

    def _with_index(self, df: DataFrame) -> DataFrame:
        climate_df = ClimateStore(self.tables).read_with_counts()
        return join_date_dimension(df, climate_df, DATE).fillna({N_READINGS: 0})
