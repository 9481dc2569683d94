"""Helpers for building small test DataFrames."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from shoalcast.schemas import PANEL_COLUMNS, Feed, typed_schema
from shoalcast.sources.tables import create_small_dataframe

NAN = float("nan")
INF = float("inf")


def frame(spark: SparkSession, schema: str | StructType, rows) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return create_small_dataframe(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def week_start(week: int) -> date:
    return date(2021, 1, 4) + timedelta(weeks=week - 1)


def load_timestamp(load_order: int | None) -> datetime | None:
    base_timestamp = datetime(2021, 6, 1, tzinfo=UTC)
    return (
        None
        if load_order is None
        else base_timestamp + timedelta(microseconds=load_order)
    )


def create_raw_feed(spark: SparkSession, feed: Feed, rows) -> DataFrame:
    """Create a raw feed from (cell, date string, load order, *leading raw measurements) tuples."""
    records = [
        {
            **dict(zip(feed.columns, [cell, day, *values])),
            "_ingested_at": load_timestamp(load_order),
        }
        for cell, day, load_order, *values in rows
    ]
    return create_small_dataframe(spark, records, feed.raw_schema)


def panel(spark: SparkSession, columns: list[str], rows) -> DataFrame:
    """Create a panel DataFrame from (cell, week number, *values for `columns`) tuples."""
    records = [
        {
            "cell_id": cell,
            "fecha": week_start(week),
            "anio": 2021,
            "mes": week_start(week).month,
        }
        | {"semana_anio": week, **dict(zip(columns, values))}
        for cell, week, *values in rows
    ]
    return create_small_dataframe(spark, records, typed_schema(PANEL_COLUMNS))


def split_into_batches(df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split rows into batches by hash, ignoring date and ingestion order."""
    bucket = pmod(xxhash64(*df.columns), lit(n_batches))
    return [df.filter(bucket == batch_id) for batch_id in range(n_batches)]
