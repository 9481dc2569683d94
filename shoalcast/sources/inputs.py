"""Readers for job input tables that validate required columns.

Parquet reads a missing column as all nulls. Gap filling would turn those into zeros, and the job
would silently publish a model or predictions based on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoalcast.schemas import GOLD_FEATURES, KEY, TO_SCORE, Feed, typed_schema
from shoalcast.sources.keyed import KeyedTable, live_revisions
from shoalcast.sources.tables import in_catalog, read_table


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def read_raw_feed(spark: SparkSession, location: str, feed: Feed) -> DataFrame:
    """Read a feed's raw table with its declared schema."""
    _validate_stored_columns(spark, location, required=feed.raw_schema.names)
    return read_table(spark, location, feed.raw_schema)


def read_cell_rows(
    spark: SparkSession, location: str, columns: Sequence[str]
) -> DataFrame:
    """Read columns from a table keyed by cell and date, written by either full refresh or merge.

    `to_score` and the two gold features are optional, as they can be derived.
    """
    optional = [*GOLD_FEATURES, TO_SCORE]
    stored_cols = _validate_stored_columns(
        spark, location, [name for name in columns if name not in optional]
    )
    schema = typed_schema(name for name in columns if name in stored_cols)
    if not in_catalog(location) and live_revisions(spark, location):
        return KeyedTable(spark, location, schema, KEY).read()
    return read_table(spark, location, schema)


def _validate_stored_columns(
    spark: SparkSession, location: str, required: Sequence[str]
) -> set[str]:
    stored_cols = {name.lower() for name in read_table(spark, location).columns}
    if missing_cols := [name for name in required if name not in stored_cols]:
        raise MissingColumnsError(
            f"{location} lacks the columns {', '.join(missing_cols)}"
        )
    return stored_cols
