"""Sorted, row-indexed snapshot exports for tools that expect dates as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoalcast.functions.parsing import parse_date_strict
from shoalcast.operators.series import Series
from shoalcast.operators.series_functions import RunningSum
from shoalcast.sources.tables import read_table, replace_table

ROW_INDEX = "row_index"


def write_snapshot(
    df: DataFrame, entity_col: str, date_col: str, location: str
) -> None:
    """Overwrite a snapshot with `df`, adding a zero-based row index ordered by entity and date.

    File names and the rows within each file follow the same order.
    """
    series = Series.of(df, [entity_col], [date_col]).ungrouped()
    indexed = series.with_columns({ROW_INDEX: RunningSum(lit(1))}).sorted_rows()
    snapshot = indexed.select((col(ROW_INDEX) - 1).alias(ROW_INDEX), *df.columns)
    replace_table(snapshot.withColumn(date_col, col(date_col).cast("string")), location)


def read_snapshot(spark: SparkSession, location: str, date_col: str) -> DataFrame:
    """Read a snapshot and parse its date column; an invalid date string fails the read."""
    return read_table(spark, location).withColumn(date_col, parse_date_strict(date_col))
