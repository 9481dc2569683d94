"""Read and write named tables stored as Parquet or in the Spark catalog.

A location is a Parquet path, or `catalog:` followed by the name of a table or database.
"""

from __future__ import annotations

import hashlib
import logging
import secrets
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shoalcast.schemas import TABLE_SCHEMAS
from shoalcast.session import step
from shoalcast.sources import files
from shoalcast.sources.scratch import (
    freeze,
    new_checkpoint_path,
    scratch_scope,
    get_checkpoint_dir,
)

log = logging.getLogger(__name__)

CATALOG_PREFIX = "catalog:"


def in_catalog(location: str) -> bool:
    """Return whether the location refers to a catalog table or database rather than a path."""
    return location.startswith(CATALOG_PREFIX)


def table_exists(spark: SparkSession, location: str) -> bool:
    """Return whether the catalog table or path exists."""
    if in_catalog(location):
        return spark.catalog.tableExists(location.removeprefix(CATALOG_PREFIX))
    return files.exists(spark, location)


def read_table(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table. An explicit schema sets the columns and skips Parquet schema inference."""
    if in_catalog(location):
        df = spark.table(location.removeprefix(CATALOG_PREFIX))
        return df if schema is None else df.to(schema)
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(
        location
    )


def replace_table(
    df: DataFrame, location: str, options: Mapping[str, Any] | None = None
) -> DataFrame:
    """Create or overwrite a table and return a DataFrame that reads from it.

    The new data is staged first, so the existing table stays readable while staging runs or if it
    fails. This also allows `df` to be derived from the table being overwritten.
    """
    spark, options = df.sparkSession, options or {}
    if in_catalog(location):
        with scratch_scope(spark):
            output_df = freeze(df) if table_exists(spark, location) else df
            _save(output_df.write.mode("overwrite").options(**options), location)
    else:
        with files.replacing(spark, location) as staging_path:
            df.write.options(**options).parquet(staging_path)
        spark.catalog.refreshByPath(location)
    return read_table(spark, location, df.schema.toNullable())


def append_table(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> None:
    """Append rows to a table, creating it if it does not exist."""
    # Hadoop commits all completed task output under the application attempt ID. With the default
    # ID of 0, that would include output left by an earlier append whose process was killed.
    attempt_options = {"mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)}
    _save(df.write.mode("append").options(**attempt_options), location, partition_by)


def _save(
    writer: DataFrameWriter, location: str, partition_by: Sequence[str] = ()
) -> None:
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if in_catalog(location):
        writer.saveAsTable(location.removeprefix(CATALOG_PREFIX))
    else:
        writer.parquet(location)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and it needs no Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class Tables:
    """A collection of tables in one directory (`<location>/<name>.parquet`) or catalog database.

    If `run_id` is set, `rebuild` writes a completion marker for each table, so a run restarted
    with the same ID skips the tables it has already built.
    """

    spark: SparkSession
    location: str
    run_id: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Tables:
        """Create an empty store in the cluster's shared checkpoint directory."""
        return cls(spark, new_checkpoint_path(spark, label))

    def locate(self, name: str) -> str:
        """Return the location of the named table."""
        if in_catalog(self.location):
            return f"{self.location}.{name}"
        return f"{self.location.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table, with its declared schema if it has one."""
        return read_table(self.spark, self.locate(name), TABLE_SCHEMAS.get(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a table and return a DataFrame that reads from it."""
        return replace_table(df, self.locate(name))

    def rebuild(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Overwrite a table with the result of `build`, unless this run has already done so."""
        if self.run_id and files.exists(self.spark, self._finished_marker(name)):
            log.info("%s: already finished in run %s", self.locate(name), self.run_id)
            return self.read(name)
        with step(self.spark, f"rebuild {self.locate(name)}"):
            df = self.replace(name, build())
        if self.run_id:
            files.write_text(self.spark, self._finished_marker(name), self.run_id)
        if log.isEnabledFor(logging.INFO):
            log.info("%s: %d rows", self.locate(name), df.count())
        return df

    def _finished_marker(self, name: str) -> str:
        digest = hashlib.sha256(
            f"{self.run_id}\n{self.locate(name)}".encode()
        ).hexdigest()
        return f"{get_checkpoint_dir(self.spark)}/shoalcast/finished/{name}-{digest}"
