"""Exactly-once ingestion of CSV files into raw tables, preserving string values verbatim."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shoalcast.schemas import Feed
from shoalcast.sources import files
from shoalcast.sources.tables import read_table

# The feed CSV format: UTF-8 with a header, and quotes doubled inside quoted fields. An empty field
# is null, while a quoted empty field is an empty string.
CSV_FORMAT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

# Fields may contain line breaks, so files are not splittable and each is read by a single task.
ROWS_PER_FILE = 2_000_000


def export_csv(
    df: DataFrame, output_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Append rows to a directory in the feed CSV format, e.g. to return them to the provider."""
    df.write.mode("append").options(**CSV_FORMAT, maxRecordsPerFile=rows_per_file).csv(
        output_dir
    )


def load_csv(
    spark: SparkSession, feed: Feed, input_dir: str, table: str, pattern: str = "*"
) -> DataFrame:
    """Append new files in `input_dir` whose names match `pattern` to a table, and return the table.

    Runs as an `availableNow` stream. A checkpoint next to the table tracks processed files, and
    the file sink commits their rows exactly once even if the load is interrupted. An invalid
    header or a malformed row fails the load with an error naming the file, and no rows from that
    micro-batch are appended; fix or remove the file and rerun.
    """
    stream_df = (
        spark.readStream.schema(feed.raw_schema)
        .options(
            **CSV_FORMAT,
            **files.NO_FILE_AGE_LIMIT_OPTIONS,
            **files.BATCH_SIZE_LIMIT_OPTIONS,
        )
        .options(
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            ignoreMissingFiles=True,
        )
        # Strings equal to this marker are read as null, so it must never appear in the input.
        .option("nullValue", uuid.uuid4().hex)
        .csv(input_dir, pathGlobFilter=pattern)
    )
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.start(
        table, "parquet", checkpointLocation=f"{table}.checkpoint"
    ).awaitTermination()
    return read_table(spark, table, feed.raw_schema)
