"""Read, parse and deduplicate the raw feeds."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnull, lit

from shoalcast.functions.parsing import parse_date, safe_cast
from shoalcast.operators.dedup import dedup_latest
from shoalcast.schemas import CELL, DATE, INGESTED_AT, KEY, Feed, column_type
from shoalcast.sources.tables import Tables

type RawFeeds = Mapping[Feed, DataFrame]

FEED = "feed"
DATE_TEXT = "fecha_text"
RAW_KEY = [CELL, DATE_TEXT]


def read_feeds(source: Tables, feeds: Iterable[Feed]) -> RawFeeds:
    """Read the raw table of each given feed."""
    return {feed: source.read(feed.raw_table) for feed in feeds}


def union_feed_reports(
    raw_feeds: RawFeeds, build_report: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    """Union the per-feed reports, prepending a `feed` column with the raw table name."""
    reports = [
        build_report(raw_df, feed).select(lit(feed.raw_table).alias(FEED), "*")
        for feed, raw_df in raw_feeds.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def filter_as_of(raw_df: DataFrame, feed: Feed, as_of: datetime | None) -> DataFrame:
    """Keep rows ingested at or before `as_of`. Rows without an ingestion time are always kept."""
    if as_of is None or not feed.per_cell:
        return raw_df
    return raw_df.filter(isnull(INGESTED_AT) | (col(INGESTED_AT) <= as_of))


def parse_column(name: str) -> Column:
    """Parse a raw date or measurement column, returning null for unparseable values."""
    return parse_date(name) if name == DATE else safe_cast(name, column_type(name))


def with_parsed_date(raw_df: DataFrame) -> DataFrame:
    """Parse the date column, keeping all rows."""
    # Without the explode, every filter or join on the date would parse it again.
    return raw_df.withColumn(DATE, explode(array(parse_date(DATE))))


def parse_feed(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's date and measurement columns, keeping all rows."""
    parsed_measurements = {name: parse_column(name) for name in feed.measurements}
    return with_parsed_date(raw_df).withColumns(parsed_measurements)


def deduplicate_by_date_text(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest parsed row per cell and raw date string, which is kept as `fecha_text`.

    The same date in two formats produces two rows. Ties on ingestion time are broken by the
    smallest measurements, so the result does not depend on input order.
    """
    parsed_df = parse_feed(raw_df.withColumn(DATE_TEXT, col(DATE)), feed)
    return dedup_latest(parsed_df, RAW_KEY, INGESTED_AT, feed.measurements)


def deduplicate_by_parsed_date(
    raw_df: DataFrame, feed: Feed, keep_undated: bool = False
) -> DataFrame:
    """Return the latest parsed row per cell and parsed date, dropping rows with a null cell.

    With `keep_undated`, a cell's rows with a null or unparseable date form one additional group.
    """
    parsed_df = parse_feed(raw_df.filter(col(CELL).isNotNull()), feed)
    if not keep_undated:
        parsed_df = parsed_df.filter(col(DATE).isNotNull())
    return dedup_latest(parsed_df, KEY, INGESTED_AT, feed.measurements)
