"""Quarantine raw rows that cleaning would silently null out or drop, so providers can fix them."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnull,
    lit,
    map_from_arrays,
    transform,
    when,
)

from shoalcast.plans.feeds import RawFeeds, parse_column, union_feed_reports
from shoalcast.schemas import CELL, DATE, INGESTED_AT, KEY, Feed
from shoalcast.session import run_concurrently
from shoalcast.sources.tables import Tables

BAD_COLUMNS = "bad_columns"


def invalid_column_flags(feed: Feed) -> dict[str, Column]:
    """Return a non-null boolean expression per raw column that is true for invalid values.

    A key is invalid if it is null or unparseable. A measurement is invalid only if unparseable.
    """
    invalid_flags = {CELL: isnull(CELL), DATE: parse_column(DATE).isNull()}
    for name in feed.measurements:
        invalid_flags[name] = col(name).isNotNull() & parse_column(name).isNull()
    return invalid_flags


def quarantine_feed(raw: DataFrame, feed: Feed, target: Tables) -> DataFrame:
    """Split a feed into its `_accepted` and `_quarantine` tables, and return the quarantined rows.

    Rows are written unchanged, except that the quarantine table adds a `bad_columns` list.
    """
    invalid_flags = invalid_column_flags(feed)
    is_invalid = reduce(or_, invalid_flags.values())
    invalid_columns = array_compact(
        array(*[when(flag, name) for name, flag in invalid_flags.items()])
    )
    accepted_df = raw.filter(~is_invalid)
    rejected_df = raw.filter(is_invalid).withColumn(BAD_COLUMNS, invalid_columns)
    _, quarantine_df = run_concurrently(
        target.spark,
        [
            partial(target.replace, f"{feed.raw_table}_accepted", accepted_df),
            partial(target.replace, f"{feed.raw_table}_quarantine", rejected_df),
        ],
    )
    return quarantine_df


def quarantine_feeds(raw_feeds: RawFeeds, target: Tables) -> DataFrame:
    """Quarantine the invalid rows of every feed, and report them with their `bad_values`."""
    jobs = [
        partial(quarantine_feed, raw_df, feed, target)
        for feed, raw_df in raw_feeds.items()
    ]
    return union_feed_reports(
        dict(zip(raw_feeds, run_concurrently(target.spark, jobs))),
        _select_rejection_reasons,
    )


def _select_rejection_reasons(rejected: DataFrame, feed: Feed) -> DataFrame:
    values_by_column = map_from_arrays(lit(feed.columns), array(*feed.columns))
    invalid_values = transform(
        BAD_COLUMNS, lambda name: coalesce(values_by_column[name], lit(""))
    )
    return rejected.select(
        *KEY, INGESTED_AT, BAD_COLUMNS, invalid_values.alias("bad_values")
    )
