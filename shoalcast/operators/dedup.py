"""Deduplication and top-N selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnull,
    lit,
    struct,
    unix_micros,
    xxhash64,
)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark applies a limit on `row_number` in every map task before the shuffle, so each task
    shuffles at most `n` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key in the given order. Null is treated as a regular key value."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def ascending_order(columns: Sequence[str]) -> list[Column]:
    """Return an ascending sort expression per column: numbers first, then NaN, then null."""
    return [asc_nulls_last(name) for name in columns]


def latest_first_order(version_col: str, tiebreakers: Sequence[str]) -> list[Column]:
    """Return sort expressions for `version_col` descending, `tiebreakers` ascending, nulls last."""
    return [desc_nulls_last(version_col), *ascending_order(tiebreakers)]


def ascending_sort_key(columns: Sequence[str]) -> Column:
    """Express `ascending_order` as one key to minimise, since aggregates take no sort order.

    The key is a struct that holds the columns under their original names.
    """
    return struct(*_nulls_last_fields(columns))


def latest_first_sort_key(timestamp_col: str, tiebreakers: Sequence[str]) -> Column:
    """Express `latest_first_order` as one struct to minimise, preserving the column names."""
    age = coalesce(-unix_micros(timestamp_col), lit(2**63 - 1))
    return struct(age.alias("_age"), *_nulls_last_fields(tiebreakers), timestamp_col)


def _nulls_last_fields(columns: Sequence[str]) -> list[Column | str]:
    return [
        field for name in columns for field in (isnull(name).alias(f"_no_{name}"), name)
    ]


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the latest row."""
    return keep_first(df, keys, latest_first_order(version_col, tiebreakers))


def dedup_any(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key. Unlike `dropDuplicates`, this is deterministic across task retries."""
    non_key_cols = [name for name in df.columns if name not in keys]
    return keep_first(df, keys, ascending_order(non_key_cols or keys))


def fingerprint(df: DataFrame) -> str:
    """Compute an order-independent checksum of the rows, including duplicates."""
    # The hash skips nulls, so without the null flags (1, null) would collide with (null, 1).
    row_hash = xxhash64("*", *map(isnull, df.columns)).cast("decimal(38, 0)")
    n_rows, hash_sum = df.agg(count("*"), F.sum(row_hash)).first()
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016x}"
