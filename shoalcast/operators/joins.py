"""Join helpers for feeds, and change detection against a table's previous state."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

STATUS = "status"
CHANGED_COLUMNS = "changed_columns"

# A cell has at most one row per calendar day, so 16 buckets keep tasks small for the largest cell.
SALT_BUCKETS = 16


def join_feeds(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner-join DataFrames on `keys`, dropping keys that are null or missing from any input."""
    return reduce(lambda acc, df: acc.join(df, list(keys)), dfs)


def join_date_dimension(
    df: DataFrame, dimension_df: DataFrame, date_col: str
) -> DataFrame:
    """Left-join a dimension table with one row per date; unmatched dates get nulls.

    The dimension has at most 366 rows per year. Broadcasting it avoids shuffling all rows for a
    date into a single task.
    """
    return df.join(broadcast(dimension_df), date_col, "left")


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: Literal["inner", "left", "left_semi"] = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per key, salting to spread skewed keys across tasks.

    Rows are salted with a hash of their `spread_by` columns, and each lookup row is replicated once
    per salt bucket. Spark still broadcasts the replicated table if it is small enough.
    """
    salted_df = df.withColumn("_salt", pmod(F.hash(*spread_by), lit(SALT_BUCKETS)))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {name: f"_other_{name}" for name in keys}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def detect_changes(
    current_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the rows of `current_df` that are new or differ from `stored_df` in `compare_cols`.

    Adds `status` (inserted or updated) and `changed_columns`, which is empty for inserted rows.
    Comparisons are null-safe, and NaN equals NaN.
    """
    before = col("_before")
    joined_df = current_df.join(
        stored_df.select(*keys, struct(*compare_cols).alias("_before")),
        list(keys),
        "left",
    )
    differences = [
        when(before.isNotNull() & ~before[name].eqNullSafe(col(name)), name)
        for name in compare_cols
    ]
    return joined_df.filter(~before.eqNullSafe(struct(*compare_cols))).select(
        *current_df.columns,
        when(before.isNull(), "inserted").otherwise("updated").alias(STATUS),
        array_compact(array(*differences)).alias(CHANGED_COLUMNS),
    )
