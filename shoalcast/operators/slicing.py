"""Range partitioning of an ordered table into slices: consecutive key ranges sized for one task.

A window partitioned by group sends each group to one task, and an unpartitioned window sends the
whole table to one task. Slices bound the rows per task regardless of skew. Boundaries fall between
groups, except that oversized groups are split across multiple slices.

Boundaries are estimated from a sample of the keys and only affect load balancing: every row belongs
to exactly one slice, and results are the same for any boundaries. They are literals in the plan, so
a retried task assigns each row to the same slice. `repartitionByRange` does not guarantee
consistent assignment across two branches of a plan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, expr, get, lit, to_json, when
from pyspark.sql.types import StructType

from shoalcast.functions.expressions import EXACT_JSON, array_lit, quoted

SLICE = "_slice"

MAX_ROWS_SETTING = "spark.shoalcast.maxRowsPerSlice"
MAX_ROWS_PER_SLICE = 4_000_000
# Sorts buffer entire rows, so wider tables get fewer rows per slice.
MAX_VALUES_PER_SLICE = 16_000_000
MIN_ROWS_PER_SLICE = 1_000
MAX_BROADCAST_SLICES = 65_536
SAMPLED_KEYS_PER_SLICE = 64


def binary_search_strides(size: int) -> list[int]:
    """Return the strides of a binary search over `size` sorted items, largest first."""
    return [1 << bit for bit in reversed(range(size.bit_length()))]


@dataclass(frozen=True)
class SliceBoundaries:
    """The slice boundaries of a table ordered by `group`, then `order`.

    `cuts` holds each boundary as a JSON-encoded key. A boundary without an order component precedes
    its group; one with it splits the group, whose hash is then listed in `split_groups`.
    """

    group: Sequence[str]
    order: Sequence[str]
    key_type: StructType
    cuts: Sequence[str]
    split_groups: Sequence[int]

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> SliceBoundaries:
        """Estimate boundaries for a DataFrame with unique keys. Triggers a count and a key scan."""
        n_rows = df.count()
        n_slices = _slice_count(df.sparkSession, n_rows, len(df.columns))
        estimates = (
            _estimate_boundaries(df, group_cols, order_cols, n_slices, n_rows)
            if n_slices > 1
            else []
        )
        key_type = (
            df.selectExpr(_key(group_cols, order_cols)).schema[0].dataType.toNullable()
        )
        boundaries = list(dict.fromkeys(row.cut for row in estimates))
        split_groups = sorted({row.split_group for row in estimates} - {None})
        return cls(group_cols, order_cols, key_type, boundaries, split_groups)

    @property
    def count(self) -> int:
        return len(self.cuts) + 1

    @property
    def are_few(self) -> bool:
        return self.count <= MAX_BROADCAST_SLICES

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID, using a binary search that stays in generated code.

        Do not filter on the slice ID: the optimizer would inline each step into the next, making
        the expression grow exponentially with the number of steps.
        """
        key, position = col("_key"), col(SLICE)
        left = expr(f"{SLICE} * 2")
        right = expr(f"{SLICE} * 2 + 1")
        row_key = expr(_key(self.group, self.order)).cast(self.key_type)
        df = df.withColumns({"_key": row_key, SLICE: lit(0)})
        for stride in binary_search_strides(len(self.cuts)):
            pivots = array_lit(self.cuts[stride - 1 :: 2 * stride], self.key_type)
            df = df.withColumn(
                SLICE, when(key >= get(pivots, position), right).otherwise(left)
            )
        return df.drop("_key")

    def for_join(self, summary_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a table of at most two rows per slice, if there are few slices."""
        return broadcast(summary_df) if self.are_few else summary_df

    def in_split_group(self) -> Column:
        """Match the rows of split groups. False positives from hash collisions are harmless."""
        hashes = ", ".join(f"{group_hash}L" for group_hash in self.split_groups)
        return expr(f"xxhash64({_column_list_sql(self.group)}) IN ({hashes})")


def _column_list_sql(columns: Sequence[str]) -> str:
    return ", ".join(map(quoted, columns))


def _key(group_cols: Sequence[str], order_cols: Sequence[str]) -> str:
    return f"named_struct('group', struct({_column_list_sql(group_cols)}), 'order', struct({_column_list_sql(order_cols)}))"


def _slice_count(spark: SparkSession, n_rows: int, n_cols: int) -> int:
    n_cores = spark.sparkContext.defaultParallelism
    if max_rows := spark.conf.get(MAX_ROWS_SETTING, None):
        n_slices = math.ceil(n_rows / int(max_rows))
    else:
        n_slices = math.ceil(
            max(n_rows / MAX_ROWS_PER_SLICE, n_rows * n_cols / MAX_VALUES_PER_SLICE)
        )
        if n_slices > n_cores:
            # Round up, since a partial final wave of tasks takes as long as a full one.
            n_slices = n_cores * math.ceil(n_slices / n_cores)
    return max(n_slices, min(n_cores, math.ceil(n_rows / MIN_ROWS_PER_SLICE)))


def _estimate_boundaries(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    n_slices: int,
    n_rows: int,
) -> list[Row]:
    """Return up to `n_slices - 1` ascending boundaries (`cut`), with any `split_group` hash."""
    fraction = min(1.0, n_slices * SAMPLED_KEYS_PER_SLICE / n_rows)
    is_sampled = f"abs(xxhash64({_column_list_sql([*group_cols, *order_cols])}) / pow(2, 63)) <= {fraction!r}D"
    is_large_group = f"count(*) OVER (PARTITION BY key.group) > {fraction * n_rows / n_slices / 2!r}D"
    # A single task sorts the sample, which by default has one key per 62,500 rows.
    sample_df = (
        df.filter(is_sampled)
        .selectExpr(f"{_key(group_cols, order_cols)} AS key")
        .repartition(1)
    )
    tiles_df = sample_df.selectExpr(
        f"ntile({n_slices}) OVER (ORDER BY key) AS tile",
        f"named_struct('group', key.group, 'order', if({is_large_group}, key.order, NULL)) AS cut",
    )
    boundaries_df = (
        tiles_df.filter("tile > 1").groupBy("tile").agg(expr("min(cut) AS cut"))
    )
    split_group = expr(
        "if(cut.order IS NULL, NULL, xxhash64(cut.group)) AS split_group"
    )
    boundary_json = to_json("cut", EXACT_JSON).alias("cut")
    return sorted(boundaries_df.select("tile", boundary_json, split_group).collect())
