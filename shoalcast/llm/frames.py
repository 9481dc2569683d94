"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

# Intermediate arrays are roughly 30x the size of the text, so tasks process each batch in slices.
SLICE_BYTES = 1 << 20

MAX_BROADCAST_ROWS = 500_000

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each action in the block as soon as it completes.

    Otherwise they accumulate until the next garbage collection, even once results are materialized.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, about `SLICE_BYTES` each. Nulls become empty strings."""
    texts = texts.fill_null("")
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end]
        release_memory()


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Reused Python workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to size-bounded slices of a text column."""
    limit_arrow_batch_size(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(part) for part in iter_text_slices(texts)])

    apply.__name__ = func.__name__
    return arrow_udf(apply, return_type)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length arrays, one per field."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column with the same name."""
    temp_col = "_" * (1 + max(map(len, df.columns), default=0))
    with_struct_df = df.withColumn(temp_col, struct)
    names = with_struct_df.schema[temp_col].dataType.names
    return with_struct_df.withColumns(
        {name: with_struct_df[temp_col][name] for name in names}
    ).drop(temp_col)


def pack_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack the input columns into the struct `row` so `working_cols` can be added without collisions."""
    return df.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in working_cols.items())
    )


def unpack_columns(packed_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the packed columns and append `result_cols`, replacing columns with the same names."""
    input_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return packed_df.select(
        *(col("row")[name].alias(name) for name in input_cols),
        *(column.alias(name) for name, column in result_cols.items()),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized, narrow DataFrame if its row count is small enough.

    Otherwise the join shuffles. Both sides are then plain exchanges, which is the plan shape that
    adaptive query execution needs to split a skewed partition.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def skew_safe_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    demand: Column,
    spread: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a materialized lookup table with one narrow row per key, handling key skew.

    A small lookup table is broadcast. Otherwise `demand`, an expression over `lookup_df`, gives the
    row count per key, and keys that exceed the average partition size are salted by hashing
    `spread` from `rows`. Only these hot keys are broadcast, and there are fewer of them than partitions.
    """
    n_keys, n_rows = lookup_df.agg(count("*"), F.sum(demand)).first()
    if n_keys <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), join_keys, how)
    n_salts = ceil(demand / math.ceil(n_rows / _shuffle_partition_count(rows)))
    hot_keys_df = lookup_df.filter(n_salts > 1).select(
        *join_keys, n_salts.alias("n_salts")
    )
    salt = when(col("n_salts") > 1, pmod(xxhash64(spread), "n_salts")).otherwise(0)
    salted_df = rows.join(broadcast(hot_keys_df), join_keys, "left").withColumn(
        "salt", salt
    )
    replicated_df = lookup_df.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop(
        "salt", "n_salts"
    )


def with_group_minimum(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add each group's minimum value to its rows, salting to avoid shuffling a group into one task."""
    salted_df = rows.withColumn(
        "salt", pmod(xxhash64(value), lit(_shuffle_partition_count(rows)))
    )
    min_df = salted_df.groupBy(key, "salt").agg(F.min(value).alias(name))
    min_df = min_df.withColumn(name, F.min(name).over(Window.partitionBy(key)))
    return salted_df.join(min_df, [key, "salt"]).drop("salt")


def _shuffle_partition_count(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
