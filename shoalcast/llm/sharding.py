"""Partition a DataFrame into size-bounded shards using extendible hashing (Fagin et al., 1979).

A row's address is the hash of its key, and a shard holds all addresses with a given prefix.
Starting from one bucket, only buckets over the byte limit are split on their next bit. When rows
are added, shards that stay within the limit therefore keep their name and their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    overlay,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    substring_index,
    xxhash64,
)

from shoalcast.llm.frames import skew_safe_lookup, pack_columns, unpack_columns
from shoalcast.sources.scratch import freeze, scratch_scope

MAX_BYTES = 64 << 20
ADDRESS_BITS = 62

# Extra bits of directory depth beyond what evenly filled shards would need.
SPARE_BITS = 1

_BUCKET_STATS = ("n_bytes", "n_rows", "lowest", "highest")


def assign_shards(
    docs_df: DataFrame,
    max_bytes: int = MAX_BYTES,
    key: str = "doc_id",
    n_bytes: Column | None = None,
) -> DataFrame:
    """Add `n_bytes`, `shard` and `shard_bytes` (the shard's total size) to every row.

    A shard is named `s` followed by its prefix in binary. `n_bytes` defaults to the UTF-8 length of
    `text`; null counts as 0. No shard exceeds `max_bytes`, except that a single row over the limit
    gets its own shard. Rows with equal keys, including null, share a shard unless their combined
    size exceeds the limit. They are then split on per-row salt bits, which follow a `-` in the name.

    Empty input produces empty output. Existing columns with the same names as the output columns
    are overwritten. Rows are shuffled only if the directory is too large to broadcast.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    n_bytes = octet_length("text") if n_bytes is None else n_bytes
    packed_df = pack_columns(
        docs_df,
        address=_hash_address(key),
        n_bytes=greatest(n_bytes.cast("long"), lit(0)),
    )
    bucketed_df, directory_df = _assign_buckets(packed_df, max_bytes)

    def needs_salting(bucket: Column) -> Column:
        return (bucket["n_bytes"] > max_bytes) & (bucket["n_rows"] > 1)

    bucket = col("bucket")
    shard_name = _shard_name(bucket.prefix, bucket.depth)
    sharded_df = bucketed_df.filter(~needs_salting(bucket)).withColumn(
        "shard", shard_name
    )
    if not directory_df.filter(exists("buckets", needs_salting)).isEmpty():
        salt_bits = ADDRESS_BITS - bucket.depth
        salt = _address_prefix(_hash_address(monotonically_increasing_id()), salt_bits)
        salted_cols = {
            "address": _shift_left(bucket.prefix, salt_bits) + salt,
            "key_bits": bucket.depth,
        }
        salted_df = freeze(
            bucketed_df.filter(needs_salting(bucket))
            .withColumns(salted_cols)
            .drop("bucket")
        )
        salted_name = overlay(shard_name, lit("-"), col("key_bits") + 2, 0)
        resharded_df = _assign_buckets(salted_df, max_bytes)[0].withColumn(
            "shard", salted_name
        )
        sharded_df = sharded_df.unionByName(resharded_df.drop("key_bits"))
    return unpack_columns(
        sharded_df,
        n_bytes=col("n_bytes"),
        shard=col("shard"),
        shard_bytes=bucket.n_bytes,
    )


def write_shards(
    docs_df: DataFrame,
    path: str,
    max_bytes: int = MAX_BYTES,
    key: str = "doc_id",
    n_bytes: Column | None = None,
) -> DataFrame:
    """Write the output of `assign_shards` as one Parquet file per shard, and read it back.

    Files are written to `path/shard=<name>/*.parquet`. Fails if `path` already exists.
    """
    spark = docs_df.sparkSession
    with scratch_scope(spark):
        sharded_df = assign_shards(docs_df, max_bytes, key, n_bytes)
        sharded_df.repartition("shard").write.partitionBy("shard").parquet(path)
    return spark.read.schema(sharded_df.schema).parquet(path)


def read_rows_by_key(
    spark: SparkSession, path: str, value: object, key: str = "doc_id"
) -> DataFrame:
    """Read the rows at `path` whose `key` equals `value`, pruning shards that cannot contain it."""
    shards_df = spark.read.parquet(path)
    key_value = lit(value).cast(shards_df.schema[key].dataType)
    full_name = _shard_name(_hash_address(key_value), lit(ADDRESS_BITS))
    partition_filter = full_name.startswith(substring_index("shard", "-", 1))
    return shards_df.filter(partition_filter & col(key).eqNullSafe(key_value))


def _assign_buckets(df: DataFrame, max_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Return `df` with a `bucket` column, and the directory used to look it up.

    The directory has one `slot` per prefix at the global depth. A shallower bucket is listed in
    every slot it covers. The few deeper buckets share a slot's list to avoid doubling the directory.
    """
    address = col("address")
    row_stats_df = df.select("n_bytes", lit(1), address, address).toDF(*_BUCKET_STATS)
    address_stats_df = freeze(
        _total(row_stats_df, col("lowest").alias("address")).drop("address")
    )
    n_bytes, n_addresses = address_stats_df.agg(F.sum("n_bytes"), count("*")).first()
    depth = min((n_bytes or 0) // max_bytes, n_addresses).bit_length() + SPARE_BITS

    buckets_df = _split_buckets(address_stats_df, depth, max_bytes)
    min_address = _shift_left(col("prefix"), ADDRESS_BITS - col("depth"))
    max_address = _shift_left(col("prefix") + 1, ADDRESS_BITS - col("depth")) - 1
    slot = explode(
        sequence(
            _address_prefix(min_address, depth), _address_prefix(max_address, depth)
        )
    ).alias("slot")
    entries_df = buckets_df.select(
        slot, struct("depth", "prefix", "n_bytes", "n_rows").alias("bucket")
    )
    directory_df = freeze(
        entries_df.groupBy("slot").agg(collect_list("bucket").alias("buckets"))
    )

    n_rows = aggregate("buckets.n_rows", lit(0).cast("long"), lambda acc, n: acc + n)
    keyed_df = df.withColumn("slot", _address_prefix(address, depth))
    joined_df = skew_safe_lookup(
        keyed_df,
        directory_df,
        ["slot"],
        demand=n_rows,
        spread=col("row").cast("string"),
    )
    bucket = get(
        F.filter("buckets", lambda b: _address_prefix(address, b.depth) == b.prefix), 0
    )
    return joined_df.select(*df.columns, bucket.alias("bucket")), directory_df


def _split_buckets(
    address_stats_df: DataFrame, global_depth: int, max_bytes: int
) -> DataFrame:
    """Find the leaf buckets (those whose parent splits but which do not) at all depths at once.

    Sizes are rolled up from whole slots, and from individual addresses only within oversized slots.
    """
    slot = _address_prefix(col("lowest"), global_depth).alias("slot")
    slot_stats_df = _total(address_stats_df, slot)
    is_oversized = col("n_bytes") > max_bytes
    coarse_df = slot_stats_df.filter(~is_oversized).withColumn(
        "known_bits", lit(global_depth)
    )
    fine_df = address_stats_df.select(slot, "*").join(
        slot_stats_df.filter(is_oversized), "slot", "left_semi"
    )
    stats_df = coarse_df.unionByName(
        fine_df.withColumn("known_bits", lit(ADDRESS_BITS))
    )

    depth = explode(sequence(lit(0), "known_bits")).alias("depth")
    prefix = _address_prefix(col("lowest"), col("depth")).alias("prefix")
    buckets_df = _total(stats_df.select("*", depth), col("depth"), prefix)

    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_needs_split = (F.sum("n_bytes").over(sibling_window) > max_bytes) & (
        F.min("lowest").over(sibling_window) < F.max("highest").over(sibling_window)
    )
    needs_split = is_oversized & (col("lowest") < col("highest"))
    is_leaf = ~needs_split & (parent_needs_split | (col("depth") == 0))
    return buckets_df.withColumn("final", is_leaf).filter("final")


def _total(stats_df: DataFrame, *keys: Column) -> DataFrame:
    aggregations = zip((F.sum, F.sum, F.min, F.max), _BUCKET_STATS)
    return stats_df.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for agg_fn, name in aggregations)
    )


def _hash_address(key: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(key), 64 - ADDRESS_BITS)


def _address_prefix(address: Column, depth: Column | int) -> Column:
    return call_function("shiftright", address, lit(ADDRESS_BITS) - depth)


def _shift_left(value: Column, bits: Column) -> Column:
    return call_function("shiftleft", value.cast("long"), bits)


def _shard_name(prefix: Column, depth: Column) -> Column:
    return concat(
        lit("s"), substring(F.bin(_shift_left(lit(1), depth) + prefix), 2, 64)
    )
