"""Exact top-k inner-product search over a bit-sliced index.

The index is a table of blocks of rows. Blocks and queries are each dealt into lanes of bounded
size, and a task searches one lane of blocks for one lane of queries. It passes on k rows per query,
so neither side is broadcast and no score of a losing pair leaves its task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    isnan,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from shoalcast.llm import bit_slices
from shoalcast.llm.frames import limit_arrow_batch_size
from shoalcast.sources.scratch import freeze

SCALE = 1024
BLOCK_ROWS = 4096
QUERIES_PER_PASS = 128

# What one task holds of either side.
LANE_BYTES = 16 << 20
LANE_QUERIES = 4096

_BLOCK = "ids array<long>, digits int, attributes int, slices binary"
_FOUND = ("query_row", "query_id", "vec_id", "score")


def quantise(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    scale: int = SCALE,
) -> DataFrame:
    """`vec_id` and `components`, which are floor(scale * x) for each x taken as a double.

    Rows are left out whose id or vector is null, or which hold a null, NaN or infinite component.
    """
    unusable = exists(vector, lambda x: x.isNull() | isnan(x) | (F.abs(x) == math.inf))
    return vectors.filter(col(vec_id).isNotNull() & ~unusable).select(
        col(vec_id).cast("long").alias("vec_id"),
        transform(vector, lambda x: floor(x.cast("double") * scale)).alias(
            "components"
        ),
    )


def build_index(quantised: DataFrame) -> DataFrame:
    """Slice every row of a result of `quantise`, in blocks sorted by id. No shuffle.

    The result is an ordinary table, which can be stored and searched many times.
    """

    def slice_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK_ROWS):
                rows = batch.slice(first, BLOCK_ROWS).sort_by("vec_id")
                values = _to_matrix(rows["components"]).T
                digits = bit_slices.digits_needed(np.abs(values).max(initial=0))
                block = {
                    "ids": [rows["vec_id"].to_numpy()],
                    "digits": np.int32([digits]),
                    "attributes": np.int32([len(values)]),
                    "slices": [bit_slices.to_bit_slices(values, digits).tobytes()],
                }
                yield pa.record_batch(block)

    limit_arrow_batch_size(quantised.sparkSession)
    return quantised.select("vec_id", "components").mapInArrow(slice_blocks, _BLOCK)


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, skip_own: bool = True
) -> DataFrame:
    """`query_id`, `rank`, `vec_id` and `score` of each query's k highest integer inner products.

    `queries` is a result of `quantise`. Ties go to the smaller `vec_id`, and a query with fewer
    than k candidates gets them all. With `skip_own`, rows with the query's id are no candidates.
    Vectors of different lengths are filled up with zeros. Repeated rows are separate candidates,
    and repeated queries are each answered. Other columns are ignored. If either table is empty, so
    is the result. A component or a winning score beyond 64 bits fails the job.
    """
    number = monotonically_increasing_id()
    index = freeze(index.withColumn("block", number))
    queries = freeze(queries.select("vec_id", "components", number.alias("query_row")))
    block_bytes = length("slices") + 8 * size("ids")
    n_blocks, n_bytes = index.agg(count("*"), F.sum(block_bytes)).first()
    query_lanes = max(math.ceil(queries.count() / LANE_QUERIES), 1)
    idle_cores = index.sparkSession.sparkContext.defaultParallelism // query_lanes
    index_lanes = max(
        math.ceil((n_bytes or 0) / LANE_BYTES), min(idle_cores, n_blocks), 1
    )

    def search_tile(blocks: pa.Table, asked: pa.Table) -> pa.Table:
        best = np.empty((0, len(_FOUND)), np.int64)
        passes = list(filter(len, asked.combine_chunks().to_batches(QUERIES_PER_PASS)))
        for block in filter(len, blocks.to_batches(max_chunksize=1)):
            found = [_search_block(block, some, k, skip_own) for some in passes]
            best = _keep_top_k(np.concatenate([best, *found]), k)
        return pa.table(list(best.T), names=_FOUND)

    def deal(side: DataFrame, key: str, own: str, n_own: int, other: str, n_other: int):
        side = side.withColumn(own, pmod(xxhash64(key), lit(n_own)).cast("int"))
        side = side.withColumn(other, explode(sequence(lit(0), lit(n_other - 1))))
        tile = ["index_lane", "query_lane"]
        return side.repartition(n_own * n_other, *tile).groupBy(*tile)

    blocks = deal(index, "block", "index_lane", index_lanes, "query_lane", query_lanes)
    asked = deal(
        queries, "query_row", "query_lane", query_lanes, "index_lane", index_lanes
    )
    found = blocks.cogroup(asked).applyInArrow(
        search_tile, ", ".join(f"{n} long" for n in _FOUND)
    )
    rank = row_number().over(
        Window.partitionBy("query_row").orderBy(desc("score"), "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_block(
    block: pa.RecordBatch, queries: pa.RecordBatch, k: int, skip_own: bool
) -> np.ndarray:
    ids = block["ids"].flatten().to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    shape = (
        block["digits"][0].as_py(),
        block["attributes"][0].as_py(),
        math.ceil(len(ids) / 64),
    )
    slices = np.frombuffer(block["slices"][0].as_py(), np.uint64).reshape(shape)
    weights = _to_matrix(queries["components"])[:, : shape[1]]
    scores = bit_slices.weighted_sums(slices[:, : weights.shape[1]], weights)
    query, row = bit_slices.top_k_positions(
        scores, (query_ids[:, None] != ids) | (not skip_own), k
    )
    score = bit_slices.read_values(scores, query, row)
    query_rows = queries["query_row"].to_numpy()
    return np.column_stack([query_rows[query], query_ids[query], ids[row], score])


def _keep_top_k(found: np.ndarray, k: int) -> np.ndarray:
    query_row, _, vec_id, score = found.T
    order = np.lexsort([vec_id, ~score, query_row])
    rank = np.arange(len(order)) - np.searchsorted(query_row[order], query_row[order])
    return found[order[rank < k]]


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    # Flooring a double that is too large for 64 bits gives the nearest limit.
    if np.isin(components, [-(1 << 63), (1 << 63) - 1]).any():
        raise OverflowError(
            "a quantised component needs more than 64 bits; lower the scale"
        )
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix
