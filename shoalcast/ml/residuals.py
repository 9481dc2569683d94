"""Distributed training state for gradient boosting: binned rows and their current residuals.

Each tree level takes one pass, in which every partition aggregates its rows into histograms. Once
a level is so wide that the histograms below it would be larger than the rows in its small nodes,
those rows are shuffled instead and each subtree is completed in a single task. In both cases, each
split is optimal over all rows in its node.

Only the residuals change between trees. If the shared directory is mounted, bins and row hashes
are spilled there, so passes, updates and checkpoints transfer a quarter of the bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby, starmap
from threading import Lock
from weakref import WeakValueDictionary

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Row

from shoalcast.ml.examples import Examples, extract_validated_arrays
from shoalcast.ml.parking import load_spilled_array, spill_array
from shoalcast.ml.trees import Block, TreeParams, grow_tree, level_of, new_tree
from shoalcast.ml.workers import Steps, promptly
from shoalcast.sources import files
from shoalcast.sources.scratch import enable_checkpoints, new_checkpoint_path

# A level is wide above this many histogram cells; a node is small up to this many rows.
MAX_HISTOGRAM_CELLS = 100_000
MAX_SUBTREE_ROWS = 1_000_000

# Above this many partitions, partial sums are first reduced on the executors. Partial sums for a
# wide level count proportionally more towards the limit.
MAX_DIRECT_SUMS = 32

# A histogram cell stores a count and a sum; a row stores a residual and a hash besides its bins.
_CELL_BYTES, _ROW_BYTES = 16, 12

BATCHES_PER_BLOCK = 24
UPDATES_PER_CHECKPOINT = 20

# Blocks are already bytes when cached. Serialising them again would add decompression to each pass.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


class Residuals:
    """Cached example blocks with their residuals after `trees`. Call `close` to release them."""

    def __init__(
        self, examples: Examples, rules: TreeParams, borders: Sequence[np.ndarray]
    ):
        self.examples = examples
        self.rules = rules
        self.borders = borders
        self.trees: list[np.ndarray] = []
        self._errors: list[float] = []
        self._updates = 0
        self._stale: list[RDD] = []
        self._checkpoint: str | None = None
        spark = examples.rows.sparkSession
        enable_checkpoints(spark)
        self._folder = new_checkpoint_path(spark, "bins")
        self._binning = _BinnedExamples.shared(examples, rules.bins, borders)
        self._blocks = self._binning.blocks(files.mounted_path(spark, self._folder))
        self._blocks.persist(_STORAGE_LEVEL)
        self._steps = Steps(
            self._blocks.context,
            histograms=partial(_sum_histograms, rules),
            squares=_sum_squared_errors,
            update=partial(_update_residuals, rules),
        )

    def boost(self, n_trees: int) -> None:
        """Train additional trees until the ensemble has `n_trees`."""
        while (number := len(self.trees)) < n_trees:
            if self.examples.partitions == 1:
                boost_fn = partial(_boost_partition, self.rules, range(number, n_trees))
                trees = self._blocks.mapPartitions(boost_fn).collect()
                self._release_stale()
            else:
                trees = [self._grow_tree(number)]
            self._apply(trees)

    def follow(self, trees: Sequence[np.ndarray]) -> list[float]:
        """Return the RMSE after each tree of a growing ensemble, applying only the new trees."""
        if new_trees := trees[len(self.trees) :]:
            self._apply(new_trees)
            squared_errors = self._sum(self._steps.bound("squares"), len(new_trees))
            self._errors += np.sqrt(squared_errors / self.examples.labels.n).tolist()
        return self._errors[: len(trees)]

    def close(self) -> None:
        self._release_stale()
        self._blocks.unpersist()
        self._replace_checkpoint(None)
        self._remove(self._folder)
        self._steps.close()

    def _grow_tree(self, number: int) -> np.ndarray:
        cells_per_node = len(self.borders) * self.rules.bins

        def compute_histograms(
            _: TreeParams, number: int, tree: np.ndarray, nodes: np.ndarray
        ) -> np.ndarray:
            partition_fn = self._steps.bound("histograms", number, tree, nodes)
            return self._sum(partition_fn, len(nodes) * cells_per_node)

        def should_defer(level: int, counts: np.ndarray) -> np.ndarray:
            is_wide = len(counts) * cells_per_node > MAX_HISTOGRAM_CELLS
            is_small = counts <= MAX_SUBTREE_ROWS
            remaining_nodes = is_small.sum() * (2 ** (self.rules.depth - level - 1) - 1)
            histogram_bytes = (
                remaining_nodes
                * cells_per_node
                * _CELL_BYTES
                * self.examples.partitions
            )
            shuffle_bytes = counts[is_small].sum() * (len(self.borders) + _ROW_BYTES)
            return is_small & is_wide & (shuffle_bytes < histogram_bytes)

        tree = new_tree(self.rules)
        if subtree_roots := grow_tree(
            self.rules, number, tree, compute_histograms, postpone=should_defer
        ):
            node_blocks = self._blocks.flatMap(
                partial(_rows_by_node, tree, subtree_roots)
            )
            grouped_blocks = node_blocks.groupByKey(self.examples.partitions)
            subtrees = grouped_blocks.map(
                partial(_grow_subtree, self.rules, number, tree)
            )
            for node_indices, nodes in subtrees.collect():
                tree[node_indices] = nodes
        return tree

    def _sum(
        self, partition_fn: Callable[[Iterable], Iterable[np.ndarray]], n_cells: int
    ) -> np.ndarray:
        partial_sums = self._blocks.mapPartitions(partition_fn)
        driver_load = self.examples.partitions * max(n_cells, MAX_HISTOGRAM_CELLS)
        can_collect = driver_load <= MAX_DIRECT_SUMS * MAX_HISTOGRAM_CELLS
        total = (
            sum(partial_sums.collect())
            if can_collect
            else partial_sums.treeReduce(np.add, depth=3)
        )
        self._release_stale()
        return total

    def _apply(self, trees: Sequence[np.ndarray]) -> None:
        """Lazily update and cache the residuals, checkpointing periodically to truncate lineage."""
        update_fn = self._steps.bound("update", len(self.trees), trees)
        self._stale.append(self._blocks)
        self._blocks = self._blocks.mapPartitions(update_fn).persist(_STORAGE_LEVEL)
        self.trees += trees
        self._updates += 1
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()

    def _release_stale(self) -> None:
        if self._stale and (checkpoint_path := self._blocks.getCheckpointFile()):
            self._replace_checkpoint(checkpoint_path)
        while self._stale:
            self._stale.pop().unpersist()

    def _replace_checkpoint(self, checkpoint_path: str | None) -> None:
        if self._checkpoint:
            self._remove(self._checkpoint)
        self._checkpoint = checkpoint_path

    def _remove(self, directory: str) -> None:
        file_system, path = files.resolve_hadoop_path(
            self.examples.rows.sparkSession, directory
        )
        file_system.delete(path, True)


class _BinnedExamples:
    """Binned examples shared between concurrent fits, so the data is read and binned only once."""

    _in_use: WeakValueDictionary[tuple, _BinnedExamples] = WeakValueDictionary()
    _in_use_lock = Lock()

    def __init__(self, examples: Examples, bins: int, borders: Sequence[np.ndarray]):
        self._examples, self._borders = examples, borders
        self._kind = np.min_scalar_type(bins - 1)
        self._encoded: RDD | None = None
        self._lock = Lock()

    @classmethod
    def shared(
        cls, examples: Examples, bins: int, borders: Sequence[np.ndarray]
    ) -> _BinnedExamples:
        key = (
            id(examples),
            bins,
            *(feature_borders.tobytes() for feature_borders in borders),
        )
        with cls._in_use_lock:
            return cls._in_use.setdefault(key, cls(examples, bins, borders))

    def blocks(self, folder: str | None) -> RDD:
        """Return the initial blocks, with no trees applied. All callers reuse one shuffle output."""
        with self._lock:
            if self._encoded is None:
                encode_fn = partial(_encode, self._borders, self._kind)
                schema = "bins binary, labels binary, lots binary"
                encoded_df = self._examples.numbers.mapInArrow(encode_fn, schema)
                self._encoded = encoded_df.repartition(self._examples.partitions).rdd
        return self._encoded.mapPartitions(
            partial(_decode_blocks, len(self._borders), self._kind, folder)
        )


def _encode(
    borders: Sequence[np.ndarray], kind: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (features, labels), row_hashes = (
            extract_validated_arrays(batch),
            batch["lot"].to_numpy(),
        )
        bins = [np.searchsorted(*pair).astype(kind) for pair in zip(borders, features)]
        arrays = {
            "bins": np.stack(bins),
            "labels": labels,
            "lots": row_hashes.astype(np.uint32),
        }
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )


def _decode_blocks(
    width: int, kind: np.dtype, folder: str | None, rows: Iterator[Row]
) -> Iterator[tuple]:
    def decode_row(row: Row) -> Block:
        bins, labels, row_hashes = map(
            np.frombuffer, row, (kind, np.float64, np.uint32)
        )
        return Block(bins.reshape(width, -1), labels, row_hashes)

    for blocks in batched(map(decode_row, rows), BATCHES_PER_BLOCK):
        bins, labels, row_hashes, squared_errors = Block.joined(blocks).arrays()
        yield spill_array(bins, folder), labels, spill_array(
            row_hashes, folder
        ), squared_errors


def _load_block(cached: tuple) -> Block:
    bins, residuals, row_hashes, squared_errors = cached
    return Block(
        load_spilled_array(bins),
        residuals,
        load_spilled_array(row_hashes),
        squared_errors,
    )


def _map_blocks(
    block_fn: Callable[[Block], object], cached: Iterable[tuple]
) -> Iterator:
    return map(block_fn, map(_load_block, promptly(cached)))


def _sum_histograms(
    rules: TreeParams,
    number: int,
    tree: np.ndarray,
    nodes: np.ndarray,
    cached: Iterable[tuple],
) -> Iterator[np.ndarray]:
    yield sum(
        _map_blocks(lambda block: block.histograms(rules, number, tree, nodes), cached)
    )


def _sum_squared_errors(cached: Iterable[tuple]) -> Iterator[np.ndarray]:
    yield sum(_map_blocks(lambda block: block.squares, cached))


def _update_residuals(
    rules: TreeParams, first: int, trees: Sequence[np.ndarray], cached: Iterable[tuple]
) -> Iterator[tuple]:
    for fields in promptly(cached):
        (bins, _, row_hashes, _), block = fields, _load_block(fields).after(
            rules, first, trees
        )
        yield bins, block.residuals, row_hashes, block.squares


def _boost_partition(
    rules: TreeParams, numbers: range, cached: Iterable[tuple]
) -> Iterator[np.ndarray]:
    """Train trees on a single-partition dataset within one task.

    The local histograms are already the global totals, so no per-level Spark job is needed.
    """
    block = Block.joined(map(_load_block, cached))
    for number in numbers:
        tree = new_tree(rules)
        grow_tree(rules, number, tree, block.histograms)
        block = block.after(rules, number, [tree])
        yield tree


def _rows_by_node(
    tree: np.ndarray, tops: Sequence[int], cached: tuple
) -> Iterator[tuple[int, tuple]]:
    block = _load_block(cached)
    for level, subtree_roots in groupby(tops, level_of):
        nodes = block.nodes(tree, level)
        for root in subtree_roots:
            yield root, block.take(np.flatnonzero(nodes == root)).arrays()


def _grow_subtree(
    rules: TreeParams,
    number: int,
    above: np.ndarray,
    group: tuple[int, Iterable[tuple]],
) -> tuple[np.ndarray, np.ndarray]:
    (root, block_arrays), tree = group, above.copy()
    grow_tree(
        rules, number, tree, Block.joined(starmap(Block, block_arrays)).histograms, root
    )
    node_indices = np.flatnonzero(tree != above)
    return node_indices, tree[node_indices]
