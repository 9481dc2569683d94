"""Histogram-based regression trees with squared loss. Histograms are additive across row blocks.

A tree is an array of `NODE_DTYPE` records. The root is at index 1, and the children of node n are
at 2n and 2n + 1. A node exists if its `count` is positive, and is split if its `gain` is positive.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np

ROOT = 1
NODE_DTYPE = np.dtype(
    [("feature", "i2"), ("cut", "i2"), ("count", "i8"), ("mean", "f8"), ("gain", "f8")],
    align=True,
)

# Up to this many splits per level, one column comparison per split is faster than a per-row lookup.
MAX_COMPARED_SPLITS = 20

# Above this fraction of a block, aggregating all rows is faster than copying the selected ones.
MAX_COPIED_FRACTION = 0.7


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters. `min_gain` is the minimum reduction in the sum of squared errors."""

    depth: int
    bins: int
    learning_rate: float
    seed: int
    leaf_rows: int = 1
    min_gain: float = 0.0
    row_share: float = 1.0
    feature_share: float = 1.0

    def weight(self, tree_index: int) -> float:
        """Return the tree's weight: 1 for the first tree, the learning rate for the rest."""
        return self.learning_rate if tree_index else 1.0

    def drawn_rows(self, tree_index: int, row_hashes: np.ndarray) -> np.ndarray:
        """Return a tree's row sampling mask, which is independent of how rows are partitioned."""
        factor = self._generator(tree_index).integers(
            1 << 32, dtype=np.uint32
        ) | np.uint32(1)
        return row_hashes * factor <= np.uint32(self.row_share * (2**32 - 1))

    def drawn_features(
        self, tree_index: int, nodes: np.ndarray, n_features: int
    ) -> np.ndarray:
        """Return a mask of the features sampled as split candidates for each node."""
        draws = self._generator(tree_index).random((nodes.max() + 1, n_features))[nodes]
        return draws.argsort(axis=1) < math.ceil(self.feature_share * n_features)

    def _generator(self, tree_index: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, tree_index])


@dataclass(frozen=True)
class Block:
    """A block of training rows: binned features, current residuals and row hashes (`lots`).

    `bins` stores each feature contiguously. `squares` holds the sum of squared residuals after each
    of the most recently applied trees.
    """

    bins: np.ndarray
    residuals: np.ndarray
    lots: np.ndarray
    squares: Sequence[float] = ()

    @classmethod
    def joined(cls, blocks: Iterable[Block]) -> Block:
        bins, residuals, row_hashes = zip(
            *((b.bins, b.residuals, b.lots) for b in blocks)
        )
        return cls(np.hstack(bins), np.hstack(residuals), np.hstack(row_hashes))

    def arrays(self) -> tuple:
        """Return the fields as a tuple, since pickling a block would also serialize its class."""
        return self.bins, self.residuals, self.lots, self.squares

    def take(self, rows: np.ndarray) -> Block:
        return Block(
            self.bins.take(rows, axis=1),
            self.residuals.take(rows),
            self.lots.take(rows),
        )

    def nodes(self, tree: np.ndarray, level: int) -> np.ndarray:
        """Return each row's node index at `level`. Rows past their leaf get a nonexistent node."""
        nodes = np.full(len(self.lots), ROOT, np.uint8)
        for parent_level in range(level):
            goes_right = self._goes_right(tree, parent_level, nodes)
            nodes = nodes.astype(np.min_scalar_type(2 << parent_level), copy=False)
            nodes += nodes
            nodes += goes_right.view(np.uint8)
        return nodes

    def _goes_right(
        self, tree: np.ndarray, level: int, nodes: np.ndarray
    ) -> np.ndarray:
        features = tree["feature"]
        thresholds = tree["cut"]
        split_nodes = (1 << level) + np.flatnonzero(
            tree["gain"][1 << level : 2 << level]
        )
        if len(split_nodes) > MAX_COMPARED_SPLITS:
            nodes = nodes.astype(np.intp)
            offsets = _take_unchecked(features.astype(np.intp) * len(nodes), nodes)
            offsets += np.arange(len(nodes))
            return _take_unchecked(self.bins.ravel(), offsets) > _take_unchecked(
                thresholds.astype(self.bins.dtype), nodes
            )
        goes_right, in_node, is_above = np.zeros((3, len(nodes)), bool)
        for node in split_nodes.tolist():
            np.equal(nodes, node, out=in_node)
            in_node &= np.greater(
                self.bins[features[node]], int(thresholds[node]), out=is_above
            )
            goes_right |= in_node
        return goes_right

    def after(
        self, params: TreeParams, start_index: int, trees: Sequence[np.ndarray]
    ) -> Block:
        """Return the block with its residuals updated by `trees`, indexed from `start_index`."""
        residuals, losses = self.residuals, []
        for tree_index, tree in enumerate(trees, start_index):
            values = tree["mean"] * params.weight(tree_index)
            for level in range(1, params.depth + 1):
                missing = (1 << level) + np.flatnonzero(
                    tree["count"][1 << level : 2 << level] == 0
                )
                values[missing] = values[missing // 2]
            residuals = residuals - _take_unchecked(
                values, self.nodes(tree, params.depth)
            )
            losses.append(np.square(residuals).sum())
        return replace(self, residuals=residuals, squares=np.array(losses))

    def histograms(
        self, params: TreeParams, tree_index: int, tree: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the counts and target sums of the sampled rows, by feature, node and bin.

        As in MLlib, the first tree's target is the label. Later trees fit the loss gradient, which
        is twice the residual.
        """
        n_slots = len(nodes)
        slots = np.full(len(tree), n_slots, np.min_scalar_type(n_slots))
        slots[nodes] = np.arange(n_slots)
        # Node index 0 is unused, so unsampled rows share the extra slot with rows of other nodes.
        row_nodes = self.nodes(tree, level_of(nodes[0])) * params.drawn_rows(
            tree_index, self.lots
        )
        slots = _take_unchecked(slots, row_nodes)
        bins, residuals, is_selected = self.bins, self.residuals, slots < n_slots
        if np.count_nonzero(is_selected) > MAX_COPIED_FRACTION * len(slots):
            n_slots += 1
        else:
            rows = np.flatnonzero(is_selected)
            bins, residuals, slots = (
                _take_unchecked(array, rows) for array in (bins, residuals, slots)
            )
        totals = _build_histograms(slots, n_slots, bins, params.bins, residuals)[
            :, : len(nodes)
        ]
        return np.stack([totals.imag, totals.real * (2 if tree_index else 1)])


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index along the last axis. Indices are always in bounds, so the fastest mode is safe."""
    return values.take(indices, axis=-1, mode="wrap")


def _build_histograms(
    slots: np.ndarray, n_slots: int, bins: np.ndarray, n_bins: int, values: np.ndarray
) -> np.ndarray:
    """Aggregate values by feature, slot and bin into sums (real part) and counts (imaginary part).

    When rows far outnumber the cells of a joint histogram, features are processed in pairs and
    recovered from its marginals. A single addition per row then yields two sums and two counts.
    """
    increments = values + 1j
    totals = np.zeros((len(bins), n_slots, n_bins), complex)
    n_joint_cells = n_slots * n_bins**2
    n_paired = len(bins) // 2 * 2 if len(values) >= 2 * n_joint_cells else 0
    offsets = (
        slots.astype(
            np.min_scalar_type(n_joint_cells if n_paired else n_slots * n_bins)
        )
        * n_bins
    )
    for feature in range(0, n_paired, 2):
        cell_indices = (offsets + bins[feature]) * n_bins + bins[feature + 1]
        joint_hist = np.zeros((n_slots, n_bins, n_bins), complex)
        np.add.at(joint_hist.ravel(), cell_indices.astype(np.intp), increments)
        totals[feature], totals[feature + 1] = joint_hist.sum(axis=2), joint_hist.sum(
            axis=1
        )
    for feature in range(n_paired, len(bins)):
        np.add.at(
            totals[feature].ravel(),
            (offsets + bins[feature]).astype(np.intp),
            increments,
        )
    return totals


def level_of(node: int) -> int:
    return int(node).bit_length() - 1


def new_tree(params: TreeParams) -> np.ndarray:
    return np.zeros(2 << params.depth, NODE_DTYPE)


def grow_tree(
    params: TreeParams,
    tree_index: int,
    tree: np.ndarray,
    compute_histograms: Callable[[TreeParams, int, np.ndarray, np.ndarray], np.ndarray],
    start_node: int = ROOT,
    postpone: Callable[[int, np.ndarray], np.ndarray] | None = None,
) -> list[int]:
    """Grow a tree in place from `start_node`, calling `compute_histograms` once per level.

    Histograms are computed only for the smaller child of each split; the sibling's are derived by
    subtraction from the parent's. `postpone` can select splits to defer by level and row counts.
    The children of those splits are returned instead of being grown.
    """
    nodes, postponed = np.array([start_node]), []
    histograms = compute_histograms(params, tree_index, tree, nodes)
    while True:
        split_idx = _split_nodes(params, tree_index, tree, nodes, histograms)
        if level_of(nodes[0]) + 1 == params.depth:
            return postponed
        if postpone:
            is_postponed = postpone(level_of(nodes[0]), tree["count"][nodes[split_idx]])
            postponed += [
                2 * n + side
                for n in nodes[split_idx[is_postponed]].tolist()
                for side in (0, 1)
            ]
            split_idx = split_idx[~is_postponed]
        if not len(split_idx):
            return postponed
        left = 2 * nodes[split_idx]
        smaller = left + (tree["count"][left + 1] < tree["count"][left])
        smaller_hist = compute_histograms(params, tree_index, tree, smaller)
        sibling_hist = histograms[:, :, split_idx] - smaller_hist
        # Zero out rounding error in empty bins, where it would break ties between thresholds.
        sibling_hist[1] *= sibling_hist[0] > 0
        nodes, histograms = np.append(smaller, smaller ^ 1), np.concatenate(
            [smaller_hist, sibling_hist], 2
        )


def _split_nodes(
    params: TreeParams,
    tree_index: int,
    tree: np.ndarray,
    nodes: np.ndarray,
    histograms: np.ndarray,
) -> np.ndarray:
    """Apply each node's best split and return the indices in `nodes` of those that were split."""
    left_counts, left_sums = histograms.cumsum(axis=3)
    count = left_counts[0, :, -1:]
    total = left_sums[0, :, -1:]
    mean = total / np.maximum(count, 1)
    tree["count"][nodes], tree["mean"][nodes] = count[:, 0], mean[:, 0]

    right_counts = count - left_counts
    gains = (
        np.square(left_sums - left_counts * mean)
        * count
        / np.maximum(left_counts * right_counts, 1)
    )
    gains *= np.minimum(left_counts, right_counts) >= params.leaf_rows
    feature_gains = gains.max(axis=2).T * params.drawn_features(
        tree_index, nodes, len(gains)
    )
    best_gain = feature_gains.max(axis=1)
    tolerance = np.finfo(float).eps * (total * mean)[:, 0]
    split_idx = np.flatnonzero((best_gain >= params.min_gain) & (best_gain > tolerance))
    feature = feature_gains[split_idx].argmax(axis=1)
    threshold = gains[feature, split_idx].argmax(axis=1)

    parents = nodes[split_idx]
    tree["feature"][parents], tree["cut"][parents] = feature, threshold
    tree["gain"][parents] = best_gain[split_idx]
    left = (
        left_counts[feature, split_idx, threshold],
        left_sums[feature, split_idx, threshold],
    )
    right = count[split_idx, 0] - left[0], total[split_idx, 0] - left[1]
    for children, (n_rows, target_sum) in (
        (2 * parents, left),
        (2 * parents + 1, right),
    ):
        tree["count"][children], tree["mean"][children] = n_rows, target_sum / n_rows
    return split_idx


def compute_bin_borders(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return up to `n_bins - 1` ascending quantile bin edges, each midway between two values."""
    distinct, counts = np.unique(values, return_counts=True)
    borders = (distinct[:-1] + distinct[1:]) / 2
    if len(borders) < n_bins:
        return borders
    # Cap the counts so that a very frequent value uses one bin, leaving the rest for other values.
    ranks = np.minimum(counts, len(values) / n_bins).cumsum()
    border_indices = np.searchsorted(ranks, np.arange(1, n_bins) * ranks[-1] / n_bins)
    return borders[np.unique(np.minimum(border_indices, len(borders) - 1))]
