"""Apply byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf i of a word's tree stores rank * width + i for the pair starting at symbol i, and each internal
node stores the minimum of its children. The root therefore identifies the leftmost merge with the
lowest rank. A merge updates three leaves, so a word of n symbols takes O(n log n) time.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd

from shoalcast.llm.words import counts_to_offsets, concat_ranges

# Maps each mergeable symbol pair to its (rank, merged symbol).
Merges = Mapping[tuple[int, int], tuple[int, int]]

NO_MERGE = 1 << 62
REMOVED_SYMBOL = -1

# Words with the same tree width are batched when there are enough to amortize the NumPy overhead.
MIN_BATCH_WORDS = 24
MAX_BATCH_SYMBOLS = 1 << 17


class MergeTable:
    """A vocabulary's merge rules, indexed for merging words in batches."""

    def __init__(self, merges: Merges):
        self.merges = merges
        left, right = np.array(list(merges), np.int64).reshape(-1, 2).T
        self.pairs = pd.Index(left << 32 | right)
        # A failed pair lookup returns index -1, which selects the trailing sentinel entry.
        self.ranks, self.results = np.array([*merges.values(), (0, REMOVED_SYMBOL)]).T

    def merge_words(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges to concatenated words, replacing consumed symbols with `REMOVED_SYMBOL`."""
        symbols = symbols.astype(np.int64)
        offsets = counts_to_offsets(lengths)
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths[lengths > 1]).tolist():
            word_idx = np.flatnonzero(widths == width)
            for batch in np.array_split(
                word_idx, 1 + len(word_idx) * width // MAX_BATCH_SYMBOLS
            ):
                if len(batch) >= MIN_BATCH_WORDS:
                    positions = concat_ranges(offsets[batch], lengths[batch])
                    symbols[positions] = self._merge_together(
                        symbols[positions], lengths[batch], width
                    )
                    continue
                for start, end in zip(offsets[batch], offsets[batch + 1]):
                    merged = merge_symbols(symbols[start:end].tolist(), self.merges)
                    symbols[start:end] = merged + [REMOVED_SYMBOL] * (
                        end - start - len(merged)
                    )
        return symbols

    def _merge_together(
        self, symbols: np.ndarray, lengths: np.ndarray, width: int
    ) -> np.ndarray:
        """Vectorized `merge_symbols` for words shorter than `width`, one merge per word per step.

        Each word has `width` slots, so at least one empty slot separates it from the next. All
        trees share one array, in which node i has children 2i and 2i + 1, and the root of word w is
        at index n_words + w.
        """
        n_words = len(lengths)
        n_slots = len(lengths) * width
        symbol_pos = concat_ranges(np.arange(n_words) * width, lengths)
        slots = np.full(n_slots + 1, REMOVED_SYMBOL)
        tree = np.full(2 * n_slots, NO_MERGE)
        slots[symbol_pos] = symbols
        next_pos = np.arange(1, n_slots + 1)
        prev_pos = np.arange(-1, n_slots - 1)
        # Make each word's first symbol its own predecessor so updates stay within that word's tree.
        prev_pos[::width] += 1
        merge_results = np.empty(n_slots, np.int64)

        def compute_leaves(positions: np.ndarray) -> np.ndarray:
            merge_idx = self.pairs.get_indexer(
                slots[positions] << 32 | slots[next_pos[positions]]
            )
            merge_results[positions] = self.results[merge_idx]
            pos_in_word = positions & (width - 1)
            return np.where(
                merge_idx < 0, NO_MERGE, self.ranks[merge_idx] * width + pos_in_word
            )

        tree[n_slots + symbol_pos] = compute_leaves(symbol_pos)
        left = tree[0::2]
        right = tree[1::2]
        n_levels = width.bit_length() - 1
        for start in (n_slots >> level for level in range(1, n_levels + 1)):
            tree[start : 2 * start] = np.minimum(
                left[start : 2 * start], right[start : 2 * start]
            )

        active_words = np.arange(n_words)
        roots = tree[n_words : 2 * n_words]
        while len(active_words := active_words[roots[active_words] != NO_MERGE]):
            left_pos = active_words * width + (roots[active_words] & (width - 1))
            right_pos = next_pos[left_pos]
            slots[left_pos], slots[right_pos] = merge_results[left_pos], REMOVED_SYMBOL
            next_pos[left_pos] = next_pos[right_pos]
            prev_pos[next_pos[right_pos]] = left_pos
            changed_pos = np.concatenate([left_pos, prev_pos[left_pos]])
            tree[n_slots + right_pos], tree[n_slots + changed_pos] = (
                NO_MERGE,
                compute_leaves(changed_pos),
            )
            nodes = n_slots + np.concatenate([right_pos, changed_pos])
            for _ in range(n_levels):
                nodes >>= 1
                tree[nodes] = np.minimum(left[nodes], right[nodes])
        return slots[symbol_pos]


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Apply BPE merges to the symbols of a single word."""
    n_symbols = len(symbols)
    if n_symbols < 2:
        return symbols
    width = 1 << (n_symbols - 1).bit_length()
    tree = [NO_MERGE] * (2 * width)
    for position, merge in enumerate(map(merges.get, zip(symbols, symbols[1:]))):
        if merge:
            tree[width + position] = merge[0] * width + position
    for node in range((width + n_symbols - 2) // 2, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    # The trailing sentinel also serves as the slot before the first symbol, at index -1.
    slots = [*symbols, None]
    next_pos = list(range(1, n_symbols + 2))
    prev_pos = list(range(-1, n_symbols))
    while tree[1] != NO_MERGE:
        left_pos = tree[1] % width
        right_pos = next_pos[left_pos]
        slots[left_pos], slots[right_pos] = (
            merges[slots[left_pos], slots[right_pos]][1],
            None,
        )
        next_pos[left_pos] = next_pos[right_pos]
        prev_pos[next_pos[right_pos]] = left_pos
        for position in (
            (right_pos, left_pos, prev_pos[left_pos])
            if left_pos
            else (right_pos, left_pos)
        ):
            merge = merges.get((slots[position], slots[next_pos[position]]))
            min_key = merge[0] * width + position if merge else NO_MERGE
            node = width + position
            while node and tree[node] != min_key:
                tree[node] = min_key
                if tree[node ^ 1] < min_key:
                    min_key = tree[node ^ 1]
                node >>= 1
    return [symbol for symbol in slots if symbol is not None]
