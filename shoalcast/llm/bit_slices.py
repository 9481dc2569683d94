"""Arithmetic on bit-sliced integers (O'Neil and Quass, 1997; Rinfret et al., 2001).

An integer column is stored in two's complement as one bitmap per bit, least significant first. The
first array axis is the bit position and the last packs 64 rows per word, so each bitwise operation
processes 64 rows. Any intermediate axes hold multiple values for the same rows.
"""

from __future__ import annotations

import numpy as np

# Attributes are summed in groups of this size, using a lookup table of each group's subset sums.
GROUP = 8


def digits_needed(magnitude: int) -> int:
    """Return the number of bits needed for every integer from -magnitude to magnitude."""
    return int(magnitude).bit_length() + 1


def to_bit_slices(values: np.ndarray, n_bits: int) -> np.ndarray:
    """Bit-slice integers whose last axis is the row, zero-padding it to whole 64-bit words."""
    padding = [(0, 0)] * (values.ndim - 1) + [(0, -values.shape[-1] % 64)]
    values = np.ascontiguousarray(np.pad(values, padding))
    bitmaps = [
        np.packbits(values >> bit & 1, -1, bitorder="little") for bit in range(n_bits)
    ]
    return np.stack(bitmaps).view(np.uint64)


def weighted_sums(attributes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each query's inner product with every row, with shape (bit, query, word).

    `attributes` has shape (bit, attribute, word) and `weights` has shape (query, attribute). For
    each weight bit, the attributes whose weight has that bit set are summed, shifted and accumulated.
    """
    max_magnitude = max(np.abs(weights).astype(object).sum(axis=1)) << (
        len(attributes) - 1
    )
    n_bits = digits_needed(max_magnitude)
    n_weight_bits = digits_needed(np.abs(weights).max(initial=0))
    total, carries = np.zeros(
        (2, n_bits, len(weights), attributes.shape[-1]), np.uint64
    )
    sign_extended = np.minimum(np.arange(n_bits), len(attributes) - 1)
    for start in range(0, weights.shape[1], GROUP):
        group_weights = weights[:, start : start + GROUP]
        sums = _subset_sums(attributes[sign_extended, start : start + GROUP])
        for bit in range(n_weight_bits):
            if bit == n_weight_bits - 1:
                sums = _negate_slices(sums)
            subset_ids = (group_weights >> bit & 1) @ (
                1 << np.arange(group_weights.shape[1])
            )
            _carry_save_add(
                total[bit:],
                carries[bit:],
                sums[: n_bits - bit].take(subset_ids, axis=1),
            )
    return _add(total, carries)


def top_k_positions(
    scores: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) positions of each query's top k scores; ties go to earlier rows.

    Starting at the most significant bit, the candidates that rank higher on that bit are all
    selected if the total stays within k; otherwise they become the new candidate set. Candidates
    left after the last bit tie for the k-th score and are ranked the same way by their row indices.
    """
    n_rows = eligible.shape[1]
    positions = to_bit_slices(np.arange(n_rows), digits_needed(n_rows))
    candidates = to_bit_slices(eligible.view(np.uint8), 1)[0]
    selected = np.zeros_like(candidates)
    all_ones = ~np.uint64(0)
    for ranks_higher in (~scores[-1], *scores[-2::-1], *~positions[::-1], all_ones):
        proposed = selected | (candidates & ranks_higher)
        within_k = np.bitwise_count(proposed).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, proposed, selected)
        candidates &= np.where(within_k, ~ranks_higher, ranks_higher)
    return (
        np.unpackbits(selected.view(np.uint8), axis=1, bitorder="little")
        .view(bool)
        .nonzero()
    )


def read_values(
    slices: np.ndarray, queries: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Decode the integers at the given (query, row) positions. Raise `OverflowError` beyond 64 bits."""
    bits = slices[:, queries, rows // 64] >> (rows % 64).astype(np.uint64) & 1
    dtype = np.int64 if len(slices) < 64 else object
    place_values = np.array([1 << bit for bit in range(len(slices))], dtype)
    place_values[-1] *= -1
    return (place_values @ bits.astype(dtype)).astype(np.int64)


def _add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    total, carry = left ^ right, np.uint64(0)
    for bit, generated_carry in enumerate(left & right):
        total[bit], carry = total[bit] ^ carry, generated_carry | (total[bit] & carry)
    return total


def _negate_slices(slices: np.ndarray) -> np.ndarray:
    """Negate two's complement values by flipping every bit above the lowest set bit."""
    return np.concatenate(
        [slices[:1], slices[1:] ^ np.bitwise_or.accumulate(slices)[:-1]]
    )


def _subset_sums(attributes: np.ndarray) -> np.ndarray:
    sums = np.zeros_like(attributes[:, :1])
    for index in range(attributes.shape[1]):
        sums = np.concatenate(
            [sums, _add(sums, attributes[:, index : index + 1])], axis=1
        )
    return sums


def _carry_save_add(total: np.ndarray, carries: np.ndarray, addend: np.ndarray) -> None:
    """Add `addend` in place, using carry-save form to avoid carry propagation."""
    generated_carries = total & carries
    total ^= carries
    np.bitwise_and(total[:-1], addend[:-1], out=carries[1:])
    carries[1:] |= generated_carries[:-1]
    carries[:1] = 0
    total ^= addend
